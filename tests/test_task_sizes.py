"""Tests that rows per task stay bounded as tables grow, even with few partitions. Task sizes are scaled down here."""

from datetime import datetime

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.comparison import assert_same_rows
from tests.shop import ShopBuilder
from tests.test_hot_keys import write_table
from tillbook import sizing
from tillbook.catalog import JOBS, equivalent_sql
from tillbook.ingest.absorbing import deduplicate_deliveries
from tillbook.operators import baskets
from tillbook.operators.sales import Sales
from tillbook.sources.tables import feed_header, read_table

N_LINES = 24_000
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


@pytest.fixture(scope="module")
def even_data(tmp_path_factory):
    shop = ShopBuilder(tmp_path_factory.mktemp("even"))
    for product in range(150):
        shop.product(
            product, category=["Despensa", " despensa", "Calzado"][product % 3]
        )
        shop.correction(
            product, "upsert", datetime(2024, 7, 1), product, product, 90, 50
        )
    # The upload is synthetic test data.
    shop.upload(
        "order_items",
        f"{feed_header('order_items')}\r\n1,1,1,1,1,0\r\n{N_LINES},1,1,1,1,0\r\n",
    )
    data_dir = shop.save()
    received_at_expr = "TIMESTAMP '2025-02-20' + to_days((i % 10)::INT) AS received_at"
    line_columns = f"""i AS order_item_id, i // 4 AS order_id, (hash(i) % 150)::BIGINT AS product_id, (i % 9)::INT AS quantity,
        (hash(-i) % 9999 / 100)::DECIMAL(12, 2) AS unit_price, 0::DECIMAL(4, 3) AS discount, {received_at_expr}"""
    order_columns = f"""i AS order_id, i % 900 AS customer_id, i % 7 AS store_id,
        DATE '2025-01-01' + (i % 60)::INT AS order_date, 'card' AS payment_method, {received_at_expr}"""
    write_table(
        data_dir, "order_items", f"SELECT {line_columns} FROM range({N_LINES}) t(i)"
    )
    write_table(
        data_dir,
        "shop_orders",
        f"SELECT {order_columns} FROM range({N_LINES // 4}) t(i)",
    )
    return data_dir


def test_shuffle_partitions_scale_with_input_size_and_finer_settings_are_preserved(
    spark, configure
):
    small_conf, large_conf = (
        sizing.compute_task_settings(spark, gigabytes << 30) for gigabytes in (1, 10)
    )
    assert large_conf == {
        **small_conf,
        SHUFFLE_PARTITIONS_KEY: 10 * small_conf[SHUFFLE_PARTITIONS_KEY],
    }
    unknown_size = 2**63 - 1
    assert (
        sizing.compute_task_settings(spark, 1_000)
        == sizing.compute_task_settings(spark, unknown_size)
        == {}
    )
    configure({**dict.fromkeys(large_conf, "1m"), SHUFFLE_PARTITIONS_KEY: "5000"})
    assert sizing.compute_task_settings(spark, 10 << 30) == {}


def test_deduplication_flags_new_ids_adjacent_to_existing_ids(spark, shop):
    is_new = {
        0: False,
        1: True,
        62: True,
        63: False,
        64: True,
        127: True,
        128: False,
        2**62: True,
        2**63 - 1: False,
    }
    for order_id in is_new:
        if not is_new[order_id]:
            shop.order(key=order_id)
    # The upload is synthetic test data.
    shop.upload(
        "orders",
        "\r\n".join(
            [
                feed_header("orders"),
                *(f"{order_id},5,3,2024-01-01,card" for order_id in is_new),
            ]
        ),
    )
    data_dir = shop.save()
    deduplicated_df = deduplicate_deliveries(
        read_table(spark, data_dir, "feed_files"),
        "orders",
        read_table(spark, data_dir, "shop_orders"),
    )
    assert_same_rows(
        deduplicated_df.select("order_id", "is_new").collect(), is_new.items()
    )


def test_baskets_are_partitioned_by_pair_count(spark, monkeypatch, shop):
    monkeypatch.setattr(baskets, "PAIRS_PER_TASK", 2_000)
    for _ in range(2_000):
        shop.basket(range(10))
    order_baskets = baskets.Baskets.of(Sales.read(spark, shop.save()), min_baskets=5)
    assert (
        max(
            n
            for _, n in order_baskets._ordinary_pairs()
            .groupBy(spark_partition_id())
            .count()
            .collect()
        )
        < 4_000
    )
    assert [pair.n_baskets for pair in order_baskets.frequent_pairs().collect()] == [
        2_000
    ] * 45
