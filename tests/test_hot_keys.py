"""Data skew tests: no task may read all rows of a hot key. Spark thresholds are lowered to simulate large tables."""

import json
import shutil
import time
import uuid
from pathlib import Path

import duckdb
import pytest

from tests.awkward import build_edge_case_shop
from tests.comparison import assert_matches_sql, physical_plan
from tests.shop import ShopBuilder, day
from tillbook.catalog import JOBS, equivalent_sql
from tillbook.operators.sales import Sales

N_ROWS = 90_000

SCALED_DOWN_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.files.maxPartitionBytes": "128k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    # Jobs must split hot keys even when the session does not force AQE skew join optimization.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


def skewed_key_sql(column: str, cardinality: int) -> str:
    """Return a SQL expression for a key that is 0 in a third of the rows and uniformly distributed in the rest."""
    return f"if(hash(i, '{column}') % 3 = 0, 0, hash('{column}', i) % {cardinality})::BIGINT"


def write_table(data_dir: str, name: str, sql: str) -> None:
    duckdb.execute(f"COPY ({sql}) TO '{data_dir}/{name}.parquet' (ROW_GROUP_SIZE 4096)")


@pytest.fixture(scope="module")
def hot_data(tmp_path_factory):
    """Skewed tables: one order, product, customer, store, day, category and email each cover a third of the rows."""
    shop = ShopBuilder(tmp_path_factory.mktemp("hot"))
    shop.price_change(0, 3, day(0))
    data_dir = shop.save()
    received_at_sql = "TIMESTAMP '2024-06-01' AS received_at"
    start_date_sql = "DATE '2024-01-01'"
    tables = {
        "order_items": f"""i AS order_item_id, {skewed_key_sql("order", N_ROWS)} AS order_id,
            {skewed_key_sql("product", N_ROWS)} AS product_id, (i % 9 - 1)::INT AS quantity,
            (hash(i) % 9999 / 100)::DECIMAL(12, 2) AS unit_price, 0::DECIMAL(4, 3) AS discount, {received_at_sql}""",
        "shop_orders": f"""i AS order_id, {skewed_key_sql("customer", N_ROWS)} AS customer_id, {skewed_key_sql("store", 20)} AS store_id,
            {start_date_sql} + {skewed_key_sql("day", 300)}::INT AS order_date, 'card' AS payment_method, {received_at_sql}""",
        "shop_products": f"""i AS product_id, 'DES-' || i AS product_name, 'C' || {skewed_key_sql("category", 8)} AS category,
            3::DECIMAL(12, 2) AS list_price""",
        "shop_customers": f"""i AS customer_id, {skewed_key_sql("email", N_ROWS)} || '@shop.example' AS email, 'Vado' AS city,
            {start_date_sql} AS signup_date""",
    }
    for name, columns in tables.items():
        write_table(data_dir, name, f"SELECT {columns} FROM range({N_ROWS}) t(i)")
    return data_dir


@pytest.fixture(scope="module")
def copied_data(hot_data, tmp_path_factory):
    """Like `hot_data`, but a third of the lines duplicate one line and the hot order is missing from shop_orders."""
    data_dir = str(
        shutil.copytree(hot_data, tmp_path_factory.mktemp("copied") / "data")
    )
    ids_sql = f"SELECT if(i % 3 = 0, 3, i) AS order_item_id FROM range({N_ROWS}) t(i)"
    write_table(
        data_dir,
        "order_items",
        f"FROM ({ids_sql}) JOIN '{hot_data}/order_items.parquet' USING (order_item_id)",
    )
    write_table(
        data_dir,
        "shop_orders",
        f"FROM '{hot_data}/shop_orders.parquet' WHERE order_id <> 0",
    )
    return data_dir


def max_shuffle_rows_per_task(spark, action) -> int:
    """Run the action and return the maximum shuffle records read by any one task, according to Spark's event log."""
    (log_path,) = Path(spark.conf.get("spark.eventLog.dir")).iterdir()
    sc = spark.sparkContext
    marker_group_id = uuid.uuid4().hex
    with log_path.open("rb") as log_file:
        log_file.seek(0, 2)
        action()
        sc.setJobGroup(marker_group_id, "marks the end of the action in the log")
        spark.range(1).count()
        sc.setJobGroup(None, None)
        text, deadline = b"", time.monotonic() + 60
        while marker_group_id.encode() not in text:
            assert time.monotonic() < deadline
            text += log_file.read()
    events = [
        json.loads(line)
        for line in text.splitlines()[:-1]
        if line.startswith(b'{"Event":"SparkListenerTaskEnd"')
    ]
    shuffle_metrics = [
        event["Task Metrics"]["Shuffle Read Metrics"]
        for event in events
        if "Task Metrics" in event
    ]
    return max(metrics["Total Records Read"] for metrics in shuffle_metrics)


def run_to_noop_sink(spark, job: str, data_dir: str) -> None:
    JOBS[job](spark, data_dir).write.format("noop").mode("overwrite").save()


def test_shuffle_metrics_detect_skew_in_naive_window(spark, configure, hot_data):
    configure(SCALED_DOWN_CONF)
    items_df = spark.read.parquet(f"{hot_data}/order_items.parquet")
    counts_df = items_df.selectExpr("count(*) OVER (PARTITION BY product_id)")
    assert max_shuffle_rows_per_task(spark, counts_df.collect) > N_ROWS / 4


@pytest.mark.parametrize(
    "job",
    [
        "active_customers_30d",
        "customer_churn_scores",
        "customer_segments",
        "daily_product_rank",
        "discount_response_model",
        "duplicate_customer_accounts",
        "feed_key_checks",
        "historic_price_check",
        "monthly_kpis_by_category",
        "monthly_kpis_by_product",
        "net_price_check",
        "order_anomaly_scores",
        "order_totals",
        "outliers_daily_store",
        "repurchase_intervals",
        "sales_cube",
        "sales_enriched",
        "store_sales_forecast",
        "ticket_percentiles",
        "top_products_daily",
    ],
)
def test_hot_keys_do_not_skew_tasks(spark, configure, hot_data, job):
    configure(SCALED_DOWN_CONF)
    assert (
        max_shuffle_rows_per_task(spark, lambda: run_to_noop_sink(spark, job, hot_data))
        < N_ROWS / 5
    )


def test_hot_customer_candidates_do_not_skew_tasks(spark, configure, hot_data):
    # Each purchase yields about 20 recommendation candidates, so even a balanced shuffle needs more partitions.
    configure({**SCALED_DOWN_CONF, "spark.sql.shuffle.partitions": "96"})
    assert (
        max_shuffle_rows_per_task(
            spark, lambda: run_to_noop_sink(spark, "product_recommendations", hot_data)
        )
        < N_ROWS / 5
    )


@pytest.mark.parametrize(
    "job",
    [
        "order_items_quarantine",
        "outliers_simulated_store",
        "stream_order_item_match",
        "top_products_daily",
    ],
)
def test_duplicate_lines_do_not_skew_tasks(spark, configure, copied_data, job):
    configure(SCALED_DOWN_CONF)
    assert (
        max_shuffle_rows_per_task(
            spark, lambda: run_to_noop_sink(spark, job, copied_data)
        )
        < N_ROWS / 5
    )


@pytest.mark.parametrize(
    "job",
    [
        "basket_pair_rules",
        "outliers_restatement",
        "sales_enriched",
        "stream_order_item_match",
    ],
)
def test_salting_duplicate_lines_preserves_results(spark, configure, tmp_path, job):
    shop = build_edge_case_shop(tmp_path)
    for order, product in [(5, 1), (None, 2), (6, None)]:
        shop.line(order, product, copies=1500)
    data_dir = shop.save()
    assert "_salt#" not in physical_plan(Sales.read(spark, data_dir).lines())

    configure({"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1"})
    assert "_salt#" in physical_plan(Sales.read(spark, data_dir).lines())
    assert_matches_sql(JOBS[job](spark, data_dir), equivalent_sql(job), data_dir)


@pytest.mark.parametrize("width, is_salted", [(4, False), (64, True), (4000, True)])
def test_salting_threshold_depends_on_rows_per_partition(
    spark, configure, shop, width, is_salted
):
    for _ in range(30_000):
        shop.line(order=1)
    duplicated_id = shop.line(order=2, copies=900)
    configure({**SCALED_DOWN_CONF, "spark.sql.shuffle.partitions": str(width)})
    sales = Sales.read(spark, shop.save())
    assert [line.order_item_id for line in sales.heavy_lines.keys] == [
        duplicated_id
    ] * is_salted
    assert ("_salt#" in physical_plan(sales.lines())) == is_salted
    assert sales.having("store_id").heavy_lines is sales.heavy_lines
    assert not sales.without_copies().priced().heavy_lines.may_have_copies
