"""Ingestion tests using synthetic, deliberately malformed uploads."""

from datetime import date, datetime
from decimal import Decimal

from tests.comparison import assert_same_rows
from tillbook import ingest
from tillbook.functions.csv_text import BYTE_ORDER_MARK
from tillbook.ingest.uploads import LINES_PER_BLOCK
from tillbook.sources.tables import feed_header, read_table


def make_feed_csv(feed, *lines):
    return "".join(f"{line}\r\n" for line in (feed_header(feed), *lines))


def test_validates_raw_order_csv_lines(spark, shop):
    null_fields = (None,) * 5
    cases = {
        ' 1 ,"2",,2024-02-29T10:00,"a ""b"", c"': (
            "ok",
            1,
            2,
            None,
            date(2024, 2, 29),
            'a "b", c',
        ),
        "007,2,3,2023-02-29,Card": ("ok", 7, 2, 3, None, "Card"),
        "1,2,3,2024-02-29x,": ("ok", 1, 2, 3, None, None),
        '1,2,3,2024-02-29,"open': ("bad_shape", *null_fields),
        '1,2,3,2024-02-29,ca"rd': ("bad_shape", *null_fields),
        "1,2,3,2024-02-29": ("bad_shape", *null_fields),
        " ": ("bad_shape", *null_fields),
        ",2,3,2024-02-29,card": ("bad_id", *null_fields),
        "1,-2,3,2024-02-29,card": ("bad_id", *null_fields),
        "9223372036854775808,2,3,2024-02-29,card": ("bad_id", *null_fields),
    }
    shop.upload("orders", BYTE_ORDER_MARK + make_feed_csv("orders", "", *cases))
    expected = [
        (1, line_no, *outcome)
        for line_no, outcome in enumerate(cases.values(), start=3)
    ]
    assert_same_rows(ingest.load_orders_csv(spark, shop.save()).collect(), expected)


def test_rejects_invalid_prices_without_rounding_or_coercion(spark, shop):
    prices = ["-9999999999.99", "1.005", '"1,5"', "1e2", "1.", "10000000000", "€1"]
    shop.upload(
        "order_items",
        make_feed_csv("order_items", *[f"1,1,1,-2,{price},0.125" for price in prices]),
    )
    loaded_df = ingest.load_order_items_csv(spark, shop.save()).select(
        "status", "unit_price"
    )
    assert_same_rows(
        loaded_df.collect(), [("ok", Decimal(prices[0]))] + [("bad_value", None)] * 6
    )


def test_order_load_is_idempotent(spark, shop, output):
    shop.upload("orders", make_feed_csv("orders", "1,2,3,,", "x,2,3,,"))
    shop.upload("orders", "order_id\r\n1\r\n")
    shop.upload("orders", None)
    for _ in range(2):
        ingest.load_orders_csv(spark, shop.save(), output)
    assert spark.read.parquet(f"{output}/orders").count() == 1
    assert_same_rows(
        spark.read.parquet(f"{output}/orders_quarantine").collect(),
        [(1, 3, "bad_id", "x,2,3,,")],
    )
    skipped_df = spark.read.parquet(f"{output}/orders_skipped_files").select(
        "file_id", "reason"
    )
    assert_same_rows(skipped_df.collect(), [(2, "bad_header"), (3, "empty")])


def test_long_files_and_fields_are_not_truncated(spark, shop):
    line_nos = range(2, 2 * LINES_PER_BLOCK + 2)
    shop.upload(
        "orders",
        make_feed_csv(
            "orders", *[f"{n},,,," for n in line_nos], '0,,,,"' + 'a"",' * 100_000 + '"'
        ),
    )
    loaded_df = ingest.load_orders_csv(spark, shop.save()).select(
        "line_no", "order_id", "payment_method"
    )
    assert_same_rows(
        loaded_df.collect(),
        [*[(n, n, None) for n in line_nos], (line_nos.stop, 0, 'a",' * 100_000)],
    )


def test_manifest_links_duplicate_files_to_earliest_upload(spark, shop):
    body = make_feed_csv("stores", "1,Almacén,", "")
    shop.upload("stores", body, datetime(2024, 1, 2))
    shop.upload("stores", body, datetime(2024, 1, 1))
    for feed, invalid_body in [
        ("orders", body),
        ("stores", body[:-4]),
        ("stores", None),
        ("stores", None),
    ]:
        shop.upload(feed, invalid_body)
    expected = [
        (1, 1, "ok", 2),
        (2, 1, "ok", None),
        (3, 1, "bad_header", None),
        (4, 1, "cut_off", None),
    ]
    manifest_df = ingest.feed_file_manifest(spark, shop.save()).drop("feed", "n_bytes")
    assert_same_rows(
        manifest_df.collect(), [*expected, (5, 0, "empty", None), (6, 0, "empty", None)]
    )


def test_single_value_widens_inferred_column_type(spark, shop):
    shop.upload(
        "odd",
        "a,b,c,d,e,f\n1,1,1,2024-01-01,2024-01-01,\n-2147483648,2147483648,1E+07,,2024-02-30,\n",
    )
    schema_df = ingest.csv_schema_inference(spark, shop.save()).select(
        "column_name", "inferred_type"
    )
    assert_same_rows(
        schema_df.collect(),
        zip("abcdef", ["int", "bigint", "double", "date", "string", "string"]),
    )


def test_inserts_only_earliest_record_per_new_id(spark, shop, output):
    shop.order(key=1)
    shop.upload(
        "orders",
        make_feed_csv("orders", "2,9,9,,cash", "1,9,9,,cash"),
        datetime(2024, 2, 1),
    )
    shop.upload(
        "orders",
        make_feed_csv("orders", "x", "2,5,6,2024-01-30,card", "2,7,7,,"),
        datetime(2024, 1, 31),
    )
    counts_df = ingest.absorb_uploaded_sales(spark, shop.save(), output)
    assert_same_rows(
        counts_df.collect(),
        [("orders", "2024-01", 3, 2, 0, 1), ("orders", "2024-02", 1, 0, 1, 0)],
    )
    inserted_df = read_table(spark, f"{output}/additions", "shop_orders")
    assert_same_rows(
        inserted_df.collect(),
        [(2, 5, 6, date(2024, 1, 30), "card", datetime(2024, 1, 31))],
    )
