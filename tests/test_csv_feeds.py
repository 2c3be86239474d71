"""Test writing and reading CSV feeds. All malformed lines and values are synthetic."""

import csv
import gzip
from collections import Counter
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from tests.comparison import assert_same_rows, query
from tests.shop import day
from tillbook import cli
from tillbook.plans.exports import export_feeds
from tillbook.sources import csv_feeds
from tillbook.sources.csv_feeds import (
    FeedError,
    cast_to_feed_schema,
    read_feed_with_inferred_schema,
    read_delivered_feed,
    read_exported,
    write_feed,
)
from tillbook.sources.tables import FEED_TABLES, feed_header, feed_schema, read_table

# Synthetic store names that exercise CSV quoting, escaping and encoding.
EDGE_CASE_TEXTS = [
    "a,b",
    '"',
    'de 12"',
    "a\nb",
    "a\r\nb",
    "a\rb",
    "end\r",
    " padded ",
    "back\\",
    '\\"',
    "#1",
    "Málaga 🌿",
]

HEADER = feed_header("orders")
ORDERS = [f"{order_id},5,3,2024-01-01,card" for order_id in range(200)]


def join_lines(lines, line_end="\r\n") -> str:
    return "".join(line + line_end for line in lines)


MESSY_FEEDS = {
    "rows appended with other line ends": [
        join_lines([HEADER, *ORDERS[:100]]) + join_lines(ORDERS[100:], "\n")
    ],
    "files with different line ends": [
        join_lines([HEADER, *ORDERS[:100]], "\n"),
        join_lines([HEADER, *ORDERS[100:]]),
    ],
    "an unclosed quote": [
        join_lines([HEADER, *ORDERS[:10], '10,5,3,2024-01-01,"card', *ORDERS[11:]])
    ],
}

READERS = {
    "delivered": lambda spark, folder, feed, _: read_delivered_feed(
        spark, folder, feed
    ).rows,
    "exported": read_exported,
    "inferred": lambda spark, folder, feed, _: cast_to_feed_schema(
        read_feed_with_inferred_schema(spark, folder, feed), feed
    ),
}


def write_files(folder: Path, feed: str, bodies) -> str:
    (folder / f"{feed}.csv").mkdir(parents=True)
    for i, body in enumerate(bodies):
        (folder / f"{feed}.csv" / f"file {i}.csv").write_bytes(body.encode())
    return str(folder)


def test_exported_text_round_trips_with_spark_and_python_csv_readers(spark, output):
    rows = [(store_id, text, text) for store_id, text in enumerate(EDGE_CASE_TEXTS)]
    write_feed(
        spark.createDataFrame(rows, feed_schema("stores")).repartition(40),
        output,
        "stores",
    )
    assert_same_rows(read_exported(spark, output, "stores").collect(), rows)

    records = []
    for path in Path(output, "stores.csv").glob("part-*"):
        content = path.read_bytes()
        assert content.startswith(b"store_id,store_name,city\r\n") and content.endswith(
            b"\r\n"
        )
        with path.open(newline="", encoding="utf-8") as file:
            records += list(csv.reader(file, strict=True))[1:]
    assert_same_rows([(int(store_id), *texts) for store_id, *texts in records], rows)


def test_export_overwrites_previous_output_and_round_trips(
    spark, sample_data, awkward_data, output
):
    export_feeds(spark, sample_data(0.001), output, "/daily/")
    assert export_feeds(spark, awkward_data, output, "daily") == f"{output}/daily"
    for feed, table in FEED_TABLES.items():
        rows = query(awkward_data, f"SELECT {feed_header(feed)} FROM {table}")
        expected = [[None if value == "" else value for value in row] for row in rows]
        assert_same_rows(
            read_exported(spark, f"{output}/daily", feed).collect(), expected
        )


@pytest.mark.parametrize("reader", READERS)
def test_keep_empty_text_distinguishes_empty_string_from_null(spark, output, reader):
    rows = [(1, "", None), (2, None, ""), (3, "Centro", "Vado")]
    write_feed(
        spark.createDataFrame(rows, feed_schema("stores")),
        output,
        "stores",
        keep_empty_text=True,
    )
    assert_same_rows(READERS[reader](spark, output, "stores", "\r\n").collect(), rows)


@pytest.mark.parametrize("line_end", ["\r\n", "\n"])
@pytest.mark.parametrize("reader", READERS)
def test_single_file_feed_parses_invalid_dates_as_null(
    spark, tmp_path, line_end, reader
):
    lines = [HEADER, "1,,3,2024-02-29,café", "2,5,3,2024-02-30,", "3,5,3,soon,cash"]
    (tmp_path / "orders.csv").write_bytes(join_lines(lines, line_end).encode())
    expected = [
        (1, None, 3, date(2024, 2, 29), "café"),
        (2, 5, 3, None, None),
        (3, 5, 3, None, "cash"),
    ]
    assert_same_rows(
        READERS[reader](spark, str(tmp_path), "orders", line_end).collect(), expected
    )


@pytest.mark.parametrize("split_size", ["1k", "128m"])
@pytest.mark.parametrize("reader", ["delivered", "inferred"])
@pytest.mark.parametrize("fault", MESSY_FEEDS)
def test_malformed_feed_preserves_all_rows_at_any_split_size(
    spark, configure, tmp_path, fault, reader, split_size
):
    configure({"spark.sql.files.maxPartitionBytes": split_size})
    orders_df = READERS[reader](
        spark, write_files(tmp_path, "orders", MESSY_FEEDS[fault]), "orders", None
    )
    assert_same_rows(
        orders_df.drop("payment_method").collect(),
        [(order_id, 5, 3, day(0)) for order_id in range(200)],
    )
    assert (orders_df.rdd.getNumPartitions() > 3) == (split_size == "1k")


def test_malformed_field_nulls_only_that_field_or_rest_of_line(spark, tmp_path):
    expected_by_line = {
        ' 1 ,"5",3,2024-01-01T10:00," a,""b"" ",surplus': (1, 5, 3, day(0), 'a,"b"'),
        '2,5,"3"x,2024-01-01,card': (2, 5, None, None, None),
        '3,5"5,3,2024-01-01,card': (3, None, None, None, None),
        "4,-5,9223372036854775808,01/01/2024": (4, None, None, None, None),
        "x,5": (None, 5, None, None, None),
    }
    folder = write_files(
        tmp_path,
        "orders",
        ["\N{ZERO WIDTH NO-BREAK SPACE}" + join_lines([HEADER, "", *expected_by_line])],
    )
    assert_same_rows(
        read_delivered_feed(spark, folder, "orders").rows.collect(),
        expected_by_line.values(),
    )


@pytest.mark.parametrize("n_unclosed, error", [(1, FeedError), (2, Exception)])
def test_multiline_reader_raises_on_unclosed_quotes(spark, tmp_path, n_unclosed, error):
    lines = [HEADER, *['10,5,3,2024-01-01,"card'] * n_unclosed, *ORDERS]
    with pytest.raises(error, match="quote"):
        read_exported(
            spark, write_files(tmp_path, "orders", [join_lines(lines)]), "orders"
        ).collect()


@pytest.mark.parametrize("reader", ["delivered", "exported"])
def test_decimal_comma_is_not_parsed_as_thousands_separator(spark, tmp_path, reader):
    (tmp_path / "products.csv").write_text(
        f'{feed_header("products")}\n1,a,b,"6,5"\n2,a,b,6.5\n3,a,b,1e99\n'
    )
    prices_df = READERS[reader](spark, str(tmp_path), "products", "\n").select(
        "product_id", "list_price"
    )
    assert_same_rows(prices_df.collect(), [(1, None), (2, Decimal("6.50")), (3, None)])


def test_rejects_file_with_reordered_columns(spark, tmp_path):
    (tmp_path / "stores.csv").write_text("store_id,city,store_name\n1,Vado,Centro\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_exported(spark, str(tmp_path), "stores", "\n").collect()
    delivered = read_delivered_feed(spark, str(tmp_path), "stores")
    assert delivered.rows.isEmpty()
    assert_same_rows(
        delivered.files.drop("file").collect(), [("store_id,city,store_name", False)]
    )


def test_analytics_reports_skipped_files_and_fails_if_feed_has_no_valid_file(
    spark, shop, output, capsys
):
    shop.sale(1)
    raw_path = export_feeds(
        spark, shop.save(), output, "raw", ["order_items", "products"]
    )
    write_files(Path(raw_path), "orders", ["id,store\n1,3\n"])
    command = ["analytics", "--raw", raw_path, "--target", f"{output}/results"]
    assert cli.main(command) == 1 and not Path(output, "results").exists()
    assert "No file of the feed orders" in capsys.readouterr().err
    Path(raw_path, "orders.csv", "sound.csv").write_text(
        join_lines([HEADER, *ORDERS], "\n")
    )
    assert cli.main(command) == 0
    assert "which begins with 'id,store'" in capsys.readouterr().err


@pytest.mark.parametrize("is_mounted", [True, False])
def test_small_uploads_land_in_subfolders_and_share_read_partitions(
    spark, configure, shop, tmp_path, monkeypatch, is_mounted
):
    monkeypatch.setattr(csv_feeds, "FILES_PER_FOLDER", 50, raising=False)
    monkeypatch.setattr(csv_feeds, "FOLDERS_PER_BATCH", 3, raising=False)
    # At this partition size, Spark's default file packing would create one task per file.
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "4m",
            "fs.viewfs.mounttable.lake.link./in": tmp_path.as_uri(),
        }
    )
    bodies = [join_lines([HEADER, order]) for order in ORDERS[1:]]
    bodies += [f"{HEADER}\n{ORDERS[0]}", join_lines(["id", HEADER, "7"])]
    for body in bodies * 2:
        shop.upload("orders", body)
    raw_path = f"{tmp_path}/raw data" if is_mounted else "viewfs://lake/in/raw data"
    csv_feeds.land_uploads(
        read_table(spark, shop.save(), "feed_files"), raw_path, "orders"
    )

    landed_files = [
        path
        for path in (tmp_path / "raw data").rglob("[!._]*.txt")
        if path.stat().st_size
    ]
    assert sorted(path.read_bytes().decode() for path in landed_files) == sorted(bodies)
    assert max(Counter(path.parent for path in landed_files).values()) < 100
    assert any((tmp_path / "raw data").glob("orders.csv/*/.*.crc")) != is_mounted

    delivered = read_delivered_feed(spark, raw_path, "orders")
    assert_same_rows(
        delivered.rows.collect(),
        [(order_id, 5, 3, day(0), "card") for order_id in range(200)],
    )
    assert_same_rows(
        delivered.files.drop("file").collect(), [(HEADER, True)] * 200 + [("id", False)]
    )
    # Nine subfolders, plus one for the truncated file, are read in four batches.
    assert (
        delivered.rows.rdd.getNumPartitions()
        <= 4 * spark.sparkContext.defaultParallelism
    )


@pytest.mark.parametrize(
    "place, is_read",
    [(".", True), ("b/c", True), ("b [1]", True), ("_b", False), (".b", False)],
)
def test_nested_feed_reads_all_files_except_hidden_paths(
    spark, tmp_path, place, is_read
):
    for subfolder, order in zip(["a", place], ORDERS):
        (tmp_path / "orders.csv" / subfolder).mkdir(parents=True, exist_ok=True)
        (tmp_path / "orders.csv" / subfolder / "file.csv").write_text(
            join_lines([HEADER, order], "\n")
        )
    orders_df = read_delivered_feed(spark, str(tmp_path), "orders").rows
    assert sorted(row.order_id for row in orders_df.collect()) == (
        [0, 1] if is_read else [0]
    )


@pytest.mark.parametrize("bytes_per_task", [1_000, 1_000_000])
def test_nested_and_flat_layouts_match_at_any_file_size(
    spark, tmp_path, monkeypatch, bytes_per_task
):
    monkeypatch.setattr(csv_feeds, "TEXT_BYTES_PER_TASK", bytes_per_task)
    bom = "\N{ZERO WIDTH NO-BREAK SPACE}"
    texts = [body for bodies in MESSY_FEEDS.values() for body in bodies]
    texts += [
        "",
        bom,
        "\n",
        f"\n{HEADER}\n1",
        f"{bom}{HEADER}\r\n1,2\r3\r\r\n4,5\r",
        f"{bom}{bom}{HEADER}\n1",
    ]
    contents = {f"{i}.csv": text.encode() for i, text in enumerate(texts)}
    contents["latin.txt"] = f"{HEADER}\n1,5,3,2024-01-01,café\n2,5".encode("latin-1")
    contents["packed.csv.gz"] = gzip.compress(join_lines([HEADER, "900,5"]).encode())
    for i, (name, content) in enumerate(contents.items()):
        for folder in (
            tmp_path / "flat" / "orders.csv",
            tmp_path / "nested" / "orders.csv" / str(i),
        ):
            folder.mkdir(parents=True, exist_ok=True)
            (folder / name).write_bytes(content)
    flat, nested = (
        read_delivered_feed(spark, str(tmp_path / layout), "orders")
        for layout in ("flat", "nested")
    )
    assert_same_rows(nested.rows.collect(), flat.rows.collect())
    assert_same_rows(
        *(
            [(Path(file).name, *rest) for file, *rest in feed.files.collect()]
            for feed in (nested, flat)
        )
    )
