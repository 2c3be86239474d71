from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, least, lit, raise_error

from tests.comparison import assert_same_rows
from tests.shop import list_data_files
from tillbook.sources.deliveries import split_deliveries
from tillbook.sources.partitioned import IdBuckets, PartitionedTable
from tillbook.sources.tables import INT, TEXT, build_schema
from tillbook.sources.targets import DatabaseTarget, TargetError, open_target
from tillbook.sources.workspace import materialize, release, get_shared_root


def test_split_deliveries_includes_each_row_once(spark):
    backlog_df = spark.range(90).select(least("id", lit(50)).alias("arrival"))
    row_counts = [
        delivery_df.count()
        for delivery_df in split_deliveries(backlog_df, "arrival", 3)
    ]
    assert len(row_counts) == 3 and sum(row_counts) == 90 and all(row_counts)


@pytest.mark.parametrize("last_id", [10**8, 10**13, 2**63 - 1])
def test_id_bucket_count_and_size_are_bounded_for_any_id_range(spark, last_id):
    ids_df = spark.range(-5, 10_001).select(
        (col("id") * (last_id // 10_000)).alias("id")
    )
    bucket_sizes = [
        size for _, size in ids_df.groupBy(IdBuckets().of("id")).count().collect()
    ]
    assert len(bucket_sizes) < 600 and max(bucket_sizes) < 0.06 * sum(bucket_sizes)


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_root_requires_checkpoint_dir_on_cluster(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(session)


def test_shared_root_falls_back_to_warehouse_dir_in_local_mode():
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    assert (
        get_shared_root(
            SimpleNamespace(
                conf={"spark.sql.warehouse.dir": "/tables/"}, sparkContext=context
            )
        )
        == "/tables"
    )


def test_release_deletes_only_scratch_tables(spark, output):
    spark.range(3).write.parquet(output)
    scratch_df = materialize(spark.range(3))
    external_df = spark.read.parquet(output)
    scratch_files = [
        Path(path.removeprefix("file://")) for path in scratch_df.inputFiles()
    ]
    release(scratch_df.filter("id > 0"), external_df)
    assert external_df.count() == 3 and all(path.exists() for path in scratch_files)
    release(scratch_df)
    assert not any(path.exists() for path in scratch_files)


@pytest.fixture
def table(spark, output):
    table = PartitionedTable(spark, output, build_schema(month=TEXT, n=INT), ["month"])
    table.replace(
        spark.createDataFrame([("2024-01", 1), ("2024-02", 2), (None, 3)], table.schema)
    )
    return table


def times_ten(rows):
    return rows.withColumn("n", col("n") * 10)


def test_rewrite_leaves_other_partitions_unchanged(table):
    january_files = list_data_files(f"{table.path}/month=2024-01")
    table.rewrite(["2024-02", None], times_ten)
    assert_same_rows(
        table.read().collect(), [("2024-01", 1), ("2024-02", 20), (None, 30)]
    )
    assert list_data_files(f"{table.path}/month=2024-01") == january_files


def test_rewrite_restores_partition_lost_in_interrupted_overwrite(table, monkeypatch):
    def crash_during_overwrite(*_):
        for path in list_data_files(f"{table.path}/month=2024-02"):
            path.unlink()
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(PartitionedTable, "_writer", crash_during_overwrite)
        table.rewrite(["2024-02"], times_ten)
    table.rewrite(["2024-01"], times_ten)
    assert_same_rows(
        table.read().collect(), [("2024-01", 10), ("2024-02", 20), (None, 3)]
    )


def test_database_password_is_required_and_hidden_from_repr(database_url, monkeypatch):
    assert "not-a-real-password" not in repr(open_target(database_url))
    monkeypatch.setenv("DB_PASSWORD", "")
    with pytest.raises(TargetError, match="DB_PASSWORD"):
        open_target(database_url)


def test_database_uses_configured_jdbc_driver(spark, database_url):
    database = open_target(
        database_url, jdbc_class="org.apache.derby.iapi.jdbc.AutoloadedDriver"
    )
    database.replace("things", spark.range(1))
    with pytest.raises(TargetError, match="no.such.Connector"):
        open_target(database_url, jdbc_class="no.such.Connector").read(spark, "things")


def test_partitioned_jdbc_read_keeps_null_and_extreme_keys(spark, database_url):
    rows = [
        (key, None if key == 0 else "Málaga")
        for key in (None, -(2**63), -1, 0, 1, 1, 2**63 - 1)
    ]
    database = open_target(database_url, max_connections=3)
    database.replace("things", spark.createDataFrame(rows, "id bigint, name string"))
    extracted_df = database.read(spark, "things", split_by="id")
    assert extracted_df.rdd.getNumPartitions() == 3
    assert_same_rows(extracted_df.collect(), rows)


def test_replace_reloads_when_task_retry_inserts_duplicates(
    spark, database_url, monkeypatch
):
    original_load = DatabaseTarget._load
    duplicate_counts = iter([2, 0])

    def load_with_duplicates(self, name, rows):
        original_load(self, name, rows.union(rows.limit(next(duplicate_counts))))

    monkeypatch.setattr(DatabaseTarget, "_load", load_with_duplicates)
    database = open_target(database_url)
    database.replace("things", spark.range(5))
    assert_same_rows(database.read(spark, "things").collect(), spark.range(5).collect())


def test_failed_query_leaves_database_table_unchanged(spark, database_url):
    database = open_target(database_url)
    database.replace("things", spark.range(5))
    with pytest.raises(Exception, match="on purpose"):
        database.replace(
            "things",
            spark.range(1).select(raise_error("on purpose").cast("int").alias("id")),
        )
    assert database.read(spark, "things").count() == 5
