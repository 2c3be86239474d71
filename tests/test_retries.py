"""Tests for tasks that fail partway through and are retried, as happens when an executor is lost."""

import pytest
from pyspark import TaskContext

from tests.comparison import assert_matches_sql
from tillbook.catalog import JOBS, equivalent_sql
from tillbook.sources.tables import CATALOG_PREFIX, SCHEMAS, read_table


@pytest.fixture
def deaths(tmp_path):
    """Create a directory in which each failed task attempt writes a marker file."""
    marker_dir = tmp_path / "deaths"
    marker_dir.mkdir()
    return marker_dir


@pytest.fixture
def flaky_data(spark, awkward_data, deaths):
    """Register the edge-case tables as views. Tasks that read order lines fail midway through their first attempt."""

    def fail_first_attempt(batches):
        task_context = TaskContext.get()
        for batch in batches:
            if task_context.attemptNumber() == 0:
                yield batch.slice(0, batch.num_rows // 2)
                (deaths / str(task_context.taskAttemptId())).touch()
                raise RuntimeError("on purpose")
            yield batch

    for name in SCHEMAS:
        df = read_table(spark, awkward_data, name)
        (
            df.mapInArrow(fail_first_attempt, df.schema)
            if name == "order_items"
            else df
        ).createGlobalTempView(name)
    yield f"{CATALOG_PREFIX}global_temp"
    for name in SCHEMAS:
        spark.catalog.dropGlobalTempView(name)


@pytest.mark.parametrize("job", ["merge_item_corrections", "ticket_percentiles"])
def test_task_retries_do_not_drop_or_duplicate_rows(
    spark, awkward_data, flaky_data, deaths, job
):
    assert_matches_sql(JOBS[job](spark, flaky_data), equivalent_sql(job), awkward_data)
    assert any(deaths.iterdir())
