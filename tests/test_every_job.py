"""Check that every job matches its equivalent SQL and has a scalable plan on sample, edge-case and empty tables."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparison import assert_matches_sql, physical_plan
from tests.shop import ShopBuilder
from tillbook.catalog import JOBS, equivalent_sql

NON_SCALABLE_PLAN_PATTERN = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InPandas"
)


@pytest.fixture(scope="module")
def folders(sample_data, awkward_data, tmp_path_factory):
    empty_data = ShopBuilder(tmp_path_factory.mktemp("empty")).save()
    return {"sample": sample_data(0.001), "awkward": awkward_data, "empty": empty_data}


@pytest.fixture(scope="module")
def runs(request, spark, folders):
    """Run the selected jobs in a thread pool, since query planning dominates runtime on tables this small."""

    def run_job(job, tables):
        result_df = JOBS[job](spark, folders[tables])
        return result_df, result_df.collect()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "runs" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["job"], case["tables"]): pool.submit(run_job, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("job", JOBS)
def test_job_matches_sql_and_has_scalable_plan(runs, folders, job, tables):
    result_df, rows = runs[job, tables].result()

    assert not NON_SCALABLE_PLAN_PATTERN.search(physical_plan(result_df))
    assert rows or tables != "awkward"
    if sql := equivalent_sql(job):
        assert_matches_sql(result_df, sql, folders[tables], rows)
