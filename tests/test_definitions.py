"""Compare catalog queries with their SQL definitions on realistic, edge-case and empty loan books."""

from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pyarrow as pa
import pytest

from tenorbook.jobs.reports import REPORTS
from tenorbook.plans.catalog import QUERIES, sql_definition
from tests.comparing import assert_same_table, physical_plan, run_sql

QUERIES_WITH_SQL = [name for name in QUERIES if sql_definition(name)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if not sql_definition(name)]


class QueryResult(NamedTuple):
    table: pa.Table
    plan: str


@pytest.fixture(scope="module")
def written_plans(spark):
    """Capture the physical plan of every DataFrame written, since a job's result plan only scans its output files."""
    plans, dataframe_cls = [], type(spark.range(0))
    original_write = dataframe_cls.write.fget
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            dataframe_cls,
            "write",
            property(lambda df: plans.append(physical_plan(df)) or original_write(df)),
        )
        yield plans


@pytest.fixture(scope="module")
def outcomes(request, spark, written_plans):
    """Run the selected tests' queries concurrently, since each is too small to use all cores."""

    def run_query(name: str, data_dir: str) -> QueryResult:
        result = QUERIES[name](spark, data_dir)
        return QueryResult(plan=physical_plan(result), table=result.toArrow())

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    cases = dict.fromkeys(
        (params["name"], params["book"]) for params in selected_params
    )
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (name, book): pool.submit(run_query, name, request.getfixturevalue(book))
        for name, book in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("book", ["awkward_dir", "sample_dir", "empty_dir"])
def test_query_matches_sql_definition(request, outcomes, name, book):
    expected = run_sql(sql_definition(name), request.getfixturevalue(book))
    assert expected.num_rows > 0 or book == "empty_dir"
    assert_same_table(outcomes[name, book].result().table, expected)


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
@pytest.mark.parametrize("book", ["empty_dir"])
def test_query_handles_empty_book(outcomes, name, book):
    assert outcomes[name, book].result().table.num_rows == (
        len(REPORTS) if name == "report_run_changes" else 0
    )


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("book", ["awkward_dir"])
def test_plan_avoids_cartesian_joins_nested_loops_and_row_udfs(
    outcomes, written_plans, name, book
):
    for plan in [outcomes[name, book].result().plan, *written_plans]:
        assert not [
            node
            for node in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
            if node in plan
        ], plan
