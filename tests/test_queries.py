"""Compare every named query with its reference SQL on the supplied, edge-case and empty datasets."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from stockstrata.queries.index import discover_queries, get_reference_sql
from tests.comparison import assert_matches_sql
from tests.plan_rules import assert_scalable, only_scalable_writes

QUERIES = discover_queries()
WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]
PREDICTION_COLUMNS = (
    "predicted_category",
    "predicted_price",
    "risk",
    "forecast_units",
    "segment",
)
IGNORED_COLUMNS = ("alert_time", "subject", "payload", *PREDICTION_COLUMNS)


def check(spark, name, data_dir):
    query = QUERIES[name]
    result_df = query(spark, data_dir)
    assert_scalable(result_df)
    if name in WITH_SQL:
        assert_matches_sql(
            result_df, get_reference_sql(query), data_dir, IGNORED_COLUMNS
        )
    else:
        assert result_df.collect() == []


@pytest.fixture(scope="module")
def outcomes() -> dict[str, Future]:
    return {}


@pytest.fixture
def check_on(spark, request, outcomes):
    """Check the test's query. One small query leaves most cores idle, so the first case runs all selected cases in parallel."""

    def run_check(data_dir: str) -> None:
        if request.node.name not in outcomes:
            cases = [
                item
                for item in request.session.items
                if item.function is request.function
            ]
            with only_scalable_writes(), ThreadPoolExecutor(4) as pool:
                for case in cases:
                    outcomes[case.name] = pool.submit(
                        check, spark, case.callspec.params["name"], data_dir
                    )
        outcomes[request.node.name].result()

    return run_check


@pytest.mark.parametrize("name", WITH_SQL)
def test_supplied_tables(check_on, data_root, name):
    check_on(str(data_root / "sf0.01"))


@pytest.mark.parametrize("name", WITH_SQL)
def test_edge_case_tables_with_large_scale_plans(
    check_on, awkward_dir, as_at_scale, name
):
    check_on(awkward_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables(check_on, empty_dir, name):
    check_on(empty_dir)
