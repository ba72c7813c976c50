"""Check that every query with a SQL definition returns the same result as that SQL."""

import pytest

from recoup import catalog
from recoup.definitions import build_sql_definition, has_definition
from tests.support.compare import assert_matches_sql
from tests.support.together import run_checks_concurrently

QUERIES = catalog.queries()
QUERIES_WITH_SQL_DEFINITION = [name for name in QUERIES if has_definition(name)]


@pytest.fixture(scope="module")
def comparisons(request, spark, spark_at_scale, given_dir, messy_dir, empty_dir):
    portfolios = {
        "given": (spark, given_dir),
        "messy": (spark_at_scale, messy_dir),
        "empty": (spark, empty_dir),
    }

    def compare_with_sql(name: str, portfolio: str) -> None:
        session, data_dir = portfolios[portfolio]
        assert_matches_sql(
            QUERIES[name](session, data_dir), build_sql_definition(name), data_dir
        )

    return run_checks_concurrently(request, compare_with_sql)


@pytest.mark.parametrize("portfolio", ["given", "messy", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL_DEFINITION)
def test_query_matches_sql_definition(request, comparisons, name, portfolio):
    comparisons[request.node.name].result()


@pytest.fixture(scope="module")
def trial_runs(request, spark_at_scale, messy_dir, empty_dir):
    def run_smoke_test(name: str) -> None:
        messy_result = QUERIES[name](spark_at_scale, messy_dir)
        empty_input_result = QUERIES[name](spark_at_scale, empty_dir)
        assert empty_input_result.dtypes == messy_result.dtypes
        assert len(empty_input_result.collect()) <= len(messy_result.collect()) > 0

    return run_checks_concurrently(request, run_smoke_test)


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - QUERIES_WITH_SQL_DEFINITION))
def test_query_without_sql_definition_has_stable_schema(request, trial_runs, name):
    trial_runs[request.node.name].result()
