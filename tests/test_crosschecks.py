"""Check that queries match their reference SQL, where available, and use scalable physical plans."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from funnelyard.crosscheck import build_crosscheck_sql
from funnelyard.registry import discover_queries
from funnelyard.workspace import configured
from tests.support import (
    NO_BROADCAST_CONF,
    assert_matches_sql,
    parse_query_docs,
    get_physical_plan,
)

QUERIES = discover_queries()
QUERIES_WITH_SQL = [
    name for name, query in QUERIES.items() if build_crosscheck_sql(query)
]
UNSCALABLE_OPERATORS = ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")


class CrossCheckRunner:
    """Cross-check queries on one data directory, concurrently because its tables are too small to use all cores."""

    folder: str
    settings: dict[str, str] = {}

    @pytest.fixture(scope="class")
    @classmethod
    def checks(cls, spark, request):
        data_dir = request.getfixturevalue(cls.folder)

        def check_query(name):
            result_df = QUERIES[name](spark, data_dir)
            sql = build_crosscheck_sql(QUERIES[name])
            plan = get_physical_plan(result_df)
            assert [
                operator for operator in UNSCALABLE_OPERATORS if operator in plan
            ] == []
            assert ", ".join(result_df.columns) == parse_query_docs()[name][-1]
            arrow_table = result_df.toArrow()
            if sql:
                assert_matches_sql(arrow_table, sql, data_dir)

        selected_queries = [
            item.callspec.params["name"]
            for item in request.session.items
            if item.cls is cls
        ]
        with configured(spark, cls.settings), ThreadPoolExecutor(max_workers=4) as pool:
            yield {name: pool.submit(check_query, name) for name in selected_queries}
            pool.shutdown(cancel_futures=True)


class TestSampleTables(CrossCheckRunner):
    folder = "small_dir"

    @pytest.mark.parametrize("name", QUERIES_WITH_SQL)
    def test_query(self, checks, name):
        checks[name].result()


class TestAwkwardTablesWithoutBroadcasts(CrossCheckRunner):
    folder = "awkward_dir"
    settings = NO_BROADCAST_CONF

    @pytest.mark.parametrize("name", QUERIES_WITH_SQL)
    def test_query(self, checks, name):
        checks[name].result()


class TestEmptyTables(CrossCheckRunner):
    folder = "empty_dir"

    @pytest.mark.parametrize("name", QUERIES)
    def test_query(self, checks, name):
        checks[name].result()
