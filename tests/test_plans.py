"""Check plans against their reference SQL, and run them on typical, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallylog.cli.batch import PLANS
from tallylog.operators import skew
from tallylog.plans.definitions import defined_plans, sql_for
from tests.compare import assert_same_rows, run_sql
from tests.odd_data import write_dataset, write_edge_case_dataset

PLANS_WITHOUT_SQL = sorted(set(PLANS) - set(defined_plans()))


def run_selected_plans(request, spark, data_dir):
    """Run the plans for a class's selected tests and return (columns, rows) futures by name.

    Plans run concurrently because a single plan leaves most cores idle on tables this small.
    """

    def run_plan(name):
        result_df = PLANS[name](spark, data_dir)
        return result_df.columns, result_df.collect()

    tests = [test for test in request.session.items if test.cls is request.cls]
    plan_names = [test.callspec.params["name"] for test in tests]
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_plan, name) for name in plan_names}


def assert_matches_reference(results, data_dir, name):
    columns, rows = results[name].result()
    expected_columns, expected_rows = run_sql(data_dir, sql_for(name))
    assert columns == expected_columns
    assert_same_rows(rows, expected_rows)


class TestOnOrdinaryTables:
    @pytest.fixture(scope="class")
    @staticmethod
    def results(request, spark, small_data):
        return run_selected_plans(request, spark, small_data)

    @pytest.mark.parametrize("name", defined_plans())
    def test_plan_matches_reference_sql(self, results, small_data, name):
        assert_matches_reference(results, small_data, name)


class TestOnOddRows:
    @pytest.fixture(scope="class")
    @staticmethod
    def odd_data(spark, tmp_path_factory):
        return write_edge_case_dataset(spark, tmp_path_factory.mktemp("odd"))

    @pytest.fixture(scope="class")
    @staticmethod
    def results(request, spark, odd_data):
        # Disable broadcast joins and sample every row so skewed keys are split as in large tables.
        session = spark.newSession()
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(skew, "PROBE_FRACTION", 1.0)
            return run_selected_plans(request, session, odd_data)

    @pytest.mark.parametrize("name", defined_plans())
    def test_plan_matches_reference_sql(self, results, odd_data, name):
        assert_matches_reference(results, odd_data, name)

    @pytest.mark.parametrize("name", PLANS_WITHOUT_SQL)
    def test_plan_without_sql_returns_rows(self, results, name):
        _, rows = results[name].result()
        assert rows


class TestOnEmptyTables:
    @pytest.fixture(scope="class")
    @staticmethod
    def results(request, spark, tmp_path_factory):
        empty_data_dir = write_dataset(spark, tmp_path_factory.mktemp("empty"), {})
        return run_selected_plans(request, spark, empty_data_dir)

    @pytest.mark.parametrize("name", PLANS)
    def test_plan_handles_empty_input(self, results, name):
        _, rows = results[name].result()
        assert len(rows) == {"traffic_forecast": 24, "live_clock_refresh": 5}.get(
            name, 0
        )
