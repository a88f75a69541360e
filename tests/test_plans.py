"""Compare each plan that has a SQL equivalent with that query, on tables with edge-case rows."""

import importlib
import json
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyloom import plans
from tallyloom.ml.features import FEATURES
from tallyloom.plans import leaderboards, live_boards, scoring, tables
from tests.odd_rows import write_with_edge_case_rows
from tests.support import assert_same_rows, run_sql

MODULES = [
    importlib.import_module(f"{plans.__name__}.{module_info.name}")
    for module_info in pkgutil.iter_modules(plans.__path__)
]
SQL_BY_PLAN = {
    plan: vars(module)[f"{name.upper()}_SQL"]
    for module in MODULES
    for name, plan in vars(module).items()
    if callable(plan) and f"{name.upper()}_SQL" in vars(module)
}
PARTIAL_SQL_BY_PLAN = {
    scoring.job_predict_by_request: scoring.REQUESTED_CLASSES_SQL,
    scoring.job_score_requests: scoring.ANSWERED_CLASSES_SQL,
    tables.table_read_json: tables.TABLE_RECORD_SUMMARIES_SQL,
    live_boards.team_scores_tumbling: live_boards.HOURLY_TEAM_TOTALS_SQL,
    leaderboards.job_leaderboard_finished_logs: leaderboards.FINISHED_LOG_PANES_SQL,
}


def plan_name(plan):
    return plan.__name__


@pytest.fixture(scope="module")
def data_dir(data_root, tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("tables")
    write_with_edge_case_rows(data_root / "sf0.001", tables_dir)
    return str(tables_dir)


@pytest.fixture(scope="module")
def result_of(spark, data_dir, request):
    """Run the selected plans concurrently, since each leaves most cores idle on small tables."""
    with ThreadPoolExecutor(4) as pool:
        futures = {}

        def submit_plan(plan):
            if plan not in futures:
                futures[plan] = pool.submit(lambda: plan(spark, data_dir).toArrow())
            return futures[plan]

        for item in request.session.items:
            if item.module is request.module and hasattr(item, "callspec"):
                submit_plan(item.callspec.params["plan"])
        yield lambda plan: submit_plan(plan).result()
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("plan", SQL_BY_PLAN, ids=plan_name)
def test_plan_matches_reference_sql(plan, result_of, data_dir):
    expected = run_sql(data_dir, SQL_BY_PLAN[plan])
    assert expected.num_rows > 0
    assert_same_rows(result_of(plan), expected)


@pytest.mark.parametrize("plan", PARTIAL_SQL_BY_PLAN, ids=plan_name)
def test_plan_matches_reference_sql_on_selected_columns(plan, result_of, data_dir):
    expected = run_sql(data_dir, PARTIAL_SQL_BY_PLAN[plan])
    assert expected.num_rows > 0
    assert_same_rows(result_of(plan).select(expected.column_names), expected)


def test_request_bodies_contain_all_features_in_order(result_of):
    for row in result_of(scoring.job_predict_by_request).to_pylist():
        (record,) = json.loads(row["request_body"])
        assert tuple(record) == FEATURES
        assert list(record.values()).count(None) == row["missing_features"]


def test_responses_contain_scored_features_and_predicted_class(result_of):
    for row in result_of(scoring.job_score_requests).to_pylist():
        if row["status"] != "ok":
            assert row["response"] is None
            continue
        records = json.loads(row["response"])
        assert all(tuple(record) == (*FEATURES, "class") for record in records)
        assert all(None not in record.values() for record in records)
        assert ",".join(str(record["class"]) for record in records) == row["classes"]
