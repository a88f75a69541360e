"""Check the query plans of single-pass jobs for unnecessary joins, parsing, copies and scans."""

import pytest
from pyspark.sql import DataFrameWriter

from tallyloom.plans import fans, scoring, splits, words


@pytest.fixture
def plans_of(spark, data_root, monkeypatch):
    """Return a helper that captures the optimized plans of everything a query writes or returns."""
    dfs = []
    for name in ("save", "parquet", "text"):

        def capture_write(
            writer, *args, write=getattr(DataFrameWriter, name), **kwargs
        ):
            dfs.append(writer._df)
            write(writer, *args, **kwargs)

        monkeypatch.setattr(DataFrameWriter, name, capture_write)

    def run(query):
        dfs.append(query(spark, str(data_root / "sf0.001")))
        return [df._jdf.queryExecution().optimizedPlan().toString() for df in dfs]

    return run


@pytest.mark.parametrize("query", [splits.job_split, scoring.job_predict_test_split])
def test_ids_are_propagated_without_join_or_aggregation(plans_of, query):
    assert not any("Join" in plan or "Aggregate" in plan for plan in plans_of(query))


@pytest.mark.parametrize(
    "query", [scoring.job_predict_csv, scoring.job_predict_by_request]
)
def test_lines_are_parsed_once_and_scored_without_a_shuffle(plans_of, query):
    (parse_plan,) = (plan for plan in plans_of(query) if "_decimals" in plan)
    assert "Aggregate" not in parse_plan


def test_daily_load_scans_only_that_day(plans_of):
    first_plan, *load_plans = plans_of(words.word_count_incremental)
    assert "arrived_at" in first_plan and len(load_plans) > 2
    assert not any("arrived_at" in plan for plan in load_plans)


def test_roster_job_does_not_materialize_input_lines(plans_of):
    scans = [plan for plan in plans_of(fans.job_club_roster) if "] text" in plan]
    assert scans and all("Aggregate" in plan or "Join" in plan for plan in scans)
