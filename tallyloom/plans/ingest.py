"""Queries that parse raw lines and request bodies into typed rows."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.jobs import ingest as jobs
from tallyloom.ml.features import FEATURES, LABELLED_COLUMNS
from tallyloom.operators.ingest import explode_records
from tallyloom.plans import sql
from tallyloom.plans.common import scratch_path
from tallyloom.session import repartition_if_needed
from tallyloom.sources.tables import read_table

_EVENT_COLUMNS = ("user_name", "team", "score", "event_time")
_READING_COLUMNS = ("device", "user_name", "device_model", "activity", "event_time")


def _read_lines(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return repartition_if_needed(
        read_table(spark, data_dir, table).select("line_id", "line")
    )


def _conditional_columns_sql(condition: str, columns: tuple[str, ...]) -> str:
    return ", ".join(
        f"CASE WHEN {condition} THEN {name} END AS {name}" for name in columns
    )


def game_event_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse game log lines into typed events, with a rejection reason for each invalid line."""
    lines = _read_lines(spark, data_dir, "game_lines")
    report = jobs.ingest_game_lines(spark, lines, scratch_path(spark, "events"))
    return report["all"].select("line_id", "status", *_EVENT_COLUMNS)


GAME_EVENT_INGEST_SQL = f"""
SELECT line_id, status, {_conditional_columns_sql("status = 'ok'", _EVENT_COLUMNS)} FROM {sql.parsed_games("game_lines")}"""


def activity_event_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse sensor lines into typed readings, with a rejection reason for each invalid line."""
    lines = _read_lines(spark, data_dir, "activity_lines")
    report = jobs.ingest_activity_lines(spark, lines, scratch_path(spark, "readings"))
    return report["all"].select("line_id", "status", *_READING_COLUMNS)


ACTIVITY_EVENT_INGEST_SQL = f"""
SELECT line_id, status, {_conditional_columns_sql("status IN ('ok', 'unlabelled')", _READING_COLUMNS)}
FROM {sql.parsed_readings("activity_lines")}"""


def csv_lines_to_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each patient line into nine numeric columns, counting missing and non-numeric fields."""
    lines = _read_lines(spark, data_dir, "patient_lines")
    report = jobs.ingest_patient_lines(spark, lines, scratch_path(spark, "rows"))
    return report["all"].select(
        "line_id", *LABELLED_COLUMNS, "missing_fields", "bad_fields"
    )


CSV_LINES_TO_ROWS_SQL = f"""
SELECT line_id, {sql.FEATURE_LIST}, class_label, missing_fields, bad_fields
FROM {sql.numeric_lines("patient_lines", LABELLED_COLUMNS)}"""


def json_records_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate scoring requests and explode their JSON bodies into one typed row per record."""
    requests = read_table(spark, data_dir, "scoring_requests").select(
        "request_id", "body"
    )
    return explode_records(requests.distinct(), FEATURES)


JSON_RECORDS_SCAN_SQL = f"""
SELECT request_id, record_no, {sql.FEATURE_LIST} FROM {sql.REQUEST_RECORDS}"""
