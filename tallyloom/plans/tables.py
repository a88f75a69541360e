"""Training tables built by replaying the `table_requests` log."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_join,
    count,
    from_json,
    json_object_keys,
    lit,
    map_values,
    size,
)

from tallyloom.jobs.tables import apply_table_requests, export_table
from tallyloom.ml.features import LABELLED_COLUMNS
from tallyloom.plans import sql
from tallyloom.plans.common import (
    create_scratch_database,
    scratch_path,
    unique_database_name,
)
from tallyloom.session import create_empty_df, run_concurrently, repartition_if_needed
from tallyloom.sources.tables import read_table
from tallyloom.tables.store import ID, ORIGIN_COLUMNS, TrainingTables

_REPLAY_CTES = f"""
checked AS (
    SELECT request_id, received_at, http_method, table_name,
        CASE WHEN http_method = 'PUT' THEN {sql.records("body")} END AS records,
        CASE WHEN http_method = 'POST' THEN {sql.strict_json("body")} END AS doc,
        json_extract_string(doc, '$.columns[*]') AS names,
        regexp_full_match(table_name, '[a-z][a-z0-9_]*') AND (
            http_method IN ('GET', 'DELETE') OR records IS NOT NULL OR (
                list_distinct(json_type(doc, '$.columns[*]')) = ['VARCHAR'] AND len(names) = len([
                    n FOR n IN list_distinct(names)
                    IF regexp_full_match(n, '[a-z][a-z0-9_]*') AND n != 'id']))) AS is_valid
    FROM table_requests),
lives AS (
    SELECT *, count(*) FILTER (http_method = 'DELETE') OVER (
        PARTITION BY table_name ORDER BY received_at DESC, request_id DESC) AS drops_ahead
    FROM checked WHERE is_valid),
posts AS (
    SELECT *, count(*) FILTER (http_method = 'POST') OVER (
        PARTITION BY table_name, drops_ahead ORDER BY received_at, request_id) AS posts
    FROM lives),
replayed AS (
    SELECT *, first(names) OVER life AS table_columns,
        coalesce(sum(len(records)) OVER life, 0)::BIGINT AS size
    FROM posts WHERE posts > 0
    WINDOW life AS (PARTITION BY table_name, drops_ahead ORDER BY received_at, request_id)),
stored AS (
    SELECT *, earlier + record_no AS id FROM (
        SELECT table_name, table_columns, request_id, size - len(records) AS earlier,
            unnest(records) AS record, generate_subscripts(records, 1)::INT AS record_no
        FROM replayed WHERE drops_ahead = 0))"""


def replay_requests(
    spark: SparkSession, requests: DataFrame
) -> tuple[TrainingTables, DataFrame]:
    """Apply requests to a new scratch database and return its tables and the request outcomes."""
    database = unique_database_name()
    report = apply_table_requests(
        spark, repartition_if_needed(requests), database, scratch_path(spark, "data")
    )
    return TrainingTables(spark, database), report["outcomes"]


def _replay(spark: SparkSession, data_dir: str) -> tuple[TrainingTables, DataFrame]:
    return replay_requests(spark, read_table(spark, data_dir, "table_requests"))


def job_training_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's outcome and the table's row count immediately after it."""
    _, outcomes = _replay(spark, data_dir)
    return outcomes.select("request_id", "outcome", "row_count")


JOB_TRAINING_TABLES_SQL = f"""
WITH {_REPLAY_CTES}
SELECT request_id,
    CASE WHEN c.is_valid IS NOT TRUE THEN 'invalid'
        WHEN posts IS NULL THEN 'unknown_table'
        WHEN c.http_method = 'POST' THEN if(posts = 1, 'created', 'exists')
        WHEN c.http_method = 'PUT' THEN 'appended'
        WHEN c.http_method = 'GET' THEN 'read'
        ELSE 'dropped' END AS outcome,
    CASE WHEN outcome != 'dropped' THEN size END AS row_count
FROM checked c LEFT JOIN replayed USING (request_id)"""


def table_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored row's ID with its source request ID and record number."""
    tables, _ = _replay(spark, data_dir)
    id_dfs = (
        tables.read_with_ids(name).select(lit(name), ID, *ORIGIN_COLUMNS)
        for name in tables.names()
    )
    empty_df = create_empty_df(
        spark, "table_name string, id bigint, request_id bigint, record_no int"
    )
    return reduce(DataFrame.union, id_dfs, empty_df)


TABLE_ROW_IDS_SQL = (
    f"WITH {_REPLAY_CTES} SELECT table_name, id, request_id, record_no FROM stored"
)


def table_read_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export stored rows as JSON and return each record with its keys, non-null count and value sum."""
    tables, _ = _replay(spark, data_dir)
    export_dir = scratch_path(spark, "export")
    non_null_values = array_compact(
        map_values(from_json("_record", "map<string, double>"))
    )

    def export_and_summarize(name: str) -> DataFrame:
        return export_table(spark, tables.database, name, f"{export_dir}/{name}")[
            "rows"
        ].select(
            lit(name),
            ID,
            "_record",
            array_join(json_object_keys("_record"), ","),
            size(non_null_values),
            aggregate(non_null_values, lit(0.0), lambda total, value: total + value),
        )

    exported_dfs = run_concurrently(
        spark, *(partial(export_and_summarize, name) for name in tables.names())
    )
    schema = (
        "table_name string, row_no bigint, record string, key_list string, filled_values int, "
        "value_sum double"
    )
    return reduce(DataFrame.union, exported_dfs, create_empty_df(spark, schema))


# JSON number formatting differs between engines, so the `record` column is omitted.
TABLE_RECORD_SUMMARIES_SQL = f"""
WITH {_REPLAY_CTES}
SELECT table_name, id AS row_no, array_to_string(table_columns, ',') AS key_list,
    list_count(cells)::INT AS filled_values, coalesce(list_sum(cells), 0) AS value_sum
FROM (SELECT *, [(record ->> name)::DOUBLE FOR name IN table_columns] AS cells FROM stored)"""


def table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append patient records to a new training table in `record_id` order and return its rows."""
    tables = TrainingTables(spark, create_scratch_database(spark))
    tables.create("patients", LABELLED_COLUMNS)
    tables.append(
        "patients", read_table(spark, data_dir, "patient_records"), order=["record_id"]
    )
    return tables.read_with_ids("patients").drop(*ORIGIN_COLUMNS)


TABLE_APPEND_SQL = f"""
SELECT row_number() OVER (ORDER BY record_id) AS id, {sql.FEATURE_LIST}, class_label
FROM patient_records"""


def table_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tables that exist after replaying the log, with their columns and row counts."""
    tables, _ = _replay(spark, data_dir)
    entries = (
        tables.read(name).agg(
            lit(name), lit(",".join(tables.columns(name))), count("*")
        )
        for name in tables.names()
    )
    empty_df = create_empty_df(
        spark, "table_name string, column_list string, row_count bigint"
    )
    return reduce(DataFrame.union, entries, empty_df)


TABLE_CATALOG_SQL = f"""
WITH {_REPLAY_CTES}
SELECT table_name, array_to_string(table_columns, ',') AS column_list, max(size) AS row_count
FROM replayed WHERE drops_ahead = 0 GROUP BY ALL"""
