"""Compute the outcome of every request in a table request log using set-based operations.

`POST` creates a table, `PUT` appends records, `GET` reads and `DELETE` drops. Requests are ordered
by `received_at`, then `request_id`. They are not replayed one by one: a table exists if the latest
preceding `POST` or `DELETE` was a `POST`, and its row count is a running sum since the last drop.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    create_map,
    forall,
    isnotnull,
    isnull,
    json_array_length,
    lit,
    size,
    transform,
    when,
    zeroifnull,
)

from tallyloom.functions import json
from tallyloom.functions.evaluation import prevent_inlining
from tallyloom.operators.ordered import prepare_ordered_rows
from tallyloom.sinks.parts import conform_to_schema
from tallyloom.storage import materialize
from tallyloom.tables.store import ID, IDENTIFIER_PATTERN

ORDER = ("received_at", "request_id")
OUTCOME_SCHEMA = (
    "request_id bigint, received_at timestamp, table_name string, outcome string, "
    "columns array<string>, records int, row_count bigint"
)


def _is_valid_identifier(name: Column) -> Column:
    return coalesce(name.rlike(rf"\A{IDENTIFIER_PATTERN}\z"), lit(False))


def validate_requests(requests_df: DataFrame) -> DataFrame:
    """Replace each `body` with its parsed `columns` or its `records` count, and add `is_valid`."""
    method = col("http_method")
    body = col("body")
    columns = col("columns")
    raw_columns = when(
        method == "POST", json.parse_strict_object(body, ["columns"])["columns"]
    )
    column_names = transform(col("_listed").try_cast("array<variant>"), json.as_string)
    has_valid_columns = (
        (size(columns) > 0)
        & (size(array_distinct(columns)) == size(columns))
        & forall(columns, lambda name: _is_valid_identifier(name) & (name != ID))
    )
    record_count = when(
        (method == "PUT") & json.is_records_body(body), json_array_length(body)
    )
    is_well_formed = (
        method.isin("GET", "DELETE") | isnotnull("records") | has_valid_columns
    )
    is_valid = coalesce(
        _is_valid_identifier(col("table_name")) & is_well_formed, lit(False)
    )
    return (
        requests_df.withColumn("_listed", raw_columns)
        .withColumns({"columns": column_names, "records": record_count})
        .withColumn("is_valid", prevent_inlining(is_valid))
        .drop("body", "_listed")
    )


def compute_request_outcomes(
    requests_df: DataFrame, row_counts: Mapping[str, int]
) -> DataFrame:
    """Return each request's `outcome` and its table's `row_count` immediately after it.

    `row_counts` maps each table that exists before the first request to its initial row count.
    """
    validated_df = materialize(validate_requests(requests_df), "requests")
    method = col("http_method")
    history = prepare_ordered_rows(
        validated_df.filter("is_valid"), ["table_name"], ORDER, stored=True
    ).last_value(
        {
            "last_change": when(method.isin("POST", "DELETE"), method),
            "last_drop": when(method == "DELETE", col("request_id")),
        },
        inclusive=False,
    )
    row_count_map = create_map(
        *(lit(item) for pair in row_counts.items() for item in pair)
    )
    initial_row_count = row_count_map.cast("map<string, bigint>")[col("table_name")]
    table_exists = coalesce(col("last_change") == "POST", initial_row_count.isNotNull())
    outcome = (
        when(method == "POST", when(table_exists, "exists").otherwise("created"))
        .when(~table_exists, "unknown_table")
        .when(method == "PUT", "appended")
        .when(method == "GET", "read")
        .otherwise("dropped")
    )
    outcomes_df = history.frame().withColumn("outcome", outcome)
    appended_count = when(col("outcome") == "appended", col("records"))
    running_counts = prepare_ordered_rows(
        outcomes_df, ["table_name", "last_drop"], ORDER
    ).running_sum({"added": appended_count})
    base_row_count = zeroifnull(when(isnull("last_drop"), initial_row_count))
    has_row_count = ~col("outcome").isin("unknown_table", "dropped")
    valid_df = running_counts.frame().withColumn(
        "row_count", when(has_row_count, base_row_count + col("added"))
    )
    invalid_df = validated_df.filter("NOT is_valid").withColumn(
        "outcome", lit("invalid")
    )
    return conform_to_schema(
        valid_df.unionByName(invalid_df, allowMissingColumns=True), OUTCOME_SCHEMA
    )
