"""Parse raw lines and messages into typed rows.

The parsers preserve every input row and column and add a `status`, so that a job can route
rejected rows, with their raw text and rejection reason, separately from valid ones.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    get,
    posexplode,
    size,
    struct,
    timestamp_millis,
    when,
)

from tallyloom.functions import json
from tallyloom.functions.csv import csv_fields, find_header_index
from tallyloom.functions.evaluation import prevent_inlining_all
from tallyloom.functions.numbers import (
    finite_or_null,
    is_blank,
    null_count,
    parse_decimal,
    parse_integer,
)
from tallyloom.functions.text import message_text
from tallyloom.functions.times import from_epoch_nanos
from tallyloom.storage import materialize_lookup_table

OK = "ok"
UNLABELLED = "unlabelled"
UNDECODABLE = "undecodable"

# The last millisecond of the year 9999.
MAX_EPOCH_MILLIS = 253_402_300_799_999

# Sensor JSON keys, the output columns for string fields, and the sentinel for a missing activity.
ACTIVITY_FIELD_MAPPING = {
    "Device": "device",
    "User": "user_name",
    "Model": "device_model",
    "gt": "activity",
}
TIME_KEY = "Creation_Time"
MOTION_AXES = ("x", "y", "z")
NO_ACTIVITY = "null"

_REQUIRED_KEYS = (*ACTIVITY_FIELD_MAPPING, TIME_KEY)
_FAST_PATH_SCHEMA = ", ".join(
    [
        *(f"`{key}` string" for key in _REQUIRED_KEYS),
        *(f"{axis} double" for axis in MOTION_AXES),
    ]
)


def is_rejected() -> Column:
    """Return whether a row failed to parse. Unlabelled readings are not rejected."""
    return ~col("status").isin(OK, UNLABELLED)


def accepted(parsed: DataFrame) -> DataFrame:
    """Return the rows with status `ok`: valid game events or valid, labelled sensor readings."""
    return parsed.filter(col("status") == OK)


def filter_valid(parsed: DataFrame) -> DataFrame:
    """Return the successfully parsed rows, including unlabelled readings."""
    return parsed.filter(~is_rejected())


def rejected(parsed: DataFrame, raw_columns: Sequence[str]) -> DataFrame:
    """Return the raw columns and rejection `reason` of the rows that failed to parse."""
    return parsed.filter(is_rejected()).select(
        *raw_columns, col("status").alias("reason")
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode topic messages into the log line columns `line`, `line_id` and `arrived_at`."""
    return messages.withColumns(
        {
            "line": message_text(col("payload")),
            "line_id": col("message_id"),
            "arrived_at": col("published_at"),
        }
    )


def score_field(fields: Column) -> Column:
    """Parse the score from a game line's fields."""
    return parse_integer(get(fields, 2))


def millis_field(fields: Column) -> Column:
    """Parse the event time, in epoch milliseconds, from a game line's fields."""
    return parse_integer(get(fields, 3))


def parse_game_lines(
    lines: DataFrame,
    parse_score: Callable[[Column], Column] = score_field,
    parse_millis: Callable[[Column], Column] = millis_field,
) -> DataFrame:
    """Parse `line` as `user,team,score,epoch milliseconds`, ignoring extra fields.

    Adds `status` (`ok`, `undecodable`, `short`, `bad_score` or `bad_time`) and, for `ok` rows,
    `user_name`, `team`, `score` and `event_time`. Names may be empty.
    """
    fields = col("_fields")
    score = col("_score")
    millis = col("_millis")
    in_range = millis.between(0, MAX_EPOCH_MILLIS)
    status = (
        when(fields.isNull(), UNDECODABLE)
        .when(size(fields) < 4, "short")
        .when(score.isNull(), "bad_score")
        .when(in_range, OK)
        .otherwise("bad_time")
    )
    event_cols = {
        "user_name": get(fields, 0),
        "team": get(fields, 1),
        "score": score,
        "event_time": timestamp_millis(when(in_range, millis)),
    }
    return (
        lines.withColumn("_fields", csv_fields(col("line")))
        .withColumns({"_score": parse_score(fields), "_millis": parse_millis(fields)})
        .select(*lines.columns, prevent_inlining_all(status=status, **event_cols))
        .withColumns(
            {name: when(col("status") == OK, col(name)) for name in event_cols}
        )
    )


def _parse_flat_reading(json_obj: Column) -> Column:
    """Parse a reading from a flat object; null unless all text fields are unambiguous strings."""
    mapping = ACTIVITY_FIELD_MAPPING.items()
    reading = struct(
        *(json_obj[key].alias(name) for key, name in mapping),
        parse_integer(json_obj[TIME_KEY]).alias("nanos"),
        *(json_obj[axis].alias(axis) for axis in MOTION_AXES),
    )
    return when(
        reduce(and_, (json.is_unambiguous_string(json_obj[key]) for key, _ in mapping)),
        reading,
    )


def _parse_variant_reading(json_obj: Column) -> Column:
    """Parse a reading from an object's variant fields; values of the wrong type become null."""
    return struct(
        *(
            json.as_string(json_obj[key]).alias(name)
            for key, name in ACTIVITY_FIELD_MAPPING.items()
        ),
        json.as_integer(json_obj[TIME_KEY]).alias("nanos"),
        *(json.as_number(json_obj[axis]).alias(axis) for axis in MOTION_AXES),
    )


def parse_activity_lines(lines: DataFrame) -> DataFrame:
    """Parse `line` as one JSON sensor reading, ignoring unknown keys.

    Adds `status` (`ok`, `unlabelled`, `undecodable`, `bad_json`, `missing_key` or `bad_value`)
    and, for the first two, `device`, `user_name`, `device_model`, `activity`, `event_time` and
    the motion values `x`, `y` and `z`, which are null when not numeric.

    A fast path handles nearly every line. Only the remainder fall back to the strict parser.
    """
    line = col("line")
    strict_obj = col("_exact")
    value = col("_value")
    needs_fallback = expr("_value.nanos IS NULL OR _value.nanos < 0")
    has_valid_values = expr(
        "_value.user_name IS NOT NULL AND _value.activity IS NOT NULL AND _value.nanos >= 0"
        " AND (_value.device IS NOT NULL OR is_variant_null(_exact.Device))"
        " AND (_value.device_model IS NOT NULL OR is_variant_null(_exact.Model))"
    )
    status = (
        when(
            has_valid_values,
            when(value.activity == NO_ACTIVITY, UNLABELLED).otherwise(OK),
        )
        .when(line.isNull(), UNDECODABLE)
        .when(strict_obj.isNull(), "bad_json")
        .when(
            reduce(or_, (strict_obj[key].isNull() for key in _REQUIRED_KEYS)),
            "missing_key",
        )
        .otherwise("bad_value")
    )
    strict_parse_expr = json.parse_strict_object(line, _REQUIRED_KEYS + MOTION_AXES)
    return (
        lines.withColumn("_quick", json.parse_flat_object(line, _FAST_PATH_SCHEMA))
        .withColumn("_value", _parse_flat_reading(col("_quick")))
        .withColumn("_exact", when(needs_fallback, strict_parse_expr))
        .withColumn(
            "_value",
            when(needs_fallback, _parse_variant_reading(strict_obj)).otherwise(value),
        )
        .select(*lines.columns, prevent_inlining_all(status=status, _value=value))
        .withColumn("_value", when(~is_rejected(), value))
        .select(
            *lines.columns,
            "status",
            *(f"_value.{name}" for name in ACTIVITY_FIELD_MAPPING.values()),
            from_epoch_nanos(value.nanos).alias("event_time"),
            *(finite_or_null(value[axis]).alias(axis) for axis in MOTION_AXES),
        )
    )


def parse_numeric_lines(lines: DataFrame, names: Sequence[str]) -> DataFrame:
    """Parse the leading CSV fields of `line` into the numeric columns `names`, null if invalid.

    `missing_fields` counts absent or blank fields, and `bad_fields` other non-numeric ones.
    """
    # Run the conversions in a separate projection. Inside the generator they would produce a single
    # generated method that is too large for the JVM to compile.
    decimals = array(
        *(parse_decimal(get("_fields", index)) for index in range(len(names)))
    )
    missing_count = len(names) - size(
        F.filter("_fields", lambda field: ~is_blank(field))
    )
    numbers = {
        name: finite_or_null(get("_decimals", index))
        for index, name in enumerate(names)
    }
    return (
        lines.withColumn("_fields", F.slice(csv_fields(col("line")), 1, len(names)))
        .withColumns({"_decimals": decimals, "_missing": missing_count})
        .select(
            *lines.columns,
            prevent_inlining_all(**numbers, missing_fields=col("_missing")),
        )
        .withColumn("bad_fields", null_count(names) - col("missing_fields"))
    )


def header_positions(
    headers: DataFrame, names: Sequence[str], file_col: str
) -> DataFrame:
    """Build a lookup table with the index of each named column in each file's header `line`."""
    positions = (
        find_header_index(col("_fields"), name).alias(f"_at_{name}") for name in names
    )
    fields = headers.withColumn("_fields", csv_fields(col("line")))
    return materialize_lookup_table(fields.select(file_col, *positions), "headers")


def extract_named_fields(names: Sequence[str]) -> list[Column]:
    """Extract named columns from the `_fields` array of rows joined to `header_positions`."""
    return [get("_fields", f"_at_{name}").alias(name) for name in names]


def parse_fields_by_header(
    numbered_lines: DataFrame, names: Sequence[str], file_col: str
) -> DataFrame:
    """Parse the string columns `names`, resolving their positions from each file's header.

    Expects `file_col`, `line_no` and `line`, where line 1 is the header, and skips empty lines.
    A column is null if it is missing from the header or the line has too few fields.
    """
    positions = header_positions(
        numbered_lines.filter(col("line_no") == 1), names, file_col
    )
    return (
        numbered_lines.filter((col("line_no") != 1) & (col("line") != ""))
        .join(positions, file_col, "left")
        .withColumn("_fields", csv_fields(col("line")))
        .select(file_col, "line_no", *extract_named_fields(names))
    )


def explode_records(requests: DataFrame, names: Sequence[str]) -> DataFrame:
    """Explode `body` into one row per record, with a 1-based `record_no` and `names` as numbers.

    Other request columns are preserved. A body that is not in records format produces no rows.
    """
    passthrough_cols = [name for name in requests.columns if name != "body"]
    records = posexplode(json.parse_records(col("body"), names)).alias(
        "_index", "_record"
    )
    return requests.select(*passthrough_cols, records).select(
        *passthrough_cols, (col("_index") + 1).alias("record_no"), "_record.*"
    )


def compute_delivery_metrics(parsed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count total, accepted, unparsable and undecodable deliveries per key."""
    is_undecodable = col("status") == UNDECODABLE
    return parsed.groupBy(*keys).agg(
        count("*").alias("deliveries"),
        count_if(~is_rejected()).alias("accepted"),
        count_if(is_rejected() & ~is_undecodable).alias("num_parse_errors"),
        count_if(is_undecodable).alias("undecodable"),
    )
