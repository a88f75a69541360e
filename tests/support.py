"""Helpers for building small test inputs and comparing results."""

import json
import math
import os
import random
from collections import Counter
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

START = datetime(2025, 3, 14, 22, tzinfo=UTC)
INSTANT = pa.timestamp("us", "UTC")
LONG = pa.int64()
TEXT = pa.string()

EVENT_FIELDS = pa.schema(
    {
        "event_id": LONG,
        "user_name": TEXT,
        "team": TEXT,
        "score": LONG,
        "event_time": INSTANT,
        "arrived_at": INSTANT,
    }
)
MESSAGE_FIELDS = pa.schema(
    {"message_id": LONG, "topic": TEXT, "published_at": INSTANT, "payload": pa.binary()}
)
SCORING_REQUEST_FIELDS = pa.schema(
    {"request_id": LONG, "received_at": INSTANT, "model_name": TEXT, "body": TEXT}
)


def timestamp_at(seconds):
    """Return the timestamp `seconds` after the start of the synthetic game."""
    return START + timedelta(seconds=seconds)


def millis(seconds):
    return int(timestamp_at(seconds).timestamp() * 1000)


def arrow_table(records, schema):
    return pa.Table.from_pylist(
        [dict(zip(schema.names, record)) for record in records], schema
    )


def events(spark, records):
    return spark.createDataFrame(arrow_table(records, EVENT_FIELDS))


def to_tuples(table):
    """Return an Arrow table's rows as tuples, with all timestamps in UTC."""
    columns = [
        c.cast(INSTANT) if pa.types.is_timestamp(c.type) else c for c in table.columns
    ]
    return list(zip(*(column.to_pylist() for column in columns)))


def rows(df, *columns):
    """Collect a DataFrame as a multiset of tuples, selecting only `columns` if given."""
    return Counter(to_tuples((df.select(*columns) if columns else df).toArrow()))


def _add_input_file(input_dir, suffix, write_fn, age_days=0):
    input_dir = Path(input_dir)
    input_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(input_dir.iterdir()))
    staging_path = input_dir / "_arriving"
    write_fn(staging_path)
    os.utime(staging_path, (START.timestamp() + file_index - age_days * 86_400,) * 2)
    return staging_path.rename(input_dir / f"{file_index:04d}{suffix}")


def add_parquet_file(input_dir, records, schema):
    """Add a Parquet file with the latest modification time in the directory."""
    return _add_input_file(
        input_dir,
        ".parquet",
        lambda path: pq.write_table(arrow_table(records, schema), path),
    )


def add_text_file(input_dir, lines, age_days=0):
    """Add a text file with the latest modification time in the directory, unless backdated by `age_days`."""
    text = "".join(f"{line}\n" for line in lines)
    return _add_input_file(
        input_dir,
        ".txt",
        lambda path: path.write_text(text, encoding="utf-8"),
        age_days,
    )


def read_output_lines(output_dir):
    """Read the lines of all part files under a directory, in file path order."""
    files = sorted(Path(output_dir).rglob("part-*"))
    return [line for file in files for line in file.read_text("utf-8").split("\n")[:-1]]


def fuzz_strings(originals, count):
    """Yield the originals, then `count` copies with up to one character deleted, inserted or replaced."""
    rng = random.Random(2)
    yield from originals
    for _ in range(count):
        original = rng.choice(originals)
        pos = rng.randint(0, len(original))
        inserted = rng.choice(["", *"[]{},:\"'\\ 0-.e+\tn"])
        yield original[:pos] + inserted + original[pos + rng.randint(0, 1) :]


def strict_loads(document):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(document, parse_constant=reject_constant)
    except ValueError:
        return None


def run_sql(data_dir, statement):
    """Run a DuckDB statement over the Parquet tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables are equal, ignoring row order and using a tolerance for floats."""

    def sort_rows(table):
        def sort_key(row):
            return [f"{v + 0.0:.6g}" if isinstance(v, float) else repr(v) for v in row]

        return sorted(to_tuples(table), key=sort_key)

    def values_match(left, right):
        if isinstance(left, float) and isinstance(right, float):
            both_nan = math.isnan(left) and math.isnan(right)
            return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
        return type(left) is type(right) and left == right

    assert actual.column_names == expected.column_names
    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        assert all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert actual.num_rows == expected.num_rows
