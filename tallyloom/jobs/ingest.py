"""Ingest raw lines into typed tables and quarantine the rejected lines.

Each job parses its input once and writes one Parquet dataset partitioned by `outcome`. The
`outcome=accepted` partition holds the valid rows, and `outcome=rejected` holds the quarantined
rows, which retain their raw `line`.
"""

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if, when

from tallyloom.jobs.common import Lines, Report
from tallyloom.ml.features import parse_labelled_lines
from tallyloom.operators.ingest import (
    OK,
    UNLABELLED,
    parse_activity_lines,
    parse_game_lines,
)
from tallyloom.sinks.files import write_partitioned
from tallyloom.sources.files import read_records


def _write_parsed_rows(
    spark: SparkSession, parsed: DataFrame, good_outcome: Column, output: str
) -> Report:
    is_rejected = col("outcome") == "rejected"
    classified_df = parsed.withColumn(
        "outcome", good_outcome.otherwise("rejected")
    ).withColumn("line", when(is_rejected, col("line")))
    error_observation = Observation()
    observed_df = classified_df.observe(
        error_observation, count_if(is_rejected).alias("num_parse_errors")
    )
    write_partitioned(observed_df, "outcome", output, "parquet")
    written_df = read_records(spark, output, classified_df.schema, "parquet")
    outputs = {
        "all": written_df,
        "accepted": written_df.filter(col("outcome") == "accepted").drop(
            "outcome", "line"
        ),
        "rejected": written_df.filter(is_rejected).drop("outcome"),
    }
    return Report(outputs, error_observation.get)


def ingest_game_lines(spark: SparkSession, lines: Lines, output: str) -> Report:
    """Parse game log lines into events and quarantine invalid lines with their rejection reason."""
    return _write_parsed_rows(
        spark, parse_game_lines(lines), when(col("status") == OK, "accepted"), output
    )


def ingest_activity_lines(spark: SparkSession, lines: Lines, output: str) -> Report:
    """Parse JSON sensor lines into readings.

    Unlabelled readings are written to a separate partition and do not count as parse errors.
    """
    status = col("status")
    outcome = when(status == OK, "accepted").when(status == UNLABELLED, UNLABELLED)
    return _write_parsed_rows(spark, parse_activity_lines(lines), outcome, output)


def ingest_patient_lines(spark: SparkSession, lines: Lines, output: str) -> Report:
    """Parse headerless CSV lines into nine numeric fields and quarantine lines with invalid values."""
    outcome = when(col("bad_fields") == 0, "accepted")
    return _write_parsed_rows(spark, parse_labelled_lines(lines), outcome, output)
