"""Reporting jobs over stored tables."""

import importlib
from typing import Literal

from pyspark.sql import SparkSession

from tallyloom.jobs.common import Report, Table, write_and_read_back
from tallyloom.operators.rollups import build_player_sketches, estimate_distinct_players
from tallyloom.sinks.files import write_records


def sketch_players(spark: SparkSession, events: Table, output: str) -> Report:
    """Write hourly player sketches per team, and merge them to estimate distinct player counts."""
    sketches = write_and_read_back(build_player_sketches(events), output, "parquet")
    return Report(
        {"sketches": sketches, "players": estimate_distinct_players(sketches)}
    )


def run_query(
    spark: SparkSession,
    query: str,
    data_dir: str,
    output: str,
    file_format: Literal["parquet", "json", "csv"] = "parquet",
) -> Report:
    """Run a query from `tallyloom.plans`, such as `standings.user_ranking`, and write the result."""
    module_name, _, function_name = query.rpartition(".")
    query_fn = getattr(
        importlib.import_module(f"tallyloom.plans.{module_name}"), function_name
    )
    return Report(
        figures={"rows": write_records(query_fn(spark, data_dir), output, file_format)}
    )
