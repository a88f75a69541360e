"""Input types, result types and helpers shared by the jobs."""

from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import Annotated, Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from tallyloom.operators.ingest import OK, accepted, is_rejected, rejected
from tallyloom.sinks.files import write_records
from tallyloom.sinks.parts import Part, PartFolder
from tallyloom.sources.files import (
    Paths,
    read_lines,
    read_numbered_lines,
    read_parquet,
    read_records,
)
from tallyloom.streaming.gates import StreamRowFlagger
from tallyloom.streaming.runner import StreamingJob

# DataFrame parameter types, annotated with the reader the CLI uses to load them from paths.
Lines = Annotated[DataFrame, read_lines]
LinesOrPaths = Annotated[DataFrame | Paths, read_lines]
NumberedLines = Annotated[DataFrame, read_numbered_lines]
Table = Annotated[DataFrame, read_parquet]

RAW_LINE_COLUMNS = ("arrived_at", "delivered_by", "line")
RAW_MESSAGE_COLUMNS = ("topic", "message_id", "published_at", "payload")


@dataclass(frozen=True)
class Report:
    """A completed job's named outputs and metrics, such as the number of rejected lines."""

    outputs: dict[str, DataFrame] = field(default_factory=dict)
    figures: dict[str, Any] = field(default_factory=dict)

    def __getitem__(self, name: str) -> DataFrame:
        return self.outputs[name]


def resolve_lines(spark: SparkSession, source: LinesOrPaths) -> DataFrame:
    """Read lines from paths, or return a DataFrame unchanged, including any ID columns."""
    return source if isinstance(source, DataFrame) else read_lines(spark, source)


def write_and_read_back(
    df: DataFrame, path: str, file_format: str = "json"
) -> DataFrame:
    """Write `df` to `path` and return a DataFrame that reads the written files."""
    write_records(df, path, file_format)
    return read_records(df.sparkSession, path, df.schema, file_format)


def get_late_events_path(base_path: str) -> str:
    """Return the path for a job's flagged rows, a hidden subdirectory of another output."""
    return f"{base_path}/_late/rows"


class StreamIngestor:
    """Ingestion stage of a streaming job that parses input once and quarantines rejected rows."""

    def __init__(
        self,
        job: StreamingJob,
        parsed_df: DataFrame,
        columns: Sequence[str],
        rejects: str,
        gate: StreamRowFlagger | None = None,
    ):
        """Expose accepted rows as the `events` stream, with `columns` and any flags from `gate`."""
        raw_cols = (
            RAW_MESSAGE_COLUMNS if "payload" in parsed_df.columns else RAW_LINE_COLUMNS
        )
        raw_cols = [name for name in raw_cols if name in parsed_df.columns]
        projected_df = parsed_df.select(
            "status", *columns, when(is_rejected(), struct(*raw_cols)).alias("raw")
        )
        self._gate = gate
        self._quarantine = PartFolder(
            job.spark,
            rejects,
            rejected(parsed_df, raw_cols).schema.toNullable().toDDL(),
        )
        shared_df = job.share(
            projected_df, self._keep_rejects, gate=gate, apart=col("status") != OK
        )
        self.events = accepted(shared_df).drop("status", "raw")

    def figures(self) -> dict[str, int]:
        """Return the counts of rejected lines and flagged rows across all runs."""
        metrics = {"num_parse_errors": self._quarantine.read().count()}
        return metrics | self._gate.figures() if self._gate else metrics

    def _keep_rejects(self, batch_df: DataFrame, part: Part) -> None:
        self._quarantine.write(rejected(batch_df, ["raw.*"]), part)
