"""Apply a request log to training tables with exactly-once semantics."""

from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    posexplode,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from tallyloom.functions.json import parse_validated_records
from tallyloom.session import run_concurrently
from tallyloom.sinks.parts import Part, PartTable, create_database
from tallyloom.storage import short_lived_scratch
from tallyloom.tables.requests import ORDER, OUTCOME_SCHEMA, compute_request_outcomes
from tallyloom.tables.store import ID, TrainingTables

_FINISHED_RUNS = "tallyloom.finishedRuns"


class RequestJournal:
    """A write-ahead log of request outcomes, stored in the `<tables.database>_journal` database.

    Each run records the outcomes of its new requests before modifying the tables. All changes are
    idempotent, so an interrupted run is completed by the next one.
    """

    def __init__(self, tables: TrainingTables, location: str | None = None):
        self.spark = tables.spark
        self.tables = tables
        database = f"{tables.database}_journal"
        create_database(self.spark, database, location)
        self._outcomes = PartTable(self.spark, f"{database}.outcomes", OUTCOME_SCHEMA)

    def outcomes(self) -> DataFrame:
        """Return one outcome row per request applied so far."""
        return self._outcomes.read()

    def apply(self, requests_df: DataFrame) -> None:
        """Apply requests that are not yet in the journal, ordered after all journaled requests.

        After an interruption, `requests_df` must still contain the interrupted run's requests.
        """
        run_count = len(self._outcomes.names())
        if self._finished_runs() < run_count:
            self._change_tables(requests_df, Part("run", run_count - 1))
        pending_df = (
            requests_df.join(self.outcomes(), "request_id", "left_anti")
            if run_count
            else requests_df
        )
        names = self.tables.names()
        row_counts = run_concurrently(
            self.spark, *(partial(self.tables.highest_id, name) for name in names)
        )
        with short_lived_scratch(self.spark):
            self._outcomes.write(
                compute_request_outcomes(pending_df, dict(zip(names, row_counts))),
                Part("run", run_count),
            )
        self._change_tables(requests_df, Part("run", run_count))

    def _finished_runs(self) -> int:
        properties = self.spark.sql(
            f"SHOW TBLPROPERTIES {self._outcomes.name}"
        ).collect()
        return int(dict(properties).get(_FINISHED_RUNS, 0))

    def _change_tables(self, requests_df: DataFrame, run: Part) -> None:
        """Apply a run's net changes to each table, skipping rows dropped within the same run."""
        changes_df = self._outcomes.read(run).filter(
            "outcome IN ('created', 'appended', 'dropped')"
        )
        ddl_change = when(
            col("outcome") != "appended", struct(*ORDER, "outcome", "columns")
        )
        last_ddl_df = changes_df.groupBy("table_name").agg(
            F.max(ddl_change).alias("reset")
        )
        per_table_df = last_ddl_df.select(
            "table_name",
            unix_micros("reset.received_at").alias("micros"),
            "reset.request_id",
            "reset.outcome",
            "reset.columns",
        )
        apply_changes = partial(self._change_table, requests_df, changes_df, run)
        run_concurrently(
            self.spark,
            *(partial(apply_changes, row) for row in per_table_df.toLocalIterator()),
        )
        self.spark.sql(
            f"ALTER TABLE {self._outcomes.name} "
            f"SET TBLPROPERTIES ('{_FINISHED_RUNS}' = '{run.batch_id + 1}')"
        )

    def _change_table(
        self, requests_df: DataFrame, changes_df: DataFrame, run: Part, last_ddl: Row
    ) -> None:
        name = last_ddl.table_name
        appends_df = changes_df.filter(
            (col("table_name") == name) & (col("outcome") == "appended")
        )
        if last_ddl.outcome and self.tables.exists(name):
            self.tables.drop(name)
        if last_ddl.outcome == "dropped":
            return
        if last_ddl.outcome == "created":
            self.tables.create(name, last_ddl.columns)
            create_position = struct(
                timestamp_micros(lit(last_ddl.micros)), lit(last_ddl.request_id)
            )
            position_type = "struct<received_at: timestamp, request_id: bigint>"
            appends_df = appends_df.filter(
                struct(*ORDER) > create_position.cast(position_type)
            )

        bodies_df = requests_df.filter(col("table_name") == name).select(
            "request_id", "body"
        )
        records = posexplode(
            parse_validated_records(col("body"), self.tables.columns(name))
        )
        new_rows_df = (
            bodies_df.join(
                appends_df.select("request_id", "row_count", "records"), "request_id"
            )
            .select(
                "request_id", "row_count", "records", records.alias("index", "record")
            )
            .select(
                expr("row_count - records + index + 1").alias(ID),
                "record.*",
                col("request_id").alias("_request_id"),
                (col("index") + 1).alias("_record_no"),
            )
        )
        self.tables.insert(name, new_rows_df, run)


def open_journal(
    spark: SparkSession, database: str, location: str | None = None
) -> RequestJournal:
    """Open a database's journal, creating it if needed under `location` or the warehouse directory."""
    tables = TrainingTables(spark, database, location and f"{location}/tables")
    return RequestJournal(tables, location and f"{location}/journal")
