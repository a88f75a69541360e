"""Streaming job lifecycle: start queries, await them, and flush their state at the end of input."""

from __future__ import annotations

import secrets
from collections.abc import Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from functools import partial
from typing import Literal, get_args

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id
from pyspark.sql.streaming import StreamingQuery

from tallyloom import storage
from tallyloom.session import (
    core_count,
    is_local,
    run_concurrently,
    settings,
    shuffle_partitions,
)
from tallyloom.sinks.parts import Part, SplitPartFolder
from tallyloom.sources.files import READ_ALL_FILES_OPTIONS
from tallyloom.streaming.gates import StreamRowFlagger
from tallyloom.streaming.outputs import StatefulStream, Output, Sink, DeduplicatingSink

Until = Literal["end", "idle", "stopped"]

POLL_SECONDS = 0.5
IDENTITY = "identity"
SHARED = "shared"
BATCH_POSITION = "place_in_batch"

# Unless the session overrides them: keep state on disk rather than on the heap, merge session
# windows before the shuffle, and skip compression for micro-batches, which are only cached briefly.
DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    "spark.sql.streaming.pollingDelay": "50ms",
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}

# On a local disk, the default manager spawns several shell commands for every checkpoint file.
LOCAL_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}

# Settings for the query that materializes a shared stream. Each task writes two files concurrently
# and would fall back to sorting if it reached the writer limit. Timestamps are stored as integers,
# which are cheaper to write and read than INT96.
SHARED_STREAM_SETTINGS = {
    "spark.sql.maxConcurrentOutputFileWriters": "3",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


@dataclass(frozen=True)
class StreamOptions:
    """Options controlling how a streaming job reads its input.

    Set `until` to `end` if the input is complete, so that all open state is flushed at the end;
    `idle` to stop when no input is pending and leave windows open for the next run; or `stopped`
    to keep waiting for input. For windows that close on arrival time, `disorder_seconds` is how far
    out of order arrivals may be across micro-batches; windows stay open that much longer.
    """

    until: Until = "end"
    files_per_batch: int | None = None
    disorder_seconds: int = 0


# Topics are treated as unbounded unless the caller specifies otherwise.
UNTIL_IDLE = StreamOptions("idle")


class StreamingJob:
    """A group of streaming queries that run together, each with its own checkpoint subfolder.

    The checkpoint has a random ID that is included in the name of everything the job writes, so
    jobs with different checkpoints can append to the same output sequentially.
    """

    def __init__(self, spark: SparkSession, checkpoint: str, until: Until = "end"):
        if until not in get_args(Until):
            raise ValueError(f"until must be one of {get_args(Until)}, not {until!r}")
        self.spark = spark
        self.checkpoint = checkpoint
        self.until = until
        if not storage.exists(spark, f"{checkpoint}/{IDENTITY}"):
            storage.write_text_atomic(spark, checkpoint, IDENTITY, secrets.token_hex(8))
        self._identity = storage.read_text_file(spark, checkpoint, IDENTITY)
        self._outputs: list[Output] = []
        self._shared: Output | None = None
        self._followers: list[StreamingQuery] = []

    def share(
        self,
        stream_df: DataFrame,
        *sinks: Sink,
        gate: StreamRowFlagger | None = None,
        apart: Column | None = None,
    ) -> DataFrame:
        """Materialize a stream so that it is read and computed once for all of the job's queries.

        An extra query applies the gate to each micro-batch, persists it and writes it to the sinks.
        It runs at most one batch ahead of the downstream queries, so they all see the same bounded
        batches. The added `BATCH_POSITION` column preserves the order in which rows were read.
        A job can share only one stream.

        Rows that are dropped by the gate or match the `apart` condition are written to separate
        files, so they can be read without scanning the rest.
        """
        flag_fields = (f"{flag} boolean" for flag in (gate.flags if gate else ()))
        schema = ", ".join(
            [
                stream_df.schema.toNullable().toDDL(),
                f"{BATCH_POSITION} bigint",
                *flag_fields,
            ]
        )
        is_dropped = col("is_dropped") if gate else lit(False)
        apart = is_dropped if apart is None else is_dropped | apart
        folder = SplitPartFolder(
            self.spark, f"{self.checkpoint}/{SHARED}-rows", schema, apart
        )
        storage.make_folder(self.spark, folder.path)

        def drain_and_clean_up() -> None:
            self._catch_up()
            if not all(query.isActive for query in self._followers):
                raise RuntimeError(
                    "a query was stopped before it had taken a micro-batch"
                )
            folder.discard_own_parts()

        def publish_batch(batch_df: DataFrame, part: Part) -> None:
            # A micro-batch uses its query's own session, so these settings affect no other writer.
            for name, value in SHARED_STREAM_SETTINGS.items():
                batch_df.sparkSession.conf.set(name, value)
            indexed_df = batch_df.withColumn(
                BATCH_POSITION, monotonically_increasing_id()
            )
            metric_exprs = gate.measures() if gate else []
            with (
                gate.admit(indexed_df, part) if gate else nullcontext(indexed_df)
            ) as gated_df:
                metrics = folder.write_measured(
                    gated_df, part.name, metric_exprs, drain_and_clean_up
                )
            stored_df = folder.read([part.name])
            all_sinks = (
                [*sinks, partial(gate.record, measured=metrics)] if gate else sinks
            )
            run_concurrently(
                self.spark, *(partial(sink, stored_df, part) for sink in all_sinks)
            )

        self._shared = self._output(SHARED, stream_df, [publish_batch])
        # A part that all queries have consumed may be deleted while one of them lists the folder.
        return self.spark.readStream.load(
            folder.path,
            "parquet",
            schema,
            ignoreMissingFiles=True,
            **READ_ALL_FILES_OPTIONS,
        )

    def add(
        self, name: str, results: StatefulStream | DataFrame, *sinks: Sink
    ) -> StreamingJob:
        """Add a query that writes a stateful or stateless stream to each sink in order.

        `name` must stay the same across restarts.
        """
        self._outputs.append(self._output(name, results, sinks))
        return self

    def without_repeats(self, name: str, sink: Sink) -> Sink:
        """Wrap an append-only sink, such as a topic, to deduplicate results from state flushes."""
        return DeduplicatingSink(f"{self.checkpoint}/{name}-passed-on", sink)

    def run(self) -> None:
        """Run all queries. If one fails, stop the others and raise its exception."""
        for output in self._outputs:
            output.recover()
        source_outputs = [self._shared] if self._shared else self._outputs
        downstream_outputs = self._outputs if self._shared else []
        self._followers, source_queries = [], []
        try:
            with settings(self.spark, self._settings()):
                self._followers.extend(
                    self._start(output, False) for output in downstream_outputs
                )
                source_queries.extend(
                    self._start(output, self.until != "stopped")
                    for output in source_outputs
                )
            while source_queries:
                source_queries = [
                    query
                    for query in source_queries
                    if not query.awaitTermination(POLL_SECONDS)
                ]
                if self.until == "stopped":
                    self._settle_if_idle(source_queries + self._followers)
            self._catch_up()
        finally:
            for query in source_queries + self._followers:
                query.stop()
        finalize = Output.close if self.until == "end" else Output.settle
        run_concurrently(
            self.spark, *(partial(finalize, output) for output in self._outputs)
        )

    def _output(
        self, name: str, results: StatefulStream | DataFrame, sinks: Sequence[Sink]
    ) -> Output:
        folder = f"{self.checkpoint}/{name}"
        writer_name = f"{name}-{self._identity}"
        return Output(self.spark, folder, writer_name, results, sinks)

    def _settings(self) -> dict[str, str]:
        overrides = {
            name: self.spark.conf.get(name, value) for name, value in DEFAULTS.items()
        }
        if self.until == "end":
            overrides["spark.sql.streaming.noDataMicroBatches.enabled"] = "false"
        if is_local(self.spark):
            # State partitions are never coalesced, and each one commits files in every batch.
            num_partitions = min(shuffle_partitions(self.spark), core_count(self.spark))
            overrides["spark.sql.shuffle.partitions"] = str(num_partitions)
        if storage.is_on_local_disk(self.spark, self.checkpoint):
            overrides.update(LOCAL_DISK_SETTINGS)
        return overrides

    def _catch_up(self) -> None:
        for query in self._followers:
            query.processAllAvailable()

    def _settle_if_idle(self, queries: Sequence[StreamingQuery]) -> None:
        for query in queries:
            if error := query.exception():
                raise error
        if all(
            query.lastProgress and not query.status["isDataAvailable"]
            for query in queries
        ):
            for output in self._outputs:
                if output.emits_when_idle:
                    output.settle()

    @staticmethod
    def _start(output: Output, stop_when_idle: bool) -> StreamingQuery:
        writer = output.writer()
        return (writer.trigger(availableNow=True) if stop_when_idle else writer).start()
