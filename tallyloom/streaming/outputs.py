"""Output handling for a single streaming query: writing results and flushing open state."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.streaming import DataStreamWriter

from tallyloom import storage
from tallyloom.session import cached
from tallyloom.sinks.parts import Part, PartFolder

Transform = Callable[[DataFrame], DataFrame]
Sink = Callable[[DataFrame, Part], None]


@dataclass(frozen=True)
class StatefulStream:
    """A stateful stream and the callbacks that produce its results.

    `from_batch` converts a micro-batch into results. `from_state` converts the state remaining at
    the end of input, and `when_idle` converts the state whenever no input is pending. Each may be
    None if nothing is emitted at that point.

    `measures` are aggregates over a micro-batch, computed in the pass that caches it. Their values
    are passed to `from_batch` as additional positional arguments.
    """

    stream: DataFrame
    output_mode: Literal["append", "update"]
    from_batch: Callable[..., DataFrame] | None
    from_state: Transform | None = None
    when_idle: Transform | None = None
    measures: Sequence[Column] = ()

    def transform(self, func: Transform) -> StatefulStream:
        """Return a copy that applies a batch transformation to all results."""

        def compose(callback: Transform | None) -> Transform | None:
            return callback and (lambda rows, *metrics: func(callback(rows, *metrics)))

        callback_names = ("from_batch", "from_state", "when_idle")
        return replace(
            self, **{name: compose(getattr(self, name)) for name in callback_names}
        )


class _StateFlush(NamedTuple):
    """A state flush after a batch: at the `end` of input, when `idle`, or to `renew` an end flush."""

    number: int
    batch_id: int
    occasion: str

    @property
    def name(self) -> str:
        return f"{self.number:010d}-{self.batch_id}-{self.occasion}"


class Output:
    """A streaming query with its checkpoint folder and sinks.

    The watermark never passes the last window, so open state is flushed as a closing part. It stays
    in the state store because more input may arrive. Each flush is recorded in the checkpoint so
    that it is completed after a crash, is not repeated, and is retracted before its groups are
    finalized.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        writer_name: str,
        results: StatefulStream | DataFrame,
        sinks: Sequence[Sink],
    ):
        self.spark = spark
        self.folder = folder
        self.writer_name = writer_name
        self.sinks = sinks
        self._is_stateful = isinstance(results, StatefulStream)
        self._results = (
            results if self._is_stateful else StatefulStream(results, "append", None)
        )
        self._closings = f"{folder}-closings"
        self._closing: _StateFlush | None = None
        self._is_withdrawn = False

    def recover(self) -> None:
        """Load the latest state flush from previous runs and complete it if it was interrupted."""
        if markers := storage.list_child_names(self.spark, self._closings):
            flush_number, batch_id, reason, *finished = markers[-1].split("-")
            self._closing = _StateFlush(int(flush_number), int(batch_id), reason)
            if not finished:
                self._write_state(self._closing)

    def writer(self) -> DataStreamWriter:
        """Return the configured stream writer without starting it."""
        writer = self._results.stream.writeStream.outputMode(self._results.output_mode)
        return writer.foreachBatch(self._write_batch).option(
            "checkpointLocation", self.folder
        )

    def close(self) -> None:
        """Flush all open state at the end of input."""
        if self._results.from_state:
            self._write_state_once("end")

    def settle(self) -> None:
        """Emit idle results, or refresh a previous flush, when no input is pending."""
        if self._results.when_idle:
            self._write_state_once("idle")
        elif self._closing:
            self._write_state_once("renew")

    @property
    def emits_when_idle(self) -> bool:
        """Whether `settle` should be called periodically while the query runs."""
        return self._results.when_idle is not None

    def _write(self, rows: DataFrame, part: Part) -> None:
        for sink in self.sinks:
            sink(rows, part)

    def _write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        part = Part(self.writer_name, batch_id)
        if not self._is_stateful:
            return self._write(batch_df, part)
        # The count commits the state exactly once, however many times (if any) sinks read the batch.
        with cached(batch_df):
            row_count, *metrics = batch_df.agg(
                count("*"), *self._results.measures
            ).first()
            if row_count and self._results.from_batch:
                results_df = self._results.from_batch(batch_df, *metrics)
                if self._closing and not self._is_withdrawn:
                    self._write(
                        results_df.limit(0),
                        part._replace(closing=True, provisional=True),
                    )
                    self._is_withdrawn = True
                self._write(results_df, part)

    def _write_state_once(self, reason: str) -> None:
        commits = storage.list_child_names(self.spark, f"{self.folder}/commits")
        if not commits:
            return
        batch_id = max(map(int, commits))
        last_flush = self._closing
        if (
            last_flush
            and last_flush.batch_id == batch_id
            and last_flush.occasion in (reason, "end")
        ):
            return
        self._closing = _StateFlush(
            last_flush.number + 1 if last_flush else 0, batch_id, reason
        )
        storage.write_text_atomic(self.spark, self._closings, self._closing.name, "")
        self._write_state(self._closing)

    def _write_state(self, flush: _StateFlush) -> None:
        state_df = self.spark.read.load(
            self.folder, "statestore", batchId=flush.batch_id
        )
        callback = (
            self._results.when_idle
            if flush.occasion == "idle"
            else self._results.from_state
        )
        part = Part(self.writer_name, flush.number, True, flush.occasion == "renew")
        self._write(callback(state_df), part)
        storage.write_text_atomic(
            self.spark, self._closings, f"{flush.name}-finished", ""
        )


class DeduplicatingSink:
    """Deduplicates writes to a sink that cannot retract a closing part, such as a topic.

    Rows sent in closing parts are persisted and are not resent when their groups are finalized or
    the input ends again. A result is only re-emitted if later input has changed it.
    """

    def __init__(self, folder: str, sink: Sink):
        self.folder = folder
        self.sink = sink

    def __call__(self, rows: DataFrame, part: Part) -> None:
        if part.provisional:
            return
        emitted_parts = PartFolder(
            rows.sparkSession, self.folder, rows.schema.toNullable().toDDL()
        )
        rows = rows.join(emitted_parts.read(), rows.columns, "left_anti")
        if part.closing:
            part_name = f"{part.batch_id:010d}"
            emitted_parts.write_once(rows, part_name)
            rows = emitted_parts.read([part_name])
        self.sink(rows, part)
