"""Gates that flag and persist late rows before they reach a watermark.

Spark silently discards rows that fall behind the watermark. A gate prevents this: every row is
either on time for its window, or is flagged as `is_dropped`, persisted and counted.
"""

import json
from abc import ABC, abstractmethod
from collections import deque
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager, nullcontext

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    from_json,
    get,
    greatest,
    lit,
    timestamp_micros,
    unix_micros,
)

from tallyloom import storage
from tallyloom.functions.times import add_seconds
from tallyloom.session import cached, create_local_df
from tallyloom.sinks.parts import Part, PartFolder


class BatchMetadataStore:
    """Stores a small JSON document per micro-batch. The query must process every batch."""

    def __init__(self, spark: SparkSession, folder: str, initial):
        self.spark = spark
        self.folder = folder
        self.initial = initial

    def before(self, batch_id: int):
        """Return the previous batch's metadata, or `initial` for the first batch."""
        return self._read(f"{batch_id - 1:010d}.json") if batch_id else self.initial

    def newest(self, count: int) -> list:
        """Return up to `count` of the most recent entries, oldest first."""
        return [
            self._read(name)
            for name in storage.list_child_names(self.spark, self.folder)[-count:]
        ]

    def write(self, batch_id: int, metadata) -> None:
        """Write a batch's metadata, unless a previous attempt already wrote it."""
        name = f"{batch_id:010d}.json"
        if not storage.exists(self.spark, f"{self.folder}/{name}"):
            storage.write_text_atomic(
                self.spark, self.folder, name, json.dumps(metadata)
            )

    def _read(self, name: str):
        return json.loads(storage.read_text_file(self.spark, self.folder, name))


class StreamRowFlagger(ABC):
    """Base gate that adds the `flags` columns to a shared stream and persists the flagged rows."""

    flags: tuple[str, ...]

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def admit(
        self, batch_df: DataFrame, part: Part
    ) -> AbstractContextManager[DataFrame]:
        """Return a context manager that yields the micro-batch with the flag columns added."""

    def measures(self) -> list[Column]:
        """Return the aggregates `record` needs, computed while the micro-batch is written."""
        return []

    def record(self, batch_df: DataFrame, part: Part, measured: dict) -> None:
        """Persist the flagged rows of a micro-batch."""
        flagged_df = batch_df.filter(" OR ".join(self.flags))
        PartFolder(self.spark, self.folder, flagged_df.schema.toDDL()).write(
            flagged_df, part
        )

    def figures(self) -> dict[str, int]:
        """Return the row count for each flag across the current and previous runs."""
        schema = ", ".join(f"{flag} boolean" for flag in self.flags)
        counts = (
            count_if(flag).alias(f"{flag.removeprefix('is_')}_rows")
            for flag in self.flags
        )
        return (
            PartFolder(self.spark, self.folder, schema)
            .read()
            .agg(*counts)
            .first()
            .asDict()
        )


class ArrivalClock(StreamRowFlagger):
    """Clamps `arrived_at` to at most `disorder_seconds` behind the maximum of previous batches.

    An older row is flagged as `is_overtaken` and treated as arriving at that lower bound. Like any
    other row, it is flagged as `is_dropped` only if it then arrives at or after its `deadline`.
    """

    flags = ("is_dropped", "is_overtaken")

    def __init__(
        self,
        spark: SparkSession,
        checkpoint: str,
        folder: str,
        deadline: Column | None,
        disorder_seconds: int,
    ):
        super().__init__(spark, folder)
        self.deadline = lit(None).cast("timestamp") if deadline is None else deadline
        self.disorder_seconds = disorder_seconds
        self._latest = BatchMetadataStore(spark, f"{checkpoint}/clock", None)

    def admit(
        self, batch_df: DataFrame, part: Part
    ) -> AbstractContextManager[DataFrame]:
        max_arrival = timestamp_micros(
            lit(self._latest.before(part.batch_id)).cast("bigint")
        )
        lower_bound = add_seconds(max_arrival, -self.disorder_seconds)
        clamped_arrival = greatest("arrived_at", lower_bound)
        columns = {
            "arrived_at": clamped_arrival,
            "is_dropped": coalesce(
                clamped_arrival >= self.deadline, self.deadline.isNotNull()
            ),
            "is_overtaken": coalesce(col("arrived_at") < lower_bound, lit(False)),
        }
        return nullcontext(batch_df.withColumns(columns))

    def measures(self) -> list[Column]:
        return [
            unix_micros(F.max("arrived_at")).alias("latest"),
            bool_or(greatest(*self.flags)).alias("any_marked"),
        ]

    def record(self, batch_df: DataFrame, part: Part, measured: dict) -> None:
        if measured["any_marked"]:
            super().record(batch_df, part, measured)
        arrival_times = {measured["latest"], self._latest.before(part.batch_id)} - {
            None
        }
        self._latest.write(part.batch_id, max(arrival_times, default=None))


class DeliveryWatermark(StreamRowFlagger):
    """Closes windows using an event-time watermark derived from previous deliveries.

    After each delivery, the watermark is the maximum `believed_time` so far. An event is flagged
    as `is_dropped` if its `deadline` is at or before the watermark of the preceding deliveries.
    Deliveries are identified by `delivered_by`, so a backlog gives the same results as a live run.
    """

    flags = ("is_dropped",)

    def __init__(
        self, spark: SparkSession, checkpoint: str, folder: str, deadline: Column
    ):
        super().__init__(spark, folder)
        self.deadline = deadline
        self._notes = BatchMetadataStore(
            spark, f"{checkpoint}/progress", {"progress": 0}
        )
        # A job's queries never lag its gate by more than two micro-batches.
        self._recent = deque(
            (metadata["steps"] for metadata in self._notes.newest(3)), maxlen=4
        )

    @contextmanager
    def admit(self, batch_df: DataFrame, part: Part) -> Iterator[DataFrame]:
        delivery = unix_micros("delivered_by")
        with cached(batch_df):
            max_event_times = (
                batch_df.groupBy(delivery)
                .agg(unix_micros(F.max("believed_time")))
                .collect()
            )
            watermark, watermarks_before, watermarks_after = (
                self._notes.before(part.batch_id)["progress"],
                [],
                [],
            )
            for delivered_by, max_event_time in sorted(max_event_times):
                watermarks_before.append((delivered_by, watermark))
                watermark = max(watermark, max_event_time or 0)
                watermarks_after.append((delivered_by, watermark))
            self._notes.write(
                part.batch_id, {"progress": watermark, "steps": watermarks_after}
            )
            self._recent.append(watermarks_after)
            watermarks_df = create_local_df(
                batch_df.sparkSession,
                watermarks_before,
                "delivery bigint, progress bigint",
            )
            is_late = coalesce(
                unix_micros(self.deadline) <= col("progress"), lit(False)
            )
            yield batch_df.join(
                watermarks_df, delivery == watermarks_df.delivery
            ).withColumn("is_dropped", is_late)

    def passed_after(self, timestamp: Column | str) -> Column:
        """Return the time of the first delivery after which the watermark reached `timestamp`.

        Only recent micro-batches are searched, so the watermark must have passed it recently.
        """
        history_json = json.dumps(
            [entry for entries in list(self._recent) for entry in entries]
        )
        history = from_json(lit(history_json), "array<array<bigint>>")
        matches = F.filter(history, lambda entry: entry[1] >= unix_micros(timestamp))
        return timestamp_micros(get(matches, 0)[0])
