"""An event-time watermark that ignores future timestamps caused by clock skew."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, timestamp_micros, unix_micros, when

from tallyloom.functions.times import window_start
from tallyloom.session import create_local_df
from tallyloom.streaming.gates import BatchMetadataStore


class EventWatermark:
    """Tracks the maximum valid event time across the arrival periods before an event's own.

    An event time is valid if it is no later than the arrival time. The watermark advances once per
    period regardless of micro-batch boundaries, so processing a backlog gives the same results as
    a live run. Its state is three numbers, persisted in a small file per micro-batch.
    """

    def __init__(self, spark: SparkSession, folder: str, period_seconds: int):
        self.period_seconds = period_seconds
        self._states = BatchMetadataStore(spark, folder, [None, None, None])

    def advance(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Update the state from a micro-batch, and return the batch with a `watermark` column."""
        period = unix_micros(window_start("arrived_at", self.period_seconds))
        events = batch.withColumn("period", period)
        valid_time = when(
            col("event_time") <= col("arrived_at"), unix_micros("event_time")
        )
        max_time_by_period = sorted(
            events.groupBy("period").agg(F.max(valid_time)).collect()
        )

        current_period, watermark, max_event_time = self._states.before(batch_id)
        watermarks = []
        for period_start, period_max_time in max_time_by_period:
            if current_period is None or period_start > current_period:
                current_period = period_start
                watermark = max_event_time
            watermarks.append((period_start, watermark))
            max_event_time = max(
                {max_event_time, period_max_time} - {None}, default=None
            )
        self._states.write(batch_id, [current_period, watermark, max_event_time])

        watermarks_df = create_local_df(
            batch.sparkSession, watermarks, "period bigint, watermark bigint"
        )
        joined_df = events.join(watermarks_df, "period").drop("period")
        return joined_df.withColumn("watermark", timestamp_micros("watermark"))
