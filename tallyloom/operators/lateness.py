"""Arrival delay metrics for game events and the impact of allowed-lateness thresholds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from tallyloom.functions.times import millis_between, add_seconds, window_start
from tallyloom.operators.ranking import approximate_percentiles
from tallyloom.operators.scores import (
    arrived_before_close,
    filter_not_null,
    assign_fixed_windows,
)


def filter_expired_events(windowed: DataFrame) -> DataFrame:
    """Return the events that arrived after their window closed, adding `overdue_ms`."""
    overdue_ms = millis_between("closes_at", "arrived_at")
    return windowed.filter(~arrived_before_close()).withColumn("overdue_ms", overdue_ms)


def compute_lateness_impact(
    events: DataFrame, window_seconds: int, thresholds: Sequence[int]
) -> DataFrame:
    """Count dropped events and incomplete or lost team results per allowed-lateness threshold.

    All thresholds are evaluated as columns of one aggregation to avoid duplicating or rescanning
    the events.
    """
    window_aggs, threshold_aggs = [], []
    for index, lateness_seconds in enumerate(thresholds):
        is_dropped = col("arrived_at") >= add_seconds("closes_at", lateness_seconds)
        window_aggs += [
            count_if(is_dropped).alias(f"dropped_{index}"),
            F.sum(when(is_dropped, col("score"))).alias(f"score_{index}"),
        ]
        dropped_count = col(f"dropped_{index}")
        threshold_aggs.append(
            struct(
                lit(lateness_seconds).alias("lateness_seconds"),
                zeroifnull(F.sum(col("events") - dropped_count)).alias(
                    "accepted_events"
                ),
                zeroifnull(F.sum(dropped_count)).alias("dropped_events"),
                zeroifnull(F.sum(f"score_{index}")).alias("dropped_score"),
                count_if(dropped_count > 0).alias("incomplete_results"),
                count_if(dropped_count == col("events")).alias("lost_results"),
            )
        )
    return (
        assign_fixed_windows(filter_not_null(events, "team", "score"), window_seconds)
        .groupBy("team", "window_start")
        .agg(count("*").alias("events"), *window_aggs)
        .agg(array(*threshold_aggs).alias("choices"))
        .select(inline("choices"))
    )


def delay_percentiles(
    events: DataFrame, period_seconds: int, percentiles: Sequence[int]
) -> DataFrame:
    """Compute approximate percentiles of the event-to-arrival delay per arrival period."""
    delays = filter_not_null(events, "event_time").select(
        window_start("arrived_at", period_seconds).alias("period_start"),
        millis_between("event_time", "arrived_at").alias("delay_ms"),
    )
    estimates = approximate_percentiles(
        delays, "period_start", "delay_ms", percentiles, 1_000
    )
    return estimates.withColumnRenamed("value_count", "event_count")
