"""Accumulating panes: the cumulative results emitted for a key each time a trigger fires.

The batch implementations are `build_global_panes` and `build_window_panes`. The streaming versions
in `streaming.triggers` compute running totals differently but share the trigger logic below.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    max_by,
    monotonically_increasing_id,
    when,
)

from tallyloom.functions.numbers import integer_divide
from tallyloom.functions.times import MINUTE, add_seconds
from tallyloom.operators.ordered import prepare_ordered_rows
from tallyloom.operators.scores import (
    arrived_before_close,
    assign_fixed_windows,
    sum_scores,
)


@dataclass(frozen=True)
class TriggerPolicy:
    """Trigger configuration for a fixed window.

    An `EARLY` pane fires every `early_every` events before the window ends. One `ON_TIME` pane
    fires at the end if the window has events. Within the allowed lateness, a `LATE` pane fires
    every `late_every` late events, with a final one for any remainder. Later events are dropped.
    """

    window_seconds: int = 5 * MINUTE
    lateness_seconds: int = 10 * MINUTE
    early_every: int = 10
    late_every: int = 20

    def __post_init__(self):
        if min(self.window_seconds, self.early_every, self.late_every) < 1:
            raise ValueError("the window length and both counts must be positive")
        if self.lateness_seconds < 0:
            raise ValueError("the allowed lateness must not be negative")


def score_increments() -> dict[str, Column]:
    """Return the per-event increments for a key's totals."""
    return {"event_count": lit(1), "total_score": col("score")}


def window_increments() -> dict[str, Column]:
    """Return the per-event increments for a window's totals. Use after `assign_open_windows`."""
    return {**score_increments(), "early_count": col("is_early").cast("int")}


def _with_running_totals(
    events: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    increments: dict[str, Column],
) -> DataFrame:
    # The row ID breaks ties between duplicate events so that they can also be split across tasks.
    projected = events.select(
        *keys,
        *order,
        *(increment.alias(name) for name, increment in increments.items()),
        monotonically_increasing_id().alias("_row_id"),
    )
    ordered = prepare_ordered_rows(projected, keys, [*order, "_row_id"])
    return (
        ordered.running_sum({name: col(name) for name in increments})
        .frame()
        .drop("_row_id")
    )


def filter_full_panes(running_totals: DataFrame, every: int) -> DataFrame:
    """Filter per-event running totals to those that complete a pane, adding `pane_index`."""
    count = col("event_count")
    return running_totals.filter(count % every == 0).withColumn(
        "pane_index", integer_divide(count, every) - 1
    )


def filter_partial_panes(final_totals: DataFrame, every: int) -> DataFrame:
    """Filter final totals to those with events not covered by a full pane, adding `pane_index`."""
    count = col("event_count")
    return final_totals.filter(count % every != 0).withColumn(
        "pane_index", integer_divide(count, every)
    )


def build_global_panes(
    events: DataFrame, key: str, order: Sequence[str], every: int, flush: bool = False
) -> DataFrame:
    """Emit each key's cumulative totals once per `every` events; `flush` adds any partial pane."""
    full_panes = filter_full_panes(
        _with_running_totals(events, [key], order, score_increments()), every
    )
    if not flush:
        return full_panes
    partial_panes = filter_partial_panes(sum_scores(events, key), every)
    return full_panes.unionByName(partial_panes, allowMissingColumns=True)


def assign_open_windows(events: DataFrame, policy: TriggerPolicy) -> DataFrame:
    """Assign fixed windows, drop events beyond the allowed lateness, and add `is_early`."""
    return (
        assign_fixed_windows(events, policy.window_seconds, policy.lateness_seconds)
        .filter(arrived_before_close())
        .withColumn("window_end", add_seconds("window_start", policy.window_seconds))
        .withColumn("is_early", col("arrived_at") < col("window_end"))
    )


def _late_count() -> Column:
    return col("event_count") - col("early_count")


def _with_pane_metadata(
    totals: DataFrame, key: str, policy: TriggerPolicy, timing: Column
) -> DataFrame:
    """Add `timing` and `pane_index`, deriving the number of preceding panes from event counts."""
    early_panes = integer_divide(col("early_count"), policy.early_every)
    on_time_panes = ((timing != "EARLY") & (col("early_count") > 0)).cast("int")
    late_panes = integer_divide(
        _late_count() + policy.late_every - 1, policy.late_every
    )
    return totals.select(
        key,
        "window_start",
        (early_panes + on_time_panes + late_panes - 1).alias("pane_index"),
        timing.alias("timing"),
        "event_count",
        "total_score",
    )


def build_count_triggered_panes(
    running_totals: DataFrame, key: str, policy: TriggerPolicy
) -> DataFrame:
    """Build the count-triggered early and late panes from a window's per-event running totals."""
    is_early = _late_count() == 0
    pending_count = when(is_early, col("early_count") % policy.early_every).otherwise(
        _late_count() % policy.late_every
    )
    triggered = running_totals.filter((col("event_count") > 0) & (pending_count == 0))
    return _with_pane_metadata(
        triggered, key, policy, when(is_early, "EARLY").otherwise("LATE")
    )


def explode_deadlines(windowed: DataFrame) -> DataFrame:
    """Explode each event into a row per time-triggered pane covering it, with `timing` and `due`."""
    timings = when(col("is_early"), lit(["ON_TIME", "LATE"])).otherwise(lit(["LATE"]))
    deadline = when(col("timing") == "LATE", col("closes_at")).otherwise(
        col("window_end")
    )
    return windowed.withColumn("timing", explode(timings)).withColumn("due", deadline)


def deadline_totals(deadlines: DataFrame, key: str) -> DataFrame:
    """Aggregate each window's totals as of its end time and its close time."""
    return deadlines.groupBy(key, "window_start", "timing", "due").agg(
        *(
            F.sum(increment).alias(name)
            for name, increment in window_increments().items()
        )
    )


def build_time_triggered_panes(
    totals: DataFrame, key: str, policy: TriggerPolicy
) -> DataFrame:
    """Build the on-time panes, plus closing panes for windows with late events not yet emitted."""
    should_emit = (col("timing") == "ON_TIME") | (
        _late_count() % policy.late_every != 0
    )
    return _with_pane_metadata(totals.filter(should_emit), key, policy, col("timing"))


def build_window_panes(
    events: DataFrame, key: str, order: Sequence[str], policy: TriggerPolicy
) -> DataFrame:
    """Build all early, on-time and late panes per key and window.

    `order` must start with the arrival time.
    """
    windowed = assign_open_windows(events, policy)
    running_totals = _with_running_totals(
        windowed, [key, "window_start"], order, window_increments()
    )
    time_triggered = build_time_triggered_panes(
        deadline_totals(explode_deadlines(windowed), key), key, policy
    )
    return build_count_triggered_panes(running_totals, key, policy).unionByName(
        time_triggered
    )


def get_latest_panes(pane_log: DataFrame, *keys: str) -> DataFrame:
    """Return the number of `panes` and the latest pane's `total_score` for each key."""
    return pane_log.groupBy(*keys).agg(
        F.count("*").alias("panes"),
        max_by("total_score", "pane_index").alias("total_score"),
    )
