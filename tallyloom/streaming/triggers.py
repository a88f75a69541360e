"""Count-based triggers and streaming deduplication.

A stateful Python function would receive all events for a hot key in a single task. Instead, the
state is a plain streaming sum, which is partially aggregated before the shuffle. Each micro-batch
is unioned with the updated totals for its keys, and a batch transformation that splits hot keys
derives the running total at each event from them.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    col,
    count,
    count_if,
    explode,
    lit,
    monotonically_increasing_id,
    sequence,
    when,
)

from tallyloom.functions.numbers import integer_divide
from tallyloom.operators import panes
from tallyloom.operators.ordered import prepare_ordered_rows
from tallyloom.operators.scores import assign_fixed_windows
from tallyloom.streaming.outputs import StatefulStream
from tallyloom.streaming.windows import (
    with_arrival_watermark,
    emit_on_close,
    flatten_state,
)

_IS_TOTAL = "_is_total"


def _union_with_totals(events_df: DataFrame, totals_df: DataFrame) -> DataFrame:
    return events_df.withColumn(_IS_TOTAL, lit(False)).unionByName(
        totals_df.withColumn(_IS_TOTAL, lit(True)), allowMissingColumns=True
    )


def running_totals(
    events_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    sum_exprs: Mapping[str, Column],
) -> StatefulStream:
    """Emit each event's key and ordering columns with the key's inclusive running sums.

    Events are ordered by micro-batch, then by `order_by`, then by input position. Each key's final
    sums are emitted at the end of input. A sum named `event_count` is assumed to count events, and
    is used to skip hot key detection when no key can be hot.
    """
    increments_df = events_df.select(
        *keys, *order_by, *(c.cast("bigint").alias(n) for n, c in sum_exprs.items())
    )
    totals_df = increments_df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in sum_exprs)
    )
    # A key's cumulative event count is an upper bound on its count within a micro-batch.
    max_event_count = F.max("event_count") if "event_count" in sum_exprs else count("*")

    def compute_per_event_totals(
        batch_df: DataFrame, row_count: int, max_rows_per_key: int
    ) -> DataFrame:
        # Start from the key's updated total and subtract its events in reverse order.
        signed_values = {
            n: when(col(_IS_TOTAL), col(n)).otherwise(-col(n)) for n in sum_exprs
        }
        indexed_df = batch_df.withColumn("_place", monotonically_increasing_id())
        reversed_rows = prepare_ordered_rows(
            indexed_df,
            keys,
            [_IS_TOTAL, *order_by, "_place"],
            descending=True,
            stored=True,
            row_count=row_count,
            largest_key=max_rows_per_key,
        )
        running_df = reversed_rows.running_sum(signed_values, inclusive=False).frame()
        return running_df.filter(~col(_IS_TOTAL)).drop(_IS_TOTAL, "_place")

    return StatefulStream(
        _union_with_totals(increments_df, totals_df),
        "update",
        compute_per_event_totals,
        lambda state_df: flatten_state(state_df, totals_df),
        measures=(count("*"), max_event_count),
    )


def running_panes(
    events_df: DataFrame,
    key: str,
    order_by: Sequence[str],
    every: int,
    flush: bool = False,
) -> StatefulStream:
    """Streaming version of `panes.build_global_panes`; `flush` emits partial panes at the end."""
    totals = running_totals(events_df, [key], order_by, panes.score_increments())
    full_panes = totals.transform(lambda df: panes.filter_full_panes(df, every))
    partial_panes = totals.transform(lambda df: panes.filter_partial_panes(df, every))
    return replace(full_panes, from_state=partial_panes.from_state if flush else None)


def window_panes(
    events_df: DataFrame,
    key: str,
    order_by: Sequence[str],
    policy: panes.TriggerPolicy,
    disorder_seconds: int = 0,
) -> tuple[StatefulStream, StatefulStream]:
    """Return the count-triggered and time-triggered panes of `panes.build_window_panes` as streams.

    A pane's index is derived from its counts, so the two streams need no coordination.
    """
    windowed_df = panes.assign_open_windows(events_df, policy)
    totals = running_totals(
        with_arrival_watermark(windowed_df, "closes_at", disorder_seconds),
        [key, "window_start", "closes_at"],
        order_by,
        panes.window_increments(),
    )
    count_panes = totals.transform(
        lambda df: panes.build_count_triggered_panes(df, key, policy)
    )
    deadlines_df = with_arrival_watermark(
        panes.explode_deadlines(windowed_df), "due", disorder_seconds
    )
    deadline_totals = emit_on_close(panes.deadline_totals(deadlines_df, key))
    return (
        replace(count_panes, from_state=None),
        deadline_totals.transform(
            lambda df: panes.build_time_triggered_panes(df, key, policy)
        ),
    )


def panes_until_end_of_input(
    events_df: DataFrame, key: str, order_by: Sequence[str], policy: panes.TriggerPolicy
) -> StatefulStream:
    """Emit panes for windows that stay open until the end of input, so every event is early."""
    windowed_df = assign_fixed_windows(events_df, policy.window_seconds)
    totals = running_totals(
        windowed_df, [key, "window_start"], order_by, panes.score_increments()
    )
    totals = totals.transform(
        lambda df: df.withColumns(
            {"early_count": col("event_count"), "timing": lit("ON_TIME")}
        )
    )
    early_panes = totals.transform(
        lambda df: panes.build_count_triggered_panes(df, key, policy)
    )
    on_time_panes = totals.transform(
        lambda df: panes.build_time_triggered_panes(df, key, policy)
    )
    return replace(early_panes, from_state=on_time_panes.from_state)


def _emit_running_counts(df: DataFrame, keys: Sequence[str]) -> StatefulStream:
    """Emit one row per key in a micro-batch, with batch (`in_batch`) and total (`in_all`) counts."""
    value_columns = [name for name in df.columns if name not in keys]

    def aggregate_by_key(batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy(*keys).agg(
            count_if(~col(_IS_TOTAL)).alias("in_batch"),
            F.max("in_all").alias("in_all"),
            *(any_value(name, True).alias(name) for name in value_columns),
        )

    totals_df = df.groupBy(*keys).agg(count("*").alias("in_all"))
    return StatefulStream(_union_with_totals(df, totals_df), "update", aggregate_by_key)


def count_milestones(
    events_df: DataFrame, key: str, every: int, count_column: str
) -> StatefulStream:
    """Emit a key and its cumulative count, as `count_column`, at each multiple of `every`."""
    first_index = integer_divide(col("in_all") - col("in_batch"), every) + 1
    last_index = integer_divide(col("in_all"), every)
    milestone = explode(
        sequence(first_index * every, last_index * every, lit(every))
    ).alias(count_column)
    return _emit_running_counts(events_df.select(key), [key]).transform(
        lambda df: df.filter(first_index <= last_index).select(key, milestone)
    )


def deliveries(messages_df: DataFrame, dedup_keys: Sequence[str]) -> StatefulStream:
    """Emit each distinct message in a micro-batch with `is_new` and its `repeats` in that batch.

    Rows with the same `dedup_keys` must be exact duplicates. The state holds a count per key and
    no payload. It is never evicted, because a message may be redelivered after any delay.
    """
    is_new = col("in_batch") == col("in_all")
    dedup_columns = {"is_new": is_new, "repeats": col("in_batch") - is_new.cast("int")}
    return _emit_running_counts(messages_df, dedup_keys).transform(
        lambda df: df.withColumns(dedup_columns).drop("in_batch", "in_all")
    )


def deduplicate_messages(
    messages_df: DataFrame, dedup_keys: Sequence[str]
) -> StatefulStream:
    """Emit each message once. Unlike `dropDuplicates`, this combines duplicates before the shuffle."""
    return deliveries(messages_df, dedup_keys).transform(
        lambda df: df.filter("is_new").drop("is_new", "repeats")
    )
