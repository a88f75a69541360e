"""Emission and state eviction policies for streaming aggregations.

Aggregations must list their grouping keys first, followed only by counts, sums, minima and maxima.
The state of such an aggregation equals its result, so it can be flushed as is at the end of input.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline
from pyspark.sql.types import StructType

from tallyloom.streaming.outputs import StatefulStream, Transform


def with_arrival_watermark(
    events_df: DataFrame,
    deadline_column: str,
    delay_seconds: int = 0,
    clock: str = "arrived_at",
) -> DataFrame:
    """Add a watermark that closes a group once `clock` passes its `deadline_column` key by the delay.

    With an event-time watermark, a single clock running a year ahead would close every window.
    The watermark therefore follows the collector's clock, and its metadata is copied to
    `deadline_column`. Events must pass through a gate first, or some may be dropped as late.
    """
    watermarked_df = events_df.withColumn("_clock", events_df[clock]).withWatermark(
        "_clock", f"{delay_seconds} seconds"
    )
    return watermarked_df.withMetadata(
        deadline_column, watermarked_df.schema["_clock"].metadata
    ).drop("_clock")


def flatten_state(state_df: DataFrame, agg_df: DataFrame) -> DataFrame:
    """Flatten an aggregation's state store rows into its output columns."""
    # The stored sums all have the same name, so they are matched by position.
    fields = agg_df.schema.fields
    key_count = len(fields) - len(state_df.schema["value"].dataType)
    value_struct = col("value").cast(StructType(fields[key_count:]).toNullable())
    key_names = state_df.schema["key"].dataType.names[:key_count]
    key_columns = (
        col("key")[name].alias(field.name) for name, field in zip(key_names, fields)
    )
    return state_df.select(*key_columns, inline(array(value_struct)))


def emit_on_update(agg_df: DataFrame) -> StatefulStream:
    """Emit a group's running total in every micro-batch that updates it."""
    return StatefulStream(agg_df, "update", lambda batch_df: batch_df)


def emit_on_close(agg_df: DataFrame) -> StatefulStream:
    """Emit each group once: when the watermark passes it, or otherwise at the end of input."""
    return StatefulStream(
        agg_df,
        "append",
        lambda batch_df: batch_df,
        lambda state_df: flatten_state(state_df, agg_df),
    )


def emit_at_end_of_input(
    agg_df: DataFrame, when_idle: Transform = lambda df: df
) -> StatefulStream:
    """Emit each group at the end of input. No event is considered late, regardless of order.

    Until then, apply `when_idle` to the current totals and emit them whenever no input is pending.
    """

    def extract_totals(state_df: DataFrame) -> DataFrame:
        return flatten_state(state_df, agg_df)

    return StatefulStream(
        agg_df,
        "update",
        None,
        extract_totals,
        lambda state_df: when_idle(extract_totals(state_df)),
    )
