"""Feature profiling and drift detection between training and serving data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_size,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    explode,
    get,
    inline,
    lit,
    log,
    sort_array,
    stddev_samp,
    struct,
    when,
    zeroifnull,
)

from tallyloom.functions.numbers import finite_or_null, is_finite
from tallyloom.ml.features import FEATURES, LABEL, unpivot_features
from tallyloom.operators.ranking import approximate_percentiles, rank_distinct_values
from tallyloom.operators.scores import filter_not_null
from tallyloom.storage import materialize


def profile_by_label(records: DataFrame) -> DataFrame:
    """Compute each feature's counts, range, mean and stddev for labels 0, 1 and all others."""

    def build_feature_stats(feature: str) -> Column:
        value = finite_or_null(col(feature))
        return struct(
            lit(feature).alias("feature"),
            count("*").alias("record_count"),
            count_if(value.isNull()).alias("missing_count"),
            count_if(value == 0).alias("zero_count"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            avg(value).alias("mean_value"),
            stddev_samp(value).alias("std_value"),
        )

    label_group = (
        when(col(LABEL) == 0, "0").when(col(LABEL) == 1, "1").otherwise("other")
    )
    return (
        records.groupBy(label_group.alias("label_group"))
        .agg(array(*map(build_feature_stats, FEATURES)).alias("features"))
        .select("label_group", inline("features"))
    )


def feature_percentiles(records: DataFrame, percents: Sequence[int]) -> DataFrame:
    """Estimate percentiles of each feature's finite values, with at most 0.02% rank error."""
    finite_values = unpivot_features(records).filter(is_finite(col("value")))
    estimates = approximate_percentiles(
        finite_values, "feature", "value", percents, 5_000
    )
    return estimates.withColumnRenamed("value", "approx_value")


def _compute_quantile_bins(training_df: DataFrame, num_bins: int) -> DataFrame:
    """Compute each feature's exact quantile bin edges (`cuts`) and cumulative counts (`up_to`)."""
    row_count = training_df.count()
    cut_ranks = lit([-(-cut * row_count // num_bins) for cut in range(1, num_bins)])
    cumulative_count = col("ahead") + col("tied")
    matching_ranks = F.filter(
        cut_ranks, lambda rank: rank.between(col("ahead") + 1, cumulative_count)
    )
    cuts = sort_array(collect_list(struct("value", cumulative_count.alias("up_to"))))
    return (
        rank_distinct_values(unpivot_features(training_df), ["feature"], "value")
        .withColumn("position", explode(matching_ranks))
        .groupBy("feature")
        .agg(cuts.alias("cuts"))
        .select(
            "feature",
            col("cuts.value").alias("cuts"),
            array_append("cuts.up_to", lit(row_count)).alias("up_to"),
        )
    )


def drift(
    training_df: DataFrame, serving_df: DataFrame, period_col: str, num_bins: int = 10
) -> DataFrame:
    """Compute the population stability index per feature and period against valid training rows.

    Add-one smoothing is applied to both distributions so that empty bins do not yield infinity.
    """
    # Safe to broadcast: one row per feature, regardless of input size.
    bin_edges = broadcast(
        materialize(_compute_quantile_bins(training_df, num_bins), "bins")
    )
    bin_no = zeroifnull(array_size(F.filter("cuts", lambda cut: cut < col("value"))))
    serving_counts = (
        filter_not_null(unpivot_features(serving_df, period_col), "value")
        .join(bin_edges, "feature", "left")
        .withColumn("bin_no", bin_no)
        .groupBy(period_col, "feature")
        .agg(
            count("*").alias("served_values"),
            array(*(count_if(col("bin_no") == i) for i in range(num_bins))).alias(
                "served"
            ),
        )
    )

    def get_cumulative_count(index: int) -> Column:
        return zeroifnull(get("up_to", index))

    def compute_bin_psi(index: int) -> Column:
        serving_share = (col("served")[index] + 1) / (col("served_values") + num_bins)
        training_count = get_cumulative_count(index) - get_cumulative_count(index - 1)
        training_share = (training_count + 1) / (
            get_cumulative_count(num_bins - 1) + num_bins
        )
        return (serving_share - training_share) * log(serving_share / training_share)

    return serving_counts.join(bin_edges, "feature", "left").select(
        period_col,
        "feature",
        "served_values",
        sum(map(compute_bin_psi, range(num_bins))).alias("drift"),
    )
