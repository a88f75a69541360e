"""Training data validation and feature standardization."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple, dataclass

import numpy as np
import pandas as pd
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    avg,
    col,
    count,
    expr,
    floor,
    lit,
    var_pop,
    zeroifnull,
)

from tallyloom.functions.numbers import finite_or_null, is_finite, require_number
from tallyloom.operators.ingest import parse_numeric_lines
from tallyloom.session import create_local_df
from tallyloom.sinks.files import write_records
from tallyloom.sources.files import read_records

# The eight patient measurements, in CSV column and model input order.
FEATURES = ("ntp", "pgc", "dbp", "tsft", "si", "bmi", "dpf", "age")
LABEL = "class_label"
LABELLED_COLUMNS = (*FEATURES, LABEL)

_SCALING_SCHEMA = "row_count bigint, means array<double>, deviations array<double>"


class EmptyTrainingDataError(ValueError):
    """The input has no usable rows."""


def is_usable() -> Column:
    """Return a predicate for rows with eight finite features and a 0/1 label. Zeros are valid."""
    condition = col(LABEL).isin(0, 1)
    for name in FEATURES:
        condition &= is_finite(col(name))
    return condition


def filter_usable_rows(df: DataFrame) -> DataFrame:
    """Return the rows valid for training or evaluation, with the label cast to an integer."""
    return df.where(is_usable()).withColumn(LABEL, col(LABEL).cast("int"))


def filter_unusable_rows(df: DataFrame) -> DataFrame:
    """Return the rows rejected by `filter_usable_rows`."""
    return df.where(~is_usable().eqNullSafe(True))


def parse_labelled_lines(lines: DataFrame) -> DataFrame:
    """Parse each `line` into the eight features and the label."""
    return parse_numeric_lines(lines, LABELLED_COLUMNS)


def select_columns_by_position(df: DataFrame) -> DataFrame:
    """Select the first eight columns as the features and the ninth as the label."""
    if len(df.columns) < len(LABELLED_COLUMNS):
        raise EmptyTrainingDataError(
            f"training needs eight features and a label, not {df.columns}"
        )
    unused = ["_unused"] * (len(df.columns) - len(LABELLED_COLUMNS))
    return df.toDF(*LABELLED_COLUMNS, *unused).select(*LABELLED_COLUMNS)


def select_training_columns(df: DataFrame) -> DataFrame:
    """Cast the features and label to double, resolving them by name if all exist, else by position.

    String columns are parsed, and non-numeric values fail the job.
    """
    if not set(LABELLED_COLUMNS) <= set(df.columns):
        df = select_columns_by_position(df)
    return df.withColumns(
        {
            name: (
                require_number(df[name])
                if dtype == "string"
                else df[name].cast("double")
            )
            for name, dtype in df.dtypes
            if name in LABELLED_COLUMNS
        }
    )


def fill_missing(df: DataFrame) -> DataFrame:
    """Replace null, NaN and infinite feature values with 0, consistent with scoring."""
    return df.withColumns(
        {name: zeroifnull(finite_or_null(col(name))) for name in FEATURES}
    )


def unpivot_features(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Unpivot the features to long format, with `keys`, `feature` and `value` columns."""
    return df.unpivot(list(keys), list(FEATURES), "feature", "value")


def with_feature_vector(df: DataFrame) -> DataFrame:
    """Assemble the features, in order, into an MLlib vector column named `features`."""
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(df)


def compute_magnitude_bin_stats(df: DataFrame, key: str) -> pd.DataFrame:
    """Compute the count, mean, variance, min and max per key, feature and magnitude bin.

    Doubles span fewer than 1,500 bins, so the result stays small regardless of the row count.
    """
    bin_stats = (
        unpivot_features(df, key)
        .groupBy(floor(asinh("value")).alias("band"), key, "feature")
        .agg(count("*"), avg("value"), var_pop("value"), F.min("value"), F.max("value"))
    )
    names = ["band", key, "feature", "n", "centre", "variance", "least", "greatest"]
    return pd.DataFrame(sorted(bin_stats.collect()), columns=names)


def _compute_trimmed_stats(
    bin_stats: pd.DataFrame, trim_fraction: float
) -> tuple[float, float]:
    """Pool the mean and standard deviation over inner bins, or all bins if those are constant."""
    cdf = bin_stats.n.cumsum() / bin_stats.n.sum()
    is_inner = (cdf > trim_fraction) & (cdf.shift(fill_value=0) < 1 - trim_fraction)
    for bins in (bin_stats[is_inner], bin_stats):
        mean = np.average(bins.centre, weights=bins.n)
        if bins.least.min() < bins.greatest.max():
            second_moments = bins.variance + (bins.centre - mean) ** 2
            return mean, np.sqrt(np.average(second_moments, weights=bins.n))
    return mean, 0.0


@dataclass(frozen=True)
class ScalingStats:
    """Each feature's mean and standard deviation over `row_count` usable rows."""

    row_count: int
    means: Sequence[float]
    deviations: Sequence[float]

    @classmethod
    def fit(cls, df: DataFrame) -> ScalingStats:
        """Compute the means and sample standard deviations over all rows."""
        means = (zeroifnull(avg(name)) for name in FEATURES)
        deviations = (
            expr(f"if(min({f}) < max({f}), stddev_samp({f}), 0D)") for f in FEATURES
        )
        return cls(*df.agg(count("*"), array(*means), array(*deviations)).first())

    @classmethod
    def without_outliers(
        cls, bin_stats: pd.DataFrame, trim_fraction: float
    ) -> ScalingStats:
        """Compute trimmed statistics from the output of `compute_magnitude_bin_stats`.

        Bins entirely within `trim_fraction` of either tail are dropped, since one extreme outlier
        would otherwise scale all other values to near zero. Results are rounded because their last
        digits depend on the partitioning.
        """
        unrounded_stats = zip(
            *(
                _compute_trimmed_stats(
                    bin_stats[bin_stats.feature == name], trim_fraction
                )
                for name in FEATURES
            )
        )
        means, deviations = (
            [float(f"{value:.9g}") for value in values] for values in unrounded_stats
        )
        return cls(int(bin_stats.n.sum()) // len(FEATURES), means, deviations)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ScalingStats:
        """Load the statistics written by `save`, so scoring uses the same scaling as training."""
        return cls(*read_records(spark, path, _SCALING_SCHEMA).first())

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the statistics as a single JSON line."""
        write_records(create_local_df(spark, [astuple(self)], _SCALING_SCHEMA), path)

    @property
    def factors(self) -> np.ndarray:
        """The scale factor for each centred feature; 0 for constant features."""
        return np.array(
            [1 / deviation if deviation else 0.0 for deviation in self.deviations]
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Standardize each feature to its z-score."""
        return df.withColumns(
            {
                name: (col(name) - mean) / deviation if deviation else lit(0.0)
                for name, mean, deviation in zip(FEATURES, self.means, self.deviations)
            }
        )
