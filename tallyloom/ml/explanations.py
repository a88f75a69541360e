"""Exact Shapley values: each feature's contribution to a prediction, relative to a baseline."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, avg, inline, zeroifnull

from tallyloom.ml.features import FEATURES, fill_missing
from tallyloom.ml.network import Network
from tallyloom.session import register_module_by_value

register_module_by_value(__name__)

EXPLANATION_COLUMNS = (
    "probability",
    "base_probability",
    *(f"{name}_effect" for name in FEATURES),
)
RECORDS_PER_STEP = 16


def shapley_values(
    network: Network, baseline: np.ndarray, records: np.ndarray
) -> np.ndarray:
    """Compute `EXPLANATION_COLUMNS` for each record by scoring every feature coalition."""
    num_features = len(baseline)
    coalitions = np.arange(2**num_features)[:, None] >> np.arange(num_features) & 1
    masked_inputs = np.where(coalitions, records[:, None], baseline).reshape(
        -1, num_features
    )
    probabilities = network.probabilities(masked_inputs).reshape(len(records), -1)
    # Shapley weights by size: the fraction of orderings in which a feature joins a given coalition.
    weights = np.array(
        [
            1 / (num_features * math.comb(num_features - 1, size))
            for size in range(num_features)
        ]
    )
    columns = [probabilities[:, -1], probabilities[:, 0]]
    for feature in range(num_features):
        without_feature = np.flatnonzero(coalitions[:, feature] == 0)
        contributions = probabilities.take(
            without_feature + 2**feature, axis=1
        ) - probabilities.take(without_feature, axis=1)
        columns.append(
            (contributions * weights[coalitions[without_feature].sum(axis=1)]).sum(
                axis=1
            )
        )
    return np.column_stack(columns)


def explain(df: DataFrame, network: Network) -> DataFrame:
    """Replace the features with `EXPLANATION_COLUMNS`, using the feature means as the baseline.

    Missing features are set to 0. A record's effects sum to `probability - base_probability`.
    """
    imputed_df = fill_missing(df)
    baseline = np.array(
        imputed_df.agg(*(zeroifnull(avg(name)) for name in FEATURES)).first()
    )

    @arrow_udf(", ".join(f"{name} double" for name in EXPLANATION_COLUMNS))
    def compute_effects(*features: pa.Array) -> pa.Array:
        matrix = np.column_stack(features)
        chunks = np.array_split(matrix, math.ceil(len(matrix) / RECORDS_PER_STEP))
        explanations = np.vstack(
            [shapley_values(network, baseline, chunk) for chunk in chunks]
        )
        return pa.StructArray.from_arrays(list(explanations.T), EXPLANATION_COLUMNS)

    return imputed_df.select("*", inline(array(compute_effects(*FEATURES)))).drop(
        *FEATURES
    )
