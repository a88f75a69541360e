"""Scoring of DataFrames and JSON requests with a saved network."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    arrow_udf,
    col,
    collect_list,
    count,
    count_if,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    nullifzero,
    posexplode_outer,
    size,
    sort_array,
    struct,
    unix_micros,
    when,
    zeroifnull,
)
from pyspark.sql.types import DoubleType

from tallyloom.functions import json
from tallyloom.functions.evaluation import prevent_inlining
from tallyloom.functions.numbers import null_count
from tallyloom.functions.times import window_start
from tallyloom.ml.features import FEATURES, fill_missing
from tallyloom.ml.network import Network
from tallyloom.ml.store import MODEL_NAME, SavedModel
from tallyloom.session import register_module_by_value

register_module_by_value(__name__)

THRESHOLD = 0.5
SCORING_BATCH_ROWS = 4_096


def predict_class(probability: Column) -> Column:
    """Return 1 if the probability of label 1 exceeds `THRESHOLD`, else 0."""
    return (probability > THRESHOLD).cast("int")


def with_class(scored: DataFrame) -> DataFrame:
    """Add `predicted_class`, derived from each row's `probability`."""
    return scored.withColumn("predicted_class", predict_class(col("probability")))


def _weighted_sum_sql(
    input_cols: Sequence[str], weights: np.ndarray, bias: float
) -> str:
    terms = (
        f"{weight!r}D * {name}" for name, weight in zip(input_cols, weights.tolist())
    )
    return " + ".join([f"{float(bias)!r}D", *terms])


def with_probability(
    rows: DataFrame, network: Network, output_col: str = "probability"
) -> DataFrame:
    """Add the predicted probability of label 1 to a batch or streaming DataFrame.

    Each layer becomes a projection with the weights as literals, so scoring runs as generated JVM
    code, needs no shuffle, and returns identical probabilities for identical features.
    """
    *hidden_layers, (output_weights, output_biases) = network.layers()
    input_cols = [f"_unit_0_{index}" for index in range(len(FEATURES))]
    scored = rows.selectExpr(
        "*", *(f"coalesce({f}, 0D) AS {i}" for f, i in zip(FEATURES, input_cols))
    )
    for depth, (weights, biases) in enumerate(hidden_layers, 1):
        unit_cols = [f"_unit_{depth}_{index}" for index in range(len(biases))]
        sum_exprs = (
            _weighted_sum_sql(input_cols, *unit) for unit in zip(weights, biases)
        )
        # Repeat each sum so that subexpression elimination gives it its own method. Otherwise all
        # sums share one method that is too large to JIT-compile and runs twenty times slower.
        relu_exprs = (
            f"greatest(0D, {s}, {s}) AS {unit}" for s, unit in zip(sum_exprs, unit_cols)
        )
        scored, input_cols = (
            scored.selectExpr("*", *relu_exprs).drop(*input_cols),
            unit_cols,
        )
    logit = _weighted_sum_sql(input_cols, output_weights[0], output_biases[0])
    probability = prevent_inlining(expr(f"1D / (1D + exp(-({logit})))"))
    return scored.withColumn(output_col, probability).drop(*input_cols)


def _as_matrix(features: Sequence[pa.Array]) -> np.ndarray:
    return np.column_stack([column.fill_null(0).to_numpy() for column in features])


def predict_probabilities(networks: Sequence[Network]) -> Column:
    """Return an array column with one predicted probability per network.

    Uses an Arrow UDF because `with_probability` would build too large a plan for many networks.
    """

    def score_batch(*features: pa.Array) -> pa.Array:
        matrix = _as_matrix(features)
        probs = np.array([network.probabilities(matrix) for network in networks]).T
        offsets = np.arange(len(matrix) + 1, dtype=np.int32) * len(networks)
        return pa.ListArray.from_arrays(offsets, probs.ravel())

    return arrow_udf(score_batch, "array<double>")(*FEATURES)


def predict_with_selected_network(
    networks: Sequence[Network], network_index: Column
) -> Column:
    """Return the probability from the network at `network_index`, or null if the index is null."""

    def score_batch(*columns: pa.Array) -> pa.Array:
        indices = columns[0].fill_null(-1).to_numpy()
        matrix = _as_matrix(columns[1:])
        probs = np.zeros(len(matrix))
        for index in np.unique(indices[indices >= 0]):
            probs[indices == index] = networks[index].probabilities(
                matrix[indices == index]
            )
        return pa.array(probs, mask=indices < 0)

    return arrow_udf(score_batch, "double")(network_index, *FEATURES)


def predict(rows: DataFrame, network: Network) -> DataFrame:
    """Fill missing features with 0, and add `probability` and `predicted_class`."""
    return with_class(with_probability(fill_missing(rows), network))


def predict_in_batches(
    rows: DataFrame, network: Network, batch_rows: int = SCORING_BATCH_ROWS
) -> DataFrame:
    """Score like `predict`, but in vectorized batches with one model per Python worker."""
    predict_udf = predict_batch_udf(
        lambda: network.probabilities,
        return_type=DoubleType(),
        batch_size=batch_rows,
        input_tensor_shapes=[[len(FEATURES)]],
    )
    return with_class(
        fill_missing(rows).withColumn("probability", predict_udf(array(*FEATURES)))
    )


def predict_as_of(records: DataFrame, models: Sequence[SavedModel]) -> DataFrame:
    """Score each record with the model active at its `received_at`, and add that `model_id`.

    `models` must be sorted oldest first. Records that predate the first model get null results.
    """
    save_times = lit([model.saved_micros for model in models]).cast("array<bigint>")
    model_ids = lit([model.model_id for model in models]).cast("array<bigint>")
    num_available = size(
        F.filter(save_times, lambda micros: micros <= unix_micros("received_at"))
    )
    networks = [model.network for model in models]
    network_index = col("_choice")
    return (
        fill_missing(records)
        .withColumn("_choice", nullifzero(num_available) - 1)
        .withColumn("model_id", get(model_ids, network_index))
        .withColumn(
            "probability", predict_with_selected_network(networks, network_index)
        )
        .drop("_choice")
        .transform(with_class)
    )


def as_requests(rows: DataFrame, *keys: str) -> DataFrame:
    """Convert each row's features to a JSON scoring request, keeping the `keys` columns."""
    body = json.to_json_string(array(struct(*FEATURES)))
    return rows.select(*keys, lit(MODEL_NAME).alias("model_name"), body.alias("body"))


def _score_request_records(
    requests: DataFrame, network: Network, keys: Sequence[str]
) -> DataFrame:
    """Explode and score records. A request with none to score gets one row with a null `index`."""
    status = (
        when(isnull("records"), "bad_body")
        .when(col("model_name") == MODEL_NAME, "ok")
        .otherwise("unknown_model")
    )
    valid_records = when(col("status") == "ok", col("records"))
    records = (
        requests.withColumn("records", json.parse_records(col("body"), FEATURES))
        .withColumn("status", prevent_inlining(status))
        .select(
            *keys, "status", posexplode_outer(valid_records).alias("index", "record")
        )
        .select(*keys, "status", "index", "record.*")
    )
    return predict(
        records.withColumn("is_incomplete", null_count(FEATURES) > 0), network
    )


def build_responses(
    requests: DataFrame,
    network: Network,
    keys: Sequence[str],
    one_record_each: bool = False,
) -> DataFrame:
    """Build one response per request. `keys` must uniquely identify a request.

    Valid requests get `record_count`, `classes` and a JSON `response` with the scored records;
    invalid ones get only a `status`. Set `one_record_each` to avoid a shuffle when every request
    is known to contain a single record.
    """
    prediction = struct(*FEATURES, col("predicted_class").alias("class")).alias(
        "answer"
    )
    indexed_prediction = when(isnotnull("index"), struct("index", prediction))
    scored = _score_request_records(requests, network, keys)
    if one_record_each:
        grouped_df = scored.withColumn("numbered", array(indexed_prediction))
    else:
        sorted_predictions = sort_array(collect_list(indexed_prediction))
        grouped_df = scored.groupBy(*keys, "status").agg(
            sorted_predictions.alias("numbered")
        )
    predictions = when(col("status") == "ok", col("numbered.answer"))
    return grouped_df.select(
        *keys,
        "status",
        array_size(predictions).alias("record_count"),
        array_join(predictions["class"].cast("array<string>"), ",").alias("classes"),
        json.to_json_string(predictions).alias("response"),
    )


def compute_service_metrics(
    requests: DataFrame, network: Network, period_seconds: int
) -> DataFrame:
    """Compute additive traffic, error and prediction metrics per `received_at` period."""
    windowed_df = requests.withColumn(
        "period_start", window_start("received_at", period_seconds)
    )
    is_record = isnotnull("index")
    return (
        _score_request_records(windowed_df, network, ["period_start"])
        .groupBy("period_start")
        .agg(
            count_if(zeroifnull("index") == 0).alias("requests"),
            count_if(col("status") != "ok").alias("failed_requests"),
            count("index").alias("record_count"),
            count_if(is_record & col("is_incomplete")).alias("incomplete_records"),
            count_if(is_record & (col("predicted_class") == 1)).alias("positives"),
            F.sum(when(is_record, col("probability")).otherwise(0)).alias(
                "probability_sum"
            ),
        )
    )
