"""Classification metrics. Unless noted, inputs must have `probability` and label columns."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    posexplode,
    sequence,
    struct,
    try_divide,
    when,
)

from tallyloom.functions.numbers import three_decimals
from tallyloom.ml.features import FEATURES, LABEL, ScalingStats
from tallyloom.ml.network import PROBABILITY_EPSILON, Network
from tallyloom.ml.scoring import predict_class, predict_probabilities, with_probability
from tallyloom.operators.ordered import prepare_ordered_rows


def log_loss(probability_col: str = "probability") -> Column:
    """Return the per-row log loss: the negative log of the true label's clipped probability."""
    true_label_prob = when(col(LABEL) == 1, col(probability_col)).otherwise(
        1 - col(probability_col)
    )
    return -log(
        least(
            greatest(true_label_prob, lit(PROBABILITY_EPSILON)),
            lit(1 - PROBABILITY_EPSILON),
        )
    )


def metrics_line() -> Column:
    """Format accuracy and loss to three decimal places, e.g. `0.812, 0.400`."""
    return concat_ws(", ", three_decimals(col("accuracy")), three_decimals(col("loss")))


def evaluate(predictions: DataFrame, *keys: str) -> DataFrame:
    """Compute row counts, confusion matrix, `accuracy` and mean cross-entropy `loss` per key."""
    label = col(LABEL)
    predicted = predict_class(col("probability"))
    return predictions.groupBy(*keys).agg(
        count("*").alias("rows_used"),
        count_if(label == 1).alias("positives"),
        count_if((predicted == 1) & (label == 1)).alias("true_positives"),
        count_if((predicted == 1) & (label == 0)).alias("false_positives"),
        count_if((predicted == 0) & (label == 0)).alias("true_negatives"),
        count_if((predicted == 0) & (label == 1)).alias("false_negatives"),
        avg((predicted == label).cast("int")).alias("accuracy"),
        avg(log_loss()).alias("loss"),
    )


def score_with_networks(df: DataFrame, networks: Mapping[int, Network]) -> DataFrame:
    """Score usable rows with each network, returning `model_id`, the label and `probability`."""
    model_ids = lit(list(networks)).cast("array<bigint>")
    probabilities = posexplode(predict_probabilities(list(networks.values())))
    predictions = df.select(LABEL, probabilities.alias("index", "probability"))
    return predictions.withColumn("model_id", get(model_ids, "index")).drop("index")


def roc_auc(predictions: DataFrame, key: str) -> DataFrame:
    """Compute the exact ROC AUC per key: the fraction of correctly ranked positive-negative pairs.

    Ties count as 0.5. A running count of negatives by probability avoids materializing the pairs.
    """
    label_counts = predictions.groupBy(key, "probability").agg(
        count_if(col(LABEL) == 1).alias("ones"),
        count_if(col(LABEL) == 0).alias("zeros"),
    )
    ranked = prepare_ordered_rows(label_counts, [key], ["probability"]).running_sum(
        {"up_to": col("zeros")}
    )
    u_statistic = F.sum(col("ones") * (col("up_to") - col("zeros") / 2))
    return (
        ranked.frame()
        .groupBy(key)
        .agg(
            F.sum("ones").alias("positives"),
            F.sum("zeros").alias("negatives"),
            try_divide(
                u_statistic, F.sum("ones").cast("double") * F.sum("zeros")
            ).alias("auc"),
        )
    )


def threshold_sweep(predictions: DataFrame) -> DataFrame:
    """Compute the confusion matrix, precision and recall at each threshold from 1% to 99%.

    Rows are aggregated once, by label and highest threshold exceeded, into about 200 bins.
    """
    nearest_pct = floor(col("probability") * 100 + 0.5)
    highest_exceeded = nearest_pct - (col("probability") <= nearest_pct / 100).cast(
        "int"
    )
    histogram = (
        predictions.groupBy(highest_exceeded.alias("passed"), LABEL)
        .agg(count("*").alias("rows"))
        .agg(collect_list(struct("passed", LABEL, "rows")).alias("bins"))
    )

    def count_predictions(label: int, predicted_positive: bool) -> Column:
        bins = F.filter(
            "bins",
            lambda b: (b[LABEL] == label)
            & ((b.passed >= col("threshold_pct")) == predicted_positive),
        )
        return aggregate(bins, lit(0).cast("bigint"), lambda total, b: total + b.rows)

    tp = col("true_positives")
    return (
        histogram.withColumn("threshold_pct", explode(sequence(lit(1), lit(99))))
        .select(
            "threshold_pct",
            count_predictions(1, True).alias("true_positives"),
            count_predictions(0, True).alias("false_positives"),
            count_predictions(0, False).alias("true_negatives"),
            count_predictions(1, False).alias("false_negatives"),
        )
        .withColumn("precision_rate", try_divide(tp, tp + col("false_positives")))
        .withColumn("recall_rate", try_divide(tp, tp + col("false_negatives")))
    )


def calibration(predictions: DataFrame, num_bins: int = 10) -> DataFrame:
    """Compute the mean probability and observed positive rate per equal-width probability bin."""
    bin_no = least(floor(col("probability") * num_bins), lit(num_bins - 1)).cast("int")
    return predictions.groupBy(bin_no.alias("bin_no")).agg(
        count("*").alias("record_count"),
        count_if(col(LABEL) == 1).alias("positives"),
        avg("probability").alias("mean_probability"),
        avg(LABEL).alias("positive_share"),
    )


def compute_feature_importance(df: DataFrame, network: Network) -> DataFrame:
    """Compute the loss and changed predictions on usable rows under per-feature mean ablation."""
    means = ScalingStats.fit(df).means
    ablated_features = {
        name: when(col("index") == index, mean).otherwise(col(name))
        for index, (name, mean) in enumerate(zip(FEATURES, means))
    }
    ablated_df = (
        with_probability(df, network, "unchanged")
        .withColumn("unchanged_loss", log_loss("unchanged"))
        .withColumn("index", explode(lit(list(range(len(FEATURES))))))
        .withColumns(ablated_features)
    )
    class_changed = predict_class(col("probability")) != predict_class(col("unchanged"))
    metrics_df = (
        with_probability(ablated_df, network)
        .groupBy("index")
        .agg(
            avg(log_loss()).alias("loss"),
            (avg(log_loss()) / avg("unchanged_loss")).alias("loss_ratio"),
            count_if(class_changed).alias("changed_classes"),
        )
    )
    feature = lit(list(FEATURES))[col("index")]
    return metrics_df.select(feature.alias("feature"), *metrics_df.columns[1:])
