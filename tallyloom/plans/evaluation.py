"""Feature profiling and saved-model evaluation queries over `patient_records`."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.functions.times import utc_day
from tallyloom.jobs.training import evaluate_models, scale_features
from tallyloom.ml import metrics, profiles
from tallyloom.ml.features import FEATURES, LABELLED_COLUMNS, filter_usable_rows
from tallyloom.ml.scoring import with_probability
from tallyloom.ml.store import ModelStore
from tallyloom.operators.ingest import explode_records
from tallyloom.plans import sql
from tallyloom.plans.common import scratch_path
from tallyloom.sources.tables import read_table, table_path

_ALL_MODEL_SCORES_SQL = sql.scored(f"{sql.VALID_RECORDS}, saved_models")
_CURRENT_MODEL_SCORES_SQL = sql.scored(f"{sql.VALID_RECORDS}, {sql.CURRENT_MODEL}")
_TRUE_LABEL_PROBABILITY_SQL = "if(class_label = 1, probability, 1 - probability)"
_LOG_LOSS_SQL = (
    f"avg(-ln(least(greatest({_TRUE_LABEL_PROBABILITY_SQL}, 1e-7), 1 - 1e-7)))"
)
_UNPIVOT_FEATURES_SQL = f"""unnest([{sql.format_per_feature("'@'")}]) AS feature, unnest([{sql.FEATURE_LIST}]) AS v"""


def _read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "patient_records")


def _get_model_store(spark: SparkSession, data_dir: str) -> ModelStore:
    return ModelStore(spark, table_path(data_dir, "saved_models"))


def _score_records(spark: SparkSession, data_dir: str) -> DataFrame:
    network = _get_model_store(spark, data_dir).current().network
    return with_probability(filter_usable_rows(_read_records(spark, data_dir)), network)


def _confusion_sql(predicted_positive: str) -> str:
    return f"""count(*) FILTER ({predicted_positive} AND class_label = 1) AS true_positives,
    count(*) FILTER ({predicted_positive} AND class_label = 0) AS false_positives,
    count(*) FILTER (NOT {predicted_positive} AND class_label = 0) AS true_negatives,
    count(*) FILTER (NOT {predicted_positive} AND class_label = 1) AS false_negatives"""


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid records with standardised features."""
    report = scale_features(
        spark, _read_records(spark, data_dir), scratch_path(spark, "scaled")
    )
    return report["rows"].select("record_id", *LABELLED_COLUMNS)


ASSEMBLE_FEATURES_SQL = f"""
SELECT record_id,
    {sql.format_per_feature("coalesce((@ - avg(@) OVER ()) / nullif(stddev(@) OVER (), 0), 0) AS @")},
    class_label
FROM {sql.VALID_RECORDS}"""


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute missing and zero counts, range, mean and standard deviation per feature and label."""
    return profiles.profile_by_label(_read_records(spark, data_dir))


FEATURE_PROFILE_SQL = f"""
SELECT CASE class_label WHEN 0 THEN '0' WHEN 1 THEN '1' ELSE 'other' END AS label_group, feature,
    count(*) AS record_count, count(*) - count(x) AS missing_count,
    count(*) FILTER (x = 0) AS zero_count, min(x) AS min_value, max(x) AS max_value,
    avg(x) AS mean_value, stddev(x) AS std_value
FROM (
    SELECT *, CASE WHEN isfinite(v) THEN v END AS x
    FROM (SELECT class_label, {_UNPIVOT_FEATURES_SQL} FROM patient_records))
GROUP BY ALL"""


def feature_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and the 1st and 99th percentiles of each feature."""
    return profiles.feature_percentiles(
        _read_records(spark, data_dir), (1, 25, 50, 75, 99)
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily drift (population stability index) between serving and training features."""
    requests = read_table(spark, data_dir, "scoring_requests").select(
        "request_id", utc_day("received_at").alias("served_day"), "body"
    )
    serving_records = explode_records(requests.distinct(), FEATURES)
    return profiles.drift(
        filter_usable_rows(_read_records(spark, data_dir)),
        serving_records,
        "served_day",
    )


FEATURE_DRIFT_SQL = f"""
WITH trained AS (SELECT {_UNPIVOT_FEATURES_SQL} FROM {sql.VALID_RECORDS}),
served AS (SELECT received_at::DATE AS served_day, {_UNPIVOT_FEATURES_SQL} FROM {sql.REQUEST_RECORDS}),
edges AS (
    SELECT feature, [sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)] AS cuts
    FROM (SELECT feature, list(v ORDER BY v) AS sorted FROM trained GROUP BY feature)),
shares AS (
    SELECT served_day, feature, len(bins) AS n,
        [(len([b FOR b IN bins IF b = i]) + 1) / (n + 10) FOR i IN range(10)] AS share
    FROM (
        SELECT served_day, feature, list(len([c FOR c IN cuts IF c < v])) AS bins
        FROM (FROM served UNION ALL BY NAME FROM trained) JOIN edges USING (feature)
        WHERE v IS NOT NULL GROUP BY served_day, feature))
SELECT s.served_day, feature, s.n AS served_values,
    list_sum([(s.share[i] - t.share[i]) * ln(s.share[i] / t.share[i]) FOR i IN range(1, 11)])
        AS drift
FROM shares s JOIN shares t USING (feature)
WHERE s.served_day IS NOT NULL AND t.served_day IS NULL"""


def model_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix, accuracy and log loss for each saved model."""
    model_path = table_path(data_dir, "saved_models")
    output_path = scratch_path(spark, "metrics")
    return evaluate_models(
        spark, _read_records(spark, data_dir), model_path, output_path
    )["metrics"]


MODEL_EVALUATE_SQL = f"""
SELECT model_id, {_confusion_sql("probability > 0.5")},
    avg((predicted_class = class_label)::INT) AS accuracy, {_LOG_LOSS_SQL} AS loss,
    printf('%.3f, %.3f', accuracy, loss) AS metrics_line
FROM {_ALL_MODEL_SCORES_SQL} GROUP BY model_id"""


def model_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the area under the ROC curve for each saved model."""
    valid_records = filter_usable_rows(_read_records(spark, data_dir))
    predictions = metrics.score_with_networks(
        valid_records, _get_model_store(spark, data_dir).networks()
    )
    models = read_table(spark, data_dir, "saved_models").select("model_id")
    auc_by_model = models.join(
        metrics.roc_auc(predictions, "model_id"), "model_id", "left"
    )
    return auc_by_model.fillna(0, ["positives", "negatives"])


MODEL_ROC_AUC_SQL = f"""
SELECT model_id, count(*) FILTER (class_label = 1) AS positives,
    count(*) FILTER (class_label = 0) AS negatives,
    (sum(mid_rank) FILTER (class_label = 1) - positives * (positives + 1) / 2)
        / nullif(positives * negatives, 0) AS auc
FROM saved_models LEFT JOIN (
    SELECT model_id, class_label, (rank() OVER up + count(*) OVER up) / 2 AS mid_rank
    FROM {_ALL_MODEL_SCORES_SQL} WINDOW up AS (PARTITION BY model_id ORDER BY probability)
) USING (model_id) GROUP BY model_id"""


def model_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current model's confusion matrix, precision and recall at thresholds 1%-99%."""
    return metrics.threshold_sweep(_score_records(spark, data_dir))


MODEL_THRESHOLD_SWEEP_SQL = f"""
SELECT pct::INT AS threshold_pct, {_confusion_sql("probability > pct / 100")},
    true_positives / nullif(true_positives + false_positives, 0) AS precision_rate,
    true_positives / nullif(true_positives + false_negatives, 0) AS recall_rate
FROM range(1, 100) percents(pct) LEFT JOIN {_CURRENT_MODEL_SCORES_SQL} ON true GROUP BY pct"""


def model_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the current model's mean probability with the observed positive rate in ten bins."""
    return metrics.calibration(_score_records(spark, data_dir))


MODEL_CALIBRATION_SQL = f"""
SELECT least(floor(probability * 10), 9)::INT AS bin_no, count(*) AS record_count,
    count(*) FILTER (class_label = 1) AS positives, avg(probability) AS mean_probability,
    positives / record_count AS positive_share
FROM {_CURRENT_MODEL_SCORES_SQL} GROUP BY bin_no"""


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how setting each feature to its mean changes the current model's loss and predictions."""
    network = _get_model_store(spark, data_dir).current().network
    return metrics.compute_feature_importance(
        filter_usable_rows(_read_records(spark, data_dir)), network
    )


FEATURE_IMPORTANCE_SQL = f"""
WITH unchanged AS MATERIALIZED (SELECT * FROM {_CURRENT_MODEL_SCORES_SQL}),
variants AS (
    SELECT feature, class_label, predicted_class AS old_class, w1, b1, w2, b2, w3, b3,
        {sql.format_per_feature("if(feature = '@', avg(@) OVER (), @) AS @")}
    FROM unchanged, unnest([{sql.format_per_feature("'@'")}]) features(feature))
SELECT feature, {_LOG_LOSS_SQL} AS loss, loss / (SELECT {_LOG_LOSS_SQL} FROM unchanged) AS loss_ratio,
    count(*) FILTER (predicted_class != old_class) AS changed_classes
FROM {sql.scored("variants")} GROUP BY feature"""
