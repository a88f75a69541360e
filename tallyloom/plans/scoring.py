"""Plans that run the scoring jobs with the models in `saved_models`."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyloom.jobs import prediction, serving
from tallyloom.jobs.common import Report
from tallyloom.ml import scoring
from tallyloom.ml.features import FEATURES
from tallyloom.ml.store import ModelStore
from tallyloom.operators.split import assign_train_test
from tallyloom.plans import sql
from tallyloom.plans.common import scratch_path, scratch_paths
from tallyloom.session import repartition_if_needed
from tallyloom.sources.replay import restore_csv_files, with_archive_positions
from tallyloom.sources.tables import read_table, table_path

_NULL_FILLED_FEATURES = sql.format_per_feature("coalesce(@, 0) AS @")
_FINITE_FEATURES = sql.format_per_feature("if(isfinite(@), @, 0) AS @")
_INTAKE_RECORDS = f"""(
    SELECT * FROM {sql.numeric_lines("intake_lines", FEATURES)}, {sql.CURRENT_MODEL}
    WHERE line_no != 1 AND line != '' AND bad_fields = 0)"""
_SCORED_REQUESTS = sql.scored(
    f"{sql.REQUEST_RECORDS}, {sql.CURRENT_MODEL} WHERE model_name = 'mlp'"
)


def _run_prediction_job(
    spark: SparkSession,
    data_dir: str,
    job: Callable[..., Report],
    source: str | DataFrame,
) -> DataFrame:
    model_path = table_path(data_dir, "saved_models")
    report = job(spark, source, scratch_path(spark, "output"), model_path)
    return report["predictions"].withColumnRenamed("class", "predicted_class")


def _score_intake(
    spark: SparkSession, data_dir: str, job: Callable[..., Report]
) -> DataFrame:
    source = restore_csv_files(read_table(spark, data_dir, "intake_lines"))
    return with_archive_positions(_run_prediction_job(spark, data_dir, job, source))


def _run_serving_job(
    spark: SparkSession, data_dir: str, job: Callable[..., Report]
) -> Report:
    output_path, checkpoint_path = scratch_paths(spark, "output", "checkpoint")
    source = table_path(data_dir, "scoring_requests")
    model_path = table_path(data_dir, "saved_models")
    return job(spark, source, output_path, model_path, checkpoint_path)


def _predict_records(
    spark: SparkSession,
    data_dir: str,
    predict: Callable[..., DataFrame],
    model_path: str,
) -> DataFrame:
    records = read_table(spark, data_dir, "patient_records").select(
        "record_id", *FEATURES
    )
    return predict(records, ModelStore(spark, model_path).current().network)


def model_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every patient record, filling missing features with 0 and dropping the label."""
    return _predict_records(
        spark, data_dir, scoring.predict, table_path(data_dir, "saved_models")
    )


MODEL_PREDICT_SQL = f"""
WITH filled AS (SELECT record_id, {_FINITE_FEATURES}, m.* FROM patient_records, {sql.CURRENT_MODEL} m)
SELECT record_id, {sql.FEATURE_LIST}, probability, predicted_class FROM {sql.scored("filled")}"""


def model_predict_batched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the `model_predict` predictions in batches, after saving and reloading the model."""
    model_copy_path = scratch_path(spark, "model")
    current_model = ModelStore(spark, table_path(data_dir, "saved_models")).current()
    ModelStore(spark, model_copy_path).save(current_model.network)
    return _predict_records(
        spark, data_dir, scoring.predict_in_batches, model_copy_path
    )


MODEL_PREDICT_BATCHED_SQL = MODEL_PREDICT_SQL


def job_predict_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row of the intake files with its probability and predicted class."""
    return _score_intake(spark, data_dir, prediction.predict_csv)


JOB_PREDICT_CSV_SQL = f"""
SELECT file_id, line_no, {_NULL_FILLED_FEATURES}, probability, predicted_class FROM {sql.scored(_INTAKE_RECORDS)}"""


def job_predict_by_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each intake row as a scoring request, with the predicted class from its response."""
    predictions = _score_intake(spark, data_dir, prediction.predict_by_request)
    return predictions.drop(*FEATURES).withColumnRenamed(
        "missing_fields", "missing_features"
    )


# JSON number formatting differs between engines, so `request_body` is excluded.
REQUESTED_CLASSES_SQL = f"""
SELECT file_id, line_no, missing_fields AS missing_features, predicted_class
FROM {sql.scored(_INTAKE_RECORDS)}"""


def job_predict_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test row of the 80/20 train/test split with its predicted class."""
    lines = repartition_if_needed(read_table(spark, data_dir, "patient_lines"))
    test_lines = (
        assign_train_test(lines).filter("split_name = 'test'").select("line_id", "line")
    )
    return _run_prediction_job(
        spark, data_dir, prediction.predict_test_files, test_lines
    )


JOB_PREDICT_TEST_SPLIT_SQL = f"""
WITH tested AS (
    SELECT * FROM {sql.numeric_lines("patient_lines", FEATURES)}, {sql.CURRENT_MODEL}
    WHERE line != '' AND bad_fields = 0 AND {sql.checksum("line")} % 10 >= 8)
SELECT line_id, {_NULL_FILLED_FEATURES}, predicted_class FROM {sql.scored("tested")}"""


def job_explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient record's probability and its exact feature attributions."""
    records = repartition_if_needed(read_table(spark, data_dir, "patient_records"))
    output_path = scratch_path(spark, "output")
    model_path = table_path(data_dir, "saved_models")
    return prediction.explain_predictions(spark, records, output_path, model_path)[
        "explanations"
    ]


def job_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exactly one response per scoring request."""
    return _run_serving_job(spark, data_dir, serving.score_requests)["answers"]


# JSON number formatting differs between engines, so `response` is excluded.
ANSWERED_CLASSES_SQL = f"""
SELECT request_id,
    CASE WHEN records IS NULL THEN 'bad_body' WHEN model_name = 'mlp' THEN 'ok'
        ELSE 'unknown_model' END AS status,
    CASE WHEN status = 'ok' THEN len(records)::INT END AS record_count,
    CASE WHEN status = 'ok' THEN coalesce(listed, '') END AS classes
FROM {sql.REQUESTS} LEFT JOIN (
    SELECT request_id, string_agg(predicted_class, ',' ORDER BY record_no) AS listed
    FROM {_SCORED_REQUESTS} GROUP BY request_id) USING (request_id)"""


def scoring_with_model_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each request record with the model that was active when the request was received."""
    return _run_serving_job(spark, data_dir, serving.score_with_model_updates)[
        "predictions"
    ]


SCORING_WITH_MODEL_UPDATES_SQL = f"""
WITH models AS (
    SELECT *, {sql.utc("saved_at")} AS since FROM saved_models
    QUALIFY model_id = max(model_id) OVER (PARTITION BY saved_at)),
paired AS (
    SELECT * FROM {sql.REQUEST_RECORDS} ASOF LEFT JOIN models ON received_at >= since
    WHERE model_name = 'mlp')
SELECT request_id, record_no, model_id, probability, predicted_class FROM {sql.scored("paired")}"""


def scoring_monitor_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly traffic, error and prediction metrics for the scoring service."""
    metrics = _run_serving_job(spark, data_dir, serving.monitor_scoring)["figures"]
    return metrics.withColumnRenamed("period_start", "hour_start")


SCORING_MONITOR_STREAM_SQL = f"""
SELECT date_trunc('hour', r.received_at) AS hour_start, count(DISTINCT request_id) AS requests,
    count(*) FILTER (records IS NULL OR r.model_name IS DISTINCT FROM 'mlp') AS failed_requests,
    count(record_no) AS record_count,
    count(record_no) FILTER ({sql.format_per_feature("@ IS NULL", " OR ")}) AS incomplete_records,
    count(*) FILTER (predicted_class = 1) AS positives, avg(probability) AS mean_probability
FROM {sql.REQUESTS} r LEFT JOIN {_SCORED_REQUESTS} USING (request_id) GROUP BY hour_start"""


def model_rescore_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient record's stored class after merging the current model's predictions."""
    records = read_table(spark, data_dir, "patient_records")
    model_path = table_path(data_dir, "saved_models")
    return prediction.rescore(
        spark, records, scratch_path(spark, "classes"), model_path
    )["classes"]


MODEL_RESCORE_MERGE_SQL = f"""
WITH paired AS (
    SELECT record_id, {_FINITE_FEATURES}, models.*
    FROM patient_records,
        (SELECT * FROM saved_models ORDER BY saved_at DESC, model_id DESC LIMIT 2) models)
SELECT record_id, first(predicted_class ORDER BY saved_at, model_id) AS previous_class,
    last(predicted_class ORDER BY saved_at, model_id) AS predicted_class,
    if(count(DISTINCT predicted_class) = 1, first(model_id ORDER BY saved_at, model_id),
        last(model_id ORDER BY saved_at, model_id)) AS decided_by
FROM {sql.scored("paired")} GROUP BY record_id"""
