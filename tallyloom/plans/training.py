"""Training jobs over the patient tables. Model training has no SQL equivalent."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, zeroifnull

from tallyloom.jobs import model_selection, serving
from tallyloom.jobs import training as jobs
from tallyloom.jobs.retraining import retrain_continuously
from tallyloom.ml.baseline import compute_odds_ratios
from tallyloom.ml.features import LABEL, EmptyTrainingDataError, filter_usable_rows
from tallyloom.ml.store import MODEL_NAME
from tallyloom.ml.training import FOLD_COLUMN
from tallyloom.plans.common import scratch_path, scratch_paths, unique_database_name
from tallyloom.plans.tables import replay_requests
from tallyloom.session import create_empty_df, repartition_if_needed
from tallyloom.sinks.parts import conform_to_schema
from tallyloom.sources.replay import restore_in_order, restore_text_files
from tallyloom.sources.tables import read_table, table_path
from tallyloom.tables.store import UnknownTableError

TRAINING_TABLE = "screening"
_PREDICTION_COLUMNS = (LABEL, "probability", "predicted_class")


def _read_patient_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "patient_lines")


def _read_training_table_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = read_table(spark, data_dir, "table_requests")
    return requests.filter(col("table_name") == TRAINING_TABLE)


def _create_output_and_model_paths(spark: SparkSession) -> list[str]:
    return scratch_paths(spark, "output", "model")


def job_train_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on labelled CSV rows and return its metrics."""
    source = restore_text_files(_read_patient_lines(spark, data_dir))
    metrics = jobs.train_csv(spark, source, *_create_output_and_model_paths(spark))[
        "metrics"
    ]
    count_columns = (
        "rows_used",
        "rows_rejected",
        "positives",
        "true_positives",
        "true_negatives",
    )
    return metrics.select(*count_columns, "accuracy", "loss")


def job_train_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on a SQL query result and return its predictions for the training rows."""
    query = f"SELECT * FROM parquet.`{table_path(data_dir, 'patient_records')}`"
    report = jobs.train_sql(spark, query, *_create_output_and_model_paths(spark))
    return report["predictions"].select("record_id", *_PREDICTION_COLUMNS)


def job_train_stored_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on the `screening` table and return its metrics.

    Return an empty DataFrame if the table is missing or has no usable rows.
    """
    tables, _ = replay_requests(spark, _read_training_table_requests(spark, data_dir))
    schema = (
        "model_name string, rows_stored bigint, rows_used bigint, positives bigint, "
        "accuracy double, loss double"
    )
    try:
        report = jobs.train_stored_table(
            spark,
            MODEL_NAME,
            tables.database,
            TRAINING_TABLE,
            scratch_path(spark, "model"),
        )
    except (UnknownTableError, EmptyTrainingDataError):
        return create_empty_df(spark, schema)
    return conform_to_schema(report["metrics"], schema)


def job_split_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on the training split and return metrics for the training and test splits."""
    source = restore_text_files(_read_patient_lines(spark, data_dir))
    return jobs.split_and_train(spark, source, *_create_output_and_model_paths(spark))[
        "metrics"
    ]


def mlp_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload a model, then return its predictions for the holdout set."""
    lines = repartition_if_needed(_read_patient_lines(spark, data_dir))
    report = model_selection.holdout_predictions(
        spark, lines, *_create_output_and_model_paths(spark)
    )
    return report["predictions"].select("line_id", *_PREDICTION_COLUMNS)


def mlp_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation and return out-of-fold predictions for all labelled rows."""
    lines = repartition_if_needed(_read_patient_lines(spark, data_dir))
    report = model_selection.cross_validate(spark, lines, scratch_path(spark, "output"))
    return report["predictions"].select("line_id", FOLD_COLUMN, *_PREDICTION_COLUMNS)


def mlp_width_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout metrics for three network widths and indicate the selected model."""
    lines = repartition_if_needed(_read_patient_lines(spark, data_dir))
    return model_selection.search_widths(
        spark, lines, *_create_output_and_model_paths(spark)
    )["metrics"]


def mlp_resume_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the served model for 20 more Adam steps and return its loss and weight norm history."""
    records = read_table(spark, data_dir, "patient_records")
    paths = scratch_paths(spark, "model", "checkpoint")
    report = jobs.resume_training(
        spark, records, table_path(data_dir, "saved_models"), *paths
    )
    return report["history"]


def logistic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression and return each feature's odds ratio and the model's loss."""
    return compute_odds_ratios(
        filter_usable_rows(read_table(spark, data_dir, "patient_records"))
    )


def continuous_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the request log and return the retraining decisions.

    Each decision includes the number of records scored by the selected model.
    """
    (
        model_path,
        output_path,
        checkpoint_path,
        database_path,
        predictions_path,
        scoring_checkpoint_path,
    ) = scratch_paths(
        spark, "model", "decisions", "checkpoint", "database", "predictions", "scoring"
    )
    read_table(spark, data_dir, "saved_models").write.parquet(model_path)
    replay = restore_in_order(
        _read_training_table_requests(spark, data_dir), "received_at"
    )
    decisions = replay.through(
        retrain_continuously,
        replay.folder,
        unique_database_name(),
        TRAINING_TABLE,
        model_path,
        output_path,
        checkpoint_path,
        database_path,
    )["decisions"]
    predictions = serving.score_with_model_updates(
        spark,
        table_path(data_dir, "scoring_requests"),
        predictions_path,
        model_path,
        scoring_checkpoint_path,
    )["predictions"]
    prediction_counts = predictions.groupBy("model_id").agg(
        count("*").alias("records_scored")
    )
    return decisions.join(prediction_counts, "model_id", "left").select(
        *decisions.columns, zeroifnull("records_scored").alias("records_scored")
    )
