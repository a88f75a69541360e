"""Jobs that train the classifier from CSV files, a SQL query or a training table.

Each job saves its model where the scoring jobs load it, then evaluates the reloaded copy.
"""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from tallyloom.functions.numbers import three_decimals
from tallyloom.jobs.common import Report, Table, write_and_read_back
from tallyloom.ml import features
from tallyloom.ml.metrics import evaluate, metrics_line, score_with_networks
from tallyloom.ml.network import Network
from tallyloom.ml.resume import continue_training
from tallyloom.ml.scoring import predict, with_probability
from tallyloom.ml.store import MODEL_NAME, ModelStore
from tallyloom.ml.training import TrainingConfig, fit_network
from tallyloom.operators.split import assign_train_test
from tallyloom.session import cached, create_local_df, run_concurrently
from tallyloom.sinks.files import write_lines, write_records
from tallyloom.sources.files import Paths, read_lines, read_lines_with_header_flag
from tallyloom.sources.tables import read_query
from tallyloom.tables.store import TrainingTables


def train_and_reload(rows: DataFrame, model: str, schedule: TrainingConfig) -> Network:
    """Train on valid rows, replace the saved model, and return the reloaded network."""
    store = ModelStore(rows.sparkSession, model)
    store.save(fit_network(rows, schedule))
    return store.current().network


def _quarantine(parsed: DataFrame, output: str) -> int:
    return write_records(
        features.filter_unusable_rows(parsed).select("line"), f"{output}/rejects"
    )


def train_csv(
    spark: SparkSession,
    source: Paths,
    output: str,
    model: str,
    header: bool = False,
    schedule: TrainingConfig = TrainingConfig(),
) -> Report:
    """Train on the labelled lines of CSV files, and quarantine all other lines.

    With `header`, the first line of every file is skipped. Columns are always matched by position.
    """
    if header:
        lines = (
            read_lines_with_header_flag(spark, source)
            .filter("NOT is_header")
            .select("line")
        )
    else:
        lines = read_lines(spark, source)
    text_if_rejected = when(features.is_usable(), None).otherwise(col("line"))
    parsed = features.parse_labelled_lines(lines).withColumn("line", text_if_rejected)
    with cached(parsed):
        valid_rows = features.filter_usable_rows(parsed)
        rejected_count = _quarantine(parsed, output)
        metrics = evaluate(
            with_probability(valid_rows, train_and_reload(valid_rows, model, schedule))
        )
        metrics = metrics.withColumn(
            "rows_rejected", lit(rejected_count).cast("bigint")
        )
        metrics = write_and_read_back(metrics, f"{output}/metrics")
    return Report({"metrics": metrics}, {"rows_rejected": rejected_count})


def train_sql(
    spark: SparkSession,
    query: str,
    output: str,
    model: str,
    jdbc_url: str | None = None,
    schedule: TrainingConfig = TrainingConfig(),
) -> Report:
    """Train on the valid rows of a SQL query, and write accuracy and loss to three decimals."""
    with cached(
        features.select_training_columns(read_query(spark, query, jdbc_url))
    ) as query_rows:
        valid_rows = features.filter_usable_rows(query_rows)
        predictions = predict(valid_rows, train_and_reload(valid_rows, model, schedule))
        metrics = evaluate(predictions).select(
            *(
                three_decimals(col(n)).cast("decimal(9, 3)").alias(n)
                for n in ("accuracy", "loss")
            )
        )
        return Report(
            {
                "predictions": predictions,
                "metrics": write_and_read_back(metrics, output),
            },
            {"rows_left_out": features.filter_unusable_rows(query_rows).count()},
        )


def train_stored_table(
    spark: SparkSession,
    model_name: str,
    database: str,
    table: str,
    model: str,
    schedule: TrainingConfig = TrainingConfig(),
) -> Report:
    """Train the named model on a table of eight features and a label, matched by position."""
    if model_name != MODEL_NAME:
        raise ValueError(
            f"unknown model {model_name!r}; only {MODEL_NAME!r} can be trained"
        )
    stored_rows = TrainingTables(spark, database).read(table)
    valid_rows = features.filter_usable_rows(
        features.select_columns_by_position(stored_rows)
    )
    network = train_and_reload(valid_rows, model, schedule)
    metrics = evaluate(with_probability(valid_rows, network)).withColumns(
        {
            "model_name": lit(model_name),
            "rows_stored": stored_rows.agg(count("*")).scalar(),
        }
    )
    metrics_row = metrics.first()
    return Report(
        {"metrics": create_local_df(spark, [metrics_row], metrics.schema)},
        metrics_row.asDict(),
    )


def split_and_train(
    spark: SparkSession,
    source: Paths,
    output: str,
    model: str,
    metrics_format: Literal["json", "csv"] = "json",
    schedule: TrainingConfig = TrainingConfig(),
) -> Report:
    """Split CSV lines 80/20, write the test set, train on the rest, and evaluate both splits."""
    lines = assign_train_test(read_lines(spark, source))
    with cached(features.parse_labelled_lines(lines)) as parsed:
        train_rows, test_rows = (
            parsed.filter(col("split_name") == name) for name in ("train", "test")
        )
        network, _, rejected_count = run_concurrently(
            spark,
            lambda: train_and_reload(
                features.filter_usable_rows(train_rows), model, schedule
            ),
            lambda: write_lines(test_rows, "line", f"{output}/test"),
            lambda: _quarantine(train_rows, output),
        )
        split_sizes = parsed.groupBy("split_name").agg(count("*").alias("line_count"))
        split_metrics = evaluate(
            with_probability(features.filter_usable_rows(parsed), network), "split_name"
        )
        metrics = split_sizes.join(split_metrics, "split_name").select(
            *split_sizes.columns,
            "rows_used",
            "positives",
            "accuracy",
            "loss",
            metrics_line().alias("metrics_line"),
        )
        metrics = write_and_read_back(metrics, f"{output}/metrics", metrics_format)
    return Report({"metrics": metrics}, {"rows_rejected": rejected_count})


def resume_training(
    spark: SparkSession,
    records: Table,
    start_model: str,
    model: str,
    checkpoint: str,
    steps: int = 20,
) -> Report:
    """Continue training a saved model on a labelled table, resuming from any checkpoint."""
    initial_network = ModelStore(spark, start_model).current().network
    network, history = continue_training(
        features.filter_usable_rows(records), initial_network, steps, checkpoint
    )
    ModelStore(spark, model).save(network)
    schema = "step_no int, loss double, weight_norm double"
    return Report({"history": create_local_df(spark, history, schema)})


def scale_features(spark: SparkSession, records: Table, output: str) -> Report:
    """Write a labelled table's standardised features, feature vectors and scaling statistics."""
    valid_rows = features.filter_usable_rows(records)
    scaling_stats = features.ScalingStats.fit(valid_rows)
    scaling_stats.save(spark, f"{output}/scaling")
    scaled = features.with_feature_vector(scaling_stats.apply(valid_rows))
    return Report({"rows": write_and_read_back(scaled, f"{output}/rows", "parquet")})


def evaluate_models(
    spark: SparkSession, records: Table, model: str, output: str
) -> Report:
    """Evaluate every saved model on a labelled table, and write the metrics as JSON and CSV."""
    scored = score_with_networks(
        features.filter_usable_rows(records), ModelStore(spark, model).networks()
    )
    metrics = evaluate(scored, "model_id").drop("rows_used", "positives")
    metrics = write_and_read_back(
        metrics.withColumn("metrics_line", metrics_line()), f"{output}/json"
    )
    write_records(metrics, f"{output}/csv", "csv")
    return Report({"metrics": metrics})
