"""Model selection jobs: holdout evaluation, cross-validation and hyperparameter search."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col

from tallyloom.functions.checksum import checksum
from tallyloom.jobs.common import Lines, Report, write_and_read_back
from tallyloom.jobs.training import train_and_reload
from tallyloom.ml.features import (
    LABELLED_COLUMNS,
    parse_labelled_lines,
    filter_usable_rows,
)
from tallyloom.ml.metrics import evaluate, score_with_networks
from tallyloom.ml.scoring import predict, predict_with_selected_network, with_class
from tallyloom.ml.store import ModelStore
from tallyloom.ml.training import FOLD_COLUMN, NetworkSpec, TrainingConfig, fit_networks
from tallyloom.operators.split import SPLIT_NAMES, assign_train_test
from tallyloom.session import create_local_df
from tallyloom.storage import materialize

SEARCH_SCHEMA = (
    "first_width int, second_width int, train_rows bigint, test_rows bigint, "
    "test_accuracy double, test_loss double, chosen boolean"
)


def _parse_labelled_lines(lines: DataFrame) -> DataFrame:
    """Parse labelled lines and materialize the usable rows, keeping all input columns but `line`."""
    passthrough_columns = [name for name in lines.columns if name != "line"]
    labelled_df = filter_usable_rows(parse_labelled_lines(lines)).select(
        *passthrough_columns, *LABELLED_COLUMNS
    )
    return materialize(labelled_df, "labelled")


def _get_train_test_splits(lines: DataFrame) -> list[DataFrame]:
    labelled_df = _parse_labelled_lines(
        assign_train_test(lines).select(*lines.columns, "split_name")
    )
    return [
        labelled_df.filter(col("split_name") == name).drop("split_name")
        for name in SPLIT_NAMES
    ]


def holdout_predictions(
    spark: SparkSession,
    lines: Lines,
    output: str,
    model: str,
    schedule: TrainingConfig = TrainingConfig(),
) -> Report:
    """Split 80/20, train, save and reload the model, then score and evaluate the holdout set."""
    train_df, test_df = _get_train_test_splits(lines)
    network = train_and_reload(train_df, model, schedule)
    predictions = write_and_read_back(
        predict(test_df, network), f"{output}/predictions"
    )
    metrics = write_and_read_back(evaluate(predictions), f"{output}/metrics")
    return Report({"predictions": predictions, "metrics": metrics})


def cross_validate(
    spark: SparkSession,
    lines: Lines,
    output: str,
    folds: int = 5,
    schedule: TrainingConfig = TrainingConfig(),
) -> Report:
    """Score every labelled line with a network trained on the other folds.

    The metrics contain one row per fold, plus a row of averages with a null `fold_no`.
    """
    labelled_df = _parse_labelled_lines(
        lines.withColumn(FOLD_COLUMN, (checksum("line") % folds).cast("int"))
    )
    networks = fit_networks(
        labelled_df,
        [NetworkSpec(held_out_fold=fold) for fold in range(folds)],
        schedule,
    )
    scored_df = labelled_df.withColumn(
        "probability", predict_with_selected_network(networks, col(FOLD_COLUMN))
    )
    predictions = write_and_read_back(
        with_class(scored_df), f"{output}/predictions", "parquet"
    )
    metrics = (
        evaluate(predictions, FOLD_COLUMN)
        .rollup(FOLD_COLUMN)
        .agg(avg("accuracy").alias("accuracy"), avg("loss").alias("loss"))
    )
    return Report(
        {
            "predictions": predictions,
            "metrics": write_and_read_back(metrics, f"{output}/metrics"),
        }
    )


def search_widths(
    spark: SparkSession,
    lines: Lines,
    output: str,
    model: str,
    first_widths: Sequence[int] = (6, 12, 24),
    second_widths: Sequence[int] = (4, 8, 16),
    schedule: TrainingConfig = TrainingConfig(),
) -> Report:
    """Train a network per pair of layer widths, and save the one with the lowest holdout loss."""
    layer_widths = sorted(zip(first_widths, second_widths, strict=True))
    train_df, test_df = _get_train_test_splits(lines)
    networks = fit_networks(
        train_df, [NetworkSpec(widths) for widths in layer_widths], schedule
    )
    results = evaluate(
        score_with_networks(test_df, dict(enumerate(networks))), "model_id"
    ).collect()
    best = min(results, key=lambda row: (row.loss, row.model_id))
    ModelStore(spark, model).save(networks[best.model_id])
    train_count = train_df.count()
    summary_rows = [
        (
            *layer_widths[row.model_id],
            train_count,
            row.rows_used,
            row.accuracy,
            row.loss,
            row is best,
        )
        for row in results
    ]
    return Report(
        {
            "metrics": write_and_read_back(
                create_local_df(spark, summary_rows, SEARCH_SCHEMA), output
            )
        }
    )
