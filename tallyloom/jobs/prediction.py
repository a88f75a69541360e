"""Batch scoring of CSV files and stored tables with a saved model.

The file jobs write JSON lines to `<output>/outcome=scored`. Lines with a non-numeric feature go to
`<output>/outcome=rejected`. Missing or blank features are treated as 0.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, col, count_if, inline, lit, struct, when

from tallyloom import storage
from tallyloom.functions.json import to_json_string, parse_validated_records
from tallyloom.jobs.common import (
    LinesOrPaths,
    Report,
    Table,
    resolve_lines,
    write_and_read_back,
)
from tallyloom.ml import scoring
from tallyloom.ml.explanations import explain
from tallyloom.ml.features import FEATURES, LABEL
from tallyloom.ml.store import ModelStore, SavedModel
from tallyloom.operators.ingest import parse_numeric_lines
from tallyloom.sinks.files import write_partitioned
from tallyloom.sinks.keyed_table import KeyedTable
from tallyloom.sources.files import Paths, read_numbered_lines, read_records
from tallyloom.streaming.outputs import Transform

STORED_CLASS_SCHEMA = (
    "record_id bigint, previous_class int, predicted_class int, decided_by bigint"
)


def _score_lines(
    lines: DataFrame, score: Transform, columns: Sequence[str], output: str
) -> Report:
    """Parse, score and write lines in one pass, partitioned by outcome. `score` must keep all rows."""
    is_rejected = col("bad_fields") > 0
    parsed_df = parse_numeric_lines(lines.filter(col("line") != ""), FEATURES)
    scored_df = score(parsed_df).withColumnRenamed("predicted_class", "class")
    columns = [*(name for name in lines.columns if name != "line"), *columns]
    record_json = when(is_rejected, to_json_string(struct(*lines.columns))).otherwise(
        to_json_string(struct(*columns))
    )
    error_metrics = Observation()
    records = scored_df.observe(
        error_metrics, count_if(is_rejected).alias("num_parse_errors")
    ).select(
        when(is_rejected, "rejected").otherwise("scored").alias("outcome"),
        record_json.alias("record"),
    )
    write_partitioned(records, "outcome", output, "text")
    scored_path = f"{output}/outcome=scored"
    storage.make_folder(lines.sparkSession, scored_path)
    predictions = read_records(
        lines.sparkSession, scored_path, scored_df.select(*columns).schema
    )
    return Report({"predictions": predictions}, error_metrics.get)


def _read_lines_without_header(spark: SparkSession, source: Paths) -> DataFrame:
    return read_numbered_lines(spark, source).filter(col("line_no") > 1)


def predict_csv(spark: SparkSession, source: Paths, output: str, model: str) -> Report:
    """Score CSV files that have a header, and write each row with its probability and class."""
    score = partial(scoring.predict, network=ModelStore(spark, model).current().network)
    columns = [*FEATURES, "probability", "class"]
    return _score_lines(
        _read_lines_without_header(spark, source), score, columns, output
    )


def predict_test_files(
    spark: SparkSession,
    source: LinesOrPaths,
    output: str,
    model: str,
    batch_rows: int = scoring.SCORING_BATCH_ROWS,
) -> Report:
    """Score headerless labelled files in batches; the predicted class replaces the true label.

    `source` is either file paths or a DataFrame of lines. Extra columns, such as ids, are preserved.
    """
    network = ModelStore(spark, model).current().network
    score = partial(scoring.predict_in_batches, network=network, batch_rows=batch_rows)
    return _score_lines(
        resolve_lines(spark, source), score, [*FEATURES, "class"], output
    )


def predict_by_request(
    spark: SparkSession, source: Paths, output: str, model: str
) -> Report:
    """Convert each CSV row after the header into a scoring request, and write the responses."""
    network = ModelStore(spark, model).current().network
    lines = _read_lines_without_header(spark, source)

    def score_as_requests(df: DataFrame) -> DataFrame:
        input_columns = [*lines.columns, "missing_fields", "bad_fields"]
        requests = scoring.as_requests(df, *input_columns).withColumn(
            "request_body", col("body")
        )
        passthrough_columns = [*input_columns, "request_body"]
        records = inline(parse_validated_records(col("response"), [*FEATURES, "class"]))
        responses = scoring.build_responses(
            requests, network, passthrough_columns, one_record_each=True
        )
        return responses.select(*passthrough_columns, records).withColumn(
            "class", col("class").cast("int")
        )

    columns = ["request_body", "missing_fields", *FEATURES, "class"]
    return _score_lines(lines, score_as_requests, columns, output)


def explain_predictions(
    spark: SparkSession, records: Table, output: str, model: str
) -> Report:
    """Score a patient table, and write each prediction with its feature contributions."""
    explanations = explain(
        records.drop(LABEL), ModelStore(spark, model).current().network
    )
    return Report(
        {"explanations": write_and_read_back(explanations, output, "parquet")}
    )


def upsert_predicted_classes(
    table: KeyedTable, records: DataFrame, model: SavedModel
) -> None:
    """Upsert records that are new or whose predicted class has changed, at most once per model."""
    scored_df = scoring.predict(records, model.network).select(
        "record_id", "predicted_class"
    )
    stored_class = col("stored.predicted_class")
    changes = table.with_stored(scored_df).filter(
        ~stored_class.eqNullSafe(col("predicted_class"))
    )
    audit_columns = {
        "previous_class": coalesce(stored_class, "predicted_class"),
        "decided_by": lit(model.model_id),
    }
    table.upsert(changes.withColumns(audit_columns), f"model-{model.model_id}")


def rescore(spark: SparkSession, records: Table, table: str, model: str) -> Report:
    """Update a table of the previous model's predicted classes using the current model.

    Only records whose class changes are rewritten. An empty table is first backfilled with the
    previous model's predictions.
    """
    predictions_table = KeyedTable(spark, table, ["record_id"], STORED_CLASS_SCHEMA)
    for saved_model in reversed(ModelStore(spark, model).newest(2)):
        upsert_predicted_classes(predictions_table, records, saved_model)
    return Report({"classes": predictions_table.read()})
