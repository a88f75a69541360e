"""Streaming model-serving jobs over a directory of scoring requests in Parquet format.

A request has `request_id`, `received_at`, `model_name` and a JSON `body`. Requests are deduplicated
by `request_id`, so each is processed once even if it is redelivered.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, unix_micros

from tallyloom.functions.times import HOUR
from tallyloom.jobs.common import Report
from tallyloom.ml import scoring
from tallyloom.ml.features import FEATURES
from tallyloom.ml.store import MODEL_NAME, ModelStore
from tallyloom.operators.ingest import explode_records
from tallyloom.session import cached
from tallyloom.sinks.keyed_table import KeyedTable
from tallyloom.sinks.parts import Part, PartFolder
from tallyloom.sources.files import stream_files
from tallyloom.streaming.outputs import StatefulStream
from tallyloom.streaming.runner import StreamingJob, StreamOptions
from tallyloom.streaming.triggers import deduplicate_messages

REQUEST_SCHEMA = (
    "request_id bigint, received_at timestamp, model_name string, body string"
)
ANSWER_SCHEMA = "request_id bigint, status string, record_count int, classes string, response string"
PREDICTION_SCHEMA = "request_id bigint, record_no int, model_id bigint, probability double, predicted_class int"
SERVING_METRICS_SCHEMA = (
    "period_start timestamp, requests bigint, failed_requests bigint, record_count bigint, "
    "incomplete_records bigint, positives bigint, probability_sum double"
)


def _read_deduplicated_requests(
    spark: SparkSession, source: str, options: StreamOptions
) -> StatefulStream:
    raw_requests = stream_files(
        spark, source, "parquet", REQUEST_SCHEMA, options.files_per_batch
    )
    return deduplicate_messages(raw_requests, ["request_id"])


def score_requests(
    spark: SparkSession,
    source: str,
    output: str,
    model: str,
    checkpoint: str,
    options: StreamOptions = StreamOptions(),
) -> Report:
    """Score each request with the saved model. An invalid body or model name gets an error response."""
    network = ModelStore(spark, model).current().network
    responses = _read_deduplicated_requests(spark, source, options).transform(
        lambda requests: scoring.build_responses(requests, network, ["request_id"])
    )
    sink = PartFolder(spark, output, ANSWER_SCHEMA, "json")
    StreamingJob(spark, checkpoint, options.until).add(
        "answers", responses, sink.write
    ).run()
    return Report({"answers": sink.read()})


def score_with_model_updates(
    spark: SparkSession,
    source: str,
    output: str,
    model: str,
    checkpoint: str,
    options: StreamOptions = StreamOptions(),
) -> Report:
    """Score each request's records with the model that was active when the request was received.

    Models are looked up for every micro-batch, so those published while the job runs are picked up.
    """
    model_store = ModelStore(spark, model)
    sink = PartFolder(spark, output, PREDICTION_SCHEMA)

    def score_batch(batch: DataFrame, part: Part) -> None:
        with cached(batch.filter(col("model_name") == MODEL_NAME)) as requests:
            received_micros = unix_micros("received_at")
            min_micros, max_micros = requests.agg(
                F.min(received_micros), F.max(received_micros)
            ).first()
            if min_micros is not None:
                records = explode_records(requests, FEATURES)
                sink.write(
                    scoring.predict_as_of(
                        records, model_store.in_force(min_micros, max_micros)
                    ),
                    part,
                )

    job = StreamingJob(spark, checkpoint, options.until)
    job.add(
        "predictions", _read_deduplicated_requests(spark, source, options), score_batch
    ).run()
    return Report({"predictions": sink.read()})


def monitor_scoring(
    spark: SparkSession,
    source: str,
    table: str,
    model: str,
    checkpoint: str,
    period_seconds: int = HOUR,
    options: StreamOptions = StreamOptions(),
) -> Report:
    """Maintain a table of the service's traffic, error and prediction metrics per period."""
    network = ModelStore(spark, model).current().network
    increments = _read_deduplicated_requests(spark, source, options).transform(
        lambda requests: scoring.compute_service_metrics(
            requests, network, period_seconds
        )
    )
    metrics_table = KeyedTable(spark, table, ["period_start"], SERVING_METRICS_SCHEMA)
    StreamingJob(spark, checkpoint, options.until).add(
        "figures", increments, metrics_table.add
    ).run()
    mean_probability = try_divide("probability_sum", "record_count")
    return Report(
        {
            "figures": metrics_table.read()
            .withColumn("mean_probability", mean_probability)
            .drop("probability_sum")
        }
    )
