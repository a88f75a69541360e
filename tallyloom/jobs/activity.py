"""Jobs that count activities in sensor files and messages, and train an activity classifier."""

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession
from pyspark.sql.functions import avg, col, count, lit, nullif

from tallyloom.functions.text import key_value_line
from tallyloom.jobs.common import StreamIngestor, Lines, Report, write_and_read_back
from tallyloom.ml.motion import fit_activity_model
from tallyloom.operators import ingest
from tallyloom.operators.activity import count_by_window, with_user_activity
from tallyloom.operators.scores import filter_not_null
from tallyloom.operators.split import assign_train_test
from tallyloom.sinks.files import own_output
from tallyloom.sinks.parts import PartFolder
from tallyloom.sources.files import stream_lines
from tallyloom.sources.topics import open_input, open_topic
from tallyloom.storage import materialize
from tallyloom.streaming.runner import UNTIL_IDLE, StreamingJob, StreamOptions
from tallyloom.streaming.triggers import count_milestones
from tallyloom.streaming.windows import emit_at_end_of_input

WINDOW_SECONDS = 120
COUNT_SCHEMA = "user_activity string, window_start timestamp, activity_count bigint"


def activity_files(
    spark: SparkSession,
    source: str,
    output: str,
    rejects: str,
    checkpoint: str,
    window_seconds: int = WINDOW_SECONDS,
    options: StreamOptions = StreamOptions(),
) -> Report:
    """Count readings per user, activity and window from a bounded stream of JSON sensor files.

    No reading is treated as late, so the counts are final only at the end of input. Until then,
    the output is overwritten with the current counts whenever no input is pending.
    """
    parsed_df = ingest.parse_activity_lines(
        stream_lines(spark, source, options.files_per_batch)
    )
    job = StreamingJob(spark, checkpoint, options.until)
    ingestor = StreamIngestor(
        job, parsed_df, ["user_name", "activity", "event_time"], rejects
    )
    counts = emit_at_end_of_input(count_by_window(ingestor.events, window_seconds))
    sink = PartFolder(spark, output, COUNT_SCHEMA, "json")
    job.add("counts", counts, sink.write).run()
    return Report({"counts": sink.read()}, ingestor.figures())


def activity_topics(
    spark: SparkSession,
    output_topic: str,
    rejects: str,
    topic: str | None = None,
    subscription: str | None = None,
    every: int = 100,
    options: StreamOptions = UNTIL_IDLE,
) -> Report:
    """Read sensor messages and publish `user_activity: count` once per `every` readings of a key."""
    source, checkpoint = open_input(
        spark, topic, subscription, output_topic, rejects, purpose=output_topic
    )
    messages = ingest.decode_messages(source.stream(options.files_per_batch))
    job = StreamingJob(spark, checkpoint, options.until)
    ingestor = StreamIngestor(
        job, ingest.parse_activity_lines(messages), ["user_name", "activity"], rejects
    )
    readings = with_user_activity(ingestor.events)
    counts = count_milestones(
        readings, "user_activity", every, "activity_count"
    ).transform(
        lambda df: df.select(
            key_value_line("user_activity", "activity_count").alias("message")
        )
    )
    sink = open_topic(spark, output_topic)
    job.add("counts", counts, sink.publish).run()
    return Report({"messages": sink.read()}, ingestor.figures())


def recognise_activities(
    spark: SparkSession, lines: Lines, output: str, model: str
) -> Report:
    """Train an activity classifier on motion data, then score held-out and unlabelled readings."""
    split_df = assign_train_test(
        ingest.filter_valid(ingest.parse_activity_lines(lines))
    )
    activity = nullif("activity", lit(ingest.NO_ACTIVITY))
    id_cols = [name for name in lines.columns if name != "line"]
    readings = materialize(
        split_df.select(
            *id_cols,
            *ingest.MOTION_AXES,
            activity.alias("activity"),
            (activity.isNotNull() & (col("split_name") == "train")).alias("trains"),
        ),
        "readings",
    )
    readings = filter_not_null(readings, *ingest.MOTION_AXES)
    fitted_model = fit_activity_model(readings.filter("trains"))
    with own_output(spark, model):
        fitted_model.write().overwrite().save(model)

    scored_df = PipelineModel.load(model).transform(readings.filter("NOT trains"))
    scored_df = scored_df.select(*id_cols, "activity", "predicted_activity")
    predictions = write_and_read_back(scored_df, f"{output}/predictions", "parquet")
    is_correct = (col("activity") == col("predicted_activity")).cast("int")
    metrics = predictions.agg(
        count("activity").alias("rows"), avg(is_correct).alias("accuracy")
    )
    return Report(
        {
            "predictions": predictions,
            "metrics": write_and_read_back(metrics, f"{output}/metrics"),
        }
    )
