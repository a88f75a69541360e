"""Continuous retraining of the classifier as its training table grows."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    xxhash64,
)

from tallyloom.functions.times import DAY, window_start
from tallyloom.jobs.common import Report
from tallyloom.ml.features import (
    FEATURES,
    EmptyTrainingDataError,
    select_columns_by_position,
    filter_usable_rows,
)
from tallyloom.ml.metrics import evaluate, score_with_networks
from tallyloom.ml.store import ModelStore
from tallyloom.ml.training import TrainingConfig, fit_network
from tallyloom.session import cached, create_local_df, create_empty_df
from tallyloom.sinks.parts import Part, PartFolder
from tallyloom.sources.files import stream_files
from tallyloom.streaming.runner import StreamingJob, StreamOptions
from tallyloom.tables.journal import RequestJournal, open_journal
from tallyloom.tables.store import UnknownTableError

TABLE_REQUEST_SCHEMA = "request_id bigint, received_at timestamp, http_method string, table_name string, body string"
_DECISION_FIELDS = (
    "train_rows bigint, test_rows bigint, served_loss double, candidate_loss double, "
    "candidate_accuracy double, promoted boolean, model_id bigint"
)
DECISION_SCHEMA = f"as_of timestamp, {_DECISION_FIELDS}"

HOLDOUT_MODULUS = 5
_CANDIDATE, _SERVED = 0, 1
_LOG = logging.getLogger(__name__)


def train_and_promote_if_better(
    rows: DataFrame,
    model_store: ModelStore,
    as_of_micros: int,
    schedule: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Train a candidate on usable rows, promote it if it beats the served model, and return the decision.

    The holdout set is selected by a hash of the features, so a row stays in the same split as the
    table grows and no earlier candidate has been trained on the evaluation rows.
    """
    is_held_out = pmod(xxhash64(*FEATURES), lit(HOLDOUT_MODULUS)) == 0
    train_df = rows.filter(~is_held_out)
    test_df = rows.filter(is_held_out)
    train_count, test_count = rows.agg(
        count_if(~is_held_out), count_if(is_held_out)
    ).first()
    if not train_count or not test_count:
        raise EmptyTrainingDataError("too few rows to both train and judge a model")

    served_models = model_store.in_force(as_of_micros, as_of_micros)
    networks = {_SERVED: model.network for model in served_models}
    networks[_CANDIDATE] = fit_network(train_df, schedule)
    metrics_df = evaluate(score_with_networks(test_df, networks), "model_id")
    metrics = {row.model_id: row for row in metrics_df.collect()}
    candidate_metrics = metrics[_CANDIDATE]
    served_loss = metrics[_SERVED].loss if served_models else None

    as_of = timestamp_micros(lit(as_of_micros))
    should_promote = not served_models or candidate_metrics.loss < served_loss
    model_id = (
        model_store.publish(networks[_CANDIDATE], as_of)
        if should_promote
        else served_models[0].model_id
    )
    decision_metrics = (
        train_count,
        test_count,
        served_loss,
        candidate_metrics.loss,
        candidate_metrics.accuracy,
    )
    decision_df = create_local_df(
        rows.sparkSession,
        [(*decision_metrics, should_promote, model_id)],
        _DECISION_FIELDS,
    )
    return decision_df.withColumn("as_of", as_of)


def retrain_continuously(
    spark: SparkSession,
    source: str,
    database: str,
    table: str,
    model: str,
    output: str,
    checkpoint: str,
    location: str | None = None,
    period_seconds: int = DAY,
    schedule: TrainingConfig = TrainingConfig(),
    options: StreamOptions = StreamOptions(),
) -> Report:
    """Apply a stream of table requests, and train and evaluate a candidate model once per period.

    Retraining runs for each `received_at` period with appends to `table`, when the next period
    begins or the input ends, so it is independent of micro-batch boundaries. A promoted model is
    effective from the time of the last request in its training data. Training is deterministic,
    so a retry ties with the model it already published and does not publish a duplicate.
    """
    model_store = ModelStore(spark, model)
    decision_log = PartFolder(spark, output, DECISION_SCHEMA)
    is_append = (col("table_name") == table) & (col("outcome") == "appended")
    period_start = unix_micros(window_start("received_at", period_seconds))

    def retrain_if_due(journal: RequestJournal, is_due: Column) -> None:
        appends = journal.outcomes().filter(is_append & is_due)
        as_of_micros = appends.agg(F.max(unix_micros("received_at"))).first()[0]
        if as_of_micros is None or str(as_of_micros) in decision_log.names():
            return
        try:
            usable_df = filter_usable_rows(
                select_columns_by_position(journal.tables.read(table))
            )
            decision_df = train_and_promote_if_better(
                usable_df, model_store, as_of_micros, schedule
            )
        except (UnknownTableError, EmptyTrainingDataError) as exc:
            _LOG.info("no retraining: %s", exc)
            decision_df = create_empty_df(spark, DECISION_SCHEMA)
        decision_log.write_once(decision_df, str(as_of_micros))

    def process_batch(batch: DataFrame, _: Part) -> None:
        journal = open_journal(batch.sparkSession, database, location)
        with cached(batch):
            for (start_micros,) in sorted(
                batch.select(period_start).dropna().distinct().collect()
            ):
                retrain_if_due(journal, period_start < start_micros)
                journal.apply(batch.filter(period_start == start_micros))

    requests = stream_files(
        spark, source, "parquet", TABLE_REQUEST_SCHEMA, options.files_per_batch
    )
    StreamingJob(spark, checkpoint, options.until).add(
        "requests", requests, process_batch
    ).run()
    if options.until == "end":
        retrain_if_due(open_journal(spark, database, location), lit(True))
    return Report({"decisions": decision_log.read()})
