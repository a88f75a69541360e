"""Model store backed by a Parquet table with one row of weights per model."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, current_timestamp, desc, unix_micros

from tallyloom import storage
from tallyloom.ml.network import Network
from tallyloom.session import create_local_df, create_empty_df

# The only model name accepted in training and scoring requests.
MODEL_NAME = "mlp"

# Loaded models (about 2 KB each) are serialized with the scoring tasks, so cap their number.
MAX_LOADED_MODELS = 10_000

WEIGHT_COLUMNS = ("w1", "b1", "w2", "b2", "w3", "b3")
MODEL_SCHEMA = "model_id bigint, saved_at timestamp, " + ", ".join(
    f"{name} array<double>" for name in WEIGHT_COLUMNS
)
_STORED_SCHEMA = f"{MODEL_SCHEMA}, replaces_earlier boolean"


class NoModelError(LookupError):
    """No model has been saved at this location."""


class SavedModel(NamedTuple):
    """A network that takes unscaled features, with its id and save time in epoch microseconds."""

    model_id: int
    saved_micros: int
    network: Network


def _from_row(row: Row) -> SavedModel:
    widths = (len(row.w1) // len(row.b1), len(row.b1), len(row.b2), len(row.b3))
    params = np.concatenate([row[name] for name in WEIGHT_COLUMNS])
    return SavedModel(row.model_id, row.saved_micros, Network(widths, params))


def _sort_newest_first(models_df: DataFrame) -> DataFrame:
    return models_df.orderBy(desc("saved_micros"), desc("model_id"))


def _load_models(models_df: DataFrame) -> list[SavedModel]:
    rows = _sort_newest_first(models_df).take(MAX_LOADED_MODELS + 1)
    if len(rows) > MAX_LOADED_MODELS:
        raise ValueError(f"more than {MAX_LOADED_MODELS} models cannot be used at once")
    return [_from_row(row) for row in rows]


class ModelStore:
    """Versioned models at one location. The latest is current; ties go to the highest id."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    def current(self) -> SavedModel:
        """Return the latest model, which is the one used for scoring."""
        return self.newest(1)[0]

    def newest(self, count: int) -> list[SavedModel]:
        """Return up to `count` models, newest first. Raise `NoModelError` if there are none."""
        models = _load_models(_sort_newest_first(self._table()).limit(count))
        if not models:
            raise NoModelError(f"no model at {self.location}")
        return models

    def networks(self) -> dict[int, Network]:
        """Return every model's network, keyed by model id."""
        return {model.model_id: model.network for model in _load_models(self._table())}

    def in_force(self, start_micros: int, end_micros: int) -> list[SavedModel]:
        """Return the models active at any point in the inclusive time range, oldest first."""
        models_df = self._table()
        saved_micros = col("saved_micros")
        active_at_start = _sort_newest_first(
            models_df.filter(saved_micros <= start_micros)
        ).limit(1)
        saved_in_range = models_df.filter(
            (saved_micros > start_micros) & (saved_micros <= end_micros)
        )
        return _load_models(active_at_start.union(saved_in_range))[::-1]

    def save(self, network: Network) -> int:
        """Save a model that supersedes all earlier ones, and return its id.

        The write is append-only: the new row is flagged with `replaces_earlier`. Readers see the
        previous model until that row is committed, and continue to see it if the save fails.
        """
        return self._append(network, current_timestamp(), replaces=True)

    def publish(self, network: Network, saved_at: Column) -> int:
        """Add a model version, keeping earlier ones available for point-in-time lookups."""
        return self._append(network, saved_at, replaces=False)

    def _append(self, network: Network, saved_at: Column, replaces: bool) -> int:
        max_id_row = (
            self._all_rows().select("model_id").orderBy(desc("model_id")).first()
        )
        if max_id_row and max_id_row.model_id is None:
            raise FileExistsError(
                f"{self.location} holds a table of something other than models"
            )
        model_id = max_id_row.model_id + 1 if max_id_row else 1
        arrays = (params.ravel() for layer in network.layers() for params in layer)
        df = create_local_df(
            self.spark, [(model_id, None, *arrays, replaces)], _STORED_SCHEMA
        )
        df.withColumn("saved_at", saved_at).write.mode("append").parquet(self.location)
        return model_id

    def _all_rows(self) -> DataFrame:
        if not storage.exists(self.spark, self.location):
            return create_empty_df(self.spark, _STORED_SCHEMA)
        return self.spark.read.schema(_STORED_SCHEMA).parquet(self.location)

    def _table(self) -> DataFrame:
        models_df = self._all_rows()
        replacement_ids = models_df.filter("replaces_earlier").select("model_id")
        if latest_replacement := replacement_ids.orderBy(desc("model_id")).first():
            models_df = models_df.filter(col("model_id") >= latest_replacement.model_id)
        return models_df.withColumn("saved_micros", unix_micros("saved_at")).drop(
            "saved_at"
        )
