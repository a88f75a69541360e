"""Upserts and running totals on plain Parquet."""

from collections.abc import Sequence
from functools import cached_property
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import NumericType

from tallyloom.sinks.parts import Part, PartFolder, conform_to_schema

VERSIONS_PER_SNAPSHOT = 32

_REPLACING, _ADDING = "put", "add"


class _Version(NamedTuple):
    number: int
    kind: str
    label: str

    @property
    def name(self) -> str:
        return f"{self.number:010d}-{self.kind}-{self.label}"


class KeyedTable:
    """A versioned, single-writer table with one current row per non-null key.

    Each write creates a delta version containing only the changed rows, so its cost scales with
    the change rather than the table. Periodic full snapshots keep reads fast, and versions older
    than a snapshot can be expired. Writes are idempotent: each has a label that is applied only
    once, so a repeated or interrupted write is safe.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], schema: str
    ):
        self.keys = list(keys)
        self.schema = schema
        self._folder = PartFolder(spark, path, f"{schema}, _version bigint")

    def read(self) -> DataFrame:
        """Return the current rows. Later writes do not affect the returned DataFrame."""
        versions = self._versions()
        versions = versions[
            (len(versions) - 1) // VERSIONS_PER_SNAPSHOT * VERSIONS_PER_SNAPSHOT :
        ]
        current = self._folder.read([version.name for version in versions[:1]]).drop(
            "_version"
        )
        for kind, group in groupby(versions[1:], lambda version: version.kind):
            names = [version.name for version in group]
            changes = self._folder.read(names)
            if kind == _REPLACING and len(names) > 1:
                latest_row = max_by(struct(*current.columns), "_version").alias("row")
                changes = changes.groupBy(*self.keys).agg(latest_row).select("row.*")
            current = self._applied(current, changes.drop("_version"), kind)
        return current

    def has_applied(self, label: str) -> bool:
        """Return whether the write with this label has been committed."""
        return label in self._labels

    def upsert(self, rows: DataFrame, label: str) -> None:
        """Insert new keys and replace existing ones. Expects one row per key."""
        self._store(rows, _REPLACING, label)

    def write(self, rows: DataFrame, part: Part) -> None:
        """Call `upsert` as a streaming sink, using the part name as the label."""
        self.upsert(rows, part.name)

    def increase(self, increments: DataFrame, label: str) -> None:
        """Increment numeric columns without reading the stored values. Expects one row per key."""
        self._store(increments, _ADDING, label)

    def add(self, increments: DataFrame, part: Part) -> None:
        """Call `increase` as a streaming sink, using the part name as the label."""
        self.increase(increments, part.name)

    def with_stored(self, rows: DataFrame) -> DataFrame:
        """Add a `stored` struct with the table's current row for each key, or null if unmatched."""
        current = self.read()
        stored = current.select(*self.keys, struct(*current.columns).alias("stored"))
        return rows.join(stored, self.keys, "left")

    @cached_property
    def _labels(self) -> set[str]:
        """The committed labels. Safe to cache because this instance is the only writer."""
        return {version.label for version in self._versions()}

    def _store(self, rows: DataFrame, kind: str, label: str) -> None:
        if self.has_applied(label):
            return
        version = _Version(len(self._labels), kind, label)
        rows = conform_to_schema(rows, self.schema)
        if version.number and version.number % VERSIONS_PER_SNAPSHOT == 0:
            rows = self._applied(self.read(), rows, kind)
        self._folder.write_once(
            rows.withColumn("_version", lit(version.number)), version.name
        )
        self._labels.add(label)

    def _applied(self, base: DataFrame, changes: DataFrame, kind: str) -> DataFrame:
        if kind == _REPLACING:
            return changes.unionByName(base.join(changes, self.keys, "left_anti"))
        agg_exprs = (
            (
                F.sum(name) if isinstance(field.dataType, NumericType) else F.max(name)
            ).alias(name)
            for name, field in zip(base.columns, base.schema)
            if name not in self.keys
        )
        return (
            base.unionByName(changes)
            .groupBy(*self.keys)
            .agg(*agg_exprs)
            .select(*base.columns)
        )

    def _versions(self) -> list[_Version]:
        split_names = (name.split("-", 2) for name in self._folder.names())
        return [
            _Version(int(number), kind, label) for number, kind, label in split_names
        ]
