"""Training tables in the Spark catalog: an integer `id` and nullable double columns."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id, struct

from tallyloom.operators.ordered import prepare_ordered_rows
from tallyloom.sinks.parts import Part, PartTable, create_database, quote_identifier

IDENTIFIER_PATTERN = "[a-z][a-z0-9_]*"
ID = "id"

# Lineage columns for rows appended by a request. Valid user column names cannot collide with these.
ORIGIN_COLUMNS = {"_request_id": "bigint", "_record_no": "int"}


class UnknownTableError(LookupError):
    """Raised when the requested training table does not exist."""


def _validate_identifier(name: str) -> None:
    if not re.fullmatch(IDENTIFIER_PATTERN, name):
        raise ValueError(
            f"{name!r} is not a lower-case letter followed by letters, digits or _"
        )


def _build_schema_ddl(columns: Sequence[str]) -> str:
    types = {ID: "bigint", **dict.fromkeys(columns, "double"), **ORIGIN_COLUMNS}
    return ", ".join(
        f"{quote_identifier(name)} {dtype}" for name, dtype in types.items()
    )


class TrainingTables:
    """Manages the training tables in one database. Assumes a single writer at a time."""

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        """Create the database if it does not exist, at `location` if provided."""
        self.spark = spark
        self.database = database
        create_database(spark, database, location)

    def names(self) -> list[str]:
        """Return all table names in sorted order."""
        tables = self.spark.sql(
            f"SHOW TABLES IN {quote_identifier(self.database)}"
        ).collect()
        # Exclude temporary views by namespace, which is empty even if another thread just dropped one.
        return sorted(row.tableName for row in tables if row.namespace)

    def exists(self, name: str) -> bool:
        """Return whether the table exists."""
        _validate_identifier(name)
        return self.spark.catalog.tableExists(self._qualified(name))

    def columns(self, name: str) -> list[str]:
        """Return the table's user-defined columns in declaration order."""
        self._require(name)
        all_columns = self.spark.table(self._qualified(name)).columns
        return [
            column
            for column in all_columns
            if column != ID and not column.startswith("_")
        ]

    def create(self, name: str, columns: Sequence[str]) -> bool:
        """Create an empty table if it does not exist. Return whether it was created."""
        for column in columns:
            _validate_identifier(column)
        if not columns or ID in columns or len(set(columns)) != len(columns):
            raise ValueError(
                f"a table needs distinct columns other than {ID!r}, not {columns}"
            )
        if self.exists(name):
            return False
        PartTable(self.spark, f"{self.database}.{name}", _build_schema_ddl(columns))
        return True

    def drop(self, name: str) -> None:
        """Drop the table and its data."""
        self._require(name)
        self.spark.sql(f"DROP TABLE {self._qualified(name)}")

    def read(self, name: str) -> DataFrame:
        """Read the table without the ID and lineage columns."""
        return self.read_with_ids(name).drop(ID, *ORIGIN_COLUMNS)

    def read_with_ids(self, name: str) -> DataFrame:
        """Read the table, including the ID and lineage columns."""
        return self._table(name).read()

    def highest_id(self, name: str) -> int:
        """Return the highest assigned ID, which is also the row count."""
        return self.read_with_ids(name).agg(F.max(ID)).first()[0] or 0

    def append(self, name: str, df: DataFrame, order: Sequence[str] = ()) -> None:
        """Append rows by column name, assigning sequential IDs after the current maximum.

        IDs are assigned by the `order` columns, falling back to input order.
        """
        columns = [column for column in self.columns(name) if column in df.columns]
        sort_key = struct(*order, monotonically_increasing_id().alias("_row_id"))
        keyed_df = df.select(*columns, sort_key.alias("_place"))
        numbered_df = (
            prepare_ordered_rows(keyed_df, [], ["_place"])
            .running_sum({ID: lit(1)})
            .frame()
        )
        part = Part("append", len(self._table(name).names()))
        self.insert(
            name, numbered_df.withColumn(ID, col(ID) + self.highest_id(name)), part
        )

    def insert(self, name: str, df: DataFrame, part: Part) -> None:
        """Write rows with preassigned IDs as one part, filling missing columns with null."""
        missing = [
            c for c in (*self.columns(name), *ORIGIN_COLUMNS) if c not in df.columns
        ]
        self._table(name).write(df.withColumns(dict.fromkeys(missing, lit(None))), part)

    def _qualified(self, name: str) -> str:
        return quote_identifier(f"{self.database}.{name}")

    def _require(self, name: str) -> None:
        if not self.exists(name):
            raise UnknownTableError(f"no table {name!r} in {self.database!r}")

    def _table(self, name: str) -> PartTable:
        return PartTable(
            self.spark, f"{self.database}.{name}", _build_schema_ddl(self.columns(name))
        )
