"""Readers for Parquet tables in a data folder and for warehouse SQL queries."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.sources.files import stream_files


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from `data_dir`."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a table file by file. Use a replay if row order matters."""
    schema = read_table(spark, data_dir, name).schema
    return stream_files(spark, table_path(data_dir, name), "parquet", schema)


def read_query(
    spark: SparkSession, query: str, jdbc_url: str | None = None
) -> DataFrame:
    """Run a SQL query on the session catalog, or on an external database if `jdbc_url` is set.

    The JDBC read uses a single connection, so use it only for small result sets.
    """
    if jdbc_url is None:
        return spark.sql(query)
    return spark.read.format("jdbc").options(url=jdbc_url, query=query).load()
