"""Read plain Parquet from a directory with one `<name>.parquet` per table, or from a landing directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from repotide.sources.files import glob_paths
from repotide.sources.schemas import SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its declared schema. No file is opened until an action runs."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, name) for name in names]


def read_with_inferred_schema(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table, inferring the schema from its files."""
    return spark.read.parquet(table_path(folder, name))


def read_landing_table(spark: SparkSession, landing_path: str, name: str) -> DataFrame:
    """Read all Parquet files under `landing_path` with the declared schema of table `name`."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        landing_path, **landing_options(spark, landing_path)
    )


def landing_options(spark: SparkSession, landing_path: str) -> dict[str, bool]:
    """Return reader options: partition discovery for `column=value` subdirectories, otherwise recursive lookup."""
    return {"recursiveFileLookup": not glob_paths(spark, f"{landing_path}/*=*")}
