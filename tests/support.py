"""Helpers for building small test DataFrames and comparing results."""

from __future__ import annotations

import json
import math
import os
import re
import tempfile
from collections.abc import Callable, Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from repotide.sources.schemas import SCHEMAS


def get_data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.001, sf0.01 and sf0.1."
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


def corrupt_files(folder: str | Path, pattern: str) -> None:
    """Corrupt the matching files so that a successful job proves they were not read."""
    files = list(Path(folder).glob(pattern))
    assert files
    for file in files:
        file.write_text("Spoiled on purpose by a test.")


def parse_timestamp(text: str) -> datetime:
    """Parse an ISO 8601 string into a UTC datetime, assuming UTC if it has no time zone."""
    timestamp = datetime.fromisoformat(text)
    return timestamp.replace(tzinfo=timestamp.tzinfo or UTC).astimezone(UTC)


def make_df(
    spark: SparkSession, schema: str, values: Iterable[tuple | dict]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    spark_schema = StructType.fromDDL(schema)
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(spark_schema.names, row, strict=True))
        )
        for row in values
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def table(spark: SparkSession, name: str, values: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with a raw table's schema, defaulting to repository `a/a` and load ID 0."""
    return make_df(
        spark, SCHEMAS[name], [{"repo": "a/a", "_load_id": 0, **row} for row in values]
    )


def make_response(
    resource: str, body: object, load_id: int = 1, page: int = 1, **overrides: object
) -> dict:
    """Build a landed response, by default a successful first attempt. JSON-encode `body` unless it is a string or None."""
    return {
        "repo": "a/a",
        "resource": resource,
        "load_id": load_id,
        "page": page,
        "attempt": 0,
        "status": 200,
        "fetched_at": parse_timestamp("2024-06-01T10:00:00.75"),
        "body": body if body is None or isinstance(body, str) else json.dumps(body),
        **overrides,
    }


def responses(spark: SparkSession, values: Iterable[dict]) -> DataFrame:
    return make_df(spark, SCHEMAS["responses"], values)


def make_failing_df(df: DataFrame) -> DataFrame:
    """Return a DataFrame with the same schema that raises an error when any row is evaluated."""
    return df.where("assert_true(rand() < 0, 'made-up failure') IS NULL")


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in DataFrame order, with timestamps in UTC."""
    return _to_tuples((df.select(*columns) if columns else df).toArrow())


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls first."""
    return sort_rows(collect_rows(df, *columns))


def sort_rows(values: Iterable[tuple]) -> list[tuple]:
    return sorted(values, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows and their duplicate counts match in any order, comparing floats with a tolerance."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection in UTC with a view for each Parquet table in `folder`."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(folder).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def query_rows(folder: str, sql: str) -> list[tuple]:
    return _to_tuples(_query_arrow_table(folder, sql))


def assert_matches_sql(df: DataFrame, folder: str, sql: str) -> None:
    """Assert that `df` has the same column names, types and rows as `sql` run on the tables in `folder`."""
    actual = df.toArrow()
    expected = _query_arrow_table(folder, sql)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))


def get_executed_plan(df: DataFrame) -> str:
    """Execute `df` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def measure_shuffled_rows(
    spark: SparkSession, job: Callable[[], object]
) -> tuple[object, int]:
    """Run `job` and return its result and the number of shuffle records written."""
    return _measure_task_metric(spark, job, "Shuffle Records Written")


def measure_rows_read(
    spark: SparkSession, job: Callable[[], object]
) -> tuple[object, int]:
    """Run `job` and return its result and the number of rows read from files."""
    return _measure_task_metric(spark, job, "Records Read")


def _measure_task_metric(
    spark: SparkSession, job: Callable[[], object], metric: str
) -> tuple[object, int]:
    """Run `job` and return its result and `metric` summed across tasks, read from a temporary event log."""
    spark_context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    log_conf = (
        spark_context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with tempfile.TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
            log_conf,
        )
        listener.start()
        spark_context.addSparkListener(listener)
        try:
            result = job()
            spark_context.listenerBus().waitUntilEmpty()
        finally:
            spark_context.removeSparkListener(listener)
            listener.stop()
        counts = re.findall(rf'"{metric}":(\d+)', Path(log_dir, "events").read_text())
    return result, sum(map(int, counts))


def _query_arrow_table(folder: str, sql: str) -> pa.Table:
    with connect_duckdb(folder) as connection:
        return pa.table(connection.sql(sql))


def _get_column_types(arrow_table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).partition("[")[0]) for field in arrow_table.schema
    ]


def _to_tuples(arrow_table: pa.Table) -> list[tuple]:
    columns = [
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in arrow_table.columns
    ]
    return list(zip(*(column.to_pylist() for column in columns)))


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right
