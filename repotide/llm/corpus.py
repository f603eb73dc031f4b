"""Shared Spark helpers for the corpus operators: tokenization, row keys, Arrow transforms and materialization."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from repotide.session import new_work_folder

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The type of `text_key`.
KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"

# Tasks process about this much text at a time, so that their arrays fit in the CPU cache.
_SLICE_BYTES = 1 << 20

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

BatchTransform = Callable[[pa.RecordBatch], Iterable[Sequence]]


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def extract_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    return F.size(extract_words(text)).cast("bigint")


def text_key() -> Column:
    """Build `key`, a non-null join key of id and text hash, so rows with null or duplicate ids can be joined."""
    return (
        F.struct(F.col("doc_id").cast("bigint"), F.xxhash64(text_or_empty()))
        .cast(KEY_TYPE)
        .alias("key")
    )


def row_as_struct() -> Column:
    """Pack all columns into a `row` struct to avoid name collisions with temporary columns. `row.*` unpacks it."""
    return F.struct("*").alias("row")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row however often it is referenced, even inside lambdas."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def map_slices(
    df: DataFrame,
    transform: BatchTransform,
    schema: str,
    slice_bytes: int = _SLICE_BYTES,
) -> DataFrame:
    """Apply `transform` to slices of about `slice_bytes` of text. It must yield lists of columns in `schema` order."""
    arrow_schema = prepare_arrow_schema(df.sparkSession, schema)

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in iter_batch_slices(batch, slice_bytes):
                for columns in transform(batch_slice):
                    yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(transform_batches, schema)


def prepare_arrow_schema(spark: SparkSession, schema: str) -> pa.Schema:
    """Convert a DDL `schema` to the Arrow schema tasks must return. Also add this package to local workers' PYTHONPATH."""
    environment = spark.sparkContext.environment
    root = str(Path(__file__).resolve().parents[2])
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys([*paths, root]))
    use_large_types = (
        spark.conf.get("spark.sql.execution.arrow.useLargeVarTypes") == "true"
    )
    return to_arrow_schema(
        StructType.fromDDL(schema), prefers_large_types=use_large_types
    )


def iter_batch_slices(
    batch: pa.RecordBatch, slice_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield consecutive non-empty slices of a batch. A slice exceeds `slice_bytes` of text by at most its last row."""
    row_sizes = np.ones(batch.num_rows, np.int64)
    for column in batch.columns:
        if column.type in (
            pa.string(),
            pa.binary(),
            pa.large_string(),
            pa.large_binary(),
        ):
            row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
    starts = np.flatnonzero(
        np.diff((np.cumsum(row_sizes) - row_sizes) // slice_bytes, prepend=-1)
    )
    for start, end in zip(starts, [*starts[1:], batch.num_rows]):
        yield batch.slice(start, end - start)


def materialize_to_storage(df: DataFrame) -> DataFrame:
    """Materialize `df` to shared storage, where it survives executor loss, and clean up its upstream shuffle files."""
    spark = df.sparkSession
    path = new_work_folder(spark, "step")
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        if previous_setting != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)
