"""Write a corpus as Simple-8b encoded token ids in a given sort order, and read it back.

A token directory holds two Parquet tables, so Spark's output committers make the write safe on any file system:

* `shards`: one file per range partition, one row per document. `words` holds the document's Simple-8b words and
  `exceptions` its escaped values, both little-endian 64-bit. Block `i` starts at token `i * block_ids` and at
  word `block_offsets[i]`. `shard_start` is the document's token offset within its `shard`.
* `manifest`: one row per shard with `n_documents`, `n_tokens` and `first_token`, the shard's global token
  offset. It is written last, so a directory without a manifest is incomplete.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repotide.llm import simple8b
from repotide.llm.corpus import (
    prepare_arrow_schema,
    map_slices,
    iter_batch_slices,
    text_or_empty,
)
from repotide.llm.tokenizing import encoder_for, get_tokenizer_path
from repotide.llm.words import from_binary, lengths_to_offsets, ranges, to_binary
from repotide.operators.joins import null_safe_join
from repotide.operators.windows import with_running_total
from repotide.session import new_work_folder
from repotide.sources.folders import read_with_inferred_schema

VOCABULARY_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2

_ENCODED_SCHEMA = "doc_id bigint, shard_start bigint, n_tokens bigint, block_offsets array<int>, words binary, exceptions binary"
_SHARD_SCHEMA = f"{_ENCODED_SCHEMA}, block_ids int, shard int"
_MANIFEST_SCHEMA = "shard int, n_documents bigint, n_tokens bigint, first_token bigint"

_CORRUPT_SHARD_MESSAGE = (
    "A token shard is damaged: its words do not hold the ids that its offsets promise."
)

# Larger slices have a higher share of duplicate words, which only need to be encoded once.
_SLICE_BYTES = 2 << 20
_ROW_GROUP_BYTES = 32 << 20


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    eos_token_id: int = EOS_TOKEN_ID,
    order: Sequence[Column] = (),
    block_ids: int = 256,
) -> None:
    """Tokenize each text in full, append `eos_token_id`, and write the ids to the new directory `path`.

    Documents are sorted ascending by `order`, then `doc_id`, with nulls first and ties broken by the text's hash.
    Null or empty text produces only the EOS token. Duplicate rows are preserved, and empty input produces empty
    tables. Only text is shuffled: tokenizing, packing and writing all happen in the same task.
    """
    spark = docs.sparkSession
    # Duplicate rows are interchangeable, so sorting by input partition id lets them spread across shards.
    sort_keys = [
        *order,
        F.col("doc_id"),
        F.xxhash64(text_or_empty()),
        F.spark_partition_id(),
    ]
    key_names = [f"key_{i}" for i in range(len(sort_keys))]
    keyed_df = docs.select(
        F.col("doc_id").cast("bigint"), F.make_valid_utf8(text_or_empty()), *sort_keys
    )
    sorted_df = (
        keyed_df.toDF("doc_id", "text", *key_names)
        .orderBy(*key_names)
        .select("doc_id", "text")
    )
    schema = prepare_arrow_schema(spark, _ENCODED_SCHEMA)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        for batch in batches:
            for rows in iter_batch_slices(batch, _SLICE_BYTES):
                ids, bounds = encoder_for(tokenizer_file).encode(rows["text"])
                ids = np.insert(ids, bounds[1:], eos_token_id)
                bounds = bounds + np.arange(len(bounds))
                packed = _pack_documents(ids, bounds, block_ids)
                yield pa.record_batch(
                    [rows["doc_id"], offset + bounds[:-1], np.diff(bounds), *packed],
                    schema=schema,
                )
                offset += len(ids)

    shards_df = sorted_df.mapInArrow(encode_partition, _ENCODED_SCHEMA)
    shards_df = shards_df.withColumns(
        {"block_ids": F.lit(block_ids), "shard": F.spark_partition_id()}
    )
    options = {
        "parquet.block.size": _ROW_GROUP_BYTES,
        "parquet.enable.dictionary#words": "false",
    }
    shards_df.write.options(**options).parquet(f"{path}/shards", compression="none")

    by_shard = _read_shards(spark, path).groupBy("shard")
    sizes_df = by_shard.agg(
        F.count("*").alias("n_documents"), F.sum("n_tokens").alias("n_tokens")
    )
    totals_df = with_running_total(
        sizes_df, "n_tokens", ["shard"], "through", block=F.shiftright("shard", 12)
    )
    manifest_df = totals_df.selectExpr(
        "shard", "n_documents", "n_tokens", "through - n_tokens AS first_token"
    )
    manifest_df.write.parquet(f"{path}/manifest")


def read_tokens(
    spark: SparkSession, path: str, ids_expr: Column | None = None
) -> DataFrame:
    """Return `doc_id`, `start` (the global token offset), `n_tokens` and `ids` for each stored document.

    `ids` is binary, holding little-endian unsigned 32-bit integers. Pass `ids_expr` to replace it with a derived column.
    """
    schema = "doc_id bigint, shard int, shard_start bigint, n_tokens bigint, ids binary"
    decoded_df = map_slices(_read_shards(spark, path), _unpack_documents, schema)
    decoded_df = decoded_df.select(
        *decoded_df.columns[:-1], "ids" if ids_expr is None else ids_expr
    )
    joined_df = null_safe_join(
        decoded_df, read_manifest(spark, path).select("shard", "first_token"), ["shard"]
    )
    return joined_df.select(
        "doc_id", F.expr("first_token + shard_start AS start"), *decoded_df.columns[3:]
    )


def read_token_range(spark: SparkSession, path: str, start: int, end: int) -> DataFrame:
    """Like `read_tokens`, but limited to token offsets [`start`, `end`), e.g. to replay a training step or resume a run.

    The manifest is used to prune shards, and the block offsets to select the words to decode. For a document that
    crosses a range boundary, `start`, `n_tokens` and `ids` cover only the overlap. A range with no tokens returns no rows.
    """

    def overlaps_range(offset: Column) -> Column:
        return F.greatest(offset, F.lit(start)) < F.least(
            offset + F.col("n_tokens"), F.lit(end)
        )

    manifest_df = (
        read_manifest(spark, path)
        .filter(overlaps_range(F.col("first_token")))
        .select("shard", "first_token")
    )
    shards_df = _read_shards(spark, path).filter(
        F.col("shard").between(*manifest_df.agg(F.min("shard"), F.max("shard")).first())
    )
    doc_start = F.col("first_token") + F.col("shard_start")
    local_start = F.greatest(start - doc_start, F.lit(0))
    local_end = F.least(end - doc_start, F.col("n_tokens"))
    first_block = F.floor(local_start / F.col("block_ids"))
    end_block = F.ceil(local_end / F.col("block_ids"))
    offsets = F.array_append("block_offsets", (F.length("words") / 8).cast("int"))
    overlapping_df = null_safe_join(shards_df, manifest_df, ["shard"]).filter(
        overlaps_range(doc_start)
    )
    ranges_df = overlapping_df.select(
        "doc_id",
        (doc_start + local_start).alias("start"),
        (local_end - local_start).alias("n_tokens"),
        (local_start % F.col("block_ids")).alias("skipped"),
        F.get(offsets, first_block.cast("int")).alias("first_word"),
        F.get(offsets, end_block.cast("int")).alias("end_word"),
        "words",
        "exceptions",
    )
    return map_slices(
        ranges_df,
        _unpack_ranges,
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{path}/manifest")


def compute_token_checksums(spark: SparkSession, path: str) -> DataFrame:
    """Like `read_tokens`, but replace each document's `ids` with their CRC-32 checksum, `ids_crc32`."""
    return read_tokens(spark, path, F.crc32("ids").alias("ids_crc32"))


def stored_order() -> list[Column]:
    """Return sort keys for `order` that preserve file order, or input order for rows not read from files."""
    # Spark pads part numbers to only five digits, so part-100000 would sort before part-20000 by name.
    part_number = F.regexp_extract(
        F.input_file_name(), r"/part-(\d+)[^/]*$", 1
    ).try_cast("bigint")
    return [
        part_number,
        F.input_file_name(),
        F.input_file_block_start(),
        F.monotonically_increasing_id(),
    ]


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards")


def _pack_documents(
    ids: np.ndarray, bounds: np.ndarray, block_ids: int
) -> list[pa.Array]:
    """Pack each document's token ids into the `block_offsets`, `words` and `exceptions` columns."""
    n_blocks = -(-np.diff(bounds) // block_ids)
    block_starts = (
        np.repeat(bounds[:-1], n_blocks)
        + ranges(np.zeros_like(n_blocks), n_blocks) * block_ids
    )
    packed = simple8b.pack(ids, np.append(block_starts, len(ids)))
    first_block = lengths_to_offsets(n_blocks)
    first_word = packed.block_offsets[first_block]
    relative_offsets = packed.block_offsets[:-1] - np.repeat(first_word[:-1], n_blocks)
    return [
        pa.ListArray.from_arrays(
            first_block.astype(np.int32), relative_offsets.astype(np.int32)
        ),
        to_binary(packed.words.astype("<u8"), first_word),
        to_binary(
            packed.exceptions.astype("<u8"), packed.exception_offsets[first_block]
        ),
    ]


def _unpack_documents(rows: pa.RecordBatch) -> Iterator[list]:
    """Decode all blocks at once, validating block offsets and token counts against each row's metadata."""
    words, first_word = from_binary(rows["words"], "<u8")
    ids, word_offsets = simple8b.unpack(
        words, from_binary(rows["exceptions"], "<u8")[0]
    )
    bounds = word_offsets[first_word]

    n_blocks = rows["block_offsets"].value_lengths().to_numpy()
    block_words = (
        np.repeat(first_word[:-1], n_blocks)
        + rows["block_offsets"].flatten().to_numpy()
    )
    block_starts = word_offsets.take(block_words, mode="clip") - np.repeat(
        bounds[:-1], n_blocks
    )
    expected_starts = ranges(np.zeros_like(n_blocks), n_blocks) * np.repeat(
        rows["block_ids"].to_numpy(), n_blocks
    )
    if (block_starts != expected_starts).any() or (
        np.diff(bounds) != rows["n_tokens"].to_numpy()
    ).any():
        raise ValueError(_CORRUPT_SHARD_MESSAGE)
    yield [
        rows["doc_id"],
        rows["shard"],
        rows["shard_start"],
        np.diff(bounds),
        to_binary(ids.astype("<u4"), bounds),
    ]


def _unpack_ranges(rows: pa.RecordBatch) -> Iterator[list]:
    """Decode words [`first_word`, `end_word`) of each document, drop `skipped` ids and keep the next `n_tokens`."""
    words, word_bounds = from_binary(rows["words"], "<u8")
    starts, ends, skipped, counts = (
        rows[name].to_numpy()
        for name in ("first_word", "end_word", "skipped", "n_tokens")
    )
    if ((ends < starts) | (ends > np.diff(word_bounds))).any():
        raise ValueError(_CORRUPT_SHARD_MESSAGE)
    word_indices = ranges(word_bounds[:-1] + starts, ends - starts)
    ids, word_offsets = simple8b.unpack_selected(
        words, from_binary(rows["exceptions"], "<u8")[0], word_indices
    )
    bounds = word_offsets[lengths_to_offsets(ends - starts)]
    if (np.diff(bounds) < skipped + counts).any():
        raise ValueError(_CORRUPT_SHARD_MESSAGE)
    selected_ids = ids[ranges(bounds[:-1] + skipped, counts)].astype("<u4")
    yield [
        rows["doc_id"],
        rows["start"],
        counts,
        to_binary(selected_ids, lengths_to_offsets(counts)),
    ]


def run_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write token ids sorted by `doc_id`, then read back each document's offset, length and checksum."""
    path = new_work_folder(spark, "tokens")
    write_tokens(
        read_with_inferred_schema(spark, folder, "documents"),
        path,
        get_tokenizer_path(VOCABULARY_FILE),
    )
    return compute_token_checksums(spark, path)
