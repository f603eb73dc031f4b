"""Read and write HTTP records in WARC files (ISO 28500), plain or gzipped, on any file system Spark supports."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repotide.functions.parsing import iso_instant
from repotide.llm.corpus import prepare_arrow_schema

HEADERS_TYPE = "array<struct<name: string, value: string>>"

# Columns that map directly to WARC header fields.
_WARC_HEADER_FIELDS = {
    "record_id": "WARC-Record-ID",
    "warc_type": "WARC-Type",
    "url": "WARC-Target-URI",
    "profile": "WARC-Profile",
    "truncated": "WARC-Truncated",
}
_HTTP_SCHEMA = f"status int, headers {HEADERS_TYPE}, payload binary"
WARC_RECORD_SCHEMA = ", ".join(
    [
        *(f"{name} string" for name in _WARC_HEADER_FIELDS),
        "date timestamp",
        _HTTP_SCHEMA,
    ]
)

_BLANK_LINE = b"\r\n\r\n"
_RECORD_SEPARATOR = b"\r\n\r\nWARC/1."
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"\r\ncontent-length:[ \t]*(\d{1,18})", re.IGNORECASE
)
_HTTP_STATUS_PATTERN = re.compile(rb"HTTP/[\d.]+ +(\d{3})")
_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")
_BATCH_BYTES = 4 << 20


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read each record under `path` as a `WARC_RECORD_SCHEMA` row. Files are streamed, so they can be any size.

    `headers` holds the HTTP headers in order, and `payload` the body. If a content block is not an HTTP response,
    the whole block is the payload. A record shorter than its declared length has `truncated` set to `cut-off`.
    Unparseable fields are null, and bytes that are not a valid record are returned as a payload without WARC headers.
    """
    raw_schema = WARC_RECORD_SCHEMA.replace("date timestamp", "date string")
    arrow_schema = prepare_arrow_schema(spark, raw_schema)

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            (split_id, chunk)
            for batch in batches
            for split_id, chunk in zip(batch[0].to_pylist(), batch[1])
        )
        rows, buffered_bytes = [], 0
        for _, split_chunks in groupby(chunks, key=lambda pair: pair[0]):
            for header, block, is_complete in _iter_records(
                chunk.as_py() for _, chunk in split_chunks
            ):
                rows.append(_parse_record(header, block, is_complete))
                buffered_bytes += len(header) + len(block)
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    chunks_df = spark.read.text(
        path, lineSep=_RECORD_SEPARATOR.decode(), recursiveFileLookup=True
    )
    chunks_df = chunks_df.selectExpr(
        "xxhash64(_metadata.file_path, _metadata.file_block_start) part",
        "binary(value) piece",
    )
    return chunks_df.mapInArrow(parse_partition, raw_schema).withColumn(
        "date", iso_instant(F.col("date"))
    )


def write_warc(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write `WARC_RECORD_SCHEMA` rows to the new directory `path`, one file per partition. Null fields are omitted."""

    def format_header(name: Column, value: Column) -> Column:
        return F.concat(
            F.translate(F.concat(name, F.lit(": "), value), "\r\n", "  "), F.lit("\r\n")
        )

    headers = F.concat_ws(
        "",
        F.transform(
            "headers", lambda header: format_header(header["name"], header["value"])
        ),
    )
    http_header = F.concat(
        F.lit("HTTP/1.1 "), F.col("status"), F.lit(" \r\n"), headers, F.lit("\r\n")
    )
    blocks_df = records.withColumn(
        "block", F.concat_ws("", http_header, F.col("payload").cast("string"))
    )

    utc_timestamp = F.expr(
        "timestampadd(MICROSECOND, unix_micros(date), TIMESTAMP_NTZ '1970-01-01 00:00:00')"
    )
    fields = {field: F.col(name) for name, field in _WARC_HEADER_FIELDS.items()} | {
        "WARC-Date": F.concat(
            F.translate(utc_timestamp.cast("string"), " ", "T"), F.lit("Z")
        ),
        "Content-Type": F.when(
            F.isnotnull("status"), "application/http; msgtype=response"
        ),
        "Content-Length": F.octet_length("block").cast("string"),
    }
    header_lines = [
        format_header(F.lit(field), value) for field, value in fields.items()
    ]
    record = F.concat_ws(
        "", F.lit("WARC/1.1\r\n"), *header_lines, F.lit("\r\n"), "block"
    )
    writer = blocks_df.select(record).write.option("zlib.compress.level", "BEST_SPEED")
    writer.text(path, compression, _BLANK_LINE.decode())


def _iter_records(chunks: Iterable[bytes]) -> Iterator[tuple[bytes, bytes, bool]]:
    """Yield `(header, block, is_complete)` for each record, reassembling blocks that contain the record separator."""
    chunks = iter(chunks)
    for chunk in chunks:
        header, _, block = chunk.partition(_BLANK_LINE)
        if not (length_match := _CONTENT_LENGTH_PATTERN.search(header)):
            yield b"", chunk, False
            continue
        parts = [block]
        content_length = int(length_match[1])
        bytes_read = len(block)
        while (
            bytes_read < content_length
            and (next_chunk := next(chunks, None)) is not None
        ):
            parts.append(next_chunk)
            bytes_read += len(_RECORD_SEPARATOR) + len(next_chunk)
        yield header, _RECORD_SEPARATOR.join(parts)[
            :content_length
        ], bytes_read >= content_length


def _parse_record(header: bytes, block: bytes, is_complete: bool) -> dict:
    fields = {name.lower(): value for name, value in _parse_headers(header)}
    row = {
        name: fields.get(field.lower()) for name, field in _WARC_HEADER_FIELDS.items()
    }
    row |= {
        "url": row["url"] and row["url"].strip("<>"),
        "date": fields.get("warc-date"),
        "payload": block,
    }
    if status_match := _HTTP_STATUS_PATTERN.match(block):
        http_header, *payload = _HEADER_END_PATTERN.split(block, maxsplit=1)
        row |= {
            "status": int(status_match[1]),
            "headers": _parse_headers(http_header),
            "payload": b"".join(payload),
        }
    return row if is_complete else row | {"truncated": "cut-off"}


def _parse_headers(header: bytes) -> list[tuple[str, str]]:
    """Parse header lines into `(name, value)` pairs, skipping the start line and unfolding continuation lines."""
    lines = re.sub(r"\r?\n[ \t]+", " ", header.decode(errors="replace")).split("\n")[1:]
    return [
        (name.strip(), value.strip())
        for name, colon, value in (line.partition(":") for line in lines)
        if colon
    ]
