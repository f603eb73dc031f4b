"""Small synthetic corpora and pure-Python reference helpers for tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import hypothesis
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import get_data_folder, make_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "no break here nor\x1c\x85here",
    "nul\x00 nul nul\x00\x00",
    "İstanbul ΣΑΣ ß 😀 é ́",
    "x" * 70_000,
    "same " * 200,
    "\n\nlead and trail\r\n\r\n",
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = [
    "key",
    "row",
    "size",
    "order",
    "block",
    "position",
    "n_words",
    "kept",
    "node",
    "count",
    "a.b",
]

deterministic_settings = hypothesis.settings(
    deadline=None, database=None, derandomize=True
)


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    pairs = enumerate(texts) if ids is None else zip(ids, texts, strict=True)
    return make_df(
        spark, DOCUMENTS_SCHEMA, [(doc_id, text, "web") for doc_id, text in pairs]
    )


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select(
        "*",
        *[
            F.create_map(F.lit(name), F.lit(1)).alias(name)
            for name in CONFLICTING_COLUMN_NAMES
        ],
    )


def load_sample_texts(table_name: str = "documents") -> dict[int, str]:
    """Load a table's texts from the smallest sample dataset, keyed by its first column."""
    table = pq.read_table(f"{get_data_folder('sf0.001')}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table["text"].to_pylist()))


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(seed: int, count: int) -> list[str]:
    """Generate random words, with `the` as every fifth word to resemble prose."""
    rng = random.Random(seed)
    return [
        "the" if i % 5 == 4 else "".join(rng.choices("abcdefghiklmnoprstu", k=6))
        for i in range(count)
    ]


def prose(seed: int, count: int = 80) -> str:
    return " ".join(generate_words(seed, count))


def replace_words(words: list[str], *positions: int, tag: object = "") -> list[str]:
    return [
        f"other{tag}x{i}" if i in positions else word for i, word in enumerate(words)
    ]


def assert_no_python_udfs(plan: str) -> None:
    assert not re.search("Python|Pandas|InArrow", plan)
