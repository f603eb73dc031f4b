"""Surrogate keys and column name normalization."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

from repotide.functions.parsing import serialize_json

# Separates nesting levels in flattened column names, and the parent table from the array field in child table names.
SEPARATOR = "__"

_SNAKE_CASE_PATTERN = re.compile(r"[a-z0-9]++(?:_[a-z0-9]++)*+")
_WORD_PATTERN = r"[A-Z]+(?![a-z])|[A-Z]?[a-z0-9]+"


def quoted(name: str) -> str:
    """Quote `name` as a SQL identifier so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def is_plain_name(key: str) -> bool:
    return _SNAKE_CASE_PATTERN.fullmatch(key) is not None


def normalize_column_name(key: str, taken: Collection[str] = ()) -> str:
    """Convert a JSON key to a unique column name that is stable across loads.

    Lowercase snake_case keys are unchanged unless they are in `taken`. All other keys get a hash of the
    original key as a suffix to avoid collisions, such as `Name` with `name` or `a__b` with `b` nested in `a`.
    """
    if is_plain_name(key) and key not in taken:
        return key
    return "_".join(
        [*re.findall(_WORD_PATTERN, key), hashlib.sha256(key.encode()).hexdigest()[:8]]
    ).lower()


def safe_name_of(key: Column) -> Column:
    """Column expression version of `normalize_column_name`, for when there are too many keys to collect."""
    parts = F.array_append(
        F.regexp_extract_all(key, F.lit(_WORD_PATTERN), 0),
        F.sha2(key, 256).substr(1, 8),
    )
    return F.when(key.rlike(rf"^{_SNAKE_CASE_PATTERN.pattern}\z"), key).otherwise(
        F.lower(F.array_join(parts, "_"))
    )


def row_id(*key: str) -> Column:
    """Hash the `key` columns into a surrogate key that is stable across runs.

    The columns are serialized as JSON first, which distinguishes nulls from values and preserves column boundaries.
    """
    return F.sha2(serialize_json(F.struct(*map(quoted, key))), 256).substr(1, 32)
