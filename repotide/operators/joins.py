"""Joins and unions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repotide.functions.identifiers import quoted


def null_safe_join(
    df: DataFrame, other: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join with null-safe equality, tolerating skewed join keys in `df`.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle and
    nothing downstream relies on the partitioning. A plain join to `groupBy(on).agg(...)` fails the first condition.
    Null-safe keys are hashed differently from plain keys, so this join gets its own shuffles: Spark
    broadcasts `other` if it is small enough, and otherwise splits a skewed key across multiple tasks.
    """
    key_aliases = {name: f"_other_{name}" for name in on}
    condition = " AND ".join(
        f"{quoted(name)} <=> {quoted(alias)}" for name, alias in key_aliases.items()
    )
    return df.join(other.withColumnsRenamed(key_aliases), F.expr(condition), how).drop(
        *key_aliases.values()
    )


def join_children(
    parents: DataFrame, children: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each parent row to the child rows whose `_parent_id` matches its `_row_id`.

    Columns present on both sides come from the parent, except `value`, which is always the array element.
    """
    if "value" in children.columns:
        parents = parents.drop("value")
    shared_cols = [
        name
        for name in children.columns
        if name in parents.columns and name != "_parent_id"
    ]
    return parents.join(
        children.drop(*shared_cols).withColumnRenamed("_parent_id", "_row_id"),
        "_row_id",
        how,
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
