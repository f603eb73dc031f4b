"""Profile JSON records to infer their fields and value kinds without a predefined schema."""

from __future__ import annotations

import math
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repotide.functions.parsing import (
    NUMBER_MARKER,
    iso_instant,
    unquote_json_numbers,
    whole_number,
)
from repotide.operators.joins import union_all
from repotide.session import checkpoint

# Value kinds are more granular than JSON types. `huge` is an integer that overflows 64 bits, and `whole` is one written
# with a decimal point or exponent, like 12.0. `digits` and `instant` are integer and ISO-8601 timestamp strings.
NUMBER_KINDS = ("integer", "huge", "whole", "fraction")
TEXT_KINDS = ("digits", "instant", "text")

# Candidate data types and the kinds each accepts, in priority order. A field gets the first that accepts all its values.
DATA_TYPES = {
    "bigint": ("integer", "huge"),
    "double": NUMBER_KINDS,
    "boolean": ("boolean",),
    "list": ("list",),
    "timestamp": ("instant",),
    "text": TEXT_KINDS,
}
MIXED = "mixed"

_LEVELS_PER_PASS = 3


def infer_data_type(kinds: Collection[str]) -> str:
    """Return the narrowest data type compatible with all `kinds`."""
    return next(
        (
            name
            for name, allowed_kinds in DATA_TYPES.items()
            if set(kinds) <= set(allowed_kinds)
        ),
        MIXED,
    )


def value_kind(value: Column, spark_type: Column) -> Column:
    """Return a variant's kind given its `schema_of_variant`, or null for JSON null.

    Numbers should already be tagged with `NUMBER_MARKER`.
    """
    text = value.cast("string")
    token = unquote_json_numbers(text)
    number_kind = (
        F.when(
            token.rlike(r"^-?\d+\z"),
            F.when(token.try_cast("bigint").isNull(), "huge").otherwise("integer"),
        )
        .when(whole_number(token).isNotNull(), "whole")
        .otherwise("fraction")
    )
    text_kind = (
        F.when(~F.ascii(text).between(ord("0"), ord("9")), "text")
        .when(iso_instant(text).isNotNull(), "instant")
        .when(text.rlike(r"^[0-9]+\z") & text.try_cast("bigint").isNotNull(), "digits")
        .otherwise("text")
    )
    return (
        F.when((spark_type == "STRING") & ~text.startswith(NUMBER_MARKER), text_kind)
        .when(spark_type == "BIGINT", "integer")
        .when(spark_type == "BOOLEAN", "boolean")
        .when(spark_type.startswith("OBJECT"), "object")
        .when(spark_type.startswith("ARRAY"), "list")
        .when(spark_type != "VOID", number_kind)
    )


def profile_fields(
    records: DataFrame,
    record_col: Column,
    by: Sequence[str],
    enter_lists: bool,
    depth: float = math.inf,
) -> DataFrame:
    """Count the values in the variant `record_col` as `n_values`, grouped by `by`, `path` and `kind`.

    `path` is the array of keys leading to a value. It is empty for the root and contains a null for each
    list level. JSON nulls are not counted. Each pass traverses three nesting levels, and only more deeply
    nested values go on to the next pass, until `depth` is reached.
    """
    is_container = F.col("kind").isin(["object", "list"] if enter_lists else ["object"])
    needs_expansion = (F.col("depth") == _LEVELS_PER_PASS) & is_container
    nodes = records.select(
        *by, F.array().cast("array<string>").alias("prefix"), record_col.alias("node")
    )
    pass_results = []
    while True:
        leaves = _explode_leaves(nodes, enter_lists)
        counts = checkpoint(
            _count_nodes(leaves, by, least_depth=1 if pass_results else 0)
        )
        pass_results.append(counts.drop("depth"))
        if (
            len(pass_results) * _LEVELS_PER_PASS >= depth
            or counts.filter(needs_expansion).isEmpty()
        ):
            return union_all(pass_results)
        nodes = checkpoint(
            leaves.filter(needs_expansion).selectExpr(
                *by, f"{_path_sql(_LEVELS_PER_PASS)} AS prefix", "node"
            )
        )


def _explode_leaves(nodes: DataFrame, enter_lists: bool) -> DataFrame:
    """Return one row per leaf `node`, with its `kind`, its `depth` and the position and key at each level."""
    node = F.col("node")
    expandable_node = (
        node if enter_lists else F.when(node.try_cast("struct<>").isNotNull(), node)
    )
    df = nodes.withColumn("depth", F.lit(0))
    for level in range(1, _LEVELS_PER_PASS + 1):
        children = nodes.sparkSession.tvf.variant_explode_outer(F.col("opened").outer())
        df = (
            df.withColumn("opened", expandable_node)
            .lateralJoin(children.toDF(f"position{level}", f"key{level}", "member"))
            .withColumns(
                {
                    "node": F.coalesce("member", node),
                    "depth": F.expr("depth + int(member IS NOT NULL)"),
                }
            )
            .drop("member")
        )
    return df.withColumn("type", F.schema_of_variant(node)).withColumn(
        "kind", value_kind(node, F.col("type"))
    )


def _count_nodes(leaves: DataFrame, by: Sequence[str], least_depth: int) -> DataFrame:
    """Count leaves and their ancestors. Each ancestor object or list is counted once, via its first leaf."""
    levels = range(1, _LEVELS_PER_PASS + 1)
    branch_levels_sql = ", ".join(
        f"IF(position{level} > 0, {level}, 0)" for level in levels
    )
    key_cols = [f"key{level}" for level in levels]
    path_counts = leaves.groupBy(
        *by,
        "prefix",
        *key_cols,
        "depth",
        "kind",
        F.expr(f"greatest({branch_levels_sql}) AS last_turn"),
    ).count()

    def build_node_sql(depth: int) -> str:
        container_kind = (
            f"IF(key{depth + 1} IS NULL, 'list', 'object')"
            if depth < _LEVELS_PER_PASS
            else "NULL"
        )
        kind = f"CASE WHEN depth = {depth} THEN kind WHEN depth > {depth} THEN {container_kind} END"
        return f"struct({depth} AS depth, {_path_sql(depth)} AS path, {kind} AS kind)"

    path_nodes_sql = ", ".join(
        build_node_sql(depth) for depth in range(least_depth, _LEVELS_PER_PASS + 1)
    )
    return (
        path_counts.selectExpr(
            *by, "count", "last_turn", f"inline(array({path_nodes_sql}))"
        )
        .filter("kind IS NOT NULL AND depth >= last_turn")
        .groupBy(*by, "depth", "path", "kind")
        .agg(F.sum("count").alias("n_values"))
    )


def _path_sql(depth: int) -> str:
    keys = ", ".join(f"key{level}" for level in range(1, depth + 1))
    return f"concat(prefix, array({keys}))"
