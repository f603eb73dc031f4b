"""Select which JSON fields become columns when records may contain dynamic keys, such as ids.

Rejecting a field loses no data: `normalize` stores the full record whenever it has a rejected field. Each decision
depends only on one load and the previously accepted fields, so batching loads does not change the result.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repotide.functions.identifiers import SEPARATOR, safe_name_of
from repotide.operators.joins import null_safe_join

# Name suffixes of a field's type variant columns.
VARIANT_COLUMN_SUFFIXES = ("v_bigint", "v_boolean", "v_digits", "v_double", "v_string")

# Name given to a list nested directly inside another list.
NESTED_LIST_NAME = "_items"

_RESERVED_NAME_PARTS = ("", "value", NESTED_LIST_NAME, *VARIANT_COLUMN_SUFFIXES)


@dataclass(frozen=True)
class FieldLimits:
    """Limits on which fields become columns.

    `fields` caps the total field count across a resource's tables. If a load has more than `keys` distinct keys
    under one path, only the most frequent become fields. A field's nesting depth must be less than `depth`, and
    its name, which may be used as a directory name, is limited to `name_length` characters.
    """

    fields: int = 2000
    keys: int = 250
    depth: int = 18
    name_length: int = 160

    def allow_path(self) -> Column:
        return (F.size("path") < self.depth) & (
            F.length(F.array_join(_name_parts(), SEPARATOR)) <= self.name_length
        )


def field_name(parts: Iterable[str]) -> str:
    """Return the base name shared by a field's column, variant columns and child table."""
    return SEPARATOR.join(part for part in parts if part not in _RESERVED_NAME_PARTS)


def apply_field_limits(
    profile: DataFrame, existing_fields: Collection[str], limits: FieldLimits
) -> DataFrame:
    """Filter a per-`_load_id` profile to the existing or newly accepted fields that have a column in each load."""
    name = F.array_join(
        F.filter(_name_parts(), lambda part: ~part.isin(*_RESERVED_NAME_PARTS)),
        SEPARATOR,
    )
    fields = profile.filter(limits.allow_path()).withColumn("name", name)
    is_existing = F.col("name").isin(list(existing_fields))

    path_keys = ["_load_id", "path"]
    prefixes = fields.selectExpr(
        *path_keys,
        "explode(transform(path, (key, i) -> slice(path, 1, i + 1))) AS step",
    )
    dynamic_paths = null_safe_join(
        prefixes,
        _find_dynamic_keys(profile, limits.keys),
        ["_load_id", "step"],
        "left_semi",
    ).select(*path_keys)
    candidates = fields.filter(~is_existing & (F.col("kind") != "object")).join(
        dynamic_paths, path_keys, "left_anti"
    )
    priorities = candidates.groupBy("name").agg(
        F.expr("min(struct(_load_id, -n_values)) AS claim")
    )
    accepted = priorities.orderBy("claim", "name").limit(
        max(limits.fields - len(existing_fields), 0)
    )
    return (
        fields.join(accepted, "name", "left")
        .filter(is_existing | F.expr("_load_id >= claim._load_id"))
        .drop("claim")
    )


def _find_dynamic_keys(profile: DataFrame, max_keys: int) -> DataFrame:
    """Return each load's key paths (`step`) where over `max_keys` keys of the same parent are at least as frequent."""
    keys = profile.filter("try_element_at(path, -1) IS NOT NULL").groupBy(
        "_load_id", F.col("path").alias("step")
    )
    keys = keys.agg(F.sum("n_values").alias("uses")).withColumn(
        "parent", F.expr("slice(step, 1, size(step) - 1)")
    )
    group_cols = ["_load_id", "parent", "uses"]
    cumulative_count = F.sum("count").over(
        Window.partitionBy("_load_id", "parent").orderBy(F.desc("uses"))
    )
    over_limit = (
        keys.groupBy(*group_cols)
        .count()
        .withColumn("as_common", cumulative_count)
        .filter(F.col("as_common") > max_keys)
    )
    return null_safe_join(keys, over_limit, group_cols, "left_semi").select(
        "_load_id", "step"
    )


def _name_parts() -> Column:
    return F.transform(
        "path", lambda key: F.coalesce(safe_name_of(key), F.lit(NESTED_LIST_NAME))
    )
