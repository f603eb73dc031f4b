"""Idempotent table write operations."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repotide.operators.joins import null_safe_join
from repotide.operators.nested import evolve_schema
from repotide.session import map_concurrently
from repotide.sources.layouts import Layout
from repotide.sources.tables import BATCH_COLUMN, CompactionPlan, Part, Table


def append_missing(
    table: Table,
    df: DataFrame,
    key_columns: Sequence[str],
    among: Column | str = "true",
) -> DataFrame:
    """Append the rows whose key is not already in the table, and return the written rows.

    `among` is a predicate on the key columns, used to skip existing files. Every row of `df` must satisfy it.
    """
    if table.batches():
        df = null_safe_join(
            df,
            table.read().filter(among).select(*key_columns).distinct(),
            key_columns,
            "left_anti",
        )
    return table.append(df)


def load_append(table: Table, df: DataFrame) -> DataFrame:
    """Append all rows of each `_load_id` in `df`, skipping loads that are already in the table."""
    return append_missing(table, df, ["_load_id"])


def load_replace(
    table: Table, dfs: Mapping[str, DataFrame], groups: DataFrame
) -> DataFrame:
    """Atomically replace the given groups with `dfs` in the table and its child tables; return the updated table.

    `groups` has one row of key columns per group. Only the parts that may contain those groups are rewritten.
    If a table lacks the key columns, its DataFrame is appended instead.
    """
    names = [
        name
        for name, schema in table.schemas().items()
        if set(groups.columns) <= set(schema.names)
    ]
    affected_parts = _find_parts_for_groups(table, names, groups)
    retained_dfs = {
        name: null_safe_join(
            table.read(name, parts), groups, groups.columns, "left_anti"
        )
        for name, parts in zip(names, affected_parts)
        if parts
    }
    merged_dfs = {
        name: evolve_schema(retained_dfs[name], df) if name in retained_dfs else df
        for name, df in dfs.items()
    }
    table.edit(list(chain(*affected_parts)), retained_dfs | merged_dfs)
    return table.read()


def read_groups(table: Table, groups: DataFrame) -> DataFrame:
    """Return the rows of the given groups, reading only the parts that may contain them."""
    (parts,) = _find_parts_for_groups(table, [table.name], groups)
    return null_safe_join(table.read(parts=parts), groups, groups.columns, "left_semi")


def write_partitioned(
    table: Table, df: DataFrame, time_column: str, sort_by: Sequence[str]
) -> DataFrame:
    """Overwrite the table, partitioned by month, and return it with `_period`. Later writes keep this layout."""
    table.replace(
        df, layout=Layout(tuple(sort_by), month_of=time_column, clustered=True)
    )
    return table.read_with_folders()


def write_clustered(
    table: Table, df: DataFrame, columns: Sequence[str], files: int | None = None
) -> DataFrame:
    """Overwrite the table so that each file holds a contiguous range of `columns`. Later writes keep this layout.

    Filters on the leading columns can then skip files using Parquet's min/max statistics.
    """
    return table.replace(
        df, layout=Layout(tuple(columns), clustered=True), ranges=files
    )


def compact(
    table: Table, file_bytes: int = 256 << 20, file_values: int = 5_000_000
) -> None:
    """Compact the small files of a table and its child tables to about `file_bytes` each, preserving layouts.

    Each file is sorted by a single task, and its rows can be 100 times larger in memory than on disk. File size is
    therefore also capped at about `file_values` values (rows times columns), which take roughly 30 bytes each.

    Partitions that already consist of one batch of large files are skipped. The file count never increases.
    """

    def plan_compaction(name: str) -> CompactionPlan:
        df = table.read_with_folders(name)
        n_columns = len(table.schemas()[name])
        file_stats = df.groupBy(
            _partition_value(table, name), "_metadata.file_path", "_metadata.file_size"
        ).count()
        target_files = F.greatest(
            F.sum("file_size") / file_bytes, F.sum("count") * n_columns / file_values
        )
        partition_stats = file_stats.groupBy("division").agg(
            F.count("*").alias("files"), target_files.alias("full_files")
        )
        parts = table.parts(name)
        part_counts = Counter(part.division for part in parts)
        fragmented = {
            stats.division: stats
            for stats in partition_stats.collect()
            if part_counts[stats.division] > 1 or stats.files > 2 * stats.full_files + 1
        }
        is_partitioned = bool(table.layout(name).folders)
        to_coalesce = {
            partition
            for partition, stats in fragmented.items()
            if is_partitioned and stats.full_files < 1
        }
        to_split = fragmented.keys() - to_coalesce
        # Every partition needs one file, and each range boundary adds one more.
        max_splits = sum(stats.files - 1 for stats in fragmented.values())
        n_splits = min(
            int(sum(fragmented[partition].full_files for partition in to_split)),
            max_splits,
        )
        return CompactionPlan(
            whole=[part for part in parts if part.division in to_coalesce],
            cut=[part for part in parts if part.division in to_split],
            ranges=n_splits + 1,
        )

    names = [name for name in table.schemas() if table.parts(name)]
    plans = zip(names, map_concurrently(table.spark, plan_compaction, names))
    if pending_plans := {name: plan for name, plan in plans if plan.whole or plan.cut}:
        table.merge(pending_plans)


def _find_parts_for_groups(
    table: Table, names: Sequence[str], groups: DataFrame
) -> list[list[Part]]:
    """Return the parts that may contain the groups, for each named table.

    Buckets are computed from the group keys, once for all tables with the same bucket spec. Other layouts
    require a scan of the key columns to find the matching parts.
    """
    layouts = {name: table.layout(name) for name in names if table.parts(name)}
    bucket_specs = {
        name: Layout(bucket_by=layout.bucket_by, buckets=layout.buckets)
        for name, layout in layouts.items()
        if layout.bucket_by in groups.columns and not layout.month_of
    }
    buckets_by_spec = {
        spec: {
            bucket
            for (bucket,) in groups.select(spec.division(groups)).distinct().collect()
        }
        for spec in set(bucket_specs.values())
    }

    def find_parts(name: str) -> list[Part]:
        parts = table.parts(name)
        if not parts:
            return []
        if name in bucket_specs:
            return [
                part
                for part in parts
                if part.division in buckets_by_spec[bucket_specs[name]]
            ]
        matched_df = null_safe_join(
            table.read_with_folders(name), groups, groups.columns, "left_semi"
        )
        part_keys = set(
            map(
                tuple,
                matched_df.select(BATCH_COLUMN, _partition_value(table, name))
                .distinct()
                .collect(),
            )
        )
        return [part for part in parts if (part.batch, part.division) in part_keys]

    return map_concurrently(table.spark, find_parts, names)


def _partition_value(table: Table, name: str) -> Column:
    return F.coalesce(*table.layout(name).folders, F.lit(None).cast("string")).alias(
        "division"
    )
