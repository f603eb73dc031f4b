"""Data quality checks for the staging views and marts. They report failures without modifying data or failing jobs."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repotide.functions.parsing import serialize_json
from repotide.operators.joins import union_all
from repotide.plans.marts import fct_commit_trend, fct_contributor_activity
from repotide.plans.staging import BY_REPO, STAGING_VIEWS, read_staging_view
from repotide.sources.folders import read_table
from repotide.sources.warehouse import create_scratch_warehouse

NOT_NULL = "not_null"
UNIQUE = "unique"

TableReader = Callable[[str], DataFrame]


class QualityCheck(NamedTuple):
    model: str
    column_name: str
    check_name: str

    def labels(self) -> list[Column]:
        return [F.lit(value).alias(name) for name, value in self._asdict().items()]


CHECKS = (
    QualityCheck("stg_stargazers", "user_id", NOT_NULL),
    QualityCheck("stg_stargazers", "user_id", UNIQUE),
    QualityCheck("stg_stargazers", "starred_at", NOT_NULL),
    QualityCheck("stg_commits", "author_name", NOT_NULL),
    QualityCheck("stg_contributors", "contributor_id", NOT_NULL),
    QualityCheck("stg_contributors", "contributor_id", UNIQUE),
    QualityCheck("stg_contributors", "number_contributions", NOT_NULL),
    QualityCheck("stg_forks", "fork_id", NOT_NULL),
    QualityCheck("stg_forks", "fork_id", UNIQUE),
    QualityCheck("fct_contributor_activity", "contributor_id", NOT_NULL),
    QualityCheck("fct_contributor_activity", "contributor_id", UNIQUE),
    QualityCheck("fct_commit_trend", "week_start", NOT_NULL),
)

# Maps each checked mart to its staging view and builder. Mart rows are 1:1 with the view's rows.
_ROW_PRESERVING_MARTS: Mapping[str, tuple[str, Callable[[DataFrame], DataFrame]]] = {
    "fct_contributor_activity": ("stg_contributors", fct_contributor_activity),
    "fct_commit_trend": ("stg_commit_activity", fct_commit_trend),
}


def check_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Return rows with a null in any of `columns`. The check passes if the result is empty."""
    return df.filter(" OR ".join(f"{column} IS NULL" for column in columns))


def check_unique(df: DataFrame, column: str, by: Sequence[str] = BY_REPO) -> DataFrame:
    """Return duplicate values per group as `key_value`, with their count as `n_records`. Nulls are ignored."""
    grouped = df.filter(F.isnotnull(column)).groupBy(
        *by, F.col(column).alias("key_value")
    )
    return grouped.agg(F.count("*").alias("n_records")).filter("n_records > 1")


def quality_report(
    read_model: TableReader, checks: Sequence[QualityCheck] = CHECKS
) -> DataFrame:
    """Run each check against its model, loaded with `read_model`, and return the failure count per check.

    Null counts are computed in the same aggregation as the uniqueness check, so the model is scanned once.
    """

    def count_failures(
        df: DataFrame, unique: QualityCheck | None, not_null: Sequence[QualityCheck]
    ) -> DataFrame:
        null_cols = {check: f"nulls_{i}" for i, check in enumerate(not_null)}
        df = df.withColumns(
            {
                name: F.isnull(check.column_name).cast("int")
                for check, name in null_cols.items()
            }
        )
        failures = {
            check: F.coalesce(F.sum(name), F.lit(0))
            for check, name in null_cols.items()
        }
        if unique:
            null_counts = [F.sum(name).alias(name) for name in null_cols.values()]
            df = df.groupBy(*BY_REPO, unique.column_name).agg(
                F.count("*").alias("n_records"), *null_counts
            )
            failures[unique] = F.count_if(
                F.isnotnull(unique.column_name) & (F.col("n_records") > 1)
            )
        results = [
            F.struct(*check.labels(), count.alias("failures"))
            for check, count in failures.items()
        ]
        return df.agg(F.array(*results).alias("outcomes")).select(F.inline("outcomes"))

    def run_checks(model: str) -> Iterator[DataFrame]:
        df = read_model(model)
        model_checks = [check for check in checks if check.model == model]
        first_unique, *remaining_unique = [
            check for check in model_checks if check.check_name == UNIQUE
        ] or [None]
        yield count_failures(
            df,
            first_unique,
            [check for check in model_checks if check.check_name == NOT_NULL],
        )
        yield from (count_failures(df, unique, []) for unique in remaining_unique)

    report = union_all(
        df
        for model in dict.fromkeys(check.model for check in checks)
        for df in run_checks(model)
    )
    return report.withColumn("passed", F.col("failures") == 0)


def find_duplicate_keys(
    read_model: TableReader, checks: Sequence[QualityCheck] = CHECKS
) -> DataFrame:
    """Return all keys that violate a uniqueness check."""
    return union_all(
        check_unique(read_model(check.model), check.column_name)
        .select(*check.labels(), "*")
        .drop("check_name")
        for check in checks
        if check.check_name == UNIQUE
    )


def map_checks_to_raw_columns(
    checks: Sequence[QualityCheck], check_name: str
) -> dict[str, dict[QualityCheck, str]]:
    """Group the checks of type `check_name` by raw table, mapping each check to its source column."""
    columns_by_table: dict[str, dict[QualityCheck, str]] = defaultdict(dict)
    for check in checks:
        if check.check_name == check_name:
            view = (
                STAGING_VIEWS.get(check.model)
                or STAGING_VIEWS[_ROW_PRESERVING_MARTS[check.model][0]]
            )
            columns_by_table[view.source][check] = view.source_column(check.column_name)
    return columns_by_table


def find_rows_with_nulls(
    read_raw: TableReader, checks: Sequence[QualityCheck] = CHECKS
) -> DataFrame:
    """Return the raw row as JSON for each not-null failure, since fixes are made in the raw tables.

    Each raw table is read once for all of its checks.
    """

    def find_failures(table: str, columns: Mapping[QualityCheck, str]) -> DataFrame:
        failed_checks = [
            F.when(F.isnull(column), F.struct(*check.labels()))
            for check, column in columns.items()
        ]
        return check_not_null(read_raw(table), *columns.values()).select(
            F.inline(F.array_compact(F.array(*failed_checks))),
            "repo",
            F.col("_load_id").alias("load_id"),
            F.lit(table).alias("raw_table"),
            serialize_json(F.struct("*")).alias("raw_row"),
        )

    return union_all(
        find_failures(*item)
        for item in map_checks_to_raw_columns(checks, NOT_NULL).items()
    ).drop("check_name")


def run_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run all twelve quality checks on the views and marts built from the tables in `folder`."""
    return quality_report(lambda name: _build_model(spark, folder, name))


def run_check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate keys in the views and marts built from the tables in `folder`."""
    return find_duplicate_keys(lambda name: _build_model(spark, folder, name))


def run_check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Write failing rows to the `rows_with_nulls` audit table and count them by check, repository and load."""
    failures_df = find_rows_with_nulls(lambda name: read_table(spark, folder, name))
    audit_df = (
        create_scratch_warehouse(spark).audit("rows_with_nulls").replace(failures_df)
    )
    return audit_df.groupBy("model", "column_name", "repo", "load_id").agg(
        F.count("*").alias("failures")
    )


def _build_model(spark: SparkSession, folder: str, name: str) -> DataFrame:
    if name in STAGING_VIEWS:
        return read_staging_view(spark, folder, name)
    view_name, build_mart = _ROW_PRESERVING_MARTS[name]
    return build_mart(read_staging_view(spark, folder, view_name))
