"""Staging views that expose the raw tables with the column names used by marts and analysts.

The views only select and rename columns. Nothing is filtered, cast or deduplicated, so quality checks
see the data exactly as it was loaded.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repotide.operators.joins import union_all
from repotide.session import map_concurrently
from repotide.sources.catalog import publish_temp_view, qualified_name, register_folder
from repotide.sources.folders import read_table, table_path
from repotide.sources.warehouse import Warehouse, create_scratch_warehouse

# Key columns that identify a row's repository. Pass `by=()` for single-repository tables.
BY_REPO = ("repo",)


@dataclass(frozen=True)
class StagingView:
    """Definition of a staging view: its source table, selected columns and column renames."""

    source: str
    columns: tuple[str, ...]
    renamed: Mapping[str, str] = field(default_factory=dict)

    def select_list(self, by: Sequence[str]) -> list[str]:
        return [
            *by,
            *(
                f"{column} AS {self.renamed.get(column, column)}"
                for column in self.columns
            ),
        ]

    def source_column(self, name: str) -> str:
        return next(
            column
            for column in self.columns
            if self.renamed.get(column, column) == name
        )


STAGING_VIEWS = {
    "stg_stargazers": StagingView(
        "stargazers", ("starred_at", "user_id", "user_login", "user_html_url")
    ),
    "stg_forks": StagingView(
        "forks",
        ("id", "owner__login", "owner__id", "created_at"),
        {"id": "fork_id", "owner__login": "owner_login", "owner__id": "owner_id"},
    ),
    "stg_contributors": StagingView(
        "contributors",
        ("id", "login", "avatar_url", "html_url", "contributions"),
        {
            "id": "contributor_id",
            "login": "name",
            "html_url": "profile_link",
            "contributions": "number_contributions",
        },
    ),
    "stg_commits": StagingView(
        "commits",
        ("author_id", "author_name", "author_email", "login", "committer_date"),
    ),
    "stg_commit_activity": StagingView(
        "commit_activity",
        ("_row_id", "week_start", "total", "week"),
        {"total": "weekly_commits"},
    ),
    "stg_commit_activity_days": StagingView(
        "commit_activity__days",
        ("_parent_id", "_list_idx", "value"),
        {"_list_idx": "day_index", "value": "commits"},
    ),
}


def build_staging_view(
    name: str, raw_df: DataFrame, by: Sequence[str] = BY_REPO
) -> DataFrame:
    """Build the staging view `name` by selecting and renaming columns of `raw_df`."""
    return raw_df.selectExpr(*STAGING_VIEWS[name].select_list(by))


def read_staging_view(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Build the staging view `name` from its raw table in `folder`."""
    return build_staging_view(
        name, read_table(spark, folder, STAGING_VIEWS[name].source)
    )


def publish_staging_views(
    spark: SparkSession,
    raw_namespace: str,
    names: Collection[str] = tuple(STAGING_VIEWS),
) -> dict[str, DataFrame]:
    """Create the staging views in the raw namespace and return them as read from the catalog."""

    def publish(name: str) -> DataFrame:
        view = STAGING_VIEWS[name]
        spark.sql(
            f"CREATE OR REPLACE VIEW {qualified_name(raw_namespace, name)} AS "
            f"SELECT {', '.join(view.select_list(BY_REPO))} FROM {qualified_name(raw_namespace, view.source)}"
        )
        return spark.table(qualified_name(raw_namespace, name))

    return dict(zip(names, map_concurrently(spark, publish, names)))


def register_sources(warehouse: Warehouse, folder: str) -> None:
    """Register the raw tables in `folder` in the warehouse's raw namespace without copying the data."""
    spark = warehouse.spark

    def register(view: StagingView) -> None:
        schema = read_table(spark, folder, view.source).schema
        register_folder(
            spark,
            warehouse.raw_namespace,
            view.source,
            table_path(folder, view.source),
            schema,
        )

    warehouse.create_namespaces()
    map_concurrently(spark, register, STAGING_VIEWS.values())


def count_nulls(views: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count and null count for each column of each view."""
    counts = (
        view.selectExpr(
            "count(*) AS n_rows",
            *[f"count_if({column} IS NULL) AS {column}" for column in view.columns],
        )
        .unpivot("n_rows", view.columns, "column_name", "n_null")
        .select(F.lit(name).alias("view_name"), "column_name", "n_rows", "n_null")
        for name, view in views.items()
    )
    return union_all(counts)


def run_publish_staging_views(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the six staging views over the raw tables in `folder` and return their row and null counts."""
    warehouse = create_scratch_warehouse(spark)
    register_sources(warehouse, folder)
    return count_nulls(publish_staging_views(spark, warehouse.raw_namespace))


def run_stg_stargazers(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the temp view of star events."""
    return _publish_staging_temp_view(spark, folder, "stg_stargazers")


def run_stg_forks(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the temp view of fork events."""
    return _publish_staging_temp_view(spark, folder, "stg_forks")


def run_stg_contributors(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the temp view of contributors and their contribution counts."""
    return _publish_staging_temp_view(spark, folder, "stg_contributors")


def run_stg_commits(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the temp view of commit events. It has no commit SHA, so duplicate rows are valid."""
    return _publish_staging_temp_view(spark, folder, "stg_commits")


def run_stg_commit_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the temp view of weekly commit totals."""
    return _publish_staging_temp_view(spark, folder, "stg_commit_activity")


def run_stg_commit_activity_days(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the temp view of commit counts by week and day index."""
    return _publish_staging_temp_view(spark, folder, "stg_commit_activity_days")


def _publish_staging_temp_view(
    spark: SparkSession, folder: str, name: str
) -> DataFrame:
    return publish_temp_view(read_staging_view(spark, folder, name), name)
