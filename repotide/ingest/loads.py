"""Run the loader against scratch copies of a folder's tables and report the results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repotide.ingest.loader import Hints, IngestRun, ingest
from repotide.operators.incremental import advance_cursors, get_saved_cursors
from repotide.operators.joins import join_children, union_all
from repotide.operators.nested import apply_type_hints, variant_column_name
from repotide.plans.staging import build_staging_view
from repotide.sources.folders import read_table
from repotide.sources.resources import (
    COMMITS,
    CONTRIBUTORS,
    INITIAL_CURSOR,
    RESOURCES,
    STARGAZERS,
    Resource,
)
from repotide.sources.schemas import OVERVIEW_COUNTERS, RAW_TABLES
from repotide.sources.warehouse import (
    Warehouse,
    copy_to_scratch_warehouse,
    create_scratch_warehouse,
)

# Typical analyst hints, for fields that are mostly null, have inconsistent types or should not be flattened.
EXAMPLE_HINTS = {
    "forks": {
        **dict.fromkeys(
            ["license", "mirror_url", "homepage", "security", "topics", "owner__id"],
            "string",
        ),
        "size": "double",
        "score": "double",
        "review_on": "date",
        "pushed_at": "timestamp",
    },
    "contributors": {"site_admin": "string", "last_seen": "timestamp"},
}


def listing_outcomes(
    run: IngestRun, existing_rows: DataFrame, resource: Resource
) -> DataFrame:
    """Return the completeness, appended row count and resulting cursor for each listing of an event log."""
    last_pages = run.pages.filter(
        (F.col("resource") == resource.name) & (F.col("state") != "full")
    )
    appended_by_listing = run.loaded[resource.name].rows.groupBy(
        "repo", F.col("_load_id").alias("load_id")
    )
    listings = last_pages.selectExpr(
        "repo", "load_id", "state = 'short' AS complete"
    ).join(
        appended_by_listing.agg(
            F.count("*").alias("n_rows"), F.max(resource.cursor).alias("newest")
        ),
        ["repo", "load_id"],
        "left",
    )
    cursors = get_saved_cursors(existing_rows, resource.cursor, ["repo"])
    return advance_cursors(listings, cursors, INITIAL_CURSOR, ["repo"]).selectExpr(
        "repo",
        "load_id",
        "complete",
        "coalesce(n_rows, 0) AS rows_appended",
        "cursor_after",
    )


def rows_by_load(warehouse: Warehouse) -> DataFrame:
    """Count the rows in each raw table by repository and load."""
    rows = union_all(
        warehouse.read_raw(name).select(
            F.lit(name).alias("table_name"), "repo", F.col("_load_id").alias("load_id")
        )
        for name in RAW_TABLES
    )
    return rows.groupBy(*rows.columns).agg(F.count("*").alias("n_rows"))


def hinted_columns(warehouse: Warehouse, hints: Hints) -> DataFrame:
    """Profile each hinted column per repository: stored type and row, non-null, distinct and type mismatch counts."""

    def profile_table(table_name: str) -> DataFrame:
        rows = warehouse.read_raw(table_name)
        column_types = dict(rows.dtypes)

        def build_stats_sql(column: str) -> str:
            mismatch_expr = (
                variant_column_name(column, "string")
                if column_types[column] != "string"
                else "NULL"
            )
            return f"""struct(
                '{column}' AS column_name, '{column_types[column]}' AS data_type, count(*) AS n_rows,
                count(`{column}`) AS n_values, count(DISTINCT `{column}`) AS n_distinct, count({mismatch_expr}) AS n_misfits
            )"""

        column_stats = rows.groupBy("repo").agg(
            F.expr(
                f"array({', '.join(map(build_stats_sql, hints[table_name]))}) AS columns"
            )
        )
        return column_stats.select(
            F.lit(table_name).alias("table_name"), "repo", F.inline("columns")
        )

    return union_all(map(profile_table, hints))


def run_load_with_user_hints(
    spark: SparkSession, folder: str, hints: Hints = EXAMPLE_HINTS
) -> DataFrame:
    """Load the hinted resources into an empty warehouse and profile the hinted columns as stored."""
    warehouse = create_scratch_warehouse(spark)
    ingest(warehouse, read_table(spark, folder, "responses"), list(hints), hints=hints)
    return hinted_columns(warehouse, hints)


def run_ingest_new_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate three hourly runs: before the latest load lands, after it lands, and with the oldest load redelivered.

    The runs share only the warehouse location. Returns ingestion counts and the table's row count per run and resource.
    """
    responses = read_table(spark, folder, "responses")
    load_id = F.col("load_id")
    min_load_id, max_load_id = map(
        F.lit, responses.agg(F.min(load_id), F.max(load_id)).first()
    )
    root = copy_to_scratch_warehouse(spark, folder, *RESOURCES).root

    def run_hourly_ingest(run_number: int, batch: DataFrame) -> DataFrame:
        warehouse = Warehouse(spark, root)
        entries = ingest(warehouse, batch).entries.filter("table_name = resource")
        stored_dfs = [
            warehouse.read_raw(name).selectExpr(
                f"'{name}' AS resource", "true AS stored"
            )
            for name in RESOURCES
        ]
        resource_spine = spark.range(1).select(
            F.explode(F.lit(list(RESOURCES))).alias("resource")
        )
        return union_all([entries, *stored_dfs, resource_spine]).withColumn(
            "run", F.lit(run_number).cast("bigint")
        )

    batches = [
        responses.filter(load_id < max_load_id),
        responses,
        responses.filter(load_id == min_load_id),
    ]
    runs = union_all(
        run_hourly_ingest(run_number, batch)
        for run_number, batch in enumerate(batches, 1)
    )
    return runs.groupBy("run", "resource").agg(
        F.count("load_id").alias("loads_applied"),
        F.expr("coalesce(sum(n_responses), 0) AS responses_taken"),
        F.expr("coalesce(sum(rows_loaded), 0) AS rows_loaded"),
        F.count("stored").alias("rows_after"),
    )


def run_ingest_all(spark: SparkSession, folder: str) -> DataFrame:
    """Load all six resources and return the load summary."""
    return ingest(
        copy_to_scratch_warehouse(spark, folder, *RESOURCES),
        read_table(spark, folder, "responses"),
    ).summary()


def run_ingest_repo_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Load repository overviews and return the appended counter snapshots."""
    _, snapshots = _ingest_single_resource(
        spark, folder, "repo_overview", "snapshot_date", *OVERVIEW_COUNTERS
    )
    return snapshots


def run_ingest_forks(spark: SparkSession, folder: str) -> DataFrame:
    """Load forks and return the appended rows, each with its row count in the topics child table."""
    columns = (
        "id",
        "created_at",
        "owner__id",
        "owner__login",
        "full_name",
        "mirror_url",
    )
    warehouse, forks = _ingest_single_resource(
        spark, folder, "forks", "_row_id", *columns
    )
    topic_counts = (
        warehouse.read_raw("forks__topics")
        .groupBy("_parent_id")
        .agg(F.count("*").alias("n_topics"))
    )
    return (
        join_children(forks, topic_counts, "left").drop("_row_id").fillna(0, "n_topics")
    )


def run_ingest_stargazers(spark: SparkSession, folder: str) -> DataFrame:
    """Load stargazers and return the appended rows."""
    _, stars = _ingest_single_resource(spark, folder, "stargazers", *STARGAZERS.columns)
    return stars


def run_ingest_commits(spark: SparkSession, folder: str) -> DataFrame:
    """Load commits and return the appended rows."""
    _, commits = _ingest_single_resource(spark, folder, "commits", *COMMITS.columns)
    return commits


def run_ingest_contributors(spark: SparkSession, folder: str) -> DataFrame:
    """Load contributors, replacing rows per repository, and return the whole table."""
    _, contributors = _ingest_single_resource(
        spark, folder, "contributors", *CONTRIBUTORS.columns
    )
    return contributors


def run_ingest_commit_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Load commit activity, replacing rows per repository, and return all weeks joined to their daily counts."""
    warehouse, weeks = _ingest_single_resource(
        spark, folder, "commit_activity", "_row_id", "week", "week_start", "total"
    )
    days = build_staging_view(
        "stg_commit_activity_days", warehouse.read_raw("commit_activity__days")
    )
    return join_children(weeks, days, "left").drop("_row_id")


def run_ingest_commits_guarded(spark: SparkSession, folder: str) -> DataFrame:
    """Load commits from complete listings only and return the outcome of each listing."""
    warehouse = copy_to_scratch_warehouse(spark, folder, "commits")
    existing_rows = warehouse.read_raw("commits")
    run = ingest(
        warehouse,
        read_table(spark, folder, "responses"),
        ["commits"],
        guarded=["commits"],
    )
    return listing_outcomes(run, existing_rows, COMMITS)


def run_ingest_resume(
    spark: SparkSession, folder: str, stop_after: int = 3
) -> DataFrame:
    """Simulate failure recovery by interrupting the latest load after `stop_after` of its six table writes.

    A new run then finishes the load, given only the responses and the warehouse location.
    Returns `rows_by_load`, which matches the result of an uninterrupted run.
    """
    responses = read_table(spark, folder, "responses")
    max_load_id = F.lit(responses.agg(F.max("load_id")).first()[0])
    interrupted_warehouse = copy_to_scratch_warehouse(spark, folder, *RESOURCES)
    ingest(interrupted_warehouse, responses.filter(F.col("load_id") < max_load_id))
    ingest(
        interrupted_warehouse,
        responses.filter(F.col("load_id") == max_load_id),
        list(RESOURCES)[:stop_after],
    )

    resumed_warehouse = Warehouse(spark, interrupted_warehouse.root)
    ingest(resumed_warehouse, responses)
    return rows_by_load(resumed_warehouse)


def _ingest_single_resource(
    spark: SparkSession, folder: str, resource: str, *columns: str
) -> tuple[Warehouse, DataFrame]:
    warehouse = copy_to_scratch_warehouse(spark, folder, resource)
    run = ingest(warehouse, read_table(spark, folder, "responses"), [resource])
    rows = apply_type_hints(run.loaded[resource].rows, {"_row_id": "string"})
    return warehouse, rows.selectExpr("repo", "_load_id AS load_id", *columns)
