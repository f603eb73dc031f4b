"""Use landed listings to reconcile what incremental loads miss: late commits, removed stars, contributor changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repotide.ingest.frontier import delete_events
from repotide.ingest.loader import to_raw_rows
from repotide.operators.incremental import get_saved_cursors, with_cursor
from repotide.operators.joins import null_safe_join, union_all
from repotide.operators.windows import first_per_key
from repotide.session import materialize
from repotide.sources.folders import read_table
from repotide.sources.pages import (
    get_complete_listings,
    get_latest_listing_pages,
    get_reachable_pages,
    with_bodies,
)
from repotide.sources.resources import (
    COMMITS,
    CONTRIBUTORS,
    INITIAL_CURSOR,
    STARGAZERS,
    Resource,
)
from repotide.sources.responses import (
    LISTING_KEY,
    REQUEST_KEY,
    explode_records,
    filter_successful_responses,
)
from repotide.sources.sinks import append_missing, read_groups
from repotide.sources.warehouse import Warehouse, copy_to_scratch_warehouse


def backfill_missed_commits(warehouse: Warehouse, responses: DataFrame) -> DataFrame:
    """Insert every landed commit missing from the raw table, regardless of date, and return the inserted rows.

    The hourly load uses the author date as its cursor, so it skips commits authored early and merged
    late; `behind_cursor` flags those. Records without a SHA go to `commits_without_sha`.
    """
    commits = warehouse.raw("commits")
    cursors = get_saved_cursors(commits.read(), "author_date", ["repo"])
    records = materialize(
        explode_records(filter_successful_responses(responses, "commits"), COMMITS)
    )
    record_key = [*REQUEST_KEY, "record_index"]
    records_without_sha = records.filter("sha IS NULL").dropDuplicates(record_key)
    append_missing(
        warehouse.audit("commits_without_sha"), records_without_sha, record_key
    )

    commit_key = ["repo", "sha"]
    deduplicated = first_per_key(
        records.filter("sha IS NOT NULL"),
        commit_key,
        ["load_id", "page", "attempt", "record_index"],
    )
    inserted = append_missing(commits, to_raw_rows(deduplicated), commit_key)
    return with_cursor(inserted, cursors, INITIAL_CURSOR, ["repo"]).selectExpr(
        *commit_key,
        "_load_id AS load_id",
        "author_date",
        "committer_date",
        "coalesce(author_date < saved_cursor, true) AS behind_cursor",
    )


def sync_removed_stars(warehouse: Warehouse, responses: DataFrame) -> DataFrame:
    """Delete the stars of users missing from a repository's latest complete listing, and return those users.

    Incomplete listings are ignored because they cannot prove that a star was removed.
    """
    stargazers = warehouse.raw("stargazers")
    listings, listed_stars = _get_latest_complete_listings(
        responses, STARGAZERS.only("user_id"), allow_empty=True
    )
    star_key = ["repo", "user_id"]
    stored_stars = null_safe_join(
        read_groups(stargazers, listings.select("repo")).filter("user_id IS NOT NULL"),
        listings,
        ["repo"],
    )
    stored_users = stored_stars.groupBy(*star_key).agg(
        F.max("starred_at").alias("last_starred_at"),
        F.count("*").alias("n_rows"),
        F.max("load_id").alias("load_id"),
    )
    removed = materialize(
        stored_users.join(
            listed_stars.select(*star_key).distinct(), star_key, "left_anti"
        )
    )
    if not removed.isEmpty():
        delete_events(warehouse, STARGAZERS, removed.select(*star_key))
    return removed


def contributor_snapshot_diff(
    responses: DataFrame, contributors: DataFrame
) -> DataFrame:
    """Return contributors `added`, `removed` or `changed` between the stored snapshot and latest complete listing."""
    listings, listed_contributors = _get_latest_complete_listings(
        responses, CONTRIBUTORS.only("id", "contributions"), allow_empty=False
    )
    contributor_key = ["repo", "load_id", "id"]
    snapshots = union_all(
        [
            null_safe_join(contributors, listings, ["repo"]).selectExpr(
                *contributor_key, "contributions AS old", "false AS listed"
            ),
            listed_contributors.selectExpr(
                *contributor_key, "contributions AS new", "true AS listed"
            ),
        ]
    )
    change_type = (
        F.when(F.every("listed"), "added")
        .when(~F.some("listed"), "removed")
        .when(~F.max("old").eqNullSafe(F.max("new")), "changed")
    )
    return (
        snapshots.filter("id IS NOT NULL")
        .groupBy(*contributor_key)
        .agg(
            change_type.alias("change"),
            F.max("old").alias("old_contributions"),
            F.max("new").alias("new_contributions"),
        )
        .filter("change IS NOT NULL")
        .selectExpr(
            "repo",
            "id AS contributor_id",
            "change",
            "old_contributions",
            "new_contributions",
            "load_id",
        )
    )


def run_backfill_missed_commits(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill a copy of a folder's commits table and return the inserted rows."""
    return backfill_missed_commits(
        copy_to_scratch_warehouse(spark, folder, "commits"),
        read_table(spark, folder, "responses"),
    )


def run_sync_removed_stars(spark: SparkSession, folder: str) -> DataFrame:
    """Delete removed stars from a copy of a folder's stargazers table and return the affected users."""
    return sync_removed_stars(
        copy_to_scratch_warehouse(spark, folder, "stargazers"),
        read_table(spark, folder, "responses"),
    )


def run_contributor_snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Diff a folder's contributors table against its landed listings."""
    return contributor_snapshot_diff(
        read_table(spark, folder, "responses"),
        read_table(spark, folder, "contributors"),
    )


def _get_latest_complete_listings(
    responses: DataFrame, resource: Resource, allow_empty: bool
) -> tuple[DataFrame, DataFrame]:
    """Return the `repo` and `load_id` of each repository's latest complete listing, and those listings' records."""
    pages = get_reachable_pages(responses.filter(F.col("resource") == resource.name))
    eligible_pages = pages if allow_empty else pages.filter("n_records > 0")
    complete_pages = null_safe_join(
        eligible_pages, get_complete_listings(pages), LISTING_KEY, "left_semi"
    )
    latest_pages = materialize(
        get_latest_listing_pages(materialize(complete_pages.select(*REQUEST_KEY)))
    )
    records = explode_records(
        with_bodies(
            latest_pages, filter_successful_responses(responses, resource.name)
        ),
        resource,
    )
    return latest_pages.filter("page = 1").select("repo", "load_id"), records
