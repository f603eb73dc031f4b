"""Test that every job with an exact result matches its reference SQL query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from repotide.ingest import (
    batches,
    batches_sql,
    landing,
    landing_sql,
    loads,
    loads_sql,
    payloads,
    payloads_sql,
    repairs,
    repairs_sql,
)
from repotide.plans import (
    maintenance,
    maintenance_sql,
    marts,
    marts_sql,
    quality,
    quality_sql,
    refresh,
    refresh_sql,
    screening,
    screening_sql,
    staging,
    staging_sql,
    upkeep,
    upkeep_sql,
)
from repotide.reports import (
    audience,
    audience_sql,
    commits,
    commits_sql,
    contributors,
    contributors_sql,
    growth,
    growth_sql,
    health,
    health_sql,
    network,
    network_sql,
    reconciliation,
    reconciliation_sql,
)
from repotide.streaming import activity, activity_sql, hourly, patterns, patterns_sql
from tests.support import assert_matches_sql, get_data_folder

SQL_BY_JOB = {
    refresh.run_refresh: refresh_sql.WAREHOUSE_SUMMARY,
    refresh.run_first_run_star_growth: refresh_sql.FIRST_RUN_STAR_GROWTH,
    loads.run_ingest_all: loads_sql.INGEST_ALL,
    loads.run_ingest_resume: loads_sql.INGEST_RESUME,
    loads.run_ingest_new_loads: loads_sql.HOURLY_RUNS,
    loads.run_load_with_user_hints: loads_sql.HINTED_COLUMNS,
    maintenance.run_maintain_warehouse: maintenance_sql.ROWS_BY_PERIOD,
    screening.run_screen_and_publish: screening_sql.SCREENING_SUMMARY,
    loads.run_ingest_repo_overview: loads_sql.INGEST_REPO_OVERVIEW,
    loads.run_ingest_forks: loads_sql.INGEST_FORKS,
    loads.run_ingest_stargazers: loads_sql.INGEST_STARGAZERS,
    loads.run_ingest_commits: loads_sql.INGEST_COMMITS,
    loads.run_ingest_contributors: loads_sql.INGEST_CONTRIBUTORS,
    loads.run_ingest_commit_activity: loads_sql.INGEST_COMMIT_ACTIVITY,
    loads.run_ingest_commits_guarded: loads_sql.INGEST_COMMITS_GUARDED,
    landing.run_scan_responses: landing_sql.SCAN_RESPONSES,
    landing.run_page_completeness: landing_sql.PAGE_COMPLETENESS,
    landing.run_resolve_attempts: landing_sql.RESOLVE_ATTEMPTS,
    landing.run_request_quota_report: landing_sql.REQUEST_QUOTA_REPORT,
    landing.run_read_commit_files: landing_sql.COMMIT_RECORDS,
    landing.run_overview_records: landing_sql.OVERVIEW_RECORDS,
    landing.run_star_records: landing_sql.STAR_RECORDS,
    landing.run_commit_records: landing_sql.COMMIT_RECORDS,
    landing.run_contributor_records: landing_sql.CONTRIBUTOR_RECORDS,
    landing.run_weekly_activity_records: landing_sql.WEEKLY_ACTIVITY_RECORDS,
    payloads.run_flatten_structs: payloads_sql.FLATTEN_STRUCTS,
    payloads.run_split_arrays: payloads_sql.SPLIT_ARRAYS,
    payloads.run_infer_records: payloads_sql.INFER_RECORDS,
    payloads.run_apply_type_hints: payloads_sql.APPLY_TYPE_HINTS,
    payloads.run_evolve_schema: payloads_sql.EVOLVE_SCHEMA,
    payloads.run_schema_drift_report: payloads_sql.SCHEMA_DRIFT_REPORT,
    batches.run_cursor_state: batches_sql.CURSOR_STATE,
    batches.run_incremental_filter: batches_sql.INCREMENTAL_FILTER,
    batches.run_boundary_dedup: batches_sql.NEW_FORKS,
    batches.run_load_append: batches_sql.LOAD_APPEND,
    batches.run_load_replace: batches_sql.LOAD_REPLACE,
    batches.run_upsert_forks: batches_sql.UPSERT_FORKS,
    repairs.run_backfill_missed_commits: repairs_sql.BACKFILL_MISSED_COMMITS,
    repairs.run_sync_removed_stars: repairs_sql.SYNC_REMOVED_STARS,
    repairs.run_contributor_snapshot_diff: repairs_sql.CONTRIBUTOR_SNAPSHOT_DIFF,
    staging.run_publish_staging_views: staging_sql.STAGING_NULL_COUNTS,
    staging.run_stg_stargazers: staging_sql.STG_STARGAZERS,
    staging.run_stg_forks: staging_sql.STG_FORKS,
    staging.run_stg_contributors: staging_sql.STG_CONTRIBUTORS,
    staging.run_stg_commits: staging_sql.STG_COMMITS,
    staging.run_stg_commit_activity: staging_sql.STG_COMMIT_ACTIVITY,
    staging.run_stg_commit_activity_days: staging_sql.STG_COMMIT_ACTIVITY_DAYS,
    marts.run_build_marts: marts_sql.MART_SUMMARY,
    marts.run_fct_star_growth_monthly: marts_sql.FCT_STAR_GROWTH_MONTHLY,
    marts.run_fct_star_growth_yearly: marts_sql.FCT_STAR_GROWTH_YEARLY,
    marts.run_fct_fork_growth_monthly: marts_sql.FCT_FORK_GROWTH_MONTHLY,
    marts.run_fct_fork_growth_yearly: marts_sql.FCT_FORK_GROWTH_YEARLY,
    marts.run_fct_commit_trend: marts_sql.FCT_COMMIT_TREND,
    marts.run_fct_commit_activity_daily: marts_sql.FCT_COMMIT_ACTIVITY_DAILY,
    marts.run_fct_contributor_activity: marts_sql.FCT_CONTRIBUTOR_ACTIVITY,
    quality.run_quality_report: quality_sql.QUALITY_REPORT,
    quality.run_check_not_null: quality_sql.CHECK_NOT_NULL,
    quality.run_check_unique: quality_sql.CHECK_UNIQUE,
    upkeep.run_write_partitioned: upkeep_sql.ROWS_BY_MONTH,
    upkeep.run_write_clustered: upkeep_sql.USERS_BY_REPO,
    upkeep.run_compact_stargazers: upkeep_sql.COMPACT_STARGAZERS,
    upkeep.run_overview_history: upkeep_sql.OVERVIEW_HISTORY,
    upkeep.run_update_growth_incrementally: upkeep_sql.UPDATED_STAR_GROWTH,
    growth.run_period_growth: growth_sql.WEEKLY_STAR_GROWTH,
    growth.run_star_history: growth_sql.STAR_HISTORY,
    growth.run_daily_growth: growth_sql.DAILY_GROWTH,
    growth.run_star_growth_change: growth_sql.STAR_GROWTH_CHANGE,
    growth.run_growth_rollup: growth_sql.GROWTH_ROLLUP,
    growth.run_trending_repos: growth_sql.TRENDING_REPOS,
    growth.run_star_spikes: growth_sql.STAR_SPIKES,
    growth.run_star_milestones: growth_sql.STAR_MILESTONES,
    commits.run_lifetime_commit_trend: commits_sql.LIFETIME_COMMIT_TREND,
    commits.run_commit_calendar: commits_sql.COMMIT_CALENDAR,
    commits.run_weekday_totals: commits_sql.WEEKDAY_TOTALS,
    commits.run_commit_punch_card: commits_sql.COMMIT_PUNCH_CARD,
    commits.run_commit_star_momentum: commits_sql.COMMIT_STAR_MOMENTUM,
    contributors.run_total_contributions: contributors_sql.TOTAL_CONTRIBUTIONS,
    contributors.run_contributor_concentration: contributors_sql.CONTRIBUTOR_CONCENTRATION,
    contributors.run_global_leaderboard: contributors_sql.GLOBAL_LEADERBOARD,
    contributors.run_contributor_retention: contributors_sql.CONTRIBUTOR_RETENTION,
    audience.run_dim_accounts: audience_sql.DIM_ACCOUNTS,
    audience.run_engagement_funnel: audience_sql.ENGAGEMENT_FUNNEL,
    health.run_repo_scorecard: health_sql.REPO_SCORECARD,
    health.run_overview_daily_change: health_sql.OVERVIEW_DAILY_CHANGE,
    health.run_source_freshness: health_sql.SOURCE_FRESHNESS,
    reconciliation.run_check_week_children: reconciliation_sql.CHECK_WEEK_CHILDREN,
    reconciliation.run_check_week_labels: reconciliation_sql.CHECK_WEEK_LABELS,
    reconciliation.run_reconcile_overview: reconciliation_sql.RECONCILE_OVERVIEW,
    reconciliation.run_reconcile_commit_activity: reconciliation_sql.RECONCILE_COMMIT_ACTIVITY,
    network.run_related_repos: network_sql.RELATED_REPOS,
    network.run_resolve_author_identities: network_sql.AUTHOR_IDENTITIES,
    network.run_fork_lineage: network_sql.FORK_LINEAGE,
    network.run_repo_influence: network_sql.REPO_INFLUENCE,
    hourly.run_refresh_stream: refresh_sql.WAREHOUSE_SUMMARY,
    activity.run_stream_star_growth: marts_sql.FCT_STAR_GROWTH_MONTHLY,
    patterns.run_stream_commit_dedup: patterns_sql.DISTINCT_COMMITS,
    activity.run_stream_hourly_activity: activity_sql.HOURLY_ACTIVITY,
    activity.run_stream_latest_overview: activity_sql.LATEST_OVERVIEW,
    patterns.run_stream_commit_sessions: patterns_sql.COMMIT_SESSIONS,
    patterns.run_stream_star_to_fork: patterns_sql.STAR_TO_FORK,
}


@pytest.fixture(scope="module")
def comparisons(spark, request, awkward_folder):
    """Run the selected comparisons concurrently and yield their futures, since one small job underutilizes Spark."""
    folders = {"sample": get_data_folder("sf0.01"), "awkward": awkward_folder}

    def compare_with_sql(job, tables):
        assert_matches_sql(
            job(spark, folders[tables]), folders[tables], SQL_BY_JOB[job]
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["job"], case["tables"]): pool.submit(compare_with_sql, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_job_matches_reference_sql(comparisons, job, tables):
    comparisons[job, tables].result()
