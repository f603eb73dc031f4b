"""Test that physical plans scale to large, skewed tables."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from repotide.ingest.frontier import restore_frontier
from repotide.ingest.loader import _find_load_problems, ingest
from repotide.learning import recommend
from repotide.operators.bloom import bloom_join
from repotide.operators.incremental import get_boundary_candidates
from repotide.operators.joins import null_safe_join
from repotide.operators.windows import with_running_total
from repotide.plans.marts import (
    fct_commit_activity_daily,
    fct_commit_trend,
    fct_star_growth_monthly,
)
from repotide.plans.quality import run_quality_report
from repotide.plans.staging import read_staging_view
from repotide.reports import (
    audience,
    commits,
    contributors,
    growth,
    health,
    reconciliation,
)
from repotide.session import materialize, get_shared_folder
from repotide.sources.folders import read_table
from repotide.sources.pages import get_reachable_pages, with_bodies
from repotide.sources.resources import STARGAZERS
from repotide.sources.responses import REQUEST_KEY, extract_overview_records
from tests.support import (
    get_executed_plan,
    make_response,
    responses,
    rows,
    measure_rows_read,
    measure_shuffled_rows,
)


@pytest.fixture
def skewed(spark, settings):
    """Return a DataFrame with half its rows on one key, and lower size thresholds so Spark treats it as large."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        }
    )
    return spark.range(0, 120_000, 1, 16).selectExpr(
        "IF(id % 2 = 0, 0, id % 1000) AS key", "id"
    )


def get_largest_task_share(df):
    partition_sizes = [
        size
        for _, size in df.withColumn("task", F.spark_partition_id())
        .groupBy("task")
        .count()
        .collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_null_safe_join_to_aggregate_splits_hot_key_unlike_plain_join(skewed):
    aggregated_df = skewed.groupBy("key").agg(F.max("id").alias("newest"))
    assert get_largest_task_share(skewed.join(aggregated_df, "key")) > 0.5
    assert get_largest_task_share(null_safe_join(skewed, aggregated_df, ["key"])) < 0.15


def test_blockwise_running_total_spreads_hot_key_across_partitions(skewed):
    totals_df = with_running_total(
        skewed, "id", ["id"], "total", ["key"], block=F.expr("id DIV 500")
    )
    assert get_largest_task_share(totals_df.filter("total >= 0")) < 0.2


def test_restore_frontier_scans_once_and_shuffles_only_latest_rows(
    spark, warehouse, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    columns = [
        "concat('r/', id % 20) AS repo",
        "id AS user_id",
        "timestamp_seconds(id) AS starred_at",
    ]
    warehouse.raw("stargazers").replace(spark.range(10_000).selectExpr(*columns))
    (frontier_df, n_shuffled), n_read = measure_rows_read(
        spark,
        lambda: measure_shuffled_rows(
            spark, lambda: restore_frontier(warehouse, STARGAZERS)
        ),
    )
    assert rows(frontier_df, "user_id") == [
        (user_id,) for user_id in range(9980, 10_000)
    ]
    assert 10_000 <= n_read < 10_500 and n_shuffled < 500


def test_boundary_candidates_spread_cursor_ties_across_partitions(skewed):
    tied_df = skewed.selectExpr("key", "IF(key = 0, 0, id) AS time")
    assert (
        get_largest_task_share(get_boundary_candidates(tied_df, "time", ["key"])) < 0.4
    )


def test_monthly_mart_prunes_columns_and_partially_aggregates_before_shuffle(
    spark, folder
):
    plan = get_executed_plan(
        fct_star_growth_monthly(read_staging_view(spark, folder, "stg_stargazers"))
    )
    assert "ReadSchema: struct<repo:string,starred_at:timestamp,user_id:bigint>" in plan
    assert (
        plan.rindex("Exchange") < plan.rindex("partial_count") < plan.index("FileScan")
    )


def test_daily_mart_uses_predicate_pushdown(spark, folder):
    weeks_df, days_df = (
        read_staging_view(spark, folder, name)
        for name in ("stg_commit_activity", "stg_commit_activity_days")
    )
    assert "GreaterThan(value,0)" in get_executed_plan(
        fct_commit_activity_daily(weeks_df, days_df)
    )


def test_reachable_pages_use_single_scan(spark, folder):
    assert (
        get_executed_plan(
            get_reachable_pages(read_table(spark, folder, "responses"))
        ).count("FileScan")
        == 1
    )


def test_overview_and_commit_total_use_single_scan(spark, folder):
    assert (
        get_executed_plan(
            extract_overview_records(read_table(spark, folder, "responses"))
        ).count("FileScan")
        == 1
    )


def test_resource_filter_prunes_pages_and_problem_report_uses_single_scan(
    spark, warehouse
):
    response_rows = [
        make_response(name, [], repo=f"r/{n}")
        for name in ("contributors", "commit_activity")
        for n in range(5)
    ]
    pages_df = ingest(warehouse, responses(spark, response_rows)).pages
    contributor_pages, n_read = measure_rows_read(
        spark, pages_df.filter("resource = 'contributors'").collect
    )
    assert len(contributor_pages) == n_read == 5
    assert get_executed_plan(_find_load_problems(pages_df)).count("FileScan") == 1


def test_shuffles_only_requested_bodies_with_or_without_broadcast(
    spark, folder, settings
):
    responses_df = read_table(spark, folder, "responses")
    plan = get_executed_plan(
        with_bodies(
            materialize(responses_df.select(*REQUEST_KEY).distinct()), responses_df
        )
    )
    assert plan.index("Exchange hashpartitioning") < plan.index("BroadcastHashJoin")

    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    columns = [
        "'a/a' AS repo",
        "'forks' AS resource",
        "id AS load_id",
        "1 AS page",
        "0 AS attempt",
        "'[]' AS body",
    ]
    responses_df = spark.range(50_000).selectExpr(*columns)
    pages_df = materialize(
        responses_df.filter("load_id % 500 = 0").select(*REQUEST_KEY)
    )
    bodies, n_shuffled = measure_shuffled_rows(
        spark, lambda: with_bodies(pages_df, responses_df).collect()
    )
    assert len(bodies) == 100 and 100 < n_shuffled < 1000


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
@pytest.mark.parametrize("n_keys", [0, 100])
def test_bloom_join_is_exact_and_shuffles_few_unmatched_rows(
    spark, settings, how, n_keys
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    large_df = spark.range(20_000).selectExpr("nullif(id, 0) AS key")
    lookup_df = materialize(
        spark.range(n_keys).selectExpr("nullif(7 * id, 0) AS key", "id AS value")
    )
    joined_rows, n_shuffled = measure_shuffled_rows(
        spark, lambda: rows(bloom_join(large_df, lookup_df, ["key"], how))
    )
    assert (
        joined_rows == rows(null_safe_join(large_df, lookup_df, ["key"], how))
        and n_shuffled < 1000
    )


def test_quality_report_and_commit_trend_scan_each_model_once(spark, folder):
    assert get_executed_plan(run_quality_report(spark, folder)).count("FileScan") == 6
    assert (
        get_executed_plan(
            fct_commit_trend(read_staging_view(spark, folder, "stg_commit_activity"))
        ).count("FileScan")
        == 1
    )


def test_trending_repos_applies_top_n_limit_before_shuffle(spark, folder):
    assert "row_number(), 10, Partial" in get_executed_plan(
        growth.run_trending_repos(spark, folder)
    )


def test_recommendations_avoid_shuffling_candidates_and_scale_task_count(
    spark, warehouse, settings
):
    settings({"spark.sql.shuffle.partitions": "1"})
    columns = [
        "id DIV 2 AS user_id",
        "concat('r/', id % 1100) AS repo",
        "timestamp'2025-01-01' AS starred_at",
    ]
    stars_df = spark.range(5000).selectExpr(*columns)
    report_table = warehouse.audit("quality")
    result_df, n_shuffled = measure_shuffled_rows(
        spark,
        lambda: recommend.recommend_repos(
            stars_df, recommend.DEFAULT_CUTOFF, report_table, places=1000, iterations=0
        ),
    )
    rows_by_task = [
        size for _, size in result_df.groupBy(F.input_file_name()).count().collect()
    ]
    assert (
        sum(rows_by_task) == 2_500_000
        and result_df.join(stars_df, ["user_id", "repo"]).isEmpty()
    )
    assert max(rows_by_task) <= 1_000_000 and n_shuffled < 3_000_000


@pytest.mark.parametrize(
    "job",
    [
        audience.run_engagement_funnel,
        commits.run_commit_star_momentum,
        contributors.run_global_leaderboard,
        health.run_source_freshness,
        reconciliation.run_reconcile_commit_activity,
    ],
    ids=lambda job: job.__name__,
)
def test_range_conditions_and_global_aggregates_avoid_cross_joins_and_broadcasts(
    spark, folder, settings, job
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_executed_plan(job(spark, folder))
    assert not any(
        operator in plan for operator in ("Cartesian", "Broadcast", "Python")
    )


def test_materialize_writes_to_shared_folder(spark):
    folder = get_shared_folder(spark).removeprefix("file:")
    assert all(folder in file for file in materialize(spark.range(3)).inputFiles())


def test_cluster_without_shared_folder_raises_error():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
