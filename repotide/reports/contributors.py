"""Contributor reports: totals, concentration, rankings and retention.

Reports that order contributors by contribution count operate on a histogram of the counts. Counts that sum to
n have at most about sqrt(2n) distinct values, so the histogram stays small even with many contributors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repotide.functions.calendar import month_label, month_number, period_start
from repotide.operators.joins import null_safe_join
from repotide.operators.windows import magnitude_block, with_running_total
from repotide.reports.events import filter_attributed_events, commit_events
from repotide.sources.folders import read_table
from repotide.sources.resources import PAGE_SIZE


def total_contributions(contributors: DataFrame, top_n: int = PAGE_SIZE) -> DataFrame:
    """Sum each repository's commits over its `top_n` contributors and over all contributors.

    `top_n` defaults to one page of contributors, matching the total in the overview.
    """
    amounts = contributors.selectExpr("repo", "coalesce(contributions, 0) AS amount")
    first_page_count = F.greatest(F.lit(0), F.least("n", top_n - F.col("n_above")))
    return (
        _build_histogram(amounts)
        .groupBy("repo")
        .agg(
            F.sum(F.col("amount") * first_page_count).alias("total_commits"),
            F.expr("sum(amount * n) AS all_commits"),
            F.sum("n").alias("n_rows"),
        )
    )


def contributor_concentration(contributors: DataFrame) -> DataFrame:
    """Compute each repository's top contributor share, bus factor and Gini coefficient."""
    histogram = _build_histogram(_positive_contributions(contributors)).withColumn(
        "subtotal", F.expr("amount * n")
    )
    repo_window = Window.partitionBy("repo")
    cumulative = with_running_total(
        histogram, "subtotal", [F.desc("amount")], "through", ["repo"]
    ).withColumns(
        {
            "n_contributors": F.sum("n").over(repo_window),
            "total_contributions": F.sum("subtotal").over(repo_window),
        }
    )
    gap_to_half = (
        "(total_contributions - total_contributions DIV 2 - (through - subtotal))"
    )
    # In the sum of pairwise differences, each amount is added once per smaller amount and subtracted once per larger.
    pairwise_differences = "double(subtotal) * (n_contributors - n - 2 * n_above)"
    return cumulative.groupBy("repo", "n_contributors", "total_contributions").agg(
        F.expr("max(amount) / total_contributions AS top_share"),
        F.expr(
            f"sum(IF({gap_to_half} > 0, least(n, ({gap_to_half} - 1) DIV amount + 1), 0)) AS bus_factor"
        ),
        F.expr(
            f"sum({pairwise_differences}) / (double(n_contributors) * total_contributions) AS gini"
        ),
    )


def global_leaderboard(contributors: DataFrame) -> DataFrame:
    """Rank contributors by total contributions across all repositories; ties share a rank."""
    totals = (
        _positive_contributions(contributors)
        .groupBy(F.col("id").alias("contributor_id"))
        .agg(
            F.sum("amount").alias("total_contributions"),
            F.count("*").alias("n_repos"),
            F.expr("min(struct(-amount, repo)).repo AS top_repo"),
        )
    )
    histogram = totals.groupBy("total_contributions").count()
    order_by = [F.desc("total_contributions")]
    block = -magnitude_block("total_contributions")
    cumulative = with_running_total(
        histogram, "count", order_by, "through", block=block
    )
    ranks = cumulative.selectExpr("total_contributions", "through - count + 1 AS place")
    return null_safe_join(totals, ranks, ["total_contributions"])


def contributor_retention(commits: DataFrame) -> DataFrame:
    """Compute monthly retention per repository, with authors grouped into cohorts by first commit month."""
    author_months = filter_attributed_events(commit_events(commits)).select(
        "repo", "account", period_start("time", "month").alias("month")
    )
    cohort_counts = (
        author_months.distinct()
        .withColumn(
            "cohort", F.min("month").over(Window.partitionBy("repo", "account"))
        )
        .groupBy("repo", "cohort", "month")
        .agg(F.count("*").alias("active_authors"))
    )
    return cohort_counts.select(
        "repo",
        month_label("cohort").alias("cohort_month"),
        (month_number("month") - month_number("cohort"))
        .cast("bigint")
        .alias("months_since"),
        "active_authors",
        F.max("active_authors")
        .over(Window.partitionBy("repo", "cohort"))
        .alias("cohort_size"),
    ).withColumn("retention", F.expr("active_authors / cohort_size"))


def run_total_contributions(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the overview's first-page contribution total with the full total for each repository in `folder`."""
    return total_contributions(read_table(spark, folder, "contributors"))


def run_contributor_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Compute contributor concentration metrics for each repository in `folder`."""
    return contributor_concentration(read_table(spark, folder, "contributors"))


def run_global_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Rank contributors across all repositories in `folder`."""
    return global_leaderboard(read_table(spark, folder, "contributors"))


def run_contributor_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly cohort retention for the commit authors in `folder`."""
    return contributor_retention(read_table(spark, folder, "commits"))


def _positive_contributions(contributors: DataFrame) -> DataFrame:
    """Return one positive `amount` per repository and non-null contributor ID, taking the maximum of duplicates."""
    valid_contributors = contributors.filter("id IS NOT NULL AND contributions > 0")
    return valid_contributors.groupBy("repo", "id").agg(
        F.max("contributions").alias("amount")
    )


def _build_histogram(amounts: DataFrame) -> DataFrame:
    """Count the rows with each `amount` (`n`) and with a larger amount (`n_above`), per repository."""
    counts = amounts.groupBy("repo", "amount").agg(F.count("*").alias("n"))
    cumulative = with_running_total(
        counts, "n", [F.desc("amount")], "n_above", ["repo"]
    )
    return cumulative.withColumn("n_above", F.expr("n_above - n"))
