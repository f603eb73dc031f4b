"""Map the three event logs to a common schema so that reports can union them instead of joining.

The columns are `repo`, `kind` (`star`, `fork` or `commit`), `account`, `login`, `time` and `_load_id`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repotide.operators.joins import union_all


def star_events(stargazers: DataFrame) -> DataFrame:
    return _standardize_events(
        stargazers, "star", "user_id", "user_login", "starred_at"
    )


def fork_events(forks: DataFrame) -> DataFrame:
    return _standardize_events(forks, "fork", "owner__id", "owner__login", "created_at")


def commit_events(commits: DataFrame) -> DataFrame:
    """Convert commits to events, using the merge time (`committer_date`) as the event time."""
    return _standardize_events(
        commits, "commit", "author_id", "login", "committer_date"
    )


def filter_attributed_events(*events: DataFrame) -> DataFrame:
    """Union the event DataFrames and keep rows with a non-null `account` and `time`."""
    return union_all(events).filter("account IS NOT NULL AND time IS NOT NULL")


def deduplicate_commits(commits: DataFrame, time_col: str) -> DataFrame:
    """Return the earliest `time_col` per `repo` and `sha` as `time`, dropping rows where it is null."""
    return (
        commits.filter(F.isnotnull(time_col))
        .groupBy("repo", "sha")
        .agg(F.min(time_col).alias("time"))
    )


def _standardize_events(
    df: DataFrame, kind: str, account_col: str, login_col: str, time_col: str
) -> DataFrame:
    return df.selectExpr(
        "repo",
        f"'{kind}' AS kind",
        f"{account_col} AS account",
        f"{login_col} AS login",
        f"{time_col} AS time",
        "_load_id",
    )
