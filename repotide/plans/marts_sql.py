"""DuckDB reference SQL for cross-checking the marts."""


def growth_sql(
    table: str, time_col: str, count_col: str, event_type: str, monthly: bool
) -> str:
    """Build SQL for new and cumulative event counts in `table` per repository and year, or year and month."""
    month_sql = (
        f"strftime(period, '%Y-%m') AS {event_type}_year_month," if monthly else ""
    )
    return f"""
SELECT repo, year(period) AS {event_type}_year, {month_sql} n AS total_{event_type}s,
       sum(n) OVER (PARTITION BY repo ORDER BY period NULLS FIRST)::BIGINT AS cumulative_{event_type}s
FROM (
    SELECT repo, date_trunc('{"month" if monthly else "year"}', {time_col}::TIMESTAMP) AS period, count({count_col}) AS n
    FROM {table} GROUP BY ALL
)
"""


def mart_summary_sql(
    stars: str, forks: str, weeks: str, days: str, contributors: str
) -> str:
    """Build SQL for the row count and measure total per mart and repository.

    `days` must provide each day's `value` and the `repo` of its parent week.
    """
    return f"""
SELECT table_name, repo, count(*) AS n_rows, coalesce(sum(amount), 0)::BIGINT AS measure
FROM (
    SELECT 'fct_star_growth_monthly' AS table_name, repo, count(user_id) AS amount
    FROM {stars} GROUP BY repo, year(starred_at), month(starred_at)
    UNION ALL
    SELECT 'fct_star_growth_yearly', repo, count(user_id) FROM {stars} GROUP BY repo, year(starred_at)
    UNION ALL
    SELECT 'fct_fork_growth_monthly', repo, count(owner__id)
    FROM {forks} GROUP BY repo, year(created_at), month(created_at)
    UNION ALL
    SELECT 'fct_fork_growth_yearly', repo, count(owner__id) FROM {forks} GROUP BY repo, year(created_at)
    UNION ALL SELECT 'fct_commit_trend', repo, total FROM {weeks}
    UNION ALL SELECT 'fct_commit_activity_daily', repo, value FROM {days} WHERE value > 0
    UNION ALL SELECT 'fct_contributor_activity', repo, contributions FROM {contributors}
)
GROUP BY ALL
"""


FCT_STAR_GROWTH_MONTHLY = growth_sql(
    "stargazers", "starred_at", "user_id", "star", monthly=True
)
FCT_STAR_GROWTH_YEARLY = growth_sql(
    "stargazers", "starred_at", "user_id", "star", monthly=False
)
FCT_FORK_GROWTH_MONTHLY = growth_sql(
    "forks", "created_at", "owner__id", "fork", monthly=True
)
FCT_FORK_GROWTH_YEARLY = growth_sql(
    "forks", "created_at", "owner__id", "fork", monthly=False
)

FCT_COMMIT_TREND = """
SELECT repo, week_start, total AS weekly_commits,
       sum(total) OVER (PARTITION BY repo ORDER BY week_start NULLS FIRST, total NULLS FIRST, _row_id)::BIGINT
           AS cumulative_commits
FROM commit_activity
"""

# The 4th of January 1970 was a Sunday.
FCT_COMMIT_ACTIVITY_DAILY = """
SELECT w.repo, week_start, _list_idx AS day_index,
       CASE WHEN _list_idx BETWEEN 0 AND 6 THEN dayname(DATE '1970-01-04' + _list_idx::INT) END AS day_name,
       value AS commits
FROM commit_activity w JOIN commit_activity__days ON _parent_id = _row_id
WHERE value > 0
"""

FCT_CONTRIBUTOR_ACTIVITY = """
SELECT repo, id AS contributor_id, login AS name, html_url AS profile_link, contributions AS number_contributions
FROM contributors
"""

MART_SUMMARY = mart_summary_sql(
    "stargazers",
    "forks",
    "commit_activity",
    "(SELECT w.repo, value FROM commit_activity w JOIN commit_activity__days ON _parent_id = _row_id)",
    "contributors",
)
