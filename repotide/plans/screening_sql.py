"""DuckDB reference query for cross-checking the valid rows, quarantined rows and marts produced by screening."""

from repotide.plans.marts_sql import mart_summary_sql


def _classify_rows_sql(
    table: str, required_columns: str, key: str = "", order_by: str = ""
) -> str:
    no_nulls = " AND ".join(
        f"{column} IS NOT NULL" for column in required_columns.split()
    )
    is_duplicate = (
        f"row_number() OVER (PARTITION BY {no_nulls}, repo, {key} ORDER BY {order_by}) > 1"
        if key
        else "false"
    )
    return f"""
judged_{table} AS MATERIALIZED (
    SELECT *, '{table}' AS table_name,
           CASE WHEN NOT ({no_nulls}) THEN 'null' WHEN {is_duplicate} THEN 'repeat' ELSE 'kept' END AS verdict
    FROM {table}
),
kept_{table} AS (SELECT * FROM judged_{table} WHERE verdict = 'kept')"""


SCREENING_SUMMARY = f"""
WITH {_classify_rows_sql("stargazers", "user_id starred_at", "user_id", "starred_at")},
{_classify_rows_sql("forks", "id", "id", "created_at NULLS LAST, owner__id NULLS LAST")},
{_classify_rows_sql("contributors", "id contributions", "id", "contributions DESC")},
{_classify_rows_sql("commits", "author_name")},
{_classify_rows_sql("commit_activity", "week_start")},
kept_days AS (SELECT w.repo, value FROM kept_commit_activity w JOIN commit_activity__days ON _parent_id = _row_id)
SELECT table_name, repo, count(*) FILTER (verdict = 'kept') AS n_rows, count(*) FILTER (verdict = 'null') AS n_null,
       count(*) FILTER (verdict = 'repeat') AS n_repeats, NULL::BIGINT AS measure
FROM (
    FROM judged_stargazers UNION ALL BY NAME FROM judged_forks UNION ALL BY NAME FROM judged_contributors
    UNION ALL BY NAME FROM judged_commits UNION ALL BY NAME FROM judged_commit_activity
)
GROUP BY table_name, repo
UNION ALL BY NAME
({mart_summary_sql("kept_stargazers", "kept_forks", "kept_commit_activity", "kept_days", "kept_contributors")})
"""
