"""DuckDB reference queries for cross-checking the staging views."""

STG_STARGAZERS = "SELECT repo, starred_at::TIMESTAMP AS starred_at, user_id, user_login, user_html_url FROM stargazers"

STG_FORKS = """
SELECT repo, id AS fork_id, owner__login AS owner_login, owner__id AS owner_id, created_at::TIMESTAMP AS created_at
FROM forks
"""

STG_CONTRIBUTORS = """
SELECT repo, id AS contributor_id, login AS name, avatar_url, html_url AS profile_link,
       contributions AS number_contributions
FROM contributors
"""

STG_COMMITS = """
SELECT repo, author_id, author_name, author_email, login, committer_date::TIMESTAMP AS committer_date FROM commits
"""

STG_COMMIT_ACTIVITY = "SELECT repo, _row_id, week_start, total AS weekly_commits, week FROM commit_activity"

STG_COMMIT_ACTIVITY_DAYS = """
SELECT repo, _parent_id, _list_idx AS day_index, value AS commits FROM commit_activity__days
"""


def _null_counts_sql(view_name: str, view_sql: str) -> str:
    return f"""
SELECT '{view_name}' AS view_name, column_name, n_rows, n_rows - n_values AS n_null
FROM (SELECT count(*) AS n_rows, count(COLUMNS(*)) FROM ({view_sql}))
UNPIVOT (n_values FOR column_name IN (COLUMNS(* EXCLUDE (n_rows))))
"""


STAGING_NULL_COUNTS = "UNION ALL".join(
    [
        _null_counts_sql("stg_stargazers", STG_STARGAZERS),
        _null_counts_sql("stg_forks", STG_FORKS),
        _null_counts_sql("stg_contributors", STG_CONTRIBUTORS),
        _null_counts_sql("stg_commits", STG_COMMITS),
        _null_counts_sql("stg_commit_activity", STG_COMMIT_ACTIVITY),
        _null_counts_sql("stg_commit_activity_days", STG_COMMIT_ACTIVITY_DAYS),
    ]
)
