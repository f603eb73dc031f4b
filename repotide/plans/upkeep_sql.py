"""DuckDB reference queries for cross-checking the table maintenance jobs."""

from repotide.plans.marts_sql import FCT_STAR_GROWTH_MONTHLY, growth_sql

ROWS_BY_MONTH = """
SELECT table_name, period, count(*) AS n_rows, count(DISTINCT repo) AS n_repos
FROM (
    SELECT 'forks' AS table_name, strftime(created_at::TIMESTAMP, '%Y-%m') AS period, repo FROM forks
    UNION ALL SELECT 'commit_activity', nullif(left(week_start, 7), ''), repo FROM commit_activity
)
GROUP BY ALL
"""

USERS_BY_REPO = """
SELECT repo, count(*) AS n_rows, count(DISTINCT user_id) AS n_users,
       min(user_id) AS min_user_id, max(user_id) AS max_user_id
FROM stargazers GROUP BY ALL
"""

COMPACT_STARGAZERS = """
SELECT repo, user_id,
       first(user_login ORDER BY _load_id DESC, user_login DESC) FILTER (user_login IS NOT NULL) AS user_login,
       min(starred_at)::TIMESTAMP AS first_starred_at, max(starred_at)::TIMESTAMP AS last_starred_at,
       count(*) AS n_rows, count(DISTINCT starred_at) AS n_stars
FROM stargazers WHERE user_id IS NOT NULL
GROUP BY repo, user_id
"""

OVERVIEW_HISTORY = """
WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY repo ORDER BY snapshot_date, _load_id) AS nth,
           row_number() OVER (
               PARTITION BY repo, stars, forks, watchers, open_issues, size_kb, total_commits
               ORDER BY snapshot_date, _load_id
           ) AS nth_alike
    FROM (SELECT DISTINCT * FROM repo_overview)
)
SELECT repo, row_number() OVER in_order AS version, min(snapshot_date)::TIMESTAMP AS valid_from,
       (lead(min(snapshot_date)) OVER in_order)::TIMESTAMP AS valid_to,
       stars, forks, watchers, open_issues, size_kb, total_commits, count(*) AS n_snapshots
FROM islands
GROUP BY repo, stars, forks, watchers, open_issues, size_kb, total_commits, nth - nth_alike
WINDOW in_order AS (PARTITION BY repo ORDER BY min(nth))
"""

UPDATED_STAR_GROWTH = f"""
WITH older AS (
    SELECT * FROM stargazers
    WHERE _load_id NOT IN (SELECT DISTINCT _load_id FROM stargazers ORDER BY 1 DESC LIMIT 3)
),
old_mart AS ({growth_sql("older", "starred_at", "user_id", "star", monthly=True)}),
new_mart AS ({FCT_STAR_GROWTH_MONTHLY})
SELECT n.*, CASE WHEN o.repo IS NULL THEN 'inserted'
                 WHEN o.total_stars <> n.total_stars OR o.cumulative_stars <> n.cumulative_stars THEN 'updated'
                 ELSE 'kept' END AS action
FROM new_mart n
LEFT JOIN old_mart o ON o.repo = n.repo AND o.star_year_month IS NOT DISTINCT FROM n.star_year_month
"""
