"""DuckDB reference queries for validating the health reports."""

_RECENT_DATE_RANGE = "BETWEEN DATE '2025-11-01' AND DATE '2025-11-30'"

REPO_SCORECARD = f"""
WITH repos AS (
    SELECT repo FROM repo_overview UNION SELECT repo FROM stargazers UNION SELECT repo FROM forks
    UNION SELECT repo FROM commits UNION SELECT repo FROM contributors
),
latest AS (
    SELECT * FROM repo_overview WHERE snapshot_date::DATE < DATE '2025-12-01'
    QUALIFY row_number() OVER (PARTITION BY repo ORDER BY snapshot_date DESC, _load_id DESC) = 1
)
SELECT r.repo, l.stars, l.forks, open_issues, total_commits,
       (SELECT count(DISTINCT user_id) FROM stargazers t WHERE t.repo = r.repo AND starred_at::DATE {_RECENT_DATE_RANGE})
           AS stars_30d,
       (SELECT count(DISTINCT id) FROM forks t WHERE t.repo = r.repo AND created_at::DATE {_RECENT_DATE_RANGE})
           AS forks_30d,
       (SELECT count(DISTINCT sha) FROM commits t WHERE t.repo = r.repo AND committer_date::DATE {_RECENT_DATE_RANGE})
           AS commits_30d,
       (SELECT count(DISTINCT id) FROM contributors t WHERE t.repo = r.repo) AS n_contributors,
       (SELECT max(committer_date)::TIMESTAMP FROM commits t
        WHERE t.repo = r.repo AND committer_date::DATE < DATE '2025-12-01') AS last_commit_at
FROM repos r LEFT JOIN latest l ON l.repo = r.repo
"""

OVERVIEW_DAILY_CHANGE = """
WITH closing AS (
    SELECT repo, snapshot_date::DATE AS day, stars, forks, open_issues, size_kb FROM repo_overview
    QUALIFY row_number() OVER (PARTITION BY repo, day ORDER BY snapshot_date DESC, _load_id DESC) = 1
)
SELECT c.*, c.day - p.day AS days_since, c.stars - p.stars AS stars_change, c.forks - p.forks AS forks_change,
       c.open_issues - p.open_issues AS open_issues_change, c.size_kb - p.size_kb AS size_kb_change
FROM closing c ASOF LEFT JOIN closing p ON c.repo = p.repo AND c.day > p.day
"""

SOURCE_FRESHNESS = """
WITH runs AS (
    SELECT repo, ts, epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY repo ORDER BY ts) AS gap
    FROM (SELECT DISTINCT repo, snapshot_date::TIMESTAMP AS ts FROM repo_overview)
)
SELECT repo, count(*) AS n_runs, max(ts) AS last_run,
       ((SELECT epoch_us(max(ts)) FROM runs) - epoch_us(max(ts))) // 1000000 AS seconds_behind,
       date_diff('hour', min(ts), max(ts)) + 1 - count(DISTINCT date_trunc('hour', ts)) AS missed_hours,
       max(gap) // 1000000 AS longest_gap_seconds
FROM runs GROUP BY repo
"""
