"""DuckDB reference queries that cross-check the streaming activity results once all rows have arrived."""

HOURLY_ACTIVITY = """
SELECT repo, date_trunc('hour', ts::TIMESTAMP) AS hour_start,
       count(user_id) AS stars, count(owner__id) AS forks, count(sha) AS commits
FROM (
    SELECT repo, starred_at AS ts, user_id FROM stargazers
    UNION ALL BY NAME SELECT repo, created_at AS ts, owner__id FROM forks
    UNION ALL BY NAME SELECT repo, committer_date AS ts, sha FROM commits
)
WHERE ts IS NOT NULL
GROUP BY ALL
"""

LATEST_OVERVIEW = """
SELECT repo, snapshot_date::TIMESTAMP AS snapshot_date, _load_id AS load_id,
       stars, forks, watchers, open_issues, size_kb, total_commits
FROM repo_overview
QUALIFY row_number() OVER (PARTITION BY repo ORDER BY snapshot_date DESC, _load_id DESC) = 1
"""
