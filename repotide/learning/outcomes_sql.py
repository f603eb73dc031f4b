"""DuckDB reference queries for cross-checking the model outputs that can be computed exactly."""

FORECAST_OUTCOMES = """
SELECT repo, count(*) FILTER (strftime(starred_at, '%Y-%m') = '2025-10') AS previous_stars,
       count(*) FILTER (strftime(starred_at, '%Y-%m') = '2025-11') AS actual_stars
FROM stargazers WHERE user_id IS NOT NULL
GROUP BY repo HAVING min(starred_at) < '2025-11-01'
"""

CHURN_OUTCOMES = """
SELECT repo, author_id, count(DISTINCT sha) FILTER (day BETWEEN -180 AND -1) AS recent_commits,
       count(*) FILTER (day BETWEEN 0 AND 179) = 0 AS churned
FROM (SELECT *, committer_date::DATE - DATE '2025-06-01' AS day FROM commits WHERE author_id IS NOT NULL)
GROUP BY repo, author_id HAVING recent_commits > 0
"""

COMMITS_BY_WEEKDAY = """
SELECT w.repo, _list_idx AS day_index, sum(value)::BIGINT AS commits
FROM commit_activity w JOIN commit_activity__days ON _parent_id = _row_id
WHERE _list_idx BETWEEN 0 AND 6 AND value > 0
GROUP BY ALL
"""
