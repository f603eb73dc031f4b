"""DuckDB reference queries for validating the streaming results once all rows have arrived."""

DISTINCT_COMMITS = """
SELECT DISTINCT repo, sha, author_date::TIMESTAMP AS author_date FROM commits WHERE author_date IS NOT NULL
"""

COMMIT_SESSIONS = """
WITH marked AS (
    SELECT repo, author_id, sha, author_date::TIMESTAMP AS ts,
           ts > lag(ts) OVER (PARTITION BY repo, author_id ORDER BY ts) + INTERVAL 60 MINUTE AS after_pause
    FROM commits WHERE author_id IS NOT NULL AND author_date IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY repo, author_id ORDER BY ts) AS pauses FROM marked
)
SELECT repo, author_id, min(ts) AS session_start, max(ts) AS session_end, count(DISTINCT sha) AS n_commits
FROM numbered GROUP BY repo, author_id, pauses
"""

STAR_TO_FORK = """
SELECT DISTINCT s.repo, user_id, starred_at::TIMESTAMP AS starred_at, id AS fork_id,
       created_at::TIMESTAMP AS created_at
FROM stargazers s
JOIN forks f ON f.repo = s.repo AND owner__id = user_id
            AND created_at BETWEEN starred_at AND starred_at + INTERVAL 24 HOUR
WHERE id IS NOT NULL
"""
