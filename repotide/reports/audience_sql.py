"""DuckDB reference queries for cross-checking the audience reports."""

DIM_ACCOUNTS = """
SELECT account_id, first(name ORDER BY _load_id DESC, name DESC) FILTER (name IS NOT NULL) AS login,
       count(DISTINCT name) AS n_logins,
       count(DISTINCT repo) FILTER (origin = 1) AS repos_starred,
       count(DISTINCT repo) FILTER (origin = 2) AS repos_forked,
       count(DISTINCT repo) FILTER (origin = 3) AS repos_committed,
       count(DISTINCT repo) FILTER (origin = 4) AS repos_contributed,
       min(ts)::TIMESTAMP AS first_seen, max(ts)::TIMESTAMP AS last_seen
FROM (
    SELECT 1 AS origin, repo, user_id AS account_id, user_login AS name, starred_at AS ts, _load_id FROM stargazers
    UNION ALL SELECT 2, repo, owner__id, owner__login, created_at, _load_id FROM forks
    UNION ALL SELECT 3, repo, author_id, login, committer_date, _load_id FROM commits
    UNION ALL SELECT 4, repo, id, login, NULL, _load_id FROM contributors
)
WHERE account_id IS NOT NULL
GROUP BY account_id
"""

ENGAGEMENT_FUNNEL = """
WITH starred AS (
    SELECT repo, user_id, min(starred_at) AS star
    FROM stargazers WHERE user_id IS NOT NULL AND starred_at IS NOT NULL GROUP BY ALL
),
forked AS (
    SELECT *, (SELECT min(created_at) FROM forks f
               WHERE f.repo = s.repo AND owner__id = user_id AND created_at >= star) AS fork
    FROM starred s
),
converted AS (
    SELECT *, EXISTS (SELECT 1 FROM commits c
                      WHERE c.repo = f.repo AND author_id = user_id AND committer_date >= fork) AS converts
    FROM forked f
)
SELECT repo, count(*) AS n_starred, count(fork) AS n_forked, count(*) FILTER (converts) AS n_committed,
       avg((epoch_us(fork) - epoch_us(star)) / 3600e6) AS mean_hours_to_fork
FROM converted GROUP BY ALL
"""

EXACT_AUDIENCE = """
WITH events AS (
    SELECT repo, user_id AS account, starred_at AS ts FROM stargazers
    UNION ALL SELECT repo, owner__id, created_at FROM forks
    UNION ALL SELECT repo, author_id, committer_date FROM commits
),
periods AS (
    SELECT repo, account, unnest([strftime(ts, '%Y-%m'), strftime(ts, '%Y'), 'all']) AS period
    FROM events WHERE account IS NOT NULL AND ts IS NOT NULL
)
SELECT repo, period, count(DISTINCT account) AS n_accounts FROM periods GROUP BY period, ROLLUP (repo)
"""
