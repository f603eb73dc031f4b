"""DuckDB reference queries for cross-checking the data quality results."""

CHECK_NOT_NULL = """
SELECT model, column_name, repo, _load_id AS load_id, count(*) AS failures
FROM (
    SELECT 'stg_stargazers' AS model, 'user_id' AS column_name, repo, _load_id FROM stargazers WHERE user_id IS NULL
    UNION ALL SELECT 'stg_stargazers', 'starred_at', repo, _load_id FROM stargazers WHERE starred_at IS NULL
    UNION ALL SELECT 'stg_commits', 'author_name', repo, _load_id FROM commits WHERE author_name IS NULL
    UNION ALL SELECT 'stg_contributors', 'contributor_id', repo, _load_id FROM contributors WHERE id IS NULL
    UNION ALL
    SELECT 'stg_contributors', 'number_contributions', repo, _load_id FROM contributors WHERE contributions IS NULL
    UNION ALL SELECT 'stg_forks', 'fork_id', repo, _load_id FROM forks WHERE id IS NULL
    UNION ALL SELECT 'fct_contributor_activity', 'contributor_id', repo, _load_id FROM contributors WHERE id IS NULL
    UNION ALL SELECT 'fct_commit_trend', 'week_start', repo, _load_id FROM commit_activity WHERE week_start IS NULL
)
GROUP BY ALL
"""

CHECK_UNIQUE = """
SELECT model, column_name, repo, key_value, count(*) AS n_records
FROM (
    SELECT 'stg_stargazers' AS model, 'user_id' AS column_name, repo, user_id AS key_value FROM stargazers
    UNION ALL SELECT 'stg_contributors', 'contributor_id', repo, id FROM contributors
    UNION ALL SELECT 'stg_forks', 'fork_id', repo, id FROM forks
    UNION ALL SELECT 'fct_contributor_activity', 'contributor_id', repo, id FROM contributors
)
WHERE key_value IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
"""

QUALITY_REPORT = f"""
WITH declared (model, column_name, check_name) AS (
    VALUES ('stg_stargazers', 'user_id', 'not_null'), ('stg_stargazers', 'user_id', 'unique'),
           ('stg_stargazers', 'starred_at', 'not_null'), ('stg_commits', 'author_name', 'not_null'),
           ('stg_contributors', 'contributor_id', 'not_null'), ('stg_contributors', 'contributor_id', 'unique'),
           ('stg_contributors', 'number_contributions', 'not_null'),
           ('stg_forks', 'fork_id', 'not_null'), ('stg_forks', 'fork_id', 'unique'),
           ('fct_contributor_activity', 'contributor_id', 'not_null'),
           ('fct_contributor_activity', 'contributor_id', 'unique'),
           ('fct_commit_trend', 'week_start', 'not_null')
),
findings AS (
    SELECT model, column_name, 'not_null' AS check_name, failures AS n FROM ({CHECK_NOT_NULL})
    UNION ALL SELECT model, column_name, 'unique', 1 FROM ({CHECK_UNIQUE})
)
SELECT model, column_name, check_name, coalesce(sum(n), 0)::BIGINT AS failures, count(n) = 0 AS passed
FROM declared LEFT JOIN findings USING (model, column_name, check_name)
GROUP BY ALL
"""
