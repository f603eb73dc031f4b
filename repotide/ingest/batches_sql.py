"""DuckDB reference queries for cross-checking the cursor and batch loading jobs."""

from repotide.sources.responses_sql import INITIAL_CURSOR

CURSOR_STATE = f"""
WITH logs AS (
    SELECT 'stargazers' AS resource, repo, starred_at::TIMESTAMP AS ts, user_id::VARCHAR AS id, _load_id
    FROM stargazers
    UNION ALL SELECT 'forks', repo, created_at::TIMESTAMP, id::VARCHAR, _load_id FROM forks
    UNION ALL SELECT 'commits', repo, author_date::TIMESTAMP, sha, _load_id FROM commits
),
marked AS (
    SELECT *, coalesce(max(ts) OVER (PARTITION BY resource, repo), {INITIAL_CURSOR}) AS cursor_value FROM logs
)
SELECT resource, repo, cursor_value, count(DISTINCT id) FILTER (ts = cursor_value) AS boundary_keys,
       max(_load_id) AS last_load_id
FROM marked GROUP BY ALL
"""

INCREMENTAL_FILTER = f"""
WITH batch AS (
    SELECT record_id, repo, id, created_at::TIMESTAMP AS created_at,
           coalesce((SELECT max(created_at)::TIMESTAMP FROM forks f WHERE f.repo = p.repo), {INITIAL_CURSOR})
               AS cursor_value,
           EXISTS (SELECT 1 FROM forks f
                   WHERE f.repo = p.repo AND f.id IS NOT DISTINCT FROM p.id AND f.created_at = p.created_at) AS known,
           row_number() OVER (PARTITION BY repo, id, p.created_at ORDER BY record_id) AS delivery
    FROM fork_payloads p
)
SELECT record_id, repo, id, created_at, cursor_value,
       CASE WHEN created_at IS NULL THEN 'no_time' WHEN created_at < cursor_value THEN 'behind'
            WHEN known THEN 'loaded' WHEN delivery > 1 THEN 'repeat' ELSE 'new' END AS verdict
FROM batch
"""

NEW_FORKS = f"""
SELECT repo, id, created_at::TIMESTAMP AS created_at, owner.id AS owner__id, owner.login AS owner__login,
       to_json(license)::VARCHAR AS license, mirror_url, full_name, size, stargazers_count,
       load_id AS _load_id, record_id
FROM fork_payloads
WHERE record_id IN (SELECT record_id FROM ({INCREMENTAL_FILTER}) WHERE verdict = 'new')
"""

LOAD_APPEND = """
SELECT repo, load_id, count(*) AS n_rows, count(DISTINCT id) AS n_forks, count(DISTINCT owner__id) AS n_owners,
       max(created_at)::TIMESTAMP AS newest
FROM (
    SELECT repo, _load_id AS load_id, id, owner__id, created_at FROM forks
    UNION ALL
    SELECT repo, load_id, id, owner.id, created_at FROM fork_payloads
    WHERE load_id NOT IN (SELECT _load_id FROM forks)
)
GROUP BY ALL
"""

LOAD_REPLACE = """
SELECT repo, load_id, count(*) AS n_rows, count(DISTINCT id) AS n_forks, count(DISTINCT owner__id) AS n_owners,
       max(created_at)::TIMESTAMP AS newest
FROM (
    SELECT repo, _load_id AS load_id, id, owner__id, created_at FROM forks ANTI JOIN fork_payloads USING (repo)
    UNION ALL
    SELECT repo, load_id, id, owner.id, created_at FROM fork_payloads
    QUALIFY load_id = max(load_id) OVER (PARTITION BY repo)
)
GROUP BY ALL
"""

UPSERT_FORKS = """
WITH delivered AS (
    SELECT repo, id, created_at::TIMESTAMP AS created_at, owner.id AS owner_id, size, stargazers_count, load_id
    FROM fork_payloads WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY repo, id ORDER BY load_id DESC, record_id DESC) = 1
),
logged AS (
    SELECT repo, id, created_at::TIMESTAMP, owner__id, size, stargazers_count, _load_id
    FROM forks WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY repo, id
        ORDER BY _load_id DESC, created_at DESC NULLS LAST, owner__id DESC NULLS LAST, size DESC NULLS LAST,
                 stargazers_count DESC NULLS LAST
    ) = 1
)
SELECT *, 'inserted' AS action FROM delivered ANTI JOIN logged USING (repo, id)
UNION ALL SELECT *, 'updated' FROM delivered SEMI JOIN logged USING (repo, id)
UNION ALL SELECT *, 'kept' FROM logged ANTI JOIN delivered USING (repo, id)
"""
