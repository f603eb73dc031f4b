"""DuckDB reference queries for cross-checking the inspections of landed responses."""

from repotide.sources.responses_sql import (
    COMMIT_COLUMNS,
    CONTRIBUTOR_COLUMNS,
    INITIAL_CURSOR,
    OVERVIEWS_CTE,
    RESPONSE_PARSING_CTES,
    STAR_COLUMNS,
    WEEK_COLUMNS,
    timestamp_sql,
)

SCAN_RESPONSES = f"""
WITH {RESPONSE_PARSING_CTES},
texts AS (
    SELECT * EXCLUDE (record),
           CASE resource WHEN 'stargazers' THEN record ->> '$.user.id' WHEN 'commits' THEN record ->> 'sha'
                         WHEN 'commit_activity' THEN record ->> 'week' ELSE record ->> 'id' END AS record_key,
           CASE resource WHEN 'forks' THEN record ->> 'created_at' WHEN 'stargazers' THEN record ->> 'starred_at'
                         WHEN 'commits' THEN record ->> '$.commit.author.date' END AS time_text
    FROM landed WHERE resource IN ('forks', 'stargazers', 'contributors', 'commits', 'commit_activity')
)
SELECT * EXCLUDE (time_text), {timestamp_sql("time_text")} AS record_time FROM texts
UNION ALL
SELECT repo, resource, load_id, page, attempt, 0, document ->> 'full_name', NULL
FROM requests WHERE resource = 'repo_overview' AND len(json_keys(document)) > 0
"""

RESOLVE_ATTEMPTS = f"""
WITH {RESPONSE_PARSING_CTES}
SELECT repo, resource, load_id, page,
       CASE WHEN a.attempt IS NULL THEN 'pending'
            WHEN a.n > 0 OR len(json_keys(a.document)) > 0 THEN 'ok'
            WHEN json_type(a.document) IN ('ARRAY', 'OBJECT') THEN 'empty' ELSE 'error' END AS outcome,
       a.attempt AS deciding_attempt, a.status,
       count(*) FILTER (r.status = 202 AND r.attempt < coalesce(a.attempt, 10)) AS n_waits
FROM requests r LEFT JOIN answers a USING (repo, resource, load_id, page)
GROUP BY ALL
"""

PAGE_COMPLETENESS = f"""
WITH {RESPONSE_PARSING_CTES},
fork_times AS MATERIALIZED (
    SELECT repo, load_id, {timestamp_sql("record ->> 'created_at'")} AS created_at,
           row_number() OVER (PARTITION BY repo, load_id ORDER BY page DESC, record_index DESC) = 1 AS is_last
    FROM listed WHERE resource = 'forks'
),
caught_up AS (
    SELECT repo, 'forks' AS resource, load_id, true AS behind FROM fork_times t
    WHERE is_last AND created_at < coalesce(greatest(
        (SELECT max(created_at)::TIMESTAMP FROM forks s WHERE s.repo = t.repo),
        (SELECT max(created_at) FROM fork_times e WHERE e.repo = t.repo AND e.load_id < t.load_id)
    ), {INITIAL_CURSOR})
),
listings AS (
    SELECT DISTINCT repo, resource, load_id FROM responses
    WHERE resource IN ('forks', 'stargazers', 'contributors', 'commits')
)
SELECT repo, resource, load_id, coalesce(max(page), 0) AS last_page, coalesce(sum(n), 0)::BIGINT AS n_records,
       coalesce(bool_or(n < 100 OR behind), false) AS complete
FROM listings
LEFT JOIN pages_read USING (repo, resource, load_id)
LEFT JOIN caught_up USING (repo, resource, load_id)
GROUP BY ALL
"""

REQUEST_QUOTA_REPORT = """
SELECT load_id, resource, count(*) AS n_requests, count(DISTINCT repo) AS n_repos,
       count(*) FILTER (status = 200) AS n_ok,
       count(*) FILTER (status = 202) AS n_waiting,
       count(*) FILTER (status IN (403, 429)) AS n_limited,
       count(*) FILTER (status IS NULL) AS n_lost,
       count(*) FILTER (status NOT IN (200, 202, 403, 429)) AS n_other,
       coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes
FROM (SELECT DISTINCT * FROM responses)
GROUP BY ALL
"""


def _build_records_sql(resource: str, columns: str) -> str:
    return f"""
WITH {RESPONSE_PARSING_CTES}
SELECT repo, load_id, page, attempt, record_index, {columns} FROM landed WHERE resource = '{resource}'
"""


COMMIT_RECORDS = _build_records_sql("commits", COMMIT_COLUMNS)
STAR_RECORDS = _build_records_sql("stargazers", STAR_COLUMNS)
CONTRIBUTOR_RECORDS = _build_records_sql("contributors", CONTRIBUTOR_COLUMNS)
WEEKLY_ACTIVITY_RECORDS = _build_records_sql("commit_activity", WEEK_COLUMNS)
OVERVIEW_RECORDS = (
    f"WITH {RESPONSE_PARSING_CTES}, {OVERVIEWS_CTE} SELECT * FROM overviews"
)
