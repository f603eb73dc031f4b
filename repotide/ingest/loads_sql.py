"""DuckDB reference queries for cross-checking the loader's output."""

from repotide.sources.responses_sql import (
    COMMIT_COLUMNS,
    CONTRIBUTOR_COLUMNS,
    FORK_COLUMNS,
    INITIAL_CURSOR,
    OVERVIEWS_CTE,
    RESPONSE_PARSING_CTES,
    STAR_COLUMNS,
    WEEK_COLUMNS,
    timestamp_sql,
)


def build_append_ctes(
    resource: str,
    columns: str,
    key_column: str,
    cursor_column: str,
    stored: str = "",
    source: str = "listed",
) -> str:
    """Build CTEs ending in `new_<resource>`, which selects the records from `source` to append to an event log."""
    stored = stored or resource
    return f"""
read_{resource} AS MATERIALIZED (
    SELECT repo, load_id, page, record_index, {columns} FROM {source} WHERE resource = '{resource}'
),
cursors_{resource} AS (
    SELECT repo, load_id, greatest(
        coalesce((SELECT max({cursor_column})::TIMESTAMP FROM {stored} s WHERE s.repo = l.repo), {INITIAL_CURSOR}),
        (SELECT max({cursor_column}) FROM read_{resource} e WHERE e.repo = l.repo AND e.load_id < l.load_id)
    ) AS cursor_before
    FROM (SELECT DISTINCT repo, load_id FROM responses WHERE resource = '{resource}') l
),
new_{resource} AS MATERIALIZED (
    SELECT r.* EXCLUDE (page, record_index)
    FROM read_{resource} r JOIN cursors_{resource} USING (repo, load_id)
    WHERE {cursor_column} >= cursor_before AND NOT EXISTS (
        SELECT 1 FROM {stored} s
        WHERE s.repo = r.repo AND s.{key_column} IS NOT DISTINCT FROM r.{key_column} AND s.{cursor_column}::TIMESTAMP = r.{cursor_column}
    )
    QUALIFY row_number() OVER (PARTITION BY repo, {key_column}, {cursor_column} ORDER BY load_id, page, record_index) = 1
)"""


def _build_replace_ctes(resource: str, columns: str) -> str:
    return f"""
new_{resource} AS MATERIALIZED (
    SELECT repo, load_id, record, {columns} FROM listed WHERE resource = '{resource}'
),
newest_{resource} AS (
    SELECT * FROM new_{resource} QUALIFY load_id = max(load_id) OVER (PARTITION BY repo)
)"""


_STARS_CTES = build_append_ctes("stargazers", STAR_COLUMNS, "user_id", "starred_at")
_FORKS_CTES = build_append_ctes("forks", FORK_COLUMNS, "id", "created_at")
_COMMITS_CTES = build_append_ctes("commits", COMMIT_COLUMNS, "sha", "author_date")
_CONTRIBUTORS_CTES = _build_replace_ctes("contributors", CONTRIBUTOR_COLUMNS)
_COMMIT_ACTIVITY_CTES = _build_replace_ctes(
    "commit_activity",
    WEEK_COLUMNS + ", json_extract_string(record, '$.days[*]') AS days",
)
_OVERVIEWS_CTES = f"""{OVERVIEWS_CTE},
new_overviews AS (
    SELECT * FROM overviews o ANTI JOIN repo_overview s ON s.repo = o.repo AND s._load_id = o.load_id
)"""

# `loaded` contains every row inserted by a load; `final_rows` contains the final state of the raw tables.
ALL_LOADS_CTES = f"""{RESPONSE_PARSING_CTES}, {_STARS_CTES}, {_FORKS_CTES}, {_COMMITS_CTES}, {_CONTRIBUTORS_CTES}, {_COMMIT_ACTIVITY_CTES}, {_OVERVIEWS_CTES},
loaded AS MATERIALIZED (
    SELECT 'repo_overview' AS table_name, repo, load_id FROM new_overviews
    UNION ALL SELECT 'forks', repo, load_id FROM new_forks
    UNION ALL SELECT 'stargazers', repo, load_id FROM new_stargazers
    UNION ALL SELECT 'commits', repo, load_id FROM new_commits
    UNION ALL SELECT 'contributors', repo, load_id FROM new_contributors
    UNION ALL SELECT 'commit_activity', repo, load_id FROM new_commit_activity
    UNION ALL SELECT 'commit_activity__days', repo, load_id FROM new_commit_activity, unnest(days)
),
stored_rows AS (
    SELECT 'repo_overview' AS table_name, repo, _load_id AS load_id FROM repo_overview
    UNION ALL SELECT 'forks', repo, _load_id FROM forks
    UNION ALL SELECT 'stargazers', repo, _load_id FROM stargazers
    UNION ALL SELECT 'commits', repo, _load_id FROM commits
    UNION ALL SELECT 'contributors', repo, _load_id FROM contributors
    UNION ALL SELECT 'commit_activity', repo, _load_id FROM commit_activity
    UNION ALL SELECT 'commit_activity__days', repo, _load_id FROM commit_activity__days
),
snapshots AS (
    SELECT 'contributors' AS table_name, repo, load_id FROM newest_contributors
    UNION SELECT 'commit_activity', repo, load_id FROM newest_commit_activity
    UNION SELECT 'commit_activity__days', repo, load_id FROM newest_commit_activity
),
final_rows AS (
    SELECT * FROM (FROM stored_rows UNION ALL FROM loaded) ANTI JOIN snapshots USING (table_name, repo)
    UNION ALL SELECT * FROM loaded SEMI JOIN snapshots USING (table_name, repo, load_id)
)"""

INGEST_ALL = f"""
WITH {ALL_LOADS_CTES},
slots AS (
    SELECT DISTINCT load_id, unnest([
        'repo_overview', 'forks', 'stargazers', 'contributors', 'commit_activity', 'commit_activity__days', 'commits'
    ]) AS table_name
    FROM responses
)
SELECT load_id, table_name, count(repo) AS rows_loaded, count(DISTINCT repo) AS repos_loaded
FROM slots LEFT JOIN loaded USING (load_id, table_name)
GROUP BY ALL
"""

HOURLY_RUNS = f"""
WITH {ALL_LOADS_CTES},
runs AS (
    SELECT * FROM range(1, 4) numbers (run),
        unnest(['repo_overview', 'forks', 'stargazers', 'contributors', 'commit_activity', 'commits']) names (resource)
),
newest AS (SELECT max(load_id) FROM responses),
taken AS (SELECT resource, load_id, 1 + (load_id = (FROM newest))::INT AS run FROM requests),
history AS (SELECT *, 0 AS since FROM stored_rows UNION ALL SELECT *, 1 + (load_id = (FROM newest))::INT FROM loaded),
present AS (
    SELECT run, resource FROM runs JOIN history ON table_name = resource AND since <= run
    QUALIFY resource NOT IN ('contributors', 'commit_activity')
         OR rank() OVER (PARTITION BY run, resource, repo ORDER BY CASE WHEN since > 0 THEN load_id END DESC) = 1
)
SELECT run, resource,
       (SELECT count(DISTINCT load_id) FROM taken t WHERE t.run = r.run AND t.resource = r.resource) AS loads_applied,
       (SELECT count(*) FROM taken t WHERE t.run = r.run AND t.resource = r.resource) AS responses_taken,
       (SELECT count(*) FROM history WHERE since = run AND table_name = resource) AS rows_loaded,
       (SELECT count(*) FROM present p WHERE p.run = r.run AND p.resource = r.resource) AS rows_after
FROM runs r
"""

HINTED_COLUMNS = f"""
WITH {RESPONSE_PARSING_CTES},
no_forks AS (SELECT * FROM forks WHERE false),
{build_append_ctes("forks", FORK_COLUMNS + ", record", "id", "created_at", stored="no_forks")},
{_CONTRIBUTORS_CTES},
hints (table_name, column_name, data_type) AS (
    SELECT 'forks', unnest(['license', 'mirror_url', 'homepage', 'security', 'topics', 'owner__id']), 'string'
    UNION ALL VALUES
        ('forks', 'size', 'double'), ('forks', 'score', 'double'), ('forks', 'review_on', 'date'),
        ('forks', 'pushed_at', 'timestamp'),
        ('contributors', 'site_admin', 'string'), ('contributors', 'last_seen', 'timestamp')
),
fields AS (
    SELECT *, '$.' || replace(column_name, '__', '.') AS path, record ->> path AS text,
           CASE WHEN data_type = 'string' THEN text
                WHEN data_type = 'timestamp' THEN ({timestamp_sql("text")})::VARCHAR
                WHEN data_type = 'date' AND text SIMILAR TO '....-..-..' THEN try_cast(text AS DATE)::VARCHAR
                WHEN data_type = 'double' AND (json_type(record, path) <> 'VARCHAR' OR text SIMILAR TO '[0-9]+')
                THEN try_cast(text AS DOUBLE)::VARCHAR END AS value
    FROM (
        SELECT 'forks' AS table_name, repo, record FROM new_forks
        UNION ALL SELECT 'contributors', repo, record FROM newest_contributors
    ) JOIN hints USING (table_name)
)
SELECT table_name, repo, column_name, data_type, count(*) AS n_rows, count(value) AS n_values,
       count(DISTINCT value) AS n_distinct, count(text) - count(value) AS n_misfits
FROM fields
GROUP BY ALL
"""

INGEST_RESUME = f"WITH {ALL_LOADS_CTES} SELECT table_name, repo, load_id, count(*) AS n_rows FROM final_rows GROUP BY ALL"

INGEST_REPO_OVERVIEW = (
    f"WITH {RESPONSE_PARSING_CTES}, {_OVERVIEWS_CTES} SELECT * FROM new_overviews"
)
INGEST_STARGAZERS = (
    f"WITH {RESPONSE_PARSING_CTES}, {_STARS_CTES} SELECT * FROM new_stargazers"
)
INGEST_FORKS = f"WITH {RESPONSE_PARSING_CTES}, {_FORKS_CTES} SELECT * FROM new_forks"
INGEST_COMMITS = (
    f"WITH {RESPONSE_PARSING_CTES}, {_COMMITS_CTES} SELECT * FROM new_commits"
)

INGEST_CONTRIBUTORS = f"""
WITH {RESPONSE_PARSING_CTES}, {_CONTRIBUTORS_CTES}
SELECT * EXCLUDE (record) FROM newest_contributors
UNION ALL
SELECT repo, _load_id, id, login, avatar_url, html_url, contributions
FROM contributors ANTI JOIN newest_contributors USING (repo)
"""

INGEST_COMMIT_ACTIVITY = f"""
WITH {RESPONSE_PARSING_CTES}, {_COMMIT_ACTIVITY_CTES}
SELECT repo, load_id, week, week_start, total, day_index, try_cast(days[day_index + 1] AS BIGINT) AS commits
FROM (
    SELECT *, unnest(CASE WHEN len(days) > 0 THEN range(len(days)) ELSE [NULL] END) AS day_index
    FROM newest_commit_activity
)
UNION ALL
SELECT w.repo, w._load_id, week, week_start, total, _list_idx, value
FROM (SELECT * FROM commit_activity ANTI JOIN newest_commit_activity USING (repo)) w
LEFT JOIN (SELECT * FROM commit_activity__days ANTI JOIN newest_commit_activity USING (repo)) ON _parent_id = _row_id
"""

INGEST_COMMITS_GUARDED = f"""
WITH {RESPONSE_PARSING_CTES},
trusted AS (SELECT * FROM listed SEMI JOIN complete USING (repo, resource, load_id)),
{build_append_ctes("commits", COMMIT_COLUMNS, "sha", "author_date", source="trusted")}
SELECT repo, load_id, c.resource IS NOT NULL AS complete, count(author_date) AS rows_appended,
       greatest(max(cursor_before), max(author_date)) AS cursor_after
FROM cursors_commits
LEFT JOIN (SELECT * FROM complete WHERE resource = 'commits') c USING (repo, load_id)
LEFT JOIN new_commits USING (repo, load_id)
GROUP BY ALL
"""
