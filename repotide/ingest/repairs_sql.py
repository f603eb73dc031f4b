"""DuckDB reference queries for cross-checking the repair jobs."""

from repotide.sources.responses_sql import (
    COMMIT_COLUMNS,
    CONTRIBUTOR_COLUMNS,
    INITIAL_CURSOR,
    RESPONSE_PARSING_CTES,
    STAR_COLUMNS,
)

BACKFILL_MISSED_COMMITS = f"""
WITH {RESPONSE_PARSING_CTES},
records AS (SELECT repo, load_id, page, attempt, record_index, {COMMIT_COLUMNS} FROM landed WHERE resource = 'commits'),
cursors AS (SELECT repo, max(author_date)::TIMESTAMP AS saved FROM commits GROUP BY ALL)
SELECT repo, sha, load_id, author_date, committer_date,
       author_date IS NULL OR author_date < coalesce(saved, {INITIAL_CURSOR}) AS behind_cursor
FROM records LEFT JOIN cursors USING (repo) ANTI JOIN commits USING (repo, sha)
WHERE sha IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY repo, sha ORDER BY load_id, page, attempt, record_index) = 1
"""

SYNC_REMOVED_STARS = f"""
WITH {RESPONSE_PARSING_CTES},
newest AS (SELECT repo, max(load_id) AS load_id FROM complete WHERE resource = 'stargazers' GROUP BY ALL),
stars AS (SELECT repo, load_id, {STAR_COLUMNS} FROM listed WHERE resource = 'stargazers')
SELECT repo, user_id, max(starred_at)::TIMESTAMP AS last_starred_at, count(*) AS n_rows, load_id
FROM stargazers JOIN newest USING (repo) ANTI JOIN stars USING (repo, load_id, user_id)
WHERE user_id IS NOT NULL
GROUP BY ALL
"""

CONTRIBUTOR_SNAPSHOT_DIFF = f"""
WITH {RESPONSE_PARSING_CTES},
newest AS MATERIALIZED (
    SELECT repo, load_id, {CONTRIBUTOR_COLUMNS}
    FROM listed SEMI JOIN complete USING (repo, resource, load_id)
    WHERE resource = 'contributors'
    QUALIFY load_id = max(load_id) OVER (PARTITION BY repo)
),
fresh AS (SELECT repo, id, max(contributions) AS new_contributions FROM newest WHERE id IS NOT NULL GROUP BY ALL),
kept AS (SELECT repo, id, max(contributions) AS old_contributions FROM contributors WHERE id IS NOT NULL GROUP BY ALL),
compared AS (
    SELECT repo, id AS contributor_id,
           CASE WHEN kept.id IS NULL THEN 'added' WHEN fresh.id IS NULL THEN 'removed'
                WHEN old_contributions IS DISTINCT FROM new_contributions THEN 'changed' END AS change,
           old_contributions, new_contributions
    FROM kept FULL JOIN fresh USING (repo, id)
)
SELECT * FROM compared JOIN (SELECT DISTINCT repo, load_id FROM newest) USING (repo) WHERE change IS NOT NULL
"""
