"""How landed responses are read, as DuckDB SQL fragments for the statements that cross-check the jobs."""


def timestamp_sql(text: str) -> str:
    """SQL for the UTC time of an ISO-8601 text, or null."""
    pattern = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN try_cast({text} AS TIMESTAMPTZ)::TIMESTAMP END"


def bigint_sql(text: str) -> str:
    return f"try_cast({text} AS BIGINT)"


INITIAL_CURSOR = "TIMESTAMP '2021-10-01'"

# `requests` has each response once, `answers` the one that decides each page, `pages_read` those that a
# reader gets to, and `complete` the listings read to their end. `landed` has the elements of every
# successful array, and `listed` those of the pages read.
RESPONSE_PARSING_CTES = """
requests AS MATERIALIZED (
    SELECT *, CASE WHEN json_type(document) = 'ARRAY' THEN json_array_length(document)::BIGINT END AS n
    FROM (
        SELECT *, CASE WHEN status = 200 AND json_valid(body) THEN body::JSON END AS document
        FROM (SELECT DISTINCT * FROM responses)
    )
),
answers AS MATERIALIZED (
    SELECT * FROM requests WHERE attempt < 10 AND status IS DISTINCT FROM 202
    QUALIFY row_number() OVER (PARTITION BY repo, resource, load_id, page ORDER BY attempt) = 1
),
pages_read AS MATERIALIZED (
    SELECT * FROM answers a
    WHERE n IS NOT NULL AND page - 1 = (
        SELECT count(*) FROM answers b
        WHERE b.repo = a.repo AND b.resource = a.resource AND b.load_id = a.load_id
          AND b.page >= 1 AND b.page < a.page AND b.n >= 100 AND b.resource <> 'commit_activity'
    )
),
complete AS (SELECT repo, resource, load_id FROM pages_read WHERE n < 100),
landed AS MATERIALIZED (
    SELECT repo, resource, load_id, page, attempt,
           unnest(range(n)) AS record_index, unnest(json_extract(document, '$[*]')) AS record
    FROM requests WHERE n > 0
),
listed AS (SELECT * FROM landed SEMI JOIN pages_read USING (repo, resource, load_id, page, attempt))
"""

STAR_COLUMNS = f"""
    {timestamp_sql("record ->> 'starred_at'")} AS starred_at,
    {bigint_sql("record ->> '$.user.id'")} AS user_id,
    record ->> '$.user.login' AS user_login,
    record ->> '$.user.avatar_url' AS user_avatar_url,
    record ->> '$.user.html_url' AS user_html_url
"""

COMMIT_COLUMNS = f"""
    record ->> 'sha' AS sha,
    {timestamp_sql("record ->> '$.commit.author.date'")} AS author_date,
    record ->> '$.commit.author.name' AS author_name,
    record ->> '$.commit.author.email' AS author_email,
    record ->> '$.commit.message' AS message,
    {timestamp_sql("record ->> '$.commit.committer.date'")} AS committer_date,
    record ->> '$.commit.committer.name' AS committer_name,
    record ->> 'html_url' AS html_url,
    record ->> '$.author.login' AS login,
    {bigint_sql("record ->> '$.author.id'")} AS author_id
"""

FORK_COLUMNS = f"""
    {bigint_sql("record ->> 'id'")} AS id,
    {timestamp_sql("record ->> 'created_at'")} AS created_at,
    {bigint_sql("record ->> '$.owner.id'")} AS owner__id,
    record ->> '$.owner.login' AS owner__login,
    record ->> 'full_name' AS full_name,
    record ->> 'mirror_url' AS mirror_url,
    coalesce(json_array_length(record, '$.topics'), 0)::BIGINT AS n_topics
"""

CONTRIBUTOR_COLUMNS = f"""
    {bigint_sql("record ->> 'id'")} AS id,
    record ->> 'login' AS login,
    record ->> 'avatar_url' AS avatar_url,
    record ->> 'html_url' AS html_url,
    {bigint_sql("record ->> 'contributions'")} AS contributions
"""

WEEK_COLUMNS = f"""
    {bigint_sql("record ->> 'week'")} AS week,
    {bigint_sql("record ->> 'total'")} AS total,
    strftime(make_timestamp({bigint_sql("record ->> 'week'")} * 1000000), '%Y-%m-%d') AS week_start
"""


def _counter_sql(field: str) -> str:
    value = bigint_sql(f"document ->> '{field}'")
    return f"CASE WHEN json_exists(document, '$.{field}') THEN {value} ELSE 0 END"


OVERVIEWS_CTE = f"""
overviews AS (
    SELECT repo, load_id, date_trunc('second', fetched_at::TIMESTAMP) AS snapshot_date,
           {_counter_sql("stargazers_count")} AS stars,
           {_counter_sql("forks_count")} AS forks,
           {_counter_sql("watchers_count")} AS watchers,
           {_counter_sql("open_issues_count")} AS open_issues,
           {_counter_sql("size")} AS size_kb,
           (SELECT coalesce(sum({bigint_sql("record ->> 'contributions'")}), 0)::BIGINT FROM listed c
            WHERE c.resource = 'contributors' AND c.page = 1 AND c.repo = o.repo AND c.load_id = o.load_id
           ) AS total_commits
    FROM answers o
    WHERE resource = 'repo_overview' AND page = 1 AND len(json_keys(document)) > 0
)
"""
