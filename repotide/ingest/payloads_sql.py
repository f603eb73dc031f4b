"""DuckDB reference queries for cross-checking the schemaless payload jobs."""

from repotide.sources.responses_sql import (
    RESPONSE_PARSING_CTES,
    timestamp_sql,
    bigint_sql,
)

_FIELDS_CTES = f"""RECURSIVE {RESPONSE_PARSING_CTES},
objects AS (
    SELECT resource, load_id, record FROM landed
    WHERE resource IN ('forks', 'contributors', 'commit_activity') AND json_type(record) = 'OBJECT'
),
nodes AS (
    SELECT resource, load_id, NULL::VARCHAR AS column_name, record AS node FROM objects
    UNION ALL
    SELECT resource, load_id, concat_ws('__', column_name, member), node -> ('$."' || member || '"')
    FROM (SELECT *, unnest(json_keys(node)) AS member FROM nodes)
),
fields AS (
    SELECT *, json_type(node) AS kind FROM nodes WHERE column_name IS NOT NULL AND json_type(node) <> 'NULL'
)"""

INFER_RECORDS = f"""
WITH {_FIELDS_CTES}
SELECT resource, column_name,
       CASE WHEN bool_and(kind IN ('BIGINT', 'UBIGINT')) THEN 'bigint'
            WHEN bool_and(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
            WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean'
            WHEN bool_and(kind = 'ARRAY') THEN 'list'
            WHEN bool_and({timestamp_sql("node ->> '$'")} IS NOT NULL) THEN 'timestamp'
            WHEN bool_and(kind = 'VARCHAR') THEN 'text' ELSE 'mixed' END AS data_type,
       count(*) AS n_values
FROM fields WHERE kind <> 'OBJECT'
GROUP BY resource, column_name
"""

SCHEMA_DRIFT_REPORT = f"""
WITH {_FIELDS_CTES},
spans AS (SELECT resource, min(load_id) AS earliest, max(load_id) AS latest FROM objects GROUP BY ALL)
SELECT resource, column_name,
       CASE kind WHEN 'VARCHAR' THEN 'text' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'list'
                 WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS json_type,
       count(*) AS n_values, min(load_id) AS first_load_id, max(load_id) AS last_load_id,
       CASE WHEN bool_or(load_id = earliest) AND bool_or(load_id = latest) THEN 'steady'
            WHEN bool_or(load_id = latest) THEN 'added'
            WHEN bool_or(load_id = earliest) THEN 'dropped' ELSE 'passing' END AS drift
FROM fields JOIN spans USING (resource)
GROUP BY 1, 2, 3
"""

APPLY_TYPE_HINTS = f"""
WITH {RESPONSE_PARSING_CTES}
SELECT repo, load_id, page, attempt, record_index, {bigint_sql("record ->> 'id'")} AS id,
       record ->> 'license' AS license, record ->> 'mirror_url' AS mirror_url
FROM landed WHERE resource = 'forks'
"""

EVOLVE_SCHEMA = f"""
WITH {RESPONSE_PARSING_CTES},
sizes AS (
    SELECT *,
           CASE WHEN json_type(record, '$.size') = 'VARCHAR' THEN record ->> 'size' END AS text,
           CASE WHEN json_type(record, '$.size') <> 'VARCHAR' THEN try_cast(record ->> 'size' AS DOUBLE) END AS amount,
           CASE WHEN regexp_full_match(text, '[0-9]+') OR amount = floor(amount)
                THEN {bigint_sql("record ->> 'size'")} END AS size
    FROM landed WHERE resource = 'forks'
)
SELECT repo, load_id, {bigint_sql("record ->> 'id'")} AS id, size,
       CASE WHEN size IS NULL THEN text END AS size__v_string,
       CASE WHEN size IS NULL THEN amount END AS size__v_double,
       record ->> '$.owner.type' AS owner__type,
       (record ->> 'has_downloads')::BOOLEAN AS has_downloads,
       record ->> '$.security.scanning.status' AS security__scanning__status
FROM sizes
UNION ALL
SELECT repo, _load_id, id, size, NULL, NULL, NULL, NULL, NULL FROM forks
"""

FLATTEN_STRUCTS = """
SELECT record_id, repo, load_id, id, full_name, description,
       created_at::TIMESTAMP AS created_at, pushed_at::TIMESTAMP AS pushed_at,
       size, stargazers_count, archived, mirror_url,
       owner.id AS owner__id, owner.login AS owner__login, owner.type AS owner__type,
       license.key AS license__key, license.name AS license__name,
       security.scanning.status AS security__scanning__status
FROM fork_payloads
"""

SPLIT_ARRAYS = """
WITH properties AS (
    SELECT record_id, unnest(range(len(custom_properties))) AS idx, unnest(custom_properties) AS property
    FROM fork_payloads
)
SELECT 'forks__topics' AS child_table, record_id, NULL::BIGINT AS parent_idx,
       unnest(range(len(topics))) AS list_idx, unnest(topics) AS element
FROM fork_payloads
UNION ALL
SELECT 'forks__custom_properties', record_id, NULL, idx, property.name FROM properties
UNION ALL
SELECT 'forks__custom_properties__choices', record_id, idx,
       unnest(range(len(property.choices))), unnest(property.choices)
FROM properties
"""

SHARED_ROW_IDS = """
SELECT record_id, min(record_id) OVER same_fork AS first_record_id, count(*) OVER same_fork AS n_sharing
FROM fork_payloads
WINDOW same_fork AS (PARTITION BY repo, id, created_at)
"""
