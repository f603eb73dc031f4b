"""DuckDB reference SQL for cross-checking monthly partition counts after warehouse maintenance."""

from repotide.ingest.loads_sql import ALL_LOADS_CTES


def _event_log_sql(table: str, time_col: str) -> str:
    return f"""
    SELECT '{table}', strftime({time_col}::TIMESTAMP, '%Y-%m'), repo, _load_id FROM {table}
    UNION ALL SELECT '{table}', strftime({time_col}, '%Y-%m'), repo, load_id FROM new_{table}"""


ROWS_BY_PERIOD = f"""
WITH {ALL_LOADS_CTES},
kept_weeks AS (SELECT * FROM commit_activity ANTI JOIN newest_commit_activity USING (repo)),
kept_days AS (SELECT * FROM commit_activity__days ANTI JOIN newest_commit_activity USING (repo)),
weeks AS (
    SELECT week_start, repo, _load_id AS load_id FROM kept_weeks
    UNION ALL SELECT week_start, repo, load_id FROM newest_commit_activity
),
days AS (
    SELECT week_start, w.repo, value FROM kept_weeks w JOIN kept_days ON _parent_id = _row_id
    UNION ALL SELECT week_start, repo, try_cast(unnest(days) AS BIGINT) FROM newest_commit_activity
),
divided (table_name, period, repo, load_id) AS (
    {_event_log_sql("stargazers", "starred_at")}
    UNION ALL {_event_log_sql("forks", "created_at")}
    UNION ALL {_event_log_sql("commits", "author_date")}
    UNION ALL SELECT 'commit_activity', week_start[:7], repo, load_id FROM weeks
    UNION ALL SELECT 'fct_commit_trend', week_start[:7], repo, NULL FROM weeks
    UNION ALL SELECT 'fct_commit_activity_daily', week_start[:7], repo, NULL FROM days WHERE value > 0
)
SELECT table_name, nullif(period, '') AS period, count(*) AS n_rows, count(DISTINCT repo) AS n_repos,
       CASE WHEN count(load_id) > 0 THEN count(*) FILTER (load_id IN (SELECT load_id FROM responses)) END AS n_new
FROM divided
GROUP BY 1, 2
"""
