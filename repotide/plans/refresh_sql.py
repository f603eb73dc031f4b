"""DuckDB reference queries for cross-checking the warehouse contents after a refresh."""

from repotide.ingest.loads_sql import ALL_LOADS_CTES, build_append_ctes
from repotide.plans.marts_sql import growth_sql, mart_summary_sql
from repotide.sources.responses_sql import RESPONSE_PARSING_CTES, STAR_COLUMNS

WAREHOUSE_SUMMARY = f"""
WITH {ALL_LOADS_CTES},
final_stars AS (
    SELECT repo, starred_at::TIMESTAMP AS starred_at, user_id FROM stargazers
    UNION ALL SELECT repo, starred_at, user_id FROM new_stargazers
),
final_forks AS (
    SELECT repo, created_at::TIMESTAMP AS created_at, owner__id FROM forks
    UNION ALL SELECT repo, created_at, owner__id FROM new_forks
),
final_contributors AS (
    SELECT repo, contributions FROM contributors ANTI JOIN newest_contributors USING (repo)
    UNION ALL SELECT repo, contributions FROM newest_contributors
),
kept_weeks AS (SELECT * FROM commit_activity ANTI JOIN newest_commit_activity USING (repo)),
kept_days AS (SELECT * FROM commit_activity__days ANTI JOIN newest_commit_activity USING (repo)),
final_weeks AS (SELECT repo, total FROM kept_weeks UNION ALL SELECT repo, total FROM newest_commit_activity),
final_days AS (
    SELECT w.repo, value FROM kept_weeks w JOIN kept_days ON _parent_id = _row_id
    UNION ALL SELECT repo, try_cast(unnest(days) AS BIGINT) FROM newest_commit_activity
)
SELECT table_name, repo, count(*) AS n_rows, NULL::BIGINT AS measure FROM final_rows GROUP BY table_name, repo
UNION ALL
{mart_summary_sql("final_stars", "final_forks", "final_weeks", "final_days", "final_contributors")}
"""

FIRST_RUN_STAR_GROWTH = f"""
WITH {RESPONSE_PARSING_CTES},
nothing_stored AS (SELECT * FROM stargazers WHERE false),
{build_append_ctes("stargazers", STAR_COLUMNS, "user_id", "starred_at", stored="nothing_stored")}
{growth_sql("new_stargazers", "starred_at", "user_id", "star", monthly=True)}
"""
