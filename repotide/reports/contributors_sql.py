"""DuckDB reference queries for validating the contributor reports."""

_AMOUNTS_CTE = """
amounts AS (
    SELECT repo, id, max(contributions) AS amount
    FROM contributors WHERE id IS NOT NULL AND contributions > 0 GROUP BY ALL
)"""

TOTAL_CONTRIBUTIONS = """
SELECT repo, sum(amount) FILTER (nth <= 100)::BIGINT AS total_commits, sum(amount)::BIGINT AS all_commits,
       count(*) AS n_rows
FROM (
    SELECT repo, coalesce(contributions, 0) AS amount, row_number() OVER (PARTITION BY repo ORDER BY amount DESC) AS nth
    FROM contributors
)
GROUP BY ALL
"""

CONTRIBUTOR_CONCENTRATION = f"""
WITH {_AMOUNTS_CTE},
running AS (
    SELECT *, sum(amount) OVER (PARTITION BY repo) AS total,
           sum(amount) OVER (PARTITION BY repo ORDER BY amount DESC, id) AS so_far
    FROM amounts
),
differences AS (
    SELECT repo, sum(abs(a.amount - b.amount)) / 2 AS spread FROM amounts a JOIN amounts b USING (repo) GROUP BY ALL
)
SELECT repo, count(*) AS n_contributors, total::BIGINT AS total_contributions, max(amount) / total AS top_share,
       1 + count(*) FILTER (2 * so_far < total) AS bus_factor, spread / (count(*) * total) AS gini
FROM running JOIN differences USING (repo)
GROUP BY repo, total, spread
"""

GLOBAL_LEADERBOARD = f"""
WITH {_AMOUNTS_CTE}
SELECT id AS contributor_id, sum(amount)::BIGINT AS total_contributions, count(*) AS n_repos,
       first(repo ORDER BY amount DESC, repo) AS top_repo, rank() OVER (ORDER BY sum(amount) DESC) AS place
FROM amounts GROUP BY id
"""

CONTRIBUTOR_RETENTION = """
WITH active AS (
    SELECT repo, author_id, date_trunc('month', committer_date::TIMESTAMP) AS period,
           min(period) OVER (PARTITION BY repo, author_id) AS cohort
    FROM commits WHERE author_id IS NOT NULL AND committer_date IS NOT NULL
),
sizes AS (SELECT repo, cohort, count(DISTINCT author_id) AS cohort_size FROM active GROUP BY ALL)
SELECT repo, strftime(cohort, '%Y-%m') AS cohort_month, date_diff('month', cohort, period) AS months_since,
       count(DISTINCT author_id) AS active_authors, cohort_size, active_authors / cohort_size AS retention
FROM active JOIN sizes USING (repo, cohort)
GROUP BY repo, cohort, period, cohort_size
"""
