"""DuckDB reference queries for validating the growth reports."""

_STARS_CTE = """
stars AS (
    SELECT repo, user_id, starred_at::TIMESTAMP AS ts, ts::DATE AS day, day - dayofweek(day)::INT AS week
    FROM stargazers WHERE user_id IS NOT NULL AND starred_at IS NOT NULL
)"""

_STARS_AND_FORKS_CTES = f"""{_STARS_CTE},
activity AS (
    SELECT repo, user_id AS account, day, 1 AS star, 0 AS fork FROM stars
    UNION ALL
    SELECT repo, owner__id, created_at::DATE, 0, 1 FROM forks WHERE owner__id IS NOT NULL AND created_at IS NOT NULL
)"""

WEEKLY_STAR_GROWTH = """
SELECT repo, starred_at::DATE - dayofweek(starred_at::DATE)::INT AS period, count(user_id) AS total,
       sum(count(user_id)) OVER (PARTITION BY repo ORDER BY period NULLS FIRST)::BIGINT AS cumulative
FROM stargazers GROUP BY 1, 2
"""

DAILY_GROWTH = f"""
WITH {_STARS_AND_FORKS_CTES},
per_day AS (SELECT repo, day, sum(star)::BIGINT AS stars, sum(fork)::BIGINT AS forks FROM activity GROUP BY ALL)
SELECT d.repo, d.day, d.stars, d.forks,
       sum(e.stars) FILTER (e.day > d.day - 7)::BIGINT AS stars_7d,
       sum(e.forks) FILTER (e.day > d.day - 7)::BIGINT AS forks_7d,
       sum(e.stars) FILTER (e.day > d.day - 28)::BIGINT AS stars_28d,
       sum(e.stars)::BIGINT AS cumulative_stars, sum(e.forks)::BIGINT AS cumulative_forks
FROM per_day d JOIN per_day e ON e.repo = d.repo AND e.day <= d.day
GROUP BY 1, 2, 3, 4
"""

STAR_GROWTH_CHANGE = f"""
WITH {_STARS_CTE},
counts AS (SELECT repo, date_trunc('month', ts) AS period, count(*) AS n FROM stars GROUP BY ALL),
calendar AS (
    SELECT repo, unnest(generate_series(min(period), max(period), INTERVAL 1 MONTH)) AS period
    FROM counts GROUP BY repo
),
series AS (
    SELECT repo, strftime(period, '%Y-%m') AS star_year_month, coalesce(n, 0) AS total_stars,
           lag(total_stars, 1) OVER in_order AS previous_month, lag(total_stars, 12) OVER in_order AS previous_year
    FROM calendar LEFT JOIN counts USING (repo, period)
    WINDOW in_order AS (PARTITION BY repo ORDER BY period)
)
SELECT *, (total_stars - previous_month) / nullif(previous_month, 0) AS month_growth,
       (total_stars - previous_year) / nullif(previous_year, 0) AS year_growth
FROM series
"""

GROWTH_ROLLUP = f"""
WITH {_STARS_AND_FORKS_CTES},
levels AS (SELECT *, unnest(['repo_month', 'repo_year', 'repo', 'month', 'year', 'all']) AS level FROM activity)
SELECT level, CASE WHEN level LIKE 'repo%' THEN repo END AS repo,
       CASE WHEN level LIKE '%month' THEN strftime(day, '%Y-%m')
            WHEN level LIKE '%year' THEN strftime(day, '%Y') END AS period,
       sum(star)::BIGINT AS total_stars, sum(fork)::BIGINT AS total_forks, count(DISTINCT account) AS n_accounts
FROM levels GROUP BY 1, 2, 3
"""

TRENDING_REPOS = f"""
WITH {_STARS_CTE},
per_week AS (SELECT repo, week, count(DISTINCT user_id) AS n FROM stars GROUP BY ALL)
SELECT strftime(w.week, '%Y-%m-%d') AS week_start,
       row_number() OVER (PARTITION BY w.week ORDER BY w.n DESC, w.repo) AS place,
       w.repo, w.n AS new_stars, coalesce(p.n, 0) AS previous_stars
FROM per_week w LEFT JOIN per_week p ON p.repo = w.repo AND p.week = w.week - 7
QUALIFY place <= 10
"""

STAR_SPIKES = f"""
WITH {_STARS_CTE},
per_day AS (SELECT repo, day, count(DISTINCT user_id) AS n FROM stars GROUP BY ALL),
busy AS (
    SELECT *, (SELECT coalesce(sum(n), 0) FROM per_day e
               WHERE e.repo = d.repo AND e.day BETWEEN d.day - 28 AND d.day - 1) AS earlier
    FROM per_day d WHERE n >= 10
)
SELECT repo, day, n AS stars, earlier / 28 AS baseline, n / nullif(baseline, 0) AS lift
FROM busy WHERE n * 28 > earlier * 5
"""

STAR_HISTORY = f"""
WITH {_STARS_CTE}
SELECT DISTINCT repo, ts AS starred_at, count(*) OVER (PARTITION BY repo, ts) AS stars,
       count(*) OVER (PARTITION BY repo ORDER BY ts) AS cumulative_stars
FROM stars
"""

STAR_MILESTONES = f"""
WITH {_STARS_CTE},
firsts AS (SELECT repo, min(ts) AS reached_at FROM stars GROUP BY repo, user_id)
SELECT repo, row_number() OVER (PARTITION BY repo ORDER BY reached_at) AS milestone, reached_at,
       reached_at::DATE - min(reached_at::DATE) OVER (PARTITION BY repo) AS days_from_first
FROM firsts QUALIFY regexp_full_match(milestone::VARCHAR, '10*')
"""
