"""DuckDB reference queries used to cross-check the reconciliation reports."""

CHECK_WEEK_CHILDREN = """
WITH weeks AS (
    SELECT coalesce(_row_id, _parent_id) AS row_id, coalesce(min(w.repo), min(d.repo)) AS repo,
           count(_row_id) > 0 AS has_week, list(_list_idx ORDER BY _list_idx) AS positions,
           bool_or(value IS NULL OR value < 0) AS bad_value,
           count(_parent_id) AS n_days, coalesce(sum(value), 0)::BIGINT AS days_total, min(total) AS total
    FROM commit_activity w FULL JOIN commit_activity__days d ON _parent_id = _row_id
    GROUP BY 1
)
SELECT row_id, repo,
       CASE WHEN NOT has_week THEN 'orphan' WHEN n_days = 0 THEN 'no_days'
            WHEN positions <> range(7) THEN 'bad_indexes' WHEN bad_value THEN 'bad_value'
            WHEN total IS DISTINCT FROM days_total THEN 'bad_total' END AS problem,
       n_days, days_total, total
FROM weeks WHERE problem IS NOT NULL
"""

CHECK_WEEK_LABELS = """
SELECT repo, week, week_start, strftime(to_timestamp(week), '%Y-%m-%d') AS utc_date,
       week_start IS NOT DISTINCT FROM utc_date AS agrees
FROM commit_activity
"""

RECONCILE_OVERVIEW = """
WITH latest AS (
    SELECT * FROM repo_overview
    QUALIFY row_number() OVER (PARTITION BY repo ORDER BY snapshot_date DESC, _load_id DESC) = 1
),
counted AS (
    SELECT *,
           (SELECT count(DISTINCT user_id) FROM stargazers s WHERE s.repo = l.repo AND starred_at <= snapshot_date)
               AS logged_stars,
           (SELECT count(DISTINCT id) FROM forks f WHERE f.repo = l.repo AND created_at <= snapshot_date)
               AS logged_forks
    FROM latest l
)
SELECT repo, snapshot_date::TIMESTAMP AS snapshot_date,
       stars AS reported_stars, logged_stars, stars - logged_stars AS star_gap,
       forks AS reported_forks, logged_forks, forks - logged_forks AS fork_gap
FROM counted
"""

RECONCILE_COMMIT_ACTIVITY = """
SELECT w.repo, week, max(total) AS reported, count(DISTINCT sha) AS logged, reported - logged AS missing
FROM commit_activity w
LEFT JOIN commits c ON c.repo = w.repo AND epoch(committer_date) >= week AND epoch(committer_date) < week + 604800
WHERE week IS NOT NULL
GROUP BY 1, 2
"""
