"""DuckDB reference queries for validating the commit reports."""

LIFETIME_COMMIT_TREND = """
WITH dated AS (
    SELECT repo, day, day - dayofweek(day)::INT AS week
    FROM (SELECT repo, min(committer_date)::DATE AS day FROM commits GROUP BY repo, sha) WHERE day IS NOT NULL
),
calendar AS (
    SELECT repo, unnest(generate_series(min(week), max(week), INTERVAL 7 DAY))::DATE AS week FROM dated GROUP BY repo
)
SELECT repo, strftime(week, '%Y-%m-%d') AS week_start, count(day) AS weekly_commits,
       count(DISTINCT day) AS active_days,
       sum(count(day)) OVER (PARTITION BY repo ORDER BY week)::BIGINT AS cumulative_commits
FROM calendar LEFT JOIN dated USING (repo, week)
GROUP BY repo, week
"""

COMMIT_CALENDAR = """
SELECT w.repo, week_start,
       CASE WHEN _list_idx BETWEEN 0 AND 6
            THEN strftime(to_timestamp(week)::DATE + _list_idx::INT, '%Y-%m-%d') END AS day,
       value AS commits
FROM commit_activity w JOIN commit_activity__days ON _parent_id = _row_id
"""

# 1970-01-04 was a Sunday, so index 0 maps to Sunday.
WEEKDAY_TOTALS = """
SELECT w.repo, CASE WHEN _list_idx BETWEEN 0 AND 6 THEN dayname(DATE '1970-01-04' + _list_idx::INT) END AS day_name,
       sum(value)::BIGINT AS commits, count(*) AS active_days
FROM commit_activity w JOIN commit_activity__days ON _parent_id = _row_id
WHERE value > 0
GROUP BY 1, 2
"""

COMMIT_PUNCH_CARD = """
SELECT repo, dayofweek(ts) AS day_index, hour(ts) AS hour_of_day, dayname(ts) AS day_name, count(*) AS commits,
       count(*) / sum(count(*)) OVER (PARTITION BY repo) AS share
FROM (SELECT repo, min(author_date)::TIMESTAMP AS ts FROM commits GROUP BY repo, sha)
WHERE ts IS NOT NULL
GROUP BY 1, 2, 3, 4
"""

COMMIT_STAR_MOMENTUM = """
WITH merged AS (
    SELECT repo, sha, min(committer_date)::TIMESTAMP AS committed_at
    FROM commits WHERE committer_date IS NOT NULL GROUP BY ALL
),
stars AS (SELECT DISTINCT repo, user_id, starred_at::TIMESTAMP AS ts FROM stargazers WHERE user_id IS NOT NULL)
SELECT c.repo, sha, committed_at, count(*) FILTER (ts < committed_at) AS stars_before,
       count(*) FILTER (ts >= committed_at) AS stars_after, stars_after - stars_before AS momentum
FROM merged c
LEFT JOIN stars s
       ON s.repo = c.repo AND ts >= committed_at - INTERVAL 168 HOUR AND ts < committed_at + INTERVAL 168 HOUR
GROUP BY 1, 2, 3
"""

SORTED_MERGE_LAGS = """
SELECT repo, list(seconds ORDER BY seconds) AS lags
FROM (
    SELECT repo, (floor(epoch(committer_date)) - floor(epoch(author_date)))::BIGINT AS seconds
    FROM (SELECT DISTINCT repo, sha, author_date, committer_date FROM commits)
)
WHERE seconds >= 0 GROUP BY ROLLUP (repo)
"""
