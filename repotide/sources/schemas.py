"""Declared schemas of the landing and raw tables."""

SCHEMAS = {
    "responses": (
        "repo string, resource string, load_id bigint, page int, attempt int, status int, "
        "fetched_at timestamp, body string"
    ),
    "repo_overview": (
        "repo string, snapshot_date timestamp, stars bigint, forks bigint, watchers bigint, "
        "open_issues bigint, size_kb bigint, total_commits bigint, _load_id bigint"
    ),
    "forks": (
        "repo string, id bigint, created_at timestamp, owner__id bigint, owner__login string, "
        "license string, mirror_url string, full_name string, size bigint, stargazers_count bigint, "
        "_load_id bigint"
    ),
    "stargazers": (
        "repo string, starred_at timestamp, user_id bigint, user_login string, user_avatar_url string, "
        "user_html_url string, _load_id bigint"
    ),
    "contributors": (
        "repo string, id bigint, login string, avatar_url string, html_url string, contributions bigint, "
        "_load_id bigint"
    ),
    "commit_activity": (
        "_row_id string, repo string, week bigint, total bigint, week_start string, _load_id bigint"
    ),
    "commit_activity__days": "_parent_id string, repo string, _list_idx bigint, value bigint, _load_id bigint",
    "commits": (
        "repo string, sha string, author_date timestamp, author_name string, author_email string, "
        "message string, committer_date timestamp, committer_name string, html_url string, login string, "
        "author_id bigint, _load_id bigint"
    ),
    "forks__topics": "_parent_id string, repo string, _list_idx bigint, value string, _load_id bigint",
}

OVERVIEW_COUNTERS = (
    "stars",
    "forks",
    "watchers",
    "open_issues",
    "size_kb",
    "total_commits",
)

RAW_TABLES = (
    "repo_overview",
    "forks",
    "stargazers",
    "contributors",
    "commit_activity",
    "commit_activity__days",
    "commits",
)
