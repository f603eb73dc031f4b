"""Brute-force DuckDB reference queries for validating the network reports on small tables."""

_OVERLAP_CTES = """
audience AS (SELECT DISTINCT repo, user_id FROM stargazers WHERE user_id IS NOT NULL),
sized AS (SELECT *, count(*) OVER (PARTITION BY repo) AS size FROM audience),
pairs AS (
    SELECT a.repo, b.repo AS related_repo, count(*) AS shared_users,
           count(*) / (a.size + b.size - count(*)) AS similarity
    FROM sized a JOIN sized b ON a.user_id = b.user_id AND a.repo <> b.repo
    GROUP BY a.repo, b.repo, a.size, b.size
)"""

RELATED_REPOS = f"""
WITH {_OVERLAP_CTES}
SELECT repo, row_number() OVER (PARTITION BY repo ORDER BY similarity DESC, related_repo) AS place,
       related_repo, shared_users, similarity
FROM pairs QUALIFY place <= 5
"""

ALL_SIMILAR_REPOS = f"""
WITH {_OVERLAP_CTES}
SELECT repo AS repo_a, related_repo AS repo_b, shared_users, similarity
FROM pairs WHERE repo < related_repo AND similarity >= 0.5
"""

AUTHOR_IDENTITIES = """
WITH RECURSIVE
mails AS (SELECT lower(trim(author_email, ' ')) AS email, author_id, sha FROM commits WHERE email <> ''),
uses AS (SELECT DISTINCT email, author_id FROM mails),
reach (email, other) AS (
    SELECT email, email FROM uses
    UNION
    SELECT r.email, b.email FROM reach r JOIN uses a ON a.email = r.other JOIN uses b ON b.author_id = a.author_id
)
SELECT r.email, min(other) AS identity_email, count(DISTINCT other) AS n_emails, min(author_id) AS account_id,
       count(DISTINCT sha) AS n_commits
FROM reach r JOIN mails m ON m.email = r.other
GROUP BY r.email
"""

FORK_LINEAGE = """
WITH RECURSIVE
parents AS (
    SELECT full_name, first(repo ORDER BY _load_id DESC, repo) AS parent_repo
    FROM forks WHERE full_name IS NOT NULL GROUP BY ALL
),
tree AS (
    SELECT full_name, parent_repo AS root_repo, 1::BIGINT AS depth
    FROM parents WHERE parent_repo NOT IN (SELECT full_name FROM parents)
    UNION ALL
    SELECT p.full_name, root_repo, depth + 1 FROM tree t JOIN parents p ON p.parent_repo = t.full_name
)
SELECT full_name, parent_repo, root_repo, depth,
       nullif(count(root_repo) OVER (PARTITION BY root_repo), 0) AS network_size
FROM parents LEFT JOIN tree USING (full_name)
"""


def _pagerank_step_sql(step: int) -> str:
    return f"""
scores{step} AS MATERIALIZED (
    SELECT nodes.repo, 0.15 / n + 0.85 * (
        coalesce(sum(score * share), 0)
        + (SELECT coalesce(sum(score), 0) FROM scores{step - 1} WHERE repo NOT IN (SELECT endorser FROM edges)) / n
    ) AS score
    FROM nodes LEFT JOIN edges USING (repo) LEFT JOIN scores{step - 1} s ON s.repo = endorser
    GROUP BY nodes.repo, n
)"""


REPO_INFLUENCE = f"""
WITH nodes AS MATERIALIZED (
    SELECT repo, count(*) OVER () AS n FROM (SELECT repo FROM contributors UNION SELECT repo FROM stargazers)
),
edges AS MATERIALIZED (
    SELECT c.repo AS endorser, s.repo,
           count(DISTINCT id) / sum(count(DISTINCT id)) OVER (PARTITION BY c.repo) AS share
    FROM contributors c JOIN stargazers s ON user_id = id AND s.repo <> c.repo
    GROUP BY c.repo, s.repo
),
scores0 AS (SELECT repo, 1 / n AS score FROM nodes),
{",".join(_pagerank_step_sql(step) for step in range(1, 21))}
SELECT repo, score, count(endorser) AS n_endorsers FROM scores20 LEFT JOIN edges USING (repo) GROUP BY ALL
"""
