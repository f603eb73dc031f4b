"""Network reports: stargazer overlap, fork lineage, author identity resolution and repository influence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repotide.operators.graph import (
    connected_components,
    find_roots,
    two_hop_in_degree,
    two_hop_pagerank,
)
from repotide.operators.joins import null_safe_join
from repotide.operators.similarity import find_nearest_sets, find_similar_sets
from repotide.operators.windows import with_ordered_id
from repotide.session import map_concurrently, materialize, run_concurrently
from repotide.sources.folders import read_table, read_tables


def related_repos(stargazers: DataFrame, places: int = 5) -> DataFrame:
    """Return each repository's top `places` exact nearest neighbours by stargazer Jaccard similarity."""
    nearest = find_nearest_sets(_stargazer_memberships(stargazers), places)
    return nearest.toDF("repo", "place", "related_repo", "shared_users", "similarity")


def approx_similar_repos(stargazers: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Find repository pairs whose stargazer Jaccard similarity is at least `threshold`.

    The search is approximate and may miss a few pairs, but the reported counts and similarities are exact.
    """
    return find_similar_sets(_stargazer_memberships(stargazers), threshold).toDF(
        "repo_a", "repo_b", "shared_users", "similarity"
    )


def resolve_author_identities(commits: DataFrame) -> DataFrame:
    """Group emails that are transitively linked by shared accounts into author identities.

    Commits without a linked account can then be attributed to an identity by email.
    """
    normalized = commits.selectExpr(
        "lower(trim(author_email)) AS email", "author_id", "sha"
    ).filter("email != ''")
    email_accounts = (
        normalized.filter("author_id IS NOT NULL")
        .select("email", "author_id")
        .distinct()
    )
    canonical_emails = email_accounts.groupBy("author_id").agg(
        F.min("email").alias("b")
    )
    components = connected_components(
        null_safe_join(email_accounts, canonical_emails, ["author_id"]).selectExpr(
            "email AS a", "b"
        )
    )
    labelled_commits = materialize(
        null_safe_join(
            normalized, components.withColumnRenamed("node", "email"), ["email"], "left"
        ).withColumn("component", F.coalesce("component", "email"))
    )
    emails = labelled_commits.groupBy("component", "email").agg(
        F.min("author_id").alias("author_id")
    )
    identities = emails.groupBy("component").agg(
        F.min("email").alias("identity_email"),
        F.count("*").alias("n_emails"),
        F.min("author_id").alias("account_id"),
    )
    commit_counts = labelled_commits.groupBy("component").agg(
        F.count_distinct("sha").alias("n_commits")
    )
    return null_safe_join(
        emails.drop("author_id"),
        identities.join(commit_counts, "component"),
        ["component"],
    ).drop("component")


def fork_lineage(forks: DataFrame) -> DataFrame:
    """Return each fork's root repository, its depth and the size of its fork network.

    Repository names can be reused, so parent links can form a cycle. Forks in or descended from a cycle
    get a null root, depth and network size.
    """
    parent_sort_key = F.struct(
        F.bitwise_not("_load_id"), "repo"
    )  # Latest load first, ties broken by repo name.
    by_fork = forks.filter("full_name IS NOT NULL").groupBy(
        F.col("full_name").alias("node")
    )
    parents = materialize(by_fork.agg(F.min(parent_sort_key)["repo"].alias("parent")))
    roots = find_roots(parents)
    roots_with_size = null_safe_join(
        roots, roots.groupBy("root").agg(F.count("*").alias("network_size")), ["root"]
    )
    return parents.join(roots_with_size, "node", "left").selectExpr(
        "node AS full_name",
        "parent AS parent_repo",
        "root AS root_repo",
        "depth",
        "network_size",
    )


def repo_influence(
    contributors: DataFrame,
    stargazers: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Compute PageRank on a graph with edges from each repository to those its contributors starred."""
    spark = contributors.sparkSession
    nodes = with_ordered_id(
        contributors.select("repo").union(stargazers.select("repo")).distinct(),
        ["repo"],
        "node",
    )

    def build_edges(accounts: DataFrame) -> DataFrame:
        return materialize(
            null_safe_join(accounts.dropna(), nodes, ["repo"])
            .select("node", "via")
            .distinct()
        )

    hops = [
        contributors.selectExpr("repo", "id AS via"),
        stargazers.selectExpr("repo", "user_id AS via"),
    ]
    out_edges, in_edges = map_concurrently(spark, build_edges, hops)
    scores, in_degrees = run_concurrently(
        spark,
        lambda: two_hop_pagerank(nodes, out_edges, in_edges, iterations, damping),
        lambda: two_hop_in_degree(out_edges, in_edges),
    )
    return (
        nodes.join(scores, "node")
        .join(in_degrees, "node", "left")
        .selectExpr("repo", "score", "coalesce(n_sources, 0) AS n_endorsers")
    )


def run_related_repos(spark: SparkSession, folder: str) -> DataFrame:
    """Find the five nearest neighbours by stargazer similarity for each repository in `folder`."""
    return related_repos(read_table(spark, folder, "stargazers"))


def run_approx_similar_repos(spark: SparkSession, folder: str) -> DataFrame:
    """Find repository pairs in `folder` whose stargazer Jaccard similarity is at least 0.5."""
    return approx_similar_repos(read_table(spark, folder, "stargazers"))


def run_resolve_author_identities(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve the commit emails in `folder` to author identities."""
    return resolve_author_identities(read_table(spark, folder, "commits"))


def run_fork_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the lineage of each fork in `folder`."""
    return fork_lineage(read_table(spark, folder, "forks"))


def run_repo_influence(spark: SparkSession, folder: str) -> DataFrame:
    """Compute PageRank influence scores for the repositories in `folder`."""
    return repo_influence(*read_tables(spark, folder, "contributors", "stargazers"))


def _stargazer_memberships(stargazers: DataFrame) -> DataFrame:
    return stargazers.filter("user_id IS NOT NULL").selectExpr(
        "repo AS set", "user_id AS member"
    )
