"""Recommend the repositories that each user is likely to star next.

Users are clustered into taste groups by expectation-maximization over their stars. Each group ranks every
repository by its lift within the group and its recent popularity. A user is recommended the top repositories
in their group's list that they have not starred. The cost is linear in the number of stars, and no user is
ever scored against all repositories.

Sums across rows use fixed-point integers, so they do not depend on row order and reruns are deterministic.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repotide.functions.calendar import DAY
from repotide.operators.joins import null_safe_join, union_all
from repotide.operators.windows import top_k, with_global_row_number
from repotide.session import checkpoint, map_concurrently, materialize, run_concurrently
from repotide.sources.folders import read_table
from repotide.sources.tables import Table
from repotide.sources.warehouse import create_scratch_warehouse

DEFAULT_CUTOFF = datetime(2025, 6, 1, tzinfo=UTC)

_HALF_LIFE_DAYS = 90
# Pseudo-count of stars added to each repository, shrinking its lifts toward 1 when it has few real stars.
_SHRINKAGE = 5
# Added to every lift, since users also star trending repositories outside their taste group.
_EXPLORATION_WEIGHT = 0.5
_FIXED_POINT_SCALE = 1000
# Recommendations outnumber the input stars, so their row count sets the number of sort partitions.
_ROWS_PER_TASK = 1_000_000


def recommend_repos(
    stargazers: DataFrame,
    cut: datetime,
    report: Table,
    places: int = 10,
    groups: int = 12,
    iterations: int = 6,
    shard_size: int = 1000,
) -> DataFrame:
    """For each user with stars before `cut`, recommend the top `places` repositories they had not yet starred.

    Writes to `report` how many users later starred a recommendation, for both the model and a popularity baseline.
    Each user's candidates are searched in independent shards of `shard_size` entries, which does not affect results.
    """
    spark = stargazers.sparkSession
    stars = stargazers.select("user_id", "repo", "starred_at").dropna()
    is_before_cutoff = F.col("starred_at") < F.lit(cut)
    first_stars = materialize(
        stars.filter(is_before_cutoff)
        .groupBy("user_id", "repo")
        .agg(F.min("starred_at").alias("time"))
    )
    users = first_stars.groupBy("user_id").agg(F.count("*").alias("n_starred"))
    repos, users = map_concurrently(
        spark, materialize, [_rank_repos(first_stars, cut), users]
    )
    ranks = repos.select("repo", "rank", "star_rank")
    history = materialize(
        null_safe_join(
            null_safe_join(first_stars, ranks, ["repo"]).drop("repo"),
            users,
            ["user_id"],
        )
    )

    lifts = _fit_lifts(history, groups, iterations)
    n_repos = repos.count()
    assignments = _compute_log_likelihood_ratios(history, lifts, groups).selectExpr(
        "user_id", "array_position(fits, array_max(fits)) - 1 AS taste"
    )
    assignments, ranked_lists = map_concurrently(
        spark,
        materialize,
        [users.join(assignments, "user_id"), _build_ranked_lists(lifts, repos)],
    )
    candidate_ranges = _get_candidate_ranges(assignments, places, n_repos)
    unseen = materialize(
        _get_unseen_candidates(
            candidate_ranges, history, ranked_lists, places, shard_size
        )
    )
    candidate_repos = null_safe_join(
        ranked_lists,
        unseen.selectExpr("explode(entries) AS entry").distinct(),
        ["entry"],
    )
    candidate_repos = materialize(
        null_safe_join(candidate_repos, ranks, ["rank"]).select(
            "entry", "repo", "points"
        )
    )
    n_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        users.count() * places // _ROWS_PER_TASK + 1,
    )
    top_repos = null_safe_join(
        _select_top_unseen(unseen, places, n_partitions), candidate_repos, ["entry"]
    )
    recommendations = materialize(
        top_repos.selectExpr("user_id", "place", "repo", "points / 1e6 AS score")
    )

    holdout_stars = stars.filter(~is_before_cutoff)
    join_keys = ["user_id", "repo"]
    holdout_pairs = (
        holdout_stars.select(join_keys).distinct().repartition(n_partitions, *join_keys)
    )
    hits = {
        "taste_groups": recommendations.repartition(n_partitions, *join_keys).join(
            holdout_pairs, join_keys, "left_semi"
        ),
        "most_starred": _popularity_baseline_hits(
            history, null_safe_join(holdout_stars, ranks, ["repo"]), places
        ),
    }
    hit_count = F.count_distinct("user_id").alias("hits")
    report.replace(
        union_all(
            df.agg(F.lit(method).alias("method"), hit_count)
            for method, df in hits.items()
        )
    )
    return recommendations


def run_recommend_repos(
    spark: SparkSession, folder: str, cut: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Recommend from a folder's stars and write hit counts to the audit table `recommendation_quality`."""
    report = create_scratch_warehouse(spark).audit("recommendation_quality")
    return recommend_repos(read_table(spark, folder, "stargazers"), cut, report)


def _rank_repos(first_stars: DataFrame, cut: datetime) -> DataFrame:
    """Rank repositories by time-decayed stars (`rank`, also used as their ID) and by total stars (`star_rank`)."""
    half_lives = (F.unix_seconds(F.lit(cut)) - F.unix_seconds("time")) / (
        _HALF_LIFE_DAYS * DAY
    )
    repos = checkpoint(
        first_stars.groupBy("repo").agg(
            F.count("*").alias("n_users"),
            F.sum(F.floor(1e6 * F.pow(0.5, half_lives)) + 1).alias("buzz"),
        )
    )
    trending, most_starred = run_concurrently(
        first_stars.sparkSession,
        lambda: with_global_row_number(
            repos.drop("n_users"), [F.desc("buzz"), "repo"], "rank"
        ),
        lambda: with_global_row_number(
            repos.drop("buzz"), [F.desc("n_users"), "repo"], "star_rank"
        ),
    )
    return trending.join(most_starred, "repo")


def _fit_lifts(history: DataFrame, groups: int, iterations: int) -> DataFrame:
    """Fit each repository's `lifts`: its share of each group's stars divided by its share of all stars.

    Groups are initialized from the MinHash of each user's repositories, which similar users often share.
    """
    initial_group = F.expr(f"pmod(min(xxhash64(rank)), {groups}) AS start")
    one_hot_weights = ", ".join(
        f"IF(start = {group}, {_FIXED_POINT_SCALE}L, 0L)" for group in range(groups)
    )
    weights = (
        history.groupBy("user_id")
        .agg(initial_group)
        .selectExpr("user_id", f"array({one_hot_weights}) AS weights")
    )
    lifts = _compute_lifts(history, weights, groups)
    for _ in range(iterations):
        log_ratios = _compute_log_likelihood_ratios(history, lifts, groups).withColumn(
            "best", F.array_max("fits")
        )
        odds = log_ratios.selectExpr(
            "user_id",
            f"transform(fits, fit -> exp((fit - best) / {_FIXED_POINT_SCALE})) AS odds",
        )
        odds = odds.withColumn(
            "total", F.expr("aggregate(odds, 0D, (total, own) -> total + own)")
        )
        weights = odds.selectExpr(
            "user_id",
            f"transform(odds, own -> bigint({_FIXED_POINT_SCALE} * own / total)) AS weights",
        )
        lifts = _compute_lifts(history, weights, groups)
    return lifts


def _compute_lifts(
    history: DataFrame, user_weights: DataFrame, groups: int
) -> DataFrame:
    """Compute the lifts from each user's group membership `weights`."""
    weighted_stars = materialize(
        null_safe_join(history, user_weights, ["user_id"])
        .groupBy("rank")
        .agg(_elementwise_sum("weights", groups))
    )
    group_totals = [
        total or 1
        for total in weighted_stars.agg(_elementwise_sum("weights", groups)).first()[0]
    ]
    repo_total = " + ".join(f"weights[{group}]" for group in range(groups))
    prior = _SHRINKAGE * _FIXED_POINT_SCALE
    lift_exprs = (
        f"(weights[{group}] * {sum(group_totals) / total}D + {prior}) / ({repo_total} + {prior})"
        for group, total in enumerate(group_totals)
    )
    return weighted_stars.selectExpr("rank", f"array({', '.join(lift_exprs)}) AS lifts")


def _compute_log_likelihood_ratios(
    history: DataFrame, lifts: DataFrame, groups: int
) -> DataFrame:
    """Compute `fits`: the log-likelihood ratio of each user's stars under each group versus the overall population."""
    log_lifts = lifts.selectExpr(
        "rank",
        f"transform(lifts, lift -> bigint({_FIXED_POINT_SCALE} * ln(lift))) AS fits",
    )
    return (
        null_safe_join(history, log_lifts, ["rank"])
        .groupBy("user_id")
        .agg(_elementwise_sum("fits", groups))
    )


def _elementwise_sum(column: str, length: int) -> Column:
    return F.expr(
        f"array({', '.join(f'sum({column}[{index}])' for index in range(length))}) AS {column}"
    )


def _build_ranked_lists(lifts: DataFrame, repos: DataFrame) -> DataFrame:
    """Rank all repositories per group by descending score. `entry` is a global row number across the groups' lists."""
    scored = lifts.join(repos, "rank").selectExpr(
        "rank", "buzz", "posexplode(lifts) AS (taste, lift)"
    )
    scored = scored.selectExpr(
        "taste", "rank", f"buzz * (lift + {_EXPLORATION_WEIGHT}D) AS points"
    )
    return with_global_row_number(scored, ["taste", F.desc("points"), "rank"], "entry")


def _get_candidate_ranges(
    assignments: DataFrame, places: int, n_repos: int
) -> DataFrame:
    """Return each user's range of candidate entries, from `first` to `last`.

    For a user who has starred n repositories, the top unseen ones are among the first n + `places` of their list.
    """
    offset = F.col("taste") * n_repos
    length = F.least(F.col("n_starred") + places, F.lit(n_repos))
    return assignments.select(
        "user_id", "taste", (offset + 1).alias("first"), (offset + length).alias("last")
    )


def _get_unseen_candidates(
    candidate_ranges: DataFrame,
    history: DataFrame,
    ranked_lists: DataFrame,
    places: int,
    shard_size: int,
) -> DataFrame:
    """Return the first `places` `entries` a user has not starred in each shard of their candidate range.

    Only a shard's bounds and its starred entries are shuffled; the unseen entries are derived from them.
    """
    shards = candidate_ranges.selectExpr(
        "user_id", "last", f"explode(sequence(first, last, {shard_size})) AS first"
    )
    starred = null_safe_join(
        null_safe_join(history, candidate_ranges, ["user_id"]),
        ranked_lists,
        ["taste", "rank"],
    ).filter("entry <= last")
    seen = starred.selectExpr(
        "user_id", "last", f"entry - (entry - first) % {shard_size} AS first", "entry"
    )
    shard_entries = f"sequence(first, least(last, first + {shard_size - 1}))"
    return (
        union_all([shards, seen])
        .groupBy("user_id", "first", "last")
        .agg(F.collect_list("entry").alias("seen"))
        .selectExpr(
            "user_id",
            f"slice(array_except({shard_entries}, seen), 1, {places}) AS entries",
        )
    )


def _select_top_unseen(unseen: DataFrame, places: int, n_partitions: int) -> DataFrame:
    """Select each user's top `places` entries across shards. Entries are numbered by descending score, then rank."""
    candidates = unseen.repartition(n_partitions, "user_id").selectExpr(
        "user_id", "explode(entries) AS entry"
    )
    return top_k(candidates, places, ["user_id"], ["entry"])


def _popularity_baseline_hits(
    history: DataFrame, holdout_stars: DataFrame, places: int
) -> DataFrame:
    """Return the users who later starred one of the `places` most starred repositories outside their history."""
    new_stars = null_safe_join(holdout_stars, history, ["user_id", "rank"], "left_anti")
    best_ranks = new_stars.groupBy("user_id").agg(F.min("star_rank").alias("best"))
    history_by_user = null_safe_join(history, best_ranks, ["user_id"]).groupBy(
        "user_id", "best"
    )
    return history_by_user.agg(
        F.expr("best - count_if(star_rank < best) AS place")
    ).filter(F.col("place") <= places)
