"""Graph algorithms implemented with joins and aggregations.

Adjacency lists are never collected, so nodes can have any degree. Iterative algorithms truncate
lineage by checkpointing to shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repotide.operators.bitmaps import (
    build_bitmaps,
    group_identical_sets,
    with_bit_position,
)
from repotide.operators.joins import null_safe_join, union_all
from repotide.session import checkpoint, map_concurrently, materialize, run_concurrently

_ITERATIONS_PER_CHECKPOINT = 4

# Kinds of relay node that propagate PageRank scores; see `_build_relay_edges`.
_VIA, _REFUND, _EVERYONE = range(3)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` that has an edge (`a`, `b`) to another node with its `component`, a representative node.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into the node with the
    lowest hash among itself and its neighbours. The graph shrinks by a constant factor per iteration, so
    even a long chain takes only O(log n) iterations, each cheaper than the last.
    """
    symmetric_edges = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
    active_edges = checkpoint(symmetric_edges.filter("node != neighbour"))
    contractions = []
    while not active_edges.isEmpty():
        node_key, neighbour_key = (
            f"struct(xxhash64({endpoint}, {len(contractions)}), {endpoint} AS node)"
            for endpoint in ("node", "neighbour")
        )
        contraction = checkpoint(
            active_edges.groupBy("node").agg(
                F.expr(f"least({node_key}, min({neighbour_key})).node AS component")
            )
        )
        contractions.append(contraction)
        # Each pass relabels one endpoint and swaps the two, so two passes relabel both.
        for _ in range(2):
            active_edges = null_safe_join(
                active_edges, contraction, ["node"]
            ).selectExpr("neighbour AS node", "component AS neighbour")
        active_edges = materialize(active_edges.filter("node != neighbour").distinct())

    components = active_edges.toDF("node", "component").limit(0)
    for contraction in reversed(contractions):
        resolved = null_safe_join(
            contraction, components.toDF("component", "final"), ["component"], "left"
        )
        components = resolved.selectExpr(
            "node", "coalesce(final, component) AS component"
        )
    return components


def find_roots(parents: DataFrame) -> DataFrame:
    """Return `node`, `root` and `depth` for a forest given as one `parent` per `node`.

    Uses pointer doubling: each iteration doubles the distance covered and rewrites only unfinished nodes.
    If an iteration finishes no nodes, the rest are in a cycle or lead to one; they have no root and are omitted.
    """
    unfinished = parents.selectExpr(
        "node", "parent AS root", "1L AS depth", "false AS finished"
    )
    finished: list[DataFrame] = []
    while True:
        ancestors = union_all([unfinished, *finished]).toDF(
            "root", "next_root", "next_depth", "next_finished"
        )
        updated = materialize(
            null_safe_join(unfinished, ancestors, ["root"], "left").selectExpr(
                "node",
                "coalesce(next_root, root) AS root",
                "depth + coalesce(next_depth, 0) AS depth",
                "coalesce(next_finished, true) AS finished",
            )
        )
        finished.append(updated.filter("finished"))
        unfinished = updated.filter("NOT finished")
        if not updated.agg(F.some("finished") & ~F.every("finished")).first()[0]:
            return union_all(finished).drop("finished")


def two_hop_pagerank(
    nodes: DataFrame,
    out_edges: DataFrame,
    in_edges: DataFrame,
    iterations: int,
    damping: float,
) -> DataFrame:
    """Compute the PageRank `score` per `node`, treating each path node -> via -> another node as an edge of weight 1.

    `out_edges` and `in_edges` hold the distinct (`node`, `via`) pairs of the two hops, as 64-bit ids.
    Node-to-node edges are never materialized, since one via can produce quadratically many. Scores propagate
    through relay nodes instead, so each iteration is linear in the number of input edges.
    """
    n_nodes = max(nodes.count(), 1)
    to_relays, from_relays = _build_relay_edges(
        nodes, out_edges, in_edges, damping, n_nodes
    )
    weighted_score = F.sum(F.col("weight") * F.col("score")).alias("score")
    scores = nodes.select("node", F.lit(1 / n_nodes).alias("score"))
    for iteration in range(1, iterations + 1):
        relay_scores = (
            null_safe_join(to_relays, scores, ["node"])
            .groupBy("kind", "relay")
            .agg(weighted_score)
        )
        scores = (
            null_safe_join(from_relays, relay_scores, ["kind", "relay"])
            .groupBy("node")
            .agg(weighted_score)
        )
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            scores = checkpoint(scores)
    return scores


def _build_relay_edges(
    nodes: DataFrame,
    out_edges: DataFrame,
    in_edges: DataFrame,
    damping: float,
    n_nodes: int,
) -> list[DataFrame]:
    """Build the weighted node-to-relay and relay-to-node edges. There are three kinds of relay:

    * `_VIA` forwards its full incoming score to each of its target nodes.
    * `_REFUND` cancels self-loops by subtracting the score that a node sends to itself through vias.
    * `_EVERYONE` is a single relay that distributes the teleport mass and dangling node scores uniformly.
    """
    senders = null_safe_join(
        out_edges, in_edges.groupBy("via").agg(F.count("*").alias("paths")), ["via"]
    )
    receivers = null_safe_join(in_edges, out_edges.select("via").distinct(), ["via"])
    self_loops = out_edges.join(in_edges, ["node", "via"]).withColumn("loops", F.lit(1))
    node_weights = materialize(
        union_all([nodes.select("node"), senders, self_loops])
        .groupBy("node")
        .agg(F.sum("paths").alias("paths"), F.count("loops").alias("loops"))
        .withColumn("per_edge", F.try_divide(F.lit(damping), F.expr("paths - loops")))
    )
    non_dangling_nodes = node_weights.filter("per_edge IS NOT NULL")
    self_loop_nodes = non_dangling_nodes.filter("loops > 0")

    def select_edges(df: DataFrame, kind: int, relay: str, weight: str) -> DataFrame:
        return df.selectExpr(
            "node", f"{kind} AS kind", f"{relay} AS relay", f"{weight} AS weight"
        )

    to_relays = [
        select_edges(
            null_safe_join(senders, non_dangling_nodes.drop("paths"), ["node"]),
            _VIA,
            "via",
            "per_edge",
        ),
        select_edges(self_loop_nodes, _REFUND, "node", "-per_edge * loops"),
        select_edges(
            node_weights, _EVERYONE, "0L", f"IF(per_edge IS NULL, 1, 1 - {damping}D)"
        ),
    ]
    from_relays = [
        select_edges(receivers, _VIA, "via", "1D"),
        select_edges(self_loop_nodes, _REFUND, "node", "1D"),
        select_edges(node_weights, _EVERYONE, "0L", f"1D / {n_nodes}"),
    ]
    return map_concurrently(
        nodes.sparkSession, materialize, [union_all(to_relays), union_all(from_relays)]
    )


def two_hop_in_degree(
    out_edges: DataFrame, in_edges: DataFrame, hub_threshold: int = 32
) -> DataFrame:
    """Count the distinct other nodes with a path source -> via -> `node` as `n_sources`, for nodes that have any.

    A via with at most `hub_threshold` edges on one side produces a number of paths linear in its edge count.
    All other vias are hubs, whose paths are never materialized. Hub sources are stored as bitmaps, which are
    unioned and counted once per equivalence class of nodes reachable from the same hubs.
    """
    directed_edges = union_all(
        [
            out_edges.withColumn("out", F.lit(True)),
            in_edges.withColumn("out", F.lit(False)),
        ]
    )
    min_degree = F.least(F.count_if("out"), F.count_if(~F.col("out"))).alias(
        "narrow_side"
    )
    vias = directed_edges.groupBy("via").agg(min_degree).filter("narrow_side > 0")
    edges = materialize(
        null_safe_join(directed_edges, vias, ["via"]).withColumn(
            "hub", F.col("narrow_side") > hub_threshold
        )
    )

    sources = edges.filter("out AND NOT hub").selectExpr("via", "node AS source_node")
    paths = null_safe_join(
        edges.filter("NOT out AND NOT hub"), sources, ["via"]
    ).filter("source_node != node")
    non_hub_pairs = paths.selectExpr("source_node", "node", "1L AS n").distinct()
    hub_edges = edges.filter("hub")
    partial_counts = (
        non_hub_pairs
        if hub_edges.isEmpty()
        else _with_hub_paths(non_hub_pairs, hub_edges)
    )
    return partial_counts.groupBy("node").agg(F.sum("n").alias("n_sources"))


def _with_hub_paths(non_hub_pairs: DataFrame, hub_edges: DataFrame) -> DataFrame:
    """Return partial counts `n` per `node`: its hub sources, minus itself, plus non-hub sources not already counted."""
    sources = hub_edges.filter("out").selectExpr("node AS source_node", "via")
    targets = hub_edges.filter("NOT out").select("node", "via")
    bit_positions, classes = run_concurrently(
        non_hub_pairs.sparkSession,
        lambda: with_bit_position(
            sources.groupBy("source_node").agg(F.min("via").alias("hub")),
            ["hub", "source_node"],
        ),
        lambda: materialize(group_identical_sets(targets, "node", "via")),
    )
    pairs = non_hub_pairs.union(classes.selectExpr("node", "node", "-1L"))
    pairs = materialize(
        null_safe_join(
            null_safe_join(pairs, bit_positions, ["source_node"], "left"),
            classes,
            ["node"],
            "left",
        )
    )

    class_hubs = targets.withColumnRenamed("node", "class").join(
        classes.filter("node = class"), "class", "left_semi"
    )
    source_bitmaps = null_safe_join(
        class_hubs,
        build_bitmaps(
            null_safe_join(sources, bit_positions, ["source_node"]), "via", "block"
        ),
        ["via"],
    )
    probe_bitmaps = build_bitmaps(pairs.dropna(), "class", "block")
    words = (
        union_all([source_bitmaps, probe_bitmaps])
        .repartition("class", "block")
        .select("class", "block", "via", F.inline("words"))
    )
    words = words.groupBy("class", "block", "word").agg(
        F.expr("bit_or(IF(via IS NULL, 0, bits)) AS reached"),
        F.expr("bit_or(IF(via IS NULL, bits, 0)) AS asked"),
    )
    blocks = materialize(
        words.groupBy("class", "block").agg(
            F.expr("sum(bit_count(reached)) AS n"),
            F.expr(
                "collect_list(IF((reached & asked) != 0, struct(word, reached), NULL)) AS answers"
            ),
        )
    )
    probed_pairs = null_safe_join(
        pairs, blocks.select("class", F.inline("answers")), ["class", "word"], "left"
    )
    hub_counts = null_safe_join(
        classes, blocks.groupBy("class").agg(F.sum("n").alias("n")), ["class"]
    )
    return union_all(
        [
            hub_counts,
            probed_pairs.filter("coalesce((reached & bit) != 0, false) = (n < 0)"),
        ]
    )
