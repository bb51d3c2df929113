"""Graph algorithms over a membership relation (node, group), iterated with DataFrames.

A co-membership graph links two nodes that share a group. Materialising
those links costs the square of the group size, so both algorithms here
work on the membership rows directly: a node passes its value to its
groups, a group aggregates, and passes the result back. Each iteration is a
pair of joins and aggregations; the working table is
checkpointed to the session's shared checkpoint folder every iteration, so
plans stay small and a lost executor recomputes at most one iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _checkpoint(df: DataFrame) -> DataFrame:
    from reelhouse.sources.warehouse import ensure_checkpoint_dir

    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def linked_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node in ``links``: the smallest node reachable from it.

    Each round moves links towards the smallest known member in two steps: a
    node links its larger neighbours to its smallest one, then itself and its
    smaller neighbours. Chains shorten by a constant factor per round, so long
    ones need few rounds. It ends when a round changes nothing, which is when
    every node is linked to its component's smallest node alone. A node linked
    by very many others is aggregated before the shuffle and its links are
    joined back, which adaptive execution can split.
    """
    pairs = links.where(F.col(a).isNotNull() & F.col(b).isNotNull()).select(
        F.greatest(a, b).alias("u"), F.least(a, b).alias("v")
    )
    nodes = pairs.select(F.col("u").alias("node")).union(pairs.select("v")).distinct()
    stars = _checkpoint(pairs.where("u != v").distinct())
    seen = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if state == seen:
            break
        seen = state
        both = stars.union(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        larger = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u")
        stars = _checkpoint(
            smaller.select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v")
            .union(least.select("u", F.col("m").alias("v"))).distinct()
        )
    return nodes.join(stars, F.col("node") == F.col("u"), "left").select("node", F.coalesce("v", "node").alias("component"))


def connected_components(members: DataFrame, node: str, group: str) -> DataFrame:
    """``(node, component, component_size)``: component is the smallest node reachable through shared groups.

    Linking each node of a group to the group's smallest one keeps the links
    as many as the membership rows.
    """
    m = _checkpoint(members.select(node, group).distinct())
    first = m.groupBy(group).agg(F.min(node).alias("b"))
    labels = _checkpoint(linked_components(m.join(first, group).select(F.col(node).alias("a"), "b")))
    sizes = labels.groupBy("component").agg(F.count("*").cast("long").alias("component_size"))
    return labels.join(sizes, "component").select(F.col("node").alias(node), "component", "component_size")


def co_membership_pagerank(
    members: DataFrame, node: str, group: str, damping: float = 0.85, tol: float = 5e-6, max_iter: int = 300,
    check_every: int = 5,
) -> DataFrame:
    """PageRank of the weighted co-membership graph: ``(node, score)``.

    The weight of two nodes is the number of groups they share. With
    ``W(u)`` the total weight of ``u`` (the sum over its groups of group size
    minus one), ``c(u) = score(u) / W(u)`` and ``F(g)`` the sum of ``c`` over
    group ``g``, a node's inflow is the sum over its groups of
    ``F(g) - c(v)``, which equals the sum over neighbours of
    ``score(u) * w(u, v) / W(u)`` without listing neighbours. Only nodes with
    at least one co-member take part; scores sum to 1.

    The error shrinks by the damping factor each iteration, so the distance
    to the fixed point is about ``damping / (1 - damping)`` times the last
    change; iterations stop when the largest relative change is below
    ``tol``.
    """
    m = members.select(node, group).distinct()
    sizes = m.groupBy(group).agg(F.count("*").alias("_size")).where(F.col("_size") >= 2)
    m = _checkpoint(m.join(sizes, group).select(node, group, "_size"))
    nodes = m.groupBy(node).agg(F.sum(F.col("_size") - 1).cast("double").alias("_w"))
    n = nodes.count()
    if n == 0:
        return nodes.select(node, F.lit(None).cast("double").alias("score")).limit(0)
    base = (1.0 - damping) / n
    # Start near the fixed point: without teleporting, a walk on an
    # undirected weighted graph settles in proportion to node weight.
    total_w = nodes.agg(F.sum("_w")).first()[0]
    scores = _checkpoint(nodes.withColumn("score", F.lit(base) + F.lit(damping / total_w) * F.col("_w")))
    for i in range(1, max_iter + 1):
        c = scores.select(node, (F.col("score") / F.col("_w")).alias("_c"))
        rows = m.join(c, node).withColumn("_f", F.sum("_c").over(Window.partitionBy(group)))
        inflow = rows.groupBy(node).agg(F.sum(F.col("_f") - F.col("_c")).alias("_in"))
        new = _checkpoint(
            nodes.join(inflow, node, "left").select(
                node, "_w", (F.lit(base) + F.lit(damping) * F.coalesce("_in", F.lit(0.0))).alias("score")
            )
        )
        if i % check_every == 0:
            delta = new.join(scores.select(node, F.col("score").alias("_old")), node).agg(
                F.max(F.abs(F.col("score") - F.col("_old")) / F.col("_old")).alias("d")
            ).first()["d"]
            scores = new
            if delta is not None and delta < tol:
                return scores.select(node, "score")
        else:
            scores = new
    raise RuntimeError(f"scores still changed after {max_iter} rounds")
