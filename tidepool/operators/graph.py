"""Iterative graph jobs: bounded breadth-first crawl and hierarchy pruning.

Each level is one join of the frontier with the edge table and one anti-join with
what was already reached.  The small per-level results are checkpointed to the
shared checkpoint folder, which cuts the lineage so the plan does not grow with the
number of levels and a lost executor only recomputes the current level.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.session import checkpoint_root


def reachable_pages(edges: DataFrame | Callable[[DataFrame], DataFrame], seeds: DataFrame, max_depth: int = 2) -> DataFrame:
    """Pages within ``max_depth - 1`` hops of the seeds, each once at its minimum depth.

    ``edges`` holds (src, dst), or is a function that gives the edges from some pages (url);
    ``seeds`` holds url.  Seeds are included at depth 0 whether or not they have a stored page.
    """
    checkpoint_root(seeds.sparkSession)
    links = edges if callable(edges) else lambda pages: edges.join(pages.withColumnRenamed("url", "src"), "src", "left_semi")
    visited = seeds.select("url").distinct().withColumn("depth", F.lit(0)).checkpoint()
    frontier = visited
    for depth in range(1, max_depth):
        nxt = (links(frontier.select("url")).select(F.col("dst").alias("url")).distinct()
               .join(visited.select("url"), "url", "left_anti")
               .withColumn("depth", F.lit(depth)).checkpoint())
        if nxt.isEmpty():
            break
        visited = visited.unionByName(nxt).checkpoint()
        frontier = nxt
    return visited


def discovered_links(edges: DataFrame | Callable[[DataFrame], DataFrame], seeds: DataFrame, max_depth: int = 2) -> DataFrame:
    """URLs linked from the visited pages, seeds excluded, with their shortest depth
    (1 to ``max_depth``): what a crawl of one more hop would visit."""
    return reachable_pages(edges, seeds, max_depth + 1).where(F.col("depth") > 0)


def page_importance(links: DataFrame, damping: float = 0.85, precision: float = 0.005, hops: int = 2) -> DataFrame:
    """Importance of every page in the distinct links (src, dst), summing to 1, and its links in.

    Every page starts with the same weight and passes ``damping`` of it on, shared among its
    links; what arrives is passed on again.  A page's importance is its part of all that it
    ever held.  Weight of pages without links would go to all alike, which this division
    makes up for.  The loop ends when no page receives more than ``precision`` of the first
    weight: all that is still to come is then below that share of each page's sum.
    """
    checkpoint_root(links.sparkSession)
    out = links.groupBy("src").agg(F.count(F.lit(1)).alias("out"))
    edges = links.join(out, "src").select("src", "dst", (F.lit(damping) / F.col("out")).alias("share")).checkpoint()
    into = edges.groupBy("dst").agg(F.count(F.lit(1)).alias("links_in"))
    held = (edges.select(F.col("src").alias("url")).union(edges.select("dst")).distinct()
            .select("url", F.lit(1.0).alias("weight"), F.lit(1.0).alias("total")).checkpoint())
    while (held.agg(F.max("weight")).first()[0] or 0.0) > precision:
        for _ in range(hops):
            moved = (held.where("weight > 0").join(edges, held["url"] == edges["src"]).groupBy("dst")
                     .agg(F.sum(F.col("weight") * F.col("share")).alias("weight")))
            held = (held.drop("weight").join(moved.withColumnRenamed("dst", "url"), "url", "left")
                    .select("url", F.coalesce("weight", F.lit(0.0)).alias("weight"),
                            (F.col("total") + F.coalesce("weight", F.lit(0.0))).alias("total")))
        held = held.checkpoint()
    return (held.join(into.withColumnRenamed("dst", "url"), "url", "left")
            .select("url", (F.col("total") / held.agg(F.sum("total")).scalar()).alias("importance"),
                    F.coalesce("links_in", F.lit(0)).alias("links_in")))


def prune_hierarchy(nodes: DataFrame, node: str = "node_id", parent: str = "parent_id",
                    value: str = "value") -> DataFrame:
    """Drop every subtree whose values are all 0: keep non-zero nodes and all their
    ancestors.  A parent id naming no node makes its child a root.

    Pointer doubling: after round k the kept set holds every ancestor at distance
    below 2^k of a non-zero node, and the jump table maps each node to its 2^k-th
    ancestor.  The loop ends when no node has a 2^k-th ancestor, so the number of
    rounds grows with the logarithm of the tree depth.
    """
    checkpoint_root(nodes.sparkSession)
    ids = nodes.select(F.col(node).alias("_n")).distinct()
    jump = (nodes.where(F.col(parent).isNotNull())
            .select(F.col(node).alias("_n"), F.col(parent).alias("_a"))
            .join(ids.withColumnRenamed("_n", "_a"), "_a", "left_semi").distinct().checkpoint())
    kept = (nodes.where(F.coalesce(F.col(value) != 0, F.lit(False)))
            .select(F.col(node).alias("_n")).distinct().checkpoint())
    # Ancestor distances are below the node count, so log2(count) + 1 rounds suffice
    # even when bad data holds a parent cycle.
    rounds = math.ceil(math.log2(max(2, ids.count()))) + 1
    while rounds > 0 and not jump.isEmpty():
        rounds -= 1
        reached = kept.join(jump, "_n").select(F.col("_a").alias("_n"))
        kept = kept.unionByName(reached).distinct().checkpoint()
        j2 = jump.select(F.col("_n").alias("_m"), F.col("_a").alias("_b"))
        jump = (jump.join(j2, jump["_a"] == j2["_m"]).select(jump["_n"], F.col("_b").alias("_a"))
                .checkpoint())
    return nodes.join(kept.withColumnRenamed("_n", node), node, "left_semi")
