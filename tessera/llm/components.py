"""Connected components of a graph held in a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """Label every node that has a link: ``node``, ``root``; nodes are connected if their roots are equal.

    links: columns ``a`` and ``b`` (long). In each round every node moves to
    the neighbour with the smallest hash, drawn anew for that round, and links
    between moved nodes are followed from there. The number of linked nodes
    falls by a constant factor a round, whatever the shape of the graph. A node
    with very many links is pre-aggregated before any shuffle.
    """
    moves, edges = [], stored(links.filter("a != b").select("a", "b").distinct(), "links")
    while not edges.isEmpty():
        drawn = F.xxhash64("near", F.lit(len(moves)))
        both = edges.select(F.col("a").alias("node"), F.col("b").alias("near")).union(edges.select(F.col("b"), F.col("a")))
        best = F.min(F.struct(drawn.alias("draw"), F.col("near")))
        own = F.struct(F.xxhash64("node", F.lit(len(moves))).alias("draw"), F.col("node").alias("near"))
        move = stored(both.groupBy("node").agg(best.alias("best")).select("node", F.least("best", own)["near"].alias("root")), "moves")
        moves.append(move)
        to_a, to_b = move.toDF("a", "new_a"), move.toDF("b", "new_b")
        moved = edges.join(to_a, "a").join(to_b, "b").select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b"))
        edges = stored(moved.filter("a != b").distinct(), "links")
    if not moves:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root")).limit(0)
    # Walk back: a node's root is the root of the node it moved to.
    roots = moves.pop()
    while moves:
        later = roots.toDF("root", "final")
        roots = moves.pop().join(later, "root", "left").select("node", F.coalesce("final", "root").alias("root"))
    return roots
