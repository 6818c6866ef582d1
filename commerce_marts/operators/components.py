"""Connected components of a large undirected graph, as DataFrame rounds.

Implements the alternating Large-Star / Small-Star algorithm (Kiveris, Lattanzi, Mirrokni,
Rastogi, Vassilvitskii, "Connected Components in MapReduce and Beyond", SoCC 2014). Each
round is a few aggregations and equi-joins on node ids; it needs O(log^2 n) rounds and never
materialises all pairs of a component. Lineage is cut every round with a reliable checkpoint.
The result labels each node with the smallest node id of its component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commerce_marts.session import checkpoint_root, stored


def _canonical(edges: DataFrame) -> DataFrame:
    """Undirected edges as (lo, hi) with lo < hi, self-loops and repeats removed."""
    return (edges.where(F.col("u") != F.col("v"))
                 .select(F.least("u", "v").alias("lo"), F.greatest("u", "v").alias("hi"))
                 .distinct())


def _both_ways(canon: DataFrame) -> DataFrame:
    return (canon.select(F.col("lo").alias("u"), F.col("hi").alias("v"))
                 .unionByName(canon.select(F.col("hi").alias("u"), F.col("lo").alias("v"))))


def _large_star(canon: DataFrame) -> DataFrame:
    d = _both_ways(canon)
    # Stored, so that the join may split the edges of a node with very many of them.
    m = stored(d.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")))
    out = (d.where(F.col("v") > F.col("u")).join(m, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v")))
    return _canonical(out)


def _small_star(canon: DataFrame) -> DataFrame:
    d = _both_ways(canon)
    smaller = d.where(F.col("v") < F.col("u"))
    m = stored(smaller.groupBy("u").agg(F.min("v").alias("m")))
    out = (smaller.join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                  .unionByName(m.select(F.col("u"), F.col("m").alias("v"))))
    return _canonical(out)


def _is_star_forest(canon: DataFrame) -> bool:
    """True when every node links only to its component's smallest node: no node has two
    smaller neighbours, and no node with a smaller neighbour has a larger one. One
    aggregation over the edge ends decides both."""
    ends = (canon.select(F.col("hi").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down"))
            .unionByName(canon.select(F.col("lo").alias("node"), F.lit(0).alias("up"),
                                      F.lit(1).alias("down"))))
    degrees = ends.groupBy("node").agg(F.sum("up").alias("up"), F.sum("down").alias("down"))
    bad = degrees.where((F.col("up") > 1) | ((F.col("up") >= 1) & (F.col("down") >= 1)))
    return bad.limit(1).count() == 0


def connected_components(edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """Label nodes of an edge list ``(u, v)`` with their component's smallest id.

    Returns ``(node, component)`` for every node that appears in an edge; isolated nodes are
    the caller's to add. Raises if the rounds do not converge within ``max_rounds``.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    canon = _canonical(edges.select("u", "v")).checkpoint(eager=True)
    for _ in range(max_rounds):
        if _is_star_forest(canon):
            break
        canon = _small_star(_large_star(canon)).checkpoint(eager=True)
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    roots = canon.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    leaves = canon.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    return roots.unionByName(leaves)
