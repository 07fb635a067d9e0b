"""Connected components as Spark joins: the alternating large-star /
small-star algorithm (Kiveris et al., "Connected Components in MapReduce and
Beyond", 2014).

Nodes (e.g. works) are linked through shared values (e.g. ISBNs). Each link
value first becomes a star: every node holding it is joined to the least
node holding it, so no clique of pairs is ever built. The node-to-node edges
are then rewritten, round after round:

* large star: every node u points each larger neighbour to the least node
  among u and its neighbours;
* small star: every node u points itself and its smaller neighbours to the
  least of them.

Both steps keep each component connected and move edges toward its least
node; when a round changes no edge, every component is a star around its
least node. The number of rounds grows with the logarithm of the component
size, not with its diameter, so long chains of shared ISBNs converge
quickly. Each round's edges are checkpointed to cut the lineage; the driver
receives one count per round, never rows. Hot nodes (one ISBN on very many
works) are handled by the partial ``min`` aggregations before each shuffle
and by adaptive skew handling of the joins.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


def _both_ways(e: DataFrame) -> DataFrame:
    return e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct()


def _large_star(e: DataFrame) -> DataFrame:
    sym = _both_ways(e)
    least = sym.groupBy("u").agg(F.min("v").alias("m"))
    least = least.select("u", F.least("m", "u").alias("m"))
    return (sym.join(least, "u").where(F.col("v") > F.col("u"))
            .select(F.col("v").alias("u"), F.col("m").alias("v")))


def _small_star(e: DataFrame) -> DataFrame:
    low = _both_ways(e).where(F.col("v") <= F.col("u"))
    least = low.groupBy("u").agg(F.min("v").alias("m"))
    to_least = low.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    self_to_least = least.select("u", F.col("m").alias("v"))
    return to_least.unionByName(self_to_least)


def _normal(e: DataFrame) -> DataFrame:
    """Edges without self-loops, each once, as (larger, smaller)."""
    return (e.where(F.col("u") != F.col("v"))
            .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())


def _state(e: DataFrame) -> tuple:
    """One row that tells two sets of edges apart: their number and the sum of
    their 64-bit hashes."""
    return tuple(e.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def star_components(edges: DataFrame) -> DataFrame:
    """(u, v) for every node ``u`` of the graph ``edges`` (columns ``u`` and
    ``v``, of one type that can be ordered) that isn't the least node of its
    component; ``v`` is that least node. Runs until no edge changes."""
    e = _normal(edges).checkpoint()
    before, rounds = _state(e), 0
    while True:
        e = _normal(_small_star(_normal(_large_star(e)))).checkpoint()
        now, rounds = _state(e), rounds + 1
        log.info("connected components: round %d, %d edges", rounds, now[0])
        if now == before:
            return e
        before = now


def connected_components(edges: DataFrame, node: str, link: str) -> DataFrame:
    """(node, cluster, cluster_size) for every node of ``edges`` (pairs of
    node and link value): cluster is the least node of its component in
    string order, cluster_size the number of nodes in it."""
    pairs = edges.select(node, link).distinct().checkpoint()
    center = pairs.groupBy(link).agg(F.min(node).alias("_c"))
    e = star_components(pairs.join(center, link)
                        .select(F.col(node).alias("u"), F.col("_c").alias("v")))
    nodes = pairs.select(F.col(node).alias("u")).distinct()
    labels = (nodes.join(e, "u", "left")
              .select(F.col("u").alias(node), F.coalesce("v", "u").alias("cluster")))
    sizes = labels.groupBy("cluster").agg(F.count(F.lit(1)).cast("bigint").alias("cluster_size"))
    return labels.join(sizes, "cluster").select(node, "cluster", "cluster_size")
