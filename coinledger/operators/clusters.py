"""Address clustering by common spending (connected components).

Addresses whose outputs are spent by the same transaction belong to one
entity, transitively. Each transaction links its input addresses to the
smallest of them (a star, never all pairs), and the components of the
resulting graph are found with the alternating large-star / small-star
method of Kiveris et al., "Connected Components in MapReduce and Beyond"
(SoCC 2014). Each round is two aggregates and two joins over the edge list;
a round's edges are checkpointed so lineage stays short and a lost executor
recomputes at most one round. Rounds go on until every component is a star;
their number grows with the log of the component size, not with the graph's
diameter. The edges of a node with very many neighbours stay spread over the
tasks that hold them: see ``hot_keys``.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinledger.functions import ids
from coinledger.operators.hot_keys import hot_limit, join_counted


def spent_together(lifecycle: DataFrame) -> DataFrame:
    """Every known address with the smallest one of each transaction that spends from both: ``(address, smallest)``.

    ``smallest`` is NULL where that is the address itself, as for an address that was never spent from. The inputs
    of a transaction arrive in one row, so their addresses fit in one as well; unspent outputs are grouped by address.
    """
    unspent = F.when(F.col("spent_by_txid").isNull(), F.col("address"))
    groups = lifecycle.where(F.col("address").isNotNull()).groupBy(ids.packed(F.col("spent_by_txid")), unspent.alias("unspent")).agg(F.collect_set("address").alias("members"))
    smallest = groups.select(F.explode("members").alias("address"), F.array_min("members").alias("smallest"))
    return smallest.select("address", F.when(F.col("address") != F.col("smallest"), F.col("smallest")).alias("smallest")).distinct()


def _large_star(edges: DataFrame, limit: int) -> DataFrame:
    """Link every node's larger neighbours to the smallest node of its neighbourhood."""
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    low = both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("m"), F.count(F.lit(1)).alias("n"))
    return (
        join_counted(both, low, "src", "n", limit)
        .where(F.col("dst") > F.col("src"))
        .select(F.col("dst").alias("src"), F.col("m").alias("dst"))
        .distinct()
    )


def _small_star(edges: DataFrame, limit: int) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    low = edges.groupBy("src").agg(F.min("dst").alias("m"), F.count(F.lit(1)).alias("n"))
    spokes = (
        join_counted(edges, low, "src", "n", limit)
        .where(F.col("dst") != F.col("m"))
        .select(F.col("dst").alias("src"), F.col("m").alias("dst"))
    )
    return spokes.unionByName(low.select("src", F.col("m").alias("dst"))).distinct()


def _converged(edges: DataFrame) -> bool:
    """The graph is a set of stars: each node points at one root, and roots point nowhere."""
    pointing_twice = edges.groupBy("src").agg(F.count(F.lit(1)).alias("k")).where(F.col("k") > 1)
    roots_pointing_down = edges.select(F.col("dst").alias("src")).distinct().join(
        edges.select("src").distinct(), "src", "left_semi"
    )
    return pointing_twice.isEmpty() and roots_pointing_down.isEmpty()


def connected_components(edges: DataFrame, checkpoint: bool = True, hot_rows: int | None = None) -> DataFrame:
    """Map each node with an edge to the smallest node of its component: ``(node, component)``.

    ``edges`` holds ``src > dst`` pairs. Needs a checkpoint folder on the
    session when ``checkpoint`` is true. Nodes with more than ``hot_rows``
    edges (by default a bound that grows with the graph) are joined without
    gathering their edges in one task.
    """
    current = edges.select("src", "dst").distinct()
    if checkpoint:
        current = current.checkpoint()
    while not _converged(current):
        limit = hot_rows or hot_limit(current.count())
        current = _small_star(_large_star(current, limit), limit)
        if checkpoint:
            current = current.checkpoint()
    roots = current.select(F.col("dst").alias("node"), F.col("dst").alias("component")).distinct()
    return current.select(F.col("src").alias("node"), F.col("dst").alias("component")).unionByName(roots)


def address_clusters(lifecycle: DataFrame, checkpoint: bool = True) -> DataFrame:
    """Each distinct non-NULL output address with its cluster (smallest address) and cluster size."""
    together = spent_together(lifecycle)
    if checkpoint:
        together = together.checkpoint()
    addresses = together.select("address").distinct()
    node = _number(addresses)
    ends = [node("address"), node("smallest")]
    edges = together.where(F.col("smallest").isNotNull()).select(F.greatest(*ends).alias("src"), F.least(*ends).alias("dst"))
    components = connected_components(edges, checkpoint)
    # an address without an edge is a cluster of its own
    labelled = addresses.withColumn("node", node("address")).join(components, "node", "left").select(
        "address", F.coalesce("component", "node").alias("component")
    )
    if checkpoint:
        labelled = labelled.checkpoint()
    clusters = labelled.groupBy("component").agg(F.min("address").alias("cluster_id"), F.count(F.lit(1)).alias("cluster_size"))
    joint = clusters.where("cluster_size > 1")
    alone = clusters.where("cluster_size = 1").select(F.col("cluster_id").alias("address"), "cluster_id", "cluster_size")
    return join_counted(labelled, joint, "component", "cluster_size", hot_limit(labelled.count())).select(*alone.columns).unionByName(alone)


def _number(addresses: DataFrame) -> Callable[[str], Column]:
    """A function of an address column that gives each of ``addresses`` a number of its own.

    Graph rounds shuffle numbers instead of addresses. The number is a hash; where two addresses share one, the next seed is tried.
    """
    seed = 0
    while True:
        number = partial(F.xxhash64, F.lit(seed))
        if addresses.groupBy(number("address")).count().where("count > 1").isEmpty():
            return number
        seed += 1


def cluster_balances(clusters: DataFrame, balances: DataFrame) -> DataFrame:
    """Balance per cluster from per-address balances (already reduced to one row per address)."""
    return (
        balances.join(clusters, "address")
        .groupBy("cluster_id", "cluster_size")
        .agg(F.sum("utxo_count").alias("utxo_count"), F.sum("balance_btc").alias("balance_btc"))
        .select(
            "cluster_id",
            "cluster_size",
            F.col("utxo_count").cast("bigint").alias("utxo_count"),
            F.col("balance_btc").cast("decimal(24,8)").alias("balance_btc"),
        )
    )
