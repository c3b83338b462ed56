"""Connected components of an undirected graph given as an edge DataFrame.

Alternates two steps until the edges form stars: every node hands its larger
neighbours to its smallest neighbour, then its smaller ones. Paths shorten
geometrically, so a long chain takes a number of rounds that grows with the
logarithm of its length, not with the length. Each round joins and aggregates
edges (combined map-side) and is written to the shared checkpoint folder, so
plans stay flat and a lost executor costs one round at most.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.session import temporary_results, with_known_size


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, label) for every node touching an edge; label = smallest node of its component.

    `edges` has columns src and dst of one orderable type (atomic or struct).
    Runs until no edge changes: the result is exact.
    """
    spark = edges.sparkSession
    with temporary_results(spark) as store, ExitStack() as last:
        e = store(edges.select("src", "dst").distinct())
        nodes = e.select(F.col("src").alias("node")).union(e.select("dst")).distinct()
        stars, before = e.where(F.col("src") != F.col("dst")), None
        while True:
            with ExitStack() as this:
                stars = this.enter_context(temporary_results(spark))(_smaller_to_smallest(_larger_to_smallest(stars)))
                # A round's edges are deleted once the next round has its own.
                last.close()
                last.push(this.pop_all())
            after = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("src", "dst"))).first()
            if after == before:
                break
            before = after
        found = stars.select(F.col("src").alias("node"), F.col("dst").alias("label"))
        labels = nodes.join(found, "node", "left").select("node", F.coalesce("label", "node").alias("label"))
        return with_known_size(labels)


def _larger_to_smallest(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest of its neighbours and itself."""
    both = edges.union(edges.select("dst", "src"))
    least = both.groupBy("src").agg(F.min("dst").alias("low")).select("src", F.least("src", "low").alias("low"))
    linked = both.where(F.col("dst") > F.col("src")).join(least, "src")
    return linked.select(F.col("dst").alias("src"), F.col("low").alias("dst")).distinct()


def _smaller_to_smallest(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them; needs src > dst in every edge."""
    least = edges.groupBy("src").agg(F.min("dst").alias("low"))
    passed = edges.join(least, "src").where(F.col("dst") != F.col("low")).select(F.col("dst").alias("src"), F.col("low").alias("dst"))
    return passed.union(least.select("src", "low")).distinct()
