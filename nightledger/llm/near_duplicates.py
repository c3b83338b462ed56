"""Near-duplicate groups by an exact Jaccard join in metric regions.

Jaccard distance (1 - similarity) is a metric, so pivots can cut a corpus into Voronoi regions, and the triangle
inequality tells which documents near a border belong to a second region as well. Random texts are all at
distance 1 from each other, where document pivots separate nothing, so the join uses two kinds of pivot:

1. A shingle as a pivot (the set holding only it). Ordered from the rarest, the first quarter of a document's
   shingles are the pivots whose regions it must enter: documents linked at 0.75 share at least one of these.
   Documents with more than a quarter of their shingles to themselves cannot be linked and leave first.
2. Documents as pivots, where such a region holds more than one task should take. A document goes to its nearest
   pivot and to every pivot at most twice the linking distance further away. Regions split again until they are
   small; a region too dense to split is joined block against block. Both ways compare every pair that may link.

Equal shingle sets are one node throughout, and a region returns a spanning forest, so a group of a million copies
costs a million rows, not their pairs. Sets are identified by 64-bit hashes of their shingle hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightledger.llm.words import hash_shingles, hash_words, mix, slices
from nightledger.operators.components import connected_components
from nightledger.session import temporary_results, with_known_size

Store = Callable[[DataFrame], DataFrame]

#: Two documents link when intersection / union is at least SIMILAR / 100.
SIMILAR = 75
#: Share of the hash range that shows which sets have too many shingles to themselves. It has to exceed a quarter.
SAMPLED = 0.4
#: A document pivot splits a region in this many parts.
PIVOTS = 8


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", region_shingles: int = 2_000_000
) -> DataFrame:
    """One row per row of `docs`: its id, n_shingles, and component_id, the smallest id reachable by links.

    Null text counts as empty; a text without words links with nothing and is its own component. Rows that repeat
    an id are judged each by its own text. A row with a null id is counted but joins no group (null component_id).
    `region_shingles` bounds the shingles one task compares (8 bytes each).
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    with temporary_results(docs.sparkSession) as store:
        sets = store(texts.mapInArrow(_describe, "id long, n_shingles long, set_key long"))
        classes = sets.where("n_shingles > 0 and id is not null").groupBy("set_key", "n_shingles").agg(F.min("id").alias("first_id"))
        links = _links(texts, _linkable(texts, classes), region_shingles, store)
        labels = connected_components(links).withColumnRenamed("node", "set_key")
        grouped = classes.join(labels, "set_key", "left").withColumn("label", F.coalesce("label", "set_key"))
        smallest = grouped.groupBy("label").agg(F.min("first_id").alias("component_id"))
        groups = grouped.join(smallest, "label").select("set_key", "component_id")
        found = sets.join(groups, "set_key", "left")
        component = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
        return with_known_size(found.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id")))


def keep_one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without near duplicates, and the one with the smallest id of each group.

    Rows that repeat a kept id stay, and so do rows with a null id.
    """
    groups = near_duplicate_groups(docs, id_col, text_col)
    others = groups.groupBy(id_col).agg(F.min("component_id").alias("first")).where(F.col("first") != F.col(id_col))
    return docs.join(with_known_size(others.select(id_col)), id_col, "left_anti").select(docs.columns)


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[np.ndarray], np.ndarray]]:
    """Ids, shingle sets and set keys of the texts, slice by slice."""
    for batch in batches:
        for start, part in slices(batch["text"]):
            found = hash_shingles(hash_words(part))
            keys = np.array([np.bitwise_xor.reduce(mix(s)) ^ np.uint64(len(s)) if len(s) else 0 for s in found], np.uint64)
            yield batch["id"].slice(start, len(part)), found, mix(keys).view(np.int64)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, found, keys in _sets(batches):
        sizes = np.array([len(s) for s in found], np.int64)
        yield pa.RecordBatch.from_arrays([ids.cast(pa.int64()), pa.array(sizes), pa.array(keys)], ["id", "n_shingles", "set_key"])


def _sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingles in the sampled part of the hash range, with their set."""
    for _, found, keys in _sets(batches):
        sampled = [s[: np.searchsorted(s, np.uint64(int(SAMPLED * 2**64)))] for s in found]
        owners = np.repeat(keys, [len(s) for s in sampled])
        flat = np.concatenate(sampled).view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(flat), pa.array(owners)], ["shingle", "set_key"])


def _whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, found, keys in _sets(batches):
        flat = pa.array(np.concatenate(found).view(np.int64))
        lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, found)]), pa.int32()), flat)
        yield pa.RecordBatch.from_arrays([pa.array(keys), lists], ["set_key", "shingles"])


def _linkable(texts: DataFrame, classes: DataFrame) -> DataFrame:
    """Drop the sets of which more than a quarter occurs nowhere else; they can't reach the similarity.

    A part of the hash range is enough to see that for most, and this direction of error only keeps more sets.
    """
    owners = texts.mapInArrow(_sample, "shingle long, set_key long").groupBy("shingle")
    alone = owners.agg(F.min("set_key").alias("set_key"), F.max("set_key").alias("last")).where("set_key = last")
    unshared = alone.groupBy("set_key").agg(F.count("*").alias("unshared"))
    few = 100 * F.coalesce("unshared", F.lit(0)) <= (100 - SIMILAR) * F.col("n_shingles")
    return classes.join(unshared, "set_key", "left").where(few)


def _links(texts: DataFrame, candidates: DataFrame, region_shingles: int, store: Store) -> DataFrame:
    """Edges (src, dst) between set keys that connect exactly the sets that links connect."""
    holders = store(candidates.select(F.col("first_id").alias("id")).distinct())
    whole = texts.join(holders, "id", "left_semi").mapInArrow(_whole, "set_key long, shingles array<long>")
    sets = store(whole.where(F.size("shingles") > 0).groupBy("set_key").agg(F.first("shingles").alias("shingles")))
    members, found = _shingle_regions(sets, store).join(sets, "set_key"), []
    while True:
        loads = store(_loads(members).where("n > 1"))
        small = members.join(loads.where(F.col("load") <= region_shingles).select("region"), "region")
        found.append(_forest(small, store))
        large = loads.where(F.col("load") > region_shingles)
        if large.isEmpty():
            return reduce(DataFrame.union, found)
        crowded = members.join(large.select("region", "load"), "region")
        split = store(_document_regions(crowded))
        # A split is worth it where it at least halves the comparisons; the other regions are too dense for pivots.
        parts = _loads(split, "parent").groupBy(F.col("parent").alias("region")).agg(F.sum(F.col("load") ** 2).alias("work"))
        loose = store(parts.join(large, "region").where(F.col("work") <= F.col("load") ** 2 / 2).select("region"))
        found.append(_forest(_blocks(crowded.join(loose, "region", "left_anti"), region_shingles), store))
        members = split.join(loose.withColumnRenamed("region", "parent"), "parent").drop("parent")


def _loads(members: DataFrame, *more: str) -> DataFrame:
    return members.groupBy("region", *more).agg(F.sum(F.size("shingles")).cast("double").alias("load"), F.count("*").alias("n"))


def _forest(members: DataFrame, store: Store) -> DataFrame:
    rows = members.select("region", "set_key", "shingles")
    return store(rows.groupBy("region").applyInArrow(_connect, "src long, dst long"))


def _shingle_regions(sets: DataFrame, store: Store) -> DataFrame:
    """(region, set_key): sets that share one of their rarest shingles, directly or through others, share a region."""
    rows = sets.select("set_key", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    shared = rows.groupBy("shingle").agg(F.count("*").alias("sets")).where("sets > 1")
    ranked = rows.join(shared, "shingle").groupBy("set_key", "n").agg(F.sort_array(F.collect_list(F.struct("sets", "shingle"))).alias("by_rarity"))
    # Shingles of no other set come first in that order and are pivots without company.
    entered = F.floor((100 - SIMILAR) * F.col("n") / 100) + 1 - (F.col("n") - F.size("by_rarity"))
    first = F.slice("by_rarity", 1, F.greatest(entered, F.lit(0)).cast("int"))
    entries = store(ranked.select("set_key", F.explode(first.getField("shingle")).alias("pivot")))
    smallest = entries.groupBy("pivot").agg(F.min("set_key").alias("dst"))
    edges = entries.join(smallest, "pivot").select(F.col("set_key").alias("src"), "dst")
    return connected_components(edges).select(F.col("label").alias("region"), F.col("node").alias("set_key"))


def _distance(a: Column, b: Column) -> Column:
    common = F.size(F.array_intersect(a, b))
    return 1 - common / (F.size(a) + F.size(b) - common)


def _document_regions(members: DataFrame) -> DataFrame:
    """Split regions among pivot documents; border documents go to every region a link may reach."""
    order = Window.partitionBy("region").orderBy(F.xxhash64("set_key", "region"), "set_key")
    chosen = members.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= PIVOTS)
    pivots = chosen.groupBy("region").agg(F.collect_list(F.struct("set_key", "shingles")).alias("pivots"))
    away = F.transform("pivots", lambda p: F.struct(_distance(F.col("shingles"), p["shingles"]).alias("d"), p["set_key"].alias("pivot")))
    measured = members.join(pivots, "region").withColumn("away", away)
    reach = F.array_min("away")["d"] + 2 * (100 - SIMILAR) / 100 + 1e-9
    entered = F.explode(F.filter("away", lambda a: a["d"] <= F.col("reach"))).alias("at")
    split = measured.withColumn("reach", reach).select("region", "set_key", "shingles", entered)
    return split.select(F.col("region").alias("parent"), F.xxhash64("region", "at.pivot").alias("region"), "set_key", "shingles")


def _blocks(members: DataFrame, region_shingles: int) -> DataFrame:
    """Cut dense regions into blocks and pair every block with every other, as regions of their own."""
    count = F.ceil(2 * F.col("load") / region_shingles).cast("int") + 1
    block = F.pmod(F.xxhash64("set_key"), F.col("count")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("count") - 1)).alias("other")
    placed = members.withColumn("count", count).withColumn("block", block).select("*", other)
    pair = F.xxhash64("region", F.least("block", "other"), F.greatest("block", "other"))
    return placed.select(pair.alias("region"), "set_key", "shingles")


def _connect(region: pa.Table) -> pa.Table:
    """A spanning forest of the links among the sets of one region."""
    keys = region["set_key"].to_numpy()
    lists = region["shingles"].combine_chunks()
    flat, sizes = lists.flatten().to_numpy(), lists.value_lengths().to_numpy().astype(np.int64)
    starts = np.cumsum(sizes) - sizes
    _, term = np.unique(flat, return_inverse=True)
    holders = np.repeat(np.arange(len(keys)), sizes)[np.argsort(term, kind="stable")]
    counts = np.bincount(term)
    first = np.cumsum(counts) - counts
    waiting = np.ones(len(keys), bool)
    src, dst = [], []
    for root in range(len(keys)):
        queue = [root] if waiting[root] else []
        waiting[root] = False
        while queue:
            at = queue.pop()
            terms = term[starts[at] : starts[at] + sizes[at]]
            length = counts[terms]
            ends = np.cumsum(length)
            where = np.arange(ends[-1]) + np.repeat(first[terms] - (ends - length), length)
            common = np.bincount(holders[where], minlength=len(keys))
            linked = np.flatnonzero(waiting & (100 * common >= SIMILAR * (sizes + sizes[at] - common)))
            waiting[linked] = False
            src += [keys[at]] * len(linked)
            dst += keys[linked].tolist()
            queue += linked.tolist()
    return pa.table({"src": pa.array(src, pa.int64()), "dst": pa.array(dst, pa.int64())})
