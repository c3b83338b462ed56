"""How far the sources of each language differ in the words they use.

Text is joined in late: only fixed-width digests of terms are counted and shuffled. Texts are then read once more to
name the terms that are kept. The smallest and the largest text of a digest show whether two terms share it; such a
digest is split and counted again by its texts.

All figures are integers. A group (a source within a language) gives each kept term the probability
p = 1 + floor(UNIT * (count + SMOOTHING) / (all counts + SMOOTHING * terms)).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightledger.llm.words import hash_runs, mix, slices
from nightledger.session import cut_lineage, with_known_size

UNIT = 1_000_000_000
SMOOTHING = 5

#: Bytes of terms: ASCII letters, of which A-Z count as a-z, and everything beyond ASCII.
_IN_TERM = np.array([chr(b).isalpha() or b > 127 for b in range(128)] + [True] * 128)
_LETTERS = mix(np.arange(1, 513, dtype=np.uint64) * np.uint64(0x9FB21C651E98DF25)).reshape(2, 256)
_LETTERS[:, ord("A") : ord("Z") + 1] = _LETTERS[:, ord("a") : ord("z") + 1]


def _totals(keys: list[np.ndarray], *values: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """One row of each distinct combination of keys, and its sums of the values."""
    if not len(keys[0]):
        return np.empty(0, np.int64), list(values)
    order = np.lexsort(keys)
    changes = np.any([key[order][1:] != key[order][:-1] for key in keys], axis=0)
    starts = np.flatnonzero(np.concatenate([[True], changes]))
    return order[starts], [np.add.reduceat(value[order], starts) for value in values]


def _count(digest_bits: int, by_group: bool = True, name_terms: bool = False):
    """Arrow function from (lang, source, text) to how often and in how many texts each group uses a digest.

    Without `by_group`, all texts count as one group. With `name_terms`, terms that share a digest are told apart and named.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes: dict[tuple[str, str], int] = {}
            labels = zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), strict=True)
            groups = np.array([codes.setdefault(label if by_group else ("", ""), len(codes)) for label in labels])
            found = []
            for first, part in slices(batch["text"]):
                edges = np.frombuffer(part.buffers()[1], np.int64)[part.offset : part.offset + len(part) + 1]
                data = np.frombuffer(part.buffers()[2] or b"", np.uint8)[edges[0] : edges[-1]]
                edges = edges - edges[0]
                inside = _IN_TERM[data]
                # A term starts where the byte before is no part of one or belongs to another text; it stops likewise.
                breaks = np.ones(len(data) + 1, bool)
                breaks[1:-1] = ~(inside[1:] & inside[:-1])
                breaks[edges] = True
                starts, stops = np.flatnonzero(breaks[:-1] & inside), np.flatnonzero(breaks[1:] & inside) + 1
                digest, check = (hash_runs(letters[data], starts, stops) for letters in _LETTERS)
                digest, text = digest >> np.uint64(64 - digest_bits), np.searchsorted(edges, starts, side="right")
                check = check if name_terms else np.zeros_like(digest)
                row, [times] = _totals([check, digest, text], np.ones(len(starts), np.int64))
                group = groups[first + text[row] - 1]
                place, [times, texts] = _totals([check[row], digest[row], group], times, np.ones(len(row), np.int64))
                row = row[place]
                names = [bytes(data[a:b]).lower().decode() for a, b in zip(starts[row], stops[row], strict=True)] if name_terms else []
                found.append((check[row], digest[row], group[place], times, texts, np.array(names, object)))
            if not found:
                continue
            check, digest, group, times, texts, names = map(np.concatenate, zip(*found, strict=True))
            row, [times, texts] = _totals([check, digest, group], times, texts)
            group, named = pa.array(group[row]), pa.array(names[row] if name_terms else [None] * len(row), pa.string())
            lang, source = (pa.array([g[i] for g in codes], pa.string()).take(group) for i in (0, 1))
            columns = [lang, source, pa.array(digest[row].view(np.int64)), named, pa.array(times), pa.array(texts)]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "digest", "term", "times", "texts"])

    return count


_COUNTS = "lang string, source string, digest long, term string, times long, texts long"


def _kept(counts: DataFrame, least_texts: int) -> DataFrame:
    """Counts by group of the terms that enough texts of the language have."""
    sums = [F.sum("times").alias("times"), F.sum("texts").alias("texts")]
    by_group = cut_lineage(counts.groupBy("lang", "source", "digest", "term").agg(*sums))
    common = by_group.groupBy("lang", "digest", "term").agg(F.sum("times").alias("lang_times"), F.sum("texts").alias("t")).where(F.col("t") >= least_texts)
    same = [F.col(f"g.{c}").eqNullSafe(F.col(f"c.{c}")) for c in ("lang", "digest", "term")]
    return by_group.alias("g").join(with_known_size(common).alias("c"), same).select("g.lang", "source", "g.digest", "g.term", "times", "lang_times")


def kept_terms(docs: DataFrame, least_texts: int, digest_bits: int = 64) -> tuple[DataFrame, DataFrame]:
    """The kept terms by group (lang, source, digest, term, times, lang_times), and names (digest, name).

    `docs` has the columns lang, source and text without nulls. Column term is null except for terms that share a digest.
    """
    kept = cut_lineage(_kept(docs.mapInArrow(_count(digest_bits), _COUNTS), least_texts))
    digests = with_known_size(kept.select("digest").distinct())
    named = docs.mapInArrow(_count(digest_bits, by_group=False, name_terms=True), _COUNTS).join(digests, "digest", "left_semi")
    names = cut_lineage(named.groupBy("digest").agg(F.min("term").alias("name"), F.max("term").alias("last")))
    shared = with_known_size(names.where("name <> last").select("digest"))
    if not shared.isEmpty():
        counts = docs.mapInArrow(_count(digest_bits, name_terms=True), _COUNTS).join(shared, "digest", "left_semi")
        split = _kept(counts, least_texts)
        kept = cut_lineage(kept.join(shared, "digest", "left_anti").select(split.columns).union(split))
    return kept, names.select("digest", "name")


def _probability(times: Column, total: Column, terms: Column) -> Column:
    wide = (times + SMOOTHING).cast("decimal(19,0)") * F.lit(UNIT).cast("decimal(10,0)")
    return 1 + F.call_function("div", wide, (total + SMOOTHING * terms).cast("decimal(19,0)"))


def source_divergence(docs: DataFrame, least_texts: int = 30, most_terms: int = 50, digest_bits: int = 64) -> DataFrame:
    """(lang, source, part, item, value, rank) for each group of `docs`, which has the columns lang, source and text.

    Part 'pair' has a row for each other source of the language: the difference of p summed over the kept terms. Part
    'term' has the terms that the source uses more than its language does, by the excess of p, up to rank `most_terms`;
    equal values rank by item. Kept terms are those in `least_texts` texts of the language. Nulls count as ''.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    kept, names = kept_terms(docs, least_texts, digest_bits)
    every = docs.select("lang", "source").distinct()
    terms = kept.groupBy("lang").agg(F.count_distinct("digest", F.coalesce("term", F.lit(""))).alias("terms"))
    totals = every.join(kept.groupBy("lang", "source").agg(F.sum("times").alias("total")), ["lang", "source"], "left").join(terms, "lang", "left")
    groups = cut_lineage(totals.select("lang", "source", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("total", "terms")]))
    ranked = _pairs(kept, groups).unionByName(_telling_terms(kept, groups, names, most_terms))
    return ranked.select("lang", "source", "part", "item", "value", "rank")


def _pairs(kept: DataFrame, groups: DataFrame) -> DataFrame:
    # As many entries as the language has sources, each of which has a row with every other in the result.
    sources = groups.groupBy("lang", "terms").agg(F.sort_array(F.collect_list(F.struct("source", "total"))).alias("sources"))
    sources = with_known_size(sources)
    counts = F.map_from_entries(F.collect_list(F.struct("source", "times"))).alias("counts")
    by_term = kept.groupBy("lang", "digest", "term").agg(counts).join(sources, "lang")
    p = F.transform("sources", lambda s: _probability(F.coalesce(F.try_element_at("counts", s["source"]), F.lit(0)), s["total"], F.col("terms")))
    one = by_term.select("lang", p.alias("p")).select("lang", "p", F.posexplode("p").alias("i", "p_i"))
    two = one.select("lang", "i", "p_i", F.posexplode("p").alias("j", "p_j")).where("i < j")
    apart = two.groupBy("lang", "i", "j").agg(F.sum(F.abs(F.col("p_i") - F.col("p_j"))).alias("value"))
    listed = sources.select("lang", "sources", F.posexplode("sources.source").alias("a", "source"))
    listed = listed.select("lang", "a", "source", F.posexplode("sources.source").alias("b", "item")).where("a <> b")
    both = listed.withColumn("i", F.least("a", "b")).withColumn("j", F.greatest("a", "b")).join(apart, ["lang", "i", "j"], "left")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    found = both.select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
    return found.withColumn("rank", F.row_number().over(order))


def _telling_terms(kept: DataFrame, groups: DataFrame, names: DataFrame, most_terms: int) -> DataFrame:
    whole = groups.groupBy("lang").agg(F.sum("total").alias("lang_total"))
    placed = kept.join(groups, ["lang", "source"]).join(whole, "lang")
    p, q = (_probability(F.col(a), F.col(b), F.col("terms")) for a, b in (("times", "total"), ("lang_times", "lang_total")))
    over = placed.withColumn("value", p - q).where("value > 0")
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    # Ties at the last rank stay until the names order them.
    top = over.withColumn("place", F.rank().over(by_value)).where(F.col("place") <= most_terms)
    named = top.join(names, "digest").withColumn("item", F.coalesce("term", "name"))
    ranked = named.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")))
    return ranked.where(F.col("rank") <= most_terms).select("lang", "source", F.lit("term").alias("part"), "item", "value", "rank")
