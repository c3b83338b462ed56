"""Mix sources to target weights by pivotal dependent rounding.

A source whose target is 1.4 times its size needs every document once and 0.4 of a second copy each. Pivotal
rounding settles these fractions without drifting from the target: two documents meet, words of copy mass move
from one to the other at random until one of them holds a whole copy or none, and the other goes on with the rest.
The odds keep each document's expected share as it was, and the sum of words never changes.

Documents meet in small buckets, whose leftovers meet in the next round, and so on as a reduction tree: no task
holds more than a bucket, however large the source. One document per source is left in the end; the mix takes the
words of it that are still due, as the start of one more copy.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightledger.session import cut_lineage

#: Documents that meet in one bucket of the reduction tree, on average.
BUCKET = 64
WORD = r"[^\x20\x09-\x0D]+"


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...],
    max_repeats: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """One row per row of `docs`: id, source, size, source_size, target, taken and doc_key.

    `size` counts words; null text has none. Sources in the order of their code points, null last, get the weights
    in turn, repeating, and share the size of the corpus by them. No target exceeds `max_repeats` times the size of
    its source; the rest is shared again by weight. `taken` is how many words the mix takes from the document,
    repeats counted. Draws depend on id and text alone, so reruns agree. doc_key hashes the two.
    """
    text = F.coalesce(text_col, F.lit(""))
    sized = cut_lineage(
        docs.select(
            F.col(id_col).alias("id"),
            F.col(source_col).alias("source"),
            F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"),
            F.xxhash64(id_col, text).alias("doc_key"),
        )
    )
    targets = cut_lineage(source_targets(sized, weights, max_repeats))
    rows = sized.join(targets, sized["source"].eqNullSafe(targets["name"])).drop("name")
    copies = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = rows.withColumn("whole", F.floor(copies)).withColumn("mass", (copies - F.floor(copies)) * F.col("size"))
    settled = _round_fractions(rows.where("mass > 0"), targets).unionByName(rows.where("mass <= 0").withColumn("extra", F.lit(0).cast("long")), allowMissingColumns=True)
    taken = (F.col("whole") * F.col("size") + F.col("extra")).cast("long")
    return settled.select(F.col("id").alias(id_col), F.col("source").alias(source_col), "size", "source_size", "target", taken.alias("taken"), "doc_key")


def mixed_documents(docs: DataFrame, weights: tuple[float, ...], max_repeats: int = 3, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """`docs` as the mixture takes them: a row for each copy, with columns copy (from 1) and words_taken.

    words_taken is the size of the document, but for the one document per source whose last copy is cut short.
    Documents that the mixture leaves out, and texts without words, have no row. Rows that repeat id and text share
    one decision, the largest. Columns of `docs` that are called copy or words_taken are replaced.
    """
    taken = mix_sources(docs, weights, max_repeats, id_col, text_col, source_col).where("taken > 0")
    decisions = taken.groupBy("doc_key").agg(F.max("taken").alias("taken"), F.max("size").alias("size"))
    # Documents may have columns of any name, so they travel as one.
    others = [c for c in docs.columns if c not in ("copy", "words_taken")]
    keyed = docs.select(F.struct(*others).alias("row"), F.xxhash64(id_col, F.coalesce(text_col, F.lit(""))).alias("doc_key"))
    copies = F.explode(F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int"))).alias("copy")
    words = F.least("size", F.col("taken") - (F.col("copy") - 1) * F.col("size")).alias("words_taken")
    return keyed.join(decisions, "doc_key").select("row", "taken", "size", copies).select("row.*", "copy", words)


def source_targets(sized: DataFrame, weights: tuple[float, ...], max_repeats: int) -> DataFrame:
    """(name, source_size, documents, target) of each source; `sized` has source and size."""
    sources = sized.groupBy(F.col("source").alias("name")).agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    # One row per source from here on, so single-task windows are fine.
    place = F.row_number().over(Window.orderBy(F.col("name").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (place % len(weights) + 1).cast("int"))
    cap = (max_repeats * F.col("source_size")).cast("double")
    weighed = sources.withColumn("weight", weight).withColumn("cap", cap)
    # Sources reach their caps in the order of cap / weight. `level` is the target per weight if all before are capped.
    before = Window.orderBy(F.col("cap") / F.col("weight"), F.col("name").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    capped = F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    passed = F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = (F.sum("source_size").over(everything) - capped) / (F.sum("weight").over(everything) - passed)
    levels = weighed.withColumn("level", level)
    open_level = F.max(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))).over(everything)
    return levels.withColumn("open", open_level).select("name", "source_size", "documents", F.least("cap", F.col("open") * F.col("weight")).alias("target"))


def _round_fractions(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """Settle `mass`, the words due to each document beyond whole copies, as the column extra."""
    kept = ["id", "doc_key", "size", "whole"]
    of_source = ["source", "source_size", "target"]
    going = rows.select(*of_source, "documents", F.struct(*kept, "mass").alias("doc"))
    most = targets.agg(F.max("documents")).first()[0] or 0
    done, level, width = [], 0, 1
    while True:
        width *= BUCKET
        buckets = F.ceil(F.col("documents") / width)
        bucket = F.pmod(F.xxhash64("doc.doc_key", F.lit(level)), buckets)
        met = going.groupBy(*of_source, "documents", bucket.alias("bucket")).agg(F.sort_array(F.collect_list("doc")).alias("docs"))
        folded = cut_lineage(met.withColumn("fold", _settle(F.col("docs"), level)).drop("docs"))
        out = folded.select(*of_source, F.explode("fold.done").alias("doc"))
        done.append(out.select(*of_source, *[F.col(f"doc.{c}").alias(c) for c in kept], F.col("doc.mass").cast("long").alias("extra")))
        going = folded.select(*of_source, "documents", F.col("fold.left").alias("doc"))
        if width >= most:
            break
        level += 1
    rest = going.select(*of_source, *[F.col(f"doc.{c}").alias(c) for c in kept], F.round("doc.mass").cast("long").alias("extra"))
    return reduce(DataFrame.unionByName, [*done, rest])


def _settle(docs: Column, level: int) -> Column:
    """Fold a bucket: `left` is the one document with mass still open, `done` the others with all or none of a copy."""
    none = F.slice(docs, 1, 0)
    return F.aggregate(F.slice(docs, F.lit(2), F.size(docs)), F.struct(docs[0].alias("left"), none.alias("done")), lambda s, b: _meet(s, b, level))


def _meet(state: Column, b: Column, level: int) -> Column:
    a = state["left"]
    a_gains, b_gains = F.least(a["size"] - a["mass"], b["mass"]), F.least(a["mass"], b["size"] - b["mass"])
    draw = F.pmod(F.xxhash64(a["doc_key"], b["doc_key"], F.lit(level)), F.lit(1 << 40)) / float(1 << 40)
    a_up = draw * (a_gains + b_gains) < b_gains
    a_ends = F.when(a_up, a["size"] - a["mass"] <= b["mass"]).otherwise(a["mass"] <= b["size"] - b["mass"])
    ended, other = F.when(a_ends, a).otherwise(b), F.when(a_ends, b).otherwise(a)
    final = F.when(a_ends == a_up, ended["size"]).otherwise(0).cast("double")
    rest = F.greatest(a["mass"] + b["mass"] - final, F.lit(0.0))
    return F.struct(other.withField("mass", rest).alias("left"), F.concat(state["done"], F.array(ended.withField("mass", final))).alias("done"))
