"""Exact duplicate texts by counting quotient filters.

Every task builds a counting quotient filter over the 64-bit fingerprints of its rows: the high bits of a
fingerprint (the quotient) name a run, the rest (the remainder) is kept sorted in that run with a count. Runs of
the same quotient merge without loss by merging their sorted remainders and adding counts, whatever tasks they come
from, and a text copied a million times is one entry per task. Only fingerprints counted more than once go on to
verification, where all bytes of a text decide, through their SHA-256 digest, so no text is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.session import cut_lineage, with_known_size

#: Fingerprints that a merged run holds on average.
RUN_LENGTH = 4096
RUNS = "quotient long, remainders array<long>, counts array<long>"


def exact_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of `docs`: id, keep_id, group_size, kept and text_sha256.

    Texts are equal when all bytes are; null counts as empty. The largest id of a group stays. A null id ranks
    below all others. Rows that repeat both id and text are all marked kept if that id stays.
    """
    text = F.coalesce(text_col, F.lit(""))
    hashed = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("fingerprint"), F.unhex(F.sha2(text, 256)).alias("digest"))
    hashed = cut_lineage(hashed)
    suspects = hashed.join(repeated_fingerprints(hashed), "fingerprint", "left_semi")
    groups = suspects.groupBy("digest").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size")).where("group_size > 1")
    found = hashed.join(groups, "digest", "left")
    keep_id = F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return found.select(
        F.col("id").alias(id_col),
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.col("id").eqNullSafe(keep_id).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of `docs` that stay: one for each distinct text, with the largest id."""
    copies = exact_duplicate_groups(docs, id_col, text_col).where("group_size > 1")
    pairs = copies.groupBy(F.col(id_col).alias("id"), F.col("text_sha256").alias("digest")).agg(F.first("kept").alias("kept"), F.count("*").alias("times"))
    # Ids spread evenly where one text may have most rows, and with a short list no text is shuffled.
    pairs = with_known_size(pairs.where("not kept or times > 1"))
    digest = F.sha2(F.coalesce(docs[text_col], F.lit("")), 256)
    listed = docs[id_col].eqNullSafe(pairs["id"]) & (digest == pairs["digest"])
    # A repeated row can't be told from its twin, so one of them is taken.
    twins = docs.join(pairs.where("kept"), listed, "left_semi")
    single = twins.select(F.struct(*docs.columns).alias("row"), F.col(id_col).alias("id"), digest.alias("digest")).dropDuplicates(["id", "digest"])
    return docs.join(pairs, listed, "left_anti").unionByName(single.select("row.*"))


def repeated_fingerprints(hashed: DataFrame) -> DataFrame:
    """(fingerprint, count) of the fingerprints that occur more than once in column fingerprint."""
    bits = max(1, int(hashed.count() / RUN_LENGTH).bit_length())

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = [batch["fingerprint"].to_numpy() for batch in batches]
        if values:
            unique, counts = np.unique(np.concatenate(values).view(np.uint64), return_counts=True)
            yield _runs(unique, counts, bits)

    def merge(runs: pa.Table) -> pa.Table:
        remainders = runs["remainders"].combine_chunks().flatten().to_numpy().view(np.uint64)
        counts = runs["counts"].combine_chunks().flatten().to_numpy()
        unique, place = np.unique(remainders, return_inverse=True)
        total = np.bincount(place, counts).astype(np.int64)
        quotient = np.uint64(runs["quotient"][0].as_py()) << np.uint64(64 - bits)
        several = total > 1
        return pa.table({"fingerprint": (unique[several] | quotient).view(np.int64), "count": total[several]})

    filters = hashed.select("fingerprint").mapInArrow(build, RUNS)
    return filters.groupBy("quotient").applyInArrow(merge, "fingerprint long, count long")


def _runs(unique: np.ndarray, counts: np.ndarray, bits: int) -> pa.RecordBatch:
    """Cut sorted fingerprints into one run of remainders for each quotient."""
    quotients, starts = np.unique(unique >> np.uint64(64 - bits), return_index=True)
    offsets = pa.array(np.append(starts, len(unique)), pa.int32())
    remainders = unique & np.uint64((1 << (64 - bits)) - 1)
    columns = [
        pa.array(quotients.view(np.int64)),
        pa.ListArray.from_arrays(offsets, pa.array(remainders.view(np.int64))),
        pa.ListArray.from_arrays(offsets, pa.array(counts.astype(np.int64))),
    ]
    return pa.RecordBatch.from_arrays(columns, ["quotient", "remainders", "counts"])
