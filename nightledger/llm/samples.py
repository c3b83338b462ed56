"""Labelled rows for training, as a bounded sample that reruns repeat."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows_per_class: int, id_col: str = "doc_id") -> DataFrame:
    """(id, text, label): documents of up to `rows_per_class` labelled ids for each of the labels 0 and 1.

    Ids are drawn by hash. An id with several labels counts as 1 if any is 1; other labels and nulls are left out.
    """
    known = labels.where(F.col(label).isin(0, 1)).groupBy(id_col).agg(F.max(label).cast("int").alias("label"))
    order = F.xxhash64(id_col)
    drawn = [known.where(F.col("label") == value).orderBy(order, id_col).limit(rows_per_class) for value in (0, 1)]
    # At most 2 * rows_per_class ids, so every task can hold them.
    return docs.select(id_col, "text").join(F.broadcast(drawn[0].union(drawn[1])), id_col)


def held_out(modulus: int, remainder: int, id_col: str = "doc_id"):
    """Whether the CRC-32 of the id as text has this remainder; such rows take no part in training."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % modulus == remainder, F.lit(False))
