"""Dropping the documents whose text was rejected.

A verdict depends on the text alone, so rows are told apart by a digest of it. Null and repeated ids then neither save a
rejected row nor cost a clean one, and copies of a text share its verdict.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.session import with_known_size


def _digest(text: Column) -> Column:
    """128 bits of SHA-256: enough to tell texts apart, and short, so more rejections fit into a broadcast."""
    return F.substring(F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256)), 1, 16)


def texts_by_digest(docs: DataFrame, text_col: str) -> DataFrame:
    """(digest, text) of each row; a null text has the digest of an empty one."""
    return docs.select(_digest(docs[text_col]).alias("digest"), docs[text_col].alias("text"))


def without_texts(docs: DataFrame, rejected: DataFrame, text_col: str) -> DataFrame:
    """The rows of `docs` whose text has no digest in `rejected`."""
    listed = with_known_size(rejected.select("digest").distinct())
    return docs.join(listed, _digest(docs[text_col]) == listed["digest"], "left_anti")
