"""Exact token counts of every prefix of a text.

The tokenizer drops white space and never joins words across it, so the count of a prefix is the count of the
prefix one word shorter plus the count of the new word. Each distinct word is encoded once per task (while its
place in the cache lasts), and the running sums are stored with the text. Questions about truncation and budgets
are then lookups in that array, with no tokenizer at hand.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Distinct words that a task remembers; beyond that it starts afresh.
CACHED_WORDS = 500_000


class _WordCounts(dict):
    """Tokens of a word, encoded when first asked for."""

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.encode = Tokenizer.from_file(tokenizer_file).encode

    def __missing__(self, word: str) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = count = len(self.encode(word, add_special_tokens=False).ids)
        return count


def prefix_token_counts(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of `docs`: id, n_bytes (UTF-8) and prefix_tokens.

    prefix_tokens[k] is the exact number of tokens of the first k words (runs without blanks, tabs and line ends),
    from 0 for the empty prefix to the whole text. Null text counts as empty. The tokenizer is a file of the
    tokenizers library whose words never cross white space, readable at that path by every executor.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _WordCounts(tokenizer_file)
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                sums = [_running_counts(text, tokens) for text in part["text"].to_pylist()]
                offsets = pa.array(np.cumsum([0, *map(len, sums)]), pa.int32())
                lists = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(sums)))
                yield pa.RecordBatch.from_arrays([part["id"], part["n_bytes"], lists], ["id", "n_bytes", "prefix_tokens"])

    text = F.coalesce(text_col, F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    counted = rows.mapInArrow(count, f"id {rows.schema['id'].dataType.simpleString()}, n_bytes long, prefix_tokens array<int>")
    return counted.withColumnRenamed("id", id_col)


def _running_counts(text: str, tokens: _WordCounts) -> np.ndarray:
    words = [word for word in text.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ") if word]
    counts = np.fromiter(map(tokens.__getitem__, words), np.int32, len(words))
    return np.concatenate([np.zeros(1, np.int32), np.cumsum(counts, dtype=np.int32)])


def total_tokens(prefix_tokens: str = "prefix_tokens") -> Column:
    """Tokens of the whole text."""
    return F.element_at(prefix_tokens, -1).cast("long")


def words_within(budget: int, prefix_tokens: str = "prefix_tokens") -> Column:
    """How many leading words fit in `budget` tokens."""
    return F.size(F.filter(prefix_tokens, lambda n: n <= budget)) - 1
