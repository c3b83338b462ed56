"""Find benchmark passages in documents by SimHash windows.

Each benchmark item sets a window size: the largest power of two up to half its words. The windows of that size
in the item and at every word of every document get a 64-bit SimHash, whose bits are majority votes of the words.
Two fingerprints within RADIUS bits of each other agree in at least one of RADIUS + 1 blocks, so lookups by block
find all of them. For each find, the passage of the item's length around the window is compared with the item by
exact weighted shingles, which decides alone.

Benchmark items go to the tasks in blocks of bounded size, each searched against all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.llm.rejection import texts_by_digest, without_texts
from nightledger.llm.words import SHINGLE_WORDS, hash_words, slices

RADIUS = 3
BLOCK_BITS = 64 // (RADIUS + 1)
SIMILAR = 0.75
MAX_WINDOW = 128
#: Bytes of benchmark text sent to the tasks at once; an index takes about ten times as much.
BYTES_AT_ONCE = 8 << 20
#: Pairs of windows compared at once, which bounds the working arrays for texts that repeat themselves.
PAIRS_AT_ONCE = 1 << 20

#: The eight bits of a byte as eight byte-wide counters in one 64-bit value.
_COUNTERS = np.array([sum((byte >> k & 1) << (8 * k) for k in range(8)) for byte in range(256)], np.uint64)
_ONES = np.uint64(0x0101010101010101)


class _Index(NamedTuple):
    """Windows of one size over all items, findable by each block of their fingerprints."""

    prints: np.ndarray
    item: np.ndarray
    offset: np.ndarray
    #: For each block: window numbers sorted by the block's value, and where each value starts.
    blocks: list[tuple[np.ndarray, np.ndarray]]


def contaminated_documents(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """(id, item, similarity, first_word): one row for each document row and benchmark item found in it.

    `similarity` is the weighted Jaccard similarity of the passage and the item, at least 0.75: shingles of five
    words, weighted by how often they occur. first_word is the position of the best passage. Items without words
    and null texts are never found; a repeated item is reported for each of its rows with a different id.
    """
    items = benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")).where("text is not null").distinct()
    parts = -(-(items.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0) // BYTES_AT_ONCE)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, item {items.schema['item'].dataType.simpleString()}, similarity double, first_word long"
    found = [rows.mapInArrow(_search(items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).toArrow(), items.schema["item"].dataType), schema) for part in range(parts)]
    none = rows.sparkSession.createDataFrame([], schema)
    return reduce(DataFrame.union, found, none).select(F.col("id").alias(id_col), F.col("item").alias(item_col), "similarity", "first_word")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of `docs` whose text has no benchmark passage, whatever their id."""
    return without_texts(docs, contaminated_documents(texts_by_digest(docs, text_col), benchmark, "digest", "text"), text_col)


def window_prints(hashes: np.ndarray, sizes: list[int]) -> dict[int, np.ndarray]:
    """SimHash of the `size` words from each position on, for each size (powers of two up to MAX_WINDOW)."""
    counters = [_COUNTERS[(hashes >> np.uint64(8 * k)).astype(np.uint8)] for k in range(8)]
    prints, size = {}, 1
    while size <= max(sizes) and len(counters[0]):
        if size in sizes:
            # A counter of more than half the words sets the top bit of its byte, which is then gathered into one byte.
            push = np.uint64(127 - size // 2) * _ONES
            votes = [(((c + push) >> np.uint64(7)) & _ONES) * np.uint64(0x0102040810204080) >> np.uint64(56) for c in counters]
            prints[size] = reduce(np.bitwise_or, (v << np.uint64(8 * k) for k, v in enumerate(votes)))
        counters = [c[:-size] + c[size:] for c in counters]
        size *= 2
    return prints | {size: np.empty(0, np.uint64) for size in sizes if size not in prints}


def _window_size(words: int) -> int:
    return min(MAX_WINDOW, 1 << max(0, (max(words, 2) // 2).bit_length() - 1))


def _search(table: pa.Table, item_type):
    items, ids = [], []
    for start, part in slices(table["text"].combine_chunks()):
        words = hash_words(part)
        for i in range(len(part)):
            if words.bounds[i + 1] > words.bounds[i]:
                items.append(words.hashes[words.bounds[i] : words.bounds[i + 1]])
                ids.append(table["item"][start + i].as_py())
    sizes = sorted({_window_size(len(item)) for item in items})
    indexes = {size: _index(items, size) for size in sizes}
    bags = [_bag(item) for item in items]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, part in slices(batch["text"]):
                words, rows = hash_words(part), []
                prints = window_prints(words.hashes, sizes) if sizes else {}
                for at, item in _candidates(prints, indexes):
                    doc = int(np.searchsorted(words.bounds, at[1], side="right")) - 1
                    first = max(int(at[0]), int(words.bounds[doc]))
                    passage = words.hashes[first : min(int(at[0]) + len(items[item]), int(words.bounds[doc + 1]))]
                    rows.append((doc, item, _similarity(_bag(passage), bags[item]), first - int(words.bounds[doc])))
                best: dict[tuple[int, int], tuple[float, int]] = {}
                for doc, item, similarity, first in rows:
                    if similarity >= SIMILAR:
                        best[doc, item] = max(best.get((doc, item), (0.0, 0)), (similarity, -first))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["id"].take(pa.array([start + doc for doc, _ in best], pa.int64())),
                        pa.array([ids[item] for _, item in best], table.schema.field("item").type),
                        pa.array([s for s, _ in best.values()], pa.float64()),
                        pa.array([-first for _, first in best.values()], pa.int64()),
                    ],
                    ["id", "item", "similarity", "first_word"],
                )

    return search


def _index(items: list[np.ndarray], size: int) -> _Index:
    prints, owners, offsets = [], [], []
    for number, item in enumerate(items):
        if _window_size(len(item)) == size:
            found = window_prints(item, [size])[size]
            # Between edits a copy may keep a single whole window, so each one counts.
            prints.append(found)
            owners.append(np.full(len(found), number, np.int32))
            offsets.append(np.arange(len(found), dtype=np.int32))
    joined = np.concatenate(prints)
    blocks = []
    for k in range(RADIUS + 1):
        value = (joined >> np.uint64(BLOCK_BITS * k)).astype(np.uint16)
        blocks.append((np.argsort(value, kind="stable").astype(np.int32), np.concatenate([[0], np.cumsum(np.bincount(value, minlength=1 << BLOCK_BITS))])))
    return _Index(joined, np.concatenate(owners), np.concatenate(offsets), blocks)


def _candidates(prints: dict[int, np.ndarray], indexes: dict[int, _Index]) -> Iterator[tuple[tuple[int, int], int]]:
    """((where the item would start, a word inside the window), item) of all windows within RADIUS, each start once."""
    for size, index in indexes.items():
        seen = []
        for k, (order, starts) in enumerate(index.blocks):
            value = (prints[size] >> np.uint64(BLOCK_BITS * k)).astype(np.uint16)
            length = (starts[1:] - starts[:-1])[value]
            found = np.flatnonzero(length)
            total = np.cumsum(length[found])
            cuts = np.searchsorted(total, np.arange(PAIRS_AT_ONCE, total[-1], PAIRS_AT_ONCE)) if len(found) else []
            for at in np.split(found, cuts):
                if not len(at):
                    continue
                ends = np.cumsum(length[at])
                window = order[np.arange(ends[-1]) + np.repeat(starts[value[at]] - (ends - length[at]), length[at])]
                at = np.repeat(at, length[at])
                near = np.bitwise_count(prints[size][at] ^ index.prints[window]) <= RADIUS
                at, window = at[near], window[near]
                seen.append(_each_start_once(np.stack([at - index.offset[window], at, index.item[window]], axis=1)))
        if seen:
            yield from (((int(a), int(b)), int(c)) for a, b, c in _each_start_once(np.concatenate(seen)))


def _each_start_once(rows: np.ndarray) -> np.ndarray:
    """One of the rows (start, word, item) for each start and item."""
    return rows[np.unique((rows[:, 0] << 32) + rows[:, 2], return_index=True)[1]]


def _bag(words: np.ndarray) -> dict[bytes, int]:
    """Shingles with how often they occur; fewer words than a shingle has are one shingle."""
    counts: dict[bytes, int] = {}
    for i in range(max(1, len(words) - SHINGLE_WORDS + 1)):
        key = words[i : i + SHINGLE_WORDS].tobytes()
        counts[key] = counts.get(key, 0) + 1
    return counts


def _similarity(a: dict[bytes, int], b: dict[bytes, int]) -> float:
    common = sum(min(n, b[key]) for key, n in a.items() if key in b)
    return common / (sum(a.values()) + sum(b.values()) - common)
