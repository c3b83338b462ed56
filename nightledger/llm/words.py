"""Words and shingles of many texts at once, as 64-bit hashes.

A word is a run of characters other than space and the controls from tab to carriage return; A-Z count as a-z.
Separators are single bytes in UTF-8, so texts are hashed as flat byte arrays with numpy, without a Python
object per word. All functions are deterministic across processes, which lets Spark tasks agree on hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
#: Texts are hashed in slices of about this many bytes, which bounds the working arrays; one longer text is one slice.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_PLACE = np.array([pow(0xD1342543DE82EF95, k + 1, 1 << 64) for k in range(SHINGLE_WORDS)], np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finishing steps of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_GAP = np.zeros(256, bool)
_GAP[[0x20, *range(0x09, 0x0E)]] = True
_LETTER = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_LETTER[ord("A") : ord("Z") + 1] = _LETTER[ord("a") : ord("z") + 1]
_LETTER[_GAP] = 0

_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _power_table(base: int, size: int) -> np.ndarray:
    """base ** 0, 1, 2 ... modulo 2 ** 64, kept for the next slice."""
    if len(_powers[base]) < size:
        table = np.full(max(size, 2 * SLICE_BYTES), base, np.uint64)
        table[0] = 1
        _powers[base] = np.cumprod(table)
    return _powers[base][:size]


def hash_runs(letters: np.ndarray, starts: np.ndarray | slice, stops: np.ndarray | slice) -> np.ndarray:
    """Hash each run of 64-bit letter values, from its start to before its stop; equal runs agree wherever they are."""
    size = len(letters) + 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(letters * _power_table(_BASE, size)[:-1])])
    return mix((sums[stops] - sums[starts]) * _power_table(_INVERSE, size)[starts])


class Words(NamedTuple):
    """Hashes of all words, text after text; text i has the words bounds[i] to bounds[i + 1]."""

    hashes: np.ndarray
    bounds: np.ndarray
    #: One array of hashes for each prefix length asked for; a shorter word is its own prefix.
    prefixes: list[np.ndarray]
    #: Where each word starts, in bytes from the start of its text.
    starts: np.ndarray


def slices(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Split a column into (first row, part) of about SLICE_BYTES each; null counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + SLICE_BYTES, side="right")))
        yield start, texts.slice(start, stop - start)
        start = stop


def hash_words(texts: pa.Array, prefix_bytes: tuple[int, ...] = ()) -> Words:
    """Hash every word of a large_string column without nulls."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    size = int(offsets[-1] - offsets[0])
    if not size:
        none = np.empty(0, np.uint64)
        return Words(none, np.zeros(len(texts) + 1, np.int64), [none for _ in prefix_bytes], np.empty(0, np.int64))
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    edges = offsets - offsets[0]
    gap = _GAP[data]
    first = ~gap
    first[1:] &= _after_break(gap, edges)
    starts = np.flatnonzero(first)
    bounds = np.searchsorted(starts, edges)
    if not len(starts):
        none = np.empty(0, np.uint64)
        return Words(none, bounds, [none for _ in prefix_bytes], starts)
    letters = _LETTER[data] * _power_table(_BASE, size)
    back = _power_table(_INVERSE, size)[starts]
    hashes = mix(np.add.reduceat(letters, starts) * back)
    prefixes = []
    if prefix_bytes:
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(letters)])
        following = np.append(starts[1:], size)
        for length in prefix_bytes:
            prefixes.append(mix((sums[np.minimum(starts + length, following)] - sums[starts]) * back))
    return Words(hashes, bounds, prefixes, starts - np.repeat(edges[:-1], np.diff(bounds)))


def _after_break(gap: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Whether each byte but the first follows a separator or begins a text."""
    follows = gap[:-1].copy()
    inner = edges[(edges > 0) & (edges < len(gap))]
    follows[inner - 1] = True
    return follows


def hash_shingles(words: Words) -> list[np.ndarray]:
    """The distinct shingles of each text, sorted.

    A text of fewer than SHINGLE_WORDS words has its whole sequence as one shingle; a text without words has none.
    """
    count = len(words.hashes)
    flat = np.zeros(count, np.uint64)
    length = np.diff(words.bounds)
    ends = np.repeat(words.bounds[1:], length)
    at = np.arange(count)
    for k, place in enumerate(_PLACE):
        size = max(0, count - k)
        there = at[:size] + k < ends[:size]
        flat[:size] += np.where(there, words.hashes[k:] * place, np.uint64(0))
    flat = mix(flat)
    stops = words.bounds[:-1] + np.where(length < SHINGLE_WORDS, np.minimum(length, 1), length - SHINGLE_WORDS + 1)
    return [np.unique(flat[a:b]) for a, b in zip(words.bounds[:-1].tolist(), stops.tolist(), strict=True)]
