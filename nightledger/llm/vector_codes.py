"""Compress vectors to one small code for each of their parts.

Vectors become integers, so every distance is exact, and are cut into equal parts. Each part position has a codebook,
fitted by rounds of assigning all parts to their nearest entry and moving entries to the mean of their parts.

Nearest entries are found in a geometric near-neighbour access tree. A node holds a few entries as split points and
hands every other entry to its nearest split point. It stores, for each split point and each child, the range of
distances from the split point to the child's entries. A query whose distance to a split point is further outside
such a range than its best distance so far skips the whole child. Only ranges are rounded numbers: they are widened by
more than the rounding can be off, a child that could hold an equally near entry is searched, and integers decide.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.session import cut_lineage, with_known_size

#: Integers for each unit of a component.
SCALE = 4096
SPLIT_POINTS = 4
#: Relative width added to distances, far above the rounding of a square root.
SLACK = 1e-9
#: Components beyond this would overflow 64-bit distances.
LARGEST = 2.0**26


class Node(NamedTuple):
    #: Codebook indexes of the split points.
    splits: list[int]
    children: list[Node]
    #: least[i, j] and most[i, j]: range of distances from split point i to the entries of child j.
    least: np.ndarray
    most: np.ndarray


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return ((a[:, None, :] - b[None, :, :]) ** 2).sum(axis=2)


def build_tree(entries: np.ndarray, members: list[int] | None = None) -> Node:
    """The tree over some entries of a codebook, or over all."""
    members = list(range(len(entries))) if members is None else members
    splits, rest = members[:1], members[1:]
    while rest and len(splits) < SPLIT_POINTS:
        # The entry furthest from the split points so far becomes the next one.
        gaps = squared_distances(entries[rest], entries[splits]).min(axis=1)
        splits = [*splits, rest.pop(int(gaps.argmax()))]
    if not rest:
        return Node(splits, [], np.empty((len(splits), 0)), np.empty((len(splits), 0)))
    away = squared_distances(entries[splits], entries[rest])
    nearest, distance = away.argmin(axis=0), np.sqrt(away)
    groups = [np.flatnonzero(nearest == s) for s in range(len(splits)) if (nearest == s).any()]
    least = np.stack([distance[:, g].min(axis=1) for g in groups], axis=1) * (1 - SLACK)
    most = np.stack([distance[:, g].max(axis=1) for g in groups], axis=1) * (1 + SLACK)
    return Node(splits, [build_tree(entries, [rest[i] for i in g]) for g in groups], least, most)


def nearest_entries(tree: Node, entries: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest entry for each query, the lowest one of ties, and its squared distance."""
    index = np.full(len(queries), len(entries), np.int64)
    best = np.full(len(queries), np.iinfo(np.int64).max)

    def search(node: Node, rows: np.ndarray) -> None:
        away = squared_distances(queries[rows], entries[node.splits])
        for split, distance in zip(node.splits, away.T, strict=True):
            closer = (distance < best[rows]) | ((distance == best[rows]) & (split < index[rows]))
            best[rows[closer]], index[rows[closer]] = distance[closer], split
        distance = np.sqrt(away)
        low, high = distance * (1 - SLACK), distance * (1 + SLACK)
        for j, child in enumerate(node.children):
            reach = np.sqrt(best[rows])[:, None] * (1 + SLACK)
            possible = ((low - reach <= node.most[:, j]) & (high + reach >= node.least[:, j])).all(axis=1)
            if possible.any():
                search(child, rows[possible])

    if len(queries):
        search(tree, np.arange(len(queries)))
    return index, best


def _usable(vectors: DataFrame, vector_col: str) -> DataFrame:
    """Rows whose vector is not null and has only finite components."""
    finite = F.forall(vector_col, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return vectors.where(F.col(vector_col).isNotNull() & finite)


def _parts(vectors: pa.Array, parts: int) -> np.ndarray:
    """(part, row, component) as integers."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    if (lengths != lengths[0]).any() or lengths[0] % parts:
        raise ValueError(f"vectors need one common length that {parts} divides")
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if len(flat) and np.abs(flat).max() > LARGEST / SCALE:
        raise ValueError(f"components must lie within {LARGEST / SCALE}")
    whole = np.floor(flat * SCALE).astype(np.int64)
    return whole.reshape(len(vectors), parts, -1).transpose(1, 0, 2)


def fit_codebooks(
    vectors: DataFrame, id_col: str, vector_col: str, parts: int = 8, entries: int = 16, rounds: int = 6
) -> np.ndarray:
    """Codebooks as (part, entry, component), fitted on all usable vectors.

    The vectors with the smallest ids are the first entries (equal ids: by vector; null ids last), so fewer vectors
    than `entries` make a shorter codebook. An entry that no part chooses stays. Means are rounded down.
    """
    rows = _usable(vectors, vector_col).select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    first = rows.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).select("vector").toArrow()
    if not first.num_rows:
        return np.empty((parts, 0, 0), np.int64)
    books = _parts(first["vector"].combine_chunks(), parts).copy()

    for _ in range(rounds):
        trees = [build_tree(book) for book in books]

        def sums(batches: Iterator[pa.RecordBatch], books=books, trees=trees) -> Iterator[pa.RecordBatch]:
            # Sums of each entry's parts, with their number behind them.
            total = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
            for batch in batches:
                if batch.num_rows:
                    for part, values in enumerate(_parts(batch["vector"], len(books))):
                        chosen, _ = nearest_entries(trees[part], books[part], values)
                        np.add.at(total[part], chosen, np.append(values, np.ones((len(values), 1), np.int64), axis=1))
            place = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(total.ravel()[place])], ["place", "total"])

        # At most one row for each number of the codebooks comes back.
        added = rows.select("vector").mapInArrow(sums, "place long, total long").groupBy("place").agg(F.sum("total").alias("total")).toArrow()
        total = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
        total.ravel()[added["place"].to_numpy()] = added["total"].to_numpy()
        count = total[:, :, -1:]
        books = np.where(count > 0, total[:, :, :-1] // np.maximum(count, 1), books)
    return books


def codebooks_digest(books: np.ndarray) -> str:
    """SHA-256 of all numbers by part, entry and component, as decimals joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def encode_vectors(vectors: DataFrame, books: np.ndarray, vector_col: str, code_col: str = "code", error_col: str = "error") -> DataFrame:
    """The usable rows of `vectors` with two more columns instead of the vector.

    The code has two hex digits for each part, the index of its nearest entry; the error is the squared distance to
    the entries. A column that already has one of the two names is replaced.
    """
    trees = [build_tree(book) for book in books] if books.shape[1] else []
    others = [c for c in vectors.columns if c not in (vector_col, code_col, error_col)]
    digits = np.array([f"{i:02x}" for i in range(max(1, books.shape[1]))])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            code, error = np.full(batch.num_rows, "", object), np.zeros(batch.num_rows, np.int64)
            if batch.num_rows:
                for part, values in enumerate(_parts(batch["vector"], len(books))):
                    chosen, distance = nearest_entries(trees[part], books[part], values)
                    code, error = code + digits[chosen].astype(object), error + distance
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(code, pa.string()), pa.array(error)], ["row", "code", "error"])

    rows = _usable(vectors, vector_col).select(F.struct(F.lit(True).alias("_"), *others).alias("row"), F.col(vector_col).alias("vector"))
    found = rows.mapInArrow(encode, f"row {rows.schema['row'].dataType.simpleString()}, code string, error long")
    return found.select(*[F.col("row")[c].alias(c) for c in others], F.col("code").alias(code_col), F.col("error").alias(error_col))


def with_total_error(encoded: DataFrame, group_col: str, error_col: str = "error", total_col: str = "group_error") -> DataFrame:
    """`encoded` with the error summed over the rows of the same group; nulls are one group."""
    encoded = cut_lineage(encoded)
    totals = with_known_size(encoded.groupBy(F.col(group_col).alias("_group")).agg(F.sum(error_col).alias(total_col)))
    return encoded.join(totals, F.col(group_col).eqNullSafe(F.col("_group"))).drop("_group")
