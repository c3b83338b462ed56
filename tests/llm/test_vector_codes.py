"""Vector codes against a plain search over all entries."""

import hashlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nightledger.llm.vector_codes import build_tree, codebooks_digest, encode_vectors, fit_codebooks, nearest_entries, with_total_error

numbers = st.integers(-3, 3)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(numbers, numbers), min_size=1, max_size=40), st.lists(st.tuples(numbers, numbers), min_size=1, max_size=20))
def test_tree_finds_the_nearest_entry_and_the_lowest_of_ties(entries, queries):
    entries, queries = np.array(entries), np.array(queries)
    away = ((queries[:, None] - entries[None]) ** 2).sum(axis=2)
    index, distance = nearest_entries(build_tree(entries), entries, queries)
    assert index.tolist() == away.argmin(axis=1).tolist()
    assert distance.tolist() == away.min(axis=1).tolist()


def test_tree_skips_children():
    entries = np.random.default_rng(1).integers(-(10**6), 10**6, (200, 3))
    tree, queries = build_tree(entries), entries + 1
    assert tree.children
    assert nearest_entries(tree, entries, queries)[1].max() <= 3


def codes_by_hand(rows, parts=8, entries=16, rounds=6):
    """The same codes with Python integers and a search over all entries."""
    kept = [(i, [int(np.floor(x * 4096)) for x in v], label) for i, v, label in rows if v and all(x is not None and np.isfinite(x) for x in v)]
    width = len(kept[0][1]) // parts
    cut = {i: [v[p * width : (p + 1) * width] for p in range(parts)] for i, v, _ in kept}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]

    def nearest(book, x):
        return min((sum((a - b) ** 2 for a, b in zip(x, e)), k) for k, e in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            chosen = {}
            for v in cut.values():
                chosen.setdefault(nearest(book, v[p])[1], []).append(v[p])
            books[p] = [[sum(c) // len(c) for c in zip(*chosen[k])] if k in chosen else e for k, e in enumerate(book)]
    found = {i: [nearest(books[p], v[p]) for p in range(parts)] for i, v in cut.items()}
    error = {i: sum(d for d, _ in f) for i, f in found.items()}
    groups = {}
    for i, _, label in kept:
        groups[label] = groups.get(label, 0) + error[i]
    digest = hashlib.sha256(",".join(str(n) for book in books for e in book for n in e).encode()).hexdigest()
    return {i: ("".join(f"{k:02x}" for _, k in found[i]), error[i], groups[label]) for i, _, label in kept}, digest


@pytest.mark.parametrize("count", [5, 300])
def test_codes_equal_a_plain_search(spark, count):
    draw = np.random.default_rng(count)
    rows = [(i, [float(np.float32(x)) for x in draw.normal(0, 0.2, 16)], int(i % 3) if i % 7 else None) for i in range(count)]
    rows += [(count, None, 1), (count + 1, [None] * 16, 1), (count + 2, [float("nan")] * 16, 1), (count + 3, [float("-inf")] * 16, None)]
    rows += [(count + 4, rows[0][1], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(3)
    books = fit_codebooks(table, "vec_id", "embedding")
    found = with_total_error(encode_vectors(table, books, "embedding"), "label").collect()
    expected, digest = codes_by_hand(rows)
    assert {r["vec_id"]: (r["code"], r["error"], r["group_error"]) for r in found} == expected
    assert len(found) == len(expected)
    assert codebooks_digest(books) == digest


def test_no_vectors_and_clashing_columns(spark):
    schema = "vec_id long, embedding array<float>, code int, row string, error string"
    empty = spark.createDataFrame([(1, None, 1, "a", "b")], schema)
    books = fit_codebooks(empty, "vec_id", "embedding")
    assert encode_vectors(empty, books, "embedding").collect() == []
    one = spark.createDataFrame([(None, [0.5] * 8, 1, "a", "b")], schema)
    row = encode_vectors(one, fit_codebooks(one, "vec_id", "embedding"), "embedding").first()
    assert row.asDict() == {"vec_id": None, "row": "a", "code": "00" * 8, "error": 0}
