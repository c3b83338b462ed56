"""Repeated passages against a dictionary of all windows."""

import random
from collections import Counter

import pytest

from nightledger.llm import repeated_passages
from nightledger.llm.repeated_passages import cut_repeated_passages


def cut_by_hand(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((bytes(b for b, g in zip(d, gone) if not g), sum(gone), spans))
    return out


def texts_with_repeats(seed, letters="abcdeÄ漢 "):
    """Made-up texts that share passages, with edits in some copies."""
    draw = random.Random(seed)

    def word(n):
        return "".join(draw.choice(letters) for _ in range(n))

    shared = [word(n) for n in (19, 20, 21, 45, 200)]
    texts = [word(draw.randrange(60)) + draw.choice(shared) + word(draw.randrange(60)) + draw.choice(shared) for _ in range(150)]
    for text in texts[:60]:
        at = draw.randrange(len(text))
        texts.append(text[:at] + "x" + text[at + 1 :])
    return texts + texts[:5] + [None, "", "a", "a" * 300, "ab" * 100, "ab" * 9]


@pytest.mark.parametrize(("length", "slice_bits", "sorted_bytes"), [(20, 20, 1 << 20), (20, 8, 200), (20, 20, 0), (3, 20, 300), (1, 20, 1 << 20)])
def test_equals_all_windows(spark, monkeypatch, length, slice_bits, sorted_bytes):
    """Also where texts are hashed in small slices, and where few or no stretches are small enough to be sorted."""
    texts = texts_with_repeats(length + slice_bits)
    monkeypatch.setattr(repeated_passages, "SLICE_BITS", slice_bits)
    monkeypatch.setattr(repeated_passages, "SORTED_BYTES", sorted_bytes)
    rows = [(i if i % 9 else None, text, 1, 2, 3) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, hash int, size int, runs int").repartition(4)
    found = cut_repeated_passages(docs, length).collect()
    expected = cut_by_hand(texts, length)
    assert sorted((r["doc_id"] or 0, bytes(r["kept"]), sum(s["stop"] - s["start"] for s in r["removed"]), len(r["removed"])) for r in found) == sorted(
        (row[0] or 0, *cut) for row, cut in zip(rows, expected)
    )


def test_no_rows(spark):
    assert cut_repeated_passages(spark.createDataFrame([], "doc_id string, text string")).collect() == []
