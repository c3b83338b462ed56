"""Word use of sources against plain counting."""

import random
import re
from collections import Counter

import pytest

from nightledger.llm.source_audit import source_divergence


def audit_by_hand(rows, least_texts, most_terms):
    counts, texts = {}, {}
    for text, lang, source in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        counts.setdefault(lang or "", {}).setdefault(source or "", Counter()).update(terms)
        texts.setdefault(lang or "", Counter()).update(set(terms))
    out = []
    for lang, sources in counts.items():
        kept = [t for t, n in texts[lang].items() if n >= least_texts]

        def p(count, kept=kept):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 5) // (total + 5 * len(kept)) for t in kept}

        shares, whole = {s: p(c) for s, c in sources.items()}, p(sum(sources.values(), Counter()))
        for s in sources:
            pairs = [(-sum(abs(shares[s][t] - shares[o][t]) for t in kept), o.encode()) for o in sources if o != s]
            terms = [(whole[t] - shares[s][t], t.encode()) for t in kept if sources[s][t] and shares[s][t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:most_terms])):
                out += [(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)]
    return sorted(out)


@pytest.mark.parametrize("digest_bits", [64, 5])
def test_equals_plain_counting(spark, digest_bits):
    draw = random.Random(digest_bits)
    words = [f"{draw.choice(['Straße', 'ab', 'Q', '漢字', 'éa'])}{chr(97 + i % 26)}{chr(65 + i // 26)}" for i in range(120)]
    rows = []
    for _ in range(400):
        text = draw.choice([" ", "\n", "7", "."]).join(words[min(draw.randrange(120), draw.randrange(120))] for _ in range(draw.randrange(30)))
        rows.append((text, draw.choice(["en", "de", None, ""]), draw.choice(["s1", "S1", "ß", None])))
    rows += [(None, "fr", "s1"), ("", "fr", "s2"), ("x", "it", "only"), ("long " * 50_000, "en", "s1"), ("a" * 100_000, "en", "s1")]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "text string, lang string, source string, digest int, term int").repartition(3)
    found = source_divergence(docs, 20, 7, digest_bits).collect()
    assert sorted(tuple(r) for r in found) == audit_by_hand(rows, 20, 7)


def test_no_rows(spark):
    assert source_divergence(spark.createDataFrame([], "text string, lang string, source string")).collect() == []
