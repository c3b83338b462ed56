"""Text operators against brute force, on small texts that the tests invent."""

import hashlib
import os
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from nightledger.llm import near_duplicates
from nightledger.llm.boilerplate import drop_boilerplate_lines, html_lines
from nightledger.llm.decontamination import contaminated_documents, drop_contaminated
from nightledger.llm.exact_duplicates import drop_exact_duplicates, exact_duplicate_groups
from nightledger.llm.licenses import license_notices
from nightledger.llm.mixing import mix_sources, mixed_documents
from nightledger.llm.quality import fit_quality, quality_scores
from nightledger.llm.token_counts import prefix_token_counts, total_tokens, words_within
from nightledger.llm.toxicity import drop_toxic, fit_toxicity, toxic_spans
from nightledger.llm.url_filter import judge_urls
from nightledger.llm.words import hash_shingles, hash_words

DOCS = "doc_id long, text string, source string, source_ string"
ODD = [None, "", " \n\t", "a", "Ä b", "one two three four", "word " * 30_000]


def documents(spark, texts, sources=("s",)):
    """Rows with an extra column whose name is close to a used one."""
    rows = [(i, text, sources[i % len(sources)], None) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def kept_of_odd_ids(spark, rejected, clean, drop):
    """Ids of the clean rows that stay beside rejected ones with the same ids, which are null or repeated."""
    docs = spark.createDataFrame([(i, text, "odd") for i in (None, 1) for text in (rejected, clean)], "doc_id long, text string, digest string")
    kept = drop(docs).collect()
    assert {r.text for r in kept} == {clean} and kept[0].digest == "odd"
    return sorted((r.doc_id for r in kept), key=lambda i: i or 0)


def sentences(seed, count, length, words=400):
    draw = random.Random(seed)
    return [" ".join(f"w{draw.randrange(words)}" for _ in range(length)) for _ in range(count)]


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def linked_groups(texts):
    sets, parent = [shingles(t) for t in texts], list(range(len(texts)))

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((find(i), find(j)))
                parent[high] = low
    return {i: (len(s), find(i)) for i, s in enumerate(sets)}


@pytest.mark.parametrize("region_shingles", [2_000_000, 400])
def test_near_duplicates_equal_all_pairs(spark, region_shingles):
    draw, texts = random.Random(5), [*ODD[:6], *sentences(1, 10, 30)]
    for base in sentences(2, 4, 60):
        for _ in range(12):
            words = base.split()
            words[draw.randrange(60)] = "new"
            base = " ".join(words) if draw.random() < 0.5 else base
            texts.append(" ".join(words).upper())
    got = near_duplicates.near_duplicate_groups(documents(spark, texts), region_shingles=region_shingles).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == linked_groups(texts)


def test_shingles_of_single_short_texts():
    for count in range(8):
        words = hash_words(pa.array([" ".join("abcdefgh"[:count])], pa.large_string()))
        assert [len(s) for s in hash_shingles(words)] == [min(count, max(1, count - 4))]


def test_exact_duplicates(spark):
    texts = ["same", "same", "Same", None, "", *ODD[3:], "same"]
    docs = documents(spark, texts)
    got = {r.doc_id: r for r in exact_duplicate_groups(docs).collect()}
    for i, text in enumerate(texts):
        equal = [j for j, other in enumerate(texts) if (other or "") == (text or "")]
        digest = hashlib.sha256((text or "").encode()).hexdigest()
        assert tuple(got[i])[1:] == (max(equal), len(equal), i == max(equal), digest)
    repeated = docs.union(docs)
    assert sorted(r.doc_id for r in drop_exact_duplicates(repeated).collect()) == sorted({got[i].keep_id for i in got})


def test_benchmark_passages(spark):
    items = sentences(7, 12, 40, words=10_000)
    benchmark = spark.createDataFrame([(i, t) for i, t in enumerate([*items, None, ""])], "item_id long, text string")
    clean = sentences(8, 20, 200, words=10_000)
    edited = items[3].split()
    edited[2] = "changed"
    texts = [*clean, clean[0] + "\n" + items[1].upper() + " " + clean[1], " ".join(edited), " ".join(items[5].split()[:20]), *ODD]
    docs = documents(spark, texts)
    found = {(r.doc_id, r.item_id): (r.similarity, r.first_word) for r in contaminated_documents(docs, benchmark).collect()}
    assert set(found) == {(20, 1), (21, 3)}
    assert found[20, 1] == (1.0, 200) and 33 / 39 <= found[21, 3][0] < 1
    assert drop_contaminated(docs, benchmark).count() == len(texts) - 2
    assert kept_of_odd_ids(spark, texts[20], clean[0], lambda d: drop_contaminated(d, benchmark)) == [None, 1]


def test_benchmark_passages_with_evenly_spread_edits(spark):
    items = sentences(15, 400, 80, words=100_000)
    copies = [t.split() for t in items]
    for i, words in enumerate(copies):
        words[26] = words[53] = f"edit{i}"
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = contaminated_documents(documents(spark, [" ".join(words) for words in copies]), benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(i, i) for i in range(400)}


def test_mixture_meets_its_targets(spark):
    texts = [*sentences(3, 150, 40), *sentences(4, 30, 300), *ODD]
    docs = documents(spark, texts, ("b", "a", "a", "a", None, "c"))
    rows = mix_sources(docs, (5.0, 2.0, 1.0)).collect()
    total = sum(r.size for r in rows)
    sizes, taken, target = {}, {}, {}
    for r in rows:
        assert r.size == len((texts[r.doc_id] or "").split()) and 0 <= r.taken <= 3 * r.size
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.taken
        target[r.source] = r.target
    weights = {"a": 5, "b": 2, "c": 1, None: 5}
    open_sources = {s for s in sizes if target[s] < 3 * sizes[s]}
    level = (total - sum(3 * sizes[s] for s in sizes if s not in open_sources)) / sum(weights[s] for s in open_sources)
    for s in sizes:
        assert target[s] == pytest.approx(min(3 * sizes[s], weights[s] * level)) and abs(taken[s] - target[s]) < 2
    again = {r.doc_id: r.taken for r in mix_sources(docs.repartition(7), (5.0, 2.0, 1.0)).collect()}
    assert again == {r.doc_id: r.taken for r in rows}
    assert mixed_documents(docs, (5.0, 2.0, 1.0)).agg(F.sum("words_taken")).first()[0] == sum(taken.values())


def test_token_counts_of_every_prefix(spark):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole = tokenizers.Tokenizer.from_file(path)
    texts = [*ODD, "Don't stop, now!! <|endoftext|>x 12345\r\nÉtè", "tab\tand\x0bodd \x1c marks"]
    counted = prefix_token_counts(documents(spark, texts), path)
    for r in counted.select("*", total_tokens().alias("n"), words_within(3).alias("fits")).collect():
        text = texts[r.doc_id] or ""
        assert (r.n_bytes, r.n) == (len(text.encode()), len(whole.encode(text, add_special_tokens=False).ids))
        assert r.prefix_tokens[r.fits] <= 3 and (r.fits + 1 == len(r.prefix_tokens) or r.prefix_tokens[r.fits + 1] > 3)


def test_toxic_words_are_found_in_new_documents(spark):
    # Invented words stand for insults.
    draw, texts, labels = random.Random(9), [], []
    for i, text in enumerate(sentences(10, 300, 50)):
        words = text.split()
        if i % 3 == 0:
            words[draw.randrange(50)] = draw.choice(["grubble", "snorkwit" + draw.choice("abcdefgh")])
        texts.append(" ".join(words))
        labels.append((i, int(i % 3 == 0)))
    docs = documents(spark, [*texts, *ODD])
    model = fit_toxicity(docs, spark.createDataFrame(labels[:200], "doc_id long, toxic int"))
    rows = {r.doc_id: r for r in toxic_spans(docs, model).collect()}
    right = sum((rows[i].score >= 0.5) == bool(toxic) for i, toxic in labels[200:])
    assert right >= 95
    assert all(rows[300 + k].score < 0.5 for k in range(len(ODD)))
    at = rows[201].toxic_at[0]
    assert texts[201][at:].startswith(("grubble", "snorkwit"))
    assert drop_toxic(docs, model).count() == sum(r.score < 0.5 for r in rows.values())
    assert "Exchange" not in drop_toxic(docs, model)._jdf.queryExecution().executedPlan().toString()
    assert kept_of_odd_ids(spark, texts[201], texts[202], lambda d: drop_toxic(d, model)) == [None, 1]


def test_toxic_words_of_the_last_training_rows_count(spark):
    # Invented words stand for insults; one of them occurs only after hundreds of other toxic documents.
    texts = [f"{text} {'grubble' if i < 1200 else 'snorkwit'}" if i % 2 else text for i, text in enumerate(sentences(13, 1260, 12))]
    docs = documents(spark, texts).coalesce(1)
    model = fit_toxicity(docs, spark.createDataFrame([(i, i % 2) for i in range(1260)], "doc_id long, toxic int"))
    new = documents(spark, [f"{text} {word}" for text in sentences(14, 10, 12) for word in ("grubble", "snorkwit", "w1")])
    assert [r.score >= 0.5 for r in toxic_spans(new, model).orderBy("doc_id").collect()] == [True, True, False] * 10


def test_quality_rules(spark):
    good = sentences(11, 120, 40)
    bad = [" ".join(w + "###" for w in t.split()) for t in sentences(12, 60, 40)]
    docs = documents(spark, [*good, *bad, *ODD])
    labels = spark.createDataFrame([(i, int(i < 120)) for i in range(0, 180, 2)], "doc_id long, quality int")
    model = fit_quality(docs, labels, trees=5)
    scores = {r.doc_id: r.score for r in quality_scores(docs, model).collect()}
    assert all((scores[i] >= 0.5) == (i < 120) for i in range(1, 180, 2))
    assert len(scores) == 180 + len(ODD) and all(0 <= s <= 1 for s in scores.values())
    assert fit_quality(docs, labels.where("quality = 1")).rules == []


def test_url_rules_and_models(spark):
    urls = [f"http://shop{i}.good.org/books/{i}" for i in range(40)] + [f"http://x{i}.bad.org/casino/win-{i}" for i in range(40)]
    urls += ["https://Shops.net/books/7?q=1", "https://x9.net/casino/win-9", None, "no scheme", "http://GOOD.org", "http://good.org/a#b"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, {"good.org/": "allow", "bad.org/": "block", "good.org/a": "block"}).collect()}
    assert got[0] == ("shop0.good.org", "/books/0", "good.org/", "allow")
    assert got[80] == ("shops.net", "/books/7", None, "allow") and got[81] == ("x9.net", "/casino/win-9", None, "block")
    assert got[82] == got[83] == ("", "", None, "block")
    assert got[84][:3] == ("good.org", "", None) and got[85] == ("good.org", "/a", "good.org/a", "block")


def test_boilerplate_lines(spark):
    # Invented pages.
    rows = [(i, "a" if i < 10 else "b", f"<head>x</head><p>menu</p>text {i}<br><i>rare</i>" if i != 3 else None) for i in range(14)]
    pages = spark.createDataFrame(rows, "page_id long, host string, html string")
    got = {r.page_id: (r.text, r.n_dropped) for r in drop_boilerplate_lines(pages, html_lines(F.col("html")), F.col("host"), "page_id").collect()}
    assert got[0] == ("text 0", 2) and got[3] == ("", 0) and got[12] == ("text 12", 2)


def test_boilerplate_lines_of_small_sites(spark):
    # Invented pages: one site of a single page, one of two, and one of ten where two pages share a line.
    rows = [(0, "one", "menu")] + [(i, "two", f"menu<br>text {i}") for i in (1, 2)] + [(i, "ten", "shared" if i < 5 else f"text {i}") for i in range(3, 13)]
    pages = spark.createDataFrame(rows, "page_id long, host string, html string")
    got = {r.page_id: r.text for r in drop_boilerplate_lines(pages, html_lines(F.col("html")), F.col("host"), "page_id").collect()}
    assert (got[0], got[1], got[2], got[3], got[12]) == ("menu", "text 1", "text 2", "shared", "text 12")


def test_license_notices(spark):
    texts = [*ODD, "intro\nReleased under the MIT License.\nmore", "we released it under the usual licence", sentences(1, 1, 50)[0] + "\nThis work is licensed under the GNU General Public License, version 3."]
    got = {(r.doc_id, r.license): (r.containment, r.first_word) for r in license_notices(documents(spark, texts)).collect()}
    assert got == {(len(ODD), "MIT"): (1.0, 1), (len(ODD) + 2, "GPL-3.0"): (1.0, 50)}


def test_published_licence_texts_are_found_in_long_and_short_texts(spark):
    # The first words of these licences as their authors publish them.
    texts = {
        "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
            documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
            to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software""",
        "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
            granted, provided that the above copyright notice and this permission notice appear in all copies.""",
        "Unlicense": "This is free and unencumbered software released into the public domain.\n\nAnyone is free to copy, modify, publish, use",
    }
    around = sentences(5, 1, 300)[0]
    cut = " ".join(texts["ISC"].split()[:28])
    rows = [t for text in texts.values() for t in (text, f"{around}\n{text}\n{around}")] + [cut]
    found = {(r.doc_id, r.license) for r in license_notices(documents(spark, rows)).collect()}
    assert found == {(i, name) for i, name in enumerate(["MIT", "MIT", "ISC", "ISC", "Unlicense", "Unlicense", "ISC"])}


def test_lines_of_a_page_with_a_million_blanks(spark):
    html = "menu<br>" + " " * 1_000_000 + "a" + " \t" * 500_000 + "b\n\n c </p>"
    started = time.monotonic()
    lines = spark.createDataFrame([(html,)], "html string").select(html_lines(F.col("html")).alias("lines")).first().lines
    assert [line[:2] for line in lines] == ["me", "a ", "c"]
    assert time.monotonic() - started < 20


def test_license_notices_of_few_words_and_like_wording(spark):
    header = "This program is free software{0} you can redistribute it and/or modify it under the terms of the GNU {1}General Public License as published by the Free Software Foundation{0} either version {2} of the License"
    headers = [header.format(";", "", 2), header.format(":", "", 3), header.format(":", "Affero ", 3)]
    texts = ["some text\nAll rights reserved.", "all rights", *headers, headers[0] + " and more. " + headers[1]]
    got = {(r.doc_id, r.license, r.containment) for r in license_notices(documents(spark, texts)).collect()}
    assert got == {(0, "All rights reserved", 1.0), (2, "GPL-2.0", 1.0), (3, "GPL-3.0", 1.0), (4, "AGPL-3.0", 1.0), (5, "GPL-2.0", 1.0), (5, "GPL-3.0", 1.0)}


def test_empty_tables(spark):
    docs = documents(spark, [])
    for result in (near_duplicates.near_duplicate_groups(docs), exact_duplicate_groups(docs), mix_sources(docs, (1.0,)), license_notices(docs)):
        assert result.count() == 0
    none = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    model = fit_toxicity(docs, none)
    assert toxic_spans(docs, model).count() == 0 and np.isfinite(model.document).all()
    assert quality_scores(docs, fit_quality(docs, none)).count() == 0
    assert contaminated_documents(docs, docs.select(F.col("doc_id").alias("item_id"), "text")).count() == 0
    assert judge_urls(spark.createDataFrame([], "page_id long, url string"), {}).count() == 0


def test_mixture_keeps_columns_of_any_name(spark):
    names = ("size", "taken", "doc_key", "target", "copy")
    rows = [(i, "a b c", "s", *names) for i in range(5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, " + ", ".join(f"{n} string" for n in names))
    found = mixed_documents(docs, (1.0,)).collect()
    assert sorted((r.doc_id, r.size, r.taken, r.doc_key, r.target, r.copy, r.words_taken) for r in found) == [(i, *names[:4], 1, 3) for i in range(5)]
