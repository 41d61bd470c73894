"""Benchmark overlap against a brute-force search. All texts are made up for the tests."""

import os
import random
import re

import pytest

from punctual.llm.decontaminate import benchmark_contamination, find_contamination, is_contaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute_force(docs, items, span=13):
    windows = {}
    for item, text in items:
        w = words(text)
        n = min(span, len(w))
        for i in range(len(w) - n + 1 if w else 0):
            windows.setdefault(tuple(w[i:i + n]), set()).add(str(item))
    lengths = {len(w) for w in windows}
    out = []
    for key, text in docs:
        w, hit, found = words(text), set(), set()
        for n in lengths:
            for i in range(len(w) - n + 1):
                got = windows.get(tuple(w[i:i + n]))
                if got:
                    hit |= set(range(i, i + n))
                    found |= got
        out.append((key, len(w), len(hit), sorted(found)))
    return out


def run(spark, docs, items):
    d = spark.createDataFrame([(*r, "x") for r in docs], "doc_id long, text string, hash string")
    b = spark.createDataFrame([(*r, 1) for r in items], "item_id long, text string, words int")
    rows = find_contamination(d, b).collect()
    return sorted(((r["doc_id"], r["n_words"], r["n_hit"], r["item_ids"]) for r in rows), key=str)


def test_matches_brute_force_on_random_texts(spark):
    rng = random.Random(5)
    vocabulary = ["a", "the", "Über", "x1", "THE", "né", "of", "zeta"]
    items = [(i, " ".join(rng.choices(vocabulary, k=n))) for i, n in enumerate([0, 1, 2, 4, 5, 6, 12, 13, 13, 14, 20, 30])]
    items[1] = (1, "zeta-né-x1-only")
    docs = []
    for i in range(60):
        text = rng.choices(vocabulary, k=rng.choice([0, 3, 12, 13, 40]))
        part = words(rng.choice(items)[1])
        cut = rng.randrange(len(part) + 1) if rng.random() < 0.5 else 0
        docs.append((i, " ".join(text[:9]) + ", " + "\n".join(part[cut:]) + "! " + " ".join(text[9:])))
    docs += [(100, None), (101, ""), (102, "..."), (7, docs[7][1]), (None, docs[9][1])]
    assert run(spark, docs, items) == sorted(brute_force(docs, items), key=str)


def test_empty_tables_and_repeated_words(spark):
    docs = [(1, "go " * 50), (2, "go " * 12)]
    assert run(spark, docs, []) == [(1, 50, 0, []), (2, 12, 0, [])]
    assert run(spark, docs, [(3, "go " * 14), (4, None)]) == [(1, 50, 50, ["3"]), (2, 12, 0, [])]
    assert run(spark, [], [(3, "go " * 14)]) == []


def test_threshold_is_a_twentieth_of_the_words(spark):
    rows = spark.createDataFrame([(0, 0), (13, 260), (13, 261), (1, 1)], "n_hit long, n_words long")
    assert [r[0] for r in rows.select(is_contaminated()).collect()] == [False, True, False, True]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_documents_match_brute_force(spark, data_root, name):
    base = os.path.join(data_root, name)
    docs, items = (spark.read.parquet(f"{base}/{t}.parquet") for t in ("documents", "benchmark"))
    expected = brute_force([(r["doc_id"], r["text"]) for r in docs.collect()],
                           [(r["item_id"], r["text"]) for r in items.where("item_id is not null").collect()])
    rows = benchmark_contamination(spark, base).collect()
    assert sorted((str(r["doc_id"]), r["n_words"], r["n_hit"], r["n_items"]) for r in rows) == sorted(
        (str(k), n, h, len(found)) for k, n, h, found in expected)
    assert any(r["contaminated"] for r in rows)
