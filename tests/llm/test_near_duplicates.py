"""Near-duplicate groups against a brute-force comparison of all pairs. All texts are made up for the tests."""

import os
import random
import re

import pytest

from punctual.llm.near_duplicates import near_duplicates, prefix_length

WORD = re.compile("[A-Za-z0-9\x80-\U0010ffff]+")


def shingles(text):
    w = [x.translate({c: c + 32 for c in range(65, 91)}) for x in WORD.findall(text or "")]
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def brute_force(rows, similarity=0.8):
    sets = [shingles(t) for _, t in rows]
    groups, links = list(range(len(rows))), [0] * len(rows)
    index = {}
    for i, s in enumerate(sets):
        for g in s:
            index.setdefault(g, []).append(i)
    for i, s in enumerate(sets):
        shared = {}
        for g in s:
            for j in index[g]:
                if j != i:
                    shared[j] = shared.get(j, 0) + 1
        for j, n in shared.items():
            if n >= similarity * (len(s) + len(sets[j]) - n) - 1e-9:
                links[i] += 1
                a, b = groups[i], groups[j]
                if a != b:
                    groups = [min(a, b) if g in (a, b) else g for g in groups]
    first = {}
    for (k, _), g in zip(rows, groups):
        first[g] = min(first.get(g, k), k)
    return sorted((k, first[g], n) for (k, _), g, n in zip(rows, groups, links))


def run(spark, rows):
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, node int")
    return sorted((r["doc_id"], r["class_id"], r["n_links"]) for r in near_duplicates(docs).collect())


def test_copies_edits_and_odd_rows(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)]
    rows = []
    for i in range(25):
        base = rng.choices(vocabulary, k=rng.choice([3, 8, 60, 200]))
        for _ in range(rng.choice([1, 1, 2, 5])):
            words = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 6])):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            rows.append((len(rows), " ".join(words)))
    rows += [(900, None), (901, ""), (902, "!?"), (903, "One"), (904, "one."), (905, "a b a b a b a b a b a b")]
    assert run(spark, rows) == brute_force(rows)


def test_group_larger_than_a_block(spark, monkeypatch):
    monkeypatch.setattr("punctual.llm.near_duplicates.BLOCK", 8)
    base = [f"w{i}" for i in range(120)]
    rows = [(i, " ".join(base[:i] + ["new"] + base[i:])) for i in range(40)]
    assert run(spark, rows) == brute_force(rows)


@pytest.mark.parametrize("common", [12, 52])
def test_pairs_at_exactly_the_wanted_similarity_are_linked(spark, common):
    words = [f"w{i}" for i in range(common + 4)]
    more = [f"x{i}" for i in range(common // 4)]
    # The second text has all shingles of the first, which make up 4 of 5 of its own.
    rows = [(1, " ".join(words)), (2, " ".join(words + more))]
    assert run(spark, rows) == brute_force(rows) == [(1, 1, 1), (2, 1, 1)]


def test_repeated_ids_keep_a_row_each(spark):
    a, b = (" ".join(f"{x}{i}" for i in range(30)) for x in "ab")
    assert run(spark, [(1, a), (1, ""), (2, a), (2, b)]) == [(1, 1, 0), (1, 1, 1), (2, 1, 1), (2, 2, 0)]


def test_empty_table(spark):
    assert run(spark, []) == []


def test_prefix_is_shortened_until_the_recall_is_met():
    assert prefix_length(recall=0.5) == 6
    length = prefix_length()
    assert 1 - (1 - 0.8 ** length) ** 20 >= 0.9999 > 1 - (1 - 0.8 ** (length + 1)) ** 20


@pytest.mark.parametrize("name", ["sf0.01"])
def test_documents_match_brute_force(spark, data_root, name):
    docs = spark.read.parquet(os.path.join(data_root, name, "documents.parquet"))
    expected = brute_force([(r["doc_id"], r["text"]) for r in docs.collect()])
    got = sorted((r["doc_id"], r["class_id"], r["n_links"]) for r in near_duplicates(docs).collect())
    assert got == expected
    assert any(n for _, _, n in got)
