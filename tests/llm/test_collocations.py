"""Phrase collocations against plain counting. All texts are made up for the tests."""

import random
import re
from collections import Counter

import numpy as np

from punctual.llm import collocations as C


def brute_force(rows, least, top):
    counts, total = {}, Counter()
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            words = re.findall(r"[^ \t]+", piece)
            total[lang] += len(words)
            counts.setdefault(lang, Counter()).update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        found = []
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        for p, a in candidates.items():
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            inside = any(len(q) > len(p) and 100 * b >= 80 * a and any(q[i:i + len(p)] == p for i in range(len(q)))
                         for q, b in candidates.items())
            if not inside:
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


def test_collocations_match_plain_counting(spark):
    rng = random.Random(8)
    words = ["New", "york", "é", "a\0b", "the", "of", " x", "b"]
    rows = [(rng.choice(["en", "fr", None]), "".join(rng.choice(words) + rng.choice([" ", "  ", "\t", " ", ", ", ".", "\n"]) for _ in range(rng.randint(0, 60))))
            for _ in range(300)]
    rows += [("en", None), ("en", ""), ("en", " . ,"), ("xx", "one two three four five " * 30), ("en", "New York the " * 20_000)] + rows[:20]
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, n int, phrase string")
    for top in (2000, 5):
        assert sorted(map(tuple, C.collocations(table, top=top).collect())) == brute_force(rows, 30, top)
    assert C.collocations(table.where("false")).count() == 0


def test_summary_keeps_every_frequent_hash():
    rng = np.random.default_rng(3)
    for capacity in (10, 300, 5000):
        summary, true = C.Summary(30, capacity), Counter()
        for _ in range(40):
            hashes = np.minimum(rng.zipf(1.3, 2000), 1 << 40).astype(np.uint64)
            true.update(hashes.tolist())
            summary.merge(*C._summed(hashes))
        kept = set(summary.frequent().tolist())
        assert {h for h, n in true.items() if n >= 30} <= kept
        assert summary.error < 30
        counted = dict(zip(summary.hashes.tolist(), summary.counts.tolist()))
        assert all(n <= true[h] <= n + summary.error for h, n in counted.items())


def test_packed_counts_come_back():
    hashes = np.array([3, 9, 1 << 47], np.uint64)
    counts = np.array([1, 70_000, 2], np.uint64)
    assert [a.tolist() for a in C._unpacked(C._packed(hashes, counts), 3)] == [hashes.tolist(), counts.tolist()]
