"""Repeated strings against a brute-force index of all windows. All texts are made up for the tests."""

import os
import random

import pytest

from punctual.llm.repeated_text import remove_repeats


def brute_force(rows, span=200):
    seen = {}
    data = [(k, (t or "").encode()) for k, t in rows]
    for _, d in data:
        for i in range(len(d) - span + 1):
            w = hash(d[i:i + span])
            seen[w] = seen.get(w, 0) + 1
    out = []
    for k, d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - span + 1):
            if seen[hash(d[i:i + span])] > 1:
                gone[i:i + span] = b"\1" * span
        kept = bytes(c for c, g in zip(d, gone) if not g)
        spans = sum(1 for i, g in enumerate(gone) if g and (i == 0 or not gone[i - 1]))
        out.append((k, len(d), sum(gone), spans, kept))
    return sorted(out, key=str)


def run(spark, rows):
    docs = spark.createDataFrame([(*r, 0, b"") for r in rows], "doc_id long, text string, start int, data binary")
    got = remove_repeats(docs).collect()
    return sorted(((r[0], r[1], r[2], r[3], bytes(r[4])) for r in got), key=str)


def test_passages_edits_and_odd_rows(spark):
    rng = random.Random(8)

    def noise(n):
        return "".join(rng.choices("abcdefgh é\n", k=n))

    passages = [noise(n) for n in (150, 199, 200, 201, 260, 900)]
    rows = []
    for i in range(40):
        text = noise(rng.choice([0, 5, 300])) + rng.choice(passages) + noise(rng.choice([0, 1, 80]))
        if i % 3 == 0:
            text += rng.choice(passages)
        if i % 7 == 0:
            at = rng.randrange(len(text))
            text = text[:at] + "#" + text[at:]
        rows.append((i, text))
    rows += [(100, None), (101, ""), (102, "x" * 199), (103, "y" * 200), (104, "z" * 201), (105, "ab" * 400),
             (106, rows[3][1]), (7, rows[7][1]), (None, rows[9][1])]
    assert run(spark, rows) == brute_force(rows)


def test_empty_table(spark):
    assert run(spark, []) == []


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_documents_match_brute_force(spark, data_root, name):
    docs = spark.read.parquet(os.path.join(data_root, name, "documents.parquet")).select("doc_id", "text")
    got = sorted(((r[0], r[1], r[2], r[3], bytes(r[4])) for r in remove_repeats(docs).collect()), key=str)
    expected = brute_force([tuple(r) for r in docs.collect()])
    assert got == expected
    assert any(r[2] for r in got)
