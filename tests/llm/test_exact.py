"""Search, URL rules, piece encoding and the cleaning stages. All rows are made up for the tests."""

import math
import os
import random

import numpy as np
import pyarrow as pa
import pytest

from punctual.llm.sentence_pieces import MODEL_FILE, decode_ids, encode_texts, load_pieces, piece_table
from punctual.llm.top_k import search_top_k
from punctual.llm.url_filter import judge_urls


def test_top_k_matches_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = [(i, rng.normal(size=20).tolist()) for i in range(300)]
    vectors += [(i, vectors[7][1]) for i in range(300, 320)]
    odd = [(400, None), (401, [1.0] * 19 + [None]), (402, [math.nan] * 20), (403, [math.inf] * 20), (404, []), (405, [1.0])]
    table = spark.createDataFrame([(*r, 0) for r in vectors + odd], "vec_id long, embedding array<float>, score int")
    got = {}
    for r in search_top_k(table, table.where("vec_id % 50 = 0"), 5).collect():
        got.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    whole = {i: np.floor(256 * np.array(v, np.float32).astype(float)) for i, v in vectors}
    for q in range(0, 320, 50):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        assert sorted(got.pop(q)) == [(n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert not got


def test_url_rules(spark):
    cases = {
        "http://a.com/x?q": ("a.com", "/x", "com/", "allow"), "https://Example.COM/en/1": ("example.com", "/en/1", "example.com/en/", "block"),
        "https://www.example.com/en/1": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "http://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/", "block"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"), "http://x.net/es/#a/b": ("x.net", "/es/", "net/es/", "block"),
        "http://a.com": ("a.com", "", None, None), "no scheme.com/": ("", "", None, None), None: ("", "", None, "allow"),
        "": ("", "", None, "allow"), "http://x.org/fr/": ("x.org", "/fr/", None, None)}
    urls = list(cases) * 3
    pages = spark.createDataFrame([(i, u, "") for i, u in enumerate(urls)], "page_id long, url string, host string")
    rows = judge_urls(pages).collect()
    assert len(rows) == len(urls)
    for r in rows:
        host, path, rule, verdict = cases[urls[r["page_id"]]]
        assert (r["host"], r["path"], r["rule"]) == (host, path, rule)
        assert r["verdict"] in ((verdict,) if verdict else ("allow", "block"))
    assert judge_urls(pages.where("false")).count() == 0


def test_pieces_equal_the_library_and_decode(data_root):
    import pyarrow.parquet as pq
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    table, library = load_pieces(path), SentencePieceProcessor(model_file=path)
    texts = [t or "" for t in pq.read_table(f"{data_root}/sf0.01/documents.parquet").column("text").to_pylist()]
    texts += ["", " ", "  a  b ", "\n\nx\t y", "😀 né\0z", "<s> </s> <0x41>", "y" * 3000]
    # Long words without a space, as in Chinese or Thai texts.
    texts += ["".join(random.Random(n).choices(letters, k=n)) + " end" for letters in ("etaoinshr", "的是不了人我在有", "กขคงจ") for n in (257, 50_000)]
    ids = encode_texts(pa.array([" " + t if t else None for t in texts]), table)
    assert ids.to_pylist() == library.encode(texts, num_threads=1)
    assert decode_ids(ids, table).to_pylist() == texts


def test_best_path_matches_brute_force():
    rng = random.Random(2)
    pieces = ["▁", "a", "b", "ab", "ba", "aab", "▁a", "▁ab", "bb"]
    scores = [-rng.randint(1, 40) / 4 for _ in pieces]
    bytes_first = [f"<{b}>" for b in range(256)]
    table = piece_table(bytes_first + pieces, [0.0] * 256 + scores, list(range(256)), set(), False)

    def best(word):
        if not word:
            return 0.0
        return max((s + best(word[len(p):]) for p, s in zip(pieces, scores) if word.startswith(p)), default=-math.inf)

    texts = ["".join(rng.choices("ab ", k=rng.randint(1, 9))) for _ in range(60)]
    for text, ids in zip(texts, encode_texts(pa.array([" " + t for t in texts]), table).to_pylist()):
        assert "".join(pieces[i - 256] for i in ids) == "▁" + text.replace(" ", "▁")
        words = ("▁" + text.replace(" ", "▁")).replace("▁", " ▁").split()
        assert math.isclose(sum(scores[i - 256] for i in ids), sum(best(w) for w in words))


def test_cleaning_stages(spark, data_root):
    pipeline = pytest.importorskip("corpus_pipeline")
    base = os.path.join(data_root, "sf0.001")
    before = spark.read.parquet(f"{base}/documents.parquet")
    after = pipeline.run(spark, base)
    assert 0 < after.count() <= before.count()
    assert after.columns == [*before.columns, "ids", "n_ids", "restored"]
    assert after.where("not restored").count() == 0
