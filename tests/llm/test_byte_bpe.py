"""Byte-level BPE against the tiktoken library. Odd texts are made up for the tests."""

import hashlib
import os
import random
import struct
import time

import pytest
import tiktoken

from punctual.llm import byte_bpe as B

LIBRARY_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
ODD = ["", " ", "  a  b ", "\n\n x\t y\r\n", "😀 né\0z", "<|endoftext|> it's WE'LL", "\x1c\x1d \x85᠎ ​　x", "y" * 3000,
       "١٢٣ ½ Ⅷ", "日本語のテキスト" * 40, "áé", "�￿"]


@pytest.fixture(scope="module")
def ranks():
    return B.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], B.RANK_FILE))


def test_ids_equal_the_library_and_decode(spark, data_root, ranks):
    library = tiktoken.Encoding("own", pat_str=LIBRARY_SPLIT, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(6)
    texts = [r["text"] for r in spark.read.parquet(f"{data_root}/odd/documents.parquet").collect()]
    texts += ODD + ["".join(chr(rng.choice([rng.randrange(32, 127), rng.randrange(0x250), rng.randrange(0xD800), 32])) for _ in range(80)) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, "x", [1]) for i, t in enumerate(texts)] + [(0, texts[0], "x", [1])],
                                 "doc_id long, text string, n_tokens string, ids array<int>")
    encoded = B.encode_documents(docs, ranks)
    got = encoded.collect()
    decoded = dict(map(tuple, B.decode_documents(encoded, ranks).collect()))
    assert len(got) == len(texts) + 1
    for row in got:
        text = texts[row["doc_id"]] or ""
        assert row["ids"] == library.encode_ordinary(text)
        assert decoded[row["doc_id"]] == text
    for row in B.token_checksums(docs, ranks).collect():
        text = texts[row["doc_id"]] or ""
        ids = library.encode_ordinary(text)
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    assert B.encode_documents(docs.where("false"), ranks).count() == 0


def test_long_words_take_little_longer(ranks):
    rng = random.Random(1)
    word = bytes(rng.choices(b"etaoin", k=400_000))
    began = time.time()
    ids = B.fold_word(word, ranks)
    assert time.time() - began < 20
    assert B.Encoder(ranks).decode(b"".join(struct.pack("<I", i) for i in ids)) == word
