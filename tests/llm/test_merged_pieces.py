"""Ids of merged pieces equal those of the library, on odd made-up texts and on real tables."""

import os
import random

import numpy as np
import pytest
import sentencepiece

from statuslake.llm import merged_pieces
from statuslake.llm.tokens import tokenizer_file

MODEL = "piece_bpe_32k.model"
ODD = [None, "", " ", "a", "a ", "  two  spaces \n\n", "日本語。 é̈ ß", "<s> x </s><unk><0x41>", "a\x1cb\0", "▁a▁ ▁▁b", "z" * 50_000, " " * 3_000 + "b"]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=tokenizer_file(MODEL))


def expected(library, text):
    return library.encode(text or "", add_bos=True, add_eos=True)


def test_words_of_any_signs(library):
    rng = random.Random(2)
    texts = ODD + ["".join(rng.choice(" \n\tab'.é\x1cß日1Σİ—▁<s>") for _ in range(rng.randint(0, 45))) for _ in range(2000)]
    for keep in (3, 500_000):
        encoder = merged_pieces.MergeEncoder(tokenizer_file(MODEL), keep=keep)
        for a in range(0, len(texts), 500):
            for text, ids in zip(texts[a : a + 500], encoder.encode_batch(texts[a : a + 500])):
                assert np.frombuffer(ids, "<u4").tolist() == expected(library, text), (text or "")[:50]


def test_heap_and_matrix_agree():
    rng = random.Random(3)
    words = list({"▁" + "".join(rng.choice("aeinrst,é日☃") for _ in range(rng.randint(0, 20))) for _ in range(3000)})
    encoder = merged_pieces.MergeEncoder(tokenizer_file(MODEL))
    assert encoder.merge_all(words) == [np.array(encoder.merge(w), "<u4").tobytes() for w in words]


def test_a_difference_stops_the_job(monkeypatch):
    encoder = merged_pieces.MergeEncoder(tokenizer_file(MODEL))
    monkeypatch.setattr(encoder, "merge_all", lambda words: [b"\0\0\0\0" for _ in words])
    with pytest.raises(ValueError, match="in another way"):
        encoder.encode_batch(["some text"])


def test_tables(spark, library):
    stored = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet")).select("doc_id", "text")
    odd = spark.createDataFrame([*enumerate(ODD, 10**6), (5, "twice"), (5, "twice"), (None, "no id")], stored.schema)
    docs = stored.union(odd).selectExpr("doc_id", "text", "'x' as ids", "0 as pieces")
    path = tokenizer_file(MODEL)
    got = sorted((str(r.doc_id), np.frombuffer(r.ids, "<u4").tolist(), r.text) for r in merged_pieces.decode(merged_pieces.encode(docs, path), path).collect())
    want = [(str(r.doc_id), expected(library, r.text)) for r in docs.collect()]
    assert got == sorted((i, ids, library.decode(ids)) for i, ids in want)
    assert merged_pieces.encode(docs.limit(0), path).count() == 0
