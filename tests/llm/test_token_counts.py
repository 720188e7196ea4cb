"""Token counts against the tokenizers library, on sample documents and made-up odd texts."""

import os
import random

import pytest
from tokenizers import Tokenizer

from shelfledger.llm import token_counts
from shelfledger.llm.token_counts import TokenCounter, count_tokens

ODD = ["", " ", "  a", "a  ", "a \n b", "\x1c\x1d x", "don't we'll I'M", "<|endoftext|>", "x <|endoftext|> y<|endoftext|>",
       "½²Ⅷ٣ 12a3", "a b  c", "日本語のテキスト", "😀👍🏽 é", "#" * 300, "ab" * 500, "​﻿", "\t\t\n\n  x\r\n"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def library_counts(path, texts):
    tokenizer = Tokenizer.from_file(path)
    return [len(e.ids) for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_odd_and_random_texts(path, monkeypatch):
    rnd = random.Random(7)
    alphabet = list("abcdeEST'' \n\t.,1é²ßñ語") + ["<|endoftext|>", "  ", "'re", "the ", " "]
    texts = ODD + ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(1, 120))) for _ in range(1500)]
    expected = library_counts(path, texts)
    counter = TokenCounter(path)
    assert [counter.count(t) for t in texts] == expected
    monkeypatch.setattr(token_counts, "CHUNK_CHARS", 7)
    monkeypatch.setattr(token_counts, "MAX_WORDS", 50)
    monkeypatch.setattr(token_counts, "MAX_STATES", 500)
    assert [counter.count(t) for t in texts] == expected


def test_documents(spark, small_tables, path):
    docs = spark.read.parquet(f"{small_tables}/documents.parquet")
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    got = {r.doc.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(docs, path).collect()}
    expected = dict(zip(texts, library_counts(path, list(texts.values()))))
    assert got == {i: (len(t.encode()), expected[i]) for i, t in texts.items()}


def test_nulls_and_empty_table(spark, path):
    docs = spark.createDataFrame([(None, None, 5), (1, "", 6)], "doc_id long, text string, n_tokens int")
    assert [(r.n_bytes, r.n_tokens) for r in count_tokens(docs, path).collect()] == [(0, 0), (0, 0)]
    assert count_tokens(docs.limit(0), path).count() == 0
