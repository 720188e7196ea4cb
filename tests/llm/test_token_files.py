"""Token-id files: exact round trips on sample documents and made-up texts."""

import io
import random
import zlib

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from shelfledger.llm.token_files import (MIN_PAIRS, Shard, WordEncoder, compress, expand, read_token_files, shard_bytes,
                                         store_token_ids, tokenizer_path)

ODD = ["", " ", "Don't STOP", "<|endoftext|> a<|startoftext|>b", "é é ß İ Σας ΟΔΟΣ", "日本 語。", "12 3½", "\x1c\x1dx\x85y",
       "a b c", "😀👍🏽", "x" * 3000, "end. (End)... what?! 3.5, a!😀 b.\u0301 c:'s d;<|endoftext|>.e", "​", "̈ a ̈"]


def test_words_encode_like_whole_texts():
    rnd = random.Random(1)
    pieces = ["the ", "Cat", "'s", " ", "\n", "ÉÈ", "é", "9", "##", "<|endoftext|>", "ﬁ", "ñ", " ", ".", "LL"]
    texts = ODD + ["".join(rnd.choice(pieces) for _ in range(60)) for _ in range(300)]
    library = Tokenizer.from_file(tokenizer_path())
    expected = [np.array(e.ids, dtype="<u4").tobytes() for e in library.encode_batch(texts, add_special_tokens=False)]
    encoder = WordEncoder(tokenizer_path())
    assert list(encoder.encode(pa.array(texts))) == expected
    assert [b for t in texts for b in encoder.encode(pa.array([t]))] == expected


def test_grammar_round_trip_and_random_access():
    rnd = np.random.RandomState(3)
    docs = [rnd.choice([1, 2, 3, 500], size=n, p=[0.6, 0.2, 0.1, 0.1]).astype("<u4") for n in [1, 5000, 0, 3, 20000, 1]]
    docs += [np.full(999, 7, dtype="<u4"), np.tile(np.arange(9, dtype="<u4"), 400)]
    data = shard_bytes([d.tobytes() for d in docs], 501)
    assert len(data) < sum(d.nbytes for d in docs) / 3
    shard = Shard(io.BytesIO(data))
    for i, doc in enumerate(docs):
        assert (shard.ids(i, i + 1) == doc).all() and shard.sizes[i] == len(doc)
    symbols = np.arange(501, 501 + len(shard.grammar.rules))
    assert [len(expand(symbols[i:i + 1], shard.grammar)) for i in range(50)] == shard.grammar.lengths[:50].tolist()


def test_large_vocabularies_keep_their_ids():
    docs = [np.array([70_000, 131_072, 3] * n + [4], dtype="<u4") for n in (0, 1, 500)]
    for first_rule in (131_073, 1 << 20):
        shard = Shard(io.BytesIO(shard_bytes([d.tobytes() for d in docs], first_rule)))
        assert len(shard.grammar.rules)
        assert all((shard.ids(i, i + 1) == doc).all() for i, doc in enumerate(docs))


def expected_rows(rows):
    library = Tokenizer.from_file(tokenizer_path())
    start, out = 0, []
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or "")):
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        out.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes())))
        start += len(ids)
    return out


def test_documents(spark, small_tables):
    docs = spark.read.parquet(f"{small_tables}/documents.parquet")
    got = read_token_files(store_token_ids(docs, tokenizer_path())).orderBy("start")
    assert [tuple(r) for r in got.collect()] == expected_rows([(r.doc_id, r.text) for r in docs.collect()])


def test_odd_rows(spark):
    rows = [(i, t) for i, t in enumerate(ODD)] + [(3, None), (3, "tie"), (3, "tie"), (None, "no id")]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, part int")
    got = read_token_files(store_token_ids(docs, tokenizer_path())).orderBy("start")
    assert [tuple(r) for r in got.collect()] == expected_rows(rows)
    assert read_token_files(store_token_ids(docs.limit(0), tokenizer_path())).count() == 0


def test_no_frequent_pair_is_left():
    ids = np.tile(np.random.RandomState(3).permutation(1000), 40).astype(np.uint32)
    symbols, ends, grammar = compress(ids, np.array([len(ids)]), 1000)
    pairs = np.stack([symbols[:-1], symbols[1:]], axis=1)
    assert np.unique(pairs, axis=0, return_counts=True)[1].max() < MIN_PAIRS
    assert ends.tolist() == [len(symbols)]
    assert (expand(symbols, grammar) == ids).all()
