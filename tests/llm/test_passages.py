"""Repeated passages against a plain search over all windows. All texts are made up here."""

import random

import pyarrow as pa

from shelfledger.llm.passages import remove_repeated_passages
from shelfledger.llm.words import blocks

SCHEMA = "doc_id long, text string, lang string, kept_text string"


def expected(rows, window):
    first = {}
    texts = [(i, (t or "").encode().split()) for i, t in rows]
    for i, words in texts:
        if i is None:
            continue
        for k in range(len(words) - window + 1):
            w = tuple(words[k:k + window])
            first[w] = min(first.get(w, i), i)
    out = []
    for i, words in texts:
        gone = set()
        for k in range(len(words) - window + 1) if i is not None else ():
            if first[tuple(words[k:k + window])] < i:
                gone.update(range(k, k + window))
        out.append((i, len(words), len(gone),
                    b" ".join(w for k, w in enumerate(words) if k not in gone).decode()))
    return sorted(out, key=str)


def run(spark, rows, **sizes):
    docs = spark.createDataFrame([(i, t, "xx", "clash") for i, t in rows], SCHEMA)
    got = remove_repeated_passages(docs.repartition(3), **sizes)
    return sorted([tuple(r) for r in got.collect()], key=str)


def made_up_rows(seed):
    rnd = random.Random(seed)
    words = [f"w{i}é" for i in range(40)]
    passages = [[rnd.choice(words) for _ in range(rnd.randint(10, 60))] for _ in range(6)]
    rows = []
    for i in range(80):
        parts = []
        for _ in range(rnd.randint(0, 4)):
            own = [rnd.choice(words) for _ in range(rnd.randint(0, 25))]
            shared = list(rnd.choice(passages))
            if rnd.random() < 0.5:
                shared[rnd.randrange(len(shared))] = "edited"
            cut = rnd.randrange(len(shared))
            parts += own + (shared if rnd.random() < 0.6 else shared[cut:])
        rows.append((i, rnd.choice([" ", "\n", "\t \x0b"]).join(parts)))
    return rows


def test_same_as_plain_search(spark):
    for seed in (1, 2):
        rows = made_up_rows(seed)
        assert run(spark, rows, window=12, phrase=4) == expected(rows, 12)


def test_phrase_that_recurs_within_a_passage(spark):
    """Every window holds the elected phrase, and the copies differ in the middle."""
    rnd = random.Random(3)
    words = [f"v{i}" for i in range(4000)]
    # The phrase with the smallest hash is elected wherever it stands.
    text = rnd.choices(words, k=20_000)
    hashes = next(blocks(pa.array([" ".join(text)])))[2].phrase_hashes(4)
    phrase = text[int(hashes.argmin()):][:4]
    passage = [w for _ in range(12) for w in (*phrase, *rnd.sample(words, 5))]
    other = list(passage)
    other[50:53] = "x", "y", "z"
    rows = [(0, " ".join(passage)), (1, " ".join(other))]
    assert run(spark, rows, window=12, phrase=4) == expected(rows, 12)


def test_odd_rows(spark):
    text = " ".join(f"a{i}" for i in range(70))
    rows = [(5, text), (3, text), (3, text), (9, None), (10, ""), (11, "short text"), (None, text),
            (12, "tie " * 200), (13, "tie " * 120), (14, "x y z"), (15, None)]
    assert run(spark, rows) == expected(rows, 50)


def test_empty_table(spark):
    assert run(spark, []) == []
