"""Periodic runs against a search over all periods. All texts are made up here."""

import random

import numpy as np

from shelfledger.llm.periodic_runs import find_periodic_runs, periodic_runs, run_digests
from shelfledger.llm.suffix_tree import SuffixTree


def plain_runs(words):
    """(start, length, period) of all runs, by comparing words at every distance."""
    n, best = len(words), {}
    for p in range(1, n // 4 + 1):
        at = 0
        while at + p < n:
            if words[at] != words[at + p]:
                at += 1
                continue
            start = at
            while at + p < n and words[at] == words[at + p]:
                at += 1
            length = at + p - start
            if length >= max(6, 4 * p):
                # A multiple of the smallest period gives the same stretch once more.
                best.setdefault((start, length), p)
    return sorted(((s, n, p) for (s, n), p in best.items()), key=lambda r: (r[0], r[2]))


def plain_row(doc_id, text):
    words = (text or "").encode().split()
    runs = plain_runs(words)
    gone = {k for s, n, p in runs for k in range(s + p, s + n)}
    return doc_id, len(words), runs, b" ".join(w for k, w in enumerate(words) if k not in gone).decode()


def made_up_words(rng):
    """Nested and neighbouring repetitions of a few words."""
    words = []
    for _ in range(rng.randint(1, 6)):
        part = [rng.randint(1, rng.choice((1, 2, 3, 50))) for _ in range(rng.randint(1, 9))]
        for _ in range(rng.randint(0, 2)):
            part = part * rng.randint(1, 6) + part[:rng.randint(0, len(part))]
        words += part[:400]
    return words


def test_common_prefixes_of_suffixes():
    rng = random.Random(3)
    for _ in range(100):
        words = np.array(made_up_words(rng))
        tree = SuffixTree(words)
        suffixes = [tuple(words[i:].tolist()) for i in range(len(words) + 1)]
        assert [suffixes[i] for i in np.argsort(tree.rank)] == sorted(suffixes)
        a, b = np.triu_indices(len(suffixes), 1)
        at = rng.sample(range(len(a)), min(len(a), 300))
        for i, j, got in zip(a[at], b[at], tree.common_prefix(a[at], b[at])):
            same = next((k for k, (x, y) in enumerate(zip(suffixes[i], suffixes[j])) if x != y), len(suffixes[j]))
            assert got == same


def test_all_runs_are_found():
    rng = random.Random(4)
    for _ in range(300):
        words = made_up_words(rng)
        assert [(s, n, p) for s, p, n in periodic_runs(np.array(words)).tolist()] == plain_runs(words)


def test_texts_equal_plain_search(spark):
    rng = random.Random(5)
    texts = [rng.choice((" ", "\n", " \t\x0b ")).join(f"é{w}" for w in made_up_words(rng)) for _ in range(150)]
    texts += [None, "", " \r\n", "one", "a a a a a", "a a a a a a", " b b b b b b b", "x y " * 4, "x y " * 3 + "x",
              " ".join(f"w{i % 700}" for i in range(3_000)), texts[0], texts[0]]
    rows = [*enumerate(texts), (None, "a " * 9), (3, "a " * 9)]
    docs = spark.createDataFrame([(i, t, "clash", "clash") for i, t in rows], "doc_id long, text string, runs string, start string")
    found = find_periodic_runs(docs.repartition(3))
    got = [(r.doc_id, r.n_words, [(x.start, x.length, x.period) for x in r.runs], r.collapsed) for r in found.collect()]
    assert sorted(got, key=str) == sorted((plain_row(i, t) for i, t in rows), key=str)


def test_digests(spark):
    docs = spark.createDataFrame([(1, "a b c c c c c c x y x y x y x y"), (2, None)], "doc_id long, text string")
    one, none = run_digests(find_periodic_runs(docs)).orderBy("doc_id").collect()
    assert one[:6] == (1, 2, 8, 8, 2, 4000)
    empty = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
    assert tuple(none) == (2, 0, None, None, None, None, empty, empty)
    assert find_periodic_runs(docs.limit(0)).count() == 0
