"""Benchmark search against a plain search on made-up texts."""

import random
import re

from shelfledger.llm.decontamination import drop_contaminated, find_benchmark_passages

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def fold(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return WORD.findall(lower)


def plain(text, items, window):
    words, hit, found = fold(text), set(), set()
    for item_id, item in items:
        want = fold(item)
        size = min(window, len(want))
        windows = {tuple(want[i:i + size]) for i in range(len(want) - size + 1)} if want else set()
        for i in range(len(words) - size + 1) if want else ():
            if tuple(words[i:i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(str(item_id))
    return len(words), hit, sorted(found)


def test_same_as_plain_search(spark):
    rnd = random.Random(11)
    word = lambda: rnd.choice(["The", "the", "été", "ÉTÉ", "x1", "no gap", "cat", "dog", "Is", "was"])
    items = [(i, " ".join(word() for _ in range(rnd.randint(1, 9)))) for i in range(4, 24)]
    items += [(2, None), (3, "?! --"), (10, "dog, (CAT) the... was"), (10, "dog, (CAT) the... was")]
    texts = [None, "", "..."] + [rnd.choice([" ", "--", "\n"]).join(
        [word() for _ in range(rnd.randint(0, 30))]) for _ in range(120)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_hit int")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = find_benchmark_passages(docs, benchmark, window=4).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc.doc_id]
        n_words, hit, found = plain(text, items, 4)
        assert (r.n_words, r.n_hit, r.item_ids) == (n_words, len(hit), found)
        inside = [w for s in r.spans for w in fold(text[s.start:s.end])]
        assert inside == [fold(text)[i] for i in sorted(hit)]
    kept = drop_contaminated(docs, benchmark, window=4)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r.doc.doc_id for r in rows if not r.n_hit}


def test_several_automata_find_what_one_finds(spark):
    rnd = random.Random(5)
    text = lambda n: " ".join(rnd.choice("abcde") for _ in range(n))
    benchmark = spark.createDataFrame([(i, text(rnd.randint(3, 12))) for i in range(40)], "item_id long, text string")
    docs = spark.createDataFrame([(i, text(40)) for i in range(30)] + [(30, None)], "doc_id long, text string")
    rows = lambda **size: sorted(find_benchmark_passages(docs, benchmark, window=4, **size).collect(), key=lambda r: r.doc.doc_id)
    assert rows(part_bytes=100) == rows()
    assert any(len(r.item_ids) > 1 for r in rows())


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [r.n_hit for r in find_benchmark_passages(docs, none).collect()] == [0]
    assert find_benchmark_passages(docs.limit(0), none).count() == 0
