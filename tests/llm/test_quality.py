"""The quality ledger against plain Python on made-up texts."""

import random
import re

from pyspark.sql import functions as F

from shelfledger.llm.quality import RULES, keep_good_documents, quality_ledger, rule_ablation

SPACE = " \t\n\x0b\x0c\r"


def plain(text):
    text = text or ""
    words = [w for w in re.split(f"[{SPACE}]+", text) if w]
    lines = [x for x in text.split("\n") if x.strip(SPACE)]
    grams = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    repeated = set()
    for i, g in enumerate(grams):
        if grams.count(g) > 1:
            repeated.update(range(i, i + 8))
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(repeated))


def made_up_texts():
    rnd = random.Random(3)
    texts = [None, "", " \n\t", "one", "\x0bé😀 a\x0cb c\rd", "x " * 300, "l 1\nl 1\n\nl 1 \n", "a b c d e f g h " * 2]
    for _ in range(60):
        words = [rnd.choice(["the", "cat", "#tag", "50%", "naïve", "a|b", "WOW!!", "sat"]) for _ in range(rnd.randint(5, 90))]
        texts.append("".join(w + rnd.choice([" ", " ", "\n"]) for w in words) + " ".join(words[:rnd.randint(0, 30)]))
    return texts


def test_measurements(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, words string")
    got = {r.doc_id: r for r in quality_ledger(docs).collect()}
    for i, text in enumerate(texts):
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain(text), text
        assert bool(r.failures & 1) == (r.n_words < 20)


def test_policy_and_ablation(spark):
    good = " ".join(f"word{i}" for i in range(40))
    docs = spark.createDataFrame([(1, good), (2, "short"), (3, "same words " * 30), (4, None), (5, good + " ".join(f" #{i}" for i in range(30)))],
                                 "doc_id long, text string")
    assert [r.doc_id for r in keep_good_documents(docs).collect()] == [1]
    assert keep_good_documents(docs).columns == docs.columns
    report = {r.rule: (r.rejected, r.rejected_alone) for r in rule_ablation(quality_ledger(docs), "v1").collect()}
    assert report.keys() == RULES.keys()
    assert report["repeated_windows"] == (1, 1) and report["many_symbols"] == (1, 1)
    assert rule_ablation(quality_ledger(docs.limit(0)), "v1").agg(F.sum("rejected")).first()[0] is None
