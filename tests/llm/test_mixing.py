"""Mixing on made-up documents."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from shelfledger.llm.mixing import draw_copies, mix_documents, source_targets

SCHEMA = "doc_id long, source string, size long, target string"


def water_fill(sizes, weights=(5, 2, 1), share=1.5, cap=2):
    """Targets by repeated resharing of what full sources cannot take."""
    names = sorted((s for s in sizes if s is not None)) + ([None] if None in sizes else [])
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, open_, rest = {}, set(names), share * sum(sizes.values())
    while open_:
        level = rest / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] > cap * sizes[s]}
        if not full:
            target |= {s: level * weight[s] for s in open_}
            break
        target |= {s: cap * sizes[s] for s in full}
        rest -= sum(cap * sizes[s] for s in full)
        open_ -= full
    return target


def made_up_sizes(n=4000):
    rnd = random.Random(5)
    names = ["a", "B", "é", "zz", None, "hot", "hot", "hot"]
    return [(i, rnd.choice(names), int(rnd.lognormvariate(5, 1.2)), "clash") for i in range(n)]


def test_targets_and_taken_words(spark):
    rows = made_up_sizes()
    sizes = defaultdict(int)
    for _, source, size, _ in rows:
        sizes[source] += size
    df = spark.createDataFrame(rows, SCHEMA).drop("target")
    targets = source_targets(df)
    expected = water_fill(sizes)
    got = {r.source: r.target for r in targets.collect()}
    assert got.keys() == expected.keys()
    assert all(abs(got[s] - expected[s]) < 1e-6 * expected[s] for s in expected)
    drawn = draw_copies(df, targets).collect()
    assert len(drawn) == len(rows) and max(r.copies for r in drawn) <= 2
    taken = defaultdict(int)
    for r in drawn:
        taken[r.source] += r.copies * r.size
    largest = max(size for _, _, size, _ in rows)
    assert all(abs(taken[s] - expected[s]) <= 1.5 * largest for s in expected)
    again = draw_copies(df.repartition(5), targets).collect()
    assert {r.doc_id: r.copies for r in drawn} == {r.doc_id: r.copies for r in again}


def test_mix_keeps_columns_and_odd_rows(spark):
    docs = spark.createDataFrame(
        [(1, "a b c", "s", 7), (1, "a b c", "s", 7), (2, None, "s", 1), (None, "", None, 2), (4, "w " * 50, "t", 3)],
        "doc_id long, text string, source string, size int")
    mixed = mix_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.join(docs.distinct(), docs.columns, "left_anti").where(F.col("doc_id").isNotNull()
                                                                          & F.col("text").isNotNull()).count() == 0
    assert mix_documents(docs.limit(0)).count() == 0
    assert mix_documents(docs.where("text is null")).count() == 0
