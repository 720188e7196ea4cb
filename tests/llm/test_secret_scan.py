"""Secret scan: candidates against Python's regular expressions, the forest on held-out rows.

All credentials are random strings made up for the test.
"""

import random
import re

from shelfledger.llm.secret_scan import CANDIDATE, common_words, describe, find_candidates, score, train


def made_up_findings(seed, n):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        secret = i % 2 == 0
        if secret:
            value = "".join(rnd.choice("0123456789abcdef") for _ in range(40)) if i % 4 else (
                "".join(rnd.choice("ABCDEFGHKLMNPQRSTUVWXYZ23456789") for _ in range(20)))
            text = f'{rnd.choice(["token", "api_key", "secret"])} = "{value}"'
        else:
            text = rnd.choice([f"order {rnd.randrange(10**17, 10**18)} was sent", f"see /docs/manual/page{i}/section/index2",
                               f'token = "example-token-value-{i}"', f"the house-on-the-hill-{i} stood"])
        rows.append((i, f"Some words before. {text} and after.", secret))
    return rows


def test_candidates(spark):
    texts = [r[1] for r in made_up_findings(1, 40)] + [None, "", "a1" * 30 + " " + "b2" * 30, "x" * 50, "é" + "9" * 16]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, value string")
    got = sorted((r.doc_id, r.place, r.value, r.before, r.after) for r in find_candidates(docs).collect())
    expected = []
    for i, text in enumerate(texts):
        found = list(re.finditer(CANDIDATE, text or ""))
        for k, m in enumerate(found):
            start = found[k - 1].end() if k else 0
            end = found[k + 1].start() if k + 1 < len(found) else len(text)
            expected.append((i, k, m[0], text[start:m.start()][-60:], text[m.end():end][:60]))
    assert got == expected
    assert find_candidates(docs.limit(0)).count() == 0


def test_held_out_accuracy(spark):
    frame = lambda rows: spark.createDataFrame(rows, "doc_id long, text string, is_secret boolean")
    training, held_out = frame(made_up_findings(2, 600)), frame(made_up_findings(3, 300))
    dictionary = common_words(training)
    labelled = find_candidates(training).join(training.select("doc_id", "is_secret"), "doc_id")
    model = train(describe(labelled, dictionary))
    scored = score(describe(find_candidates(held_out), dictionary), model)
    right = scored.withColumnRenamed("is_secret", "found").join(held_out, "doc_id")
    assert right.where("found = is_secret").count() >= 0.97 * right.count() > 100


def test_labels_of_one_kind_and_no_labels_rule_nothing_out(spark):
    docs = spark.createDataFrame(made_up_findings(4, 30), "doc_id long, text string, is_secret boolean")
    dictionary = common_words(docs)
    candidates = find_candidates(docs)
    described = describe(candidates.join(docs.select("doc_id", "is_secret"), "doc_id"), dictionary)
    for labelled in (described.where("is_secret"), described.where("not is_secret"), described.limit(0)):
        assert train(labelled) is None
    scored = score(describe(candidates, dictionary), None)
    assert scored.where("is_secret and score is null").count() == candidates.count() > 0
