"""Near duplicates against a search over all pairs. All texts are made up here."""

import random

import pytest

from shelfledger.llm.near_duplicates import SMALL_KEY, drop_near_duplicates, find_near_duplicates

SCHEMA = "doc_id long, text string, kept string, key string"


def shingles(text):
    fold = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        fold = fold.replace(space, " ")
    words = [w for w in fold.split(" ") if w]
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def brute_force(texts):
    """Components over all pairs of texts, by smallest doc_id."""
    sets = {i: shingles(t) for i, t in texts}
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(sets)
    for i in ids:
        for j in ids:
            both = len(sets[i] & sets[j])
            if i < j and both and 100 * both >= 75 * (len(sets[i]) + len(sets[j]) - both):
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    return {i: (len(sets[i]), root(i)) for i in ids}


@pytest.fixture(scope="module")
def texts():
    """Groups of edited copies, more than fit under one small key, beside unrelated texts."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(3000)]
    rows = []
    for copies in (1, 1, 2, 3, 8, 3 * SMALL_KEY):
        base = rng.choices(words, k=rng.randint(80, 200))
        for _ in range(copies):
            text = list(base)
            for _ in range(rng.randint(0, 3)):
                text[rng.randrange(len(text))] = rng.choice(words)
            rows.append(" ".join(text))
    rows += [rows[-1]] * 40 + [rows[0].upper(), "one two", "One\tTWO", "one two three", "", " \n ", None,
                               "same " * 500, "same " * 7, " ".join(rng.choices(words, k=60_000))]
    rng.shuffle(rows)
    return list(enumerate(rows, start=100))


def test_components_equal_brute_force(spark, texts):
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in texts], SCHEMA).repartition(5)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in find_near_duplicates(docs).collect()}
    assert found == brute_force(texts)


def test_separately_edited_copies_of_one_original(spark):
    """The copies resemble the original, but not each other."""
    rng = random.Random(8)
    words = [f"w{i}" for i in range(5000)]
    original = rng.choices(words, k=400)
    rows = [" ".join(original)]
    for _ in range(200):
        text = list(original)
        for at in rng.sample(range(5, 395), rng.randint(8, 12)):
            text[at] = rng.choice(words)
        rows.append(" ".join(text))
    rng.shuffle(rows)
    texts = list(enumerate(rows))
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in texts], SCHEMA)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in find_near_duplicates(docs).collect()}
    assert found == brute_force(texts)


def test_one_document_of_each_component_stays(spark, texts):
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in texts], SCHEMA)
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({c for _, c in brute_force(texts).values()})


def test_rows_without_id_and_repeated_ids(spark):
    text = " ".join(f"v{i}" for i in range(30))
    docs = spark.createDataFrame([(None, text, "", ""), (7, text, "", ""), (7, None, "", ""), (9, text, "", "")], SCHEMA)
    rows = [(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in find_near_duplicates(docs).collect()]
    assert sorted(rows, key=str) == sorted([(None, 26, None, True), (7, 26, 7, True), (7, 0, 7, True),
                                            (9, 26, 7, False)], key=str)
    assert sorted(r.doc_id or 0 for r in drop_near_duplicates(docs).collect()) == [0, 7]


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert find_near_duplicates(docs).count() == 0
    assert drop_near_duplicates(docs).count() == 0
