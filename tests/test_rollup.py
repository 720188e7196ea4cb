import itertools
import random

import pyarrow as pa
from pyspark.sql import functions as F

from shelfledger.operators import rollup as ru


def _facts(spark, n=400, seed=7):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        rows.append((
            rnd.choice(["E1", "E2"]), rnd.choice(["2025-10-01", "2025-11-01"]), "Q4-2025",
            rnd.choice(["p1", "p2"]), rnd.choice(["s1", "s2", "s3"]), rnd.choice(["o1", None]),
            rnd.choice(["b1", "b2"]), rnd.choice(["l1", "l2"]), rnd.choice(["m1", "m2"]),
            rnd.choice(["t1", "t2"]), rnd.choice(["k1", "k2", "k3", "k4", None]),
            rnd.randint(0, 5)))
    schema = ("entity string, month string, quarter string, principal_id string, "
              "supplier_id string, brand_owner string, brand string, level_one string, "
              "level_two string, level_three string, sku string, sold int")
    return rows, spark.createDataFrame(rows, schema)


def test_conditional_distinct_counts_match_brute_force(spark):
    rows, facts = _facts(spark)
    from pyspark.sql import functions as F
    out = ru.scorecard_rollup(
        facts, sums={"sold": F.col("sold")},
        distincts={"all_skus": ("sku", None), "selling": ("sku", F.col("sold") > 2)})
    got = {tuple(r[k] for k in ru.KEY): (r.all_skus, r.selling, r.sold) for r in out.collect()}
    cols = ["entity", "month", "quarter", "principal_id", "supplier_id", "brand_owner", "brand",
            "level_one", "level_two", "level_three", "sku", "sold"]
    idx = {c: i for i, c in enumerate(cols)}
    checked = 0
    for dims in ru.dimension_sets():
        keyf = lambda r: (r[idx["entity"]], r[idx["month"]]) + tuple(r[idx[d]] for d in dims)
        groups = {}
        for r in rows:
            groups.setdefault(keyf(r), []).append(r)
        for k, members in groups.items():
            skus = {r[idx["sku"]] for r in members if r[idx["sku"]] is not None}
            selling = {r[idx["sku"]] for r in members
                       if r[idx["sku"]] is not None and r[idx["sold"]] > 2}
            sold = sum(r[idx["sold"]] for r in members)
            matches = [v for key, v in got.items()
                       if key[0] == k[0] and key[1] == k[1] and key[2] == "Monthly"
                       and set(filter(None, [key[5]])) <= set(filter(None, k[2:]))
                       and v[2] == sold and v[0] == len(skus) and v[1] == len(selling)]
            assert matches, (dims, k)
            checked += 1
    assert checked > 50
    assert len(got) == len(set(got))


def test_owners_too_large_for_a_task_get_the_same_measures(spark):
    _, facts = _facts(spark)
    roll_up = lambda **options: ru.scorecard_rollup(
        facts, sums={"sold": F.col("sold")}, maxes={"most": F.col("sold")},
        distincts={"skus": ("sku", None), "selling": ("sku", F.col("sold") > 2), "brands": ("brand", None)}, **options)
    rows = lambda df: sorted(map(str, df.collect()))
    usual = rows(roll_up())
    assert len(usual) > 100
    # Some owners, and all of them
    assert usual == rows(roll_up(most_rows=90)) == rows(roll_up(most_rows=0))


def test_facts_are_not_copied_for_every_grouping_set(spark):
    _, facts = _facts(spark)
    out = ru.scorecard_rollup(facts, sums={"sold": F.col("sold")})
    assert "spark_grouping_id" not in out._jdf.queryExecution().optimizedPlan().toString()


def test_tasks_take_owners_as_a_whole(monkeypatch):
    monkeypatch.setattr(ru, "ROWS_AT_ONCE", 3)
    owners = [1, 1, 2, 2, 2, 2, 2, 3, 4]
    batches = [pa.record_batch({"_owner": owners[i:i + 2]}) for i in range(0, len(owners), 2)]
    taken = [t["_owner"].to_pylist() for t in ru._whole_owners(iter(batches))]
    assert sum(taken, []) == owners and len(taken) > 1
    assert all(not set(a) & set(b) for a, b in itertools.combinations(taken, 2))


def test_equal_facts_are_added_up_before_they_are_dealt_out(spark, monkeypatch):
    rows, facts = _facts(spark)
    dealt = []
    monkeypatch.setattr(ru, "reuse", lambda df: dealt.append(df) or df)
    roll_up = lambda facts: {tuple(r)[:-2]: tuple(r)[-2:] for r in ru.scorecard_rollup(
        facts, sums={"sold": F.col("sold")}, distincts={"skus": ("sku", None)}).collect()}
    once, thrice = roll_up(facts), roll_up(facts.union(facts).union(facts))
    assert dealt[1].count() == dealt[0].count() == len({r[:-1] for r in rows}) < len(rows)
    assert thrice == {key: (3 * sold, skus) for key, (sold, skus) in once.items()}
