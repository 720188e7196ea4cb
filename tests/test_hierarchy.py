import pytest

from shelfledger.config import DEFAULT
from shelfledger.operators import hierarchy as hi

ACCOUNT_SCHEMA = "entity string, account_id string, parent_account_id string, sup_id bigint"


def test_roots_and_dangling_links(spark):
    accounts = spark.createDataFrame([
        ("E", "r", None, 1), ("E", "a", "r", 2), ("E", "b", "a", 3), ("E", "c", "b", 4),
        ("E", "x", "missing", 5), ("E", "y", "x", 6),
        # the same id in another entity is another account
        ("F", "a", None, 7),
    ], ACCOUNT_SCHEMA)
    roots = {(r.entity, r.account_id): (r.root_account_id, r.depth)
             for r in hi.supplier_roots(accounts, DEFAULT).collect()}
    assert roots == {("E", "r"): ("r", 0), ("E", "a"): ("r", 1), ("E", "b"): ("r", 2),
                     ("E", "c"): ("r", 3), ("F", "a"): ("a", 0)}
    h = {r.account_id: r for r in
         hi.supplier_hierarchy(hi.supplier_roots(accounts, DEFAULT), accounts)
         .filter("entity = 'E'").collect()}
    assert [(m.sup_id, m.account_id) for m in h["c"].family] == [(1, "r"), (2, "a"), (3, "b"),
                                                                 (4, "c")]
    assert h["a"].is_parent and not h["c"].is_parent


def test_cycle_fails(spark):
    accounts = spark.createDataFrame(
        [("E", "a", "b", 1), ("E", "b", "a", 2), ("E", "r", None, 3)], ACCOUNT_SCHEMA)
    with pytest.raises(hi.HierarchyError):
        hi.supplier_roots(accounts, DEFAULT)


def test_payment_days(spark):
    # Payment-term texts below are made up for the test.
    df = spark.createDataFrame(
        [("0005",), ("Z114",), ("Net 45 days",), ("Days_30_End_Of_Month",), ("Z060",),
         ("AB12",), ("",), (None,), ("whatever",), ("0008",)], "payment_term string")
    got = [r.d for r in df.select(hi.payment_days("payment_term").alias("d")).collect()]
    assert got == [30, 14, 45, 30, 60, 12, None, None, None, 90]
