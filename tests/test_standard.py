import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfledger.config import DEFAULT
from shelfledger.operators import standard as st

PERIOD_SCHEMA = ("term_id string, frequency string, country_code string, start_used date, "
                 "status_used string, end_date date, contract_effective_end date, "
                 "contract_end date")


def test_settlement_periods(spark):
    d = dt.date
    terms = spark.createDataFrame([
        ("m", "Monthly", "at", d(2025, 1, 1), "Active", None, None, None),
        ("q", "QUARTERLY", "at", d(2025, 1, 1), "Active", None, None, None),
        ("y", "Annually", "at", d(2025, 1, 1), "Active", None, None, None),
        ("o", "One time", "at", d(2025, 1, 1), "Active", None, None, None),
        ("g", "Quarterly", "gr", d(2025, 1, 1), "Active", None, None, None),
    ], PERIOD_SCHEMA)
    nov = {r.term_id: (r.period_start, r.period_end, r.is_payout) for r in
           st.settlement_periods(terms, DEFAULT, d(2025, 11, 1)).collect()}
    assert nov == {"m": (d(2025, 11, 1), d(2025, 12, 1), True),
                   "q": (d(2025, 10, 1), d(2026, 1, 1), False),
                   "y": (d(2025, 1, 1), d(2026, 1, 1), False),
                   "o": (d(2025, 1, 1), d(2026, 1, 1), False),
                   "g": (d(2025, 11, 1), d(2025, 12, 1), True)}
    dec = {r.term_id: r.is_payout for r in
           st.settlement_periods(terms, DEFAULT, d(2025, 12, 1)).collect()}
    assert all(dec.values())


PAIR_SCHEMA = ("pair string, applicability string, scope_ids string, t_brand_id string, "
               "scope_name string, t_brand_name string, brand_id string, brand_name string, "
               "category_ids array<string>, master_product_id string, leaf_category_id string")


def test_term_applicability_labels(spark):
    pairs = spark.createDataFrame([
        ("all", "all master products", None, None, None, None, "b1", "Acme", ["c1"], "p1", "c1"),
        ("brand_id", "Brand", None, " B1 ", None, None, "b1", "Acme", ["c1"], "p1", "c1"),
        ("brand_name", "Brand", None, None, "acme ", None, "b9", "Acme", ["c1"], "p1", "c1"),
        ("brand_miss", "Brand", None, "b2", "Other", "Other", "b1", "Acme", ["c1"], "p1", "c1"),
        ("categ", "Category", "X1, C2", None, None, None, "b1", "Acme", ["c1", "c2"], "p1",
         "c2"),
        ("sku", "Specific Master Products", "p0,P1", None, None, None, "b1", "Acme", ["c1"],
         "p1", "c1"),
        ("sku_miss", "Specific Master Products", "p0", None, None, None, "b1", "Acme", ["c1"],
         "p1", "c1"),
        # an "all other" term with an empty scope matches every product
        ("other_empty", "All Other Master Products", None, None, None, None, "b1", "Acme",
         ["c1"], "p1", "c1"),
        ("other_miss", "All Other Master Products", "c9", "b9", "Zed", "Zed", "b1", "Acme",
         ["c1"], "p1", "c1"),
    ], PAIR_SCHEMA)
    got = {r.pair: r.label for r in st.term_applicability(pairs).collect()}
    assert got == {"all": "1_valid_sup", "brand_id": "2_valid_brand",
                   "brand_name": "2_valid_brand", "brand_miss": "not_valid",
                   "categ": "3_valid_categ", "sku": "4_valid_sku", "sku_miss": "not_valid",
                   "other_empty": "5_valid_other_skus", "other_miss": "not_valid"}


REBATE_SCHEMA = ("term_id string, order_id string, sku string, label string, name string, "
                 "value_type string, value decimal(18,4), net_cost double, delivered_qty bigint, "
                 "returned_qty bigint, is_store boolean, entity string, country_code string, "
                 "contract_id string, term_type string, is_payout boolean")


def test_percentage_rebates_and_precedence(spark):
    from decimal import Decimal
    rows = spark.createDataFrame([
        ("t5", "o1", "x", "1_valid_sup", "Volume Rebate", "Percentage", Decimal(5), 10.0, 100,
         20, False, "QK_AT", "at", "c1", "Rebate", True),
        ("tda", "o1", "x", "1_valid_sup", "Distribution Allowance ", "Percentage", Decimal(5),
         10.0, 100, 20, True, "QK_PL", "pl", "c1", "Rebate", True),
        ("tbrand", "o2", "a", "2_valid_brand", "Brand Rebate", "Percentage", Decimal(5), 1.0,
         100, 0, False, "QK_AT", "at", "c2", "Rebate", True),
        ("tother", "o2", "a", "5_valid_other_skus", "Brand Rebate", "Percentage", Decimal(2),
         1.0, 100, 0, False, "QK_AT", "at", "c2", "Rebate", True),
        ("tother", "o3", "b", "5_valid_other_skus", "Brand Rebate", "Percentage", Decimal(2),
         1.0, 100, 0, False, "QK_AT", "at", "c2", "Rebate", True),
        ("tlate", "o4", "b", "1_valid_sup", "Volume Rebate", "Percentage", Decimal(2),
         1.0, 100, 0, False, "QK_AT", "at", "c3", "Rebate", False),
    ], REBATE_SCHEMA).withColumn("settled_month", F.lit(dt.date(2025, 12, 1)))
    pct = {(r.term_id, r.sku): r.rebate for r in st.percentage_rebates(rows, DEFAULT).collect()}
    assert pct[("t5", "x")] == pytest.approx(40.0)
    assert pct[("tda", "x")] == 0.0
    absolute = st.percentage_rebates(rows, DEFAULT).limit(0)
    paid = {(r.term_id, r.sku): r.rebate
            for r in st.standard_rebates(st.percentage_rebates(rows, DEFAULT), absolute).collect()}
    assert paid == {("t5", "x"): pytest.approx(40.0), ("tbrand", "a"): pytest.approx(5.0),
                    ("tother", "b"): pytest.approx(2.0)}


def test_absolute_rebates_spread_by_share(spark):
    from decimal import Decimal
    m = dt.date(2025, 12, 1)
    at = dt.datetime(2025, 12, 3)
    schema = ("term_id string, sku string, label string, value_type string, "
              "value decimal(18,4), ledger_date timestamp_ntz, order_id string, source string, "
              "tier_number double, month date, share_sku_in_supplier double, "
              "share_sku_in_brand double, share_sku_in_categ_1 double, "
              "share_sku_in_categ_2 double, share_sku_in_categ_3 double, "
              "share_sku_in_categ_4 double")
    rows = spark.createDataFrame([
        ("t", "a", "1_valid_sup", "Absolute", Decimal(1000), at, "o1", "orderline", None, m,
         0.75, None, None, None, None, None),
        # a second line of the same SKU and term is not paid again
        ("t", "a", "1_valid_sup", "Absolute", Decimal(1000), dt.datetime(2025, 12, 9), "o2",
         "orderline", None, m, 0.75, None, None, None, None, None),
        ("t", "b", "1_valid_sup", "Absolute", Decimal(1000), at, "o3", "orderline", None, m,
         0.25, None, None, None, None, None),
        ("s", "c", "4_valid_sku", "Absolute", Decimal(300), at, "o4", "orderline", None, m,
         None, None, None, None, None, None),
        # the share is the SKU's in the settled month, whenever its earliest line was
        ("q", "d", "1_valid_sup", "Absolute", Decimal(500), dt.datetime(2025, 10, 2), "o5",
         "orderline", None, dt.date(2025, 10, 1), 0.5, None, None, None, None, None),
        # no spend in the settled month: no share, no rebate
        ("q", "e", "1_valid_sup", "Absolute", Decimal(500), dt.datetime(2025, 10, 2), "o6",
         "orderline", None, dt.date(2025, 10, 1), None, None, None, None, None, None),
    ], schema).withColumn("settled_month", F.lit(m))
    got = {(r.term_id, r.sku): (r.rebate, r.order_id, r.delivered_qty)
           for r in st.absolute_rebates(rows).collect()}
    assert got == {("t", "a"): (750.0, None, 0), ("t", "b"): (250.0, None, 0),
                   ("s", "c"): (300.0, None, 0), ("q", "d"): (250.0, None, 0)}


def test_retro_terms_pay_each_affected_month_by_standard_rules(spark):
    from decimal import Decimal
    oct_, nov, dec = dt.date(2025, 10, 1), dt.date(2025, 11, 1), dt.date(2025, 12, 1)
    ledger = spark.createDataFrame([
        ("QK_AT", "at", "7", "orderline", f"{sku}{m.month}", sku, dt.datetime(2025, m.month, 5), m, False, 10.0, 12.0, 100, 0)
        for m in (oct_, nov) for sku in ("a", "b")],
        "entity string, country_code string, supplier_id string, source string, order_id string, sku string, "
        "ledger_date timestamp_ntz, month date, is_store boolean, net_cost double, gross_cost double, "
        "delivered_qty bigint, returned_qty bigint")
    terms = spark.createDataFrame([
        (term, "old", m, Decimal(value), "Retro", "Monthly", m, end, 7, "at", "QK_AT", name, scope, None, None, ids,
         None, "EUR", kind, "c1")
        for m, end in ((oct_, dt.date(2025, 10, 31)), (nov, dt.date(2025, 11, 30)))
        for term, value, name, scope, ids, kind in (
            ("listed", 2, "Volume Rebate", "Specific Master Products", "pa", "Percentage"),
            ("others", 1, "Volume Rebate", "All Other Master Products", "pa", "Percentage"),
            ("lump", 100, "Listing Support", "All Master Products", None, "Absolute"))],
        "new_term_id string, old_term_id string, affected_month date, value decimal(18,4), term_type string, "
        "frequency string, start_date date, end_date date, sup_id bigint, country_code string, entity string, "
        "name string, applicability string, brand_id string, brand_name string, scope_ids string, "
        "scope_name string, currency string, value_type string, contract_id string")
    attrs = spark.createDataFrame(
        [("QK_AT", sku, f"p{sku}", None, None, ["c"], "c") for sku in ("a", "b")],
        "entity string, sku string, master_product_id string, brand_id string, brand_name string, "
        "category_ids array<string>, leaf_category_id string")
    shares = spark.createDataFrame(
        [("at", "7", sku, m, share) for m, a in ((oct_, 0.75), (nov, 0.4)) for sku, share in (("a", a), ("b", 1 - a))],
        "country_code string, supplier_id string, sku string, month date, share_sku_in_supplier double")
    for name in ("brand", "categ_1", "categ_2", "categ_3", "categ_4"):
        shares = shares.withColumn(f"share_sku_in_{name}", F.lit(None).cast("double"))
    rows = st.retro_rebates(terms, ledger, attrs, shares, DEFAULT, dec).collect()
    assert {r.month for r in rows} == {r.settled_month for r in rows} == {dec}
    got = {(r.term_id, r.sku, r.affected_month): round(r.rebate, 6) for r in rows}
    assert len(got) == len(rows)
    # The all-other term gives way to the listed one on SKU a.
    assert got == {("listed", "a", oct_): 20.0, ("listed", "a", nov): 20.0,
                   ("others", "b", oct_): 10.0, ("others", "b", nov): 10.0,
                   ("lump", "a", oct_): 75.0, ("lump", "b", oct_): 25.0,
                   ("lump", "a", nov): 40.0, ("lump", "b", nov): 60.0}
