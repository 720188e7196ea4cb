"""Claims, allocations and totals derived from rebates, on made-up terms and purchases."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shelfledger.config import DEFAULT
from shelfledger.operators import contracts as ct
from shelfledger.operators import progressive as pg
from shelfledger.operators import standard as st

DEC = dt.date(2025, 12, 1)
LEDGER = ("entity string, country_code string, supplier_id string, source string, order_id string, sku string, "
          "ledger_date timestamp_ntz, month date, is_store boolean, net_cost double, gross_cost double, delivered_qty bigint, "
          "returned_qty bigint")
ATTRS = ("entity string, sku string, master_product_id string, brand_id string, brand_name string, category_ids array<string>, "
         "leaf_category_id string")
TERM = ("term_id string, sup_id bigint, name string, value decimal(18,4), value_type string, applicability string, scope_ids string")


def purchase(sku, amount, supplier="7", month=DEC, order="o1", returned=0, store=False, day=5):
    return ("E", "at", supplier, "orderline", order, sku, dt.datetime(month.year, month.month, day, 9), month, store, 1.0, 1.2, amount, returned)


def terms(spark, rows):
    none = {c: F.lit(None).cast("string") for c in ("brand_id", "brand_name", "scope_name", "currency")}
    dates = {c: F.lit(None).cast("date") for c in ("end_date", "contract_end", "contract_effective_end")}
    return spark.createDataFrame(rows, TERM).withColumns(none | dates | {
        "cluster": F.lit("standard"), "country_code": F.lit("at"), "contract_id": F.lit("c"), "term_type": F.lit("Rebate"),
        "frequency": F.lit("Monthly"), "status_used": F.lit("Active"), "start_used": F.lit(dt.date(2025, 1, 1)),
        "period_start": F.lit(DEC), "period_end": F.lit(dt.date(2026, 1, 1)), "is_payout": F.lit(True), "month": F.lit(DEC)})


@pytest.fixture
def attrs(spark):
    return spark.createDataFrame([("E", s, f"p{s}", None, None, ["k"], "k") for s in "ab"], ATTRS)


def test_covered_and_uncovered_purchases_add_up(spark, attrs):
    ledger = spark.createDataFrame([
        purchase("a", 60), purchase("a", 60), purchase("a", 0, returned=20), purchase("b", 50), purchase("z", 9, supplier=None),
        purchase("b", 5, supplier="8")], LEDGER)
    listed = "Specific Master Products"
    found = terms(spark, [("t1", 7, "Volume Rebate", Decimal(5), "Percentage", listed, "pa"),
                          ("t2", 7, "Listing Fee", Decimal(100), "Absolute", listed, "PA, px"),
                          ("t3", 7, "Other", Decimal(1), "Percentage", listed, "px")])
    got = {r.supplier_id: tuple(r)[2:] for r in st.uncovered_purchases(ledger, found, attrs).collect()}
    assert got == {"7": (150.0, 100.0, 50.0, 2), "8": (5.0, 0.0, 5.0, 0), None: (9.0, 0.0, 9.0, 0)}


def priced(ledger, found, attrs):
    shares = ledger.select("country_code", "supplier_id", "sku", "month").distinct().withColumns(
        {f"share_sku_in_{c}": F.lit(0.5) for c in ("supplier", "brand", "categ_1", "categ_2", "categ_3", "categ_4")})
    pairs = st.term_applicability(st.term_line_matches(ledger, found, attrs, shares))
    return st.standard_rebates(st.percentage_rebates(pairs, DEFAULT), st.absolute_rebates(pairs))


def test_statement_totals_count_each_line_once(spark, attrs):
    ledger = spark.createDataFrame([purchase("a", 100), purchase("b", 10, order="o2", returned=4),
                                    # alike but for the warehouse
                                    purchase("b", 10, order="o2", returned=4, store=True)], LEDGER)
    whole = "All Master Products"
    found = terms(spark, [("t1", 7, "Volume Rebate", Decimal(5), "Percentage", whole, None),
                          ("t2", 7, "Bonus", Decimal(2), "Percentage", "Specific Master Products", "pa"),
                          ("t3", 7, "Bonus", Decimal(2), "Percentage", "Specific Master Products", "pa,pb"),
                          ("t4", 7, "Listing Fee", Decimal(100), "Absolute", whole, None)])
    got = {r.name: tuple(r)[5:] for r in st.statement_totals(priced(ledger, found, attrs)).collect()}
    supplier = (110.0, 4.0, 132.0, 4.8)
    assert got == {"Volume Rebate": (*supplier, 120.0, 8.0, 144.0, 9.6), "Bonus": (*supplier, 120.0, 8.0, 144.0, 9.6)}


def test_rebate_history_leaves_out_front_margin_and_allowances(spark):
    rows = [("Volume Rebate", "Rebate", 1.236), ("Distribution Allowance", "Rebate", 2.0), ("Volume Rebate", "Frontmargin", 50.0),
            ("Volume Rebate", None, 1.0)]
    rebates = spark.createDataFrame(rows, "name string, term_type string, rebate double").withColumns(
        {"settled_month": F.lit(DEC), "country_code": F.lit("at"), "supplier_id": F.lit("7"), "sku": F.lit("a")})
    assert [tuple(r) for r in st.rebate_history(rebates).collect()] == [(DEC, "at", 7, "a", 4.24, 2.236)]


def test_paid_rebates_are_shared_by_spend(spark):
    monthly = {"sum_m0": 0, "sum_q0": 1}
    paid = spark.createDataFrame([("at", "1", t, f, True, 50.0) for t, f in (("m", "Monthly"), ("q", "quarterly"), ("none", "Monthly"))]
                                 + [("at", "1", "m", "Monthly", False, 0.0)],
                                 "country_code string, principal_id string, term_id string, frequency string, "
                                 "valid_progressive_flag boolean, calculated_progressive_rebate double")
    parts = [("m", "1", 1500.0, 1.0), ("m", "2", 1000.0, 1.0), ("m", "3", 0.0, 1.0), ("q", "1", 9.0, 300.0), ("q", "2", 9.0, -100.0),
             ("none", "1", 0.1 + 0.2, 0.0), ("none", "2", -0.3, 0.0)]
    suppliers = spark.createDataFrame([("at", "1", *p) for p in parts],
                                      "country_code string, principal_id string, term_id string, supplier_id string, " +
                                      ", ".join(f"{c} double" for c in monthly))
    for c in ("sum_m1", "sum_m12", "sum_q1", "sum_q4", "sum_ytd", "sum_lytd"):
        suppliers = suppliers.withColumn(c, F.lit(0.0))
    got = {(r.term_id, r.supplier_id): (r.spend, r.allocated) for r in pg.progressive_allocation(paid, suppliers).collect()}
    assert got == {("m", "1"): (1500.0, 30.0), ("m", "2"): (1000.0, 20.0), ("q", "1"): (300.0, 75.0), ("q", "2"): (-100.0, -25.0),
                   ("none", "1"): (0.0, 50.0)}


def test_principals_are_not_followed_further(spark):
    amounts = spark.createDataFrame([("at", s, "a", DEC, "E", 10.0, 12.0) for s in ("1", "2", "3", None)],
                                    "country_code string, supplier_id string, sku string, month date, entity string, net_amount double, "
                                    "gross_amount double")
    principals = spark.createDataFrame([(3, "at", 2), (2, "at", 1), (1, "hu", 9)],
                                       "division_supplier_id long, country_code string, principal_supplier_id long")
    got = {r.supplier_id: r.principal_id for r in pg.principal_monthly_spend(amounts, DEFAULT, principals).collect()}
    assert got == {"1": "1", "2": "1", "3": "2"}


def test_only_applying_accepted_informal_terms_are_priced(spark, attrs):
    day = dt.date
    rows = [  # id, stage, type, account, name, applicability, frequency, start, end, end of the agreement
        ("pays", "Accepted", "Informal (No Contract)", "a7", "Volume Rebate", "Monthly", day(2025, 12, 31), None, None),
        ("idle", "Accepted", "Informal (No Contract)", "a8", "Volume Rebate", "Annually", day(2025, 1, 1), None, DEC),
        ("later", "Accepted", "Informal (No Contract)", "a7", "Volume Rebate", "Monthly", day(2026, 1, 1), None, None),
        ("over", "Accepted", "Informal (No Contract)", "a7", "Volume Rebate", "Monthly", day(2025, 1, 1), day(2025, 11, 30), day(2026, 1, 1)),
        ("tiers", "Accepted", "Informal (No Contract)", "a7", "Progressive Rebate", "Monthly", day(2025, 1, 1), None, None),
        ("signed", "Accepted", "Contract", "a7", "Volume Rebate", "Monthly", day(2025, 1, 1), None, None),
        ("open", "Negotiation", "Informal (No Contract)", "a7", "Volume Rebate", "Monthly", day(2025, 1, 1), None, None),
        ("nobody", "Accepted", "Informal (No Contract)", "gone", "Volume Rebate", "Monthly", day(2025, 1, 1), None, None)]
    opportunities = spark.createDataFrame(rows, "term_id string, stage string, agreement_type string, account_id string, name string, "
                                                "frequency string, start_date date, end_date date, opp_end_date date")
    opportunities = opportunities.withColumns(
        {c: F.lit(v) for c, v in (("opp_id", "opp"), ("entity", "E"), ("country_code", "at"), ("value_type", "Percentage"),
                                  ("applicability", "All Master Products"), ("term_type", "Rebate"), ("currency", "EUR"))}
        | {c: F.lit(None).cast("string") for c in ("brand_id", "brand_name", "scope_ids", "scope_name")}
        | {"value": F.lit(5).cast("decimal(18,4)"), "opp_start_date": F.col("start_date")})
    accounts = spark.createDataFrame([("a7", 7, "f", "o", "at"), ("a8", 8, "f", "o", "at")],
                                     "account_id string, sup_id long, finance_id string, owner_id string, country_code string")
    found = st.settlement_periods(ct.informal_terms(opportunities, accounts, DEFAULT, DEC), DEFAULT, DEC)
    # Bought before the term starts, in the same settlement period.
    ledger = spark.createDataFrame([purchase("a", 100)], LEDGER)
    got = {r.term_id: (r.supplier_id, r.rebate) for r in st.informal_rebates(found, priced(ledger, found, attrs)).collect()}
    assert got == {"pays": (7, 5.0), "idle": (8, 0.0)}


def test_retro_claims_of_a_range_equal_single_months(spark, attrs):
    day, ts = dt.date, dt.datetime
    contracts = spark.createDataFrame([
        ("old1", "Inactive", day(2025, 6, 30), ts(2024, 1, 15), ts(2025, 11, 10), "acc"),
        ("old2", "Inactive", day(2025, 5, 31), ts(2023, 1, 15), ts(2025, 12, 10), "acc"),
        ("new", "Active", None, ts(2025, 12, 3), ts(2025, 12, 3), "acc")],
        "contract_id string, status string, end_date date, activated_at timestamp, modified_at timestamp, account_id string")
    kinds = [(name, kind, old, new) for name, kind, old, new in (
        ("Volume Rebate", "Percentage", 3, 5), ("Listing Fee", "Absolute", 100, 300), ("Progressive Rebate", "Percentage", 1, 9),
        ("Bonus", "Percentage", 5, 5))]
    rows = [(f"{c}-{name}", c, "E", "g", name, None, None, None, kind, Decimal(new if c == "new" else old), day(2025, 10, 1),
             "All Master Products", None, "EUR") for c in ("old1", "old2", "new") for name, kind, old, new in kinds]
    contract_terms = spark.createDataFrame(rows, "term_id string, contract_id string, entity string, global_supplier_id string, name string, "
                                                 "brand_name string, scope_name string, scope_ids string, value_type string, value decimal(18,4), "
                                                 "start_date date, applicability string, brand_id string, currency string")
    accounts = spark.createDataFrame([("acc", 7, "f", "o", "at")],
                                     "account_id string, sup_id long, finance_id string, owner_id string, country_code string")
    octo, nov = day(2025, 10, 1), day(2025, 11, 1)
    ledger = spark.createDataFrame([purchase("a", 1000, month=octo, day=31), purchase("a", 500, month=nov), purchase("b", 9, "8", nov)], LEDGER)
    shares = spark.createDataFrame([("at", "7", "a", m, 0.25) for m in (octo, nov)],
                                   "country_code string, supplier_id string, sku string, month date, share_sku_in_supplier double")
    shares = shares.withColumns({f"share_sku_in_{c}": F.lit(None).cast("double") for c in ("brand", "categ_1", "categ_2", "categ_3", "categ_4")})

    def claims(*months):
        retro = ct.retro_terms(ct.retro_rate_changes(contracts, contract_terms, *months), contract_terms, accounts)
        found = st.retro_claims(st.retro_rebates(retro, ledger, attrs, shares, DEFAULT, F.col("booked_month")))
        return {(r.booked_month, r.term_id, r.affected_month): (r.value_type, r.supplier_id, round(r.rebate, 6)) for r in found.collect()}

    volume, fee = "new-Volume Rebate", "new-Listing Fee"
    expected = {(nov, volume, octo): ("Percentage", 7, 20.0), (nov, fee, octo): ("Absolute", 7, 50.0),
                (DEC, volume, octo): ("Percentage", 7, 20.0), (DEC, fee, octo): ("Absolute", 7, 50.0),
                (DEC, volume, nov): ("Percentage", 7, 10.0), (DEC, fee, nov): ("Absolute", 7, 50.0)}
    assert claims(nov, DEC) == claims(nov) | claims(DEC) == expected


def test_accruals_of_a_period_add_up_to_its_rebate(spark, attrs):
    months = [dt.date(2025, m, 1) for m in (9, 10, 11, 12)]
    ledger = spark.createDataFrame([purchase(s, 100, month=m, order=f"{s}{m}") for m in months for s in "ab"], LEDGER)
    # A quarterly and a yearly term on the SKU a, a quarterly one that ends in October, a monthly one on
    # all other SKUs that gives way to none of them, and a quarterly one that gives way to the first.
    listed, other = "Specific Master Products", "All Other Master Products"
    quarter, year, gone, rest, way = (
        (name, 7, kind, Decimal(rate), "Percentage", scope, ids) for name, kind, rate, scope, ids in (
            ("quarter", "A", 5, listed, "pa"), ("year", "B", 1, listed, "pa"), ("gone", "C", 2, listed, "pa"),
            ("rest", "A", 3, other, None), ("way", "A", 4, other, None)))
    frames = []
    for m in months:
        q = dt.date(2025, 7 if m.month == 9 else 10, 1)
        ends = {"quarter": (q, 3), "year": (dt.date(2025, 1, 1), 12), "gone": (q, 3), "rest": (m, 1), "way": (q, 3)}
        for t in (quarter, year, rest, way) + ((gone,) if m.month < 11 else ()):
            start, length = ends[t[0]]
            frames.append(terms(spark, [t]).withColumns({
                "month": F.lit(m), "period_start": F.lit(start), "period_end": F.add_months(F.lit(start), length),
                "is_payout": F.add_months(F.lit(start), length - 1) == F.lit(m)}))
    found = frames[0]
    for f in frames[1:]:
        found = found.unionByName(f)
    pairs = st.percentage_rebates(st.term_applicability(st.term_line_matches(ledger, found, attrs, None)), DEFAULT)
    got = {}
    for r in st.rebate_accruals(st.earned_rebates(pairs), found).orderBy("month").collect():
        got.setdefault(r.term_id, []).append((r.month.month, r.earned, r.accrued, r.is_payout))
    assert got["quarter"] == [(9, 5, 5, True), (10, 5, 5, False), (11, 10, 5, False), (12, 15, 5, True)]
    assert got["year"] == [(9, 1, 1, False), (10, 2, 1, False), (11, 3, 1, False), (12, 4, 1, True)]
    assert got["gone"] == [(9, 2, 2, True), (10, 2, 2, False), (11, 0, -2, False)]
    paid = st.standard_rebates(pairs, pairs.limit(0)).groupBy("settled_month", "term_id").agg(F.round(F.sum("rebate"), 2).alias("paid"))
    earned = {(r.month, r.term_id): r.earned for r in st.rebate_accruals(st.earned_rebates(pairs), found).where("is_payout and earned != 0").collect()}
    assert earned == {(r.settled_month, r.term_id): r.paid for r in paid.collect()}


def test_settlement_has_one_row_per_supplier_with_all_kinds(spark):
    rows = lambda *r: spark.createDataFrame(r, "country_code string, supplier_id string, rebate double")
    parts = (st.settlement_parts("standard", rows(("at", "7", 10.004), ("at", "7", 5.0), ("at", None, 9.0)), DEC)
             .unionByName(st.settlement_parts("informal", rows(("at", "8", 0.0), ("de", "7", 1.0)), DEC))
             .unionByName(st.settlement_parts("progressive", rows(("at", "7", 50.0)), DEC)))
    got = sorted(tuple(r)[1:] for r in st.supplier_settlement(parts).collect())
    assert got == [("at", 7, 15.0, 0.0, 0.0, 50.0, 65.0), ("at", 8, 0.0, 0.0, 0.0, 0.0, 0.0), ("de", 7, 0.0, 0.0, 1.0, 0.0, 1.0)]


def test_yearly_progressive_terms_count_in_december_only(spark):
    allocation = spark.createDataFrame([("year", 5.0), ("once", 6.0), ("month", 7.0)], "term_id string, allocated double")
    found = spark.createDataFrame([("year", "Annually "), ("once", "one time"), ("month", "Monthly")], "term_id string, frequency string")
    counted = lambda month: {r.term_id for r in pg.settled_allocation(allocation, found, month).collect()}
    assert counted(DEC) == {"year", "once", "month"} and counted(dt.date(2025, 11, 1)) == {"month"}
