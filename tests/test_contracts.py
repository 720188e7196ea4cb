import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from shelfledger.config import DEFAULT
from shelfledger.operators import contracts as ct

CONTRACT_SCHEMA = ("contract_id string, entity string, country_code string, "
                   "global_supplier_id string, account_id string, status string, "
                   "start_date date, end_date date, effective_end_date date")


def test_contracts_in_force(spark):
    m = dt.date(2025, 12, 1)
    d = dt.date
    contracts = spark.createDataFrame([
        ("c1", "E", "at", "g1", "a1", "Active", d(2025, 1, 1), d(2025, 12, 20), None),
        ("c2", "E", "at", "g1", "a1", "Inactive", d(2024, 1, 1), d(2024, 12, 31), d(2026, 1, 1)),
        ("c3", "E", "at", "g2", "a2", "Inactive", d(2024, 1, 1), d(2024, 12, 31), d(2025, 12, 31)),
        ("c4", "E", "at", "g3", "a3", "Active - Extended", d(2020, 1, 1), d(2020, 12, 31), None),
        ("c5", "E", "at", "g4", "a4", "Active", d(2026, 1, 1), None, None),
        ("c6", "E", "at", "g5", "a5", "Inactive", d(2024, 1, 1), d(2024, 12, 31), d(2025, 11, 30)),
    ], CONTRACT_SCHEMA)
    got = {r.contract_id: r.status_used
           for r in ct.contracts_in_force(contracts, m).collect()}
    # c2 has a qualifying sibling (c1) so it stays out; c3 stands in as extended.
    assert got == {"c1": "Active", "c3": "Active - Extended", "c4": "Active - Extended"}


def test_term_clusters_in_order(spark):
    terms = spark.createDataFrame([
        ("t1", "Progressive Rebate"), ("t2", " Minimum Service Level Rebate "),
        ("t3", "New Launch Discount"), ("t4", "Supplier Account Opening Fee"),
        ("t5", "Volume Rebate"), ("t6", "progressive new launch discount"),
    ], "term_id string, name string")
    got = {r.term_id: r.cluster for r in ct.term_clusters(terms, DEFAULT).collect()}
    assert got == {"t1": "progressive", "t2": "service_level", "t3": "new_launch",
                   "t4": "opening_fee", "t5": "standard", "t6": "progressive"}


def test_valid_term_versions_pick_latest_start_for_extended(spark):
    m = dt.date(2025, 12, 1)
    d = dt.date
    in_force = spark.createDataFrame(
        [("c1", "Active - Extended", "a1", "at", d(2020, 1, 1), d(2020, 12, 31), None),
         ("c2", "Active", "a2", "at", d(2025, 1, 1), None, None)],
        "contract_id string, status_used string, account_id string, country_code string, "
        "start_date date, end_date date, effective_end_date date").withColumn("settled_month", F.lit(m))
    terms = spark.createDataFrame([
        ("t1", "c1", "E", "g1", "Volume Rebate", "Monthly", None, None, d(2020, 1, 1), None, None),
        ("t2", "c1", "E", "g1", "Volume Rebate", "Monthly", None, None, d(2023, 1, 1), None, None),
        ("t3", "c1", "E", "g1", "Volume Rebate", "Monthly", None, None, d(2026, 1, 1), None, None),
        ("t4", "c2", "E", "g2", "Volume Rebate", "Monthly", None, None, d(2025, 3, 15),
         "First Number of Months", 2.0),
    ], "term_id string, contract_id string, entity string, global_supplier_id string, "
       "name string, frequency string, brand_name string, scope_name string, start_date date, "
       "waive_condition string, waive_value double")
    got = {r.term_id: r.start_used
           for r in ct.valid_term_versions(in_force, terms).collect()}
    assert got == {"t2": d(2023, 1, 1), "t4": d(2025, 5, 1)}


TERM_SCHEMA = ("term_id string, contract_id string, entity string, global_supplier_id string, "
               "name string, brand_name string, scope_name string, scope_ids string, "
               "value_type string, value decimal(18,4), start_date date, applicability string, "
               "brand_id string, currency string")


def test_retro_rate_changes_and_terms(spark):
    d, ts = dt.date, dt.datetime
    m = d(2025, 12, 1)
    contracts = spark.createDataFrame([
        ("old", "Inactive", d(2025, 6, 30), ts(2024, 1, 15), ts(2025, 12, 10), "acc-old"),
        ("new", "Active", None, ts(2025, 9, 3), ts(2025, 9, 3), "acc-new"),
        # deactivated in another month: never a source of old terms
        ("older", "Inactive", d(2025, 12, 31), ts(2023, 1, 1), ts(2025, 10, 1), "acc-old"),
    ], "contract_id string, status string, end_date date, activated_at timestamp, "
       "modified_at timestamp, account_id string")
    terms = spark.createDataFrame([
        ("t-old-vol", "old", "E", "g1", "Volume Rebate", None, None, None, "Percentage",
         Decimal("2.0"), d(2024, 1, 1), "All Master Products", None, "EUR"),
        ("t-new-vol", "new", "E", "g1", "Volume Rebate", None, None, None, "Percentage",
         Decimal("3.5"), d(2025, 7, 1), "All Master Products", None, "EUR"),
        ("t-old-brand", "old", "E", "g1", "Brand Rebate", "X", "X", "b1", "Percentage",
         Decimal("4.0"), d(2024, 1, 1), "Brand", "b1", "EUR"),
        ("t-new-brand", "new", "E", "g1", "Brand Rebate", "X", "X", "b1", "Percentage",
         Decimal("3.0"), d(2025, 7, 1), "Brand", "b1", "EUR"),
        ("t-older-vol", "older", "E", "g1", "Volume Rebate", None, None, None, "Percentage",
         Decimal("1.0"), d(2023, 1, 1), "All Master Products", None, "EUR"),
    ], TERM_SCHEMA)
    accounts = spark.createDataFrame(
        [("acc-new", 42, "f1", "o1", "at"), ("acc-old", 41, "f0", "o0", "at")],
        "account_id string, sup_id bigint, finance_id string, owner_id string, "
        "country_code string")
    changes = ct.retro_rate_changes(contracts, terms, m)
    got = [(r.new_term_id, r.old_term_id, float(r.delta), r.new_start_month)
           for r in changes.collect()]
    assert got == [("t-new-vol", "t-old-vol", 1.5, d(2025, 7, 1))]
    retro = ct.retro_terms(changes, terms, accounts).collect()
    assert sorted(r.affected_month for r in retro) == [d(2025, mo, 1) for mo in range(7, 12)]
    assert {(r.term_type, r.frequency, float(r.value), r.sup_id) for r in retro} == {
        ("Retro", "Monthly", 1.5, 42)}
    assert all(r.end_date.month == r.start_date.month and r.end_date.day >= 28 for r in retro)


def test_brand_terms_reach_products_by_id_or_name(spark):
    terms = spark.createDataFrame(
        [("t", "c", "E", "Brand", " B1", "acme "), ("empty", "c", "E", "Brand", " ", None), ("lost", "gone", "E", "Brand", "b1", "Acme"),
         ("other", "c", "E", "Category", "b1", "Acme")],
        "term_id string, contract_id string, entity string, applicability string, scope_ids string, scope_name string")
    contracts = spark.createDataFrame([("c", "a")], "contract_id string, account_id string")
    accounts = spark.createDataFrame([("a", 7)], "account_id string, sup_id long")
    offers = [("E", s, [(7,), (8,)]) for s in ("x", "y", "z", "x")] + [("F", "w", [(7,)]), ("E", "v", [(8,)])]
    suppliers = spark.createDataFrame(offers, "entity string, sku string, suppliers array<struct<supplier_id: long>>")
    catalog = spark.createDataFrame([("E", "x", "b1", "ACME"), ("E", "y", "b2", "other"), ("E", "y", None, "Acme"), ("E", "z", "", "zed")],
                                    "entity string, sku string, brand_id string, brand_name string")
    got = {r.term_id: tuple(r)[2:] for r in ct.brand_term_reach(terms, contracts, accounts, suppliers, catalog).collect()}
    assert got == {"t": (3, 1, 2, 2), "empty": (3, 0, 0, 0), "lost": (0, 0, 0, 0)}
