import datetime as dt

import pytest

from shelfledger.config import DEFAULT
from shelfledger.operators import kpis as kp

DIMS = ("principal_id string, supplier_id string, brand_owner string, brand string, "
        "level_one string, level_two string, level_three string")
ONE = ("p", "s", "o", "b", "l1", "l2", "l3")


def _supplier_month(rows):
    return {r.entity: r for r in rows if r.time_granularity == "Monthly"
            and r.division_type == "division" and r.supplier_level == "supplier"}


def test_fulfilment_rates(spark):
    schema = ("entity string, month string, quarter string, " + DIMS + ", po_id string, "
              "created_by string, on_time int, status string, cancel_reason string, "
              "received_qty bigint, demanded_qty bigint")
    perf = spark.createDataFrame([
        ("QK_AT", "2025-11-01", "Q4-2025", *ONE, "po1", None, 1, "done", None, 8, 10),
        ("QK_AT", "2025-11-01", "Q4-2025", *ONE, "po1", None, 1, "done", None, 8, 10),
        ("QK_AT", "2025-11-01", "Q4-2025", *ONE, "po2", None, 0, "done", None, 5, 10),
        ("QK_AT", "2025-11-01", "Q4-2025", *ONE, "po3", None, None, "Cancelled",
         "AUTO CANCELLED", None, 4),
        # planner-only entity: only demand planner orders are compliant
        ("QK_DK", "2025-11-01", "Q4-2025", *ONE, "po4", "Demand Planner", 1, "done", None, 3, 3),
        ("QK_DK", "2025-11-01", "Q4-2025", *ONE, "po5", "Buyer", 0, "done", None, 0, 9),
    ], schema)
    out = _supplier_month(kp.fulfilment_kpis(kp.fulfilment_facts(perf, DEFAULT)).collect())
    at, dk = out["QK_AT"], out["QK_DK"]
    # the repeated po1 row counts once
    assert (at.received, at.demanded, at.fill_rate) == (13, 20, 0.65)
    assert (at.on_time_orders, at.uncancelled, at.otd, at.supplier_fault) == (1, 2, 0.5, 1)
    assert (dk.received, dk.demanded, dk.fill_rate, dk.otd) == (3, 3, 1.0, 1.0)


def test_sales_front_margin(spark):
    schema = ("entity string, month string, quarter string, " + DIMS + ", order_id string, "
              "customer_id bigint, sku string, warehouse_id string, net_sold_eur double, "
              "cost_eur double, funding_eur double, discount_eur double, promo_sales_eur double, "
              "net_sold_local double, cost_local double, funding_local double")
    facts = spark.createDataFrame([
        ("QK_AT", "2025-11-01", "Q4-2025", *ONE, "o1", 1, "a", "w", 600.0, 400.0, 30.0, 1.0,
         100.0, 600.0, 400.0, 30.0),
        ("QK_AT", "2025-11-01", "Q4-2025", *ONE, "o2", 1, "b", "w", 400.0, 300.0, 20.0, 2.0,
         0.0, 400.0, 300.0, 20.0),
    ], schema)
    r = _supplier_month(kp.sales_kpis(facts).collect())["QK_AT"]
    assert r.front_margin == pytest.approx(0.35)
    assert r.promo_share == pytest.approx(0.1)
    assert (r.customers, r.skus, r.orders, r.warehouses) == (1, 2, 2, 1)


def test_working_capital_days(spark):
    schema = ("entity string, month string, quarter string, " + DIMS + ", sku string, "
              "stock_value double, cogs double, days_in_month int, days_in_quarter int, "
              "payment_days int")
    facts = spark.createDataFrame([
        ("QK_AT", "2025-11-01", "Q4-2025", *ONE, "a", 400.0, 500.0, 30, 92, 45),
        ("QK_AT", "2025-11-01", "Q4-2025", *ONE, "b", 200.0, 400.0, 30, 92, 30),
    ], schema)
    rows = kp.working_capital_kpis(facts).collect()
    month = _supplier_month(rows)["QK_AT"]
    assert (month.payment_days, month.doh, month.dpo) == (45, 20.0, 25.0)
    quarter = next(r for r in rows if r.time_granularity == "Quarterly"
                   and r.division_type == "division" and r.supplier_level == "supplier")
    assert quarter.doh == round(600 / (900 / (92 / 3)), 2)


def test_wide_scorecard_has_every_key_once(spark):
    schema = ", ".join(f"{k} string" for k in kp.KEY)
    key = lambda first: (first, *["x"] * (len(kp.KEY) - 1))
    sales = spark.createDataFrame([(*key("a"), 1.5, 2), (*key("b"), None, 3), (*key(None), 9.0, 9)],
                                  schema + ", amount double, skus int")
    stock = spark.createDataFrame([(*key("b"), -4.0), (*key("c"), 5.0)], schema + ", amount double")
    rows = kp.supplier_scorecard({"sales": sales, "stock": stock}).collect()
    assert {r[0]: tuple(r)[len(kp.KEY):] for r in rows} == {
        "a": (1.5, 2, None), "b": (None, 3, -4.0), "c": (None, None, 5.0), None: (None, None, None)}
    assert len(rows) == 4


def test_delivery_cost_of_completed_centre_transfers(spark):
    import datetime as dt
    from decimal import Decimal
    schema = ("entity string, country_code string, source_warehouse_id string, destination_warehouse_id string, "
              "products array<struct<sku:string,quantity:bigint>>, "
              "status_history array<struct<status:string,modified_at:timestamp>>, "
              "rate_eur decimal(18,4), rate_local decimal(18,4)")
    arrived = [("CREATED", dt.datetime(2025, 11, 29)), ("COMPLETED", dt.datetime(2025, 12, 2))]
    row = ("E", "at", "dc", "s1", [("a", 30), ("a", None)], arrived, Decimal("0.1"), Decimal("0.2"))
    transfers = spark.createDataFrame([
        row, row, ("E", "at", "dc", "s2", [("a", 20)], arrived, Decimal("0.1"), None),
        ("E", "at", "s1", "s2", [("a", 9)], arrived, Decimal("0.1"), None),
        ("E", "at", "dc", "s2", [("a", 7)], arrived[:1], Decimal("0.1"), None)], schema)
    warehouses = spark.createDataFrame([("dc", True, False), ("s1", False, True), ("s2", False, True)],
                                       "warehouse_id string, is_distribution_center boolean, is_dmart boolean")
    rows = kp.delivery_cost_facts(transfers, warehouses).collect()
    assert sum(r.quantity for r in rows) == 50
    assert sum(r.delivery_cost_eur for r in rows) == pytest.approx(5.0)
    assert sum(r.delivery_cost_local or 0 for r in rows) == pytest.approx(6.0)
    assert {r.inbound_date for r in rows} == {dt.date(2025, 12, 2)}


def test_rebates_of_two_months_and_their_quarter(spark):
    oct_, nov = dt.date(2025, 10, 1), dt.date(2025, 11, 1)
    rebates = spark.createDataFrame([
        (oct_, "Volume Rebate", "Rebate", 10.0, 10, 0, 5.0),
        (nov, "Frontmargin Support", None, 10.0, 20, 5, 7.5),
        (nov, "Distribution Allowance", "Rebate", 10.0, 20, 5, 3.0),
        # front margin, which is no part of the back margin, is told by a term's type, not its name
        (nov, "Volume Rebate", "Frontmargin", 10.0, 20, 0, 50.0)],
        "settled_month date, name string, term_type string, net_cost double, delivered_qty bigint, returned_qty bigint, rebate double")
    rebates = rebates.selectExpr("*", "'E' as entity", "'at' as country_code", "'7' as supplier_id", "'a' as sku")
    got = {r.month_date: (r.net_purchase, r.total_rebate, r.total_rebate_wo_dist_allowance)
           for r in kp.rebate_facts(rebates).collect()}
    assert got == {oct_: (100.0, 5.0, 5.0), nov: (300.0, 10.5, 7.5)}
