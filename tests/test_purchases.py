import datetime as dt
from decimal import Decimal

import pytest

from shelfledger.config import DEFAULT
from shelfledger.operators import purchases as pu

LINE_SCHEMA = ("order_id string, country_code string, sku string, delivered_at timestamp_ntz, "
               "unit_cost decimal(18,4), unit_cost_with_vat decimal(18,4)")
EXCISE_SCHEMA = ("country_code string, sku string, tax decimal(18,4), type string, "
                 "start_date date, end_date date")


def _at(d):
    return dt.datetime(d.year, d.month, d.day, 10, 0)


def test_excise_absolute_and_percentage(spark):
    day = dt.date(2025, 12, 5)
    lines = spark.createDataFrame([
        ("o1", "at", "abs", _at(day), Decimal(10), Decimal(12)),
        ("o2", "at", "pct", _at(day), Decimal(10), Decimal(12)),
        ("o3", "at", "none", _at(day), Decimal(10), Decimal(12)),
        ("o4", "at", "abs", _at(day), None, Decimal(12)),
        ("o5", "at", "zero", _at(day), Decimal(0), Decimal(5)),
    ], LINE_SCHEMA)
    excise = spark.createDataFrame([
        ("at", "abs", Decimal(2), "Absolute", dt.date(2025, 1, 1), None),
        # an older, closed version loses to the open one with the later start
        ("at", "abs", Decimal(5), "Absolute", dt.date(2024, 1, 1), dt.date(2025, 12, 31)),
        ("at", "pct", Decimal("0.1"), "Percentage", dt.date(2025, 1, 1), None),
        ("at", "zero", Decimal(1), "Absolute", dt.date(2025, 1, 1), None),
    ], EXCISE_SCHEMA)
    out = {r.order_id: r for r in pu.excise_adjusted_costs(lines, excise).collect()}
    assert out["o1"].net_cost == pytest.approx(8.0) and out["o1"].gross_cost == pytest.approx(9.6)
    assert out["o2"].net_cost == pytest.approx(9.0) and out["o2"].gross_cost == pytest.approx(10.8)
    assert out["o3"].net_cost == pytest.approx(10.0) and out["o3"].gross_cost == pytest.approx(12.0)
    assert out["o3"].excise_tax is None
    assert out["o4"].net_cost is None and out["o4"].gross_cost is None
    assert out["o5"].gross_cost == pytest.approx(5.0)
    assert len(out) == 5


def test_excise_end_date_counts_only_at_midnight(spark):
    lines = spark.createDataFrame([
        ("late", "at", "s", dt.datetime(2025, 6, 30, 9, 0), Decimal(10), Decimal(12)),
        ("midnight", "at", "s", dt.datetime(2025, 6, 30, 0, 0), Decimal(10), Decimal(12)),
    ], LINE_SCHEMA)
    excise = spark.createDataFrame(
        [("at", "s", Decimal(1), "Absolute", dt.date(2025, 1, 1), dt.date(2025, 6, 30))],
        EXCISE_SCHEMA)
    out = {r.order_id: r.net_cost for r in pu.excise_adjusted_costs(lines, excise).collect()}
    assert out == {"late": 10.0, "midnight": 9.0}


ORDER_SCHEMA = ("order_id string, parent_order_id string, status string, "
                "delivered_at timestamp_ntz, country_code string")


def test_order_lineage_labels(spark):
    m = dt.date(2025, 12, 1)
    nov, dec, jan = (dt.datetime(2025, 11, 10), dt.datetime(2025, 12, 10),
                     dt.datetime(2026, 1, 10))
    lines = spark.createDataFrame([
        ("plain", None, "done", dec, "at"),
        ("orig", None, "done", nov, "at"),            # replaced by amend in M
        ("amend", "orig", "confirmed", dec, "at"),
        ("done_amend", "x0", "done", dec, "at"),      # a done amendment without a child
        ("moving", None, "done", dec, "at"),          # amended after M
        ("moving2", "moving", "confirmed", jan, "at"),
        ("draft", None, "draft", dec, "at"),
        ("partial_ro", None, "partially_inbounded", dec, "ro"),
        ("partial_at", None, "partially_inbounded", dec, "at"),
    ], ORDER_SCHEMA)
    got = {(r.order_id, r.label) for r in pu.order_lineage(lines, DEFAULT, m).collect()}
    assert ("plain", "regular") in got
    assert ("orig", "original_of_last_updated_po") in got
    assert ("orig", "regular") not in got
    assert ("amend", "last_updated_po") in got
    assert ("amend", "regular") not in got
    assert {("done_amend", "regular"), ("done_amend", "last_updated_po")} <= got
    assert ("moving", "updated_next_months") in got
    assert not any(o == "draft" for o, _ in got)
    assert ("partial_ro", "regular") in got
    assert not any(o == "partial_at" for o, _ in got)


def test_monthly_sku_amounts_match_brute_force(spark):
    rows = [
        ("e", "at", "1", "a", dt.date(2025, 12, 1), 5, 0, 2.0, 2.4),
        ("e", "at", "1", "a", dt.date(2025, 12, 1), 0, 2, 2.0, 2.4),
        ("e", "at", "1", "a", dt.date(2025, 12, 1), 3, None, None, 1.0),
        ("e", "at", "2", "a", dt.date(2025, 12, 1), 1, 0, 4.0, 5.0),
    ]
    ledger = spark.createDataFrame(
        rows, "entity string, country_code string, supplier_id string, sku string, month date, "
              "delivered_qty bigint, returned_qty bigint, net_cost double, gross_cost double")
    out = {(r.supplier_id, r.sku): r for r in pu.monthly_sku_amounts(ledger).collect()}
    for (sup, sku), r in out.items():
        mine = [x for x in rows if x[2] == sup and x[3] == sku]
        dn = sum((x[7] or 0) * (x[5] or 0) for x in mine)
        rn = sum((x[7] or 0) * (x[6] or 0) for x in mine)
        dg = sum((x[8] or 0) * (x[5] or 0) for x in mine)
        rg = sum((x[8] or 0) * (x[6] or 0) for x in mine)
        assert r.net_amount == pytest.approx(dn - rn)
        assert r.gross_amount == pytest.approx(dg - rg)
    assert len(out) == 2
