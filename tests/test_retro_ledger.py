import datetime as dt
import types

from shelfledger.operators.purchases import LEDGER_COLUMNS
from shelfledger.plans import rebates

TYPES = {"month": "date", "ledger_date": "timestamp_ntz", "delivered_qty": "bigint", "returned_qty": "bigint",
         "net_cost": "double", "gross_cost": "double"}


def test_retro_terms_use_the_months_already_in_the_ledger(spark, monkeypatch):
    month = lambda year, m: dt.date(year, m, 1)
    schema = ", ".join(f"{c} {TYPES.get(c, 'string')}" for c in LEDGER_COLUMNS)
    rows = lambda *months: spark.createDataFrame([tuple(m if c == "month" else None for c in LEDGER_COLUMNS) for m in months], schema)
    built = []
    monkeypatch.setattr(rebates.RebatePlan, "ledger_between", lambda self, first, last: built.append((first, last)) or rows(first, last))
    monkeypatch.setattr(rebates.st, "retro_rebates", lambda terms, ledger, *rest: ledger)
    plan = rebates.RebatePlan(types.SimpleNamespace(spark=spark), principals=rows())
    plan.retro_terms = spark.createDataFrame([(month(2024, 11),)], "affected_month date")
    plan.product_attributes = None
    plan.catalog_products = spark.createDataFrame([], "entity string, sku string, brand_name string, " + ", ".join(
        f"categ_level_{n} string" for n in ("one", "two", "three", "four")))
    plan.ledger = rows(month(2025, 1), month(2025, 11), month(2025, 12))
    found = sorted(r.month for r in plan.retro_line_rebates.collect())
    assert built == [(month(2024, 11), month(2024, 12))]
    assert found == [month(2024, 11), month(2024, 12), month(2025, 1), month(2025, 11)]
