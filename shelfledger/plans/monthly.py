"""Tables that jobs keep up to date in place: most month by month, the SKU attributes as a whole.

Each function takes ``output``, the folder of the published table. A later run replaces what it
recomputes and leaves all other months. Without ``output`` a run writes a table of its own.
"""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT, JobConfig
from ..functions.columns import first_of_month, next_month, quarter_start
from ..operators import sales_history as sh
from ..operators import standard as st
from ..operators.kpis import scorecard_window
from ..sources.storage import read_or_none, read_table, replace_months, run_store, write_full_refresh
from ..sources.tables import Tables
from .jobs import months_between
from .rebates import RebatePlan
from .scorecard import ScorecardPlan


def _refresh(spark: SparkSession, name: str, rows: DataFrame, months: list[dt.date], output: str | None,
             column: str = "month") -> DataFrame:
    """Replaces ``months`` in the table ``<output>/<name>`` by ``rows`` and returns the whole table."""
    store = run_store(spark, name)
    path = f"{(output or store.path('published')).rstrip('/')}/{name}"
    replace_months(store.keep("rows", rows), path, months, column)
    return read_table(spark, path).select(*rows.columns)


def sku_attributes(spark: SparkSession, root: str, cfg: JobConfig = DEFAULT, output: str | None = None) -> DataFrame:
    """Brand, owner and categories per warehouse and SKU, replaced as a whole and clustered by entity
    and warehouse."""
    store = run_store(spark, "sku_attributes")
    path = f"{(output or store.path('published')).rstrip('/')}/sku_attributes"
    write_full_refresh(ScorecardPlan(Tables(spark, root, cfg.market_scope), cfg, store).sku_attributes, path,
                       cluster_by=("entity", "warehouse_id"))
    return read_table(spark, path)


def price_facts(spark: SparkSession, root: str, first: dt.date = dt.date(2024, 1, 1), last: dt.date = dt.date(2025, 12, 31),
                cfg: JobConfig = DEFAULT, output: str | None = None) -> DataFrame:
    """Competitor price indices of the weeks that start from ``first`` to ``last``, by month.

    The months of the range are replaced, so it should hold whole months."""
    plan = ScorecardPlan(Tables(spark, root, cfg.market_scope), cfg, run_store(spark, "price_facts"))
    weeks = plan.t.competitor_prices.where(F.col("week").between(F.lit(first), F.lit(last)))
    return _refresh(spark, "price_facts", plan.price_facts_of(weeks), months_between(first, last), output)


def delivery_cost_facts(spark: SparkSession, root: str, months: list[dt.date] | None = None, cfg: JobConfig = DEFAULT,
                        output: str | None = None) -> DataFrame:
    """Cost of deliveries from distribution centres to stores per SKU, supplier and month. By default
    every month with a delivery is replaced."""
    rows = run_store(spark, "delivery_costs").keep("all", ScorecardPlan(Tables(spark, root, cfg.market_scope), cfg).delivery_cost_facts)
    months = months or [r.month for r in rows.select("month").distinct().collect()]
    return _refresh(spark, "delivery_cost_facts", rows, months, output)


def supplier_rebates(spark: SparkSession, root: str, cfg: JobConfig = DEFAULT, output: str | None = None) -> DataFrame:
    """The settled month's rebate statement per supplier and term, written in place of an earlier run's."""
    plan = RebatePlan(Tables(spark, root, cfg.market_scope), cfg, run_store(spark, "statement"))
    table = _refresh(spark, "supplier_rebates", plan.supplier_rebates, [cfg.month], output)
    return table.where(F.col("month") == F.lit(cfg.month))


def rebate_history(spark: SparkSession, root: str, months: list[dt.date] | None = None, cfg: JobConfig = DEFAULT,
                   output: str | None = None) -> DataFrame:
    """Standard rebates per supplier and SKU for every complete month of the scorecard, or ``months``,
    which should follow each other. Each month is settled by its own terms."""
    months = months or months_between(scorecard_window(cfg.as_of)[0], next_month(first_of_month(cfg.as_of), -1))
    plan = RebatePlan(Tables(spark, root, cfg.market_scope), dataclasses.replace(cfg, month=months[-1]),
                      run_store(spark, "rebate_months"), since=months[0])
    return _refresh(spark, "rebate_history", st.rebate_history(plan.standard_rebates), months, output)


def rebate_accruals(spark: SparkSession, root: str, first: dt.date = dt.date(2025, 1, 1), last: dt.date = dt.date(2025, 12, 1),
                    cfg: JobConfig = DEFAULT, output: str | None = None) -> DataFrame:
    """Percentage rebates earned so far in running periods, and what each month from ``first`` to ``last``
    adds to them. Earlier months of the first year are settled too, since its periods may begin there."""
    plan = RebatePlan(Tables(spark, root, cfg.market_scope), dataclasses.replace(cfg, month=last), run_store(spark, "accruals"),
                      since=dt.date(first.year, 1, 1))
    return _refresh(spark, "rebate_accruals", plan.rebate_accruals, months_between(first, last), output)


def supplier_settlement(spark: SparkSession, root: str, first: dt.date = dt.date(2025, 1, 1), last: dt.date = dt.date(2025, 12, 1),
                        cfg: JobConfig = DEFAULT, output: str | None = None) -> DataFrame:
    """What each supplier owes per month from ``first`` to ``last`` under standard, retro, informal and
    progressive terms. Each kind is settled for all months together."""
    tables, cfg = Tables(spark, root, cfg.market_scope), dataclasses.replace(cfg, month=last)
    plan = RebatePlan(tables, cfg, run_store(spark, "settlement"), first, tables.principal_mapping)
    retro = plan.sharing("retro", dataclasses.replace(cfg, allowance_exempt_entities=()), first).retro_line_rebates
    parts = (st.settlement_parts("standard", plan.standard_rebates, F.col("settled_month"))
             .unionByName(st.settlement_parts("retro", retro, F.col("booked_month")))
             .unionByName(st.settlement_parts("informal", plan.informal_rebates, F.col("month")))
             .unionByName(st.settlement_parts("progressive", plan.settled_allocation, F.col("settled_month"), "allocated")))
    return _refresh(spark, "supplier_settlement", st.supplier_settlement(parts), plan.months, output)


def run_dates(first: dt.date, last: dt.date, day: int) -> list[dt.date]:
    """The same day of every month from ``first`` to ``last``."""
    return [m.replace(day=day) for m in months_between(first, last)]


def sales_kpi_refresh(spark: SparkSession, root: str, runs: list[dt.date] | None = None, look_back_days: int = DEFAULT.look_back_days,
                      cfg: JobConfig = DEFAULT, output: str | None = None) -> DataFrame:
    """Monthly and quarterly sales figures per warehouse after all ``runs``, by default on the 10th of each
    month from 2024-01 to 2026-01.

    A run sees the orders that arrived before its date. It recomputes the months from the one
    ``look_back_days`` earlier through its own; other months stay as earlier runs left them, so orders
    that arrive later still are lost. ``output`` keeps the sales of each order by month, from which the
    quarters are counted anew, and the dates of finished runs. Runs up to the last finished one are
    skipped. Runs that are due together need one pass over the orders, as only the last one to recompute
    a month decides about it.
    """
    folder = (output or run_store(spark, "sales_kpis").path("published")).rstrip("/")
    done = read_or_none(spark, f"{folder}/runs")
    finished = done.agg(F.max("run_date")).first()[0] if done is not None else None
    due = sorted(d for d in runs or run_dates(dt.date(2024, 1, 1), dt.date(2026, 1, 1), 10) if finished is None or d > finished)
    if due:
        seen_before = {m: run for run in due for m in months_between(run - dt.timedelta(days=look_back_days), run)}
        months = sorted(seen_before)
        orders = sh.orders_seen(Tables(spark, root, cfg.market_scope).customer_orders, seen_before)
        _refresh(spark, "order_sales", sh.order_sales(orders), months, folder)
        quarters = sorted({quarter_start(m) for m in months})
        sales = read_table(spark, f"{folder}/order_sales").where(
            F.col("month").between(F.lit(quarters[0]), F.lit(next_month(quarters[-1], 2))))
        _refresh(spark, "warehouse_sales", sh.warehouse_sales(sales), quarters, folder, "quarter")
        spark.createDataFrame([(due[-1],)], "run_date date").write.mode("append").parquet(f"{folder}/runs")
    return read_table(spark, f"{folder}/warehouse_sales").drop("quarter")
