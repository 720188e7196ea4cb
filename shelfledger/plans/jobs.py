"""Whole jobs: each runs one pipeline end to end, writing every intermediate table.

Stages hand over through storage, as a warehouse job does: each stage's table is written
under the run's folder in the cluster's shared checkpoint location and read back, so later
stages start from short plans over files and an executor lost late in the job never
recomputes the early stages. Published tables can also be written to an output root,
partitioned by month, replacing only the months a run recomputes.
"""

from __future__ import annotations

import datetime as dt
import logging
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT, JobConfig
from ..functions.columns import next_month
from ..operators import purchases as pu
from ..sources.storage import read_or_none, read_table, replace_month, replace_months, run_store, write_full_refresh
from ..sources.tables import Tables
from .rebates import RebatePlan, _project
from .scorecard import SALES_FACTS, ScorecardPlan, land_window

logger = logging.getLogger(__name__)


def _publish(df: DataFrame, output: str | None, name: str, month: dt.date,
             column: str = "month") -> None:
    """Replaces the settled month's partition of ``<output>/<name>``, by ``column``, also where the
    run produced no rows; a table without that column is stamped with the settled month. Line-level tables carry
    their ledger month, which reaches back into earlier months for quarterly and annual
    terms, so they are published by ``settled_month`` and never touch other runs."""
    if output:
        if column not in df.columns:
            df = df.withColumn(column, F.lit(month))
        replace_months(df, f"{output.rstrip('/')}/{name}", [month], column)


def _stages(plan, names) -> dict[str, DataFrame]:
    """Materialises the named stages in order; stages that a plan keeps itself are written
    once, the others are kept here."""
    out = {}
    for name in names:
        started = time.time()
        df = getattr(plan, name)
        built = time.time()
        if plan.store is None or name not in plan.store.written:
            df = plan.keep(name, df)
            # Later stages of the plan read the kept table, not the plan that made it.
            setattr(plan, name, df)
        out[name] = df
        logger.info("stage %s planned in %.1fs, written in %.1fs", name, built - started,
                 time.time() - built)
    return out


STANDARD_STAGES = (
    "catalog_products", "preferred_suppliers", "rebate_products", "costed_lines",
    "lineage_events", "ledger", "monthly_sku_amounts", "sku_spend_shares",
    "contract_term_tiers", "term_applicability", "standard_rebates", "line_rebates",
    "sku_rebates", "supplier_rebates",
)


def monthly_standard_rebates(spark: SparkSession, root: str, cfg: JobConfig = DEFAULT,
                             output: str | None = None) -> DataFrame:
    """The monthly standard rebate job for ``cfg.month``: products, purchase lines, lineage,
    the ledger since January, SKU amounts and shares, the month's contract terms, standard
    rebates and the line, SKU and supplier statements. Returns the supplier statement."""
    plan = RebatePlan(Tables(spark, root, cfg.market_scope), cfg,
                      run_store(spark, "monthly_standard_rebates"))
    stages = _stages(plan, STANDARD_STAGES)
    for name in ("line_rebates", "sku_rebates"):
        _publish(stages[name], output, name, cfg.month, column="settled_month")
    _publish(stages["supplier_rebates"], output, "supplier_rebates", cfg.month)
    return stages["supplier_rebates"]


PROGRESSIVE_STAGES = (
    "catalog_products", "rebate_products", "costed_lines", "lineage_events",
    "progressive_ledger_amounts", "contract_term_tiers", "principal_monthly_spend",
    "progressive_period_totals", "progressive_growth", "tier_attainment",
    "progressive_rebates", "progressive_report",
)


def progressive_rebate_run(spark: SparkSession, root: str, cfg: JobConfig = DEFAULT,
                           output: str | None = None) -> DataFrame:
    """The monthly tiered rebate job: SKU spend since January of last year, period totals,
    growth, tier attainment and payout per principal supplier and progressive term.
    Returns one row per principal, term and tier."""
    plan = RebatePlan(Tables(spark, root, cfg.market_scope), cfg,
                      run_store(spark, "progressive_rebate_run"))
    stages = _stages(plan, PROGRESSIVE_STAGES)
    _publish(stages["progressive_rebates"], output, "progressive_rebates", cfg.month)
    return stages["progressive_rebates"]


RETRO_STAGES = (
    "catalog_products", "rebate_products", "costed_lines", "lineage_events",
    "retro_rate_changes", "retro_terms", "retro_line_rebates",
)


def retro_rebate_run(spark: SparkSession, root: str, cfg: JobConfig = DEFAULT,
                     output: str | None = None) -> DataFrame:
    """The back-dated rate increase job: replaced contracts, retro terms, each affected
    month priced over its own ledger and the difference booked in ``cfg.month``."""
    plan = RebatePlan(Tables(spark, root, cfg.market_scope), cfg,
                      run_store(spark, "retro_rebate_run"))
    stages = _stages(plan, RETRO_STAGES)
    _publish(stages["retro_line_rebates"], output, "retro_line_rebates", cfg.month,
             column="settled_month")
    return stages["retro_line_rebates"]


SCORECARD_STAGES = (
    "supplier_hierarchy", "supplier_payment_days", "brand_owners", "catalog_taxonomy",
    "catalog_suppliers", "sourcing_lines", "fallback_sourcing", "product_master",
    "sales_lines", "rollup_facts", "sales_kpis", "prior_year_sales", "rebate_kpis",
    "margin_kpis", "fulfilment_kpis", "movements", "efficiency_kpis", "working_capital_kpis",
    "listing_kpis", "shrinkage_kpis", "supplier_scorecard",
)


def supplier_scorecard_refresh(spark: SparkSession, root: str, cfg: JobConfig = DEFAULT,
                               output: str | None = None, landed: str | None = None) -> DataFrame:
    """The scorecard job for ``cfg.as_of``: hierarchy, product master, sales lines, every KPI
    family over its rollup keys and the final wide scorecard, which it returns. With ``landed``
    it reads customer orders and stock movements from their landed tables in that folder."""
    plan = ScorecardPlan(Tables(spark, root, cfg.market_scope), cfg,
                         run_store(spark, "supplier_scorecard_refresh"), landed)
    stages = _stages(plan, [s for s in SCORECARD_STAGES if not (landed and s == "movements")])
    if output:
        write_full_refresh(stages["supplier_scorecard"], f"{output.rstrip('/')}/supplier_scorecard",
                           cluster_by=("entity", "time_period", "entity_key"))
    return stages["supplier_scorecard"]


def refresh_sales_facts(spark: SparkSession, root: str, cfg: JobConfig = DEFAULT,
                        output: str | None = None, landed: str | None = None) -> DataFrame:
    """Replaces the months of the refresh window in the table of attributed sales lines at
    ``<output>/sales_facts``, also where a month has no sales any more, and returns the table.
    Other months keep their content. Without ``output`` the run has a table of its own. With
    ``landed`` it reads the window's months of the landed customer orders in that folder."""
    store = run_store(spark, "sales_facts")
    plan = ScorecardPlan(Tables(spark, root, cfg.market_scope), cfg, store, landed)
    facts = store.keep("window", plan.sales_facts)
    path = f"{(output or store.root).rstrip('/')}/sales_facts"
    for month in months_between(*land_window(cfg)):
        replace_month(facts, path, month)
    return _project(read_table(spark, path), SALES_FACTS)


def months_between(start: dt.date, end: dt.date) -> list[dt.date]:
    out, m = [], dt.date(start.year, start.month, 1)
    while m <= end:
        out.append(m)
        m = next_month(m)
    return out


def sku_amounts_for_months(spark: SparkSession, root: str, start: dt.date, end: dt.date,
                           cfg: JobConfig = DEFAULT) -> DataFrame:
    """Monthly SKU purchase amounts for every month in ``[start, end]`` from one ledger pass.

    The ledger books each row in its own month (an amended original is booked when delivered
    and reversed in the month its amendment arrives), so one range pass gives each month
    exactly what a run for that month alone gives.
    """
    plan = RebatePlan(Tables(spark, root, cfg.market_scope), cfg)
    amounts = pu.monthly_sku_amounts(plan.ledger_between(start, end))
    return amounts.select(
        "month", "country_code", F.col("supplier_id").cast("bigint").alias("supplier_id"), "sku",
        F.col("net_amount").cast("decimal(38,4)").alias("net_amount"),
        F.col("gross_amount").cast("decimal(38,4)").alias("gross_amount"))


BACKFILL_START, BACKFILL_END = dt.date(2025, 1, 1), dt.date(2025, 12, 1)


def rebate_backfill(spark: SparkSession, root: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Monthly SKU purchase amounts for every month of the default backfill range, written month
    by month to a table of the run's own and read back."""
    output = run_store(spark, "rebate_backfill").root
    backfill_sku_amounts(spark, root, output, BACKFILL_START, BACKFILL_END, cfg)
    return read_table(spark, f"{output}/monthly_sku_amounts").select(
        "month", "country_code", "supplier_id", "sku", "net_amount", "gross_amount")


def completed_months(spark: SparkSession, output: str) -> set[dt.date]:
    """Months already recorded as written in the backfill's progress log."""
    log = read_or_none(spark, f"{output.rstrip('/')}/_progress")
    return {r.month for r in log.select("month").distinct().collect()} if log is not None else set()


def backfill_sku_amounts(spark: SparkSession, root: str, output: str, start: dt.date,
                         end: dt.date, cfg: JobConfig = DEFAULT, recompute: bool = False) -> list[dt.date]:
    """Recomputes monthly SKU amounts for ``[start, end]`` and replaces only those month
    partitions at ``<output>/monthly_sku_amounts``; other months stay untouched.

    Months already logged as written are skipped unless ``recompute`` is set, as after a
    correction of the sources. The others are computed in one pass, then written and logged
    month by month, so a backfill stopped part-way resumes from its first unfinished month.
    Returns the months written by this call.
    """
    done = set() if recompute else completed_months(spark, output)
    todo = [m for m in months_between(start, end) if m not in done]
    if not todo:
        return []
    amounts = run_store(spark, "sku_amounts_backfill").keep("amounts", sku_amounts_for_months(
        spark, root, todo[0], todo[-1], cfg))
    for month in todo:
        replace_month(amounts, f"{output.rstrip('/')}/monthly_sku_amounts", month)
        (spark.createDataFrame([(month,)], "month date")
         .write.mode("append").parquet(f"{output.rstrip('/')}/_progress"))
    return todo
