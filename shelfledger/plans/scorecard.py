"""Composition of the supplier scorecard job and one query function per table it produces.

:class:`ScorecardPlan` builds the hierarchy, the product master, sales lines, the KPI
families and the wide scorecard for ``cfg.as_of``.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT, JobConfig
from ..functions.columns import first_of_month, next_month
from ..operators import hierarchy as hi
from ..operators import kpis as kp
from ..operators import products as pr
from ..operators import purchases as pu
from ..operators import rollup as ru
from ..operators import sales as sa
from ..operators import sales_history as sh
from ..operators import sourcing as so
from ..sources.landing import land_customer_orders
from ..sources.storage import TableStore, reuse, run_store
from ..sources.tables import Tables, scoped
from .rebates import PREFERRED_SUPPLIERS_SQL, RebatePlan, _project


def land_window(cfg: JobConfig) -> tuple[dt.date, dt.date]:
    """Refresh window: from the first day of the month of ``as_of - look_back_days`` to
    ``as_of`` inclusive."""
    start = first_of_month(cfg.as_of - dt.timedelta(days=cfg.look_back_days))
    return start, cfg.as_of


class ScorecardPlan:
    """All tables of the scorecard job. ``landed`` names the folder of the landed
    ``customer_orders`` and ``stock_movements``; they hold no repeats, so the raw exports of
    both are left alone. They must cover the months that the outputs asked for need."""

    def __init__(self, tables: Tables, cfg: JobConfig = DEFAULT, store: TableStore = None,
                 landed: str | None = None):
        self.t = tables
        self.store = store
        self.landed = landed
        self.cfg = cfg
        self.spark = tables.spark
        self.first, self.last = kp.scorecard_window(cfg.as_of)
        self.ly_first, self.ly_last = kp.prior_year_window(cfg.as_of)

    def keep(self, name: str, df: DataFrame) -> DataFrame:
        """A stage several outputs read: written and read back when the run has a store,
        else kept in executor memory and disk."""
        return self.store.keep(name, df) if self.store is not None else reuse(df)

    def stored(self, name: str) -> DataFrame:
        """The plan's table ``name``, written once and read back when the run has a store."""
        if self.store is not None and name not in self.store.written:
            df = getattr(self, name)
            if name not in self.store.written:
                setattr(self, name, self.store.keep(name, df))
        return getattr(self, name)

    def facts_store(self, family: str) -> ru.Keep:
        """Where the rollup of a KPI family stores its facts, if the run has a store."""
        return None if self.store is None else lambda facts: self.store.keep(f"facts_of_{family}", facts)

    # hierarchy
    @cached_property
    def supplier_roots(self) -> DataFrame:
        return hi.supplier_roots(self.t.accounts, self.cfg)

    @cached_property
    def supplier_hierarchy(self) -> DataFrame:
        return self.keep("supplier_hierarchy", hi.supplier_hierarchy(self.supplier_roots, self.t.accounts))

    @cached_property
    def supplier_payment_days(self) -> DataFrame:
        return hi.supplier_payment_days(self.t.accounts)

    # product master
    @cached_property
    def brand_owners(self) -> DataFrame:
        return self.keep("brand_owners", so.brand_owners(self.t.catalog))

    @cached_property
    def catalog_taxonomy(self) -> DataFrame:
        return self.keep("catalog_taxonomy", so.catalog_taxonomy(self.t.catalog))

    @cached_property
    def catalog_suppliers(self) -> DataFrame:
        return self.keep("catalog_suppliers", so.catalog_suppliers(so.supplier_links(self.t.product_suppliers),
                                          self.t.warehouses, self.catalog_taxonomy))

    @cached_property
    def backfill_suppliers(self) -> DataFrame:
        return so.backfill_suppliers(self.catalog_taxonomy, self.catalog_suppliers,
                                     self.brand_owners, self.supplier_hierarchy)

    @cached_property
    def sourcing_lines(self) -> DataFrame:
        return self.keep("sourcing_lines", so.sourcing_lines(self.t.purchase_orders, self.cfg))

    @cached_property
    def dc_sourcing(self) -> DataFrame:
        return so.dc_sourcing(self.sourcing_lines, self.t.warehouses)

    @cached_property
    def direct_sourcing(self) -> DataFrame:
        return so.direct_sourcing(self.sourcing_lines, self.t.warehouses)

    @cached_property
    def completed_transfers(self) -> DataFrame:
        return so.completed_transfers(self.t.transfers, self.cfg)

    @cached_property
    def centralized_sourcing(self) -> DataFrame:
        return so.centralized_sourcing(self.completed_transfers, so.distribution_centres(self.t.warehouses), self.dc_sourcing)

    @cached_property
    def transfer_sourcing(self) -> DataFrame:
        return so.transfer_sourcing(self.completed_transfers, so.distribution_centres(self.t.warehouses),
                                    self.centralized_sourcing, self.direct_sourcing)

    @cached_property
    def sourcing_history(self) -> DataFrame:
        return so.sourcing_history(pu.purchase_lines(self.t.purchase_orders, self.t.warehouses, self.cfg, self.spark))

    @cached_property
    def credited_sales(self) -> DataFrame:
        deliveries = pu.purchase_lines(self.t.purchase_orders, self.t.warehouses, self.cfg, self.spark)
        return sh.credited_sales(sa.sales_lines(self.t.customer_orders), deliveries)

    @cached_property
    def sku_attributes(self) -> DataFrame:
        return so.sku_attributes(self.catalog_taxonomy, self.brand_owners)

    def price_facts_of(self, prices: DataFrame) -> DataFrame:
        return kp.price_facts(prices, self.brand_owners, pr.preferred_suppliers(self.t.product_suppliers))

    @cached_property
    def delivery_cost_facts(self) -> DataFrame:
        return kp.monthly_delivery_costs(self.t.transfers, self.t.warehouses, pr.preferred_suppliers(self.t.product_suppliers))

    @cached_property
    def fallback_sourcing(self) -> DataFrame:
        return self.keep("fallback_sourcing", so.fallback_sourcing(self.sourcing_lines))

    @cached_property
    def sourcing_waterfall(self) -> DataFrame:
        return so.sourcing_waterfall(self.backfill_suppliers, self.dc_sourcing,
                                     self.direct_sourcing, self.transfer_sourcing.where("supplier_id is not null"),
                                     self.fallback_sourcing)

    @cached_property
    def product_master(self) -> DataFrame:
        return so.product_master(self.sourcing_waterfall, self.catalog_taxonomy,
                                 self.brand_owners, self.supplier_hierarchy)

    # sales
    def landed_table(self, name: str) -> DataFrame:
        df = self.spark.read.parquet(f"{self.landed.rstrip('/')}/{name}")
        return df if self.t.markets is None else scoped(df, "entity", self.t.markets)

    @cached_property
    def sales_lines(self) -> DataFrame:
        if self.landed:
            return sa.sales_lines(self.landed_table("customer_orders"), distinct_rows=True)
        return sa.sales_lines(self.t.customer_orders)

    @cached_property
    def refreshed_orders(self) -> DataFrame:
        """Distinct customer orders of the refresh window; of landed ones only its months are read."""
        if not self.landed:
            return land_customer_orders(self.t.customer_orders, self.cfg.as_of, self.cfg.look_back_days)
        first, last = land_window(self.cfg)
        return self.landed_table("customer_orders").filter(
            (F.col("partition_month") >= F.lit(first)) & (F.col("partition_month") < F.lit(next_month(first_of_month(last))))
            & F.col("order_date").between(F.lit(first), F.lit(last)))

    @cached_property
    def attribution(self) -> sa.Attribution:
        return sa.Attribution(pr.preferred_suppliers(self.t.product_suppliers),
                              self.fallback_sourcing, self.supplier_hierarchy,
                              self.brand_owners, self.catalog_taxonomy)

    def _lines_between(self, first: dt.date, last: dt.date) -> DataFrame:
        return self.sales_lines.filter((F.col("order_date") >= F.lit(first))
                                       & (F.col("order_date") < F.lit(next_month(last))))

    @cached_property
    def sales_facts(self) -> DataFrame:
        return sa.sales_facts(sa.sales_lines(self.refreshed_orders, distinct_rows=True), self.attribution)

    @cached_property
    def rollup_facts(self) -> DataFrame:
        return sa.sales_facts(self._lines_between(self.first, self.last), self.attribution)

    @cached_property
    def scorecard_rollup(self) -> DataFrame:
        return kp.net_sales_rollup(self.rollup_facts, self.facts_store("scorecard_rollup"))

    @cached_property
    def prior_year_sales(self) -> DataFrame:
        facts = sa.sales_facts(self._lines_between(self.ly_first, self.ly_last), self.attribution)
        return kp.prior_year_sales(facts, self.facts_store("prior_year_sales"))

    @cached_property
    def sales_kpis(self) -> DataFrame:
        return self.keep("sales_kpis", kp.sales_kpis(self.rollup_facts, self.facts_store("sales")))

    # rebates
    @cached_property
    def rebate_plan(self) -> RebatePlan:
        """Settles every month of the scorecard up to the latest settled one."""
        return RebatePlan(self.t, self.cfg, self.store, since=self.first)

    @cached_property
    def rebate_facts(self) -> DataFrame:
        rf = kp.rebate_facts(self.rebate_plan.standard_rebates)
        return ru.label_time(self.attribution.attach(rf, own_supplier="supplier_id"),
                             "month_date")

    @cached_property
    def rebate_kpis(self) -> DataFrame:
        return self.keep("rebate_kpis", kp.rebate_kpis(self.rebate_facts, self.facts_store("rebate")))

    @cached_property
    def margin_kpis(self) -> DataFrame:
        return kp.margin_kpis(self.sales_kpis, self.stored("prior_year_sales"), self.rebate_kpis)

    # other families
    @cached_property
    def fulfilment_kpis(self) -> DataFrame:
        perf = self.t.supplier_performance.filter(
            (F.col("create_date") >= F.lit(self.first))
            & (F.col("create_date") < F.lit(next_month(self.last))))
        facts = self.attribution.attach(kp.fulfilment_facts(perf, self.cfg),
                                        own_supplier="supplier_id")
        return kp.fulfilment_kpis(ru.label_time(facts, "create_date"), self.facts_store("fulfilment"))

    @cached_property
    def movements(self) -> DataFrame:
        if self.landed:
            return self.landed_table("stock_movements")
        return pu.flat_stock_movements(self.t.stock_movements)

    @cached_property
    def efficiency_kpis(self) -> DataFrame:
        report = kp.sku_month_report(self.movements, self.sales_lines, self.t.catalog,
                                     self.first, self.last)
        facts = ru.label_time(self.attribution.attach(report), "month_date")
        return kp.efficiency_kpis(facts, self.facts_store("efficiency"))

    @cached_property
    def stock_facts(self) -> DataFrame:
        return kp.stock_facts(self.movements, self.sales_lines, self.attribution,
                              self.supplier_payment_days)

    @cached_property
    def working_capital_kpis(self) -> DataFrame:
        months = self.stock_facts.where(F.col("month_date").between(F.lit(self.first), F.lit(self.last)))
        return kp.working_capital_kpis(ru.label_time(months, "month_date"), self.facts_store("working_capital"))

    @cached_property
    def listing_kpis(self) -> DataFrame:
        listed = (self.movements.filter((F.col("stock_date") >= F.lit(self.first))
                                        & (F.col("stock_date") < F.lit(next_month(self.last))))
                  .select("entity", "warehouse_id", "sku", "stock_date").distinct())
        facts = ru.label_time(self.attribution.attach(listed), "stock_date")
        return kp.listing_kpis(facts, self.facts_store("listing"))

    @cached_property
    def shrinkage_kpis(self) -> DataFrame:
        mv = self.movements.filter((F.col("stock_date") >= F.lit(self.first))
                                   & (F.col("stock_date") < F.lit(next_month(self.last))))
        facts = kp.shrinkage_facts(mv, self._lines_between(self.first, self.last),
                                   self.t.warehouses)
        return kp.shrinkage_kpis(ru.label_time(self.attribution.attach(facts), "day"), self.facts_store("shrinkage"))

    @cached_property
    def price_index_kpis(self) -> DataFrame:
        p = self.t.competitor_prices.distinct().filter((F.col("week") >= F.lit(self.first))
                                                     & (F.col("week") < F.lit(next_month(self.last))))
        facts = ru.label_time(self.attribution.attach(
            p.withColumn("warehouse_id", F.lit(None).cast("string"))), "week")
        return kp.price_index_kpis(facts, self.facts_store("price_index"))

    @cached_property
    def delivery_cost_kpis(self) -> DataFrame:
        facts = kp.delivery_cost_facts(self.t.transfers, self.t.warehouses).filter(
            (F.col("inbound_date") >= F.lit(self.first)) & (F.col("inbound_date") < F.lit(next_month(self.last))))
        facts = ru.label_time(self.attribution.attach(
            facts.withColumn("warehouse_id", F.lit(None).cast("string"))), "inbound_date")
        return kp.delivery_cost_kpis(facts, self.facts_store("delivery_cost"))

    @cached_property
    def supplier_scorecard(self) -> DataFrame:
        # Several families read these.
        if self.store is None:
            self.sales_lines, self.movements = reuse(self.sales_lines), reuse(self.movements)
        else:
            self.stored("sales_lines")
            if not self.landed:
                self.stored("movements")
        families = {
            "rebate": self.rebate_kpis,
            "margin": self.stored("margin_kpis"),
            "efficiency": self.stored("efficiency_kpis"),
            "price": self.stored("price_index_kpis"),
            "working_capital": self.stored("working_capital_kpis"),
            "listing": self.stored("listing_kpis"),
            "shrinkage": self.stored("shrinkage_kpis"),
            "delivery": self.stored("delivery_cost_kpis"),
        }
        return kp.supplier_scorecard(families)


def plan(spark: SparkSession, root: str, cfg: JobConfig = DEFAULT, **extra) -> ScorecardPlan:
    return ScorecardPlan(Tables(spark, root, cfg.market_scope), cfg, **extra)


ROLLUP_KEY = ("entity string, time_period string, time_granularity string, "
              "division_type string, supplier_level string, brand_sup string, "
              "entity_key string")


def supplier_roots(spark: SparkSession, root: str) -> DataFrame:
    """Root account and depth of every resolvable supplier account."""
    return plan(spark, root).supplier_roots


def supplier_hierarchy(spark: SparkSession, root: str) -> DataFrame:
    """Parents, root supplier and family of every supplier account."""
    return plan(spark, root).supplier_hierarchy.drop("depth")


def supplier_payment_days(spark: SparkSession, root: str) -> DataFrame:
    """Payment days per supplier account."""
    return plan(spark, root).supplier_payment_days.drop("entity")


def brand_owners(spark: SparkSession, root: str) -> DataFrame:
    """Normalised brand and brand owner per (entity, sku)."""
    return plan(spark, root).brand_owners


def catalog_taxonomy(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned category levels per (entity, sku, warehouse)."""
    return plan(spark, root).catalog_taxonomy


def catalog_suppliers(spark: SparkSession, root: str) -> DataFrame:
    """One live catalog supplier per (entity, sku, warehouse)."""
    return plan(spark, root).catalog_suppliers


def backfill_suppliers(spark: SparkSession, root: str) -> DataFrame:
    """Catalog suppliers with gaps filled by the SKU's latest known supplier."""
    return plan(spark, root).backfill_suppliers


def dc_sourcing(spark: SparkSession, root: str) -> DataFrame:
    """Supplier of each distribution-centre SKU's latest order line."""
    return plan(spark, root).dc_sourcing


def direct_sourcing(spark: SparkSession, root: str) -> DataFrame:
    """SKUs on the latest order lines per warehouse and supplier."""
    return plan(spark, root).direct_sourcing


def fallback_sourcing(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse-free supplier evidence per SKU."""
    return plan(spark, root).fallback_sourcing


def sourcing_waterfall(spark: SparkSession, root: str) -> DataFrame:
    """Supplier per (entity, warehouse, sku) from five evidences by priority."""
    return plan(spark, root).sourcing_waterfall


def product_master(spark: SparkSession, root: str) -> DataFrame:
    """Supplier mapping with principal, brand, categories and supplier type."""
    return plan(spark, root).product_master


def approx_distinct_customers(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct customers and orders and exact sales per store and month."""
    return sa.approx_store_audience(Tables(spark, root).customer_orders)


def sales_lines(spark: SparkSession, root: str) -> DataFrame:
    """Items of successful store orders with their sales measures."""
    return _project(plan(spark, root).sales_lines,
                    "order_id string, entity string, warehouse_id string, order_date date, "
                    "customer_id bigint, sku string, quantity_sold bigint, sold_eur double, "
                    "net_sold_eur double, vat_eur double, vat_rate double, "
                    "discount_eur double, promo_sales_eur double, cost_eur double, "
                    "funding_eur double, net_sold_local double, is_partial boolean")


def supplier_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Sales lines with supplier, principal, brand, owner and category levels."""
    p = plan(spark, root)
    return p.attribution.attach(p.sales_lines).select(
        "entity", "warehouse_id", "sku", *sa.ATTRIBUTES)


SALES_FACTS = ("order_id string, sku string, entity string, month string, quarter string, "
               "supplier_id string, principal_id string, brand string, net_sold_eur double")


def sales_facts(spark: SparkSession, root: str) -> DataFrame:
    """Attributed sales lines of the refresh window with month and quarter labels."""
    return _project(plan(spark, root).sales_facts, SALES_FACTS)


def scorecard_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Net sales over the 38 grouping sets of the scorecard."""
    return _project(plan(spark, root).scorecard_rollup,
                    ROLLUP_KEY + ", net_sales_eur decimal(38,2)")


def prior_year_sales(spark: SparkSession, root: str) -> DataFrame:
    """Prior-year net sales relabelled one year forward."""
    return _project(plan(spark, root).prior_year_sales,
                    ROLLUP_KEY + ", ly_net_sales_eur decimal(38,2)")


def sales_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Sales KPIs per rollup key."""
    return _project(plan(spark, root).sales_kpis,
                    ROLLUP_KEY + ", customers bigint, skus bigint, orders bigint, "
                    "warehouses bigint, sales_eur double, cost_eur double, "
                    "funding_eur double, discount_eur double, promo_share double, "
                    "front_margin double")


def margin_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Growth and front, back and total margin per rollup key."""
    return plan(spark, root, store=run_store(spark, "margin_kpis")).margin_kpis


def rebate_facts(spark: SparkSession, root: str) -> DataFrame:
    """Attributed monthly rebate and purchase facts."""
    return plan(spark, root).rebate_facts


def rebate_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Net purchase and rebates per rollup key."""
    return plan(spark, root).rebate_kpis


def fulfilment_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Fill rate, on-time rate and supplier-fault cancellations per rollup key."""
    return _project(plan(spark, root).fulfilment_kpis,
                    ROLLUP_KEY + ", received bigint, demanded bigint, fill_rate double, "
                    "on_time_orders bigint, uncancelled bigint, otd double, "
                    "supplier_fault bigint")


def efficiency_kpis(spark: SparkSession, root: str) -> DataFrame:
    """SKU age and mover classes per rollup key."""
    return _project(plan(spark, root).efficiency_kpis,
                    ROLLUP_KEY + ", sku_listed bigint, sku_new bigint, sku_probation bigint, "
                    "sku_mature bigint, zero_movers bigint, slow_movers bigint, "
                    "efficient_movers bigint, sold_items bigint")


def transfer_sourcing(spark: SparkSession, root: str) -> DataFrame:
    """Suppliers that stores inherit with the latest transfer from another store."""
    return plan(spark, root).transfer_sourcing


def centralized_sourcing(spark: SparkSession, root: str) -> DataFrame:
    """Suppliers of SKUs that warehouses get from distribution centres."""
    return plan(spark, root).centralized_sourcing


def sourcing_history(spark: SparkSession, root: str) -> DataFrame:
    """Periods in which one supplier after another delivered a SKU to a warehouse."""
    return plan(spark, root).sourcing_history


def credited_sales(spark: SparkSession, root: str) -> DataFrame:
    """Monthly net sales per supplier who had last delivered the SKU when it was sold."""
    return plan(spark, root).credited_sales


def price_index_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Sales-weighted competitor price index per rollup key."""
    return plan(spark, root).price_index_kpis


def delivery_cost_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Cost of deliveries from distribution centres to stores per rollup key."""
    return plan(spark, root).delivery_cost_kpis


def stock_facts(spark: SparkSession, root: str) -> DataFrame:
    """Month-end stock value and cost of goods per SKU."""
    return _project(plan(spark, root).stock_facts.withColumnRenamed("month_date", "month"),
                    "entity string, sku string, month date, supplier_id string, "
                    "stock_value double, cogs double, days_in_month int, "
                    "days_in_quarter int, payment_days int")


def working_capital_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Payment days, days on hand and their gap per rollup key."""
    return _project(plan(spark, root).working_capital_kpis,
                    ROLLUP_KEY + ", payment_days int, doh double, dpo double")


def listing_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Distinct listed SKUs per rollup key."""
    return _project(plan(spark, root).listing_kpis, ROLLUP_KEY + ", listed_skus bigint")


def shrinkage_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Store spoilage, revenue and spoilage rate per rollup key."""
    return _project(plan(spark, root).shrinkage_kpis,
                    ROLLUP_KEY + ", spoilage_value double, retail_revenue double, "
                    "spoilage_rate double")


def supplier_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """The wide scorecard over every family computable from the source tables."""
    return plan(spark, root, store=run_store(spark, "supplier_scorecard")).supplier_scorecard


# Root and depth of every account whose parent chain within its entity reaches a root, as
# DuckDB SQL over the raw accounts (a chain through a missing account never reaches one).
SUPPLIER_ROOTS_SQL = """
WITH RECURSIVE walk(entity, account_id, cur, parent, depth) AS (
  SELECT entity, account_id, account_id, parent_account_id, 0
  FROM (SELECT DISTINCT entity, account_id, parent_account_id FROM accounts)
  UNION ALL
  SELECT w.entity, w.account_id, a.account_id, a.parent_account_id, w.depth + 1
  FROM walk w JOIN accounts a ON a.entity = w.entity AND a.account_id = w.parent
  WHERE w.depth < 64
)
SELECT entity, account_id, cur AS root_account_id, CAST(depth AS INTEGER) AS depth
FROM walk WHERE parent IS NULL
"""


# Payment days per account from fixed codes, then text patterns in order, as DuckDB SQL over
# the raw accounts.
SUPPLIER_PAYMENT_DAYS_SQL = r"""
SELECT account_id, sup_id, payment_term, CAST(CASE
    WHEN payment_term = '0001' THEN 1
    WHEN payment_term IN ('0002', '0018', '0019') THEN 7
    WHEN payment_term IN ('0003', '0020', '0021', '0022') THEN 10
    WHEN payment_term IN ('0004', 'Z114') THEN 14
    WHEN payment_term = 'Z115' THEN 15
    WHEN payment_term = '0032' THEN 21
    WHEN payment_term = '0034' THEN 28
    WHEN payment_term IN ('0005', '0023', '0025', '0026', '0028', '0030', 'Z130') THEN 30
    WHEN payment_term IN ('0006', '0033') THEN 45
    WHEN payment_term IN ('0007', '0024', '0027', '0029', '0031', '0035') THEN 60
    WHEN payment_term IN ('0008', '0009', '0010', '0011', '0012', '0013', '0014', '0015', '0016')
      THEN 90 + 30 * (CAST(payment_term AS INTEGER) - 8)
    WHEN payment_term = '0017' THEN 365
    WHEN strpos(payment_term, 'days') > 0
      THEN TRY_CAST(NULLIF(regexp_extract(payment_term, '(\d+)', 1), '') AS INTEGER)
    WHEN strpos(payment_term, 'End Of Month') > 0 OR strpos(payment_term, 'from Invoice Date') > 0
      THEN TRY_CAST(NULLIF(regexp_extract(payment_term, '(\d+) Days', 1), '') AS INTEGER)
    WHEN regexp_full_match(payment_term, 'Z0\d\d')
      THEN CAST(substr(payment_term, 3, 2) AS INTEGER)
    WHEN regexp_matches(payment_term, 'Days_\d+_End_Of_Month')
      THEN TRY_CAST(regexp_extract(payment_term, 'Days_(\d+)_End_Of_Month', 1) AS INTEGER)
    WHEN regexp_full_match(payment_term, '[A-Z]{1,2}\d+')
      THEN TRY_CAST(regexp_extract(payment_term, '[A-Z]{1,2}(\d+)', 1) AS INTEGER)
  END AS INTEGER) AS payment_days
FROM accounts
"""


# Sales lines of successful store orders with their euro measures, as DuckDB SQL over the raw
# customer orders. On a rounding tie of a double (vat_eur, vat_rate) the engines may differ
# by one cent: Spark rounds the double's shortest decimal form half up.
SALES_LINES_SQL = """
WITH items AS (
  SELECT order_id, entity, warehouse_id, order_date, customer_id, status, is_cancelled,
         unnest(items) AS it
  FROM (SELECT DISTINCT * FROM customer_orders WHERE is_dmart AND is_successful)
),
measures AS (
  SELECT *,
         CAST(it.quantity_sold AS DOUBLE) * CAST(it.eur.unit_paid AS DOUBLE) AS sold_eur,
         CASE WHEN CAST(it.eur.paid AS DOUBLE) <> 0
              THEN CAST(it.eur.paid_net AS DOUBLE) / CAST(it.eur.paid AS DOUBLE) END AS r_eur,
         CAST(it.quantity_sold AS DOUBLE) * CAST(it.local.unit_paid AS DOUBLE) AS sold_local,
         CASE WHEN CAST(it.local.paid AS DOUBLE) <> 0
              THEN CAST(it.local.paid_net AS DOUBLE) / CAST(it.local.paid AS DOUBLE) END AS r_local
  FROM items
),
netted AS (
  SELECT *,
         CASE WHEN CAST(it.eur.unit_paid AS DOUBLE) > 0 AND CAST(it.eur.paid AS DOUBLE) <> 0
              THEN sold_eur * r_eur ELSE 0.0 END AS net_sold_eur,
         CASE WHEN CAST(it.local.unit_paid AS DOUBLE) > 0 AND CAST(it.local.paid AS DOUBLE) <> 0
              THEN sold_local * r_local ELSE 0.0 END AS net_sold_local
  FROM measures
)
SELECT order_id, entity, warehouse_id, order_date, customer_id, it.sku AS sku,
       it.quantity_sold AS quantity_sold, sold_eur, net_sold_eur,
       round(sold_eur - net_sold_eur, 2) AS vat_eur,
       CASE WHEN CAST(it.eur.paid_net AS DOUBLE) <> 0
            THEN round((CAST(it.eur.paid AS DOUBLE) - CAST(it.eur.paid_net AS DOUBLE))
                       / CAST(it.eur.paid_net AS DOUBLE), 2) END AS vat_rate,
       CAST(it.eur.unit_discount AS DOUBLE) * CAST(it.quantity_sold AS DOUBLE) * r_eur
         AS discount_eur,
       CASE WHEN CAST(it.eur.unit_discount AS DOUBLE) > 0 THEN CAST(it.eur.paid_net AS DOUBLE)
            ELSE 0.0 END AS promo_sales_eur,
       CAST(it.eur.cogs AS DOUBLE) AS cost_eur,
       coalesce(CAST(it.eur.supplier_funded AS DOUBLE), 0.0) AS funding_eur,
       net_sold_local,
       lower(trim(status)) <> 'cancelled' AND NOT is_cancelled
         AND NOT (it.quantity_ordered IS NOT DISTINCT FROM it.quantity_delivered) AS is_partial
FROM netted
"""


# Latest catalog record per SKU and warehouse with cleaned category levels and level zero,
# as DuckDB SQL over the raw catalog.
CATALOG_TAXONOMY_SQL = """
WITH listed AS (
  SELECT entity, sku, chain_id, chain_created_at, master_categories, v.warehouse_id AS warehouse_id
  FROM (SELECT *, unnest(vendor_products) AS v FROM catalog)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY entity, sku, warehouse_id
                               ORDER BY chain_created_at DESC NULLS LAST,
                                        chain_id DESC NULLS LAST) AS rn
  FROM listed
)
SELECT entity, sku, warehouse_id,
       CASE lower(trim(master_categories[1].names.level_one))
            WHEN 'bws' THEN 'BWS'
            WHEN 'bread / bakery' THEN 'Fresh'
            WHEN 'dairy / chilled / eggs' THEN 'Fresh'
            WHEN 'general merchandise' THEN 'General Merchandise'
            WHEN 'beverages' THEN 'Impulse'
            WHEN 'snacks' THEN 'Impulse'
            WHEN 'home / pet' THEN 'Non-Food Grocery'
            WHEN 'personal care / baby / health' THEN 'Non-Food Grocery'
            WHEN 'smoking / tobacco' THEN 'Non-Food Grocery'
            WHEN 'frozen' THEN 'Packaged Food'
            WHEN 'packaged foods' THEN 'Packaged Food'
            WHEN 'meat / seafood' THEN 'Ultra Fresh'
            WHEN 'produce' THEN 'Ultra Fresh'
            WHEN 'ready to consume' THEN 'Ultra Fresh'
            ELSE '_unknown_' END AS level_zero,
       coalesce(trim(master_categories[1].names.level_one), '_unknown_') AS level_one,
       coalesce(trim(master_categories[1].names.level_two), '_unknown_') AS level_two,
       coalesce(trim(master_categories[1].names.level_three), '_unknown_') AS level_three
FROM ranked WHERE rn = 1
"""


# Normalised brand and brand owner per entity and SKU, as DuckDB SQL over the raw catalog:
# the owner named on the same product (latest chain), else the owner most often named for the
# brand key, else _unknown_.
BRAND_OWNERS_SQL = r"""
WITH rec AS (
  SELECT entity, sku, pim_product_id, chain_id, chain_created_at, brand_owner_name,
         CASE WHEN brand_name IS NULL OR trim(lower(brand_name)) IN ('', 'unbranded')
              THEN '_unknown_' ELSE lower(brand_name) END AS brand
  FROM catalog
),
keyed AS (
  SELECT *, regexp_replace(brand, '[\s_\-&/\\()\[\].,+]', '', 'g') AS brand_key FROM rec
),
per_sku AS (
  SELECT *, row_number() OVER (PARTITION BY entity, sku
                               ORDER BY chain_created_at DESC NULLS LAST, chain_id DESC NULLS LAST,
                                        brand ASC, pim_product_id ASC NULLS LAST) AS rn
  FROM keyed
),
by_product AS (
  SELECT pim_product_id, brand_owner_name AS owner FROM (
    SELECT *, row_number() OVER (PARTITION BY pim_product_id
                                 ORDER BY chain_created_at DESC NULLS LAST,
                                          brand_owner_name DESC) AS rn
    FROM keyed WHERE brand_owner_name IS NOT NULL AND pim_product_id IS NOT NULL)
  WHERE rn = 1
),
by_key AS (
  SELECT brand_key, brand_owner_name AS owner FROM (
    SELECT brand_key, brand_owner_name,
           row_number() OVER (PARTITION BY brand_key
                              ORDER BY count(*) DESC, brand_owner_name ASC) AS rn
    FROM keyed WHERE brand_owner_name IS NOT NULL
    GROUP BY brand_key, brand_owner_name)
  WHERE rn = 1
)
SELECT s.entity, s.sku, s.brand, s.brand_key,
       coalesce(p.owner, k.owner, '_unknown_') AS brand_owner
FROM per_sku s
LEFT JOIN by_product p ON p.pim_product_id = s.pim_product_id
LEFT JOIN by_key k ON k.brand_key = s.brand_key
WHERE s.rn = 1
"""


# Purchase order lines of the sourcing evidence window (the 24 complete months before the
# month of as_of 2026-01-15), as DuckDB SQL over the raw orders.
SOURCING_LINES_SQL = """
SELECT DISTINCT po.entity, po.country_code, po.warehouse_id, po.supplier_id,
       x.l.sku AS sku, x.l.created_at AS created_at, x.l.quantity_ordered AS quantity_ordered
FROM purchase_orders po LEFT JOIN LATERAL (SELECT unnest(po.lines) AS l) x ON true
WHERE x.l.created_at >= TIMESTAMP '2024-01-01' AND x.l.created_at < TIMESTAMP '2026-01-01'
"""

# Supplier of each distribution-centre SKU's latest order line in the evidence window.
DC_SOURCING_SQL = """
WITH lines AS (""" + SOURCING_LINES_SQL + """),
dcs AS (
  SELECT DISTINCT warehouse_id FROM warehouses
  WHERE is_distribution_center
    AND (vendors IS NULL OR len(vendors) = 0
         OR list_bool_or(list_transform(vendors, lambda v: v.migrated_at IS NULL)))
)
SELECT entity, warehouse_id, sku, supplier_id, created_at AS last_order_at FROM (
  SELECT *, row_number() OVER (PARTITION BY entity, warehouse_id, sku
                               ORDER BY created_at DESC NULLS LAST, supplier_id ASC) AS rn
  FROM lines WHERE warehouse_id IN (SELECT warehouse_id FROM dcs))
WHERE rn = 1
"""

# Warehouse-free supplier evidence per SKU: most warehouses served, then quantity, then the
# latest order, then the smaller supplier id.
FALLBACK_SOURCING_SQL = """
WITH lines AS (""" + SOURCING_LINES_SQL + """),
evidence AS (
  SELECT DISTINCT entity, sku, supplier_id, warehouse_id, quantity_ordered, created_at
  FROM lines
),
totals AS (
  SELECT entity, sku, supplier_id, count(DISTINCT warehouse_id) AS warehouses,
         sum(quantity_ordered) AS quantity, max(created_at) AS last_at
  FROM evidence GROUP BY entity, sku, supplier_id
)
SELECT entity, sku, supplier_id, warehouses, quantity, last_at FROM (
  SELECT *, row_number() OVER (PARTITION BY entity, sku
                               ORDER BY warehouses DESC, quantity DESC NULLS LAST,
                                        last_at DESC NULLS LAST, supplier_id ASC) AS rn
  FROM totals)
WHERE rn = 1
"""


# SKUs on the latest order lines per entity, non-DC warehouse and supplier in the window.
DIRECT_SOURCING_SQL = """
WITH lines AS (""" + SOURCING_LINES_SQL + """),
dcs AS (
  SELECT DISTINCT warehouse_id FROM warehouses
  WHERE is_distribution_center
    AND (vendors IS NULL OR len(vendors) = 0
         OR list_bool_or(list_transform(vendors, lambda v: v.migrated_at IS NULL)))
),
direct AS (SELECT * FROM lines WHERE warehouse_id NOT IN (SELECT warehouse_id FROM dcs)),
latest AS (
  SELECT entity, warehouse_id, supplier_id, max(created_at) AS last_order_at
  FROM direct GROUP BY entity, warehouse_id, supplier_id
)
SELECT DISTINCT d.entity, d.warehouse_id, d.supplier_id, d.sku, l.last_order_at
FROM direct d JOIN latest l
  ON l.entity = d.entity AND l.warehouse_id = d.warehouse_id AND l.supplier_id = d.supplier_id
WHERE d.created_at = l.last_order_at
"""


# Parents, root, root supplier, sorted family and parent flag per account, as DuckDB SQL over
# the raw accounts.
SUPPLIER_HIERARCHY_SQL = """
WITH roots AS (""" + SUPPLIER_ROOTS_SQL + """),
members AS (
  SELECT r.entity, r.account_id, r.root_account_id, a.sup_id, a.parent_account_id
  FROM roots r JOIN accounts a ON a.entity = r.entity AND a.account_id = r.account_id
),
families AS (
  SELECT entity, root_account_id,
         list_sort(list_distinct(list({'sup_id': sup_id, 'account_id': account_id})))
           AS family
  FROM members GROUP BY entity, root_account_id
),
parents AS (
  SELECT DISTINCT entity, parent_account_id AS account_id FROM accounts
  WHERE parent_account_id IS NOT NULL
)
SELECT m.entity, m.account_id, m.sup_id, m.parent_account_id, m.root_account_id,
       r.sup_id AS root_sup_id, f.family, p.account_id IS NOT NULL AS is_parent
FROM members m
LEFT JOIN accounts r ON r.entity = m.entity AND r.account_id = m.root_account_id
LEFT JOIN families f ON f.entity = m.entity AND f.root_account_id = m.root_account_id
LEFT JOIN parents p ON p.entity = m.entity AND p.account_id = m.account_id
"""


# Supplier, principal, brand, brand owner and category levels of every sales line: exact
# warehouse first, else the SKU's entity-wide mapping, each column on its own, as DuckDB SQL
# over the raw tables.
ATTRIBUTED_SALES_LINES_SQL = """
WITH facts AS (SELECT * FROM (""" + SALES_LINES_SQL + """)),
preferred AS (
  SELECT entity, sku, warehouse_id, supplier_id FROM (
    SELECT *, row_number() OVER (PARTITION BY entity, sku, warehouse_id
                                 ORDER BY start_date DESC NULLS LAST, supplier_id ASC) AS rn
    FROM (""" + PREFERRED_SUPPLIERS_SQL + """) WHERE warehouse_id IS NOT NULL)
  WHERE rn = 1
),
fallback AS (
  SELECT entity, sku, CAST(supplier_id AS VARCHAR) AS supplier_id
  FROM (""" + FALLBACK_SOURCING_SQL + """)
),
roots AS (
  SELECT entity, CAST(sup_id AS VARCHAR) AS supplier_id,
         min(CAST(root_sup_id AS VARCHAR)) AS root
  FROM (""" + SUPPLIER_HIERARCHY_SQL + """) GROUP BY 1, 2
),
owners AS (SELECT entity, sku, brand, brand_owner FROM (""" + BRAND_OWNERS_SQL + """)),
taxonomy AS (""" + CATALOG_TAXONOMY_SQL + """),
sku_levels AS (
  SELECT entity, sku, level_one, level_two, level_three FROM (
    SELECT *, row_number() OVER (PARTITION BY entity, sku ORDER BY warehouse_id) AS rn
    FROM taxonomy)
  WHERE rn = 1
),
supplied AS (
  SELECT f.*, coalesce(p.supplier_id, b.supplier_id, '_unknown_') AS supplier_id
  FROM facts f
  LEFT JOIN preferred p ON p.entity = f.entity AND p.sku = f.sku
                       AND p.warehouse_id = f.warehouse_id
  LEFT JOIN fallback b ON b.entity = f.entity AND b.sku = f.sku
)
SELECT s.*,
       coalesce(r.root, s.supplier_id) AS principal_id,
       coalesce(o.brand, '_unknown_') AS brand,
       coalesce(o.brand_owner, '_unknown_') AS brand_owner,
       coalesce(x.level_one, k.level_one, '_unknown_') AS level_one,
       coalesce(x.level_two, k.level_two, '_unknown_') AS level_two,
       coalesce(x.level_three, k.level_three, '_unknown_') AS level_three
FROM supplied s
LEFT JOIN roots r ON r.entity = s.entity AND r.supplier_id = s.supplier_id
LEFT JOIN owners o ON o.entity = s.entity AND o.sku = s.sku
LEFT JOIN taxonomy x ON x.entity = s.entity AND x.sku = s.sku AND x.warehouse_id = s.warehouse_id
LEFT JOIN sku_levels k ON k.entity = s.entity AND k.sku = s.sku
"""

SUPPLIER_ATTRIBUTION_SQL = """
SELECT entity, warehouse_id, sku, supplier_id, principal_id, brand, brand_owner, level_one,
       level_two, level_three
FROM (""" + ATTRIBUTED_SALES_LINES_SQL + """)
"""

# Attributed sales lines of the refresh window (2025-12-01 to as_of 2026-01-15) with month
# and quarter labels.
SALES_FACTS_SQL = """
SELECT order_id, sku, entity, strftime(order_date, '%Y-%m-01') AS month,
       'Q' || CAST(quarter(order_date) AS VARCHAR) || '-' || CAST(year(order_date) AS VARCHAR)
         AS quarter,
       supplier_id, principal_id, brand, net_sold_eur
FROM (""" + ATTRIBUTED_SALES_LINES_SQL + """)
WHERE order_date BETWEEN DATE '2025-12-01' AND DATE '2026-01-15'
"""
