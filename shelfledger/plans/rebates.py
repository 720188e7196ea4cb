"""Composition of the monthly rebate job and one query function per table it produces.

:class:`RebatePlan` wires the operators into a single lazy Catalyst plan per output. Each
module-level function takes ``(spark, root)``, where ``root`` holds the source tables as
``<name>.parquet``, and returns the table with its published columns.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import re
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT, JobConfig
from ..functions.columns import next_month
from ..operators import contracts as ct
from ..operators import products as pr
from ..operators import progressive as pg
from ..operators import purchases as pu
from ..operators import standard as st
from ..sources.landing import entity_view
from ..sources.storage import TableStore, reuse, run_store
from ..sources.tables import Tables


class RebatePlan:
    """All intermediate tables of the standard rebate job for ``cfg.month``.

    The ledger covers January of the month's year through the month, the widest settlement
    period (annual terms); monthly tables are filtered to the month itself. ``since`` settles
    every month from an earlier one on in the same pass, each by the terms in force in it; the
    statements (SKU and supplier rebates, line totals) are for one month only. Retro terms are
    booked in every one of these months. ``principals`` (country_code, division_supplier_id,
    principal_supplier_id) replaces the configured mapping for progressive rebates.
    """

    def __init__(self, tables: Tables, cfg: JobConfig = DEFAULT, store: TableStore = None,
                 since: dt.date | None = None, principals: DataFrame | None = None):
        self.t = tables
        self.store = store
        self.cfg = cfg
        self.spark = tables.spark
        self.month = cfg.month
        self.months = [cfg.month]
        while since and self.months[0] > since:
            self.months.insert(0, next_month(self.months[0], -1))
        self.first = dt.date(self.months[0].year, 1, 1)
        self.principals = pg.configured_principals(cfg, self.spark) if principals is None else principals

    def keep(self, name: str, df: DataFrame) -> DataFrame:
        """A stage several outputs read: written and read back when the run has a store,
        else kept in executor memory and disk."""
        return self.store.keep(name, df) if self.store is not None else reuse(df)

    def sharing(self, name: str, cfg: JobConfig, since: dt.date | None = None) -> RebatePlan:
        """A plan for other settings or for months of this one's range that starts from the products,
        purchases and lineage kept here. What it keeps itself goes under ``name``."""
        store = None if self.store is None else TableStore(self.spark, self.store.path(name))
        other = RebatePlan(self.t, cfg, store, since, self.principals)
        for stage in ("catalog_products", "rebate_products", "costed_lines", "lineage_events"):
            setattr(other, stage, getattr(self, stage))
        return other

    # products
    @cached_property
    def catalog_products(self) -> DataFrame:
        return self.keep("catalog_products", pr.catalog_products(self.t.catalog))

    @cached_property
    def preferred_suppliers(self) -> DataFrame:
        return pr.preferred_suppliers(self.t.product_suppliers)

    @cached_property
    def rebate_products(self) -> DataFrame:
        return self.keep("rebate_products", pr.rebate_products(self.catalog_products, self.preferred_suppliers))

    @cached_property
    def product_attributes(self) -> DataFrame:
        return st.product_attributes(self.rebate_products)

    # purchases
    @cached_property
    def purchase_lines(self) -> DataFrame:
        return pu.purchase_lines(self.t.purchase_orders, self.t.warehouses, self.cfg, self.spark)

    @cached_property
    def excise(self) -> DataFrame:
        return pu.excise_lookup(self.t.excise_rates)

    @cached_property
    def costed_lines(self) -> DataFrame:
        return self.keep("costed_lines", pu.excise_adjusted_costs(self.purchase_lines, self.excise))

    @cached_property
    def lineage_events(self) -> DataFrame:
        return self.keep("lineage_events", pu.lineage_events(self.costed_lines, self.cfg))

    @cached_property
    def stock_movements(self) -> DataFrame:
        # Not kept: each consumer filters a month range, which reaches the Parquet scan.
        return pu.flat_stock_movements(self.t.stock_movements)

    def stock_returns_between(self, first: dt.date, last: dt.date) -> DataFrame:
        return pu.stock_returns(self.stock_movements, self.rebate_products, self.t.warehouses,
                                self.cfg, first, last)

    def order_returns_between(self, first: dt.date, last: dt.date) -> DataFrame:
        return pu.order_returns(self.costed_lines, self.cfg, self.spark, first, last)

    def ledger_between(self, first: dt.date, last: dt.date) -> DataFrame:
        return pu.purchase_ledger(self.costed_lines, self.lineage_events,
                                  self.order_returns_between(first, last),
                                  self.stock_returns_between(first, last), first, last)

    @cached_property
    def ledger(self) -> DataFrame:
        return self.keep("ledger", self.ledger_between(self.first, self.month))

    @cached_property
    def month_ledger(self) -> DataFrame:
        return self.ledger.filter(F.col("month").between(F.lit(self.months[0]), F.lit(self.month)))

    @cached_property
    def monthly_sku_amounts(self) -> DataFrame:
        return self.keep("monthly_sku_amounts", pu.monthly_sku_amounts(self.month_ledger))

    @cached_property
    def sku_spend_shares(self) -> DataFrame:
        return pu.sku_spend_shares(self.monthly_sku_amounts, self.catalog_products)

    # contracts
    @cached_property
    def contracts_in_force(self) -> DataFrame:
        return ct.contracts_in_force(self.t.contracts, *self.months)

    @cached_property
    def valid_terms(self) -> DataFrame:
        return ct.valid_term_versions(self.contracts_in_force, self.t.contract_terms)

    @cached_property
    def contract_term_tiers(self) -> DataFrame:
        return self.keep("contract_term_tiers", ct.contract_term_tiers(self.valid_terms, self.t.term_tiers,
                                            self.t.accounts, self.cfg, F.col("settled_month")))

    @cached_property
    def settled_terms(self) -> DataFrame:
        return st.settlement_periods(self.contract_term_tiers, self.cfg, F.col("month"))

    # standard rebates
    @cached_property
    def term_line_matches(self) -> DataFrame:
        return st.term_line_matches(self.ledger, self.settled_terms, self.product_attributes,
                                    self.sku_spend_shares)

    @cached_property
    def term_applicability(self) -> DataFrame:
        return st.term_applicability(self.term_line_matches)

    @cached_property
    def percentage_rebates(self) -> DataFrame:
        return st.percentage_rebates(self.term_applicability, self.cfg)

    @cached_property
    def absolute_rebates(self) -> DataFrame:
        return st.absolute_rebates(self.term_applicability)

    @cached_property
    def standard_rebates(self) -> DataFrame:
        # Only terms that pay out in their settled month count, so lines are matched with no others.
        due = self.term_applicability.where("is_payout")
        return self.keep("standard_rebates", st.standard_rebates(st.percentage_rebates(due, self.cfg), st.absolute_rebates(due)))

    @cached_property
    def line_rebates(self) -> DataFrame:
        return st.line_rebates(self.standard_rebates, self.cfg)

    @cached_property
    def sku_rebates(self) -> DataFrame:
        return st.sku_rebates(self.standard_rebates, self.monthly_sku_amounts, self.month)

    @cached_property
    def supplier_rebates(self) -> DataFrame:
        return st.supplier_rebates(self.sku_rebates, self.month)


    @cached_property
    def informal_terms(self) -> DataFrame:
        return ct.informal_terms(self.t.opportunity_terms, self.t.accounts, self.cfg, *self.months)

    @cached_property
    def informal_rebates(self) -> DataFrame:
        """Informal terms priced like contract terms."""
        terms = self.keep("informal_terms", st.settlement_periods(self.informal_terms, self.cfg, F.col("month")))
        pairs = st.term_applicability(st.term_line_matches(self.ledger, terms.where("is_payout"), self.product_attributes,
                                                           self.sku_spend_shares))
        return st.informal_rebates(terms, st.standard_rebates(st.percentage_rebates(pairs, self.cfg), st.absolute_rebates(pairs)))

    @cached_property
    def rebate_accruals(self) -> DataFrame:
        terms = self.keep("settled_terms", self.settled_terms)
        pairs = st.term_applicability(st.term_line_matches(
            self.ledger, terms.where("lower(trim(value_type)) = 'percentage'"), self.product_attributes, None))
        return st.rebate_accruals(self.keep("earned", st.earned_rebates(st.percentage_rebates(pairs, self.cfg))), terms)

    # progressive rebates
    @cached_property
    def progressive_ledger_amounts(self) -> DataFrame:
        """Monthly SKU amounts from January of the year before the first month through the last."""
        first = dt.date(self.first.year - 1, 1, 1)
        return self.keep("progressive_ledger_amounts", pu.monthly_sku_amounts(self.ledger_between(first, self.month)))

    @cached_property
    def principal_monthly_spend(self) -> DataFrame:
        return self.keep("principal_monthly_spend", pg.principal_monthly_spend(
            self.progressive_ledger_amounts, self.cfg, self.principals))

    @cached_property
    def progressive_terms(self) -> DataFrame:
        return pg.progressive_terms(self.contract_term_tiers)

    @cached_property
    def progressive_period_totals(self) -> DataFrame:
        return pg.progressive_period_totals(self.principal_monthly_spend, self.progressive_terms,
                                            self.product_attributes, self.month)

    @cached_property
    def progressive_growth(self) -> DataFrame:
        return pg.progressive_growth(self.progressive_period_totals, self.month)

    @cached_property
    def tier_attainment(self) -> DataFrame:
        return pg.tier_attainment(self.progressive_growth, self.progressive_terms,
                                  self.contract_term_tiers)

    @cached_property
    def progressive_rebates(self) -> DataFrame:
        return pg.progressive_rebates(self.tier_attainment)

    @cached_property
    def progressive_allocation(self) -> DataFrame:
        suppliers = pg.progressive_period_totals(self.principal_monthly_spend, self.progressive_terms,
                                                 self.product_attributes, self.month, by=(*pg.TERM, "supplier_id"))
        return pg.progressive_allocation(self.progressive_rebates, suppliers)

    @cached_property
    def settled_allocation(self) -> DataFrame:
        """Progressive rebates of all months that count in their month's settlement, by supplier."""
        terms = pg.progressive_terms(self.contract_term_tiers, "settled_month")
        spend = self.keep("monthly_term_spend", pg.monthly_term_spend(self.principal_monthly_spend, terms, self.product_attributes))
        totals, suppliers = (pg.settled_period_totals(spend, terms, self.months, by) for by in (pg.TERM, (*pg.TERM, "supplier_id")))
        rebates = pg.progressive_rebates(pg.tier_attainment(totals, terms, self.contract_term_tiers))
        return pg.settled_allocation(pg.progressive_allocation(rebates, suppliers), terms, F.col("settled_month"))

    @cached_property
    def progressive_report(self) -> DataFrame:
        return pg.progressive_report(self.progressive_rebates, self.month)

    # retro rebates
    @cached_property
    def retro_rate_changes(self) -> DataFrame:
        return ct.retro_rate_changes(self.t.contracts, self.t.contract_terms, *self.months)

    @cached_property
    def retro_terms(self) -> DataFrame:
        return self.keep("retro_terms", ct.retro_terms(self.retro_rate_changes, self.t.contract_terms, self.t.accounts))

    @cached_property
    def retro_line_rebates(self) -> DataFrame:
        """Retro terms priced over each affected month's ledger and booked in the month of the change.

        The ledger is built from the earliest affected month (one scalar read from the small
        retro term table) to the month before the settled one.
        """
        earliest = self.retro_terms.agg(F.min("affected_month")).first()[0]
        last = next_month(self.month, -1)
        if earliest is None or earliest > last:
            ledger = self.ledger_between(last, last).limit(0)
        elif "ledger" in vars(self) and earliest < self.first <= last:
            # Months are booked independently of each other, so only those before the kept ledger are built.
            earlier = self.ledger_between(earliest, next_month(self.first, -1))
            ledger = self.keep("retro_ledger", earlier.unionByName(self.ledger.where(F.col("month") <= F.lit(last))))
        else:
            ledger = self.keep("retro_ledger", self.ledger_between(earliest, last))
        shares = self.keep("retro_shares", pu.sku_spend_shares(pu.monthly_sku_amounts(ledger), self.catalog_products))
        return st.retro_rebates(self.retro_terms, ledger, self.product_attributes, shares, self.cfg,
                                F.col("booked_month"))

    @cached_property
    def combined_line_rebates(self) -> DataFrame:
        standard = self.standard_rebates.withColumn("rebate_kind", F.lit("standard"))
        both = standard.unionByName(self.retro_line_rebates, allowMissingColumns=True)
        return st.line_rebates(both, self.cfg)


def plan(spark: SparkSession, root: str, cfg: JobConfig = DEFAULT,
         store: TableStore = None) -> RebatePlan:
    return RebatePlan(Tables(spark, root, cfg.market_scope), cfg, store)


def _project(df: DataFrame, spec: str) -> DataFrame:
    """Selects and casts columns given as ``"name type, name type, ..."``."""
    cols = []
    for item in re.split(r",\s*(?=\w+ )", spec):
        name, typ = item.strip().split(" ", 1)
        cols.append(F.col(name).cast(typ).alias(name))
    return df.select(*cols)


def catalog_products(spark: SparkSession, root: str) -> DataFrame:
    """Store-listed catalog SKUs per market with categories, VAT rate and barcodes."""
    df = plan(spark, root).catalog_products
    return _project(df, "entity string, sku string, country_code string, "
                        "master_product_id string, brand_name string, vat_rate double, "
                        "barcodes string, categ_level_one string, categ_level_two string, "
                        "categ_level_three string, categ_level_one_id string, "
                        "categ_level_two_id string, categ_level_three_id string, "
                        "chain_created_at timestamp")


def preferred_suppliers(spark: SparkSession, root: str) -> DataFrame:
    """Preferred supplier per (entity, sku, warehouse, store)."""
    return plan(spark, root).preferred_suppliers


def rebate_products(spark: SparkSession, root: str) -> DataFrame:
    """Rebate product dimension with the case-folded category id list."""
    return _project(plan(spark, root).rebate_products,
                    "entity string, sku string, warehouse_id string, store_id string, "
                    "supplier_id string, master_product_id string, brand_id string, "
                    "brand_name string, category_ids array<string>, vat_rate double")


def purchase_lines(spark: SparkSession, root: str) -> DataFrame:
    """Flattened, de-duplicated purchase order lines, receipts and returns."""
    return plan(spark, root).purchase_lines.select(*pu.PURCHASE_LINE_COLUMNS).distinct()


def excise_adjusted_costs(spark: SparkSession, root: str) -> DataFrame:
    """Net and gross unit cost of each purchase line after excise."""
    p = plan(spark, root)
    lines = p.purchase_lines.select(*pu.PURCHASE_LINE_COLUMNS).distinct()
    return _project(pu.excise_adjusted_costs(lines, p.excise),
                    "order_id string, sku string, delivered_at timestamp_ntz, "
                    "excise_tax decimal(18,4), excise_type string, net_cost double, "
                    "gross_cost double")


def excise_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Distinct excise versions of the hand-kept excise sheet."""
    return _project(plan(spark, root).excise,
                    "country_code string, sku string, tax decimal(18,4), type string, "
                    "start_date date, end_date date")


def launch_markers(spark: SparkSession, root: str) -> DataFrame:
    """First delivery months per SKU, supplier and pair, and supplier SKU counts."""
    return pu.launch_markers(plan(spark, root).purchase_lines)


def order_lineage(spark: SparkSession, root: str) -> DataFrame:
    """Lineage labels of purchase orders for the settled month."""
    p = plan(spark, root)
    return pu.order_lineage(p.purchase_lines, p.cfg, p.month)


def stock_returns(spark: SparkSession, root: str) -> DataFrame:
    """Supplier returns and stock corrections of the settled month."""
    p = plan(spark, root)
    return _project(p.stock_returns_between(p.month, p.month),
                    "country_code string, warehouse_id string, sku string, "
                    "supplier_id string, average_cost decimal(18,4), returned_qty bigint, "
                    "month date")


def order_returns(spark: SparkSession, root: str) -> DataFrame:
    """Allowed, completed purchase order returns of the settled month."""
    p = plan(spark, root)
    return _project(p.order_returns_between(p.month, p.month),
                    "country_code string, order_id string, sku string, supplier_id bigint, "
                    "reason string, return_completed_local timestamp_ntz, return_qty bigint, "
                    "net_cost double, gross_cost double").distinct()


def purchase_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Purchase ledger of the settled month."""
    return plan(spark, root).month_ledger.select(*pu.LEDGER_COLUMNS)


def monthly_sku_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Delivered, returned and net purchase value per country, supplier, SKU and month."""
    return _project(plan(spark, root).monthly_sku_amounts,
                    "country_code string, supplier_id string, sku string, month date, "
                    "delivered_net double, returned_net double, delivered_gross double, "
                    "returned_gross double, net_amount double, gross_amount double")


def sku_spend_shares(spark: SparkSession, root: str) -> DataFrame:
    """Each SKU's share of spend within supplier, brand and category paths."""
    return _project(plan(spark, root).sku_spend_shares,
                    "country_code string, supplier_id string, sku string, month date, "
                    "share_sku_in_supplier double, share_sku_in_brand double, "
                    "share_sku_in_categ_1 double, share_sku_in_categ_2 double, "
                    "share_sku_in_categ_3 double, share_sku_in_categ_4 double")


def contracts_in_force(spark: SparkSession, root: str) -> DataFrame:
    """Contracts valid in the settled month."""
    return _project(plan(spark, root).contracts_in_force,
                    "contract_id string, entity string, global_supplier_id string, "
                    "account_id string, status string, status_used string, start_date date, "
                    "end_date date")


def term_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Cluster of every contract term."""
    t = Tables(spark, root)
    return ct.term_clusters(t.contract_terms, DEFAULT).select("term_id", "name", "cluster")


def brand_term_reach(spark: SparkSession, root: str) -> DataFrame:
    """How many of its supplier's products each brand term reaches."""
    t = Tables(spark, root)
    return ct.brand_term_reach(t.contract_terms, t.contracts, t.accounts, t.product_suppliers, t.catalog)


def valid_term_versions(spark: SparkSession, root: str) -> DataFrame:
    """Valid term versions of contracts in force, with waiver-adjusted starts."""
    return _project(plan(spark, root).valid_terms,
                    "term_id string, contract_id string, status_used string, "
                    "start_used date, end_date date")


def contract_term_tiers(spark: SparkSession, root: str) -> DataFrame:
    """One row per valid term and tier for the settled month."""
    return _project(plan(spark, root).contract_term_tiers,
                    "month date, term_id string, tier_number double, contract_id string, "
                    "entity string, sup_id bigint, finance_id string, owner_id string, "
                    "name string, cluster string, value decimal(18,4), value_type string, "
                    "frequency string, applicability string, threshold decimal(18,4), "
                    "rebate decimal(18,4)")


def informal_terms(spark: SparkSession, root: str) -> DataFrame:
    """Accepted agreements without a signed contract, shaped as contract terms."""
    return plan(spark, root).informal_terms


def informal_rebates(spark: SparkSession, root: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """What suppliers owe for the month under accepted agreements without a signed contract."""
    return plan(spark, root, cfg, run_store(spark, "informal_rebates")).informal_rebates.drop("month", "country_code")


def uncovered_purchases(spark: SparkSession, root: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """The month's purchases per supplier with and without a standard term that covers them."""
    p = plan(spark, root, cfg, run_store(spark, "uncovered_purchases"))
    ledger = p.keep("month_ledger", p.ledger_between(p.month, p.month))
    return st.uncovered_purchases(ledger, p.settled_terms, p.product_attributes)


def statement_totals(spark: SparkSession, root: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Purchases and returns behind the month's supplier statements, per supplier and term."""
    return st.statement_totals(plan(spark, root, cfg, run_store(spark, "statement_totals")).standard_rebates)


def progressive_allocation(spark: SparkSession, root: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """The month's paid progressive rebates, shared among principal suppliers and their divisions."""
    tables = Tables(spark, root, cfg.market_scope)
    return RebatePlan(tables, cfg, run_store(spark, "progressive_allocation"),
                      principals=tables.principal_mapping).progressive_allocation


def retro_claims(spark: SparkSession, root: str, first: dt.date = dt.date(2024, 1, 1), last: dt.date = dt.date(2026, 1, 1),
                 cfg: JobConfig = DEFAULT) -> DataFrame:
    """What suppliers owe for back-dated increases, for every month from ``first`` to ``last`` in which a
    replaced contract was deactivated. Claims know no exempt deliveries."""
    cfg = dataclasses.replace(cfg, month=last, allowance_exempt_entities=())
    p = RebatePlan(Tables(spark, root, cfg.market_scope), cfg, run_store(spark, "retro_claims"), since=first)
    return st.retro_claims(p.retro_line_rebates)


def settlement_periods(spark: SparkSession, root: str) -> DataFrame:
    """Settlement period and payout flag of each valid term."""
    p = plan(spark, root)
    return (st.settlement_periods(p.valid_terms, p.cfg, p.month)
            .select("term_id", "period_start", "period_end", "is_payout"))


def term_line_matches(spark: SparkSession, root: str) -> DataFrame:
    """Ledger lines paired with the supplier's standard terms in period and date range."""
    return plan(spark, root).term_line_matches


def term_applicability(spark: SparkSession, root: str) -> DataFrame:
    """Scope label of each term and ledger-line pair."""
    return plan(spark, root).term_applicability.select("term_id", "order_id", "sku", "label")


def percentage_rebates(spark: SparkSession, root: str) -> DataFrame:
    """Percentage rebate per valid term and ledger line."""
    return plan(spark, root).percentage_rebates.select("term_id", "order_id", "sku", "label",
                                                       "rebate")


def absolute_rebates(spark: SparkSession, root: str) -> DataFrame:
    """Lump sums spread over SKUs by spend share."""
    return plan(spark, root).absolute_rebates.select("term_id", "sku", "label",
                                                     "rebate").distinct()


def standard_rebates(spark: SparkSession, root: str) -> DataFrame:
    """Payable standard rebates of the settled month."""
    return plan(spark, root).standard_rebates.select("term_id", "order_id", "sku", "label",
                                                     "rebate")


def line_rebates(spark: SparkSession, root: str) -> DataFrame:
    """Line-level rebates with purchase totals and unit VAT."""
    return plan(spark, root).line_rebates


def entity_rebate_view(spark: SparkSession, root: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Line rebates of the entities a reader may see, restricted to the published columns."""
    return entity_view(plan(spark, root, cfg).line_rebates,
                       ("entity", "country_code", "order_id", "sku", "term_id", "rebate"),
                       cfg.entities)


def sku_rebates(spark: SparkSession, root: str) -> DataFrame:
    """Rebate per SKU and term with the order list and purchase amounts."""
    return plan(spark, root).sku_rebates.select(
        "country_code", "supplier_id", "sku", "term_id", "total_rebate", "order_list",
        "net_amount", "gross_amount")


def supplier_rebates(spark: SparkSession, root: str) -> DataFrame:
    """Monthly rebate statement per supplier and term."""
    return plan(spark, root).supplier_rebates


def principal_monthly_spend(spark: SparkSession, root: str) -> DataFrame:
    """Net spend per SKU, supplier and month since January last year, by principal."""
    return _project(plan(spark, root).principal_monthly_spend,
                    "country_code string, principal_id string, supplier_id string, "
                    "sku string, month date, spend double")


def progressive_period_totals(spark: SparkSession, root: str) -> DataFrame:
    """In-scope spend per principal and progressive term over eight periods."""
    return _project(plan(spark, root).progressive_period_totals,
                    "country_code string, principal_id string, term_id string, "
                    "sum_m0 double, sum_m1 double, sum_m12 double, sum_q0 double, "
                    "sum_q1 double, sum_q4 double, sum_ytd double, sum_lytd double")


def progressive_growth(spark: SparkSession, root: str) -> DataFrame:
    """Five growth rates per principal and progressive term."""
    return _project(plan(spark, root).progressive_growth,
                    "country_code string, principal_id string, term_id string, "
                    "deviation_mom double, deviation_month_yoy double, deviation_qoq double, "
                    "deviation_quarter_yoy double, deviation_ytd double")


def tier_attainment(spark: SparkSession, root: str) -> DataFrame:
    """Distance to each tier's target and tier rank."""
    return _project(plan(spark, root).tier_attainment,
                    "country_code string, principal_id string, term_id string, "
                    "tier_number double, diff_vs_target double, rn int")


def progressive_rebates(spark: SparkSession, root: str) -> DataFrame:
    """Tier payout per principal and progressive term."""
    return _project(plan(spark, root).progressive_rebates,
                    "country_code string, principal_id string, term_id string, "
                    "tier_number double, rn int, valid_progressive_flag boolean, "
                    "calculated_progressive_rebate double")


def progressive_report(spark: SparkSession, root: str) -> DataFrame:
    """Long-format tier and pace report per progressive term."""
    return plan(spark, root).progressive_report


def retro_rate_changes(spark: SparkSession, root: str) -> DataFrame:
    """Rate increases between replaced and replacing contracts."""
    return _project(plan(spark, root).retro_rate_changes,
                    "new_term_id string, old_term_id string, global_supplier_id string, "
                    "delta decimal(18,4), new_start_month date")


def retro_terms(spark: SparkSession, root: str) -> DataFrame:
    """Monthly retro terms over the affected months."""
    return _project(plan(spark, root).retro_terms,
                    "new_term_id string, affected_month date, value decimal(18,4), "
                    "term_type string, frequency string, start_date date, end_date date, "
                    "sup_id bigint")


def retro_line_rebates(spark: SparkSession, root: str) -> DataFrame:
    """Retro rate differences priced per affected month and booked in the settled month."""
    return plan(spark, root).retro_line_rebates


def combined_line_rebates(spark: SparkSession, root: str) -> DataFrame:
    """Line rebates over standard and retro rows together."""
    return plan(spark, root).combined_line_rebates


# Contracts in force in December 2025, as DuckDB SQL over the raw table.
CONTRACTS_IN_FORCE_SQL = """
WITH qualified AS (
  SELECT *, status AS status_used FROM contracts
  WHERE status = 'Active - Extended'
     OR (status = 'Active'
         AND CAST(date_trunc('month', start_date) AS DATE) <= DATE '2025-12-01'
         AND (end_date IS NULL
              OR DATE '2025-12-01' <= CAST(date_trunc('month', end_date) AS DATE)))
)
SELECT contract_id, entity, global_supplier_id, account_id, status, status_used,
       start_date, end_date
FROM qualified
UNION ALL
SELECT contract_id, entity, global_supplier_id, account_id, status,
       'Active - Extended' AS status_used, start_date, end_date
FROM contracts c
WHERE status = 'Inactive'
  AND CAST(date_trunc('month', effective_end_date) AS DATE) >= DATE '2025-12-01'
  AND NOT EXISTS (SELECT 1 FROM qualified q
                  WHERE q.entity = c.entity AND q.global_supplier_id = c.global_supplier_id)
"""

# The cluster of every contract term, as DuckDB SQL over the raw table.
TERM_CLUSTERS_SQL = """
SELECT term_id, name,
       CASE WHEN lower(trim(name)) LIKE '%progressive%' THEN 'progressive'
            WHEN lower(trim(name)) LIKE '%minimum service level rebate%' THEN 'service_level'
            WHEN lower(trim(name)) LIKE '%new launch discount%' THEN 'new_launch'
            WHEN lower(trim(name)) IN ('new dmart location opening fee',
                                       'supplier account opening fee',
                                       'supplier new store opening promotional support')
                 THEN 'opening_fee'
            ELSE 'standard' END AS cluster
FROM contract_terms
"""

# Distinct excise versions, as DuckDB SQL over the raw sheet.
EXCISE_VERSIONS_SQL = """
SELECT DISTINCT trim(country_code) AS country_code, sku, tax, trim(type) AS type,
       start_date, end_date
FROM excise_rates
"""


# First delivery months per SKU, supplier and pair by country, and supplier SKU counts, as
# DuckDB SQL over the raw purchase orders (receipt markets ro and tr use receipt times).
LAUNCH_MARKERS_SQL = """
WITH lines AS (
  SELECT po.country_code, po.supplier_id, po.fulfilled_at, x.l
  FROM purchase_orders po LEFT JOIN LATERAL (SELECT unnest(po.lines) AS l) x ON true
),
deliveries AS (
  SELECT country_code, supplier_id, l.sku AS sku, d.delivered_at
  FROM lines LEFT JOIN LATERAL (
    SELECT unnest(CASE WHEN lines.country_code IN ('ro', 'tr') AND len(lines.l.receiving) > 0
                       THEN list_transform(lines.l.receiving, lambda r: r.received_at)
                       ELSE [lines.fulfilled_at] END) AS delivered_at) d ON true
),
pairs AS (
  SELECT country_code, supplier_id, sku,
         CAST(date_trunc('month', min(delivered_at)) AS DATE) AS pair_first_month
  FROM deliveries WHERE delivered_at IS NOT NULL
  GROUP BY country_code, supplier_id, sku
)
SELECT p.country_code, p.supplier_id, p.sku,
       min(p.pair_first_month) OVER (PARTITION BY p.country_code, p.sku) AS sku_first_month,
       min(p.pair_first_month) OVER (PARTITION BY p.country_code, p.supplier_id) AS supplier_first_month,
       p.pair_first_month,
       c.n AS supplier_sku_count
FROM pairs p
LEFT JOIN (SELECT supplier_id, count(DISTINCT sku) AS n FROM pairs GROUP BY supplier_id) c
  ON c.supplier_id = p.supplier_id
"""


# Store-listed catalog SKUs with the earliest chain record per entity and SKU, as DuckDB SQL
# over the raw catalog (ties broken by the same keys, in the same order, as the job).
CATALOG_PRODUCTS_SQL = """
WITH listed AS (
  SELECT *,
         list_max(list_transform(
           list_filter(vendor_products, lambda v: v.is_dmart AND v.vat_rate IS NOT NULL),
           lambda v: v.vat_rate)) AS store_vat_rate,
         list_sort(list_distinct(list_filter(barcodes, lambda b: b IS NOT NULL))) AS codes
  FROM catalog
  WHERE list_bool_or(list_transform(vendor_products, lambda v: v.is_dmart))
),
ranked AS (
  SELECT *, row_number() OVER (
           PARTITION BY entity, sku
           ORDER BY chain_created_at ASC NULLS LAST, master_created_at DESC NULLS LAST,
                    product_name DESC NULLS LAST, store_vat_rate DESC NULLS LAST,
                    chain_id ASC NULLS LAST, master_product_id ASC NULLS LAST,
                    pim_product_id ASC NULLS LAST, brand_id ASC NULLS LAST) AS rn
  FROM listed
)
SELECT entity, sku, country_code, master_product_id, brand_name,
       store_vat_rate AS vat_rate,
       CASE WHEN len(codes) > 0 THEN array_to_string(codes, ',') END AS barcodes,
       master_categories[1].names.level_one AS categ_level_one,
       master_categories[1].names.level_two AS categ_level_two,
       master_categories[1].names.level_three AS categ_level_three,
       master_categories[1].ids.level_one AS categ_level_one_id,
       master_categories[1].ids.level_two AS categ_level_two_id,
       master_categories[1].ids.level_three AS categ_level_three_id,
       chain_created_at
FROM ranked WHERE rn = 1
"""


# Preferred supplier with the latest start per entity, SKU, warehouse and store, as DuckDB SQL
# over the raw supplier links (ties broken by the same keys, in the same order, as the job).
PREFERRED_SUPPLIERS_SQL = """
WITH offered AS (
  SELECT entity, country_code, sku, unnest(suppliers) AS sup FROM product_suppliers
),
preferred AS (
  SELECT entity, country_code, sku, sup.supplier_id AS supplier_id,
         sup.supplier_name AS supplier_name, sup.updated_at AS updated_at,
         sup.warehouses AS whs
  FROM offered WHERE sup.is_preferred
),
placed AS (
  SELECT p.entity, p.country_code, p.sku, p.supplier_id, p.supplier_name, p.updated_at,
         x.wh.warehouse_id AS warehouse_id, x.wh.store_id AS store_id,
         x.wh.is_dmart AS is_dmart, x.wh.start_date AS start_date
  FROM preferred p LEFT JOIN LATERAL (SELECT unnest(p.whs) AS wh) x ON true
),
ranked AS (
  SELECT *, row_number() OVER (
           PARTITION BY entity, sku, warehouse_id, store_id
           ORDER BY start_date DESC NULLS LAST, supplier_id ASC NULLS LAST,
                    updated_at DESC NULLS LAST, supplier_name ASC NULLS LAST,
                    country_code ASC NULLS LAST, is_dmart ASC NULLS LAST) AS rn
  FROM placed
)
SELECT entity, sku, warehouse_id, store_id, country_code,
       CAST(supplier_id AS VARCHAR) AS supplier_id, supplier_name, is_dmart, start_date
FROM ranked WHERE rn = 1
"""


# Distinct purchase lines, receipts and returns with delivery time and quantity (receipt
# markets ro and tr prefer the receipt), costs, store flag and local return time, as DuckDB
# SQL over the raw orders and warehouses.
PURCHASE_LINES_SQL = """
WITH order_lines AS (
  SELECT po.*, x.l FROM purchase_orders po LEFT JOIN LATERAL (SELECT unnest(po.lines) AS l) x ON true
),
receipts AS (
  SELECT o.*, y.r FROM order_lines o LEFT JOIN LATERAL (SELECT unnest(o.l.receiving) AS r) y ON true
),
returns AS (
  SELECT c.*, z.ret FROM receipts c LEFT JOIN LATERAL (SELECT unnest(c.l.returns) AS ret) z ON true
),
warehouse AS (
  SELECT warehouse_id, any_value(is_dmart) AS is_store FROM warehouses GROUP BY warehouse_id
)
SELECT DISTINCT t.entity, t.country_code, t.order_id, t.parent_order_id,
       lower(trim(t.status)) AS status, t.supplier_id, t.warehouse_id, w.is_store,
       t.l.sku AS sku,
       CASE WHEN t.country_code IN ('ro', 'tr') AND t.r IS NOT NULL THEN t.r.received_at
            ELSE t.fulfilled_at END AS delivered_at,
       CASE WHEN t.country_code IN ('ro', 'tr') AND t.r.received_qty IS NOT NULL
            THEN t.r.received_qty ELSE t.l.quantity_delivered END AS delivered_qty,
       t.l.eur.unit_cost AS unit_cost, t.l.eur.unit_cost_with_vat AS unit_cost_with_vat,
       t.l.product.vat_rate AS vat_rate,
       t.ret.status AS return_status, t.ret.reason AS return_reason,
       t.ret.quantity AS return_qty,
       timezone(CASE t.country_code WHEN 'at' THEN 'Europe/Vienna' WHEN 'cz' THEN 'Europe/Prague'
                     WHEN 'dk' THEN 'Europe/Copenhagen' WHEN 'hu' THEN 'Europe/Budapest'
                     WHEN 'pl' THEN 'Europe/Warsaw' WHEN 'ro' THEN 'Europe/Bucharest'
                     WHEN 'gr' THEN 'Europe/Athens' WHEN 'tr' THEN 'Europe/Istanbul' END,
                t.ret.completed_at) AS return_completed_local
FROM returns t LEFT JOIN warehouse w ON w.warehouse_id = t.warehouse_id
"""


# Every purchase line with the excise in force at delivery and its net and gross unit cost,
# as DuckDB SQL over the raw orders, warehouses and excise sheet.
COSTED_PURCHASE_LINES_SQL = """
WITH lines AS (
""" + PURCHASE_LINES_SQL + """
),
numbered AS (SELECT *, row_number() OVER () AS line_no FROM lines),
versions AS (
  SELECT DISTINCT trim(country_code) AS country_code, sku, tax, trim(type) AS type,
         start_date, end_date
  FROM excise_rates
),
ranked AS (
  SELECT n.*, v.tax AS excise_tax, v.type AS excise_type,
         row_number() OVER (PARTITION BY n.line_no
                            ORDER BY v.start_date DESC NULLS LAST, v.tax DESC NULLS LAST,
                                     v.type DESC NULLS LAST, v.end_date DESC NULLS LAST) AS rn
  FROM numbered n
  LEFT JOIN versions v
    ON v.country_code = n.country_code AND v.sku = n.sku
   AND CAST(v.start_date AS TIMESTAMP) <= n.delivered_at
   AND (v.end_date IS NULL OR n.delivered_at <= CAST(v.end_date AS TIMESTAMP))
),
costed AS (
  SELECT *, CAST(unit_cost AS DOUBLE) AS cost, CAST(unit_cost_with_vat AS DOUBLE) AS cwv,
         CASE excise_type
              WHEN 'Absolute' THEN CAST(unit_cost AS DOUBLE) - CAST(excise_tax AS DOUBLE)
              WHEN 'Percentage' THEN CAST(unit_cost AS DOUBLE)
                                     * (1.0 - CAST(excise_tax AS DOUBLE))
              ELSE CAST(unit_cost AS DOUBLE) END AS net_cost
  FROM ranked WHERE rn = 1
)
SELECT * EXCLUDE (line_no, rn, cost, cwv),
       CASE WHEN cost IS NULL THEN NULL
            WHEN excise_tax IS NOT NULL AND cost <> 0 THEN net_cost * cwv / cost
            ELSE cwv END AS gross_cost
FROM costed
"""

# Net and gross unit cost of every purchase line after the excise in force at delivery.
EXCISE_ADJUSTED_COSTS_SQL = """
SELECT order_id, sku, delivered_at, excise_tax, excise_type, net_cost, gross_cost
FROM (""" + COSTED_PURCHASE_LINES_SQL + """)
"""


# Lineage labels of purchase orders for December 2025, as DuckDB SQL over the raw orders and
# warehouses (eligible: done or confirmed, or partially inbounded in receipt markets).
ORDER_LINEAGE_SQL = """
WITH lines AS (
""" + PURCHASE_LINES_SQL + """
),
orders AS (
  SELECT DISTINCT order_id, parent_order_id, status, delivered_at, country_code FROM lines
),
eligible AS (
  SELECT * FROM orders
  WHERE status IN ('done', 'confirmed')
     OR (status = 'partially_inbounded' AND country_code IN ('ro', 'tr'))
),
labelled AS (
  SELECT order_id, 'regular' AS label, delivered_at, parent_order_id FROM eligible o
  WHERE status <> 'confirmed'
    AND NOT EXISTS (SELECT 1 FROM eligible c WHERE c.parent_order_id = o.order_id)
  UNION ALL
  SELECT order_id, 'last_updated_po', delivered_at, parent_order_id FROM eligible
  WHERE parent_order_id IS NOT NULL
    AND delivered_at >= TIMESTAMP '2025-12-01' AND delivered_at < TIMESTAMP '2026-01-01'
  UNION ALL
  SELECT order_id, 'original_of_last_updated_po', delivered_at, parent_order_id FROM eligible o
  WHERE delivered_at < TIMESTAMP '2025-12-01'
    AND EXISTS (SELECT 1 FROM eligible c
                WHERE c.parent_order_id = o.order_id
                  AND c.delivered_at >= TIMESTAMP '2025-12-01'
                  AND c.delivered_at < TIMESTAMP '2026-01-01')
  UNION ALL
  SELECT order_id, 'updated_next_months', delivered_at, parent_order_id FROM eligible o
  WHERE delivered_at >= TIMESTAMP '2025-12-01' AND delivered_at < TIMESTAMP '2026-01-01'
    AND EXISTS (SELECT 1 FROM orders c
                WHERE c.parent_order_id = o.order_id
                  AND c.delivered_at >= TIMESTAMP '2026-01-01')
)
SELECT DISTINCT order_id, label, delivered_at, parent_order_id FROM labelled
"""


# Delivered, returned and net purchase value per country, supplier, SKU for December 2025,
# as DuckDB SQL over the raw tables: deliveries with their lineage (a replaced original is
# reversed in the month its amendment arrives), done returns with an allowed reason, and
# supplier returns and stock corrections (cz, dk) at average cost.
MONTHLY_SKU_AMOUNTS_SQL = """
WITH costed AS (
""" + COSTED_PURCHASE_LINES_SQL + """
),
orders AS (
  SELECT DISTINCT order_id, parent_order_id, status, delivered_at, country_code FROM costed
),
eligible AS (
  SELECT *, CAST(date_trunc('month', delivered_at) AS DATE) AS own_month FROM orders
  WHERE status IN ('done', 'confirmed')
     OR (status = 'partially_inbounded' AND country_code IN ('ro', 'tr'))
),
events AS (
  SELECT DISTINCT order_id, delivered_at, label, book_month FROM (
    SELECT order_id, delivered_at, 'regular' AS label, own_month AS book_month FROM eligible o
    WHERE status <> 'confirmed'
      AND NOT EXISTS (SELECT 1 FROM eligible c WHERE c.parent_order_id = o.order_id)
    UNION ALL
    SELECT order_id, delivered_at, 'last_updated_po', own_month FROM eligible
    WHERE parent_order_id IS NOT NULL
    UNION ALL
    SELECT o.order_id, o.delivered_at, 'original_of_last_updated_po', c.own_month
    FROM eligible o JOIN eligible c ON c.parent_order_id = o.order_id
    WHERE o.own_month < c.own_month
    UNION ALL
    SELECT order_id, delivered_at, 'updated_next_months', own_month FROM eligible o
    WHERE EXISTS (SELECT 1 FROM orders c
                  WHERE c.parent_order_id = o.order_id
                    AND CAST(date_trunc('month', c.delivered_at) AS DATE) > o.own_month))
),
deliveries AS (
  SELECT DISTINCT entity, country_code, order_id, supplier_id, warehouse_id, is_store, sku,
         delivered_at, delivered_qty, net_cost, gross_cost
  FROM costed
),
order_rows AS (
  SELECT d.entity, d.country_code, CAST(d.supplier_id AS VARCHAR) AS supplier_id, d.sku,
         CASE WHEN e.label = 'original_of_last_updated_po' THEN 0
              ELSE d.delivered_qty END AS delivered_qty,
         CASE WHEN e.label = 'original_of_last_updated_po' THEN d.delivered_qty
              ELSE 0 END AS returned_qty,
         d.net_cost, d.gross_cost
  FROM deliveries d JOIN events e ON e.order_id = d.order_id AND e.delivered_at = d.delivered_at
  WHERE e.book_month = DATE '2025-12-01'
),
return_rows AS (
  SELECT DISTINCT entity, country_code, order_id, sku, supplier_id, warehouse_id, is_store,
         lower(trim(return_reason)) AS reason, return_completed_local, return_qty, net_cost,
         gross_cost, vat_rate, excise_tax
  FROM costed
  WHERE (return_qty IS NOT NULL OR return_status IS NOT NULL)
    AND lower(trim(return_status)) = 'done'
    AND return_completed_local >= TIMESTAMP '2025-12-01'
    AND return_completed_local < TIMESTAMP '2026-01-01'
    AND country_code IN ('at', 'cz', 'dk', 'gr', 'hu', 'pl', 'ro', 'tr')
    AND lower(trim(return_reason)) IN ('return to suppliers', 'store expired', 'fixing order',
                                       'store damaged', 'others')
),
products AS (
  SELECT c.entity, c.sku, p.warehouse_id, p.supplier_id
  FROM (""" + CATALOG_PRODUCTS_SQL + """) c
  LEFT JOIN (""" + PREFERRED_SUPPLIERS_SQL + """) p ON p.entity = c.entity AND p.sku = c.sku
),
stores AS (
  SELECT warehouse_id, any_value(is_dmart) AS is_dmart FROM warehouses GROUP BY warehouse_id
),
movements AS (
  SELECT entity, country_code, warehouse_id, sku, m.reason AS reason,
         m.quantity AS quantity, m.average_cost AS average_cost
  FROM (SELECT entity, country_code, warehouse_id, sku, stock_date, unnest(movements) AS m
        FROM (SELECT DISTINCT * FROM stock_movements))
  WHERE stock_date >= DATE '2025-12-01' AND stock_date < DATE '2026-01-01'
),
kept AS (
  SELECT mv.*, s.is_dmart FROM movements mv LEFT JOIN stores s USING (warehouse_id)
  WHERE mv.reason IS NOT NULL
    AND (strpos(lower(mv.reason), 'supplier return') > 0
         OR (strpos(lower(mv.reason), 'other') > 0 AND s.is_dmart = false
             AND mv.country_code IN ('cz', 'dk')))
),
stock_rows AS (
  SELECT k.entity, k.country_code, sup.supplier_id, k.sku, 0 AS delivered_qty,
         -sum(k.quantity) AS returned_qty,
         CAST(k.average_cost AS DOUBLE) AS net_cost, CAST(k.average_cost AS DOUBLE) AS gross_cost
  FROM kept k
  LEFT JOIN (SELECT DISTINCT entity, sku, warehouse_id, supplier_id FROM products
             WHERE warehouse_id IS NOT NULL) sup
    ON sup.entity = k.entity AND sup.sku = k.sku AND sup.warehouse_id = k.warehouse_id
  GROUP BY k.entity, k.country_code, k.warehouse_id, k.sku, sup.supplier_id, k.average_cost,
           k.is_dmart
),
ledger AS (
  SELECT * FROM order_rows
  UNION ALL
  SELECT entity, country_code, CAST(supplier_id AS VARCHAR), sku, 0, return_qty, net_cost,
         gross_cost
  FROM return_rows
  UNION ALL
  SELECT entity, country_code, supplier_id, sku, delivered_qty, returned_qty, net_cost,
         gross_cost
  FROM stock_rows
),
amounts AS (
  SELECT country_code, supplier_id, sku,
         sum(coalesce(net_cost, 0) * coalesce(delivered_qty, 0)) AS delivered_net,
         sum(coalesce(net_cost, 0) * coalesce(returned_qty, 0)) AS returned_net,
         sum(coalesce(gross_cost, 0) * coalesce(delivered_qty, 0)) AS delivered_gross,
         sum(coalesce(gross_cost, 0) * coalesce(returned_qty, 0)) AS returned_gross
  FROM ledger GROUP BY country_code, supplier_id, sku
)
SELECT country_code, supplier_id, sku, DATE '2025-12-01' AS month, delivered_net, returned_net,
       delivered_gross, returned_gross, delivered_net - returned_net AS net_amount,
       delivered_gross - returned_gross AS gross_amount
FROM amounts
"""


# Done purchase order returns completed in December 2025 whose reason is allowed, as DuckDB
# SQL over the raw orders, warehouses and excise sheet.
ORDER_RETURNS_SQL = """
SELECT DISTINCT country_code, order_id, sku, supplier_id, lower(trim(return_reason)) AS reason,
       return_completed_local, return_qty, net_cost, gross_cost
FROM (""" + COSTED_PURCHASE_LINES_SQL + """)
WHERE (return_qty IS NOT NULL OR return_status IS NOT NULL)
  AND lower(trim(return_status)) = 'done'
  AND return_completed_local >= TIMESTAMP '2025-12-01'
  AND return_completed_local < TIMESTAMP '2026-01-01'
  AND country_code IN ('at', 'cz', 'dk', 'gr', 'hu', 'pl', 'ro', 'tr')
  AND lower(trim(return_reason)) IN ('return to suppliers', 'store expired', 'fixing order',
                                     'store damaged', 'others')
"""

# Supplier returns and stock corrections (cz, dk) of December 2025 at average cost, with the
# SKU's preferred supplier at the warehouse, as DuckDB SQL over the raw tables.
STOCK_RETURNS_SQL = """
WITH products AS (
  SELECT c.entity, c.sku, p.warehouse_id, p.supplier_id
  FROM (""" + CATALOG_PRODUCTS_SQL + """) c
  LEFT JOIN (""" + PREFERRED_SUPPLIERS_SQL + """) p ON p.entity = c.entity AND p.sku = c.sku
),
stores AS (
  SELECT warehouse_id, any_value(is_dmart) AS is_dmart FROM warehouses GROUP BY warehouse_id
),
movements AS (
  SELECT entity, country_code, warehouse_id, sku, m.reason AS reason,
         m.quantity AS quantity, m.average_cost AS average_cost
  FROM (SELECT entity, country_code, warehouse_id, sku, stock_date, unnest(movements) AS m
        FROM (SELECT DISTINCT * FROM stock_movements))
  WHERE stock_date >= DATE '2025-12-01' AND stock_date < DATE '2026-01-01'
),
kept AS (
  SELECT mv.*, s.is_dmart FROM movements mv LEFT JOIN stores s USING (warehouse_id)
  WHERE mv.reason IS NOT NULL
    AND (strpos(lower(mv.reason), 'supplier return') > 0
         OR (strpos(lower(mv.reason), 'other') > 0 AND s.is_dmart = false
             AND mv.country_code IN ('cz', 'dk')))
)
SELECT k.country_code, k.warehouse_id, k.sku, sup.supplier_id, k.average_cost,
       -sum(k.quantity) AS returned_qty, DATE '2025-12-01' AS month
FROM kept k
LEFT JOIN (SELECT DISTINCT entity, sku, warehouse_id, supplier_id FROM products
           WHERE warehouse_id IS NOT NULL) sup
  ON sup.entity = k.entity AND sup.sku = k.sku AND sup.warehouse_id = k.warehouse_id
GROUP BY k.entity, k.country_code, k.warehouse_id, k.sku, sup.supplier_id, k.average_cost,
         k.is_dmart
"""


# Valid term versions of the contracts in force in December 2025 with waiver-adjusted starts
# and every term column, as DuckDB SQL over the raw contracts and terms.
VALID_TERMS_SQL = """
WITH in_force AS (""" + CONTRACTS_IN_FORCE_SQL + """),
terms AS (
  SELECT t.*, f.status_used, c.account_id, c.country_code
  FROM contract_terms t
  JOIN (SELECT contract_id, status_used FROM in_force) f USING (contract_id)
  JOIN (SELECT contract_id, account_id, country_code FROM contracts) c USING (contract_id)
),
versions AS (
  SELECT *, max(CASE WHEN start_date <= DATE '2025-12-01' THEN start_date END) OVER (
           PARTITION BY entity, global_supplier_id, trim(name), contract_id, frequency,
                        brand_name, scope_name) AS latest
  FROM terms
)
SELECT * EXCLUDE (latest),
       CASE WHEN status_used = 'Active' AND waive_condition = 'First Number of Months'
                 AND waive_value IS NOT NULL
            THEN CAST(date_trunc('month', start_date)
                      + to_months(CAST(trunc(waive_value) AS INTEGER)) AS DATE)
            ELSE start_date END AS start_used
FROM versions
WHERE status_used = 'Active' OR start_date = latest
"""

VALID_TERM_VERSIONS_SQL = """
SELECT term_id, contract_id, status_used, start_used, end_date FROM (""" + VALID_TERMS_SQL + """)
"""

# One row per valid term and tier for December 2025 with the account's supplier, finance and
# owner ids and the term's cluster.
CONTRACT_TERM_TIERS_SQL = """
WITH valid AS (""" + VALID_TERMS_SQL + """),
tiers AS (
  SELECT DISTINCT term_id, tier_number, threshold, threshold_type, rebate, rebate_type,
         calculated_against
  FROM term_tiers
)
SELECT DATE '2025-12-01' AS month, v.term_id, t.tier_number, v.contract_id, v.entity,
       a.sup_id, a.finance_id, a.owner_id, v.name,
       CASE WHEN lower(trim(v.name)) LIKE '%progressive%' THEN 'progressive'
            WHEN lower(trim(v.name)) LIKE '%minimum service level rebate%' THEN 'service_level'
            WHEN lower(trim(v.name)) LIKE '%new launch discount%' THEN 'new_launch'
            WHEN lower(trim(v.name)) IN ('new dmart location opening fee',
                                         'supplier account opening fee',
                                         'supplier new store opening promotional support')
                 THEN 'opening_fee'
            ELSE 'standard' END AS cluster,
       v.value, v.value_type, v.frequency, v.applicability, t.threshold, t.rebate
FROM valid v
LEFT JOIN tiers t ON t.term_id = v.term_id
LEFT JOIN accounts a ON a.account_id = v.account_id
"""


# Settlement period of each valid term for December 2025 (accrual market gr always settles
# monthly), as DuckDB SQL over the raw contracts and terms.
SETTLEMENT_PERIODS_SQL = """
WITH valid AS (""" + VALID_TERMS_SQL + """),
periods AS (
  SELECT term_id,
         CASE WHEN country_code IN ('gr') OR lower(trim(frequency)) = 'monthly'
                   THEN DATE '2025-12-01'
              WHEN lower(trim(frequency)) = 'quarterly' THEN DATE '2025-10-01'
              WHEN lower(trim(frequency)) IN ('annually', 'one time') THEN DATE '2025-01-01'
              END AS period_start,
         CASE WHEN country_code IN ('gr') OR lower(trim(frequency)) = 'monthly' THEN 1
              WHEN lower(trim(frequency)) = 'quarterly' THEN 3
              WHEN lower(trim(frequency)) IN ('annually', 'one time') THEN 12 END AS months
  FROM valid
)
SELECT term_id, period_start,
       CAST(period_start + to_months(months) AS DATE) AS period_end,
       CAST(period_start + to_months(months - 1) AS DATE) = DATE '2025-12-01' AS is_payout
FROM periods
"""
