"""Purchases side of the rebate job: flattened order lines, excise-adjusted costs, order
lineage, returns, the monthly purchase ledger and SKU spend amounts and shares.

The ledger is built for a range of months in one pass: each row carries the month it is
booked in (the delivery month, the month an amendment arrives for a reversed original, the
completion month of a return, the stock date month of a stock return). A single month is the
range ``[M, M]``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import JobConfig
from ..functions.columns import (local_wall_clock, money, month_start, next_month, norm,
                                 ts_at_midnight, zero_if_null)
from ..sources.tables import distinct_warehouses

ELIGIBLE_STATUSES = ("done", "confirmed")


def _zone_map(cfg: JobConfig):
    return F.create_map(*[F.lit(x) for kv in cfg.time_zones for x in kv])


def order_lines(purchase_orders: DataFrame, cfg: JobConfig) -> DataFrame:
    """One row per order line, in struct ``l``, of the warehouses that count."""
    po = purchase_orders
    if cfg.excluded_warehouses:
        po = po.filter(~F.col("warehouse_id").isin(list(cfg.excluded_warehouses)))
    return po.select(
        "entity", "country_code", "order_id", "po_id", "parent_order_id", "status",
        "supplier_id", "warehouse_id", "created_at", "fulfilled_at",
        F.explode_outer("lines").alias("l"))


def flatten_order_lines(purchase_orders: DataFrame, cfg: JobConfig) -> DataFrame:
    """One row per order line, receipt (or none) and return (or none), before de-duplication.

    Receipts and returns of a line are sibling lists, so a line with both yields their
    product, as the source system reports it.
    """
    with_receipts = order_lines(purchase_orders, cfg).select("*", F.explode_outer("l.receiving").alias("r"))
    return with_receipts.select("*", F.explode_outer("l.returns").alias("ret"))


def purchase_lines(purchase_orders: DataFrame, warehouses: DataFrame, cfg: JobConfig,
                   spark: SparkSession) -> DataFrame:
    """Distinct purchase lines with delivery time and quantity, costs, store flag and local
    return time.

    In receipt markets the receipt's time and received quantity replace the order's
    fulfilment time and delivered quantity when present.
    """
    flat = flatten_order_lines(purchase_orders, cfg)
    receipt_market = F.col("country_code").isin(list(cfg.receipt_markets))
    has_receipt = F.col("r").isNotNull()
    wh = distinct_warehouses(warehouses).select(
        "warehouse_id", F.col("is_dmart").alias("is_store"))
    out = flat.select(
        "entity", "country_code", "order_id", "po_id", "parent_order_id",
        norm("status").alias("status"),
        "supplier_id", "warehouse_id",
        F.col("l.sku").alias("sku"),
        F.when(receipt_market & has_receipt, F.col("r.received_at"))
         .otherwise(F.col("fulfilled_at")).alias("delivered_at"),
        F.when(receipt_market & F.col("r.received_qty").isNotNull(), F.col("r.received_qty"))
         .otherwise(F.col("l.quantity_delivered")).alias("delivered_qty"),
        F.col("l.eur.unit_cost").alias("unit_cost"),
        F.col("l.eur.unit_cost_with_vat").alias("unit_cost_with_vat"),
        F.col("l.product.vat_rate").alias("vat_rate"),
        F.col("ret.status").alias("return_status"),
        F.col("ret.reason").alias("return_reason"),
        F.col("ret.quantity").alias("return_qty"),
        local_wall_clock(F.col("ret.completed_at"), _zone_map(cfg)[F.col("country_code")],
                         spark).alias("return_completed_local"),
    ).distinct()
    return out.join(wh, "warehouse_id", "left")


PURCHASE_LINE_COLUMNS = (
    "entity", "country_code", "order_id", "parent_order_id", "status", "supplier_id",
    "warehouse_id", "is_store", "sku", "delivered_at", "delivered_qty", "unit_cost",
    "unit_cost_with_vat", "vat_rate", "return_status", "return_reason", "return_qty",
    "return_completed_local",
)


def excise_lookup(excise_rates: DataFrame) -> DataFrame:
    """Distinct excise versions; overlapping versions are kept, not merged."""
    return excise_rates.select(
        F.trim("country_code").alias("country_code"), "sku", "tax",
        F.trim("type").alias("type"), "start_date", "end_date").distinct()


def excise_adjusted_costs(lines: DataFrame, excise: DataFrame) -> DataFrame:
    """Adds the excise in force at delivery and the net and gross unit costs.

    A version applies when ``start_date <= delivered_at`` and the end (at midnight) is not
    before delivery. The latest start wins, then the larger tax. Versions per (country, sku)
    form a short dated list, so they are gathered into one array and the applicable one is
    chosen with array functions: the line side keeps one row per line and is never re-keyed.
    """
    versions = excise.groupBy("country_code", "sku").agg(
        F.collect_list(F.struct("start_date", "tax", "type", "end_date")).alias("_versions"))
    joined = lines.join(versions, ["country_code", "sku"], "left")
    at = F.col("delivered_at")
    applicable = F.filter(
        F.coalesce(F.col("_versions"), F.array()),
        lambda v: (ts_at_midnight(v["start_date"]) <= at)
        & (v["end_date"].isNull() | (at <= ts_at_midnight(v["end_date"]))))
    best = F.array_max(applicable)
    cost, cwv = money("unit_cost"), money("unit_cost_with_vat")
    tax = money(F.col("_best.tax"))
    net = (F.when(F.col("_best.type") == "Absolute", cost - tax)
           .when(F.col("_best.type") == "Percentage", cost * (F.lit(1.0) - tax))
           .otherwise(cost))
    gross = (F.when(cost.isNull(), F.lit(None).cast("double"))
             .when(F.col("_best").isNotNull() & (cost != 0), net * cwv / cost)
             .otherwise(cwv))
    return (joined.withColumn("_best", best)
            .withColumn("excise_tax", F.col("_best.tax"))
            .withColumn("excise_type", F.col("_best.type"))
            .withColumn("net_cost", net)
            .withColumn("gross_cost", gross)
            .drop("_versions", "_best"))


def launch_markers(lines: DataFrame) -> DataFrame:
    """First delivery month per SKU, supplier and pair by country, and each supplier's
    distinct SKU count over all history and countries.

    Each minimum is an aggregate joined back, so no window holds a whole supplier's lines.
    """
    d = lines.filter(F.col("delivered_at").isNotNull()).select(
        "country_code", "supplier_id", "sku", month_start("delivered_at").alias("m"))
    pair = d.groupBy("country_code", "supplier_id", "sku").agg(F.min("m").alias("pair_first_month"))
    sku_first = pair.groupBy("country_code", "sku").agg(
        F.min("pair_first_month").alias("sku_first_month"))
    sup_first = pair.groupBy("country_code", "supplier_id").agg(
        F.min("pair_first_month").alias("supplier_first_month"))
    sku_count = (pair.select("supplier_id", "sku").distinct().groupBy("supplier_id")
                 .agg(F.count("sku").alias("supplier_sku_count")))
    return (pair.join(sku_first, ["country_code", "sku"], "left")
            .join(sup_first, ["country_code", "supplier_id"], "left")
            .join(sku_count, "supplier_id", "left")
            .select("country_code", "supplier_id", "sku", "sku_first_month",
                    "supplier_first_month", "pair_first_month", "supplier_sku_count"))


def lineage_events(lines: DataFrame, cfg: JobConfig) -> DataFrame:
    """Lineage labels of every order for every month they apply to.

    ``book_month`` is the month a label belongs to: the order's own delivery month, except
    for a reversed original, which belongs to the month its amendment is delivered.
    ``regular`` holds in every month.
    """
    orders = lines.select("order_id", "parent_order_id", "status", "delivered_at",
                          "country_code").distinct()
    eligible = orders.filter(
        F.col("status").isin(list(ELIGIBLE_STATUSES))
        | ((F.col("status") == "partially_inbounded")
           & F.col("country_code").isin(list(cfg.receipt_markets))))
    own_month = month_start("delivered_at")
    eligible_children = (eligible.filter(F.col("parent_order_id").isNotNull())
                         .select(F.col("parent_order_id").alias("order_id"),
                                 F.col("delivered_at").alias("child_at")))
    regular = (eligible.filter(F.col("status") != "confirmed")
               .join(eligible_children.select("order_id").distinct(), "order_id", "left_anti")
               .select("order_id", F.lit("regular").alias("label"), "delivered_at",
                       "parent_order_id", own_month.alias("book_month")))
    amendment = (eligible.filter(F.col("parent_order_id").isNotNull())
                 .select("order_id", F.lit("last_updated_po").alias("label"), "delivered_at",
                         "parent_order_id", own_month.alias("book_month")))
    child_month = month_start("child_at")
    original = (eligible.join(eligible_children, "order_id")
                .filter(own_month < child_month)
                .select("order_id", F.lit("original_of_last_updated_po").alias("label"),
                        "delivered_at", "parent_order_id", child_month.alias("book_month")))
    any_children = (orders.filter(F.col("parent_order_id").isNotNull())
                    .select(F.col("parent_order_id").alias("order_id"),
                            month_start("delivered_at").alias("child_month"))
                    .filter(F.col("child_month").isNotNull())
                    .groupBy("order_id").agg(F.max("child_month").alias("last_child_month")))
    later = (eligible.join(any_children, "order_id")
             .filter(F.col("last_child_month") > own_month)
             .select("order_id", F.lit("updated_next_months").alias("label"), "delivered_at",
                     "parent_order_id", own_month.alias("book_month")))
    return regular.unionByName(amendment).unionByName(original).unionByName(later).distinct()


def order_lineage(lines: DataFrame, cfg: JobConfig, month: dt.date) -> DataFrame:
    """Lineage labels for month ``month``: regular orders of any month, and the amendment,
    reversed-original and amended-later labels that belong to this month."""
    ev = lineage_events(lines, cfg)
    return (ev.filter((F.col("label") == "regular") | (F.col("book_month") == F.lit(month)))
            .select("order_id", "label", "delivered_at", "parent_order_id").distinct())


def flat_stock_movements(stock_movements: DataFrame) -> DataFrame:
    """One row per movement of each distinct stock row (exact repeats count once)."""
    return (stock_movements.distinct()
            .select("entity", "country_code", "warehouse_id", "sku", "stock_date",
                    F.explode("movements").alias("m"))
            .select("entity", "country_code", "warehouse_id", "sku", "stock_date",
                    F.col("m.reason").alias("reason"), F.col("m.quantity").alias("quantity"),
                    F.col("m.average_cost").alias("average_cost"),
                    month_start("stock_date").alias("stock_month")))


def stock_returns(movements: DataFrame, products: DataFrame, warehouses: DataFrame,
                  cfg: JobConfig, first: dt.date, last: dt.date) -> DataFrame:
    """Supplier returns and stock corrections per month in ``[first, last]`` as returned
    quantity at average cost, attributed to the SKU's supplier at that warehouse."""
    reason = F.lower(F.col("reason"))
    wh = distinct_warehouses(warehouses).select("warehouse_id", "is_dmart")
    m = (movements.filter((F.col("stock_date") >= F.lit(first))
                          & (F.col("stock_date") < F.lit(next_month(last))))
         .filter(F.col("reason").isNotNull())
         .join(wh, "warehouse_id", "left")
         .filter(reason.contains("supplier return")
                 | (reason.contains("other") & (F.col("is_dmart") == F.lit(False))
                    & F.col("country_code").isin(list(cfg.correction_markets)))))
    sup = (products.filter(F.col("warehouse_id").isNotNull())
           .select("entity", "sku", "warehouse_id", "supplier_id").distinct())
    vat = products.select("entity", "sku", "vat_rate").distinct()
    return (m.join(sup, ["entity", "sku", "warehouse_id"], "left")
            .groupBy("entity", "country_code", "warehouse_id", "sku", "supplier_id",
                     "average_cost", F.col("stock_month").alias("month"), "is_dmart")
            .agg((-F.sum("quantity")).alias("returned_qty"))
            .join(vat, ["entity", "sku"], "left"))


def order_returns(costed_lines: DataFrame, cfg: JobConfig, spark: SparkSession,
                  first: dt.date, last: dt.date) -> DataFrame:
    """Done returns completed in ``[first, last]`` whose (country, reason) is allowed."""
    allowed = spark.createDataFrame(
        cfg.return_pairs(), "country_code string, _reason string")
    done = (costed_lines
            .filter(F.col("return_qty").isNotNull() | F.col("return_status").isNotNull())
            .filter(norm("return_status") == "done")
            .filter((F.col("return_completed_local") >= F.lit(first))
                    & (F.col("return_completed_local") < F.lit(next_month(last))))
            .withColumn("_reason", norm("return_reason")))
    return (done.join(F.broadcast(allowed), ["country_code", "_reason"], "left_semi")
            .select("entity", "country_code", "order_id", "sku", "supplier_id",
                    "warehouse_id", "is_store", F.col("_reason").alias("reason"),
                    "return_completed_local", "return_qty", "net_cost", "gross_cost",
                    "vat_rate", "excise_tax")
            .distinct())


LEDGER_COLUMNS = ("source", "label", "entity", "country_code", "order_id", "supplier_id",
                  "warehouse_id", "is_store", "sku", "ledger_date", "month", "delivered_qty",
                  "returned_qty", "net_cost", "gross_cost", "vat_rate", "excise_tax",
                  "reason")


def purchase_ledger(costed_lines: DataFrame, events: DataFrame, returns: DataFrame,
                    stock: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Ledger of deliveries, reversed originals, order returns and stock returns booked in
    the months ``[first, last]``.

    Delivery rows come from the distinct line level (receipts and returns do not repeat a
    delivery). An original whose amendment arrives in a later month is reversed in that
    month: its delivered quantity moves to returned and its date becomes the month's start.
    """
    delivery_cols = ["entity", "country_code", "order_id", "supplier_id", "warehouse_id",
                     "is_store", "sku", "delivered_at", "delivered_qty", "net_cost",
                     "gross_cost", "vat_rate", "excise_tax"]
    deliveries = costed_lines.select(*delivery_cols).distinct()
    ev = events.filter((F.col("book_month") >= F.lit(first)) & (F.col("book_month") <= F.lit(last)))
    joined = deliveries.join(ev.select("order_id", "delivered_at", "label", "book_month"),
                             ["order_id", "delivered_at"])
    reversed_original = F.col("label") == "original_of_last_updated_po"
    order_rows = joined.select(
        F.lit("orderline").alias("source"), "label", "entity", "country_code", "order_id",
        F.col("supplier_id").cast("string").alias("supplier_id"), "warehouse_id", "is_store",
        "sku",
        F.when(reversed_original, ts_at_midnight("book_month"))
         .otherwise(F.col("delivered_at")).alias("ledger_date"),
        F.col("book_month").alias("month"),
        F.when(reversed_original, F.lit(0).cast("bigint"))
         .otherwise(F.col("delivered_qty")).alias("delivered_qty"),
        F.when(reversed_original, F.col("delivered_qty"))
         .otherwise(F.lit(0).cast("bigint")).alias("returned_qty"),
        "net_cost", "gross_cost", "vat_rate", "excise_tax",
        F.lit(None).cast("string").alias("reason"))
    return_rows = returns.select(
        F.lit("returnline").alias("source"), F.lit("return").alias("label"), "entity",
        "country_code", "order_id", F.col("supplier_id").cast("string").alias("supplier_id"),
        "warehouse_id", "is_store", "sku", F.col("return_completed_local").alias("ledger_date"),
        month_start("return_completed_local").alias("month"),
        F.lit(0).cast("bigint").alias("delivered_qty"),
        F.col("return_qty").alias("returned_qty"), "net_cost", "gross_cost", "vat_rate",
        "excise_tax", "reason")
    stock_rows = stock.select(
        F.lit("stock_movement").alias("source"), F.lit("stock_movement").alias("label"),
        "entity", "country_code", F.lit("").alias("order_id"), "supplier_id", "warehouse_id",
        F.col("is_dmart").alias("is_store"), "sku", ts_at_midnight("month").alias("ledger_date"),
        "month", F.lit(0).cast("bigint").alias("delivered_qty"),
        F.col("returned_qty").cast("bigint").alias("returned_qty"),
        money("average_cost").alias("net_cost"), money("average_cost").alias("gross_cost"),
        "vat_rate", F.lit(None).cast("decimal(18,4)").alias("excise_tax"),
        F.lit(None).cast("string").alias("reason"))
    ledger = order_rows.unionByName(return_rows).unionByName(stock_rows)
    return ledger.filter((F.col("month") >= F.lit(first)) & (F.col("month") <= F.lit(last)))


def monthly_sku_amounts(ledger: DataFrame) -> DataFrame:
    """Delivered, returned and net purchase value per country, supplier, SKU and month."""
    def amount(cost, qty):
        return F.sum(zero_if_null(F.col(cost)) * zero_if_null(F.col(qty)).cast("double"))
    return (ledger.groupBy("country_code", "supplier_id", "sku", "month")
            .agg(F.min("entity").alias("entity"),
                 amount("net_cost", "delivered_qty").alias("delivered_net"),
                 amount("net_cost", "returned_qty").alias("returned_net"),
                 amount("gross_cost", "delivered_qty").alias("delivered_gross"),
                 amount("gross_cost", "returned_qty").alias("returned_gross"))
            .withColumn("net_amount", F.col("delivered_net") - F.col("returned_net"))
            .withColumn("gross_amount", F.col("delivered_gross") - F.col("returned_gross")))


SHARE_GROUPS = {
    "supplier": ("supplier_id",),
    "brand": ("brand_name",),
    "categ_1": ("categ_level_one",),
    "categ_2": ("categ_level_one", "categ_level_two"),
    "categ_3": ("categ_level_one", "categ_level_two", "categ_level_three"),
    "categ_4": ("categ_level_one", "categ_level_two", "categ_level_three", "categ_level_four"),
}


def sku_spend_shares(amounts: DataFrame, products: DataFrame) -> DataFrame:
    """Each SKU's share of VAT-inclusive net spend within supplier, brand and category paths.

    The input has one row per SKU and month, far smaller than the ledger, so each total is a
    window over that table: the amounts are computed once and re-partitioned per grouping,
    and the plan stays linear (joining each total back would repeat the whole upstream plan
    once per grouping). A supplier's window partition holds its SKUs of one month and spills
    to disk when large. A null brand or category forms its own group.
    """
    attrs = products.select("entity", "sku", "brand_name", "categ_level_one",
                            "categ_level_two", "categ_level_three", "categ_level_four")
    out = amounts.join(attrs, ["entity", "sku"], "left")
    for name, keys in SHARE_GROUPS.items():
        w = Window.partitionBy("country_code", "month", *keys)
        out = (out.withColumn(f"total_by_{name}", F.sum("gross_amount").over(w))
               .withColumn(f"share_sku_in_{name}",
                           F.when(F.col(f"total_by_{name}") != 0,
                                  F.col("gross_amount") / F.col(f"total_by_{name}"))))
    return out
