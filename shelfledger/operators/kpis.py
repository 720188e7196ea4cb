"""Scorecard KPI families. Each takes attributed, time-labelled facts and returns one row per
rollup key (see :mod:`.rollup`, also for ``keep``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import JobConfig
from ..functions.columns import month_label, month_start, next_month, norm, quarter_start
from .rollup import KEY, Keep, scorecard_rollup
from .standard import FRONT_MARGIN

UNKNOWN = "_unknown_"


def _ratio(num, den, digits):
    return F.when(F.col(den) != 0, F.round(F.col(num) / F.col(den), digits))


def scorecard_window(as_of: dt.date) -> tuple[dt.date, dt.date]:
    """Months the scorecard covers: four quarters before ``as_of``'s quarter through
    ``as_of``'s month (inclusive month starts)."""
    q = quarter_start(as_of)
    return next_month(q, -12), dt.date(as_of.year, as_of.month, 1)


def prior_year_window(as_of: dt.date) -> tuple[dt.date, dt.date]:
    """Eight to five quarters before ``as_of``'s quarter (inclusive month starts)."""
    q = quarter_start(as_of)
    return next_month(q, -24), next_month(q, -13)


def net_sales_rollup(facts: DataFrame, keep: Keep = None) -> DataFrame:
    """Net sales in euro (2 decimals) per rollup key."""
    r = scorecard_rollup(facts, sums={"net_sales_eur": F.col("net_sold_eur")}, keep=keep)
    return r.withColumn("net_sales_eur", F.round("net_sales_eur", 2).cast("decimal(38,2)"))


def shift_period_forward(df: DataFrame) -> DataFrame:
    """Moves month labels forward twelve months and quarter labels one year."""
    month_shift = F.date_format(F.add_months(F.to_date("time_period"), 12), "yyyy-MM-dd")
    q = F.split("time_period", "-")
    quarter_shift = F.concat(q[0], F.lit("-"), (q[1].cast("int") + 1).cast("string"))
    return df.withColumn("time_period", F.when(F.col("time_granularity") == "Monthly",
                                               month_shift).otherwise(quarter_shift))


def prior_year_sales(facts: DataFrame, keep: Keep = None) -> DataFrame:
    """Net sales of the prior-year window, relabelled one year forward."""
    r = scorecard_rollup(facts, sums={"ly_net_sales_eur": F.col("net_sold_eur")}, keep=keep)
    r = r.withColumn("ly_net_sales_eur", F.round("ly_net_sales_eur", 2).cast("decimal(38,2)"))
    return shift_period_forward(r)


def sales_kpis(facts: DataFrame, keep: Keep = None) -> DataFrame:
    """Distinct customers, SKUs, orders and warehouses; sales, cost, funding, discount,
    promotion share and front margin."""
    r = scorecard_rollup(
        facts,
        sums={"sales_eur": F.col("net_sold_eur"), "cost_eur": F.col("cost_eur"),
              "funding_eur": F.col("funding_eur"), "discount_eur": F.col("discount_eur"),
              "promo_sales_eur": F.col("promo_sales_eur"),
              "sales_local": F.col("net_sold_local"), "cost_local": F.col("cost_local"),
              "funding_local": F.col("funding_local")},
        distincts={"customers": ("customer_id", None), "skus": ("sku", None),
                   "orders": ("order_id", None), "warehouses": ("warehouse_id", None)}, keep=keep)
    return (r.withColumn("promo_share", _ratio("promo_sales_eur", "sales_eur", 4))
            .withColumn("front_margin",
                        F.when(F.col("sales_eur") != 0, F.round(
                            (F.col("sales_eur") + F.col("funding_eur") - F.col("cost_eur"))
                            / F.col("sales_eur"), 4)))
            .withColumn("front_margin_local",
                        F.when(F.col("sales_local") != 0, F.round(
                            (F.col("sales_local") + F.col("funding_local") - F.col("cost_local"))
                            / F.col("sales_local"), 4)))
            .withColumn("sales_eur", F.round("sales_eur", 2))
            .withColumn("cost_eur", F.round("cost_eur", 4))
            .withColumn("funding_eur", F.round("funding_eur", 2))
            .withColumn("discount_eur", F.round("discount_eur", 4)))


def _join_on_key(left: DataFrame, right: DataFrame) -> DataFrame:
    cond = [left[k].eqNullSafe(right[k]) for k in KEY]
    out = left.join(right, cond, "left")
    for k in KEY:
        out = out.drop(right[k])
    return out


def margin_kpis(sales: DataFrame, prior: DataFrame, rebates: DataFrame) -> DataFrame:
    """Year-on-year growth and front, back and total margin: the rebate is added to the
    front-margin numerator."""
    ly = prior.select(*KEY, F.col("ly_net_sales_eur").cast("double").alias("ly_sales_eur"))
    rb = rebates.select(*KEY, F.col("total_rebate").alias("_rebate"),
                        F.col("total_rebate_wo_dist_allowance_lc").alias("_rebate_wo_da"))
    out = _join_on_key(_join_on_key(sales, ly), rb)
    margin_num = F.col("sales_eur") + F.col("funding_eur") - F.col("cost_eur")
    return out.select(
        *KEY, "sales_eur",
        F.coalesce("ly_sales_eur", F.lit(0.0)).alias("ly_sales_eur"),
        F.when(F.col("ly_sales_eur") > 0,
               F.round(F.col("sales_eur") / F.col("ly_sales_eur") - 1, 3)).alias("yoy_growth"),
        "front_margin",
        F.when(F.col("sales_eur") != 0, F.round(F.coalesce("_rebate", F.lit(0.0))
                                                / F.col("sales_eur"), 4)).alias("back_margin"),
        F.when(F.col("sales_eur") != 0, F.round(F.coalesce("_rebate_wo_da", F.lit(0.0))
                                                / F.col("sales_eur"), 4))
        .alias("back_margin_wo_dist_allowance"),
        F.when(F.col("sales_eur") != 0,
               F.round((margin_num + F.coalesce("_rebate", F.lit(0.0))) / F.col("sales_eur"), 4))
        .alias("total_margin"))


def rebate_facts(rebates: DataFrame) -> DataFrame:
    """Rebate and purchases per (entity, supplier, sku) and settled month, leaving out terms of the
    type Frontmargin; also the rebate without distribution allowances."""
    r = rebates.filter(~F.col("term_type").eqNullSafe(FRONT_MARGIN))
    allowance = norm("name") == "distribution allowance"
    purchase = F.coalesce(F.col("net_cost"), F.lit(0.0)) * (
        F.coalesce(F.col("delivered_qty"), F.lit(0)) - F.coalesce(F.col("returned_qty"), F.lit(0)))
    return (r.groupBy("entity", "country_code", "supplier_id", "sku", F.col("settled_month").alias("month_date"))
            .agg(F.sum(purchase).alias("net_purchase"), F.sum("rebate").alias("total_rebate"),
                 F.sum(F.when(~allowance, F.col("rebate")).otherwise(0.0))
                 .alias("total_rebate_wo_dist_allowance"))
            .withColumn("warehouse_id", F.lit(None).cast("string")))


def rebate_kpis(facts: DataFrame, keep: Keep = None) -> DataFrame:
    """Net purchase and total rebate (2 decimals), rebate without allowances (4 decimals)."""
    r = scorecard_rollup(facts, sums={"net_purchase": F.col("net_purchase"),
                                      "total_rebate": F.col("total_rebate"),
                                      "total_rebate_wo_dist_allowance_lc":
                                          F.col("total_rebate_wo_dist_allowance")}, keep=keep)
    return (r.withColumn("net_purchase", F.round("net_purchase", 2))
            .withColumn("total_rebate", F.round("total_rebate", 2))
            .withColumn("total_rebate_wo_dist_allowance_lc",
                        F.round("total_rebate_wo_dist_allowance_lc", 4)))


def fulfilment_facts(performance: DataFrame, cfg: JobConfig) -> DataFrame:
    """Distinct purchase order line reports with the compliance and cancellation flags."""
    p = performance.distinct()
    compliant = (~F.col("entity").isin(list(cfg.planner_only_entities))
                 | (F.col("created_by") == "Demand Planner"))
    status = norm("status")
    return (p.withColumn("compliant", compliant)
            .withColumn("is_done", status == "done")
            .withColumn("is_cancelled", status == "cancelled")
            .withColumn("supplier_fault", (status == "cancelled")
                        & F.col("cancel_reason").isin(list(cfg.supplier_fault_reasons))))


def fulfilment_kpis(facts: DataFrame, keep: Keep = None) -> DataFrame:
    """Fill rate on compliant done lines, on-time rate on compliant uncancelled orders and
    supplier-fault cancellations."""
    cd = F.col("compliant") & F.col("is_done")
    r = scorecard_rollup(
        facts,
        sums={"received": F.when(cd, F.coalesce("received_qty", F.lit(0))).otherwise(0),
              "demanded": F.when(cd, F.col("demanded_qty")).otherwise(0)},
        distincts={"on_time_orders": ("po_id", F.col("compliant") & (F.col("on_time") == 1)),
                   "uncancelled": ("po_id", F.col("compliant") & ~F.col("is_cancelled")),
                   "supplier_fault": ("po_id", F.col("supplier_fault"))}, keep=keep)
    return (r.withColumn("received", F.col("received").cast("bigint"))
            .withColumn("demanded", F.col("demanded").cast("bigint"))
            .withColumn("fill_rate", _ratio("received", "demanded", 4))
            .withColumn("otd", _ratio("on_time_orders", "uncancelled", 4)))


def _per_key(rows: DataFrame, key: list[str], **measures: Column) -> DataFrame:
    """Measures per key; keys with a null column carry none."""
    complete = F.lit(True)
    for k in key:
        complete = complete & F.col(k).isNotNull()
    return rows.groupBy(*key).agg(*[F.when(complete, m).alias(n) for n, m in measures.items()])


def sku_month_report(movements: DataFrame, lines: DataFrame, catalog: DataFrame,
                     first: dt.date, last: dt.date) -> DataFrame:
    """Per (entity, warehouse, sku, month) with stock movements or sales: SKU age at month
    end, units sold, daily sales rate and availability (taken as 1)."""
    lo, hi = F.lit(first), F.lit(next_month(last))
    key = ["entity", "warehouse_id", "sku", "month_date"]
    moved = (movements.filter((F.col("stock_date") >= lo) & (F.col("stock_date") < hi))
             .select("entity", "warehouse_id", "sku", month_start("stock_date").alias("month_date")))
    sold = (lines.filter((F.col("order_date") >= lo) & (F.col("order_date") < hi))
            .select("entity", "warehouse_id", "sku", month_start("order_date").alias("month_date"),
                    F.col("quantity_sold").alias("sold"), F.col("net_sold_eur").alias("sales_eur")))
    born = catalog.groupBy("entity", "sku").agg(F.min("chain_created_at").alias("_born"))
    return (_per_key(moved.unionByName(sold, allowMissingColumns=True), key, sold=F.sum("sold"), sales_eur=F.sum("sales_eur"))
            .join(born, ["entity", "sku"], "left")
            .withColumn("sold", F.coalesce("sold", F.lit(0)))
            .withColumn("sales_eur", F.coalesce("sales_eur", F.lit(0.0)))
            .withColumn("age_days", F.datediff(F.last_day("month_date"), F.to_date("_born")))
            .withColumn("rate", F.col("sold") / F.dayofmonth(F.last_day("month_date")))
            .withColumn("availability", F.lit(1.0))
            .drop("_born"))


def efficiency_kpis(facts: DataFrame, keep: Keep = None) -> DataFrame:
    """SKU counts by age class and, for mature SKUs, by mover class; items sold and sales."""
    age, rate, avail = F.col("age_days"), F.col("rate"), F.col("availability")
    mature = age >= 90
    r = scorecard_rollup(
        facts,
        sums={"sold_items": F.col("sold"), "gpv_eur": F.col("sales_eur")},
        distincts={
            "sku_listed": ("sku", None),
            "sku_new": ("sku", age <= 30),
            "sku_probation": ("sku", (age >= 31) & (age <= 89)),
            "sku_mature": ("sku", mature),
            "zero_movers": ("sku", mature & (F.col("sold") == 0) & (avail == 1)),
            "slow_movers": ("sku", mature & (rate > 0) & (rate < 1) & (avail >= 0.8)),
            "efficient_movers": ("sku", mature & (rate >= 1)),
        }, keep=keep)
    return r.withColumn("sold_items", F.col("sold_items").cast("bigint"))


def price_index_kpis(facts: DataFrame, keep: Keep = None) -> DataFrame:
    """Sales-weighted competitor price index, ``round(sum(index * sales) / sum(sales), 2)``."""
    r = scorecard_rollup(facts, sums={"_weighted": F.col("median_index") * F.col("sales_eur"),
                                      "_sales": F.col("sales_eur")}, keep=keep)
    return r.withColumn("median_price_index", _ratio("_weighted", "_sales", 2)).drop(
        "_weighted", "_sales")


def stock_facts(movements: DataFrame, lines: DataFrame, attribution, pay_days: DataFrame) -> DataFrame:
    """Month-end stock value and cost of goods per (entity, sku, month) with movements or
    sales; the supplier is attributed at the SKU's smallest warehouse of the month."""
    key = ["entity", "sku", "month_date"]
    moved = movements.select("entity", "sku", month_start("stock_date").alias("month_date"), "warehouse_id",
                             (F.col("quantity") * F.coalesce(F.col("average_cost"), F.lit(0))).alias("_moved"))
    sold = lines.select("entity", "sku", month_start("order_date").alias("month_date"), "warehouse_id", "cost_eur")
    w = Window.partitionBy("entity", "sku").orderBy("month_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    out = (_per_key(moved.unionByName(sold, allowMissingColumns=True), key, _moved=F.sum("_moved").cast("double"),
                    cogs=F.sum("cost_eur"), warehouse_id=F.min("warehouse_id"))
           .withColumn("stock_value", F.sum(F.coalesce("_moved", F.lit(0.0))).over(w))
           .withColumn("cogs", F.coalesce("cogs", F.lit(0.0)))
           .drop("_moved"))
    out = attribution.attach(out)
    pd_ = (pay_days.groupBy("entity", F.col("sup_id").cast("string").alias("supplier_id"))
           .agg(F.max("payment_days").alias("payment_days")))
    q0 = F.trunc("month_date", "quarter")
    return (out.join(pd_, ["entity", "supplier_id"], "left")
            .withColumn("days_in_month", F.dayofmonth(F.last_day("month_date")).cast("int"))
            .withColumn("days_in_quarter",
                        F.datediff(F.add_months(q0, 3), q0).cast("int")))


def working_capital_kpis(facts: DataFrame, keep: Keep = None) -> DataFrame:
    """Payment days, days of stock on hand and their gap: ``doh = stock / (cogs / days)``
    with the month's length, or a third of the quarter's."""
    r = scorecard_rollup(facts, sums={"_stock": F.col("stock_value"), "_cogs": F.col("cogs")},
                         maxes={"payment_days": F.col("payment_days"),
                                "_dm": F.col("days_in_month"), "_dq": F.col("days_in_quarter")}, keep=keep)
    days = F.when(F.col("time_granularity") == "Monthly", F.col("_dm")).otherwise(F.col("_dq") / 3)
    doh = F.when(F.col("_cogs") != 0, F.round(F.col("_stock") / (F.col("_cogs") / days), 2))
    return (r.withColumn("doh", doh)
            .withColumn("dpo", F.round(F.col("payment_days") - F.col("doh"), 2))
            .withColumn("payment_days", F.col("payment_days").cast("int"))
            .drop("_stock", "_cogs", "_dm", "_dq"))


def listing_kpis(facts: DataFrame, keep: Keep = None) -> DataFrame:
    """Distinct SKUs listed on any day of the period."""
    return scorecard_rollup(facts, distincts={"listed_skus": ("sku", None)}, keep=keep)


def shrinkage_facts(movements: DataFrame, lines: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Store spoilage (expired stock at average cost) and store revenue per movement or sale."""
    stores = warehouses.dropDuplicates(["warehouse_id"]).filter(F.col("is_dmart")).select(
        "warehouse_id")
    spoil = (movements.filter(norm("reason") == "store expired")
             .join(stores, "warehouse_id", "left_semi")
             .select("entity", "warehouse_id", "sku", F.col("stock_date").alias("day"),
                     (-F.col("quantity") * F.coalesce(F.col("average_cost"), F.lit(0)))
                     .cast("double").alias("spoilage"),
                     F.lit(0.0).alias("revenue")))
    rev = (lines.join(stores, "warehouse_id", "left_semi")
           .select("entity", "warehouse_id", "sku", F.col("order_date").alias("day"),
                   F.lit(0.0).alias("spoilage"), F.col("net_sold_eur").alias("revenue")))
    return spoil.unionByName(rev)


def shrinkage_kpis(facts: DataFrame, keep: Keep = None) -> DataFrame:
    """Spoilage value, retail revenue and their ratio; unattributed SKUs drop out."""
    kept = facts.filter(F.col("supplier_id") != UNKNOWN)
    r = scorecard_rollup(kept, sums={"spoilage_value": F.col("spoilage"),
                                     "retail_revenue": F.col("revenue")}, keep=keep)
    return r.withColumn("spoilage_rate", _ratio("spoilage_value", "retail_revenue", 4))


def delivery_cost_facts(transfers: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Quantity and cost of each SKU in completed transfers from a distribution centre to a
    store, dated by arrival. Repeated transfers count once; without a rate the cost is null."""
    ends = {"source_warehouse_id": "is_distribution_center", "destination_warehouse_id": "is_dmart"}
    done = transfers.distinct().withColumn("arrived_at", F.array_max(F.transform(
        F.filter("status_history", lambda s: s["status"] == "COMPLETED"), lambda s: s["modified_at"])))
    for column, kind in ends.items():
        done = done.join(warehouses.where(kind).select(F.col("warehouse_id").alias(column)), column, "left_semi")
    quantity = F.coalesce(F.col("p.quantity"), F.lit(0))
    return (done.where("arrived_at is not null").withColumn("p", F.explode("products"))
            .select("entity", "country_code", F.to_date("arrived_at").alias("inbound_date"),
                    F.col("p.sku").alias("sku"), quantity.alias("quantity"),
                    (quantity * F.col("rate_eur").cast("double")).alias("delivery_cost_eur"),
                    (quantity * F.col("rate_local").cast("double")).alias("delivery_cost_local"),
                    (quantity * F.col("rate_eur")).alias("cost_eur"), (quantity * F.col("rate_local")).alias("cost_local")))


def delivery_cost_kpis(facts: DataFrame, keep: Keep = None) -> DataFrame:
    """Summed delivery cost in euro and local currency."""
    return scorecard_rollup(facts, sums={"delivery_cost_eur": F.col("delivery_cost_eur"),
                                         "delivery_cost_local": F.col("delivery_cost_local")}, keep=keep)


def named_suppliers(preferred: DataFrame) -> DataFrame:
    """Every supplier that any warehouse prefers for a SKU."""
    return preferred.where("supplier_id is not null").select("entity", "sku", "supplier_id").distinct()


def price_facts(prices: DataFrame, owners: DataFrame, preferred: DataFrame) -> DataFrame:
    """Distinct competitor price indices by month, one row for each supplier of the SKU.

    A week belongs to the month of its Monday. Unknown brands and categories are named so; a SKU
    without supplier keeps one row with null.
    """
    levels = {c: F.coalesce(c, F.lit(UNKNOWN)) for c in ("l1", "l2", "l3", "brand", "brand_owner")}
    return (prices.join(owners.select("entity", "sku", "brand", "brand_owner"), ["entity", "sku"], "left")
            .join(named_suppliers(preferred), ["entity", "sku"], "left")
            .withColumns(levels)
            .select("entity", month_start("week").alias("month"), *levels, "supplier_id", "median_index", "sales_eur")
            .distinct())


def monthly_delivery_costs(transfers: DataFrame, warehouses: DataFrame, preferred: DataFrame) -> DataFrame:
    """Quantity and cost of deliveries from distribution centres to stores per SKU and month, in full
    for each supplier of the SKU. Transfers without a rate add quantity only."""
    key = ["entity", "country_code", "month", "sku"]
    costs = (F.sum(c).cast("decimal(38,4)").alias(c) for c in ("cost_eur", "cost_local"))
    return (delivery_cost_facts(transfers, warehouses).withColumn("month", month_start("inbound_date"))
            .groupBy(*key).agg(F.sum("quantity").alias("quantity"), *costs)
            .join(named_suppliers(preferred), ["entity", "sku"], "left")
            .select(*key, "supplier_id", "quantity", "cost_eur", "cost_local"))


SCORECARD_FAMILIES = ("rebate", "margin", "efficiency", "price", "working_capital", "listing",
                      "shrinkage", "delivery")


def supplier_scorecard(families: dict[str, DataFrame]) -> DataFrame:
    """One wide row for every key found in any family's table, with each family's measures.

    A family has one row per key, so the tables are stacked and grouped once instead of joined
    one by one. Keys with a null column carry no measures."""
    complete = F.lit(True)
    for k in KEY:
        complete = complete & F.col(k).isNotNull()
    rows = None
    for name, df in families.items():
        part = df.select(*KEY, *[F.when(complete, F.col(c)).alias(f"{name}__{c}")
                                 for c in df.columns if c not in KEY])
        rows = part if rows is None else rows.unionByName(part, allowMissingColumns=True)
    return rows.groupBy(*KEY).agg(*[F.max(c).alias(c) for c in rows.columns if c not in KEY])
