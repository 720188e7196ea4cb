"""Customer sales lines and the supplier attribution shared by every scorecard fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import money, month_label, quarter_label, zero_if_null
from ..sources.storage import reuse

UNKNOWN = "_unknown_"


def successful_store_orders(customer_orders: DataFrame) -> DataFrame:
    """Distinct customer orders of stores that succeeded (exact repeats once)."""
    return customer_orders.distinct().filter(F.col("is_dmart") & F.col("is_successful"))


SALES_COLUMNS = ("order_id", "entity", "warehouse_id", "order_date", "customer_id", "status", "is_cancelled")
ITEM_FIELDS = ("sku", "quantity_ordered", "quantity_sold", "quantity_delivered")
ITEM_MONEY = ("paid", "paid_net", "unit_paid", "unit_discount", "cogs", "supplier_funded")


def _distinct_sales(customer_orders: DataFrame, carry: tuple[str, ...]) -> DataFrame:
    """Distinct successful store orders with what sales lines need. All other columns are compared by a
    hash of the row, as the shuffle of whole orders would be several times as large."""
    money_of = lambda i, cur: F.struct(*[i[cur][c].alias(c) for c in ITEM_MONEY]).alias(cur)
    items = F.transform("items", lambda i: F.when(i.isNotNull(), F.struct(
        *[i[c].alias(c) for c in ITEM_FIELDS], money_of(i, "eur"), money_of(i, "local"))))
    return (customer_orders.filter(F.col("is_dmart") & F.col("is_successful"))
            .select(*SALES_COLUMNS, *carry, items.alias("items"), F.xxhash64(*customer_orders.columns).alias("_row"))
            .distinct())


def sales_lines(customer_orders: DataFrame, distinct_rows: bool = False,
                carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per item of a successful store order with its sales measures.

    With ``r = paid_net / paid``: sold is quantity times unit price, net sold is ``sold * r``
    (0 unless the unit price is positive and paid non-zero), VAT is their difference, the VAT
    rate compares paid and net paid, discount is the unit discount times quantity times r,
    promotion sales are the net paid of discounted items. ``distinct_rows`` says the input
    has no exact repeats left; ``carry`` names further order columns to keep on each line.
    """
    orders = (customer_orders.filter(F.col("is_dmart") & F.col("is_successful"))
              if distinct_rows else _distinct_sales(customer_orders, carry))
    items = orders.select(*SALES_COLUMNS, *carry, F.explode("items").alias("i"))

    def measures(cur: str):
        c = f"i.{cur}"
        paid, paid_net = money(f"{c}.paid"), money(f"{c}.paid_net")
        unit_paid = money(f"{c}.unit_paid")
        qty = F.col("i.quantity_sold").cast("double")
        r = F.when(paid != 0, paid_net / paid)
        sold = qty * unit_paid
        net_sold = F.when((unit_paid > 0) & (paid != 0), sold * r).otherwise(F.lit(0.0))
        return {
            f"sold_{cur}": sold,
            f"net_sold_{cur}": net_sold,
            f"vat_{cur}": F.round(sold - net_sold, 2),
            f"discount_{cur}": money(f"{c}.unit_discount") * qty * r,
            f"promo_sales_{cur}": F.when(money(f"{c}.unit_discount") > 0, paid_net)
            .otherwise(F.lit(0.0)),
            f"cost_{cur}": money(f"{c}.cogs"),
            f"funding_{cur}": zero_if_null(money(f"{c}.supplier_funded")),
            f"_paid_{cur}": paid, f"_paid_net_{cur}": paid_net,
        }
    eur, local = measures("eur"), measures("local")
    vat_rate = F.when(eur["_paid_net_eur"] != 0,
                      F.round((eur["_paid_eur"] - eur["_paid_net_eur"]) / eur["_paid_net_eur"], 2))
    partial = ((F.lower(F.trim("status")) != "cancelled") & ~F.col("is_cancelled")
               & ~F.col("i.quantity_ordered").eqNullSafe(F.col("i.quantity_delivered")))
    return items.select(
        "order_id", "entity", "warehouse_id", "order_date", "customer_id",
        F.col("i.sku").alias("sku"), F.col("i.quantity_sold").alias("quantity_sold"),
        eur["sold_eur"].alias("sold_eur"), eur["net_sold_eur"].alias("net_sold_eur"),
        eur["vat_eur"].alias("vat_eur"), vat_rate.alias("vat_rate"),
        eur["discount_eur"].alias("discount_eur"), eur["promo_sales_eur"].alias("promo_sales_eur"),
        eur["cost_eur"].alias("cost_eur"), eur["funding_eur"].alias("funding_eur"),
        local["net_sold_local"].alias("net_sold_local"),
        local["cost_local"].alias("cost_local"), local["funding_local"].alias("funding_local"),
        partial.alias("is_partial"), *carry)


ATTRIBUTES = ("supplier_id", "principal_id", "brand", "brand_owner", "level_one", "level_two",
              "level_three")


LEVELS = ATTRIBUTES[4:]


class Attribution:
    """Lookups that attach supplier, principal, brand, brand owner and categories to facts.

    All that is known of a SKU is one row, with what differs between its warehouses in a map, so
    facts are shuffled once to get everything. Each lookup is unique on its key, so attaching never
    changes a fact table's row count.
    """

    def __init__(self, preferred: DataFrame, fallback: DataFrame, hierarchy: DataFrame,
                 owners: DataFrame, taxonomy: DataFrame):
        # A supplier id with several accounts in an entity takes the smallest root, so the
        # lookup stays unique and the choice does not depend on task order.
        self.roots = reuse(hierarchy.select("entity",
                                            F.col("sup_id").cast("string").alias("supplier_id"),
                                            F.col("root_sup_id").cast("string").alias("_root"))
                           .groupBy("entity", "supplier_id").agg(F.min("_root").alias("_root")))
        w = Window.partitionBy("entity", "sku", "warehouse_id").orderBy(
            F.col("start_date").desc_nulls_last(), F.col("supplier_id").asc())
        exact = self._with_principal(preferred.filter(F.col("warehouse_id").isNotNull())
                                     .withColumn("_rn", F.row_number().over(w)).filter("_rn = 1"))
        wl = Window.partitionBy("entity", "sku").orderBy(F.col("warehouse_id").asc())
        levels = taxonomy.withColumn("_first", F.row_number().over(wl) == 1)
        self.skus = reuse(self._by_sku(
            exact.select("entity", "sku", "warehouse_id", F.struct("supplier_id", "principal_id").alias("_exact_supplier")),
            levels.select("entity", "sku", "warehouse_id", F.struct(*LEVELS).alias("_exact_levels"),
                          F.when(F.col("_first"), F.struct(*LEVELS)).alias("_sku_levels")),
            self._with_principal(fallback.select("entity", "sku", F.col("supplier_id").cast("string").alias("supplier_id")))
            .select("entity", "sku", F.struct("supplier_id", "principal_id").alias("_sku_supplier")),
            owners.select("entity", "sku", F.struct("brand", "brand_owner").alias("_owner"))))

    def _with_principal(self, df: DataFrame) -> DataFrame:
        return (df.join(self.roots, ["entity", "supplier_id"], "left")
                .withColumn("principal_id", F.coalesce("_root", "supplier_id")).drop("_root"))

    @staticmethod
    def _by_sku(*lookups: DataFrame) -> DataFrame:
        """One row per SKU. No column has two values for a SKU, or for a warehouse in the maps."""
        rows = lookups[0]
        for other in lookups[1:]:
            rows = rows.unionByName(other, allowMissingColumns=True)
        by_warehouse = lambda c: F.map_from_entries(F.collect_list(F.when(
            F.col("warehouse_id").isNotNull() & F.col(c).isNotNull(), F.struct("warehouse_id", c)))).alias(c)
        return (rows.where("entity is not null and sku is not null").groupBy("entity", "sku")
                .agg(by_warehouse("_exact_supplier"), by_warehouse("_exact_levels"),
                     *[F.first(c, ignorenulls=True).alias(c) for c in ("_sku_levels", "_sku_supplier", "_owner")]))

    def attach(self, facts: DataFrame, own_supplier: str | None = None) -> DataFrame:
        """Adds the attribute columns. ``own_supplier`` names a fact column holding the
        supplier already (purchase order reports); otherwise the supplier is looked up."""
        at_warehouse = lambda c: F.try_element_at(c, F.col("warehouse_id"))
        known = lambda *values: F.coalesce(*values, F.lit(UNKNOWN))
        out = facts.join(self.skus, ["entity", "sku"], "left")
        if own_supplier is None:
            exact = at_warehouse("_exact_supplier")
            out = out.withColumns({c: known(exact[c], F.col("_sku_supplier")[c]) for c in ("supplier_id", "principal_id")})
        levels = at_warehouse("_exact_levels")
        out = out.withColumns({c: known(F.col("_owner")[c]) for c in ("brand", "brand_owner")}
                              | {c: known(levels[c], F.col("_sku_levels")[c]) for c in LEVELS})
        if own_supplier is not None:
            out = self._with_principal(out.withColumn("supplier_id", known(F.col(own_supplier).cast("string"))))
        first = ["entity", "sku", "warehouse_id", "supplier_id"]
        return out.select(*first, *[c for c in facts.columns if c not in first], *ATTRIBUTES[1:])


def sales_facts(lines: DataFrame, attribution: Attribution) -> DataFrame:
    """Attributed sales lines with month and quarter labels."""
    return (attribution.attach(lines)
            .withColumn("month", month_label("order_date"))
            .withColumn("quarter", quarter_label("order_date")))


# Relative standard deviation of the distinct-count sketches: about 1% standard error keeps
# an estimate within 2% of the exact count at 95% confidence.
SKETCH_RSD = 0.008


def approx_store_audience(customer_orders: DataFrame, rsd: float = SKETCH_RSD) -> DataFrame:
    """Estimated distinct customers and orders, and exact euro sales, per entity, warehouse
    and month of successful store orders.

    The counts are HyperLogLog++ sketches merged map-side, so a warehouse that takes a large
    share of all orders costs one small sketch per task rather than a shuffle of its ids.
    """
    orders = successful_store_orders(customer_orders)
    return (orders.groupBy("entity", "warehouse_id",
                           F.trunc("order_date", "month").alias("month"))
            .agg(F.approx_count_distinct("customer_id", rsd).alias("customers"),
                 F.approx_count_distinct("order_id", rsd).alias("orders"),
                 F.sum(F.col("order_eur.paid_net").cast("decimal(38,4)")).alias("sales_eur")))
