"""Product master of the scorecard: brand owners, catalog taxonomy, supplier links and the
sourcing waterfall that picks one supplier per (entity, warehouse, sku).

Every ranking has a total order, so results do not depend on partitioning or task order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import JobConfig
from ..functions.columns import first_of_month, next_month
from ..operators.purchases import order_lines
from ..sources.tables import distinct_warehouses

UNKNOWN = "_unknown_"

# Level zero of the category tree, keyed by lower-cased level one.
LEVEL_ZERO = {
    "bws": "BWS",
    "bread / bakery": "Fresh",
    "dairy / chilled / eggs": "Fresh",
    "general merchandise": "General Merchandise",
    "beverages": "Impulse",
    "snacks": "Impulse",
    "home / pet": "Non-Food Grocery",
    "personal care / baby / health": "Non-Food Grocery",
    "smoking / tobacco": "Non-Food Grocery",
    "frozen": "Packaged Food",
    "packaged foods": "Packaged Food",
    "meat / seafood": "Ultra Fresh",
    "produce": "Ultra Fresh",
    "ready to consume": "Ultra Fresh",
}

# Characters dropped from a brand to form its matching key (besides white space).
BRAND_KEY_DROPPED = r"[\s_\-&/\\()\[\].,+]"

MAPPING_PRIORITY = ("direct_delivery", "store_to_store", "distr_center", "missing_supplier",
                    "qc_catalog")


def clean_brand(c) -> F.Column:
    """Lower-cased brand; null, blank or ``unbranded`` become ``_unknown_``."""
    b = F.lower(F.col(c) if isinstance(c, str) else c)
    return F.when(b.isNull() | (F.trim(b) == "") | (F.trim(b) == "unbranded"), F.lit(UNKNOWN)) \
        .otherwise(b)


def brand_key(c) -> F.Column:
    return F.regexp_replace(F.col(c) if isinstance(c, str) else c, BRAND_KEY_DROPPED, "")


def brand_owners(catalog: DataFrame) -> DataFrame:
    """Normalised brand and brand owner per (entity, sku).

    The brand comes from the SKU's latest chain record. The owner is the named owner of a
    record with the same product id (latest chain, then larger name), else the owner most
    often named for the same brand key (ties: smaller name), else ``_unknown_``.
    """
    rec = catalog.select("entity", "sku", "pim_product_id", "chain_id", "chain_created_at",
                         "brand_owner_name", clean_brand("brand_name").alias("brand"))
    rec = rec.withColumn("brand_key", brand_key("brand"))
    w = Window.partitionBy("entity", "sku").orderBy(
        F.col("chain_created_at").desc_nulls_last(), F.col("chain_id").desc_nulls_last(),
        F.col("brand").asc(), F.col("pim_product_id").asc_nulls_last())
    sku = rec.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")
    named = rec.filter(F.col("brand_owner_name").isNotNull())
    wp = Window.partitionBy("pim_product_id").orderBy(
        F.col("chain_created_at").desc_nulls_last(), F.col("brand_owner_name").desc())
    by_product = (named.filter(F.col("pim_product_id").isNotNull())
                  .withColumn("_rn", F.row_number().over(wp)).filter("_rn = 1")
                  .select("pim_product_id", F.col("brand_owner_name").alias("_owner_pid")))
    counts = named.groupBy("brand_key", "brand_owner_name").count()
    wk = Window.partitionBy("brand_key").orderBy(F.col("count").desc(),
                                                 F.col("brand_owner_name").asc())
    by_brand = (counts.withColumn("_rn", F.row_number().over(wk)).filter("_rn = 1")
                .select("brand_key", F.col("brand_owner_name").alias("_owner_key")))
    return (sku.join(by_product, "pim_product_id", "left")
            .join(by_brand, "brand_key", "left")
            .select("entity", "sku", "brand", "brand_key",
                    F.coalesce("_owner_pid", "_owner_key", F.lit(UNKNOWN)).alias("brand_owner")))


def level_zero(level_one) -> F.Column:
    lz = F.create_map(*[x for k, v in LEVEL_ZERO.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(lz[F.lower(F.trim(level_one))], F.lit(UNKNOWN))


def catalog_taxonomy(catalog: DataFrame) -> DataFrame:
    """Latest catalog record per (entity, sku, warehouse) with cleaned levels one to three
    and the derived level zero."""
    rows = catalog.select("entity", "sku", "chain_id", "chain_created_at", "master_categories",
                          F.explode("vendor_products").alias("v"))
    rows = rows.select("entity", "sku", "chain_id", "chain_created_at", "master_categories",
                       F.col("v.warehouse_id").alias("warehouse_id"))
    w = Window.partitionBy("entity", "sku", "warehouse_id").orderBy(
        F.col("chain_created_at").desc_nulls_last(), F.col("chain_id").desc_nulls_last())
    first = F.get(F.col("master_categories"), 0)["names"]

    def lvl(name):
        return F.coalesce(F.trim(first[name]), F.lit(UNKNOWN))
    return (rows.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1")
            .select("entity", "sku", "warehouse_id",
                    level_zero(first["level_one"]).alias("level_zero"),
                    lvl("level_one").alias("level_one"), lvl("level_two").alias("level_two"),
                    lvl("level_three").alias("level_three")))


ATTRIBUTES = ("brand", "brand_owner", "level_zero", "level_one", "level_two", "level_three")


def sku_attributes(taxonomy: DataFrame, owners: DataFrame) -> DataFrame:
    """Brand, brand owner and category levels of each SKU, alike in all its warehouses.

    Each attribute by itself is the greatest value known in any warehouse of any entity, so no gap
    stays that another warehouse can fill.
    """
    rows = taxonomy.join(owners.select("entity", "sku", "brand", "brand_owner"), ["entity", "sku"], "left")
    known = rows.groupBy("sku").agg(*[F.max(F.when(F.col(c) != UNKNOWN, F.col(c))).alias(c) for c in ATTRIBUTES])
    return (taxonomy.select("entity", "warehouse_id", "sku").join(known, "sku", "left")
            .select("entity", "warehouse_id", "sku", *[F.coalesce(c, F.lit(UNKNOWN)).alias(c) for c in ATTRIBUTES]))


def supplier_links(product_suppliers: DataFrame) -> DataFrame:
    """Live (not deleted) supplier links per (entity, sku, warehouse)."""
    s = (product_suppliers.select("entity", "country_code", "sku",
                                  F.explode("suppliers").alias("s"))
         .filter(~F.coalesce(F.col("s.is_deleted"), F.lit(False))))
    return (s.select("entity", "country_code", "sku", F.col("s.supplier_id").alias("supplier_id"),
                     F.col("s.supplier_name").alias("supplier_name"),
                     F.col("s.is_preferred").alias("is_preferred"),
                     F.col("s.updated_at").alias("updated_at"),
                     F.explode("s.warehouses").alias("w"))
            .select("entity", "country_code", "sku", "supplier_id", "supplier_name",
                    "is_preferred", "updated_at", F.col("w.warehouse_id").alias("warehouse_id"),
                    F.col("w.is_preferred_supplier").alias("is_preferred_supplier"),
                    F.col("w.start_date").alias("start_date")))


def distribution_centres(warehouses: DataFrame) -> DataFrame:
    """Warehouses flagged as distribution centres whose vendor list is absent or not
    migrated."""
    wh = distinct_warehouses(warehouses)
    unmigrated = (F.col("vendors").isNull() | (F.size("vendors") == 0)
                  | F.exists("vendors", lambda v: v["migrated_at"].isNull()))
    return wh.filter(F.col("is_distribution_center") & unmigrated).select(
        "entity", F.col("warehouse_id").alias("dc_warehouse_id"))


def catalog_suppliers(links: DataFrame, warehouses: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """One live supplier per (entity, sku, warehouse).

    A distribution centre's links pass to the stores of its entity that list the SKU and
    have no link of their own. Preferred links win, then the latest start and update, then
    the smaller supplier id.
    """
    wh = distinct_warehouses(warehouses)
    dcs = distribution_centres(warehouses)
    stores = wh.filter(F.col("is_dmart")).select("entity", "warehouse_id")
    own = links.withColumn("link_source", F.lit("direct_link"))
    at_dc = (links.join(dcs, (links["entity"] == dcs["entity"])
                        & (links["warehouse_id"] == dcs["dc_warehouse_id"]))
             .drop(dcs["entity"]).drop("warehouse_id", "dc_warehouse_id"))
    # Each store listing without a link of its own meets only the DC links of its SKU, so the
    # join is keyed by (entity, sku) and never pairs every DC link with every store.
    unlinked = (taxonomy.select("entity", "sku", "warehouse_id").distinct()
                .join(stores, ["entity", "warehouse_id"], "left_semi")
                .join(links.select("entity", "sku", "warehouse_id").distinct(),
                      ["entity", "sku", "warehouse_id"], "left_anti"))
    passed = (unlinked.join(at_dc, ["entity", "sku"])
              .withColumn("link_source", F.lit("dc_link")))
    allrows = own.unionByName(passed)
    w = Window.partitionBy("entity", "sku", "warehouse_id").orderBy(
        F.coalesce(F.col("is_preferred_supplier"), F.lit(False)).desc(),
        F.coalesce(F.col("is_preferred"), F.lit(False)).desc(),
        F.col("start_date").desc_nulls_last(), F.col("updated_at").desc_nulls_last(),
        F.col("supplier_id").asc(), F.col("link_source").desc())
    return (allrows.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1")
            .select("entity", "sku", "warehouse_id", "supplier_id", "supplier_name",
                    "link_source", "start_date", "updated_at"))


def backfill_suppliers(taxonomy: DataFrame, cat_suppliers: DataFrame, owners: DataFrame,
                       hierarchy: DataFrame) -> DataFrame:
    """Catalog supplier per (entity, warehouse, sku); a warehouse without one takes the
    SKU's most recently started or updated supplier in the entity. Adds principal, brand and
    brand owner."""
    w = Window.partitionBy("entity", "sku").orderBy(
        F.col("start_date").desc_nulls_last(), F.col("updated_at").desc_nulls_last(),
        F.col("supplier_id").asc(), F.col("warehouse_id").asc())
    latest = (cat_suppliers.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1")
              .select("entity", "sku", F.col("supplier_id").alias("_latest_supplier")))
    cs = cat_suppliers.select("entity", "sku", "warehouse_id", "supplier_id")
    roots = hierarchy.select("entity", F.col("sup_id").alias("supplier_id"),
                             "root_sup_id").dropDuplicates(["entity", "supplier_id"])
    out = (taxonomy.join(cs, ["entity", "sku", "warehouse_id"], "left")
           .join(latest, ["entity", "sku"], "left")
           .withColumn("filled", F.col("supplier_id").isNull() & F.col("_latest_supplier").isNotNull())
           .withColumn("supplier_id", F.coalesce("supplier_id", "_latest_supplier"))
           .drop("_latest_supplier")
           .join(roots, ["entity", "supplier_id"], "left")
           .withColumn("principal_id", F.coalesce("root_sup_id", "supplier_id"))
           .drop("root_sup_id")
           .join(owners.select("entity", "sku", "brand", "brand_owner"), ["entity", "sku"], "left"))
    return out


def evidence_window(cfg: JobConfig) -> tuple[dt.date, dt.date]:
    """The complete months before ``as_of``'s month: first day and the day after the last."""
    end = first_of_month(cfg.as_of)
    return next_month(end, -cfg.sourcing_months), end


def sourcing_lines(purchase_orders: DataFrame, cfg: JobConfig) -> DataFrame:
    """Purchase lines of the evidence window."""
    start, end = evidence_window(cfg)
    flat = order_lines(purchase_orders, cfg)
    lines = flat.select("entity", "country_code", "warehouse_id", "supplier_id",
                        F.col("l.sku").alias("sku"), F.col("l.created_at").alias("created_at"),
                        F.col("l.quantity_ordered").alias("quantity_ordered")).distinct()
    lines = lines.filter((F.col("created_at") >= F.lit(dt.datetime.combine(start, dt.time())))
                         & (F.col("created_at") < F.lit(dt.datetime.combine(end, dt.time()))))
    if cfg.placeholder_suppliers:
        lines = lines.filter(~F.col("supplier_id").isin(list(cfg.placeholder_suppliers)))
    return lines


def dc_sourcing(lines: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Supplier of each distribution-centre SKU's latest order line (ties: smaller id)."""
    dcs = distribution_centres(warehouses).select(F.col("dc_warehouse_id").alias("warehouse_id"))
    at = lines.join(dcs, "warehouse_id", "left_semi")
    w = Window.partitionBy("entity", "warehouse_id", "sku").orderBy(
        F.col("created_at").desc_nulls_last(), F.col("supplier_id").asc())
    return (at.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1")
            .select("entity", "warehouse_id", "sku", "supplier_id",
                    F.col("created_at").alias("last_order_at")))


def direct_sourcing(lines: DataFrame, warehouses: DataFrame) -> DataFrame:
    """SKUs on the latest order lines per (entity, warehouse, supplier) at non-DC warehouses.

    The latest time is an aggregate joined back, so a large supplier's lines are never held
    in one window partition.
    """
    dcs = distribution_centres(warehouses).select(F.col("dc_warehouse_id").alias("warehouse_id"))
    at = lines.join(dcs, "warehouse_id", "left_anti")
    last = at.groupBy("entity", "warehouse_id", "supplier_id").agg(
        F.max("created_at").alias("last_order_at"))
    return (at.join(last, ["entity", "warehouse_id", "supplier_id"])
            .filter(F.col("created_at") == F.col("last_order_at"))
            .select("entity", "warehouse_id", "supplier_id", "sku", "last_order_at").distinct())


def completed_transfers(transfers: DataFrame, cfg: JobConfig) -> DataFrame:
    """SKUs of transfers that were completed in the evidence window, by UTC date, with the latest
    such time as ``transferred_at``."""
    start, end = (F.lit(dt.datetime.combine(d, dt.time(), dt.timezone.utc)) for d in evidence_window(cfg))
    done = F.filter("status_history", lambda s: (s["status"] == "COMPLETED") & (s["modified_at"] >= start)
                    & (s["modified_at"] < end))
    return (transfers.select("entity", "source_warehouse_id", F.col("destination_warehouse_id").alias("warehouse_id"),
                             F.array_max(F.transform(done, lambda s: s["modified_at"])).alias("transferred_at"),
                             F.explode("products.sku").alias("sku"))
            .where("transferred_at is not null and sku is not null"))


def _latest_order(rows: DataFrame, *key: str) -> DataFrame:
    """Supplier of the latest order per key; of equally late ones the smaller id."""
    best = F.max(F.struct("last_order_at", (-F.col("supplier_id")).alias("back"))).alias("best")
    return rows.groupBy(*key).agg(best).select(*key, (-F.col("best.back")).alias("supplier_id"), "best.last_order_at")


def centralized_sourcing(completed: DataFrame, centres: DataFrame, dc: DataFrame) -> DataFrame:
    """Supplier of each SKU that a warehouse gets from a distribution centre: the one who last sold
    it to any centre of the entity, whichever centre sent it."""
    from_centre = completed.join(centres.select(F.col("dc_warehouse_id").alias("source_warehouse_id")),
                                 "source_warehouse_id", "left_semi")
    key = ["entity", "warehouse_id", "sku"]
    return (from_centre.groupBy(*key).agg(F.max("transferred_at").alias("transferred_at"))
            .join(_latest_order(dc, "entity", "sku"), ["entity", "sku"])
            .select(*key, "supplier_id", "last_order_at", "transferred_at"))


def transfer_sourcing(completed: DataFrame, centres: DataFrame, centralized: DataFrame,
                      direct: DataFrame) -> DataFrame:
    """On its latest transfer from a warehouse other than a centre, a SKU takes the supplier that the
    sender has it from: through a centre first, else by direct delivery.

    Of equally late transfers the one from the smaller warehouse id counts. A SKU whose sender has no
    evidence keeps its row without a supplier; earlier transfers are not tried.
    """
    between = completed.join(centres.select(F.col("dc_warehouse_id").alias("source_warehouse_id")),
                             "source_warehouse_id", "left_anti")
    key = ["entity", "warehouse_id", "sku"]
    newest = Window.partitionBy(*key).orderBy(F.col("transferred_at").desc(), "source_warehouse_id")
    latest = between.withColumn("_rn", F.row_number().over(newest)).where("_rn = 1").drop("_rn")

    def evidence(rows, name):
        return rows.select("entity", F.col("warehouse_id").alias("source_warehouse_id"), "sku",
                           F.struct("supplier_id", "last_order_at").alias(name))
    sent = ["entity", "source_warehouse_id", "sku"]
    return (latest.join(evidence(centralized, "through_centre"), sent, "left")
            .join(evidence(_latest_order(direct, *key), "delivered"), sent, "left")
            .withColumn("found", F.coalesce("through_centre", "delivered"))
            .select(*key, "found.supplier_id", "source_warehouse_id", "transferred_at", "found.last_order_at"))


def sourcing_history(lines: DataFrame) -> DataFrame:
    """Who supplied each SKU to each warehouse and when, from purchase lines.

    A period is an unbroken series of deliveries from one supplier, in order of time and then
    supplier. One who returns after another gets a new period.
    """
    key = ["entity", "warehouse_id", "sku"]
    in_order = Window.partitionBy(*key).orderBy("delivered_at", "supplier_id")
    changes = (~F.lag("supplier_id").over(in_order).eqNullSafe(F.col("supplier_id"))).cast("int")
    return (lines.where("delivered_at is not null and supplier_id is not null")
            .select(*key, "supplier_id", "delivered_at", "order_id").distinct()
            .withColumn("period", changes)
            .withColumn("period", F.sum("period").over(in_order))
            .withColumn("is_latest", F.col("period") == F.max("period").over(Window.partitionBy(*key)))
            .groupBy(*key, "supplier_id", "period", "is_latest")
            .agg(F.min("delivered_at").alias("from_at"), F.max("delivered_at").alias("to_at"),
                 F.countDistinct("order_id").alias("deliveries"))
            .select(*key, "supplier_id", "from_at", "to_at", "deliveries", "is_latest"))


def fallback_sourcing(lines: DataFrame) -> DataFrame:
    """Warehouse-free evidence per (entity, sku): the supplier serving most warehouses, then
    the largest ordered quantity, then the latest order, then the smaller id."""
    ev = lines.select("entity", "sku", "supplier_id", "warehouse_id", "quantity_ordered",
                      "created_at").distinct()
    agg = ev.groupBy("entity", "sku", "supplier_id").agg(
        F.countDistinct("warehouse_id").alias("warehouses"),
        F.sum("quantity_ordered").alias("quantity"), F.max("created_at").alias("last_at"))
    w = Window.partitionBy("entity", "sku").orderBy(
        F.col("warehouses").desc(), F.col("quantity").desc_nulls_last(),
        F.col("last_at").desc_nulls_last(), F.col("supplier_id").asc())
    return (agg.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1")
            .select("entity", "sku", "supplier_id", "warehouses", "quantity", "last_at"))


def sourcing_waterfall(backfilled: DataFrame, dc: DataFrame, direct: DataFrame,
                       transfer: DataFrame, fallback: DataFrame) -> DataFrame:
    """One supplier per (entity, warehouse, sku) from five evidences, by priority: direct
    delivery, store-to-store transfer, distribution centre, warehouse-free evidence, catalog.

    Candidates are unioned with their priority and the best is kept per key, which equals
    a chain of full outer joins with coalesce but shuffles once.
    """
    keys = (backfilled.select("entity", "warehouse_id", "sku")
            .unionByName(direct.select("entity", "warehouse_id", "sku"))
            .unionByName(transfer.select("entity", "warehouse_id", "sku"))
            .distinct())
    wd = Window.partitionBy("entity", "warehouse_id", "sku").orderBy(
        F.col("last_order_at").desc_nulls_last(), F.col("supplier_id").asc())
    direct_one = (direct.withColumn("_rn", F.row_number().over(wd)).filter("_rn = 1")
                  .select("entity", "warehouse_id", "sku", "supplier_id"))
    wc = Window.partitionBy("entity", "sku").orderBy(F.col("last_order_at").desc_nulls_last(),
                                                     F.col("supplier_id").asc())
    dc_sku = (dc.withColumn("_rn", F.row_number().over(wc)).filter("_rn = 1")
              .select("entity", "sku", "supplier_id"))

    def cand(df, kind):
        return df.select("entity", "warehouse_id", "sku",
                         F.col("supplier_id").cast("string").alias("supplier_id"),
                         F.lit(kind).alias("mapping_type"),
                         F.lit(MAPPING_PRIORITY.index(kind)).alias("_priority"))
    cands = (cand(direct_one, "direct_delivery")
             .unionByName(cand(transfer, "store_to_store"))
             .unionByName(cand(keys.join(dc_sku, ["entity", "sku"]), "distr_center"))
             .unionByName(cand(keys.join(fallback.select("entity", "sku", "supplier_id"),
                                         ["entity", "sku"]), "missing_supplier"))
             .unionByName(cand(backfilled.filter(F.col("supplier_id").isNotNull()), "qc_catalog")))
    w = Window.partitionBy("entity", "warehouse_id", "sku").orderBy(
        F.col("_priority").asc(), F.col("supplier_id").asc())
    return (cands.filter(F.col("supplier_id").isNotNull())
            .withColumn("_rn", F.row_number().over(w)).filter("_rn = 1")
            .drop("_rn", "_priority"))


def product_master(waterfall: DataFrame, taxonomy: DataFrame, owners: DataFrame,
                   hierarchy: DataFrame) -> DataFrame:
    """Supplier mapping per (entity, warehouse, sku) with principal, brand, brand owner,
    categories and the supplier type: ``Parent`` when another account rolls up to it, else
    ``Division``. Where a warehouse has no categories for a SKU, they are those of the SKU's
    first warehouse that has."""
    h = (hierarchy.select("entity", F.col("sup_id").cast("string").alias("supplier_id"),
                          F.col("root_sup_id").cast("string").alias("root_sup_id"), "is_parent")
         .groupBy("entity", "supplier_id")
         .agg(F.min("root_sup_id").alias("root_sup_id"), F.max("is_parent").alias("is_parent")))
    levels = ("level_zero", "level_one", "level_two", "level_three")
    tax = (taxonomy.where(F.col("level_one") != UNKNOWN)
           .select("entity", "warehouse_id", "sku", F.struct(*levels).alias("own_levels")))
    sku_tax = (tax.groupBy("entity", "sku")
               .agg(F.min(F.struct("warehouse_id", "own_levels"))["own_levels"].alias("sku_levels")))
    return (waterfall.join(h, ["entity", "supplier_id"], "left")
            .join(tax, ["entity", "warehouse_id", "sku"], "left")
            .join(sku_tax, ["entity", "sku"], "left")
            .withColumn("levels", F.coalesce("own_levels", "sku_levels"))
            .join(owners.select("entity", "sku", "brand", "brand_owner"), ["entity", "sku"], "left")
            .select("entity", "warehouse_id", "sku", "supplier_id",
                    F.coalesce("root_sup_id", "supplier_id").alias("principal_id"),
                    F.coalesce("brand", F.lit(UNKNOWN)).alias("brand"),
                    F.coalesce("brand_owner", F.lit(UNKNOWN)).alias("brand_owner"),
                    *[F.coalesce(f"levels.{c}", F.lit(UNKNOWN)).alias(c) for c in levels],
                    "mapping_type",
                    F.when(F.coalesce("is_parent", F.lit(False)), "Parent")
                    .otherwise("Division").alias("supplier_type")))
