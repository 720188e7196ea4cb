"""Product dimension of the rebate jobs: store-listed catalog SKUs, their preferred
suppliers per warehouse and the combined rebate product table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LEVELS = ("level_one", "level_two", "level_three", "level_four", "level_five",
          "level_six", "level_seven", "level_eight", "level_nine", "level_ten")


def catalog_products(catalog: DataFrame) -> DataFrame:
    """One row per (entity, sku) of SKUs listed in at least one store.

    The record with the earliest ``chain_created_at`` wins; ties go to the later
    ``master_created_at`` (nulls last), the larger product name, then the larger store VAT
    rate. Categories come from the first ``master_categories`` element.
    """
    store_vat = F.filter("vendor_products", lambda v: v["is_dmart"] & v["vat_rate"].isNotNull())
    listed = (
        catalog.filter(F.exists("vendor_products", lambda v: v["is_dmart"]))
        .withColumn("vat_rate", F.array_max(F.transform(store_vat, lambda v: v["vat_rate"])))
    )
    w = Window.partitionBy("entity", "sku").orderBy(
        F.col("chain_created_at").asc_nulls_last(),
        F.col("master_created_at").desc_nulls_last(),
        F.col("product_name").desc_nulls_last(),
        F.col("vat_rate").desc_nulls_last(),
        F.col("chain_id").asc_nulls_last(),
        F.col("master_product_id").asc_nulls_last(),
        F.col("pim_product_id").asc_nulls_last(),
        F.col("brand_id").asc_nulls_last(),
    )
    first_cat = F.get(F.col("master_categories"), 0)
    barcodes = F.array_sort(F.array_distinct(F.filter("barcodes", lambda b: b.isNotNull())))
    winner = listed.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1")
    return winner.select(
        "entity", "sku", "country_code", "master_product_id", "pim_product_id", "brand_id",
        "brand_name", "master_created_at", "vat_rate",
        F.when(F.size(barcodes) > 0, F.array_join(barcodes, ",")).alias("barcodes"),
        *[first_cat["names"][lv].alias(f"categ_{lv}") for lv in LEVELS],
        *[first_cat["ids"][lv].alias(f"categ_{lv}_id") for lv in LEVELS],
        "chain_created_at",
    )


def preferred_suppliers(product_suppliers: DataFrame) -> DataFrame:
    """Preferred supplier with the latest start per (entity, sku, warehouse_id, store_id).

    A preferred supplier without warehouses gives one row with null warehouse fields. Ties go to
    the smaller supplier id, then the later update.
    """
    sup = (
        product_suppliers.select("entity", "country_code", "sku",
                                 F.explode("suppliers").alias("s"))
        .filter(F.col("s.is_preferred"))
        .select("entity", "country_code", "sku", "s.supplier_id", "s.supplier_name",
                "s.updated_at", F.explode_outer("s.warehouses").alias("w"))
        .select("entity", "country_code", "sku", "supplier_id", "supplier_name", "updated_at",
                F.col("w.warehouse_id").alias("warehouse_id"),
                F.col("w.store_id").alias("store_id"),
                F.col("w.is_dmart").alias("is_dmart"),
                F.col("w.start_date").alias("start_date"))
    )
    w = Window.partitionBy("entity", "sku", "warehouse_id", "store_id").orderBy(
        F.col("start_date").desc_nulls_last(),
        F.col("supplier_id").asc_nulls_last(),
        F.col("updated_at").desc_nulls_last(),
        F.col("supplier_name").asc_nulls_last(),
        F.col("country_code").asc_nulls_last(),
        F.col("is_dmart").asc_nulls_last(),
    )
    return (
        sup.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1")
        .select("entity", "sku", "warehouse_id", "store_id", "country_code",
                F.col("supplier_id").cast("string").alias("supplier_id"), "supplier_name",
                "is_dmart", "start_date")
    )


def rebate_products(catalog_products_df: DataFrame, preferred: DataFrame) -> DataFrame:
    """Catalog SKU with each preferred supplier row per warehouse and store.

    ``category_ids`` holds the distinct, trimmed, lower-cased ids of levels one to ten in
    level order, so id case never matters downstream.
    """
    ids = F.array(*[F.lower(F.trim(F.col(f"categ_{lv}_id"))) for lv in LEVELS])
    cp = catalog_products_df.withColumn(
        "category_ids", F.array_distinct(F.filter(ids, lambda x: x.isNotNull())))
    pref = preferred.select("entity", "sku", "warehouse_id", "store_id", "supplier_id",
                            F.col("is_dmart").alias("supplier_is_dmart"))
    return cp.join(pref, ["entity", "sku"], "left")
