"""Scans of the raw source tables (one Parquet dataset per table).

Each table has a declared set of required columns that is checked on entry, so a job fails
early with a clear message instead of deep inside a plan. Reads are lazy: Catalyst prunes
columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Columns each job relies on, per source table.
REQUIRED_COLUMNS = {
    "transfers": ("entity", "country_code", "source_warehouse_id", "destination_warehouse_id", "products",
                  "status_history", "rate_eur", "rate_local"),
    "competitor_prices": ("entity", "sku", "week", "median_index", "sales_eur"),
    "warehouses": ("entity", "country_code", "warehouse_id", "name", "is_dmart",
                   "is_distribution_center", "vendors"),
    "accounts": ("account_id", "parent_account_id", "entity", "country_code", "global_supplier_id",
                 "sup_id", "name", "finance_id", "owner_id", "payment_term", "modified_at"),
    "contracts": ("contract_id", "entity", "country_code", "global_supplier_id", "account_id",
                  "status", "term_type", "start_date", "end_date", "effective_end_date",
                  "activated_at", "modified_at"),
    "contract_terms": ("term_id", "contract_id", "entity", "global_supplier_id", "name", "term_type",
                       "value", "value_type", "applicability", "frequency", "start_date",
                       "end_date", "brand_id", "brand_name", "scope_ids", "scope_name",
                       "currency", "waive_condition", "waive_value"),
    "term_tiers": ("term_id", "entity", "global_supplier_id", "tier_number", "threshold",
                   "threshold_type", "rebate", "rebate_type", "calculated_against"),
    "catalog": ("entity", "country_code", "sku", "pim_product_id", "product_name", "brand_id",
                "brand_name", "brand_owner_name", "master_product_id", "chain_id",
                "master_created_at", "chain_created_at", "barcodes", "master_categories",
                "vendor_products"),
    "product_suppliers": ("entity", "country_code", "sku", "suppliers"),
    "excise_rates": ("country_code", "sku", "tax", "type", "start_date", "end_date"),
    "purchase_orders": ("entity", "country_code", "order_id", "po_id", "parent_order_id", "status",
                        "supplier_id", "warehouse_id", "created_at", "fulfilled_at",
                        "updated_at", "lines"),
    "stock_movements": ("entity", "country_code", "warehouse_id", "sku", "stock_date",
                        "movements"),
    "customer_orders": ("entity", "country_code", "order_id", "order_date", "customer_id",
                        "warehouse_id", "status", "is_dmart", "is_successful", "is_cancelled",
                        "order_eur", "items", "ingested_at"),
    "supplier_performance": ("entity", "country_code", "sku", "warehouse_id", "supplier_id",
                             "po_id", "created_by", "create_date", "on_time", "status",
                             "cancel_reason", "received_qty", "demanded_qty"),
}


class SchemaMismatch(ValueError):
    """A source table lacks columns a job needs."""


def check_columns(df: DataFrame, name: str, required=None) -> DataFrame:
    """Raise :class:`SchemaMismatch` when ``df`` lacks any required column of table ``name``."""
    required = REQUIRED_COLUMNS.get(name, ()) if required is None else required
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise SchemaMismatch(f"table {name!r} lacks columns {missing}")
    return df


class Tables:
    """Lazy access to the source tables stored as ``<root>/<name>.parquet``.

    Each table is read once per instance, so one job shares a single scan node per table
    and Spark can reuse exchanges between branches of the same plan.
    """

    def __init__(self, spark: SparkSession, root: str, markets=None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.markets = markets
        self._cache: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def get(self, name: str) -> DataFrame:
        if name not in self._cache:
            df = check_columns(self.spark.read.parquet(self.path(name)), name)
            if self.markets is not None and "entity" in df.columns:
                df = scoped(df, "entity", self.markets)
            self._cache[name] = df
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.get(name)


def scoped(df: DataFrame, column: str, allowed) -> DataFrame:
    """Keep rows whose ``column`` is one of ``allowed`` (exact, trimmed codes)."""
    values = [a.strip() for a in allowed]
    return df.filter(F.col(column).isin(values))


def distinct_warehouses(warehouses: DataFrame) -> DataFrame:
    """One row per warehouse id; repeated rows of the warehouse list are copies."""
    return warehouses.dropDuplicates(["warehouse_id"])
