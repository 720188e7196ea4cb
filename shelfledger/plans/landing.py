"""Query functions of the landing jobs: usable rows of each raw export, as written to the
month-partitioned landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..config import DEFAULT, JobConfig
from ..sources import landing as ld
from ..sources.storage import run_store
from ..sources.tables import Tables


def land_purchase_orders(spark: SparkSession, root: str) -> DataFrame:
    """Distinct usable purchase order rows with their creation month."""
    store = run_store(spark, "landing")
    ld.write_landed_purchase_orders(Tables(spark, root).purchase_orders, store.path("purchase_orders"),
                                    store.path("quarantine"))
    return spark.read.parquet(store.path("purchase_orders")).select("order_id", "supplier_id", "warehouse_id", "status", "created_at",
                         "updated_at", "created_month")


def purchase_order_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Distinct purchase order rows refused by the landing checks, with the reason."""
    _, quarantine = ld.land_purchase_orders(Tables(spark, root).purchase_orders)
    return quarantine


def land_customer_orders(spark: SparkSession, root: str, cfg: JobConfig = DEFAULT) -> DataFrame:
    """Distinct customer orders of the refresh window before ``as_of``, written by partition
    month and read back."""
    path = run_store(spark, "landing").path("customer_orders")
    ld.write_customer_order_refresh(Tables(spark, root).customer_orders, path, cfg.as_of,
                                    cfg.look_back_days)
    return spark.read.parquet(path).select("order_id", "entity", "warehouse_id", "order_date", "status",
                     "partition_month")


def land_stock_movements(spark: SparkSession, root: str) -> DataFrame:
    """One row per stock movement of each distinct daily stock row, by stock month."""
    path = run_store(spark, "landing").path("stock_movements")
    ld.write_landed_stock_movements(Tables(spark, root).stock_movements, path)
    return spark.read.parquet(path)


# The landed stock movements as DuckDB SQL over the raw table (used to check the job).
LANDED_STOCK_MOVEMENTS_SQL = """
SELECT entity, country_code, warehouse_id, sku, stock_date,
       m.reason AS reason, m.quantity AS quantity, m.average_cost AS average_cost,
       CAST(date_trunc('month', stock_date) AS DATE) AS stock_month
FROM (SELECT entity, country_code, warehouse_id, sku, stock_date, unnest(movements) AS m
      FROM (SELECT DISTINCT * FROM stock_movements))
"""

# The customer order refresh window for as_of 2026-01-15 and a 45-day look-back.
CUSTOMER_ORDER_REFRESH_SQL = """
SELECT order_id, entity, warehouse_id, order_date, status,
       CASE WHEN CAST(date_trunc('month', order_date) AS DATE) = DATE '2026-01-01'
            THEN DATE '2026-01-15' ELSE last_day(order_date) END AS partition_month
FROM (SELECT DISTINCT * FROM customer_orders)
WHERE order_date BETWEEN DATE '2025-12-01' AND DATE '2026-01-15'
"""

# Distinct usable purchase order rows with their creation month, as DuckDB SQL over the raw
# export.
LANDED_PURCHASE_ORDERS_SQL = """
SELECT order_id, supplier_id, warehouse_id, status, created_at, updated_at,
       CAST(date_trunc('month', created_at) AS DATE) AS created_month
FROM (SELECT DISTINCT * FROM purchase_orders)
WHERE order_id IS NOT NULL AND supplier_id IS NOT NULL AND warehouse_id IS NOT NULL
  AND created_at IS NOT NULL AND trim(status) IS NOT NULL
"""
