"""Landing of raw source exports into month-partitioned tables.

Each landing step checks the export against the columns the jobs rely on, drops exact
repeats (exports deliver some rows twice), and stamps the partition column. Writers replace
only the partitions a run produces, so reruns, restarts and backfills are idempotent.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import first_of_month, month_start, next_month
from .storage import write_month_partitions
from .tables import check_columns

QUARANTINE_REASON = "quarantine_reason"


def _first_failure(checks: list[tuple[Column, str]]) -> Column:
    """The reason of the first failed check, NULL when every check passes."""
    out = F.lit(None).cast("string")
    for failed, reason in reversed(checks):
        out = F.when(failed, F.lit(reason)).otherwise(out)
    return out


def purchase_order_checks() -> list[tuple[Column, str]]:
    """Conditions that make a purchase order row unusable, with their reasons."""
    return [
        (F.col("order_id").isNull(), "missing order_id"),
        (F.col("supplier_id").isNull(), "missing supplier_id"),
        (F.col("warehouse_id").isNull(), "missing warehouse_id"),
        (F.col("created_at").isNull(), "missing created_at"),
        (F.trim(F.col("status")).isNull(), "missing status"),
    ]


def land_purchase_orders(purchase_orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Splits distinct purchase order rows into usable rows, stamped with ``created_month``,
    and quarantined rows carrying the reason they were refused.

    Exact repeats of a whole row count once; rows sharing an order id with different content
    are all kept. Nested lines, receipts and returns pass through unchanged.
    """
    check_columns(purchase_orders, "purchase_orders")
    reason = _first_failure(purchase_order_checks())
    tagged = purchase_orders.distinct().withColumn(QUARANTINE_REASON, reason)
    usable = (tagged.filter(F.col(QUARANTINE_REASON).isNull()).drop(QUARANTINE_REASON)
              .withColumn("created_month", month_start("created_at")))
    quarantine = tagged.filter(F.col(QUARANTINE_REASON).isNotNull())
    return usable, quarantine


def write_landed_purchase_orders(purchase_orders: DataFrame, path: str,
                                 quarantine_path: str) -> None:
    """Writes usable rows partitioned by ``created_month`` and refused rows beside them.

    Both tables are replaced as a whole, so a rerun over the same export never appends.
    """
    usable, quarantine = land_purchase_orders(purchase_orders)
    usable.write.mode("overwrite").partitionBy("created_month").parquet(path)
    quarantine.write.mode("overwrite").parquet(quarantine_path)


def refresh_window(as_of: dt.date, look_back_days: int) -> tuple[dt.date, dt.date]:
    """From the first day of the month of ``as_of - look_back_days`` to ``as_of``."""
    return first_of_month(as_of - dt.timedelta(days=look_back_days)), as_of


def partition_month(date_col: str, as_of: dt.date) -> Column:
    """Last day of the date's month, or ``as_of`` itself for rows of ``as_of``'s month."""
    d = F.col(date_col)
    return F.when(month_start(d) == F.lit(first_of_month(as_of)), F.lit(as_of)) \
        .otherwise(F.last_day(d))


def land_customer_orders(customer_orders: DataFrame, as_of: dt.date,
                         look_back_days: int) -> DataFrame:
    """Distinct customer orders of the refresh window with their ``partition_month``.

    The window is a literal date range, so it reaches the Parquet scan as a pushed filter.
    """
    check_columns(customer_orders, "customer_orders")
    first, last = refresh_window(as_of, look_back_days)
    window = customer_orders.filter(
        (F.col("order_date") >= F.lit(first)) & (F.col("order_date") <= F.lit(last)))
    return window.distinct().withColumn("partition_month", partition_month("order_date", as_of))


def write_customer_order_refresh(customer_orders: DataFrame, path: str, as_of: dt.date,
                                 look_back_days: int) -> None:
    """Replaces the window's ``partition_month`` partitions at ``path``, also where a month has
    no orders any more; earlier months keep their content and a restart rewrites the same.

    The open month is stored under ``as_of``, so partitions that earlier runs wrote for it
    under another day are replaced by empty ones.
    """
    spark = customer_orders.sparkSession
    landed = land_customer_orders(customer_orders, as_of, look_back_days)
    first, last = refresh_window(as_of, look_back_days)

    def replace(label: dt.date, rows: DataFrame) -> None:
        rows.drop("partition_month").write.mode("overwrite").parquet(f"{path}/partition_month={label}")

    labels, month = [], first
    while month <= last:
        end = next_month(month)
        labels.append(as_of if end > as_of else end - dt.timedelta(days=1))
        replace(labels[-1], landed.where((F.col("order_date") >= F.lit(month)) & (F.col("order_date") < F.lit(end))))
        month = end
    stored = (spark.read.schema(landed.schema).parquet(path).select("partition_month")
              .where((F.col("partition_month") >= F.lit(first)) & (F.col("partition_month") < F.lit(month))
                     & ~F.col("partition_month").isin(labels)).distinct())
    for row in stored.collect():
        replace(row.partition_month, landed.limit(0))


def land_stock_movements(stock_movements: DataFrame) -> DataFrame:
    """One row per movement of each distinct daily stock row, stamped with ``stock_month``.

    Rows with an empty or null movement list produce nothing; equal movements inside one
    row are all kept.
    """
    check_columns(stock_movements, "stock_movements")
    return (stock_movements.distinct()
            .select("entity", "country_code", "warehouse_id", "sku", "stock_date",
                    F.explode("movements").alias("m"))
            .select("entity", "country_code", "warehouse_id", "sku", "stock_date",
                    F.col("m.reason").alias("reason"), F.col("m.quantity").alias("quantity"),
                    F.col("m.average_cost").alias("average_cost"),
                    month_start("stock_date").alias("stock_month")))


def write_landed_stock_movements(stock_movements: DataFrame, path: str) -> None:
    """Writes flattened movements partitioned by ``stock_month``, replacing those months."""
    write_month_partitions(land_stock_movements(stock_movements), path, column="stock_month")


def entity_view(df: DataFrame, columns, allowed, entity_col: str = "entity") -> DataFrame:
    """Rows of ``df`` whose entity is one of ``allowed`` (exact after trimming), restricted to
    ``columns``. A NULL entity never matches. The allowed list is configuration, so it is an
    ``IN`` list rather than a join."""
    values = sorted({a.strip() for a in allowed})
    return df.filter(F.trim(F.col(entity_col)).isin(values)).select(*columns)
