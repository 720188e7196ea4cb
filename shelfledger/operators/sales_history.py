"""Sales figures that are kept month by month, and sales credited to the supplier of their time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import month_label, quarter_label
from .sales import sales_lines


def orders_seen(customer_orders: DataFrame, seen_before: dict[dt.date, dt.date]) -> DataFrame:
    """Orders of the given months that arrived before midnight (UTC) of the month's date."""
    midnight = lambda day: F.lit(dt.datetime.combine(day, dt.time(), dt.timezone.utc))
    limits = F.create_map(*[x for month, day in seen_before.items() for x in (F.lit(month), midnight(day))])
    last = F.last_day(F.lit(max(seen_before)))
    return customer_orders.where(F.col("order_date").between(F.lit(min(seen_before)), last)
                                 & (F.col("ingested_at") < limits[F.trunc("order_date", "month")]))


def order_sales(customer_orders: DataFrame) -> DataFrame:
    """Net sales of each successful store order, the state from which figures of any period are counted."""
    return (sales_lines(customer_orders)
            .groupBy("entity", "warehouse_id", F.trunc("order_date", "month").alias("month"), "order_id", "customer_id")
            .agg(F.sum("net_sold_eur").alias("sales_eur")))


def warehouse_sales(orders: DataFrame) -> DataFrame:
    """Distinct customers, distinct orders and sales per warehouse, for each month and quarter."""
    place = ["entity", "warehouse_id"]
    quarter = F.trunc("month", "quarter").alias("quarter")

    def figures(granularity, label):
        return (orders.groupBy(*place, quarter, F.lit(granularity).alias("time_granularity"), label("month").alias("time_period"))
                .agg(F.countDistinct("customer_id").alias("customers"), F.countDistinct("order_id").alias("orders"),
                     F.sum("sales_eur").alias("sales_eur")))
    return (figures("Monthly", month_label).unionByName(figures("Quarterly", quarter_label))
            .select(*place, "time_granularity", "time_period", "customers", "orders", "sales_eur", "quarter"))


def credited_sales(sales: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Monthly sales per supplier, each sales line credited to the one who had last delivered the SKU.

    That is the supplier of the latest delivery to the line's own warehouse up to its day, else to any
    warehouse of the entity, else null. Of equally late deliveries the larger supplier id counts.
    Both tables shrink to one row per warehouse, SKU and day before they meet, so no window holds
    single sales.
    """
    key = ["entity", "warehouse_id", "sku"]
    sold = sales.groupBy(*key, F.col("order_date").alias("day")).agg(
        F.count("*").alias("lines"), F.sum("quantity_sold").alias("quantity_sold"), F.sum("net_sold_eur").alias("net_sold_eur"))
    delivered = (deliveries.where("delivered_at is not null and supplier_id is not null and sku is not null")
                 .groupBy(*key, F.to_date("delivered_at").alias("day"))
                 .agg(F.max(F.struct("delivered_at", "supplier_id")).alias("delivery")))
    # Windows ordered by day include all rows of the day itself.
    latest = lambda *group: F.max("delivery").over(Window.partitionBy(*group).orderBy("day"))["supplier_id"]
    credited = (sold.unionByName(delivered, allowMissingColumns=True)
                .withColumn("supplier_id", F.coalesce(latest(*key), latest("entity", "sku"))).where("lines is not null"))
    total = lambda column, kind: F.coalesce(F.sum(column), F.lit(0)).cast(kind).alias(column)
    return (credited.groupBy("entity", F.trunc("day", "month").alias("month"), "supplier_id")
            .agg(F.sum("lines").alias("lines"), F.countDistinct("sku").alias("skus"), total("quantity_sold", "bigint"),
                 total("net_sold_eur", "double").alias("net_sales_eur")))
