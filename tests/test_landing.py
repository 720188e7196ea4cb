import datetime as dt
import os

from pyspark.sql import functions as F

from shelfledger.operators.sales import approx_store_audience
from shelfledger.sources import landing as ld


def _tables(root, spark, name):
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def test_purchase_orders_quarantine_and_rerun(spark, data_root, scratch_dir):
    po = _tables(os.path.join(data_root, "sf0.001"), spark, "purchase_orders")
    # Made-up odd rows: a repeated row, a row without supplier, one without status and one
    # whose status is blank (usable: only a status that is null after trimming is refused).
    good = po.orderBy("order_id", "updated_at").limit(1).cache()
    no_supplier = good.withColumn("supplier_id", F.lit(None).cast("bigint"))
    no_status = good.withColumn("status", F.lit(None).cast("string"))
    blank_status = good.withColumn("status", F.lit("   "))
    raw = (po.unionByName(good).unionByName(no_supplier).unionByName(no_status)
           .unionByName(blank_status))
    usable, quarantine = ld.land_purchase_orders(raw)
    assert usable.count() == po.distinct().count() + 1
    reasons = {r.quarantine_reason for r in quarantine.collect()}
    assert reasons == {"missing supplier_id", "missing status"}
    out, bad = os.path.join(scratch_dir, "po"), os.path.join(scratch_dir, "po_bad")
    ld.write_landed_purchase_orders(raw, out, bad)
    ld.write_landed_purchase_orders(raw, out, bad)
    landed = spark.read.parquet(out)
    assert landed.count() == usable.count()
    assert "created_month" in landed.columns


def test_customer_order_refresh_replaces_window_months_only(spark, data_root, scratch_dir):
    co = _tables(os.path.join(data_root, "sf0.001"), spark, "customer_orders")
    path = os.path.join(scratch_dir, "co")
    ld.write_customer_order_refresh(co, path, dt.date(2025, 10, 15), 45)
    before = spark.read.parquet(path).groupBy("partition_month").count().collect()
    ld.write_customer_order_refresh(co, path, dt.date(2026, 1, 15), 45)
    ld.write_customer_order_refresh(co, path, dt.date(2026, 1, 15), 45)
    after = {r.partition_month: r["count"]
             for r in spark.read.parquet(path).groupBy("partition_month").count().collect()}
    for r in before:
        assert after[r.partition_month] == r["count"]
    window = ld.land_customer_orders(co, dt.date(2026, 1, 15), 45)
    expected = {r.partition_month: r["count"]
                for r in window.groupBy("partition_month").count().collect()}
    assert {m: after[m] for m in expected} == expected
    assert dt.date(2025, 12, 31) in expected
    assert window.filter(F.col("order_date") < F.lit(dt.date(2025, 12, 1))).count() == 0


def test_partition_month_of_open_month_is_as_of(spark):
    df = spark.createDataFrame([(dt.date(2026, 1, 3),), (dt.date(2025, 11, 30),),
                                (dt.date(2025, 12, 1),)], "order_date date")
    got = [r.p for r in df.select(ld.partition_month("order_date", dt.date(2026, 1, 15))
                                  .alias("p")).collect()]
    assert got == [dt.date(2026, 1, 15), dt.date(2025, 11, 30), dt.date(2025, 12, 31)]


def test_stock_movements_keep_quantities(spark, data_root):
    sm = _tables(os.path.join(data_root, "odd"), spark, "stock_movements")
    flat = ld.land_stock_movements(sm)
    got = {(r.warehouse_id, r.sku, r.stock_date): r.q
           for r in flat.groupBy("warehouse_id", "sku", "stock_date")
           .agg(F.sum("quantity").alias("q")).collect()}
    exploded = sm.distinct().select("warehouse_id", "sku", "stock_date",
                                    F.explode("movements").alias("m"))
    want = {(r.warehouse_id, r.sku, r.stock_date): r.q
            for r in exploded.groupBy("warehouse_id", "sku", "stock_date")
            .agg(F.sum("m.quantity").alias("q")).collect()}
    assert got == want


def test_entity_view_filters_and_projects(spark):
    df = spark.createDataFrame(
        [(" QK_AT", "x", 1.0), ("QK_DK", "y", 2.0), (None, "z", 3.0), ("QK_AT", "x", 1.0)],
        "entity string, order_id string, rebate double")
    out = ld.entity_view(df, ("entity", "rebate"), ["QK_AT "])
    assert out.columns == ["entity", "rebate"]
    assert sorted(r.rebate for r in out.collect()) == [1.0, 1.0]


def test_approx_audience_close_to_exact(spark, data_root):
    co = _tables(os.path.join(data_root, "sf0.01"), spark, "customer_orders")
    approx = approx_store_audience(co)
    exact = (co.distinct().filter("is_dmart and is_successful")
             .groupBy("entity", "warehouse_id", F.trunc("order_date", "month").alias("month"))
             .agg(F.countDistinct("customer_id").alias("c"), F.countDistinct("order_id").alias("o")))
    rows = approx.join(exact, ["entity", "warehouse_id", "month"]).collect()
    assert rows
    worst = max(max(abs(r.customers - r.c) / max(r.c, 1), abs(r.orders - r.o) / max(r.o, 1))
                for r in rows)
    assert worst <= 0.03


def test_stock_movements_written_by_month(spark, data_root, scratch_dir):
    sm = _tables(os.path.join(data_root, "sf0.001"), spark, "stock_movements")
    path = os.path.join(scratch_dir, "movements")
    ld.write_landed_stock_movements(sm, path)
    ld.write_landed_stock_movements(sm, path)
    landed = spark.read.parquet(path)
    assert landed.count() == ld.land_stock_movements(sm).count()
    months = {r.stock_month for r in landed.select("stock_month").distinct().collect()}
    assert months and all(m.day == 1 for m in months)


def test_refreshes_on_following_days_leave_each_order_once(spark, data_root, scratch_dir):
    orders = spark.read.parquet(os.path.join(data_root, "sf0.001", "customer_orders.parquet"))
    path = os.path.join(scratch_dir, "orders")
    for as_of in (dt.date(2025, 10, 20), dt.date(2025, 12, 10), dt.date(2025, 12, 11), dt.date(2026, 1, 2)):
        ld.write_customer_order_refresh(orders, path, as_of, 45)
    stored = spark.read.parquet(path)
    expected = orders.distinct().where("order_date >= '2025-09-01' and order_date <= '2026-01-02'")
    assert stored.count() == expected.count()
    assert stored.select("order_id", "order_date").exceptAll(expected.select("order_id", "order_date")).count() == 0
    # A month whose orders were withdrawn is emptied, the one before the window stays.
    ld.write_customer_order_refresh(orders.where("order_date < '2025-12-01'"), path, dt.date(2026, 1, 2), 32)
    left = spark.read.parquet(path)
    assert left.where("order_date >= '2025-12-01'").count() == 0
    assert left.count() == expected.where("order_date < '2025-12-01'").count()
