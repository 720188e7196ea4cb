import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from shelfledger.config import DEFAULT
from shelfledger.plans import jobs, scorecard
from shelfledger.sources import landing


def _rows(df):
    return sorted((tuple(r) for r in df.collect()),
                  key=lambda t: tuple((v is None, str(v)) for v in t))


def test_backfill_in_one_pass_equals_month_by_month(spark, small_tables):
    whole = jobs.sku_amounts_for_months(spark, small_tables, dt.date(2025, 9, 1),
                                        dt.date(2025, 12, 1))
    for m in (dt.date(2025, 9, 1), dt.date(2025, 12, 1)):
        alone = jobs.sku_amounts_for_months(spark, small_tables, m, m)
        assert _rows(whole.filter(F.col("month") == F.lit(m))) == _rows(alone)
    assert whole.select("month").distinct().count() >= 2


def test_backfill_resumes_and_leaves_other_months(spark, small_tables, scratch_dir):
    out = os.path.join(scratch_dir, "backfill")
    first = jobs.backfill_sku_amounts(spark, small_tables, out, dt.date(2025, 10, 1),
                                      dt.date(2025, 11, 1))
    assert first == [dt.date(2025, 10, 1), dt.date(2025, 11, 1)]
    table = os.path.join(out, "monthly_sku_amounts")
    before = _rows(spark.read.parquet(table).filter(F.col("month") == "2025-10-01"))
    # A later call over a wider range only writes the months not done yet.
    second = jobs.backfill_sku_amounts(spark, small_tables, out, dt.date(2025, 10, 1),
                                       dt.date(2025, 12, 1))
    assert second == [dt.date(2025, 12, 1)]
    assert jobs.backfill_sku_amounts(spark, small_tables, out, dt.date(2025, 10, 1),
                                     dt.date(2025, 12, 1)) == []
    landed = spark.read.parquet(table)
    assert _rows(landed.filter(F.col("month") == "2025-10-01")) == before
    expected = jobs.sku_amounts_for_months(spark, small_tables, dt.date(2025, 10, 1),
                                           dt.date(2025, 12, 1))
    cols = ["month", "country_code", "supplier_id", "sku", "net_amount", "gross_amount"]
    assert _rows(landed.select(*cols)) == _rows(expected.select(*cols))


def test_stopped_backfill_resumes_and_recomputes_when_asked(spark, scratch_dir, monkeypatch):
    months = [dt.date(2025, m, 1) for m in (10, 11, 12)]
    rows = [(m, "at", 1, "a") for m in months]
    made = lambda *_: spark.createDataFrame(rows, "month date, country_code string, supplier_id bigint, sku string")
    monkeypatch.setattr(jobs, "sku_amounts_for_months", made)
    write = jobs.replace_month

    def stop_in_november(df, path, month):
        if month == months[1]:
            raise OSError("stopped")
        write(df, path, month)

    monkeypatch.setattr(jobs, "replace_month", stop_in_november)
    run = lambda **options: jobs.backfill_sku_amounts(spark, "", scratch_dir, months[0], months[-1], **options)
    with pytest.raises(OSError):
        run()
    monkeypatch.setattr(jobs, "replace_month", write)
    assert run() == months[1:]
    stored = lambda: {r.month for r in spark.read.parquet(f"{scratch_dir}/monthly_sku_amounts").collect()}
    assert stored() == set(months)
    # The corrected sources have no purchases in October any more.
    del rows[0]
    assert run() == []
    assert run(recompute=True) == months
    assert stored() == set(months[1:])


def test_monthly_job_publishes_and_reruns_the_same(spark, small_tables, scratch_dir):
    out = os.path.join(scratch_dir, "published")
    first = _rows(jobs.monthly_standard_rebates(spark, small_tables, output=out))
    jobs.monthly_standard_rebates(spark, small_tables, output=out)
    published = spark.read.parquet(os.path.join(out, "supplier_rebates"))
    assert {r.month for r in published.select("month").distinct().collect()} == {
        dt.date(2025, 12, 1)}
    cols = ["month", "country_code", "supplier_id", "term_id", "rebate", "net_purchase",
            "gross_purchase"]
    assert _rows(published.select(*cols)) == first
    lines = spark.read.parquet(os.path.join(out, "line_rebates"))
    assert {r.settled_month for r in lines.select("settled_month").distinct().collect()} <= {
        dt.date(2025, 12, 1)}


def test_sales_facts_refresh_replaces_the_window_only(spark, small_tables, scratch_dir):
    old = spark.createDataFrame([("kept", dt.date(2025, 3, 1)), ("stale", dt.date(2025, 12, 1))],
                                "order_id string, month date")
    facts = jobs.refresh_sales_facts(spark, small_tables)
    for column in set(facts.columns) - set(old.columns):
        old = old.withColumn(column, F.lit(None).cast(facts.schema[column].dataType))
    for month in (dt.date(2025, 3, 1), dt.date(2025, 12, 1)):
        jobs.replace_month(old, f"{scratch_dir}/sales_facts", month)
    for _ in range(2):
        stored = jobs.refresh_sales_facts(spark, small_tables, output=scratch_dir)
        assert _rows(stored.where("month >= '2025-12-01'")) == _rows(facts) == _rows(
            scorecard.sales_facts(spark, small_tables))
        assert [r.order_id for r in stored.where("month < '2025-12-01'").collect()] == ["kept"]


def test_landed_orders_and_movements_replace_the_raw_exports(spark, small_tables, scratch_dir):
    orders = spark.read.parquet(f"{small_tables}/customer_orders.parquet")
    # Each refresh also stores months before the one that the facts need.
    landing.write_customer_order_refresh(orders, f"{scratch_dir}/customer_orders", DEFAULT.as_of, 100)
    landing.write_landed_stock_movements(spark.read.parquet(f"{small_tables}/stock_movements.parquet"),
                                         f"{scratch_dir}/stock_movements")
    plan, raw = scorecard.plan(spark, small_tables, landed=scratch_dir), scorecard.plan(spark, small_tables)
    read = plan.refreshed_orders.drop("partition_month")
    assert read.count() == raw.refreshed_orders.count() > 0
    assert not read.exceptAll(raw.refreshed_orders.select(read.columns)).head(1)
    assert "partition_month" in plan.refreshed_orders._jdf.queryExecution().toString().split("PartitionFilters:")[1].split("]")[0]
    assert _rows(plan.movements.select(raw.movements.columns)) == _rows(raw.movements)
    facts = jobs.refresh_sales_facts(spark, small_tables, landed=scratch_dir)
    assert _rows(facts) == _rows(scorecard.sales_facts(spark, small_tables))
