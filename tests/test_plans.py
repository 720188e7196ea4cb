"""Physical plans of the main queries: no Cartesian products, no Python functions on
columns, no single-partition exchanges, and date filters pushed into the Parquet scans."""

import os

import pytest

from shelfledger.plans import landing, rebates, scorecard

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
             "ArrowEvalPython", "SinglePartition")

QUERIES = [
    rebates.purchase_ledger, rebates.monthly_sku_amounts, rebates.term_line_matches,
    rebates.standard_rebates, rebates.supplier_rebates, rebates.progressive_rebates,
    scorecard.product_master, scorecard.sales_kpis, scorecard.efficiency_kpis,
    scorecard.approx_distinct_customers, landing.land_customer_orders,
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_plan_has_no_global_or_python_steps(spark, small_tables, query):
    plan = _plan(query(spark, small_tables))
    for word in FORBIDDEN:
        assert word not in plan, word


def test_month_filters_reach_the_scan(spark, small_tables):
    # Tables kept by earlier tests would stand in for the scans.
    spark.catalog.clearCache()
    plan = _plan(landing.land_customer_orders(spark, small_tables))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert any("PushedFilters" in s and "order_date" in s for s in scans)
    plan = _plan(rebates.stock_returns(spark, small_tables))
    scans = [line for line in plan.splitlines()
             if "FileScan parquet" in line and "stock_movements" in line]
    assert scans and all("(stock_date#" in s.split("DataFilters:")[1].split("Format:")[0]
                         for s in scans)
