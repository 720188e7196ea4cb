import pytest

from shelfledger.sources.tables import SchemaMismatch, Tables, check_columns


def test_market_scope_filters_at_the_scan(spark, small_tables):
    scoped = Tables(spark, small_tables, markets=[" QK_AT"]).purchase_orders
    assert {r.entity for r in scoped.select("entity").distinct().collect()} == {"QK_AT"}
    plan = scoped._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(entity" in plan or "EqualTo(entity" in plan
    everything = Tables(spark, small_tables).purchase_orders
    assert everything.select("entity").distinct().count() > 1


def test_missing_columns_fail_early(spark):
    df = spark.createDataFrame([("x",)], "account_id string")
    with pytest.raises(SchemaMismatch):
        check_columns(df, "accounts")
