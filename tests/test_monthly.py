"""Tables that are replaced month by month."""

import datetime as dt
import random
from decimal import Decimal

from shelfledger.operators import kpis as kp
from shelfledger.plans import monthly
from shelfledger.sources.storage import replace_months


def rows_of(df):
    return sorted(map(str, df.collect()))


def test_replaced_months_lose_rows_that_are_gone(spark, scratch_dir):
    days = [dt.date(2025, m, 1) for m in (1, 2, 3)]
    table = lambda rows: spark.createDataFrame(rows, "month date, n int")
    replace_months(table([(d, 1) for d in days]), scratch_dir + "/t", days)
    replace_months(table([(days[0], 2), (days[2], 2)]), scratch_dir + "/t", days[:2])
    got = {r.month: r.n for r in spark.read.parquet(scratch_dir + "/t").collect()}
    assert got == {days[0]: 2, days[2]: 1}


def test_price_facts_are_distinct_and_have_every_supplier(spark):
    index = Decimal("10.0000")
    prices = spark.createDataFrame(
        [("E", "a", dt.date(2025, 9, 29), "Food", None, None, 1.5, index), ("E", "a", dt.date(2025, 9, 1), "Food", None, None, 1.5, index),
         ("E", "b", dt.date(2025, 10, 6), None, None, None, None, None)],
        "entity string, sku string, week date, l1 string, l2 string, l3 string, median_index double, sales_eur decimal(18,4)")
    owners = spark.createDataFrame([("E", "a", "acme", "Acme")], "entity string, sku string, brand string, brand_owner string")
    preferred = spark.createDataFrame([("E", "a", "7", "w1"), ("E", "a", "7", "w2"), ("E", "a", "8", "w2"), ("E", "b", None, "w1")],
                                      "entity string, sku string, supplier_id string, warehouse_id string")
    no, sep = "_unknown_", dt.date(2025, 9, 1)
    got = sorted((tuple(r) for r in kp.price_facts(prices.union(prices), owners, preferred).collect()), key=str)
    assert got == [("E", sep.replace(month=10), no, no, no, no, no, None, None, None),
                   ("E", sep, "Food", no, no, "acme", "Acme", "7", 1.5, index), ("E", sep, "Food", no, no, "acme", "Acme", "8", 1.5, index)]


def test_a_refresh_of_some_months_equals_the_whole_range(spark, small_tables, scratch_dir):
    whole = monthly.price_facts(spark, small_tables)
    assert whole.count() > 0
    monthly.price_facts(spark, small_tables, last=dt.date(2025, 9, 30), output=scratch_dir)
    table = monthly.price_facts(spark, small_tables, first=dt.date(2025, 9, 1), output=scratch_dir)
    assert rows_of(table) == rows_of(whole)


def test_attributes_table_is_clustered_and_replaced(spark, small_tables, scratch_dir):
    first = monthly.sku_attributes(spark, small_tables, output=scratch_dir)
    before = rows_of(first)
    assert rows_of(monthly.sku_attributes(spark, small_tables, output=scratch_dir)) == before
    unlike = spark.read.parquet(f"{scratch_dir}/sku_attributes").groupBy("sku").agg(
        *[kp.F.countDistinct(c).alias(c) for c in ("brand", "brand_owner", "level_one", "level_two", "level_three")])
    assert unlike.where("greatest(brand, brand_owner, level_one, level_two, level_three) > 1").count() == 0


def test_delivery_costs_count_in_full_for_each_supplier(spark, small_tables):
    table = monthly.delivery_cost_facts(spark, small_tables)
    assert table.count() > 0
    assert table.groupBy("entity", "country_code", "month", "sku", "supplier_id").count().where("count > 1").count() == 0
    assert table.groupBy("entity", "country_code", "month", "sku").agg(
        kp.F.countDistinct("quantity").alias("n")).where("n > 1").count() == 0


ORDER = ("entity string, warehouse_id string, order_id string, customer_id long, order_date date, ingested_at timestamp, is_dmart boolean, "
         "is_successful boolean, is_cancelled boolean, status string, items array<struct<sku: string, quantity_sold: long, "
         "quantity_ordered: long, quantity_delivered: long, eur: struct<{0}>, local: struct<{0}>>>").format(
             ", ".join(f"{c}: double" for c in ("paid", "paid_net", "unit_paid", "unit_discount", "cogs", "supplier_funded")))


def plain_figures(orders, runs, look_back):
    """Runs one after another: {(month): orders of the last run that recomputed it}, then counted."""
    state = {}
    for run in sorted(runs):
        month = (run - dt.timedelta(days=look_back)).replace(day=1)
        while month <= run:
            state[month] = {o for o in orders if o[3].replace(day=1) == month and o[4].date() < run}
            month = (month + dt.timedelta(days=32)).replace(day=1)
    out = {}
    for month, seen in state.items():
        for key in (month.isoformat(), f"Q{(month.month + 2) // 3}-{month.year}"):
            for o in seen:
                out.setdefault((o[0], key), set()).add(o)
    return {k: (len({o[2] for o in v} - {None}), len({o[1] for o in v}), float(sum(o[5] for o in v))) for k, v in out.items()}


def test_sales_figures_keep_what_the_last_run_of_a_month_saw(spark, scratch_dir):
    rng = random.Random(1)
    orders = []
    for n in range(400):
        day = dt.date(2025, 1, 1) + dt.timedelta(days=rng.randrange(200))
        arrived = dt.datetime.combine(day, dt.time(12)) + dt.timedelta(days=rng.choice((0, 0, 0, 20, 70)))
        orders.append((f"w{n % 2}", f"o{n}", rng.choice((None, *range(30))), day, arrived, rng.randint(1, 9)))
    money = lambda x: (float(x), float(x), float(x), 0.0, 0.0, 0.0)
    rows = [("E", w, o, c, day, at, True, True, False, "delivered", [("a", 1, 1, 1, money(x), money(x))]) for w, o, c, day, at, x in orders]
    spark.createDataFrame(rows + rows[:50], ORDER).withColumns(
        {c: kp.F.lit("x") for c in ("country_code", "order_eur")}).write.parquet(f"{scratch_dir}/customer_orders.parquet")
    runs = [dt.date(2025, m, 10) for m in range(1, 8)]
    expected = plain_figures(orders, runs, 45)
    figures = lambda table: {(r.warehouse_id, r.time_period): (r.customers, r.orders, r.sales_eur) for r in table.collect()}
    assert figures(monthly.sales_kpi_refresh(spark, scratch_dir, runs)) == expected
    # Run by run with restarts, and a run that comes once more.
    for due in (runs[:1], runs[:3], runs[2:3], runs[:4], runs):
        table = monthly.sales_kpi_refresh(spark, scratch_dir, due, output=f"{scratch_dir}/kept")
        assert figures(table) == plain_figures(orders, [r for r in runs if r <= due[-1]], 45)
    assert figures(table) == expected


def test_months_settled_together_equal_a_month_settled_alone(spark, small_tables, scratch_dir):
    nov, dec = dt.date(2025, 11, 1), dt.date(2025, 12, 1)
    both = monthly.supplier_settlement(spark, small_tables, nov, dec, output=scratch_dir)
    before = rows_of(both)
    assert before and rows_of(monthly.supplier_settlement(spark, small_tables, dec, dec, output=scratch_dir)) == before
