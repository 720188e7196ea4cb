import datetime as dt

from shelfledger.operators import sales as sa


def _attribution(spark):
    frame = lambda rows, schema: spark.createDataFrame(rows, schema)
    return sa.Attribution(
        frame([("E", "k1", "w1", "11", None), ("E", "k1", "w2", "12", None)],
              "entity string, sku string, warehouse_id string, supplier_id string, start_date date"),
        frame([("E", "k1", 13), ("E", "k2", 11)], "entity string, sku string, supplier_id bigint"),
        frame([("E", 11, 10)], "entity string, sup_id bigint, root_sup_id bigint"),
        frame([("E", "k1", "b", "o")], "entity string, sku string, brand string, brand_owner string"),
        frame([("E", "k1", "w1", "a", "b", "c"), ("E", "k1", "w3", "x", "y", None)],
              "entity string, sku string, warehouse_id string, level_one string, level_two string, level_three string"))


def test_facts_get_all_attributes_in_one_join(spark):
    facts = spark.createDataFrame([("E", "k1", w) for w in ("w1", "w2", "w3", None)] + [("E", "k2", "w1"), (None, "k1", "w1")],
                                  "entity string, sku string, warehouse_id string")
    out = _attribution(spark).attach(facts)
    assert out._jdf.queryExecution().optimizedPlan().toString().count("Join LeftOuter") == 1
    unknown = ("_unknown_",)
    assert {tuple(r)[:3]: tuple(r)[3:] for r in out.collect()} == {
        ("E", "k1", "w1"): ("11", "10", "b", "o", "a", "b", "c"),
        ("E", "k1", "w2"): ("12", "12", "b", "o", "a", "b", "c"),
        ("E", "k1", "w3"): ("13", "13", "b", "o", "x", "y", "c"),
        ("E", "k1", None): ("13", "13", "b", "o", "a", "b", "c"),
        ("E", "k2", "w1"): ("11", "10") + unknown * 5,
        (None, "k1", "w1"): unknown * 7}


def test_facts_keep_their_own_supplier(spark):
    facts = spark.createDataFrame([("E", "k1", "w1", 11), ("E", "k1", "w1", None)],
                                  "entity string, sku string, warehouse_id string, supplier_id bigint")
    got = _attribution(spark).attach(facts, own_supplier="supplier_id").select("supplier_id", "principal_id", "level_one")
    assert {tuple(r) for r in got.collect()} == {("11", "10", "a"), ("_unknown_", "_unknown_", "a")}


def test_repeated_orders_count_once_without_shuffling_unused_columns(spark):
    money = "struct<paid double, paid_net double, unit_paid double, unit_discount double, cogs double, supplier_funded double>"
    amounts = (12.0, 10.0, 12.0, 0.0, 5.0, None)
    order = lambda invoice: ("o1", "E", "w1", dt.date(2025, 1, 1), 1, "done", False, True, True, invoice,
                             [("k1", 1, 1, 1, amounts, amounts), None])
    orders = spark.createDataFrame(
        [order("i1"), order("i1"), order("i2")],
        "order_id string, entity string, warehouse_id string, order_date date, customer_id bigint, status string, "
        "is_cancelled boolean, is_dmart boolean, is_successful boolean, invoice_number string, items array<struct<sku string, "
        f"quantity_ordered bigint, quantity_sold bigint, quantity_delivered bigint, eur {money}, local {money}>>")
    lines = sa.sales_lines(orders)
    # Orders that differ only in a column that no line shows are two orders.
    assert sorted((r.sku or "", r.net_sold_eur) for r in lines.collect()) == [("", 0.0)] * 2 + [("k1", 10.0)] * 2
    compared = [row for row in lines._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Aggregate" in row]
    assert compared and not any("invoice_number" in row for row in compared)
