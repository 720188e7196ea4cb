"""Sourcing over time and through distribution centres."""

import datetime as dt

from shelfledger.config import DEFAULT
from shelfledger.operators import sales_history as sh
from shelfledger.operators import sourcing as so


def at(day, month=12):
    return dt.datetime(2025, month, day, 8)


def test_a_returning_supplier_gets_a_new_period(spark):
    rows = [("o1", 1, at(1)), ("o2", 1, at(2)), ("o2", 1, at(2)), ("o3", 2, at(3)), ("o4", 1, at(4)),
            # two receipts of one order, and two suppliers at the same time
            ("o4", 1, at(5)), ("o6", 2, at(6)), ("o5", 1, at(6)), ("open", 3, None), ("lost", None, at(9))]
    lines = spark.createDataFrame([("E", "w", "a", s, t, o) for o, s, t in rows] + [("E", "w", "b", 9, at(1), "x")],
                                  "entity string, warehouse_id string, sku string, supplier_id bigint, "
                                  "delivered_at timestamp_ntz, order_id string")
    got = [tuple(r)[2:] for r in so.sourcing_history(lines.repartition(3)).orderBy("sku", "from_at", "supplier_id").collect()]
    assert got == [("a", 1, at(1), at(2), 2, False), ("a", 2, at(3), at(3), 1, False), ("a", 1, at(4), at(6), 2, False),
                   ("a", 2, at(6), at(6), 1, True), ("b", 9, at(1), at(1), 1, True)]


TRANSFER = ("transfer_id string, entity string, source_warehouse_id string, destination_warehouse_id string, "
            "products array<struct<sku: string, quantity: bigint>>, status_history array<struct<status: string, modified_at: timestamp>>")


def test_suppliers_pass_through_centres_and_stores(spark):
    def moved(number, source, target, skus, *history):
        return str(number), "E", source, target, [(s, 1) for s in skus], list(history)
    done = lambda *when: ("COMPLETED", at(*when))
    transfers = spark.createDataFrame([
        moved(1, "dc", "s1", ["a", None, "new"], done(3), ("CANCELLED", at(9))), moved(1, "dc", "s1", ["a", None, "new"], done(3)),
        moved(2, "dc", "s1", ["a"], ("completed", at(8)), ("COMPLETED", None)), moved(3, "dc", "s1", ["a"], ("COMPLETED", dt.datetime(2026, 1, 2))),
        moved(4, "s1", "s2", ["a", "b"], done(5)), moved(5, "s3", "s2", ["a"], done(4)), moved(6, "s3", "s2", ["b"], done(5)),
        moved(7, "s1", "s4", ["c"], done(6)), moved(8, "s2", "s4", ["c"], done(5))], TRANSFER)
    centres = spark.createDataFrame([("E", "dc"), ("E", "dc2")], "entity string, dc_warehouse_id string")
    order = "entity string, warehouse_id string, sku string, supplier_id bigint, last_order_at timestamp_ntz"
    dc = spark.createDataFrame([("E", "dc", "a", 1, at(1)), ("E", "dc2", "a", 3, at(2)), ("E", "dc", "unsent", 1, at(1)),
                                ("E", "dc3", "a", 2, at(2))], order)
    direct = spark.createDataFrame([("E", "s1", "a", 8, at(9)), ("E", "s1", "b", 6, at(7)), ("E", "s1", "b", 5, at(7)),
                                    ("E", "s2", "c", 4, at(7))], order)
    completed = so.completed_transfers(transfers, DEFAULT)
    centralized = so.centralized_sourcing(completed, centres, dc)
    assert [tuple(r) for r in centralized.collect()] == [("E", "s1", "a", 2, at(2), at(3))]
    got = {(r.warehouse_id, r.sku): (r.supplier_id, r.source_warehouse_id, r.transferred_at, r.last_order_at)
           for r in so.transfer_sourcing(completed, centres, centralized, direct).collect()}
    assert got == {("s2", "a"): (2, "s1", at(5), at(2)), ("s2", "b"): (5, "s1", at(5), at(7)), ("s4", "c"): (None, "s1", at(6), None)}


def test_attributes_are_filled_from_other_warehouses(spark):
    no = "_unknown_"
    taxonomy = spark.createDataFrame(
        [("E", "w1", "a", "Fresh", "Dairy", no, no), ("E", "w2", "a", no, no, "Milk", no), ("F", "w3", "a", no, no, "Cheese", no),
         ("E", "w1", "b", no, no, no, no)],
        "entity string, warehouse_id string, sku string, level_zero string, level_one string, level_two string, level_three string")
    owners = spark.createDataFrame([("E", "a", no, "Acme"), ("F", "a", "zed", no), ("E", "b", no, no)],
                                   "entity string, sku string, brand string, brand_owner string")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in so.sku_attributes(taxonomy, owners).collect()}
    alike = ("zed", "Acme", "Fresh", "Dairy", "Milk", no)
    assert got == {("E", "w1", "a"): alike, ("E", "w2", "a"): alike, ("F", "w3", "a"): alike, ("E", "w1", "b"): (no,) * 6}


def test_sales_are_credited_to_the_supplier_of_their_time(spark):
    delivered = [("E", "w", "a", 1, at(3)), ("E", "w", "a", 2, at(10)), ("E", "w", "a", 1, at(10)), ("E", "w2", "a", 7, at(1)),
                 ("E", "w2", "b", 5, at(2)), ("F", "w", "c", 6, at(1)), ("E", "w", "b", None, at(1)), ("E", "w", None, 9, at(1))]
    deliveries = spark.createDataFrame(delivered * 2, "entity string, warehouse_id string, sku string, supplier_id bigint, delivered_at timestamp_ntz")
    sold = [("w", "a", 2, 1, 1.0),      # only another warehouse has had it: 7
            ("w", "a", 3, 1, 2.0), ("w", "a", 9, None, 4.0), ("w", "a", 9, 1, 8.0),      # 1
            ("w", "a", 10, 2, None), ("w", "b", 9, 1, 16.0),                # 2 of two on one day; 5 from the other warehouse
            ("w", "b", 1, 1, 32.0), ("w", None, 9, 1, 64.0), ("w", "c", 9, 1, 128.0)]   # nobody yet
    sales = spark.createDataFrame([("E", w, s, at(day).date(), n, x) for w, s, day, n, x in sold],
                                  "entity string, warehouse_id string, sku string, order_date date, quantity_sold bigint, net_sold_eur double")
    got = {r.supplier_id: tuple(r)[3:] for r in sh.credited_sales(sales, deliveries).collect()}
    assert got == {7: (1, 1, 1, 1.0), 1: (3, 1, 2, 14.0), 2: (1, 1, 2, 0.0), 5: (1, 1, 1, 16.0), None: (3, 2, 3, 224.0)}
