import datetime as dt

from shelfledger.operators import sourcing as so


def test_waterfall_priority(spark):
    t1, t2 = dt.datetime(2025, 5, 1), dt.datetime(2025, 6, 1)
    backfilled = spark.createDataFrame([
        ("E", "w1", "s1", "c1"), ("E", "w2", "s1", "c2"), ("E", "w3", "s2", None),
        ("E", "w4", "s3", "c4"), ("E", "w5", "s1", None),
    ], "entity string, warehouse_id string, sku string, supplier_id string")
    direct = spark.createDataFrame(
        [("E", "w1", "s1", 11, t2), ("E", "w1", "s1", 10, t1)],
        "entity string, warehouse_id string, sku string, supplier_id bigint, "
        "last_order_at timestamp")
    transfer = spark.createDataFrame(
        [("E", "w2", "s1", 21)],
        "entity string, warehouse_id string, sku string, supplier_id bigint")
    dc = spark.createDataFrame(
        [("E", "dc", "s1", 31, t2), ("E", "dc", "s1", 30, t1)],
        "entity string, warehouse_id string, sku string, supplier_id bigint, "
        "last_order_at timestamp")
    fallback = spark.createDataFrame([("E", "s2", 41)],
                                     "entity string, sku string, supplier_id bigint")
    got = {(r.warehouse_id, r.sku): (r.supplier_id, r.mapping_type) for r in
           so.sourcing_waterfall(backfilled, dc, direct, transfer, fallback).collect()}
    assert got == {
        ("w1", "s1"): ("11", "direct_delivery"),
        ("w2", "s1"): ("21", "store_to_store"),
        ("w3", "s2"): ("41", "missing_supplier"),
        ("w4", "s3"): ("c4", "qc_catalog"),
        ("w5", "s1"): ("31", "distr_center"),
    }


def test_brand_key_drops_spaces_and_punctuation(spark):
    # Brand names below are made up for the test.
    df = spark.createDataFrame([(" Acme\\Foods (EU)-x_y&z/w[1].2,3+4 ",), ("UNBRANDED",), (None,),
                                ("   ",)], "brand_name string")
    rows = df.select(so.clean_brand("brand_name").alias("b")).select(
        "b", so.brand_key("b").alias("k")).collect()
    assert [(r.b, r.k) for r in rows] == [
        (" acme\\foods (eu)-x_y&z/w[1].2,3+4 ", "acmefoodseuxyzw1234"),
        ("_unknown_", "unknown"), ("_unknown_", "unknown"), ("_unknown_", "unknown")]


def test_product_master_fills_categories_from_other_warehouses(spark):
    waterfall = spark.createDataFrame(
        [("E", w, s, "7", "qc_catalog") for w, s in (("w1", "a"), ("w2", "a"), ("w3", "a"), ("w1", "b"))],
        "entity string, warehouse_id string, sku string, supplier_id string, mapping_type string")
    taxonomy = spark.createDataFrame(
        [("E", "w1", "a", "_unknown_", "_unknown_", None, None), ("E", "w2", "a", "food", "dairy", "milk", None),
         ("E", "w3", "a", "food", "drinks", "shakes", "cold")],
        "entity string, warehouse_id string, sku string, level_zero string, level_one string, "
        "level_two string, level_three string")
    owners = spark.createDataFrame([("E", "a", "acme", "acme group")],
                                   "entity string, sku string, brand string, brand_owner string")
    # Two accounts of one supplier: the choice of the root does not depend on row order.
    hierarchy = spark.createDataFrame([("E", 7, 9, False), ("E", 7, 8, True)],
                                      "entity string, sup_id bigint, root_sup_id bigint, is_parent boolean")
    got = {(r.warehouse_id, r.sku): (r.principal_id, r.brand, r.level_one, r.level_two, r.level_three, r.supplier_type)
           for r in so.product_master(waterfall, taxonomy, owners, hierarchy).collect()}
    no = "_unknown_"
    assert got == {("w1", "a"): ("8", "acme", "dairy", "milk", no, "Parent"),
                   ("w2", "a"): ("8", "acme", "dairy", "milk", no, "Parent"),
                   ("w3", "a"): ("8", "acme", "drinks", "shakes", "cold", "Parent"),
                   ("w1", "b"): ("8", no, no, no, no, "Parent")}
