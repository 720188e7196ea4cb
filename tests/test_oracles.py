"""Queries compared with independent DuckDB SQL over the same Parquet tables."""

import datetime as dt
import decimal
import os

import duckdb
import pytest

from shelfledger.plans import landing, rebates, scorecard

CASES = [
    ("contracts_in_force", rebates.contracts_in_force, rebates.CONTRACTS_IN_FORCE_SQL),
    ("valid_term_versions", rebates.valid_term_versions, rebates.VALID_TERM_VERSIONS_SQL),
    ("contract_term_tiers", rebates.contract_term_tiers, rebates.CONTRACT_TERM_TIERS_SQL),
    ("settlement_periods", rebates.settlement_periods, rebates.SETTLEMENT_PERIODS_SQL),
    ("land_purchase_orders", landing.land_purchase_orders, landing.LANDED_PURCHASE_ORDERS_SQL),
    ("term_clusters", rebates.term_clusters, rebates.TERM_CLUSTERS_SQL),
    ("excise_lookup", rebates.excise_lookup, rebates.EXCISE_VERSIONS_SQL),
    ("launch_markers", rebates.launch_markers, rebates.LAUNCH_MARKERS_SQL),
    ("catalog_products", rebates.catalog_products, rebates.CATALOG_PRODUCTS_SQL),
    ("preferred_suppliers", rebates.preferred_suppliers, rebates.PREFERRED_SUPPLIERS_SQL),
    ("purchase_lines", rebates.purchase_lines, rebates.PURCHASE_LINES_SQL),
    ("excise_adjusted_costs", rebates.excise_adjusted_costs,
     rebates.EXCISE_ADJUSTED_COSTS_SQL),
    ("order_lineage", rebates.order_lineage, rebates.ORDER_LINEAGE_SQL),
    ("order_returns", rebates.order_returns, rebates.ORDER_RETURNS_SQL),
    ("stock_returns", rebates.stock_returns, rebates.STOCK_RETURNS_SQL),
    ("monthly_sku_amounts", rebates.monthly_sku_amounts, rebates.MONTHLY_SKU_AMOUNTS_SQL),
    ("supplier_roots", scorecard.supplier_roots, scorecard.SUPPLIER_ROOTS_SQL),
    ("supplier_hierarchy", scorecard.supplier_hierarchy, scorecard.SUPPLIER_HIERARCHY_SQL),
    ("supplier_attribution", scorecard.supplier_attribution,
     scorecard.SUPPLIER_ATTRIBUTION_SQL),
    ("sales_facts", scorecard.sales_facts, scorecard.SALES_FACTS_SQL),
    ("catalog_taxonomy", scorecard.catalog_taxonomy, scorecard.CATALOG_TAXONOMY_SQL),
    ("brand_owners", scorecard.brand_owners, scorecard.BRAND_OWNERS_SQL),
    ("dc_sourcing", scorecard.dc_sourcing, scorecard.DC_SOURCING_SQL),
    ("direct_sourcing", scorecard.direct_sourcing, scorecard.DIRECT_SOURCING_SQL),
    ("fallback_sourcing", scorecard.fallback_sourcing, scorecard.FALLBACK_SOURCING_SQL),
    ("supplier_payment_days", scorecard.supplier_payment_days,
     scorecard.SUPPLIER_PAYMENT_DAYS_SQL),
    ("land_stock_movements", landing.land_stock_movements, landing.LANDED_STOCK_MOVEMENTS_SQL),
    ("land_customer_orders", landing.land_customer_orders, landing.CUSTOMER_ORDER_REFRESH_SQL),
]
TABLES = ("contracts", "contract_terms", "excise_rates", "stock_movements", "customer_orders",
          "purchase_orders", "accounts", "catalog", "product_suppliers", "warehouses",
          "term_tiers")


def _norm(v):
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x) for x in row)


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, data_root, folder, name, query, sql):
    root = os.path.join(data_root, folder)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    want = con.execute(sql).fetchall()
    got = query(spark, root).collect()
    assert _rows(got) == _rows(want)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_sales_lines_match_duckdb(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    con = duckdb.connect()
    con.execute("CREATE VIEW customer_orders AS SELECT * FROM "
                f"read_parquet('{root}/customer_orders.parquet')")
    want = _rows(con.execute(scorecard.SALES_LINES_SQL).fetchall())
    got = _rows(scorecard.sales_lines(spark, root).collect())
    assert len(got) == len(want)
    rounded = {9, 10}
    for g, w in zip(got, want):
        assert [v for i, v in enumerate(g) if i not in rounded] == \
            [v for i, v in enumerate(w) if i not in rounded]
        for i in rounded:
            assert (g[i] is None) == (w[i] is None)
            if g[i] is not None:
                assert abs(g[i] - w[i]) <= 0.0100001
