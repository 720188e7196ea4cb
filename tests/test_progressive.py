import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shelfledger.operators import progressive as pg

TOTALS = ("country_code string, principal_id string, term_id string, sum_m0 double, "
          "sum_m1 double, sum_m12 double, sum_q0 double, sum_q1 double, sum_q4 double, "
          "sum_ytd double, sum_lytd double")


def _run(spark, spend, frequency="Monthly", threshold_type="Absolute", base=None):
    totals = spark.createDataFrame(
        [("hu", "p1", "t1", spend, 0.0, base or 0.0, 0.0, 0.0, 0.0, spend, base or 0.0)],
        TOTALS)
    terms = spark.createDataFrame([("t1", frequency, "Progressive Rebate", "c1", "p1")],
                                  "term_id string, frequency string, name string, "
                                  "contract_id string, sup_id string")
    tiers = spark.createDataFrame([
        ("t1", 1.0, Decimal(1000), threshold_type, Decimal(1), "Percentage", None,
         "progressive"),
        ("t1", 2.0, Decimal(2000), threshold_type, Decimal(2), "Percentage", None,
         "progressive"),
        # an exact repeat of a tier row
        ("t1", 2.0, Decimal(2000), threshold_type, Decimal(2), "Percentage", None,
         "progressive"),
    ], "term_id string, tier_number double, threshold decimal(18,4), threshold_type string, "
       "rebate decimal(18,4), rebate_type string, calculated_against string, cluster string")
    out = pg.progressive_rebates(pg.tier_attainment(totals, terms, tiers)).collect()
    return {r.tier_number: (r.rn, r.valid_progressive_flag, r.calculated_progressive_rebate)
            for r in out}, len(out)


def test_best_tier_met_pays_on_whole_spend(spark):
    got, n = _run(spark, 2500.0)
    assert n == 2
    assert got[2.0] == (1, True, pytest.approx(50.0))
    assert got[1.0] == (2, False, 0.0)


def test_exact_hit_ranks_first_but_pays_nothing(spark):
    got, _ = _run(spark, 2000.0)
    assert got[2.0][:2] == (1, False) and got[2.0][2] == 0.0
    assert got[1.0][2] == 0.0


def test_growth_tiers_against_last_year(spark):
    # Thresholds here are growth percentages: 1000% and 2000% over last year's 100.
    got, _ = _run(spark, 2500.0, threshold_type="Percentage", base=100.0)
    assert got[2.0] == (1, True, pytest.approx(50.0))


def test_report_forecasts_a_quarter_from_its_first_months(spark):
    rebates = spark.createDataFrame(
        [("at", "p", "t", 1.0, 50.0, "Percentage", 2.0, "Percentage", 0.0, 0.0, "Quarterly", 0.0, False, 200.0, 100.0)],
        "country_code string, principal_id string, term_id string, tier_number double, threshold double, "
        "threshold_type string, rebate double, rebate_type string, period_spend double, base_spend double, "
        "frequency string, calculated_progressive_rebate double, valid_progressive_flag boolean, sum_qtd double, "
        "sum_lqtd double")
    got = {r.col_name: r.value_num for r in pg.progressive_report(rebates, dt.date(2025, 11, 1)).collect()}
    assert (got["Period Purchase"], got["Base Purchase"], got["Growth"]) == (200, 100, 1)
    # Two of three months are over: 300 expected where 150 * 1.5 are required.
    assert got["Forecast Purchase"] == pytest.approx(300)
    assert got["Pace Ratio"] == pytest.approx(300 / 225)


def test_period_totals_of_all_other_terms(spark):
    """A SKU outside the scope counts once, one without brand too; each month in its periods."""
    spend = spark.createDataFrame(
        [("at", "p", "p", sku, month, "E", amount) for sku, month, amount in (
            ("in", dt.date(2025, 11, 1), 1.0), ("out", dt.date(2025, 11, 1), 2.0), ("out", dt.date(2025, 10, 1), 4.0),
            ("none", dt.date(2024, 11, 1), 8.0), ("none", dt.date(2024, 9, 1), 16.0))],
        "country_code string, principal_id string, supplier_id string, sku string, month date, entity string, "
        "spend double")
    terms = spark.createDataFrame([("at", "p", "t", "All Other Master Products", "b1", None)],
                                  "country_code string, sup_id string, term_id string, applicability string, "
                                  "t_brand_id string, scope_ids string")
    attrs = spark.createDataFrame([("E", "in", "B1 ", "m1", "c", None), ("E", "out", "b2", "m2", "c", None),
                                   ("E", "none", None, None, None, None)],
                                  "entity string, sku string, brand_id string, master_product_id string, "
                                  "leaf_category_id string, master_created_at timestamp")
    r = pg.progressive_period_totals(spend, terms, attrs, dt.date(2025, 11, 1)).first()
    assert (r.sum_m0, r.sum_m1, r.sum_m12, r.sum_ytd, r.sum_lytd) == (2, 4, 8, 6, 24)
    assert (r.sum_q0, r.sum_qtd, r.sum_lqtd) == (0, 6, 8)


def test_period_bounds_of_a_quarter_end():
    b = pg.period_bounds(dt.date(2025, 12, 1))
    assert b["q0"] == (dt.date(2025, 10, 1), dt.date(2025, 12, 1))
    assert b["q1"] == (dt.date(2025, 7, 1), dt.date(2025, 10, 1))
    assert b["q4"] == (dt.date(2024, 10, 1), dt.date(2024, 12, 1))
    assert "q0" not in pg.period_bounds(dt.date(2025, 11, 1))


def test_totals_of_months_settled_together_equal_those_of_each_month(spark):
    months = [dt.date(2025, m, 1) for m in (1, 11, 12)]
    spend = spark.createDataFrame([("at", "E", "p", s, "a", dt.date(y, m, 1), float(y % 7 * m)) for s in ("p", "q") for y in (2023, 2024, 2025)
                                   for m in range(1, 13)],
                                  "country_code string, entity string, principal_id string, supplier_id string, sku string, month date, spend double")
    terms = spark.createDataFrame([("at", "p", t, "All Master Products", None, None, m) for t, in_force in (("t", months), ("u", months[1:2]))
                                   for m in in_force],
                                  "country_code string, sup_id string, term_id string, applicability string, t_brand_id string, "
                                  "scope_ids string, settled_month date")
    attrs = spark.createDataFrame([("E", "a", "b", "m", "c", None)], "entity string, sku string, brand_id string, master_product_id string, "
                                                                     "leaf_category_id string, master_created_at timestamp")
    for by in (pg.TERM, (*pg.TERM, "supplier_id")):
        together = pg.settled_period_totals(pg.monthly_term_spend(spend, terms, attrs), terms, months, by)
        got = {m: sorted(map(str, together.where(F.col("settled_month") == F.lit(m)).drop("settled_month").collect())) for m in months}
        single = lambda m: pg.progressive_period_totals(spend, terms.where(F.col("settled_month") == F.lit(m)), attrs, m, by)
        assert got == {m: sorted(map(str, single(m).collect())) for m in months} and got[months[1]]
