"""Progressive (tiered) rebates: monthly spend per principal supplier, eight period totals,
growth rates, tier attainment, payout and the long-format tier report."""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import JobConfig
from ..functions.columns import next_month, norm, quarter_start

PERIODS = ("m0", "m1", "m12", "q0", "q1", "q4", "ytd", "lytd")


def configured_principals(cfg: JobConfig, spark: SparkSession) -> DataFrame:
    """The mapping from divisions to principals that the configuration names."""
    return spark.createDataFrame(list(cfg.principal_mapping), "country_code string, division_supplier_id bigint, "
                                                              "principal_supplier_id bigint")


def principal_monthly_spend(amounts: DataFrame, cfg: JobConfig, principals: DataFrame) -> DataFrame:
    """Net spend per SKU, supplier and month with divisions mapped to their principal.

    Spend includes VAT in the VAT-inclusive markets. ``principals`` names the principal of each
    division; a principal that is a division itself is not followed further.
    """
    mapping = principals.select("country_code", F.col("division_supplier_id").cast("string").alias("supplier_id"),
                                F.col("principal_supplier_id").cast("string").alias("_principal"))
    vat_market = F.col("country_code").isin(list(cfg.vat_inclusive_markets))
    return (amounts.filter(F.col("supplier_id").isNotNull())
            .join(mapping, ["country_code", "supplier_id"], "left")
            .withColumn("principal_id", F.coalesce("_principal", "supplier_id"))
            .withColumn("spend", F.when(vat_market, F.col("gross_amount"))
                        .otherwise(F.col("net_amount")))
            .groupBy("country_code", "principal_id", "supplier_id", "sku", "month")
            .agg(F.min("entity").alias("entity"), F.sum("spend").alias("spend")))


def period_bounds(month: dt.date) -> dict[str, tuple[dt.date, dt.date]]:
    """Inclusive month ranges of the eight periods around ``month``.

    The quarter periods are empty unless ``month`` ends a quarter; the previous quarter runs
    from its first month through the first month of the current quarter (four months).
    """
    m = dt.date(month.year, month.month, 1)
    ly = dt.date(m.year - 1, m.month, 1)
    q = quarter_start(m)
    ends_quarter = m.month % 3 == 0
    bounds = {
        "m0": (m, m),
        "m1": (next_month(m, -1), next_month(m, -1)),
        "m12": (ly, ly),
        "ytd": (dt.date(m.year, 1, 1), m),
        "lytd": (dt.date(m.year - 1, 1, 1), ly),
    }
    if ends_quarter:
        bounds["q0"] = (q, m)
        bounds["q1"] = (next_month(q, -3), q)
        bounds["q4"] = (dt.date(q.year - 1, q.month, 1), ly)
    return bounds


def progressive_terms(term_tiers: DataFrame, *by: str) -> DataFrame:
    """Distinct progressive terms (one row per term, and value of ``by``, tiers left aside)."""
    return (term_tiers.filter(F.col("cluster") == "progressive")
            .select(*by, "term_id", "contract_id", "entity", "country_code",
                    F.col("sup_id").cast("string").alias("sup_id"), "name", "frequency",
                    "applicability", F.col("brand_id").alias("t_brand_id"), "scope_ids",
                    "scope_name", "value_type", "start_used", "end_date")
            .distinct())


TERM = ("country_code", "principal_id", "term_id")


def _term_key(df: DataFrame) -> list[str]:
    """What tells terms apart, with the month where several months are settled together."""
    return [*[c for c in df.columns if c == "settled_month"], *TERM]


def _spend_in_scope(spend: DataFrame, terms: DataFrame, attrs: DataFrame) -> DataFrame:
    """Spend rows with each progressive term that covers them.

    A term matches spend of its supplier as principal or as division. The disjunction is
    turned into an equi-join by exploding each spend row's distinct (principal, supplier)
    keys, so a row is counted once per term even when both keys are equal. An "all other" term
    takes the SKUs outside its scope, and nothing when it names no scope.
    """
    keyed = spend.withColumn("_key", F.explode(F.array_distinct(
        F.array(F.col("principal_id"), F.col("supplier_id")))))
    a = attrs.select("entity", "sku", F.col("brand_id").alias("p_brand_id"),
                     "master_product_id", "leaf_category_id", "master_created_at")
    t = terms.select(F.col("country_code").alias("t_country"), F.col("sup_id").alias("_key"),
                     "term_id", "applicability", "t_brand_id", "scope_ids")
    j = (keyed.join(t, (keyed["country_code"] == t["t_country"]) & (keyed["_key"] == t["_key"]))
         .drop(t["_key"]).drop("t_country")
         .join(a, ["entity", "sku"], "left"))
    app = F.lower(F.col("applicability"))
    scope = F.transform(F.split(F.col("scope_ids"), ","), lambda x: F.lower(F.trim(x)))
    brand_eq = F.lower(F.trim("t_brand_id")) == F.lower(F.trim("p_brand_id"))
    leaf_in = F.array_contains(scope, F.col("leaf_category_id"))
    listed = F.array_contains(scope, F.lower(F.trim("master_product_id")))
    has_scope = F.coalesce(F.trim("t_brand_id"), F.trim("scope_ids"), F.lit("")) != ""
    named = F.greatest(*[F.coalesce(test, F.lit(False)) for test in (brand_eq, leaf_in, listed)])
    in_scope = (F.when(app.contains("all other master product"), has_scope & ~named)
                .when(app.contains("all master product"), F.lit(True))
                .when(F.trim("applicability") == "Brand", F.coalesce(brand_eq, F.lit(False)))
                .when(F.trim("applicability") == "Category", F.coalesce(leaf_in, F.lit(False)))
                .when(app.contains("specific master product"), F.coalesce(listed, F.lit(False)))
                .otherwise(F.lit(False)))
    return j.filter(in_scope)


def _period_totals(rows: DataFrame, months: list[dt.date], by: tuple[str, ...]) -> DataFrame:
    """Spend over the periods around each row's ``settled_month``, one of ``months``."""
    periods = {f"sum_{p}": [] for p in (*PERIODS, "qtd", "lqtd")}
    for m in months:
        last_year = next_month(m, -12)
        bounds = period_bounds(m) | {"qtd": (quarter_start(m), m), "lqtd": (quarter_start(last_year), last_year)}
        for p, (lo, hi) in bounds.items():
            periods[f"sum_{p}"].append((F.col("settled_month") == F.lit(m)) & F.col("month").between(F.lit(lo), F.lit(hi)))
    sums = [F.sum(F.when(reduce(or_, inside, F.lit(False)), F.col("spend")).otherwise(0.0)).alias(name)
            for name, inside in periods.items()]
    return rows.groupBy(*by).agg(*sums, F.min("master_created_at").alias("oldest_sku_created_at"))


def progressive_period_totals(spend: DataFrame, terms: DataFrame, attrs: DataFrame,
                              month: dt.date, by: tuple[str, ...] = TERM) -> DataFrame:
    """In-scope spend per (country, principal, term), or as ``by`` says, over the eight periods.

    ``sum_qtd`` and ``sum_lqtd`` are the quarter to date, this year and last, in every month.
    """
    rows = _spend_in_scope(spend, terms, attrs).withColumn("settled_month", F.lit(month))
    return _period_totals(rows, [month], by)


def monthly_term_spend(spend: DataFrame, terms: DataFrame, attrs: DataFrame) -> DataFrame:
    """In-scope spend per term, supplier and month, from which the totals of many settled months follow."""
    scopes = terms.select("country_code", "sup_id", "term_id", "applicability", "t_brand_id", "scope_ids").distinct()
    return (_spend_in_scope(spend, scopes, attrs).groupBy(*TERM, "supplier_id", "month")
            .agg(F.sum("spend").alias("spend"), F.min("master_created_at").alias("master_created_at")))


def settled_period_totals(term_spend: DataFrame, terms: DataFrame, months: list[dt.date],
                          by: tuple[str, ...] = TERM) -> DataFrame:
    """The totals of ``progressive_period_totals`` for each of ``months`` in which a term is in force."""
    since = F.add_months(F.trunc("settled_month", "year"), -12)
    rows = (term_spend.join(terms.select("settled_month", "term_id").distinct(), "term_id")
            .where(F.col("month").between(since, F.col("settled_month"))))
    return _period_totals(rows, months, ("settled_month", *by))


GROWTHS = {
    "deviation_mom": ("sum_m0", "sum_m1"),
    "deviation_month_yoy": ("sum_m0", "sum_m12"),
    "deviation_qoq": ("sum_q0", "sum_q1"),
    "deviation_quarter_yoy": ("sum_q0", "sum_q4"),
    "deviation_ytd": ("sum_ytd", "sum_lytd"),
}


def progressive_growth(totals: DataFrame, month: dt.date) -> DataFrame:
    """Five growth rates ``round(current / base - 1, 2)``; zero for a non-positive base or
    when the oldest in-scope SKU is unknown or younger than a year."""
    year_ago = dt.date(month.year - 1, month.month, 1)
    young = (F.col("oldest_sku_created_at").isNull()
             | (F.to_date("oldest_sku_created_at") > F.lit(year_ago)))
    out = totals
    for name, (cur, base) in GROWTHS.items():
        rate = F.round(F.col(cur) / F.col(base) - 1, 2)
        out = out.withColumn(name, F.when(young | F.col(base).isNull() | (F.col(base) <= 0),
                                          F.lit(0.0)).otherwise(rate))
    return out


def _current_and_base(freq, against):
    f = F.lower(F.trim(freq))
    previous = F.col(against) == "Previous Period"
    spend = (F.when(f == "monthly", F.col("sum_m0")).when(f == "quarterly", F.col("sum_q0"))
             .when(f.isin("annually", "one time"), F.col("sum_ytd")))
    last_year = (F.when(f == "monthly", F.col("sum_m12")).when(f == "quarterly", F.col("sum_q4"))
                 .when(f.isin("annually", "one time"), F.col("sum_lytd")))
    prev = (F.when(f == "monthly", F.col("sum_m1")).when(f == "quarterly", F.col("sum_q1"))
            .when(f.isin("annually", "one time"), F.col("sum_lytd")))
    return spend, F.when(previous, prev).otherwise(last_year)


def tier_attainment(totals: DataFrame, terms: DataFrame, term_tiers: DataFrame) -> DataFrame:
    """Distance from each tier's target and the tier ranking per (country, principal, term).

    Tiers rank by target met first, then threshold, then rebate (descending), then tier
    number.
    """
    tiers = (term_tiers.filter((F.col("cluster") == "progressive") & F.col("tier_number").isNotNull())
             .select("term_id", "tier_number", "threshold", "threshold_type", "rebate",
                     "rebate_type", "calculated_against").distinct())
    freq = terms.select("term_id", "frequency", "name", "contract_id", "sup_id").distinct()
    j = totals.join(freq, "term_id").join(tiers, "term_id")
    spend, base = _current_and_base("frequency", "calculated_against")
    threshold = F.col("threshold").cast("double")
    diff = (F.when(F.col("threshold_type") == "Absolute", spend - threshold)
            .when(F.col("threshold_type") == "Percentage",
                  F.when(base != 0, spend / base - 1 - threshold / 100)))
    w = Window.partitionBy(*_term_key(totals)).orderBy(
        (F.col("diff_vs_target") >= 0).desc_nulls_last(), F.col("threshold").desc_nulls_last(),
        F.col("rebate").desc_nulls_last(), F.col("tier_number").asc())
    return (j.withColumn("period_spend", spend).withColumn("base_spend", base)
            .withColumn("diff_vs_target", diff)
            .withColumn("rn", F.row_number().over(w).cast("int")))


def progressive_rebates(attained: DataFrame) -> DataFrame:
    """The rank-1 tier pays when its target is exceeded: its amount for ``Absolute`` rebates,
    or its percentage of the whole current period spend; every other tier pays zero."""
    pays = (F.col("rn") == 1) & F.coalesce(F.col("diff_vs_target") > 0, F.lit(False))
    amount = (F.when(F.col("rebate_type") == "Absolute", F.col("rebate").cast("double"))
              .when(F.col("rebate_type") == "Percentage",
                    F.col("rebate").cast("double") * F.col("period_spend") / 100.0))
    return (attained.withColumn("valid_progressive_flag", pays)
            .withColumn("calculated_progressive_rebate",
                        F.when(pays, F.coalesce(amount, F.lit(0.0))).otherwise(F.lit(0.0))))


def progressive_allocation(rebates: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Shares each paid rebate among the principal and its divisions by their spend in the period that
    earned it.

    ``suppliers`` holds the period totals of each supplier. Parts add up to the rebate; a supplier with
    negative spend gets a negative one. If the parts' spend adds up to nothing, all goes to the principal.
    """
    term = _term_key(rebates)
    paid = rebates.where("valid_progressive_flag").select(
        *term, "frequency", F.col("calculated_progressive_rebate").alias("paid"))
    spend, _ = _current_and_base("frequency", "frequency")
    parts = (paid.join(suppliers, term).withColumn("spend", spend).where("spend != 0")
             .withColumn("total", F.sum("spend").over(Window.partitionBy(*term))))
    # Sums of money are exact to far less than a cent.
    parts = parts.where(F.round("total", 6) != 0).select(
        *term, "supplier_id", "spend", (F.col("paid") * F.col("spend") / F.col("total")).alias("allocated"))
    whole = paid.join(parts.select(*term).distinct(), term, "left_anti").select(
        *term, F.col("principal_id").alias("supplier_id"), F.lit(0.0).alias("spend"), F.col("paid").alias("allocated"))
    return parts.unionByName(whole)


def settled_allocation(allocation: DataFrame, terms: DataFrame, month: dt.date | Column) -> DataFrame:
    """The allocated rebates that are final in ``month``. Yearly and one-time terms report the year to
    date in every month, so only December counts."""
    yearly = norm("frequency").isin("annually", "one time")
    final = terms.where((F.month(F.lit(month)) == 12) | ~F.coalesce(yearly, F.lit(False)))
    term = ["term_id", *[c for c in allocation.columns if c == "settled_month"]]
    return allocation.join(final.select(*term).distinct(), term, "left_semi")


def _months_in_period(freq) -> Column:
    f = F.lower(F.trim(freq))
    return F.when(f == "monthly", 1).when(f == "quarterly", 3).otherwise(12)


def progressive_report(rebates: DataFrame, month: dt.date) -> DataFrame:
    """Long-format report per (country, principal, term): tier thresholds and rebates, period
    purchase, base, growth, forecast and pace, and the result.

    Forecast purchase is the period-to-date spend scaled to the whole period; pace is the
    forecast over the spend tier 1 requires (absolute thresholds) or over the base, scaled
    alike and raised by tier 1's growth target (percentage thresholds). Inside a quarter,
    quarterly terms show the quarter to date beside the same months of last year. A contract
    is valid when tier 1 has both a threshold and a rebate.
    """
    key = ["country_code", "principal_id", "term_id"]
    f = F.lower(F.trim("frequency"))
    if month.month % 3:
        for shown, to_date in (("period_spend", "sum_qtd"), ("base_spend", "sum_lqtd")):
            rebates = rebates.withColumn(shown, F.when(f == "quarterly", F.col(to_date)).otherwise(F.col(shown)))
    elapsed = (F.when(f == "monthly", 1).when(f == "quarterly", (month.month - 1) % 3 + 1)
               .otherwise(month.month))
    tier_rows = rebates.select(
        *key, F.lit("Tier Rebates").alias("col_group"),
        F.concat(F.lit("T"), F.col("tier_number").cast("int").cast("string")).alias("col_name"),
        F.col("tier_number").cast("int").alias("col_order"),
        F.col("threshold").cast("double").alias("value_num"),
        F.concat(F.format_number(F.col("rebate").cast("double"), 2),
                 F.when(F.col("rebate_type") == "Percentage", F.lit("%")).otherwise(F.lit("")))
        .alias("value_str"))
    t1 = rebates.filter(F.col("tier_number") == 1).select(
        *key, F.col("threshold").cast("double").alias("t1_threshold"),
        F.col("threshold_type").alias("t1_type"), F.col("rebate").alias("t1_rebate"))
    summary = (rebates.groupBy(*key).agg(
        F.first("period_spend", ignorenulls=True).alias("period_spend"),
        F.first("base_spend", ignorenulls=True).alias("base_spend"),
        F.first("frequency", ignorenulls=True).alias("frequency"),
        F.sum("calculated_progressive_rebate").alias("rebate_due"),
        F.max(F.when(F.col("valid_progressive_flag"), F.col("tier_number"))).alias("tier_paid"))
        .join(t1, key, "left"))
    whole_period = _months_in_period("frequency") / elapsed
    forecast = F.col("period_spend") * whole_period
    required = (F.when(F.col("t1_type") == "Absolute", F.col("t1_threshold"))
                .when(F.col("t1_type") == "Percentage",
                      F.col("base_spend") * whole_period * (1 + F.col("t1_threshold") / 100)))
    valid = F.col("t1_threshold").isNotNull() & F.col("t1_rebate").isNotNull()
    s = (summary.withColumn("forecast", forecast)
         .withColumn("pace", F.when(required > 0, F.col("forecast") / required))
         .withColumn("growth", F.when(F.col("base_spend") > 0,
                                      F.round(F.col("period_spend") / F.col("base_spend") - 1, 4)))
         .withColumn("valid", valid))
    metrics = s.select(*key, F.expr(
        "stack(8,"
        " 'Performance Analytics', 'Period Purchase', 1, period_spend, CAST(NULL AS STRING),"
        " 'Performance Analytics', 'Base Purchase', 2, base_spend, CAST(NULL AS STRING),"
        " 'Performance Analytics', 'Growth', 3, growth, CAST(NULL AS STRING),"
        " 'Performance Analytics', 'Forecast Purchase', 4, forecast, CAST(NULL AS STRING),"
        " 'Performance Analytics', 'Pace Ratio', 5, pace, CAST(NULL AS STRING),"
        " 'Results', 'Tier Achieved', 1, CAST(tier_paid AS DOUBLE), CAST(NULL AS STRING),"
        " 'Results', 'Rebate Due', 2, rebate_due, CAST(NULL AS STRING),"
        " 'Results', 'Valid Contract', 3, CAST(NULL AS DOUBLE), CAST(valid AS STRING))"
        " AS (col_group, col_name, col_order, value_num, value_str)"))
    return (tier_rows.unionByName(metrics.withColumn("col_order", F.col("col_order").cast("int")))
            .withColumn("month", F.lit(month)))
