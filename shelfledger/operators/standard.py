"""Standard (percentage and lump-sum) rebates: settlement periods, term and ledger-line
pairs, applicability labels, amounts, precedence and the line, SKU and supplier statements.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import JobConfig
from ..functions.columns import money, norm, sorted_csv, ts_at_midnight, zero_if_null
from .contracts import EXTENDED, term_clusters

LABEL_SUPPLIER, LABEL_BRAND, LABEL_CATEG, LABEL_SKU, LABEL_OTHER, NOT_VALID = (
    "1_valid_sup", "2_valid_brand", "3_valid_categ", "4_valid_sku", "5_valid_other_skus",
    "not_valid")


#: Type of the terms that lower prices and are no part of the back margin.
FRONT_MARGIN = "Frontmargin"


def settlement_periods(terms: DataFrame, cfg: JobConfig, month: dt.date | Column) -> DataFrame:
    """Adds each term's settlement period ``[period_start, period_end)`` for ``month`` and
    whether ``month`` is the period's last month (``is_payout``).

    Monthly terms use the month, quarterly ones the calendar quarter, annual and one-time
    terms the year; accrual markets always use the month. Reported dates do not change
    amounts: an extended start older than 12, 24 or 36 months rolls forward that many years
    and is clamped to the period start; the end is capped at the period's exclusive end.
    """
    freq = norm("frequency")
    m, q, y = (F.trunc(F.lit(month), unit) for unit in ("month", "quarter", "year"))
    accrual = F.col("country_code").isin(list(cfg.accrual_markets))
    start = (F.when(accrual | (freq == "monthly"), m)
             .when(freq == "quarterly", q)
             .when(freq.isin("annually", "one time"), y))
    length = (F.when(accrual | (freq == "monthly"), 1).when(freq == "quarterly", 3)
              .when(freq.isin("annually", "one time"), 12))
    out = (terms.withColumn("period_start", start)
           .withColumn("period_end", F.add_months(F.col("period_start"), length))
           .withColumn("is_payout", F.add_months(F.col("period_end"), -1) == m))
    age = F.months_between(m, F.col("start_used"))
    years = F.when(age > 36, 3).when(age > 24, 2).when(age > 12, 1).otherwise(0)
    rolled = F.when(F.col("status_used") != "Active",
                    F.add_months(F.col("start_used"), years * 12)).otherwise(F.col("start_used"))
    reported_start = F.when(rolled.isNull() | F.col("period_start").isNull(), None) \
        .otherwise(F.greatest(rolled, F.col("period_start")))
    end = F.coalesce(F.col("end_date"), F.col("contract_effective_end"), F.col("contract_end"))
    last_month = F.add_months(F.col("period_end"), -1)
    reported_end = F.when(end.isNull(), last_month).otherwise(F.least(end, last_month))
    return out.withColumn("reported_start", reported_start).withColumn("reported_end",
                                                                       reported_end)


def product_attributes(products: DataFrame) -> DataFrame:
    """Per (entity, sku): ids, brand and category ids used by the scope tests."""
    levels = [f"categ_level_{x}_id" for x in ("ten", "nine", "eight", "seven", "six", "five",
                                              "four", "three", "two", "one")]
    return (products.select("entity", "sku", "master_product_id", "brand_id", "brand_name",
                            "category_ids", "master_created_at",
                            F.lower(F.trim(F.coalesce(*[F.col(c) for c in levels])))
                            .alias("leaf_category_id"))
            .dropDuplicates(["entity", "sku"]))


#: What tells retro terms of one new contract term apart.
RETRO_COLUMNS = ("booked_month", "old_term_id")


def _retro_columns(df: DataFrame) -> list[str]:
    return [c for c in RETRO_COLUMNS if c in df.columns]


def term_line_matches(ledger: DataFrame, terms: DataFrame, attrs: DataFrame,
                      shares: DataFrame | None) -> DataFrame:
    """Pairs each ledger line with the supplier's standard terms whose settlement period
    contains the line's month. A term's own month becomes ``settled_month``; spend shares are
    those of that month, and are left out without ``shares``.

    ``Active`` terms also need the line between the term start and the first known end of
    term, contract effective end or contract end (compared at midnight). Extended terms have
    no date test, nor has a term without any end an upper bound. The join is an equi-join on (country, supplier) with the period as a
    residual condition; terms are the small side.
    """
    t = (terms.filter(F.col("cluster") == "standard")
         .select(F.col("country_code").alias("t_country"),
                 F.col("sup_id").cast("string").alias("t_supplier"),
                 "term_id", "contract_id", "name", "term_type", "value",
                 "value_type", "applicability", "frequency", "currency",
                 F.col("brand_id").alias("t_brand_id"), F.col("brand_name").alias("t_brand_name"),
                 "scope_ids", "scope_name", "status_used", "start_used", "end_date",
                 "contract_end", "contract_effective_end", "period_start", "period_end",
                 "is_payout", F.col("month").alias("settled_month"),
                 *_retro_columns(terms))
         .distinct())  # a term with several tiers counts once
    end = F.coalesce(F.col("end_date"), F.col("contract_effective_end"), F.col("contract_end"))
    in_dates = ((F.col("status_used") != "Active")
                | ((F.col("ledger_date") >= ts_at_midnight("start_used"))
                   & (end.isNull() | (F.col("ledger_date") <= ts_at_midnight(end)))))
    pairs = ledger.join(t, (ledger["country_code"] == t["t_country"])
                        & (ledger["supplier_id"] == t["t_supplier"])
                        & (ledger["month"] >= t["period_start"]) & (ledger["month"] < t["period_end"])
                        & (ledger["month"] <= t["settled_month"]))
    pairs = pairs.filter(in_dates).drop("t_country", "t_supplier").join(attrs, ["entity", "sku"], "left")
    if shares is None:
        return pairs
    sh = shares.select("country_code", "supplier_id", "sku", F.col("month").alias("settled_month"),
                       *[c for c in shares.columns if c.startswith("share_sku_in_")])
    return pairs.join(sh, ["country_code", "supplier_id", "sku", "settled_month"], "left")


def _scope_list(c):
    return F.transform(F.split(F.col(c), ","), lambda x: F.lower(F.trim(x)))


def term_applicability(pairs: DataFrame) -> DataFrame:
    """Labels each pair by the term's scope; ids and names compare trimmed and
    case-insensitively."""
    app = F.lower(F.col("applicability"))
    scope = _scope_list("scope_ids")
    brand_test = ((F.lower(F.trim("t_brand_id")) == F.lower(F.trim("brand_id")))
                  | (F.lower(F.trim("scope_name")) == F.lower(F.trim("brand_name")))
                  | (F.lower(F.trim("t_brand_name")) == F.lower(F.trim("brand_name"))))
    categ_test = F.arrays_overlap(scope, F.col("category_ids"))
    listed = F.array_contains(scope, F.lower(F.trim("master_product_id")))
    leaf_test = F.array_contains(scope, F.col("leaf_category_id"))
    other_test = F.coalesce(brand_test | leaf_test, F.lit(True)) | F.coalesce(listed, F.lit(False))
    label = (F.when(app.contains("all master product"), LABEL_SUPPLIER)
             .when((F.trim("applicability") == "Brand") & F.coalesce(brand_test, F.lit(False)),
                   LABEL_BRAND)
             .when((F.trim("applicability") == "Category") & F.coalesce(categ_test, F.lit(False)),
                   LABEL_CATEG)
             .when(app.contains("specific master product") & F.coalesce(listed, F.lit(False)),
                   LABEL_SKU)
             .when(app.contains("all other master product") & other_test, LABEL_OTHER)
             .otherwise(NOT_VALID))
    return pairs.withColumn("label", label)


def percentage_rebates(labelled: DataFrame, cfg: JobConfig) -> DataFrame:
    """Net cost times net delivered quantity times the rate; zero for a distribution
    allowance on a store delivery in an exempt entity. Identical pairs count once."""
    exempt = ((norm("name") == "distribution allowance") & F.coalesce(F.col("is_store"), F.lit(False))
              & F.col("entity").isin(list(cfg.allowance_exempt_entities)))
    qty = (zero_if_null("delivered_qty") - zero_if_null("returned_qty")).cast("double")
    amount = zero_if_null(F.col("net_cost")) * qty * zero_if_null(money("value")) / 100.0
    return (labelled.filter((norm("value_type") == "percentage") & (F.col("label") != NOT_VALID))
            .withColumn("rebate", F.when(exempt, F.lit(0.0)).otherwise(amount))
            .distinct())


def absolute_rebates(labelled: DataFrame) -> DataFrame:
    """Spreads each lump sum over SKUs by spend share, paid once per SKU and term.

    Only the earliest line per (term, sku) counts. Shares are those the SKU has in the settled
    month, whenever that line was; a SKU without spend in it drops out. A listed SKU gets the
    whole value.
    """
    lump = labelled.filter((norm("value_type") == "absolute") & (F.col("label") != NOT_VALID))
    w = Window.partitionBy("settled_month", "term_id", *_retro_columns(lump), "sku").orderBy(
        F.col("ledger_date").asc_nulls_last(), F.col("order_id").asc_nulls_last(),
        F.col("source").asc(), F.col("label").asc(), F.col("value").desc())
    first = lump.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")
    categ = F.coalesce("share_sku_in_categ_1", "share_sku_in_categ_2", "share_sku_in_categ_3",
                       "share_sku_in_categ_4")
    label = F.col("label")
    chosen = (F.when(label == LABEL_BRAND, F.col("share_sku_in_brand"))
              .when(label == LABEL_CATEG, categ)
              .when(label == LABEL_SUPPLIER, F.col("share_sku_in_supplier"))
              .when(label == LABEL_OTHER, F.coalesce(F.col("share_sku_in_brand"), categ,
                                                     F.col("share_sku_in_supplier"))))
    value = money("value")
    rebate = F.when(label == LABEL_SKU, value).otherwise(F.round(value * chosen, 2))
    return (first.withColumn("rebate", rebate)
            .filter(F.col("rebate").isNotNull())
            .withColumn("order_id", F.lit(None).cast("string"))
            .withColumn("delivered_qty", F.lit(0).cast("bigint"))
            .withColumn("returned_qty", F.lit(0).cast("bigint"))
            .withColumn("ledger_date", F.lit(None).cast("timestamp_ntz")))


def standard_rebates(percentage: DataFrame, absolute: DataFrame) -> DataFrame:
    """Payable rebates: only in the period's last month; labels one to four stack, an
    all-other row survives only without a more specific label on the same (country, sku,
    order, contract, term name, term type); zero and null rebates drop out."""
    rows = percentage.unionByName(absolute, allowMissingColumns=True).filter(F.col("is_payout"))
    w = Window.partitionBy("settled_month", *[c for c in rows.columns if c == "booked_month"], "country_code", "sku",
                           "order_id", "contract_id", "name", "term_type")
    best = F.min("label").over(w)
    return (rows.withColumn("_best", best)
            .filter((F.col("label") != LABEL_OTHER) | (F.col("_best") == LABEL_OTHER))
            .drop("_best")
            .filter(F.col("rebate").isNotNull() & (F.col("rebate") != 0))
            .distinct())


SETTLEMENT_KINDS = ("standard", "retro", "informal", "progressive")


def settlement_parts(kind: str, rebates: DataFrame, month: dt.date | Column, amount: str = "rebate") -> DataFrame:
    """Rebates of one kind summed by month, country and supplier; those of no supplier drop out."""
    return (rebates.withColumn("month", F.lit(month)).withColumn("supplier_id", F.col("supplier_id").cast("bigint"))
            .where("supplier_id is not null").groupBy("month", "country_code", "supplier_id")
            .agg(F.sum(amount).alias("amount")).withColumn("kind", F.lit(kind)))


def supplier_settlement(parts: DataFrame) -> DataFrame:
    """One row per month, country and supplier with the rebates of each kind and their total."""
    kinds = [F.coalesce(F.round(F.sum(F.when(F.col("kind") == kind, F.col("amount"))), 2), F.lit(0.0)).alias(kind)
             for kind in SETTLEMENT_KINDS]
    return (parts.groupBy("month", "country_code", "supplier_id").agg(*kinds)
            .withColumn("total", F.round(sum(F.col(kind) for kind in SETTLEMENT_KINDS), 2)))


def earned_rebates(percentage: DataFrame) -> DataFrame:
    """What each percentage term has earned from its period's start through each settled month, as if
    it were paid then.

    An all-other row gives way to a more specific label as in ``standard_rebates``. Terms whose
    period ends later are not paid together with it and do not count against it.
    """
    rivals = Window.partitionBy("settled_month", "country_code", "sku", "order_id", "contract_id", "name",
                                "term_type").orderBy("period_end")
    return (percentage.withColumn("_best", F.min("label").over(rivals))
            .where((F.col("label") != LABEL_OTHER) | (F.col("_best") == LABEL_OTHER)).drop("_best")
            .where("rebate != 0").distinct()
            .groupBy(F.col("settled_month").alias("month"), "term_id", F.col("supplier_id").cast("bigint").alias("supplier_id"),
                     "period_end")
            .agg(F.round(F.sum("rebate"), 2).alias("earned")))


def rebate_accruals(earned: DataFrame, terms: DataFrame) -> DataFrame:
    """What to book each month so that bookings of a period add up to what it has earned.

    Each amount earned is booked in its month and taken back in the next one of the same period,
    where the new amount replaces it. A term that is no longer valid thereby gives back what it had.
    ``terms`` says which terms are paid in which month.
    """
    back = (earned.withColumn("month", F.add_months("month", 1)).where("month < period_end")
            .select("month", "term_id", "supplier_id", F.lit(0.0).alias("earned"), (-F.col("earned")).alias("accrued")))
    booked = earned.select("month", "term_id", "supplier_id", "earned", F.col("earned").alias("accrued"))
    payouts = terms.groupBy("month", "term_id").agg(F.max("is_payout").alias("is_payout"))
    return (booked.unionByName(back).groupBy("month", "term_id")
            .agg(F.max("supplier_id").alias("supplier_id"), F.sum("earned").alias("earned"), F.round(F.sum("accrued"), 2).alias("accrued"))
            .where("earned != 0 or accrued != 0").join(payouts, ["month", "term_id"], "left")
            .select("month", "term_id", "supplier_id", "earned", "accrued", F.coalesce("is_payout", F.lit(False)).alias("is_payout")))


def retro_rebates(terms: DataFrame, ledger: DataFrame, attrs: DataFrame, shares: DataFrame,
                  cfg: JobConfig, month: dt.date | Column) -> DataFrame:
    """Prices retro terms of the standard cluster over the ledger of their affected months and books
    the result in ``month``.

    A retro term is a monthly term whose value is the rate increase, so it follows the rules of
    standard terms: percentages by line, lump sums by the affected month's spend shares, and an
    all-other term only where no more specific one applies. It covers the whole affected month.
    """
    settled = (term_clusters(terms, cfg).withColumnRenamed("new_term_id", "term_id")
               .withColumns({"status_used": F.lit(EXTENDED),
                             "start_used": F.col("start_date"), "contract_end": F.col("end_date"),
                             "contract_effective_end": F.col("end_date"), "month": F.col("affected_month"),
                             "period_start": F.col("affected_month"),
                             "period_end": F.add_months("affected_month", 1), "is_payout": F.lit(True)}))
    pairs = term_applicability(term_line_matches(ledger, settled, attrs, shares))
    return (standard_rebates(percentage_rebates(pairs, cfg), absolute_rebates(pairs))
            .withColumn("affected_month", F.col("settled_month"))
            .withColumns({"month": F.lit(month), "settled_month": F.lit(month), "rebate_kind": F.lit("retro")}))


def line_rebates(rebates: DataFrame, cfg: JobConfig) -> DataFrame:
    """Line-level rebates with supplier and supplier-term purchase totals and unit VAT.

    Supplier totals count each distinct percentage line once across terms; supplier-term
    totals group by (entity, supplier, name, value type, value, scope) and leave out
    exempt allowance lines. Totals are aggregates joined back, never windows over a whole
    supplier.
    """
    pct = rebates.filter(norm("value_type") == "percentage")

    def measures(df):
        net, gross = zero_if_null("net_cost"), zero_if_null("gross_cost")
        dq, rq = zero_if_null("delivered_qty").cast("double"), zero_if_null("returned_qty").cast("double")
        return [F.sum(gross * dq).alias("gross_purchase"), F.sum(net * dq).alias("net_purchase"),
                F.sum(gross * rq).alias("gross_return"), F.sum(net * rq).alias("net_return")]

    # The label says under which scope a term covers the line, so it is no part of the line.
    line_key = ["country_code", "supplier_id", "source", "order_id", "sku",
                "ledger_date", "delivered_qty", "returned_qty", "net_cost", "gross_cost"]
    sup = (pct.select(*line_key).distinct().groupBy("country_code", "supplier_id")
           .agg(*measures(pct)))
    sup = sup.select("country_code", "supplier_id",
                     *[F.col(c).alias(f"sup_valid_{c}") for c in
                       ("gross_purchase", "net_purchase", "gross_return", "net_return")])
    exempt = ((norm("name") == "distribution allowance") & F.coalesce(F.col("is_store"), F.lit(False))
              & F.col("entity").isin(list(cfg.allowance_exempt_entities)))
    term_key = ["entity", "supplier_id", "name", "value_type", "value", "applicability",
                "scope_ids", "scope_name"]
    st = (pct.filter(~exempt).select(*term_key, *line_key[2:], "country_code").distinct()
          .groupBy(*term_key).agg(*measures(pct)))
    st = st.select(*term_key, *[F.col(c).alias(f"sup_term_valid_{c}") for c in
                                ("gross_purchase", "net_purchase", "gross_return", "net_return")])
    cond = [rebates[k].eqNullSafe(st[k]) for k in term_key]
    out = rebates.join(sup, ["country_code", "supplier_id"], "left")
    out = out.join(st, cond, "left")
    for k in term_key:
        out = out.drop(st[k])
    net, gross = zero_if_null("net_cost"), zero_if_null("gross_cost")
    dq, rq = zero_if_null("delivered_qty").cast("double"), zero_if_null("returned_qty").cast("double")
    return (out.withColumn("calc_gross_purchase", gross * dq)
            .withColumn("calc_net_purchase", net * dq)
            .withColumn("calc_gross_return", gross * rq)
            .withColumn("calc_net_return", net * rq)
            .withColumn("fixed_vat", F.round(F.col("net_cost") * F.col("vat_rate"), 4))
            .withColumn("fixed_vat_percentage", F.col("vat_rate")))


def sku_rebates(rebates: DataFrame, amounts: DataFrame, month: dt.date) -> DataFrame:
    """Rebate per (country, supplier, sku, term) with the sorted order list and the SKU's
    purchase amounts of the month."""
    agg = (rebates.groupBy("country_code", "supplier_id", "sku", "term_id")
           .agg(F.sum("rebate").alias("total_rebate"),
                sorted_csv(F.collect_set("order_id")).alias("order_list")))
    amt = amounts.filter(F.col("month") == F.lit(month)).select(
        "country_code", "supplier_id", "sku", "net_amount", "gross_amount")
    return agg.join(amt, ["country_code", "supplier_id", "sku"], "left")


def supplier_rebates(sku: DataFrame, month: dt.date) -> DataFrame:
    """Monthly statement per (country, supplier, term): each SKU figure is rounded to three
    decimals before summing; missing purchase amounts count as zero."""
    return (sku.groupBy("country_code", "supplier_id", "term_id")
            .agg(F.sum(F.round("total_rebate", 3)).alias("rebate"),
                 F.sum(F.round(zero_if_null("net_amount"), 3)).alias("net_purchase"),
                 F.sum(F.round(zero_if_null("gross_amount"), 3)).alias("gross_purchase"))
            .select(F.lit(month).alias("month"), "country_code", "supplier_id", "term_id",
                    "rebate", "net_purchase", "gross_purchase"))


def retro_claims(rebates: DataFrame) -> DataFrame:
    """What retro terms earn per booked month, term and affected month; claims of zero drop out."""
    return (rebates.groupBy("booked_month", "term_id", "affected_month")
            .agg(F.min("value_type").alias("value_type"), F.min(F.col("supplier_id").cast("bigint")).alias("supplier_id"),
                 F.sum("rebate").alias("rebate")).where("rebate != 0"))


def informal_rebates(terms: DataFrame, rebates: DataFrame) -> DataFrame:
    """Every informal term with what it earned in each month it pays out in, 0 without purchases."""
    earned = rebates.groupBy("term_id", F.col("settled_month").alias("month")).agg(F.sum("rebate").alias("rebate"))
    return (terms.where("is_payout").join(earned, ["term_id", "month"], "left")
            .select("term_id", "opp_id", "entity", F.col("sup_id").cast("bigint").alias("supplier_id"), "name",
                    F.coalesce("rebate", F.lit(0.0)).alias("rebate"), "month", "country_code"))


def uncovered_purchases(ledger: DataFrame, terms: DataFrame, attrs: DataFrame) -> DataFrame:
    """Net purchases per supplier that a standard term covers, and those that none does.

    Whether a term covers a ledger row depends on supplier, SKU and date only. Rows that agree in them
    are added up first, so equal rows all count, and each amount counts once however many terms match.
    """
    supplier = ["country_code", "supplier_id"]
    line = ["entity", *supplier, "sku", "ledger_date", "month"]
    quantity = (zero_if_null("delivered_qty") - zero_if_null("returned_qty")).cast("double")
    lines = ledger.groupBy(*line).agg(F.sum(zero_if_null("net_cost") * quantity).alias("amount"))
    matches = (term_applicability(term_line_matches(lines, terms, attrs, None)).where(F.col("label") != NOT_VALID)
               .select(*line, "amount", "term_id").distinct())
    covered = (matches.groupBy(*line).agg(F.first("amount").alias("amount"))
               .groupBy(*supplier).agg(F.sum("amount").alias("covered")))
    n_terms = matches.groupBy(*supplier).agg(F.countDistinct("term_id").alias("terms"))
    return (lines.groupBy(*supplier).agg(F.sum("amount").alias("net_purchase"))
            .join(covered.join(n_terms, supplier), supplier, "left")
            .select(*supplier, "net_purchase", F.coalesce("covered", F.lit(0.0)).alias("covered"),
                    (F.col("net_purchase") - F.coalesce("covered", F.lit(0.0))).alias("uncovered"),
                    F.coalesce("terms", F.lit(0)).cast("bigint").alias("terms")))


def statement_totals(rebates: DataFrame) -> DataFrame:
    """Purchases and returns behind each supplier statement, over the lines that earned a percentage
    rebate: of the supplier, where a line counts once however many terms pay on it, and of each of its
    terms by name, value and applicability."""
    line = ["sku", "order_id", "ledger_date"]
    amounts = {f"{cost}_{kind}": zero_if_null(f"{cost}_cost") * zero_if_null(f"{quantity}_qty").cast("double")
               for cost in ("net", "gross") for kind, quantity in (("purchase", "delivered"), ("return", "returned"))}
    supplier, term = ["entity", "supplier_id"], ["name", "value", "applicability"]
    rows = (rebates.where(norm("value_type") == "percentage").withColumn("supplier_id", F.col("supplier_id").cast("bigint"))
            .select(*supplier, *term, *line, "is_store", *[a.alias(c) for c, a in amounts.items()]).distinct())
    sums = lambda prefix: [F.round(F.sum(c), 2).alias(f"{prefix}_{c}") for c in amounts]
    of_term = rows.groupBy(*supplier, *term).agg(*sums("term"))
    of_supplier = rows.select(*supplier, *line, *amounts).distinct().groupBy(*supplier).agg(*sums("sup"))
    return of_term.join(of_supplier, supplier).select(
        *supplier, *term, *[f"{p}_{c}" for p in ("sup", "term") for c in amounts])


def rebate_history(rebates: DataFrame) -> DataFrame:
    """Standard rebates per settled month, supplier and SKU without front-margin terms, and what is left
    of them without distribution allowances."""
    allowance = F.when(F.col("name") != "Distribution Allowance", F.col("rebate"))
    return (rebates.where(~F.col("term_type").eqNullSafe(FRONT_MARGIN))
            .groupBy(F.col("settled_month").alias("month"), "country_code",
                     F.col("supplier_id").cast("bigint").alias("supplier_id"), "sku")
            .agg(F.round(F.sum("rebate"), 2).alias("rebate"),
                 F.round(F.coalesce(F.sum(allowance), F.lit(0.0)), 4).alias("rebate_without_allowance")))
