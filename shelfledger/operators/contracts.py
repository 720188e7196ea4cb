"""Contracts side of the rebate job: contracts in force, term clusters and versions, the
term-and-tier table, informal agreements and back-dated (retro) rate changes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import JobConfig
from ..functions.columns import month_start, norm

ACTIVE, EXTENDED, INACTIVE = "Active", "Active - Extended", "Inactive"


def contracts_in_force(contracts: DataFrame, *months: dt.date) -> DataFrame:
    """Contracts valid in each of ``months``, which ``settled_month`` tells apart.

    ``Active - Extended`` always qualifies; ``Active`` when the month lies between its start
    and end months; ``Inactive`` when the month is not after its effective end month and the
    supplier has no other qualifying contract in the entity, relabelled extended.
    """
    contracts = contracts.withColumn("settled_month", F.explode(F.array(*[F.lit(m) for m in months])))
    m = F.col("settled_month")
    extended = F.col("status") == EXTENDED
    active = ((F.col("status") == ACTIVE) & (month_start("start_date") <= m)
              & (F.col("end_date").isNull() | (m <= month_start("end_date"))))
    qualified = contracts.filter(extended | active).withColumn("status_used", F.col("status"))
    holder = ["settled_month", "entity", "global_supplier_id"]
    holders = qualified.select(*holder).distinct()
    fallback = (contracts.filter((F.col("status") == INACTIVE)
                                 & (month_start("effective_end_date") >= m))
                .join(holders, holder, "left_anti")
                .withColumn("status_used", F.lit(EXTENDED)))
    return qualified.unionByName(fallback)


def term_clusters(terms: DataFrame, cfg: JobConfig) -> DataFrame:
    """Cluster of each term by its trimmed, lower-cased name, tested in order."""
    name = norm("name")
    cluster = (F.when(name.contains("progressive"), "progressive")
               .when(name.contains("minimum service level rebate"), "service_level")
               .when(name.contains("new launch discount"), "new_launch")
               .when(name.isin(list(cfg.opening_fee_names)), "opening_fee")
               .otherwise("standard"))
    return terms.withColumn("cluster", cluster)


def valid_term_versions(in_force: DataFrame, terms: DataFrame) -> DataFrame:
    """Valid terms of the contracts in force, per settled month, with the waiver-adjusted start.

    Every term of an ``Active`` contract is valid. For an extended contract only the terms
    whose start equals the latest start on or before the month, per (entity, supplier, name,
    contract, frequency, brand, scope), are valid.
    """
    c = in_force.select("settled_month", "contract_id", "status_used", "account_id", "country_code",
                        F.col("start_date").alias("contract_start"),
                        F.col("end_date").alias("contract_end"),
                        F.col("effective_end_date").alias("contract_effective_end"))
    t = terms.join(c, "contract_id")
    w = Window.partitionBy("settled_month", "entity", "global_supplier_id", F.trim("name"), "contract_id",
                           "frequency", "brand_name", "scope_name")
    latest = F.max(F.when(F.col("start_date") <= F.col("settled_month"), F.col("start_date"))).over(w)
    waived = ((F.col("status_used") == ACTIVE)
              & (F.col("waive_condition") == "First Number of Months")
              & F.col("waive_value").isNotNull())
    start_used = F.when(
        waived, F.add_months(month_start("start_date"), F.col("waive_value").cast("int"))
    ).otherwise(F.col("start_date"))
    return (t.withColumn("_latest", latest)
            .filter((F.col("status_used") == ACTIVE) | (F.col("start_date") == F.col("_latest")))
            .withColumn("start_used", start_used)
            .drop("_latest"))


def distinct_tiers(tiers: DataFrame) -> DataFrame:
    """Tier rows of a term, exact repeats once."""
    return tiers.select("term_id", "tier_number", "threshold", "threshold_type", "rebate",
                        "rebate_type", "calculated_against").distinct()


def contract_term_tiers(valid: DataFrame, tiers: DataFrame, accounts: DataFrame,
                        cfg: JobConfig, month: dt.date | Column) -> DataFrame:
    """One row per valid term and tier of ``month``, with the account's supplier, finance and owner ids.

    A term without tiers keeps one row with null tier fields.
    """
    acc = accounts.select("account_id", "sup_id", "finance_id", "owner_id")
    return (term_clusters(valid, cfg)
            .join(distinct_tiers(tiers), "term_id", "left")
            .join(acc, "account_id", "left")
            .withColumn("month", F.lit(month)))


def informal_terms(opportunities: DataFrame, accounts: DataFrame, cfg: JobConfig, *months: dt.date) -> DataFrame:
    """Standard terms of accepted agreements without a signed contract that apply in each of ``months``, in
    the shape of contract terms.

    The agreement stands for the contract. A term applies from the month it starts in to its own end,
    else the agreement's. Within that time every purchase counts, as for an extended contract.
    """
    end = F.coalesce("end_date", "opp_end_date")
    opportunities = opportunities.withColumn("_month", F.explode(F.array(*[F.lit(m) for m in months])))
    applies = (month_start("start_date") <= F.col("_month")) & (end.isNull() | (end >= F.col("_month")))
    accepted = (F.col("stage") == "Accepted") & (F.col("agreement_type") == "Informal (No Contract)")
    supplier = accounts.where("sup_id is not null").select("account_id", "sup_id", "finance_id", "owner_id", "country_code")
    return (term_clusters(opportunities.where(accepted & applies), cfg).where("cluster = 'standard'")
            .drop("country_code").join(supplier, "account_id")
            .withColumns({"contract_id": F.col("opp_id"), "status_used": F.lit(EXTENDED), "start_used": F.col("start_date"),
                          "contract_start": F.col("opp_start_date"), "contract_end": F.col("opp_end_date"),
                          "contract_effective_end": F.col("opp_end_date"), "month": F.col("_month")}).drop("_month"))


def brand_term_reach(terms: DataFrame, contracts: DataFrame, accounts: DataFrame, product_suppliers: DataFrame,
                     catalog: DataFrame) -> DataFrame:
    """How many SKUs the supplier of each brand term offers, and how many of them the term reaches by
    brand id, by brand name and by either.

    Any catalog record of a SKU may match. Empty ids and names never do.
    """
    clean = lambda c: F.nullif(norm(c), F.lit(""))
    supplier = contracts.select("contract_id", "account_id").join(accounts.select("account_id", "sup_id"), "account_id")
    brand_terms = (terms.where("applicability = 'Brand'").join(supplier, "contract_id", "left")
                   .select("term_id", "entity", "sup_id", clean("scope_ids").alias("term_brand_id"),
                           clean("scope_name").alias("term_brand")))
    offers = product_suppliers.select("entity", "sku", F.explode("suppliers.supplier_id").alias("sup_id")).distinct()
    brands = catalog.select("entity", "sku", clean("brand_id").alias("brand_id"), clean("brand_name").alias("brand")).distinct()
    by_id, by_name = F.col("term_brand_id") == F.col("brand_id"), F.col("term_brand") == F.col("brand")
    skus = lambda test: F.countDistinct(F.when(test, F.col("sku")))
    return (brand_terms.join(offers, ["entity", "sup_id"], "left").join(brands, ["entity", "sku"], "left")
            .groupBy("term_id", "entity")
            .agg(F.countDistinct("sku").alias("offered"), skus(by_id).alias("by_id"), skus(by_name).alias("by_name"),
                 skus(F.coalesce(by_id, F.lit(False)) | F.coalesce(by_name, F.lit(False))).alias("skus")))


RETRO_KEY = ("global_supplier_id", "name", "brand_name", "scope_name", "scope_ids", "value_type")


def retro_rate_changes(contracts: DataFrame, terms: DataFrame, *months: dt.date) -> DataFrame:
    """Rate increases between a contract deactivated in one of ``months`` and its active successor.

    Old terms come from ``Inactive`` contracts last modified in the month, which becomes
    ``booked_month``, keeping per month and key
    the contract with the latest end (ties: larger contract id). New terms of ``Active``
    contracts match on the same key, nulls matching nulls.
    """
    c = contracts.select("contract_id", "status", F.col("end_date").alias("contract_end"),
                         "activated_at", month_start("modified_at").alias("booked_month"), "account_id")
    old = (terms.join(c, "contract_id")
           .filter((F.col("status") == INACTIVE) & F.col("booked_month").isin(list(months))))
    w = Window.partitionBy("booked_month", *RETRO_KEY).orderBy(F.col("contract_end").desc_nulls_last(),
                                               F.col("contract_id").desc())
    old = (old.withColumn("_r", F.dense_rank().over(w)).filter("_r = 1")
           .select("booked_month", *[F.col(k).alias(f"o_{k}") for k in RETRO_KEY],
                   F.col("term_id").alias("old_term_id"), F.col("value").alias("old_value"),
                   month_start("activated_at").alias("old_activation_month")))
    new = (terms.join(c, "contract_id").filter(F.col("status") == ACTIVE)
           .select(*RETRO_KEY, F.col("term_id").alias("new_term_id"),
                   F.col("value").alias("new_value"), "contract_id", "account_id",
                   month_start("start_date").alias("new_start_month"),
                   month_start("activated_at").alias("new_activation_month")))
    cond = [new[k].eqNullSafe(old[f"o_{k}"]) for k in RETRO_KEY]
    pairs = new.join(old, cond, "inner")
    delta = F.round(F.col("new_value") - F.col("old_value"), 4).cast("decimal(18,4)")
    differs = ~F.col("new_activation_month").eqNullSafe(F.col("old_activation_month"))
    backdated = F.when(differs, F.col("new_start_month") < F.col("new_activation_month")) \
        .otherwise(F.col("new_start_month") < F.col("booked_month"))
    return (pairs.withColumn("delta", delta)
            .filter((F.col("delta") > 0) & backdated)
            .select("new_term_id", "old_term_id", "global_supplier_id", "delta",
                    "new_start_month", "contract_id", "account_id", "booked_month"))


def retro_terms(changes: DataFrame, terms: DataFrame, accounts: DataFrame) -> DataFrame:
    """One monthly ``Retro`` term per rate change and affected month before it is booked.

    The affected months run from the new start month to the month before ``booked_month``; the
    range is tested before it is generated, so an empty range gives no rows.
    """
    last = F.add_months("booked_month", -1)
    months = F.when(F.col("new_start_month") <= last,
                    F.sequence(F.col("new_start_month"), last, F.expr("interval 1 month")))
    t = terms.select(F.col("term_id").alias("new_term_id"), "entity", "name",
                     "applicability", "brand_id", "brand_name", "scope_ids", "scope_name",
                     "currency", "value_type")
    acc = accounts.select("account_id", "sup_id", "finance_id", "owner_id", "country_code")
    return (changes.withColumn("affected_month", F.explode(months))
            .join(t, "new_term_id", "left")
            .join(acc, "account_id", "left")
            .select("new_term_id", "old_term_id", "booked_month", "affected_month",
                    F.col("delta").alias("value"),
                    F.lit("Retro").alias("term_type"), F.lit("Monthly").alias("frequency"),
                    F.col("affected_month").alias("start_date"),
                    F.last_day("affected_month").alias("end_date"),
                    "sup_id", "finance_id", "owner_id", "country_code", "entity", "name",
                    "applicability", "brand_id", "brand_name", "scope_ids", "scope_name",
                    "currency", "value_type", "contract_id", "account_id",
                    "global_supplier_id"))
