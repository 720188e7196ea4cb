"""Supplier account hierarchy and payment terms.

Roots are found by pointer doubling: each round replaces every account's ancestor pointer by
its ancestor's pointer, so a chain of depth ``d`` resolves in about ``log2(d)`` joins rather
than ``d``. A cycle never resolves and fails the job once the depth limit is passed.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import JobConfig
from ..sources.storage import cut_lineage


class HierarchyError(RuntimeError):
    """The parent links contain a cycle or exceed the configured depth limit."""


def supplier_roots(accounts: DataFrame, cfg: JobConfig) -> DataFrame:
    """Root and depth of every account whose parent chain, within its entity, ends at a root.

    An account with a link to an account that does not exist in the same entity, anywhere
    up its chain, is left out.
    """
    acc = accounts.select("entity", "account_id", "parent_account_id").distinct()
    ids = acc.select("entity", F.col("account_id").alias("parent_account_id"),
                     F.lit(True).alias("_exists"))
    state = (acc.join(ids, ["entity", "parent_account_id"], "left")
             .select("entity", "account_id",
                     F.coalesce("parent_account_id", "account_id").alias("ptr"),
                     F.when(F.col("parent_account_id").isNull(), 0).otherwise(1).alias("depth"),
                     (F.col("parent_account_id").isNotNull() & F.col("_exists").isNull())
                     .alias("broken"),
                     F.col("parent_account_id").isNull().alias("done")))
    state = cut_lineage(state)
    rounds = int(math.ceil(math.log2(max(cfg.max_hierarchy_depth, 2)))) + 1
    pending = _pending(state)
    for _ in range(rounds):
        if pending == 0:
            break
        nxt = state.select("entity", F.col("account_id").alias("ptr"),
                           F.col("ptr").alias("n_ptr"), F.col("depth").alias("n_depth"),
                           F.col("broken").alias("n_broken"), F.col("done").alias("n_done"))
        active = ~F.col("done") & ~F.col("broken")
        state = (state.join(nxt, ["entity", "ptr"], "left")
                 .select("entity", "account_id",
                         F.when(active, F.col("n_ptr")).otherwise(F.col("ptr")).alias("ptr"),
                         F.when(active, F.col("depth") + F.col("n_depth"))
                         .otherwise(F.col("depth")).alias("depth"),
                         (F.col("broken") | (active & F.coalesce("n_broken", F.lit(True))))
                         .alias("broken"),
                         (F.col("done") | (active & F.coalesce("n_done", F.lit(False))))
                         .alias("done")))
        state = cut_lineage(state)
        pending = _pending(state)
    deepest = state.agg(F.max("depth")).first()[0] or 0
    if pending or deepest > cfg.max_hierarchy_depth:
        raise HierarchyError("supplier parent links contain a cycle or exceed depth "
                             f"{cfg.max_hierarchy_depth}")
    return (state.filter(~F.col("broken"))
            .select("entity", "account_id", F.col("ptr").alias("root_account_id"),
                    F.col("depth").cast("int").alias("depth")))


def _pending(state: DataFrame) -> int:
    """Number of accounts whose root is not found yet (one small aggregate job)."""
    return state.agg(F.sum((~F.col("done") & ~F.col("broken")).cast("int"))).first()[0] or 0


def supplier_hierarchy(roots: DataFrame, accounts: DataFrame) -> DataFrame:
    """Immediate and ultimate parent, the root's supplier id and the sorted family of
    (sup_id, account_id) pairs under the same root, per account.

    The family array is the published value itself; it is gathered once per root and joined
    back, never exploded downstream.
    """
    acc = accounts.select("entity", "account_id", "sup_id", "parent_account_id").dropDuplicates(
        ["entity", "account_id"])
    members = roots.join(acc, ["entity", "account_id"])
    family = (members.groupBy("entity", "root_account_id")
              .agg(F.array_sort(F.collect_set(F.struct("sup_id", "account_id"))).alias("family")))
    root_sup = acc.select("entity", F.col("account_id").alias("root_account_id"),
                          F.col("sup_id").alias("root_sup_id"))
    parents = (acc.filter(F.col("parent_account_id").isNotNull())
               .select("entity", F.col("parent_account_id").alias("account_id")).distinct()
               .withColumn("is_parent", F.lit(True)))
    return (members.join(root_sup, ["entity", "root_account_id"], "left")
            .join(family, ["entity", "root_account_id"], "left")
            .join(parents, ["entity", "account_id"], "left")
            .select("entity", "account_id", "sup_id", "parent_account_id", "root_account_id",
                    "root_sup_id", "family",
                    F.coalesce("is_parent", F.lit(False)).alias("is_parent"), "depth"))


# Payment-term codes and their payment days.
PAYMENT_TERM_CODES = {
    "0001": 1, "0002": 7, "0018": 7, "0019": 7, "0003": 10, "0020": 10, "0021": 10,
    "0022": 10, "0004": 14, "Z114": 14, "Z115": 15, "0032": 21, "0034": 28, "0005": 30,
    "0023": 30, "0025": 30, "0026": 30, "0028": 30, "0030": 30, "Z130": 30, "0006": 45,
    "0033": 45, "0007": 60, "0024": 60, "0027": 60, "0029": 60, "0031": 60, "0035": 60,
    "0008": 90, "0009": 120, "0010": 150, "0011": 180, "0012": 210, "0013": 240,
    "0014": 270, "0015": 300, "0016": 330, "0017": 365,
}


def _extract_int(text, pattern):
    found = F.regexp_extract(text, pattern, 1)
    return F.when(found != "", found.cast("int"))


def payment_days(term) -> F.Column:
    """Payment days of a payment-term text: a fixed code, else the first matching pattern
    (case-sensitive, text used as given), else NULL."""
    t = F.col(term) if isinstance(term, str) else term
    codes = F.create_map(*[x for k, v in PAYMENT_TERM_CODES.items() for x in (F.lit(k), F.lit(v))])
    return (F.when(codes[t].isNotNull(), codes[t])
            .when(t.contains("days"), _extract_int(t, r"(\d+)"))
            .when(t.contains("End Of Month") | t.contains("from Invoice Date"),
                  _extract_int(t, r"(\d+) Days"))
            .when(t.rlike(r"^Z0\d\d$"), _extract_int(t, r"^Z0(\d\d)$"))
            .when(t.rlike(r"Days_\d+_End_Of_Month"), _extract_int(t, r"Days_(\d+)_End_Of_Month"))
            .when(t.rlike(r"^[A-Z]{1,2}\d+$"), _extract_int(t, r"^[A-Z]{1,2}(\d+)$"))
            .cast("int"))


def supplier_payment_days(accounts: DataFrame) -> DataFrame:
    """Payment days per account from its payment-term code or free text."""
    return accounts.select("account_id", "sup_id", "payment_term", "entity",
                           payment_days("payment_term").alias("payment_days"))
