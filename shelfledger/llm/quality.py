"""Quality rules as a ledger of failure bits.

Each document is measured once and each rule evaluated once; the ledger keeps the measurements
and one bit per failed rule. Policies are named sets of rules applied to the bits, so a change
of policy, or the question what a rule alone rejects, needs no second look at the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
#: Words of the windows whose repetition is measured.
REPEAT_WINDOW = 8

#: Rules by bit: each names the condition under which a document fails.
RULES = {
    "few_words": "n_words < 20",
    "repeated_windows": "100 * n_repeat_words > 30 * n_words",
    "many_symbols": "5 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "shouting": "10 * n_shouts > n_words",
    "odd_word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
}

BASE = ("few_words", "repeated_windows")
#: Rule sets by version.
POLICIES = {
    "base": BASE,
    "v1": (*BASE, "many_symbols", "repeated_lines", "shouting", "odd_word_length"),
}


def policy_mask(policy: str) -> int:
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in POLICIES[policy])


def _repeat_words(rows: DataFrame) -> DataFrame:
    """Adds n_repeat_words: words inside windows that occur twice or more in their text."""
    n = REPEAT_WINDOW
    window = ", ".join(f"get(codes, i + {k})" for k in range(n))
    return (rows
            .withColumn("codes", F.expr("transform(words, w -> xxhash64(w))"))
            .withColumn("windows", F.expr(
                f"if(size(codes) < {n}, array(), transform(sequence(0, size(codes) - {n}), i -> xxhash64({window})))"))
            .withColumn("ordered", F.expr(
                "if(size(array_distinct(windows)) < size(windows), "
                "sort_array(transform(windows, (w, i) -> struct(w as code, i as at))), null)"))
            .withColumn("places", F.expr(
                "sort_array(transform(filter(ordered, (w, i) -> w.code <=> get(ordered, i - 1).code "
                "or w.code <=> get(ordered, i + 1).code), w -> w.at))"))
            .withColumn("n_repeat_words", F.expr(
                f"coalesce(aggregate(places, struct(0L as total, -{n} as last), "
                f"(a, at) -> struct(a.total + least({n}, at - a.last) as total, at as last), a -> a.total), 0L)"))
            .drop("codes", "windows", "ordered", "places"))


def quality_ledger(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Measurements and ``failures``, the bits of failed rules, for each row of ``docs``.

    ``keep`` names columns of ``docs`` to carry, doc_id by default. A null text has no words.
    """
    rows = (docs.select(F.struct(*(keep or ["doc_id"])).alias("kept_columns"),
                        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("body"))
            .withColumn("words", F.regexp_extract_all("body", F.lit(WORD), 0))
            .withColumn("lines", F.expr(r"filter(split(body, '\n'), l -> l rlike '[^\\x20\\x09-\\x0D]')")))
    measured = (_repeat_words(rows)
                .withColumn("n_words", F.size("words").cast("long"))
                .withColumn("word_chars", F.length(F.array_join("words", "")).cast("long"))
                .withColumn("n_symbols", F.regexp_count("body", F.lit(SYMBOLS)).cast("long"))
                .withColumn("n_shouts", F.regexp_count("body", F.lit("!!")).cast("long"))
                .withColumn("n_lines", F.size("lines").cast("long"))
                .withColumn("n_dup_lines", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long")))
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(0) for i, rule in enumerate(RULES.values())]
    failures: Column = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    ledger = measured.select("kept_columns", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                             "n_lines", "n_shouts", failures.cast("long").alias("failures"))
    # A generator stops filters on the ledger from being pushed down, which would repeat the
    # measurements inside the filter, once for every use.
    return ledger.select(F.inline(F.array(F.struct("*")))).select(
        "kept_columns.*", *[c for c in ledger.columns if c != "kept_columns"])


def fails(policy: str) -> Column:
    """Whether a ledger row fails any rule of a policy."""
    return F.col("failures").bitwiseAND(F.lit(policy_mask(policy))) != 0


def rule_ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """Per rule of a policy: documents that fail it, and documents it alone rejects, which
    the policy would keep without it."""
    failed = F.col("failures").bitwiseAND(F.lit(policy_mask(policy)))
    combinations = ledger.groupBy(failed.alias("failed")).agg(F.count("*").alias("n"))
    rules = F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(policy_mask(policy) & (1 << i)).alias("bit"))
                      for i, name in enumerate(RULES) if name in POLICIES[policy]])
    return (combinations.select("failed", "n", F.explode(rules).alias("r"))
            .groupBy(F.col("r.rule").alias("rule"))
            .agg(F.sum(F.when(F.expr("failed & r.bit != 0"), F.col("n")).otherwise(0)).alias("rejected"),
                 F.sum(F.when(F.expr("failed = r.bit"), F.col("n")).otherwise(0)).alias("rejected_alone")))


def keep_good_documents(docs: DataFrame, policy: str = "v1") -> DataFrame:
    """The rows of ``docs`` that pass every rule of a policy, with their own columns."""
    ledger = quality_ledger(docs.select("text", F.struct("*").alias("doc")), keep=["doc"])
    return ledger.where(~fails(policy)).select("doc.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements of every document, whether it fails the base rules and whether the
    current policy keeps it."""
    ledger = quality_ledger(spark.read.parquet(f"{folder}/documents.parquet"))
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         fails("base").alias("base_failed"), (~fails("v1")).alias("kept"), "failures")
