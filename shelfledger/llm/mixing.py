"""Mixing sources to target weights by systematic sampling.

Every document of a source is expected ``target / source size`` times in the mix. The
documents of a source stand in a fixed order; the running sum of their expected copies starts
at a random offset between 0 and 1, and a document is taken once for each whole number that
the sum passes on it. The order goes by size class, so long and short documents are taken at
the same rate and the words taken come near the target.

The running sum needs each document's rank within its source. No task sees a whole source: the
rank is the sum of counts of earlier size classes, of earlier blocks within the class and of
earlier documents within the block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfledger.sources.storage import run_store

WEIGHTS = (5, 2, 1)
#: Words of the whole mix per word of all sources.
SHARE = 1.5
#: No source, and so no document, is taken more often than this.
MAX_REPEATS = 2
#: Blocks of each size class of a source.
BLOCKS = 256
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights=WEIGHTS, share: float = SHARE,
                   max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Target words per source from rows of (source, size).

    Sources in code point order, null last, take the weights in turn. Targets share
    ``share`` times all words by weight; where one would exceed ``max_repeats`` times its
    source it stops there and the others share the excess. Sorted by the level at which they
    fill up, the common level of the sources that never fill is the highest one that any
    prefix of full sources leaves for the rest.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_level = Window.orderBy(F.col("cap") / F.col("weight"), "number")
    everything = Window.partitionBy()
    return (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("number", F.row_number().over(by_name))
            .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                               (F.col("number") - 1) % len(weights) + 1))
            .withColumn("cap", F.col("source_size") * F.lit(float(max_repeats)))
            .withColumn("full", F.coalesce(F.sum("cap").over(by_level.rowsBetween(Window.unboundedPreceding, -1)),
                                           F.lit(0.0)))
            .withColumn("open", F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing)))
            .withColumn("level", (F.sum("source_size").over(everything) * share - F.col("full")) / F.col("open"))
            .withColumn("target", F.least("cap", F.max("level").over(everything) * F.col("weight")))
            .select("source", "number", "source_size", "target"))


def draw_copies(rows: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """Adds number, source_size, target and ``copies`` to rows of (doc_id, source, size, ...)."""
    group = ["number", "size_class"]
    block = [*group, "block"]
    rows = (rows.join(targets.withColumnRenamed("source", "target_source"),
                      F.col("source").eqNullSafe(F.col("target_source"))).drop("target_source")
            .withColumn("size_class", F.floor(8 * F.log2(F.col("size") + 1)).cast("int"))
            .withColumn("place", F.xxhash64("doc_id", "size", F.lit(seed)))
            .withColumn("block", F.pmod("place", F.lit(BLOCKS)).cast("int")))
    counts = rows.groupBy(*block).agg(F.count("*").alias("n"))
    classes = counts.groupBy(*group).agg(F.sum("n").alias("n"))
    before = Window.unboundedPreceding, -1
    classes = classes.select(*group, F.coalesce(
        F.sum("n").over(Window.partitionBy("number").orderBy("size_class").rowsBetween(*before)),
        F.lit(0)).alias("classes_before"))
    blocks = (counts.withColumn("blocks_before", F.coalesce(
        F.sum("n").over(Window.partitionBy(*group).orderBy("block").rowsBetween(*before)), F.lit(0)))
        .join(classes, group).select(*block, (F.col("classes_before") + F.col("blocks_before")).alias("before")))
    rate = F.col("target") / F.col("source_size")
    offset = F.pmod(F.xxhash64("number", F.lit(seed)), F.lit(1 << 20)) / F.lit(float(1 << 20))
    return (rows.withColumn("rank", F.row_number().over(Window.partitionBy(*block).orderBy("place", "doc_id", "size")))
            .join(blocks, block)
            .withColumn("rank", F.col("rank") + F.col("before"))
            .withColumn("copies", F.when(F.col("source_size") > 0,
                                         F.floor(rate * F.col("rank") + offset)
                                         - F.floor(rate * (F.col("rank") - 1) + offset)).otherwise(0).cast("int"))
            .drop("size_class", "place", "block", "rank", "before"))


def mix_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as it is taken, with its own columns.

    Documents without words weigh nothing and follow their source's rate.
    """
    rows = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.struct("*").alias("doc"))
    rows = draw_copies(rows, source_targets(rows.select("source", "size")), seed)
    return (rows.where("copies > 0")
            .select("doc", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")).select("doc.*"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many of its words a mix of all sources takes, with the size and the
    target of its source. Reruns take the same documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    sizes = run_store(spark, "source_mix").keep(
        "sizes", docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    return draw_copies(sizes, source_targets(sizes)).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")
