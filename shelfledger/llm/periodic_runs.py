"""Passages that repeat the same words over and over.

A run is a stretch of consecutive words with a smallest period p, which means that words p apart
are equal. It has at least ``MIN_REPEATS`` periods and ``MIN_WORDS`` words, and neither neighbour
could be added to it.

Each run holds its period as a Lyndon word, one that is smaller than all its own suffixes, in the
order of the words or in the reverse order. The longest Lyndon word at a position ends before the
next smaller suffix, so each position gives one candidate for either order. A candidate is
extended as far as the text before and after it agrees with itself one period away. How far
that is follows from suffix trees of the text and of its reversal in constant time.

Trees are built where runs can be. Inside a run every four words stand one period earlier too,
so a stretch without such words is left out. Texts are handled one by one within a task, whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfledger.llm.suffix_tree import SuffixTree
from shelfledger.llm.words import Block, blocks, mix

MIN_REPEATS = 4
MIN_WORDS = 6
#: Words that must recur together for a stretch to be searched. A run has two such places at least.
GRAM = 4

RUN = "struct<`start`: long, length: long, period: long>"


def next_smaller(values: list[int]) -> np.ndarray:
    """For each value the position of the next smaller one, or the number of values."""
    out, waiting = [len(values)] * len(values), []
    for at, value in enumerate(values):
        while waiting and values[waiting[-1]] > value:
            out[waiting.pop()] = at
        waiting.append(at)
    return np.array(out)


def periodic_runs(words: np.ndarray) -> np.ndarray:
    """All runs among ``words`` (any numbers), as rows of start, period and length, in order."""
    size = len(words)
    codes = np.unique(words, return_inverse=True)[1] + 1
    tree = SuffixTree(codes)
    starts, periods = [], []
    for rank in (tree.rank, -tree.rank):
        period = next_smaller(rank[:-1].tolist()) - np.arange(size)
        found = np.flatnonzero(period * MIN_REPEATS <= size)
        starts.append(found)
        periods.append(period[found])
    start, period = np.concatenate(starts), np.concatenate(periods)
    after = period + tree.common_prefix(start, start + period)
    # The first candidate of a run starts within its first period.
    long = after > np.maximum(MIN_WORDS, MIN_REPEATS * period) - period
    start, period, after = start[long], period[long], after[long]
    if not len(start):
        return np.empty((0, 3), dtype=np.int64)
    before = SuffixTree(codes[::-1]).common_prefix(size - start, size - start - period)
    runs = np.stack([start - before, period, before + after], axis=1)
    runs = runs[runs[:, 2] >= np.maximum(MIN_WORDS, MIN_REPEATS * period)]
    return np.unique(runs, axis=0)


def stretches(block: Block) -> Iterator[tuple[int, int]]:
    """Ranges of words, each within one row, outside which there are no runs."""
    rows, at = block.phrase_starts(GRAM)
    grams = mix(block.phrase_hashes(GRAM)[at] + mix(rows.astype(np.uint64)))
    order = np.argsort(grams, kind="stable")
    same = grams[order[1:]] == grams[order[:-1]]
    distance = np.zeros(len(block.hashes) + 1, dtype=np.int64)
    distance[at[order[1:][same]]] = (at[order[1:]] - at[order[:-1]])[same]
    recurs = np.diff(np.concatenate([[False], distance > 0]).astype(np.int8))
    begins, ends = np.flatnonzero(recurs == 1), np.flatnonzero(recurs == -1)
    if not len(begins):
        return
    nearest = np.minimum.reduceat(np.where(distance > 0, distance, len(distance)), begins)
    # A run of length n and period p has n - p - GRAM + 1 such places in a row.
    spare = ends - begins + GRAM - 1
    possible = spare >= np.maximum(MIN_WORDS, MIN_REPEATS * nearest) - nearest
    begins, ends, spare = begins[possible], ends[possible], spare[possible]
    if not len(begins):
        return
    row_start = block.first[np.searchsorted(block.first, begins, side="right") - 1]
    begins = np.maximum(begins - spare // (MIN_REPEATS - 1), row_start)
    order = np.argsort(begins, kind="stable")
    begins, reach = begins[order], np.maximum.accumulate(ends[order] + GRAM - 1)
    apart = np.flatnonzero(begins[1:] >= reach[:-1])
    yield from zip(begins[np.append(0, apart + 1)].tolist(), reach[np.append(apart, len(reach) - 1)].tolist())


def kept_texts(block: Block, dropped: np.ndarray) -> pa.Array:
    """The words of each row that are not dropped, joined by single spaces."""
    kept = np.flatnonzero(~dropped)
    change = np.zeros(len(block.data) + 1, dtype=np.int8)
    change[block.starts[kept]] += 1
    change[block.ends[kept]] -= 1
    stays = np.cumsum(change, dtype=np.int8)[:-1].astype(bool)
    row = np.searchsorted(block.first, kept, side="right")
    spaces = block.ends[kept[:-1][row[1:] == row[:-1]]]
    data = block.data.copy()
    data[spaces] = 32
    stays[spaces] = True
    offsets = np.concatenate([[0], np.cumsum(stays)])[block.offsets]
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int64)),
                                            pa.py_buffer(data[stays])).cast(pa.string())


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end, block in blocks(batch.column(1)):
            found = [np.empty((0, 3), dtype=np.int64)]
            for first, last in stretches(block):
                found.append(periodic_runs(block.hashes[first:last]) + [first, 0, 0])
            runs = np.concatenate(found)
            change = np.zeros(len(block.hashes) + 1, dtype=np.int64)
            first, period, length = runs.T
            np.add.at(change, first + period, 1)
            np.add.at(change, first + length, -1)
            row = np.searchsorted(block.first, first, side="right") - 1
            structs = pa.StructArray.from_arrays(
                [pa.array(c) for c in (first - block.first[row], length, period)], names=["start", "length", "period"])
            offsets = np.searchsorted(row, np.arange(end - start + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)[start:end], pa.array(block.counts, pa.int64()),
                 pa.ListArray.from_arrays(offsets, structs), kept_texts(block, np.cumsum(change[:-1]) > 0)],
                names=["doc_id", "n_words", "runs", "collapsed"])


def find_periodic_runs(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): n_words, ``runs`` (start, length, period in words, by
    start and period) and ``collapsed``, the words left when each run keeps its first period only,
    joined by single spaces.

    Null and empty texts have no words, no runs and an empty ``collapsed``. Rows that share a doc_id
    or have none are searched each by itself. Other columns are ignored.
    """
    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(_search, f"doc_id long, n_words long, runs array<{RUN}>, collapsed string"))


def run_digests(found: DataFrame) -> DataFrame:
    """Number of runs, the longest run of each text and digests of its runs and of what is left."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("back"), (-r["period"]).alias("shorter"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (found.withColumn("longest", longest)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.back")).alias("start"),
                    "longest.length", (-F.col("longest.shorter")).alias("period"),
                    F.expr("1000 * longest.length div -longest.shorter").alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                    F.sha2("collapsed", 256).alias("collapsed_sha256")))


def document_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of the periodic runs in every document."""
    return run_digests(find_periodic_runs(spark.read.parquet(f"{folder}/documents.parquet")))
