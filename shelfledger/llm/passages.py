"""Removal of long passages that an earlier document already has.

A window is ``window`` consecutive words of one document. Every word covered by a window that
also starts in a document with a smaller id is removed, so each repeated passage stays in the
first document that has it.

1. Each window elects the phrase of ``phrase`` words with the smallest hash inside it. Equal
   windows elect the same phrase, so a phrase elected in one document only cannot belong to a
   repeated window. Elected phrases are grouped by hash to confirm those that recur, with the
   first document of each.
2. The recurring phrases of a few megabytes of documents are compiled into one Aho-Corasick
   automaton over word codes. The documents stream through it, which locates every occurrence.
3. Where all occurrences of a phrase have the same surroundings, its first document decides.
   Otherwise (edited copies, the ends of a shared passage) the windows around it are compared
   across documents by their own hashes.

Each step shuffles hashes grouped with partial aggregation or joined with skew splitting, so
a passage shared by a third of all documents is no hot spot, and no step pairs documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfledger.llm.words import blocks, list_column, mix, sliding_min
from shelfledger.sources.storage import run_store

WINDOW = 50
PHRASE = 16


def _runs(rows: np.ndarray, elected: np.ndarray) -> np.ndarray:
    """Where a run of windows begins that lie in one row and elect the same phrase."""
    new = np.ones(len(rows), dtype=bool)
    new[1:] = (elected[1:] != elected[:-1]) | (rows[1:] != rows[:-1])
    return np.flatnonzero(new)


def elected_phrases(docs: DataFrame, window: int, phrase: int) -> DataFrame:
    """Per document, the phrases its windows elect, each with a hash of its surroundings.

    The surroundings are all words of the consecutive windows that elect the phrase there.
    """
    def elect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for start, end, block in blocks(batch.column(1)):
                rows, at = block.phrase_starts(window)
                elected = sliding_min(block.phrase_hashes(phrase), window - phrase + 1)[at]
                begin = _runs(rows, elected)
                # Each window counts: where a phrase recurs, the first and last do not cover the rest.
                around = np.add.reduceat(mix(block.phrase_hashes(window)[at]), begin) if len(begin) else elected[:0]
                counts = np.bincount(rows[begin], minlength=end - start)
                yield pa.RecordBatch.from_arrays(
                    [ids[start:end],
                     list_column(elected[begin].view(np.int64), counts, pa.int64()),
                     list_column(around.view(np.int64), counts, pa.int64())],
                    names=["doc_id", "phrases", "surroundings"])

    return docs.select("doc_id", "text").mapInArrow(
        elect, "doc_id long, phrases array<long>, surroundings array<long>")


def recurring_phrases(elected: DataFrame) -> DataFrame:
    """Phrases elected in two documents or more: first document, and whether their
    surroundings differ anywhere."""
    return (elected.select("doc_id", F.explode(F.arrays_zip("phrases", "surroundings")).alias("p"))
            .groupBy(F.col("p.phrases").alias("phrase"))
            .agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"),
                 (F.min("p.surroundings") != F.max("p.surroundings")).alias("varies"))
            .where("first_doc < last_doc").drop("last_doc"))


class PhraseAutomaton:
    """An Aho-Corasick automaton over word codes for the recurring phrases of some documents."""

    def __init__(self, codes: np.ndarray, starts: np.ndarray, size: int):
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE)
        self.size = size
        for number, start in enumerate(starts.tolist()):
            self.automaton.add_word(tuple(codes[start:start + size].tolist()), number)
        if len(starts):
            self.automaton.make_automaton()

    def locate(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start positions and phrase numbers of every occurrence."""
        if not len(self.automaton):
            return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
        found = np.array(list(self.automaton.iter(tuple(codes.tolist()))), dtype=np.int64)
        found = found.reshape(-1, 2)
        return found[:, 0] - self.size + 1, found[:, 1]


def _covered(n_words: int, starts: np.ndarray, window: int) -> np.ndarray:
    """Marks the words covered by windows at the given positions."""
    change = np.zeros(n_words + 1, dtype=np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + window, -1)
    return np.cumsum(change[:-1]) > 0


def _locate_windows(docs: DataFrame, window: int, phrase: int) -> DataFrame:
    """Streams documents with their recurring phrases through the automata.

    Returns per document the starts of the windows that its phrases settle (``settled``), and
    starts and hashes of those still to be compared (``open_starts``, ``open_hashes``).
    """
    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, known = (batch.column(i) for i in range(3))
            for start, end, block in blocks(texts):
                part = known[start:end]
                per_row = part.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                flat = part.flatten()
                hot = flat.field(0).to_numpy(zero_copy_only=False).view(np.uint64)
                first_doc = flat.field(1).to_numpy(zero_copy_only=False)
                varies = flat.field(2).to_numpy(zero_copy_only=False).astype(bool)
                settled, settled_n, starts, hashes, open_n = [], [], [], [], []
                if len(hot):
                    grams = block.phrase_hashes(phrase)
                    elected = sliding_min(grams, window - phrase + 1)
                    windows = block.phrase_hashes(window)
                    codes = (block.hashes >> np.uint64(32)).astype(np.int64)
                    hot, index = np.unique(hot, return_index=True)
                    first_doc, varies = first_doc[index], varies[index]
                    slot = np.minimum(np.searchsorted(hot, grams), len(hot) - 1)
                    places = np.flatnonzero(hot[slot] == grams)
                    numbers, index = np.unique(slot[places], return_index=True)
                    automaton = PhraseAutomaton(codes, places[index], phrase)
                for row in range(end - start):
                    a, b = int(block.first[row]), int(block.first[row + 1])
                    done = later = np.empty(0, dtype=np.int64)
                    if per_row[row]:
                        at, number = automaton.locate(codes[a:b])
                        number = numbers[number]
                        # The windows around an occurrence that elect this very phrase.
                        near = at[:, None] - np.arange(window - phrase + 1)[None, :]
                        ok = (near >= 0) & (near <= b - a - window)
                        ok &= elected[np.where(ok, near + a, 0)] == hot[number][:, None]
                        near, number = near[ok], np.repeat(number, ok.sum(axis=1))
                        near, index = np.unique(near, return_index=True)
                        number = number[index]
                        later = near[varies[number]]
                        done = near[~varies[number] & (first_doc[number] < ids[start + row].as_py())]
                        starts.append(later)
                        hashes.append(windows[later + a])
                        settled.append(done)
                    settled_n.append(len(done))
                    open_n.append(len(later))
                none = [np.empty(0, dtype=np.int64)]
                yield pa.RecordBatch.from_arrays(
                    [ids[start:end], texts[start:end],
                     list_column(np.concatenate(settled or none), np.array(settled_n), pa.int32()),
                     list_column(np.concatenate(starts or none), np.array(open_n), pa.int32()),
                     list_column(np.concatenate(hashes or none).view(np.int64), np.array(open_n),
                                 pa.int64())],
                    names=["doc_id", "text", "settled", "open_starts", "open_hashes"])

    return docs.mapInArrow(locate, "doc_id long, text string, settled array<int>, "
                                   "open_starts array<int>, open_hashes array<long>")


def _cut(docs: DataFrame, window: int) -> DataFrame:
    """Removes the words under the windows listed in ``settled`` and ``repeated``."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, settled, repeated = (batch.column(i) for i in range(4))
            sizes, removed, kept = [], [], []
            for i in range(len(ids)):
                words = (texts[i].as_py() or "").encode().split()
                sizes.append(len(words))
                starts = np.concatenate([np.asarray(c[i].values if c[i].is_valid else [], dtype=np.int64)
                                         for c in (settled, repeated)])
                if len(starts):
                    gone = _covered(len(words), starts, window)
                    words = [w for w, g in zip(words, gone.tolist()) if not g]
                removed.append(sizes[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())],
                names=["doc_id", "n_words", "n_removed", "kept_text"])

    return docs.mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept_text string")


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW, phrase: int = PHRASE) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): n_words, n_removed and ``kept_text``, the
    words that stay, joined by single spaces.

    A null or empty text has no words and an empty ``kept_text``; texts shorter than a window
    stay whole. Rows that share a doc_id belong to one document, so they never remove words
    from each other. A null doc_id removes nothing and loses nothing. Other columns are ignored.
    """
    store = run_store(docs.sparkSession, "repeated_passages")
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    elected = store.keep("elected", elected_phrases(docs.where("doc_id is not null"), window, phrase))
    # Stored, so that the joins shuffle both sides and adaptive execution can split a hot key.
    recurring = store.keep("recurring", recurring_phrases(elected))
    per_doc = (elected.select("doc_id", F.explode(F.array_distinct("phrases")).alias("phrase"))
               .join(recurring, "phrase")
               .groupBy("doc_id").agg(F.collect_list(F.struct("phrase", "first_doc", "varies")).alias("known")))
    located = store.keep("located", _locate_windows(docs.join(per_doc, "doc_id", "left"), window, phrase))
    # Rows may share a doc_id, so positions are told apart by the text they belong to.
    located = located.withColumn("content", F.xxhash64("text"))
    open_windows = located.select("doc_id", "content",
                                  F.explode(F.arrays_zip("open_starts", "open_hashes")).alias("w"))
    firsts = store.keep("firsts", open_windows.groupBy(F.col("w.open_hashes").alias("hash"))
                        .agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
                        .where("first_doc < last_doc"))
    repeated = (open_windows.select("doc_id", "content", F.col("w.open_starts").alias("at"), F.col("w.open_hashes").alias("hash"))
                .join(firsts, "hash").where("doc_id > first_doc")
                .groupBy("doc_id", "content").agg(F.collect_list("at").alias("repeated")))
    return _cut(located.select("doc_id", "content", "text", "settled")
                .join(repeated, ["doc_id", "content"], "left")
                .select("doc_id", "text", "settled", "repeated"), window)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words each document keeps once passages of 50 words or more that an earlier document
    has are removed, with a digest of what stays."""
    kept = remove_repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text"), 256).alias("kept_sha256"))
