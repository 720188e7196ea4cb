"""Search for benchmark passages in documents.

The windows of all benchmark items form one Aho-Corasick automaton over words. Documents are
normalised like the items (lower case, words of digits, letters and non-ASCII characters) and
scanned once; hits are mapped back to character positions of the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfledger.sources.storage import cut_lineage

WINDOW = 10
#: Bytes of benchmark text in one automaton, which takes about 220 times as much memory in a worker.
PART_BYTES = 1 << 20

_WORD = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32
              for c in range(256))

_ROWS = pa.struct([("n_words", pa.int64()), ("hit", pa.list_(pa.int32())), ("item_ids", pa.list_(pa.string())),
                   ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))])
SCHEMA = "n_words long, hit array<int>, item_ids array<string>, spans array<struct<`start`: int, `end`: int>>"


def normalised_words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_FOLD).split()


def _code(number: int) -> str:
    """A number in digits of base 64, one character each."""
    code = ""
    while number or not code:
        code += chr(48 + number % 64)
        number //= 64
    return code


class BenchmarkAutomaton:
    """All windows of the items; an item shorter than a window is one window.

    Words stand between single spaces, each as the code of its number, which is shorter than the word.
    Words that no item has are empty.
    """

    def __init__(self, items: tuple[tuple[str, str], ...], window: int):
        self.codes: dict[bytes, str] = {}
        self.windows: list[tuple[int, int, tuple[str, ...]]] = []
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for item_id, text in items:
            codes = [self.codes.setdefault(word, _code(len(self.codes))) for word in normalised_words(text)]
            size = min(window, len(codes))
            for start in range(len(codes) - size + 1) if codes else ():
                key = f" {' '.join(codes[start:start + size])} "
                at = self.automaton.get(key, -1)
                if at < 0:
                    self.automaton.add_word(key, len(self.windows))
                    self.windows.append((len(key), size, (item_id,)))
                elif item_id not in self.windows[at][2]:
                    self.windows[at] = (len(key), size, (*self.windows[at][2], item_id))
        if self.windows:
            self.automaton.make_automaton()

    def scan(self, text: str | None) -> tuple[int, np.ndarray, set[str]]:
        """Number of words, positions of the words hit, and the items found."""
        words = normalised_words(text)
        found: set[str] = set()
        coded = f" {' '.join([self.codes.get(word, '') for word in words])} "
        hits = list(self.automaton.iter(coded)) if self.windows else []
        if not hits:
            return len(words), np.empty(0, dtype=np.int64), found
        spaces = np.flatnonzero(np.frombuffer(coded.encode(), dtype=np.uint8) == 32)
        change = np.zeros(len(words) + 1, dtype=np.int64)
        for end, at in hits:
            length, size, item_ids = self.windows[at]
            first = np.searchsorted(spaces, end - length + 1)
            change[first] += 1
            change[first + size] -= 1
            found.update(item_ids)
        return len(words), np.flatnonzero(np.cumsum(change[:-1])), found


@lru_cache(maxsize=1)
def benchmark_automaton(items: tuple[tuple[str, str], ...], window: int) -> BenchmarkAutomaton:
    """The automaton of some items, built once per Python process."""
    return BenchmarkAutomaton(items, window)


def original_spans(text: str, hit: np.ndarray) -> list[dict]:
    """Character ranges of runs of hit words in the text as it was given."""
    places = [m.span() for m in _WORD.finditer(text)]
    spans = []
    for run in np.split(hit, np.flatnonzero(np.diff(hit) > 1) + 1):
        spans.append({"start": places[run[0]][0], "end": places[run[-1]][1]})
    return spans


def _scan_for(rows: DataFrame, items: tuple[tuple[str, str], ...], window: int) -> DataFrame:
    """Adds the hits of some items to those that ``rows`` (doc, scanned, hit, item_ids) have already."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = benchmark_automaton(items, window)
        for batch in batches:
            out = []
            for text, earlier, item_ids in zip(*(batch.column(name) for name in ("scanned", "hit", "item_ids"))):
                text = text.as_py()
                n_words, hit, found = automaton.scan(text)
                if len(earlier):
                    hit = np.union1d(hit, earlier.values.to_numpy())
                    found.update(item_ids.as_py())
                out.append({"n_words": n_words, "hit": hit, "item_ids": sorted(found),
                            "spans": original_spans(text, hit) if len(hit) else []})
            yield pa.RecordBatch.from_arrays([batch.column("doc"), batch.column("scanned"), *pa.array(out, _ROWS).flatten()],
                                             names=["doc", "scanned", *(field.name for field in _ROWS)])

    return rows.select("doc", "scanned", "hit", "item_ids").mapInArrow(
        scan, f"doc {rows.schema['doc'].dataType.simpleString()}, scanned string, {SCHEMA}")


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                            keep: list[str] | None = None, part_bytes: int = PART_BYTES) -> DataFrame:
    """Rows of ``docs`` (all columns, or those in ``keep``) in struct ``doc`` with the number of their words, of words inside
    benchmark windows, the items found (sorted as strings) and the places in the text.

    A null text has no words. Items without words are never found. A benchmark of more than
    ``part_bytes`` is dealt to several automata of about that size (an item is never split). The
    documents are then scanned once for each, and written to the checkpoint folder in between.
    """
    items = (benchmark.where("text is not null")
             .select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text").distinct())
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, -(-size // part_bytes))
    rows = docs.select(F.struct(*(keep or ["*"])).alias("doc"), F.col("text").cast("string").alias("scanned"),
                       F.expr("cast(array() as array<int>)").alias("hit"),
                       F.expr("cast(array() as array<string>)").alias("item_ids"))
    for part in range(parts):
        chosen = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part)
        rows = _scan_for(cut_lineage(rows) if part else rows, tuple((r.item_id, r.text) for r in chosen.collect()), window)
    return rows.select("doc", "n_words", F.size("hit").cast("long").alias("n_hit"), "item_ids", "spans")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark window, with their own columns."""
    return find_benchmark_passages(docs, benchmark, window).where("n_hit = 0").select("doc.*")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many words lie inside benchmark passages and which items they are."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = find_benchmark_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"), keep=["doc_id"])
    return found.select("doc.doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
