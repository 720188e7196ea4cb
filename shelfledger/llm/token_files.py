"""Token-id files compressed by a Re-Pair grammar.

Documents are encoded in doc_id order and dealt to shards. Within a shard, frequent pairs of
neighbouring ids are replaced by new symbols, again and again; the file keeps the rules and
the length of every symbol's expansion, so a single document is decoded without its
neighbours. Pairs never reach across documents.

File layout, little endian: the magic ``IDGRAM01``; documents, symbols, rules and the first new
symbol as u64; per document its first symbol (u64, with the end of the last one) and number of
ids (u64); per rule left and right symbol (u32 each) and expansion length (u32); then the
symbols (u16, or u32 where the first new symbol is 65536 or more).
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfledger.llm.shared_files import new_name, resolve, spread, store_folder
from shelfledger.llm.words import Block, blocks, text_buffers
from shelfledger.sources.storage import run_store

MAGIC = b"IDGRAM01"
END_ID = 2
#: Ids of a shard; a longer document is a shard of its own.
SHARD_IDS = 2_000_000
RULES_PER_ROUND = 2048
#: A pair must occur this often in a shard to be worth a rule.
MIN_PAIRS = 16
MAX_WORDS = 1_000_000


_LETTER, _MARK, _OTHER = 1, 2, 3
_KINDS = np.full(256, _OTHER, dtype=np.uint8)
_KINDS[[9, 10, 11, 12, 13, 32]] = 0
_KINDS[[*range(48, 58), *range(65, 91), *range(97, 123)]] = _LETTER
_KINDS[list(b".,;:!?")] = _MARK


def around_marks(data: np.ndarray) -> np.ndarray:
    """Positions between an ASCII letter or digit and a group of punctuation marks with nothing but
    letters, digits or white space beside it. Such a group is encoded by itself."""
    kinds = _KINDS[data]
    change = np.flatnonzero(kinds[1:] != kinds[:-1]) + 1
    before, after = kinds[change - 1], kinds[change]
    other = np.concatenate([[False], (before == _OTHER) | (after == _OTHER), [False]])
    # The other end of the group is the next change after its start and the last one before its end.
    starts = (before == _LETTER) & (after == _MARK) & ~other[2:]
    ends = (before == _MARK) & (after == _LETTER) & ~other[:-2]
    return change[starts | ends]


class WordEncoder:
    """Encodes texts by their words, for lower-casing tokenizers that drop white space, split words
    from punctuation and never join them again. The tokenizers library encodes each new word once;
    its ids are kept under the word's hash."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.clear()

    def clear(self) -> None:
        self.hashes = np.empty(0, dtype=np.uint64)
        self.slots = np.empty(0, dtype=np.int64)
        self.ids = np.empty(0, dtype="<u4")
        self.ends = np.zeros(1, dtype=np.int64)

    def _learn(self, block: Block, hashes: np.ndarray, first: np.ndarray) -> None:
        """Encodes the words that the block has at the given places; their hashes are sorted."""
        starts, sizes = block.starts[first], block.ends[first] - block.starts[first] + 1
        ends = np.cumsum(sizes)
        text = np.append(block.data, np.uint8(0))[np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1])]
        text[ends - 1] = 32
        encoding = self.tokenizer.encode(text.tobytes().decode(), add_special_tokens=False)
        at = np.array(encoding.offsets, dtype=np.int64).reshape(-1, 2)[:, 0]
        # Offsets count characters, which have one byte each that does not continue another.
        ends = np.searchsorted(at, np.cumsum((text & 0xC0) != 0x80)[ends - 1])
        place = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, place, hashes)
        self.slots = np.insert(self.slots, place, np.arange(len(first)) + len(self.slots))
        self.ends = np.append(self.ends, len(self.ids) + ends)
        self.ids = np.append(self.ids, np.array(encoding.ids, dtype="<u4"))

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text as little-endian 32-bit numbers."""
        data, _ = text_buffers(texts)
        # Special tokens are told apart by case, other words are not.
        special = b"<|" in memoryview(data).tobytes() if len(data) else False
        for _, _, block in blocks(texts, fold_case=not special, cut=around_marks):
            if len(self.slots) > MAX_WORDS:
                self.clear()
            hashes, inverse = np.unique(block.hashes, return_inverse=True)
            place = np.searchsorted(self.hashes, hashes)
            new = np.append(self.hashes, np.uint64(0))[place] != hashes
            new |= place == len(self.hashes)
            if new.any():
                one_place = np.empty(len(hashes), dtype=np.int64)
                one_place[inverse] = np.arange(len(inverse))
                self._learn(block, hashes[new], one_place[new])
                place = np.searchsorted(self.hashes, hashes)
            slots = self.slots[place][inverse]
            begins = self.ends[slots]
            sizes = self.ends[slots + 1] - begins
            ends = np.append(0, np.cumsum(sizes))
            ids = self.ids[np.repeat(begins - ends[:-1], sizes) + np.arange(ends[-1])].tobytes()
            cuts = (4 * ends[block.first]).tolist()
            yield from (ids[a:b] for a, b in zip(cuts, cuts[1:]))


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """The encoder for a tokenizer file, one per Python process."""
    return WordEncoder(path)


class Grammar(NamedTuple):
    first_rule: int
    rules: np.ndarray
    lengths: np.ndarray


def symbol_type(first_rule: int) -> str:
    """Symbols take 16 bits where the vocabulary leaves room for rules, else 32."""
    return "<u2" if first_rule < 1 << 16 else "<u4"


def _slots(pairs: np.ndarray) -> np.ndarray:
    """A hash of 20 bits."""
    wide = pairs.dtype == np.uint64
    return (pairs * (np.uint64(0x9E3779B97F4A7C15) if wide else np.uint32(2654435761))) >> pairs.dtype.type(44 if wide else 12)


def _frequent_pairs(pairs: np.ndarray, slots: np.ndarray, counts: np.ndarray, most: int) -> np.ndarray:
    """The most frequent pairs, one at most for each hash slot. Counts by slot find the
    candidates, which are then counted exactly."""
    large = counts[counts >= MIN_PAIRS]
    least = int(np.partition(large, -most)[-most]) if len(large) > most else MIN_PAIRS
    values, counts = np.unique(pairs[(counts >= least)[slots]], return_counts=True)
    order = np.argsort(-counts, kind="stable")[:most]
    values = values[order[counts[order] >= MIN_PAIRS]]
    return values[np.sort(np.unique(_slots(values), return_index=True)[1])]


def compress(ids: np.ndarray, ends: np.ndarray, first_rule: int) -> tuple[np.ndarray, np.ndarray, Grammar]:
    """Symbols, the end of each document among them, and the grammar.

    ``ends`` holds the end of each document among the ids; all ids are below ``first_rule``.
    Pairs are replaced until none is frequent or no symbol is left. A pair that is rare once stays
    so unless it has a new symbol, so each round looks only at the places still ``open``.
    """
    bits = 8 * np.dtype(symbol_type(first_rule)).itemsize
    kind, half = (np.uint32, 16) if bits == 16 else (np.uint64, 32)
    symbols, rules, lengths = ids.astype(np.uint32), [], [np.ones(first_rule, dtype=np.uint32)]
    filled = np.diff(ends, prepend=0) > 0
    last = np.zeros(len(symbols), dtype=bool)
    last[ends[filled] - 1] = True
    open_ = np.flatnonzero(~last)
    next_symbol = first_rule
    while len(open_) and (room := min(RULES_PER_ROUND, (1 << bits) - next_symbol)) > 0:
        pairs = (symbols[open_].astype(kind) << kind(half)) | symbols[open_ + 1]
        slots = _slots(pairs)
        counts = np.bincount(slots.astype(np.int64), minlength=1 << 20)
        often = counts[slots] >= MIN_PAIRS
        open_, pairs, slots = open_[often], pairs[often], slots[often]
        chosen = _frequent_pairs(pairs, slots, counts, room)
        if not len(chosen):
            break
        numbers = np.zeros(1 << 20, dtype=np.uint16)
        numbers[_slots(chosen)] = np.arange(len(chosen))
        number = numbers[slots]
        found = chosen[number] == pairs
        places, number = open_[found], number[found]
        # Where matches overlap, every second one of the run counts.
        run = np.ones(len(places), dtype=bool)
        run[1:] = np.diff(places) > 1
        begins = np.flatnonzero(run)
        second = (np.arange(len(places)) - begins[np.cumsum(run) - 1]) % 2 == 1
        places, number = places[~second], number[~second]
        symbols[places] = next_symbol + number.astype(np.uint32)
        last[places] = last[places + 1]
        keep, look = np.ones(len(symbols), dtype=bool), np.zeros(len(symbols), dtype=bool)
        keep[places + 1] = False
        look[open_] = look[places] = look[places - 1] = True
        symbols, last = symbols[keep], last[keep]
        open_ = np.flatnonzero(look[keep] & ~last)
        left, right = chosen >> kind(half), chosen & kind((1 << half) - 1)
        known = np.concatenate(lengths)
        rules.append(np.stack([left, right], axis=1).astype(np.uint32))
        lengths.append(known[left] + known[right])
        next_symbol += len(chosen)
    rules = np.concatenate(rules) if rules else np.empty((0, 2), dtype=np.uint32)
    ends = np.append(0, np.flatnonzero(last) + 1)[np.cumsum(filled)]
    return symbols, ends, Grammar(first_rule, rules, np.concatenate(lengths)[first_rule:])


def expand(symbols: np.ndarray, grammar: Grammar) -> np.ndarray:
    """The ids behind symbols, level by level of the grammar."""
    symbols = symbols.astype(np.uint32)
    while len(made := np.flatnonzero(symbols >= grammar.first_rule)):
        sizes = np.ones(len(symbols), dtype=np.int64)
        sizes[made] = 2
        at = np.cumsum(sizes) - sizes
        rule = grammar.rules[symbols[made] - grammar.first_rule]
        out = np.empty(len(symbols) + len(made), dtype=np.uint32)
        out[at] = symbols
        out[at[made]], out[at[made] + 1] = rule[:, 0], rule[:, 1]
        symbols = out
    return symbols


def shard_bytes(documents: list[bytes], first_rule: int) -> bytes:
    """A shard file from the ids of its documents."""
    sizes = np.array([len(d) // 4 for d in documents], dtype=np.uint64)
    ids = np.frombuffer(b"".join(documents), dtype="<u4")
    symbols, ends, grammar = compress(ids, np.cumsum(sizes).astype(np.int64), first_rule)
    header = struct.pack("<4Q", len(documents), len(symbols), len(grammar.rules), first_rule)
    return b"".join([MAGIC, header, np.append(0, ends).astype("<u8").tobytes(), sizes.astype("<u8").tobytes(),
                     grammar.rules.astype("<u4").tobytes(), grammar.lengths.astype("<u4").tobytes(),
                     symbols.astype(symbol_type(first_rule)).tobytes()])


class Shard:
    """Random access to the documents of one file; reads only what a document needs."""

    def __init__(self, file):
        self.file = file
        if file.read(8) != MAGIC:
            raise ValueError("not a token-id file")
        self.n_docs, self.n_symbols, n_rules, first_rule = struct.unpack("<4Q", file.read(32))
        array = lambda kind, n: np.frombuffer(file.read(n * np.dtype(kind).itemsize), dtype=kind)
        self.ends, self.sizes = array("<u8", self.n_docs + 1).astype(np.int64), array("<u8", self.n_docs)
        self.grammar = Grammar(first_rule, array("<u4", 2 * n_rules).reshape(-1, 2), array("<u4", n_rules))
        self.data = file.tell()

    def ids(self, start: int, end: int) -> np.ndarray:
        """Ids of the documents from ``start`` up to ``end``."""
        a, b = int(self.ends[start]), int(self.ends[end])
        kind = np.dtype(symbol_type(self.grammar.first_rule))
        self.file.seek(self.data + kind.itemsize * a)
        return expand(np.frombuffer(self.file.read(kind.itemsize * (b - a)), dtype=kind), self.grammar)


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int = END_ID) -> DataFrame:
    """Writes the ids of all texts in doc_id order, ``end_id`` after each document.

    Returns a row per file: its name, ``start`` (ids in all files before it) and the doc_ids in
    it. A null text is empty; rows with the same doc_id are ordered by text, rows without one
    come first.
    """
    end = struct.pack("<I", end_id)
    first_rule = max(end_id, *Tokenizer.from_file(tokenizer).get_vocab(with_added_tokens=True).values()) + 1
    schema = pa.schema([("part", pa.int32()), ("file", pa.string()), ("before", pa.int64()), ("n_ids", pa.int64()),
                        ("doc_ids", pa.list_(pa.int64()))])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = word_encoder(tokenizer), TaskContext.get().partitionId()
        doc_ids, documents, size, before = [], [], 0, 0

        def flush() -> pa.RecordBatch:
            name = new_name(folder, ".ids")
            fs, path = resolve(name)
            with fs.open_output_stream(path, compression=None) as f:
                f.write(shard_bytes(documents, first_rule))
            return pa.RecordBatch.from_pylist(
                [{"part": part, "file": name, "before": before, "n_ids": size, "doc_ids": doc_ids}], schema)

        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1))):
                if documents and size + len(ids) // 4 + 1 > SHARD_IDS:
                    yield flush()
                    before += size
                    doc_ids, documents, size = [], [], 0
                doc_ids.append(doc_id)
                documents.append(ids + end)
                size += len(ids) // 4 + 1
        if documents:
            yield flush()

    n = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .repartitionByRange(n, "doc_id").sortWithinPartitions("doc_id", "text")
            .mapInArrow(write, "part int, file string, before long, n_ids long, doc_ids array<long>"))


def with_starts(files: DataFrame) -> DataFrame:
    """Adds ``start``, the ids in all files before each; one row per written part is summed."""
    parts = files.groupBy("part").agg(F.sum("n_ids").alias("part_ids"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("part_ids").over(earlier), F.lit(0)).alias("parts_before"))
    return files.join(parts, "part").select(
        "file", "doc_ids", (F.col("parts_before") + F.col("before")).alias("start"))


def read_token_files(files: DataFrame) -> DataFrame:
    """Per document, where its ids start among all ids, how many there are and their CRC-32."""
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, doc_ids, start in zip(*(column.to_pylist() for column in batch.columns)):
                fs, path = resolve(name)
                with fs.open_input_file(path) as f:
                    shard = Shard(f)
                    data = shard.ids(0, shard.n_docs).astype("<u4").tobytes()
                ends = np.append(0, np.cumsum(shard.sizes)).astype(np.int64).tolist()
                yield pa.RecordBatch.from_pylist(
                    [{"doc_id": doc_id, "start": start + a, "n_tokens": b - a, "ids_crc32": zlib.crc32(data[4 * a:4 * b])}
                     for doc_id, a, b in zip(doc_ids, ends, ends[1:])], schema)

    return spread(files.select("file", "doc_ids", "start")).mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def store_token_ids(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Token-id files of ``docs`` in the shared folder: file, doc_ids and start."""
    store = run_store(docs.sparkSession, "token_files")
    return with_starts(store.keep("files", write_token_files(docs, tokenizer, store_folder(store, "ids"))))


def tokenizer_path(folder: str | None = None) -> str:
    """The word-level vocabulary in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written as token ids and read back."""
    files = store_token_ids(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_path())
    return read_token_files(files)
