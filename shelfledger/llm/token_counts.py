"""Exact token counts of a byte-level BPE vocabulary through a finite-state transducer.

The merge list is compiled into a deterministic transducer over bytes whose transitions carry
the number of tokens they emit. A prefix has exactly one valid encoding, and an encoding is
valid when every two neighbouring tokens encode to themselves. So after any prefix the only
open question is where the next token began: a state is the set of tokens still possible, each
with the token before it and its count relative to the prefix itself. States are compiled when
a text first needs them and kept for the life of the Python worker.

A long text is cut into chunks. A chunk maps to the token count between its first and last
certain boundary, and the open ends on both sides; these maps compose associatively, so they
are combined pairwise like a prefix scan.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: How a text splits into pieces that are encoded on their own.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                       r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: Characters with the Unicode property White_Space.
SPACES = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: White space never joins the word before it, so words with the space before them are
#: encoded on their own, and a text may be cut between them.
WORDS = re.compile(f"[{SPACES}]*[^{SPACES}]+|[{SPACES}]+")
FIRST_CUT = re.compile(f"(?<=[^{SPACES}])(?=[{SPACES}])")
LAST_CUT = regex.compile(f"(?r)(?<=[^{SPACES}])(?=[{SPACES}])")
CHUNK_CHARS = 1 << 16
#: Compiled states and remembered words are dropped beyond this and compiled again when needed.
MAX_STATES = 400_000
MAX_WORDS = 1_000_000
LIMIT = 512


def byte_alphabet() -> dict[str, int]:
    """The characters by which byte-level vocabularies spell bytes: printable Latin-1
    characters stand for themselves, the others follow from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Transducer:
    """Counts the tokens of one piece; see the module's description."""

    def __init__(self, vocabulary: dict[bytes, int], merges: list[tuple[bytes, bytes]]):
        self.never = len(merges)
        self.merges: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int]] = {}
        self.made = dict.fromkeys(vocabulary.values(), -1)
        for rank, (a, b) in enumerate(merges):
            pair, whole = (vocabulary[a], vocabulary[b]), vocabulary[a + b]
            self.merges.setdefault(pair, rank)
            if whole not in self.parts:
                self.parts[whole], self.made[whole] = pair, rank
        self.children: list[dict[int, int]] = [{}]
        self.token: list[int | None] = [None]
        for text, i in vocabulary.items():
            node = 0
            for b in text:
                if b not in self.children[node]:
                    self.children[node][b] = len(self.children)
                    self.children.append({})
                    self.token.append(None)
                node = self.children[node][b]
            self.token[node] = i
        self.clear()

    def clear(self) -> None:
        start = ((-1, 0, 0),)
        self.numbers, self.states = {start: 0}, [start]
        self.moves: list[dict[int, tuple[int, int]]] = [{}]
        self.neighbours: dict[tuple[int, int], bool] = {}

    def _fit(self, left: int, right: int) -> bool:
        """Whether two tokens can stand side by side in an encoding.

        They cannot if their neighbouring parts would have merged with each other before they
        merged into the tokens, so the merges are undone latest first. Of equal merges the one
        further left comes first.
        """
        if left < 0:
            return True
        pair, before = (left, right), self.never
        if pair not in self.neighbours:
            while self.merges.get((left, right), self.never) >= before:
                if self.made[left] > self.made[right]:
                    before, left = self.made[left], self.parts[left][1]
                elif self.made[right] >= 0:
                    before, right = self.made[right] + 1, self.parts[right][0]
                else:
                    break
            self.neighbours[pair] = self.merges.get((left, right), self.never) >= before
        return self.neighbours[pair]

    def _compile(self, state: int, byte: int) -> tuple[int, int]:
        going, ended = [], None
        for before, node, count in self.states[state]:
            node = self.children[node].get(byte)
            if node is None:
                continue
            token = self.token[node]
            if ended is None and token is not None and self._fit(before, token):
                ended = token, 0, count + 1
            if self.children[node]:
                going.append((before, node, count))
        emitted = ended[2]
        key = tuple(sorted((before, node, count - emitted) for before, node, count in [*going, ended]))
        if key not in self.numbers:
            self.numbers[key] = len(self.states)
            self.states.append(key)
            self.moves.append({})
        self.moves[state][byte] = self.numbers[key], emitted
        return self.moves[state][byte]

    def count(self, piece: bytes) -> int:
        """Tokens of a piece: the sum of what its transitions emit."""
        if len(self.states) > MAX_STATES:
            self.clear()
        state = total = 0
        for byte in piece:
            move = self.moves[state].get(byte) or self._compile(state, byte)
            state = move[0]
            total += move[1]
        return total


class ChunkMap(NamedTuple):
    """What a chunk adds: the text up to its first certain boundary, the tokens from there to
    the last one, and the text after it. A chunk without boundary is all ``start``."""
    start: str
    tokens: int = 0
    end: str | None = None


class TokenCounter(dict):
    """Counts the tokens of texts; as a dictionary it remembers the count of each word."""

    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        alphabet = byte_alphabet()
        read = lambda token: bytes(alphabet[c] for c in token)
        model = spec["model"]
        self.transducer = Transducer({read(t): i for t, i in model["vocab"].items()},
                                     [(read(a), read(b)) for a, b in model["merges"]])
        special = [re.escape(t["content"]) for t in spec.get("added_tokens", [])]
        self.special = re.compile("|".join(special) or "(?!)")

    def __missing__(self, word: str) -> int:
        """A special string counts as one token and parts the text around it."""
        if len(self) > MAX_WORDS:
            self.clear()
        if word[0] == " " and word[1:].isalpha():
            self[word] = self.transducer.count(word.encode())
            return self[word]
        parts = self.special.split(word)
        self[word] = len(parts) - 1 + sum(self.transducer.count(piece.encode())
                                          for part in parts for piece in PIECES.findall(part))
        return self[word]

    def _count(self, text: str) -> int:
        return sum(map(self.__getitem__, WORDS.findall(text)))

    def _map(self, chunk: str) -> ChunkMap:
        first = FIRST_CUT.search(chunk)
        if not first:
            return ChunkMap(chunk)
        last = LAST_CUT.search(chunk).start()
        return ChunkMap(chunk[:first.start()], self._count(chunk[first.start():last]), chunk[last:])

    def _compose(self, a: ChunkMap, b: ChunkMap) -> ChunkMap:
        if a.end is None:
            return b._replace(start=a.start + b.start)
        if b.end is None:
            return a._replace(end=a.end + b.start)
        return ChunkMap(a.start, a.tokens + self._count(a.end + b.start) + b.tokens, b.end)

    def count(self, text: str) -> int:
        if len(text) <= CHUNK_CHARS:
            return self._count(text)
        maps = [self._map(text[i:i + CHUNK_CHARS]) for i in range(0, len(text), CHUNK_CHARS)]
        while len(maps) > 1:
            maps = [self._compose(*maps[i:i + 2]) if i + 1 < len(maps) else maps[i] for i in range(0, len(maps), 2)]
        return self._count(maps[0].start) + maps[0].tokens + self._count(maps[0].end or "")


@lru_cache(maxsize=2)
def token_counter(path: str) -> TokenCounter:
    """The counter for a tokenizer file, one per Python process."""
    return TokenCounter(path)


def count_tokens(docs: DataFrame, tokenizer: str, keep: list[str] | None = None) -> DataFrame:
    """Columns of ``docs`` (all, or those in ``keep``) in struct ``doc`` with the size of the
    text in bytes and tokens. A null text is empty.

    ``tokenizer`` is a tokenizer file that every executor can open.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(tokenizer)
        for batch in batches:
            texts = batch.column(1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64()),
                 pa.array([counter.count(t.as_py() or "") for t in texts], pa.int64())],
                names=["doc", "n_bytes", "n_tokens"])

    rows = docs.select(F.struct(*(keep or ["*"])).alias("doc"), F.col("text").cast("string").alias("counted"))
    return rows.mapInArrow(count, f"doc {rows.schema['doc'].dataType.simpleString()}, n_bytes long, n_tokens long")


def document_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 512 tokens.

    ``tokenizers`` is the folder of tokenizer files, by default the one TOKENIZER_DIR names.
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = count_tokens(spark.read.parquet(f"{folder}/documents.parquet"), path, keep=["doc_id"])
    return counted.select("doc.doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > LIMIT).alias("over_limit"))
