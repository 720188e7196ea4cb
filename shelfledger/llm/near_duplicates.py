"""Near-duplicate documents by a multi-index Hamming join over b-bit MinHash signatures.

A document is the set of its five-word shingles. Its signature has ``CHUNKS * WIDTH`` MinHash
values of 16 bits. Two signatures that differ in fewer than ``2 * CHUNKS`` places have, by the
pigeonhole principle, a chunk that differs in one place at most. Each chunk is therefore
indexed ``WIDTH`` times, each time without one of its values, and such pairs always meet under
an index key. At a similarity of 0.75, 10 of 40 values differ on average and a pair misses every
key with a probability of about two in a million. Pairs that meet are compared by signature and
by an odd sketch, which holds for each of ``SKETCH_BITS`` hash buckets whether the set has an odd
number of shingles there: two sets differ in at least as many shingles as their sketches in bits.
The remaining pairs are confirmed on their full shingle sets.

Documents with equal sets form a class first and only its first document is indexed, so large
groups of copies cost nothing further. Under a key with many documents each is first paired
with the one that meets most others, which joins an original and its copies at once. Rounds with
ever more central documents follow until every two documents under the key were compared or are
in one component already.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfledger.llm.words import Block, blocks, list_column, mix
from shelfledger.sources.storage import TableStore, run_store

SHINGLE = 5
#: Two documents are linked from this share of common shingles on, in percent.
SIMILARITY = 75
CHUNKS, WIDTH = 10, 4
#: Signatures that differ in more places are not compared in full. A pair with a similarity
#: of 0.75 exceeds this once in a hundred million.
MAX_DISTANCE = 26
#: Up to this many documents under a key are all paired.
SMALL_KEY = 12
SKETCH_BITS = 512
#: Size of the bitmap of candidate documents, 4 MB however many there are.
FILTER_BITS = 1 << 25
#: Central documents of a larger key in its second round. Each later round has this many times more.
CENTRES = 8
#: When so few comparisons are left under all larger keys, one round makes them all.
LAST_COMPARISONS = 200_000_000

#: What pairs are compared by before their full sets.
SIGNED = ["n_shingles", "signature", "sketch"]

_RANDOM = np.random.RandomState(71)
_FACTORS = _RANDOM.randint(1, 2**62, CHUNKS * WIDTH, dtype=np.int64).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all rows in row order, and how many each row has.

    A text with fewer words than a shingle is one shingle as a whole.
    """
    rows, at = block.phrase_starts(SHINGLE)
    hashes = block.phrase_hashes(SHINGLE)[at]
    short = np.flatnonzero((block.counts > 0) & (block.counts < SHINGLE))
    rows = np.concatenate([rows, short])
    hashes = np.concatenate([hashes, block.whole_hashes()[short]])
    order = np.lexsort((hashes, rows)) if len(short) else _row_order(rows, hashes, len(block.counts))
    rows, hashes = rows[order], hashes[order]
    new = np.ones(len(rows), dtype=bool)
    new[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
    return hashes[new], np.bincount(rows[new], minlength=len(block.counts))


def _row_order(rows: np.ndarray, hashes: np.ndarray, n_rows: int) -> np.ndarray:
    """Order by row and hash where the rows are sorted already."""
    order = np.arange(len(rows))
    ends = np.cumsum(np.bincount(rows, minlength=n_rows))
    for start, end in zip(np.append(0, ends[:-1]).tolist(), ends.tolist()):
        order[start:end] = start + np.argsort(hashes[start:end])
    return order


def signatures(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """MinHash values (rows x places) of the non-empty rows."""
    starts = (np.cumsum(counts) - counts)[counts > 0]
    out = np.empty((len(starts), CHUNKS * WIDTH), dtype=np.uint16)
    for place, factor in enumerate(_FACTORS if len(starts) else ()):
        out[:, place] = np.minimum.reduceat((hashes * factor) >> np.uint64(32), starts).astype(np.uint16)
    return out


def odd_sketches(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Per row the parity of its shingles in each hash bucket, as 64-bit words."""
    out = np.zeros((len(counts), SKETCH_BITS // 64), dtype=np.int64)
    ends = np.cumsum(counts)
    for start in range(0, len(counts), 1024):
        n = counts[start:start + 1024]
        part = hashes[ends[start] - counts[start]:ends[start + len(n) - 1]]
        buckets = np.repeat(np.arange(len(n)) * SKETCH_BITS, n) + (mix(part) % np.uint64(SKETCH_BITS)).astype(np.int64)
        odd = np.bincount(buckets, minlength=len(n) * SKETCH_BITS).astype(np.uint8) & 1
        out[start:start + len(n)] = np.packbits(odd).view(np.int64).reshape(len(n), -1)
    return out


def index_keys(signature: np.ndarray) -> np.ndarray:
    """One key for each chunk and each place in it that is left out."""
    values = signature.astype(np.uint64).reshape(len(signature), CHUNKS, WIDTH)
    keys = np.empty((len(signature), CHUNKS, WIDTH), dtype=np.uint64)
    for out in range(WIDTH):
        key = np.zeros((len(signature), CHUNKS), dtype=np.uint64)
        for place in range(WIDTH):
            if place != out:
                key = (key << np.uint64(16)) | values[:, :, place]
        keys[:, :, out] = mix(key * np.uint64(CHUNKS * WIDTH) + np.arange(CHUNKS, dtype=np.uint64) * np.uint64(WIDTH)
                              + np.uint64(out))
    return keys.reshape(len(signature), CHUNKS * WIDTH)


def sign_documents(docs: DataFrame) -> DataFrame:
    """Size and digest of each row's shingle set, its signature and its index keys."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, block in blocks(batch.column(1), fold_case=True):
                hashes, counts = shingle_sets(block)
                full = counts > 0
                sums = [np.zeros(len(counts), dtype=np.uint64) for _ in range(2)]
                if full.any():
                    begins = (np.cumsum(counts) - counts)[full]
                    for total, salt in zip(sums, (1, 2)):
                        total[full] = np.add.reduceat(mix(hashes + np.uint64(salt)), begins)
                signature = signatures(hashes, counts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[start:end], pa.array(counts, pa.int64()),
                     *[pa.array(total.view(np.int64)) for total in sums],
                     list_column(signature.view(np.int16).ravel(), full * signature.shape[1], pa.int16()),
                     list_column(index_keys(signature).view(np.int64).ravel(), full * signature.shape[1], pa.int64()),
                     list_column(odd_sketches(hashes, counts).ravel(), np.full(len(counts), SKETCH_BITS // 64), pa.int64())],
                    names=["doc_id", "n_shingles", "digest", "digest2", "signature", "keys", "sketch"])

    return docs.select("doc_id", "text").mapInArrow(
        sign, "doc_id long, n_shingles long, digest long, digest2 long, signature array<short>, keys array<long>, "
              "sketch array<long>")


def different_places(a: str, b: str) -> Column:
    """In how many places the signatures of two sides differ."""
    return F.expr(f"size(filter(zip_with(signature_{a}, signature_{b}, (x, y) -> x != y), d -> d))")


def can_be_similar(a: str, b: str) -> Column:
    """False where the sketches of two sides prove that too many shingles differ."""
    differ = " + ".join(f"bit_count(sketch_{a}[{i}] ^ sketch_{b}[{i}])" for i in range(SKETCH_BITS // 64))
    return F.expr(f"({differ}) * {100 + SIMILARITY} <= (n_shingles_{a} + n_shingles_{b}) * {100 - SIMILARITY}")


def candidate_pairs(signed: DataFrame, store: TableStore) -> tuple[DataFrame, DataFrame]:
    """Pairs (a < b) that share a key and are close by signature, with their distance, and the
    members of larger keys (key, doc_id, n), which are paired with one central document only."""
    entries = signed.select("doc_id", F.explode("keys").alias("key"))
    # Stored, so that the join shuffles both sides and adaptive execution can split a hot key.
    shared = store.keep("shared", entries.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"))
    members = store.keep("members", entries.join(shared, "key"))
    small, large = members.where(F.col("n") <= SMALL_KEY), members.where(F.col("n") > SMALL_KEY)
    met = large.groupBy("doc_id").agg(F.sum("n").alias("met"))
    centres = store.keep("centres", large.join(met, "doc_id").groupBy("key")
                         .agg(F.max(F.struct("met", "doc_id")).alias("centre")).select("key", F.col("centre.doc_id").alias("centre")))
    pairs = (small.select("key", F.col("doc_id").alias("a"))
             .join(small.select("key", F.col("doc_id").alias("b")), "key").where("a < b").select("a", "b")
             .unionByName(large.join(centres, "key").where("doc_id != centre")
                          .select(F.least("doc_id", "centre").alias("a"), F.greatest("doc_id", "centre").alias("b")))
             .distinct())
    side = lambda name: signed.select(F.col("doc_id").alias(name), *[F.col(c).alias(f"{c}_{name}") for c in SIGNED])
    return (pairs.join(side("a"), "a").join(side("b"), "b").where(can_be_similar("a", "b"))
            .select("a", "b", different_places("a", "b").alias("distance"))
            .where(F.col("distance") <= MAX_DISTANCE)), large


def open_members(large: DataFrame, signed: DataFrame, found: DataFrame, done: int,
                 store: TableStore) -> tuple[DataFrame, int]:
    """Members of larger keys that still have documents of different components, with their
    signatures, and the comparisons left among them. ``done`` central documents of each key were
    compared with all others."""
    # Members become central in the order of their place, which is even over 0 to n.
    place = F.pmod(F.xxhash64("doc_id", "key"), F.lit(1 << 31)) / F.lit(1 << 31) * F.col("n")
    rest = store.keep(f"rest_{done}", large.withColumn("place", place).where(F.col("place") >= done)
                      .join(found, "doc_id", "left")
                      .select("key", "doc_id", "place", F.coalesce("component", "doc_id").alias("component")))
    several = store.keep(f"several_{done}", rest.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                                                 F.count("*").alias("n")).where("low != high").select("key", "n"))
    left = several.agg(F.sum(F.col("n").cast("double") * F.col("n"))).first()[0] or 0
    larger_keys = large.groupBy("doc_id").agg(F.collect_list("key").alias("larger_keys"))
    return (rest.join(several.select("key"), "key").join(signed.select("doc_id", *SIGNED), "doc_id")
            .join(larger_keys, "doc_id"), left)


def central_pairs(members: DataFrame, upto: int) -> DataFrame:
    """Close pairs of different components between the next central documents and all members.

    Documents that share several larger keys are paired under the smallest of them only.
    """
    columns = ("doc_id", "component", "place", "larger_keys", *SIGNED)
    side = lambda name: members.select("key", *[F.col(c).alias(f"{c}_{name}") for c in columns])
    distance = different_places("x", "y")
    once = (F.col("place_x") < F.col("place_y")) | ((F.col("place_x") == F.col("place_y")) & (F.col("doc_id_x") < F.col("doc_id_y")))
    return (side("x").where(F.col("place_x") < upto).join(side("y"), "key")
            .where(once & (F.col("component_x") != F.col("component_y")) & can_be_similar("x", "y") & (distance <= MAX_DISTANCE)
                   & (F.col("key") == F.array_min(F.array_intersect("larger_keys_x", "larger_keys_y"))))
            .select(F.least("doc_id_x", "doc_id_y").alias("a"), F.greatest("doc_id_x", "doc_id_y").alias("b"),
                    distance.alias("distance")))


def roughly_within(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows whose doc_id is in ``wanted``, and few others, found without a shuffle.

    The ids are marked by hash in a bitmap of fixed size, which every executor gets.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    bitmaps = (wanted.groupBy(F.bitmap_bucket_number(slot).alias("bucket"))
               .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")))
    byte = F.conv(F.hex(F.expr("substring(bits, cast(bit div 8 as int) + 1, 1)")), 16, 10).cast("int")
    return (rows.withColumns({"bucket": F.bitmap_bucket_number(slot), "bit": F.bitmap_bit_position(slot)})
            .join(F.broadcast(bitmaps), "bucket")
            .where(byte.bitwiseAND(F.expr("shiftleft(1, cast(bit % 8 as int))")) != 0).select(*rows.columns))


def full_sets(docs: DataFrame) -> DataFrame:
    """The full shingle set of each row of ``docs`` (doc_id, text)."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, block in blocks(batch.column(1), fold_case=True):
                hashes, counts = shingle_sets(block)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[start:end], list_column(hashes.view(np.int64), counts, pa.int64())],
                    names=["doc_id", "shingles"])

    return docs.select("doc_id", "text").mapInArrow(build, "doc_id long, shingles array<long>")


def confirm(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    sets = roughly_within(sets, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")))
    side = lambda name: sets.select(F.col("doc_id").alias(name), F.col("shingles").alias(f"set_{name}"))

    both = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - both
    return (pairs.select("a", "b").join(side("a"), "a").join(side("b"), "b")
            .where(100 * both >= SIMILARITY * union).select("a", "b"))


def connected_components(links: DataFrame, store: TableStore, name: str) -> DataFrame:
    """(doc_id, component) for all linked documents; the component is its smallest member.

    Each round links the larger neighbours of every document to its smallest neighbour, then
    the smaller ones, until every component is a star around its smallest member.
    """
    star = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    state, rounds = None, 0
    while True:
        both = star.unionByName(star.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        star = (both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        lowest = star.groupBy("a").agg(F.min("b").alias("m"))
        star = (star.join(lowest, "a").select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"),
                                              F.col("m").alias("b")).distinct())
        star = store.keep(f"{name}_{rounds}", star)
        rounds += 1
        now = star.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return star.select(F.col("a").alias("doc_id"), F.col("b").alias("component")).unionByName(
                star.select(F.col("b").alias("doc_id"), F.col("b").alias("component")).distinct())
        state = now


def join_similar(pairs: DataFrame, docs: DataFrame, found: DataFrame | None, store: TableStore, name: str) -> DataFrame:
    """The components ``found`` so far, joined where a pair of documents is similar enough."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id"))
    sets = store.keep(f"{name}_sets", full_sets(roughly_within(docs, wanted)))
    # The closest earlier document settles most; only pairs across components remain.
    closest = store.keep(f"{name}_closest", pairs.groupBy("b").agg(F.min(F.struct("distance", "a")).alias("best"))
                         .select("best.a", "b"))
    links = store.keep(f"{name}_closest_links", confirm(closest, sets))
    if found is not None:
        links = links.unionByName(found.select(F.col("component").alias("a"), F.col("doc_id").alias("b")))
    found = connected_components(links, store, f"{name}_near")
    part = lambda side: found.select(F.col("doc_id").alias(side), F.col("component").alias(f"component_{side}"))
    apart = store.keep(f"{name}_apart", pairs.join(closest, ["a", "b"], "left_anti")
                       .join(part("a"), "a", "left").join(part("b"), "b", "left")
                       .where(F.coalesce("component_a", "a") != F.coalesce("component_b", "b")).select("a", "b"))
    if apart.isEmpty():
        return found
    links = links.unionByName(store.keep(f"{name}_other_links", confirm(apart, sets)))
    return connected_components(links, store, f"{name}_all")


def find_near_duplicates(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): n_shingles, component_id and kept.

    ``component_id`` is the smallest doc_id reachable over links, ``kept`` marks the document
    that stands for its component. Null and empty texts have no shingles and no links. Rows
    that share a doc_id are linked each by its own text. Rows without doc_id have no links, a
    null component and are kept.
    """
    store = run_store(docs.sparkSession, "near_duplicates")
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    signed = store.keep("signed", sign_documents(docs))
    content = ["digest", "digest2", "n_shingles"]
    classes = store.keep("classes", signed.where("n_shingles > 0 and doc_id is not null")
                         .groupBy(*content).agg(F.min("doc_id").alias("first_doc")))
    firsts = (signed.join(classes.withColumnRenamed("first_doc", "doc_id"), ["doc_id", *content], "left_semi")
              .dropDuplicates(["doc_id", *content]))
    pairs, large = candidate_pairs(firsts, store)
    pairs = store.keep("pairs", pairs)
    found = join_similar(pairs, docs, None, store, "first")
    done, largest = 0, large.agg(F.max("n")).first()[0] or 0
    while done < largest:
        members, left = open_members(large, firsts, found, done, store)
        if not left:
            break
        upto = largest if left <= LAST_COMPARISONS else max(done, 1) * CENTRES
        members = store.keep(f"open_{done}", members)
        more = store.keep(f"pairs_{upto}", central_pairs(members, upto).join(pairs, ["a", "b"], "left_anti"))
        if not more.isEmpty():
            found = join_similar(more, docs, found, store, f"upto_{upto}")
            pairs = pairs.unionByName(more)
        done = upto
    found = found.withColumnRenamed("doc_id", "first_doc")
    classes = classes.join(found, "first_doc", "left").select(
        *content, F.coalesce("component", "first_doc").alias("component"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return (signed.select("doc_id", *content).join(classes, content, "left")
            .select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of every component, with all columns of ``docs``.

    Of rows that share a doc_id one stays; rows without doc_id all stay.
    """
    kept = find_near_duplicates(docs).where("kept").select(F.col("doc_id").alias("kept_id")).distinct()
    rows = docs.select(F.col("doc_id").cast("long").alias("kept_id"), F.struct("*").alias("doc"))
    return (rows.where("kept_id is not null").join(kept, "kept_id").dropDuplicates(["kept_id"])
            .unionByName(rows.where("kept_id is null")).select("doc.*"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the size of its shingle set, its component of near duplicates and whether
    it is the one that stays."""
    return find_near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
