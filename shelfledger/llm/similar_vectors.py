"""Near-duplicate vectors by a tiled comparison in the order of their principal components.

All vectors are scaled to length 1 and rotated so that most of their length lies in the leading
dimensions, which changes no cosine. Two vectors are compared dimension by dimension: the product
over the leading ones, plus the product of what is left of both lengths, is the most that their
cosine can reach. Where that is below the threshold, the comparison ends.

Equal vectors form a class first, so a large group of copies is compared once. Classes are sorted
by the signs of their leading dimensions, so that similar ones stand together, and stored in tiles.
Every two blocks of such tiles are compared once, in any task. Links are counted where they are
found, and leave the task as one row for each linked vector, never as pairs.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfledger.llm.near_duplicates import connected_components
from shelfledger.llm.shared_files import new_name, resolve, spread, store_folder
from shelfledger.sources.storage import run_store

THRESHOLD = 0.9
#: Vectors that a file and a block aim at.
TILE = 4096
#: Vectors of one side that are compared at once.
ROWS = 1024
#: Pairs whose remaining dimensions are compared at once.
PAIRS = 1 << 17
#: More than sums over dimensions can be off.
ROUNDING = 1e-9
#: Dimensions whose signs order the vectors.
SIGNS = 20

CLASS = ["digest", "digest2"]


def unit_vectors(column: pa.Array) -> np.ndarray:
    """The vectors of a column with length 1, shorter ones filled up with zeros."""
    sizes = column.value_lengths().to_numpy()
    out = np.zeros((len(sizes), sizes.max(initial=0)))
    out[np.arange(out.shape[1]) < sizes[:, None]] = column.flatten().to_numpy()
    out /= np.abs(out).max(axis=1, keepdims=True, initial=0)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def principal_axes(vectors: DataFrame) -> np.ndarray:
    """Axes by falling mean square over all ``vectors``, one per column. Only sums over them, as many
    as an axis has numbers squared, leave the tasks."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((0, 0))
        for batch in batches:
            part = unit_vectors(batch.column(0))
            part = part.T @ part
            small, total = sorted((total, part), key=len)
            total[:len(small), :len(small)] += small
        row, column = np.nonzero(np.triu(np.ones(total.shape)))
        yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(column), pa.array(total[row, column])],
                                         names=["i", "j", "product"])

    cells = (vectors.select("embedding").mapInArrow(products, "i long, j long, product double")
             .groupBy("i", "j").agg(F.sum("product").alias("product")).toPandas())
    size = int(cells.j.max() + 1) if len(cells) else 0
    moments = np.zeros((size, size))
    moments[cells.i, cells.j] = moments[cells.j, cells.i] = cells["product"]
    return np.linalg.eigh(moments)[1][:, ::-1]


def write_tiles(classes: DataFrame, axes: np.ndarray, folder: str) -> DataFrame:
    """Rotated classes in sorted tiles: path, first sort key and number of vectors of each file."""
    def rotate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            vectors = unit_vectors(batch.column(4))
            vectors = vectors @ axes[:vectors.shape[1]]
            signs = (vectors[:, :SIGNS] > 0) @ (1 << np.arange(min(SIGNS, len(axes)))[::-1])
            rows = pa.array([v.tobytes() for v in vectors], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], batch.column(5), pa.array(signs, pa.int64()), rows],
                                             names=["vec_id", *CLASS, "weight", "size", "signs", "vector"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []

        def tile() -> pa.RecordBatch:
            rows = pa.Table.from_batches(waiting)
            data = io.BytesIO()
            vectors = np.frombuffer(b"".join(rows["vector"].to_pylist())).reshape(len(rows), -1)
            np.savez(data, vectors=vectors, **{c: rows[c].to_numpy() for c in ("vec_id", *CLASS, "weight", "size")})
            fs, path = resolve(new_name(folder, ".npz"))
            with fs.open_output_stream(path) as out:
                out.write(data.getvalue())
            return pa.RecordBatch.from_pylist([{"path": path, "signs": rows["signs"][0].as_py(), "n": len(rows)}])

        for batch in batches:
            for start in range(0, len(batch), TILE):
                waiting.append(batch.slice(start, TILE))
                if sum(map(len, waiting)) >= TILE:
                    yield tile()
                    waiting.clear()
        if sum(map(len, waiting)):
            yield tile()

    rotated = classes.select("vec_id", *CLASS, "weight", "embedding", F.size("embedding").alias("size")).mapInArrow(
        rotate, "vec_id long, digest long, digest2 long, weight long, size int, signs long, vector binary")
    return (rotated.repartitionByRange("signs", "vec_id").sortWithinPartitions("signs", "vec_id")
            .mapInArrow(write, "path string, signs long, n long"))


def block_pairs(tiles: DataFrame) -> DataFrame:
    """The files of every two blocks, and of each block twice, one row per comparison."""
    before = F.coalesce(F.sum("n").over(Window.orderBy("signs", "path").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    blocks = (tiles.withColumn("place", F.floor(before / TILE)).groupBy("place").agg(F.collect_list("path").alias("files"))
              .select("files", (F.row_number().over(Window.orderBy("place")) - 1).alias("block")))
    pairs = blocks.withColumn("other", F.explode(F.sequence("block", F.lit(blocks.count() - 1))))
    return pairs.join(blocks.select(F.col("block").alias("other"), F.col("files").alias("other_files")), "other").select(
        "files", "other_files", (F.col("block") == F.col("other")).alias("same"))


class Block:
    """Vectors of some files, with what is left of their length after each number of dimensions."""

    def __init__(self, files: list[str]):
        parts = []
        for file in files:
            fs, path = resolve(file)
            with fs.open_input_file(path) as data:
                parts.append(np.load(io.BytesIO(data.read())))
        self.vectors, self.vec_id, self.digest, self.digest2, self.weight, self.size = (
            np.concatenate([part[name] for part in parts]) for name in ("vectors", "vec_id", *CLASS, "weight", "size"))

    def rest(self, done: int) -> np.ndarray:
        return np.linalg.norm(self.vectors[:, done:], axis=1)


def linked_pairs(a: Block, b: Block, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places in ``a`` and ``b`` of all vectors with a cosine from the threshold on."""
    size = a.vectors.shape[1]
    steps = sorted({max(1, size // 4), max(1, size // 2), size})
    rests = {done: (a.rest(done), b.rest(done)) for done in steps}
    lead = steps[0]
    columns = np.column_stack([b.vectors[:, :lead], rests[lead][1]]).T
    for start in range(0, len(a.vectors), ROWS):
        rows = a.vectors[start:start + ROWS]
        reach = np.column_stack([rows[:, :lead], rests[lead][0][start:start + ROWS]]) @ columns
        i, j = np.nonzero(reach >= threshold - ROUNDING)
        if len(i) > reach.size / 16:
            i, j = np.nonzero(rows @ b.vectors.T >= threshold)
            yield i + start, j
            continue
        for part in range(0, len(i), PAIRS):
            x, y = i[part:part + PAIRS] + start, j[part:part + PAIRS]
            product, done = np.zeros(len(x)), 0
            for step in steps:
                product += np.einsum("ij,ij->i", a.vectors[x, done:step], b.vectors[y, done:step])
                open_ = product + rests[step][0][x] * rests[step][1][y] >= threshold - ROUNDING
                x, y, product, done = x[open_], y[open_], product[open_], step
            close = product >= threshold
            yield x[close], y[close]


def smallest_connected(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``size`` places the smallest one it is connected with over the pairs (a, b)."""
    root = np.arange(size)
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low < high
        if not apart.any():
            return root
        np.minimum.at(root, high[apart], low[apart])
        while (root[root] != root).any():
            root = root[root]


def _compare(threshold: float):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for files, other_files, same in (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns))):
            a = Block(files)
            b = a if same else Block(other_files)
            shift = 0 if same else len(a.vec_id)
            n_links = np.zeros(shift + len(b.vec_id), dtype=np.int64)
            group = np.arange(len(n_links))
            for i, j in linked_pairs(a, b, threshold):
                linked = (a.size[i] == b.size[j]) & (i < j if same else True)
                i, j = i[linked], j[linked]
                np.add.at(n_links, i, b.weight[j])
                np.add.at(n_links, j + shift, a.weight[i])
                known = np.flatnonzero(group != np.arange(len(group)))
                group = smallest_connected(len(group), np.append(i, known), np.append(j + shift, group[known]))
            found = np.flatnonzero(n_links)
            join = lambda name: getattr(a, name) if same else np.concatenate([getattr(a, name), getattr(b, name)])
            ids = join("vec_id")
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (ids[found], join("digest")[found], join("digest2")[found], n_links[found], ids[group[found]])],
                names=["vec_id", *CLASS, "n_links", "linked"])

    return compare


def find_similar_vectors(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Per row of ``vectors`` (vec_id, embedding): n_links, the other vectors with a cosine from
    ``threshold`` on, component_id, the smallest vec_id reachable over links, and ``kept``, which marks
    the vector that stands for its component.

    Vectors that are null, empty or zero, or hold null or non-finite numbers, have no links. Vectors of
    different lengths are never linked. Rows that share a vec_id count as vectors of their own in one
    component. Rows without vec_id have no links, a null component and are kept.
    """
    store = run_store(vectors.sparkSession, "similar_vectors")
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.col("vec_id").isNotNull() & F.forall("embedding", number) & F.exists("embedding", lambda x: x != 0)
    rows = (vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
            .withColumn("embedding", F.when(usable, F.col("embedding")))
            .withColumns({"digest": F.xxhash64("embedding"), "digest2": F.xxhash64(F.lit(2), "embedding")}))
    classes = store.keep("classes", rows.where("embedding is not null").groupBy(*CLASS).agg(
        F.min("vec_id").alias("vec_id"), F.first("embedding").alias("embedding"), F.count("*").alias("weight")))
    tiles = store.keep("tiles", write_tiles(classes, principal_axes(classes), store_folder(store, "tile_files")))
    links = store.keep("links", spread(block_pairs(tiles)).mapInArrow(
        _compare(threshold), "vec_id long, digest long, digest2 long, n_links long, linked long"))
    components = connected_components(links.select(F.col("vec_id").alias("a"), F.col("linked").alias("b")), store, "components")
    found = store.keep("found", classes.select(*CLASS, "vec_id", "weight")
                       .join(links.groupBy(*CLASS).agg(F.sum("n_links").alias("n_links")), CLASS, "left")
                       .join(components.withColumnRenamed("doc_id", "vec_id"), "vec_id", "left")
                       .select(*CLASS, (F.coalesce("n_links", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
                               F.coalesce("component", "vec_id").alias("component")))
    known = store.keep("rows", rows.withColumn("usable", F.col("embedding").isNotNull()).select("vec_id", "usable", *CLASS))
    return (known.where("usable").join(found, CLASS).select("vec_id", "n_links", F.col("component").alias("component_id"))
            .unionByName(known.where("not usable").select("vec_id", F.lit(0).cast("long").alias("n_links"),
                                                          F.col("vec_id").alias("component_id")))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of all vectors."""
    return find_similar_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
