"""Writers and lineage cuts.

Tables are written as Parquet under a root the caller names. Monthly tables are partitioned
by month and written with dynamic partition overwrite, so a rerun or a backfill replaces only
the months it recomputes and leaves the others as they are.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which all executors must share.

    Where it is unset, a session that runs on one machine only (master ``local[...]``) gets a
    folder of its own for as long as it lives; on a cluster that is an error, because other
    executors cannot see a local folder.
    """
    d = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        d = tempfile.mkdtemp(prefix="shelfledger-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(d)
    return d


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialises ``df`` in the shared checkpoint folder so iterative plans stay short and
    a lost executor does not recompute earlier rounds."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def reuse(df: DataFrame) -> DataFrame:
    """Keeps an intermediate table that several outputs of one job read (memory, spilling
    to disk), so it is computed once per job and the plans that read it stay small."""
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def write_full_refresh(df: DataFrame, path: str, cluster_by=()) -> None:
    """Replaces the whole table at ``path``. Each file holds one range of ``cluster_by``, in
    order, so readers that filter on its leading columns skip most files."""
    if cluster_by:
        df = df.repartitionByRange(*cluster_by).sortWithinPartitions(*cluster_by)
    df.write.mode("overwrite").parquet(path)


def write_month_partitions(df: DataFrame, path: str, column: str = "month") -> None:
    """Replaces only the month partitions present in ``df`` (dynamic partition overwrite).

    Every task writes its own rows into the month folders they belong to (no repartition by
    month, which would put a whole month into one task). Rerunning a month, or resuming a
    backfill after a stop, gives the same partitions.
    """
    (df.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .option("maxRecordsPerFile", 5_000_000)
     .partitionBy(column).parquet(path))


def replace_month(df: DataFrame, path: str, month: dt.date) -> None:
    """Replaces one ``month`` partition, also by an empty one where ``df`` has no rows of it."""
    df.filter(F.col("month") == F.lit(month)).drop("month").write.mode("overwrite").parquet(f"{path}/month={month}")


def replace_months(df: DataFrame, path: str, months: list[dt.date], column: str = "month") -> None:
    """Replaces the partitions of ``months``, also by empty ones where ``df`` has no rows of them,
    and leaves all others. ``df`` should be stored, as it is read twice."""
    rows = df.where(F.col(column).isin(months))
    filled = {r[0] for r in rows.select(column).distinct().collect()}
    if filled:
        write_month_partitions(rows, path, column)
    for month in months:
        if month not in filled:
            rows.limit(0).drop(column).coalesce(1).write.mode("overwrite").parquet(f"{path}/{column}={month}")


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None where there is none yet."""
    try:
        return read_table(spark, path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Queries that start within it remove their shuffle files when they end. Otherwise these stay on
    the executors' disks until the driver happens to collect garbage."""
    before = spark.conf.get(REMOVE_SHUFFLES, "false")
    spark.conf.set(REMOVE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(REMOVE_SHUFFLES, before)


class TableStore:
    """Hands intermediate tables of one job run over through storage.

    ``keep(name, df)`` writes ``df`` as Parquet under ``<root>/<name>`` and returns the table
    read back, so every later stage starts from a short plan over written files and a lost
    executor never recomputes earlier stages. ``root`` must be a folder every executor sees
    (the cluster's shared checkpoint folder, or a table location).
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.written: list[str] = []

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def keep(self, name: str, df: DataFrame) -> DataFrame:
        with shuffles_removed(self.spark):
            df.write.mode("overwrite").parquet(self.path(name))
        self.written.append(name)
        return self.spark.read.parquet(self.path(name))


def run_store(spark: SparkSession, job: str) -> TableStore:
    """A fresh store for one run of ``job`` under the shared checkpoint folder."""
    stamp = spark.sparkContext.applicationId + "-" + uuid.uuid4().hex[:12]
    return TableStore(spark, f"{checkpoint_dir(spark).rstrip('/')}/shelfledger/{job}/{stamp}")
