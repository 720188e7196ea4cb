"""Files that tasks write and read in a folder all executors share."""

from __future__ import annotations

import re
import uuid

import pyarrow.fs as pafs
from pyspark.sql import DataFrame

from shelfledger.sources.storage import TableStore


def resolve(uri: str) -> tuple[pafs.FileSystem, str]:
    """File system and path of a location such as file:///d, hdfs://h/d, s3://b/d or /d."""
    return pafs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


def new_name(folder: str, suffix: str) -> str:
    """A name no other attempt of a task uses; readers take names from what a job returned,
    so files of failed attempts are never read."""
    return f"{folder.rstrip('/')}/{uuid.uuid4().hex}{suffix}"


def make_folder(folder: str) -> str:
    fs, path = resolve(folder)
    fs.create_dir(path, recursive=True)
    return folder


def store_folder(store: TableStore, name: str) -> str:
    return make_folder(store.path(name))


def spread(files: DataFrame) -> DataFrame:
    """Deals a short list of files evenly over the cluster."""
    spark = files.sparkSession
    return files.repartition(max(int(spark.conf.get("spark.sql.shuffle.partitions")),
                                 spark.sparkContext.defaultParallelism))
