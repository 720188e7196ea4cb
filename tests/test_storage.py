"""Intermediate tables of a job."""

import glob
import os
import tempfile

from shelfledger.sources.storage import run_store


def shuffle_files():
    root = os.environ.get("SPARK_LOCAL_DIRS", tempfile.gettempdir())
    return set(glob.glob(f"{root}/**/blockmgr-*/*/shuffle_*.data", recursive=True))


def test_stored_tables_leave_no_shuffle_files(spark):
    counts = lambda: spark.range(1000).repartition(4, "id").groupBy("id").count()
    before = shuffle_files()
    kept = run_store(spark, "shuffles").keep("counts", counts())
    assert shuffle_files() <= before
    assert kept.count() == 1000
    # A query that is not stored leaves its own.
    before = shuffle_files()
    unstored = counts()
    assert len(unstored.collect()) == 1000 and shuffle_files() - before
