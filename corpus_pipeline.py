"""Prepares a text corpus for training: from raw documents to token-id files.

Each stage takes what the one before it kept, written as Parquet and read again, so a lost
executor never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfledger.llm.decontamination import drop_contaminated
from shelfledger.llm.mixing import mix_documents
from shelfledger.llm.near_duplicates import drop_near_duplicates
from shelfledger.llm.quality import keep_good_documents
from shelfledger.llm.token_files import read_token_files, store_token_ids, tokenizer_path
from shelfledger.sources.storage import run_store


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that fail the current quality policy."""
    return keep_good_documents(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def clean_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold benchmark passages."""
    return drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mixed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes each document as often as its source's target asks for."""
    return mix_documents(docs)


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Writes token-id files and lists the documents in them."""
    return read_token_files(store_token_ids(docs, tokenizer_path()))


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", distinct_documents),
    ("benchmark decontamination", clean_documents),
    ("source mix", mixed_documents),
    ("token ids", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents in ``folder`` and returns the last one's result."""
    store = run_store(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = store.keep(f"stage_{number}", stage(spark, docs, folder))
    return docs
