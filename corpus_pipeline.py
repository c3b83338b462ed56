"""Clean a corpus for training: each stage works on what the one before it kept.

run(spark, source_dir) reads the documents table of a folder, applies STAGES in order and returns the last result.
Results between stages are Parquet files in the shared folder that spark.checkpoint.dir names, so a lost executor
costs no more than the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nightledger.llm.decontamination import drop_contaminated
from nightledger.llm.exact_duplicates import drop_exact_duplicates
from nightledger.llm.mixing import mixed_documents
from nightledger.llm.near_duplicates import keep_one_of_each_group
from nightledger.llm.queries import SOURCE_WEIGHTS, table, toxicity_model
from nightledger.llm.toxicity import drop_toxic
from nightledger.session import scratch_path


def without_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the toxicity model accepts."""
    return drop_toxic(docs, toxicity_model(spark, source_dir))


def without_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document for each distinct text."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return keep_one_of_each_group(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return drop_contaminated(docs, table(spark, source_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The mixture of sources at the set weights: a row for each copy of a document that it takes."""
    return mixed_documents(docs, SOURCE_WEIGHTS)


STAGES = [
    ("toxicity", without_toxic),
    ("exact dedup", without_copies),
    ("near dedup", without_near_copies),
    ("decontamination", without_benchmark),
    ("source mixing", mixed),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    docs = table(spark, source_dir, "documents")
    folder = scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
