"""From raw documents to training tokens: reject junk, drop near duplicates and benchmark texts, mask, encode.

Each stage takes (spark, docs, tables_dir) and works on what the stage before it kept. All
but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm import benchmark_overlap, near_duplicates, personal_data, quality, sentence_pieces
from tallyflow.session import work_dir
from tallyflow.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.accepted(docs, quality.quality_model(docs, read_table(spark, tables_dir, "labels")))


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.one_of_each(docs)


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return benchmark_overlap.without_benchmark(docs, read_table(spark, tables_dir, "benchmark"))


def masked_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind, and their new lengths."""
    return personal_data.masked(docs).withColumn("n_chars", F.length("text").cast("long"))


def encoded_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as lists of piece ids, ready for training."""
    return sentence_pieces.encode(docs).select("doc_id", "lang", "source", "piece_ids", F.size("piece_ids").alias("n_pieces"))


STAGES = [
    ("quality classifier", good_documents),
    ("n-gram Jaccard join", distinct_documents),
    ("benchmark decontamination", uncontaminated_documents),
    ("personal data", masked_documents),
    ("SentencePiece encoding", encoded_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is written and read back by the next."""
    docs = read_table(spark, tables_dir, "documents")
    folder = work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
