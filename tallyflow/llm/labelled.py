"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE_ROWS = 4_000
SAMPLE_CHARS = 20_000


def held_out(id_col: str, parts: int, part: int):
    """Whether a document belongs to the part of all documents that no model learns from."""
    return F.crc32(F.col(id_col).cast("string")) % parts == part


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, rows: int = SAMPLE_ROWS, chars: int = SAMPLE_CHARS
) -> tuple[list[str], list[int]]:
    """At most ``rows`` distinct texts of at most ``chars`` characters with their labels, chosen by a hash of the id.

    Null ids, labels and texts are left out. Only the sample reaches the Spark driver.
    """
    labels = labels.select("doc_id", F.col(label_col).cast("int").alias("label")).dropna()
    chosen = labels.orderBy(F.xxhash64("doc_id"), "label").limit(rows)
    found = docs.select("doc_id", "text").where(F.length("text") <= chars).join(F.broadcast(chosen), "doc_id")
    found = found.select("text", "label").distinct().orderBy(F.xxhash64("text"), "label").collect()
    return [r["text"] for r in found], [r["label"] for r in found]
