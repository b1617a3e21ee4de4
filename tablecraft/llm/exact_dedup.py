"""Exact de-duplication: documents with byte-identical texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.llm.common import documents, whole_text

# The same result for DuckDB.
EXACT_DUPLICATES_SQL = """
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER same AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def _content_hash() -> Column:
    return F.md5(whole_text()).alias("content_hash")


def label_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document with the document that stands for its text.

    Texts are grouped by a 128-bit content hash and, inside a hash, by their
    bytes, so colliding hashes never merge two texts.  Copies are combined
    before the shuffle, so a text held by a large share of all rows costs one
    row per task.  Only hashes travel back to the documents.

    Returns ``doc_id, keep_id`` (largest ``doc_id`` with the same text),
    ``group_size, kept, text_sha256``.  A null text equals an empty one.  Rows
    that repeat a ``doc_id`` together with its text count in ``group_size`` and
    share the verdict; null ids stay only if their text has no other id.
    """
    docs = docs.select("doc_id", "text")
    texts = docs.groupBy(_content_hash(), whole_text().alias("body")).agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    texts = texts.select("content_hash", F.sha2("body", 256).alias("text_sha256"), "keep_id", "group_size")
    rows = docs.select("doc_id", _content_hash(), F.sha2(whole_text(), 256).alias("text_sha256"))
    return rows.join(texts, ["content_hash", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """The documents with one row per text: the one with the largest ``doc_id``.

    Columns stay as they are.  Null texts and empty texts are one text; of rows
    that repeat both id and text one stays.
    """
    latest = F.struct(F.col("doc_id").isNotNull(), F.col("doc_id"))
    return (
        docs.groupBy(_content_hash(), whole_text().alias("body"))
        .agg(F.max_by(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"],
                               F.col("text").isNull().alias("__no_text")), latest).alias("row"))
        .select(*[F.when(~F.col("row.__no_text"), F.col("body")).alias(c) if c == "text" else F.col(f"row.`{c}`")
                  for c in docs.columns])
    )


def document_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact duplicates among all stored documents."""
    return label_duplicates(documents(spark, base_dir))
