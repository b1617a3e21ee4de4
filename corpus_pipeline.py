"""A training corpus from raw documents: filter, de-duplicate, mix and tokenize.

``STAGES`` lists the steps in order.  Each takes the session, the documents that
the step before kept and the folder of the stored tables, and returns documents
with the same columns; the last returns tokens and the bytes they decode to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablecraft.llm.bpe import encode_and_decode
from tablecraft.llm.common import documents, stored
from tablecraft.llm.exact_dedup import drop_duplicates
from tablecraft.llm.mixing import mixed_documents
from tablecraft.llm.near_duplicates import drop_near_duplicates
from tablecraft.llm.quality_rules import drop_low_quality


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return drop_low_quality(docs)


def exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document per text."""
    return drop_duplicates(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document per group of near duplicates."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources meet their target weights."""
    return mixed_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document in the mix, and the bytes decoded from them."""
    return encode_and_decode(docs)


STAGES = [
    ("quality rules", quality),
    ("exact dedup", exact_duplicates),
    ("n-gram Jaccard join", near_duplicates),
    ("mixing sources to target weights", mix),
    ("byte-level BPE encoding and decoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; each result is written and read again."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
