"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.operators.common import new_folder, stored

__all__ = ["WORD", "documents", "new_folder", "stored", "whole_text", "word_count"]

# A word is a run of anything but the space and the control characters \t \n \v \f \r.
WORD = r"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored ``documents`` table."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/documents.parquet")


def whole_text(column: str = "text") -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def word_count(column: str = "text") -> Column:
    """Words in the text (``WORD``); 0 for null."""
    return F.coalesce(F.regexp_count(F.col(column), F.lit(WORD)), F.lit(0)).cast("long")
