"""Small plan-shaping helpers used across operators."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tablecraft.session import checkpoint_root


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Cuts the lineage, so that later steps neither repeat the work nor depend on
    executors that may be lost.
    """
    path = new_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def one_row(agg: DataFrame) -> Row:
    """Evaluate a global aggregate (exactly one row) and return it.

    Used for bounded summaries such as a global mean, in place of a cross join
    with a one-row table.
    """
    return agg.first()


def qcol(name: str):
    """A column reference that tolerates spaces, dots and other odd names."""
    return F.col("`" + name.replace("`", "``") + "`")
