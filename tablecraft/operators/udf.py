"""Escape hatches for caller-supplied Python logic, always Arrow-batched.

These wrap pandas UDFs, ``mapInPandas`` and ``applyInPandas`` so that a
caller's function sees whole pandas batches, never single rows.  Prefer
built-in expressions wherever they can say the same thing.
"""

from __future__ import annotations

from typing import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecraft.functions.distributions import with_workers


def apply_column(df: DataFrame, col: str, fn: Callable, dtype: str, name: str | None = None, **kwargs) -> DataFrame:
    """Add ``fn(series, **kwargs)`` over one column as a vectorized pandas UDF."""
    udf = F.pandas_udf(lambda s: fn(s, **kwargs), dtype)
    return with_workers(df).withColumn(name or col, udf(F.col(col)))


def apply_rows(df: DataFrame, cols: list[str], fn: Callable[[pd.DataFrame], pd.Series], dtype: str, name: str) -> DataFrame:
    """Add ``fn(frame_of_cols)`` -- one value per row -- computed batch by batch."""
    udf = F.pandas_udf(lambda s: fn(s), dtype)
    return with_workers(df).withColumn(name, udf(F.struct(*[F.col(c) for c in cols])))


def filter_rows(df: DataFrame, cols: list[str], predicate: Callable[[pd.DataFrame], pd.Series]) -> DataFrame:
    """Keep rows where ``predicate(frame_of_cols)`` is true (a row function used as a filter)."""
    flagged = apply_rows(df, cols, predicate, "boolean", "_keep")
    return flagged.where(F.col("_keep")).drop("_keep")


def flat_map_rows(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """One input row to zero or more output rows, via ``mapInPandas`` over batches."""
    def run(batches):
        for b in batches:
            out = fn(b)
            if out is not None and len(out):
                yield out
    return with_workers(df).mapInPandas(run, schema)


def reduce_groups(df: DataFrame, keys: list[str], partial: Callable[[pd.DataFrame], pd.DataFrame],
                  partial_schema: str, merge: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """A custom aggregate in two steps: partial state per batch, then a merge per key.

    ``partial`` turns a batch of input rows (any mix of keys) into partial
    rows -- the keys plus partial state, one row per key present; ``merge``
    turns all partial rows of one key into output rows.  Only partials are
    shuffled, so a hot key never arrives whole at one task.
    """
    def partials(batches):
        for b in batches:
            if len(b):
                yield partial(b)

    part = with_workers(df).mapInPandas(partials, partial_schema)
    return part.groupBy(*keys).applyInPandas(merge, schema)


def column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
