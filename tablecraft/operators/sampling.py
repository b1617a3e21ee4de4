"""Exact-size, seeded sampling without replacement.

Rows are ranked by a seeded 64-bit hash of their key: a fixed pseudo-random
permutation, so each row is equally likely to be drawn and the same seed
always draws the same rows, on any partitioning.  Exact counts come from a
top-n (per stratum, a ranked window), never from Bernoulli sampling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def seeded_rank_key(seed: int, *cols: Column | str) -> Column:
    return F.xxhash64(F.lit(int(seed)), *[F.col(c) if isinstance(c, str) else c for c in cols])


def choose_keys(df: DataFrame, key: str, n: int, seed: int) -> DataFrame:
    """``min(n, distinct keys)`` distinct non-null keys chosen uniformly at random."""
    keys = df.select(key).where(F.col(key).isNotNull()).distinct()
    h = seeded_rank_key(seed, key)
    return keys.orderBy(h, F.col(key)).limit(n)


def sample_rows(df: DataFrame, n: int, seed: int, identity: list[str] | None = None) -> DataFrame:
    """Exactly ``min(n, rows)`` rows without replacement.

    ``identity`` names the columns hashed to rank rows (all columns by
    default).  Identical copies of a row tie on the hash; any of them may be
    drawn, and since they are identical the output is the same either way.
    The top-n is planned as a per-partition top-n merged on one task, so at
    most ``n`` rows per partition move.
    """
    ident = [F.col(f"`{c}`") for c in (identity or df.columns)]
    return df.withColumn("_h", seeded_rank_key(seed, *ident)).orderBy("_h", *ident).limit(n).drop("_h")


def sample_strata(df: DataFrame, stratum: Column, quotas: dict, seed: int,
                  identity: list[str] | None = None) -> DataFrame:
    """Exactly ``min(quota, size)`` rows from each listed stratum; other strata dropped."""
    ident = [F.col(f"`{c}`") for c in (identity or df.columns)]
    keys = list(quotas.keys())
    s = df.withColumn("_s", stratum).where(F.col("_s").isin(*keys)).withColumn("_h", seeded_rank_key(seed, *ident))
    quota = F.create_map(*[x for k, v in quotas.items() for x in (F.lit(k), F.lit(int(v)))])
    biggest = max(int(v) for v in quotas.values()) if quotas else 0
    ranked = s.withColumn("_r", F.row_number().over(Window.partitionBy("_s").orderBy("_h", *ident)))
    # The literal bound lets Catalyst plan a per-stratum top-k (WindowGroupLimit)
    # before the shuffle, so a huge stratum ships at most ``biggest`` rows per task.
    keep = (F.col("_r") <= F.lit(biggest)) & (F.col("_r") <= F.element_at(quota, F.col("_s")))
    return ranked.where(keep).drop("_s", "_h", "_r")
