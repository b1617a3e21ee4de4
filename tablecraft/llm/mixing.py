"""Mixing sources to target weights by fitting word budgets.

Each source gets a word target.  A target above the source's size repeats the
whole source; what is left of the budget is filled with a subset: documents are
counted by exact length, every length gives its share, and a bounded knapsack
fits the last words.  Which documents of a length are taken follows a seeded
hash of ``doc_id``, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecraft.llm.common import documents, stored, word_count
from tablecraft.session import ship_package

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
SEED = 17
# Shortest lengths whose counts the knapsack may change.
FITTED_LENGTHS = 64


def _source_key() -> Column:
    """Orders sources by code point with null last, and tells null from any name."""
    return F.coalesce(F.concat(F.lit("a"), F.col("source")), F.lit("b"))


def _draw(seed: int) -> Column:
    """63 hashed bits of ``doc_id``: the order in which documents are taken."""
    return F.xxhash64(F.lit(seed), F.col("doc_id")).bitwiseAND(F.lit(2**63 - 1))


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Word target per source: shares by weight, capped at ``max_repeats`` times its size.

    ``sizes`` has one row per source (``source_key, source_size``).  The excess of
    capped sources is shared by weight among the others: sources are ordered by
    cap per weight, and the first that stays below its cap fixes the words per
    unit of weight for all after it.
    """
    everywhere = Window.partitionBy()
    place = F.row_number().over(Window.orderBy("source_key")) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    caps = sizes.withColumn("weight", weight).withColumn("cap", F.col("source_size") * F.lit(float(max_repeats)))
    order = Window.orderBy(F.col("cap") / F.col("weight"), "source_key")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(0, Window.unboundedFollowing)
    rate = (F.sum("source_size").over(everywhere) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum(
        "weight").over(after)
    rated = caps.withColumn("rate", rate)
    rated = rated.withColumn("rate", F.when(F.col("rate") * F.col("weight") <= F.col("cap"), F.col("rate")))
    shared = F.first("rate", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return rated.select("source_key", "source_size",
                        F.least("cap", F.coalesce(shared * F.col("weight"), F.col("cap"))).alias("target"))


def fit_subset(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their words come nearest to ``budget`` from below.

    Every length first gives its proportional share, the rounding carried from
    longer to shorter ones.  One document of each of the shortest lengths is then
    put back, and a bounded knapsack over those lengths fills the remaining words.
    """
    taken = np.zeros(len(lengths), dtype=np.int64)
    total = int((lengths * counts).sum())
    if budget <= 0 or total == 0:
        return taken
    seen = chosen = 0
    for i in np.argsort(-lengths):
        if lengths[i] == 0:
            continue
        seen += int(lengths[i]) * int(counts[i])
        taken[i] = min(int(counts[i]), (budget * seen // total - chosen) // int(lengths[i]))
        chosen += int(taken[i]) * int(lengths[i])
    fitted = [int(i) for i in np.argsort(lengths) if lengths[i] > 0][:FITTED_LENGTHS]
    for i in fitted:
        if taken[i]:
            taken[i] -= 1
            chosen -= int(lengths[i])
    rest = budget - chosen
    reach, steps = 1, []  # bit s of reach: s words can be made up
    for i in fitted:
        free, size = min(int(counts[i] - taken[i]), rest // int(lengths[i])), 1
        while free > 0:
            size = min(size, free)
            steps.append((i, size, reach))
            reach |= (reach << size * int(lengths[i])) & ((1 << rest + 1) - 1)
            free -= size
            size *= 2
    words = reach.bit_length() - 1
    for i, size, without in reversed(steps):
        if not without >> words & 1:
            taken[i] += size
            words -= size * int(lengths[i])
    return taken


def _plan_source(lengths: pd.DataFrame) -> pd.DataFrame:
    """Whole repeats and extra documents per length, for the lengths of one source."""
    size, budget = int(lengths["source_size"].iloc[0]), round(lengths["target"].iloc[0])
    repeats = min(budget // size, MAX_REPEATS) if size else 0
    rest = budget - repeats * size if repeats < MAX_REPEATS else 0
    extra = fit_subset(lengths["size"].to_numpy(), lengths["n"].to_numpy(), rest)
    return lengths[["source_key", "size", "source_size", "target"]].assign(repeats=repeats, extra=extra)


def mixing_plan(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """Per source and length: ``repeats`` of every document, and the ``cut`` up to which the draw takes one more.

    The plan has a row per source and distinct length, whatever the number of
    documents.  The cut is found through counts per 256th of the draw, so only
    one 256th of the documents of a length is ever ranked together.
    """
    ship_package(docs.sparkSession)
    sized = stored(docs.select(_source_key().alias("source_key"), word_count().alias("size"), _draw(seed).alias("draw")),
                   "sizes")
    slices = sized.groupBy("source_key", "size", F.shiftright("draw", 55).alias("slice")).agg(F.count("*").alias("n"))
    targets = source_targets(sized.groupBy("source_key").agg(F.sum("size").alias("source_size")))
    lengths = slices.groupBy("source_key", "size").agg(F.sum("n").alias("n")).join(targets, "source_key")
    plan = stored(lengths.groupBy("source_key").applyInPandas(
        _plan_source,
        "source_key string, size long, source_size long, target double, repeats long, extra long"), "mixing-plan")
    key = ["source_key", "size"]
    before = F.sum("n").over(Window.partitionBy(*key).orderBy("slice")) - F.col("n")
    cut_slices = (
        slices.join(plan.where("extra > 0").select(*key, "extra"), key)
        .withColumn("rank", F.col("extra") - before)
        .where("rank between 1 and n")
        .select(*key, "slice", "rank"))
    place = F.row_number().over(Window.partitionBy(*key).orderBy("draw"))
    cuts = (
        sized.withColumn("slice", F.shiftright("draw", 55)).join(cut_slices, [*key, "slice"])
        .withColumn("place", place).where("place = rank").select(*key, F.col("draw").alias("cut")))
    return plan.join(cuts, key, "left").select(*key, "source_size", "target", "repeats",
                                               F.coalesce("cut", F.lit(-1)).alias("cut"))


def mix_sources(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """Every document with the copies of it that the mix takes.

    Returns a column ``document`` (the row as it came) beside ``size`` (words),
    ``source_size`` and ``target`` (of its source) and ``copies`` (0 to 3).
    Sources weigh 5, 2, 1, repeating in code point order with null last.  Null
    texts have size 0.  Rows that repeat a ``doc_id`` share its draw.  An empty
    table gives an empty result.
    """
    rows = docs.select(F.struct("*").alias("document"), _source_key().alias("source_key"), word_count().alias("size"),
                       _draw(seed).alias("draw"))
    return rows.join(mixing_plan(docs, seed), ["source_key", "size"]).select(
        "document", "size", "source_size", "target",
        (F.col("repeats") + (F.col("draw") <= F.col("cut")).cast("long")).alias("copies"))


def mixed_documents(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """The mix itself: documents repeated as often as the mix takes them."""
    taken = mix_sources(docs, seed).where("copies > 0")
    return taken.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("document.*")


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that the mix takes of each stored document."""
    return mix_sources(documents(spark, base_dir).select("doc_id", "source", "text")).select(
        "document.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")
