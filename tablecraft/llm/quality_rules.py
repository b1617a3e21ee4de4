"""Quality rules: simple limits, then robust multivariate outliers.

Statistics of each text are transformed to a vector.  Per language and source a
minimum-covariance-determinant estimate finds the centre and spread of the bulk
of the documents, and a text far from it by Mahalanobis distance is rejected.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.llm.common import documents, stored
from tablecraft.session import ship_package

SYMBOLS = b"#*$%&|<>"
# UTF-8 bytes that continue a code point.
CONTINUATION = bytes(range(0x80, 0xC0))
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW = 5
# Share of a group that the estimate fits, steps towards the least determinant, smallest group with an estimate of its own.
CORE, STEPS, LEAST_GROUP = 0.75, 3, 200
# Squared distance from which a text is an outlier, and the least spread of each feature that counts as natural.
FAR, LEAST_SPREAD = 120.0, 0.05
# Texts are measured in slices of about this many bytes.
SLICE_BYTES = 1 << 21

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Transformed statistics; each is near its group's centre for ordinary prose.
FEATURES = {
    "word_length": "ln(word_chars / n_words)",
    "symbols": "sqrt(n_symbols / n_words)",
    "repeated": "sqrt(n_repeat_words / n_words)",
    "repeated_lines": "sqrt(n_dup_lines / n_words)",
}


def repeated_words(texts: list[list[bytes]]) -> np.ndarray:
    """Per text, words inside a run of ``WINDOW`` words that the text holds twice or more.

    Hashes find the runs that may repeat, and these are compared word by word, so
    no two runs are confused.  Words are numbered per text, in tables small enough
    for the processor's cache.
    """
    numbers: list[int] = []
    for words in texts:
        numbers += map(dict(zip(words, range(len(words)))).__getitem__, words)
    single = np.array(numbers, dtype=np.uint64)
    text_of = np.repeat(np.arange(len(texts)), [len(words) for words in texts])
    starts = np.flatnonzero(text_of[:1 - WINDOW] == text_of[WINDOW - 1:])
    key = text_of[starts].astype(np.uint64)
    for i in range(WINDOW):
        key = (key ^ (key >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15) + single[starts + i]
    ordered = np.sort(key)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return np.zeros(len(texts), dtype=np.int64)
    starts = starts[twice[np.minimum(np.searchsorted(twice, key), len(twice) - 1)] == key]
    runs = np.stack([text_of[starts], *(single[starts + i].astype(np.int64) for i in range(WINDOW))], axis=1)
    _, place, count = np.unique(runs, axis=0, return_inverse=True, return_counts=True)
    covered = np.zeros(len(single) + 1, dtype=np.int64)
    again = starts[count[place] > 1]
    np.add.at(covered, again, 1)
    np.add.at(covered, again + WINDOW, -1)
    return np.bincount(text_of[np.cumsum(covered[:-1]) > 0], minlength=len(texts))


def measure(texts: list[bytes]) -> np.ndarray:
    """A row of ``COUNTS`` per text."""
    out = np.zeros((len(texts), len(COUNTS)), dtype=np.int64)
    words = [text.split() for text in texts]  # for bytes: at the space and \t to \r
    for i, (text, own) in enumerate(zip(texts, words)):
        lines = [line for line in text.split(b"\n") if line.strip()]
        letters = b"".join(own)
        out[i, :4] = (len(own), len(letters.translate(None, CONTINUATION)),
                      len(text) - len(text.translate(None, SYMBOLS)), len(lines) - len(set(lines)))
    out[:, 4] = repeated_words(words)
    return out


def _measure_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = [(t or "").encode() for t in batch.pop("text")]
        part = np.cumsum([len(t) for t in texts]) // SLICE_BYTES
        rows = [measure(texts[a:b]) for a, b in _runs(part)]
        yield batch.assign(**dict(zip(COUNTS, np.concatenate(rows).T))) if texts else batch.assign(**dict.fromkeys(COUNTS, 0))


def _runs(labels: np.ndarray) -> Iterator[tuple[int, int]]:
    """Bounds of the runs of equal labels."""
    edges = [0, *(np.flatnonzero(np.diff(labels)) + 1), len(labels)]
    return zip(edges[:-1], edges[1:])


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id, lang, source`` and ``COUNTS`` of every whole text; null texts count as empty."""
    ship_package(docs.sparkSession)
    return docs.select("doc_id", "lang", "source", "text").mapInPandas(
        _measure_batches, "doc_id long, lang string, source string, " + ", ".join(f"{c} long" for c in COUNTS))


def _fails_base() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def _squared_distance() -> Column:
    """Mahalanobis distance to the ``centre`` under ``precision``, squared."""
    off = [F.col(name) - F.element_at("centre", i + 1) for i, name in enumerate(FEATURES)]
    width = len(off)
    return sum(off[i] * off[j] * F.element_at("precision", i * width + j + 1) for i in range(width) for j in range(width))


def _chi2_cdf(x: float, freedom: int) -> float:
    """Chi-square distribution with an even number of degrees of freedom."""
    return 1 - math.exp(-x / 2) * sum((x / 2) ** k / math.factorial(k) for k in range(freedom // 2))


def _core_factor() -> float:
    """How much smaller the core's covariance is than that of all normal rows."""
    low, high = 0.0, 100.0
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (middle, high) if _chi2_cdf(middle, len(FEATURES)) < CORE else (low, middle)
    return CORE / _chi2_cdf(low, len(FEATURES) + 2)


def _invert(groups: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Precision matrices from covariances, with the least spread added."""
    width, factor = len(FEATURES), _core_factor()
    for batch in groups:
        spread = [factor * np.reshape(c, (width, width)) + LEAST_SPREAD**2 * np.eye(width) for c in batch.pop("covariance")]
        yield batch.assign(precision=[np.linalg.inv(s).ravel() for s in spread])


def robust_estimates(rows: DataFrame) -> DataFrame:
    """``centre`` and ``precision`` per ``crowd`` of ``rows`` (``crowd`` and ``FEATURES``).

    Starts from medians and quartile ranges and repeats concentration steps: each
    fits mean and covariance to the ``CORE`` share of rows nearest to the last
    estimate, which never raises the determinant.  All steps are aggregates over
    all rows; an estimate is one row per group.
    """
    names = list(FEATURES)
    width = len(names)
    quartile = lambda name, p: F.percentile_approx(name, p, 10000)
    spread = lambda name: F.pow((quartile(name, 0.75) - quartile(name, 0.25)) / 1.349, 2) / F.lit(_core_factor())
    schema = "crowd string, centre array<double>, precision array<double>"
    fit = rows.groupBy("crowd").agg(
        F.array(*[quartile(n, 0.5) for n in names]).alias("centre"),
        F.array(*[spread(a) if a == b else F.lit(0.0) for a in names for b in names]).alias("covariance"))
    for _ in range(STEPS):
        fit = stored(fit.mapInPandas(_invert, schema), "estimates")
        near = rows.join(fit, "crowd").withColumn("distance", _squared_distance())
        limits = near.groupBy("crowd").agg(F.percentile_approx("distance", CORE, 10000).alias("limit"))
        fit = near.join(limits, "crowd").where("distance <= limit").groupBy("crowd").agg(
            F.array(*[F.avg(n) for n in names]).alias("centre"),
            F.array(*[F.covar_pop(names[min(i, j)], names[max(i, j)]) for i in range(width) for j in range(width)])
            .alias("covariance"))
    return stored(fit.mapInPandas(_invert, schema), "estimates")


def judge_quality(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``COUNTS``, ``base_failed``, ``distance`` and ``kept``.

    A text fails the base rules with fewer than ten words or when over a fifth of
    its words stand in repeated runs.  The others are kept unless their squared
    distance exceeds ``FAR``.  Where a language and source have few documents, the
    estimate is that of the whole language, and for a rare language that of all
    documents, however few.  Null languages and sources are groups too.
    """
    rows = stored(text_statistics(docs).withColumn("base_failed", _fails_base()), "text-statistics")
    fair = rows.where("not base_failed")
    pair = F.to_json(F.struct("lang", "source"))
    lang = F.concat(F.lit("all "), F.to_json(F.struct("lang")))
    everything = F.lit("all")
    sizes = fair.groupBy(pair.alias("pair"), lang.alias("wider")).agg(F.count("*").alias("n"))
    totals = sizes.groupBy("wider").agg(F.sum("n").alias("total"))
    crowds = stored(sizes.join(totals, "wider").select(
        "pair", F.when(F.col("n") >= LEAST_GROUP, F.col("pair")).when(F.col("total") >= LEAST_GROUP, F.col("wider"))
        .otherwise(everything).alias("crowd")), "crowds")
    placed = rows.withColumn("pair", pair).join(crowds, "pair", "left").select(
        "*", *[F.when(~F.col("base_failed"), F.expr(e)).alias(n) for n, e in FEATURES.items()])
    # A document counts in every estimate that is used and covers it.
    members = placed.where("not base_failed").select(F.explode(F.array(pair, lang, everything)).alias("crowd"), *FEATURES)
    fits = robust_estimates(members.join(crowds.select("crowd").distinct(), "crowd", "left_semi"))
    return placed.join(fits, "crowd", "left").withColumn("distance", _squared_distance()).select(
        "doc_id", *COUNTS, "base_failed", "distance",
        (~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= FAR)).alias("kept"))


def drop_low_quality(docs: DataFrame) -> DataFrame:
    """The documents that are kept, with their columns as they are.

    Documents are told apart by ``doc_id``; one goes if any row with its id is
    rejected, and rows without an id stay.
    """
    rejected = judge_quality(docs).where("not kept").select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality verdicts on all stored documents."""
    return judge_quality(documents(spark, base_dir))
