"""Drawing the documents that look most like a target text collection.

Runs of one to three words are hashed to buckets.  A bucket's gain is the log
ratio of its share in the target to its share in the documents; a document's
weight is the sum of the gains of its runs.  Weights plus Gumbel noise, drawn
from a seeded hash of ``doc_id``, are ranked, and the highest are taken: this
draws documents without replacement in proportion to their importance.

Ranks come from parallel sorting by regular sampling.  Each task's scores are a
sorted run; evenly spaced scores of all runs give splitters; every segment
between two splitters is merged by one task, and the sizes of the segments
before it make its places exact ranks.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecraft.llm.common import documents, stored, whole_text
from tablecraft.session import ship_package

BUCKETS = 10_000
LEAST_WORDS = 20
PERCENT = 5
SEED = 42
# Everything in ASCII but digits and letters separates words; A to Z become lower case.
WORD_BYTES = bytes(ord(chr(b).lower()) if b >= 128 or chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))


def run_buckets(text: str, buckets: int = BUCKETS) -> np.ndarray:
    """The bucket of every run of one to three words, repeats included."""
    words = text.encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()
    following = [b" " + word for word in words]
    # A checksum can be carried on, so each run extends the checksum of the run one word shorter.
    single = list(map(crc32, words))
    pairs = list(map(crc32, following[1:], single))
    triples = list(map(crc32, following[2:], pairs))
    return np.array(single + pairs + triples, dtype=np.int64) % buckets


def bucket_counts(docs: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many word runs of all texts fall into each bucket."""
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for text in batch["text"]:
                n += np.bincount(run_buckets(text, buckets), minlength=buckets)
        used = np.flatnonzero(n)
        yield pd.DataFrame({"bucket": used, "n": n[used]})

    counts = docs.select(whole_text().alias("text")).mapInPandas(count, "bucket long, n long")
    total = np.zeros(buckets, dtype=np.int64)
    for row in counts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # a row per bucket at most
        total[row.bucket] = row.n
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of each bucket's smoothed shares in the target and the corpus, in thousandths, rounded down."""
    s_all, t_all = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array([int(np.floor(1000 * log((t + 1) * s_all / ((s + 1) * t_all))))
                     for s, t in zip(corpus.tolist(), target.tolist())], dtype=np.int64)


def weigh_documents(docs: DataFrame, target: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """``doc_id, n_words, n_features, weight`` of every document.

    ``target`` is any table with a ``text`` column.  Null texts count as empty and
    weigh 0.
    """
    gains = bucket_gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights, n = np.zeros(len(batch), dtype=np.int64), np.zeros(len(batch), dtype=np.int64)
            for i, text in enumerate(batch["text"]):
                runs = run_buckets(text.as_py(), buckets)
                weights[i], n[i] = gains[runs].sum(), len(runs)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.where(n > 1, n // 3 + 1, n)), pa.array(n), pa.array(weights)],
                ["doc_id", "n_words", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("long"), whole_text().alias("text")).mapInArrow(
        weigh, "doc_id long, n_words long, n_features long, weight long")


def noisy_score(weight: Column, doc_id: Column, seed: int = SEED) -> Column:
    """The weight plus Gumbel noise in thousandths, from 32 hashed bits of seed and ``doc_id``."""
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    bits = F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double")
    return weight + F.floor(-1000 * F.log(-F.log((bits + 0.5) / 2**32)))


def _order_bytes(score: np.ndarray, doc_id: np.ndarray) -> np.ndarray:
    """Sixteen bytes per row that sort by score from high to low, then by ``doc_id``."""
    pair = np.column_stack([~score, doc_id]).astype(np.int64).view(np.uint64) ^ np.uint64(2**63)
    return pair.astype(">u8").view("S16").ravel()


def rank_by_score(scored: DataFrame, runs: int | None = None) -> DataFrame:
    """Exact 1-based ``rank`` of every row by ``score`` from high to low, then by ``doc_id``, null first.

    Each of the ``runs`` gives as many evenly spaced rows as there are runs, and
    every ``runs``-th of these is a splitter, so no segment holds more than about
    twice its even share.  Only the splitters reach the driver.
    """
    runs = runs or int(scored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    known_id = F.coalesce("doc_id", F.lit(-(2**63)))
    order = [F.desc("score"), known_id.asc()]
    # monotonically_increasing_id is the run's number times 2^33 plus the row's place in it.
    local = stored(scored.repartition(runs).sortWithinPartitions(*order)
                   .withColumn("_place", F.monotonically_increasing_id()), "sorted-runs")
    sizes = local.groupBy(F.shiftright("_place", 33).alias("_run")).agg(F.count("*").alias("_n"))
    step = F.greatest(F.floor(F.col("_n") / runs), F.lit(1))
    regular = local.withColumn("_run", F.shiftright("_place", 33)).join(F.broadcast(sizes), "_run").where(
        F.col("_place").bitwiseAND(F.lit(2**33 - 1)) % step == 0).select("score", known_id.alias("doc_id"))
    # At most about runs x runs rows, whatever the size of the table.
    bounds = regular.withColumn("_at", F.row_number().over(Window.orderBy(*order))).where(F.col("_at") % runs == 0)
    found = np.array([(b.score, b.doc_id) for b in bounds.collect()], dtype=np.int64).reshape(-1, 2)
    splitters = np.sort(_order_bytes(found[:, 0], found[:, 1]))

    @F.pandas_udf("long")
    def segment(score: pd.Series, doc_id: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(splitters, _order_bytes(score.to_numpy(), doc_id.to_numpy()), side="right"))

    dealt = stored(local.drop("_place").withColumn("_segment", segment("score", known_id)), "segments")
    counts = dealt.groupBy("_segment").agg(F.count("*").alias("_n"))
    before = Window.orderBy("_segment").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_segment", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy("_segment").orderBy(*order))
    return dealt.withColumn("_at", place).join(F.broadcast(offsets), "_segment").select(
        *scored.columns, (F.col("_at") + F.col("_before")).alias("rank"))


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS,
             seed: int = SEED) -> DataFrame:
    """Every document with its ``weight``, ``score`` and, if it is drawn, its ``rank``.

    Of the documents with at least ``least_words`` words, ``percent`` in a hundred
    (rounded down) are drawn, ties to the smaller ``doc_id``.  Returns ``doc_id,
    n_words, n_features, weight, score, rank``; other columns of ``docs`` are not
    read.  Null texts count as empty.  Rows that repeat a ``doc_id`` stay separate
    rows with one draw.  An empty table gives an empty result.
    """
    weighed = stored(weigh_documents(docs, target).withColumn(
        "score", noisy_score(F.col("weight"), F.col("doc_id"), seed)), "weights")
    able = F.col("n_words") >= least_words
    drawn = weighed.where(able).count() * percent // 100
    ranked = rank_by_score(weighed.where(able))
    return ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank"))).unionByName(
        weighed.where(~able).withColumn("rank", F.lit(None).cast("long")))


def document_draw(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored documents drawn by likeness to the stored benchmark texts."""
    target = spark.read.parquet(f"{base_dir.rstrip('/')}/benchmark.parquet")
    return resample(documents(spark, base_dir), target).select(
        "doc_id", "n_features", "weight", "score", "rank", "n_words")
