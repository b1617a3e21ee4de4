"""Incremental jobs on Structured Streaming.

Each job reads a folder of arriving files as a stream, processes one file per
micro-batch (files arrive in ``ingested_at`` order), and upserts per-key
deltas into a :class:`~tablecraft.streaming.versioned.VersionedTable`.
Review ids already seen -- earlier in the stream or before a restart -- are
dropped by streaming de-duplication, whose state lives in the checkpoint, so
a restart neither loses nor double-counts a review.  A run with
``available_now=True`` processes everything present and stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.functions.numbers import round_half_up
from tablecraft.functions.text import words
from tablecraft.plans.tags import tag_items
from tablecraft.sources.tables import SCHEMAS
from tablecraft.streaming.versioned import VersionedTable

RATING_SUMMARY_SCHEMA = "offering_id bigint, n_reviews bigint, n_rated bigint, rating_sum double, last_review_date timestamp_ntz"
WORD_COUNT_SCHEMA = "word string, count bigint"
TAG_SUMS_SCHEMA = "date string, tag string, n_lines bigint, upvote_sum double"


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large streaming state (every review id seen) in RocksDB unless a provider is configured."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def review_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Reviews arriving as Parquet files, de-duplicated by review id across the whole stream.

    The de-duplication state holds every id seen, so it is kept in RocksDB
    (on local disk, checkpointed with the query) rather than on the JVM heap.
    """
    use_rocksdb_state(spark)
    s = (spark.readStream.schema(SCHEMAS["hotel_reviews"]).option("maxFilesPerTrigger", files_per_batch)
         .parquet(source_dir))
    return s.dropDuplicates(["id"])


def _run(query_writer, available_now: bool):
    q = (query_writer.trigger(availableNow=True) if available_now else query_writer).start()
    if available_now:
        q.awaitTermination()
    return q


# --------------------------------------------------------------------------
# Per-hotel rating summary
# --------------------------------------------------------------------------

def rating_upsert(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                  available_now: bool = True, files_per_batch: int = 1):
    """Keep a per-hotel rating summary current as reviews arrive (late reviews included)."""
    table = VersionedTable(spark, table_dir, RATING_SUMMARY_SCHEMA)

    def merge(batch: DataFrame, batch_id: int) -> None:
        # One row per review: upsert() groups them together with the earlier summary, in one shuffle by hotel.
        delta = batch.select(
            "offering_id", F.lit(1).alias("n_reviews"), F.col("ratings_overall").isNotNull().cast("int").alias("n_rated"),
            F.coalesce("ratings_overall", F.lit(0.0)).alias("rating_sum"), F.col("date").alias("last_review_date"))
        table.upsert(batch_id, delta, ["offering_id"], ["n_reviews", "n_rated", "rating_sum"], ["last_review_date"])

    reviews = review_stream(spark, source_dir, files_per_batch).select("id", "offering_id", "ratings_overall", "date")
    w = reviews.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_dir)
    return _run(w, available_now)


def rating_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current summary: counts, rating sum and mean, latest review date per hotel."""
    t = VersionedTable(spark, table_dir, RATING_SUMMARY_SCHEMA).latest()
    return t.select("offering_id", "n_reviews", "n_rated",
                    F.when(F.col("n_rated") > 0, F.col("rating_sum")).alias("rating_sum"),
                    F.try_divide(F.col("rating_sum"), F.col("n_rated")).alias("avg_rating"), "last_review_date")


# --------------------------------------------------------------------------
# Running word counts
# --------------------------------------------------------------------------

def word_count_stream(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                      available_now: bool = True, files_per_batch: int = 1):
    """Running case-sensitive word counts over distinct reviews."""
    table = VersionedTable(spark, table_dir, WORD_COUNT_SCHEMA)

    def merge(batch: DataFrame, batch_id: int) -> None:
        delta = batch.select(F.explode(words("text")).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
        table.upsert(batch_id, delta, ["word"], ["count"])

    reviews = review_stream(spark, source_dir, files_per_batch).select("id", "text")
    w = reviews.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_dir)
    return _run(w, available_now)


def word_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    return VersionedTable(spark, table_dir, WORD_COUNT_SCHEMA).latest()


# --------------------------------------------------------------------------
# Running tag averages from raw lines
# --------------------------------------------------------------------------

def tag_average_stream(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                       available_now: bool = True, files_per_batch: int = 1):
    """Per-(date, tag) sums and counts of upvotes from raw tab-separated lines.

    The file source's checkpoint records which files were read, so each line
    counts once however often the stream is stopped and restarted.
    """
    table = VersionedTable(spark, table_dir, TAG_SUMS_SCHEMA)

    def merge(batch: DataFrame, batch_id: int) -> None:
        delta = tag_items(batch).groupBy("date", "tag").agg(
            F.count(F.lit(1)).alias("n_lines"), F.sum("upvotes").alias("upvote_sum"))
        table.upsert(batch_id, delta, ["date", "tag"], ["n_lines", "upvote_sum"])

    lines = (spark.readStream.option("maxFilesPerTrigger", files_per_batch).text(source_dir)
             .withColumnRenamed("value", "line"))
    w = lines.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_dir)
    return _run(w, available_now)


def tag_averages(spark: SparkSession, table_dir: str) -> DataFrame:
    t = VersionedTable(spark, table_dir, TAG_SUMS_SCHEMA).latest()
    return t.select("date", "tag", F.col("n_lines").cast("long"),
                    round_half_up(F.col("upvote_sum") / F.col("n_lines"), 2).alias("avg_upvotes"))
