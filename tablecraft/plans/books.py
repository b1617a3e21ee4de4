"""Book review analytics over exported JSON-lines reviews.

``review_helpfulness`` is a "helpful/total" string; ``authors`` and
``categories`` are lists written as one string joined by ", ".
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.functions.text import split_literal
from tablecraft.operators import stats as S
from tablecraft.operators.sampling import sample_rows, sample_strata
from tablecraft.sources.readers import read_named_jsonl
from tablecraft.sources.tables import read_table
from tablecraft.sources.writers import write_delimited, write_lines, write_parquet

COLUMNS = ["id", "title", "authors", "categories", "user_id", "review_helpfulness", "review_score",
           "review_time", "review_summary", "review_text"]

FRACTION = r"\A([0-9]+)/([0-9]+)\z"

# Seconds since 1970 that begin the year 1 and end the year 9999; other times become null.
FIRST_SECOND, LAST_SECOND = -62135596800, 253402300799


def _reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "book_reviews")


def helpful_parts(c="review_helpfulness"):
    """(helpful, total) as whole numbers, both null when the field is not ``a/b``."""
    col = F.col(c)
    ok = F.coalesce(col.rlike(FRACTION), F.lit(False))
    a = F.when(ok, F.regexp_extract(col, FRACTION, 1).try_cast("bigint"))
    b = F.when(ok, F.regexp_extract(col, FRACTION, 2).try_cast("bigint"))
    return a, b


# --------------------------------------------------------------------------
# Ingest
# --------------------------------------------------------------------------

def ingest_reason():
    a, b = helpful_parts()
    return (F.when(a.isNull() | b.isNull(), F.lit("review_helpfulness is not two whole numbers a/b"))
            .when(a > b, F.lit("review_helpfulness has more helpful votes than votes")))


def typed_reviews(reviews: DataFrame) -> DataFrame:
    """Typed review rows; rows with a malformed helpfulness field are left out."""
    a, b = helpful_parts()
    ok = reviews.where(ingest_reason().isNull())
    epoch = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
    return ok.select(
        "id", "title",
        split_literal("authors", ", ").alias("author_list"),
        split_literal("categories", ", ").alias("category_list"),
        "user_id", a.alias("helpful_votes"), b.alias("total_votes"), "review_score",
        F.timestamp_add("SECOND", F.when(F.col("review_time").between(FIRST_SECOND, LAST_SECOND), F.col("review_time")), epoch).alias("reviewed_at"),
        "review_summary",
    )


def quarantined_reviews(reviews: DataFrame) -> DataFrame:
    return reviews.withColumn("reason", ingest_reason()).where(F.col("reason").isNotNull())


def book_reviews_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed book reviews with parsed vote counts and list fields; malformed rows set aside."""
    return typed_reviews(_reviews(spark, base_dir))


def ingest_book_jsonl(spark: SparkSession, jsonl_path: str, out_path: str, quarantine_path: str) -> None:
    """Batch job: typed reviews and quarantined rows from raw JSON lines.

    Every input row lands in exactly one of the two outputs.
    """
    raw = read_named_jsonl(spark, jsonl_path, "book_reviews")
    write_parquet(quarantined_reviews(raw), quarantine_path)
    write_parquet(typed_reviews(raw), out_path)


BOOK_REVIEWS_INGEST_SQL = """
SELECT id, title,
  CASE WHEN authors IS NOT NULL THEN list_filter(string_split(authors, ', '), lambda x: x <> '') END AS author_list,
  CASE WHEN categories IS NOT NULL THEN list_filter(string_split(categories, ', '), lambda x: x <> '') END AS category_list,
  user_id, CAST(split_part(review_helpfulness, '/', 1) AS BIGINT) AS helpful_votes,
  CAST(split_part(review_helpfulness, '/', 2) AS BIGINT) AS total_votes, review_score,
  make_timestamp(review_time * 1000000)::TIMESTAMP AS reviewed_at, review_summary
FROM book_reviews
WHERE regexp_full_match(review_helpfulness, '[0-9]+/[0-9]+')
  AND CAST(split_part(review_helpfulness, '/', 1) AS HUGEINT) <= CAST(split_part(review_helpfulness, '/', 2) AS HUGEINT)
"""


# --------------------------------------------------------------------------
# Author and category ratings
# --------------------------------------------------------------------------

def _items_or_unknown(c: str):
    return F.when(F.col(c).isNull(), F.array(F.lit("Unknown"))).otherwise(split_literal(c, ", "))


def author_category_ratings(reviews: DataFrame, min_share: float = 0.25) -> DataFrame:
    """Mean score and reviewer counts per (author, category) over helpful reviews.

    A review counts once per (author, category) in the cross product of its
    two lists; null lists stand for 'Unknown'.
    """
    a, b = helpful_parts()
    kept = reviews.where(F.col("review_summary").isNotNull() & a.isNotNull() & (b != 0) & (a >= F.lit(min_share) * b))
    pairs = (kept.select("review_score", "user_id", F.explode(_items_or_unknown("authors")).alias("author"),
                         _items_or_unknown("categories").alias("_cats"))
             .select("review_score", "user_id", "author", F.explode("_cats").alias("category")))
    return (pairs.groupBy("author", "category").agg(
                F.round(F.avg(F.col("review_score").cast("decimal(20,6)")), 2).cast("double").alias("avg_score"),
                F.count(F.lit(1)).alias("n_reviews"),
                F.count("user_id").alias("n_identified"),
                F.count_if(F.col("user_id").isNull()).cast("long").alias("n_anonymous"))
            .orderBy(F.asc("author"), F.desc("n_reviews"), F.asc("category")))


def book_author_category_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean score and reviewer counts per author and category over helpful reviews."""
    return author_category_ratings(_reviews(spark, base_dir))


def author_category_report(spark: SparkSession, jsonl_path: str, out_path: str) -> None:
    """Batch job: JSON-lines reviews in, tab-separated report lines out (in order)."""
    write_lines(author_category_ratings(read_named_jsonl(spark, jsonl_path, "book_reviews")), out_path, sep="\t")


BOOK_AUTHOR_CATEGORY_RATINGS_SQL = """
WITH k AS (SELECT * FROM book_reviews WHERE review_summary IS NOT NULL
             AND regexp_full_match(review_helpfulness, '[0-9]+/[0-9]+')
             AND CAST(split_part(review_helpfulness, '/', 2) AS HUGEINT) <> 0
             AND CAST(split_part(review_helpfulness, '/', 1) AS HUGEINT) >= 0.25 * CAST(split_part(review_helpfulness, '/', 2) AS HUGEINT)),
a AS (SELECT review_score, user_id,
        unnest(CASE WHEN authors IS NULL THEN ['Unknown'] ELSE list_filter(string_split(authors, ', '), lambda x: x <> '') END) AS author,
        CASE WHEN categories IS NULL THEN ['Unknown'] ELSE list_filter(string_split(categories, ', '), lambda x: x <> '') END AS cats FROM k),
p AS (SELECT review_score, user_id, author, unnest(cats) AS category FROM a)
SELECT author, category, round(avg(review_score), 2) AS avg_score, count(*)::BIGINT AS n_reviews,
       count(user_id)::BIGINT AS n_identified, count(*) FILTER (WHERE user_id IS NULL)::BIGINT AS n_anonymous
FROM p GROUP BY author, category ORDER BY author, n_reviews DESC, category
"""


# --------------------------------------------------------------------------
# Approval against engagement
# --------------------------------------------------------------------------

def approval_vs_engagement(reviews: DataFrame, min_reviews: int = 10) -> DataFrame:
    """Correlation and line of positive-score share against ln(reviews) per book."""
    per = reviews.groupBy("id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("review_score") >= 4).alias("pos"))
    kept = per.where(F.col("n") >= min_reviews).select(
        F.ln(F.col("n").cast("double")).alias("x"), (F.col("pos") / F.col("n")).alias("y"))
    sums = S.regression_sums(kept, [], F.col("x"), F.col("y"))
    fit = S.simple_regression(sums.withColumn("pearson_r", S.pearson(sums)), ["pearson_r"])
    return fit.select(F.col("n").cast("long").alias("n_books"), "pearson_r", "slope", "intercept")


def book_approval_vs_engagement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Correlation and line of positive-score share against log review count per book."""
    return approval_vs_engagement(_reviews(spark, base_dir))


BOOK_APPROVAL_VS_ENGAGEMENT_SQL = """
WITH p AS (SELECT id, count(*) AS n, count(*) FILTER (WHERE review_score >= 4) AS pos FROM book_reviews GROUP BY id),
k AS (SELECT ln(n) AS x, pos / n AS y FROM p WHERE n >= 10)
SELECT count(*)::BIGINT AS n_books, corr(y, x) AS pearson_r, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept FROM k
"""


# --------------------------------------------------------------------------
# Samples for hand labelling
# --------------------------------------------------------------------------

# Default quota per review score: 15 reviews for each score 1.0 to 5.0.
DEFAULT_SCORE_QUOTAS = {1.0: 15, 2.0: 15, 3.0: 15, 4.0: 15, 5.0: 15}


def review_sample_strata(reviews: DataFrame, quotas: dict | None = None, seed: int = 42) -> DataFrame:
    return sample_strata(reviews.select(*COLUMNS), F.col("review_score"), quotas or DEFAULT_SCORE_QUOTAS, seed)


def book_review_sample_strata(spark: SparkSession, base_dir: str) -> DataFrame:
    """An exact-size seeded sample of reviews from each score."""
    return review_sample_strata(_reviews(spark, base_dir))


def write_sample_csv(sample: DataFrame, path: str) -> None:
    """Write a labelling sample as one CSV file with a header."""
    write_delimited(sample, path, sep=",", header=True, single_file=True)


def book_sample(reviews: DataFrame, n: int = 1000, seed: int = 42) -> DataFrame:
    return sample_rows(reviews.select(*COLUMNS), n, seed)


def book_sample_n(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exactly 1000 reviews drawn without replacement by seed."""
    return book_sample(_reviews(spark, base_dir))


def category_helpfulness(reviews: DataFrame) -> DataFrame:
    """Per category: reviews with votes and the quartiles of their helpful share a / b.

    Only reviews with a valid ``a/b`` field, b > 0 and a <= b count; a review
    counts once per listed category (null categories stand for 'Unknown').
    Quartiles interpolate linearly over the exact shares.
    """
    a, b = helpful_parts()
    kept = reviews.where(a.isNotNull() & (b > 0) & (a <= b)).select(
        (a / b).alias("share"), F.explode(_items_or_unknown("categories")).alias("category"))
    vc = kept.groupBy("category", "share").agg(F.count(F.lit(1)).alias("w"))
    q = S.weighted_quantiles(vc, ["category"], "share", [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    n = vc.groupBy("category").agg(F.sum("w").cast("long").alias("n_reviews"))
    return n.join(q, "category").select("category", "n_reviews", "q1", "median", "q3")


def book_category_helpfulness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per book category, the quartiles of helpful-vote shares among reviews with votes."""
    return category_helpfulness(_reviews(spark, base_dir))


BOOK_CATEGORY_HELPFULNESS_SQL = """
WITH k AS (SELECT CAST(split_part(review_helpfulness, '/', 1) AS DOUBLE) AS a, CAST(split_part(review_helpfulness, '/', 2) AS DOUBLE) AS b,
                  categories FROM book_reviews WHERE regexp_full_match(review_helpfulness, '[0-9]+/[0-9]+')),
c AS (SELECT a / b AS share, unnest(CASE WHEN categories IS NULL THEN ['Unknown']
             ELSE list_filter(string_split(categories, ', '), lambda x: x <> '') END) AS category FROM k WHERE b > 0 AND a <= b)
SELECT category, count(*)::BIGINT AS n_reviews, quantile_cont(share, 0.25) AS q1, quantile_cont(share, 0.5) AS median,
       quantile_cont(share, 0.75) AS q3 FROM c GROUP BY category
"""
