"""Hotel review analytics: reports over hotels and crawled reviews.

Reviews are crawled repeatedly, so the same review id can occur several times
(as identical copies); every report counts a review once.  One hotel can hold a
large share of all reviews, so reports aggregate reviews per hotel *before*
joining hotel attributes: the join then sees one row per hotel, and the hot
hotel is absorbed by map-side partial aggregation instead of a skewed shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecraft.functions import distributions as D
from tablecraft.operators import stats as S
from tablecraft.operators.common import one_row
from tablecraft.operators.windows import daily_spine, global_position, group_position
from tablecraft.sources.tables import read_table

ASPECTS = ["service", "cleanliness", "value", "location", "rooms", "sleep_quality"]

# The nine hotel classes, 1.0 to 5.0 in halves.
HOTEL_CLASSES = [1.0 + 0.5 * i for i in range(9)]


def _tables(spark: SparkSession, base_dir: str):
    return read_table(spark, base_dir, "hotels"), read_table(spark, base_dir, "hotel_reviews")


def distinct_reviews(reviews: DataFrame, columns: list[str]) -> DataFrame:
    """One row per review id over the given columns (copies share every value)."""
    cols = ["id"] + [c for c in columns if c != "id"]
    return reviews.select(*cols).dropDuplicates(["id"])


def hotel_rating_sums(reviews: DataFrame, where=None) -> DataFrame:
    """Per hotel: distinct reviews, rated reviews, rating sum and sum of squares."""
    r = reviews if where is None else reviews.where(where)
    r = distinct_reviews(r, ["offering_id", "ratings_overall"])
    return r.groupBy("offering_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count("ratings_overall").alias("n_rated"),
        F.sum("ratings_overall").alias("rating_sum"),
    )


# --------------------------------------------------------------------------
# Batch reports over hotels joined with reviews
# --------------------------------------------------------------------------

def top_rated_hotels(hotels: DataFrame, reviews: DataFrame, k: int = 100) -> DataFrame:
    """Top ``k`` hotels that have a class, by mean overall rating, then hotel id."""
    per = hotel_rating_sums(reviews).where(F.col("n_rated") > 0)
    h = hotels.where(F.col("hotel_class").isNotNull()).select("id", "hotel_class", "locality", "name", "region_id")
    joined = per.join(h, per.offering_id == h.id)
    return (
        joined.select(
            "offering_id", (F.col("rating_sum") / F.col("n_rated")).alias("avg_rating"),
            "hotel_class", "locality", "name", "region_id",
        )
        .orderBy(F.desc("avg_rating"), F.asc("offering_id"))
        .limit(k)
    )


def hotel_top_rated(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 100 classed hotels by mean overall rating (ties by hotel id), with hotel attributes."""
    hotels, reviews = _tables(spark, base_dir)
    return top_rated_hotels(hotels, reviews)


HOTEL_TOP_RATED_SQL = """
WITH r AS (SELECT DISTINCT id, offering_id, ratings_overall FROM hotel_reviews),
p AS (SELECT offering_id, avg(ratings_overall) AS avg_rating FROM r GROUP BY offering_id
      HAVING count(ratings_overall) > 0)
SELECT p.offering_id, p.avg_rating, h.hotel_class, h.locality, h.name, h.region_id
FROM p JOIN hotels h ON p.offering_id = h.id
WHERE h.hotel_class IS NOT NULL
ORDER BY avg_rating DESC, offering_id ASC LIMIT 100
"""


def premium_localities(hotels: DataFrame, reviews: DataFrame, min_class: float = 4.0) -> DataFrame:
    """Per city: reviews of hotels of class >= ``min_class`` and their mean rating."""
    per = hotel_rating_sums(reviews)
    h = hotels.where(F.col("hotel_class") >= min_class).select("id", "locality")
    j = per.join(h, per.offering_id == h.id)
    return (
        j.groupBy("locality")
        .agg(F.sum("n_reviews").cast("long").alias("cnt"),
             F.try_divide(F.sum("rating_sum"), F.sum("n_rated")).alias("avg_rating"))
        .orderBy(F.desc("cnt"), F.asc("locality"))
    )


def hotel_premium_localities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Review count and mean rating per city for hotels of class 4 and above."""
    hotels, reviews = _tables(spark, base_dir)
    return premium_localities(hotels, reviews)


HOTEL_PREMIUM_LOCALITIES_SQL = """
WITH r AS (SELECT DISTINCT id, offering_id, ratings_overall FROM hotel_reviews)
SELECT h.locality, count(*)::BIGINT AS cnt, avg(r.ratings_overall) AS avg_rating
FROM r JOIN hotels h ON r.offering_id = h.id
WHERE h.hotel_class >= 4.0
GROUP BY h.locality ORDER BY cnt DESC, locality ASC
"""


def class_means_by_locality(hotels: DataFrame, reviews: DataFrame, min_votes: int = 2,
                            min_author_votes: int = 10) -> DataFrame:
    """Mean rating per city and class among helpful reviews by experienced authors.

    Ordered by the city's mean over all its kept reviews (not a mean of class
    means), then class descending.  Per-hotel sums are computed once and
    window-summed over the city.
    """
    keep = (F.col("num_helpful_votes") >= min_votes) & (F.col("author_num_helpful_votes") > min_author_votes)
    per = hotel_rating_sums(reviews, keep)
    h = hotels.where(F.col("hotel_class").isNotNull()).select("id", "locality", "hotel_class")
    cls = (per.join(h, per.offering_id == h.id)
           .groupBy("locality", "hotel_class")
           .agg(F.sum("rating_sum").alias("s"), F.sum("n_rated").alias("n"))
           .where(F.col("n") > 0))
    city = Window.partitionBy("locality")
    return (
        cls.select("locality", "hotel_class", (F.col("s") / F.col("n")).alias("avg_rating"),
                   (F.sum("s").over(city) / F.sum("n").over(city)).alias("_city_mean"))
        .orderBy(F.desc("_city_mean"), F.desc("hotel_class"), F.asc("locality"))
        .drop("_city_mean")
    )


def hotel_class_means_by_locality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean rating per city and class among helpful reviews by experienced authors."""
    hotels, reviews = _tables(spark, base_dir)
    return class_means_by_locality(hotels, reviews)


HOTEL_CLASS_MEANS_BY_LOCALITY_SQL = """
WITH r AS (SELECT DISTINCT id, offering_id, ratings_overall FROM hotel_reviews
           WHERE num_helpful_votes >= 2 AND author_num_helpful_votes > 10),
j AS (SELECT h.locality, h.hotel_class, r.ratings_overall FROM r JOIN hotels h ON r.offering_id = h.id
      WHERE h.hotel_class IS NOT NULL)
SELECT locality, hotel_class, avg(ratings_overall) AS avg_rating FROM j
GROUP BY locality, hotel_class HAVING count(ratings_overall) > 0
"""


def class_rating_pivot(hotels: DataFrame, reviews: DataFrame) -> DataFrame:
    """Wide table: mean rating per city, one column per hotel class (all nine)."""
    per = hotel_rating_sums(reviews)
    h = hotels.where(F.col("hotel_class").isNotNull()).select("id", "locality", "hotel_class")
    j = per.join(h, per.offering_id == h.id)
    levels = [float(c) for c in HOTEL_CLASSES]
    wide = (j.groupBy("locality").pivot("hotel_class", levels)
            .agg(F.try_divide(F.sum("rating_sum"), F.sum("n_rated"))))
    return wide.select("locality", *[F.col(f"`{c}`").alias("c_" + str(c).replace(".", "_")) for c in levels])


def locality_class_rating_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """City-by-class table of mean ratings, one column per hotel class."""
    hotels, reviews = _tables(spark, base_dir)
    return class_rating_pivot(hotels, reviews)


LOCALITY_CLASS_RATING_PIVOT_SQL = """
WITH r AS (SELECT DISTINCT id, offering_id, ratings_overall FROM hotel_reviews),
j AS (SELECT h.locality, h.hotel_class, r.ratings_overall FROM r JOIN hotels h ON r.offering_id = h.id
      WHERE h.hotel_class IS NOT NULL)
SELECT locality,
""" + ",\n".join(
    f"  avg(ratings_overall) FILTER (WHERE hotel_class = {c}) AS c_{str(c).replace('.', '_')}" for c in HOTEL_CLASSES
) + "\nFROM j GROUP BY locality\n"


def review_coverage(hotels: DataFrame, reviews: DataFrame) -> DataFrame:
    """Full outer match of hotel ids and reviewed ids, tagged both/left_only/right_only."""
    per = distinct_reviews(reviews, ["offering_id"]).groupBy("offering_id").agg(F.count(F.lit(1)).alias("n"))
    h = hotels.select(F.col("id").alias("hid"), "hotel_class", F.lit(True).alias("_l"))
    r = per.select(F.col("offering_id").alias("rid"), "n", F.lit(True).alias("_r"))
    j = h.join(r, h.hid == r.rid, "full")
    side = F.when(F.col("_l") & F.col("_r"), "both").when(F.col("_l"), "left_only").otherwise("right_only")
    return j.select(F.coalesce("hid", "rid").alias("id"), side.alias("side"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n_reviews"), "hotel_class")


def hotel_review_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hotels and reviewed hotel ids matched in full, tagged both, left_only or right_only."""
    hotels, reviews = _tables(spark, base_dir)
    return review_coverage(hotels, reviews)


HOTEL_REVIEW_COVERAGE_SQL = """
WITH r AS (SELECT offering_id, count(DISTINCT id)::BIGINT AS n FROM hotel_reviews GROUP BY offering_id)
SELECT coalesce(h.id, r.offering_id) AS id,
       CASE WHEN h.id IS NOT NULL AND r.offering_id IS NOT NULL THEN 'both'
            WHEN h.id IS NOT NULL THEN 'left_only' ELSE 'right_only' END AS side,
       coalesce(r.n, 0)::BIGINT AS n_reviews, h.hotel_class
FROM hotels h FULL OUTER JOIN r ON h.id = r.offering_id
"""


def reviews_of_top_localities(hotels: DataFrame, reviews: DataFrame, n: int = 10) -> DataFrame:
    """Reviews of hotels in the ``n`` cities with the most reviews, with the city's rank."""
    r = distinct_reviews(reviews, ["offering_id"])
    per = r.groupBy("offering_id").agg(F.count(F.lit(1)).alias("n"))
    h = hotels.select("id", "locality")
    by_city = per.join(h, per.offering_id == h.id).groupBy("locality").agg(F.sum("n").alias("n_reviews"))
    top = by_city.orderBy(F.desc("n_reviews"), F.asc("locality")).limit(n)
    ranked = top.select("locality", F.row_number().over(Window.orderBy(F.desc("n_reviews"), F.asc("locality"))).alias("locality_rank"))
    # At most n cities: a bounded broadcast.
    top_hotels = h.join(F.broadcast(ranked), "locality").withColumnRenamed("id", "hotel_id")
    return r.join(top_hotels, r.offering_id == top_hotels.hotel_id).select(
        "id", "offering_id", "locality", F.col("locality_rank").cast("int"))


def top_locality_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviews of hotels in the ten cities with the most reviews, with each city's rank."""
    hotels, reviews = _tables(spark, base_dir)
    return reviews_of_top_localities(hotels, reviews)


TOP_LOCALITY_REVIEWS_SQL = """
WITH r AS (SELECT DISTINCT id, offering_id FROM hotel_reviews),
j AS (SELECT r.id, r.offering_id, h.locality FROM r JOIN hotels h ON r.offering_id = h.id),
c AS (SELECT locality, count(*) AS n FROM j GROUP BY locality),
t AS (SELECT locality, row_number() OVER (ORDER BY n DESC, locality ASC)::INTEGER AS locality_rank FROM c)
SELECT j.id, j.offering_id, j.locality, t.locality_rank FROM j JOIN t USING (locality) WHERE t.locality_rank <= 10
"""


# --------------------------------------------------------------------------
# Review-table profiles
# --------------------------------------------------------------------------

def duplicate_report(reviews: DataFrame) -> DataFrame:
    """Review ids occurring more than once, the surplus rows they add, and all rows."""
    per = reviews.groupBy("id").agg(F.count(F.lit(1)).alias("n"))
    return per.agg(
        F.count_if(F.col("n") > 1).cast("long").alias("repeated_ids"),
        (F.sum("n") - F.count(F.lit(1))).cast("long").alias("surplus_rows"),
        F.sum("n").cast("long").alias("total_rows"),
    ).fillna(0)


def review_duplicate_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many review ids repeat and how many surplus rows the repeats add."""
    return duplicate_report(read_table(spark, base_dir, "hotel_reviews"))


REVIEW_DUPLICATE_REPORT_SQL = """
WITH p AS (SELECT id, count(*) AS n FROM hotel_reviews GROUP BY id)
SELECT count(*) FILTER (WHERE n > 1)::BIGINT AS repeated_ids,
       (sum(n) - count(*))::BIGINT AS surplus_rows, sum(n)::BIGINT AS total_rows FROM p
"""


def null_profile(df: DataFrame, struct_fields: dict[str, list[str]] | None = None) -> DataFrame:
    """Null count of every column (and of each listed struct field) in one pass."""
    names, exprs = [], []
    for c in df.columns:
        names.append(c)
        exprs.append(F.count_if(F.col(f"`{c}`").isNull()))
    for s, fields in (struct_fields or {}).items():
        for f in fields:
            names.append(f"{s}.{f}")
            exprs.append(F.count_if(F.col(f"`{s}`")[f].isNull()))
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 F.array(*[F.struct(F.lit(n).alias("column_name"), e.cast("long").alias("null_count"))
                           for n, e in zip(names, exprs)]).alias("_p"))
    return agg.select(F.inline("_p"), F.col("_rows").cast("long").alias("row_count"))


def review_null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Null count of every review column and of each aspect inside the ratings struct."""
    return null_profile(read_table(spark, base_dir, "hotel_reviews"), {"ratings": ASPECTS})


def monthly_means(reviews: DataFrame) -> DataFrame:
    """Review count and mean overall rating per calendar month of the review date."""
    r = distinct_reviews(reviews, ["date", "ratings_overall"])
    return r.groupBy(F.trunc("date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_reviews"), F.avg("ratings_overall").alias("avg_rating"))


def monthly_review_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Review count and mean rating per calendar month of the review date."""
    return monthly_means(read_table(spark, base_dir, "hotel_reviews"))


MONTHLY_REVIEW_MEANS_SQL = """
WITH r AS (SELECT DISTINCT id, date, ratings_overall FROM hotel_reviews)
SELECT CAST(date_trunc('month', date) AS DATE) AS month, count(*)::BIGINT AS n_reviews,
       avg(ratings_overall) AS avg_rating FROM r GROUP BY 1
"""


def daily_review_spine(reviews: DataFrame) -> DataFrame:
    """Gap-free daily review counts per hotel from its first to its last review day."""
    r = distinct_reviews(reviews, ["offering_id", "date"])
    counts = r.groupBy("offering_id", F.to_date("date").alias("day")).agg(F.count(F.lit(1)).alias("n_reviews"))
    return daily_spine(counts, "offering_id", "day", "n_reviews")


def hotel_daily_review_spine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily review counts per hotel with no gaps between its first and last review day."""
    return daily_review_spine(read_table(spark, base_dir, "hotel_reviews"))


HOTEL_DAILY_REVIEW_SPINE_SQL = """
WITH r AS (SELECT DISTINCT id, offering_id, CAST(date AS DATE) AS day FROM hotel_reviews),
c AS (SELECT offering_id, day, count(*) AS n FROM r GROUP BY 1, 2),
b AS (SELECT offering_id, min(day) AS lo, max(day) AS hi FROM c GROUP BY 1),
s AS (SELECT offering_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM b)
SELECT s.offering_id, s.day, coalesce(c.n, 0)::BIGINT AS n_reviews FROM s LEFT JOIN c USING (offering_id, day)
"""


def rating_lag(reviews: DataFrame) -> DataFrame:
    """Each review's rating beside the author's previous review's rating (by date, id).

    Rows get their position in one distributed sort on (author, date, id);
    the previous review is the row at position - 1 when it has the same
    author.  The equi-join on position is uniform, so a very prolific author
    is spread over many tasks instead of one window partition.
    """
    r = distinct_reviews(reviews, ["author_id", "date", "ratings_overall"]).where(F.col("ratings_overall").isNotNull())
    pos = global_position(r, [F.col("author_id"), F.col("date"), F.col("id")], "_pos")
    prev = pos.select((F.col("_pos") + 1).alias("_pos"), F.col("author_id").alias("_pa"),
                      F.col("ratings_overall").alias("prev_rating"))
    j = pos.join(prev, "_pos").where(F.col("_pa") == F.col("author_id"))
    return j.select("author_id", "id", "ratings_overall", "prev_rating")


def author_rating_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each review's rating beside the same author's previous rating."""
    return rating_lag(read_table(spark, base_dir, "hotel_reviews"))


AUTHOR_RATING_LAG_SQL = """
WITH r AS (SELECT DISTINCT id, author_id, date, ratings_overall FROM hotel_reviews WHERE ratings_overall IS NOT NULL),
l AS (SELECT author_id, id, ratings_overall,
             lag(ratings_overall) OVER (PARTITION BY author_id ORDER BY date, id) AS prev_rating,
             row_number() OVER (PARTITION BY author_id ORDER BY date, id) AS rn FROM r)
SELECT author_id, id, ratings_overall, prev_rating FROM l WHERE rn > 1
"""


# --------------------------------------------------------------------------
# Hotel-level rating distributions
# --------------------------------------------------------------------------

def hotel_means(reviews: DataFrame) -> DataFrame:
    """Mean rating and rated-review count per hotel (distinct reviews with a rating)."""
    per = hotel_rating_sums(reviews).where(F.col("n_rated") > 0)
    return per.select("offering_id", (F.col("rating_sum") / F.col("n_rated")).alias("avg_rating"),
                      F.col("n_rated").cast("long").alias("n_rated"))


def above_mean_flag(reviews: DataFrame) -> DataFrame:
    """Label each hotel 'high' when its mean is at or above the mean of hotel means."""
    means = hotel_means(reviews)
    global_mean = one_row(means.agg(F.avg("avg_rating").alias("m")))["m"]
    label = F.when(F.col("avg_rating") >= F.lit(global_mean), "high").otherwise("low")
    return means.select("offering_id", "avg_rating", label.alias("label"))


def hotel_above_mean_flag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hotels labelled high or low against the mean of hotel mean ratings."""
    return above_mean_flag(read_table(spark, base_dir, "hotel_reviews"))


HOTEL_ABOVE_MEAN_FLAG_SQL = """
WITH r AS (SELECT DISTINCT id, offering_id, ratings_overall FROM hotel_reviews WHERE ratings_overall IS NOT NULL),
m AS (SELECT offering_id, avg(ratings_overall) AS avg_rating FROM r GROUP BY 1)
SELECT offering_id, avg_rating,
       CASE WHEN avg_rating >= (SELECT avg(avg_rating) FROM m) THEN 'high' ELSE 'low' END AS label FROM m
"""


def rating_extremes(reviews: DataFrame, min_reviews: int = 5, k: int = 10) -> DataFrame:
    """The ``k`` lowest and ``k`` highest rated hotels with enough rated reviews."""
    means = hotel_means(reviews).where(F.col("n_rated") >= min_reviews)
    low = means.orderBy(F.asc("avg_rating"), F.asc("offering_id")).limit(k)
    high = means.orderBy(F.desc("avg_rating"), F.asc("offering_id")).limit(k)

    def ranked(df, end, order):
        w = Window.orderBy(*order)
        return df.select(F.lit(end).alias("end"), F.row_number().over(w).alias("rank"),
                         "offering_id", "avg_rating", "n_rated")

    return ranked(low, "lowest", [F.asc("avg_rating"), F.asc("offering_id")]).unionByName(
        ranked(high, "highest", [F.desc("avg_rating"), F.asc("offering_id")]))


def hotel_rating_extremes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten lowest and ten highest rated hotels with at least five rated reviews."""
    return rating_extremes(read_table(spark, base_dir, "hotel_reviews"))


HOTEL_RATING_EXTREMES_SQL = """
WITH r AS (SELECT DISTINCT id, offering_id, ratings_overall FROM hotel_reviews WHERE ratings_overall IS NOT NULL),
m AS (SELECT offering_id, avg(ratings_overall) AS avg_rating, count(*)::BIGINT AS n_rated FROM r GROUP BY 1 HAVING count(*) >= 5),
lo AS (SELECT 'lowest' AS "end", row_number() OVER (ORDER BY avg_rating ASC, offering_id ASC)::INTEGER AS rank, * FROM m),
hi AS (SELECT 'highest' AS "end", row_number() OVER (ORDER BY avg_rating DESC, offering_id ASC)::INTEGER AS rank, * FROM m)
SELECT "end", rank, offering_id, avg_rating, n_rated FROM lo WHERE rank <= 10
UNION ALL SELECT "end", rank, offering_id, avg_rating, n_rated FROM hi WHERE rank <= 10
"""


def rating_qq_normal(reviews: DataFrame) -> DataFrame:
    """Normal Q-Q points of hotel mean ratings (Filliben plotting positions)."""
    means = hotel_means(reviews).select(F.col("avg_rating").alias("value"))
    pos = global_position(means, [F.col("value")], total="_n")
    i, n = F.col("position").cast("double"), F.col("_n").cast("double")
    mn = F.pow(F.lit(0.5), F.lit(1.0) / n)
    m = (F.when(F.col("position") == F.col("_n"), mn)
         .when(F.col("position") == 1, 1.0 - mn)
         .otherwise((i - 0.3175) / (n + 0.365)))
    return D.with_workers(pos).select("position", "value", D.norm_ppf_udf(m).alias("theoretical"))


def hotel_rating_qq_normal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normal Q-Q points of hotel mean ratings."""
    return rating_qq_normal(read_table(spark, base_dir, "hotel_reviews"))


def quantiles_approx_by_locality(hotels: DataFrame, reviews: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of rating per city in one pass (rank error about n / accuracy).

    ``percentile_approx`` keeps a bounded Greenwald-Khanna summary per group
    and merges partial summaries, so no group is ever held whole.  Adaptive
    execution broadcasts the hotels or splits the hottest one.
    """
    r = distinct_reviews(reviews, ["offering_id", "ratings_overall"]).where(F.col("ratings_overall").isNotNull())
    h = hotels.select("id", "locality")
    j = r.join(h, r.offering_id == h.id)
    q = F.percentile_approx("ratings_overall", [0.25, 0.5, 0.75], accuracy)
    return j.groupBy("locality").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "locality", "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))


def hotel_rating_quantiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate rating quartiles per city from mergeable one-pass summaries."""
    hotels, reviews = _tables(spark, base_dir)
    return quantiles_approx_by_locality(hotels, reviews)


def distinct_authors(hotels: DataFrame, reviews: DataFrame) -> DataFrame:
    """Distinct authors and reviews per city.

    Reviews are first counted per hotel and author, so a busy hotel joins its city
    with one row per author; the count is exact.
    """
    r = distinct_reviews(reviews, ["offering_id", "author_id"])
    pairs = r.groupBy("offering_id", "author_id").agg(F.count(F.lit(1)).alias("n"))
    h = hotels.select("id", "locality")
    authors = pairs.join(h, pairs.offering_id == h.id).groupBy("locality", "author_id").agg(F.sum("n").alias("n"))
    return authors.groupBy("locality").agg(
        F.count("author_id").cast("long").alias("approx_authors"), F.sum("n").cast("long").alias("n_reviews"))


def locality_distinct_authors_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct authors per city."""
    hotels, reviews = _tables(spark, base_dir)
    return distinct_authors(hotels, reviews)


# --------------------------------------------------------------------------
# Rating against hotel class: tests, models and distributions
# --------------------------------------------------------------------------

def class_rating_counts(hotels: DataFrame, reviews: DataFrame) -> DataFrame:
    """``(hotel_class, rating, w)``: distinct rated reviews of classed hotels, as value counts.

    Counting per (hotel, rating) before the join collapses the hottest hotel to
    a handful of rows, so the join and everything after it stay small.
    """
    r = distinct_reviews(reviews, ["offering_id", "ratings_overall"]).where(F.col("ratings_overall").isNotNull())
    per = r.groupBy("offering_id", "ratings_overall").agg(F.count(F.lit(1)).alias("w"))
    h = hotels.where(F.col("hotel_class").isNotNull()).select("id", "hotel_class")
    j = per.join(h, per.offering_id == h.id)
    return j.groupBy("hotel_class", F.col("ratings_overall").alias("rating")).agg(F.sum("w").cast("long").alias("w"))


def rating_anova(hotels: DataFrame, reviews: DataFrame) -> DataFrame:
    return S.one_way_anova(class_rating_counts(hotels, reviews), "hotel_class", "rating")


def rating_by_class_anova(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-way ANOVA of overall rating across hotel classes."""
    hotels, reviews = _tables(spark, base_dir)
    return rating_anova(hotels, reviews)


def rating_ols(hotels: DataFrame, reviews: DataFrame) -> DataFrame:
    vc = class_rating_counts(hotels, reviews)
    sums = S.regression_sums(vc, [], F.col("hotel_class"), F.col("rating"), F.col("w"))
    return S.ols_table(S.simple_regression(sums, []), "hotel_class")


def rating_on_class_ols(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares line of overall rating on hotel class with errors, t and p."""
    hotels, reviews = _tables(spark, base_dir)
    return rating_ols(hotels, reviews)


def describe_by_class(hotels: DataFrame, reviews: DataFrame) -> DataFrame:
    vc = class_rating_counts(hotels, reviews)
    mom = S.weighted_moments(vc, ["hotel_class"], "rating")
    q = S.weighted_quantiles(vc, ["hotel_class"], "rating", [0.025, 0.25, 0.5, 0.75, 0.975],
                             ["p2_5", "q1", "median", "q3", "p97_5"])
    return mom.join(q, "hotel_class").select(
        "hotel_class", "n", "mean", "sd", "min", "p2_5", "q1", "median", "q3", "p97_5", "max")


def rating_describe_by_class(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, deviation, quantiles and range of rating per hotel class."""
    hotels, reviews = _tables(spark, base_dir)
    return describe_by_class(hotels, reviews)


RATING_DESCRIBE_BY_CLASS_SQL = """
WITH r AS (SELECT DISTINCT id, offering_id, ratings_overall FROM hotel_reviews WHERE ratings_overall IS NOT NULL),
j AS (SELECT h.hotel_class, r.ratings_overall AS y FROM r JOIN hotels h ON r.offering_id = h.id WHERE h.hotel_class IS NOT NULL)
SELECT hotel_class, count(*)::BIGINT AS n, avg(y) AS mean, stddev_samp(y) AS sd, min(y) AS min,
       quantile_cont(y, 0.025) AS p2_5, quantile_cont(y, 0.25) AS q1, quantile_cont(y, 0.5) AS median,
       quantile_cont(y, 0.75) AS q3, quantile_cont(y, 0.975) AS p97_5, max(y) AS max
FROM j GROUP BY hotel_class
"""

# Density grid for ratings: 0.5, 0.6, ..., 5.5 (51 points).
RATING_GRID = [round(0.5 + 0.1 * i, 10) for i in range(51)]


def density_by_class(hotels: DataFrame, reviews: DataFrame) -> DataFrame:
    vc = class_rating_counts(hotels, reviews)
    dens = S.gaussian_kde_grid(vc, ["hotel_class"], "rating", RATING_GRID)
    total = dens.select("hotel_class", "n").distinct().agg(F.sum("n").alias("N"))
    big_n = one_row(total)["N"]
    return dens.select("hotel_class", "x", "density",
                       (F.col("density") * F.col("n") / F.lit(float(big_n or 1))).alias("scaled_density"))


def rating_density_by_class(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gaussian kernel density of rating per class on a fixed grid, also share-scaled."""
    hotels, reviews = _tables(spark, base_dir)
    return density_by_class(hotels, reviews)


def violin_by_class(hotels: DataFrame, reviews: DataFrame) -> DataFrame:
    vc = class_rating_counts(hotels, reviews)
    dens = S.gaussian_kde_grid(vc, ["hotel_class"], "rating", RATING_GRID)
    q = S.weighted_quantiles(vc, ["hotel_class"], "rating", [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    return dens.join(q, "hotel_class").select("hotel_class", "x", "density", "q1", "median", "q3")


def rating_violin_by_class(spark: SparkSession, base_dir: str) -> DataFrame:
    """Density grid and quartiles of rating per class (the numbers behind a violin plot)."""
    hotels, reviews = _tables(spark, base_dir)
    return violin_by_class(hotels, reviews)


def yearly_mean_ci(reviews: DataFrame, level: float = 0.95) -> DataFrame:
    """Mean rating per review year with a Student-t confidence interval."""
    r = distinct_reviews(reviews, ["date", "ratings_overall"]).where(F.col("ratings_overall").isNotNull())
    g = r.groupBy(F.year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("ratings_overall").alias("mean"),
        F.stddev_samp("ratings_overall").alias("sd"))
    t = D.t_ppf_udf(F.lit(0.5 + level / 2), (F.col("n") - 1).cast("double"))
    half = F.when(F.col("n") > 1, t * F.col("sd") / F.sqrt(F.col("n").cast("double")))
    sd = F.when(F.col("n") > 1, F.col("sd"))
    return D.with_workers(g).select(F.col("year").cast("int"), "n", "mean", sd.alias("sd"),
                    (F.col("mean") - half).alias("lower"), (F.col("mean") + half).alias("upper"))


def yearly_rating_mean_ci(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean rating per review year with a Student-t 95% interval."""
    return yearly_mean_ci(read_table(spark, base_dir, "hotel_reviews"))


def seasonal_adjust(reviews: DataFrame) -> DataFrame:
    """Monthly mean rating minus its calendar-month mean, plus the overall mean."""
    r = distinct_reviews(reviews, ["date", "ratings_overall"]).where(F.col("ratings_overall").isNotNull())
    monthly = r.groupBy(F.trunc("date", "month").alias("month")).agg(F.avg("ratings_overall").alias("monthly_mean"))
    season = monthly.groupBy(F.month("month").alias("_m")).agg(F.avg("monthly_mean").alias("season_mean"))
    overall = one_row(monthly.agg(F.avg("monthly_mean").alias("m")))["m"]
    # Twelve calendar months at most: a bounded broadcast.
    j = monthly.join(F.broadcast(season), F.month("month") == F.col("_m"))
    resid = F.col("monthly_mean") - F.col("season_mean")
    return j.select("month", "monthly_mean", "season_mean", resid.alias("residual"),
                    (F.lit(overall) + resid).alias("adjusted"))


def monthly_rating_seasonal_adjust(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly mean rating adjusted for its calendar-month mean."""
    return seasonal_adjust(read_table(spark, base_dir, "hotel_reviews"))


MONTHLY_RATING_SEASONAL_ADJUST_SQL = """
WITH r AS (SELECT DISTINCT id, date, ratings_overall FROM hotel_reviews WHERE ratings_overall IS NOT NULL),
m AS (SELECT CAST(date_trunc('month', date) AS DATE) AS month, avg(ratings_overall) AS monthly_mean FROM r GROUP BY 1),
s AS (SELECT month(month) AS mm, avg(monthly_mean) AS season_mean FROM m GROUP BY 1),
o AS (SELECT avg(monthly_mean) AS overall FROM m)
SELECT month, monthly_mean, season_mean, monthly_mean - season_mean AS residual,
       overall + (monthly_mean - season_mean) AS adjusted
FROM m JOIN s ON month(m.month) = s.mm CROSS JOIN o
"""


# --------------------------------------------------------------------------
# Aspect ratings
# --------------------------------------------------------------------------

def _aspect_table(reviews: DataFrame, with_overall: bool) -> DataFrame:
    cols = [F.col("ratings")[a].alias(a) for a in ASPECTS]
    r = distinct_reviews(reviews, ["ratings_overall", "ratings"])
    return r.select("id", *([F.col("ratings_overall")] if with_overall else []), *cols)


def aspect_correlations(reviews: DataFrame) -> DataFrame:
    """Pearson r for every pair of (overall, aspects), over pairwise-complete reviews."""
    variables = ["ratings_overall"] + ASPECTS
    t = _aspect_table(reviews, True)
    pairs = [(a, b) for i, a in enumerate(variables) for b in variables[i + 1:]]
    aggs = []
    for a, b in pairs:
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        x, y = F.when(both, F.col(a)), F.when(both, F.col(b))
        aggs.append(F.struct(
            F.lit(a).alias("var_a"), F.lit(b).alias("var_b"), F.count_if(both).alias("n"),
            F.sum(x).alias("sx"), F.sum(y).alias("sy"), F.sum(x * x).alias("sxx"),
            F.sum(y * y).alias("syy"), F.sum(x * y).alias("sxy")))
    sums = t.agg(F.array(*aggs).alias("_p")).select(F.inline("_p"))
    return sums.select("var_a", "var_b", F.col("n").cast("long"), S.pearson(sums).alias("r"))


def aspect_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation of every pair among overall rating and the six aspects."""
    return aspect_correlations(read_table(spark, base_dir, "hotel_reviews"))


def aspect_z(reviews: DataFrame) -> DataFrame:
    """z-scores of each aspect (population deviation); constant aspects give 0."""
    t = _aspect_table(reviews, False)
    stats = one_row(t.agg(*[F.avg(a).alias(f"m_{a}") for a in ASPECTS],
                          *[F.stddev_pop(a).alias(f"s_{a}") for a in ASPECTS]))
    out = []
    for a in ASPECTS:
        m, s = stats[f"m_{a}"], stats[f"s_{a}"]
        if s is None:
            z = F.lit(None).cast("double")
        elif s == 0:
            z = F.when(F.col(a).isNotNull(), F.lit(0.0))
        else:
            z = (F.col(a) - F.lit(m)) / F.lit(s)
        out.append(z.alias(f"z_{a}"))
    return t.select("id", *out)


def aspect_zscores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every review's aspect ratings as z-scores."""
    return aspect_z(read_table(spark, base_dir, "hotel_reviews"))


ASPECT_ZSCORES_SQL = """
WITH r AS (SELECT DISTINCT id, ratings.service AS service, ratings.cleanliness AS cleanliness, ratings.value AS value,
                  ratings.location AS location, ratings.rooms AS rooms, ratings.sleep_quality AS sleep_quality
           FROM hotel_reviews),
s AS (SELECT """ + ", ".join(f"avg({a}) AS m_{a}, stddev_pop({a}) AS s_{a}" for a in ASPECTS) + """ FROM r)
SELECT id, """ + ", ".join(
    f"CASE WHEN s_{a} = 0 THEN CASE WHEN {a} IS NOT NULL THEN 0.0 END ELSE ({a} - m_{a}) / s_{a} END AS z_{a}"
    for a in ASPECTS) + " FROM r CROSS JOIN s\n"


def aspect_pairs(reviews: DataFrame) -> DataFrame:
    """Joint value counts for every pair of aspects (the numbers behind a scatter matrix)."""
    t = _aspect_table(reviews, False)
    pairs = [(a, b) for i, a in enumerate(ASPECTS) for b in ASPECTS[i + 1:]]
    exploded = t.select(F.explode(F.array(*[
        F.struct(F.lit(a).alias("var_a"), F.lit(b).alias("var_b"), F.col(a).alias("value_a"), F.col(b).alias("value_b"))
        for a, b in pairs])).alias("p")).select("p.*")
    return (exploded.where(F.col("value_a").isNotNull() & F.col("value_b").isNotNull())
            .groupBy("var_a", "var_b", "value_a", "value_b").agg(F.count(F.lit(1)).alias("n")))


def aspect_pair_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Joint value counts of every pair of aspect ratings."""
    return aspect_pairs(read_table(spark, base_dir, "hotel_reviews"))


ASPECT_PAIR_GRID_SQL = """
WITH r AS (SELECT DISTINCT id, ratings FROM hotel_reviews),
u AS (""" + "\nUNION ALL ".join(
    f"SELECT '{a}' AS var_a, '{b}' AS var_b, ratings.{a} AS value_a, ratings.{b} AS value_b FROM r"
    for i, a in enumerate(ASPECTS) for b in ASPECTS[i + 1:]) + """)
SELECT var_a, var_b, value_a, value_b, count(*)::BIGINT AS n FROM u
WHERE value_a IS NOT NULL AND value_b IS NOT NULL GROUP BY 1, 2, 3, 4
"""


# --------------------------------------------------------------------------
# Two-measure densities, hexagonal bins and smooths
# --------------------------------------------------------------------------

# Grid of the rating / log-votes density: x = 1.0, 1.5, ..., 5.0; y = 0.0, 0.5, ..., 5.0.
KDE2_X = [1.0 + 0.5 * i for i in range(9)]
KDE2_Y = [0.5 * j for j in range(11)]


def rating_votes_points(reviews: DataFrame) -> DataFrame:
    """Distinct (rating, ln(1 + helpful votes)) points of rated reviews, with counts."""
    r = distinct_reviews(reviews, ["ratings_overall", "num_helpful_votes"]).where(F.col("ratings_overall").isNotNull())
    return r.groupBy(F.col("ratings_overall").alias("px"), F.ln(1 + F.col("num_helpful_votes").cast("double")).alias("py")) \
        .agg(F.count(F.lit(1)).alias("w"))


def kde_2d(reviews: DataFrame) -> DataFrame:
    """Bivariate Gaussian density on a fixed grid; kernel covariance = sample covariance x n^(-1/3).

    Points collapse to distinct values with counts; each distinct point is
    expanded over the 99 grid points (a literal array), so the cost is linear
    in distinct points.
    """
    import math

    pts = rating_votes_points(reviews)
    m = one_row(pts.agg(
        F.sum("w").alias("n"), F.sum(F.col("w") * F.col("px")).alias("sx"), F.sum(F.col("w") * F.col("py")).alias("sy"),
        F.sum(F.col("w") * F.col("px") * F.col("px")).alias("sxx"), F.sum(F.col("w") * F.col("py") * F.col("py")).alias("syy"),
        F.sum(F.col("w") * F.col("px") * F.col("py")).alias("sxy")))
    spark = reviews.sparkSession
    schema = "x double, y double, density double"
    n = m["n"] or 0
    if n < 2:
        return spark.createDataFrame([], schema)
    cxx = (m["sxx"] - m["sx"] * m["sx"] / n) / (n - 1)
    cyy = (m["syy"] - m["sy"] * m["sy"] / n) / (n - 1)
    cxy = (m["sxy"] - m["sx"] * m["sy"] / n) / (n - 1)
    f = n ** (-1.0 / 3.0)
    a, b, d = cxx * f, cxy * f, cyy * f
    det = a * d - b * b
    if not det > 1e-12 * max(a * d, 1e-300):
        return spark.createDataFrame([], schema)
    ia, ib, id_ = d / det, -b / det, a / det
    norm = 1.0 / (2 * math.pi * math.sqrt(det) * n)
    grid = F.array(*[F.struct(F.lit(x).alias("x"), F.lit(y).alias("y")) for x in KDE2_X for y in KDE2_Y])
    g = pts.select("px", "py", "w", F.explode(grid).alias("g")).select("px", "py", "w", "g.x", "g.y")
    dx, dy = F.col("x") - F.col("px"), F.col("y") - F.col("py")
    q = F.lit(ia) * dx * dx + F.lit(2 * ib) * dx * dy + F.lit(id_) * dy * dy
    return g.groupBy("x", "y").agg((F.sum(F.col("w") * F.exp(-0.5 * q)) * F.lit(norm)).alias("density"))


def helpful_rating_kde_2d(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bivariate kernel density of rating against log helpful votes."""
    return kde_2d(read_table(spark, base_dir, "hotel_reviews"))


def hexbin_counts(reviews: DataFrame, gridsize: int = 20) -> DataFrame:
    """Reviews per hexagonal cell over (rating, ln(1 + helpful votes)).

    The usual two-lattice construction: x spans ``gridsize`` cells between
    its minimum and maximum, y spans ``gridsize / sqrt(3)``; a point goes to
    the nearer of its two candidate centres (ties to the first lattice).
    Returns each non-empty cell's lattice, indices, centre and count.
    """
    import math

    pts = rating_votes_points(reviews)
    b = one_row(pts.agg(F.min("px").alias("x0"), F.max("px").alias("x1"), F.min("py").alias("y0"), F.max("py").alias("y1")))
    spark = reviews.sparkSession
    schema = "lattice int, i bigint, j bigint, center_x double, center_y double, count bigint"
    if b["x0"] is None:
        return spark.createDataFrame([], schema)
    nx = gridsize
    ny = int(nx / math.sqrt(3))
    x0, x1, y0, y1 = b["x0"], b["x1"], b["y0"], b["y1"]
    sx = (x1 - x0) / nx if x1 > x0 else 1.0
    sy = (y1 - y0) / ny if y1 > y0 else 1.0
    x = (F.col("px") - F.lit(x0)) / F.lit(sx)
    y = (F.col("py") - F.lit(y0)) / F.lit(sy)
    i1, j1 = F.round(x), F.round(y)
    i2, j2 = F.floor(x), F.floor(y)
    d1 = (x - i1) * (x - i1) + 3.0 * (y - j1) * (y - j1)
    d2 = (x - i2 - 0.5) * (x - i2 - 0.5) + 3.0 * (y - j2 - 0.5) * (y - j2 - 0.5)
    first = d1 <= d2
    cell = pts.select(
        F.when(first, 1).otherwise(2).alias("lattice"),
        F.when(first, i1).otherwise(i2).cast("long").alias("i"),
        F.when(first, j1).otherwise(j2).cast("long").alias("j"), "w")
    off = F.when(F.col("lattice") == 2, 0.5).otherwise(0.0)
    return cell.groupBy("lattice", "i", "j").agg(F.sum("w").cast("long").alias("count")).select(
        F.col("lattice").cast("int"), "i", "j",
        (F.lit(x0) + (F.col("i") + off) * F.lit(sx)).alias("center_x"),
        (F.lit(y0) + (F.col("j") + off) * F.lit(sy)).alias("center_y"), "count")


def rating_hexbin(spark: SparkSession, base_dir: str) -> DataFrame:
    """Review counts per hexagonal cell of rating against log helpful votes."""
    return hexbin_counts(read_table(spark, base_dir, "hotel_reviews"))


def rating_lowess(spark: SparkSession, base_dir: str) -> DataFrame:
    """Robust LOWESS of overall rating against review length in words, on a 50-point grid."""
    from tablecraft.functions.text import whitespace_word_count
    from tablecraft.operators.smooth import lowess_grid

    r = distinct_reviews(read_table(spark, base_dir, "hotel_reviews"), ["text", "ratings_overall"])
    pts = r.where(F.col("ratings_overall").isNotNull()).select(
        whitespace_word_count("text").cast("double").alias("x"), F.col("ratings_overall").alias("y"))
    return lowess_grid(pts, "x", "y")


# --------------------------------------------------------------------------
# Clean review table
# --------------------------------------------------------------------------

def invalid_reason(known_hotel: Column) -> Column:
    r = F.col("ratings_overall")
    return (F.when(r.isNotNull() & ((r < 1) | (r > 5)), F.lit("ratings_overall outside 1 to 5"))
            .when(~known_hotel, F.lit("offering_id matches no hotel")))


def _with_validity(hotels: DataFrame, reviews: DataFrame) -> DataFrame:
    ids = hotels.select(F.col("id").alias("_hid")).distinct()
    j = reviews.join(ids, reviews.offering_id == ids._hid, "left")
    return j.withColumn("reason", invalid_reason(F.col("_hid").isNotNull())).drop("_hid")


def clean_reviews(hotels: DataFrame, reviews: DataFrame) -> DataFrame:
    """Valid reviews, one row per id, with the year and flattened aspect ratings."""
    v = _with_validity(hotels, reviews).where(F.col("reason").isNull()).dropDuplicates(["id"])
    return v.select(
        "id", "offering_id", "author_id", "date", F.year("date").alias("review_year"), "ratings_overall",
        *[F.col("ratings")[a].alias(a) for a in ASPECTS],
        "num_helpful_votes", "author_num_helpful_votes", "title", "text")


def quarantined_reviews(hotels: DataFrame, reviews: DataFrame) -> DataFrame:
    return _with_validity(hotels, reviews).where(F.col("reason").isNotNull())


def hotel_reviews_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean review table: invalid rows set aside, one row per review id."""
    hotels, reviews = _tables(spark, base_dir)
    return clean_reviews(hotels, reviews)


def ingest_reviews_jsonl(spark: SparkSession, hotels_path: str, reviews_path: str, out_path: str,
                         quarantine_path: str) -> None:
    """Batch job: raw JSON-lines hotels and reviews in; clean table partitioned by year out.

    Both outputs are replaced on rerun (dynamic overwrite is not used), so
    running twice on the same input gives the same table, never extra rows.
    """
    from tablecraft.sources.readers import read_named_jsonl
    from tablecraft.sources.writers import write_parquet

    hotels = read_named_jsonl(spark, hotels_path, "hotels")
    reviews = read_named_jsonl(spark, reviews_path, "hotel_reviews")
    write_parquet(quarantined_reviews(hotels, reviews), quarantine_path)
    write_parquet(clean_reviews(hotels, reviews), out_path, partition_by=["review_year"])


HOTEL_REVIEWS_INGEST_SQL = """
WITH v AS (SELECT DISTINCT r.* FROM hotel_reviews r JOIN (SELECT DISTINCT id AS hid FROM hotels) h ON r.offering_id = h.hid
           WHERE r.ratings_overall IS NULL OR r.ratings_overall BETWEEN 1 AND 5)
SELECT id, offering_id, author_id, date, year(date)::INTEGER AS review_year, ratings_overall,
  ratings.service AS service, ratings.cleanliness AS cleanliness, ratings.value AS value, ratings.location AS location,
  ratings.rooms AS rooms, ratings.sleep_quality AS sleep_quality, num_helpful_votes, author_num_helpful_votes, title, text
FROM v
"""

HELPFUL_RATING_KDE_2D_SQL = """
WITH r AS (SELECT DISTINCT id, ratings_overall AS px, ln(1 + num_helpful_votes) AS py FROM hotel_reviews
           WHERE ratings_overall IS NOT NULL),
c AS (SELECT count(*) AS n, covar_samp(px, px) AS a, covar_samp(px, py) AS b, covar_samp(py, py) AS d FROM r),
h AS (SELECT n, a * pow(n, -1.0/3) AS a, b * pow(n, -1.0/3) AS b, d * pow(n, -1.0/3) AS d FROM c),
k AS (SELECT n, a, b, d, a * d - b * b AS det FROM h),
g AS (SELECT x, y FROM (SELECT unnest([1.0,1.5,2.0,2.5,3.0,3.5,4.0,4.5,5.0]) AS x),
                      (SELECT unnest([0.0,0.5,1.0,1.5,2.0,2.5,3.0,3.5,4.0,4.5,5.0]) AS y))
SELECT g.x, g.y, sum(exp(-0.5 * ((d / det) * (g.x - px) * (g.x - px) - 2 * (b / det) * (g.x - px) * (g.y - py)
                              + (a / det) * (g.y - py) * (g.y - py)))) / (2 * pi() * sqrt(det) * n) AS density
FROM g, r, k GROUP BY g.x, g.y, n, a, b, d, det
"""


# --------------------------------------------------------------------------
# File-based report jobs
# --------------------------------------------------------------------------

def write_report(df: DataFrame, path: str) -> None:
    """One tab-separated file with a header row, rows in the report's order."""
    from tablecraft.sources.writers import write_delimited

    write_delimited(df, path, sep="\t", header=True, single_file=True)


def report_from_jsonl(spark: SparkSession, hotels_path: str, reviews_path: str, out_path: str,
                      report: str = "top_rated") -> DataFrame:
    """Batch job: hotels and reviews as JSON lines (declared schemas) in, one ordered TSV report out.

    ``report`` is one of ``top_rated``, ``premium_localities`` or
    ``class_means_by_locality``.  Returns the report DataFrame.
    """
    from tablecraft.sources.readers import read_named_jsonl

    builders = {"top_rated": top_rated_hotels, "premium_localities": premium_localities,
                "class_means_by_locality": class_means_by_locality}
    hotels = read_named_jsonl(spark, hotels_path, "hotels")
    reviews = read_named_jsonl(spark, reviews_path, "hotel_reviews")
    out = builders[report](hotels, reviews)
    write_report(out, out_path)
    return out


_ASPECT_VARS = ["ratings_overall"] + ASPECTS

ASPECT_CORRELATION_SQL = """
WITH r AS (SELECT DISTINCT id, ratings_overall, """ + ", ".join(f"ratings.{a} AS {a}" for a in ASPECTS) + """ FROM hotel_reviews)
""" + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS var_a, '{b}' AS var_b, count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL)::BIGINT AS n, "
    f"CASE WHEN count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) >= 2 "
    f"AND var_pop({a}) FILTER (WHERE {b} IS NOT NULL) > 0 AND var_pop({b}) FILTER (WHERE {a} IS NOT NULL) > 0 "
    f"THEN corr({a}, {b}) END AS r FROM r"
    for i, a in enumerate(_ASPECT_VARS) for b in _ASPECT_VARS[i + 1:])

REVIEW_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE \"{c}\" IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS row_count FROM hotel_reviews"
     for c in ["id", "offering_id", "author_id", "author_username", "author_num_helpful_votes", "date", "num_helpful_votes",
               "ratings_overall", "ratings", "title", "text", "via_mobile", "ingested_at"]]
    + [f"SELECT 'ratings.{a}' AS column_name, count(*) FILTER (WHERE ratings.{a} IS NULL)::BIGINT AS null_count, count(*)::BIGINT AS row_count FROM hotel_reviews"
       for a in ASPECTS])

_CLASS_RATINGS_SQL = """
WITH r AS (SELECT DISTINCT id, offering_id, ratings_overall FROM hotel_reviews WHERE ratings_overall IS NOT NULL),
j AS (SELECT h.hotel_class, r.ratings_overall AS y FROM r JOIN hotels h ON r.offering_id = h.id WHERE h.hotel_class IS NOT NULL),
m AS (SELECT hotel_class, count(*) AS n, stddev_samp(y) * pow(count(*), -0.2) AS h,
             quantile_cont(y, 0.25) AS q1, quantile_cont(y, 0.5) AS median, quantile_cont(y, 0.75) AS q3
      FROM j GROUP BY hotel_class HAVING count(*) >= 2 AND stddev_samp(y) > 0),
g AS (SELECT round(0.5 + 0.1 * i, 10) AS x FROM range(51) t(i)),
d AS (SELECT m.hotel_class, g.x, sum(exp(-0.5 * pow((g.x - j.y) / m.h, 2)) / sqrt(2 * pi())) / (m.n * m.h) AS density
      FROM m JOIN j USING (hotel_class) CROSS JOIN g GROUP BY m.hotel_class, g.x, m.n, m.h)
"""

RATING_DENSITY_BY_CLASS_SQL = _CLASS_RATINGS_SQL + """
SELECT d.hotel_class, d.x, d.density, d.density * m.n / (SELECT sum(n) FROM m) AS scaled_density
FROM d JOIN m USING (hotel_class)
"""

RATING_VIOLIN_BY_CLASS_SQL = _CLASS_RATINGS_SQL + """
SELECT d.hotel_class, d.x, d.density, m.q1, m.median, m.q3 FROM d JOIN m USING (hotel_class)
"""


# --------------------------------------------------------------------------
# Activity reports
# --------------------------------------------------------------------------

def review_velocity(reviews: DataFrame) -> DataFrame:
    """Distinct reviews per hotel and calendar month, with the change from the hotel's previous month.

    Months without reviews are absent; ``change`` compares with the latest
    earlier month that has reviews (null for a hotel's first month).  The
    window runs over per-hotel monthly counts -- at most one row per month --
    so even the hottest hotel's partition is small.
    """
    r = distinct_reviews(reviews, ["offering_id", "date"])
    m = r.groupBy("offering_id", F.trunc("date", "month").alias("month")).agg(F.count(F.lit(1)).alias("n_reviews"))
    prev = F.lag("n_reviews").over(Window.partitionBy("offering_id").orderBy("month"))
    return m.select("offering_id", "month", "n_reviews", (F.col("n_reviews") - prev).alias("change"))


def hotel_review_velocity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly review counts per hotel with the change from its previous reviewed month."""
    return review_velocity(read_table(spark, base_dir, "hotel_reviews"))


HOTEL_REVIEW_VELOCITY_SQL = """
WITH r AS (SELECT DISTINCT id, offering_id, date FROM hotel_reviews),
m AS (SELECT offering_id, CAST(date_trunc('month', date) AS DATE) AS month, count(*)::BIGINT AS n_reviews FROM r GROUP BY 1, 2)
SELECT offering_id, month, n_reviews, n_reviews - lag(n_reviews) OVER (PARTITION BY offering_id ORDER BY month) AS change FROM m
"""


def author_activity(reviews: DataFrame, bands: int = 10) -> DataFrame:
    """Per author: distinct reviews, first and last review day, mean rating, and activity band.

    ``activity_band`` is 1 + floor(bands * (rank - 1) / n_authors) over
    authors ordered by review count ascending (ties take the lowest rank), so
    band ``bands`` holds the most active authors.  Ranks come from the
    parallel global numbering, not from a one-task window.
    """
    r = distinct_reviews(reviews, ["author_id", "date", "ratings_overall"])
    per = r.groupBy("author_id").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.to_date(F.min("date")).alias("first_day"),
        F.to_date(F.max("date")).alias("last_day"), F.avg("ratings_overall").alias("avg_rating"))
    pos = global_position(per, [F.col("n_reviews"), F.col("author_id")], "_pos", total="_n")
    # The rank of a count is the first position holding it: a per-count minimum.
    # k distinct counts need at least k(k+1)/2 reviews, so this table has at
    # most sqrt(2 N) rows for N reviews -- a proven bound, broadcast safely
    # (joining on the count itself would be heavily skewed towards 1).
    first = F.broadcast(pos.groupBy("n_reviews").agg(F.min("_pos").alias("_rank")))
    band = (F.floor(F.lit(bands) * (F.col("_rank") - 1) / F.col("_n")) + 1).cast("int")
    return pos.join(first, "n_reviews").select(
        "author_id", "n_reviews", "first_day", "last_day", "avg_rating", band.alias("activity_band"))


def author_activity_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per author: review count, first and last review day, mean rating and activity decile."""
    return author_activity(read_table(spark, base_dir, "hotel_reviews"))


AUTHOR_ACTIVITY_PROFILE_SQL = """
WITH r AS (SELECT DISTINCT id, author_id, date, ratings_overall FROM hotel_reviews),
a AS (SELECT author_id, count(*)::BIGINT AS n_reviews, CAST(min(date) AS DATE) AS first_day, CAST(max(date) AS DATE) AS last_day,
             avg(ratings_overall) AS avg_rating FROM r GROUP BY author_id)
SELECT author_id, n_reviews, first_day, last_day, avg_rating,
       CAST(floor(10 * (rank() OVER (ORDER BY n_reviews) - 1) / count(*) OVER ()) + 1 AS INTEGER) AS activity_band FROM a
"""


def locality_trend(hotels: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per city: least-squares trend of yearly mean rating, with the slope's standard error.

    Points are (year, mean rating of the city's rated reviews that year);
    cities need at least three years.  Reviews are reduced per hotel and year
    before the hotel join.
    """
    r = distinct_reviews(reviews, ["offering_id", "date", "ratings_overall"]).where(F.col("ratings_overall").isNotNull())
    per = r.groupBy("offering_id", F.year("date").alias("year")).agg(
        F.sum("ratings_overall").alias("s"), F.count(F.lit(1)).alias("n"))
    h = hotels.select("id", "locality")
    yearly = (per.join(h, per.offering_id == h.id).groupBy("locality", "year")
              .agg((F.sum("s") / F.sum("n")).alias("y")))
    sums = S.regression_sums(yearly, ["locality"], F.col("year"), F.col("y"))
    fit = S.simple_regression(sums, ["locality"]).where(F.col("n") >= 3)
    n = F.col("n").cast("double")
    resid = F.greatest(F.col("ssy") - F.col("slope") * F.col("ssxy"), F.lit(0.0))
    se = F.sqrt(resid / (n - 2) / F.col("ssx"))
    return fit.select("locality", F.col("n").cast("long").alias("n_years"), "slope", "intercept", se.alias("slope_std_error"))


def locality_rating_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per city, the yearly trend of mean rating with the slope's standard error."""
    hotels, reviews = _tables(spark, base_dir)
    return locality_trend(hotels, reviews)


LOCALITY_RATING_TREND_SQL = """
WITH r AS (SELECT DISTINCT id, offering_id, date, ratings_overall FROM hotel_reviews WHERE ratings_overall IS NOT NULL),
y AS (SELECT h.locality, year(r.date) AS x, avg(r.ratings_overall) AS y FROM r JOIN hotels h ON r.offering_id = h.id GROUP BY 1, 2),
f AS (SELECT locality, count(*) AS n, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
             regr_sxx(y, x) AS sxx, regr_syy(y, x) AS syy, regr_sxy(y, x) AS sxy FROM y GROUP BY locality HAVING count(*) >= 3)
SELECT locality, n::BIGINT AS n_years, slope, intercept,
       sqrt(greatest(syy - slope * sxy, 0) / (n - 2) / sxx) AS slope_std_error FROM f
"""


def repeat_authors(hotels: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per city: authors, authors who reviewed one hotel more than once, and their share.

    Counted over distinct reviews; (author, hotel) pairs are aggregated first,
    then reduced per (city, author), so no author's reviews are gathered in
    one place.
    """
    r = distinct_reviews(reviews, ["offering_id", "author_id"])
    pairs = r.groupBy("author_id", "offering_id").agg(F.count(F.lit(1)).alias("n"))
    h = hotels.select("id", "locality")
    j = pairs.join(h, pairs.offering_id == h.id)
    per_author = j.groupBy("locality", "author_id").agg(F.max("n").alias("most"))
    return per_author.groupBy("locality").agg(
        F.count(F.lit(1)).alias("n_authors"), F.count_if(F.col("most") > 1).cast("long").alias("repeat_authors"),
        (F.count_if(F.col("most") > 1) / F.count(F.lit(1))).alias("repeat_share"))


def hotel_repeat_authors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per city, the share of authors who reviewed the same hotel more than once."""
    hotels, reviews = _tables(spark, base_dir)
    return repeat_authors(hotels, reviews)


HOTEL_REPEAT_AUTHORS_SQL = """
WITH r AS (SELECT DISTINCT id, offering_id, author_id FROM hotel_reviews),
p AS (SELECT author_id, offering_id, count(*) AS n FROM r GROUP BY 1, 2),
a AS (SELECT h.locality, p.author_id, max(p.n) AS most FROM p JOIN hotels h ON p.offering_id = h.id GROUP BY 1, 2)
SELECT locality, count(*)::BIGINT AS n_authors, count(*) FILTER (WHERE most > 1)::BIGINT AS repeat_authors,
       count(*) FILTER (WHERE most > 1) / count(*) AS repeat_share FROM a GROUP BY locality
"""


def crawl_delay(reviews: DataFrame, late_days: int = 30) -> DataFrame:
    """Per hotel: days from review date to ingestion -- median, 90th percentile, maximum, late share.

    Delays are whole days (``datediff``); quantiles interpolate linearly over
    the exact per-hotel value counts, so the hottest hotel is just a short
    list of (delay, count) rows.
    """
    r = distinct_reviews(reviews, ["offering_id", "date", "ingested_at"])
    d = r.select("offering_id", F.datediff(F.to_date("ingested_at"), F.to_date("date")).alias("lag"))
    vc = d.groupBy("offering_id", "lag").agg(F.count(F.lit(1)).alias("w"))
    q = S.weighted_quantiles(vc, ["offering_id"], "lag", [0.5, 0.9], ["median_lag_days", "p90_lag_days"])
    agg = vc.groupBy("offering_id").agg(
        F.sum("w").cast("long").alias("n_reviews"), F.max("lag").alias("max_lag_days"),
        (F.sum(F.when(F.col("lag") > late_days, F.col("w")).otherwise(0)) / F.sum("w")).alias("late_share"))
    return agg.join(q, "offering_id").select("offering_id", "n_reviews", "median_lag_days", "p90_lag_days",
                                              F.col("max_lag_days").cast("int"), "late_share")


def review_response_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per hotel, how long reviews take to be ingested: median, 90th percentile, maximum and share over 30 days."""
    return crawl_delay(read_table(spark, base_dir, "hotel_reviews"))


REVIEW_RESPONSE_LAG_SQL = """
WITH r AS (SELECT DISTINCT id, offering_id, date, ingested_at FROM hotel_reviews),
d AS (SELECT offering_id, date_diff('day', CAST(date AS DATE), CAST(ingested_at AS DATE)) AS lag FROM r)
SELECT offering_id, count(*)::BIGINT AS n_reviews, quantile_cont(lag, 0.5) AS median_lag_days, quantile_cont(lag, 0.9) AS p90_lag_days,
       max(lag)::INTEGER AS max_lag_days, avg(CASE WHEN lag > 30 THEN 1.0 ELSE 0.0 END) AS late_share FROM d GROUP BY offering_id
"""


def aspect_gaps(hotels: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per hotel class and aspect: mean of (aspect rating - overall rating) over reviews with both.

    Gaps are summed per (hotel, aspect) before the hotel join, so the join
    sees at most six rows per hotel.
    """
    r = distinct_reviews(reviews, ["offering_id", "ratings_overall", "ratings"]).where(F.col("ratings_overall").isNotNull())
    long = r.select("offering_id", F.explode(F.array(*[
        F.struct(F.lit(a).alias("aspect"), (F.col("ratings")[a] - F.col("ratings_overall")).alias("gap")) for a in ASPECTS
    ])).alias("g")).select("offering_id", "g.aspect", "g.gap").where(F.col("gap").isNotNull())
    per = long.groupBy("offering_id", "aspect").agg(F.sum("gap").alias("s"), F.count(F.lit(1)).alias("n"))
    h = hotels.where(F.col("hotel_class").isNotNull()).select("id", "hotel_class")
    j = per.join(h, per.offering_id == h.id)
    return j.groupBy("hotel_class", "aspect").agg(F.sum("n").cast("long").alias("n"), (F.sum("s") / F.sum("n")).alias("mean_gap"))


def hotel_aspect_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per hotel class, how far each aspect rating sits above or below the overall rating on average."""
    hotels, reviews = _tables(spark, base_dir)
    return aspect_gaps(hotels, reviews)


HOTEL_ASPECT_GAP_SQL = """
WITH r AS (SELECT DISTINCT id, offering_id, ratings_overall, ratings FROM hotel_reviews WHERE ratings_overall IS NOT NULL),
g AS (""" + "\nUNION ALL ".join(
    f"SELECT offering_id, '{a}' AS aspect, ratings.{a} - ratings_overall AS gap FROM r" for a in ASPECTS) + """)
SELECT h.hotel_class, g.aspect, count(*)::BIGINT AS n, avg(g.gap) AS mean_gap
FROM g JOIN hotels h ON g.offering_id = h.id WHERE g.gap IS NOT NULL AND h.hotel_class IS NOT NULL GROUP BY 1, 2
"""


def author_city_loyalty(hotels: DataFrame, reviews: DataFrame, min_reviews: int = 3) -> DataFrame:
    """Per author with at least ``min_reviews`` reviews of known hotels: cities reviewed and the
    share of reviews given to the most-reviewed city (ties by city name).

    Counts are reduced to (author, city) first -- the join sees per-hotel
    author counts -- so a prolific author is never gathered row by row.
    """
    r = distinct_reviews(reviews, ["offering_id", "author_id"])
    per_hotel = r.groupBy("author_id", "offering_id").agg(F.count(F.lit(1)).alias("n"))
    h = hotels.select("id", "locality")
    per_city = (per_hotel.join(h, per_hotel.offering_id == h.id)
                .groupBy("author_id", "locality").agg(F.sum("n").alias("n")))
    a = per_city.groupBy("author_id").agg(
        F.sum("n").cast("long").alias("n_reviews"), F.count(F.lit(1)).cast("long").alias("n_cities"),
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("locality"))).alias("top"))
    return a.where(F.col("n_reviews") >= min_reviews).select(
        "author_id", "n_reviews", "n_cities", F.col("top.locality").alias("top_locality"),
        (-F.col("top.neg") / F.col("n_reviews")).alias("top_share"))


def author_hotel_loyalty(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per author with three or more reviews, the share of reviews given to their most-reviewed city."""
    hotels, reviews = _tables(spark, base_dir)
    return author_city_loyalty(hotels, reviews)


AUTHOR_HOTEL_LOYALTY_SQL = """
WITH r AS (SELECT DISTINCT id, offering_id, author_id FROM hotel_reviews),
c AS (SELECT r.author_id, h.locality, count(*) AS n FROM r JOIN hotels h ON r.offering_id = h.id GROUP BY 1, 2),
a AS (SELECT author_id, sum(n) AS n_reviews, count(*) AS n_cities,
             max(n) AS top_n FROM c GROUP BY author_id),
t AS (SELECT author_id, min(locality COLLATE C) AS top_locality FROM c JOIN a USING (author_id) WHERE n = top_n GROUP BY author_id)
SELECT a.author_id, n_reviews::BIGINT AS n_reviews, n_cities::BIGINT AS n_cities, t.top_locality, top_n / n_reviews AS top_share
FROM a JOIN t USING (author_id) WHERE n_reviews >= 3
"""


def mobile_rating_gap(hotels: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per hotel class: mean rating on mobile versus not, and Welch's two-sample t test of the gap.

    Group moments come from per-(hotel, mobile flag) sums, so the test needs
    one pass and no rows are gathered; reviews with an unknown flag are left out.
    """
    r = distinct_reviews(reviews, ["offering_id", "ratings_overall", "via_mobile"]).where(
        F.col("ratings_overall").isNotNull() & F.col("via_mobile").isNotNull())
    y = F.col("ratings_overall")
    per = r.groupBy("offering_id", "via_mobile").agg(F.count(F.lit(1)).alias("n"), F.sum(y).alias("s"), F.sum(y * y).alias("q"))
    h = hotels.where(F.col("hotel_class").isNotNull()).select("id", "hotel_class")
    g = per.join(h, per.offering_id == h.id).groupBy("hotel_class").agg(
        *[F.sum(F.when(F.col("via_mobile") == m, F.col(c)).otherwise(0)).alias(f"{c}_{t}")
          for m, t in [(True, "m"), (False, "d")] for c in ["n", "s", "q"]])

    def mean(t):
        return F.col(f"s_{t}") / F.col(f"n_{t}")

    def var(t):
        n = F.col(f"n_{t}").cast("double")
        return F.when(n > 1, (F.col(f"q_{t}") - F.col(f"s_{t}") * F.col(f"s_{t}") / n) / (n - 1))

    vm, vd = var("m") / F.col("n_m"), var("d") / F.col("n_d")
    se = F.sqrt(vm + vd)
    t = F.when(se > 0, (mean("m") - mean("d")) / se)
    dof = F.when(se > 0, F.pow(vm + vd, 2) / (F.pow(vm, 2) / (F.col("n_m") - 1) + F.pow(vd, 2) / (F.col("n_d") - 1)))
    out = g.where((F.col("n_m") > 1) & (F.col("n_d") > 1)).select(
        "hotel_class", F.col("n_m").cast("long").alias("n_mobile"), F.col("n_d").cast("long").alias("n_other"),
        mean("m").alias("mean_mobile"), mean("d").alias("mean_other"), (mean("m") - mean("d")).alias("gap"),
        t.alias("t_value"), dof.alias("dof"))
    return D.with_workers(out).select("*", F.when(F.col("t_value").isNotNull(),
                                                  D.t_two_sided_udf(F.col("t_value"), F.col("dof"))).alias("p_value"))


def hotel_mobile_rating_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per hotel class, mobile versus other mean rating with Welch's t test."""
    hotels, reviews = _tables(spark, base_dir)
    return mobile_rating_gap(hotels, reviews)


def review_pages(reviews: DataFrame, page_size: int = 20) -> DataFrame:
    """Every review's place among its hotel's reviews, newest first (then by id, highest first), and its page.

    A hotel with a large share of all reviews is numbered by many tasks.
    """
    r = distinct_reviews(reviews, ["offering_id", "date"])
    placed = group_position(r, ["offering_id"], [F.desc("date"), F.desc("id")], size="_n")
    pages = lambda n: F.ceil(F.col(n) / page_size)
    return placed.select("offering_id", "id", "position", pages("position").alias("page"), pages("_n").alias("n_pages"))


def hotel_review_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each hotel's reviews numbered into pages of 20, newest first."""
    return review_pages(read_table(spark, base_dir, "hotel_reviews"))


HOTEL_REVIEW_PAGES_SQL = """
WITH r AS (SELECT DISTINCT id, offering_id, date FROM hotel_reviews),
p AS (SELECT offering_id, id, row_number() OVER (PARTITION BY offering_id ORDER BY date DESC NULLS LAST, id DESC) AS position,
             count(*) OVER (PARTITION BY offering_id) AS n FROM r)
SELECT offering_id, id, position, (position + 19) // 20 AS page, (n + 19) // 20 AS n_pages FROM p
"""


def aspect_regression(reviews: DataFrame) -> DataFrame:
    """Least-squares regression of the overall rating on all aspect ratings together, over complete reviews."""
    r = distinct_reviews(reviews, ["ratings_overall", "ratings"]).select("ratings_overall", *[f"ratings.{a}" for a in ASPECTS])
    return S.multiple_regression(r.na.drop(), "ratings_overall", ASPECTS)


def aspect_driver_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which aspect ratings drive the overall rating, each with the others held fixed."""
    return aspect_regression(read_table(spark, base_dir, "hotel_reviews"))
