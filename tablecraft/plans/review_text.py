"""Text jobs over hotel review texts: word counts, corpus size, stems, keywords.

Every job counts a review once (crawl copies share the review id) and works on
whole texts.  Tokenization is a JVM regular expression; only stemming, which
has no built-in, runs in Python -- and then over distinct words only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.functions import porter
from tablecraft.functions.distributions import with_workers
from tablecraft.functions.text import ASCII_WORD_4, NON_SPACE_RUN, PLAIN_WORD_PATTERN, lines, whitespace_word_count, words
from tablecraft.operators import stats as S
from tablecraft.operators.common import one_row
from tablecraft.plans.hotels import distinct_reviews
from tablecraft.sources.tables import read_table
from tablecraft.sources.writers import write_lines


def _reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "hotel_reviews")


def _texts(reviews: DataFrame, extra: list[str] | None = None) -> DataFrame:
    return distinct_reviews(reviews, ["text"] + (extra or []))


# --------------------------------------------------------------------------
# Word counts
# --------------------------------------------------------------------------

def word_counts(reviews: DataFrame) -> DataFrame:
    """Case-sensitive count of every word over distinct reviews, most frequent first."""
    t = _texts(reviews).select(F.explode(words("text")).alias("word"))
    return t.groupBy("word").agg(F.count(F.lit(1)).alias("count")).orderBy(F.desc("count"), F.asc("word"))


def review_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Case-sensitive count of every word over all review texts."""
    return word_counts(_reviews(spark, base_dir))


def word_count_job(spark: SparkSession, base_dir: str, out_path: str) -> None:
    """Batch job: write word counts as tab-separated lines in count order."""
    write_lines(review_word_count(spark, base_dir), out_path, sep="\t")


_DISTINCT_TEXT_SQL = "WITH r AS (SELECT DISTINCT id, text, date, ratings_overall FROM hotel_reviews)\n"
_WORD_RE = "[\\p{L}\\p{N}_]+(?:''+[\\p{L}\\p{N}_]+)*"

REVIEW_WORD_COUNT_SQL = _DISTINCT_TEXT_SQL + f"""
, w AS (SELECT unnest(regexp_extract_all(text, '{_WORD_RE}')) AS word FROM r)
SELECT word, count(*)::BIGINT AS count FROM w GROUP BY word ORDER BY count DESC, word
"""


def corpus_size(reviews: DataFrame) -> DataFrame:
    """Lines, white-space words and characters (line feeds not counted) of all texts."""
    t = _texts(reviews)
    feeds = F.regexp_count("text", F.lit("\n"))
    return t.agg(
        F.sum(feeds + 1).cast("long").alias("lines"),
        F.sum(whitespace_word_count("text")).cast("long").alias("words"),
        F.sum(F.length("text") - feeds).cast("long").alias("chars"))


def review_corpus_size(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines, words and characters of all review texts."""
    return corpus_size(_reviews(spark, base_dir))


REVIEW_CORPUS_SIZE_SQL = _DISTINCT_TEXT_SQL + f"""
SELECT sum(len(string_split(text, chr(10))))::BIGINT AS lines,
       sum(len(regexp_extract_all(text, '{NON_SPACE_RUN}')))::BIGINT AS words,
       sum(length(text) - (length(text) - length(replace(text, chr(10), ''))))::BIGINT AS chars FROM r
"""


def lines_with_prefix(reviews: DataFrame, prefix: str = "T") -> DataFrame:
    """Every text line starting with ``prefix`` (case-sensitive), with its line number."""
    t = _texts(reviews).select("id", F.posexplode(lines("text")).alias("line_no", "line"))
    return t.where(F.col("line").startswith(prefix)).select("id", F.col("line_no").cast("int"), "line")


def review_lines_with_prefix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Review text lines that start with 'T'."""
    return lines_with_prefix(_reviews(spark, base_dir))


REVIEW_LINES_WITH_PREFIX_SQL = _DISTINCT_TEXT_SQL + """
, l AS (SELECT id, CAST(generate_subscripts(string_split(text, chr(10)), 1) - 1 AS INTEGER) AS line_no,
               unnest(string_split(text, chr(10))) AS line FROM r)
SELECT id, line_no, line FROM l WHERE starts_with(line, 'T')
"""


def token_lengths_by_year(reviews: DataFrame) -> DataFrame:
    """Occurrence-weighted mean word length (code points) per review year."""
    t = _texts(reviews, ["date"]).select(F.year("date").alias("year"), words("text").alias("w"))
    per = t.select("year", F.size("w").alias("n"),
                   F.aggregate("w", F.lit(0).cast("long"), lambda acc, x: acc + F.length(x)).alias("chars"))
    g = per.groupBy("year").agg(F.sum("n").cast("long").alias("n_tokens"), F.sum("chars").alias("chars"))
    return g.where(F.col("n_tokens") > 0).select(F.col("year").cast("int"), "n_tokens",
                                                  (F.col("chars") / F.col("n_tokens")).alias("mean_length"))


def mean_token_length_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrence-weighted mean word length per review year."""
    return token_lengths_by_year(_reviews(spark, base_dir))


MEAN_TOKEN_LENGTH_BY_YEAR_SQL = _DISTINCT_TEXT_SQL + f"""
, w AS (SELECT year(date) AS year, unnest(regexp_extract_all(text, '{_WORD_RE}')) AS word FROM r)
SELECT year::INTEGER AS year, count(*)::BIGINT AS n_tokens, avg(length(word)) AS mean_length FROM w GROUP BY 1
"""


# --------------------------------------------------------------------------
# Stems
# --------------------------------------------------------------------------

def stem_counts(reviews: DataFrame, by_year: bool = True) -> DataFrame:
    """Porter-stem counts of words of 4+ ASCII letters (lower-cased), per year.

    Words are counted per (year, word) first -- a map-side partial aggregate
    -- so the Python stemmer sees each distinct word of a year once, then the
    stem counts are summed again.
    """
    t = _texts(reviews, ["date"])
    keys = [F.year("date").alias("year")] if by_year else []
    toks = t.select(*keys, F.explode(words("text")).alias("tok")).where(F.col("tok").rlike(ASCII_WORD_4))
    grp = ["year"] if by_year else []
    wc = toks.groupBy(*grp, F.lower("tok").alias("word")).agg(F.count(F.lit(1)).alias("n"))
    stemmed = with_workers(wc).select(*grp, porter.stem_udf("word").alias("stem"), "n")
    return stemmed.groupBy(*grp, "stem").agg(F.sum("n").cast("long").alias("count"))


def review_stem_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Porter stem counts per review year."""
    out = stem_counts(_reviews(spark, base_dir))
    return out.select(F.col("year").cast("int"), "stem", "count")


def top_stems_by_length(reviews: DataFrame) -> DataFrame:
    """The most frequent stem of each stem length; ties go to the smallest stem."""
    sc = stem_counts(reviews, by_year=False)
    best = sc.groupBy(F.length("stem").alias("stem_length")).agg(
        F.min(F.struct((-F.col("count")).alias("neg"), F.col("stem"))).alias("b"))
    return best.select(F.col("stem_length").cast("int"), F.col("b.stem").alias("stem"), (-F.col("b.neg")).cast("long").alias("count"))


def top_stem_by_length(spark: SparkSession, base_dir: str) -> DataFrame:
    """The most frequent Porter stem of each stem length."""
    return top_stems_by_length(_reviews(spark, base_dir))


# --------------------------------------------------------------------------
# Keyword scores
# --------------------------------------------------------------------------

def class_keywords(reviews: DataFrame, min_count: int = 1000, pos_min: float = 5.0, neg_max: float = 2.0) -> DataFrame:
    """Log-ratio scores ``ln(n_wc / N_c) - ln(n_w / N)`` of frequent words per rating class.

    One pass counts each word overall and per class; the three corpus totals
    are one aggregate over the same counts.
    """
    r = _texts(reviews, ["ratings_overall"]).where(F.col("ratings_overall").isNotNull())
    toks = r.select(F.explode(words("text", PLAIN_WORD_PATTERN)).alias("word"),
                    (F.col("ratings_overall") >= pos_min).alias("pos"),
                    (F.col("ratings_overall") <= neg_max).alias("neg"))
    per = toks.groupBy("word").agg(F.count(F.lit(1)).alias("n_w"), F.count_if("pos").alias("n_pos"),
                                   F.count_if("neg").alias("n_neg"))
    tot = one_row(per.agg(F.sum("n_w").alias("N"), F.sum("n_pos").alias("Np"), F.sum("n_neg").alias("Nn")))
    big_n, n_pos, n_neg = float(tot["N"] or 0), float(tot["Np"] or 0), float(tot["Nn"] or 0)
    freq = per.where(F.col("n_w") > min_count)
    rows = freq.select("word", "n_w", F.explode(F.array(
        F.struct(F.lit("positive").alias("class"), F.col("n_pos").alias("n_wc"), F.lit(n_pos).alias("N_c")),
        F.struct(F.lit("negative").alias("class"), F.col("n_neg").alias("n_wc"), F.lit(n_neg).alias("N_c")))).alias("c"))
    return rows.where(F.col("c.n_wc") > 0).select(
        F.col("c.class").alias("class"), "word",
        (F.ln(F.col("c.n_wc") / F.col("c.N_c")) - F.ln(F.col("n_w") / F.lit(big_n))).alias("score"))


def rating_class_keywords(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log-ratio scores of frequent words for 5-star and low-rated reviews."""
    return class_keywords(_reviews(spark, base_dir))


RATING_CLASS_KEYWORDS_SQL = _DISTINCT_TEXT_SQL + """
, t AS (SELECT unnest(regexp_extract_all(text, '[\\p{L}\\p{N}_]+')) AS word, ratings_overall >= 5 AS pos,
               ratings_overall <= 2 AS neg FROM r WHERE ratings_overall IS NOT NULL),
w AS (SELECT word, count(*) AS n_w, count(*) FILTER (WHERE pos) AS n_pos, count(*) FILTER (WHERE neg) AS n_neg FROM t GROUP BY word),
tot AS (SELECT sum(n_w) AS N, sum(n_pos) AS Np, sum(n_neg) AS Nn FROM w)
SELECT 'positive' AS class, word, ln(n_pos / Np) - ln(n_w / N) AS score FROM w, tot WHERE n_w > 1000 AND n_pos > 0
UNION ALL
SELECT 'negative' AS class, word, ln(n_neg / Nn) - ln(n_w / N) AS score FROM w, tot WHERE n_w > 1000 AND n_neg > 0
"""


# --------------------------------------------------------------------------
# Heavy hitters
# --------------------------------------------------------------------------

def top_words(reviews: DataFrame, least: float = 0.0005) -> DataFrame:
    """Words that make up a share of ``least`` or more of all tokens, with their exact counts."""
    counts = _texts(reviews).select(F.explode(words("text")).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("approx_count"))
    total = one_row(counts.agg(F.sum("approx_count").alias("t")))["t"] or 0
    return counts.where(F.col("approx_count") >= F.lit(least * total))


def review_top_words_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that make up a large share of all tokens."""
    return top_words(_reviews(spark, base_dir))


# --------------------------------------------------------------------------
# Review length distribution
# --------------------------------------------------------------------------

def review_lengths(reviews: DataFrame) -> DataFrame:
    return _texts(reviews).select("id", whitespace_word_count("text").alias("length"))


def length_histogram(reviews: DataFrame, bins: int = 20) -> DataFrame:
    return S.equal_width_histogram(review_lengths(reviews), "length", bins)


def review_length_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Equal-width histogram of review length in words."""
    return length_histogram(_reviews(spark, base_dir))


REVIEW_LENGTH_HISTOGRAM_SQL = _DISTINCT_TEXT_SQL + f"""
, l AS (SELECT len(regexp_extract_all(text, '{NON_SPACE_RUN}')) AS x FROM r),
b AS (SELECT min(x)::DOUBLE AS lo, max(x)::DOUBLE AS hi, (max(x) - min(x)) / 20.0 AS w FROM l),
c AS (SELECT CASE WHEN w = 0 THEN 1 ELSE least(CAST(floor((x - lo) / w) AS INTEGER) + 1, 20) END AS bin, count(*) AS n
      FROM l, b GROUP BY 1),
g AS (SELECT unnest(range(1, 21)) AS bin)
SELECT g.bin::INTEGER AS bin, lo + (g.bin - 1) * w AS lower, lo + g.bin * w AS upper, coalesce(n, 0)::BIGINT AS count
FROM g CROSS JOIN b LEFT JOIN c ON c.bin = g.bin
"""


def length_tails(reviews: DataFrame, lo: float = 0.01, hi: float = 0.99) -> DataFrame:
    """Reviews whose length is strictly below the ``lo`` or above the ``hi`` quantile."""
    lengths = review_lengths(reviews)
    vc = lengths.groupBy("length").agg(F.count(F.lit(1)).alias("w"))
    q = one_row(vc.agg(F.percentile(F.col("length").cast("double"), F.array(F.lit(lo), F.lit(hi)), F.col("w")).alias("q")))["q"]
    if q is None:
        return lengths.where(F.lit(False)).select("id", "length", F.lit("").alias("tail"))
    p_lo, p_hi = float(q[0]), float(q[1])
    tail = F.when(F.col("length") < p_lo, "low").when(F.col("length") > p_hi, "high")
    return lengths.select("id", "length", tail.alias("tail")).where(F.col("tail").isNotNull())


def review_length_tails(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviews below the 1st or above the 99th length percentile."""
    return length_tails(_reviews(spark, base_dir))


REVIEW_LENGTH_TAILS_SQL = _DISTINCT_TEXT_SQL + f"""
, l AS (SELECT id, len(regexp_extract_all(text, '{NON_SPACE_RUN}')) AS length FROM r),
q AS (SELECT quantile_cont(length, 0.01) AS lo, quantile_cont(length, 0.99) AS hi FROM l)
SELECT id, length::BIGINT AS length, CASE WHEN length < lo THEN 'low' ELSE 'high' END AS tail
FROM l, q WHERE length < lo OR length > hi
"""


def title_keywords(reviews: DataFrame, min_count: int = 100) -> DataFrame:
    """Log-ratio keyword scores over review titles instead of texts (same scoring as the text job)."""
    titles = reviews.select("id", F.col("title").alias("text"), "ratings_overall")
    return class_keywords(titles, min_count=min_count)


def review_title_keywords(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log-ratio scores of title words (more than 100 occurrences) for 5-star and low-rated reviews."""
    return title_keywords(_reviews(spark, base_dir))


REVIEW_TITLE_KEYWORDS_SQL = RATING_CLASS_KEYWORDS_SQL.replace(
    "WITH r AS (SELECT DISTINCT id, text, date, ratings_overall FROM hotel_reviews)",
    "WITH r AS (SELECT DISTINCT id, title AS text, date, ratings_overall FROM hotel_reviews)").replace("n_w > 1000", "n_w > 100")
