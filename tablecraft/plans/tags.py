"""Tagged-post lines: "date<TAB>tags<TAB>upvotes" as raw text.

Malformed lines (too few fields, non-numeric upvotes, empty tag field) are
skipped and can be listed with their reason.  Tags lose their apostrophes and
split on exactly ", ".
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.functions.numbers import DECIMAL_NUMBER, round_half_up
from tablecraft.functions.text import strip_chars
from tablecraft.sources.readers import read_lines, split_fields
from tablecraft.sources.tables import read_table
from tablecraft.sources.writers import write_lines


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "tag_lines")


def parse_tag_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Fields of every line plus ``reason`` (null for a usable line)."""
    f = split_fields(lines, line_col, ["date", "tags", "upvotes_raw"])
    reason = (F.when(F.col("n_fields") < 3, F.lit("fewer than 3 fields"))
              .when(~F.coalesce(F.col("upvotes_raw").rlike(DECIMAL_NUMBER), F.lit(False)), F.lit("upvotes is not a number"))
              .when(F.col("tags") == "", F.lit("empty tag field")))
    return f.withColumn("reason", reason)


def skipped_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Lines that the tag jobs skip, with the reason."""
    return parse_tag_lines(lines, line_col).where(F.col("reason").isNotNull()).select(line_col, "reason")


def tag_items(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One row per (line, tag item) of usable lines: date, tag, upvotes."""
    ok = parse_tag_lines(lines, line_col).where(F.col("reason").isNull())
    tags = F.split(strip_chars("tags", "'"), ", ", -1)
    return ok.select("date", F.explode(tags).alias("tag"), F.col("upvotes_raw").cast("double").alias("upvotes"))


def daily_tag_average(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Mean upvotes per (date, tag), rounded half up to 2 places."""
    items = tag_items(lines, line_col)
    return items.groupBy("date", "tag").agg(round_half_up(F.avg("upvotes"), 2).alias("avg_upvotes"))


def tag_daily_average(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean upvotes per posting date and tag from raw lines."""
    return daily_tag_average(_lines(spark, base_dir))


def daily_tag_average_job(spark: SparkSession, text_path: str, out_path: str, skipped_path: str) -> None:
    """Batch job: raw text lines in; tab-separated averages and skipped lines out."""
    raw = read_lines(spark, text_path)
    write_lines(skipped_lines(raw), skipped_path, sep="\t")
    write_lines(daily_tag_average(raw).orderBy("date", "tag"), out_path, sep="\t")


_PARSED_SQL = """
WITH f AS (SELECT string_split(line, chr(9)) AS p FROM tag_lines),
ok AS (SELECT p[1] AS date, p[2] AS tags, CAST(p[3] AS DOUBLE) AS up FROM f
       WHERE len(p) >= 3 AND regexp_full_match(p[3], '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') AND p[2] <> ''),
items AS (SELECT date, unnest(string_split(replace(tags, '''', ''), ', ')) AS tag, up FROM ok)
"""

TAG_DAILY_AVERAGE_SQL = _PARSED_SQL + """
SELECT date, tag, round(CAST(avg(up) AS DECIMAL(38,18)), 2)::DOUBLE AS avg_upvotes FROM items GROUP BY date, tag
"""


def cooccurring_pairs(lines: DataFrame, min_count: int = 2, line_col: str = "line") -> DataFrame:
    """Unordered tag pairs (a < b) found together on at least ``min_count`` lines.

    Pairs are formed within one line's own tag set, so the work per line is
    bounded by that line; lines are never paired with each other.
    """
    ok = parse_tag_lines(lines, line_col).where(F.col("reason").isNull())
    tags = F.array_sort(F.array_distinct(F.split(strip_chars("tags", "'"), ", ", -1)))
    t = ok.select(tags.alias("t"))
    pairs = F.flatten(F.transform(
        "t", lambda x, i: F.transform(F.slice("t", i + 2, F.greatest(F.size("t") - i - 1, F.lit(1))),
                                      lambda y: F.struct(x.alias("tag_a"), y.alias("tag_b")))))
    p = t.where(F.size("t") > 1).select(F.explode(pairs).alias("p")).select("p.tag_a", "p.tag_b")
    return p.groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("n_lines")).where(F.col("n_lines") >= min_count)


def tag_cooccurring_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tag pairs that appear together on at least two lines."""
    return cooccurring_pairs(_lines(spark, base_dir))


TAG_COOCCURRING_PAIRS_SQL = """
WITH f AS (SELECT string_split(line, chr(9)) AS p FROM tag_lines),
ok AS (SELECT row_number() OVER () AS lid, p[2] AS tags FROM f
       WHERE len(p) >= 3 AND regexp_full_match(p[3], '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') AND p[2] <> ''),
items AS (SELECT DISTINCT lid, unnest(string_split(replace(tags, '''', ''), ', ')) AS tag FROM ok)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*)::BIGINT AS n_lines
FROM items a JOIN items b ON a.lid = b.lid AND a.tag < b.tag
GROUP BY 1, 2 HAVING count(*) >= 2
"""


def weekly_tag_trend(lines: DataFrame, min_weeks: int = 3, line_col: str = "line") -> DataFrame:
    """Per tag: weeks seen, lines, mean upvotes, and the least-squares trend of weekly mean upvotes.

    Weeks start on Monday; x counts weeks since 1970-01-05, so the slope is
    upvotes per week.  Lines whose date does not parse as yyyy-MM-dd are left
    out; tags seen in fewer than ``min_weeks`` weeks give no row.
    """
    from tablecraft.operators import stats as S

    items = tag_items(lines, line_col).withColumn("d", F.try_to_date("date", "yyyy-MM-dd")).where(F.col("d").isNotNull())
    week = F.floor(F.datediff("d", F.lit("1970-01-05").cast("date")) / 7).cast("long")
    w = items.groupBy("tag", week.alias("x")).agg(F.avg("upvotes").alias("y"), F.count(F.lit(1)).alias("k"),
                                                  F.sum("upvotes").alias("s"))
    tot = w.groupBy("tag").agg(F.sum("k").cast("long").alias("n_lines"), (F.sum("s") / F.sum("k")).alias("mean_upvotes"))
    fit = S.simple_regression(S.regression_sums(w, ["tag"], F.col("x"), F.col("y")), ["tag"]).where(F.col("n") >= min_weeks)
    return fit.join(tot, "tag").select("tag", F.col("n").cast("long").alias("n_weeks"), "n_lines", "mean_upvotes",
                                       F.col("slope").alias("slope_per_week"))


def tag_weekly_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per tag seen in three or more weeks, the linear trend of weekly mean upvotes."""
    return weekly_tag_trend(_lines(spark, base_dir))


TAG_WEEKLY_TREND_SQL = _PARSED_SQL + """
, d AS (SELECT tag, up, try_strptime(date, '%Y-%m-%d') AS t FROM items),
w AS (SELECT tag, CAST(floor(date_diff('day', DATE '1970-01-05', CAST(t AS DATE)) / 7) AS BIGINT) AS x,
             avg(up) AS y, count(*) AS k, sum(up) AS s FROM d WHERE t IS NOT NULL GROUP BY 1, 2)
SELECT tag, count(*)::BIGINT AS n_weeks, sum(k)::BIGINT AS n_lines, sum(s) / sum(k) AS mean_upvotes,
       regr_slope(y, x) AS slope_per_week FROM w GROUP BY tag HAVING count(*) >= 3
"""
