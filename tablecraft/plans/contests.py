"""Contests between two contestants: clean results and who wins when an elite one meets a regular one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecraft.functions import distributions as D
from tablecraft.functions.numbers import impute_range, range_ends
from tablecraft.sources.tables import read_table

HEAD_TO_HEAD_COUNTS = """
WITH c AS (SELECT DISTINCT * FROM contests),
v AS (
  SELECT a.elite AS first_elite, c.winner_id = c.first_id AS first_won
  FROM c JOIN contestants a ON c.first_id = a.id JOIN contestants b ON c.second_id = b.id
  WHERE c.first_id <> c.second_id AND c.winner_id IN (c.first_id, c.second_id) AND a.elite <> b.elite
)
SELECT count(*) AS contests, count(*) FILTER (first_elite = first_won) AS elite_wins,
       count(*) FILTER (first_elite <> first_won) AS regular_wins, count(*) FILTER (first_elite) AS elite_first,
       count(*) FILTER (first_elite AND first_won) AS elite_first_wins
FROM v
"""


def checked_contests(contests: DataFrame, contestants: DataFrame) -> DataFrame:
    """Distinct contests with ``first_elite, second_elite`` and a ``reason`` for those that are not valid.

    A valid contest has two different known contestants and one of them as winner.
    """
    c = contests.dropDuplicates(["contest_id"])
    known = lambda side: contestants.select(F.col("id").alias(f"{side}_id"), F.col("elite").alias(f"{side}_elite"),
                                            F.lit(True).alias(f"{side}_known"))
    joined = c.join(known("first"), "first_id", "left").join(known("second"), "second_id", "left")
    won = F.coalesce((F.col("winner_id") == F.col("first_id")) | (F.col("winner_id") == F.col("second_id")), F.lit(False))
    reason = (F.when(F.col("first_known").isNull() | F.col("second_known").isNull(), "unknown contestant")
              .when(F.col("first_id") == F.col("second_id"), "one contestant on both sides")
              .when(~won, "the winner took no part"))
    return joined.withColumn("reason", reason).drop("first_known", "second_known")


def quarantine_contests(contests: DataFrame, contestants: DataFrame, path: str) -> None:
    """Write contests that are not valid, with the reason."""
    checked_contests(contests, contestants).where("reason is not null").write.mode("overwrite").parquet(path)


def head_to_head(contests: DataFrame, contestants: DataFrame) -> DataFrame:
    """Wins of elite and regular contestants against each other, and a test that they do not depend on each other.

    One row.  The chi-square test of "the first is elite" against "the first wins"
    is Yates-corrected; it is null when a row or column of its table is empty.
    """
    met = checked_contests(contests, contestants).where("reason is null and first_elite <> second_elite").withColumn(
        "first_won", F.col("winner_id") == F.col("first_id"))
    elite, won = F.col("first_elite"), F.col("first_won")
    counts = met.agg(
        F.count("*").alias("contests"), F.count_if(elite == won).alias("elite_wins"), F.count_if(elite != won).alias("regular_wins"),
        F.count_if(elite).alias("elite_first"), F.count_if(elite & won).alias("elite_first_wins"), F.count_if(won).alias("first_wins"))
    n, rows, columns = F.col("contests"), F.col("elite_first"), F.col("first_wins")
    observed = F.col("elite_first_wins")
    cells = [(rows, columns, observed), (rows, n - columns, rows - observed), (n - rows, columns, columns - observed),
             (n - rows, n - columns, n - rows - columns + observed)]
    parts = []
    for row, column, seen in cells:
        expected = F.try_divide(row.cast("double") * column, n)
        parts.append(F.try_divide(F.pow(F.greatest(F.abs(seen - expected) - 0.5, F.lit(0.0)), 2), expected))
    counts = counts.withColumn("statistic", sum(parts[1:], parts[0]))
    return D.with_workers(counts).select(
        "contests", "elite_wins", "regular_wins", "elite_first", "elite_first_wins", "statistic",
        F.when(F.col("statistic").isNotNull(), D.chi2_sf_udf("statistic", F.lit(1.0))).alias("p_value"))


def contest_head_to_head(spark: SparkSession, base_dir: str) -> DataFrame:
    """Who wins when an elite and a regular contestant meet."""
    return head_to_head(read_table(spark, base_dir, "contests"), read_table(spark, base_dir, "contestants"))


def side_totals(contests: DataFrame, contestants: DataFrame) -> DataFrame:
    """``id, side, contests, wins`` of every contestant on each side of its valid contests.

    Later steps join contestants to one row per contestant and side, however many
    contests a single one is in.
    """
    valid = checked_contests(contests, contestants).where("reason is null")
    sides = [F.struct(F.lit(side).alias("side"), F.col(f"{side}_id").alias("id")) for side in ("first", "second")]
    return valid.select("winner_id", F.inline(F.array(*sides))).groupBy("id", "side").agg(
        F.count("*").alias("contests"), F.count_if(F.col("winner_id") == F.col("id")).alias("wins"))


def generation_outcomes(contests: DataFrame, contestants: DataFrame) -> DataFrame:
    """Contests, wins and shares per side and generation; contestants without a generation form a group."""
    groups = side_totals(contests, contestants).join(contestants.select("id", "generation"), "id").groupBy("side", "generation").agg(
        F.sum("contests").alias("contests"), F.sum("wins").alias("wins"))
    return groups.select("*", (F.col("wins") / F.col("contests")).alias("win_share"),
                         (F.col("contests") / F.sum("contests").over(Window.partitionBy("side"))).alias("side_share"))


def contest_generation_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether some generations win more often, seen from those acting first and second."""
    return generation_outcomes(read_table(spark, base_dir, "contests"), read_table(spark, base_dir, "contestants"))


VALID_CONTESTS = """
WITH valid AS (
  SELECT c.* FROM (SELECT DISTINCT * FROM contests) c
  WHERE first_id <> second_id AND winner_id IN (first_id, second_id)
    AND first_id IN (SELECT id FROM contestants) AND second_id IN (SELECT id FROM contestants)),
sides AS (SELECT 'first' AS side, first_id AS id, winner_id FROM valid UNION ALL SELECT 'second', second_id, winner_id FROM valid)
"""

CONTEST_GENERATION_OUTCOMES_SQL = VALID_CONTESTS + """
SELECT side, generation, count(*) AS contests, count(*) FILTER (winner_id = id) AS wins,
       count(*) FILTER (winner_id = id) / count(*) AS win_share, count(*) / (SELECT count(*) FROM valid) AS side_share
FROM sides JOIN contestants USING (id) GROUP BY side, generation
"""


def wins_vs_followers(contests: DataFrame, contestants: DataFrame, seed: int = 0) -> DataFrame:
    """Each contestant's share of contests won beside an audience size drawn from its follower range.

    The draw depends on ``seed`` and the contestant's id alone.  Ranges that are
    missing or malformed give null.
    """
    totals = side_totals(contests, contestants).groupBy("id").agg(F.sum("contests").alias("contests"), F.sum("wins").alias("wins"))
    low, high = range_ends("followers")
    return contestants.select("id", low.alias("followers_low"), high.alias("followers_high"),
                              impute_range("followers", "id", seed).alias("followers_estimate")).join(totals, "id", "left").select(
        "id", F.coalesce("contests", F.lit(0)).alias("contests"), F.coalesce("wins", F.lit(0)).alias("wins"),
        (F.col("wins") / F.col("contests")).alias("win_share"), "followers_low", "followers_high", "followers_estimate")


def contestant_wins_vs_followers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether contestants that win more draw a larger audience."""
    return wins_vs_followers(read_table(spark, base_dir, "contests"), read_table(spark, base_dir, "contestants"))


WINS_AND_FOLLOWER_RANGES = VALID_CONTESTS + """
SELECT k.id, count(s.id) AS contests, count(*) FILTER (s.winner_id = k.id) AS wins,
       CASE WHEN count(s.id) > 0 THEN count(*) FILTER (s.winner_id = k.id) / count(s.id) END AS win_share,
       CASE WHEN regexp_full_match(followers, '[0-9]+-[0-9]+') THEN CAST(split_part(followers, '-', 1) AS BIGINT) END AS followers_low,
       CASE WHEN regexp_full_match(followers, '[0-9]+-[0-9]+') THEN CAST(split_part(followers, '-', 2) AS BIGINT) END AS followers_high
FROM contestants k LEFT JOIN sides s ON s.id = k.id GROUP BY k.id, followers
"""
