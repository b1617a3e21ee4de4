"""Crowd-labelling results: several worker assignments per post.

A post (item) is one ``input_id``.  A label's votes on a post are its
assignments with that answer true.  A label is a *majority* of the post when
it has at least ``quorum`` votes; a post can have two, and has 'none' when
every label is below the quorum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.operators.sampling import sample_strata
from tablecraft.operators.tables import percentile_rules
from tablecraft.sources.tables import read_table
from tablecraft.sources.writers import save_table, write_delimited, write_lines

LABELS = ["supports", "opposes", "neutral"]


def _votes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "crowd_votes")


def item_votes(votes: DataFrame) -> DataFrame:
    """Per post: its time and text, assignment count and vote totals per answer."""
    return votes.groupBy("input_id").agg(
        F.min("input_created_time").alias("input_created_time"),
        F.min("input_tweet_text").alias("input_tweet_text"),
        F.count(F.lit(1)).alias("n_assignments"),
        *[F.count_if(F.coalesce(F.col(f"answer_{l}"), F.lit(False))).cast("long").alias(l) for l in LABELS],
        F.count_if(F.coalesce(F.col("answer_targeted"), F.lit(False))).cast("long").alias("targeted"),
    )


def majority(quorum: int = 2) -> Column:
    """Labels with at least ``quorum`` votes, in label order; ['none'] when there are none."""
    labs = F.filter(F.array(*[F.when(F.col(l) >= quorum, F.lit(l)) for l in LABELS]), lambda x: x.isNotNull())
    return F.when(F.size(labs) == 0, F.array(F.lit("none"))).otherwise(labs)


def item_table(votes: DataFrame, quorum: int = 2) -> DataFrame:
    return item_votes(votes).withColumn("majority", majority(quorum))


def crowd_item_votes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per labelled post: vote totals per stance and targeting, and its majority stances."""
    return item_table(_votes(spark, base_dir))


def save_item_table(spark: SparkSession, base_dir: str, table_name: str = "crowd_items",
                    path: str | None = None) -> DataFrame:
    """Batch job: write the per-post table as a named table for later reports."""
    save_table(crowd_item_votes(spark, base_dir), table_name, mode="overwrite", path=path)
    return spark.table(table_name)


CROWD_ITEM_VOTES_SQL = """
WITH i AS (SELECT input_id, min(input_created_time) AS input_created_time, min(input_tweet_text) AS input_tweet_text,
  count(*)::BIGINT AS n_assignments,
  count(*) FILTER (WHERE answer_supports)::BIGINT AS supports, count(*) FILTER (WHERE answer_opposes)::BIGINT AS opposes,
  count(*) FILTER (WHERE answer_neutral)::BIGINT AS neutral, count(*) FILTER (WHERE answer_targeted)::BIGINT AS targeted
  FROM crowd_votes GROUP BY input_id)
SELECT *, CASE WHEN supports < 2 AND opposes < 2 AND neutral < 2 THEN ['none'] ELSE
  list_filter([CASE WHEN supports >= 2 THEN 'supports' END, CASE WHEN opposes >= 2 THEN 'opposes' END,
               CASE WHEN neutral >= 2 THEN 'neutral' END], lambda x: x IS NOT NULL) END AS majority FROM i
"""


def agreement(votes: DataFrame, thresholds=(1, 2, 3)) -> DataFrame:
    """Share of posts with at least 1, 2 and 3 votes for each label."""
    items = item_votes(votes)
    cells = [F.struct(F.lit(l).alias("label"), F.lit(t).alias("threshold"),
                      F.try_divide(F.count_if(F.col(l) >= t), F.count(F.lit(1))).alias("share"))
             for l in LABELS for t in thresholds]
    return items.agg(F.array(*cells).alias("_c")).select(F.inline("_c"))


def vote_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of posts with at least one, two and three votes for each stance."""
    return agreement(_votes(spark, base_dir))


def vote_agreement_job(spark: SparkSession, base_dir: str, out_path: str) -> None:
    """Batch job: write the agreement table as tab-separated text."""
    write_lines(vote_agreement(spark, base_dir), out_path, sep="\t", header=True, single_file=True)


_ITEMS_SQL = """
WITH i AS (SELECT input_id, min(input_created_time) AS t,
  count(*) FILTER (WHERE answer_supports) AS supports, count(*) FILTER (WHERE answer_opposes) AS opposes,
  count(*) FILTER (WHERE answer_neutral) AS neutral, bool_or(coalesce(answer_targeted, false)) AS tg
  FROM crowd_votes GROUP BY input_id)
"""

VOTE_AGREEMENT_SQL = _ITEMS_SQL + """
, l AS (SELECT unnest(['supports', 'opposes', 'neutral']) AS label), th AS (SELECT unnest([1, 2, 3]) AS threshold)
SELECT label, threshold::INTEGER AS threshold,
  avg(CASE WHEN (CASE label WHEN 'supports' THEN supports WHEN 'opposes' THEN opposes ELSE neutral END) >= threshold
      THEN 1.0 ELSE 0.0 END) AS share
FROM i, l, th GROUP BY label, threshold
"""


def majority_shares_by_month(votes: DataFrame, quorum: int = 2) -> DataFrame:
    """Per month of post time: share of posts with each majority label, and with none."""
    items = item_votes(votes).withColumn("majority", majority(quorum))
    month = F.trunc("input_created_time", "month").alias("month")
    cells = [F.struct(F.lit(l).alias("label"),
                      (F.count_if(F.array_contains("majority", l)) / F.count(F.lit(1))).alias("share"))
             for l in LABELS + ["none"]]
    return items.groupBy(month).agg(F.array(*cells).alias("_c")).select("month", F.inline("_c"))


def majority_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly share of posts with each majority stance, and with none."""
    return majority_shares_by_month(_votes(spark, base_dir))


MAJORITY_BY_MONTH_SQL = _ITEMS_SQL + """
, l AS (SELECT unnest(['supports', 'opposes', 'neutral', 'none']) AS label)
SELECT CAST(date_trunc('month', t) AS DATE) AS month, label,
  avg(CASE WHEN (label = 'supports' AND supports >= 2) OR (label = 'opposes' AND opposes >= 2)
             OR (label = 'neutral' AND neutral >= 2)
             OR (label = 'none' AND supports < 2 AND opposes < 2 AND neutral < 2) THEN 1.0 ELSE 0.0 END) AS share
FROM i, l GROUP BY 1, 2
"""


def targeted_rate(votes: DataFrame, quorum: int = 2) -> DataFrame:
    """Within each majority label, the share of posts marked as targeting by any worker."""
    items = item_votes(votes).withColumn("majority", majority(quorum))
    return (items.select(F.explode("majority").alias("majority"), (F.col("targeted") > 0).alias("tg"))
            .groupBy("majority").agg(F.count(F.lit(1)).alias("n_items"),
                                     (F.count_if("tg") / F.count(F.lit(1))).alias("targeted_share")))


def targeted_rate_by_majority(spark: SparkSession, base_dir: str) -> DataFrame:
    """Within each majority stance, the share of posts marked as targeting."""
    return targeted_rate(_votes(spark, base_dir))


TARGETED_RATE_BY_MAJORITY_SQL = _ITEMS_SQL + """
, m AS (SELECT 'supports' AS majority, tg FROM i WHERE supports >= 2
  UNION ALL SELECT 'opposes', tg FROM i WHERE opposes >= 2
  UNION ALL SELECT 'neutral', tg FROM i WHERE neutral >= 2
  UNION ALL SELECT 'none', tg FROM i WHERE supports < 2 AND opposes < 2 AND neutral < 2)
SELECT majority, count(*)::BIGINT AS n_items, avg(CASE WHEN tg THEN 1.0 ELSE 0.0 END) AS targeted_share FROM m GROUP BY 1
"""

# Default labelling quotas: posts to draw per calendar month ("yyyy-MM").
DEFAULT_MONTH_QUOTAS = {"2018-03": 35, "2018-06": 40}


def posts_sample_by_month(votes: DataFrame, quotas: dict | None = None, seed: int = 42) -> DataFrame:
    """A fixed number of posts drawn at random from each listed month."""
    posts = votes.groupBy("input_id").agg(F.min("input_created_time").alias("input_created_time"),
                                          F.min("input_tweet_text").alias("input_tweet_text"))
    month = F.date_format("input_created_time", "yyyy-MM")
    return sample_strata(posts, month, quotas or DEFAULT_MONTH_QUOTAS, seed, identity=["input_id"])


def post_sample_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """A seeded, fixed-size sample of posts from each chosen month."""
    return posts_sample_by_month(_votes(spark, base_dir))


def write_post_sample(sample: DataFrame, path: str) -> None:
    """Write the labelling sample as one CSV file with a header."""
    write_delimited(sample, path, sep=",", header=True, single_file=True)


def worker_reliability(votes: DataFrame, quorum: int = 2) -> DataFrame:
    """Per worker: assignments, how often they agree with the post's majority, and mean work time.

    An assignment is scored when its post has at least one majority stance;
    it agrees when the worker marked any of those stances true.  Post
    majorities come from the per-post table joined back on the post id (a
    post has only a few assignments, so the join is even); the per-worker
    totals are combined map-side, so a very busy worker is no hot spot.
    """
    items = item_votes(votes).select("input_id", *[F.col(l).alias(f"_{l}") for l in LABELS])
    j = votes.join(items, "input_id")
    has_major = F.greatest(*[F.col(f"_{l}") >= quorum for l in LABELS])
    agrees = F.greatest(*[(F.col(f"_{l}") >= quorum) & F.coalesce(F.col(f"answer_{l}"), F.lit(False)) for l in LABELS])
    g = j.groupBy("worker_id").agg(
        F.count(F.lit(1)).alias("n_assignments"), F.count_if(has_major).alias("n_scored"),
        F.count_if(has_major & agrees).alias("n_agree"), F.avg("work_time_seconds").alias("mean_work_seconds"))
    return g.select("worker_id", F.col("n_assignments").cast("long"), F.col("n_scored").cast("long"),
                    F.try_divide(F.col("n_agree").cast("double"), F.col("n_scored").cast("double")).alias("agreement"),
                    "mean_work_seconds")


def crowd_worker_reliability(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per crowd worker, agreement with post majorities and mean work time."""
    return worker_reliability(_votes(spark, base_dir))


CROWD_WORKER_RELIABILITY_SQL = """
WITH i AS (SELECT input_id, count(*) FILTER (WHERE answer_supports) AS s, count(*) FILTER (WHERE answer_opposes) AS o,
                  count(*) FILTER (WHERE answer_neutral) AS n FROM crowd_votes GROUP BY input_id),
j AS (SELECT v.*, (i.s >= 2 OR i.o >= 2 OR i.n >= 2) AS scored,
             ((i.s >= 2 AND coalesce(v.answer_supports, false)) OR (i.o >= 2 AND coalesce(v.answer_opposes, false))
              OR (i.n >= 2 AND coalesce(v.answer_neutral, false))) AS agree
      FROM crowd_votes v JOIN i USING (input_id))
SELECT worker_id, count(*)::BIGINT AS n_assignments, count(*) FILTER (WHERE scored)::BIGINT AS n_scored,
       CASE WHEN count(*) FILTER (WHERE scored) > 0
            THEN count(*) FILTER (WHERE scored AND agree) / count(*) FILTER (WHERE scored) END AS agreement,
       avg(work_time_seconds) AS mean_work_seconds FROM j GROUP BY worker_id
"""


def worker_time_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Percentiles of working time per crowd worker by five rules, some of which give times really taken."""
    return percentile_rules(_votes(spark, base_dir), ["worker_id"], "work_time_seconds", [5, 25, 50, 75, 95])


WORKER_TIME_PERCENTILES_SQL = """
WITH w AS (SELECT worker_id, list_sort(list(work_time_seconds)) AS s, count(*) - 1 AS last
           FROM crowd_votes WHERE work_time_seconds IS NOT NULL GROUP BY worker_id),
p AS (SELECT *, percent * last // 100 AS i, percent * last % 100 AS r FROM w, (SELECT unnest([5, 25, 50, 75, 95]) AS percent)),
e AS (SELECT *, s[i + 1] AS lower, s[i + 1 + CAST(r > 0 AS BIGINT)] AS higher FROM p)
SELECT worker_id, percent, lower, higher, CASE WHEN r < 50 OR (r = 50 AND i % 2 = 0) THEN lower ELSE higher END AS nearest,
       (lower + higher) / 2 AS midpoint, lower + r * (higher - lower) / 100 AS linear FROM e
"""
