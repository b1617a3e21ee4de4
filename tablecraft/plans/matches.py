"""Match analytics over per-player match rows read from CSV as strings.

A row is *usable* when its ids and kill/death/assist counts are plain digit
strings and ``winner`` is '0' or '1'; exact repeats of a raw row count once.
Each usable row gets ``score = 2*kill + assist - 3*death``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.functions.numbers import DIGITS, is_digits
from tablecraft.operators import stats as S
from tablecraft.operators.sampling import choose_keys
from tablecraft.operators.windows import global_position
from tablecraft.sources.readers import read_csv_strings
from tablecraft.sources.tables import read_table
from tablecraft.sources.writers import write_parquet

RAW_COLUMNS = ["summoner_id", "match_id", "winner", "kill", "death", "assist", "predicted_role",
               "champion_name", "time_created", "duration"]
ROLES = ["0", "1", "2", "3", "4"]


def _players(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "match_players")


def unusable_reason(c=F.col) -> Column:
    """Why a raw row is unusable (null when it is usable)."""
    checks = [F.when(~is_digits(c(n)), F.lit(f"{n} is not a whole number")) for n in
              ["summoner_id", "match_id", "kill", "death", "assist"]]
    checks.append(F.when(~F.coalesce(c("winner").isin("0", "1"), F.lit(False)), F.lit("winner is not 0 or 1")))
    reason = F.concat_ws("; ", *checks)
    return F.when(reason != "", reason)


def usable_rows(players: DataFrame) -> DataFrame:
    """Distinct usable rows with typed ids, counts and the score."""
    ok = players.where(unusable_reason().isNull()).select(*RAW_COLUMNS).distinct()
    count = lambda name: F.col(name).try_cast("decimal(30,0)")
    return ok.select(
        F.col("summoner_id").try_cast("bigint").alias("summoner_id"),
        F.col("match_id").try_cast("bigint").alias("match_id"),
        F.col("winner").cast("int").alias("winner"),
        F.col("kill").try_cast("int").alias("kill"),
        F.col("death").try_cast("int").alias("death"),
        F.col("assist").try_cast("int").alias("assist"),
        F.when(F.col("predicted_role").isin(*ROLES), F.col("predicted_role").cast("int")).alias("predicted_role"),
        "champion_name",
        F.col("time_created").alias("_time_raw"),
        F.col("duration").alias("_duration_raw"),
        # Decimals hold any count; a score beyond 64 bits becomes null.
        (2 * count("kill") + count("assist") - 3 * count("death")).try_cast("bigint").alias("score"),
    )


# End of the year 9999; later times become null.
LAST_MILLISECOND = 253402300799999


def typed_players(players: DataFrame) -> DataFrame:
    """Typed match rows: usable rows, cast; unusable values of optional fields become null."""
    u = usable_rows(players)
    ms = F.when(F.col("_time_raw").rlike(DIGITS), F.col("_time_raw").try_cast("bigint"))
    return u.select(
        "summoner_id", "match_id", "winner", "kill", "death", "assist", "predicted_role", "champion_name",
        F.expr("timestampadd(MILLISECOND, 0, TIMESTAMP_NTZ'1970-01-01 00:00:00')").alias("_epoch"),
        ms.alias("_ms"),
        F.when(F.col("_duration_raw").rlike(DIGITS), F.col("_duration_raw").try_cast("int")).alias("duration"),
    ).select(
        "summoner_id", "match_id", "winner", "kill", "death", "assist", "predicted_role", "champion_name",
        F.when(F.col("_ms") <= LAST_MILLISECOND, F.expr("timestampadd(MILLISECOND, _ms, _epoch)")).alias("time_created"),
        "duration",
    )


def quarantined_players(players: DataFrame) -> DataFrame:
    """Unusable raw rows, unchanged, with the reason they were set aside."""
    return players.withColumn("reason", unusable_reason()).where(F.col("reason").isNotNull())


def match_players_typed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed, de-duplicated player match rows; unusable rows set aside."""
    return typed_players(_players(spark, base_dir))


def ingest_match_csv(spark: SparkSession, csv_path: str, out_path: str, quarantine_path: str) -> None:
    """Batch job: read raw match CSV (all strings), write typed rows and quarantined rows."""
    raw = read_csv_strings(spark, csv_path, RAW_COLUMNS)
    write_parquet(quarantined_players(raw), quarantine_path)
    write_parquet(typed_players(raw), out_path)


MATCH_PLAYERS_TYPED_SQL = """
WITH u AS (SELECT DISTINCT * FROM match_players
  WHERE regexp_full_match(summoner_id, '[0-9]+') AND regexp_full_match(match_id, '[0-9]+')
    AND regexp_full_match(kill, '[0-9]+') AND regexp_full_match(death, '[0-9]+')
    AND regexp_full_match(assist, '[0-9]+') AND winner IN ('0', '1'))
SELECT CAST(summoner_id AS BIGINT) AS summoner_id, CAST(match_id AS BIGINT) AS match_id, CAST(winner AS INTEGER) AS winner,
  CAST(kill AS INTEGER) AS kill, CAST(death AS INTEGER) AS death, CAST(assist AS INTEGER) AS assist,
  CASE WHEN predicted_role IN ('0','1','2','3','4') THEN CAST(predicted_role AS INTEGER) END AS predicted_role,
  champion_name,
  CASE WHEN regexp_full_match(time_created, '[0-9]+') THEN make_timestamp(CAST(time_created AS BIGINT) * 1000)::TIMESTAMP END AS time_created,
  CASE WHEN regexp_full_match(duration, '[0-9]+') THEN CAST(duration AS INTEGER) END AS duration
FROM u
"""

_USABLE_SQL = """
WITH u AS (SELECT DISTINCT * FROM match_players
  WHERE regexp_full_match(summoner_id, '[0-9]+') AND regexp_full_match(match_id, '[0-9]+')
    AND regexp_full_match(kill, '[0-9]+') AND regexp_full_match(death, '[0-9]+')
    AND regexp_full_match(assist, '[0-9]+') AND winner IN ('0', '1')),
s AS (SELECT CAST(summoner_id AS BIGINT) AS sid, CAST(match_id AS BIGINT) AS mid, winner, predicted_role, time_created,
  2 * CAST(kill AS BIGINT) + CAST(assist AS BIGINT) - 3 * CAST(death AS BIGINT) AS score FROM u)
"""


def frequent_member_scores(players: DataFrame, min_rows: int = 10) -> DataFrame:
    """Per-match scores of players with at least ``min_rows`` usable rows."""
    u = usable_rows(players).select("summoner_id", "match_id", "score")
    counts = u.groupBy("summoner_id").agg(F.count(F.lit(1)).alias("num_match")).where(F.col("num_match") >= min_rows)
    return (u.join(counts, "summoner_id")
            .select("summoner_id", "match_id", "score", F.col("num_match").cast("long"))
            .orderBy(F.desc("score"), F.desc("num_match"), F.asc("summoner_id"), F.asc("match_id")))


def member_match_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-match scores of players with at least ten usable rows."""
    return frequent_member_scores(_players(spark, base_dir))


MEMBER_MATCH_SCORES_SQL = _USABLE_SQL + """
, c AS (SELECT sid, count(*) AS n FROM s GROUP BY sid HAVING count(*) >= 10)
SELECT s.sid AS summoner_id, s.mid AS match_id, s.score, c.n::BIGINT AS num_match FROM s JOIN c USING (sid)
ORDER BY score DESC, num_match DESC, summoner_id, match_id
"""


def normalized_member_scores(players: DataFrame, min_rows: int = 10) -> DataFrame:
    """Ceiling of each frequent player's mean share of their team's absolute score.

    Team totals are a grouped aggregate joined back on (match, side), so even
    a team key holding a large share of rows is combined map-side and the
    join is split by adaptive skew handling.
    """
    u = usable_rows(players).select("summoner_id", "match_id", "winner", "score")
    teams = u.groupBy("match_id", "winner").agg(F.abs(F.sum("score")).alias("team_abs"))
    # Shares are summed with 19 decimal places: a sum of thirds that makes a whole is off
    # in the last few places only, which are rounded away before the ceiling is taken.
    team = F.greatest(F.col("team_abs"), F.lit(1)).cast("decimal(18,0)")
    shares = u.join(teams, ["match_id", "winner"]).withColumn("share", F.col("score").cast("decimal(18,0)") / team)
    g = shares.groupBy("summoner_id").agg(F.round(F.sum("share"), 15).alias("total"), F.count(F.lit(1)).alias("num_match"))
    nearest = F.round(F.col("total").cast("double") / F.col("num_match")).cast("long")
    above = (F.col("total") > (nearest * F.col("num_match")).cast("decimal(20,0)")).cast("long")
    return (g.where(F.col("num_match") >= min_rows)
            .select("summoner_id", (nearest + above).alias("avg_nor_score"),
                    F.col("num_match").cast("long"))
            .orderBy(F.desc("avg_nor_score"), F.desc("num_match"), F.asc("summoner_id")))


def member_normalized_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each frequent player's mean share of the team's absolute score, rounded up."""
    return normalized_member_scores(_players(spark, base_dir))


MEMBER_NORMALIZED_SCORES_SQL = _USABLE_SQL + """
, t AS (SELECT *, abs(sum(score) OVER (PARTITION BY mid, winner)) AS ta FROM s),
sh AS (SELECT sid, score / CASE WHEN ta = 0 THEN 1 ELSE ta END AS share FROM t)
SELECT sid AS summoner_id, CAST(ceil(round(avg(share), 9)) AS BIGINT) AS avg_nor_score, count(*)::BIGINT AS num_match
FROM sh GROUP BY sid HAVING count(*) >= 10 ORDER BY avg_nor_score DESC, num_match DESC, summoner_id
"""


def largest_matchup_gap(players: DataFrame) -> DataFrame:
    """Per match, same-role winner/loser pairs with the largest score gap (ties kept).

    The largest |winner - loser| gap of a (match, role) is reached between
    side extremes: max(winner) - min(loser) or max(loser) - min(winner).  So
    the gaps come from per-(match, role) extremes, and only rows at those
    extremes are joined -- every joined pair is a result pair, and no match
    ever expands into all of its winner x loser pairs.
    """
    u = usable_rows(players).where(F.col("predicted_role").isNotNull()) \
        .select("summoner_id", "match_id", "winner", F.col("predicted_role").alias("role"), "score")
    ext = u.groupBy("match_id", "role").agg(
        F.max(F.when(F.col("winner") == 1, F.col("score"))).alias("w_hi"),
        F.min(F.when(F.col("winner") == 1, F.col("score"))).alias("w_lo"),
        F.max(F.when(F.col("winner") == 0, F.col("score"))).alias("l_hi"),
        F.min(F.when(F.col("winner") == 0, F.col("score"))).alias("l_lo"),
    ).where(F.col("w_hi").isNotNull() & F.col("l_hi").isNotNull())
    ext = ext.withColumn("gap", F.greatest(F.col("w_hi") - F.col("l_lo"), F.col("l_hi") - F.col("w_lo")))
    best = ext.groupBy("match_id").agg(F.max("gap").alias("best"))
    roles = ext.join(best, "match_id").where(F.col("gap") == F.col("best"))
    # Two ways to reach the gap: (winner at max, loser at min) and (winner at min, loser at max).
    ends = roles.select("match_id", "role", "best", F.explode(F.array(
        F.struct(F.col("w_hi").alias("ws"), F.col("l_lo").alias("ls")),
        F.struct(F.col("w_lo").alias("ws"), F.col("l_hi").alias("ls")))).alias("e")) \
        .where(F.abs(F.col("e.ws") - F.col("e.ls")) == F.col("best")) \
        .select("match_id", "role", "best", F.col("e.ws").alias("ws"), F.col("e.ls").alias("ls")).distinct()
    w = u.where(F.col("winner") == 1).select("match_id", "role", F.col("summoner_id").alias("sw"), F.col("score").alias("ws"))
    lo = u.where(F.col("winner") == 0).select("match_id", "role", F.col("summoner_id").alias("sl"), F.col("score").alias("ls"))
    pairs = ends.join(w, ["match_id", "role", "ws"]).join(lo, ["match_id", "role", "ls"])
    return (pairs.select("match_id", F.col("role").alias("common_role"), F.col("best").cast("long").alias("diff"),
                         F.greatest("sw", "sl").alias("s1"), F.least("sw", "sl").alias("s2"))
            .orderBy(F.desc("diff"), "common_role", "match_id", "s1", "s2"))


def matchup_largest_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per match, the same-role winner/loser pairs with the largest score gap."""
    return largest_matchup_gap(_players(spark, base_dir))


MATCHUP_LARGEST_GAP_SQL = _USABLE_SQL + """
, r AS (SELECT * FROM s WHERE predicted_role IN ('0','1','2','3','4')),
p AS (SELECT a.mid, CAST(a.predicted_role AS INTEGER) AS role, abs(a.score - b.score) AS diff,
             greatest(a.sid, b.sid) AS s1, least(a.sid, b.sid) AS s2
      FROM r a JOIN r b ON a.mid = b.mid AND a.predicted_role = b.predicted_role AND a.winner = '1' AND b.winner = '0'),
m AS (SELECT *, max(diff) OVER (PARTITION BY mid) AS mx FROM p)
SELECT mid AS match_id, role AS common_role, diff::BIGINT AS diff, s1, s2 FROM m WHERE diff = mx
ORDER BY diff DESC, common_role, match_id, s1, s2
"""


def participation(players: DataFrame) -> DataFrame:
    """Appearances of every player as winner and as loser; absent roles count 0."""
    u = usable_rows(players)
    return u.groupBy("summoner_id").agg(
        F.count_if(F.col("winner") == 1).cast("long").alias("wins"),
        F.count_if(F.col("winner") == 0).cast("long").alias("losses"),
        F.count(F.lit(1)).cast("long").alias("matches"))


def summoner_participation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wins, losses and matches per player."""
    return participation(_players(spark, base_dir))


SUMMONER_PARTICIPATION_SQL = _USABLE_SQL + """
SELECT sid AS summoner_id, count(*) FILTER (WHERE winner = '1')::BIGINT AS wins,
       count(*) FILTER (WHERE winner = '0')::BIGINT AS losses, count(*)::BIGINT AS matches FROM s GROUP BY sid
"""


def score_trend(players: DataFrame, min_rows: int = 10) -> DataFrame:
    """Per frequent player, least-squares slope of score over their match sequence.

    Positions come from one distributed sort of (player, time, match, score):
    a player's first global position is subtracted from each of theirs, so a
    player holding a large share of rows is still spread over many tasks.
    Rows tied on the whole sort key have equal scores, so their order cannot
    change the fit.
    """
    u = usable_rows(players).where(F.col("_time_raw").rlike(DIGITS)).select(
        "summoner_id", "match_id", "score", F.col("_time_raw").cast("decimal(38,0)").alias("t"))
    counts = u.groupBy("summoner_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_rows)
    kept = u.join(counts.select("summoner_id"), "summoner_id", "left_semi")
    pos = global_position(kept, [F.col("summoner_id"), F.col("t"), F.col("match_id"), F.col("score")], "gpos")
    first = pos.groupBy("summoner_id").agg(F.min("gpos").alias("_g0"))
    x = pos.join(first, "summoner_id").select("summoner_id", "score", (F.col("gpos") - F.col("_g0")).alias("position"))
    sums = S.regression_sums(x, ["summoner_id"], F.col("position"), F.col("score"))
    fit = S.simple_regression(sums, ["summoner_id"])
    return fit.select("summoner_id", F.col("n").cast("long"), "slope", "intercept")


def summoner_score_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per frequent player, the linear trend of score over the match sequence."""
    return score_trend(_players(spark, base_dir))


SUMMONER_SCORE_TREND_SQL = _USABLE_SQL + """
, q AS (SELECT sid, score, row_number() OVER (PARTITION BY sid ORDER BY CAST(time_created AS HUGEINT), mid, score) - 1 AS x
        FROM s WHERE regexp_full_match(time_created, '[0-9]+')),
c AS (SELECT sid FROM q GROUP BY sid HAVING count(*) >= 10)
SELECT sid AS summoner_id, count(*)::BIGINT AS n, regr_slope(score, x) AS slope, regr_intercept(score, x) AS intercept
FROM q WHERE sid IN (SELECT sid FROM c) GROUP BY sid
"""


def sample_players(players: DataFrame, n: int = 100, seed: int = 42) -> DataFrame:
    """All rows (repeats kept) of ``n`` players chosen uniformly at random by seed."""
    chosen = choose_keys(players.where(F.col("summoner_id").isNotNull()), "summoner_id", n, seed)
    return players.join(F.broadcast(chosen), "summoner_id", "left_semi").select(*RAW_COLUMNS)


def sample_summoners(spark: SparkSession, base_dir: str) -> DataFrame:
    """All match rows of a seeded random choice of 100 players."""
    return sample_players(_players(spark, base_dir))


def role_box(players: DataFrame) -> DataFrame:
    """Box-plot numbers of score per predicted role."""
    u = usable_rows(players).where(F.col("predicted_role").isNotNull())
    vc = u.groupBy(F.col("predicted_role").alias("role"), "score").agg(F.count(F.lit(1)).alias("w"))
    b = S.box_stats(vc, ["role"], "score")
    return b.select("role", "n", "q1", "median", "q3", F.col("lower_whisker").cast("long"),
                    F.col("upper_whisker").cast("long"), "n_outliers")


def role_score_box(spark: SparkSession, base_dir: str) -> DataFrame:
    """Box-plot numbers of score per predicted role."""
    return role_box(_players(spark, base_dir))


ROLE_SCORE_BOX_SQL = _USABLE_SQL + """
, r AS (SELECT CAST(predicted_role AS INTEGER) AS role, score FROM s WHERE predicted_role IN ('0','1','2','3','4')),
q AS (SELECT role, count(*) AS n, quantile_cont(score, 0.25) AS q1, quantile_cont(score, 0.5) AS median,
             quantile_cont(score, 0.75) AS q3 FROM r GROUP BY role),
w AS (SELECT r.role, min(score) FILTER (WHERE score >= q1 - 1.5 * (q3 - q1)) AS lw,
             max(score) FILTER (WHERE score <= q3 + 1.5 * (q3 - q1)) AS uw FROM r JOIN q USING (role) GROUP BY r.role)
SELECT q.role, q.n::BIGINT AS n, q1, median, q3, lw::BIGINT AS lower_whisker, uw::BIGINT AS upper_whisker,
       (SELECT count(*) FROM r WHERE r.role = q.role AND (r.score < lw OR r.score > uw))::BIGINT AS n_outliers
FROM q JOIN w USING (role)
"""


def report_from_csv(spark: SparkSession, csv_path: str, out_path: str, report: str = "member_match_scores") -> DataFrame:
    """Batch job: raw match CSV (every column a string) in, one ordered tab-separated report out.

    ``report`` is one of ``member_match_scores``, ``member_normalized_scores``
    or ``matchup_largest_gap``.
    """
    from tablecraft.sources.writers import write_delimited

    builders = {"member_match_scores": frequent_member_scores, "member_normalized_scores": normalized_member_scores,
                "matchup_largest_gap": largest_matchup_gap}
    out = builders[report](read_csv_strings(spark, csv_path, RAW_COLUMNS))
    write_delimited(out, out_path, sep="\t", header=False, single_file=True)
    return out


def champion_win_rates(players: DataFrame, min_rows: int = 5, level: float = 0.95) -> DataFrame:
    """Win rate per champion and predicted role over usable rows, with a normal-approximation interval."""
    from tablecraft.functions.distributions import norm_ppf

    u = usable_rows(players).where(F.col("predicted_role").isNotNull())
    g = u.groupBy("champion_name", F.col("predicted_role").alias("role")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("winner") == 1).alias("wins"))
    z = norm_ppf(0.5 + level / 2)
    p = F.col("wins") / F.col("n")
    half = F.lit(z) * F.sqrt(p * (1 - p) / F.col("n"))
    return g.where(F.col("n") >= min_rows).select(
        "champion_name", "role", F.col("n").cast("long"), F.col("wins").cast("long"), p.alias("win_rate"),
        F.greatest(p - half, F.lit(0.0)).alias("lower"), F.least(p + half, F.lit(1.0)).alias("upper"))


def match_champion_win_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Win rate per champion and role with a 95% interval, for pairs with at least five usable rows."""
    return champion_win_rates(_players(spark, base_dir))


MATCH_CHAMPION_WIN_RATES_SQL = _USABLE_SQL.replace("winner, predicted_role, time_created,", "winner, predicted_role, time_created, champion_name,") + """
, g AS (SELECT champion_name, CAST(predicted_role AS INTEGER) AS role, count(*) AS n, count(*) FILTER (WHERE winner = '1') AS wins
        FROM s WHERE predicted_role IN ('0','1','2','3','4') GROUP BY 1, 2 HAVING count(*) >= 5)
SELECT champion_name, role, n::BIGINT AS n, wins::BIGINT AS wins, wins / n AS win_rate,
       greatest(wins / n - 1.959963984540054 * sqrt((wins / n) * (1 - wins / n) / n), 0) AS lower,
       least(wins / n + 1.959963984540054 * sqrt((wins / n) * (1 - wins / n) / n), 1) AS upper FROM g
"""
