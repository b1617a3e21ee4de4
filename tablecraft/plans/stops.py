"""Street-stop records (every field a string as read from CSV) and precinct population.

Flags are 'Y'/'N' strings; precinct numbers may carry spaces and are compared
as whole numbers, so precincts sort 1, 2, ..., 10 rather than as text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.functions import distributions as D
from tablecraft.functions.numbers import round_ratio, whole_number
from tablecraft.operators import stats as S
from tablecraft.operators.common import one_row
from tablecraft.operators.windows import adjacent_sum, daily_spine
from tablecraft.sources.readers import read_csv_strings
from tablecraft.sources.tables import read_table
from tablecraft.sources.writers import write_lines, write_parquet

STOP_COLUMNS = ["year", "pct", "ser_num", "datestop", "crimsusp", "arstmade", "sumissue", "frisked",
                "searched", "contrabn", "sex", "race", "age"]

# Race codes recorded on stops.
RACE_CODES = ["A", "B", "I", "P", "Q", "W", "X", "Z"]

# Default age bands: right-closed edges and their labels.
AGE_EDGES = [0, 17, 24, 34, 49, 64, 120]
AGE_LABELS = ["0-17", "18-24", "25-34", "35-49", "50-64", "65-120"]


def _stops(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "stops")


def precinct_number(c: Column | str) -> Column:
    """Precinct as an int: trimmed digits, else null."""
    return whole_number(c, "int", trim=True)


def yes_share(flag: str, places: int, scale: int = 1) -> Column:
    """Share of 'Y' among non-null values, rounded half up in exact arithmetic."""
    return round_ratio(F.count_if(F.col(flag) == "Y"), F.count(flag), places, scale)


def outcome_rates(stops: DataFrame, min_stops: int = 5000) -> DataFrame:
    """Contraband, arrest and frisk rates per race (as stored) for large groups."""
    g = stops.groupBy("race").agg(
        F.count(F.lit(1)).alias("stops"),
        yes_share("contrabn", 4).alias("contra_ratio"),
        yes_share("arstmade", 4).alias("arrest_ratio"),
        yes_share("frisked", 4).alias("frisk_ratio"))
    return g.where(F.col("stops") > min_stops).orderBy("stops")


def stop_outcome_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Contraband, arrest and frisk rates per race for groups above 5,000 stops."""
    return outcome_rates(_stops(spark, base_dir))


def outcome_rates_job(spark: SparkSession, csv_path: str, out_path: str, min_stops: int = 5000) -> None:
    """Batch job: stops CSV (all strings) in, tab-separated rate lines out."""
    write_lines(outcome_rates(read_csv_strings(spark, csv_path, STOP_COLUMNS), min_stops), out_path, sep="\t")


STOP_OUTCOME_RATES_SQL = """
SELECT race, count(*)::BIGINT AS stops,
  round(CAST(count(*) FILTER (WHERE contrabn = 'Y') AS DECIMAL(20,0)) / count(contrabn), 4)::DECIMAL(10,4) AS contra_ratio,
  round(CAST(count(*) FILTER (WHERE arstmade = 'Y') AS DECIMAL(20,0)) / count(arstmade), 4)::DECIMAL(10,4) AS arrest_ratio,
  round(CAST(count(*) FILTER (WHERE frisked = 'Y') AS DECIMAL(20,0)) / count(frisked), 4)::DECIMAL(10,4) AS frisk_ratio
FROM stops GROUP BY race HAVING count(*) > 5000 ORDER BY stops
"""


def stop_disparity(stops: DataFrame, population: DataFrame) -> DataFrame:
    """Per precinct: stop shares by group beside resident shares, plus outcome rates."""
    s = stops.withColumn("pct", precinct_number("pct")).where(F.col("pct").isNotNull())

    def race_share(code):
        return round_ratio(F.count_if(F.col("race") == code), F.count(F.lit(1)), 2, 100)

    per = s.groupBy("pct").agg(
        F.count(F.lit(1)).alias("stops"),
        round_ratio(F.count_if(F.col("arstmade") == "Y"), F.count(F.lit(1)), 2).alias("arrest_ratio"),
        round_ratio(F.count_if(F.col("frisked") == "Y"), F.count(F.lit(1)), 2).alias("frisk_ratio"),
        round_ratio(F.count_if(F.col("contrabn") == "Y"), F.count(F.lit(1)), 2).alias("contra_ratio"),
        race_share("B").alias("black_prcntstop"), race_share("W").alias("white_prcntstop"),
        race_share("Q").alias("hispanic_prcntstop"), race_share("A").alias("asian_prcntstop"))
    pop = population.select(
        precinct_number("precinct_2020").alias("pct"), F.col("p0020001").alias("total_pop"),
        *[round_ratio(F.col(c), F.col("p0020001"), 2, 100).alias(n) for c, n in
          [("p0020006", "black"), ("p0020005", "white"), ("p0020002", "hispanic"), ("p0020008", "asian")]])
    # Both sides have one row per precinct.
    j = per.join(pop.where(F.col("pct").isNotNull()), "pct")
    return j.select("pct", F.col("stops").cast("long"), F.col("total_pop").cast("long"), "arrest_ratio", "frisk_ratio",
                    "contra_ratio", "black_prcntstop", "black", "white_prcntstop", "white",
                    "hispanic_prcntstop", "hispanic", "asian_prcntstop", "asian").orderBy("pct")


def precinct_stop_disparity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per precinct, group shares of stops beside group shares of residents."""
    return stop_disparity(_stops(spark, base_dir), read_table(spark, base_dir, "precinct_population"))


def precinct_disparity_job(spark: SparkSession, base_dir: str, out_path: str) -> None:
    """Batch job: write the disparity table as tab-separated lines in precinct order."""
    write_lines(precinct_stop_disparity(spark, base_dir), out_path, sep="\t")


PRECINCT_STOP_DISPARITY_SQL = """
WITH s AS (SELECT CASE WHEN regexp_full_match(trim(pct), '[0-9]+') THEN CAST(trim(pct) AS INTEGER) END AS p, * FROM stops),
g AS (SELECT p, count(*) AS stops,
  round(CAST(count(*) FILTER (WHERE arstmade = 'Y') AS DECIMAL(20,0)) / count(*), 2)::DECIMAL(10,2) AS arrest_ratio,
  round(CAST(count(*) FILTER (WHERE frisked = 'Y') AS DECIMAL(20,0)) / count(*), 2)::DECIMAL(10,2) AS frisk_ratio,
  round(CAST(count(*) FILTER (WHERE contrabn = 'Y') AS DECIMAL(20,0)) / count(*), 2)::DECIMAL(10,2) AS contra_ratio,
  round(CAST(100 * count(*) FILTER (WHERE race = 'B') AS DECIMAL(20,0)) / count(*), 2)::DECIMAL(10,2) AS black_prcntstop,
  round(CAST(100 * count(*) FILTER (WHERE race = 'W') AS DECIMAL(20,0)) / count(*), 2)::DECIMAL(10,2) AS white_prcntstop,
  round(CAST(100 * count(*) FILTER (WHERE race = 'Q') AS DECIMAL(20,0)) / count(*), 2)::DECIMAL(10,2) AS hispanic_prcntstop,
  round(CAST(100 * count(*) FILTER (WHERE race = 'A') AS DECIMAL(20,0)) / count(*), 2)::DECIMAL(10,2) AS asian_prcntstop
  FROM s WHERE p IS NOT NULL GROUP BY p),
q AS (SELECT CASE WHEN regexp_full_match(trim(precinct_2020), '[0-9]+') THEN CAST(trim(precinct_2020) AS INTEGER) END AS p,
  p0020001 AS total_pop,
  CASE WHEN p0020001 <> 0 THEN round(CAST(100 * p0020006 AS DECIMAL(20,0)) / p0020001, 2)::DECIMAL(10,2) END AS black,
  CASE WHEN p0020001 <> 0 THEN round(CAST(100 * p0020005 AS DECIMAL(20,0)) / p0020001, 2)::DECIMAL(10,2) END AS white,
  CASE WHEN p0020001 <> 0 THEN round(CAST(100 * p0020002 AS DECIMAL(20,0)) / p0020001, 2)::DECIMAL(10,2) END AS hispanic,
  CASE WHEN p0020001 <> 0 THEN round(CAST(100 * p0020008 AS DECIMAL(20,0)) / p0020001, 2)::DECIMAL(10,2) END AS asian
  FROM precinct_population)
SELECT g.p AS pct, stops::BIGINT AS stops, total_pop::BIGINT AS total_pop, arrest_ratio, frisk_ratio, contra_ratio,
  black_prcntstop, black, white_prcntstop, white, hispanic_prcntstop, hispanic, asian_prcntstop, asian
FROM g JOIN q ON g.p = q.p ORDER BY pct
"""


def _flag(c: str) -> Column:
    return F.when(F.col(c) == "Y", True).when(F.col(c) == "N", False)


def _blank_null(c: str) -> Column:
    t = F.trim(F.col(c))
    return F.when(t != "", t)


def date_reason() -> Column:
    d = F.col("datestop")
    ok = F.coalesce(d.rlike("^[0-9]{8}$"), F.lit(False)) & F.try_to_timestamp(d, F.lit("MMddyyyy")).isNotNull()
    return F.when(~ok, F.lit("datestop is not a valid mmddyyyy date"))


def typed_stops(stops: DataFrame) -> DataFrame:
    """Typed stop rows; rows whose stop date does not parse are left out."""
    ok = stops.where(date_reason().isNull())
    age = whole_number("age", "int", trim=True)
    return ok.select(
        whole_number("ser_num", "bigint", trim=True).alias("ser_num"),
        F.to_date(F.try_to_timestamp("datestop", F.lit("MMddyyyy"))).alias("stop_date"),
        precinct_number("pct").alias("precinct"),
        F.trim("crimsusp").alias("crimsusp"),
        _flag("arstmade").alias("arrested"), _flag("sumissue").alias("summons"), _flag("frisked").alias("frisked"),
        _flag("searched").alias("searched"), _flag("contrabn").alias("contraband"),
        _blank_null("sex").alias("sex"), _blank_null("race").alias("race"),
        F.when((age >= 1) & (age <= 120), age).alias("age"),
    )


def quarantined_stops(stops: DataFrame) -> DataFrame:
    return stops.withColumn("reason", date_reason()).where(F.col("reason").isNotNull())


def stops_typed_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed stop records; rows with an invalid stop date set aside."""
    return typed_stops(_stops(spark, base_dir))


def ingest_stops_csv(spark: SparkSession, csv_path: str, out_path: str, quarantine_path: str) -> None:
    """Batch job: raw stops CSV in; typed table and quarantined rows out."""
    raw = read_csv_strings(spark, csv_path, STOP_COLUMNS)
    write_parquet(quarantined_stops(raw), quarantine_path)
    write_parquet(typed_stops(raw), out_path)


STOPS_TYPED_INGEST_SQL = """
SELECT CAST(trim(ser_num) AS BIGINT) AS ser_num, CAST(strptime(datestop, '%m%d%Y') AS DATE) AS stop_date,
  CASE WHEN regexp_full_match(trim(pct), '[0-9]+') THEN CAST(trim(pct) AS INTEGER) END AS precinct,
  trim(crimsusp) AS crimsusp,
  CASE arstmade WHEN 'Y' THEN true WHEN 'N' THEN false END AS arrested,
  CASE sumissue WHEN 'Y' THEN true WHEN 'N' THEN false END AS summons,
  CASE frisked WHEN 'Y' THEN true WHEN 'N' THEN false END AS frisked,
  CASE searched WHEN 'Y' THEN true WHEN 'N' THEN false END AS searched,
  CASE contrabn WHEN 'Y' THEN true WHEN 'N' THEN false END AS contraband,
  nullif(trim(sex), '') AS sex, nullif(trim(race), '') AS race,
  CASE WHEN regexp_full_match(trim(age), '[0-9]+') AND CAST(trim(age) AS HUGEINT) BETWEEN 1 AND 120 THEN CAST(trim(age) AS INTEGER) END AS age
FROM stops WHERE regexp_full_match(datestop, '[0-9]{8}') AND try_strptime(datestop, '%m%d%Y') IS NOT NULL
"""


def race_sex_crosstab(stops: DataFrame) -> DataFrame:
    """Stops per race (rows) and sex F, M, Z (columns), zero-filled."""
    s = stops.select(F.trim("race").alias("race"), F.trim("sex").alias("sex")).where(
        (F.col("race") != "") & (F.col("sex") != ""))
    wide = s.groupBy("race").pivot("sex", ["F", "M", "Z"]).agg(F.count(F.lit(1)))
    return wide.select("race", *[F.coalesce(F.col(x), F.lit(0)).cast("long").alias(x) for x in ["F", "M", "Z"]])


def stop_race_sex_crosstab(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stops by race and sex, zero-filled."""
    return race_sex_crosstab(_stops(spark, base_dir))


STOP_RACE_SEX_CROSSTAB_SQL = """
WITH s AS (SELECT trim(race) AS race, trim(sex) AS sex FROM stops WHERE trim(race) <> '' AND trim(sex) <> '')
SELECT race, count(*) FILTER (WHERE sex = 'F')::BIGINT AS F, count(*) FILTER (WHERE sex = 'M')::BIGINT AS M,
       count(*) FILTER (WHERE sex = 'Z')::BIGINT AS Z FROM s GROUP BY race
"""


def race_frisk_chi_square(stops: DataFrame) -> DataFrame:
    """Chi-square test of independence of race and frisk (Yates-corrected at 1 dof)."""
    s = stops.select(F.trim("race").alias("race"), "frisked").where(
        F.col("frisked").isin("Y", "N") & (F.col("race") != ""))
    cells = s.groupBy("race", "frisked").agg(F.count(F.lit(1)).alias("o"))
    races = cells.groupBy("race").agg(F.sum("o").alias("rt"))
    cols = cells.groupBy("frisked").agg(F.sum("o").alias("ct"))
    n_races = races.agg(F.count(F.lit(1)).alias("k"), F.sum("rt").alias("n"))
    # Full grid: every race with both frisk values, so empty cells count as 0.
    grid = races.withColumn("frisked", F.explode(F.array(F.lit("Y"), F.lit("N"))))
    g = (grid.join(cells, ["race", "frisked"], "left").fillna(0, ["o"])
         .join(F.broadcast(cols), "frisked", "left").fillna(0, ["ct"]))
    tot = one_row(n_races)
    n, k = tot["n"] or 0, tot["k"] or 0
    dof = (k - 1) * 1
    e = F.col("rt") * F.col("ct") / F.lit(float(n) if n else 1.0)
    diff = F.abs(F.col("o") - e)
    if dof == 1:
        diff = F.greatest(diff - 0.5, F.lit(0.0))
    stat = g.agg(F.sum(F.try_divide(diff * diff, e)).alias("statistic"))
    return D.with_workers(stat).select(
        F.lit(n).cast("long").alias("n"), F.lit(dof).cast("long").alias("dof"), "statistic",
        D.chi2_sf_udf(F.col("statistic"), F.lit(float(dof))).alias("p_value"))


def stop_race_frisk_chi_square(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chi-square test of independence of race and being frisked."""
    return race_frisk_chi_square(_stops(spark, base_dir))


def outcome_mosaic(stops: DataFrame) -> DataFrame:
    """Race shares and frisk shares within race, as a mosaic plot shows them."""
    s = stops.where(F.col("frisked").isin("Y", "N"))
    cells = s.groupBy("race", "frisked").agg(F.count(F.lit(1)).alias("n"))
    races = cells.groupBy("race").agg(F.sum("n").alias("rn"))
    total = one_row(races.agg(F.sum("rn").alias("t")))["t"]
    return cells.join(races, "race").select(
        "race", "frisked", "n", (F.col("rn") / F.lit(float(total or 1))).alias("race_share"),
        (F.col("n") / F.col("rn")).alias("share_within_race"))


def stop_outcome_mosaic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Race shares and frisk shares within race."""
    return outcome_mosaic(_stops(spark, base_dir))


STOP_OUTCOME_MOSAIC_SQL = """
WITH s AS (SELECT race, frisked FROM stops WHERE frisked IN ('Y', 'N')),
c AS (SELECT race, frisked, count(*) AS n FROM s GROUP BY 1, 2),
r AS (SELECT race, sum(n) AS rn FROM c GROUP BY 1)
SELECT race, frisked, n::BIGINT AS n, rn / (SELECT count(*) FROM s) AS race_share, n / rn AS share_within_race
FROM c JOIN r USING (race)
"""


def age_bands(stops: DataFrame, edges: list[int] | None = None, labels: list[str] | None = None) -> DataFrame:
    """Stops per right-closed age band; unusable ages fall into a null band."""
    edges = edges or AGE_EDGES
    labels = labels or AGE_LABELS
    age = whole_number("age", "bigint", trim=True)
    band = F.lit(None).cast("string")
    for lo, hi, lab in reversed(list(zip(edges[:-1], edges[1:], labels))):
        band = F.when((age > lo) & (age <= hi), F.lit(lab)).otherwise(band)
    return stops.groupBy(band.alias("age_band")).agg(F.count(F.lit(1)).alias("stops"))


def stop_age_bins(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stops per right-closed age band, with a null band for unusable ages."""
    return age_bands(_stops(spark, base_dir))


STOP_AGE_BINS_SQL = """
WITH a AS (SELECT CASE WHEN regexp_full_match(trim(age), '[0-9]+') THEN CAST(trim(age) AS HUGEINT) END AS x FROM stops)
SELECT CASE WHEN x > 0 AND x <= 17 THEN '0-17' WHEN x > 17 AND x <= 24 THEN '18-24' WHEN x > 24 AND x <= 34 THEN '25-34'
            WHEN x > 34 AND x <= 49 THEN '35-49' WHEN x > 49 AND x <= 64 THEN '50-64' WHEN x > 64 AND x <= 120 THEN '65-120'
       END AS age_band, count(*)::BIGINT AS stops FROM a GROUP BY 1
"""


def age_quantile_bins(stops: DataFrame) -> DataFrame:
    """Four bins cut at interpolated age quartiles, with edges and counts."""
    age = whole_number("age", "bigint", trim=True)
    a = stops.select(age.alias("age")).where((F.col("age") >= 1) & (F.col("age") <= 120))
    vc = a.groupBy("age").agg(F.count(F.lit(1)).alias("w"))
    q = one_row(vc.agg(F.percentile(F.col("age").cast("double"), F.array(*[F.lit(p) for p in [0.0, 0.25, 0.5, 0.75, 1.0]]), F.col("w")).alias("q")))["q"]
    spark = stops.sparkSession
    if q is None:
        return spark.createDataFrame([], "bin int, lower double, upper double, stops bigint")
    v = F.col("age").cast("double")
    b = (F.when(v <= q[1], 1).when(v <= q[2], 2).when(v <= q[3], 3).otherwise(4))
    counts = vc.groupBy(b.alias("bin")).agg(F.sum("w").alias("stops"))
    edges = spark.createDataFrame([(i + 1, float(q[i]), float(q[i + 1])) for i in range(4)], "bin int, lower double, upper double")
    return edges.join(counts, "bin", "left").select("bin", "lower", "upper", F.coalesce("stops", F.lit(0)).cast("long").alias("stops"))


def stop_age_quantile_bins(spark: SparkSession, base_dir: str) -> DataFrame:
    """Four equal-frequency age bins at interpolated quartiles."""
    return age_quantile_bins(_stops(spark, base_dir))


STOP_AGE_QUANTILE_BINS_SQL = """
WITH a AS (SELECT CAST(trim(age) AS DOUBLE) AS x FROM stops
           WHERE regexp_full_match(trim(age), '[0-9]+') AND CAST(trim(age) AS HUGEINT) BETWEEN 1 AND 120),
e AS (SELECT quantile_cont(x, [0.0, 0.25, 0.5, 0.75, 1.0]) AS q FROM a),
b AS (SELECT unnest([1, 2, 3, 4]) AS bin)
SELECT bin::INTEGER AS bin, q[bin] AS lower, q[bin + 1] AS upper,
  (SELECT count(*) FROM a WHERE (bin = 1 AND x <= q[2]) OR (bin > 1 AND x > q[bin] AND x <= q[bin + 1]))::BIGINT AS stops
FROM b, e
"""


def mode_per_column(df: DataFrame, columns: list[str]) -> DataFrame:
    """Most frequent non-null value of each column and its count; ties go to the smallest."""
    cells = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v"))
                                          for c in columns])).alias("c")).select("c.*").where(F.col("v").isNotNull())
    counts = cells.groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("column_name").agg(F.min(F.struct((-F.col("n")).alias("neg"), F.col("v"))).alias("b"))
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(best, "column_name", "left").select(
        "column_name", F.col("b.v").alias("mode_value"), F.coalesce(-F.col("b.neg"), F.lit(0)).cast("long").alias("mode_count"))


def stop_mode_per_column(spark: SparkSession, base_dir: str) -> DataFrame:
    """Most common value of every stop column and its count."""
    return mode_per_column(_stops(spark, base_dir), [c for c in STOP_COLUMNS if c != "ser_num"])


STOP_MODE_PER_COLUMN_SQL = "\nUNION ALL\n".join(
    f"(SELECT '{c}' AS column_name, (SELECT {c} FROM stops WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} COLLATE C LIMIT 1) AS mode_value, "
    f"coalesce((SELECT count(*) FROM stops WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC LIMIT 1), 0)::BIGINT AS mode_count)"
    for c in STOP_COLUMNS if c != "ser_num")


def race_one_hot(stops: DataFrame) -> DataFrame:
    """One 0/1 column per race code; null or other races give all zeros."""
    r = F.trim("race")
    return stops.select("ser_num", *[F.coalesce((r == code).cast("int"), F.lit(0)).alias(f"race_{code}") for code in RACE_CODES])


def stop_race_one_hot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stop rows with one 0/1 column per race code."""
    return race_one_hot(_stops(spark, base_dir))


STOP_RACE_ONE_HOT_SQL = "SELECT ser_num, " + ", ".join(
    f"CASE WHEN trim(race) = '{c}' THEN 1 ELSE 0 END AS race_{c}" for c in RACE_CODES) + " FROM stops"


def outcomes_by_crime(stops: DataFrame, min_stops: int = 10) -> DataFrame:
    """Arrest, frisk and search rates per suspected crime (trimmed, upper-cased) with enough stops."""
    s = stops.withColumn("crime", F.upper(F.trim("crimsusp"))).where(F.col("crime") != "")
    g = s.groupBy("crime").agg(
        F.count(F.lit(1)).alias("stops"),
        yes_share("arstmade", 4).alias("arrest_ratio"),
        yes_share("frisked", 4).alias("frisk_ratio"),
        yes_share("searched", 4).alias("search_ratio"))
    return g.where(F.col("stops") >= min_stops).orderBy(F.desc("stops"), "crime")


def stop_outcome_by_crime(spark: SparkSession, base_dir: str) -> DataFrame:
    """Arrest, frisk and search rates per suspected crime with at least ten stops."""
    return outcomes_by_crime(_stops(spark, base_dir))


STOP_OUTCOME_BY_CRIME_SQL = """
SELECT upper(trim(crimsusp)) AS crime, count(*)::BIGINT AS stops,
  round(CAST(count(*) FILTER (WHERE arstmade = 'Y') AS DECIMAL(20,0)) / count(arstmade), 4)::DECIMAL(10,4) AS arrest_ratio,
  round(CAST(count(*) FILTER (WHERE frisked = 'Y') AS DECIMAL(20,0)) / count(frisked), 4)::DECIMAL(10,4) AS frisk_ratio,
  round(CAST(count(*) FILTER (WHERE searched = 'Y') AS DECIMAL(20,0)) / count(searched), 4)::DECIMAL(10,4) AS search_ratio
FROM stops WHERE upper(trim(crimsusp)) <> '' GROUP BY 1 HAVING count(*) >= 10 ORDER BY stops DESC, crime
"""


def precinct_month_trend(stops: DataFrame, min_months: int = 3) -> DataFrame:
    """Per precinct: monthly stops and arrest rate, and their least-squares trends over the month number.

    Only rows with a valid stop date and a precinct count; months without
    stops are absent.
    """
    t = typed_stops(stops).where(F.col("precinct").isNotNull())
    m = t.groupBy("precinct", F.month("stop_date").alias("m")).agg(
        F.count(F.lit(1)).alias("stops"), F.avg(F.col("arrested").cast("double")).alias("arrest_rate"))
    fit_n = S.simple_regression(S.regression_sums(m, ["precinct"], F.col("m"), F.col("stops")), ["precinct"])
    fit_a = S.simple_regression(S.regression_sums(m.where(F.col("arrest_rate").isNotNull()), ["precinct"],
                                                  F.col("m"), F.col("arrest_rate")), ["precinct"])
    tot = m.groupBy("precinct").agg(F.sum("stops").cast("long").alias("total_stops"))
    return (fit_n.where(F.col("n") >= min_months)
            .select(F.col("precinct").alias("pct"), F.col("n").cast("long").alias("n_months"), F.col("slope").alias("stops_slope"),
                    "precinct")
            .join(tot, "precinct")
            .join(fit_a.select("precinct", F.col("slope").alias("arrest_rate_slope")), "precinct", "left")
            .select("pct", "n_months", "total_stops", "stops_slope", "arrest_rate_slope"))


def stop_precinct_month_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per precinct, monthly stop counts and arrest rates with their linear trends."""
    return precinct_month_trend(_stops(spark, base_dir))


STOP_PRECINCT_MONTH_TREND_SQL = """
WITH t AS (SELECT CAST(trim(pct) AS INTEGER) AS p, month(strptime(datestop, '%m%d%Y')) AS m,
                  CASE arstmade WHEN 'Y' THEN 1.0 WHEN 'N' THEN 0.0 END AS a
           FROM stops WHERE regexp_full_match(datestop, '[0-9]{8}') AND try_strptime(datestop, '%m%d%Y') IS NOT NULL
             AND regexp_full_match(trim(pct), '[0-9]+')),
m AS (SELECT p, m, count(*) AS stops, avg(a) AS ar FROM t GROUP BY 1, 2)
SELECT p AS pct, count(*)::BIGINT AS n_months, sum(stops)::BIGINT AS total_stops, regr_slope(stops, m) AS stops_slope,
       regr_slope(ar, m) AS arrest_rate_slope FROM m GROUP BY p HAVING count(*) >= 3
"""


def frisk_logit(stops: DataFrame) -> DataFrame:
    """Logistic regression of being frisked on race, sex and age band (MLlib GLM, binomial, logit).

    Rows need frisked 'Y' or 'N', a non-empty trimmed race and sex, and an
    age band.  Each factor is coded as 0/1 columns against its first level in
    sorted order (the baseline).  The fit is Spark's distributed iteratively
    reweighted least squares; only the level lists (a few values per factor)
    and the coefficient table reach the driver.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import GeneralizedLinearRegression

    age = whole_number("age", "bigint", trim=True)
    band = F.lit(None).cast("string")
    for lo, hi, lab in reversed(list(zip(AGE_EDGES[:-1], AGE_EDGES[1:], AGE_LABELS))):
        band = F.when((age > lo) & (age <= hi), F.lit(lab)).otherwise(band)
    d = stops.select((F.col("frisked") == "Y").cast("double").alias("y"), F.trim("race").alias("race"),
                     F.trim("sex").alias("sex"), band.alias("age_band")) \
        .where(F.col("race") != "").where(F.col("sex") != "").where(F.col("age_band").isNotNull()) \
        .where(stops["frisked"].isin("Y", "N"))
    factors = ["race", "sex", "age_band"]
    levels = {f: [r[0] for r in d.select(f).distinct().orderBy(f).collect()] for f in factors}
    terms = [(f, lv) for f in factors for lv in levels[f][1:]]
    x = d.select("y", *[(F.col(f) == lv).cast("double").alias(f"{f}={lv}") for f, lv in terms])
    names = [f"{f}={lv}" for f, lv in terms]
    spark = stops.sparkSession
    schema = "term string, estimate double, std_error double, z_value double, p_value double, odds_ratio double"
    if not names:
        return spark.createDataFrame([], schema)
    data = VectorAssembler(inputCols=names, outputCol="features").transform(x)
    model = GeneralizedLinearRegression(family="binomial", link="logit", labelCol="y", maxIter=50, tol=1e-10).fit(data)
    s = model.summary
    import math
    coefs = list(model.coefficients) + [model.intercept]
    rows = [(t, float(b), float(se), float(z), float(p), math.exp(b))
            for t, b, se, z, p in zip(names + ["intercept"], coefs, s.coefficientStandardErrors, s.tValues, s.pValues)]
    return spark.createDataFrame(rows, schema)


def stop_frisk_logit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logistic regression of being frisked on race, sex and age band, with odds ratios."""
    return frisk_logit(_stops(spark, base_dir))


def two_day_counts(stops: DataFrame) -> DataFrame:
    """Stops per precinct and calendar day without gaps, and their sum with those of the day before."""
    valid = stops.where(F.col("datestop").rlike("^[0-9]{8}$")).select(
        precinct_number("pct").alias("precinct"), F.to_date(F.try_to_timestamp("datestop", F.lit("MMddyyyy"))).alias("stop_date"))
    counts = valid.na.drop().groupBy("precinct", "stop_date").agg(F.count("*").alias("stops"))
    series = daily_spine(counts, "precinct", "stop_date", "stops")
    return adjacent_sum(series, "precinct", "stop_date", "stops", "two_day_stops")


def stop_two_day_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily stops per precinct, each day also summed with the day before."""
    return two_day_counts(_stops(spark, base_dir))


STOP_TWO_DAY_COUNTS_SQL = """
WITH t AS (SELECT CAST(trim(pct) AS INTEGER) AS precinct, CAST(try_strptime(datestop, '%m%d%Y') AS DATE) AS stop_date
           FROM stops WHERE regexp_full_match(trim(pct), '[0-9]+') AND regexp_full_match(datestop, '[0-9]{8}')),
c AS (SELECT precinct, stop_date, count(*) AS n FROM t WHERE stop_date IS NOT NULL GROUP BY 1, 2),
d AS (SELECT precinct, CAST(unnest(generate_series(min(stop_date), max(stop_date), INTERVAL 1 DAY)) AS DATE) AS stop_date
      FROM c GROUP BY precinct)
SELECT d.precinct, d.stop_date, coalesce(a.n, 0)::BIGINT AS stops, (coalesce(a.n, 0) + coalesce(b.n, 0))::BIGINT AS two_day_stops
FROM d LEFT JOIN c a ON a.precinct = d.precinct AND a.stop_date = d.stop_date
LEFT JOIN c b ON b.precinct = d.precinct AND b.stop_date = d.stop_date - INTERVAL 1 DAY
"""
