"""School-district finance panels and county education and labour sheets.

District rows are (state, district, fiscal year) with ten finance measures;
exact repeats of a row count once.  The county sheets are wide (one column per
measure and period) and are unpivoted to long tables here.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecraft.functions.numbers import comma_count, round_ratio
from tablecraft.operators import multivariate as MV
from tablecraft.operators import stats as S
from tablecraft.operators.tables import join_left, pivot_checked, pivot_conflicts
from tablecraft.sources.tables import EDUCATION_LEVELS, LABOUR_YEARS, read_table
from tablecraft.sources.writers import save_table, write_lines, write_parquet

MEASURES = ["enroll", "totalrev", "tfedrev", "tstrev", "tlocrev", "totalexp", "tcurinst", "tcurssvc",
            "tcuronon", "tcapout"]

# Education periods: column suffix and the year it stands for.
EDUCATION_PERIOD_YEARS = [("1990", 1990), ("2000", 2000), ("2015_19", 2015)]

# District fiscal years matched to education periods (1992 stands in for 1990).
SPENDING_YEAR_FOR_PERIOD = {1992: 1990, 2000: 2000, 2015: 2015}


def _districts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "school_districts")


def state_panel(districts: DataFrame) -> DataFrame:
    """Per (state, year): distinct district rows and the sum of each measure."""
    d = districts.distinct()
    return d.groupBy("state", F.col("yrdata").alias("year")).agg(
        F.count(F.lit(1)).alias("n_districts"), *[F.sum(m).alias(m) for m in MEASURES])


def state_finance_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """School finance measures summed per state and year."""
    return state_panel(_districts(spark, base_dir))


def save_state_panel(spark: SparkSession, base_dir: str, table_name: str = "state_finance",
                     path: str | None = None) -> DataFrame:
    """Batch job: write the state-year table as a named table, replacing any earlier one."""
    save_table(state_finance_by_year(spark, base_dir), table_name, mode="overwrite", path=path)
    return spark.table(table_name)


STATE_FINANCE_BY_YEAR_SQL = """
SELECT state, yrdata AS year, count(*)::BIGINT AS n_districts, """ + ", ".join(
    f"sum({m})::BIGINT AS {m}" for m in MEASURES) + """
FROM (SELECT DISTINCT * FROM school_districts) GROUP BY state, yrdata
"""


# --------------------------------------------------------------------------
# Wide county sheets to long tables
# --------------------------------------------------------------------------

def education_long(education: DataFrame) -> DataFrame:
    """One row per area and period with the four attainment shares (nulls kept)."""
    rows = F.array(*[
        F.struct(F.lit(year).cast("int").alias("year"),
                 *[F.col(f"pct_{lvl}_{suffix}").alias(lvl) for lvl in EDUCATION_LEVELS])
        for suffix, year in EDUCATION_PERIOD_YEARS])
    return education.select("fips", "state", "area_name", F.inline(rows))


def county_education_long(spark: SparkSession, base_dir: str) -> DataFrame:
    """County education sheet unpivoted to one row per area and period."""
    return education_long(read_table(spark, base_dir, "county_education"))


COUNTY_EDUCATION_LONG_SQL = "\nUNION ALL\n".join(
    f"SELECT fips, state, area_name, {year}::INTEGER AS year, " + ", ".join(
        f"pct_{lvl}_{suffix} AS {lvl}" for lvl in EDUCATION_LEVELS) + " FROM county_education"
    for suffix, year in EDUCATION_PERIOD_YEARS)


def labour_long(labour: DataFrame) -> DataFrame:
    """One row per area and year 2000-2019 with counts parsed from "12,345" strings."""
    rows = F.array(*[
        F.struct(F.lit(y).cast("int").alias("year"),
                 comma_count(F.col(f"civilian_labor_force_{y}")).alias("labor_force"),
                 comma_count(F.col(f"employed_{y}")).alias("employed"),
                 comma_count(F.col(f"unemployed_{y}")).alias("unemployed"),
                 F.col(f"unemployment_rate_{y}").alias("unemployment_rate"))
        for y in LABOUR_YEARS])
    return labour.select("fips", "state", "area_name", F.inline(rows))


def county_labour_long(spark: SparkSession, base_dir: str) -> DataFrame:
    """County labour sheet unpivoted to one row per area and year, counts parsed."""
    return labour_long(read_table(spark, base_dir, "county_labour"))


def _duck_count(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '[0-9,]+') AND regexp_matches({c}, '[0-9]') "
            f"THEN CAST(replace({c}, ',', '') AS BIGINT) END")


COUNTY_LABOUR_LONG_SQL = "\nUNION ALL\n".join(
    f"SELECT fips, state, area_name, {y}::INTEGER AS year, {_duck_count(f'civilian_labor_force_{y}')} AS labor_force, "
    f"{_duck_count(f'employed_{y}')} AS employed, {_duck_count(f'unemployed_{y}')} AS unemployed, "
    f"unemployment_rate_{y} AS unemployment_rate FROM county_labour" for y in LABOUR_YEARS)


def state_names(sheet: DataFrame) -> DataFrame:
    """State code to full name, from each state's summary row (fips a non-zero multiple of 1000)."""
    return (sheet.where((F.col("fips") % 1000 == 0) & (F.col("fips") != 0))
            .groupBy("state").agg(F.min("area_name").alias("state_name")))


# --------------------------------------------------------------------------
# Spending beside attainment and employment
# --------------------------------------------------------------------------

def spending_attainment(districts: DataFrame, education: DataFrame) -> DataFrame:
    """Instruction spending share per state beside unweighted mean attainment levels."""
    panel = state_panel(districts)
    year_map = F.create_map(*[x for k, v in SPENDING_YEAR_FOR_PERIOD.items() for x in (F.lit(k), F.lit(v))])
    spend = panel.where(F.col("year").isin(*SPENDING_YEAR_FOR_PERIOD.keys())).select(
        "state", F.element_at(year_map, F.col("year")).alias("year"),
        F.col("tcurinst").alias("instruction_expenditure"),
        F.try_divide(F.col("tcurinst").cast("double"), F.col("totalexp").cast("double")).alias("instruction_ratio"))
    pct_cols = [f"pct_{lvl}_{suffix}" for suffix, _ in EDUCATION_PERIOD_YEARS for lvl in EDUCATION_LEVELS]
    edu = education.where(F.col("state") != "US")
    complete = edu.na.drop(subset=pct_cols)
    means = education_long(complete).groupBy("state", "year").agg(*[F.avg(l).alias(l) for l in EDUCATION_LEVELS])
    names = state_names(edu)
    # One row per state and period on the education side: a bounded dimension.
    edu_named = means.join(names, "state").select(F.col("state_name").alias("state"), "year", *EDUCATION_LEVELS)
    return (spend.join(edu_named, ["state", "year"])
            .select("state", F.col("year").cast("int"), F.col("instruction_expenditure").cast("long"),
                    "instruction_ratio", *EDUCATION_LEVELS)
            .orderBy("state", "year"))


def spending_vs_attainment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Instruction spending share per state beside mean adult education levels."""
    return spending_attainment(_districts(spark, base_dir), read_table(spark, base_dir, "county_education"))


def spending_attainment_job(spark: SparkSession, base_dir: str, out_path: str) -> None:
    """Batch job: write the table as comma-separated lines in state, year order."""
    write_lines(spending_vs_attainment(spark, base_dir), out_path, sep=",")


_EDU_COLS = [f"pct_{lvl}_{suffix}" for suffix, _ in EDUCATION_PERIOD_YEARS for lvl in EDUCATION_LEVELS]

SPENDING_VS_ATTAINMENT_SQL = """
WITH p AS (SELECT state, yrdata, sum(tcurinst) AS ti, sum(totalexp) AS te FROM (SELECT DISTINCT * FROM school_districts)
           WHERE yrdata IN (1992, 2000, 2015) GROUP BY state, yrdata),
s AS (SELECT state, CASE WHEN yrdata = 1992 THEN 1990 ELSE yrdata END AS year, ti, ti / te AS ratio FROM p),
e AS (SELECT * FROM county_education WHERE state <> 'US' AND """ + " AND ".join(f"{c} IS NOT NULL" for c in _EDU_COLS) + """),
l AS (""" + "\nUNION ALL ".join(
    f"SELECT state, {year} AS year, " + ", ".join(f"pct_{lvl}_{suffix} AS {lvl}" for lvl in EDUCATION_LEVELS) + " FROM e"
    for suffix, year in EDUCATION_PERIOD_YEARS) + """),
m AS (SELECT state, year, """ + ", ".join(f"avg({lvl}) AS {lvl}" for lvl in EDUCATION_LEVELS) + """ FROM l GROUP BY 1, 2),
n AS (SELECT state, min(area_name) AS name FROM county_education WHERE state <> 'US' AND fips % 1000 = 0 AND fips <> 0 GROUP BY 1)
SELECT s.state, s.year::INTEGER AS year, s.ti::BIGINT AS instruction_expenditure, s.ratio AS instruction_ratio, """ + ", ".join(
    f"m.{lvl}" for lvl in EDUCATION_LEVELS) + """
FROM s JOIN n ON s.state = n.name JOIN m ON m.state = n.state AND m.year = s.year ORDER BY s.state, s.year
"""


def spending_employment(districts: DataFrame, labour: DataFrame, lo: int = 2000, hi: int = 2016) -> DataFrame:
    """Instruction and support shares beside pooled employment ratios per state and year."""
    panel = state_panel(districts).where(F.col("year").between(lo, hi))
    spend = panel.select(
        "state", "year",
        F.try_divide(F.col("tcurinst").cast("double"), F.col("totalexp").cast("double")).alias("instruction_ratio"),
        F.try_divide(F.col("tcurssvc").cast("double"), F.col("totalexp").cast("double")).alias("support_ratio"))
    lab = labour.where(F.col("state") != "US")
    year_cols = [f"{c}_{y}" for y in LABOUR_YEARS for c in ("civilian_labor_force", "employed", "unemployed", "unemployment_rate")]
    complete = lab.na.drop(subset=year_cols)
    long = labour_long(complete)
    pooled = long.groupBy("state", "year").agg(
        round_ratio(F.sum("employed"), F.sum("labor_force"), 4, dtype="double").alias("employment_ratio"),
        round_ratio(F.sum("unemployed"), F.sum("labor_force"), 4, dtype="double").alias("unemployment_ratio"))
    named = pooled.join(state_names(lab), "state").select(
        F.col("state_name").alias("state"), "year", "employment_ratio", "unemployment_ratio")
    return (spend.join(named, ["state", "year"])
            .select("state", F.col("year").cast("int"), "instruction_ratio", "support_ratio",
                    "employment_ratio", "unemployment_ratio")
            .orderBy("state", "year"))


def spending_vs_employment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Instruction and support spending shares beside pooled employment ratios."""
    return spending_employment(_districts(spark, base_dir), read_table(spark, base_dir, "county_labour"))


def spending_employment_job(spark: SparkSession, base_dir: str, out_path: str) -> None:
    """Batch job: write the table as comma-separated lines in state, year order."""
    write_lines(spending_vs_employment(spark, base_dir), out_path, sep=",")


_LAB_COLS = [f"{c}_{y}" for y in LABOUR_YEARS for c in ("civilian_labor_force", "employed", "unemployed", "unemployment_rate")]

SPENDING_VS_EMPLOYMENT_SQL = """
WITH p AS (SELECT state, yrdata AS year, sum(tcurinst) / sum(totalexp) AS instruction_ratio,
                  sum(tcurssvc) / sum(totalexp) AS support_ratio
           FROM (SELECT DISTINCT * FROM school_districts) WHERE yrdata BETWEEN 2000 AND 2016 GROUP BY 1, 2),
c AS (SELECT * FROM county_labour WHERE state <> 'US' AND """ + " AND ".join(f"{c} IS NOT NULL" for c in _LAB_COLS) + """),
l AS (""" + "\nUNION ALL ".join(
    f"SELECT state, {y} AS year, {_duck_count(f'civilian_labor_force_{y}')} AS lf, {_duck_count(f'employed_{y}')} AS em, "
    f"{_duck_count(f'unemployed_{y}')} AS un FROM c" for y in LABOUR_YEARS) + """),
r AS (SELECT state, year, round(CAST(sum(em) AS DECIMAL(20,0)) / sum(lf), 4)::DOUBLE AS employment_ratio,
             round(CAST(sum(un) AS DECIMAL(20,0)) / sum(lf), 4)::DOUBLE AS unemployment_ratio FROM l GROUP BY 1, 2),
n AS (SELECT state, min(area_name) AS name FROM county_labour WHERE state <> 'US' AND fips % 1000 = 0 AND fips <> 0 GROUP BY 1)
SELECT p.state, p.year::INTEGER AS year, p.instruction_ratio, p.support_ratio, r.employment_ratio, r.unemployment_ratio
FROM p JOIN n ON p.state = n.name JOIN r ON r.state = n.state AND r.year = p.year ORDER BY 1, 2
"""


def spending_trend(districts: DataFrame) -> DataFrame:
    """Per state, least-squares trend of spending per pupil over the years."""
    d = districts.distinct().where(F.col("totalexp").isNotNull() & F.col("enroll").isNotNull())
    per = d.groupBy("state", "yrdata").agg(F.sum("totalexp").alias("te"), F.sum("enroll").alias("en")).where(F.col("en") != 0)
    pts = per.select("state", F.col("yrdata").alias("x"), (F.col("te") / F.col("en")).alias("y"))
    sums = S.regression_sums(pts, ["state"], F.col("x"), F.col("y"))
    fit = S.simple_regression(sums, ["state"]).where(F.col("n") >= 2)
    r2 = F.when(F.col("ssy") > 0, F.col("ssxy") * F.col("ssxy") / (F.col("ssx") * F.col("ssy")))
    return fit.select("state", F.col("n").cast("long").alias("n_years"), "slope", "intercept", r2.alias("r_squared"))


def district_spending_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per state, the linear trend of spending per pupil over the years."""
    return spending_trend(_districts(spark, base_dir))


DISTRICT_SPENDING_TREND_SQL = """
WITH d AS (SELECT DISTINCT * FROM school_districts WHERE totalexp IS NOT NULL AND enroll IS NOT NULL),
p AS (SELECT state, yrdata AS x, sum(totalexp) / sum(enroll) AS y FROM d GROUP BY 1, 2 HAVING sum(enroll) <> 0)
SELECT state, count(*)::BIGINT AS n_years, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
       regr_r2(y, x) AS r_squared FROM p GROUP BY state HAVING count(*) >= 2
"""


# --------------------------------------------------------------------------
# Principal components, factors and clusters of the finance measures
# --------------------------------------------------------------------------

def complete_rows(districts: DataFrame) -> DataFrame:
    return districts.distinct().na.drop(subset=MEASURES)


def measure_pca(districts: DataFrame):
    """(rows, means, deviations, eigenvalues, loadings) of the standardized measures."""
    rows = complete_rows(districts)
    n, means, cp = MV.moment_matrix(rows, MEASURES)
    cov, sd = MV.standardized_covariance(n, cp)
    vals, vecs = MV.principal_components(cov)
    return rows, means, sd, vals, vecs


def pca_table(districts: DataFrame) -> DataFrame:
    _, _, _, vals, vecs = measure_pca(districts)
    total = float(vals.sum()) if vals.sum() != 0 else 1.0
    data = [(k + 1, MEASURES[i], float(vecs[i, k]), float(vals[k]), float(vals[k] / total))
            for k in range(len(MEASURES)) for i in range(len(MEASURES))]
    return districts.sparkSession.createDataFrame(
        data, "component int, variable string, loading double, explained_variance double, explained_ratio double")


def district_measure_pca(spark: SparkSession, base_dir: str) -> DataFrame:
    """Principal components of the standardized district finance measures."""
    return pca_table(_districts(spark, base_dir))


def pca_scores(districts: DataFrame, k: int = 2) -> DataFrame:
    """Every complete district-year row projected on the first ``k`` components."""
    rows, means, sd, _, vecs = measure_pca(districts)
    z = MV.standardized_columns(MEASURES, means, sd)
    pcs = MV.projection(z, vecs, k)
    return rows.select("state", "name", "yrdata", *[c.alias(f"pc{i + 1}") for i, c in enumerate(pcs)])


def district_pca_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """District-year rows projected on the first two principal components."""
    return pca_scores(_districts(spark, base_dir))


def factor_analysis(districts: DataFrame, k: int = 3, rotation: str = "promax") -> DataFrame:
    """Minimum-residual factor analysis of the measures' correlation matrix.

    One row per (variable, factor): loading after rotation, the variable's
    communality, the factor's variance (sum of squared loadings) and its share
    of the total variance.
    """
    rows = complete_rows(districts)
    _, _, cp = MV.moment_matrix(rows, MEASURES)
    r = MV.correlation(cp)
    load = MV.minres_factors(r, k)
    comm = (load ** 2).sum(axis=1)  # before the rotation, which may leave factors correlated
    if rotation == "varimax":
        load = MV.varimax(load)
    elif rotation == "promax":
        load = MV.promax(load)
    load = MV.sign_columns(load)
    var = (load ** 2).sum(axis=0)
    p = len(MEASURES)
    data = [(MEASURES[i], j + 1, float(load[i, j]), float(comm[i]), float(var[j]), float(var[j] / p), rotation)
            for i in range(p) for j in range(k)]
    return districts.sparkSession.createDataFrame(
        data, "variable string, factor int, loading double, communality double, factor_variance double, "
              "variance_share double, rotation string")


def district_factor_analysis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minimum-residual factor analysis of the finance measures, promax-rotated."""
    return factor_analysis(_districts(spark, base_dir))


def state_profiles(districts: DataFrame) -> DataFrame:
    """Mean of every measure per state over distinct rows; states with any null mean dropped."""
    d = districts.distinct()
    return d.groupBy("state").agg(*[F.avg(m).alias(m) for m in MEASURES]).na.drop(subset=MEASURES)


def cluster_tree(districts: DataFrame) -> DataFrame:
    """Complete-linkage merge tree of states by their (unscaled) mean finance profile.

    Profiles are aggregated by Spark to one row per state; the merges run on
    that per-state summary, whose size is the number of states.
    """
    prof = state_profiles(districts).orderBy("state").collect()
    spark = districts.sparkSession
    schema = "step int, members array<string>, distance double, size int"
    if len(prof) < 2:
        return spark.createDataFrame([], schema)
    names = [r["state"] for r in prof]
    x = np.array([[float(r[m]) for m in MEASURES] for r in prof])
    steps = MV.merge_tree(names, MV.euclidean_matrix(x), "complete")
    return spark.createDataFrame([(s, m, float(d), int(n)) for s, m, d, n in steps], schema)


def state_cluster_tree(spark: SparkSession, base_dir: str) -> DataFrame:
    """Complete-linkage merge tree of states by mean finance profile."""
    return cluster_tree(_districts(spark, base_dir))


def column_clusters(districts: DataFrame) -> DataFrame:
    """Average-linkage merge tree of the measures by their correlation profiles.

    Each measure is described by its row of the correlation matrix; the
    distance between two measures is the Euclidean distance between rows.
    """
    rows = complete_rows(districts)
    _, _, cp = MV.moment_matrix(rows, MEASURES)
    r = MV.correlation(cp)
    steps = MV.merge_tree(list(MEASURES), MV.euclidean_matrix(r), "average")
    return districts.sparkSession.createDataFrame(
        [(s, m, float(d), int(n)) for s, m, d, n in steps], "step int, members array<string>, distance double, size int")


def measure_column_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average-linkage merge tree of the finance measures by correlation profile."""
    return column_clusters(_districts(spark, base_dir))


def revenue_mix(districts: DataFrame) -> DataFrame:
    """Per state and year: federal, state and local shares of total district revenue.

    Over distinct rows with all four revenue measures present; shares are
    ratios of sums (pooled over districts), null when total revenue is 0.
    """
    cols = ["totalrev", "tfedrev", "tstrev", "tlocrev"]
    d = districts.distinct().na.drop(subset=cols)
    g = d.groupBy("state", F.col("yrdata").alias("year")).agg(*[F.sum(c).alias(c) for c in cols])
    share = lambda c: F.try_divide(F.col(c).cast("double"), F.col("totalrev").cast("double"))
    return g.select("state", F.col("year").cast("int"), F.col("totalrev").cast("long").alias("total_revenue"),
                    share("tfedrev").alias("federal_share"), share("tstrev").alias("state_share"),
                    share("tlocrev").alias("local_share"))


def district_revenue_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Federal, state and local shares of school revenue per state and year."""
    return revenue_mix(_districts(spark, base_dir))


DISTRICT_REVENUE_MIX_SQL = """
WITH d AS (SELECT DISTINCT * FROM school_districts WHERE totalrev IS NOT NULL AND tfedrev IS NOT NULL
           AND tstrev IS NOT NULL AND tlocrev IS NOT NULL)
SELECT state, yrdata AS year, sum(totalrev)::BIGINT AS total_revenue,
       CASE WHEN sum(totalrev) <> 0 THEN sum(tfedrev) / sum(totalrev) END AS federal_share,
       CASE WHEN sum(totalrev) <> 0 THEN sum(tstrev) / sum(totalrev) END AS state_share,
       CASE WHEN sum(totalrev) <> 0 THEN sum(tlocrev) / sum(totalrev) END AS local_share
FROM d GROUP BY state, yrdata
"""


def enrollment_quantiles(districts: DataFrame) -> DataFrame:
    """Per state and year: districts with enrollment, and enrollment quartiles (linear interpolation)."""
    d = districts.distinct().where(F.col("enroll").isNotNull())
    vc = d.groupBy("state", "yrdata", "enroll").agg(F.count(F.lit(1)).alias("w"))
    q = S.weighted_quantiles(vc, ["state", "yrdata"], "enroll", [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    n = vc.groupBy("state", "yrdata").agg(F.sum("w").cast("long").alias("n_districts"))
    return n.join(q, ["state", "yrdata"]).select("state", F.col("yrdata").alias("year"), "n_districts", "q1", "median", "q3")


def district_enrollment_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per state and year, the quartiles of district enrollment."""
    return enrollment_quantiles(_districts(spark, base_dir))


DISTRICT_ENROLLMENT_QUANTILES_SQL = """
SELECT state, yrdata AS year, count(*)::BIGINT AS n_districts, quantile_cont(enroll, 0.25) AS q1,
       quantile_cont(enroll, 0.5) AS median, quantile_cont(enroll, 0.75) AS q3
FROM (SELECT DISTINCT * FROM school_districts) WHERE enroll IS NOT NULL GROUP BY state, yrdata
"""


def unemployment_change(labour: DataFrame, start: int = 2007, end: int = 2010) -> DataFrame:
    """Per county: unemployment rate in ``start`` and ``end``, the change, and its rank within the state.

    Counties are rows whose fips is not a multiple of 1000 (nation and state
    summary rows are left out); both rates must be present.  Rank 1 is the
    largest rise; ties share a rank.  The county sheet has one row per area,
    so the per-state window covers at most that state's counties.
    """
    c = labour.where((F.col("fips") % 1000 != 0) & (F.col("state") != "US")).select(
        "fips", "state", "area_name", F.col(f"unemployment_rate_{start}").alias("rate_start"),
        F.col(f"unemployment_rate_{end}").alias("rate_end")).where(F.col("rate_start").isNotNull() & F.col("rate_end").isNotNull())
    ch = c.withColumn("change", F.col("rate_end") - F.col("rate_start"))
    rank = F.rank().over(Window.partitionBy("state").orderBy(F.desc("change")))
    return ch.withColumn("state_rank", rank.cast("int"))


def county_unemployment_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per county, the change in unemployment rate from 2007 to 2010 and its rank within the state."""
    return unemployment_change(read_table(spark, base_dir, "county_labour"))


COUNTY_UNEMPLOYMENT_CHANGE_SQL = """
WITH c AS (SELECT fips, state, area_name, unemployment_rate_2007 AS rate_start, unemployment_rate_2010 AS rate_end,
                  unemployment_rate_2010 - unemployment_rate_2007 AS change
           FROM county_labour WHERE fips % 1000 <> 0 AND state <> 'US'
             AND unemployment_rate_2007 IS NOT NULL AND unemployment_rate_2010 IS NOT NULL)
SELECT *, CAST(rank() OVER (PARTITION BY state ORDER BY change DESC) AS INTEGER) AS state_rank FROM c
"""


PANEL_YEARS = list(range(1992, 2017))


def spending_panel(districts: DataFrame) -> DataFrame:
    """Total spending with one row per district and one column per year.

    A district with two different records for one year gives no row; see
    ``quarantine_panel_rows``.
    """
    return pivot_checked(districts, ["state", "name"], "yrdata", "totalexp", PANEL_YEARS, prefix="y")


def quarantine_panel_rows(districts: DataFrame, path: str) -> None:
    """Write the rows that the spending panel leaves out, with the reason."""
    write_parquet(pivot_conflicts(districts, ["state", "name"], "yrdata", PANEL_YEARS), path)


def district_spending_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total spending per school district, one column per year from 1992 to 2016."""
    return spending_panel(_districts(spark, base_dir))


DISTRICT_SPENDING_PANEL_SQL = """
WITH d AS (SELECT DISTINCT * FROM school_districts WHERE yrdata BETWEEN 1992 AND 2016),
c AS (SELECT state, name, yrdata, count(*) AS n, max(totalexp) AS totalexp FROM d GROUP BY ALL)
SELECT state, name, """ + ", ".join(f"max(totalexp) FILTER (yrdata = {y}) AS y{y}" for y in PANEL_YEARS) + """
FROM c GROUP BY state, name HAVING max(n) = 1
"""


def education_with_labour(education: DataFrame, labour: DataFrame) -> DataFrame:
    """Every area's education levels with its unemployment rate, and whether the labour sheet has the area."""
    e = education.select("fips", "state", "area_name", F.col("pct_less_than_hs_2015_19").alias("pct_less_than_hs"),
                         F.col("pct_bachelor_or_more_2015_19").alias("pct_bachelor_or_more"))
    rates = labour.select("fips", "state", "area_name", F.col("unemployment_rate_2019").alias("unemployment_rate"))
    return join_left(e, rates, ["fips"], ("_education", "_labour"), flag="in_labour").select(
        "fips", "state_education", "area_name_education", "state_labour", "area_name_labour", "in_labour",
        "pct_less_than_hs", "pct_bachelor_or_more", "unemployment_rate")


def county_education_with_labour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Adult education levels of every area beside its unemployment rate of 2019."""
    return education_with_labour(read_table(spark, base_dir, "county_education"), read_table(spark, base_dir, "county_labour"))


COUNTY_EDUCATION_WITH_LABOUR_SQL = """
SELECT e.fips, e.state AS state_education, e.area_name AS area_name_education, l.state AS state_labour,
       l.area_name AS area_name_labour, l.fips IS NOT NULL AS in_labour, e.pct_less_than_hs_2015_19 AS pct_less_than_hs,
       e.pct_bachelor_or_more_2015_19 AS pct_bachelor_or_more, l.unemployment_rate_2019 AS unemployment_rate
FROM county_education e LEFT JOIN county_labour l USING (fips)
"""
