"""Statistics that reduce to aggregates: moments, quantiles, densities, tests.

Most of these take a *weighted* table ``(group..., value, weight)`` -- the
distinct values of a measure with their counts.  Measures such as ratings,
ages or word lengths have few distinct values, so collapsing rows to value
counts first (a partial aggregation Spark performs map-side) makes densities
and exact quantiles cheap at any row count without changing the result.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecraft.functions import distributions as D
from tablecraft.operators.multivariate import moment_matrix


def value_counts(df: DataFrame, by: list[str], value: str, weight: str = "w") -> DataFrame:
    """Distinct ``value`` per group with its row count (nulls dropped)."""
    return df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias(weight))


def weighted_moments(vc: DataFrame, by: list[str], value: str, weight: str = "w") -> DataFrame:
    """n, mean, sample sd, min and max of a weighted value table."""
    v, w = F.col(value).cast("double"), F.col(weight)
    return vc.groupBy(*by).agg(
        F.sum(w).cast("long").alias("n"),
        F.sum(v * w).alias("_s1"),
        F.sum(v * v * w).alias("_s2"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
    ).select(
        *by, "n",
        (F.col("_s1") / F.col("n")).alias("mean"),
        F.when(F.col("n") > 1, F.sqrt(F.greatest(F.lit(0.0), (F.col("_s2") - F.col("_s1") * F.col("_s1") / F.col("n")) / (F.col("n") - 1)))).alias("sd"),
        "min", "max",
    )


def weighted_quantiles(vc: DataFrame, by: list[str], value: str, probs: list[float], names: list[str],
                       weight: str = "w") -> DataFrame:
    """Exact linear-interpolation quantiles (position ``p(n-1)``) of a weighted table."""
    arr = F.percentile(F.col(value).cast("double"), F.array(*[F.lit(float(p)) for p in probs]), F.col(weight))
    out = vc.groupBy(*by).agg(arr.alias("_q"))
    return out.select(*by, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def gaussian_kde_grid(vc: DataFrame, by: list[str], value: str, grid: list[float], weight: str = "w",
                      min_n: int = 2) -> DataFrame:
    """Gaussian kernel density on a fixed grid, bandwidth ``s * n^(-1/5)`` per group.

    Groups with fewer than ``min_n`` values or zero spread give no rows.  The
    kernel sum runs over distinct values times their counts; the grid is a
    literal array exploded per distinct value, so the work is linear in the
    number of distinct values, not quadratic in rows.
    """
    mom = weighted_moments(vc, by, value, weight).where((F.col("n") >= min_n) & (F.col("sd") > 0))
    bw = mom.select(*by, "n", (F.col("sd") * F.pow(F.col("n").cast("double"), F.lit(-0.2))).alias("h"))
    pts = vc.join(bw, by)
    g = pts.select(*by, "n", "h", F.col(value).cast("double").alias("_v"), F.col(weight).alias("_w"),
                   F.explode(F.array(*[F.lit(float(x)) for x in grid])).alias("x"))
    z = (F.col("x") - F.col("_v")) / F.col("h")
    kern = F.exp(-0.5 * z * z) / F.lit(math.sqrt(2 * math.pi))
    return g.groupBy(*by, "x").agg(
        (F.sum(F.col("_w") * kern) / (F.first("n") * F.first("h"))).alias("density"),
        F.first("n").alias("n"),
    )


def simple_regression(sums: DataFrame, by: list[str]) -> DataFrame:
    """Least-squares line ``y = intercept + slope x`` from ``n, sx, sy, sxx, sxy, syy`` sums."""
    n = F.col("n").cast("double")
    sxx = F.col("sxx") - F.col("sx") * F.col("sx") / n
    sxy = F.col("sxy") - F.col("sx") * F.col("sy") / n
    syy = F.col("syy") - F.col("sy") * F.col("sy") / n
    # What rounding leaves of a constant x is no spread.
    slope = F.when(sxx > F.lit(1e-12) * F.col("sxx"), sxy / sxx)
    return sums.select(
        *by, F.col("n"),
        slope.alias("slope"),
        (F.col("sy") / n - slope * F.col("sx") / n).alias("intercept"),
        sxx.alias("ssx"), sxy.alias("ssxy"), syy.alias("ssy"),
        F.col("sx"), F.col("sy"),
    )


def regression_sums(df: DataFrame, by: list[str], x: Column, y: Column, weight: Column | None = None) -> DataFrame:
    """The sums behind a simple regression, grouped (partial aggregation map-side)."""
    w = weight if weight is not None else F.lit(1)
    xd, yd = x.cast("double"), y.cast("double")
    return df.groupBy(*by).agg(
        F.sum(w).cast("long").alias("n"),
        F.sum(w * xd).alias("sx"), F.sum(w * yd).alias("sy"),
        F.sum(w * xd * xd).alias("sxx"), F.sum(w * xd * yd).alias("sxy"), F.sum(w * yd * yd).alias("syy"),
    )


def ols_table(fit: DataFrame, x_name: str) -> DataFrame:
    """Coefficient table (estimate, standard error, t, two-sided p) of a simple regression."""
    n = F.col("n").cast("double")
    resid_ss = F.greatest(F.col("ssy") - F.col("slope") * F.col("ssxy"), F.lit(0.0))
    sigma2 = F.when(n > 2, resid_ss / (n - 2))
    se_b1 = F.sqrt(F.try_divide(sigma2, F.col("ssx")))
    xbar = F.col("sx") / n
    se_b0 = F.sqrt(sigma2 * (F.lit(1.0) / n + F.try_divide(xbar * xbar, F.col("ssx"))))
    r2 = F.try_divide(F.col("ssxy") * F.col("ssxy"), F.col("ssx") * F.col("ssy"))
    base = fit.select(
        F.col("n"), r2.alias("r_squared"),
        F.array(
            F.struct(F.lit("intercept").alias("term"), F.col("intercept").alias("estimate"), se_b0.alias("std_error")),
            F.struct(F.lit(x_name).alias("term"), F.col("slope").alias("estimate"), se_b1.alias("std_error")),
        ).alias("_c"),
    ).select("n", "r_squared", F.inline("_c"))
    t = F.try_divide("estimate", "std_error")
    return D.with_workers(base).select(
        "term", "estimate", "std_error", t.alias("t_value"),
        F.when(t.isNotNull(), D.t_two_sided_udf(t, (F.col("n") - 2).cast("double"))).alias("p_value"),
        "r_squared", F.col("n").cast("long").alias("n"),
    )


def one_way_anova(vc: DataFrame, group: str, value: str, weight: str = "w", label: str | None = None) -> DataFrame:
    """One-way analysis of variance from a weighted ``(group, value, weight)`` table."""
    v, w = F.col(value).cast("double"), F.col(weight)
    g = vc.groupBy(group).agg(F.sum(w).alias("ng"), F.sum(v * w).alias("sg"), F.sum(v * v * w).alias("qg"))
    tot = g.agg(
        F.count(F.lit(1)).alias("k"), F.sum("ng").alias("n"), F.sum("sg").alias("s"),
        F.sum(F.col("sg") * F.col("sg") / F.col("ng")).alias("between_raw"), F.sum("qg").alias("q"),
    )
    ss_between = F.col("between_raw") - F.col("s") * F.col("s") / F.col("n")
    ss_within = F.col("q") - F.col("between_raw")
    df_b = (F.col("k") - 1).cast("long")
    df_w = (F.col("n") - F.col("k")).cast("long")
    ms_b, ms_w = F.try_divide(ss_between, df_b.cast("double")), F.try_divide(ss_within, df_w.cast("double"))
    f_val = F.try_divide(ms_b, ms_w)
    rows = tot.select(F.array(
        F.struct(F.lit(label or group).alias("source"), ss_between.alias("sum_sq"), df_b.alias("df"),
                 ms_b.alias("mean_sq"), f_val.alias("f_value"), df_w.alias("_dfw")),
        F.struct(F.lit("residual").alias("source"), ss_within.alias("sum_sq"), df_w.alias("df"),
                 ms_w.alias("mean_sq"), F.lit(None).cast("double").alias("f_value"), df_w.alias("_dfw")),
    ).alias("_r")).select(F.inline("_r"))
    p = F.when(F.col("f_value").isNotNull(),
               D.f_sf_udf(F.col("f_value"), F.col("df").cast("double"), F.col("_dfw").cast("double")))
    return D.with_workers(rows).select("source", "sum_sq", "df", "mean_sq", "f_value", p.alias("p_value"))


def pearson(sums: DataFrame) -> Column:
    """Pearson r from regression sums; null when either side is constant or n < 2."""
    n = F.col("n").cast("double")
    sxx = F.col("sxx") - F.col("sx") * F.col("sx") / n
    syy = F.col("syy") - F.col("sy") * F.col("sy") / n
    sxy = F.col("sxy") - F.col("sx") * F.col("sy") / n
    return F.when((F.col("n") >= 2) & (sxx > 1e-12 * F.col("sxx")) & (syy > 1e-12 * F.col("syy")), sxy / F.sqrt(sxx * syy))


def box_stats(vc: DataFrame, by: list[str], value: str, weight: str = "w") -> DataFrame:
    """Quartiles, whiskers at the last values within 1.5 IQR, and the outlier count."""
    q = weighted_quantiles(vc, by, value, [0.25, 0.5, 0.75], ["q1", "median", "q3"], weight)
    j = vc.join(q, by)
    iqr = F.col("q3") - F.col("q1")
    lo_fence, hi_fence = F.col("q1") - 1.5 * iqr, F.col("q3") + 1.5 * iqr
    v = F.col(value)
    agg = j.groupBy(*by).agg(
        F.sum(weight).cast("long").alias("n"),
        F.first("q1").alias("q1"), F.first("median").alias("median"), F.first("q3").alias("q3"),
        F.min(F.when(v >= lo_fence, v)).alias("lower_whisker"),
        F.max(F.when(v <= hi_fence, v)).alias("upper_whisker"),
    )
    out = vc.join(agg, by).groupBy(*by).agg(
        F.first("n").alias("n"), F.first("q1").alias("q1"), F.first("median").alias("median"),
        F.first("q3").alias("q3"), F.first("lower_whisker").alias("lower_whisker"),
        F.first("upper_whisker").alias("upper_whisker"),
        F.sum(F.when((v < F.col("lower_whisker")) | (v > F.col("upper_whisker")), F.col(weight)).otherwise(0)).cast("long").alias("n_outliers"),
    )
    return out


def equal_width_histogram(values: DataFrame, value: str, bins: int) -> DataFrame:
    """Equal-width histogram over ``[min, max]``; the last bin is closed; zero-filled."""
    bounds = values.agg(F.min(value).cast("double").alias("lo"), F.max(value).cast("double").alias("hi"))
    b = bounds.first()
    if b is None or b["lo"] is None:
        return values.sparkSession.createDataFrame([], "bin int, lower double, upper double, count bigint")
    lo, hi = b["lo"], b["hi"]
    width = (hi - lo) / bins
    v = F.col(value).cast("double")
    if width == 0:
        idx = F.lit(1)
    else:
        idx = F.least(F.floor((v - F.lit(lo)) * F.lit(bins) / F.lit(hi - lo)).cast("int") + 1, F.lit(bins))
    counts = values.where(F.col(value).isNotNull()).groupBy(idx.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    spark = values.sparkSession
    grid = spark.createDataFrame(
        [(i, lo + (i - 1) * width, lo + i * width) for i in range(1, bins + 1)], "bin int, lower double, upper double")
    return grid.join(counts, "bin", "left").fillna(0, ["count"]).select("bin", "lower", "upper", F.col("count").cast("long"))


def multiple_regression(rows: DataFrame, y: str, xs: list[str]) -> DataFrame:
    """Coefficient table of a least-squares regression of ``y`` on several columns of complete rows.

    The rows are reduced to their moment matrix; the normal equations are solved on
    that.  One row per term, ``intercept`` first, with standard error, t and its
    two-sided p value, and ``r_squared`` and ``n`` of the whole fit.  All but ``n`` is
    null when there are no more rows than terms, when ``y`` is constant or when a
    column follows from the others, so that the coefficients are not unique.
    """
    n, means, moments = moment_matrix(rows, [*xs, y])
    xx, xy, yy = moments[:-1, :-1], moments[:-1, -1], moments[-1, -1]
    free, spread, terms = n - len(xs) - 1, np.sqrt(np.diag(xx)), ["intercept", *xs]
    schema = "term string, estimate double, std_error double, t_value double, p_value double, r_squared double, n bigint"
    scaled = xx / np.outer(spread, spread) if (spread > 0).all() else np.zeros_like(xx)
    if free <= 0 or yy <= 0 or np.linalg.eigvalsh(scaled)[0] < 1e-10:
        return rows.sparkSession.createDataFrame([(t, None, None, None, None, None, n) for t in terms], schema)
    inverse = np.linalg.inv(scaled) / np.outer(spread, spread)
    slopes = inverse @ xy
    residual = max(float(yy - slopes @ xy), 0.0)
    estimates = [means[-1] - means[:-1] @ slopes, *slopes]
    errors = np.sqrt(residual / free * np.array([1 / n + means[:-1] @ inverse @ means[:-1], *np.diag(inverse)]))
    table = []
    for term, estimate, error in zip(terms, map(float, estimates), map(float, errors)):
        t = estimate / error if error > 0 else None
        table.append((term, estimate, error, t, D.t_sf_two_sided(t, free) if error > 0 else None, 1 - residual / float(yy), n))
    return rows.sparkSession.createDataFrame(table, schema)
