"""Robust locally weighted linear regression (LOWESS) evaluated on a grid.

Cleveland (1979): at each evaluation point the nearest ``frac * n`` points
get tricube weights by distance and a weighted straight line is fitted;
robustness iterations down-weight points with large residuals by the
bisquare of ``residual / (6 * median |residual|)``.

Fitting at every row is quadratic, so the smooth is evaluated on ``grid``
points spread over the x range, and residuals use the linear interpolation
of the grid fit (as fast LOWESS implementations do).  Points are first
collapsed to distinct (x, y) values with counts, which changes nothing in the
weighted sums.  Each grid point's neighbourhood radius is the distance at
which the cumulative count of nearest points reaches ``frac * n``.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _interpolate(xcol, lo: float, step: float, gy: list[float]):
    """Linear interpolation of grid values ``gy`` (at lo, lo + step, ...) at ``xcol``.

    Uses constant array literals and a computed segment index, so the
    expression stays small and inside generated code.
    """
    g = len(gy)
    if g == 1 or step <= 0:
        return F.lit(float(gy[0]))
    ys = F.lit([float(v) for v in gy])
    pos = F.least(F.greatest((xcol - F.lit(lo)) / F.lit(step), F.lit(0.0)), F.lit(float(g - 1)))
    seg = F.least(F.floor(pos).cast("int"), F.lit(g - 2))
    y0 = F.element_at(ys, seg + 1)
    y1 = F.element_at(ys, seg + 2)
    return y0 + (pos - seg) * (y1 - y0)


def lowess_grid(points: DataFrame, x: str, y: str, frac: float = 2.0 / 3.0, iters: int = 3, grid: int = 50) -> DataFrame:
    spark = points.sparkSession
    schema = "x double, fitted double"
    pts = (points.where(F.col(x).isNotNull() & F.col(y).isNotNull())
           .groupBy(F.col(x).cast("double").alias("px"), F.col(y).cast("double").alias("py"))
           .agg(F.count(F.lit(1)).alias("w")))
    # The distinct points are re-read by every iteration of the fit.
    pts = pts.cache()
    try:
        b = pts.agg(F.sum("w").alias("n"), F.min("px").alias("lo"), F.max("px").alias("hi")).first()
        n = b["n"] or 0
        if n < 2:
            return spark.createDataFrame([], schema)
        lo, hi = float(b["lo"]), float(b["hi"])
        g = grid if hi > lo else 1
        step = (hi - lo) / (g - 1) if g > 1 else 0.0
        gx = [lo + step * i for i in range(g)]
        k = max(2, int(math.ceil(frac * n)))
        gx_lit = F.lit(gx)
        gi = F.explode(F.sequence(F.lit(1), F.lit(g))).alias("gi")

        # Radius per grid point: distance at which the nearest points' count reaches k.
        xs = pts.groupBy("px").agg(F.sum("w").alias("w"))
        dist = xs.select(gi, "px", "w").select("gi", F.abs(F.col("px") - F.element_at(gx_lit, F.col("gi"))).alias("d"), "w")
        dd = dist.groupBy("gi", "d").agg(F.sum("w").alias("w"))
        cum = dd.withColumn("c", F.sum("w").over(Window.partitionBy("gi").orderBy("d").rowsBetween(Window.unboundedPreceding, 0)))
        rad = {r["gi"]: float(r["h"]) for r in cum.where(F.col("c") >= k).groupBy("gi").agg(F.min("d").alias("h")).collect()}
        h_lit = F.lit([max(rad.get(i + 1, 0.0), 1e-12) * 1.000001 for i in range(g)])

        robust = F.lit(1.0)
        gy: list[float] = []
        for it in range(iters + 1):
            e = pts.withColumn("rw", robust).select(gi, "px", "py", "w", "rw")
            gxc = F.element_at(gx_lit, F.col("gi"))
            u = F.abs(F.col("px") - gxc) / F.element_at(h_lit, F.col("gi"))
            tric = F.when(u < 1, F.pow(1 - F.pow(u, 3), 3)).otherwise(0.0)
            wt = F.col("w") * F.col("rw") * tric
            s = e.select("gi", wt.alias("wt"), "px", "py").groupBy("gi").agg(
                F.sum("wt").alias("s0"), F.sum(F.col("wt") * F.col("px")).alias("s1"), F.sum(F.col("wt") * F.col("py")).alias("t0"),
                F.sum(F.col("wt") * F.col("px") * F.col("px")).alias("s2"), F.sum(F.col("wt") * F.col("px") * F.col("py")).alias("t1"))
            fits = {r["gi"]: r for r in s.collect()}
            gy = []
            for i, gv in enumerate(gx):
                r = fits.get(i + 1)
                if r is None or not r["s0"]:
                    gy.append(float("nan"))
                    continue
                s0, s1, s2, t0, t1 = r["s0"], r["s1"], r["s2"], r["t0"], r["t1"]
                den = s0 * s2 - s1 * s1
                if abs(den) > 1e-12 * max(s0 * s2, 1e-300):
                    slope = (s0 * t1 - s1 * t0) / den
                    gy.append((t0 - slope * s1) / s0 + slope * gv)
                else:
                    gy.append(t0 / s0)
            arr = np.array(gy)
            good = ~np.isnan(arr)
            if not good.all() and good.any():
                gy = list(np.interp(np.array(gx), np.array(gx)[good], arr[good]))
            if it == iters:
                break
            resid = F.abs(F.col("py") - _interpolate(F.col("px"), lo, step, gy))
            med = pts.select(resid.alias("r"), "w").agg(F.percentile("r", 0.5, F.col("w")).alias("m")).first()["m"] or 0.0
            if med <= 0:
                break
            z = resid / F.lit(6.0 * med)
            robust = F.when(z < 1, F.pow(1 - z * z, 2)).otherwise(0.0)
        return spark.createDataFrame([(float(a), float(v)) for a, v in zip(gx, gy)], schema)
    finally:
        pts.unpersist()
