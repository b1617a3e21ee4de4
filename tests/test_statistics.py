"""Statistics helpers against closed forms and small hand-worked examples."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablecraft.functions import distributions as D
from tablecraft.operators import multivariate as MV
from tablecraft.operators import stats as S
from tablecraft.operators.windows import global_position


def test_distribution_tails_match_closed_forms():
    # chi-square with 2 dof: exp(-x / 2)
    for x in [0.1, 1.0, 3.7, 12.0]:
        assert D.chi2_sf(x, 2) == pytest.approx(math.exp(-x / 2), rel=1e-10)
    # Student t with 1 dof (Cauchy) and 2 dof
    for t in [0.3, 1.0, 4.2]:
        assert D.t_sf_two_sided(t, 1) == pytest.approx(1 - 2 * math.atan(t) / math.pi, rel=1e-9)
        assert D.t_sf_two_sided(t, 2) == pytest.approx(1 - t / math.sqrt(2 + t * t), rel=1e-9)
    # F on (2, d2): (1 + 2 f / d2) ** (-d2 / 2)
    for f, d2 in [(0.5, 3), (2.0, 7), (13.5, 4)]:
        assert D.f_sf(f, 2, d2) == pytest.approx((1 + 2 * f / d2) ** (-d2 / 2), rel=1e-9)
    # F on (1, d) equals the two-sided t tail of sqrt(F) on d
    assert D.f_sf(13.5, 1, 4) == pytest.approx(D.t_sf_two_sided(math.sqrt(13.5), 4), rel=1e-9)


def test_quantile_functions():
    assert D.norm_ppf(0.975) == pytest.approx(1.959963984540054, rel=1e-12)
    assert D.norm_ppf(0.5) == pytest.approx(0.0, abs=1e-12)
    assert D.norm_ppf(0.001) == pytest.approx(-3.090232306167813, rel=1e-10)
    assert D.t_ppf(0.975, 1) == pytest.approx(math.tan(math.pi * 0.475), rel=1e-9)
    assert D.t_ppf(0.975, 10_000) == pytest.approx(1.960201, rel=1e-5)


def _weighted(spark, rows, schema="g string, v double"):
    df = spark.createDataFrame(rows, schema)
    return df.groupBy("g", "v").agg(F.count(F.lit(1)).alias("w"))


def test_one_way_anova_example(spark):
    vc = _weighted(spark, [("a", 1.0), ("a", 2.0), ("a", 3.0), ("b", 4.0), ("b", 5.0), ("b", 6.0)])
    rows = {r["source"]: r for r in S.one_way_anova(vc, "g", "v").collect()}
    assert rows["g"]["sum_sq"] == pytest.approx(13.5)
    assert rows["residual"]["sum_sq"] == pytest.approx(4.0)
    assert rows["g"]["df"] == 1 and rows["residual"]["df"] == 4
    assert rows["g"]["f_value"] == pytest.approx(13.5)
    assert rows["g"]["p_value"] == pytest.approx(D.f_sf(13.5, 1, 4))
    assert rows["residual"]["f_value"] is None and rows["residual"]["p_value"] is None


def test_linear_quantiles_and_box_example(spark):
    vc = _weighted(spark, [("a", 1.0), ("a", 2.0), ("a", 3.0), ("a", 4.0)])
    q = S.weighted_quantiles(vc, ["g"], "v", [0.25], ["q1"]).first()
    assert q["q1"] == pytest.approx(1.75)
    vc = _weighted(spark, [("a", v) for v in [1.0, 2.0, 3.0, 4.0, 100.0]])
    b = S.box_stats(vc, ["g"], "v").first()
    assert (b["q1"], b["median"], b["q3"]) == (2.0, 3.0, 4.0)
    assert (b["lower_whisker"], b["upper_whisker"], b["n_outliers"], b["n"]) == (1.0, 4.0, 1, 5)


def test_histogram_example_and_total(spark):
    df = spark.createDataFrame([(0,), (5,), (10,)], "x int")
    h = {r["bin"]: r["count"] for r in S.equal_width_histogram(df, "x", 2).collect()}
    assert h == {1: 1, 2: 2}
    same = spark.createDataFrame([(7,), (7,)], "x int")
    h = {r["bin"]: r["count"] for r in S.equal_width_histogram(same, "x", 3).collect()}
    assert h == {1: 2, 2: 0, 3: 0}


def test_kde_matches_numpy(spark):
    rng = np.random.default_rng(7)
    vals = rng.integers(1, 6, size=200).astype(float)
    vc = _weighted(spark, [("a", float(v)) for v in vals])
    grid = [1.0, 2.5, 4.0]
    got = {r["x"]: r["density"] for r in S.gaussian_kde_grid(vc, ["g"], "v", grid).collect()}
    h = vals.std(ddof=1) * len(vals) ** (-0.2)
    for x in grid:
        want = np.mean(np.exp(-0.5 * ((x - vals) / h) ** 2) / math.sqrt(2 * math.pi)) / h
        assert got[x] == pytest.approx(want, rel=1e-9)


def test_ols_matches_numpy(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=50)
    y = 2.0 + 0.5 * x + rng.normal(scale=0.3, size=50)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)], "x double, y double")
    fit = S.simple_regression(S.regression_sums(df, [], F.col("x"), F.col("y")), [])
    rows = {r["term"]: r for r in S.ols_table(fit, "x").collect()}
    X = np.column_stack([np.ones_like(x), x])
    beta, res, *_ = np.linalg.lstsq(X, y, rcond=None)
    sigma2 = res[0] / (len(x) - 2)
    se = np.sqrt(np.diag(sigma2 * np.linalg.inv(X.T @ X)))
    assert rows["intercept"]["estimate"] == pytest.approx(beta[0], rel=1e-9)
    assert rows["x"]["estimate"] == pytest.approx(beta[1], rel=1e-9)
    assert rows["x"]["std_error"] == pytest.approx(se[1], rel=1e-7)
    assert rows["x"]["p_value"] == pytest.approx(D.t_sf_two_sided(beta[1] / se[1], 48), rel=1e-6)


def test_global_position_matches_sorted_order(spark):
    rows = [(i % 7, i) for i in range(100)]
    df = spark.createDataFrame(rows, "v int, k int").repartition(5)
    pos = global_position(df, [F.col("v"), F.col("k")], total="n").orderBy("position").collect()
    assert [r["position"] for r in pos] == list(range(1, 101))
    assert [(r["v"], r["k"]) for r in pos] == sorted(rows)
    assert {r["n"] for r in pos} == {100}


def test_pca_matches_numpy(spark):
    rng = np.random.default_rng(11)
    base = rng.normal(size=(120, 3))
    data = np.column_stack([base[:, 0], base[:, 0] * 2 + base[:, 1], base[:, 2], np.full(120, 4.0)])
    cols = ["a", "b", "c", "d"]
    df = spark.createDataFrame([tuple(float(v) for v in r) for r in data], ", ".join(f"{c} double" for c in cols))
    n, means, cp = MV.moment_matrix(df, cols)
    cov, sd = MV.standardized_covariance(n, cp)
    vals, vecs = MV.principal_components(cov)
    z = np.zeros_like(data)
    live = data.std(axis=0) > 0
    z[:, live] = (data[:, live] - data[:, live].mean(axis=0)) / data[:, live].std(axis=0)
    want = np.sort(np.linalg.eigvalsh(np.cov(z, rowvar=False)))[::-1]
    assert vals == pytest.approx(want, abs=1e-9)
    assert vecs.T @ vecs == pytest.approx(np.eye(4), abs=1e-9)
    for k in range(4):
        assert vecs[np.argmax(np.abs(vecs[:, k])), k] > 0


def test_factor_rotations_keep_communalities():
    rng = np.random.default_rng(5)
    true = np.array([[0.9, 0.0], [0.8, 0.1], [0.7, 0.0], [0.0, 0.85], [0.1, 0.75], [0.0, 0.8]])
    f = rng.normal(size=(4000, 2))
    x = f @ true.T + rng.normal(size=(4000, 6)) * np.sqrt(1 - (true ** 2).sum(axis=1))
    r = np.corrcoef(x, rowvar=False)
    load = MV.minres_factors(r, 2)
    vm = MV.varimax(load)
    assert (vm ** 2).sum(axis=1) == pytest.approx((load ** 2).sum(axis=1), abs=1e-8)
    # The planted structure is recovered up to factor order and sign.
    rec = np.abs(MV.sign_columns(vm))
    order = [int(np.argmax(rec[0])), int(np.argmax(rec[3]))]
    assert np.abs(rec[:, order] - true).max() < 0.08


def test_merge_tree_example():
    names = ["a", "b", "c"]
    x = np.array([[0.0], [1.0], [5.0]])
    steps = MV.merge_tree(names, MV.euclidean_matrix(x), "complete")
    assert steps == [(1, ["a", "b"], 1.0, 2), (2, ["a", "b", "c"], 5.0, 3)]
    avg = MV.merge_tree(names, MV.euclidean_matrix(x), "average")
    assert avg[1][2] == pytest.approx(4.5)


def test_global_position_after_a_shuffle_is_consistent(spark):
    rows = [(i % 13, (i * 7919) % 1000) for i in range(2000)]
    df = spark.createDataFrame(rows + rows[:300], "g int, v int").dropDuplicates().repartition(9, "v")
    pos = global_position(df, [F.col("g"), F.col("v")], total="n").collect()
    assert sorted(r["position"] for r in pos) == list(range(1, len(set(rows)) + 1))
    by_pos = [(r["g"], r["v"]) for r in sorted(pos, key=lambda r: r["position"])]
    assert by_pos == sorted(set(rows))


def test_lowess_recovers_a_line_despite_an_outlier(spark):
    from tablecraft.operators.smooth import lowess_grid

    pts = [(float(x), 2.0 + 0.5 * x) for x in range(40)] + [(20.0, 500.0)]
    df = spark.createDataFrame(pts, "x double, y double")
    fit = lowess_grid(df, "x", "y", frac=0.5, iters=3, grid=9).collect()
    assert len(fit) == 9
    for r in fit:
        assert r["fitted"] == pytest.approx(2.0 + 0.5 * r["x"], abs=1e-6)
