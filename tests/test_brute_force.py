"""Jobs without reference SQL, checked on the stored tables against brute force in Python."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb
import numpy as np
import pytest
import regex

from stored_tables import data_root
from tablecraft.functions import distributions as D
from tablecraft.functions.porter import stem
from tablecraft.plans import hotels, review_text, schools, stops

MEASURES = schools.MEASURES


@pytest.fixture(scope="module")
def base():
    return os.path.join(data_root(), "sf0.01")


def q(base, sql):
    con = duckdb.connect()
    for t in ["hotels", "hotel_reviews", "school_districts", "stops"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con.execute(sql).fetchall()


def test_approximate_quartiles_meet_the_rank_bound(spark, base):
    rows = q(base, """SELECT h.locality, r.ratings_overall FROM (SELECT DISTINCT id, offering_id, ratings_overall
                      FROM hotel_reviews WHERE ratings_overall IS NOT NULL) r JOIN hotels h ON r.offering_id = h.id""")
    by = {}
    for loc, v in rows:
        by.setdefault(loc, []).append(v)
    got = {r["locality"]: r for r in hotels.hotel_rating_quantiles_approx(spark, base).collect()}
    assert set(got) == set(by)
    for loc, vals in by.items():
        vals.sort()
        n = len(vals)
        assert got[loc]["n"] == n
        for name, p in [("q1", 0.25), ("median", 0.5), ("q3", 0.75)]:
            v = got[loc][name]
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, (loc, name)
            assert min(abs(r - p * n) for r in ranks) <= 0.01 * n + 1


def test_distinct_author_estimates_meet_the_error_bound(spark, base):
    rows = q(base, """SELECT h.locality, count(DISTINCT r.author_id), count(DISTINCT r.id) FROM hotel_reviews r
                      JOIN hotels h ON r.offering_id = h.id GROUP BY 1""")
    got = {r["locality"]: r for r in hotels.locality_distinct_authors_approx(spark, base).collect()}
    bad = 0
    for loc, exact, n in rows:
        assert got[loc]["n_reviews"] == n
        est = got[loc]["approx_authors"]
        if exact < 100:
            assert est == exact
        if abs(est - exact) > 0.05 * exact:
            bad += 1
    assert bad <= 0.05 * len(rows)


def test_heavy_hitters_on_review_texts(spark, base):
    texts = [t for (t,) in q(base, "SELECT DISTINCT ON (id) text FROM hotel_reviews")]
    pat = regex.compile(r"[\p{L}\p{N}_]+(?:'+[\p{L}\p{N}_]+)*")
    exact = Counter(w for t in texts for w in pat.findall(t))
    total = sum(exact.values())
    got = {r["word"]: r["approx_count"] for r in review_text.review_top_words_approx(spark, base).collect()}
    for w, c in exact.items():
        if c >= 0.001 * total:
            assert w in got
    for w, a in got.items():
        assert exact[w] >= 0.0005 * total and abs(a - exact[w]) <= 0.0005 * total


def test_stem_counts_match_plain_python(spark, base):
    rows = q(base, "SELECT DISTINCT ON (id) year(date), text FROM hotel_reviews")
    pat = regex.compile(r"[\p{L}\p{N}_]+(?:'+[\p{L}\p{N}_]+)*")
    want = Counter()
    for year, text in rows:
        for tok in pat.findall(text):
            if regex.fullmatch(r"[A-Za-z]{4,}", tok):
                want[(year, stem(tok.lower()))] += 1
    got = {(r["year"], r["stem"]): r["count"] for r in review_text.review_stem_counts(spark, base).collect()}
    assert got == dict(want)


def _complete_districts(base):
    cols = ", ".join(MEASURES)
    rows = q(base, f"SELECT DISTINCT state, name, yrdata, {cols} FROM school_districts WHERE "
             + " AND ".join(f"{m} IS NOT NULL" for m in MEASURES))
    x = np.array([[float(v) for v in r[3:]] for r in rows])
    return rows, x


def test_pca_loadings_and_scores_match_numpy(spark, base):
    rows, x = _complete_districts(base)
    sd = x.std(axis=0)
    z = np.where(sd > 0, (x - x.mean(axis=0)) / np.where(sd > 0, sd, 1), 0.0)
    cov = np.cov(z, rowvar=False)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    for k in range(vecs.shape[1]):
        if vecs[np.argmax(np.abs(vecs[:, k])), k] < 0:
            vecs[:, k] *= -1
    got = {(r["component"], r["variable"]): r for r in schools.district_measure_pca(spark, base).collect()}
    for k in range(len(MEASURES)):
        assert got[(k + 1, MEASURES[0])]["explained_variance"] == pytest.approx(vals[k], rel=1e-6, abs=1e-9)
        assert got[(k + 1, MEASURES[0])]["explained_ratio"] == pytest.approx(vals[k] / vals.sum(), rel=1e-6, abs=1e-9)
    for k in range(2):  # leading components are well separated
        for i, m in enumerate(MEASURES):
            assert got[(k + 1, m)]["loading"] == pytest.approx(vecs[i, k], abs=1e-6)
    scores = sorted((r["state"], r["name"], r["yrdata"], r["pc1"], r["pc2"]) for r in schools.district_pca_scores(spark, base).collect())
    want = sorted((r[0], r[1], r[2], float(zz @ vecs[:, 0]), float(zz @ vecs[:, 1])) for r, zz in zip(rows, z))
    assert len(scores) == len(want)
    for g, w in zip(scores, want):
        assert g[:3] == w[:3] and g[3] == pytest.approx(w[3], abs=1e-6) and g[4] == pytest.approx(w[4], abs=1e-6)


def test_state_tree_matches_naive_complete_linkage(spark, base):
    cols = ", ".join(f"avg({m})" for m in MEASURES)
    prof = q(base, f"SELECT state, {cols} FROM (SELECT DISTINCT * FROM school_districts) GROUP BY state ORDER BY state")
    prof = [p for p in prof if all(v is not None for v in p[1:])]
    pts = {p[0]: np.array(p[1:], dtype=float) for p in prof}
    clusters = [[s] for s in sorted(pts)]
    want = []
    while len(clusters) > 1:
        best = None
        for i in range(len(clusters)):
            for j in range(i + 1, len(clusters)):
                d = max(np.linalg.norm(pts[a] - pts[b]) for a in clusters[i] for b in clusters[j])
                key = (d, min(clusters[i], clusters[j]), max(clusters[i], clusters[j]))
                if best is None or key < best[0]:
                    best = (key, i, j)
        (d, _, _), i, j = best
        merged = sorted(clusters[i] + clusters[j])
        clusters = [c for k, c in enumerate(clusters) if k not in (i, j)] + [merged]
        want.append((merged, d))
    got = schools.state_cluster_tree(spark, base).orderBy("step").collect()
    assert [r["members"] for r in got] == [m for m, _ in want]
    assert [r["distance"] for r in got] == pytest.approx([d for _, d in want], rel=1e-9)


def test_tests_on_real_tables_match_hand_computation(spark, base):
    cells = q(base, """SELECT trim(race), frisked, count(*) FROM stops WHERE frisked IN ('Y','N') AND trim(race) <> ''
                       GROUP BY 1, 2""")
    races = sorted({r for r, _, _ in cells})
    obs = np.array([[sum(c for r2, f, c in cells if r2 == r and f == fr) for fr in ("Y", "N")] for r in races], dtype=float)
    n = obs.sum()
    exp = obs.sum(axis=1, keepdims=True) * obs.sum(axis=0, keepdims=True) / n
    dof = (len(races) - 1)
    diff = np.abs(obs - exp)
    if dof == 1:
        diff = np.maximum(diff - 0.5, 0)
    stat = float((diff ** 2 / exp).sum())
    got = stops.stop_race_frisk_chi_square(spark, base).first()
    assert (got["n"], got["dof"]) == (int(n), dof)
    assert got["statistic"] == pytest.approx(stat, rel=1e-9)
    assert got["p_value"] == pytest.approx(D.chi2_sf(stat, dof), rel=1e-9)

    pts = q(base, """SELECT h.hotel_class, r.ratings_overall FROM (SELECT DISTINCT id, offering_id, ratings_overall FROM hotel_reviews
                     WHERE ratings_overall IS NOT NULL) r JOIN hotels h ON r.offering_id = h.id WHERE h.hotel_class IS NOT NULL""")
    x = np.array([p[0] for p in pts])
    y = np.array([p[1] for p in pts])
    groups = {g: y[x == g] for g in np.unique(x)}
    ssb = sum(len(v) * (v.mean() - y.mean()) ** 2 for v in groups.values())
    ssw = sum(((v - v.mean()) ** 2).sum() for v in groups.values())
    a = {r["source"]: r for r in hotels.rating_by_class_anova(spark, base).collect()}
    assert a["hotel_class"]["sum_sq"] == pytest.approx(ssb, rel=1e-9)
    assert a["residual"]["sum_sq"] == pytest.approx(ssw, rel=1e-9)
    f = (ssb / (len(groups) - 1)) / (ssw / (len(y) - len(groups)))
    assert a["hotel_class"]["p_value"] == pytest.approx(D.f_sf(f, len(groups) - 1, len(y) - len(groups)), rel=1e-9)
    slope, intercept = np.polyfit(x, y, 1)
    o = {r["term"]: r for r in hotels.rating_on_class_ols(spark, base).collect()}
    assert o["hotel_class"]["estimate"] == pytest.approx(slope, rel=1e-9)
    assert o["intercept"]["estimate"] == pytest.approx(intercept, rel=1e-9)
    assert o["intercept"]["n"] == len(y)


def test_yearly_intervals_use_student_t(spark, base):
    rows = q(base, """SELECT year(date), ratings_overall FROM (SELECT DISTINCT id, date, ratings_overall FROM hotel_reviews)
                      WHERE ratings_overall IS NOT NULL""")
    by = {}
    for yv, v in rows:
        by.setdefault(yv, []).append(v)
    got = {r["year"]: r for r in hotels.yearly_rating_mean_ci(spark, base).collect()}
    for yv, vals in by.items():
        a = np.array(vals)
        r = got[yv]
        assert r["n"] == len(a) and r["mean"] == pytest.approx(a.mean())
        if len(a) > 1:
            half = D.t_ppf(0.975, len(a) - 1) * a.std(ddof=1) / math.sqrt(len(a))
            assert r["lower"] == pytest.approx(a.mean() - half, rel=1e-9)
        else:
            assert r["sd"] is None and r["lower"] is None


def test_mobile_gap_matches_welch_by_hand(spark, base):
    pts = q(base, """SELECT h.hotel_class, r.via_mobile, r.ratings_overall FROM (SELECT DISTINCT id, offering_id, ratings_overall,
                     via_mobile FROM hotel_reviews WHERE ratings_overall IS NOT NULL AND via_mobile IS NOT NULL) r
                     JOIN hotels h ON r.offering_id = h.id WHERE h.hotel_class IS NOT NULL""")
    got = {r["hotel_class"]: r for r in hotels.hotel_mobile_rating_gap(spark, base).collect()}
    classes = {c for c, _, _ in pts}
    checked = 0
    for c in classes:
        m = np.array([y for k, f, y in pts if k == c and f])
        d = np.array([y for k, f, y in pts if k == c and not f])
        if len(m) < 2 or len(d) < 2:
            assert c not in got
            continue
        vm, vd = m.var(ddof=1) / len(m), d.var(ddof=1) / len(d)
        r = got[c]
        assert r["gap"] == pytest.approx(m.mean() - d.mean(), abs=1e-12)
        if vm + vd > 0:
            t = (m.mean() - d.mean()) / math.sqrt(vm + vd)
            dof = (vm + vd) ** 2 / (vm ** 2 / (len(m) - 1) + vd ** 2 / (len(d) - 1))
            assert r["t_value"] == pytest.approx(t, rel=1e-9)
            assert r["p_value"] == pytest.approx(D.t_sf_two_sided(t, dof), rel=1e-7)
            checked += 1
    assert checked > 0


def test_frisk_logit_matches_irls_by_hand(spark, base):
    rows = q(base, """SELECT CASE WHEN frisked = 'Y' THEN 1.0 ELSE 0.0 END, trim(race), trim(sex), trim(age) FROM stops
                      WHERE frisked IN ('Y', 'N') AND trim(race) <> '' AND trim(sex) <> ''""")
    edges, labels = stops.AGE_EDGES, stops.AGE_LABELS

    def band(a):
        if not a.isdigit():
            return None
        v = int(a)
        for lo, hi, lab in zip(edges[:-1], edges[1:], labels):
            if lo < v <= hi:
                return lab
        return None

    data = [(float(y), r, s, band(a)) for y, r, s, a in rows if band(a) is not None]
    levels = [sorted({d[i] for d in data}) for i in (1, 2, 3)]
    names = [f"{f}={lv}" for f, lvs in zip(["race", "sex", "age_band"], levels) for lv in lvs[1:]]
    X = np.array([[1.0 if d[1 + k] == lv else 0.0 for k, lvs in enumerate(levels) for lv in lvs[1:]] + [1.0] for d in data])
    y = np.array([d[0] for d in data])
    beta = np.zeros(X.shape[1])
    for _ in range(100):
        mu = 1 / (1 + np.exp(-X @ beta))
        w = mu * (1 - mu)
        step = np.linalg.solve(X.T @ (X * w[:, None]), X.T @ (y - mu))
        beta += step
        if np.abs(step).max() < 1e-12:
            break
    cov = np.linalg.inv(X.T @ (X * (mu * (1 - mu))[:, None]))
    got = {r["term"]: r for r in stops.stop_frisk_logit(spark, base).collect()}
    for name, b, se in zip(names + ["intercept"], beta, np.sqrt(np.diag(cov))):
        assert got[name]["estimate"] == pytest.approx(b, abs=1e-5)
        assert got[name]["std_error"] == pytest.approx(se, rel=1e-4)
        assert got[name]["odds_ratio"] == pytest.approx(math.exp(got[name]["estimate"]))
