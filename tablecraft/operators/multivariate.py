"""Multivariate summaries: moment matrices, PCA, factor analysis, linkage trees.

Every pass over the rows is a Spark aggregate.  What reaches the driver is a
bounded summary -- a p x p moment matrix for p measures, or one profile per
group for a merge tree over groups -- and the finish (an eigen-decomposition,
a rotation, the merges) runs on that summary, as MLlib's own PCA does.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def moment_matrix(df: DataFrame, cols: list[str]) -> tuple[int, np.ndarray, np.ndarray]:
    """(n, means, centred cross-product matrix) of complete rows, in two passes.

    The first pass finds the means; the second sums products of centred
    values, which avoids the cancellation of raw sums of squares.
    """
    first = df.agg(F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)]).first()
    n = int(first["n"])
    p = len(cols)
    means = np.array([first[f"m{i}"] if first[f"m{i}"] is not None else 0.0 for i in range(p)], dtype=float)
    centred = [(F.col(c).cast("double") - F.lit(float(means[i]))) for i, c in enumerate(cols)]
    prods = [F.sum(centred[i] * centred[j]).alias(f"s{i}_{j}") for i in range(p) for j in range(i, p)]
    second = df.agg(*prods).first()
    m = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            v = second[f"s{i}_{j}"] or 0.0
            m[i, j] = m[j, i] = v
    return n, means, m


def standardized_covariance(n: int, cp: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Covariance (divisor n - 1) of z-scores built with the population deviation.

    Returns (covariance, population deviations); a constant measure has zero
    deviation, standardizes to 0 and contributes a zero row and column.
    """
    sd = np.sqrt(np.diag(cp) / n)
    scale = np.where(sd > 0, sd, np.inf)
    cov = cp / np.outer(scale, scale) / (n - 1)
    return cov, sd


def correlation(cp: np.ndarray) -> np.ndarray:
    d = np.sqrt(np.diag(cp))
    d = np.where(d > 0, d, np.inf)
    r = cp / np.outer(d, d)
    np.fill_diagonal(r, np.where(np.diag(cp) > 0, 1.0, 0.0))
    return r


def principal_components(cov: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (descending) and unit eigenvectors (columns), each signed so
    that its largest-magnitude loading is positive."""
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    for k in range(vecs.shape[1]):
        j = int(np.argmax(np.abs(vecs[:, k])))
        if vecs[j, k] < 0:
            vecs[:, k] = -vecs[:, k]
    return vals, vecs


def standardized_columns(cols: list[str], means: np.ndarray, sd: np.ndarray) -> list[Column]:
    """z-score expressions with literal means and deviations (constant measures give 0)."""
    out = []
    for i, c in enumerate(cols):
        if sd[i] > 0:
            out.append((F.col(c).cast("double") - F.lit(float(means[i]))) / F.lit(float(sd[i])))
        else:
            out.append(F.lit(0.0))
    return out


def projection(z: list[Column], loadings: np.ndarray, k: int) -> list[Column]:
    """Dot products of z-score columns with the first ``k`` loading vectors."""
    cols = []
    for comp in range(k):
        expr = None
        for i, zc in enumerate(z):
            term = zc * F.lit(float(loadings[i, comp]))
            expr = term if expr is None else expr + term
        cols.append(expr)
    return cols


# ---------------------------------------------------------------------------
# Factor analysis
# ---------------------------------------------------------------------------

def minres_factors(r: np.ndarray, k: int, iters: int = 500, tol: float = 1e-9) -> np.ndarray:
    """Minimum-residual (iterated principal-axis) factor loadings of a correlation matrix.

    Communalities start at the squared multiple correlations; each step
    refits the reduced matrix's leading ``k`` eigenpairs until they settle.
    """
    p = r.shape[0]
    try:
        h2 = 1.0 - 1.0 / np.diag(np.linalg.pinv(r))
    except np.linalg.LinAlgError:
        h2 = np.full(p, 0.5)
    h2 = np.clip(h2, 0.005, 1.0)
    load = np.zeros((p, k))
    for _ in range(iters):
        red = r.copy()
        np.fill_diagonal(red, h2)
        vals, vecs = np.linalg.eigh(red)
        order = np.argsort(vals)[::-1][:k]
        vals, vecs = np.clip(vals[order], 0, None), vecs[:, order]
        load = vecs * np.sqrt(vals)
        new = np.clip((load ** 2).sum(axis=1), 0.0, 1.0)
        if np.max(np.abs(new - h2)) < tol:
            h2 = new
            break
        h2 = new
    # Measures that follow from others may end just above all of their variance.
    return load / np.maximum(np.sqrt((load ** 2).sum(axis=1, keepdims=True)), 1.0)


def varimax(load: np.ndarray, iters: int = 1000, tol: float = 1e-10) -> np.ndarray:
    """Kaiser-normalized varimax rotation."""
    p, k = load.shape
    if k < 2:
        return load.copy()
    norms = np.sqrt((load ** 2).sum(axis=1))
    norms = np.where(norms > 0, norms, 1.0)
    x = load / norms[:, None]
    rot = np.eye(k)
    d = 0.0
    for _ in range(iters):
        lam = x @ rot
        u, s, vt = np.linalg.svd(x.T @ (lam ** 3 - lam @ np.diag((lam ** 2).sum(axis=0)) / p))
        rot = u @ vt
        d_new = s.sum()
        if d_new < d * (1 + tol):
            break
        d = d_new
    return (x @ rot) * norms[:, None]


def promax(load: np.ndarray, power: int = 4) -> np.ndarray:
    """Promax: varimax, then an oblique fit towards the loadings raised to ``power``."""
    p, k = load.shape
    if k < 2:
        return load.copy()
    v = varimax(load)
    norms = np.sqrt((v ** 2).sum(axis=1))
    norms = np.where(norms > 0, norms, 1.0)
    x = v / norms[:, None]
    target = x * np.abs(x) ** (power - 1)
    coef = np.linalg.pinv(x.T @ x) @ x.T @ target
    scale = np.sqrt(np.diag(np.linalg.pinv(coef.T @ coef)))
    coef = coef @ np.diag(scale)
    return (x @ coef) * norms[:, None]


def sign_columns(load: np.ndarray) -> np.ndarray:
    """Sign each factor so that its largest-magnitude loading is positive."""
    out = load.copy()
    for j in range(out.shape[1]):
        i = int(np.argmax(np.abs(out[:, j])))
        if out[i, j] < 0:
            out[:, j] = -out[:, j]
    return out


# ---------------------------------------------------------------------------
# Agglomerative merge trees over a bounded set of profiles
# ---------------------------------------------------------------------------

def merge_tree(names: list[str], dist: np.ndarray, linkage: str = "complete") -> list[tuple[int, list[str], float, int]]:
    """Agglomerative clustering from a distance matrix (Lance-Williams updates).

    ``complete`` uses the largest member distance, ``average`` the mean.  Ties
    go to the pair whose sorted member lists compare smallest.  Returns
    (step, sorted members of the new cluster, merge distance, size).
    """
    clusters = {i: [names[i]] for i in range(len(names))}
    sizes = {i: 1 for i in range(len(names))}
    d = {(i, j): float(dist[i, j]) for i in range(len(names)) for j in range(i + 1, len(names))}
    steps = []
    nxt = len(names)
    step = 1
    while len(clusters) > 1:
        best = None
        for (a, b), v in d.items():
            la, lb = sorted(clusters[a]), sorted(clusters[b])
            key = (v, min(la, lb), max(la, lb))
            if best is None or key < best[0]:
                best = (key, a, b)
        (v, _, _), a, b = best
        members = sorted(clusters[a] + clusters[b])
        na, nb = sizes[a], sizes[b]
        new_d = {}
        for c in clusters:
            if c in (a, b):
                continue
            da = d[(min(a, c), max(a, c))]
            db = d[(min(b, c), max(b, c))]
            new_d[c] = max(da, db) if linkage == "complete" else (na * da + nb * db) / (na + nb)
        for c in list(clusters):
            for x in (a, b):
                d.pop((min(x, c), max(x, c)), None)
        del clusters[a], clusters[b]
        clusters[nxt] = members
        sizes[nxt] = na + nb
        for c, val in new_d.items():
            d[(min(c, nxt), max(c, nxt))] = val
        steps.append((step, members, v, na + nb))
        step += 1
        nxt += 1
    return steps


def euclidean_matrix(x: np.ndarray) -> np.ndarray:
    diff = x[:, None, :] - x[None, :, :]
    return np.sqrt((diff ** 2).sum(axis=2))
