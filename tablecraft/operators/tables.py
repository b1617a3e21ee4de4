"""General table operators: projection, cleaning, binning, joins and reshaping.

Each is a ``DataFrame -> DataFrame`` (or ``-> Column``) function built from
built-in expressions, so Catalyst can prune, push down and fuse them.  Column
names are back-quoted, so names with spaces, dots or commas work.
"""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablecraft.operators.common import one_row, qcol
from tablecraft.operators.windows import global_position


# --------------------------------------------------------------------------
# Projection, filters and cleaning
# --------------------------------------------------------------------------

def project(df: DataFrame, keep: list[str] | None = None, drop: list[str] | None = None,
            rename: dict[str, str] | None = None) -> DataFrame:
    """Select (in the given order), drop and rename columns."""
    out = df.select(*[qcol(c) for c in keep]) if keep else df
    if drop:
        out = out.drop(*drop)
    if rename:
        out = out.withColumnsRenamed(rename)
    return out


def filter_in(df: DataFrame, col: str, values: Iterable, negate: bool = False) -> DataFrame:
    """Rows whose value is in ``values``; the negated form keeps nulls."""
    hit = F.coalesce(qcol(col).isin(*list(values)), F.lit(False))
    return df.where(~hit if negate else hit)


def mask_cells(df: DataFrame, cols: list[str], keep_when) -> DataFrame:
    """Null the cells of ``cols`` that fail ``keep_when(column)``; rows are kept."""
    return df.withColumns({c: F.when(keep_when(qcol(c)), qcol(c)) for c in cols})


def recode(col: Column, cases: list[tuple[Column, object]], default=None) -> Column:
    """Conditional labels: the first matching ``(condition, value)`` wins."""
    expr = None
    for cond, val in cases:
        expr = F.when(cond, F.lit(val)) if expr is None else expr.when(cond, F.lit(val))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default)) if default is not None else expr


def dedupe_first(df: DataFrame, keys: list[str], order_by: list[Column]) -> DataFrame:
    """Keep the first row per key in ascending ``order_by`` (``dropDuplicates`` keeps an arbitrary one).

    A ``min_by`` aggregate, combined map-side, so a key with very many rows
    is reduced before the shuffle instead of being sorted in one task.
    """
    row = F.struct(*[qcol(c) for c in df.columns])
    first = df.groupBy(*[qcol(k) for k in keys]).agg(F.min_by(row, F.struct(*order_by)).alias("_r"))
    return first.select("_r.*")


def cut(col: Column, edges: list[float], labels: list[str] | None = None) -> Column:
    """Right-closed bins ``(a, b]``; the lowest edge and out-of-range values give null."""
    labels = labels or [f"({a}, {b}]" for a, b in zip(edges[:-1], edges[1:])]
    expr = F.lit(None).cast("string")
    for lo, hi, lab in reversed(list(zip(edges[:-1], edges[1:], labels))):
        expr = F.when((col > F.lit(lo)) & (col <= F.lit(hi)), F.lit(lab)).otherwise(expr)
    return expr


def quantile_edges(df: DataFrame, col: str, probs: list[float]) -> list[float]:
    """Exact linear-interpolation quantiles of ``col`` (over its value counts)."""
    vc = df.where(qcol(col).isNotNull()).groupBy(qcol(col).alias("_v")).agg(F.count(F.lit(1)).alias("_w"))
    q = one_row(vc.agg(F.percentile(F.col("_v").cast("double"), F.lit(list(map(float, probs))), F.col("_w")).alias("q")))["q"]
    return [float(x) for x in q] if q is not None else []


def qcut(df: DataFrame, col: str, probs: list[float], labels: list[str] | None = None, name: str = "bin") -> DataFrame:
    """Bins cut at interpolated quantiles; the first bin includes its lower edge; equal values share a bin."""
    edges = quantile_edges(df, col, probs)
    if not edges:
        return df.withColumn(name, F.lit(None).cast("string"))
    labels = labels or [str(i + 1) for i in range(len(edges) - 1)]
    v = qcol(col).cast("double")
    expr = F.lit(None).cast("string")
    for i in range(len(edges) - 2, -1, -1):
        lo, hi = edges[i], edges[i + 1]
        cond = (v >= F.lit(lo)) & (v <= F.lit(hi)) if i == 0 else (v > F.lit(lo)) & (v <= F.lit(hi))
        expr = F.when(cond, F.lit(labels[i])).otherwise(expr)
    return df.withColumn(name, expr)


def one_hot(df: DataFrame, col: str, levels: list, prefix: str | None = None) -> DataFrame:
    """One 0/1 column per level; null or unlisted values give all zeros."""
    p = prefix if prefix is not None else f"{col}_"
    return df.withColumns({f"{p}{lv}": F.coalesce((qcol(col) == F.lit(lv)).cast("int"), F.lit(0)) for lv in levels})


def standardize(df: DataFrame, cols: list[str], suffix: str = "") -> DataFrame:
    """z-scores with the population deviation; constant columns give 0 (nulls stay null)."""
    s = one_row(df.agg(*[F.avg(qcol(c)).alias(f"m{i}") for i, c in enumerate(cols)],
                       *[F.stddev_pop(qcol(c)).alias(f"s{i}") for i, c in enumerate(cols)]))
    out = {}
    for i, c in enumerate(cols):
        m, sd = s[f"m{i}"], s[f"s{i}"]
        if sd is None:
            out[c + suffix] = F.lit(None).cast("double")
        elif sd == 0:
            out[c + suffix] = F.when(qcol(c).isNotNull(), F.lit(0.0))
        else:
            out[c + suffix] = (qcol(c) - F.lit(m)) / F.lit(sd)
    return df.withColumns(out)


def reverse_scale(df: DataFrame, cols: list[str]) -> DataFrame:
    """``max(x) - x`` per column, so that higher is always better."""
    mx = one_row(df.agg(*[F.max(qcol(c)).alias(f"x{i}") for i, c in enumerate(cols)]))
    return df.withColumns({c: F.lit(mx[f"x{i}"]) - qcol(c) for i, c in enumerate(cols)})


# --------------------------------------------------------------------------
# Joins
# --------------------------------------------------------------------------

def join_left(left: DataFrame, right: DataFrame, on: list[str], suffixes: tuple[str, str] = ("_x", "_y"),
              flag: str | None = None) -> DataFrame:
    """Left outer join; non-key columns present on both sides get a suffix.

    With ``flag`` a column of that name says whether ``right`` has the row's key; it
    is never null.
    """
    clash = (set(left.columns) & set(right.columns)) - set(on)
    l2 = left.withColumnsRenamed({c: c + suffixes[0] for c in clash})
    r2 = right.withColumnsRenamed({c: c + suffixes[1] for c in clash})
    if not flag:
        return l2.join(r2, on, "left")
    return l2.join(r2.withColumn(flag, F.lit(True)), on, "left").withColumn(flag, F.coalesce(flag, F.lit(False)))


def join_outer_indicator(left: DataFrame, right: DataFrame, on: list[str], indicator: str = "_merge") -> DataFrame:
    """Full outer join tagged 'both', 'left_only' or 'right_only'."""
    l2, r2 = left.withColumn("_in_l", F.lit(True)), right.withColumn("_in_r", F.lit(True))
    j = l2.join(r2, on, "full")
    tag = (F.when(F.col("_in_l") & F.col("_in_r"), "both").when(F.col("_in_l"), "left_only").otherwise("right_only"))
    return j.withColumn(indicator, tag).drop("_in_l", "_in_r")


def join_aligned(left: DataFrame, right: DataFrame, left_order: list[Column], right_order: list[Column]) -> DataFrame:
    """Put two tables side by side by row position in their given orders (outer on position)."""
    lp = global_position(left, left_order, "_pos")
    rp = global_position(right, right_order, "_pos")
    return lp.join(rp, "_pos", "full").orderBy("_pos").drop("_pos")


def lookup_dimension(facts: DataFrame, dim: DataFrame, key: str, roles: dict[str, str], cols: list[str]) -> DataFrame:
    """Fetch ``cols`` of ``dim`` for each foreign-key column in ``roles`` (column -> prefix)."""
    out = facts
    for fk, prefix in roles.items():
        d = dim.select(F.col(key).alias(f"_{prefix}_key"), *[F.col(c).alias(f"{prefix}{c}") for c in cols])
        out = out.join(d, out[fk] == d[f"_{prefix}_key"], "left").drop(f"_{prefix}_key")
    return out


def mark_membership(df: DataFrame, keys: DataFrame, key: str, cols: list[str], flag_prefix: str = "in_") -> DataFrame:
    """Flag each column's value as found in ``keys[key]``; ``exactly_one`` marks rows where one is."""
    k = keys.select(F.col(key).alias("_k")).distinct()
    out = df
    for c in cols:
        kk = k.withColumnRenamed("_k", f"_k_{c}")
        out = out.join(kk, out[c] == kk[f"_k_{c}"], "left").withColumn(
            f"{flag_prefix}{c}", F.col(f"_k_{c}").isNotNull()).drop(f"_k_{c}")
    flags = [F.col(f"{flag_prefix}{c}").cast("int") for c in cols]
    total = flags[0]
    for f in flags[1:]:
        total = total + f
    return out.withColumn("exactly_one", total == 1)


def keep_top_groups(df: DataFrame, by: str, n: int, exclude: bool = False) -> DataFrame:
    """Rows of the ``n`` most frequent values of ``by`` (ties by value); ``exclude`` keeps the rest."""
    top = df.groupBy(by).agg(F.count(F.lit(1)).alias("_n")).orderBy(F.desc("_n"), F.asc(by)).limit(n).select(by)
    # At most n keys: a bounded broadcast.
    return df.join(F.broadcast(top), by, "left_anti" if exclude else "left_semi")


# --------------------------------------------------------------------------
# Reshaping
# --------------------------------------------------------------------------

def melt(df: DataFrame, ids: list[str], values: list[str], var_name: str = "variable", value_name: str = "value") -> DataFrame:
    """Wide to long, nulls kept."""
    return df.unpivot([qcol(c) for c in ids], [qcol(c) for c in values], var_name, value_name)


def stack(df: DataFrame, ids: list[str], values: list[str], var_name: str = "variable", value_name: str = "value") -> DataFrame:
    """Wide to long with null values dropped."""
    return melt(df, ids, values, var_name, value_name).where(F.col(value_name).isNotNull())


def pivot_strict(df: DataFrame, index: list[str], column: str, value: str, levels: list) -> DataFrame:
    """Long to wide; a second value for the same cell raises an error instead of being merged."""
    g = df.groupBy(*index).pivot(column, levels).agg(
        F.first(value, ignorenulls=True).alias("v"), F.count(F.lit(1)).alias("n"))
    cells = []
    for lv in levels:
        v, n = F.col(f"`{lv}_v`"), F.col(f"`{lv}_n`")
        cells.append(F.when(n > 1, F.raise_error(F.lit(f"pivot_strict: duplicate cell for level {lv}"))).otherwise(v)
                     .alias(str(lv)))
    return g.select(*index, *cells)


def pivot_conflicts(df: DataFrame, index: list[str], column: str, levels: list) -> DataFrame:
    """Rows that ``pivot_checked`` sets aside, each once, with a ``reason``.

    All rows of an ``index`` with two different rows for one level conflict; other
    rows are set aside if their ``column`` is not one of the levels.
    """
    rows = df.distinct()
    known = F.coalesce(qcol(column).isin(levels), F.lit(False))
    cells = rows.where(known).groupBy(*[qcol(c).alias(f"_{i}") for i, c in enumerate(index)], qcol(column)).count()
    rejected = cells.where("count > 1").select(*[f"_{i}" for i in range(len(index))], F.lit(True).alias("_rejected")).distinct()
    marked = rows.join(rejected, [qcol(c).eqNullSafe(F.col(f"_{i}")) for i, c in enumerate(index)], "left")
    reason = F.when(F.col("_rejected"), f"several records for one {column}").when(~known, f"{column} out of range")
    return marked.select(*[qcol(c) for c in df.columns], reason.alias("reason")).where("reason is not null")


def pivot_checked(df: DataFrame, index: list[str], column: str, value: str, levels: list, prefix: str = "") -> DataFrame:
    """Long to wide, one row per ``index`` and one column per level, without the rows of ``pivot_conflicts``.

    Repeated rows count once.  A cell is never averaged, added or picked from
    several rows.
    """
    cells = df.distinct().where(qcol(column).isin(levels)).groupBy(*[qcol(c) for c in index], qcol(column).alias("_level")).agg(
        F.count("*").alias("_n"), F.max(qcol(value)).alias("_value"))
    wide = cells.groupBy(*[qcol(c) for c in index]).agg(
        F.max("_n").alias("_n"), *[F.max(F.when(F.col("_level") == level, F.col("_value"))).alias(f"{prefix}{level}") for level in levels])
    return wide.where("_n = 1").drop("_n")


def crosstab(df: DataFrame, row: str, col: str, levels: list) -> DataFrame:
    """Two-way counts, zero-filled, null keys dropped."""
    d = df.where(qcol(row).isNotNull() & qcol(col).isNotNull())
    wide = d.groupBy(qcol(row).alias(row)).pivot(col, levels).agg(F.count(F.lit(1)))
    return wide.select(row, *[F.coalesce(F.col(f"`{lv}`"), F.lit(0)).cast("long").alias(str(lv)) for lv in levels])


def explode_delimited(df: DataFrame, col: str, sep: str, distinct: bool = False, name: str | None = None) -> DataFrame:
    """One row per list item of a delimited string; a null list keeps its row (item null)."""
    from tablecraft.functions.text import split_literal

    items = split_literal(col, sep, drop_empty=False)
    if distinct:
        items = F.array_distinct(items)
    return df.withColumn(name or col, F.explode_outer(items))


# --------------------------------------------------------------------------
# Quantiles by method
# --------------------------------------------------------------------------

def quantiles(df: DataFrame, col: str, probs: list[float], method: str = "linear", by: list[str] | None = None) -> DataFrame:
    """Quantiles per group: ``linear`` interpolation, or ``lower``, ``higher``, ``nearest``, ``midpoint``.

    Works on value counts: for position ``h = p (n - 1)`` the lower and higher
    order statistics are found from cumulative counts, then combined by the
    method, so no group is ever held whole.
    """
    by = by or []
    vc = df.where(qcol(col).isNotNull()).groupBy(*by, qcol(col).cast("double").alias("_v")).agg(F.count(F.lit(1)).alias("_w"))
    if method == "linear":
        q = vc.groupBy(*by).agg(F.percentile("_v", F.lit(list(map(float, probs))), F.col("_w")).alias("_q"))
        return q.select(*by, *[F.col("_q")[i].alias(f"q{i}") for i in range(len(probs))])
    w = Window.partitionBy(*by).orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    cum = vc.withColumn("_c", F.sum("_w").over(w)).withColumn("_n", F.sum("_w").over(Window.partitionBy(*by)))
    outs = []
    for i, p in enumerate(probs):
        h = F.lit(float(p)) * (F.col("_n") - 1)
        lo_rank, hi_rank = F.floor(h), F.ceil(h)  # zero-based ranks
        # The value holding zero-based rank r is the first with cumulative count > r.
        lo_v = F.min(F.when(F.col("_c") > lo_rank, F.col("_v")))
        hi_v = F.min(F.when(F.col("_c") > hi_rank, F.col("_v")))
        frac = F.first(h - F.floor(h))
        if method == "lower":
            e = lo_v
        elif method == "higher":
            e = hi_v
        elif method == "midpoint":
            e = (lo_v + hi_v) / 2
        elif method == "nearest":
            # Round half to even on the position, as NumPy does.
            e = F.when(frac < 0.5, lo_v).when(frac > 0.5, hi_v).otherwise(
                F.when(F.first(F.floor(h)) % 2 == 0, lo_v).otherwise(hi_v))
        else:
            raise ValueError(f"unknown quantile method {method!r}")
        outs.append(e.alias(f"q{i}"))
    return cum.groupBy(*by).agg(*outs)


def percentile_rules(df: DataFrame, by: list[str], value: str, percents: list[int]) -> DataFrame:
    """Percentiles of whole numbers per group by five rules: one row per group and ``percent``.

    With the n values sorted from position 0, a percentile lies at position
    percent * (n - 1) / 100.  ``lower`` and ``higher`` are the values at the positions
    around it, ``nearest`` the nearer one (the even position if both are equally
    near), ``midpoint`` their mean, and ``linear`` lies between them in proportion.
    Positions are whole numbers and hundredths, so none is off by rounding.  Nulls
    are left out.  Distinct values and their counts are what a task sorts.
    """
    counts = df.where(qcol(value).isNotNull()).groupBy(*[qcol(c) for c in by], qcol(value).alias("_v")).agg(F.count("*").alias("_w"))
    group = Window.partitionBy(*[qcol(c) for c in by])
    upto = counts.withColumn("_upto", F.sum("_w").over(group.orderBy("_v"))).withColumn("_last", F.sum("_w").over(group) - 1)
    scaled = F.col("percent") * F.col("_last")
    below, rest = F.floor(scaled / 100), scaled % 100
    above = below + (rest > 0).cast("long")
    # The value at a position is the first that more values than that are up to.
    at = lambda position: F.min(F.when(F.col("_upto") > position, F.col("_v")))
    found = upto.withColumn("percent", F.explode(F.array(*[F.lit(p) for p in percents]))).groupBy(*[qcol(c) for c in by], "percent").agg(
        at(below).alias("lower"), at(above).alias("higher"), F.first(rest).alias("_rest"), F.first(below).alias("_below"))
    nearer_below = (F.col("_rest") < 50) | ((F.col("_rest") == 50) & (F.col("_below") % 2 == 0))
    return found.select(
        *[qcol(c) for c in by], "percent", "lower", "higher", F.when(nearer_below, F.col("lower")).otherwise(F.col("higher")).alias("nearest"),
        ((F.col("lower") + F.col("higher")) / 2).alias("midpoint"),
        (F.col("lower") + F.col("_rest") * (F.col("higher") - F.col("lower")) / 100).alias("linear"))
