"""General operators on small hand-built tables with odd rows."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tablecraft.functions.numbers import comma_count, decimal_number, impute_range, parse_number, round_ratio
from tablecraft.functions.text import clean_text, pairs_to_map, split_literal
from tablecraft.operators import tables as T
from tablecraft.operators import udf as U
from tablecraft.sources.readers import read_csv_locale, read_json_documents, sql_views


def test_cut_one_hot_and_membership(spark):
    df = spark.createDataFrame([(0.0, "a"), (17.0, "b"), (17.5, None), (200.0, "a"), (None, "c")], "x double, k string")
    got = [r["band"] for r in df.select(T.cut(F.col("x"), [0, 17, 24], ["young", "adult"]).alias("band")).collect()]
    assert got == [None, "young", "adult", None, None]
    oh = T.one_hot(df, "k", ["a", "b"]).select("k_a", "k_b").collect()
    assert [tuple(r) for r in oh] == [(1, 0), (0, 1), (0, 0), (1, 0), (0, 0)]
    assert T.filter_in(df, "k", ["a"], negate=True).count() == 3  # nulls are kept by the negated form
    keys = spark.createDataFrame([("a",), ("a",)], "id string")
    m = T.mark_membership(df, keys, "id", ["k"]).select("in_k", "exactly_one").collect()
    assert [r["in_k"] for r in m].count(True) == 2


def test_qcut_and_quantile_methods_match_numpy(spark):
    vals = [1, 2, 2, 3, 7, 7, 7, 9, 10, 15]
    df = spark.createDataFrame([(float(v),) for v in vals], "x double")
    probs = [0.1, 0.25, 0.5, 0.9]
    for method in ["linear", "lower", "higher", "nearest", "midpoint"]:
        got = T.quantiles(df, "x", probs, method).first()
        want = np.quantile(np.array(vals, dtype=float), probs, method=method)
        assert [got[f"q{i}"] for i in range(len(probs))] == pytest.approx(list(want)), method
    bins = T.qcut(df, "x", [0, 0.5, 1.0]).groupBy("bin").count().collect()
    assert {r["bin"]: r["count"] for r in bins} == {"1": 7, "2": 3}


def test_dedupe_first_keeps_the_first_row(spark):
    df = spark.createDataFrame([("t", 3, "c"), ("t", 1, "a"), ("u", 2, "b"), ("t", 1, "z")], "title string, k int, v string")
    got = sorted(tuple(r) for r in T.dedupe_first(df, ["title"], [F.col("k"), F.col("v")]).collect())
    assert got == [("t", 1, "a"), ("u", 2, "b")]


def test_joins_with_suffixes_indicator_and_alignment(spark):
    a = spark.createDataFrame([(1, "x"), (2, "y"), (2, "y2")], "k int, v string")
    b = spark.createDataFrame([(2, "p"), (3, "q")], "k int, v string")
    left = T.join_left(a, b, ["k"]).collect()
    assert len(left) == 3 and set(left[0].asDict()) == {"k", "v_x", "v_y"}
    tags = sorted((r["k"], r["_merge"]) for r in T.join_outer_indicator(a, b, ["k"]).collect())
    assert tags == [(1, "left_only"), (2, "both"), (2, "both"), (3, "right_only")]
    al = T.join_aligned(a.select(F.col("v").alias("l")), b.select(F.col("v").alias("r")),
                        [F.col("l")], [F.col("r")]).collect()
    assert [(r["l"], r["r"]) for r in al] == [("x", "p"), ("y", "q"), ("y2", None)]


def test_melt_stack_pivot_and_crosstab(spark):
    df = spark.createDataFrame([(1, 1.0, None), (2, None, 4.0)], "id int, a double, b double")
    assert T.melt(df, ["id"], ["a", "b"]).count() == 4
    st = T.stack(df, ["id"], ["a", "b"])
    assert sorted(tuple(r) for r in st.collect()) == [(1, "a", 1.0), (2, "b", 4.0)]
    back = T.pivot_strict(st, ["id"], "variable", "value", ["a", "b"])
    assert sorted(tuple(r) for r in back.collect()) == [(1, 1.0, None), (2, None, 4.0)]
    dup = st.unionByName(st)
    with pytest.raises(Exception):
        T.pivot_strict(dup, ["id"], "variable", "value", ["a", "b"]).collect()
    ct = T.crosstab(spark.createDataFrame([("r", "F"), ("r", "M"), ("r", "M"), (None, "M"), ("s", None)], "a string, b string"),
                    "a", "b", ["F", "M"]).collect()
    assert [tuple(r) for r in ct] == [("r", 1, 2)]


def test_explode_delimited_keeps_null_lists(spark):
    df = spark.createDataFrame([(1, "a, b, a"), (2, None)], "id int, tags string")
    got = sorted((r["id"], r["tags"]) for r in T.explode_delimited(df, "tags", ", ", distinct=True).collect())
    assert got == [(1, "a"), (1, "b"), (2, None)]


def test_standardize_and_reverse_scale(spark):
    df = spark.createDataFrame([(1.0, 5.0), (3.0, 5.0), (None, 5.0)], "a double, c double")
    z = T.standardize(df, ["a", "c"]).collect()
    assert [r["a"] for r in z] == [-1.0, 1.0, None] and [r["c"] for r in z] == [0.0, 0.0, 0.0]
    assert [r["a"] for r in T.reverse_scale(df, ["a"]).collect()] == [2.0, 0.0, None]


def test_number_and_text_helpers(spark):
    df = spark.createDataFrame([("1,234", "$12.50", "320 pages", "3-7", "k", "Ann [2] Bee"),
                                ("12,34x", "n/a", "", "9-2", "j", None)], "a string, b string, c string, r string, k string, t string")
    r = df.select(comma_count("a").alias("a"), parse_number("b").alias("b"),
                  decimal_number(F.regexp_extract("c", "^([0-9]+)", 1)).alias("c"),
                  impute_range("r", "k", 3).alias("r"), clean_text("t").alias("t")).collect()
    assert (r[0]["a"], r[0]["b"], r[0]["c"], r[0]["t"]) == (1234, 12.5, 320.0, "Ann  Bee")
    assert 3 <= r[0]["r"] <= 7 and r[1]["r"] is None and r[1]["a"] is None and r[1]["b"] is None
    q = spark.range(1).select(round_ratio(F.lit(1), F.lit(8), 2).alias("x"), round_ratio(F.lit(1), F.lit(0), 2).alias("z")).first()
    assert float(q["x"]) == 0.13 and q["z"] is None
    cells = spark.createDataFrame([(["skip1", "skip2", "k1", "v1", "k2", "v2", "k1", "v3"],)], "c array<string>")
    assert cells.select(pairs_to_map("c", 2).alias("m")).first()["m"] == {"k1": "v3", "k2": "v2"}
    s = spark.createDataFrame([("a, , b, ",)], "s string").select(split_literal("s", ", ").alias("x")).first()["x"]
    assert s == ["a", "b"]


def test_locale_csv_json_documents_and_sql_views(spark, scratch):
    p = f"{scratch}/loc.csv"
    with open(p, "w") as f:
        f.write("name;price\nA;1.234,5\nB;oops\n")
    got = [tuple(r) for r in read_csv_locale(spark, p, ["price"]).collect()]
    assert got == [("A", 1234.5), ("B", None)]
    j = f"{scratch}/doc.json"
    with open(j, "w") as f:
        f.write('{"rows": [{"a": 1, "b": "x"}, {"a": 2, "b": null}]}')
    docs = read_json_documents(spark, j, "rows array<struct<a: int, b: string>>", records_field="rows")
    assert [tuple(r) for r in docs.collect()] == [(1, "x"), (2, None)]
    out = sql_views(spark, "SELECT a FROM t WHERE b = :b", {"t": docs}, {"b": "x"})
    assert [r["a"] for r in out.collect()] == [1]


def test_udf_escape_hatches(spark):
    df = spark.createDataFrame([(i % 3, float(i)) for i in range(30)], "k int, v double").repartition(4)
    doubled = U.apply_column(df, "v", lambda s, f: s * f, "double", "v2", f=2.0)
    assert doubled.agg(F.sum("v2")).first()[0] == pytest.approx(2 * sum(range(30)))
    kept = U.filter_rows(df, ["k", "v"], lambda p: p["v"] > p["k"] * 10)
    assert kept.count() == sum(1 for i in range(30) if i > (i % 3) * 10)
    fm = U.flat_map_rows(df, lambda b: b.loc[b.index.repeat(b["k"])], "k int, v double")
    assert fm.count() == sum(i % 3 for i in range(30))

    def partial(b: pd.DataFrame) -> pd.DataFrame:
        return b.groupby("k", as_index=False).agg(s=("v", "sum"), n=("v", "size"))

    def merge(p: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"k": [p["k"].iloc[0]], "mean": [p["s"].sum() / p["n"].sum()]})

    means = {r["k"]: r["mean"] for r in U.reduce_groups(df, ["k"], partial, "k int, s double, n long", merge,
                                                         "k int, mean double").collect()}
    assert means == {k: pytest.approx(np.mean([i for i in range(30) if i % 3 == k])) for k in range(3)}


def test_small_helpers_on_odd_rows(spark, scratch):
    from tablecraft.operators.windows import lag_pairs, run_sequence
    from tablecraft.sources.readers import json_column, json_path, read_csv_typed
    from tablecraft.sources.writers import write_jsonl

    df = spark.createDataFrame([(1, "a b", 3.0, '{"p": {"q": [7, 8]}}'), (2, "c", None, None), (3, "d", 9.0, "{bad")],
                               "id int, `odd name` string, v double, js string")
    p = T.project(df, keep=["id", "odd name", "v"], rename={"odd name": "name"})
    assert p.columns == ["id", "name", "v"]
    masked = T.mask_cells(p, ["v"], lambda c: c < 5).collect()
    assert [r["v"] for r in masked] == [3.0, None, None]
    lab = p.select(T.recode(F.col("v"), [(F.col("v") > 5, "high"), (F.col("v") > 0, "low")], "none").alias("l")).collect()
    assert [r["l"] for r in lab] == ["low", "none", "high"]
    got = df.select(json_path("js", "$.p.q[1]").alias("x")).collect()
    assert [r["x"] for r in got] == ["8", None, None]
    parsed = json_column(df, "js", "p struct<q: array<int>>").select("js.p.q").collect()
    assert parsed[0][0] == [7, 8] and parsed[1][0] is None
    seq = run_sequence(p, [], [F.col("id")]).orderBy("id").collect()
    assert [r["position"] for r in seq] == [0, 1, 2]
    lag = lag_pairs(p, [], [F.col("id")], "v", "prev").orderBy("id").collect()
    assert [(r["id"], r["prev"]) for r in lag] == [(2, 3.0), (3, None)]
    write_jsonl(p, f"{scratch}/j")
    assert spark.read.json(f"{scratch}/j").count() == 3
    p.write.option("header", "true").csv(f"{scratch}/c")
    typed = read_csv_typed(spark, f"{scratch}/c", "id int, name string, v double")
    assert sorted(r["id"] for r in typed.collect()) == [1, 2, 3]
    dim = spark.createDataFrame([(1, "x"), (3, "z")], "key int, label string")
    facts = spark.createDataFrame([(1, 3), (2, 1)], "buyer int, seller int")
    lk = T.lookup_dimension(facts, dim, "key", {"buyer": "b_", "seller": "s_"}, ["label"]).orderBy("buyer").collect()
    assert [(r["b_label"], r["s_label"]) for r in lk] == [("x", "z"), (None, "x")]
    top = T.keep_top_groups(spark.createDataFrame([("a",), ("a",), ("b",), ("c",), ("c",)], "g string"), "g", 1)
    assert [r["g"] for r in top.collect()] == ["a", "a"]
