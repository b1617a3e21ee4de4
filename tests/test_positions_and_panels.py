"""Positions, slices, checked pivots, several-predictor regression and follower draws on hand-built rows."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from sql_oracle import duck, normalize, rows_of, sorted_rows
from stored_tables import data_root
from tablecraft.functions.distributions import t_sf_two_sided
from tablecraft.operators import stats, tables, windows
from tablecraft.plans import contests, hotels, schools


def test_positions_in_groups_of_any_size(spark):
    rows = [(None if i % 10 == 0 else 1 if i % 3 else i % 7, i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g int, v int").repartition(7)
    got = sorted(map(tuple, windows.group_position(df, ["g"], [F.desc("v")], "place", size="n").collect()), key=lambda r: r[1])
    want = []
    for g, v in rows:
        own = [x for h, x in rows if h == g]
        want.append((g, v, sum(x >= v for x in own), len(own)))
    assert got == want


@pytest.mark.parametrize("start,stop", [(0, 5), (-5, None), (7, 12), (95, 200), (-3, -1), (200, None), (0, 0)])
def test_slices_like_those_of_a_list(spark, start, stop):
    df = spark.range(100).repartition(5).withColumn("v", -F.col("id"))
    assert [r.id for r in windows.slice_rows(df, [F.col("v")], start, stop).collect()] == list(range(99, -1, -1))[start:stop]


def test_conflicting_rows_are_set_aside_with_a_reason(spark):
    rows = [("a", None, 1, 5), ("a", None, 1, 5), ("a", None, 2, None), ("b", "x", 1, 7), ("b", "x", 1, 8), ("b", "x", 2, 9),
            ("c", "x", 1, 3), ("c", "x", 9, 3), ("c", "x", 9, 4), ("d", "x", None, 3)]
    df = spark.createDataFrame(rows, "k string, l string, y int, v int")
    wide = tables.pivot_checked(df, ["k", "l"], "y", "v", [1, 2, 3], prefix="y")
    assert wide.columns == ["k", "l", "y1", "y2", "y3"]
    assert sorted(map(tuple, wide.collect())) == [("a", None, 5, None, None), ("c", "x", 3, None, None)]
    aside = tables.pivot_conflicts(df, ["k", "l"], "y", [1, 2, 3]).collect()
    assert sorted((r.k, r.y or 0, r.v, r.reason) for r in aside) == [
        ("b", 1, 7, "several records for one y"), ("b", 1, 8, "several records for one y"), ("b", 2, 9, "several records for one y"),
        ("c", 9, 3, "y out of range"), ("c", 9, 4, "y out of range"), ("d", 0, 3, "y out of range")]


def test_every_district_row_is_in_the_panel_or_set_aside(spark, scratch):
    base = os.path.join(data_root(), "odd")
    districts = schools.read_table(spark, base, "school_districts")
    path = os.path.join(scratch, "aside")
    schools.quarantine_panel_rows(districts, path)
    aside = spark.read.parquet(path)
    kept = districts.distinct().join(schools.spending_panel(districts).select("state", "name"), ["state", "name"]).where("yrdata between 1992 and 2016")
    assert aside.count() + kept.count() == districts.distinct().count()


def test_regression_on_several_columns_matches_least_squares(spark):
    draw = np.random.default_rng(4)
    x = draw.normal(size=(60, 3)) * [1, 50, 0.1] + 7
    y = 2 + x @ [0.5, -1, 3] + draw.normal(size=60)
    df = spark.createDataFrame([(*map(float, r), float(v)) for r, v in zip(x, y)], "a double, b double, c double, y double")
    design = np.column_stack([np.ones(60), x])
    beta, rest, *_ = np.linalg.lstsq(design, y, rcond=None)
    errors = np.sqrt(np.diag(np.linalg.inv(design.T @ design)) * rest[0] / 56)
    got = stats.multiple_regression(df, "y", ["a", "b", "c"]).collect()
    assert [r.term for r in got] == ["intercept", "a", "b", "c"]
    for r, b, e in zip(got, beta, errors):
        assert (r.estimate, r.std_error, r.t_value) == pytest.approx((b, e, b / e), rel=1e-6)
        assert r.p_value == pytest.approx(t_sf_two_sided(b / e, 56), rel=1e-6)
        assert (r.r_squared, r.n) == (pytest.approx(1 - rest[0] / np.square(y - y.mean()).sum()), 60)


@pytest.mark.parametrize("column", ["5.0", "2 * a - b + 1", "a"])
def test_coefficients_that_are_not_unique_are_null(spark, column):
    df = spark.range(40).selectExpr("cast(id % 5 as double) a", "cast(id % 7 as double) b", "cast(id % 3 as double) y").withColumn("c", F.expr(column))
    for rows, y in ((df, "y"), (df.limit(4), "y"), (df.limit(0), "y"), (df.withColumn("y", F.lit(1.0)), "y")):
        got = stats.multiple_regression(rows, y, ["a", "b", "c"]).collect()
        assert len(got) == 4 and all(r.n == rows.count() and r.estimate is None and r.r_squared is None for r in got)


def test_aspect_regression_uses_complete_distinct_reviews(spark, sf_mid):
    n = duck(sf_mid).execute("""SELECT count(DISTINCT id) FROM hotel_reviews WHERE ratings_overall IS NOT NULL AND ratings.service IS NOT NULL
        AND ratings.cleanliness IS NOT NULL AND ratings.value IS NOT NULL AND ratings.location IS NOT NULL AND ratings.rooms IS NOT NULL
        AND ratings.sleep_quality IS NOT NULL""").fetchall()[0][0]
    got = hotels.aspect_driver_regression(spark, sf_mid).collect()
    assert {r.n for r in got} == {n} and len(got) == 7 and all(0 <= r.p_value <= 1 for r in got)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_follower_draws_stay_in_their_ranges(spark, folder):
    base = os.path.join(data_root(), folder)
    got = contests.contestant_wins_vs_followers(spark, base)
    want = [tuple(normalize(v) for v in r) for r in duck(base).execute(contests.WINS_AND_FOLLOWER_RANGES).fetchall()]
    assert sorted_rows(rows_of(got.drop("followers_estimate"))) == sorted_rows(want)
    assert got.where("(followers_low is null) <> (followers_estimate is null) or followers_estimate not between followers_low and followers_high").count() == 0


def test_follower_draws_depend_on_seed_and_id_alone(spark):
    ranges = ["10-19"] * 2000 + ["5-5", "9-3", "a-b", "1-2-3", " 1-2", "", None, "99999999999999999999-1"]
    people = spark.createDataFrame(list(enumerate(ranges)), "id long, followers string").withColumn("elite", F.lit(True))
    none = spark.createDataFrame([], "contest_id long, first_id long, second_id long, winner_id long")
    draws = lambda df, seed: {r.id: r.followers_estimate for r in contests.wins_vs_followers(none, df, seed).collect()}
    one = draws(people, 1)
    assert one == draws(people.orderBy(F.desc("id")).repartition(5), 1) != draws(people, 2)
    assert [one[i] for i in range(2000, 2008)] == [5, *[None] * 7]
    counts = np.bincount([one[i] - 10 for i in range(2000)], minlength=10)
    assert len(counts) == 10 and counts.min() > 140
