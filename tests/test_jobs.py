"""Jobs on small hand-built tables, including odd rows, checked against brute force."""

from __future__ import annotations

import datetime as dt
import glob
import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tablecraft.functions.porter import stem
from tablecraft.functions.text import words
from tablecraft.operators.sampling import sample_rows, sample_strata
from tablecraft.operators.windows import daily_spine
from tablecraft.plans import books, crowd, hotels, matches, pages, review_text, stops, tags
from tablecraft.sources.tables import SCHEMAS


def reviews_df(spark, rows):
    """Made-up review rows for the tests, from (id, offering_id, rating, text, date) tuples."""
    full = []
    for rid, hotel, rating, text, day in rows:
        full.append((rid, hotel, f"a{rid % 3}", None, 20, day, 3, rating, None, "t", text, None, day))
    return spark.createDataFrame(full, SCHEMAS["hotel_reviews"])


D0 = dt.datetime(2010, 1, 5)


def test_tokens_follow_the_word_rule(spark):
    # Made-up sentences for the test.
    df = spark.createDataFrame([("l'été 'x' don't  a_b 42\tRoom room",)], "t string")
    assert df.select(words("t").alias("w")).first()["w"] == ["l'été", "x", "don't", "a_b", "42", "Room", "room"]


def test_word_count_counts_each_review_once(spark):
    r = reviews_df(spark, [(1, 10, 4.0, "Room room. Room!", D0), (1, 10, 4.0, "Room room. Room!", D0),
                           (2, 10, None, "room", D0)])
    got = {x["word"]: x["count"] for x in review_text.word_counts(r).collect()}
    assert got == {"Room": 2, "room": 2}


def test_corpus_size_and_prefix_lines(spark):
    text = "The first\n\n  Then\tmore\nThe end "
    r = reviews_df(spark, [(1, 10, 4.0, text, D0), (1, 10, 4.0, text, D0)])
    c = review_text.corpus_size(r).first()
    assert (c["lines"], c["words"], c["chars"]) == (4, 6, len(text) - 3)
    got = sorted((x["line_no"], x["line"]) for x in review_text.lines_with_prefix(r, "T").collect())
    assert got == [(0, "The first"), (3, "The end ")]


def test_top_words_approx_bounds_against_exact_counts(spark):
    # Made-up texts: one very frequent word, a handful of common ones and a long tail.
    rows = []
    for i in range(400):
        rows.append((i, 10, 4.0, " ".join(["hot"] * 5 + [f"w{i % 7}"] * 2 + [f"rare{i}"]), D0))
    r = reviews_df(spark, rows).repartition(6)
    exact = Counter()
    for _, _, _, t, _ in rows:
        exact.update(re.findall(r"\w+", t))
    total = sum(exact.values())
    got = {x["word"]: x["approx_count"] for x in review_text.top_words(r).collect()}
    for w, c in exact.items():
        if c >= 0.001 * total:
            assert w in got
        if c < 0.0005 * total:
            assert w not in got
    for w, a in got.items():
        assert abs(a - exact[w]) <= 0.0005 * total


def test_porter_examples_from_the_paper():
    pairs = {"caresses": "caress", "ponies": "poni", "agreed": "agre", "motoring": "motor", "hopping": "hop",
             "filing": "file", "happy": "happi", "relational": "relat", "generalizations": "gener",
             "adjustment": "adjust", "adoption": "adopt", "controll": "control", "rate": "rate"}
    assert {w: stem(w) for w in pairs} == pairs


def test_stem_counts_use_ascii_words_of_four_letters(spark):
    r = reviews_df(spark, [(1, 10, 4.0, "Hopping hopping hop café Ponies ponies", D0)])
    got = {(x["stem"]): x["count"] for x in review_text.stem_counts(r, by_year=False).collect()}
    assert got == {"hop": 2, "poni": 2}


def test_exact_size_samples_are_reproducible(spark):
    df = spark.createDataFrame([(i % 5, f"r{i}") for i in range(200)] + [(9, "dup"), (9, "dup")], "s int, v string")
    a = sample_rows(df, 30, seed=1).collect()
    b = sample_rows(df.repartition(7), 30, seed=1).collect()
    assert len(a) == 30 and sorted(a) == sorted(b)
    assert sample_rows(df, 10_000, seed=1).count() == df.count()
    strata = sample_strata(df, F.col("s"), {0: 3, 1: 100, 9: 5, 7: 2}, seed=4)
    sizes = Counter(r["s"] for r in strata.collect())
    assert sizes == {0: 3, 1: 40, 9: 2}


def test_majority_shares_example(spark):
    t = dt.datetime(2018, 3, 2)
    rows = []
    # Made-up assignments: post 1 votes (supports, supports, opposes); post 2 (supports, opposes, neutral).
    for i, (post, lab) in enumerate([(1, "s"), (1, "s"), (1, "o"), (2, "s"), (2, "o"), (2, "n")]):
        rows.append((f"a{i}", "h", "w", post, t, "x", lab == "s", lab == "o", lab == "n", post == 1 and i == 0, 5))
    votes = spark.createDataFrame(rows, SCHEMAS["crowd_votes"])
    got = {r["label"]: r["share"] for r in crowd.majority_shares_by_month(votes).collect()}
    assert got == {"supports": 0.5, "opposes": 0.0, "neutral": 0.0, "none": 0.5}
    tr = {r["majority"]: (r["n_items"], r["targeted_share"]) for r in crowd.targeted_rate(votes).collect()}
    assert tr == {"supports": (1, 1.0), "none": (1, 0.0)}


def _players(spark, rows):
    """Made-up raw match rows for the tests."""
    return spark.createDataFrame(rows, SCHEMAS["match_players"])


def test_normalized_scores_example(spark):
    # Made-up match rows: team (m1, winner 1) scores 3 and -3, team (m1, 0) scores -1 and -3.
    rows = [("1", "1", "1", "1", "0", "1", "0", "c", "1000", "60"),
            ("2", "1", "1", "0", "1", "0", "1", "c", "1000", "60"),
            ("3", "1", "0", "0", "1", "2", "2", "c", "1000", "60"),
            ("4", "1", "0", "0", "1", "0", "3", "c", "1000", "60"),
            ("4", "1", "0", "0", "1", "0", "3", "c", "1000", "60"),
            ("5", "x", "0", "0", "1", "0", "3", "c", "1000", "60")]
    got = {r["summoner_id"]: r["avg_nor_score"] for r in matches.normalized_member_scores(_players(spark, rows), 1).collect()}
    assert got == {1: 3, 2: -3, 3: 0, 4: 0}
    q = matches.quarantined_players(_players(spark, rows)).collect()
    assert len(q) == 1 and "match_id" in q[0]["reason"]


def test_largest_gap_keeps_ties_and_orders_ids(spark):
    rows = [("10", "7", "1", "5", "0", "0", "2", "c", "1", "1"), ("11", "7", "0", "0", "0", "0", "2", "c", "1", "1"),
            ("12", "7", "1", "0", "0", "0", "3", "c", "1", "1"), ("13", "7", "0", "5", "0", "0", "3", "c", "1", "1"),
            ("14", "7", "1", "1", "0", "0", "4", "c", "1", "1")]
    got = [tuple(r) for r in matches.largest_matchup_gap(_players(spark, rows)).collect()]
    assert got == [(7, 2, 10, 11, 10), (7, 3, 10, 13, 12)]


def test_book_ratings_cross_product_and_unknowns(spark):
    # Made-up reviews covering null user, null summary, 0/0 votes, lists with a trailing separator.
    rows = [("b1", "T", "Ann, Bob", "Fic, ", "u1", "3/4", 4.0, 0, "s", "x"),
            ("b1", "T", None, "Fic", None, "1/1", 5.0, 0, "s", "x"),
            ("b2", "T", "Ann", "Fic", "u2", "0/0", 1.0, 0, "s", "x"),
            ("b3", "T", "Ann", "Fic", "u3", "1/1", 1.0, 0, None, "x"),
            ("b4", "T", "Ann", "Fic", "u4", "1/9", 1.0, 0, "s", "x"),
            ("b5", "T", "Ann", "Fic", "u5", "x/9", 1.0, 0, "s", "x")]
    df = spark.createDataFrame(rows, SCHEMAS["book_reviews"])
    got = {(r["author"], r["category"]): tuple(r)[2:] for r in books.author_category_ratings(df).collect()}
    assert got == {("Ann", "Fic"): (4.0, 1, 1, 0), ("Bob", "Fic"): (4.0, 1, 1, 0), ("Unknown", "Fic"): (5.0, 1, 0, 1)}
    typed, bad = books.typed_reviews(df), books.quarantined_reviews(df)
    assert typed.count() + bad.count() == df.count()
    assert [r["author_list"] for r in typed.where("id = 'b1'").orderBy("review_score").collect()] == [["Ann", "Bob"], None]


def test_tag_lines_skip_malformed_and_pair_tags(spark):
    # Made-up posting lines, including a header, an empty tag field and non-numeric votes.
    lines = ["date\ttags\tupvotes", "2015-01-01\tdon't, a, b\t3", "2015-01-01\ta, b, a\t4.0\t", "2015-01-02\t\t5",
             "2015-01-02\ta\tn/a", "", "2015-01-03\tb, a\t1"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    avg = {(r["date"], r["tag"]): r["avg_upvotes"] for r in tags.daily_tag_average(df).collect()}
    assert avg == {("2015-01-01", "dont"): 3.0, ("2015-01-01", "a"): 3.67, ("2015-01-01", "b"): 3.5, ("2015-01-03", "b"): 1.0,
                   ("2015-01-03", "a"): 1.0}
    assert tags.skipped_lines(df).count() == 4
    pairs = {(r["tag_a"], r["tag_b"]): r["n_lines"] for r in tags.cooccurring_pairs(df, 1).collect()}
    assert pairs == {("a", "b"): 3, ("a", "dont"): 1, ("b", "dont"): 1}


def test_stop_rates_and_chi_square(spark):
    rows = []
    for i, (race, fr) in enumerate([("B", "Y")] * 30 + [("B", "N")] * 10 + [("W", "Y")] * 10 + [("W", "N")] * 30 + [(" ", "Y")]):
        rows.append(("2009", " 1", str(i), "01022009", "x", "N", "N", fr, "N", "N", "M", race, "30"))
    df = spark.createDataFrame(rows, SCHEMAS["stops"])
    chi = stops.race_frisk_chi_square(df).first()
    # 2x2 table [[30, 10], [10, 30]] with Yates correction: 4 * 9.5^2 / 20.
    assert (chi["n"], chi["dof"]) == (80, 1)
    assert chi["statistic"] == pytest.approx(4 * 9.5 ** 2 / 20)
    rates = {r["race"]: float(r["frisk_ratio"]) for r in stops.outcome_rates(df, 0).collect()}
    assert rates == {"B": 0.75, "W": 0.25, " ": 1.0}


def test_page_reader_handles_messy_markup(spark):
    # Made-up pages: entities, upper-case tags, links inside scripts and comments, no title.
    html = ("<HTML><head><TITLE> Caf&eacute; &amp;\n  Bar </TITLE><script>var a='<a href=\"http://no\">';</script></head>"
            "<body><!-- <a href='https://no'> --><A HREF=' https://yes.example/a '>x</A><a href='/rel'>r</a>"
            "<a name='n'>n</a><a href='http://x'>y</a><h2>Top <b>part</b></h2><ul><li>One<ul><li>inner</li></ul></li>"
            "<li>Two</ul><table><tr><th>k</th><th>v</th><tr><td>a</td><td>1</td><tr><td>a</td><td>2</td></table></body>")
    df = spark.createDataFrame([(1, "u", html), (2, "u", "<p>no title <a href=https://z>z</a>"), (3, "u", None)],
                               SCHEMAS["pages"])
    got = {r["page_id"]: (r["title"], r["n_links"]) for r in pages.title_links(df).collect()}
    assert got == {1: ("Café & Bar", 2), 2: (None, 1), 3: (None, 0)}
    s = {r["page_id"]: r for r in pages.structured_extract(df).collect()}[1]
    assert s["first_heading"] == "Top part"
    assert s["outline"] == ["One", "Two"]
    assert s["key_values"] == {"a": "2"}
    assert s["tables"] == [[{"k": "a", "v": "1"}, {"k": "a", "v": "2"}]]


def test_review_ingest_partitions_every_row(spark):
    h = spark.createDataFrame([(10, 4.0, "c", "n", 1)], SCHEMAS["hotels"])
    r = reviews_df(spark, [(1, 10, 4.0, "a", D0), (1, 10, 4.0, "a", D0), (2, 11, 4.0, "b", D0), (3, 10, 7.0, "c", D0),
                           (4, 10, None, "d", D0)])
    clean = hotels.clean_reviews(h, r)
    bad = hotels.quarantined_reviews(h, r)
    assert sorted(x["id"] for x in clean.collect()) == [1, 4]
    assert sorted((x["id"], x["reason"]) for x in bad.collect()) == [
        (2, "offering_id matches no hotel"), (3, "ratings_overall outside 1 to 5")]


def test_daily_spine_fills_gaps(spark):
    r = reviews_df(spark, [(1, 10, 4.0, "a", dt.datetime(2010, 1, 1, 9)), (2, 10, 4.0, "a", dt.datetime(2010, 1, 4)),
                           (2, 10, 4.0, "a", dt.datetime(2010, 1, 4)), (3, 11, 4.0, "a", dt.datetime(2011, 5, 5))])
    got = sorted((x["offering_id"], x["day"].day, x["n_reviews"]) for x in hotels.daily_review_spine(r).collect())
    assert got == [(10, 1, 1), (10, 2, 0), (10, 3, 0), (10, 4, 1), (11, 5, 1)]


def test_daily_spine_of_odd_rows(spark):
    """Null days are left out, a null key's days are all zero and a repeated day stays repeated."""
    day = lambda d: dt.date(2012, 2, d)
    schema = "k int, day date, n bigint"
    counts = spark.createDataFrame(
        [(1, day(27), 2), (1, day(27), 3), (1, day(29), None), (1, None, 9), (None, day(3), 5), (None, day(5), 6), (2, None, 7)], schema)
    got = sorted(((r["k"] or 0, r["day"].day, r["n"]) for r in daily_spine(counts, "k", "day", "n").collect()))
    assert got == [(0, 3, 0), (0, 4, 0), (0, 5, 0), (1, 27, 2), (1, 27, 3), (1, 28, 0), (1, 29, 0)]
    assert daily_spine(spark.createDataFrame([], schema), "k", "day", "n").count() == 0


def test_daily_spine_shuffles_counts_not_the_series(spark):
    r = reviews_df(spark, [(1, 10, 4.0, "a", dt.datetime(2010, 1, 1)), (2, 10, 4.0, "a", dt.datetime(2019, 1, 1))])
    plan = hotels.daily_review_spine(r)._jdf.queryExecution().executedPlan().toString()
    assert "Generate" in plan and "Join" not in plan
    assert "Exchange" not in plan[:plan.index("Generate")], plan


def test_distinct_authors_exact_when_small(spark):
    h = spark.createDataFrame([(10, 4.0, "c1", "n", 1), (11, None, "c2", "n", 1)], SCHEMAS["hotels"])
    r = reviews_df(spark, [(i, 10 if i % 2 else 11, 4.0, "t", D0) for i in range(60)])
    got = {x["locality"]: (x["approx_authors"], x["n_reviews"]) for x in hotels.distinct_authors(h, r).collect()}
    assert got == {"c1": (3, 30), "c2": (3, 30)}


def test_report_writers_keep_order(spark, scratch):
    from tablecraft.sources.writers import write_delimited, write_lines

    df = spark.createDataFrame([(3, "c"), (1, None), (2, "b,\"q\"")], "k int, v string").orderBy("k")
    write_lines(df, os.path.join(scratch, "lines"), sep="\t", null_text="")
    text = "".join(open(p).read() for p in sorted(glob.glob(os.path.join(scratch, "lines", "part-*"))))
    assert text.splitlines() == ["1\t", "2\tb,\"q\"", "3\tc"]
    write_delimited(df, os.path.join(scratch, "csv"), sep=",", header=True, single_file=True)
    parts = glob.glob(os.path.join(scratch, "csv", "part-*"))
    assert len(parts) == 1
    back = spark.read.option("header", "true").option("escape", '"').csv(os.path.join(scratch, "csv"))
    assert [tuple(r) for r in back.collect()] == [("1", None), ("2", 'b,"q"'), ("3", "c")]


def test_qq_points_match_brute_force(spark):
    import math as _m

    from tablecraft.functions.distributions import norm_ppf

    rows = [(i, 100 + i % 9, float(1 + (i * 7) % 5), "t", D0) for i in range(90)]
    r = reviews_df(spark, rows)
    got = [(x["position"], x["value"], x["theoretical"]) for x in hotels.rating_qq_normal(r).orderBy("position").collect()]
    means = sorted(sum(v for _, h, v, _, _ in rows if h == k) / sum(1 for _, h, _, _, _ in rows if h == k)
                   for k in {h for _, h, _, _, _ in rows})
    n = len(means)
    mn = 0.5 ** (1 / n)
    m = [1 - mn] + [(i - 0.3175) / (n + 0.365) for i in range(2, n)] + [mn]
    assert [g[0] for g in got] == list(range(1, n + 1))
    assert [g[1] for g in got] == pytest.approx(means)
    assert [g[2] for g in got] == pytest.approx([norm_ppf(p) for p in m])
    assert not any(_m.isnan(g[2]) for g in got)


def test_hexbin_counts_sum_to_points(spark):
    rows = [(i, 10, float(1 + i % 5), "t", D0) for i in range(50)]
    r = reviews_df(spark, rows)
    cells = hotels.hexbin_counts(r, gridsize=5).collect()
    assert sum(c["count"] for c in cells) == 50
    assert all(c["lattice"] in (1, 2) for c in cells)


def test_text_lines_with_a_header_stay_unquoted(spark, scratch):
    from tablecraft.sources.writers import write_lines

    df = spark.createDataFrame([(2, 'x, "y"', None), (1, " pad ", 0.5)], "k int, v string, w double").orderBy("k")
    out = os.path.join(scratch, "h")
    write_lines(df, out, sep="\t", header=True, single_file=True)
    parts = glob.glob(os.path.join(out, "part-*"))
    assert len(parts) == 1
    assert open(parts[0]).read().splitlines() == ["k\tv\tw", "1\t pad \t0.5", '2\tx, "y"\t']
