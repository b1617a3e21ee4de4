"""File-based jobs: raw JSON lines / CSV / text in, ordered reports and typed tables out."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from tablecraft.plans import books, hotels, matches, stops, tags
from tablecraft.sources.tables import read_table


def _one_file(folder):
    parts = [p for p in glob.glob(os.path.join(folder, "part-*")) if os.path.getsize(p) >= 0]
    assert len(parts) == 1
    return open(parts[0]).read().splitlines()


def test_hotel_reports_from_json_lines(spark, sf_small, scratch):
    h, r = os.path.join(scratch, "hotels"), os.path.join(scratch, "reviews")
    read_table(spark, sf_small, "hotels").write.json(h)
    read_table(spark, sf_small, "hotel_reviews").write.json(r)
    out = os.path.join(scratch, "top")
    df = hotels.report_from_jsonl(spark, h, r, out, "top_rated")
    lines = _one_file(out)
    assert lines[0].split("\t") == df.columns
    want = [str(x["offering_id"]) for x in hotels.hotel_top_rated(spark, sf_small).collect()]
    assert [line.split("\t")[0] for line in lines[1:]] == want


def test_review_ingest_rerun_replaces_output(spark, sf_small, scratch):
    h, r = os.path.join(scratch, "hotels"), os.path.join(scratch, "reviews")
    read_table(spark, sf_small, "hotels").write.json(h)
    read_table(spark, sf_small, "hotel_reviews").write.json(r)
    out, bad = os.path.join(scratch, "clean"), os.path.join(scratch, "bad")
    for _ in range(2):
        hotels.ingest_reviews_jsonl(spark, h, r, out, bad)
    clean = spark.read.parquet(out)
    assert "review_year" in clean.columns
    assert clean.count() == clean.select("id").distinct().count()
    raw = read_table(spark, sf_small, "hotel_reviews")
    valid_ids = clean.select("id").distinct().count()
    bad_ids = spark.read.parquet(bad).select("id").distinct().count()
    assert valid_ids + bad_ids == raw.select("id").distinct().count()


def test_match_csv_ingest_and_report(spark, sf_small, scratch):
    csv = os.path.join(scratch, "players.csv")
    read_table(spark, sf_small, "match_players").write.option("header", "true").csv(csv)
    typed, bad = os.path.join(scratch, "typed"), os.path.join(scratch, "bad")
    matches.ingest_match_csv(spark, csv, typed, bad)
    raw = read_table(spark, sf_small, "match_players")
    assert spark.read.parquet(typed).count() == matches.match_players_typed(spark, sf_small).count()
    assert spark.read.parquet(bad).count() == matches.quarantined_players(raw).count()
    out = os.path.join(scratch, "gap")
    df = matches.report_from_csv(spark, csv, out, "matchup_largest_gap")
    lines = _one_file(out)
    assert len(lines) == df.count()
    diffs = [int(x.split("\t")[2]) for x in lines]
    assert diffs == sorted(diffs, reverse=True)


def test_book_and_stop_and_tag_jobs(spark, sf_small, scratch):
    j = os.path.join(scratch, "books")
    read_table(spark, sf_small, "book_reviews").write.json(j)
    typed, bad = os.path.join(scratch, "typed"), os.path.join(scratch, "bad")
    books.ingest_book_jsonl(spark, j, typed, bad)
    n = read_table(spark, sf_small, "book_reviews").count()
    assert spark.read.parquet(typed).count() + spark.read.parquet(bad).count() == n
    rep = os.path.join(scratch, "rep")
    books.author_category_report(spark, j, rep)
    lines = [x for p in sorted(glob.glob(os.path.join(rep, "part-*"))) for x in open(p).read().splitlines()]
    assert len(lines) == books.book_author_category_ratings(spark, sf_small).count()

    s = os.path.join(scratch, "stops.csv")
    read_table(spark, sf_small, "stops").write.option("header", "true").csv(s)
    st, sb = os.path.join(scratch, "st"), os.path.join(scratch, "sb")
    stops.ingest_stops_csv(spark, s, st, sb)
    assert spark.read.parquet(st).count() + spark.read.parquet(sb).count() == read_table(spark, sf_small, "stops").count()

    t = os.path.join(scratch, "tags.txt")
    read_table(spark, sf_small, "tag_lines").select(F.col("line").alias("value")).write.text(t)
    out, skipped = os.path.join(scratch, "avg"), os.path.join(scratch, "skipped")
    tags.daily_tag_average_job(spark, t, out, skipped)
    got = spark.read.option("sep", "\t").csv(out).count()
    assert got == tags.tag_daily_average(spark, sf_small).count()


def test_named_tables_are_replaced_not_appended(spark, sf_small, scratch):
    from tablecraft.plans import crowd, movies, schools

    for _ in range(2):
        t = schools.save_state_panel(spark, sf_small, "test_state_finance", path=os.path.join(scratch, "sf"))
    assert t.count() == schools.state_finance_by_year(spark, sf_small).count()
    items = crowd.save_item_table(spark, sf_small, "test_crowd_items", path=os.path.join(scratch, "ci"))
    assert items.count() == read_table(spark, sf_small, "crowd_votes").select("input_id").distinct().count()
    movies.save_normalized_tables(spark, sf_small, "test_movie", root=os.path.join(scratch, "mv"))
    films = spark.table("test_movie_films")
    assert films.count() == read_table(spark, sf_small, "movies").count()
    bridged = sum(spark.table(f"test_movie_{f}").count() for f in movies.LIST_FIELDS)
    assert bridged == movies.movie_normalize_tables(spark, sf_small).count()


def _lines(folder):
    return [x for p in sorted(glob.glob(os.path.join(folder, "part-*"))) for x in open(p).read().splitlines()]


def test_text_line_jobs_write_rows_in_order(spark, sf_small, scratch):
    from tablecraft.plans import crowd, review_text, schools

    wc = os.path.join(scratch, "wc")
    review_text.word_count_job(spark, sf_small, wc)
    got = [tuple(x.split("\t")) for x in _lines(wc)]
    want = [(r["word"], str(r["count"])) for r in review_text.review_word_count(spark, sf_small).collect()]
    assert got == want

    va = os.path.join(scratch, "va")
    crowd.vote_agreement_job(spark, sf_small, va)
    lines = _one_file(va)
    assert lines[0] == "label\tthreshold\tshare" and len(lines) == 10

    pd_ = os.path.join(scratch, "pd")
    stops.precinct_disparity_job(spark, sf_small, pd_)
    pcts = [int(x.split("\t")[0]) for x in _lines(pd_)]
    assert pcts == sorted(pcts) and len(pcts) == stops.precinct_stop_disparity(spark, sf_small).count()

    for job, query in [(schools.spending_attainment_job, schools.spending_vs_attainment),
                       (schools.spending_employment_job, schools.spending_vs_employment)]:
        out = os.path.join(scratch, job.__name__)
        job(spark, sf_small, out)
        keys = [tuple(x.split(",")[:2]) for x in _lines(out)]
        assert keys == [(r["state"], str(r["year"])) for r in query(spark, sf_small).collect()]

    csv = os.path.join(scratch, "stops.csv")
    read_table(spark, sf_small, "stops").write.option("header", "true").csv(csv)
    rates = os.path.join(scratch, "rates")
    stops.outcome_rates_job(spark, csv, rates, min_stops=0)
    counts = [int(x.split("\t")[1]) for x in _lines(rates)]
    assert counts == sorted(counts) and sum(counts) == read_table(spark, sf_small, "stops").count()


def test_labelling_samples_write_one_csv(spark, sf_small, scratch):
    from tablecraft.plans import crowd

    out = os.path.join(scratch, "sample")
    sample = books.book_review_sample_strata(spark, sf_small)
    books.write_sample_csv(sample, out)
    back = spark.read.option("header", "true").option("escape", '"').option("multiLine", "true").csv(out)
    assert len(glob.glob(os.path.join(out, "part-*"))) == 1 and back.count() == sample.count()
    posts = os.path.join(scratch, "posts")
    crowd.write_post_sample(crowd.post_sample_by_month(spark, sf_small), posts)
    assert len(glob.glob(os.path.join(posts, "part-*"))) == 1


def test_pages_with_nested_tables_and_broken_sections_are_read():
    from tablecraft.functions.html import read_page

    nested = read_page("<table><tr><td>a<table><tr><td>b</table>c<td>d</table>")
    assert nested.tables == [[["b"]], [["ac", "d"]]]
    assert read_page("<title>t</title><![foo[ x> <a href='u'>").hrefs == ["u"]
    assert read_page(None).title is None and read_page("<td>x</td></table>").tables == []


def test_single_odd_rows_do_not_end_match_and_book_jobs(spark):
    from tablecraft.plans import books, matches

    players = [("1", "2", "1", "9000000000000000000", "0", "1", "0", "c", "99999999999999999", "5"),
               ("12\n", "2", "1", "1", "0", "1", "0", "c", "0", "5")]
    df = spark.createDataFrame(players, ", ".join(f"{c} string" for c in matches.RAW_COLUMNS))
    typed = matches.typed_players(df).collect()
    assert [(r.summoner_id, r.time_created) for r in typed] == [(1, None)]
    assert matches.usable_rows(df).count() == 1
    reviews = [("a", "t", "x", "y", None, "1/2", 5.0, 10**17, "s", "r"), ("a", "t", "x", "y", None, "1/2\n", 5.0, 0, "s", "r")]
    rows = books.typed_reviews(spark.createDataFrame(reviews, (
        "id string, title string, authors string, categories string, user_id string, review_helpfulness string, "
        "review_score double, review_time long, review_summary string, review_text string"))).collect()
    assert [r.reviewed_at for r in rows] == [None]


def test_regression_and_histogram_at_their_limits(spark):
    from tablecraft.operators import stats as S

    flat = spark.createDataFrame([(10.1, float(i)) for i in range(17)], "x double, y double")
    fit = S.simple_regression(S.regression_sums(flat, [], flat.x, flat.y), [])
    assert fit.first().slope is None
    assert [r.estimate for r in S.ols_table(fit, "x").collect()] == [None, None]
    lengths = spark.createDataFrame([(0,), (33,), (33,), (44,)], "length long")
    counts = {r.bin: r["count"] for r in S.equal_width_histogram(lengths, "length", 20).collect()}
    assert counts[16] == 2
