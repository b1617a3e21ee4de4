"""Streaming jobs: results after stops and restarts equal the batch answer."""

from __future__ import annotations

import datetime as dt
import os

from tablecraft.sources.tables import SCHEMAS
from tablecraft.streaming import jobs
from tablecraft.streaming.versioned import VersionedTable


def _reviews(spark, rows):
    """Made-up review rows for the tests."""
    full = [(rid, hotel, "a", None, 1, day, 0, rating, None, "t", text, None, day) for rid, hotel, rating, text, day in rows]
    return spark.createDataFrame(full, SCHEMAS["hotel_reviews"])


def _drop_file(df, folder, name):
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def test_rating_upsert_survives_restart_without_double_counting(spark, scratch):
    landing, table, state = (os.path.join(scratch, x) for x in ("landing", "summary", "state"))
    d1, d2 = dt.datetime(2010, 1, 1), dt.datetime(2004, 6, 1)
    first = _reviews(spark, [(1, 10, 4.0, "Good room", d1), (2, 10, None, "ok", d1), (3, 11, 2.0, "bad", d1)])
    # The second file repeats review 1 (a crawl copy) and brings a late review for hotel 10.
    second = _reviews(spark, [(1, 10, 4.0, "Good room", d1), (4, 10, 5.0, "Good", d2), (5, 12, 3.0, "room", d2)])
    _drop_file(first, landing, "b=000")
    jobs.rating_upsert(spark, os.path.join(landing, "*"), table, state)
    mid = {r["offering_id"]: r["n_reviews"] for r in jobs.rating_summary(spark, table).collect()}
    assert mid == {10: 2, 11: 1}
    _drop_file(second, landing, "b=001")
    jobs.rating_upsert(spark, os.path.join(landing, "*"), table, state)
    jobs.rating_upsert(spark, os.path.join(landing, "*"), table, state)  # a restart with nothing new
    got = {r["offering_id"]: (r["n_reviews"], r["n_rated"], r["rating_sum"], r["avg_rating"], r["last_review_date"])
           for r in jobs.rating_summary(spark, table).collect()}
    assert got == {10: (3, 2, 9.0, 4.5, d1), 11: (1, 1, 2.0, 2.0, d1), 12: (1, 1, 3.0, 3.0, d2)}


def test_rating_upsert_keeps_reviews_without_hotel_rating_or_date(spark, scratch):
    landing, table, state = (os.path.join(scratch, x) for x in ("landing", "summary", "state"))
    d = dt.datetime(2010, 1, 1)
    _drop_file(_reviews(spark, [(1, None, 4.0, "a", d), (2, None, None, "b", None), (3, 10, None, None, None)]), landing, "b=000")
    _drop_file(_reviews(spark, [(4, 10, None, "c", None), (1, None, 4.0, "a", d), (1, None, 4.0, "a", d)]), landing, "b=001")
    _drop_file(_reviews(spark, []), landing, "b=002")
    jobs.rating_upsert(spark, os.path.join(landing, "*"), table, state)
    got = {tuple(r) for r in jobs.rating_summary(spark, table).collect()}
    assert got == {(None, 2, 1, 4.0, 4.0, d), (10, 2, 0, None, None, None)}


def test_rating_upsert_groups_each_batch_once(spark, scratch, monkeypatch):
    """The merge with the earlier summary groups by hotel, so grouping the batch before it would be a second shuffle."""
    landing, table, state = (os.path.join(scratch, x) for x in ("landing", "summary", "state"))
    plans, upsert = [], VersionedTable.upsert

    def watched(self, batch_id, delta, *columns):
        plans.append(delta._jdf.queryExecution().optimizedPlan().toString())
        upsert(self, batch_id, delta, *columns)

    monkeypatch.setattr(VersionedTable, "upsert", watched)
    _drop_file(_reviews(spark, [(1, 10, 4.0, "a", dt.datetime(2010, 1, 1))]), landing, "b=000")
    jobs.rating_upsert(spark, os.path.join(landing, "*"), table, state)
    assert len(plans) == 1 and "Aggregate" not in plans[0]


def test_word_count_stream_counts_each_review_once(spark, scratch):
    landing, table, state = (os.path.join(scratch, x) for x in ("landing", "counts", "state"))
    d = dt.datetime(2010, 1, 1)
    _drop_file(_reviews(spark, [(1, 10, 4.0, "Room room", d)]), landing, "b=000")
    jobs.word_count_stream(spark, os.path.join(landing, "*"), table, state)
    _drop_file(_reviews(spark, [(1, 10, 4.0, "Room room", d), (2, 10, 4.0, "room l'été", d)]), landing, "b=001")
    jobs.word_count_stream(spark, os.path.join(landing, "*"), table, state)
    got = {r["word"]: r["count"] for r in jobs.word_counts(spark, table).collect()}
    assert got == {"Room": 1, "room": 2, "l'été": 1}


def test_tag_average_stream_matches_batch(spark, scratch):
    landing, table, state = (os.path.join(scratch, x) for x in ("landing", "sums", "state"))
    # Made-up posting lines.
    batch1 = ["2015-01-01\ta, b\t3", "bad line", "2015-01-01\ta\t4"]
    batch2 = ["2015-01-01\ta, b\t3", "2015-01-02\tc'd\t1.5"]
    spark.createDataFrame([(x,) for x in batch1], "value string").coalesce(1).write.text(os.path.join(landing, "f1"))
    jobs.tag_average_stream(spark, os.path.join(landing, "*"), table, state)
    spark.createDataFrame([(x,) for x in batch2], "value string").coalesce(1).write.text(os.path.join(landing, "f2"))
    jobs.tag_average_stream(spark, os.path.join(landing, "*"), table, state)
    got = {(r["date"], r["tag"]): (r["n_lines"], r["avg_upvotes"]) for r in jobs.tag_averages(spark, table).collect()}
    assert got == {("2015-01-01", "a"): (3, 3.33), ("2015-01-01", "b"): (2, 3.0), ("2015-01-02", "cd"): (1, 1.5)}


def test_versioned_table_replay_is_idempotent(spark, scratch):
    from tablecraft.streaming.versioned import committed_versions

    t = VersionedTable(spark, os.path.join(scratch, "t"), "k string, n bigint")
    d0 = spark.createDataFrame([("a", 1), ("b", 2)], "k string, n bigint")
    d1 = spark.createDataFrame([("a", 5)], "k string, n bigint")
    t.upsert(0, d0, ["k"], ["n"])
    t.upsert(1, d1, ["k"], ["n"])
    t.upsert(1, d1, ["k"], ["n"])  # the same micro-batch replayed after a failure
    assert {r["k"]: r["n"] for r in t.latest().collect()} == {"a": 6, "b": 2}
    t.upsert(2, spark.createDataFrame([], "k string, n bigint"), ["k"], ["n"])
    assert committed_versions(spark, os.path.join(scratch, "t")) == [1, 2]
