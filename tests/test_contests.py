"""Contest results against reference SQL and a closed form."""

from __future__ import annotations

import os

import duckdb
import pytest

from stored_tables import data_root
from tablecraft.plans import contests


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_head_to_head_matches_reference_sql(spark, folder):
    base = os.path.join(data_root(), folder)
    db = duckdb.connect()
    for table in ("contests", "contestants"):
        db.sql(f"CREATE VIEW {table} AS SELECT * FROM '{base}/{table}.parquet'")
    row = contests.contest_head_to_head(spark, base).first()
    want = db.sql(contests.HEAD_TO_HEAD_COUNTS).fetchall()[0]
    assert tuple(row)[:5] == want
    n, _, _, first, both = want
    won = both + (n - first) - (want[1] - both)
    expected = [[first * won / n, first * (n - won) / n], [(n - first) * won / n, (n - first) * (n - won) / n]]
    seen = [[both, first - both], [won - both, n - first - won + both]]
    statistic = sum(max(0, abs(seen[i][j] - e) - 0.5) ** 2 / e for i, r in enumerate(expected) for j, e in enumerate(r))
    assert row.statistic == pytest.approx(statistic) and 0 <= row.p_value <= 1


def test_invalid_contests_have_a_reason_and_no_contests_give_zeros(spark):
    people = spark.createDataFrame([(1, True), (2, False)], "id long, elite boolean")
    rows = [(1, 1, 2, 1), (2, 1, 1, 1), (3, 1, 9, 1), (4, 1, 2, None)]
    df = spark.createDataFrame(rows, "contest_id long, first_id long, second_id long, winner_id long")
    reasons = {r.contest_id: r.reason is None for r in contests.checked_contests(df, people).collect()}
    assert reasons == {1: True, 2: False, 3: False, 4: False}
    assert tuple(contests.head_to_head(df.limit(0), people).first()) == (0, 0, 0, 0, 0, None, None)
