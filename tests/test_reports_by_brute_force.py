"""Reports without reference SQL against plain Python over the stored tables."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from sql_oracle import duck
from tablecraft.plans import hotels, matches, movies, review_text, schools
from tablecraft.sources.tables import read_table


@pytest.fixture(scope="module")
def films(sf_mid):
    return duck(sf_mid).execute("SELECT rating, genres, actors, directors FROM movies").fetchall()


def most(values) -> str:
    return min(Counter(values).items(), key=lambda pair: (-pair[1], pair[0]))[0]


def test_top_collaborators_of_the_busiest_director(spark, sf_mid, films):
    director = most(d for *_, directors in films for d in set(directors or []) if d)
    together = Counter(a for *_, actors, directors in films if director in (directors or []) for a in set(actors or []) if a)
    want = sorted(together.items(), key=lambda pair: (-pair[1], pair[0]))[:10]
    assert [tuple(r) for r in movies.movie_top_collaborators(spark, sf_mid).collect()] == want


def test_top_directors_in_the_commonest_genre(spark, sf_mid, films):
    genre, ratings = most(g for _, genres, *_ in films for g in set(genres or []) if g), defaultdict(list)
    for rating, genres, _, directors in films:
        if genre in (genres or []) and rating is not None:
            for director in set(directors or []) - {None}:
                ratings[director].append(rating)
    want = sorted(((d, sum(r) / len(r), len(r)) for d, r in ratings.items()), key=lambda row: (-round(row[1], 9), row[0]))[:10]
    got = [tuple(r) for r in movies.movie_top_directors_in_genre(spark, sf_mid).collect()]
    assert [(d, n) for d, _, n in got] == [(d, n) for d, _, n in want]
    assert [a for _, a, _ in got] == pytest.approx([a for _, a, _ in want])


def test_top_stem_of_each_length(spark, sf_small):
    counts: Counter = Counter()
    for r in review_text.stem_counts(read_table(spark, sf_small, "hotel_reviews")).collect():
        counts[r.stem] += r["count"]
    want = {}
    for word, n in sorted(counts.items(), key=lambda pair: (-pair[1], pair[0])):
        want.setdefault(len(word), (word, n))
    assert {r.stem_length: (r.stem, r["count"]) for r in review_text.top_stem_by_length(spark, sf_small).collect()} == want


def test_sampled_players_keep_all_their_rows(spark, sf_mid):
    rows = Counter(tuple(r) for r in matches.sample_summoners(spark, sf_mid).collect())
    chosen = {r[0] for r in rows}
    every = duck(sf_mid).execute("SELECT * FROM match_players").fetchall()
    assert len(chosen) == min(100, len({r[0] for r in every} - {None}))
    assert rows == Counter(r for r in every if r[0] in chosen)
    assert rows == Counter(tuple(r) for r in matches.sample_summoners(spark, sf_mid).collect())


def test_factors_reproduce_the_correlations(spark, sf_mid):
    df = schools.complete_rows(read_table(spark, sf_mid, "school_districts")).select(*schools.MEASURES).toPandas().astype(float)
    wanted, table = np.corrcoef(df.to_numpy(), rowvar=False), schools.factor_analysis(read_table(spark, sf_mid, "school_districts"), rotation="varimax")
    loading = np.zeros((len(schools.MEASURES), 3))
    for r in table.collect():
        loading[schools.MEASURES.index(r.variable), r.factor - 1] = r.loading
        assert 0 <= r.communality <= 1 + 1e-6 and r.factor_variance == pytest.approx(r.variance_share * len(schools.MEASURES))
    rest = wanted - loading @ loading.T
    np.fill_diagonal(rest, 0)
    values, vectors = np.linalg.eigh(wanted)
    plain = wanted - (vectors[:, -3:] * values[-3:]) @ vectors[:, -3:].T
    np.fill_diagonal(plain, 0)
    assert np.square(rest).sum() <= np.square(plain).sum()  # no worse than three principal components
    assert {r.rotation for r in schools.district_factor_analysis(spark, sf_mid).collect()} == {"promax"}


def test_measures_merge_by_mean_distance(spark, sf_mid):
    df = schools.complete_rows(read_table(spark, sf_mid, "school_districts")).select(*schools.MEASURES).toPandas().astype(float)
    profile = np.corrcoef(df.to_numpy(), rowvar=False)
    clusters = [[i] for i in range(len(profile))]
    for step in schools.measure_column_clusters(spark, sf_mid).orderBy("step").collect():
        distance, a, b = min((np.mean([np.linalg.norm(profile[i] - profile[j]) for i in a for j in b]), a, b)
                             for n, a in enumerate(clusters) for b in clusters[:n])
        clusters = [c for c in clusters if c not in (a, b)] + [a + b]
        assert set(step.members) == {schools.MEASURES[i] for i in a + b} and step.size == len(a + b)
        assert step.distance == pytest.approx(distance, rel=1e-6)
    assert len(clusters) == 1


def test_hexagons_hold_the_points_nearest_to_their_centres(spark, sf_small):
    reviews = read_table(spark, sf_small, "hotel_reviews")
    points = [(r.px, r.py, r.w) for r in hotels.rating_votes_points(reviews).collect()]
    cells = hotels.hexbin_counts(reviews, gridsize=6).collect()
    (x0, x1), (y0, y1) = [(min(c), max(c)) for c in list(zip(*points))[:2]]
    width, height = (x1 - x0) / 6, (y1 - y0) / int(6 / math.sqrt(3))
    held: Counter = Counter()
    for x, y, w in points:
        near = lambda c: (((x - c.center_x) / width) ** 2 + 3 * ((y - c.center_y) / height) ** 2)
        cell = min(cells, key=lambda c: (round(near(c), 9), c.lattice))
        held[cell.lattice, cell.i, cell.j] += w
    assert held == {(c.lattice, c.i, c.j): c["count"] for c in cells}
