"""Film records with list fields (countries, genres, actors, directors).

Shared rules: a null or empty list contributes nothing; a name listed twice on
one film counts once for that film; names compare exactly as stored.  Lists
are exploded per film, so all work is linear in list elements; actor pairs
are formed inside one film's own cast, never across films.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.operators import stats as S
from tablecraft.sources.tables import read_table
from tablecraft.sources.writers import save_table

LIST_FIELDS = ["country", "genres", "actors", "directors"]


def _movies(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "movies")


def names(c: str) -> Column:
    """Distinct non-null names of a list field (empty when the list is null)."""
    return F.filter(F.array_distinct(F.coalesce(F.col(c), F.array().cast("array<string>"))), lambda x: x.isNotNull())


def decade(year: Column) -> Column:
    return (F.floor(year / 10) * 10).cast("int")


# --------------------------------------------------------------------------
# Normalized tables
# --------------------------------------------------------------------------

def film_table(movies: DataFrame) -> DataFrame:
    """One row per film with its first-listed country."""
    return movies.select("imdb_id", "title", "year", "rating", F.get(F.col("country"), 0).alias("first_country"))


def bridge_rows(movies: DataFrame, field: str) -> DataFrame:
    """(imdb_id, list, position, value) for every element of one list field, nulls kept."""
    return movies.select("imdb_id", F.lit(field).alias("list"), F.posexplode(field).alias("position", "value")) \
        .select("imdb_id", "list", F.col("position").cast("int"), "value")


def normalize(movies: DataFrame) -> DataFrame:
    """All bridge rows of all list fields in one pass over the films (no union of scans)."""
    def tagged(field: str):
        return F.transform(F.coalesce(F.col(field), F.array().cast("array<string>")),
                           lambda x, i: F.struct(F.lit(field).alias("list"), i.cast("int").alias("position"), x.alias("value")))

    return movies.select("imdb_id", F.inline(F.concat(*[tagged(f) for f in LIST_FIELDS])))


def movie_normalize_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Film list fields split into bridge rows (film, list, position, value)."""
    return normalize(_movies(spark, base_dir))


def save_normalized_tables(spark: SparkSession, base_dir: str, prefix: str = "movie", root: str | None = None) -> None:
    """Batch job: write the film table and one bridge table per list field as named tables.

    With ``root`` the tables are external, stored under ``root/<table>``.
    """
    movies = _movies(spark, base_dir)
    loc = (lambda name: f"{root.rstrip('/')}/{name}") if root else (lambda name: None)
    save_table(film_table(movies), f"{prefix}_films", path=loc(f"{prefix}_films"))
    for f in LIST_FIELDS:
        save_table(bridge_rows(movies, f).drop("list"), f"{prefix}_{f}", path=loc(f"{prefix}_{f}"))


MOVIE_NORMALIZE_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT imdb_id, '{f}' AS list, CAST(generate_subscripts({f}, 1) - 1 AS INTEGER) AS position, unnest({f}) AS value "
    f"FROM movies WHERE {f} IS NOT NULL AND len({f}) > 0" for f in LIST_FIELDS)


# --------------------------------------------------------------------------
# Rankings
# --------------------------------------------------------------------------

def top_genres_in_country(movies: DataFrame, country: str = "USA", k: int = 5) -> DataFrame:
    films = movies.where((F.get(F.col("country"), 0) == F.lit(country)) & F.col("rating").isNotNull())
    g = films.select("rating", F.explode(names("genres")).alias("genre"))
    return (g.groupBy("genre").agg(F.avg("rating").alias("avg_rating"), F.count(F.lit(1)).alias("n_films"))
            .orderBy(F.desc("avg_rating"), F.asc("genre")).limit(k))


def movie_top_genres_in_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top five genres by mean rating among films first listed in the USA."""
    return top_genres_in_country(_movies(spark, base_dir))


MOVIE_TOP_GENRES_IN_COUNTRY_SQL = """
WITH f AS (SELECT rating, unnest(list_distinct(genres)) AS genre FROM movies WHERE country[1] = 'USA' AND rating IS NOT NULL)
SELECT genre, avg(rating) AS avg_rating, count(*)::BIGINT AS n_films FROM f GROUP BY genre
ORDER BY avg_rating DESC, genre LIMIT 5
"""


def most_listed(movies: DataFrame, field: str) -> str | None:
    """The name listed on the most films in ``field`` (ties by name), found by Spark."""
    r = (movies.select(F.explode(names(field)).alias("v")).groupBy("v").count()
         .orderBy(F.desc("count"), F.asc("v")).first())
    return r["v"] if r else None


def top_collaborators(movies: DataFrame, director: str, k: int = 10) -> DataFrame:
    """Actors with the most films directed by ``director``; ties by actor."""
    films = movies.where(F.array_contains(names("directors"), F.lit(director)))
    a = films.select(F.explode(names("actors")).alias("actor"))
    return a.groupBy("actor").agg(F.count(F.lit(1)).alias("n_films")).orderBy(F.desc("n_films"), F.asc("actor")).limit(k)


def movie_top_collaborators(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top collaborators of the director with the most films in the table."""
    movies = _movies(spark, base_dir)
    return top_collaborators(movies, most_listed(movies, "directors") or "")


def top_directors_in_period(movies: DataFrame, lo: int = 1980, hi: int = 2010, min_films: int = 2, k: int = 10) -> DataFrame:
    films = movies.where(F.col("year").between(lo, hi) & F.col("rating").isNotNull())
    d = films.select("rating", F.explode(names("directors")).alias("director"))
    return (d.groupBy("director").agg(F.avg("rating").alias("avg_rating"), F.count(F.lit(1)).alias("n_films"))
            .where(F.col("n_films") >= min_films).orderBy(F.desc("avg_rating"), F.asc("director")).limit(k))


def movie_top_directors_in_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top directors by mean rating over 1980-2010 with at least two films."""
    return top_directors_in_period(_movies(spark, base_dir))


MOVIE_TOP_DIRECTORS_IN_PERIOD_SQL = """
WITH f AS (SELECT rating, unnest(list_distinct(directors)) AS director FROM movies
           WHERE year BETWEEN 1980 AND 2010 AND rating IS NOT NULL)
SELECT director, avg(rating) AS avg_rating, count(*)::BIGINT AS n_films FROM f GROUP BY director
HAVING count(*) >= 2 ORDER BY avg_rating DESC, director LIMIT 10
"""


def top_directors_in_genre(movies: DataFrame, genre: str, k: int = 10) -> DataFrame:
    films = movies.where(F.array_contains(names("genres"), F.lit(genre)) & F.col("rating").isNotNull())
    d = films.select("rating", F.explode(names("directors")).alias("director"))
    return (d.groupBy("director").agg(F.avg("rating").alias("avg_rating"), F.count(F.lit(1)).alias("n_films"))
            .orderBy(F.desc("avg_rating"), F.asc("director")).limit(k))


def movie_top_directors_in_genre(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top directors in the genre listed on the most films."""
    movies = _movies(spark, base_dir)
    return top_directors_in_genre(movies, most_listed(movies, "genres") or "")


def frequent_actor_pairs(movies: DataFrame, min_rating: float = 9.0, min_count: int = 2) -> DataFrame:
    """Actor pairs (a < b) sharing at least ``min_count`` films rated above ``min_rating``."""
    films = movies.where(F.col("rating") > min_rating).select(F.array_sort(names("actors")).alias("a"))
    pairs = F.flatten(F.transform(
        "a", lambda x, i: F.transform(F.slice("a", i + 2, F.greatest(F.size("a") - i - 1, F.lit(1))),
                                      lambda y: F.struct(x.alias("actor_a"), y.alias("actor_b")))))
    p = films.where(F.size("a") > 1).select(F.explode(pairs).alias("p")).select("p.actor_a", "p.actor_b")
    return (p.groupBy("actor_a", "actor_b").agg(F.count(F.lit(1)).alias("n_films"))
            .where(F.col("n_films") >= min_count).orderBy(F.desc("n_films"), "actor_a", "actor_b"))


def movie_frequent_actor_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Actor pairs sharing at least two films rated above 9."""
    return frequent_actor_pairs(_movies(spark, base_dir))


MOVIE_FREQUENT_ACTOR_PAIRS_SQL = """
WITH f AS (SELECT imdb_id, unnest(list_distinct(actors)) AS actor FROM movies WHERE rating > 9)
SELECT a.actor AS actor_a, b.actor AS actor_b, count(*)::BIGINT AS n_films
FROM f a JOIN f b ON a.imdb_id = b.imdb_id AND a.actor < b.actor
GROUP BY 1, 2 HAVING count(*) >= 2 ORDER BY n_films DESC, actor_a, actor_b
"""


# --------------------------------------------------------------------------
# Decades and genres
# --------------------------------------------------------------------------

def decade_ratings(movies: DataFrame) -> DataFrame:
    films = movies.where(F.col("year").isNotNull())
    return films.groupBy(decade(F.col("year")).alias("decade")).agg(
        F.count(F.lit(1)).alias("n_films"), F.avg("rating").alias("avg_rating"))


def movie_decade_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Films and mean rating per release decade."""
    return decade_ratings(_movies(spark, base_dir))


MOVIE_DECADE_RATINGS_SQL = """
SELECT CAST(floor(year / 10) * 10 AS INTEGER) AS decade, count(*)::BIGINT AS n_films, avg(rating) AS avg_rating
FROM movies WHERE year IS NOT NULL GROUP BY 1
"""


def genres_in_every_decade(movies: DataFrame) -> DataFrame:
    """Genres found among films of every decade present in the data."""
    films = movies.where(F.col("year").isNotNull()).select(decade(F.col("year")).alias("d"), "genres")
    n_decades = films.agg(F.count_distinct("d").alias("n")).first()["n"]
    g = films.select("d", F.explode(names("genres")).alias("genre")).distinct()
    return (g.groupBy("genre").agg(F.count(F.lit(1)).alias("k")).where(F.col("k") == F.lit(n_decades))
            .select("genre", F.lit(n_decades).cast("long").alias("n_decades")))


def movie_genres_in_every_decade(spark: SparkSession, base_dir: str) -> DataFrame:
    """Genres present in every release decade."""
    return genres_in_every_decade(_movies(spark, base_dir))


MOVIE_GENRES_IN_EVERY_DECADE_SQL = """
WITH f AS (SELECT floor(year / 10) AS d, genres FROM movies WHERE year IS NOT NULL),
g AS (SELECT DISTINCT d, unnest(list_distinct(genres)) AS genre FROM f),
n AS (SELECT count(DISTINCT d) AS n FROM f)
SELECT genre, (SELECT n FROM n)::BIGINT AS n_decades FROM g GROUP BY genre HAVING count(*) = (SELECT n FROM n)
"""


def genre_profile(movies: DataFrame) -> DataFrame:
    """Per genre: films, mean and exact median rating, keeping one film per title."""
    first = movies.groupBy("title").agg(F.min("imdb_id").alias("imdb_id"))
    kept = movies.join(first, ["title", "imdb_id"], "left_semi").where(F.col("rating").isNotNull())
    g = kept.select("rating", F.explode(names("genres")).alias("genre"))
    vc = g.groupBy("genre", "rating").agg(F.count(F.lit(1)).alias("w"))
    mom = S.weighted_moments(vc, ["genre"], "rating")
    med = S.weighted_quantiles(vc, ["genre"], "rating", [0.5], ["median_rating"])
    return mom.join(med, "genre").select("genre", F.col("n").alias("n_films"), F.col("mean").alias("mean_rating"), "median_rating")


def movie_genre_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per genre, mean and median rating after keeping one film per title."""
    return genre_profile(_movies(spark, base_dir))


MOVIE_GENRE_PROFILE_SQL = """
WITH k AS (SELECT * FROM movies m WHERE imdb_id = (SELECT min(imdb_id) FROM movies x WHERE x.title = m.title)
           AND rating IS NOT NULL),
g AS (SELECT rating, unnest(list_distinct(genres)) AS genre FROM k)
SELECT genre, count(*)::BIGINT AS n_films, avg(rating) AS mean_rating, median(rating) AS median_rating FROM g GROUP BY genre
"""


def director_actor_edges(movies: DataFrame, min_films: int = 1) -> DataFrame:
    """Director-actor collaboration edges: films made together and their mean rating.

    Edges are formed inside each film (its directors x its actors), so the
    work is bounded by each film's own lists; a pair listed twice on one
    film counts once.
    """
    films = movies.select("imdb_id", "rating", F.explode(names("directors")).alias("director"), names("actors").alias("_a"))
    e = films.select("imdb_id", "rating", "director", F.explode("_a").alias("actor")).where(F.col("director") != F.col("actor"))
    return (e.groupBy("director", "actor").agg(F.count(F.lit(1)).alias("n_films"), F.avg("rating").alias("avg_rating"))
            .where(F.col("n_films") >= min_films))


def movie_director_actor_network(spark: SparkSession, base_dir: str) -> DataFrame:
    """Director-actor collaboration edges with film counts and mean ratings."""
    return director_actor_edges(_movies(spark, base_dir))


MOVIE_DIRECTOR_ACTOR_NETWORK_SQL = """
WITH d AS (SELECT imdb_id, rating, unnest(list_distinct(directors)) AS director, actors FROM movies),
e AS (SELECT imdb_id, rating, director, unnest(list_distinct(actors)) AS actor FROM d)
SELECT director, actor, count(*)::BIGINT AS n_films, avg(rating) AS avg_rating FROM e WHERE director <> actor GROUP BY 1, 2
"""


def actor_career_span(movies: DataFrame) -> DataFrame:
    """Per actor: films with a year, first and last year, span, distinct decades and mean rating."""
    f = movies.where(F.col("year").isNotNull()).select("year", "rating", F.explode(names("actors")).alias("actor"))
    return f.groupBy("actor").agg(
        F.count(F.lit(1)).alias("n_films"), F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        F.count_distinct(decade(F.col("year"))).alias("n_decades"), F.avg("rating").alias("avg_rating"),
    ).select("actor", F.col("n_films").cast("long"), "first_year", "last_year",
             (F.col("last_year") - F.col("first_year")).alias("span_years"), F.col("n_decades").cast("long"), "avg_rating")


def movie_actor_career_span(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per actor, first and last film year, span, decades active and mean rating."""
    return actor_career_span(_movies(spark, base_dir))


MOVIE_ACTOR_CAREER_SPAN_SQL = """
WITH f AS (SELECT year, rating, unnest(list_distinct(actors)) AS actor FROM movies WHERE year IS NOT NULL)
SELECT actor, count(*)::BIGINT AS n_films, min(year) AS first_year, max(year) AS last_year, max(year) - min(year) AS span_years,
       count(DISTINCT floor(year / 10))::BIGINT AS n_decades, avg(rating) AS avg_rating FROM f GROUP BY actor
"""
