"""Declared schemas of the raw inputs and a loader for stored tables.

Every reader takes an explicit schema: no inference job, stable types, and the
columns a query needs are the only ones the Parquet scan reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RATINGS_STRUCT = (
    "struct<service: double, cleanliness: double, value: double, location: double, "
    "rooms: double, sleep_quality: double>"
)

SCHEMAS = {
    "hotels": "id bigint, hotel_class double, locality string, name string, region_id bigint",
    "hotel_reviews": (
        "id bigint, offering_id bigint, author_id string, author_username string, "
        "author_num_helpful_votes bigint, date timestamp_ntz, num_helpful_votes bigint, "
        f"ratings_overall double, ratings {RATINGS_STRUCT}, title string, text string, "
        "via_mobile boolean, ingested_at timestamp_ntz"
    ),
    "book_reviews": (
        "id string, title string, authors string, categories string, user_id string, "
        "review_helpfulness string, review_score double, review_time bigint, "
        "review_summary string, review_text string"
    ),
    "match_players": (
        "summoner_id string, match_id string, winner string, kill string, death string, "
        "assist string, predicted_role string, champion_name string, time_created string, duration string"
    ),
    "tag_lines": "line string",
    "stops": (
        "year string, pct string, ser_num string, datestop string, crimsusp string, arstmade string, "
        "sumissue string, frisked string, searched string, contrabn string, sex string, race string, age string"
    ),
    "precinct_population": (
        "precinct_2020 string, p0020001 bigint, p0020002 bigint, p0020003 bigint, p0020004 bigint, "
        "p0020005 bigint, p0020006 bigint, p0020007 bigint, p0020008 bigint"
    ),
    "movies": (
        "imdb_id string, title string, year int, rating double, country array<string>, "
        "genres array<string>, actors array<string>, directors array<string>"
    ),
    "crowd_votes": (
        "assignment_id string, hit_id string, worker_id string, input_id bigint, "
        "input_created_time timestamp_ntz, input_tweet_text string, answer_supports boolean, "
        "answer_opposes boolean, answer_neutral boolean, answer_targeted boolean, work_time_seconds bigint"
    ),
    "school_districts": (
        "state string, name string, yrdata int, enroll bigint, totalrev bigint, tfedrev bigint, "
        "tstrev bigint, tlocrev bigint, totalexp bigint, tcurinst bigint, tcurssvc bigint, "
        "tcuronon bigint, tcapout bigint"
    ),
    "contestants": (
        "id bigint, name string, kind string, generation int, elite boolean, health bigint, attack bigint, "
        "defense bigint, special_attack bigint, special_defense bigint, speed bigint, followers string"
    ),
    "contests": "contest_id bigint, first_id bigint, second_id bigint, winner_id bigint",
    "pages": "page_id bigint, url string, html string",
    "articles": "article_id bigint, url string, html string",
}

EDUCATION_PERIODS = ("1990", "2000", "2015_19")
EDUCATION_LEVELS = ("less_than_hs", "hs_only", "some_college", "bachelor_or_more")
LABOUR_YEARS = tuple(range(2000, 2020))
LABOUR_COUNTS = ("civilian_labor_force", "employed", "unemployed")


def _education_schema() -> str:
    cols = ["fips bigint", "state string", "area_name string"]
    cols += [f"pct_{lvl}_{p} double" for p in EDUCATION_PERIODS for lvl in EDUCATION_LEVELS]
    return ", ".join(cols)


def _labour_schema() -> str:
    cols = ["fips bigint", "state string", "area_name string"]
    for y in LABOUR_YEARS:
        cols += [f"{c}_{y} string" for c in LABOUR_COUNTS] + [f"unemployment_rate_{y} double"]
    return ", ".join(cols)


SCHEMAS["county_education"] = _education_schema()
SCHEMAS["county_labour"] = _labour_schema()


def table_path(base_dir: str, name: str) -> str:
    """Location of a stored table: ``<base_dir>/<name>.parquet``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a stored Parquet table, with its declared schema when one is known."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))
