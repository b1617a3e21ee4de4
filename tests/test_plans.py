"""Plan shape: built-in jobs stay in the JVM and never funnel a fact table through one task."""

from __future__ import annotations

import os

import pytest

from stored_tables import data_root
from tablecraft.plans import books, crowd, hotels, matches, movies, review_text, schools, stops, tags

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")

BUILT_IN_JOBS = [
    hotels.hotel_top_rated, hotels.hotel_premium_localities, hotels.hotel_class_means_by_locality,
    hotels.locality_class_rating_pivot, hotels.hotel_review_coverage, hotels.review_duplicate_report,
    hotels.monthly_review_means, hotels.hotel_daily_review_spine, hotels.rating_describe_by_class,
    hotels.aspect_pair_grid, hotels.hotel_reviews_ingest, hotels.hotel_review_velocity,
    review_text.review_word_count, review_text.review_corpus_size, review_text.mean_token_length_by_year,
    books.book_author_category_ratings, books.book_reviews_ingest, matches.match_players_typed,
    matches.member_match_scores, matches.member_normalized_scores, matches.matchup_largest_gap,
    tags.tag_daily_average, tags.tag_cooccurring_pairs, crowd.crowd_item_votes, crowd.majority_by_month,
    stops.stops_typed_ingest, stops.precinct_stop_disparity, stops.stop_mode_per_column,
    movies.movie_normalize_tables, movies.movie_frequent_actor_pairs, movies.movie_genre_profile,
    schools.state_finance_by_year, schools.county_labour_long, schools.spending_vs_employment,
]


@pytest.mark.parametrize("job", BUILT_IN_JOBS, ids=lambda f: f.__name__)
def test_built_in_jobs_plan_without_python_or_single_partition(spark, job):
    df = job(spark, os.path.join(data_root(), "sf0.01"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES), plan
    # A single-partition exchange is allowed only for the final step of a
    # global aggregate, which carries one partial row per task.
    lines = plan.split("\n")
    for i, line in enumerate(lines):
        if "SinglePartition" in line:
            assert "partial_" in lines[i + 1] and "keys=[]" in lines[i + 1], plan


def test_scans_read_only_the_needed_columns(spark):
    df = hotels.hotel_top_rated(spark, os.path.join(data_root(), "sf0.01"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<id:bigint,offering_id:bigint,ratings_overall:double>" in plan
    assert "PushedFilters: [IsNotNull(hotel_class), IsNotNull(id)]" in plan
