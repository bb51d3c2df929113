"""End-to-end results on a small hand-built catalogue with known answers.

The rows are made up for this test: they plant a duplicate key, a repeated
genre item, boundary years and runtimes, out-of-range rows, a short film,
a film below the vote floor, invalid ratings, an unknown director and a
person listed twice.
"""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from reelhouse import jobs
from reelhouse.plans import questions as q
from reelhouse.plans.movies import gold_from_raw

N = "\\N"

TITLES = [
    ("tt01", "movie", "Alder", "1874", "59", "Drama,Comedy"),
    ("tt02", "movie", "Birch", "1999", "60", "Drama"),
    ("tt02", "movie", "Birch", "1999", "60", "Drama"),
    ("tt03", "movie", "Cedar", "2000", "90", "Drama,Drama"),
    ("tt04", "movie", "Dune Grass", "2027", "800", "Comedy"),
    ("tt05", "movie", "Elm", N, N, N),
    ("tt06", "movie", "Fir", "1873", "100", "Drama"),
    ("tt07", "movie", "Gorse", "2028", "100", "Drama"),
    ("tt08", "movie", "Hazel", "2005", "0", "Drama"),
    ("tt09", "movie", "Ivy", "2005", "801", "Drama"),
    ("tt10", "short", "Juniper", "2005", "10", "Drama"),
    ("tt11", "movie", "Kelp", "2009", "120", "Drama"),
    ("tt12", "movie", "Larch", "2010", "149", "Comedy"),
    ("tt13", "movie", "Maple", "2015", "150", "Drama"),
]
RATINGS = [
    ("tt01", "6.0", "1000"), ("tt02", "7.0", "9999"), ("tt03", "8.1", "10000"), ("tt04", "5.0", "100000"),
    ("tt05", "9.0", "2000"), ("tt06", "7.0", "5000"), ("tt10", "8.0", "50"), ("tt11", "4.0", "999"),
    ("tt12", "10.1", "3000"), ("tt13", "6.0", "-1"),
]
CREW = [
    ("tt01", "nm1,nm2", N), ("tt02", "nm1", N), ("tt03", "nm1,nm1", N), ("tt04", "nm1", N),
    ("tt05", "nm1,nm9", N), ("tt06", "nm3", N), ("tt10", "nm3", N), ("tt11", "nm2", N), ("tt12", N, N),
]
NAMES = [("nm1", "Ash Vale"), ("nm2", "Bo Reed"), ("nm2", "Bo Reed"), ("nm3", "Cy Moss")]


@pytest.fixture(scope="module")
def golden_dir(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    tables = {
        "title_basics": (TITLES, "tconst string, titleType string, primaryTitle string, startYear string, "
                                 "runtimeMinutes string, genres string"),
        "title_ratings": (RATINGS, "tconst string, averageRating string, numVotes string"),
        "title_crew": (CREW, "tconst string, directors string, writers string"),
        "name_basics": (NAMES, "nconst string, primaryName string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.fixture(scope="module")
def gold(spark, golden_dir):
    return gold_from_raw(spark, golden_dir)


def test_row_counts(spark, golden_dir, gold):
    assert jobs.clean_movies(spark, golden_dir).count() == 8
    assert jobs.clean_ratings(spark, golden_dir).count() == 8
    assert gold.bridge_movie_genre.count() == 8
    assert gold.bridge_movie_director.count() == 8
    dd = {r.nconst: r.primary_name for r in gold.dim_director.collect()}
    assert dd == {"nm1": "Ash Vale", "nm2": "Bo Reed", "nm9": None}
    assert gold.fact_movie_ratings.count() == 6
    assert gold.fact_movie_ratings.where("num_votes >= 1000").count() == 5


def test_rating_by_genre(gold):
    rows = [tuple(r) for r in q.rating_by_genre(gold, min_group_size=1).collect()]
    assert rows == [("Drama", 7.03, 3), ("Comedy", 5.5, 2)]
    assert q.rating_by_genre(gold).count() == 0


def test_rating_by_genre_sql_matches(spark, gold):
    a = [tuple(r) for r in q.rating_by_genre_sql(spark, gold, min_group_size=1).collect()]
    assert a == [("Drama", 7.03, 3), ("Comedy", 5.5, 2)]


def test_runtime_correlation_both_modes(gold):
    assert round(q.runtime_correlation(gold).first().correlation, 3) == -0.741
    assert round(q.runtime_correlation(gold, nulls="zero").first().correlation, 3) == -0.736


def test_rating_by_runtime_both_modes(gold):
    rows = [tuple(r) for r in q.rating_by_runtime(gold).collect()]
    assert rows == [("150+ min", 5.0, 1), ("< 60 min", 6.0, 1), ("60–89 min", 7.0, 1), ("90–119 min", 8.1, 1)]
    last = {r.runtime_bucket: (r.avg_rating, r.n_movies) for r in q.rating_by_runtime(gold, nulls="last").collect()}
    assert last["150+ min"] == (7.0, 2)


def test_director_stats_and_cohorts(gold):
    stats = q.director_stats(gold)
    got = {r.nconst: (r.n_movies, r.avg_rating, r.stddev_rating) for r in stats.collect()}
    assert got == {"nm1": (5, 7.02, 1.6), "nm2": (1, 6.0, None), "nm9": (1, 9.0, None)}
    cohorts = {r.cohort: (r.mean_of_means, r.mean_stddev, r.n_directors) for r in q.director_cohorts(stats).collect()}
    assert cohorts == {"prolific": (7.02, 1.6, 1), "occasional": (7.5, None, 2)}


def test_rating_by_decade(gold):
    rows = [tuple(r) for r in q.rating_by_decade(gold).collect()]
    assert rows == [(1870, 6.0, 1), (1990, 7.0, 1), (2000, 8.1, 1), (2020, 5.0, 1)]


def test_popularity(gold):
    assert round(q.popularity_correlation(gold).first().correlation, 3) == -0.030
    bands = {r.votes_bucket: (r.avg_rating, r.n_movies) for r in q.rating_by_popularity(gold).collect()}
    assert bands == {"< 1k": (4.0, 1), "1k–10k": (7.33, 3), "10k–100k": (8.1, 1), "100k+": (5.0, 1)}


def test_raw_audits(spark, golden_dir):
    miss = {r.column_name: (r.n_rows, r.n_missing, r.pct_missing) for r in jobs.missing_value_rates(spark, golden_dir).collect()}
    assert miss == {c: (13, 1, 7.69) for c in ("startYear", "runtimeMinutes", "genres")}
    dup = {r.subject: r.n_duplicate_keys for r in jobs.duplicate_key_counts(spark, golden_dir).collect()}
    assert dup == {"raw_films": 1, "raw_ratings": 0}
    assert jobs.year_range_violations(spark, golden_dir).first().n_violations == 2
    assert jobs.rating_range_violations(spark, golden_dir).first().n_violations == 1
    assert jobs.runtime_range_violations(spark, golden_dir).first().n_violations == 2
    out = jobs.vote_outliers_iqr(spark, golden_dir).first()
    assert (out.q1, out.q3, out.n_outliers, out.n_values) == (999.0, 9999.0, 1, 10)


def test_quarantine_accounts_for_every_raw_film(spark, golden_dir):
    rejected = jobs.quarantine_rejected_titles(spark, golden_dir)
    reasons = sorted((r.tconst, r.reason) for r in rejected.collect())
    assert reasons == [
        ("tt02", "duplicate"), ("tt06", "year_out_of_range"), ("tt07", "year_out_of_range"),
        ("tt08", "runtime_out_of_range"), ("tt09", "runtime_out_of_range"),
    ]
    assert rejected.count() + jobs.clean_movies(spark, golden_dir).count() == 13


def test_quarantine_ratings(spark, golden_dir):
    reasons = sorted((r.tconst, r.reason) for r in jobs.quarantine_rejected_ratings(spark, golden_dir).collect())
    assert reasons == [("tt12", "rating_out_of_range"), ("tt13", "negative_votes")]


def test_gold_invariants_are_zero(spark, golden_dir):
    assert {r.n_violations for r in jobs.gold_invariant_checks(spark, golden_dir).collect()} == {0}


def test_top_directors_rank(gold):
    top = q.top_directors(q.director_stats(gold), min_films=1, k=2).collect()
    assert [(r.rank, r.nconst) for r in top] == [(1, "nm9"), (2, "nm1")]


def test_refresh_counts_and_rerun(spark, golden_dir):
    from reelhouse.plans import refresh
    from reelhouse.sources.warehouse import Warehouse

    store = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/wh", namespace="golden_")
    first = {(r.layer, r.table_name): r.n_rows for r in refresh.refresh_warehouse(spark, golden_dir, store).collect()}
    assert len(first) == 14
    assert first[("bronze", "title_basics")] == 14
    assert first[("gold", "fact_movie_ratings")] == 6
    again = {(r.layer, r.table_name): r.n_rows for r in
             refresh.refresh_warehouse(spark, golden_dir, store, start="silver").collect()}
    assert again == first
    assert refresh.first_unfinished_layer(store) is None
    assert store.read("bronze", "title_basics").where(F.col("_source_file") == "title_basics.parquet").count() == 14


def test_bucketed_gold_joins_without_shuffle(spark, golden_dir):
    from reelhouse.plans import refresh
    from reelhouse.sources.warehouse import Warehouse

    store = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/wh", namespace="bucketed_")
    refresh.refresh_warehouse(spark, golden_dir, store, buckets=4)
    assert refresh.auto_buckets(store) == 1
    assert refresh.auto_buckets(store, target_bytes=1, max_buckets=6) == 6
    gold = refresh.stored_gold(store)
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = gold.fact_movie_ratings.join(gold.bridge_movie_genre, "tconst")
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan
        rows = [tuple(r) for r in q.rating_by_genre(gold, min_group_size=1).collect()]
        assert rows == [("Drama", 7.03, 3), ("Comedy", 5.5, 2)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_refresh_resumes_after_a_stop(spark, golden_dir):
    import glob
    import os

    from reelhouse.plans import refresh
    from reelhouse.sources.warehouse import Warehouse

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/wh"
    store = Warehouse(spark, root, namespace="resume_")
    first = sorted(tuple(r) for r in refresh.refresh_warehouse(spark, golden_dir, store).collect())
    # Simulate a stop while the silver names table was being rewritten: no
    # commit marker, and a stray partial file beside the old output.
    os.remove(f"{root}/silver/names/_SUCCESS")
    with open(f"{root}/silver/names/part-99999-partial.parquet", "wb") as fh:
        fh.write(b"partial")
    assert refresh.first_unfinished_layer(store) == "silver"
    again = sorted(tuple(r) for r in refresh.refresh_warehouse(spark, golden_dir, store, resume=True).collect())
    assert again == first
    assert not glob.glob(f"{root}/silver/names/part-99999*")
    assert refresh.first_unfinished_layer(store) is None


def test_question_totals_agree(spark):
    from tests.conftest import data_dir

    gold = gold_from_raw(spark, data_dir("sf0.01"))
    above = gold.fact_movie_ratings.where("num_votes >= 1000")
    unknown_year = above.join(gold.dim_movie.where("decade IS NULL"), "tconst").count()
    by_decade = sum(r.n_movies for r in q.rating_by_decade(gold).collect()) + unknown_year
    by_runtime = sum(r.n_movies for r in q.rating_by_runtime(gold, nulls="last").collect())
    upper_bands = sum(r.n_movies for r in q.rating_by_popularity(gold).collect() if r.votes_bucket != "< 1k")
    assert by_decade == by_runtime == upper_bands == above.count()
