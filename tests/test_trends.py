"""Changes over time, on hand-made rows."""

from __future__ import annotations

from reelhouse import jobs
from reelhouse.plans import explore, feed
from reelhouse.plans.movies import Gold


def test_halves_meet_inside_a_year(spark):
    films = [("t1", 2000, 6.0), ("t2", 2001, 7.0), ("t3", 2001, 8.0), ("t4", 2001, 9.1), ("t5", 2002, 9.0), ("t6", None, 1.0)]
    gold = Gold(
        dim_movie=spark.createDataFrame([(t, y) for t, y, _ in films], "tconst string, start_year int"),
        dim_director=spark.createDataFrame([("n1", "A")], "nconst string, primary_name string"),
        bridge_movie_genre=None,
        bridge_movie_director=spark.createDataFrame([(t, "n1") for t, *_ in films] + [("t1", "n2"), ("t5", "n2"), ("t5", "n3")], "tconst string, nconst string"),
        fact_movie_ratings=spark.createDataFrame([(t, r, 5000) for t, _, r in films], "tconst string, average_rating double, num_votes int"),
    )
    out = {r[0]: tuple(r)[1:] for r in explore.director_rating_trend(gold).collect()}
    assert out == {"n1": ("A", 5, 6.5, 8.7, 2.2), "n2": (None, 2, 6.0, 9.0, 3.0)}


def test_drift_counts_a_title_once_per_type(spark):
    basics = spark.createDataFrame([("movie", "a"), ("movie", "a"), (" Movie", "a"), ("movie", "b"), (None, "c"), ("movie", "d")], "titleType string, tconst string")
    dump = spark.createDataFrame([("a", 7.0), ("b", 5.0), ("c", 6.0)], "tconst string, average_rating double")
    state = spark.createDataFrame([("a", 7.5), ("b", 5.0), ("c", 5.0), ("d", 1.0)], "tconst string, average_rating double")
    out = {r[0]: tuple(r)[1:] for r in feed.rating_drift(basics, dump, state).collect()}
    assert out == {"movie": (2, 1, 0.25, 0.25), " Movie": (1, 1, 0.5, 0.5), None: (1, 1, -1.0, 1.0)}


def test_trend_and_drift_run_on_raw_tables(spark, sf_dir):
    assert jobs.director_rating_trend(spark, sf_dir).count() > 0
    assert jobs.feed_rating_drift(spark, sf_dir).count() > 0
