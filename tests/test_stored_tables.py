"""Stored gold tables, the film catalogue, the rating history and decade changes, on hand-made rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from reelhouse.plans import audit, explore, feed, questions
from reelhouse.plans.movies import Gold


@pytest.fixture
def gold(spark):
    films = [("t1", "A", 1990, 1990, 100), ("t2", "B", 1995, 1990, None), ("t3", "C", 2001, 2000, 90), ("t4", "D", None, None, 80)]
    return Gold(
        dim_movie=spark.createDataFrame(films, "tconst string, primary_title string, start_year int, decade int, runtime_minutes int"),
        dim_director=spark.createDataFrame([("n1", "X"), ("n2", None)], "nconst string, primary_name string"),
        bridge_movie_genre=spark.createDataFrame([("t1", "War"), ("t1", ""), ("t3", "War")], "tconst string, genre string"),
        bridge_movie_director=spark.createDataFrame([("t1", "n2"), ("t1", "n1"), ("t2", "n1")], "tconst string, nconst string"),
        fact_movie_ratings=spark.createDataFrame([("t1", 6.0, 10), ("t2", 8.0, 5000), ("t3", 9.0, 7000)], "tconst string, average_rating double, num_votes int"),
    )


def test_catalogue_keeps_every_film_and_sorts_its_lists(gold):
    rows = {r["tconst"]: r for r in explore.film_catalogue(gold).collect()}
    assert sorted(rows) == ["t1", "t2", "t3", "t4"]
    assert rows["t1"]["genres"] == ["", "War"]
    assert [tuple(d) for d in rows["t1"]["directors"]] == [("n1", "X"), ("n2", None)]
    assert (rows["t4"]["genres"], rows["t4"]["directors"], rows["t4"]["average_rating"]) == ([], [], None)


def test_decade_change_splits_into_mix_and_ratings(gold):
    # From 6.0 and 8.0 in two bands to 9.0 in the second: 0.5 * (8 + 9) / 2 - 0.5 * 6, and 1.0 * (0.5 + 1) / 2.
    assert [tuple(r) for r in explore.decade_rating_decomposition(gold).collect()] == [(2000, 1990, 2.0, 1.25, 0.75)]


def test_damage_is_found_and_sound_tables_give_nothing(spark, gold):
    assert audit.locate_damaged_rows(gold).count() == 0
    films = gold.dim_movie.where("tconst <> 't3'")
    old = spark.createDataFrame([("t5", "E", 1800, 1800, 1)], films.schema)
    bad = spark.createDataFrame([("t5", 11.0, 1)], gold.fact_movie_ratings.schema)
    broken = gold._replace(
        dim_movie=films.union(films.where("tconst = 't1'")).union(old), fact_movie_ratings=gold.fact_movie_ratings.union(bad)
    )
    assert sorted(map(tuple, audit.locate_damaged_rows(broken).collect())) == [
        ("duplicate_key", "dim_movie", "t1", 2),
        ("rating_out_of_range", "fact_movie_ratings", "t5", 1),
        ("unknown_film", "bridge_movie_genre", "t3", 1),
        ("unknown_film", "fact_movie_ratings", "t3", 1),
        ("year_out_of_range", "dim_movie", "t5", 1),
    ]


def test_answers_in_one_table(gold):
    rows = {(r["query"], r["item"]): (r["question"], r["value"], r["spread"], r["n"]) for r in questions.answer_in_one_table(gold).collect()}
    assert rows["rating_by_decade", "2000"] == (4, 9.0, None, 1)
    assert rows["rating_by_popularity_band", "1k–10k"] == (5, 8.5, None, 2)
    assert rows["director_cohorts", "occasional"] == (3, 8.0, None, 1)
    assert rows["popularity_correlation", "all"][3] == 3


def test_history_periods_meet_and_count_their_updates(spark):
    at = lambda h, m=0: dt.datetime(2024, 1, 1, h, m)
    # Made up for the test: (update_id, title, published, rating, votes), with a copy, an invalid rating and a tie in time.
    updates = [
        (1, "a", at(1), 7.0, 5), (2, "a", at(1, 30), 7.0, 6), (2, "a", at(1, 30), 7.0, 6), (3, "a", at(3), 11.0, 6),
        (4, "a", at(4), 8.0, 6), (5, "a", at(4), 7.5, 6), (6, "a", at(4, 1), 7.5, 6), (7, "a", at(9), 7.0, 6), (8, "b", at(2), 5.0, 1),
    ]
    schema = "update_id long, tconst string, published_at timestamp, averageRating double, numVotes int"
    got = sorted(map(tuple, feed.rating_history(spark.createDataFrame(updates[::-1], schema)).collect()), key=lambda r: r[:2])
    assert got == [
        ("a", at(1), at(4), 7.0, 2), ("a", at(4), at(9), 7.5, 2), ("a", at(9), None, 7.0, 1), ("b", at(2), None, 5.0, 1),
    ]


def test_history_of_a_title_ordered_in_pieces(spark):
    """A busy title's periods run on over the hours it is cut at, and the whole feed is shuffled once."""
    rng = random.Random(5)
    start = dt.datetime(2024, 1, 1)
    # Made up for the test: three titles whose ratings often stay the same for hours, every tenth update twice.
    updates = [
        (i, rng.choice("aaab") if i % 9 else "c", start + dt.timedelta(minutes=rng.randrange(1500)), rng.choice([7.0, 7.0, 7.0, 7.5]), 5)
        for i in range(300)
    ]
    latest = {(u[1], u[2]): u[3] for u in updates}
    want = []
    for (title, moment), rating in sorted(latest.items()):
        if want and want[-1][0] == title:
            if want[-1][3] == rating:
                want[-1][4] += 1
                continue
            want[-1][2] = moment
        want.append([title, moment, None, rating, 1])
    schema = "update_id long, tconst string, published_at timestamp, averageRating double, numVotes int"
    feed_rows = spark.createDataFrame(updates + updates[::10], schema)
    for busy in (50, 1000):
        history = feed.rating_history(feed_rows, busy=busy)
        assert sorted(map(list, history.collect())) == want
        final = history._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
        whole = [line for line in final.splitlines() if "REPARTITION_BY_COL" in line and "ReusedExchange" not in line]
        assert len(whole) == 1 and final.count("ENSURE_REQUIREMENTS") <= 5, final
