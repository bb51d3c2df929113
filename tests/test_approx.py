"""Approximate queries stay within their stated bounds of brute-force exact answers."""

from __future__ import annotations

import math

import numpy as np
import pytest

from reelhouse import jobs
from reelhouse.plans import feed
from reelhouse.plans.movies import gold_from_raw
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sf(request):
    return data_dir(request.param)


def test_median_rating_rank_bound(spark, sf):
    gold = gold_from_raw(spark, sf)
    rows = gold.bridge_movie_genre.join(gold.fact_movie_ratings.where("num_votes >= 1000"), "tconst").toPandas()
    got = {r.genre: (r.n_movies, r.median_rating) for r in jobs.approx_median_rating_by_genre(spark, sf).collect()}
    assert set(got) == set(rows.genre)
    for genre, grp in rows.groupby("genre"):
        values = np.sort(grp.average_rating.to_numpy())
        n = len(values)
        assert got[genre][0] == n
        target = math.ceil(n / 2)
        slack = max(1, 0.01 * n)
        positions = [i + 1 for i, v in enumerate(values) if v == got[genre][1]]
        assert any(abs(p - target) <= slack for p in positions)


def test_directors_per_genre_within_5_percent(spark, sf):
    gold = gold_from_raw(spark, sf)
    pdf = gold.bridge_movie_genre.join(gold.bridge_movie_director, "tconst").toPandas()
    want = pdf.groupby("genre").nconst.nunique().to_dict()
    got = {r.genre: r.n_directors_approx for r in jobs.approx_directors_per_genre(spark, sf).collect()}
    assert set(got) == set(want)
    assert all(abs(got[g] - want[g]) <= 0.05 * want[g] for g in want)


def test_titles_per_day_within_5_percent(spark, sf):
    updates = feed.distinct_updates(spark.read.parquet(f"{sf}/rating_updates.parquet")).toPandas()
    updates["day"] = updates.published_at.dt.date
    want = updates.groupby("day").agg(n=("update_id", "size"), t=("tconst", "nunique"))
    got = {r.day: (r.n_updates, r.n_titles_approx) for r in jobs.approx_titles_updated_per_day(spark, sf).collect()}
    assert len(got) == len(want)
    for day, row in want.iterrows():
        assert got[day][0] == row.n
        assert abs(got[day][1] - row.t) <= 0.05 * row.t


def test_frequent_titles_bounds(spark, sf):
    updates = feed.distinct_updates(spark.read.parquet(f"{sf}/rating_updates.parquet")).toPandas()
    counts = updates.groupby("tconst").size()
    n = len(updates)
    got = {r.tconst: r.n_updates_approx for r in jobs.frequent_updated_titles(spark, sf).collect()}
    assert set(counts[counts >= 0.01 * n].index) <= set(got)
    assert all(counts[t] >= 0.009 * n and abs(got[t] - counts[t]) <= 0.001 * n for t in got)


def test_approx_vote_quartiles_rank_bound(spark, sf):
    from reelhouse.plans.audit import vote_values

    values = np.sort(vote_values(spark.read.parquet(f"{sf}/title_ratings.parquet")).toPandas().v.to_numpy())
    n = len(values)
    row = jobs.vote_outliers_iqr_approx(spark, sf).first()
    assert row.n_values == n
    for p, q in ((0.25, row.q1), (0.75, row.q3)):
        target = math.ceil(p * n)
        positions = np.nonzero(values == q)[0] + 1
        assert any(abs(pos - target) <= 0.01 * n for pos in positions)
    iqr = row.q3 - row.q1
    assert row.lower_fence == row.q1 - 1.5 * iqr and row.upper_fence == row.q3 + 1.5 * iqr
    assert row.n_outliers == int(((values < row.lower_fence) | (values > row.upper_fence)).sum())
