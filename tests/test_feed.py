"""Rating-feed jobs: batch definitions, streaming restart, and brute-force cross-checks."""

from __future__ import annotations

import datetime as dt
import tempfile

import pandas as pd
from pyspark.sql import functions as F

from reelhouse.plans import feed
from tests.conftest import data_dir

T0 = dt.datetime(2026, 3, 1, 10, 0, 0)


def _updates(spark, rows):
    schema = ("update_id bigint, tconst string, averageRating double, numVotes int, "
              "published_at timestamp, received_at timestamp")
    return spark.createDataFrame(rows, schema)


def _ts(minutes: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def made_up_feed(spark):
    # Made-up updates: a redelivered copy, a late older update, a NaN, a
    # negative vote count, two updates with the same publication time.
    rows = [
        (1, "tt1", 6.0, 100, _ts(0), _ts(1)),
        (2, "tt1", 6.6, 150, _ts(30), _ts(31)),
        (2, "tt1", 6.6, 150, _ts(30), _ts(31)),
        (3, "tt1", 5.9, 90, _ts(-20), _ts(400)),
        (4, "tt2", float("nan"), 10, _ts(5), _ts(6)),
        (5, "tt2", 7.0, -3, _ts(6), _ts(7)),
        (6, "tt2", 7.1, 20, _ts(6), _ts(8)),
        (7, "tt2", 7.2, 25, _ts(6), _ts(9)),
        (8, "tt3", 11.0, 10, _ts(1), _ts(2)),
    ]
    return _updates(spark, rows)


def test_latest_valid_update(spark):
    got = {r.tconst: (r.average_rating, r.update_id) for r in feed.latest_valid(made_up_feed(spark)).collect()}
    assert got == {"tt1": (6.6, 2), "tt2": (7.2, 7)}


def test_merge_is_idempotent(spark):
    ratings = spark.createDataFrame([("tt1", 5.0, 10), ("tt9", 8.0, 5)], "tconst string, average_rating double, num_votes int")
    once = feed.merge_latest(feed.ratings_as_current(ratings), made_up_feed(spark))
    twice = feed.merge_latest(once, made_up_feed(spark))
    a = sorted(tuple(r) for r in once.collect())
    b = sorted(tuple(r) for r in twice.collect())
    assert a == b
    src = {r.tconst: r.source for r in once.collect()}
    assert src == {"tt1": "feed", "tt2": "feed", "tt9": "dump"}


def test_swing_alerts(spark):
    alerts = [(r.update_id, r.change) for r in feed.rating_swing_alerts(made_up_feed(spark)).collect()]
    assert alerts == [(2, 0.6)]


def test_hourly_allowance(spark):
    rows = {r.window_start: (r.n_updates, r.n_titles, r.n_valid) for r in feed.update_volume_hourly(made_up_feed(spark)).collect()}
    # update 3 was published at 09:40 and arrived at 16:40, beyond 10:00 + 2 hours.
    assert rows == {dt.datetime(2026, 3, 1, 10, 0): (7, 3, 4)}


def test_swing_alerts_match_pandas_on_the_feed(spark):
    updates = spark.read.parquet(f"{data_dir('sf0.01')}/rating_updates.parquet")
    got = {r.update_id: r.change for r in feed.rating_swing_alerts(updates).collect()}
    pdf = feed.valid_updates(updates).select("update_id", "tconst", "published_at", "averageRating").toPandas()
    pdf = pdf.sort_values(["tconst", "published_at", "update_id"])
    pdf["t"] = (pdf.averageRating * 10).round().astype(int)
    pdf["pt"] = pdf.groupby("tconst").t.shift(1)
    hits = pdf[(pdf.pt.notna()) & ((pdf.t - pdf.pt).abs() >= 5)]
    want = {int(u): (t - p) / 10 for u, t, p in zip(hits.update_id, hits.t, hits.pt)}
    assert got == want


def test_daily_gain_matches_pandas(spark):
    updates = spark.read.parquet(f"{data_dir('sf0.01')}/rating_updates.parquet")
    got = {(r.tconst, r.day): (r.day_votes, r.vote_gain) for r in feed.daily_vote_gain(updates).collect()}
    pdf = feed.valid_updates(updates).toPandas()
    pdf["day"] = pdf.published_at.dt.date
    pdf = pdf.sort_values(["tconst", "day", "published_at", "update_id"]).groupby(["tconst", "day"]).tail(1)
    pdf = pdf.sort_values(["tconst", "day"])
    pdf["gain"] = pdf.groupby("tconst").numVotes.diff()
    want = {(t, d): (int(v), None if pd.isna(g) else int(g)) for t, d, v, g in zip(pdf.tconst, pdf.day, pdf.numVotes, pdf.gain)}
    assert got == want


def in_arrival_order(updates, root: str) -> list[str]:
    """Write the feed as one folder for each day of arrival, first days first."""
    days = updates.withColumn("_d", F.date_format("received_at", "yyyyMMdd"))
    names = sorted(r._d for r in days.select("_d").distinct().collect())
    for d in names:
        days.where(F.col("_d") == d).drop("_d").coalesce(1).write.parquet(f"{root}/days/{d}")
    return names


def test_two_feeds_merged_in_turn_both_leave_their_updates(spark):
    from reelhouse import jobs

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up ratings and feeds for the test.
    spark.createDataFrame([("t1", "5.0", "10"), ("t2", "6.0", "10")], "tconst string, averageRating string, numVotes string").write.parquet(f"{root}/title_ratings.parquet")
    feeds = [[(1, "t1", 7.0, 20, _ts(0), _ts(1)), (2, "t3", 8.0, 5, _ts(1), _ts(2))], [(3, "t2", 9.0, 30, _ts(5), _ts(6)), (4, "t1", 1.0, 30, _ts(-5), _ts(6))]]
    for rows in [*feeds, feeds[1]]:
        _updates(spark, rows).write.mode("overwrite").parquet(f"{root}/rating_updates.parquet")
        got = {r.tconst: (r.average_rating, r.num_votes, r.source) for r in jobs.upsert_latest_ratings(spark, root).collect()}
    assert got == {"t1": (7.0, 20, "feed"), "t2": (9.0, 30, "feed"), "t3": (8.0, 5, "feed")}
    assert jobs._versions(spark, root, "current-ratings").versions() == [1, 2]
