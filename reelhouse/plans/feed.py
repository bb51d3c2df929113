"""The rating-update feed: deduplication, validity, latest state and feed reports.

A redelivered update keeps its ``update_id`` and is an exact copy, so
distinct updates are distinct ids. An update is valid when its rating is
present, not NaN and within 0 to 10, and its vote count is present and
non-negative. Days and hours are UTC whatever the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.config import DEFAULT, FilmConfig
from reelhouse.functions.scalar import utc_day
from reelhouse.operators.aggregate import top_k_per_group
from reelhouse.operators.sequence import in_pieces, with_previous

HOUR_MICROS = 3_600_000_000


def valid_update(cfg: FilmConfig = DEFAULT) -> Column:
    r, v = F.col("averageRating"), F.col("numVotes")
    return (
        r.isNotNull() & ~F.isnan(r) & (r >= F.lit(cfg.rating_min)) & (r <= F.lit(cfg.rating_max))
        & v.isNotNull() & (v >= F.lit(cfg.votes_min))
    )


def distinct_updates(updates: DataFrame) -> DataFrame:
    """One row per update id (redelivered copies are identical)."""
    return updates.dropDuplicates(["update_id"])


def valid_updates(updates: DataFrame, cfg: FilmConfig = DEFAULT) -> DataFrame:
    return distinct_updates(updates).where(valid_update(cfg))


LATEST = ("published_at", "update_id", "averageRating", "numVotes")


def latest_valid(updates: DataFrame, cfg: FilmConfig = DEFAULT) -> DataFrame:
    """Per title its latest valid update: greatest published_at, then greatest update_id.

    A ``max`` of a struct, so partial aggregation collapses a busy title
    before the shuffle; arrival order and copies do not matter.
    """
    best = valid_updates(updates, cfg).groupBy("tconst").agg(F.max(F.struct(*LATEST)).alias("_l"))
    return best.select(
        "tconst",
        F.col("_l.averageRating").alias("average_rating"),
        F.col("_l.numVotes").alias("num_votes"),
        F.col("_l.published_at").alias("published_at"),
        F.col("_l.update_id").alias("update_id"),
    )


def ratings_as_current(ratings: DataFrame) -> DataFrame:
    """Clean dump ratings as a current-ratings table, before any feed update."""
    return ratings.select(
        "tconst",
        "average_rating",
        "num_votes",
        F.lit(None).cast("timestamp").alias("last_published_at"),
        F.lit(None).cast("long").alias("last_update_id"),
        F.lit("dump").alias("source"),
    )


def merge_latest(current: DataFrame, updates: DataFrame, cfg: FilmConfig = DEFAULT) -> DataFrame:
    """Merge the feed into a current-ratings table: newer valid updates win, new titles are inserted.

    A title takes its latest valid update when that update is newer (by
    published_at, then update_id) than what the table holds; invalid updates
    never overwrite anything. Merging the same feed again changes nothing.
    """
    return merge_current(current, latest_valid(updates, cfg))


def merge_current(current: DataFrame, latest: DataFrame) -> DataFrame:
    """``merge_latest`` with the latest valid update of each title at hand."""
    latest = latest.select(
        "tconst",
        F.col("average_rating").alias("_r"),
        F.col("num_votes").alias("_v"),
        F.col("published_at").alias("_p"),
        F.col("update_id").alias("_u"),
    )
    j = current.join(latest, "tconst", "full_outer")
    newer = F.col("_p").isNotNull() & (
        F.col("last_published_at").isNull()
        | (F.struct("_p", "_u") > F.struct(F.col("last_published_at"), F.col("last_update_id")))
    )
    return j.select(
        "tconst",
        F.when(newer, F.col("_r")).otherwise(F.col("average_rating")).alias("average_rating"),
        F.when(newer, F.col("_v")).otherwise(F.col("num_votes")).alias("num_votes"),
        F.when(newer, F.col("_p")).otherwise(F.col("last_published_at")).alias("last_published_at"),
        F.when(newer, F.col("_u")).otherwise(F.col("last_update_id")).alias("last_update_id"),
        F.when(newer, F.lit("feed")).otherwise(F.col("source")).alias("source"),
    )


def with_stored_updates(dump: DataFrame, stored: DataFrame) -> DataFrame:
    """A current-ratings table from fresh dump ratings and the feed updates that a stored one holds."""
    kept = stored.where("source = 'feed'")
    return dump.join(kept, "tconst", "left_anti").unionByName(kept)


def snapshot_diff(ratings: DataFrame, state: DataFrame) -> DataFrame:
    """Compare dump ratings with the feed state: feed_only, dump_only, unchanged or changed."""
    d = ratings.select("tconst", F.col("average_rating").alias("dump_rating"), F.col("num_votes").alias("dump_votes"))
    f = state.select("tconst", F.col("average_rating").alias("feed_rating"), F.col("num_votes").alias("feed_votes"))
    j = d.join(f, "tconst", "full_outer")
    status = (
        F.when(F.col("dump_rating").isNull() & F.col("dump_votes").isNull(), F.lit("feed_only"))
        .when(F.col("feed_rating").isNull() & F.col("feed_votes").isNull(), F.lit("dump_only"))
        .when(F.col("dump_rating").eqNullSafe(F.col("feed_rating")) & F.col("dump_votes").eqNullSafe(F.col("feed_votes")),
              F.lit("unchanged"))
        .otherwise(F.lit("changed"))
    )
    return j.select("tconst", status.alias("status"), "dump_rating", "dump_votes", "feed_rating", "feed_votes")


def rating_drift(title_basics: DataFrame, ratings: DataFrame, state: DataFrame) -> DataFrame:
    """Per raw title type: titles rated in the dump and in the feed, and how far their ratings moved."""
    types = title_basics.select("titleType", "tconst").distinct()
    moves = ratings.select("tconst", F.col("average_rating").alias("_dump")).join(
        state.select("tconst", F.col("average_rating").alias("_feed")), "tconst"
    ).select("tconst", (F.col("_feed") - F.col("_dump")).alias("_move"))
    return types.join(moves, "tconst").groupBy("titleType").agg(
        F.count("*").cast("long").alias("n_titles"),
        F.count(F.when(F.col("_move") != 0, 1)).cast("long").alias("n_moved"),
        F.round(F.avg("_move"), 9).alias("mean_change"),
        F.round(F.avg(F.abs("_move")), 9).alias("mean_abs_change"),
    )


def _hour(ts: str) -> Column:
    """Hours since 1970."""
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(HOUR_MICROS))


def _hour_window(ts: str) -> tuple[Column, Column]:
    start_us = _hour(ts) * F.lit(HOUR_MICROS)
    return F.timestamp_micros(start_us), F.timestamp_micros(start_us + F.lit(HOUR_MICROS))


def within_allowance(allowed_hours: int = 2) -> Column:
    """The update arrived at most ``allowed_hours`` after the end of its publication hour."""
    _, end = _hour_window("published_at")
    return F.col("received_at") <= end + F.expr(f"INTERVAL {allowed_hours} HOURS")


def update_volume_hourly(updates: DataFrame, allowed_hours: int = 2, cfg: FilmConfig = DEFAULT) -> DataFrame:
    """Hourly counts by publication hour of updates that arrived within the allowance."""
    start, end = _hour_window("published_at")
    rows = distinct_updates(updates).withColumns({"window_start": start, "window_end": end})
    counted = rows.where(within_allowance(allowed_hours))
    return counted.groupBy("window_start", "window_end").agg(
        F.count("*").cast("long").alias("n_updates"),
        F.countDistinct("tconst").cast("long").alias("n_titles"),
        F.count_if(valid_update(cfg)).cast("long").alias("n_valid"),
    )


def late_update_report(updates: DataFrame, late_seconds: int = 3600, allowed_hours: int = 2) -> DataFrame:
    """Per publication day: updates, late ones, ones beyond the hourly allowance, worst delay."""
    delay = (F.unix_micros("received_at") - F.unix_micros("published_at")) / F.lit(1_000_000.0)
    rows = distinct_updates(updates).select(utc_day("published_at").alias("day"), delay.alias("_delay"),
                                            within_allowance(allowed_hours).alias("_ok"))
    return rows.groupBy("day").agg(
        F.count("*").cast("long").alias("n_updates"),
        F.count_if(F.col("_delay") > F.lit(float(late_seconds))).cast("long").alias("n_late"),
        F.count_if(~F.col("_ok")).cast("long").alias("n_beyond_allowance"),
        F.max("_delay").cast("double").alias("max_delay_seconds"),
    )


def daily_vote_gain(updates: DataFrame, cfg: FilmConfig = DEFAULT) -> DataFrame:
    """Per title and UTC day: votes of the day's latest valid update and the gain over the previous day.

    Updates collapse to one row per (title, day) first, so the per-title
    ordering only sees days.
    """
    daily = (
        valid_updates(updates, cfg)
        .withColumn("day", utc_day("published_at"))
        .groupBy("tconst", "day")
        .agg(F.max(F.struct("published_at", "update_id", "numVotes")).alias("_l"))
        .select("tconst", "day", F.col("_l.numVotes").alias("day_votes"))
    )
    prev = F.lag("day_votes").over(Window.partitionBy("tconst").orderBy("day"))
    return daily.withColumn("vote_gain", (F.col("day_votes").cast("long") - prev.cast("long")))


def trending_titles_daily(gains: DataFrame, k: int = 10) -> DataFrame:
    """The k titles with the largest vote gain of every day; ties to the smaller key."""
    ranked = top_k_per_group(
        gains.where(F.col("vote_gain").isNotNull()), ["day"], [F.desc("vote_gain"), F.asc("tconst")], k
    )
    return ranked.select("day", "rank", "tconst", "vote_gain")


def rating_swing_alerts(updates: DataFrame, swing_tenths: int = 5, cfg: FilmConfig = DEFAULT) -> DataFrame:
    """Valid updates whose rating moved by ``swing_tenths`` tenths or more from the title's previous one.

    Uses ``with_previous`` on hour-sized pieces of the busiest titles, so
    these are ordered in parallel. Copies of an update lie in one piece.
    """
    rows = updates.where(valid_update(cfg)).select("update_id", "tconst", "published_at", "averageRating")
    rows = in_pieces(rows, "tconst", _hour("published_at")).dropDuplicates(["tconst", "piece", "update_id"])
    rows = rows.withColumn("tenths", F.round(F.col("averageRating") * 10).cast("long"))
    seq = with_previous(rows, "tconst", ["published_at", "update_id"], ["averageRating", "tenths"], F.col("piece"))
    swing = F.col("tenths") - F.col("prev_tenths")
    return seq.where(F.col("prev_tenths").isNotNull() & (F.abs(swing) >= swing_tenths)).select(
        "update_id",
        "tconst",
        "published_at",
        F.col("prev_averageRating").alias("previous_rating"),
        F.col("averageRating").alias("average_rating"),
        (swing / F.lit(10.0)).alias("change"),
    )


def frequent_updated_titles(updates: DataFrame, share: float = 0.01) -> DataFrame:
    """Titles with at least ``share`` of all distinct updates, with their count and share.

    Counts are exact: per-title counting aggregates partially before the
    shuffle, so even a title with a third of the feed costs one row per
    input partition. The total is a one-row aggregate broadcast to the
    per-title counts.
    """
    d = distinct_updates(updates)
    per_title = d.groupBy("tconst").agg(F.count("*").alias("n_updates_approx")).withColumn("_k", F.lit(1))
    total = d.agg(F.count("*").alias("_n")).withColumn("_k", F.lit(1))
    j = per_title.join(F.broadcast(total), "_k")
    return j.where(F.col("n_updates_approx") >= F.col("_n") * F.lit(share)).select(
        "tconst",
        F.col("n_updates_approx").cast("long"),
        (F.col("n_updates_approx") / F.col("_n")).alias("share"),
    )


def approx_titles_updated_per_day(updates: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact distinct updates and a HyperLogLog estimate of distinct titles per UTC day."""
    rows = distinct_updates(updates).withColumn("day", utc_day("published_at"))
    return rows.groupBy("day").agg(
        F.count("*").cast("long").alias("n_updates"),
        F.approx_count_distinct("tconst", rsd).cast("long").alias("n_titles_approx"),
    )


def rating_history(updates: DataFrame, cfg: FilmConfig = DEFAULT, busy: int = 100_000) -> DataFrame:
    """``(tconst, valid_from, valid_to, average_rating, n_updates)``: which rating a title had from when to when.

    A period is a longest run of valid updates with one rating; of several at
    the same moment only the one with the greatest id counts, so copies do not
    matter. The last period is open. The feed is shuffled once; a title with
    more than ``busy`` updates is ordered in hour-sized pieces, whose ends are
    then joined up.
    """
    rows = updates.where(valid_update(cfg) & F.col("tconst").isNotNull()).select(
        "tconst", "published_at", "update_id", "averageRating"
    )
    piece = ["tconst", "piece"]
    moments = (
        in_pieces(rows, "tconst", _hour("published_at"), busy).groupBy(*piece, "published_at")
        .agg(F.max(F.struct("update_id", "averageRating")).alias("_l"))
        .select(*piece, "published_at", F.col("_l.averageRating").alias("rating"))
    )
    order = Window.partitionBy(*piece).orderBy("published_at")
    starts = (
        moments.withColumns({
            "place": F.row_number().over(order), "earlier": F.lag("rating").over(order),
            "n": F.count("*").over(Window.partitionBy(*piece)),
        })
        .where((F.col("place") == 1) | (F.col("rating") != F.col("earlier")))
        .withColumns({"next_at": F.lead("published_at").over(order), "next_place": F.lead("place").over(order)})
    )
    joined = starts.join(_piece_ends(starts), piece, "left")
    place = F.coalesce("n_before", F.lit(0)) + F.col("place")
    end = F.coalesce(
        F.coalesce("n_before", F.lit(0)) + F.col("next_place"), "later.place", F.col("total") + 1, F.col("n") + 1
    )
    return joined.where((F.col("place") > 1) | ~F.coalesce("goes_on", F.lit(False))).select(
        "tconst", F.col("published_at").alias("valid_from"), F.coalesce("next_at", "later.published_at").alias("valid_to"),
        F.col("rating").alias("average_rating"), (end - place).cast("long").alias("n_updates"),
    )


def _piece_ends(starts: DataFrame) -> DataFrame:
    """What each piece of a busy title must know of the others, from the rows that start a run of ratings in it.

    ``n_before`` and ``total`` count the title's moments, ``goes_on`` tells
    that the piece begins with the rating before it, and ``later`` is the first
    period that begins after the piece.
    """
    ends = starts.groupBy("tconst", "piece").agg(
        F.min(F.struct("published_at", "place", "rating")).alias("first"),
        F.min(F.when(F.col("place") > 1, F.struct("published_at", "place", "rating"))).alias("second"),
        F.max(F.struct("published_at", "rating")).alias("last"),
        F.max("n").alias("n"),
        # Asked after the grouping, so that this reads the same shuffled rows as the periods do.
        F.max("piece").alias("cut"),
    ).where("cut != 0")
    order = Window.partitionBy("tconst").orderBy("piece")
    ends = ends.withColumns({
        "n_before": F.coalesce(F.sum("n").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        "total": F.sum("n").over(Window.partitionBy("tconst")),
        "goes_on": F.coalesce(F.col("first.rating") == F.lag("last.rating").over(order), F.lit(False)),
    })
    start = F.when(F.col("goes_on"), F.col("second")).otherwise(F.col("first"))
    start = F.when(start.isNotNull(), F.struct(start["published_at"].alias("published_at"), (F.col("n_before") + start["place"]).alias("place")))
    later = F.first("start", ignorenulls=True).over(order.rowsBetween(1, Window.unboundedFollowing))
    return ends.withColumn("start", start).select("tconst", "piece", "n_before", "total", "goes_on", later.alias("later"))
