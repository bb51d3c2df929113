"""Mix sources to target weights: capped water-filling, then seeded whole and fractional repetitions.

Every source asks for its weight's share of the mix. A source that would have
to repeat more than the allowed number of epochs stops there, and what it
cannot give is shared among the others by weight, until no source is above
its limit.

A source's repetitions have a whole part, which every document gets, and a
fraction: documents in a seeded random order get one more until the fraction
of the source's size is reached. The running sum over that order is taken per
slice of it and then inside one slice only, so no task orders a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.sources.warehouse import ensure_checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"
SLICES = 4096


def water_fill(sources: DataFrame, total: float, epochs: float) -> DataFrame:
    """Add ``target`` to ``(…, size, weight)``, one row per source.

    The water level is the mix size per unit of weight. Each round shares what
    full sources leave over; a source once full stays full, so the level only
    rises and the rounds end.
    """
    limit = F.col("size") * float(epochs)
    level, full = 0.0, -1
    while True:
        at_limit = limit <= F.col("weight") * F.lit(level)
        row = sources.agg(
            F.sum(at_limit.cast("long")).alias("full"),
            F.sum(F.when(at_limit, limit).otherwise(0.0)).alias("given"),
            F.sum(F.when(~at_limit, F.col("weight")).otherwise(0.0)).alias("weight"),
        ).first()
        if row["full"] == full or not row["weight"]:
            break
        full, level = row["full"], max(level, (total - row["given"]) / row["weight"])
    # Without a source below its limit, all give what they can.
    share = F.col("weight") * F.lit(level) if row["weight"] else limit
    return sources.withColumn("target", F.least(limit, share))


def mix(
    docs: DataFrame,
    weights: Column,
    share: float = 1.5,
    epochs: float = 2.0,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    seed: int = 17,
) -> DataFrame:
    """``(key, source, size, source_size, target, repeats, taken)`` for every document.

    ``size`` counts words, ``weights`` gives a source's weight from ``_rank``,
    its place from 0 in order of names, missing names last. The mix holds
    ``share`` times all words, and a document at most ``epochs`` (rounded up)
    repetitions. Missing and empty texts have size 0 and are repeated like
    others of their source. The same rows, in any order, give the same mix.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    place = F.xxhash64(F.lit(seed), F.col("k"), F.col("size"))
    sized = docs.select(
        F.col(key).alias("k"), F.col(source).alias("s"),
        F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    ).select("*", place.alias("place"), F.pmod(F.shiftright(place, 8), F.lit(SLICES)).alias("slice")).checkpoint()

    slices = sized.groupBy("s", "slice").agg(F.sum("size").alias("slice_size"))
    # One row per source is ranked here, whatever the number of documents.
    sources = (
        slices.groupBy("s").agg(F.sum("slice_size").alias("size"))
        .withColumn("_rank", F.row_number().over(Window.orderBy(F.col("s").asc_nulls_last())) - 1)
        .withColumn("weight", weights.cast("double"))
    ).checkpoint()
    total = share * (sources.agg(F.sum("size")).first()[0] or 0)
    targets = water_fill(sources, total, epochs).select(
        F.col("s").alias("of"), F.col("size").alias("source_size"), "target",
        F.when(F.col("size") > 0, F.col("target") / F.col("size")).otherwise(0.0).alias("rate"),
    )
    # Words that a source's fraction asks for, and where its slices start in the random order.
    before = Window.partitionBy("s").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    started = (
        slices.join(targets, F.col("s").eqNullSafe(F.col("of")))
        .withColumn("wanted", (F.col("rate") - F.floor("rate")) * F.col("source_size"))
        .withColumn("start", F.coalesce(F.sum("slice_size").over(before), F.lit(0)))
        .select(F.col("s").alias("of"), F.col("slice").alias("at"), "slice_size", "source_size", "target", "rate", "wanted", "start")
    )
    placed = sized.join(started, F.col("s").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("at")))
    # Only the slice in which the wanted size is reached has to be ordered.
    crossed = (F.col("start") < F.col("wanted")) & (F.col("start") + F.col("slice_size") > F.col("wanted"))
    order = Window.partitionBy("s", "slice").orderBy("place", "k", "size").rowsBetween(Window.unboundedPreceding, -1)
    inside = placed.where(crossed).withColumn("start", F.col("start") + F.coalesce(F.sum("size").over(order), F.lit(0)))
    # The document at the border goes to the nearer side.
    more = (F.col("start") + F.col("size") / 2 <= F.col("wanted")).cast("int")
    repeats = F.floor("rate").cast("int") + more
    return (
        inside.withColumn("repeats", repeats)
        .unionByName(placed.where(~crossed).withColumn("repeats", F.floor("rate").cast("int") + (F.col("start") < F.col("wanted")).cast("int")))
        .select(
            F.col("k").alias(key), F.col("s").alias(source), "size", "source_size", "target", "repeats",
            (F.col("repeats") * F.col("size")).alias("taken"),
        )
    )


def by_turns(*weights: float) -> Column:
    """Weights that repeat in the order of the sources' names."""
    return F.element_at(F.array(*map(F.lit, weights)), (F.col("_rank") % len(weights) + 1).cast("int"))
