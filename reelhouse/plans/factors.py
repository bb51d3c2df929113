"""What goes with a high rating when attributes come together: frequent combinations, and effects with the others held equal.

A film's attributes become a short list of items. Films with the same list are
counted as one before anything else, so the work grows with the number of
different lists, not of films.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.config import DEFAULT, FilmConfig
from reelhouse.functions.scalar import bucketize
from reelhouse.operators.join import restrict_to
from reelhouse.plans.movies import Gold
from reelhouse.plans.questions import director_stats, rated_films
from reelhouse.sources.warehouse import ensure_checkpoint_dir


def film_items(gold: Gold, genres: DataFrame, occasional: bool, cfg: FilmConfig = DEFAULT) -> DataFrame:
    """``(tconst, average_rating, items)`` of every well-voted film, ``items`` being distinct ``(factor, level)`` pairs.

    ``genres`` has the ``(tconst, genre)`` pairs that count. A film is
    ``prolific`` if any of its directors is; with ``occasional``, one that has
    only other directors is marked as well. Unknown values give no item.
    """
    films = rated_films(gold, cfg.min_votes)
    item = lambda factor, level: F.struct(F.lit(factor).alias("factor"), level.cast("string").alias("level"))
    own = F.array(
        item("decade", F.col("decade")), item("runtime", bucketize("runtime_minutes", cfg.runtime_edges, cfg.runtime_labels)),
        item("votes", bucketize("num_votes", cfg.vote_edges, cfg.vote_labels)),
    )
    stats = director_stats(gold, cfg.min_votes, cfg.rating_scale).select("nconst", (F.col("n_movies") >= cfg.min_films).alias("many"))
    led = restrict_to(gold.bridge_movie_director, films, "tconst").join(stats, "nconst").groupBy("tconst").agg(F.max("many").alias("many"))
    level = F.when(F.col("many"), "prolific").otherwise("occasional" if occasional else None)
    items = (
        films.select("tconst", F.explode(own).alias("item"))
        .union(restrict_to(genres, films, "tconst").select("tconst", item("genre", F.col("genre"))))
        .union(led.select("tconst", item("director", level)))
        .where("item.level is not null").groupBy("tconst").agg(F.array_sort(F.collect_set("item")).alias("items"))
    )
    none = F.array().cast("array<struct<factor: string, level: string>>")
    return films.select("tconst", "average_rating").join(items, "tconst", "left").withColumn("items", F.coalesce("items", none))


def success_patterns(gold: Gold, high: float = 7.0, cfg: FilmConfig = DEFAULT) -> DataFrame:
    """``(attributes, n_movies, n_high, lift)`` for every set of attributes that ``min_group_size`` well-voted films share.

    Sets grow by one attribute a round. Only frequent ones go on, as no set is
    more frequent than its parts, so rounds end soon whatever the largest set.
    """
    ensure_checkpoint_dir(gold.fact_movie_ratings.sparkSession)
    name = F.transform("items", lambda i: F.concat(i["factor"], F.lit("="), i["level"]))
    counts = [F.sum("n").alias("n"), F.sum("n_high").alias("n_high")]
    lists = (
        film_items(gold, gold.bridge_movie_genre, False, cfg).select(F.array_sort(name).alias("items"), (F.col("average_rating") >= high).cast("long").alias("n_high"))
        .groupBy("items").agg(F.count("*").alias("n"), F.sum("n_high").alias("n_high")).checkpoint()
    )
    overall = lists.agg(F.sum("n_high").alias("all_high"), F.sum("n").alias("all_n"))
    single = lists.select(F.explode("items").alias("item"), "n", "n_high").groupBy("item").agg(*counts).where(F.col("n") >= cfg.min_group_size)
    # Attributes that are rare alone are in no frequent set.
    lists = (
        lists.withColumn("list", F.monotonically_increasing_id()).checkpoint().select("list", "n", "n_high", F.explode("items").alias("item"))
        .join(single.select("item"), "item", "left_semi").groupBy("list", "n", "n_high").agg(F.array_sort(F.collect_list("item")).alias("items"))
        .groupBy("items").agg(*counts).checkpoint()
    )
    found = []
    grown = lists.select("items", "n", "n_high", F.posexplode("items").alias("at", "last")).select("items", "n", "n_high", "at", F.array("last").alias("attributes"))
    while True:
        frequent = grown.groupBy("attributes").agg(*counts).where(F.col("n") >= cfg.min_group_size).checkpoint()
        found.append(frequent)
        if frequent.isEmpty():
            break
        later = F.posexplode(F.col("items")).alias("next", "item")
        grown = (
            grown.join(frequent.select("attributes"), "attributes", "left_semi").select("items", "n", "n_high", "at", "attributes", later)
            .where("next > at").select("items", "n", "n_high", F.col("next").alias("at"), F.concat("attributes", F.array("item")).alias("attributes"))
            .checkpoint()
        )
    share = F.when(F.col("all_high") > 0, F.col("n_high") / F.col("n") / (F.col("all_high") / F.col("all_n")))
    return reduce(DataFrame.unionByName, found).crossJoin(F.broadcast(overall)).select(
        "attributes", F.col("n").alias("n_movies"), "n_high", share.alias("lift")
    )


def rating_factor_effects(gold: Gold, genre_catalog: DataFrame, cfg: FilmConfig = DEFAULT) -> DataFrame:
    """``(factor, level, n_movies, effect)``: what each level adds to a well-voted film's rating, the others held equal.

    Ratings are fitted by a common base (factor ``base``, level ``all``) and
    the effects of a film's levels, with the squares of all effects added to
    those of the errors. Spark sums how often levels meet and the ratings they
    meet with; the equations left have one unknown for each level.
    """
    spark = gold.fact_movie_ratings.sparkSession
    ensure_checkpoint_dir(spark)
    genres = gold.bridge_movie_genre.join(genre_catalog.select("genre").distinct(), "genre", "left_semi").select("tconst", "genre")
    base = F.array(F.struct(F.lit("base").alias("factor"), F.lit("all").alias("level")))
    lists = (
        film_items(gold, genres, True, cfg).select(F.concat(base, "items").alias("items"), "average_rating")
        .groupBy("items").agg(F.count("*").alias("n"), F.sum("average_rating").alias("total")).checkpoint()
    )
    one = lists.select(F.explode("items").alias("a"), "items", "n", "total")
    totals = one.groupBy("a").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).orderBy("a").collect()
    if not totals:
        return spark.createDataFrame([], "factor string, level string, n_movies long, effect double")
    place = {(r["a"]["factor"], r["a"]["level"]): i for i, r in enumerate(totals)}
    met = np.zeros((len(place), len(place)))
    for r in one.select("a", F.explode("items").alias("b"), "n").groupBy("a", "b").agg(F.sum("n").alias("n")).collect():
        met[place[tuple(r["a"])], place[tuple(r["b"])]] = r["n"]
    shrink = np.diag([0.0 if factor == "base" else 1.0 for factor, _ in place])
    effects = np.linalg.solve(met + shrink, np.array([r["total"] for r in totals]))
    rows = [(factor, level, totals[i]["n"], round(float(effects[i]), 6)) for (factor, level), i in place.items()]
    return spark.createDataFrame(rows, "factor string, level string, n_movies long, effect double")
