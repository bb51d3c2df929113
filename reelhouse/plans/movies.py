"""Cleaning (silver) and star-schema (gold) builds of the film catalogue.

The order of cleaning steps is part of the meaning: a film key is first
reduced to one row, then range-checked, so a key whose surviving row is out
of range vanishes even if another of its rows was valid.

    title_basics  -> movies -----------------------> dim_movie
                     movies -> movie_genre_bridge -> bridge_movie_genre
    title_crew    |x movies -> movie_director_bridge -> bridge_movie_director
    name_basics   -> names;  movie_director_bridge =x names -> dim_director
    title_ratings -> ratings; ratings |x dim_movie -> fact_movie_ratings
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.config import DEFAULT, FilmConfig
from reelhouse.functions.parse import is_missing, parse_decimal, parse_int32
from reelhouse.functions.scalar import floor_to
from reelhouse.operators.clean import (
    explode_bridge,
    greatest_per_key,
    in_range,
    in_range_or_null,
    keep_equal,
)
from reelhouse.operators.join import lookup, restrict_to
from reelhouse.sources.raw import RAW_TABLES, read_raw


class Raw(NamedTuple):
    title_basics: DataFrame
    title_ratings: DataFrame
    title_crew: DataFrame
    name_basics: DataFrame


class Silver(NamedTuple):
    movies: DataFrame
    ratings: DataFrame
    movie_genre_bridge: DataFrame
    movie_director_bridge: DataFrame
    names: DataFrame


class Gold(NamedTuple):
    dim_movie: DataFrame
    dim_director: DataFrame
    bridge_movie_genre: DataFrame
    bridge_movie_director: DataFrame
    fact_movie_ratings: DataFrame


def load_raw(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> Raw:
    return Raw(*[read_raw(spark, source_dir, t, fmt) for t in RAW_TABLES])


# ---- typed views of the raw text -------------------------------------------------


def typed_films(title_basics: DataFrame, cfg: FilmConfig = DEFAULT) -> DataFrame:
    """Raw film rows (exact title type, copies kept) with year, runtime and genres typed.

    Keeps the raw ``startYear``/``runtimeMinutes`` text beside the parsed
    ``year``/``runtime`` so rejections can be reported as delivered.
    """
    films = keep_equal(title_basics, "titleType", cfg.title_type)
    return films.select(
        "tconst",
        "primaryTitle",
        "startYear",
        "runtimeMinutes",
        F.when(~is_missing("startYear", cfg.sentinel), parse_int32("startYear")).alias("year"),
        F.when(~is_missing("runtimeMinutes", cfg.sentinel), parse_int32("runtimeMinutes")).alias("runtime"),
        F.when(~is_missing("genres", cfg.sentinel), F.col("genres")).alias("genres"),
    )


FILM_ORDER = ("primaryTitle", "year", "runtime", "genres")


def film_in_range(cfg: FilmConfig = DEFAULT) -> Column:
    return in_range_or_null("year", cfg.first_year, cfg.last_year) & in_range_or_null(
        "runtime", cfg.runtime_min, cfg.runtime_max
    )


def typed_ratings(title_ratings: DataFrame) -> DataFrame:
    """Every raw rating row with the rating read as a double and the votes as an int."""
    return title_ratings.select(
        "tconst",
        "averageRating",
        "numVotes",
        parse_decimal("averageRating").alias("rating"),
        parse_int32("numVotes").alias("votes"),
    )


RATING_ORDER = ("rating", "votes")


def rating_valid(cfg: FilmConfig = DEFAULT) -> Column:
    return in_range("rating", float(cfg.rating_min), float(cfg.rating_max)) & in_range(
        "votes", cfg.votes_min, None
    )


# ---- silver ------------------------------------------------------------------------


def clean_movies(title_basics: DataFrame, cfg: FilmConfig = DEFAULT) -> DataFrame:
    """silver.movies: one typed, range-checked row per film.

    Films only (exact title type) -> sentinels to NULL -> read year and
    runtime (unreadable text counts as missing) -> keep the greatest row per
    key by (title, year, runtime, genres), missing lowest -> drop it if a
    present year or runtime is out of range.
    """
    best = greatest_per_key(typed_films(title_basics, cfg), ["tconst"], FILM_ORDER)
    return best.where(film_in_range(cfg)).select(
        "tconst",
        F.col("primaryTitle").alias("primary_title"),
        F.col("year").alias("startYear"),
        F.col("runtime").alias("runtimeMinutes"),
        "genres",
    )


def clean_ratings(title_ratings: DataFrame, cfg: FilmConfig = DEFAULT) -> DataFrame:
    """silver.ratings: one valid rating per title of any type.

    Read rating and votes -> keep the greatest row per key by (rating,
    votes), missing lowest and NaN highest -> keep it only if the rating is
    in range and the votes are non-negative.
    """
    best = greatest_per_key(typed_ratings(title_ratings), ["tconst"], RATING_ORDER)
    return best.where(rating_valid(cfg)).select(
        "tconst", F.col("rating").alias("average_rating"), F.col("votes").alias("num_votes")
    )


def genre_bridge(movies: DataFrame, cfg: FilmConfig = DEFAULT) -> DataFrame:
    """silver.movie_genre_bridge: distinct (film, genre item) pairs; items kept as written."""
    return explode_bridge(movies, "tconst", "genres", "genre", cfg.list_sep, sentinel=None)


def director_bridge(title_crew: DataFrame, movies: DataFrame, cfg: FilmConfig = DEFAULT) -> DataFrame:
    """silver.movie_director_bridge: distinct (film, director) pairs of cleaned films.

    The crew rows are restricted to cleaned films before their lists are
    exploded, so crews of other title types never reach the shuffle.
    """
    crew = restrict_to(title_crew.select("tconst", "directors"), movies, "tconst")
    return explode_bridge(crew, "tconst", "directors", "nconst", cfg.list_sep, cfg.sentinel)


def clean_names(name_basics: DataFrame) -> DataFrame:
    """silver.names: one name per person, the greatest in code-point order, NULL lowest."""
    return name_basics.groupBy("nconst").agg(F.max("primaryName").alias("primary_name"))


def build_silver(raw: Raw, cfg: FilmConfig = DEFAULT) -> Silver:
    movies = clean_movies(raw.title_basics, cfg)
    return Silver(
        movies=movies,
        ratings=clean_ratings(raw.title_ratings, cfg),
        movie_genre_bridge=genre_bridge(movies, cfg),
        movie_director_bridge=director_bridge(raw.title_crew, movies, cfg),
        names=clean_names(raw.name_basics),
    )


# ---- gold --------------------------------------------------------------------------


def dim_movie(movies: DataFrame) -> DataFrame:
    """gold.dim_movie: films with their decade, snake-case columns, genres dropped."""
    return movies.select(
        "tconst",
        "primary_title",
        F.col("startYear").alias("start_year"),
        floor_to("startYear", 10).alias("decade"),
        F.col("runtimeMinutes").alias("runtime_minutes"),
    )


def dim_director(movie_director_bridge: DataFrame, names: DataFrame) -> DataFrame:
    """gold.dim_director: every director of a kept film, named where known."""
    return lookup(movie_director_bridge, names, "nconst").select("nconst", "primary_name")


def fact_movie_ratings(ratings: DataFrame, dim: DataFrame) -> DataFrame:
    """gold.fact_movie_ratings: ratings of kept films; no vote floor."""
    return restrict_to(ratings, dim, "tconst").select("tconst", "average_rating", "num_votes")


def build_gold(silver: Silver) -> Gold:
    dim = dim_movie(silver.movies)
    return Gold(
        dim_movie=dim,
        dim_director=dim_director(silver.movie_director_bridge, silver.names),
        bridge_movie_genre=silver.movie_genre_bridge,
        bridge_movie_director=silver.movie_director_bridge,
        fact_movie_ratings=fact_movie_ratings(silver.ratings, dim),
    )


def gold_from_raw(spark: SparkSession, source_dir: str, cfg: FilmConfig = DEFAULT) -> Gold:
    """The gold tables as lazy DataFrames over the raw dumps, nothing stored."""
    return build_gold(build_silver(load_raw(spark, source_dir), cfg))


def published_bridges(gold: Gold) -> DataFrame:
    """Both gold bridges as one long table ``(bridge, tconst, member)``."""
    g = gold.bridge_movie_genre.select(
        F.lit("bridge_movie_genre").alias("bridge"), "tconst", F.col("genre").alias("member")
    )
    d = gold.bridge_movie_director.select(
        F.lit("bridge_movie_director").alias("bridge"), "tconst", F.col("nconst").alias("member")
    )
    return g.unionByName(d)
