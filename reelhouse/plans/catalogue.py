"""Catalogue checks beyond the audit: rejected rows, orphans, conflicts and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.config import DEFAULT, FilmConfig
from reelhouse.functions.scalar import normalize_key
from reelhouse.operators.aggregate import group_mean
from reelhouse.operators.clean import explode_bridge
from reelhouse.operators.quality import conflicting_duplicates
from reelhouse.plans.movies import (
    FILM_ORDER,
    RATING_ORDER,
    Gold,
    Raw,
    Silver,
    film_in_range,
    rating_valid,
    typed_films,
    typed_ratings,
)


def _chosen_first(order: tuple[str, ...], raw_cols: tuple[str, ...]) -> Window:
    """Rows of a key, the one cleaning keeps first: greatest by ``order``, NULL lowest.

    Raw text breaks remaining ties so the choice is deterministic.
    """
    return Window.partitionBy("tconst").orderBy(
        *[F.col(c).desc_nulls_last() for c in order], *[F.col(c).desc_nulls_last() for c in raw_cols]
    )


def rejected_titles(title_basics: DataFrame, cfg: FilmConfig = DEFAULT) -> DataFrame:
    """Every raw film row that film cleaning drops, with its reason.

    ``duplicate`` for every row of a key but the kept one; for the kept row,
    ``year_out_of_range`` or else ``runtime_out_of_range`` when it fails the
    range rules. Kept plus rejected rows equal the raw film rows.
    """
    films = typed_films(title_basics, cfg)
    ranked = films.withColumn("_rn", F.row_number().over(_chosen_first(FILM_ORDER, ("startYear", "runtimeMinutes"))))
    year_bad = F.col("year").isNotNull() & ~F.col("year").between(cfg.first_year, cfg.last_year)
    reason = (
        F.when(F.col("_rn") > 1, F.lit("duplicate"))
        .when(year_bad, F.lit("year_out_of_range"))
        .when(~film_in_range(cfg), F.lit("runtime_out_of_range"))
    )
    return ranked.select("tconst", "startYear", "runtimeMinutes", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def rejected_ratings(title_ratings: DataFrame, cfg: FilmConfig = DEFAULT) -> DataFrame:
    """Every raw rating row that rating cleaning drops, with its reason."""
    rows = typed_ratings(title_ratings)
    ranked = rows.withColumn("_rn", F.row_number().over(_chosen_first(RATING_ORDER, ("averageRating", "numVotes"))))
    reason = (
        F.when(F.col("_rn") > 1, F.lit("duplicate"))
        .when(F.col("rating").isNull() | F.col("votes").isNull(), F.lit("unreadable"))
        .when(
            F.isnan("rating") | (F.col("rating") < cfg.rating_min) | (F.col("rating") > cfg.rating_max),
            F.lit("rating_out_of_range"),
        )
        .when(~rating_valid(cfg), F.lit("negative_votes"))
    )
    return ranked.select("tconst", "averageRating", "numVotes", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def referential_integrity_report(raw: Raw, silver: Silver, gold: Gold, cfg: FilmConfig = DEFAULT) -> DataFrame:
    """References that point at nothing, six counts ``(check_name, n_orphans)``."""
    titles = raw.title_basics.select("tconst").distinct()

    def count(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.count("*").cast("long").alias("n_orphans")).select(F.lit(name).alias("check_name"), "n_orphans")

    known_for = explode_bridge(raw.name_basics, "nconst", "knownForTitles", "tconst", cfg.list_sep, cfg.sentinel, True)
    parts = [
        count(silver.ratings.join(titles, "tconst", "left_anti"), "ratings_without_title"),
        count(raw.title_crew.select("tconst").distinct().join(titles, "tconst", "left_anti"), "crew_without_title"),
        count(gold.dim_director.where(F.col("primary_name").isNull()), "directors_without_name"),
        count(known_for.join(titles, "tconst", "left_anti"), "known_for_without_title"),
        count(gold.dim_movie.join(gold.fact_movie_ratings, "tconst", "left_anti"), "films_without_rating"),
        count(gold.dim_movie.join(raw.title_crew.select("tconst"), "tconst", "left_anti"), "films_without_crew"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def conflicting_duplicate_keys(raw: Raw) -> DataFrame:
    """Keys of the four dumps whose repeated rows disagree in some column."""
    return (
        conflicting_duplicates(raw.title_basics, "tconst", "title_basics")
        .unionByName(conflicting_duplicates(raw.title_ratings, "tconst", "title_ratings"))
        .unionByName(conflicting_duplicates(raw.title_crew, "tconst", "title_crew"))
        .unionByName(conflicting_duplicates(raw.name_basics, "nconst", "name_basics"))
    )


def title_type_profile(title_basics: DataFrame, ratings: DataFrame, scale: int = DEFAULT.rating_scale) -> DataFrame:
    """Per raw title type: rows, distinct titles, titles with a clean rating, their mean.

    Rows first collapse to distinct (type, title) pairs, which then meet the
    ratings once each.
    """
    pairs = title_basics.groupBy("titleType", "tconst").agg(F.count("*").alias("_rows"))
    rated = pairs.join(ratings.select("tconst", "average_rating"), "tconst", "left")
    base = rated.groupBy("titleType").agg(
        F.sum("_rows").cast("long").alias("n_rows"),
        F.count("*").cast("long").alias("n_titles"),
        F.count("average_rating").cast("long").alias("n_rated"),
    )
    means = group_mean(rated.where(F.col("average_rating").isNotNull()), ["titleType"], "average_rating", scale=scale)
    return base.join(means.select("titleType", "avg_rating"), base["titleType"].eqNullSafe(means["titleType"]), "left").select(
        base["titleType"], "n_rows", "n_titles", "n_rated", "avg_rating"
    )


def possible_duplicate_films(dim_movie: DataFrame) -> DataFrame:
    """Kept films sharing a normalised title and a year under different keys."""
    films = dim_movie.where(F.col("start_year").isNotNull() & F.col("primary_title").isNotNull()).select(
        "tconst", "start_year", normalize_key("primary_title").alias("title_key")
    )
    groups = films.groupBy("title_key", "start_year").agg(
        F.countDistinct("tconst").cast("long").alias("n_movies"), F.sort_array(F.collect_set("tconst")).alias("tconsts")
    )
    return groups.where(F.col("n_movies") >= 2).select("title_key", "start_year", "n_movies", "tconsts")


def namesake_directors(dim_director: DataFrame, cfg: FilmConfig = DEFAULT) -> DataFrame:
    """Directors who share a normalised name under different keys."""
    named = dim_director.where(F.col("primary_name").isNotNull() & (F.col("primary_name") != cfg.sentinel))
    keyed = named.select("nconst", normalize_key("primary_name").alias("name_key"))
    groups = keyed.groupBy("name_key").agg(
        F.countDistinct("nconst").cast("long").alias("n_directors"), F.sort_array(F.collect_set("nconst")).alias("nconsts")
    )
    return groups.where(F.col("n_directors") >= 2)


def known_for_bridge(name_basics: DataFrame, movies: DataFrame, cfg: FilmConfig = DEFAULT) -> DataFrame:
    """Distinct (person, known-for title) pairs, flagged when the title is a kept film."""
    pairs = explode_bridge(name_basics, "nconst", "knownForTitles", "tconst", cfg.list_sep, cfg.sentinel, True)
    films = movies.select("tconst", F.lit(True).alias("_film"))
    return pairs.join(films, "tconst", "left").select(
        "nconst", "tconst", F.coalesce("_film", F.lit(False)).alias("is_film")
    )


def profession_counts(name_basics: DataFrame, cfg: FilmConfig = DEFAULT) -> DataFrame:
    """Distinct people per listed profession item, items as written."""
    pairs = explode_bridge(name_basics, "nconst", "primaryProfession", "profession", cfg.list_sep, cfg.sentinel, True)
    return pairs.groupBy("profession").agg(F.count("*").cast("long").alias("n_people"))
