"""Audits of the raw dumps and of the built gold tables.

Title checks look at raw films (exact title type, copies included) before
any deduplication; rating checks look at every raw rating row of every
title type. The audits only report.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.config import DEFAULT, FilmConfig
from reelhouse.functions.parse import is_missing, parse_decimal, parse_int32, unreadable
from reelhouse.operators.clean import keep_equal
from reelhouse.operators.quality import completeness, duplicate_keys, iqr_outliers, range_violations
from reelhouse.plans.movies import Gold, Raw


def raw_films(title_basics: DataFrame, cfg: FilmConfig = DEFAULT) -> DataFrame:
    return keep_equal(title_basics, "titleType", cfg.title_type)


def missing_value_rates(title_basics: DataFrame, cfg: FilmConfig = DEFAULT) -> DataFrame:
    """Share of raw films missing year, runtime or genres (NULL or the sentinel)."""
    cols = ("startYear", "runtimeMinutes", "genres")
    return completeness(raw_films(title_basics, cfg), {c: is_missing(c, cfg.sentinel) for c in cols})


def crew_rating_completeness(title_crew: DataFrame, title_ratings: DataFrame, cfg: FilmConfig = DEFAULT) -> DataFrame:
    """Share of raw crew rows without directors and raw rating rows without a rating."""
    crew = completeness(title_crew, {"directors": is_missing("directors", cfg.sentinel)})
    rate = completeness(title_ratings, {"averageRating": is_missing("averageRating", cfg.sentinel)})
    return crew.select(F.lit("title_crew").alias("table_name"), "*").unionByName(
        rate.select(F.lit("title_ratings").alias("table_name"), "*")
    )


def duplicate_key_counts(raw: Raw, cfg: FilmConfig = DEFAULT) -> DataFrame:
    """Keys on more than one row among raw films and among raw ratings."""
    films = duplicate_keys(raw_films(raw.title_basics, cfg), ["tconst"]).select(
        F.lit("raw_films").alias("subject"), "n_duplicate_keys"
    )
    ratings = duplicate_keys(raw.title_ratings, ["tconst"]).select(
        F.lit("raw_ratings").alias("subject"), "n_duplicate_keys"
    )
    return films.unionByName(ratings)


Check = tuple[Column, Column, Column]


def year_check(cfg: FilmConfig = DEFAULT) -> Check:
    """A raw film's year: its value, whether it can't be read, and whether it is out of range."""
    year = F.when(~is_missing("startYear", cfg.sentinel), parse_int32("startYear"))
    return year, unreadable("startYear", year, cfg.sentinel), ~year.between(cfg.first_year, cfg.last_year)


def runtime_check(cfg: FilmConfig = DEFAULT) -> Check:
    runtime = F.when(~is_missing("runtimeMinutes", cfg.sentinel), parse_int32("runtimeMinutes"))
    return runtime, unreadable("runtimeMinutes", runtime, cfg.sentinel), ~runtime.between(cfg.runtime_min, cfg.runtime_max)


def rating_check(cfg: FilmConfig = DEFAULT) -> Check:
    r = parse_decimal("averageRating")
    return r, unreadable("averageRating", r, None), F.isnan(r) | (r < F.lit(cfg.rating_min)) | (r > F.lit(cfg.rating_max))


def year_range_violations(title_basics: DataFrame, cfg: FilmConfig = DEFAULT) -> DataFrame:
    return range_violations(raw_films(title_basics, cfg), *year_check(cfg))


def runtime_range_violations(title_basics: DataFrame, cfg: FilmConfig = DEFAULT) -> DataFrame:
    return range_violations(raw_films(title_basics, cfg), *runtime_check(cfg))


def rating_range_violations(title_ratings: DataFrame, cfg: FilmConfig = DEFAULT) -> DataFrame:
    """Ratings below 0, above 10 or NaN; and present ratings that do not read as numbers."""
    return range_violations(title_ratings, *rating_check(cfg))


def vote_values(title_ratings: DataFrame) -> DataFrame:
    """Every raw vote count that reads as a 32-bit integer, negative ones kept."""
    return title_ratings.select(parse_int32("numVotes").alias("v")).where(F.col("v").isNotNull())


def vote_outliers_iqr(title_ratings: DataFrame, cfg: FilmConfig = DEFAULT) -> DataFrame:
    """Exact quartiles (lower, as percentile_disc), fences and strict outlier count of raw votes."""
    return iqr_outliers(vote_values(title_ratings), "v", cfg.fence_factor, relative_error=0.0)


def vote_outliers_iqr_approx(title_ratings: DataFrame, cfg: FilmConfig = DEFAULT) -> DataFrame:
    """As ``vote_outliers_iqr`` with quartiles from Spark's bounded-error quantile summary."""
    return iqr_outliers(vote_values(title_ratings), "v", cfg.fence_factor, relative_error=cfg.quantile_error)


def raw_quality_audit(raw: Raw, cfg: FilmConfig = DEFAULT) -> DataFrame:
    """All raw checks as one long table of ``(check, subject, value)`` measures."""
    miss = missing_value_rates(raw.title_basics, cfg).select(
        F.lit("missing_pct").alias("check"), F.col("column_name").alias("subject"), F.col("pct_missing").alias("value")
    )
    dup = duplicate_key_counts(raw, cfg).select(
        F.lit("duplicate_keys").alias("check"), "subject", F.col("n_duplicate_keys").cast("double").alias("value")
    )

    def ranges(df: DataFrame, subject: str) -> DataFrame:
        return df.select(
            F.lit(subject).alias("subject"),
            F.expr("stack(2, 'out_of_range', CAST(n_violations AS DOUBLE), 'unreadable', CAST(n_unreadable AS DOUBLE)) AS (check, value)"),
        )

    votes = vote_outliers_iqr(raw.title_ratings, cfg).select(
        F.lit("numVotes").alias("subject"),
        F.expr(
            "stack(5, 'q1', q1, 'q3', q3, 'lower_fence', lower_fence, 'upper_fence', upper_fence, "
            "'outliers', CAST(n_outliers AS DOUBLE)) AS (check, value)"
        ),
    )
    parts = [
        miss,
        dup,
        ranges(year_range_violations(raw.title_basics, cfg), "startYear"),
        ranges(runtime_range_violations(raw.title_basics, cfg), "runtimeMinutes"),
        ranges(rating_range_violations(raw.title_ratings, cfg), "averageRating"),
        votes,
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p.select("check", "subject", "value"))
    return out.select("check", "subject", "value")


def gold_invariant_checks(gold: Gold, cfg: FilmConfig = DEFAULT) -> DataFrame:
    """Post-build invariants; each count is 0 when the builds are right."""
    years = gold.dim_movie.agg(
        F.count_if(
            F.col("start_year").isNotNull() & ~F.col("start_year").between(cfg.first_year, cfg.last_year)
        ).alias("n")
    ).select(F.lit("year_out_of_range").alias("check_name"), F.col("n").cast("long").alias("n_violations"))
    ratings = gold.fact_movie_ratings.agg(
        F.count_if((F.col("average_rating") < cfg.rating_min) | (F.col("average_rating") > cfg.rating_max)).alias("n")
    ).select(F.lit("rating_out_of_range").alias("check_name"), F.col("n").cast("long").alias("n_violations"))
    keys = duplicate_keys(gold.dim_movie, ["tconst"]).select(
        F.lit("duplicate_movie_keys").alias("check_name"), F.col("n_duplicate_keys").alias("n_violations")
    )
    return years.unionByName(ratings).unionByName(keys)


def locate_damaged_rows(gold: Gold, cfg: FilmConfig = DEFAULT) -> DataFrame:
    """``(check_name, table_name, tconst, n_rows)`` for every film whose rows break a key, a range or a reference.

    ``n_rows`` counts the table's rows of that film. Sound tables give no rows.
    """
    years, rating = F.col("start_year"), F.col("average_rating")
    bad_year = years.isNotNull() & ~years.between(cfg.first_year, cfg.last_year)
    bad_rating = ~rating.between(cfg.rating_min, cfg.rating_max)

    def per_film(rows: DataFrame, bad: Column = F.lit(False)) -> DataFrame:
        return rows.groupBy("tconst").agg(F.count("*").alias("n_rows"), F.count_if(bad).alias("bad"))

    def failed(rows: DataFrame, check: str, table: str) -> DataFrame:
        return rows.select(F.lit(check).alias("check_name"), F.lit(table).alias("table_name"), "tconst", "n_rows")

    films = per_film(gold.dim_movie, bad_year)
    using = {
        "fact_movie_ratings": per_film(gold.fact_movie_ratings, bad_rating),
        "bridge_movie_genre": per_film(gold.bridge_movie_genre),
        "bridge_movie_director": per_film(gold.bridge_movie_director),
    }
    found = [
        failed(films.where("n_rows > 1"), "duplicate_key", "dim_movie"),
        failed(films.where("bad > 0"), "year_out_of_range", "dim_movie"),
        failed(using["fact_movie_ratings"].where("bad > 0"), "rating_out_of_range", "fact_movie_ratings"),
        *[failed(rows.join(films, "tconst", "left_anti"), "unknown_film", name) for name, rows in using.items()],
    ]
    return reduce(DataFrame.unionByName, found)
