"""What goes with a high rating? Five questions over the gold star schema.

Genre, runtime, director and decade questions use only films with at least
``min_votes`` votes; the popularity questions use every rated film. Means
are unweighted and reported rounded half up to two decimals, computed
exactly (see ``reelhouse.operators.aggregate``).
"""

from __future__ import annotations

from functools import reduce
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.config import DEFAULT, FilmConfig
from reelhouse.functions.scalar import bucket_order, bucketize, log_scale
from reelhouse.operators.aggregate import (
    cohort_summary,
    group_dispersion,
    group_mean,
    having_min_count,
    pearson,
    sort_by,
    top_k,
)
from reelhouse.operators.join import join_bridge, join_dimension
from reelhouse.plans.movies import Gold

GENRE_SQL = resources.files("reelhouse.plans").joinpath("rating_by_genre.sql").read_text()


def relevant_ratings(fact: DataFrame, min_votes: int = DEFAULT.min_votes) -> DataFrame:
    """Facts with at least ``min_votes`` votes (inclusive); pushed into the fact scan."""
    return fact.where(F.col("num_votes") >= F.lit(min_votes))


def rated_films(gold: Gold, min_votes: int | None = DEFAULT.min_votes) -> DataFrame:
    """Facts (above the vote floor unless ``min_votes`` is None) with their film attributes."""
    fact = gold.fact_movie_ratings if min_votes is None else relevant_ratings(gold.fact_movie_ratings, min_votes)
    return join_dimension(fact, gold.dim_movie, "tconst")


def rating_by_genre(
    gold: Gold, min_votes: int = DEFAULT.min_votes, min_group_size: int = DEFAULT.min_group_size,
    scale: int = DEFAULT.rating_scale,
) -> DataFrame:
    """(genre, avg_rating, n_movies) for genres with enough well-voted films, best first.

    A film counts fully in each of its genres.
    """
    films = join_bridge(relevant_ratings(gold.fact_movie_ratings, min_votes), gold.bridge_movie_genre, "tconst")
    stats = group_mean(films, ["genre"], "average_rating", scale=scale)
    return (
        having_min_count(stats, "n_movies", min_group_size)
        .select("genre", "avg_rating", "n_movies")
        .transform(lambda df: sort_by(df, [F.desc("avg_rating"), F.asc("genre")]))
    )


def rating_by_genre_sql(
    spark: SparkSession,
    gold: Gold,
    min_votes: int = DEFAULT.min_votes,
    min_group_size: int = DEFAULT.min_group_size,
) -> DataFrame:
    """The genre question as one SQL statement over gold tables registered by name.

    The thresholds are bound as named parameters, not pasted into the text.
    """
    gold.fact_movie_ratings.createOrReplaceTempView("fact_movie_ratings")
    gold.bridge_movie_genre.createOrReplaceTempView("bridge_movie_genre")
    return spark.sql(GENRE_SQL, args={"min_votes": min_votes, "min_group_size": min_group_size})


def runtime_correlation(gold: Gold, min_votes: int = DEFAULT.min_votes, nulls: str = "drop") -> DataFrame:
    """Pearson r of runtime and rating over well-voted films: (correlation, n_pairs).

    ``nulls="drop"`` leaves unknown runtimes out; ``nulls="zero"`` reads them
    as 0 as ``DataFrame.stat.corr`` would.
    """
    return pearson(rated_films(gold, min_votes), "runtime_minutes", "average_rating", nulls=nulls)


def rating_by_runtime(
    gold: Gold, min_votes: int = DEFAULT.min_votes, nulls: str = "drop", cfg: FilmConfig = DEFAULT
) -> DataFrame:
    """(runtime_bucket, avg_rating, n_movies) per runtime band, by ascending mean then band.

    ``nulls="drop"`` leaves unknown runtimes out; ``nulls="last"`` files them
    in the last band.
    """
    films = rated_films(gold, min_votes)
    if nulls == "drop":
        films = films.where(F.col("runtime_minutes").isNotNull())
    elif nulls != "last":
        raise ValueError("nulls must be 'drop' or 'last'")
    banded = films.withColumns(
        {
            "runtime_bucket": bucketize("runtime_minutes", cfg.runtime_edges, cfg.runtime_labels, nulls="last"),
            "_band": F.coalesce(bucket_order("runtime_minutes", cfg.runtime_edges), F.lit(len(cfg.runtime_edges))),
        }
    )
    stats = group_mean(banded, ["runtime_bucket", "_band"], "average_rating", scale=cfg.rating_scale)
    return stats.orderBy("avg_rating", "_band").select("runtime_bucket", "avg_rating", "n_movies")


def director_stats(gold: Gold, min_votes: int = DEFAULT.min_votes, scale: int = DEFAULT.rating_scale) -> DataFrame:
    """(nconst, primary_name, n_movies, avg_rating, stddev_rating) per director.

    Each co-director gets the whole film. Statistics are aggregated per
    director key before the name is joined, so namesakes stay apart and the
    join sees one row per director.
    """
    films = join_bridge(relevant_ratings(gold.fact_movie_ratings, min_votes), gold.bridge_movie_director, "tconst")
    stats = group_dispersion(films, ["nconst"], "average_rating", scale=scale)
    return stats.join(gold.dim_director, "nconst", "left").select(
        "nconst", "primary_name", "n_movies", "avg_rating", "stddev_rating"
    )


def director_cohorts(stats: DataFrame, min_films: int = DEFAULT.min_films) -> DataFrame:
    """Two rows, ``prolific`` (n_movies >= min_films) and ``occasional``.

    mean_of_means and mean_stddev average the already rounded per-director
    values, each director weighing once; one-film directors have no
    deviation and count only in the other columns. An empty cohort still
    yields its row, with count 0 and NULL means.
    """
    return cohort_summary(
        stats, "n_movies", min_films, {"mean_of_means": "avg_rating", "mean_stddev": "stddev_rating"}
    )


def top_directors(stats: DataFrame, min_films: int = DEFAULT.min_films, k: int = DEFAULT.top_k) -> DataFrame:
    """The k prolific directors with the best rounded mean; ties by nconst, also at the cut."""
    prolific = stats.where(F.col("n_movies") >= F.lit(min_films))
    ranked = top_k(prolific, [F.desc("avg_rating"), F.asc("nconst")], k)
    return ranked.select("rank", "nconst", "primary_name", "n_movies", "avg_rating", "stddev_rating").orderBy("rank")


def rating_by_decade(gold: Gold, min_votes: int = DEFAULT.min_votes, scale: int = DEFAULT.rating_scale) -> DataFrame:
    """(decade, avg_rating, n_movies) in time order; films of unknown year are left out."""
    films = rated_films(gold, min_votes).where(F.col("decade").isNotNull())
    return group_mean(films, ["decade"], "average_rating", scale=scale).select(
        "decade", "avg_rating", "n_movies"
    ).orderBy("decade")


def popularity_correlation(gold: Gold) -> DataFrame:
    """Pearson r of ln(1 + votes) and rating over all rated films: (correlation, n_pairs)."""
    fact = gold.fact_movie_ratings.withColumn("_log_votes", log_scale("num_votes"))
    return pearson(fact, "_log_votes", "average_rating")


def rating_by_popularity(gold: Gold, cfg: FilmConfig = DEFAULT) -> DataFrame:
    """(votes_bucket, avg_rating, n_movies) per vote-count band over all rated films."""
    banded = gold.fact_movie_ratings.withColumn(
        "votes_bucket", bucketize("num_votes", cfg.vote_edges, cfg.vote_labels)
    ).where(F.col("votes_bucket").isNotNull())
    return group_mean(banded, ["votes_bucket"], "average_rating", scale=cfg.rating_scale).select(
        "votes_bucket", "avg_rating", "n_movies"
    )


def answer_rating_questions(gold: Gold, cfg: FilmConfig = DEFAULT) -> DataFrame:
    """All five questions in one result: ``(question, item, measure, value)``.

    One row per reported number, so the answers of different shapes fit one
    table that can be stored and compared between runs.
    """

    def long(df: DataFrame, question: str, item: str | None, measures: list[str]) -> DataFrame:
        key = F.col(item).cast("string") if item else F.lit(None).cast("string")
        stack = ", ".join(f"'{m}', CAST(`{m}` AS DOUBLE)" for m in measures)
        return df.select(
            F.lit(question).alias("question"),
            key.alias("item"),
            F.expr(f"stack({len(measures)}, {stack}) AS (measure, value)"),
        )

    stats = director_stats(gold, cfg.min_votes, cfg.rating_scale)
    parts = [
        long(rating_by_genre(gold, cfg.min_votes, cfg.min_group_size, cfg.rating_scale), "genre", "genre",
             ["avg_rating", "n_movies"]),
        long(runtime_correlation(gold, cfg.min_votes), "runtime_correlation", None, ["correlation", "n_pairs"]),
        long(rating_by_runtime(gold, cfg.min_votes, cfg=cfg), "runtime_band", "runtime_bucket",
             ["avg_rating", "n_movies"]),
        long(director_cohorts(stats, cfg.min_films), "director_cohort", "cohort",
             ["mean_of_means", "mean_stddev", "n_directors"]),
        long(top_directors(stats, cfg.min_films, cfg.top_k), "top_director", "nconst",
             ["rank", "n_movies", "avg_rating", "stddev_rating"]),
        long(rating_by_decade(gold, cfg.min_votes, cfg.rating_scale), "decade", "decade",
             ["avg_rating", "n_movies"]),
        long(popularity_correlation(gold), "popularity_correlation", None, ["correlation", "n_pairs"]),
        long(rating_by_popularity(gold, cfg), "popularity_band", "votes_bucket", ["avg_rating", "n_movies"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def answer_in_one_table(gold: Gold, cfg: FilmConfig = DEFAULT) -> DataFrame:
    """The rows of all eight rating queries in one shape: ``(question, query, item, value, spread, n)``.

    ``value`` is a mean or a correlation, ``spread`` a deviation where the
    query has one, ``n`` the films, directors or pairs behind it.
    """
    stats = director_stats(gold, cfg.min_votes, cfg.rating_scale)
    parts = [
        (1, "rating_by_genre", rating_by_genre(gold, cfg.min_votes, cfg.min_group_size, cfg.rating_scale), "genre", "avg_rating", None, "n_movies"),
        (2, "runtime_rating_correlation", runtime_correlation(gold, cfg.min_votes), None, "correlation", None, "n_pairs"),
        (2, "rating_by_runtime_band", rating_by_runtime(gold, cfg.min_votes, cfg=cfg), "runtime_bucket", "avg_rating", None, "n_movies"),
        (3, "director_cohorts", director_cohorts(stats, cfg.min_films), "cohort", "mean_of_means", "mean_stddev", "n_directors"),
        (3, "top_directors", top_directors(stats, cfg.min_films, cfg.top_k), "nconst", "avg_rating", "stddev_rating", "n_movies"),
        (4, "rating_by_decade", rating_by_decade(gold, cfg.min_votes, cfg.rating_scale), "decade", "avg_rating", None, "n_movies"),
        (5, "popularity_correlation", popularity_correlation(gold), None, "correlation", None, "n_pairs"),
        (5, "rating_by_popularity_band", rating_by_popularity(gold, cfg), "votes_bucket", "avg_rating", None, "n_movies"),
    ]
    answers = [
        rows.select(
            F.lit(question).alias("question"), F.lit(query).alias("query"),
            (F.col(item).cast("string") if item else F.lit("all")).alias("item"),
            F.col(value).cast("double").alias("value"),
            (F.col(spread) if spread else F.lit(None)).cast("double").alias("spread"),
            F.col(n).cast("long").alias("n"),
        )
        for question, query, rows, item, value, spread, n in parts
    ]
    return reduce(DataFrame.unionByName, answers)
