"""Further rating analyses over the gold star schema.

Films "above the floor" are facts with at least ``min_votes`` votes, as in
the five questions. Means are exact and rounded half up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.config import DEFAULT, FilmConfig
from reelhouse.functions.scalar import bucket_order
from reelhouse.operators.aggregate import (
    exact_quantiles,
    exact_sum_aggs,
    group_dispersion,
    group_mean,
    mean_half_up,
    ordered_counts,
    pearson,
    top_k_per_group,
)
from reelhouse.operators.clean import explode_list
from reelhouse.plans.movies import Gold
from reelhouse.plans.questions import rated_films, relevant_ratings


def _rollup_mean(df: DataFrame, cols: list[str], levels: dict[int, str], scale: int) -> DataFrame:
    """Exact means over ``rollup(cols)``, keeping the grouping levels named in ``levels``."""
    agg = df.rollup(*cols).agg(
        F.grouping_id().alias("_gid"), F.count("*").cast("long").alias("n_movies"), *exact_sum_aggs("average_rating", scale)
    )
    label = F.lit(None).cast("string")
    for gid, name in levels.items():
        label = F.when(F.col("_gid") == gid, F.lit(name)).otherwise(label)
    return agg.where(F.col("_gid").isin(list(levels))).select(
        label.alias("level"), *cols, mean_half_up(F.col("_s"), F.col("_n"), scale).alias("avg_rating"), "n_movies"
    )


def rating_by_genre_decade(gold: Gold, min_votes: int = DEFAULT.min_votes, scale: int = DEFAULT.rating_scale) -> DataFrame:
    """Means by (genre, decade), by genre, by decade and overall, well-voted films.

    Genre levels count a film in each of its genres (a rollup over film-genre
    rows); the decade and overall levels count each film once (a rollup over
    the films that have a genre).
    """
    films = rated_films(gold, min_votes).where(F.col("decade").isNotNull()).select("tconst", "decade", "average_rating")
    genre_rows = gold.bridge_movie_genre.join(films, "tconst", "inner")
    genre_levels = _rollup_mean(genre_rows, ["genre", "decade"], {0: "genre_decade", 1: "genre"}, scale)
    with_genre = films.join(gold.bridge_movie_genre.select("tconst"), "tconst", "left_semi")
    decade_levels = _rollup_mean(with_genre, ["decade"], {0: "decade", 1: "all"}, scale).withColumn(
        "genre", F.lit(None).cast("string")
    )
    return genre_levels.unionByName(decade_levels).select("level", "genre", "decade", "avg_rating", "n_movies")


def genre_cooccurrence(gold: Gold, min_votes: int = DEFAULT.min_votes) -> DataFrame:
    """Films carrying both genres of each unordered pair, overall and above the vote floor.

    Films first collapse to their distinct genre sets, counted; pairs are
    then enumerated once per distinct set instead of once per film, and the
    per-set counts are summed per pair.
    """
    above = relevant_ratings(gold.fact_movie_ratings, min_votes).select("tconst", F.lit(1).alias("_above"))
    sets = gold.bridge_movie_genre.groupBy("tconst").agg(F.sort_array(F.collect_set("genre")).alias("gs"))
    per_set = sets.join(above, "tconst", "left").groupBy("gs").agg(
        F.count("*").alias("n"), F.count("_above").alias("n_above")
    )
    a = per_set.select("gs", "n", "n_above", F.posexplode("gs").alias("i", "genre_a"))
    pairs = a.select("n", "n_above", "genre_a", F.explode(F.slice("gs", F.col("i") + 2, F.size("gs"))).alias("genre_b"))
    pairs = pairs.where(F.col("genre_b").isNotNull())
    return pairs.groupBy("genre_a", "genre_b").agg(
        F.sum("n").cast("long").alias("n_movies"), F.sum("n_above").cast("long").alias("n_rated_above_floor")
    )


def top_movies_per_genre(gold: Gold, min_votes: int = DEFAULT.min_votes, k: int = 10) -> DataFrame:
    """The k best well-voted films of every genre: rating, then votes, then key."""
    films = rated_films(gold, min_votes).select("tconst", "primary_title", "average_rating", "num_votes")
    rows = gold.bridge_movie_genre.join(films, "tconst", "inner")
    order = [F.desc("average_rating"), F.desc("num_votes"), F.asc("tconst")]
    return top_k_per_group(rows, ["genre"], order, k).select(
        "genre", "rank", "tconst", "primary_title", "average_rating", "num_votes"
    )


def director_genre_profile(gold: Gold, min_votes: int = DEFAULT.min_votes, scale: int = DEFAULT.rating_scale) -> DataFrame:
    """Well-voted films and exact mean rating per (director, genre)."""
    films = relevant_ratings(gold.fact_movie_ratings, min_votes).select("tconst", "average_rating")
    genre_rows = gold.bridge_movie_genre.join(films, "tconst", "inner")
    rows = gold.bridge_movie_director.join(genre_rows, "tconst", "inner")
    return group_mean(rows, ["nconst", "genre"], "average_rating", scale=scale).select(
        "nconst", "genre", "n_movies", "avg_rating"
    )


def director_career_span(gold: Gold) -> DataFrame:
    """Per director: kept films, dated films, first and last year, span, rated films."""
    rated = gold.fact_movie_ratings.select("tconst", F.lit(1).alias("_rated"))
    rows = (
        gold.bridge_movie_director.join(gold.dim_movie.select("tconst", "start_year"), "tconst", "inner")
        .join(rated, "tconst", "left")
    )
    # Bridge pairs are distinct and films unique, so rows count films.
    spans = rows.groupBy("nconst").agg(
        F.count("*").cast("long").alias("n_movies"),
        F.count("start_year").cast("long").alias("n_dated"),
        F.min("start_year").alias("first_year"),
        F.max("start_year").alias("last_year"),
        F.count("_rated").cast("long").alias("n_rated"),
    )
    return spans.join(gold.dim_director, "nconst", "left").select(
        "nconst",
        "primary_name",
        "n_movies",
        "n_dated",
        "first_year",
        "last_year",
        (F.col("last_year") - F.col("first_year")).cast("int").alias("span_years"),
        "n_rated",
    )


def director_rating_trend(gold: Gold, min_votes: int = DEFAULT.min_votes, scale: int = DEFAULT.rating_scale) -> DataFrame:
    """Per director with two or more dated, well-voted films: mean rating of the earlier and later half, and the change.

    Films are counted per year first. Only those of the year in which a
    director's halves meet are ordered singly, so a director of very many films
    is not sorted in one task.
    """
    films = relevant_ratings(gold.fact_movie_ratings, min_votes).select("tconst", "average_rating").join(
        gold.dim_movie.where(F.col("start_year").isNotNull()).select("tconst", "start_year"), "tconst"
    )
    rows = gold.bridge_movie_director.join(films, "tconst")
    person, so_far = Window.partitionBy("nconst"), Window.partitionBy("nconst").orderBy("start_year")
    years = (
        rows.groupBy("nconst", "start_year").agg(F.count("*").alias("_in_year"))
        .withColumn("_half", F.floor(F.sum("_in_year").over(person) / 2))
        .withColumn("_first", F.col("_half") - F.sum("_in_year").over(so_far) + F.col("_in_year"))
    )
    placed = rows.join(years, ["nconst", "start_year"])
    parted = F.col("_first").between(F.lit(1), F.col("_in_year") - 1)
    place = F.row_number().over(Window.partitionBy("nconst", "start_year").orderBy("tconst"))
    halves = placed.where(~parted).withColumn("_early", F.col("_first") > 0).unionByName(
        placed.where(parted).withColumn("_early", place <= F.col("_first"))
    )
    means = halves.withColumns({
        "_a": F.when(F.col("_early"), F.col("average_rating")), "_b": F.when(~F.col("_early"), F.col("average_rating"))
    }).groupBy("nconst").agg(
        F.count("*").cast("long").alias("n_movies"), *exact_sum_aggs("_a", scale, "_a"), *exact_sum_aggs("_b", scale, "_b")
    ).where(F.col("n_movies") >= 2).withColumns({
        "first_avg": mean_half_up(F.col("_as"), F.col("_an"), scale), "second_avg": mean_half_up(F.col("_bs"), F.col("_bn"), scale)
    })
    return means.join(gold.dim_director, "nconst", "left").select(
        "nconst", "primary_name", "n_movies", "first_avg", "second_avg",
        F.round(F.col("second_avg") - F.col("first_avg"), 2).alias("change"),
    )


def rating_percentile_in_decade(gold: Gold, min_votes: int = DEFAULT.min_votes) -> DataFrame:
    """Percent rank of each well-voted film's rating among its decade's films.

    Ranks come from counts per (decade, rating) -- at most one row per
    distinct rating in a decade -- joined back to the films, so no decade is
    sorted film by film in one task.
    """
    films = rated_films(gold, min_votes).where(F.col("decade").isNotNull()).select("tconst", "decade", "average_rating")
    ranks = ordered_counts(films, "average_rating", by=["decade"], ranges=None)
    pct = F.when(F.col("total") > 1, F.col("before") / (F.col("total") - F.lit(1))).otherwise(F.lit(0.0))
    return films.join(ranks, ["decade", "average_rating"], "inner").select(
        "tconst", "decade", "average_rating", pct.cast("double").alias("pct_rank")
    )


def genre_share_by_decade(gold: Gold) -> DataFrame:
    """Share of each decade's kept films (with a genre) that carry each genre."""
    films = gold.dim_movie.where(F.col("decade").isNotNull()).select("tconst", "decade")
    rows = gold.bridge_movie_genre.join(films, "tconst", "inner")
    per_pair = rows.groupBy("decade", "genre").agg(F.count("*").cast("long").alias("n_movies"))
    per_decade = films.join(gold.bridge_movie_genre.select("tconst"), "tconst", "left_semi").groupBy("decade").agg(
        F.count("*").alias("_films")
    )
    return per_pair.join(per_decade, "decade").select(
        "decade", "genre", "n_movies", (F.col("n_movies") / F.col("_films")).alias("share")
    )


def runtime_by_decade(gold: Gold) -> DataFrame:
    """Count, mean, lower median, shortest and longest runtime of kept films per decade."""
    films = gold.dim_movie.where(F.col("decade").isNotNull() & F.col("runtime_minutes").isNotNull())
    basic = films.groupBy("decade").agg(
        F.count("*").cast("long").alias("n_movies"),
        F.avg("runtime_minutes").alias("avg_runtime"),
        F.min("runtime_minutes").alias("min_runtime"),
        F.max("runtime_minutes").alias("max_runtime"),
    )
    median = exact_quantiles(films, "runtime_minutes", [0.5], ["median_runtime"], by=["decade"], ranges=None)
    return basic.join(median.select("decade", "median_runtime"), "decade").select(
        "decade", "n_movies", "avg_runtime", F.col("median_runtime").cast("int"), "min_runtime", "max_runtime"
    )


def film_writers(title_crew: DataFrame, movies: DataFrame, cfg: FilmConfig = DEFAULT) -> DataFrame:
    """Distinct (film, writer) pairs over all crew rows of kept films; empty items dropped."""
    crew = title_crew.select("tconst", "writers").join(movies.select("tconst"), "tconst", "left_semi")
    return explode_list(crew, "tconst", "writers", "nconst", cfg.list_sep, cfg.sentinel, drop_empty=True).distinct()


def director_writer_overlap(
    gold: Gold, title_crew: DataFrame, min_votes: int = DEFAULT.min_votes, cfg: FilmConfig = DEFAULT
) -> DataFrame:
    """Mean rating of well-voted films whose director also wrote them vs. directed only."""
    films = relevant_ratings(gold.fact_movie_ratings, min_votes).join(
        gold.bridge_movie_director.select("tconst"), "tconst", "left_semi"
    )
    crew = title_crew.select("tconst", "writers").join(films.select("tconst"), "tconst", "left_semi")
    writers = explode_list(crew, "tconst", "writers", "nconst", cfg.list_sep, cfg.sentinel)
    both = gold.bridge_movie_director.join(writers, ["tconst", "nconst"], "left_semi").select("tconst").distinct()
    flagged = films.join(both.withColumn("_wd", F.lit(True)), "tconst", "left").withColumn(
        "film_group", F.when(F.col("_wd"), F.lit("writer_director")).otherwise(F.lit("director_only"))
    )
    aggs = []
    for tag, name in (("writer_director", "w"), ("director_only", "d")):
        member = F.col("film_group") == tag
        u = F.when(member, F.round(F.col("average_rating") * 10).cast("long"))
        aggs += [F.count(u).alias(f"{name}_n"), F.sum(u.cast("decimal(38,0)")).alias(f"{name}_s")]
    one = flagged.agg(*aggs)
    rows = [
        one.select(F.lit(tag).alias("film_group"), F.col(f"{n}_n").cast("long").alias("n_movies"),
                   mean_half_up(F.col(f"{n}_s"), F.col(f"{n}_n"), cfg.rating_scale).alias("avg_rating"))
        for tag, n in (("writer_director", "w"), ("director_only", "d"))
    ]
    return rows[0].unionByName(rows[1])


def writer_stats(
    gold: Gold, title_crew: DataFrame, names: DataFrame, min_votes: int = DEFAULT.min_votes, cfg: FilmConfig = DEFAULT
) -> DataFrame:
    """Per writer: well-voted films, exact mean rating and sample deviation."""
    films = relevant_ratings(gold.fact_movie_ratings, min_votes).select("tconst", "average_rating")
    writers = film_writers(title_crew, films, cfg)
    stats = group_dispersion(writers.join(films, "tconst", "inner"), ["nconst"], "average_rating", scale=cfg.rating_scale)
    return stats.join(names, "nconst", "left").select(
        "nconst", "primary_name", "n_movies", "avg_rating", "stddev_rating"
    )


def runtime_correlation_by_genre(
    gold: Gold, min_votes: int = DEFAULT.min_votes, min_group_size: int = DEFAULT.min_group_size
) -> DataFrame:
    """Pearson r of runtime and rating within each genre with enough well-voted films."""
    films = rated_films(gold, min_votes).where(F.col("runtime_minutes").isNotNull())
    rows = gold.bridge_movie_genre.join(films.select("tconst", "runtime_minutes", "average_rating"), "tconst")
    corr = pearson(rows, "runtime_minutes", "average_rating", by=["genre"])
    return corr.where(F.col("n_pairs") >= min_group_size).select(
        "genre", F.col("n_pairs").cast("long"), "correlation"
    )


def rating_histogram(gold: Gold, min_votes: int = DEFAULT.min_votes) -> DataFrame:
    """Films per half-point rating bin, all rated and above the vote floor."""
    tenths = F.round(F.col("average_rating") * 10).cast("long")
    binned = gold.fact_movie_ratings.withColumn("bin_start", (F.floor(tenths / 5) * 5 / 10).cast("double"))
    return binned.groupBy("bin_start").agg(
        F.count("*").cast("long").alias("n_movies"),
        F.count_if(F.col("num_votes") >= min_votes).cast("long").alias("n_above_floor"),
    )


def vote_concentration(gold: Gold, ranges: int = 64) -> DataFrame:
    """Top-1% vote share and Gini coefficient of vote counts over rated films.

    From sorted distinct vote counts with running counts: a value ``v``
    held by ``c`` films with ``b`` films below it adds ``v*c*(2b + c - n)`` to
    the pairwise-difference sum, and ``v * max(0, min(c, k - above))`` to the
    top-k sum, where ``above = n - b - c``.
    """
    fact = gold.fact_movie_ratings.select(F.col("num_votes").cast("long").alias("v"))
    oc = ordered_counts(fact, "v", ranges=ranges)
    n, b, c, v = F.col("total"), F.col("before"), F.col("cnt"), F.col("v").cast("double")
    k = F.ceil(n / F.lit(100))
    above = n - b - c
    take = F.greatest(F.lit(0), F.least(c, k - above))
    sums = oc.agg(
        F.first("total").alias("n"),
        F.sum(F.col("v") * c).alias("total_votes"),
        F.sum(v * take).alias("top"),
        F.sum(v * c * (F.lit(2) * b + c - n)).alias("pairs"),
    )
    shares = sums.select(
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n_movies"),
        F.coalesce(F.col("total_votes"), F.lit(0)).cast("long").alias("total_votes"),
        F.when(F.col("total_votes") > 0, F.col("top") / F.col("total_votes")).alias("top1pct_share"),
        F.when(F.col("total_votes") > 0, F.col("pairs") / (F.col("n") * F.col("total_votes"))).alias("gini"),
    )
    return shares


def approx_median_rating_by_genre(gold: Gold, min_votes: int = DEFAULT.min_votes, accuracy: int = 1000) -> DataFrame:
    """Exact film count and a bounded-error median rating per genre (rank error 1/accuracy)."""
    rows = gold.bridge_movie_genre.join(
        relevant_ratings(gold.fact_movie_ratings, min_votes).select("tconst", "average_rating"), "tconst"
    )
    return rows.groupBy("genre").agg(
        F.count("*").cast("long").alias("n_movies"),
        F.percentile_approx("average_rating", 0.5, accuracy).alias("median_rating"),
    )


def approx_directors_per_genre(gold: Gold, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct directors per genre over all kept films."""
    rows = gold.bridge_movie_genre.join(gold.bridge_movie_director, "tconst", "inner")
    return rows.groupBy("genre").agg(F.approx_count_distinct("nconst", rsd).cast("long").alias("n_directors_approx"))




def genre_vote_share(gold: Gold, min_votes: int = DEFAULT.min_votes) -> DataFrame:
    """Share of a decade's votes that go to films carrying each genre, well-voted films.

    Films need a known decade and at least one genre. A film with several
    genres counts fully in each, so a decade's shares may add up to more
    than 1. Columns: ``decade, genre, n_movies, total_votes, share``.
    """
    films = rated_films(gold, min_votes).where(F.col("decade").isNotNull()).select(
        "tconst", "decade", F.col("num_votes").cast("long").alias("v")
    )
    per_pair = gold.bridge_movie_genre.join(films, "tconst").groupBy("decade", "genre").agg(
        F.count("*").cast("long").alias("n_movies"), F.sum("v").cast("long").alias("total_votes")
    )
    per_decade = films.join(gold.bridge_movie_genre.select("tconst"), "tconst", "left_semi").groupBy("decade").agg(
        F.sum("v").alias("_decade_votes")
    )
    return per_pair.join(per_decade, "decade").select(
        "decade", "genre", "n_movies", "total_votes",
        F.when(F.col("_decade_votes") > 0, F.col("total_votes") / F.col("_decade_votes")).alias("share"),
    )


def decade_vote_quartiles(gold: Gold, ranges: int = 64) -> DataFrame:
    """Exact lower quartiles and median of vote counts of rated kept films per decade.

    Uses ``ordered_counts`` with value ranges shared by all decades, so a
    decade holding most films is still counted in parallel pieces.
    """
    films = gold.fact_movie_ratings.join(gold.dim_movie.select("tconst", "decade"), "tconst").where(
        F.col("decade").isNotNull()
    ).select("decade", F.col("num_votes").alias("v"))
    q = exact_quantiles(films, "v", [0.25, 0.5, 0.75], ["q1", "median", "q3"], by=["decade"], ranges=ranges)
    return q.select(
        "decade", F.col("n_values").cast("long").alias("n_movies"),
        F.col("q1").cast("int").alias("q1_votes"), F.col("median").cast("int").alias("median_votes"),
        F.col("q3").cast("int").alias("q3_votes"),
    )


def film_catalogue(gold: Gold) -> DataFrame:
    """One row per film with its genres, directors and rating; lists are sorted, and empty where a film has none."""
    genres = gold.bridge_movie_genre.groupBy("tconst").agg(F.sort_array(F.collect_list("genre")).alias("genres"))
    people = gold.bridge_movie_director.join(gold.dim_director, "nconst", "left")
    directors = people.groupBy("tconst").agg(F.sort_array(F.collect_list(F.struct("nconst", "primary_name"))).alias("directors"))
    films = gold.dim_movie.join(genres, "tconst", "left").join(directors, "tconst", "left")
    return films.join(gold.fact_movie_ratings, "tconst", "left").select(
        "tconst", "primary_title", "start_year", "decade", "runtime_minutes",
        F.coalesce("genres", F.array().cast("array<string>")).alias("genres"),
        F.coalesce("directors", F.array().cast("array<struct<nconst:string,primary_name:string>>")).alias("directors"),
        "average_rating", "num_votes",
    )


def decade_rating_decomposition(gold: Gold, cfg: FilmConfig = DEFAULT) -> DataFrame:
    """What moved each decade's mean rating: ``(decade, previous_decade, change, mix_effect, within_effect)``.

    ``mix_effect`` comes from other shares of the vote bands, ``within_effect``
    from other ratings inside them. A band that only one of the two decades
    has counts with the same mean in both.
    """
    films = rated_films(gold, None).where(F.col("decade").isNotNull())
    band = F.coalesce(bucket_order("num_votes", cfg.vote_edges), F.lit(-1))
    rating = F.col("average_rating")
    bands = range(len(cfg.vote_edges) + 1)
    tenths = F.round(rating * 10**cfg.rating_scale).cast("long")
    sums = films.select("decade", band.alias("band"), tenths.alias("r")).where("band >= 0").groupBy("decade").agg(
        F.count("*").alias("n"), F.avg("r").alias("m"),
        *[F.count_if(F.col("band") == b).alias(f"n{b}") for b in bands],
        *[F.avg(F.when(F.col("band") == b, F.col("r"))).alias(f"m{b}") for b in bands],
    )
    # One row per decade is left, so a single ordered window is small.
    before = F.lag(F.struct(*sums.columns)).over(Window.orderBy("decade"))
    pairs = sums.withColumn("p", before).where("p is not null")
    mix, within = F.lit(0.0), F.lit(0.0)
    for b in bands:
        share, old_share = F.col(f"n{b}") / F.col("n"), F.col(f"p.n{b}") / F.col("p.n")
        mean = F.coalesce(f"m{b}", f"p.m{b}", F.lit(0.0))
        old_mean = F.coalesce(f"p.m{b}", f"m{b}", F.lit(0.0))
        mix += (share - old_share) * (mean + old_mean) / 2
        within += (mean - old_mean) * (share + old_share) / 2
    unit = 10**cfg.rating_scale
    return pairs.select(
        "decade", F.col("p.decade").alias("previous_decade"),
        F.round((F.col("m") - F.col("p.m")) / unit, 9).alias("change"),
        F.round(mix / unit, 9).alias("mix_effect"), F.round(within / unit, 9).alias("within_effect"),
    )
