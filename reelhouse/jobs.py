"""Runnable jobs: each takes a Spark session and the folder of raw tables.

These are the entry points a scheduler or notebook calls. Each returns a
DataFrame; the build jobs also replace their tables in the warehouse kept
under the session's shared checkpoint folder (``spark.checkpoint.dir``) and
return the stored table as read back. Analytical jobs plan over the gold
tables defined lazily from the raw dumps, so Catalyst prunes every column
and filter the question does not need.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.config import DEFAULT
from reelhouse.plans import audit, catalogue, explore, factors, feed, questions
from reelhouse.plans import movies as mv
from reelhouse.plans import refresh, upkeep
from reelhouse.sources.raw import PROVENANCE, read_raw
from reelhouse.sources.versions import VersionedTables
from reelhouse.sources.warehouse import Warehouse


def _gold(spark: SparkSession, source_dir: str) -> mv.Gold:
    return mv.gold_from_raw(spark, source_dir)


def _silver(spark: SparkSession, source_dir: str) -> mv.Silver:
    return mv.build_silver(mv.load_raw(spark, source_dir))


def _store(spark: SparkSession, source_dir: str) -> Warehouse:
    """The warehouse of one source folder; other sources have tables of their own."""
    source = hashlib.sha256(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return Warehouse.in_scratch(spark, f"warehouse-{source}", f"source_{source}_")


def _versions(spark: SparkSession, source_dir: str, name: str) -> VersionedTables:
    """A set of tables of one source folder that are published together."""
    return VersionedTables(spark, f"{_store(spark, source_dir).root}-{name}")


# ---- layer builds: each replaces its table and returns it as stored ----------------


def ingest_raw_dumps(spark: SparkSession, source_dir: str) -> DataFrame:
    return refresh.ingest(spark, source_dir, _store(spark, source_dir))


def refresh_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    return refresh.refresh_warehouse(spark, source_dir, _store(spark, source_dir), buckets="auto")


def refresh_from_tsv_dumps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full refresh from the four gzip dumps in ``source_dir``: source file and row count of each stored table."""
    counts = refresh.refresh_warehouse(
        spark, source_dir, _store(spark, source_dir), buckets="auto", manifest=refresh.DUMPS
    )
    files = F.create_map(*[F.lit(x) for pair in refresh.DUMPS.items() for x in pair])
    source = F.when(F.col("layer") == "bronze", files[F.col("table_name")])
    return counts.select("layer", "table_name", source.alias("source_file"), "n_rows")


def clean_movies(spark: SparkSession, source_dir: str) -> DataFrame:
    return _store(spark, source_dir).write(_silver(spark, source_dir).movies, "silver", "movies")


def clean_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    return _store(spark, source_dir).write(_silver(spark, source_dir).ratings, "silver", "ratings")


def build_genre_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    return _store(spark, source_dir).write(_silver(spark, source_dir).movie_genre_bridge, "silver", "movie_genre_bridge")


def build_director_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    return _store(spark, source_dir).write(_silver(spark, source_dir).movie_director_bridge, "silver", "movie_director_bridge")


def clean_names(spark: SparkSession, source_dir: str) -> DataFrame:
    return _store(spark, source_dir).write(_silver(spark, source_dir).names, "silver", "names")


def build_dim_movie(spark: SparkSession, source_dir: str) -> DataFrame:
    return _store(spark, source_dir).write(_gold(spark, source_dir).dim_movie, "gold", "dim_movie")


def build_dim_director(spark: SparkSession, source_dir: str) -> DataFrame:
    return _store(spark, source_dir).write(_gold(spark, source_dir).dim_director, "gold", "dim_director")


def build_fact_movie_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    return _store(spark, source_dir).write(_gold(spark, source_dir).fact_movie_ratings, "gold", "fact_movie_ratings")


def publish_gold_bridges(spark: SparkSession, source_dir: str) -> DataFrame:
    store, gold = _store(spark, source_dir), _gold(spark, source_dir)
    genre = store.write(gold.bridge_movie_genre, "gold", "bridge_movie_genre")
    director = store.write(gold.bridge_movie_director, "gold", "bridge_movie_director")
    return mv.published_bridges(gold._replace(bridge_movie_genre=genre, bridge_movie_director=director))


def quarantine_rejected_titles(spark: SparkSession, source_dir: str) -> DataFrame:
    rejected = catalogue.rejected_titles(read_raw(spark, source_dir, "title_basics"))
    return _store(spark, source_dir).write(rejected, "quarantine", "rejected_titles")


def quarantine_rejected_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    rejected = catalogue.rejected_ratings(read_raw(spark, source_dir, "title_ratings"))
    return _store(spark, source_dir).write(rejected, "quarantine", "rejected_ratings")


def known_for_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = mv.load_raw(spark, source_dir)
    bridge = catalogue.known_for_bridge(raw.name_basics, mv.clean_movies(raw.title_basics))
    return _store(spark, source_dir).write(bridge, "silver", "known_for_bridge")


def build_film_catalogue(spark: SparkSession, source_dir: str) -> DataFrame:
    return _store(spark, source_dir).write(explore.film_catalogue(_gold(spark, source_dir)), "gold", "film_catalogue")


def build_rating_history(spark: SparkSession, source_dir: str) -> DataFrame:
    history = feed.rating_history(read_raw(spark, source_dir, "rating_updates"))
    return _store(spark, source_dir).write(history, "silver", "rating_history")


# ---- audits --------------------------------------------------------------------------


def raw_quality_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.raw_quality_audit(mv.load_raw(spark, source_dir))


def gold_invariant_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Checks the stored gold tables; without a complete set, those that the raw tables would give."""
    store = _store(spark, source_dir)
    stored = all(store.is_complete("gold", name) for name in refresh.LAYERS["gold"])
    return audit.gold_invariant_checks(refresh.stored_gold(store) if stored else _gold(spark, source_dir))


def answer_from_stored_gold(spark: SparkSession, source_dir: str) -> DataFrame:
    """All rating questions from the gold tables as stored; where one is not stored yet, a refresh comes first."""
    store = _store(spark, source_dir)
    if not all(store.is_complete("gold", name) for name in refresh.LAYERS["gold"]):
        refresh.refresh_warehouse(spark, source_dir, store, buckets="auto")
    return questions.answer_in_one_table(refresh.stored_gold(store))


def build_data_catalogue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Describe every column of the stored tables; where one is not stored yet, a refresh comes first."""
    from reelhouse.plans.columns import describe_columns

    store = _store(spark, source_dir)
    if refresh.first_unfinished_layer(store):
        refresh.refresh_warehouse(spark, source_dir, store, buckets="auto")
    tables = {(layer, name): store.read(layer, name) for layer, names in refresh.LAYERS.items() for name in names}
    tables = {t: df.drop(*PROVENANCE) if t[0] == "bronze" else df for t, df in tables.items()}
    return describe_columns(tables, {"bronze": DEFAULT.sentinel})


def second_film_chance(spark: SparkSession, source_dir: str) -> DataFrame:
    from reelhouse.plans.careers import second_film_chance as run

    return run(_gold(spark, source_dir))


def decade_rating_decomposition(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.decade_rating_decomposition(_gold(spark, source_dir))


def missing_value_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.missing_value_rates(read_raw(spark, source_dir, "title_basics"))


def duplicate_key_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.duplicate_key_counts(mv.load_raw(spark, source_dir))


def year_range_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.year_range_violations(read_raw(spark, source_dir, "title_basics"))


def rating_range_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.rating_range_violations(read_raw(spark, source_dir, "title_ratings"))


def runtime_range_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.runtime_range_violations(read_raw(spark, source_dir, "title_basics"))


def vote_outliers_iqr(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.vote_outliers_iqr(read_raw(spark, source_dir, "title_ratings"))


def vote_outliers_iqr_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.vote_outliers_iqr_approx(read_raw(spark, source_dir, "title_ratings"))


def crew_rating_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = mv.load_raw(spark, source_dir)
    return audit.crew_rating_completeness(raw.title_crew, raw.title_ratings)


def unknown_genres(spark: SparkSession, source_dir: str) -> DataFrame:
    from reelhouse.operators.quality import accepted_values

    bridge = _silver(spark, source_dir).movie_genre_bridge
    return accepted_values(bridge, "genre", read_raw(spark, source_dir, "genre_catalog"), "genre", "tconst")


def referential_integrity_report(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = mv.load_raw(spark, source_dir)
    silver = mv.build_silver(raw)
    return catalogue.referential_integrity_report(raw, silver, mv.build_gold(silver))


def conflicting_duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return catalogue.conflicting_duplicate_keys(mv.load_raw(spark, source_dir))


def title_type_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = mv.load_raw(spark, source_dir)
    return catalogue.title_type_profile(raw.title_basics, mv.clean_ratings(raw.title_ratings))


def table_preview(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    from reelhouse.operators.aggregate import preview

    return preview(_gold(spark, source_dir).dim_movie, n, ["tconst"])


def possible_duplicate_films(spark: SparkSession, source_dir: str) -> DataFrame:
    return catalogue.possible_duplicate_films(_gold(spark, source_dir).dim_movie)


def namesake_directors(spark: SparkSession, source_dir: str) -> DataFrame:
    return catalogue.namesake_directors(_gold(spark, source_dir).dim_director)


def profession_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return catalogue.profession_counts(read_raw(spark, source_dir, "name_basics"))


# ---- the five questions --------------------------------------------------------------


def rating_by_genre(spark: SparkSession, source_dir: str) -> DataFrame:
    return questions.rating_by_genre(_gold(spark, source_dir))


def rating_by_genre_sql(spark: SparkSession, source_dir: str) -> DataFrame:
    return questions.rating_by_genre_sql(spark, _gold(spark, source_dir))


def runtime_rating_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    return questions.runtime_correlation(_gold(spark, source_dir))


def rating_by_runtime_band(spark: SparkSession, source_dir: str) -> DataFrame:
    return questions.rating_by_runtime(_gold(spark, source_dir))


def director_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return questions.director_stats(_gold(spark, source_dir))


def director_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    return questions.director_cohorts(questions.director_stats(_gold(spark, source_dir)))


def top_directors(spark: SparkSession, source_dir: str) -> DataFrame:
    return questions.top_directors(questions.director_stats(_gold(spark, source_dir)))


def rating_by_decade(spark: SparkSession, source_dir: str) -> DataFrame:
    return questions.rating_by_decade(_gold(spark, source_dir))


def popularity_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    return questions.popularity_correlation(_gold(spark, source_dir))


def rating_by_popularity_band(spark: SparkSession, source_dir: str) -> DataFrame:
    return questions.rating_by_popularity(_gold(spark, source_dir))


def answer_rating_questions(spark: SparkSession, source_dir: str) -> DataFrame:
    return questions.answer_rating_questions(_gold(spark, source_dir))


# ---- further analyses ------------------------------------------------------------------


def rating_by_genre_decade(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.rating_by_genre_decade(_gold(spark, source_dir))


def genre_cooccurrence(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.genre_cooccurrence(_gold(spark, source_dir))


def top_movies_per_genre(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.top_movies_per_genre(_gold(spark, source_dir))


def director_genre_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.director_genre_profile(_gold(spark, source_dir))


def director_career_span(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.director_career_span(_gold(spark, source_dir))


def director_rating_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.director_rating_trend(_gold(spark, source_dir))


def rating_percentile_in_decade(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.rating_percentile_in_decade(_gold(spark, source_dir))


def genre_share_by_decade(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.genre_share_by_decade(_gold(spark, source_dir))


def runtime_by_decade(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.runtime_by_decade(_gold(spark, source_dir))


def director_writer_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.director_writer_overlap(_gold(spark, source_dir), read_raw(spark, source_dir, "title_crew"))


def writer_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = mv.load_raw(spark, source_dir)
    gold = mv.build_gold(mv.build_silver(raw))
    return explore.writer_stats(gold, raw.title_crew, mv.clean_names(raw.name_basics))


def runtime_correlation_by_genre(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.runtime_correlation_by_genre(_gold(spark, source_dir))


def rating_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.rating_histogram(_gold(spark, source_dir))


def vote_concentration(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.vote_concentration(_gold(spark, source_dir))


def genre_vote_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.genre_vote_share(_gold(spark, source_dir))


def decade_vote_quartiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.decade_vote_quartiles(_gold(spark, source_dir))


def success_patterns(spark: SparkSession, source_dir: str) -> DataFrame:
    return factors.success_patterns(_gold(spark, source_dir))


def rating_factor_effects(spark: SparkSession, source_dir: str) -> DataFrame:
    return factors.rating_factor_effects(_gold(spark, source_dir), read_raw(spark, source_dir, "genre_catalog"))


def approx_median_rating_by_genre(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.approx_median_rating_by_genre(_gold(spark, source_dir))


def approx_directors_per_genre(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.approx_directors_per_genre(_gold(spark, source_dir))


# ---- the rating feed -------------------------------------------------------------------


def _feed(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_raw(spark, source_dir, "rating_updates")


def _stream_dirs(spark: SparkSession, source_dir: str, name: str) -> tuple[str, str]:
    """Output and checkpoint folders of a streaming job, one pair per source folder."""
    import hashlib

    from reelhouse.sources.warehouse import scratch_root

    tag = hashlib.sha1(source_dir.encode()).hexdigest()[:12]
    root = f"{scratch_root(spark)}/streams/{name}-{tag}"
    return f"{root}/tables", f"{root}/checkpoint"


def ingest_rating_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    from reelhouse.streaming.feed_stream import ingest_rating_updates as run

    tables, checkpoint = _stream_dirs(spark, source_dir, "ingest_rating_updates")
    return run(spark, f"{source_dir}/rating_updates.parquet", tables, checkpoint)


def stream_rating_state(spark: SparkSession, source_dir: str) -> DataFrame:
    from reelhouse.streaming.feed_stream import stream_rating_state as run

    tables, checkpoint = _stream_dirs(spark, source_dir, "stream_rating_state")
    return run(spark, f"{source_dir}/rating_updates.parquet", tables, checkpoint)


def upsert_latest_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the feed into the stored current ratings; updates merged before stay, also if this feed lacks them."""
    tables = _versions(spark, source_dir, "current-ratings")
    current = feed.ratings_as_current(mv.clean_ratings(read_raw(spark, source_dir, "title_ratings")))
    if tables.current():
        current = feed.with_stored_updates(current, tables.read("ratings"))
    merged = feed.merge_latest(current, _feed(spark, source_dir))
    if not tables.current() or upkeep.contents(merged) != upkeep.contents(tables.read("ratings")):
        tables.publish({"ratings": merged})
    return tables.read("ratings").drop("last_update_id")


def feed_rating_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    ratings = mv.clean_ratings(read_raw(spark, source_dir, "title_ratings"))
    latest = feed.latest_valid(read_raw(spark, source_dir, "rating_updates"))
    return feed.rating_drift(read_raw(spark, source_dir, "title_basics"), ratings, latest)


def ratings_snapshot_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    ratings = mv.clean_ratings(read_raw(spark, source_dir, "title_ratings"))
    return feed.snapshot_diff(ratings, stream_rating_state(spark, source_dir))


def update_volume_hourly(spark: SparkSession, source_dir: str) -> DataFrame:
    from reelhouse.streaming.feed_stream import stream_update_volume_hourly as run

    tables, checkpoint = _stream_dirs(spark, source_dir, "update_volume_hourly")
    return run(spark, f"{source_dir}/rating_updates.parquet", tables, checkpoint)


def live_genre_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    from reelhouse.streaming.feed_stream import live_genre_ratings as run

    _, checkpoint = _stream_dirs(spark, source_dir, "live_genre_ratings")
    tables = _versions(spark, source_dir, "live-genre-ratings")
    return run(spark, f"{source_dir}/rating_updates.parquet", _gold(spark, source_dir), tables, checkpoint)


def late_update_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return feed.late_update_report(_feed(spark, source_dir))


def daily_vote_gain(spark: SparkSession, source_dir: str) -> DataFrame:
    return feed.daily_vote_gain(_feed(spark, source_dir))


def trending_titles_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return feed.trending_titles_daily(feed.daily_vote_gain(_feed(spark, source_dir)))


def rating_swing_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    return feed.rating_swing_alerts(_feed(spark, source_dir))


def frequent_updated_titles(spark: SparkSession, source_dir: str) -> DataFrame:
    return feed.frequent_updated_titles(_feed(spark, source_dir))


def approx_titles_updated_per_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return feed.approx_titles_updated_per_day(_feed(spark, source_dir))


# ---- the co-direction network -----------------------------------------------------------


def co_director_components(spark: SparkSession, source_dir: str) -> DataFrame:
    from reelhouse.plans.network import co_director_components as run

    return run(_gold(spark, source_dir))


def co_director_pagerank(spark: SparkSession, source_dir: str) -> DataFrame:
    from reelhouse.plans.network import co_director_pagerank as run

    return run(_gold(spark, source_dir))


# ---- predictive jobs ---------------------------------------------------------------------


def rating_regression(spark: SparkSession, source_dir: str) -> DataFrame:
    from reelhouse.plans.models import rating_regression as run

    return run(_gold(spark, source_dir))


def high_rating_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    from reelhouse.plans.models import high_rating_classifier as run

    return run(_gold(spark, source_dir))


def runtime_imputation(spark: SparkSession, source_dir: str) -> DataFrame:
    from reelhouse.plans.models import runtime_imputation as run

    return run(_gold(spark, source_dir))


def director_profile_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    from reelhouse.plans.models import director_profile_clusters as run

    return run(_gold(spark, source_dir), read_raw(spark, source_dir, "genre_catalog"))


def similar_directors_by_genre(spark: SparkSession, source_dir: str) -> DataFrame:
    from reelhouse.plans.network import similar_directors_by_genre as run

    return run(_gold(spark, source_dir))
