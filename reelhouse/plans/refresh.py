"""Full refresh of the warehouse: raw dumps -> bronze -> silver -> gold.

Each layer reads only the stored tables of the layer before it, so a layer
can be re-run alone and a failed refresh can resume from the first layer
whose tables did not all commit. Every write replaces its table whole.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.config import DEFAULT, FilmConfig
from reelhouse.plans import movies as mv
from reelhouse.sources.raw import RAW_TABLES, read_delimited, read_raw, with_provenance
from reelhouse.sources.warehouse import Warehouse, row_counts, run_together

LAYERS: dict[str, tuple[str, ...]] = {
    "bronze": RAW_TABLES,
    "silver": ("movies", "ratings", "movie_genre_bridge", "movie_director_bridge", "names"),
    "gold": ("dim_movie", "dim_director", "bridge_movie_genre", "bridge_movie_director", "fact_movie_ratings"),
}


def land_bronze(
    spark: SparkSession,
    source_dir: str,
    store: Warehouse,
    ingested_at: dt.datetime | None = None,
    fmt: str = "parquet",
    manifest: dict[str, str] | None = None,
) -> None:
    """Write the raw dumps as bronze tables, verbatim plus provenance columns.

    ``manifest`` maps a bronze table name to a file (or folder or glob) under
    ``source_dir``, read as tab-separated text with a header; without it the
    four catalogue tables are read in ``fmt``. One timestamp is shared by the
    whole load.
    """
    stamp = ingested_at or dt.datetime.now(dt.timezone.utc)

    def land(name: str) -> Callable[[], object]:
        if manifest is not None:
            source = manifest[name]
            return lambda: store.write(
                with_provenance(read_delimited(spark, f"{source_dir}/{source}"), source, stamp), "bronze", name
            )
        source = f"{name}.parquet" if fmt == "parquet" else f"{name}.{fmt}"
        return lambda: store.write(with_provenance(read_raw(spark, source_dir, name, fmt), source, stamp), "bronze", name)

    store.ensure_layer("bronze")
    run_together([land(name) for name in (manifest or RAW_TABLES)])


def build_silver_layer(store: Warehouse, cfg: FilmConfig = DEFAULT) -> None:
    """Build the five silver tables from the stored bronze tables.

    Both bridges are built from the stored ``movies`` table, so the film
    cleaning runs once.
    """
    b = {name: store.read("bronze", name) for name in RAW_TABLES}
    store.ensure_layer("silver")
    run_together([
        lambda: store.write(mv.clean_movies(b["title_basics"], cfg), "silver", "movies"),
        lambda: store.write(mv.clean_ratings(b["title_ratings"], cfg), "silver", "ratings"),
        lambda: store.write(mv.clean_names(b["name_basics"]), "silver", "names"),
    ])
    movies = store.read("silver", "movies")
    run_together([
        lambda: store.write(mv.genre_bridge(movies, cfg), "silver", "movie_genre_bridge"),
        lambda: store.write(mv.director_bridge(b["title_crew"], movies, cfg), "silver", "movie_director_bridge"),
    ])


# File names under which the catalogue's tables are delivered.
DUMPS = {
    "title_basics": "title.basics.tsv.gz",
    "title_ratings": "title.ratings.tsv.gz",
    "title_crew": "title.crew.tsv.gz",
    "name_basics": "name.basics.tsv.gz",
}


# Join key of each gold table, used for bucketing.
GOLD_KEYS = {
    "dim_movie": "tconst",
    "dim_director": "nconst",
    "bridge_movie_genre": "tconst",
    "bridge_movie_director": "tconst",
    "fact_movie_ratings": "tconst",
}


def build_gold_layer(store: Warehouse, buckets: int | None = None) -> None:
    """Build the five gold tables from the stored silver tables.

    With ``buckets``, every gold table is bucketed on its join key with the
    same bucket count, so the star joins over the stored gold tables (fact,
    film dimension and bridges on ``tconst``) run without shuffles.
    """
    s = {name: store.read("silver", name) for name in LAYERS["silver"]}

    def write(df: DataFrame, name: str) -> Callable[[], object]:
        return lambda: store.write(df, "gold", name, GOLD_KEYS[name], buckets)

    store.ensure_layer("gold")
    # The film dimension has exactly the keys of the stored silver films, so
    # the fact can be restricted by those and all five tables build at once.
    run_together([
        write(mv.dim_movie(s["movies"]), "dim_movie"),
        write(mv.dim_director(s["movie_director_bridge"], s["names"]), "dim_director"),
        write(s["movie_genre_bridge"], "bridge_movie_genre"),
        write(s["movie_director_bridge"], "bridge_movie_director"),
        write(mv.fact_movie_ratings(s["ratings"], s["movies"]), "fact_movie_ratings"),
    ])


def auto_buckets(store: Warehouse, target_bytes: int = 128 * 1024**2, max_buckets: int | None = None) -> int:
    """A gold bucket count from the stored silver tables: about ``target_bytes`` per bucket.

    The count follows the data alone, so a bucket stays one that a task can
    hold; ``max_buckets`` limits it where a caller wants fewer files.
    """
    total = sum(store.size_bytes("silver", name) for name in LAYERS["silver"])
    wanted = max(1, -(-total // target_bytes))
    return min(wanted, max_buckets) if max_buckets else wanted


def stored_gold(store: Warehouse) -> mv.Gold:
    return mv.Gold(*[store.read("gold", name) for name in LAYERS["gold"]])


def layer_counts(store: Warehouse, layers: tuple[str, ...] = tuple(LAYERS)) -> DataFrame:
    """``(layer, table_name, n_rows)`` counted from the stored tables."""
    parts = [
        row_counts({name: store.read(layer, name) for name in LAYERS[layer]}, layer=layer) for layer in layers
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("layer", "table_name", F.col("n_rows").cast("long"))


def first_unfinished_layer(store: Warehouse) -> str | None:
    """The first layer with a table that was not written since the layer's last rebuild began; None if there is none."""
    for layer, names in LAYERS.items():
        if not all(store.is_complete(layer, name) for name in names):
            return layer
    return None


def ingest(
    spark: SparkSession,
    source_dir: str,
    store: Warehouse,
    ingested_at: dt.datetime | None = None,
    manifest: dict[str, str] | None = None,
) -> DataFrame:
    """Land the bronze layer and report ``(table_name, n_rows)`` from the written tables."""
    land_bronze(spark, source_dir, store, ingested_at, manifest=manifest)
    names = tuple(manifest) if manifest else RAW_TABLES
    return row_counts({name: store.read("bronze", name) for name in names}).select(
        "table_name", F.col("n_rows").cast("long")
    )


def refresh_warehouse(
    spark: SparkSession,
    source_dir: str,
    store: Warehouse,
    cfg: FilmConfig = DEFAULT,
    start: str = "bronze",
    resume: bool = False,
    buckets: int | str | None = None,
    manifest: dict[str, str] | None = None,
) -> DataFrame:
    """Rebuild the layers from ``start`` (or, with ``resume``, from the first unfinished one).

    ``buckets`` buckets the gold tables on their join keys: a count, or
    ``"auto"`` to size it from the stored silver tables (``auto_buckets``).
    ``manifest`` names delimited source files, as for ``land_bronze``.
    Returns the row count of all fourteen stored tables.
    """
    if resume:
        start = first_unfinished_layer(store) or "done"
    order = list(LAYERS)
    todo = order[order.index(start):] if start in order else []
    for layer in order:
        store.ensure_layer(layer)
        if layer in todo and not resume:
            store.begin(layer)
    if "bronze" in todo:
        land_bronze(spark, source_dir, store, manifest=manifest)
    if "silver" in todo:
        build_silver_layer(store, cfg)
    if "gold" in todo:
        build_gold_layer(store, auto_buckets(store) if buckets == "auto" else buckets)
    return layer_counts(store)
