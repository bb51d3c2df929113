"""Gold tables that are kept up to date delivery by delivery, in published versions.

Each version holds the five gold tables and a digest of every key's rows in the
delivery behind them. A newer delivery is compared with the digests alone; the
old dumps are never read again. Only films with a changed row are cleaned and
modelled anew, and all tables switch to the new version together.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.config import DEFAULT, FilmConfig
from reelhouse.operators.join import restrict_to
from reelhouse.plans import movies as mv
from reelhouse.sources.versions import VersionedTables
from reelhouse.sources.warehouse import ensure_checkpoint_dir

# Key column of each dump.
DUMP_KEYS = {"title_basics": "tconst", "title_ratings": "tconst", "title_crew": "tconst", "name_basics": "nconst"}
FILM_TABLES = ("dim_movie", "bridge_movie_genre", "bridge_movie_director", "fact_movie_ratings")


def read_gold(tables: VersionedTables, version: int | None = None) -> mv.Gold:
    version = version or tables.current()
    return mv.Gold(*[tables.read(name, version) for name in mv.Gold._fields])


def row_digest(df: DataFrame) -> Column:
    """A number that tells a row's values, missing ones included."""
    values = [F.coalesce(F.concat(F.lit("v"), F.col(c).cast("string")), F.lit("-")) for c in sorted(df.columns)]
    return F.xxhash64(*values).cast("decimal(38,0)")


def contents(df: DataFrame) -> tuple:
    """Equal for two tables with the same rows, in any order."""
    return tuple(df.agg(F.count("*"), F.sum(row_digest(df))).first())


def delivered_keys(raw: mv.Raw) -> DataFrame:
    """``(dump, key, n_rows, digest)``: equal for a key whose rows are the same in two deliveries, in any order."""
    parts = [
        table.select(F.lit(name).alias("dump"), F.col(DUMP_KEYS[name]).alias("key"), row_digest(table).alias("digest"))
        for name, table in raw._asdict().items()
    ]
    rows = reduce(DataFrame.unionByName, parts)
    return rows.groupBy("dump", "key").agg(F.count("*").alias("n_rows"), F.sum("digest").cast("decimal(38,0)").alias("digest"))


def publish_delivery(tables: VersionedTables, raw: mv.Raw, cfg: FilmConfig = DEFAULT) -> int:
    """Publish gold built in full from a delivery, ready for ``apply_delivery``."""
    gold = mv.build_gold(mv.build_silver(raw, cfg))
    return tables.publish({**gold._asdict(), "delivered_keys": delivered_keys(raw)})


def changed_keys(old: DataFrame, new: DataFrame) -> DataFrame:
    """``(dump, key)`` of which rows were added, removed or altered."""
    before = old.select("dump", "key", F.col("n_rows").alias("_n"), F.col("digest").alias("_d"))
    same = F.col("n_rows").eqNullSafe(F.col("_n")) & F.col("digest").eqNullSafe(F.col("_d"))
    return new.join(before, ["dump", "key"], "full_outer").where(~same).select("dump", "key")


def film_changes(old: mv.Gold, new: mv.Gold) -> DataFrame:
    """``(tconst, change)`` for films whose rows differ: ``added``, ``removed`` (in ``dim_movie``) or ``changed``."""
    sides = [
        getattr(gold, name).select("tconst", F.lit(name).alias("t"), (row_digest(getattr(gold, name)) * sign).alias("d"), F.lit(sign).alias("sign"))
        for gold, sign in ((old, -1), (new, 1)) for name in FILM_TABLES
    ]
    known = lambda sign: F.max(F.when((F.col("t") == "dim_movie") & (F.col("sign") == sign), True)).isNotNull()
    per_film = reduce(DataFrame.unionByName, sides).groupBy("tconst", "t").agg(
        F.sum("d").alias("d"), F.sum("sign").alias("n"), known(-1).alias("before"), known(1).alias("after")
    ).groupBy("tconst").agg(
        F.max((F.col("d") != 0) | (F.col("n") != 0)).alias("differs"), F.max("before").alias("before"), F.max("after").alias("after")
    )
    change = F.when(F.col("after") & ~F.col("before"), "added").when(F.col("before") & ~F.col("after"), "removed").otherwise("changed")
    return per_film.where("differs").select("tconst", change.alias("change"))


def apply_delivery(tables: VersionedTables, raw: mv.Raw, cfg: FilmConfig = DEFAULT) -> DataFrame:
    """Bring the published gold tables up to a newer delivery, and list the films that changed: ``(tconst, change)``.

    Afterwards all five tables equal a full build from ``raw``. A delivery
    that is the same as the last one publishes nothing.
    """
    spark = tables.spark
    ensure_checkpoint_dir(spark)
    version = tables.current()
    old = read_gold(tables, version)
    keys = delivered_keys(raw).checkpoint()
    changed = changed_keys(tables.read("delivered_keys", version), keys).checkpoint()
    if changed.isEmpty():
        return spark.createDataFrame([], "tconst string, change string")

    # Films with a changed row in any dump, cleaned and modelled anew.
    films = changed.where("dump != 'name_basics'").select(F.col("key").alias("tconst")).distinct().checkpoint()
    part = raw._replace(**{name: restrict_to(getattr(raw, name), films, "tconst") for name, key in DUMP_KEYS.items() if key == "tconst"})
    fresh = mv.build_gold(mv.build_silver(part, cfg))
    gone = old._replace(**{name: restrict_to(getattr(old, name), films, "tconst") for name in FILM_TABLES})
    merged = {
        name: getattr(old, name).join(films, "tconst", "left_anti").unionByName(getattr(fresh, name)) for name in FILM_TABLES
    }
    # Their directors, before and now, and people whose own rows changed.
    people = (
        gone.bridge_movie_director.select("nconst").union(fresh.bridge_movie_director.select("nconst"))
        .union(changed.where("dump = 'name_basics'").select("key")).distinct().checkpoint()
    )
    directing = restrict_to(merged["bridge_movie_director"], people, "nconst")
    named = mv.dim_director(directing, mv.clean_names(restrict_to(raw.name_basics, people, "nconst")))
    merged["dim_director"] = old.dim_director.join(people, "nconst", "left_anti").unionByName(named)
    version = tables.publish({**merged, "delivered_keys": keys, "changed_films": film_changes(gone, fresh)})
    return tables.read("changed_films", version)


def version_report(tables: VersionedTables) -> DataFrame:
    """``(version, table_name, n_rows, total_votes, is_current)`` of the gold tables of every published version."""
    current = tables.current()
    parts = [
        tables.read(name, version).agg(
            F.count("*").alias("n_rows"), (F.sum("num_votes") if name == "fact_movie_ratings" else F.lit(None)).cast("long").alias("total_votes")
        ).select(F.lit(version).alias("version"), F.lit(name).alias("table_name"), "n_rows", "total_votes", F.lit(version == current).alias("is_current"))
        for version in tables.versions() for name in mv.Gold._fields
    ]
    return reduce(DataFrame.unionByName, parts)
