"""The raw quality audit over all deliveries so far, from small stored summaries.

A delivery's summary holds the counts behind each measure and a quantile sketch
of its vote counts, a few kilobytes whatever the delivery's size. It is added to
the totals of the deliveries before it and stored as a published version, so a
new delivery needs its own rows and one earlier row, never an old dump.

Counts add up exactly. The vote quartiles come from the merged sketch, whose
ranks are off by about 0.2 percent of the values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.config import DEFAULT, FilmConfig
from reelhouse.functions.parse import is_missing, parse_int32
from reelhouse.operators.quality import pct_half_up
from reelhouse.plans.audit import raw_films, rating_check, runtime_check, year_check
from reelhouse.sources.versions import VersionedTables
from reelhouse.sources.warehouse import ensure_checkpoint_dir

# Items per level of the sketch; more give finer ranks.
SKETCH_SIZE = 2000
SPREAD = 1000
FILM_GAPS = ("startYear", "runtimeMinutes", "genres")
RANGES = ("startYear", "runtimeMinutes", "averageRating")


def _flags(name: str, check: tuple[Column, Column, Column]) -> dict[str, Column]:
    value, unreadable, out_of_range = check
    return {f"out_of_range_{name}": value.isNotNull() & out_of_range, f"unreadable_{name}": unreadable}


def _counts(rows: DataFrame, flags: dict[str, Column], subject: str) -> DataFrame:
    """One row: the number of rows, of rows with each flag, and of keys on more than one row, in a single pass."""
    per_key = rows.groupBy("tconst").agg(F.count("*").alias("n"), *[F.count_if(flag).alias(name) for name, flag in flags.items()])
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("long")
    return per_key.agg(
        total("n").alias(f"rows_{subject}"), F.count_if(F.col("n") > 1).alias(f"duplicates_{subject}"), *[total(c).alias(c) for c in flags]
    )


def summarise(title_basics: DataFrame, title_ratings: DataFrame, cfg: FilmConfig = DEFAULT) -> DataFrame:
    """One row with all that the audit needs to know of a delivery."""
    gaps = {f"missing_{c}": is_missing(c, cfg.sentinel) for c in FILM_GAPS}
    films = _counts(raw_films(title_basics, cfg), {**gaps, **_flags("startYear", year_check(cfg)), **_flags("runtimeMinutes", runtime_check(cfg))}, "films")
    # Kept aside, since two aggregates need it and a delivery is read only once.
    faults = _flags("averageRating", rating_check(cfg))
    ratings = title_ratings.select("tconst", parse_int32("numVotes").cast("long").alias("votes"), *[c.alias(n) for n, c in faults.items()]).checkpoint()
    sketch = ratings.where("votes is not null").agg(F.kll_sketch_agg_bigint("votes", SKETCH_SIZE).alias("votes"))
    return films.join(_counts(ratings, {n: F.col(n) for n in faults}, "ratings")).join(sketch)  # one row each


def add_delivery(
    tables: VersionedTables, number: int, title_basics: DataFrame, title_ratings: DataFrame, cfg: FilmConfig = DEFAULT
) -> None:
    """Add delivery ``number``, counted from 1, to the stored totals. One that was added before is not read again."""
    if number in tables.versions():
        return
    ensure_checkpoint_dir(tables.spark)
    rows = summarise(title_basics, title_ratings, cfg)
    if number > 1:
        rows = rows.unionByName(tables.read("totals", number - 1).drop("delivery"))
    totals = rows.agg(*[
        F.kll_merge_agg_bigint(c, SKETCH_SIZE).alias(c) if c == "votes" else F.sum(c).alias(c) for c in rows.columns
    ])
    tables.publish({"totals": totals.select(F.lit(number).alias("delivery"), "*")}, number)


def report(tables: VersionedTables, cfg: FilmConfig = DEFAULT) -> DataFrame:
    """``(delivery, check, subject, value, estimate)``: the audit's measures after each delivery.

    Counts and shares are exact, in ``value``; what comes from the vote quartiles is an ``estimate``.
    """
    totals = tables.spark.read.parquet(*[tables.path("totals", n) for n in tables.versions()])
    quantile = lambda p: F.when(F.col("n") > 0, F.kll_sketch_get_quantile_bigint("votes", F.lit(p))).cast("double")
    # A thousand values at even distances in order stand for all.
    spread = F.kll_sketch_get_quantile_bigint("votes", F.array(*[F.lit((i + 0.5) / SPREAD) for i in range(SPREAD)]))
    width = F.lit(cfg.fence_factor) * (F.col("q3") - F.col("q1"))
    outside = F.size(F.filter(spread, lambda v: (v < F.col("lower_fence")) | (v > F.col("upper_fence")))) / SPREAD
    votes = (
        totals.withColumn("n", F.kll_sketch_get_n_bigint("votes")).withColumns({"q1": quantile(0.25), "q3": quantile(0.75)})
        .withColumns({"lower_fence": F.col("q1") - width, "upper_fence": F.col("q3") + width})
        .withColumn("outliers", F.when(F.col("n") > 0, F.round(F.col("n") * outside)).otherwise(0.0))
    )
    exact = [("missing_pct", c, pct_half_up(F.col(f"missing_{c}"), F.col("rows_films"))) for c in FILM_GAPS]
    exact += [("duplicate_keys", f"raw_{s}", F.col(f"duplicates_{s}")) for s in ("films", "ratings")]
    exact += [(check, c, F.col(f"{check}_{c}")) for c in RANGES for check in ("out_of_range", "unreadable")]
    none = F.lit(None).cast("double")
    rows = [(check, c, value.cast("double"), none) for check, c, value in exact]
    rows += [(check, "numVotes", none, F.col(check)) for check in ("q1", "q3", "lower_fence", "upper_fence", "outliers")]
    names = ("check", "subject", "value", "estimate")
    measures = F.array(*[F.struct(*[(F.lit(x) if isinstance(x, str) else x).alias(n) for n, x in zip(names, row)]) for row in rows])
    return votes.select("delivery", F.inline(measures))
