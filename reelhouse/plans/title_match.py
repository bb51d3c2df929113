"""Match titles that were typed by hand to the films of the same year, a few wrong characters allowed.

Comparing all titles of a year with each other would grow with its square.
Instead a film's title is cut into one piece more than there may be edits: then
at least one piece stands unchanged in any title that close to it, at almost the
same place. Only titles that share such a piece are compared.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.scalar import normalize_key
from reelhouse.plans.movies import Gold
from reelhouse.sources.warehouse import ensure_checkpoint_dir

MAX_EDITS = 2
# One edit is allowed for so many characters of a title.
CHARACTERS_PER_EDIT = 5


def film_titles(dim_movie: DataFrame) -> DataFrame:
    """``(tconst, year, title)`` of films with a known year and title, titles normalised."""
    known = dim_movie.where(F.col("start_year").isNotNull() & F.col("primary_title").isNotNull())
    return known.select("tconst", F.col("start_year").alias("year"), normalize_key("primary_title").alias("title"))


def _piece(n: int, edits: int, size: Column) -> tuple[Column, Column]:
    """Where piece ``n`` begins and ends in a title of ``size`` characters."""
    return F.floor(F.lit(n) * size / (edits + 1)), F.floor(F.lit(n + 1) * size / (edits + 1))


def _cut(title: str, start: Column, length: Column) -> Column:
    return F.substr(F.col(title), (start + 1).cast("int"), length.cast("int"))


def _film_pieces(titles: DataFrame, edits: int) -> DataFrame:
    """``(year, title, size, n, piece)``: every title cut into ``edits`` + 1 pieces."""
    parts = []
    for n in range(edits + 1):
        start, end = _piece(n, edits, F.length("title"))
        parts.append(F.struct(F.lit(n).alias("n"), _cut("title", start, end - start).alias("piece")))
    return titles.withColumn("size", F.length("title")).select("year", "title", "size", F.inline(F.array(*parts)))


def _asked_pieces(asked: DataFrame, edits: int) -> DataFrame:
    """``(year, asked, size, n, piece)``: where piece ``n`` of a film's title of ``size`` characters may stand in an asked one.

    With ``n`` edits before it a piece is moved by up to ``n`` places, and by what
    the lengths differ, up to the number of edits left after it.
    """
    parts = []
    for grown in range(-edits, edits + 1):
        size = F.length("asked") - grown
        for n in range(edits + 1):
            start, end = _piece(n, edits, size)
            for moved in range(max(-n, grown - (edits - n)), min(n, grown + edits - n) + 1):
                inside = (start + moved >= 0) & (end + moved <= F.length("asked"))
                piece = F.when(inside, _cut("asked", start + moved, end - start))
                parts.append(F.struct(size.alias("size"), F.lit(n).alias("n"), piece.alias("piece")))
    return asked.select("year", "asked", F.inline(F.array(*parts))).where("piece is not null").distinct()


def close_titles(asked: DataFrame, titles: DataFrame) -> DataFrame:
    """``(year, asked, title, edits)``: pairs of the same year that are close enough.

    ``asked`` has distinct ``(year, asked)``, ``titles`` distinct ``(year, title)``.
    """
    found = [asked.join(titles, (asked["year"] == titles["year"]) & (asked["asked"] == titles["title"])).select(
        asked["year"], "asked", "title", F.lit(0).alias("edits")
    )]
    allowed = F.least(F.lit(MAX_EDITS), F.floor(F.length("asked") / CHARACTERS_PER_EDIT))
    for edits in range(1, MAX_EDITS + 1):
        pairs = _asked_pieces(asked.where(allowed == edits), edits).join(_film_pieces(titles, edits), ["year", "size", "n", "piece"])
        near = pairs.withColumn("edits", F.levenshtein("asked", "title", edits)).where("edits > 0")
        found.append(near.select("year", "asked", "title", "edits").distinct())
    return reduce(DataFrame.unionByName, found)


def match_titles(entries: DataFrame, gold: Gold) -> DataFrame:
    """The film that each of ``entries`` ``(entry, year, title)`` means, with its rating.

    A match needs the fewest edits (characters inserted, deleted or replaced),
    at most ``MAX_EDITS`` and one for every ``CHARACTERS_PER_EDIT`` characters;
    of several the smallest key. ``n_nearest`` counts the films with as few edits.
    Entries without a match stay. Titles are compared as given, so normalise
    them first as ``film_titles`` does.
    """
    ensure_checkpoint_dir(gold.dim_movie.sparkSession)
    titles = film_titles(gold.dim_movie).groupBy("year", "title").agg(F.min("tconst").alias("tconst"), F.count("*").alias("n")).checkpoint()
    asked = entries.select("year", F.col("title").alias("asked")).where("year is not null and title is not null").distinct().checkpoint()
    best = (
        close_titles(asked, titles.select("year", "title")).join(titles, ["year", "title"])
        .groupBy("year", "asked", "edits").agg(F.min("tconst").alias("tconst"), F.sum("n").alias("n_nearest"))
        .groupBy("year", "asked").agg(F.min(F.struct("edits", "tconst", "n_nearest")).alias("m"))
    )
    return (
        entries.withColumnRenamed("title", "asked").join(best, ["year", "asked"], "left").select("entry", "m.*")
        .join(gold.fact_movie_ratings, "tconst", "left")
        .select("entry", "tconst", "edits", F.coalesce("n_nearest", F.lit(0)).alias("n_nearest"), "average_rating", "num_votes")
    )
