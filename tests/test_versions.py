"""Versioned publication and upkeep by deliveries, on small and on given tables."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from reelhouse.plans import movies as mv
from reelhouse.plans import upkeep
from reelhouse.sources.versions import VersionedTables
from tests.conftest import data_dir


@pytest.fixture
def tables(spark):
    return VersionedTables(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))


def ids(df) -> list[int]:
    return sorted(r[0] for r in df.collect())


def test_tables_switch_together_and_old_readers_keep_their_rows(spark, tables):
    with pytest.raises(LookupError):
        tables.read("a")
    assert tables.publish({"a": spark.range(3), "b": spark.range(2)}) == 1
    reader = tables.read("a")
    assert tables.publish({"a": spark.range(5), "b": spark.range(9)}) == 2
    assert (ids(reader), ids(tables.read("a")), ids(tables.read("b", 1))) == ([0, 1, 2], [0, 1, 2, 3, 4], [0, 1])


def test_a_failed_publication_changes_nothing(spark, tables):
    tables.publish({"a": spark.range(3), "b": spark.range(3)})
    broken = spark.range(3).select(F.when(F.col("id") == 2, F.raise_error(F.lit("made to fail"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="made to fail"):
        tables.publish({"a": spark.range(7), "b": broken})
    assert (tables.versions(), ids(tables.read("a"))) == ([1], [0, 1, 2])
    with pytest.raises(LookupError):
        tables.read("a", 2)
    assert tables.publish({"a": spark.range(1), "b": spark.range(1)}) == 3
    assert tables.publish({"a": spark.range(8)}, 3) == 3 and ids(tables.read("a")) == [0]


def test_upkeep_equals_a_full_build(spark, tables):
    """The newer delivery adds, removes and alters titles, ratings, crews and names; one person only gets another name."""
    raw = mv.load_raw(spark, data_dir("sf0.001"))
    last, person = F.substring("tconst", -1, 1), F.substring("nconst", -1, 1)
    old = raw._replace(
        title_basics=raw.title_basics.where(last != "1").withColumn("startYear", F.when(last == "2", "1990").otherwise(F.col("startYear"))),
        title_crew=raw.title_crew.withColumn("directors", F.when(last == "4", "nm1,nm2").otherwise(F.col("directors"))),
        name_basics=raw.name_basics.withColumn("primaryName", F.when(person == "5", "Old Name").otherwise(F.col("primaryName"))),
    )
    new = raw._replace(title_basics=raw.title_basics.where(last != "3"), title_ratings=raw.title_ratings.where(last != "6"))
    upkeep.publish_delivery(tables, old)
    before = upkeep.read_gold(tables)
    changes = {r["tconst"]: r["change"] for r in upkeep.apply_delivery(tables, new).collect()}
    after, full = upkeep.read_gold(tables), mv.build_gold(mv.build_silver(new))
    for name in mv.Gold._fields:
        have, want = (sorted(map(repr, getattr(g, name).select(getattr(full, name).columns).collect())) for g in (after, full))
        assert have == want, name

    def rows(gold) -> dict:
        out: dict = {}
        for name in upkeep.FILM_TABLES:
            for r in getattr(gold, name).collect():
                out.setdefault(r["tconst"], set()).add((name, tuple(r[c] for c in sorted(r.asDict()))))
        return out

    a, b = rows(before), rows(full)
    films = [{r["tconst"] for r in g.dim_movie.collect()} for g in (before, full)]
    want = {t: "added" if t not in films[0] else "removed" if t not in films[1] else "changed" for t in a.keys() | b.keys() if a.get(t) != b.get(t)}
    assert changes == want and set(changes.values()) == {"added", "removed", "changed"}
    assert upkeep.apply_delivery(tables, new).count() == 0 and tables.versions() == [1, 2]
