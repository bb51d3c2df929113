"""The column catalogue, title matching, the running audit and career figures against plain versions of themselves."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tests.conftest import assert_same_rows
from reelhouse import jobs
from reelhouse.plans import audit, running_audit, title_match
from reelhouse.plans import movies as mv
from reelhouse.plans.columns import describe_columns
from reelhouse.plans.explore_sql import SECOND_FILM_CHANCE_SQL
from reelhouse.sources.versions import VersionedTables


def test_second_film_chance_equals_sql(spark, sf_dir, duck):
    assert_same_rows(jobs.second_film_chance(spark, sf_dir), duck, SECOND_FILM_CHANCE_SQL)


def test_columns_are_described_as_by_plain_sets(spark):
    left = [("a", 1, 1.5, "x"), ("b", 2, None, "\\N"), ("c", 2, -3.0, None), ("c", None, 0.0, "a")]
    tables = {
        ("raw", "one"): spark.createDataFrame(left, "id string, k int, d double, ref string"),
        ("raw", "two"): spark.createDataFrame([("a", 2), ("x", 1), ("B", 3)], "id string, k int"),
        ("raw", "none"): spark.createDataFrame([], "id string, k int"),
        ("fine", "one"): spark.createDataFrame([("\\N", 1), ("a", 2)], "id string, k int"),
    }
    got = {(r["layer"], r["table_name"], r["column_name"]): r for r in describe_columns(tables, {"raw": "\\N"}).collect()}
    cells = {}
    for (layer, table), df in tables.items():
        rows = df.collect()
        for name, kind in df.dtypes:
            values = [r[name] for r in rows]
            cells[layer, table, name] = kind, len(rows), [v for v in values if v is not None and not (layer == "raw" and v == "\\N")]
    keys = {c for c, (_, n, v) in cells.items() if len(v) == n == len(set(v))}
    assert got.keys() == cells.keys()
    for c, (kind, n, values) in cells.items():
        r, number = got[c], kind != "string" and values
        refers = sorted(f"{k[1]}.{k[2]}" for k in keys if k[0] == c[0] and k[1] != c[1] and cells[k][0] == kind and values and set(values) <= set(cells[k][2]))
        assert tuple(r)[3:] == (kind, n, n - len(values), len(set(values)), min(values) if number else None, max(values) if number else None, c in keys, refers)


def test_stored_films_are_what_facts_and_bridges_refer_to(spark, sf_dir):
    rows = jobs.build_data_catalogue(spark, sf_dir).where("layer = 'gold' and column_name = 'tconst'").collect()
    assert len(rows) == 4 and all("dim_movie.tconst" in r["refers_to"] for r in rows if r["table_name"] != "dim_movie")


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_titles_match_as_by_comparing_all(spark):
    """Made-up titles of few letters, so that many are close, and misspelt copies of them."""
    r = random.Random(11)
    title = lambda: "".join(r.choice("abé ") for _ in range(r.randint(1, 13))).strip() or "a"
    films = [(f"t{i:03}", " ".join(title().split()) or "b", 2000 + i % 2) for i in range(150)]

    def misspelt(t: str) -> str:
        for _ in range(r.randint(0, 3)):
            at = r.randint(0, len(t))
            t = t[:at] + r.choice(["", "a", "z"]) + t[at + r.randint(0, 1) :]
        return t

    entries = [(f"e{i}", r.choice([2000, 2001]), misspelt(r.choice(films)[1])) for i in range(300)] + [("odd", None, "a"), ("none", 2000, None), ("", 2000, "")]
    gold = mv.Gold(
        spark.createDataFrame(films, "tconst string, primary_title string, start_year int"), None, None, None,
        spark.createDataFrame([("t001", 5.0, 9)], "tconst string, average_rating double, num_votes int"),
    )
    got = {x["entry"]: tuple(x)[1:] for x in title_match.match_titles(spark.createDataFrame(entries, "entry string, year int, title string"), gold).collect()}
    found = set()
    for entry, year, text in entries:
        near = sorted((edits(text, t), k) for k, t, y in films if y == year) if text is not None else []
        near = [n for n in near if n[0] <= min(2, len(text) // 5)]
        want = (near[0][1], near[0][0], sum(n[0] == near[0][0] for n in near)) if near else (None, None, 0)
        assert got[entry] == (*want, *((5.0, 9) if want[0] == "t001" else (None, None))), (text, want)
        found.add(want[1])
    assert found == {None, 0, 1, 2} and len(got) == len(entries)


def test_running_audit_equals_a_full_one(spark, sf_dir, tmp_path):
    """Counts are exact, the vote quartiles within their bounds, and an added delivery is never read again."""
    tables = VersionedTables(spark, str(tmp_path))
    raw = mv.load_raw(spark, sf_dir)
    parts = [raw._replace(**{t: getattr(raw, t).where(F.substring("tconst", -1, 1) != str(k)) for t in ("title_basics", "title_ratings")}) for k in (1, 2)]
    for number, part in enumerate(parts, 1):
        running_audit.add_delivery(tables, number, part.title_basics, part.title_ratings)
    running_audit.add_delivery(tables, 1, None, None)
    got = {(r["delivery"], r["check"], r["subject"]): (r["value"], r["estimate"]) for r in running_audit.report(tables).collect()}
    assert len(got) == 32
    both = parts[0]._replace(**{t: getattr(parts[0], t).union(getattr(parts[1], t)) for t in ("title_basics", "title_ratings")})
    repeated = [{r["subject"]: r["n_duplicate_keys"] for r in audit.duplicate_key_counts(p).collect()} for p in parts]
    votes = sorted(r["v"] for r in audit.vote_values(both.title_ratings).collect())
    for r in audit.raw_quality_audit(both).collect():
        value, estimate = got[2, r["check"], r["subject"]]
        if r["check"] == "duplicate_keys":
            assert value == sum(x[r["subject"]] for x in repeated)
        elif r["subject"] != "numVotes":
            assert value == r["value"] and estimate is None
    q1, q3, low, high, outliers = (got[2, c, "numVotes"][1] for c in ("q1", "q3", "lower_fence", "upper_fence", "outliers"))
    n = len(votes)
    for share, q in ((0.25, q1), (0.75, q3)):
        near = votes[int(n * (share - 0.01)) : int(n * (share + 0.01)) + 1]
        assert near[0] <= q <= near[-1]
    assert (low, high) == (q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))
    assert abs(outliers - sum(not low <= v <= high for v in votes)) <= 0.02 * n


def test_running_audit_of_nothing(spark, tmp_path):
    tables = VersionedTables(spark, str(tmp_path))
    empty = lambda *columns: spark.createDataFrame([], ", ".join(f"{c} string" for c in columns))
    basics = empty("tconst", "titleType", "startYear", "runtimeMinutes", "genres")
    running_audit.add_delivery(tables, 1, basics, empty("tconst", "averageRating", "numVotes"))
    got = {(r["check"], r["subject"]): r["value"] if r["estimate"] is None else r["estimate"] for r in running_audit.report(tables).collect()}
    assert len(got) == 16 and got["outliers", "numVotes"] == 0 and got["q1", "numVotes"] is None and got["missing_pct", "genres"] is None
