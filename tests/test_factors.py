"""Frequent attribute sets and factor effects against brute force, on made-up films."""

from __future__ import annotations

import dataclasses
import itertools
import random

import numpy as np
import pytest

from reelhouse.config import DEFAULT
from reelhouse.plans import factors
from reelhouse.plans.movies import Gold

CFG = dataclasses.replace(DEFAULT, min_votes=10, min_group_size=8, min_films=3)


@pytest.fixture(scope="module")
def films() -> list[dict]:
    r = random.Random(6)
    return [
        {
            "t": f"t{i}", "rating": r.randint(10, 100) / 10, "votes": r.choice([1, 50, 5000, 200000]), "year": r.choice([None, 1991, 2004]),
            "runtime": r.choice([None, 45, 95]), "genres": r.sample(["War", "Drama", "drama", "", "Odd"], r.randint(0, 4)), "by": r.sample(["n1", "n2", "n3", "n4"] + [f"x{i}"], r.randint(0, 2)),
        }
        for i in range(150)
    ]


@pytest.fixture(scope="module")
def gold(spark, films) -> Gold:
    return Gold(
        dim_movie=spark.createDataFrame([(f["t"], "A", f["year"], f["year"] and f["year"] // 10 * 10, f["runtime"]) for f in films],
                                        "tconst string, primary_title string, start_year int, decade int, runtime_minutes int"),
        dim_director=spark.createDataFrame([(n, n) for n in ("n1", "n2", "n3", "n4")], "nconst string, primary_name string"),
        bridge_movie_genre=spark.createDataFrame([(f["t"], g) for f in films for g in f["genres"]], "tconst string, genre string"),
        bridge_movie_director=spark.createDataFrame([(f["t"], n) for f in films for n in f["by"]], "tconst string, nconst string"),
        fact_movie_ratings=spark.createDataFrame([(f["t"], f["rating"], f["votes"]) for f in films], "tconst string, average_rating double, num_votes int"),
    )


def levels(films: list[dict], occasional: bool, genres: set[str] | None = None) -> list[tuple[set, float]]:
    voted = [f for f in films if f["votes"] >= 10]
    made = {n: sum(n in f["by"] for f in voted) for f in voted for n in f["by"]}
    out = []
    for f in voted:
        items = {("genre", g) for g in f["genres"] if genres is None or g in genres}
        items |= {("decade", str(f["year"] // 10 * 10))} if f["year"] else set()
        items |= {("runtime", "< 60 min" if f["runtime"] < 60 else "90–119 min")} if f["runtime"] else set()
        items |= {("votes", {50: "< 1k", 5000: "1k–10k", 200000: "100k+"}[f["votes"]])}
        if any(made[n] >= 3 for n in f["by"]):
            items |= {("director", "prolific")}
        elif f["by"] and occasional:
            items |= {("director", "occasional")}
        out.append((items, f["rating"]))
    return out


def test_patterns_equal_brute_force(gold, films):
    rows = [({f"{a}={b}" for a, b in items}, rating) for items, rating in levels(films, False)]
    names = sorted(set().union(*[items for items, _ in rows]))
    share = sum(r >= 7 for _, r in rows) / len(rows)
    want = {}
    for size in range(1, 8):
        for names_ in itertools.combinations(names, size):
            having = [r for items, r in rows if items.issuperset(names_)]
            if len(having) >= 8:
                n = sum(r >= 7 for r in having)
                want[names_] = (len(having), n, pytest.approx(n / len(having) / share))
    got = {tuple(r["attributes"]): tuple(r)[1:] for r in factors.success_patterns(gold, cfg=CFG).collect()}
    assert got == want and max(map(len, want)) > 3


def test_effects_equal_a_direct_solution(spark, gold, films):
    catalog = spark.createDataFrame([("War",), ("Drama",)], "genre string")
    rows = levels(films, True, {"War", "Drama"})
    names = sorted(set().union(*[items for items, _ in rows]))
    x = np.array([[1.0] + [float(n in items) for n in names] for items, _ in rows])
    # Each effect's square is one more equation with the result 0.
    x = np.vstack([x, np.eye(len(names) + 1)[1:]])
    y = np.array([r for _, r in rows] + [0.0] * len(names))
    solved = np.linalg.lstsq(x, y, rcond=None)[0]
    want = {("base", "all"): (len(rows), solved[0])} | {n: (sum(n in items for items, _ in rows), e) for n, e in zip(names, solved[1:])}
    got = {(r["factor"], r["level"]): (r["n_movies"], r["effect"]) for r in factors.rating_factor_effects(gold, catalog, CFG).collect()}
    assert got == {k: (n, pytest.approx(e, abs=2e-6)) for k, (n, e) in want.items()}


def test_no_films_give_no_rows(gold):
    empty = gold._replace(fact_movie_ratings=gold.fact_movie_ratings.limit(0))
    assert factors.success_patterns(empty).collect() == []
    assert factors.rating_factor_effects(empty, gold.bridge_movie_genre).collect() == []
