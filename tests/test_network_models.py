"""Graph jobs against brute force, and the predictive jobs against their quality bounds."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from reelhouse import jobs
from reelhouse.plans.movies import gold_from_raw
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def gold(spark):
    return gold_from_raw(spark, data_dir("sf0.01"))


def _pairs(bridge_rows):
    films: dict[str, set[str]] = {}
    for t, n in bridge_rows:
        films.setdefault(t, set()).add(n)
    return films


def test_components_match_union_find(spark, gold):
    rows = [(r.tconst, r.nconst) for r in gold.bridge_movie_director.collect()]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for members in _pairs(rows).values():
        first, *rest = sorted(members)
        find(first)
        for m in rest:
            a, b = find(first), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp: dict[str, list[str]] = {}
    for n in {n for _, n in rows}:
        comp.setdefault(find(n), []).append(n)
    want = {n: (min(ms), len(ms)) for ms in comp.values() for n in ms}
    got = {r.nconst: (r.component, r.component_size) for r in jobs.co_director_components(spark, data_dir("sf0.01")).collect()}
    assert got == want


def test_pagerank_matches_power_iteration(spark, gold):
    rows = [(r.tconst, r.nconst) for r in gold.bridge_movie_director.collect()]
    weight: dict[tuple[str, str], int] = {}
    for members in _pairs(rows).values():
        for u in members:
            for v in members:
                if u != v:
                    weight[(u, v)] = weight.get((u, v), 0) + 1
    nodes = sorted({u for u, _ in weight})
    idx = {n: i for i, n in enumerate(nodes)}
    w = np.zeros((len(nodes), len(nodes)))
    for (u, v), c in weight.items():
        w[idx[u], idx[v]] = c
    out = w.sum(axis=1)
    s = np.full(len(nodes), 1.0 / len(nodes))
    for _ in range(1000):
        s = 0.15 / len(nodes) + 0.85 * (s / out) @ w
    got = {r.nconst: (r.score, r.degree) for r in jobs.co_director_pagerank(spark, data_dir("sf0.01")).collect()}
    assert set(got) == set(nodes)
    for n in nodes:
        assert abs(got[n][0] - s[idx[n]]) <= 1e-4 * s[idx[n]]
        assert got[n][1] == int((w[idx[n]] > 0).sum())


def test_classifier_auc(spark):
    pdf = jobs.high_rating_classifier(spark, data_dir("sf0.01")).toPandas()
    assert pdf.probability.between(0, 1).all()
    pos, neg = pdf[pdf.high].probability.to_numpy(), pdf[~pdf.high].probability.to_numpy()
    auc = ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (len(pos) * len(neg))
    assert auc >= 0.60


def test_clusters_satisfy_nearest_centre_law(spark, gold):
    out = jobs.director_profile_clusters(spark, data_dir("sf0.01"))
    catalog = [r.genre for r in spark.read.parquet(f"{data_dir('sf0.01')}/genre_catalog.parquet").collect()]
    films = {}
    for r in gold.bridge_movie_director.collect():
        films.setdefault(r.nconst, set()).add(r.tconst)
    genres: dict[str, set[str]] = {}
    for r in gold.bridge_movie_genre.collect():
        genres.setdefault(r.tconst, set()).add(r.genre)
    assign = {r.nconst: r.cluster for r in out.collect()}
    assert set(assign) == {n for n, f in films.items() if len(f) >= 5}
    prof = {n: np.array([sum(g in genres.get(t, ()) for t in films[n]) / len(films[n]) for g in catalog]) for n in assign}
    labels = sorted(set(assign.values()))
    assert 1 <= len(labels) <= 8 and all(0 <= c <= 7 for c in labels)
    centre = {c: np.mean([prof[n] for n in assign if assign[n] == c], axis=0) for c in labels}
    for n, c in assign.items():
        own = np.linalg.norm(prof[n] - centre[c])
        assert all(own <= np.linalg.norm(prof[n] - centre[o]) + 1e-9 for o in labels)


def _check_neighbours(out_rows, vectors: dict[str, np.ndarray], k: int = 5) -> None:
    keys = sorted(vectors)
    got: dict[str, list] = {}
    for r in out_rows:
        got.setdefault(r.nconst, []).append(r)
    for a in keys:
        exact = sorted((float(vectors[a] @ vectors[b]) for b in keys if b != a), reverse=True)
        rows = sorted(got.get(a, []), key=lambda r: r.rank)
        assert len(rows) == min(k, len(keys) - 1)
        assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
        floor = exact[min(k, len(exact)) - 1] - 0.05 if exact else None
        for r in rows:
            assert r.neighbour != a and r.neighbour in vectors
            assert abs(r.similarity - float(vectors[a] @ vectors[r.neighbour])) < 1e-9
            assert r.similarity >= floor


def _director_vectors(gold):
    films = {r.tconst for r in gold.fact_movie_ratings.where("num_votes >= 1000").collect()}
    directed: dict[str, set[str]] = {}
    for r in gold.bridge_movie_director.collect():
        if r.tconst in films:
            directed.setdefault(r.nconst, set()).add(r.tconst)
    genres: dict[str, list[str]] = {}
    for r in gold.bridge_movie_genre.collect():
        genres.setdefault(r.tconst, []).append(r.genre)
    vocab = sorted({g for gs in genres.values() for g in gs})
    out = {}
    for n, fs in directed.items():
        if len(fs) < 5:
            continue
        v = np.array([sum(g in genres.get(t, []) for t in fs) for g in vocab], dtype=float)
        if v.sum() > 0:
            out[n] = v / np.linalg.norm(v)
    return out


def test_similar_directors_within_bound(spark, gold):
    out = jobs.similar_directors_by_genre(spark, data_dir("sf0.01")).collect()
    _check_neighbours(out, _director_vectors(gold))
