"""URL filter, spelling variants and dataset manifest against brute force, on small made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelhouse.llm import merkle, spelling_variants, url_filter
from reelhouse.llm.url_filter import SiteRule

RULES = [SiteRule(True, "org"), SiteRule(False, "b.org", "/es/"), SiteRule(False, "b.org", "/en/1"), SiteRule(False, "com", "/de/")]


def url_rows() -> list[tuple]:
    odd = [None, "", "no scheme", "http://", "http://ORG/", "ftp://x.B.org/es/a?x=http://y.com/de/", "http://b.org", "http://xb.org/es/1", "http://a.com#/de/",
           "://b.org/en/12", "http://a.net/" + "x" * 5000, "http://é.org/\n/"]
    good = [f"https://site{i}.org/article/{i * 7}" for i in range(60)]
    bad = [f"http://casino{i}.com/de/win-{i * 7}" for i in range(60)]
    open_ = ["http://site9.net/article/8", "http://casino.net/win-77"]
    return [(i, u, "h") for i, u in enumerate(odd + good + bad + open_ + good[:3])]


def test_hosts_paths_and_rules(spark):
    rows = url_rows()
    df = spark.createDataFrame(rows, "page_id long, url string, host string")
    got = {r["page_id"]: r for r in url_filter.judge_urls(df, RULES).collect()}
    assert len(got) == len(rows)
    for i, url, _ in rows:
        m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
        host, path = (re.sub("[A-Z]", lambda x: x[0].lower(), m[1]), m[2]) if m else ("", "")
        fits = [r for r in RULES if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)]
        best = max(fits, key=lambda r: len(r.name), default=None)
        assert (got[i]["host"], got[i]["path"], got[i]["rule"]) == (host, path, best and best.name)
        assert got[i]["verdict"] == ("allow" if best.allow else "block") if best else got[i]["verdict"] in ("allow", "block")
    named = {url: got[i]["verdict"] for i, url, _ in rows}
    assert (named["http://site9.net/article/8"], named["http://casino.net/win-77"]) == ("allow", "block")


def test_without_both_kinds_everything_unlisted_is_allowed(spark):
    df = spark.createDataFrame([(1, "http://a.net/"), (2, "http://a.org/")], "page_id long, url string")
    assert {r["verdict"] for r in url_filter.judge_urls(df, RULES).collect()} == {"allow"}
    assert url_filter.judge_urls(df.limit(0), RULES).collect() == []


def test_markov_chain_is_a_distribution_and_equals_brute_force():
    urls = [b"abab", b"abc", b"", b"abab"]
    chain = url_filter.MarkovChain.learn(urls, 2)
    follow: dict[bytes, Counter] = {}
    for u in urls:
        t = b"\n" + u + b"\n"
        for i in range(len(t)):
            for n in range(3):
                if i >= n:
                    follow.setdefault(t[i - n : i], Counter())[t[i]] += 1

    def p(context: bytes, byte: int) -> float:
        below = p(context[1:], byte) if context else 1 / 256
        seen = follow.get(context)
        return below if seen is None else (seen[byte] + len(seen) * below) / (sum(seen.values()) + len(seen))

    assert sum(p(b"ab", b) for b in range(256)) == pytest.approx(1)
    for u in [b"abab", b"ba", b"", b"zz"]:
        t = b"\n" + u + b"\n"
        want = sum(np.log(p(t[max(0, i - 2) : i], t[i])) for i in range(1, len(t))) / (len(t) - 1)
        assert chain.log_likelihoods([b"q", u])[1] == pytest.approx(want)


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def test_misspelt_words_are_those_of_their_checksums(spark):
    r = random.Random(1)
    words = ["".join(r.choice("abcdeéÀß") for _ in range(r.randint(1, 9))) for _ in range(3000)] + ["x" * 200, "é" * 70]
    texts = [" ".join(r.choice(words) for _ in range(400)) + "×Ünï世界word1wordĀkot'Don" for _ in range(40)] + [None, "", "x" * 200]
    rows = [(i, t, "w", 1) for i, t in enumerate(texts)] + [(None, texts[0], "w", 1)]
    want = Counter()
    for i, t, *_ in rows:
        for w in map(lower, re.findall("[A-Za-zÀ-ÿ]+", t or "")):
            h = zlib.crc32(f"{'' if i is None else i}:{w}".encode())
            want[w if h % 97 else w[: h % len(w)] + w[h % len(w) + 1 :]] += 1
    df = spark.createDataFrame(rows, "doc_id long, text string, word string, n long")
    got = {r["word"]: r["n"] for r in spelling_variants.count_misspelt_words(df).collect()}
    assert got == {w: n for w, n in want.items() if len(w) >= 5}


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.mark.parametrize("most", [20_000, 3])
def test_variants_equal_brute_force(spark, most, monkeypatch):
    """Few letters, so that many words are near each other and letters repeat; partitions of 3 words are cut to the last letter."""
    r = random.Random(4)
    words = {"".join(r.choice("abé") for _ in range(r.randint(4, 8))): r.choice([1, 2, 3, 4, 5, 9, 20, 90]) for _ in range(500)}
    words |= {"a" * 3000: 3, "a" * 2999 + "b": 8}
    kept = {w: n for w, n in words.items() if n >= 3 and len(w) >= 5}
    original = spelling_variants.near_words
    monkeypatch.setattr(spelling_variants, "near_words", lambda w, s: original(w, s, most))
    df = spark.createDataFrame(list(words.items()), "word string, n long").repartition(3)
    got = {r["word"]: tuple(r)[1:] for r in spelling_variants.group_variants(df).collect()}
    forms, counts = {}, {}
    for w, n in kept.items():
        others = [v for v in kept if abs(len(v) - len(w)) < 2 and near(v, w)]
        best = min(others, key=lambda v: (-kept[v], v), default=None)
        forms[w], counts[w] = (best if best and kept[best] >= 2 * n else None), len(others)
    for w, n in kept.items():
        root = w
        while forms[root]:
            root = forms[root]
        assert got[w] == (forms[w], root, n, counts[w], kept.get(forms[w]))
    assert len(got) == len(kept)
    assert spelling_variants.group_variants(df.limit(0)).collect() == []


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(level: list[str]) -> tuple[str, list[list[str]]]:
    """Root and proofs, level by level."""
    proofs, at = [[] for _ in level], list(range(len(level)))
    while len(level) > 1:
        for i, place in enumerate(at):
            run = level[place // 2 * 2 : place // 2 * 2 + 2]
            proofs[i] += [h for j, h in enumerate(run) if j != place % 2]
        level, at = [sha(*level[i : i + 2]) for i in range(0, len(level), 2)], [p // 2 for p in at]
    return level[0], proofs


@pytest.mark.parametrize("sizes", [{"en": 700, None: 3, "": 1, "é": 257, "fr": 256}, {"en": 5}, {None: 1}])
def test_manifest_equals_brute_force(spark, sizes):
    rows = [(i, f"text é {i}" if i % 5 else None, lang, i if i % 3 else None, "a") for i, lang in enumerate(lang for lang, n in sizes.items() for _ in range(n))]
    random.Random(1).shuffle(rows)
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, n long, leaf string").repartition(5)
    found = merkle.verify_rows(df, ["doc_id", "n", "text"], "lang", ["doc_id"], {"n": F.when(F.col("doc_id") % 4 == 0, F.col("n") + 1).otherwise(F.col("n"))})
    got = {r["doc_id"]: r for r in found.collect()}
    assert len(got) == len(rows)
    part = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaves = {i: sha(part(i), part(n), part(text)) for i, text, _, n, _ in rows}
    langs = sorted(sizes, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: sorted(i for i, _, own, *_ in rows if own == lang) for lang in langs}
    built = {lang: tree([leaves[i] for i in ids]) for lang, ids in trees.items()}
    root, upper = tree([built[lang][0] for lang in langs])
    for at, lang in enumerate(langs):
        for place, i in enumerate(trees[lang]):
            r, damaged = got[i], i % 4 == 0 and i % 3 != 0
            assert (r["leaf"], r["subroot"], r["root"]) == (leaves[i], built[lang][0], root)
            assert r["proof"] == "".join(built[lang][1][place] + upper[at])
            assert r["verified"] == (not damaged) == (r["folded_root"] == root)


def test_manifest_of_repeated_rows_and_of_none(spark):
    df = spark.createDataFrame([(1, "a", "en")] * 3 + [(None, None, None)], "doc_id long, text string, lang string")
    rows = merkle.verify_rows(df, ["doc_id", "text", "lang"], "lang", ["doc_id"]).collect()
    assert len(rows) == 4 and all(r["verified"] for r in rows)
    assert merkle.verify_rows(df.limit(0), ["doc_id"], "lang", ["doc_id"]).collect() == []
