"""Judge pages by their URL: by listed sites where one fits, else by two character models.

The models are variable-order Markov chains over the bytes of host and path,
one of accepted and one of rejected URLs. A context of up to ``order`` bytes
counts as far as it was seen: its next-byte distribution is blended with that
of the context one byte shorter. The difference of the two log-likelihoods,
divided by the URL's length, becomes a probability by a logistic curve that is
fitted on URLs the models did not learn from.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.learning import fit_logistic, sigmoid
from reelhouse.llm.text import map_texts

LETTERS = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@dataclass(frozen=True)
class SiteRule:
    """A verdict on all pages of ``host`` and its subdomains whose path begins with ``path``."""

    allow: bool
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: str, path: str) -> Column:
        """True where the columns ``host`` and ``path`` come under the rule."""
        there = (F.col(host) == self.host) | F.col(host).endswith(f".{self.host}")
        return there & F.col(path).startswith(self.path)


def host_of(url: str) -> Column:
    """What follows the first ``://``, up to ``/``, ``?`` or ``#``, with A-Z in lower case; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), *LETTERS)


def path_of(url: str) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def with_rules(pages: DataFrame, rules: Sequence[SiteRule], key: str, url: str) -> DataFrame:
    """``(key, host, path, rule, allowed)``: the longest rule that fits each page; both missing where none does."""
    parts = pages.select(F.col(key), host_of(url).alias("host"), path_of(url).alias("path"))
    rule, allowed = F.lit(None).cast("string"), F.lit(None).cast("boolean")
    for r in sorted(rules, key=lambda r: len(r.name)):
        rule = F.when(r.fits("host", "path"), F.lit(r.name)).otherwise(rule)
        allowed = F.when(r.fits("host", "path"), F.lit(r.allow)).otherwise(allowed)
    return parts.withColumns({"rule": rule, "allowed": allowed})


def packed_runs(data: np.ndarray, place: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Every run of ``length`` bytes that ends inside one URL as a number, and where it ends.

    ``place`` counts the bytes of each URL from 0. Up to seven bytes and their
    number fit a 64-bit integer, so different runs never share one.
    """
    ends = np.flatnonzero(place >= length - 1)
    value = np.full(len(ends), length, np.uint64)
    for back in range(length - 1, -1, -1):
        value = value * np.uint64(256) + data[ends - back]
    return value, ends


def as_bytes(urls: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All URLs in a row, each between two newlines, and each byte's place in its URL."""
    sizes = np.fromiter((len(u) + 2 for u in urls), np.int64, len(urls))
    data = np.frombuffer(b"".join(b"\n" + u + b"\n" for u in urls), np.uint8).astype(np.uint64)
    return data, np.arange(len(data)) - np.repeat(np.cumsum(sizes) - sizes, sizes)


@dataclass
class MarkovChain:
    """Next-byte probabilities after contexts of up to ``order`` bytes.

    ``runs`` are the runs of bytes seen, ascending, each with its count over
    that of its context and the number of different next bytes; ``contexts``
    are the contexts, each with the share that it leaves to the shorter one.
    """

    order: int
    runs: list[np.ndarray] = field(default_factory=list)
    shares: list[np.ndarray] = field(default_factory=list)
    contexts: list[np.ndarray] = field(default_factory=list)
    left: list[np.ndarray] = field(default_factory=list)

    @classmethod
    def learn(cls, urls: Sequence[bytes], order: int) -> "MarkovChain":
        chain = cls(order)
        data, place = as_bytes(urls)
        for depth in range(order + 1):
            runs, n = np.unique(packed_runs(data, place, depth + 1)[0], return_counts=True)
            # The context of a run: its number without the last byte.
            context, at, kinds = np.unique(runs // np.uint64(256), return_inverse=True, return_counts=True)
            room = np.bincount(at, n, len(context)) + kinds
            chain.runs.append(runs)
            chain.shares.append(n / room[at])
            chain.contexts.append(context)
            chain.left.append(kinds / room)
        return chain

    def log_likelihoods(self, urls: Sequence[bytes]) -> np.ndarray:
        """Natural log probability of each URL and its end, divided by the number of bytes predicted."""
        data, place = as_bytes(urls)
        p = np.full(len(data), 1 / 256)
        for depth in range(self.order + 1):
            value, ends = packed_runs(data, place, depth + 1)
            share, seen = look_up(self.runs[depth], self.shares[depth], value)
            left, known = look_up(self.contexts[depth], self.left[depth], value // np.uint64(256))
            p[ends] = np.where(known, np.where(seen, share, 0) + left * p[ends], p[ends])
        first = np.flatnonzero(place == 0)
        p[first] = 1.0
        sizes = np.diff(np.append(first, len(data))) - 1
        return np.add.reduceat(np.log(p), first) / sizes


def look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Values of ``wanted`` in the ascending ``keys``, and which of them are there."""
    if not len(keys):
        return np.zeros(len(wanted)), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return values[at], keys[at] == wanted


@dataclass
class UrlModel:
    """Both chains and the curve from their difference to the probability that a URL is acceptable."""

    accepted: MarkovChain
    rejected: MarkovChain
    slope: float
    offset: float

    def differences(self, urls: Sequence[bytes]) -> np.ndarray:
        return self.accepted.log_likelihoods(urls) - self.rejected.log_likelihoods(urls)

    def scores(self, urls: Sequence[bytes]) -> np.ndarray:
        return sigmoid(self.slope * self.differences(urls) + self.offset)


def fit(judged: DataFrame, order: int = 5, sample_rows: int = 20_000, longest: int = 2000) -> UrlModel | None:
    """Learn from judged URLs, ``(host, path, allowed)``; None unless there are both kinds.

    Of each kind, the ``sample_rows`` different URLs of at most ``longest``
    bytes with the smallest hashes are used, every fourth of them to fit the
    curve. Both kinds weigh the same there, however many there are of each.
    """
    if not 0 <= order <= 6:
        raise ValueError("order must lie between 0 and 6")
    urls = judged.select(F.concat("host", "path").alias("url"), "allowed").where(F.octet_length("url") <= longest)
    kinds = []
    for allowed in (True, False):
        rows = urls.where(F.col("allowed") == allowed).select("url").distinct().orderBy(F.xxhash64("url"), "url").limit(sample_rows)
        kinds.append([u.encode() for u in rows.toArrow()["url"].to_pylist()])
    if not all(kinds):
        return None
    chains = [MarkovChain.learn([u for i, u in enumerate(urls) if i % 4 or len(urls) < 4], order) for urls in kinds]
    model = UrlModel(*chains, 1.0, 0.0)
    kept = [urls[::4] for urls in kinds]
    x = np.concatenate([model.differences(urls) for urls in kept])
    # As many rows of each kind, by repeating the rarer one.
    most = max(map(len, kept))
    rows = np.concatenate([np.resize(np.arange(len(urls)), most) + i * len(kept[0]) for i, urls in enumerate(kept)])
    slope, offset = fit_logistic(x[rows, None], np.repeat([1.0, 0.0], most))
    # A curve that falls would say that the models are wrong about most URLs they did not see.
    model.slope, model.offset = (float(slope), float(offset)) if slope > 0 else (1.0, 0.0)
    return model


def judge_urls(
    pages: DataFrame, rules: Sequence[SiteRule], key: str = "page_id", url: str = "url", least: float = 0.5, **fitting: int
) -> DataFrame:
    """``(key, host, path, rule, verdict, score)`` for every row of ``pages``.

    ``verdict`` is ``allow`` or ``block``: that of the longest rule that fits
    (``rule``, a short list), else whether ``score``, the probability that the
    URL is acceptable, reaches ``least``. The models learn from the pages that
    rules decide; if these don't hold both kinds, ``score`` is 1. A missing URL
    or one without ``://`` has an empty host and path and is scored as such.
    Repeated rows get the same verdict each; other columns never matter.
    """
    ruled = with_rules(pages, rules, key, url)
    model = fit(ruled.where("allowed is not null"), **fitting)
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def score(keys: list, urls: list[bytes], host: list, path: list, rule: list, allowed: list) -> dict:
        p = np.ones(len(urls)) if shared.value is None else shared.value.scores(urls)
        verdict = ["allow" if (s >= least if a is None else a) else "block" for s, a in zip(p.tolist(), allowed)]
        return {"k": keys, "host": host, "path": path, "rule": rule, "verdict": verdict, "score": p}

    kind = dict(pages.dtypes)[key].replace("bigint", "long")
    return map_texts(
        ruled.withColumn("address", F.concat("host", "path")), score,
        f"k {kind}, host string, path string, rule string, verdict string, score double", key, "address", ["host", "path", "rule", "allowed"],
    ).withColumnRenamed("k", key)
