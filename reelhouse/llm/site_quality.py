"""Quality classifier: a document's own evidence combined with what its host and section are like.

A logistic classifier over measures of the text gives each document its
evidence. Grouped sums of that evidence describe every host and every section
of a host. Their quality is estimated by hierarchical empirical Bayes: a host
is drawn towards the mean of all documents and a section towards its host, the
more the fewer documents it has. The strength of the pull follows from how much
groups really differ. The section's estimate, without the document itself,
then takes the place of the global prior in the document's odds.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.learning import fit_logistic, labelled_sample
from reelhouse.llm.quality_rules import WHITE, repeated_words
from reelhouse.llm.text import WordHashes, map_texts
from reelhouse.sources.warehouse import ensure_checkpoint_dir

UPPER = bytes(range(65, 91))
LETTERS = UPPER + bytes(range(97, 123)) + bytes(range(128, 256))
DIGITS = b"0123456789"


def features(text: bytes, hashes: WordHashes) -> list[float]:
    """Measures of a text with at least one word: length, letters, marks, repetition, lines."""
    words = text.split()
    n = len(words)
    size = len(text.translate(None, WHITE))
    letters = size - len(text.translate(None, WHITE + LETTERS))
    value = hashes.of(words)
    lines = [x for x in text.split(b"\n") if x.strip(WHITE)]
    return [
        np.log(n), letters / size, (size - len(text.translate(None, WHITE + UPPER))) / size,
        (size - len(text.translate(None, WHITE + DIGITS))) / size, (text.count(b"!") + text.count(b"|")) / n,
        len(np.unique(value)) / n ** 0.8, float((value[1:] == value[:-1]).mean()) if n > 1 else 0.0,
        repeated_words(value) / n, np.log(size / n), np.log(n / len(lines)), 1 - len(set(lines)) / len(lines),
    ]


def text_features(docs: DataFrame, key: str, text: str, weights: np.ndarray | None, extra: list[str]) -> DataFrame:
    """``(k, x)`` with the measures themselves or, given ``weights``, the log-odds they stand for; NULL without a word."""
    hashes = WordHashes()

    def run(keys: list, texts: list[bytes], *others: list) -> dict:
        rows = [features(t, hashes) if t.split(None, 1) else None for t in texts]
        if weights is None:
            packed = [None if r is None else np.array(r).tobytes() for r in rows]
            return {"k": keys, "x": packed, **{f"e{i}": o for i, o in enumerate(others)}}
        odds = [None if r is None else float(np.clip(np.append(r, 1.0) @ weights, -12, 12)) for r in rows]
        return {"k": keys, "x": odds, **{f"e{i}": o for i, o in enumerate(others)}}

    types = {k: v.replace("bigint", "long") for k, v in docs.dtypes}
    schema = f"k {types[key]}, x {'binary' if weights is None else 'double'}"
    return map_texts(docs, run, ", ".join([schema, *[f"e{i} {types[c]}" for i, c in enumerate(extra)]]), key, text, extra)


def logit(p: Column) -> Column:
    p = F.least(F.greatest(p, F.lit(1e-4)), F.lit(1 - 1e-4))
    return F.log(p / (1 - p))


def pull(groups: DataFrame, parent: Column) -> float:
    """Strength, in documents, with which groups are drawn to ``parent``, from how far their means scatter.

    Scatter beyond what the groups' sizes explain means that groups really
    differ, and the pull is weak.
    """
    spread = parent * (1 - parent)
    row = groups.where("n > 1").agg(
        F.sum(F.col("n") * F.pow(F.col("good") / F.col("n") - parent, 2)).alias("seen"),
        F.sum(spread).alias("chance"), F.sum((F.col("n") - 1) * spread).alias("per"),
    ).first()
    if not row["per"]:
        return 100.0
    real = max((row["seen"] - row["chance"]) / row["per"], 1e-4)
    return float(min(max(1 / real - 1, 1.0), 1e4))


def classify(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    host: str = "source",
    section: str = "lang",
    label: str = "quality",
    sample_rows: int = 20_000,
    threshold: float = 0.5,
) -> DataFrame:
    """``(key, evidence, host_quality, section_quality, score, kept)`` for every row of ``docs``.

    The text classifier is fitted on at most ``sample_rows`` labelled documents;
    all documents enter the estimates of hosts and sections. ``evidence`` is the
    probability from the text alone. A text without a word scores 0 and is
    rejected. Missing hosts form one host. Without labels of both kinds every
    other text is kept. Repeated rows count each.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sample = labelled_sample(docs, labels, label, key, text, sample_rows)
    rows = text_features(sample, key, text, None, ["label"]).where("x is not null").toPandas()
    y = rows["e0"].to_numpy(float)
    if len(y) and 0 < y.mean() < 1:
        x = np.array([np.frombuffer(r) for r in rows["x"]])
        mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-9
        w = fit_logistic((x - mean) / scale, y)
        weights = np.append(w[:-1] / scale, w[-1] - (w[:-1] * mean / scale).sum())
    else:
        weights = np.append(np.zeros(11), 3.0)
    p = 1 / (1 + F.exp(-F.col("x")))
    scored = text_features(docs, key, text, weights, [host, section]).select("*", F.when(F.col("x").isNotNull(), p).alias("p")).checkpoint()

    total = scored.agg(F.avg("p")).first()[0] or 0.5
    sections = scored.groupBy("e0", "e1").agg(F.count("p").alias("n"), F.coalesce(F.sum("p"), F.lit(0.0)).alias("good"))
    hosts = sections.groupBy("e0").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    to_all = pull(hosts, F.lit(total))
    hosts = hosts.select(F.col("e0").alias("h"), ((F.col("good") + to_all * total) / (F.col("n") + to_all)).alias("host_quality"))
    sections = sections.join(hosts, F.col("e0").eqNullSafe(F.col("h"))).drop("h")
    to_host = pull(sections, F.col("host_quality"))
    sites = sections.select(F.col("e0").alias("h"), F.col("e1").alias("s"), "n", "good", "host_quality")
    others = (F.col("good") - F.coalesce("p", F.lit(0.0)) + to_host * F.col("host_quality")) / (F.greatest(F.col("n") - 1, F.lit(0)) + to_host)
    odds = F.col("x") + logit(F.col("section_quality")) - logit(F.lit(total))
    return (
        scored.join(sites, F.col("e0").eqNullSafe(F.col("h")) & F.col("e1").eqNullSafe(F.col("s")))
        .withColumn("section_quality", others)
        .withColumn("score", F.coalesce(1 / (1 + F.exp(-odds)), F.lit(0.0)))
        .select(F.col("k").alias(key), F.coalesce("p", F.lit(0.0)).alias("evidence"), "host_quality", "section_quality", "score",
                (F.col("score") >= threshold).alias("kept"))
    )
