"""Find toxic passages: maximum-scoring segments of token log-odds, judged by extreme-value statistics.

Each word, and each beginning of four to six bytes that words share, has the
log of its odds in toxic against clean documents, drawn towards even odds by a
Dirichlet prior in proportion to its overall use; a word scores by its most
telling part. A linear scan finds every maximal segment of positive total. How rare such
a total is in clean text of the same length follows an extreme-value law; a
document's significant segments add up to its evidence, and a logistic curve
turns evidence into the probability of the label.
"""

from __future__ import annotations

import re
import unicodedata
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.learning import fit_logistic, labelled_sample, sigmoid
from reelhouse.llm.text import LOWER, map_texts
from reelhouse.sources.warehouse import ensure_checkpoint_dir

# Letters in lower case, bytes beyond ASCII as they are, everything else a blank.
LETTERS = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in LOWER)
# Punctuation and blanks beyond ASCII.
MARKS = re.compile("[" + "".join(c for c in map(chr, range(128, 0x20000)) if unicodedata.category(c)[0] in "PZ") + "]")
# Scripts written without blanks: Thai, Lao, Burmese, Khmer, Japanese and Chinese.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
# A longer run of letters, in bytes, is cut into pieces of this many characters.
LONG_RUN, PIECE = 64, 8


@dataclass(frozen=True)
class ToxicityModel:
    """Log-odds of telling words and beginnings, the cost of every other word, and the law of segment totals in clean text."""

    odds: dict[bytes, float]
    gap: float
    decay: float
    density: float
    slope: float
    intercept: float


def segments(places: list[int], scores: list[float], gap: float) -> list[tuple[int, int, float]]:
    """All maximal scoring segments ``(first, last, total)``, in time linear in the number of scored places.

    Every place between two scored ones costs ``gap``. A candidate joins an
    earlier one when that began lower and ended lower than the candidate does.
    """
    # First place, last place, sum before, sum after, and the nearest earlier segment that began lower, -1 without one.
    found: list[tuple[int, int, float, float, int]] = []
    total, last = 0.0, -1
    for place, score in zip(places, scores):
        total -= gap * (place - last - 1)
        first, before = place, total
        total, last = total + score, place
        earlier = len(found) - 1
        while earlier >= 0:
            if found[earlier][2] >= before:
                # All segments that this one's link skips began higher still.
                earlier = found[earlier][4]
            elif found[earlier][3] >= total:
                break
            else:
                first, _, before, _, link = found[earlier]
                del found[earlier:]
                earlier = link
        found.append((first, place, before, total, earlier))
    return [(first, end, after - before) for first, end, before, after, _ in found]


def letter_runs(text: bytes) -> list[bytes]:
    """The words of a text: runs of letters. A long run, or one without blanks by its script, gives a piece from each character on."""
    unspaced = False
    if not text.isascii():
        plain = MARKS.sub(" ", text.decode())
        unspaced, text = UNSPACED.search(plain) is not None, plain.encode()
    words = text.translate(LETTERS).split()
    if not unspaced and max(map(len, words), default=0) <= LONG_RUN:
        return words
    out = []
    for word in words:
        run = word.decode()
        if len(word) > LONG_RUN or UNSPACED.search(run):
            out += [run[i : i + PIECE].encode() for i in range(len(run))]
        else:
            out.append(word)
    return out


def parts(word: bytes) -> list[bytes]:
    """What a word is judged by: itself and its beginnings, marked by a star."""
    return [word, *[word[:n] + b"*" for n in (4, 5, 6) if len(word) > n]]


class WordOdds(dict):
    """The highest log-odds among a word's parts, 0 without any; remembered up to a bound."""

    LIMIT = 400_000

    def __init__(self, odds: dict[bytes, float]):
        super().__init__()
        self.odds = odds

    def __missing__(self, word: bytes) -> float:
        score = max(self.odds.get(p, 0.0) for p in parts(word))
        if len(self) >= self.LIMIT:
            self.clear()
        self[word] = score
        return score


def passages(text: bytes, odds: WordOdds, gap: float) -> tuple[int, list[tuple[int, int, float]]]:
    """The number of words of a text, and its segments."""
    words = letter_runs(text)
    scores = list(map(odds.__getitem__, words))
    places = [i for i, s in enumerate(scores) if s] if any(scores) else []
    return len(words), segments(places, [scores[i] for i in places], gap)


def evidence(n_words: int, found: list[tuple[int, int, float]], decay: float, density: float) -> float:
    """How far the segments' totals exceed what clean text of this length brings by chance, summed."""
    chance = np.log(max(density * n_words, 1e-12))
    return float(sum(max(0.0, decay * total - chance) for _, _, total in found))


def fit(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    sample_rows: int = 20_000,
    prior: float = 50.0,
    min_z: float = 4.0,
    gap: float = 0.1,
) -> ToxicityModel:
    """Learn from at most ``sample_rows`` labelled documents and keep every telling word.

    ``prior`` is the weight of the Dirichlet prior in documents, ``min_z`` how many
    standard errors a word's log-odds must lie above 0. Without labels of both
    kinds nothing is telling and every document gets the same score.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sample = labelled_sample(docs, labels, label, key, text, sample_rows)
    # Copies would make the words of one text look telling, so one of each group speaks for it.
    # Copies are texts that are equal but for case and blanks.
    def copies(keys: list, texts: list[bytes], toxic: list) -> dict:
        import xxhash

        return {"k": keys, "copy_of": [xxhash.xxh64_intdigest(b" ".join(t.translate(LOWER).split())) - (1 << 63) for t in texts], "toxic": toxic}

    kind = dict(docs.dtypes)[key].replace("bigint", "long")
    first = (
        map_texts(sample, copies, f"k {kind}, copy_of long, toxic long", key, text, ["label"])
        .groupBy("copy_of", "toxic").agg(F.min("k").alias("_first")).select("_first")
    )
    sample = sample.join(F.broadcast(first), F.col(key) == F.col("_first")).drop("_first").checkpoint()

    def presence(keys: list, texts: list[bytes], toxic: list) -> dict:
        counts: dict[bytes, list[int]] = {}
        size = [0, 0]
        for t, y in zip(texts, toxic):
            size[y] += 1
            for part in {p for w in set(letter_runs(t)) for p in parts(w)}:
                counts.setdefault(part, [0, 0])[y] += 1
        counts[b""] = size
        return {"word": list(counts), "clean": [c[0] for c in counts.values()], "toxic": [c[1] for c in counts.values()]}

    counts = (
        map_texts(sample, presence, "word binary, clean long, toxic long", key, text, ["label"])
        .groupBy("word").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).where("clean + toxic > 2").checkpoint()
    )
    size = counts.where(F.length("word") == 0).first()
    if size is None or not size["clean"] or not size["toxic"]:
        return ToxicityModel({}, gap, 1.0, 1.0, 0.0, 0.0)
    share = (F.col("clean") + F.col("toxic")) / (size["clean"] + size["toxic"])

    def log_odds(count: str, n: int):
        return F.log((F.col(count) + prior * share + 0.01) / (n + prior * (1.02 - share) - F.col(count)))

    error = F.sqrt(1 / (F.col("toxic") + prior * share) + 1 / (F.col("clean") + prior * share))
    telling = (
        counts.where(F.length("word") > 0)
        .select("word", (log_odds("toxic", size["toxic"]) - log_odds("clean", size["clean"])).alias("odds"), error.alias("error"))
        .where(F.col("odds") > min_z * F.col("error"))
    )
    odds = {bytes(r["word"]): r["odds"] for r in telling.collect()}

    word_odds = WordOdds(odds)

    def totals(keys: list, texts: list[bytes], toxic: list) -> dict:
        found = [passages(t, word_odds, gap) for t in texts]
        return {"toxic": toxic, "n": [n for n, _ in found], "totals": [[round(1e6 * s[2]) for s in f] for _, f in found]}

    seen = map_texts(sample, totals, "toxic long, n long, totals array<long>", key, text, ["label"]).toPandas()
    seen["totals"] = seen["totals"].map(lambda x: np.asarray(x) / 1e6)
    clean = seen[seen["toxic"] == 0]
    chance = np.concatenate([*clean["totals"], np.empty(0)])
    # Totals in clean text fall off exponentially from the least one: its rate, and segments per word.
    least = min(odds.values(), default=1.0)
    decay = (len(chance) + 1) / (np.maximum(chance - least, 0).sum() + 1)
    density = (len(chance) + 1) / (clean["n"].sum() + 1) * np.exp(decay * least)
    x = np.array([evidence(n, [(0, 0, s) for s in t], decay, density) for n, t in zip(seen["n"], seen["totals"])])
    slope, intercept = fit_logistic(np.log1p(x)[:, None], seen["toxic"].to_numpy())
    return ToxicityModel(odds, gap, decay, density, float(slope), float(intercept))


def score_documents(docs: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, score, spans)``: the probability that a document is toxic, and its significant passages.

    ``spans`` lists first and last word of each passage, words being runs of
    letters counted from 0, and each character of a run that is cut into pieces
    counting as one. A missing or empty text has no passage and gets the
    score of a text without evidence. Repeated rows are scored each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    state = {}

    def run(keys: list, texts: list[bytes]) -> dict:
        m = shared.value
        odds = state.setdefault("odds", WordOdds(m.odds))
        found = [passages(t, odds, m.gap) for t in texts]
        x = np.array([evidence(n, f, m.decay, m.density) for n, f in found])
        spans = [[p for s in f if evidence(n, [s], m.decay, m.density) > 0 for p in s[:2]] for n, f in found]
        return {"k": keys, "score": sigmoid(m.slope * np.log1p(x) + m.intercept), "spans": spans}

    kind = dict(docs.dtypes)[key].replace("bigint", "long")
    return map_texts(docs, run, f"k {kind}, score double, spans array<long>", key, text).withColumnRenamed("k", key)
