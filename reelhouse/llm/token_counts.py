"""Count the tokens of whole texts for a SentencePiece BPE vocabulary, merging only what has to be merged.

A word that is itself one token costs a dictionary look-up. Which vocabulary
strings encode alone as one token is settled once, before the texts are read,
by encoding each of them. Other words go through the merge procedure and are
remembered.

Words can be counted apart because no token crosses the start of a word: in
such a vocabulary the space mark stands only at the front of a token.
``check_vocabulary`` proves this from the vocabulary and refuses others.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.text import map_texts

MARK = "▁"
SEPARATOR = "\n"
# A word with every space before it; each text begins with one added space.
SPACED_WORD = re.compile(" +[^ ]*")


def check_vocabulary(processor) -> None:
    """Raise ValueError if tokens could span two words, which would make word-wise counts wrong."""
    for i in range(processor.get_piece_size()):
        if MARK in processor.id_to_piece(i).lstrip(MARK):
            raise ValueError(f"token {i} holds a space mark after other characters")
    if "".join(processor.encode("a  B\u00c5 ", out_type=str)) != "▁a▁▁B\u00c5▁":
        raise ValueError("the model rewrites texts before it splits them")
    if processor.encode(SEPARATOR, out_type=str)[1:] != ["<0x0A>"]:
        raise ValueError("a newline is not a token of its own")


def single_tokens(processor) -> dict[str, int]:
    """The words that encode as exactly one token, each mapped to 1."""
    words = [p[1:] for p in map(processor.id_to_piece, range(processor.get_piece_size())) if p[:1] == MARK and len(p) > 1]
    return {w: 1 for w, ids in zip(words, processor.encode(words)) if len(ids) == 1 and MARK not in w}


class WordCosts:
    """Tokens per word: whole-token words from the start, others merged once and remembered up to a bound."""

    LIMIT = 400_000

    def __init__(self, processor):
        self.processor = processor
        self.separator = processor.encode(SEPARATOR)[-1]
        self.known = single_tokens(processor)
        self.costs = dict(self.known)

    def words(self, text: str) -> list[str]:
        """The words of a text, each without the one space that a word begins with."""
        text = text.replace(MARK, " ")
        if "  " in text or text[:1] == " " or text[-1:] == " ":
            return [w[1:] for w in SPACED_WORD.findall(" " + text)]
        return text.split(" ") if text else []

    def merge(self, words: list[str]) -> list[int]:
        """Tokens of each word by the merge procedure, all in one call: a separator stands between words.

        The separator is a character outside the vocabulary, so nothing merges
        with it. Words that hold it themselves are cut there, and the cuts counted.
        """
        if not words:
            return []
        ids = np.array(self.processor.encode((SEPARATOR + " ").join([*words, ""])))
        ends = np.flatnonzero(ids == self.separator)
        spans = np.diff(ends, prepend=-1)
        if len(ends) == len(words):
            return (spans - 1).tolist()
        cuts = np.cumsum([w.count(SEPARATOR) + 1 for w in words]) - 1
        return (np.diff(ends[cuts], prepend=-1) - 1).tolist()

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each whole text; 0 for an empty one."""
        split = [self.words(t) for t in texts]
        if len(self.costs) >= self.LIMIT:
            self.costs = dict(self.known)
        costs = self.costs
        new = list({w for words in split for w in words if w not in costs})
        costs.update(zip(new, self.merge(new)))
        costs[""] = 1  # a lone space mark
        counts = [sum(map(costs.__getitem__, words)) for words in split]
        for w in new:
            if len(w) > 64:
                del costs[w]
        return counts


def count_tokens(docs: DataFrame, model: bytes, limit: int = 4096, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, n_bytes, n_tokens, over_limit)`` for every row of ``docs``, in its whole text.

    ``model`` is the content of a SentencePiece model file. A missing or
    empty text has no bytes and no tokens; repeated rows are counted each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    state = {}

    def count(keys: list, texts: list[bytes]) -> dict:
        if "costs" not in state:
            from sentencepiece import SentencePieceProcessor

            processor = SentencePieceProcessor(model_proto=shared.value)
            check_vocabulary(processor)
            state["costs"] = WordCosts(processor)
        costs = state["costs"]
        return {"k": keys, "n_bytes": [len(t) for t in texts], "n_tokens": costs.count([t.decode() for t in texts])}

    kind = dict(docs.dtypes)[key].replace("bigint", "long")
    return map_texts(docs, count, f"k {kind}, n_bytes long, n_tokens long", key, text).select(
        F.col("k").alias(key), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )
