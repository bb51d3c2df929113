"""Encode and decode whole texts with a word-wise BPE vocabulary, sharing work between words with equal beginnings.

The distinct words of a slice of texts, in sorted order, are a depth-first
walk through the trie of their letters. Each node keeps one state: the last
token of the encoding of the letters up to it. A word's tokens follow from the
states on its path, last one first, so a beginning that many words share is
encoded once.

The state of a node is the vocabulary token ending there that stands next to
the state where it starts as the merge procedure itself would leave the two.
Whether two tokens may stand side by side is settled once for each pair.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.text import map_texts


NEVER = 1 << 60
# Texts encoded together: the more, the fewer walks through the trie.
TOGETHER = 2048


def pack(token_id: int) -> bytes:
    """A token id as a little-endian unsigned 32-bit integer."""
    return token_id.to_bytes(4, "little")


class TrieEncoder:
    """Words (as byte-level letters) to token ids, for merges that each make a token of their own."""

    def __init__(self, vocab: dict[str, int], merges: list[list[str]], suffix: str):
        self.suffix = suffix
        # The mark of a word's end counts as one letter, "\0", that never stands alone.
        self.ranks = {(self.marked(a), self.marked(b)): i for i, (a, b) in enumerate(merges)}
        made = {a + b: i for (a, b), i in self.ranks.items()}
        if len(made) != len(merges) or any(max(made.get(a, -1), made.get(b, -1)) > i for (a, b), i in self.ranks.items()):
            raise ValueError("merges must make each token once, from tokens made before")
        # The pieces that stood at a token's left and right edge while it grew, each with the
        # rank of the merge that took it up.
        self.left_edge: dict[str, list] = {self.marked(t): [(self.marked(t), NEVER)] for t in vocab}
        self.right_edge: dict[str, list] = {t: [(t, NEVER)] for t in self.left_edge}
        self.ids = {self.marked(t): i for t, i in vocab.items()}
        for (a, b), i in self.ranks.items():
            token = a + b
            self.left_edge[token] += [(a, i), *self.left_edge[a][1:]]
            self.right_edge[token] += [(b, i), *self.right_edge[b][1:]]
            # A token whose letters merge in another way never comes out of the merge procedure.
            if a not in self.ids or b not in self.ids or not self._neighbours(a, b, i):
                self.ids.pop(token, None)
        self.packed_ids = {t: pack(i) for t, i in self.ids.items()}
        # Lengths of the tokens that can end a word's beginning, longest first, by its last letters.
        lengths: dict[str, set] = {}
        for t in self.ids:
            lengths.setdefault(t[-4:], set()).add(len(t))
        for tail in sorted(lengths, key=len):
            for shorter in (tail[i:] for i in range(1, len(tail)) if tail[i:] in self.ids):
                lengths[tail].add(len(shorter))
        self.lengths = {k: sorted(v, reverse=True) for k, v in lengths.items()}
        self.neighbours = lru_cache(300_000)(self._neighbours)

    def marked(self, token: str) -> str:
        return token[: -len(self.suffix)] + "\0" if token.endswith(self.suffix) and token != self.suffix else token

    def _neighbours(self, left: str, right: str, until: int = NEVER) -> bool:
        """True if no merge across the border comes before those that make ``left`` and ``right``.

        Of two equal pairs the left one merges first.
        """
        if not left:
            return True
        for x, x_gone in self.right_edge[left]:
            for y, y_gone in self.left_edge[right]:
                rank = self.ranks.get((x, y), NEVER)
                if rank < until and rank < x_gone and rank <= y_gone and rank != NEVER:
                    return False
        return True

    def lengths_after(self, tail: str) -> list[int]:
        """Lengths of the tokens that can end in ``tail``, remembered up to a bound."""
        shorter = tail
        while shorter not in self.lengths and len(shorter) > 1:
            shorter = shorter[1:]
        found = self.lengths.get(shorter, [])
        if len(self.lengths) < 500_000:
            self.lengths[tail] = found
        return found

    def encode_sorted(self, words: list[str]) -> list[bytes]:
        """Packed token ids of each word; ``words`` ascend, which walks their trie depth first."""
        out, path, states = [], "", [""]
        ids, lengths, neighbours = self.packed_ids, self.lengths, self.neighbours
        for word in words:
            word += "\0"
            shared = 0
            for a, b in zip(path, word):
                if a != b:
                    break
                shared += 1
            del states[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                state = None
                tail = word[end - 4 if end > 4 else 0 : end]
                possible = lengths.get(tail)
                if possible is None:
                    possible = self.lengths_after(tail)
                for n in possible:
                    if n <= end:
                        token = word[end - n : end]
                        if token in ids and neighbours(states[end - n], token):
                            state = token
                            break
                # A letter always stands for itself, if nothing longer does.
                states.append(state or word[end - 1])
            path = word
            tokens, end = [], len(word)
            while end:
                tokens.append(ids[states[end]])
                end -= len(states[end])
            out.append(b"".join(tokens[::-1]))
        return out


class TextEncoder:
    """Whole texts to packed token ids and back, as the tokenizers library does with the same file."""

    LIMIT = 300_000
    # Printable ASCII needs no normalising besides lower case and splits as the file's pattern says.
    ASCII_PIECES = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9]+")

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        spec = json.loads(definition)
        self.library = Tokenizer.from_str(definition)
        suffix = spec["model"]["end_of_word_suffix"]
        if spec["model"]["type"] != "BPE" or not suffix or spec.get("decoder") or spec.get("post_processor"):
            raise ValueError("only BPE vocabularies with marked word ends and without a decoder are handled")
        self.encoder = TrieEncoder(spec["model"]["vocab"], spec["model"]["merges"], suffix)
        self.special = {t["content"]: pack(t["id"]) for t in spec["added_tokens"]}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        probe = "It's 10 o'CLOCK!!"
        if self.ASCII_PIECES.findall("it's10o'clock!!") != self.library_pieces(probe):
            raise ValueError("the file splits texts by another pattern")
        size = 1 + max([self.library.get_vocab_size() - 1, *[t["id"] for t in spec["added_tokens"]]])
        self.tokens = [self.library.id_to_token(i) for i in range(size)]
        self.packed: dict[bytes, bytes] = {}

    def library_pieces(self, text: str) -> list[str]:
        return [p for p, _ in self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(text))]

    def pieces(self, word: bytes) -> list:
        """Byte-level pieces of one blank-separated word, and packed ids of special tokens in it."""
        text = word.decode()
        if text.isascii() and text.isprintable() and "<|" not in text:
            return self.ASCII_PIECES.findall(text.lower())
        out = []
        for part in self.special_pattern.split(text):
            out += [self.special[part]] if part in self.special else self.library_pieces(part) if part else []
        return out

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers.

        Pieces never reach across white space, so texts are encoded word by word.
        """
        split = [t.split() for t in texts]
        if len(self.packed) > self.LIMIT:
            self.packed = {}
        packed = self.packed
        new = list(set().union(*split).difference(packed))
        pieces = [self.pieces(w) for w in new]
        distinct = sorted({p for ps in pieces for p in ps if isinstance(p, str)})
        ids = dict(zip(distinct, self.encoder.encode_sorted(distinct)))
        for word, ps in zip(new, pieces):
            packed[word] = ids[ps[0]] if len(ps) == 1 and ps[0] in ids else b"".join([ids.get(p, p) for p in ps])
        out = [b"".join(map(packed.__getitem__, words)) for words in split]
        for word in new:
            if len(word) > 64:
                del packed[word]
        return out

    def decode(self, packed: bytes) -> str:
        """The text that packed ids stand for: their tokens with a space between, word ends marked."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(packed, "<u4").tolist()))


def encode_documents(docs: DataFrame, definition: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, n_tokens, ids, decoded)`` for every row of ``docs``.

    ``definition`` is the content of a tokenizer file. ``ids`` holds the whole
    text's token ids as little-endian unsigned 32-bit integers, ready to be
    written as a training shard; ``decoded`` is the text read back from them.
    A missing or empty text has no ids. Repeated rows are encoded each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    state = {}

    def run(keys: list, texts: list[bytes]) -> dict:
        if not state:
            state["encoder"] = TextEncoder(shared.value)
        encoder = state["encoder"]
        packed = encoder.encode(texts)
        return {"k": keys, "ids": packed, "decoded": [encoder.decode(p) for p in packed]}

    kind = dict(docs.dtypes)[key].replace("bigint", "long")
    return map_texts(docs, run, f"k {kind}, ids binary, decoded string", key, text, slice_rows=TOGETHER).select(
        F.col("k").alias(key), (F.length("ids") / 4).cast("long").alias("n_tokens"), "ids", "decoded"
    )
