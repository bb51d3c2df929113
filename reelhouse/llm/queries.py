"""One job per text operator over ``documents``, ``labels``, ``embeddings`` and ``pages``: ``job(spark, source_dir)``.

Tokenizer files are read from the folder that the environment variable
``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm import (
    bpe, exact_search, merkle, mixing, near_duplicates, repeated_passages, site_quality, spelling_variants, suffix_model,
    token_counts, toxicity,
)
from reelhouse.llm.learning import fold
from reelhouse.llm.url_filter import SiteRule, judge_urls

# Sites whose pages are accepted or rejected whatever their address says.
SITE_RULES = (
    SiteRule(True, "org"), SiteRule(False, "example.org", "/es/"), SiteRule(False, "example.org", "/en/1"),
    SiteRule(True, "com", "/fr/"), SiteRule(False, "com", "/de/"),
)


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def tokenizer_file(name: str) -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def classify_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every document from its text, its host and its host's section, and whether it is kept."""
    return site_quality.classify(table(spark, source_dir, "documents"), table(spark, source_dir, "labels"))


def count_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes and tokens of every text, and which texts exceed a context of 4,096 tokens."""
    return token_counts.count_tokens(table(spark, source_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def encode_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number and digest of every text's token ids, and the digest of the text decoded from them."""
    encoded = bpe.encode_documents(table(spark, source_dir, "documents"), tokenizer_file("word_bpe_49k.json").decode())
    return encoded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def score_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Probability that a text is toxic, and its toxic passages, by a model that never saw the held-out third's labels."""
    docs = table(spark, source_dir, "documents")
    held_out = fold("doc_id", 3) == 1
    model = toxicity.fit(docs, table(spark, source_dir, "labels").where(~held_out))
    return toxicity.score_documents(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "spans"
    )


def find_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that are copies or near copies, and the one to keep of each."""
    return near_duplicates.near_duplicates(table(spark, source_dir, "documents"))


def score_language_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log probability of every text by a suffix tree and by word frequencies, learnt without the held-out seventh."""
    docs = table(spark, source_dir, "documents")
    held_out = fold("doc_id", 7) == 2
    scored = suffix_model.score_texts(docs, docs.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def search_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five nearest other vectors for every fiftieth id."""
    return exact_search.nearest(table(spark, source_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def remove_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every text stands elsewhere too in strings of 400 bytes, and the digest of what is left."""
    left = repeated_passages.without_repeats(table(spark, source_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def mix_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often each document enters a mix of 1.5 times all words, its sources weighing 3, 1 and 2 in turns."""
    mixed = mixing.mix(table(spark, source_dir, "documents"), mixing.by_turns(3, 1, 2))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "repeats")


def filter_urls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Host and path of every page, the site rule it comes under, and whether to take it."""
    return judge_urls(table(spark, source_dir, "pages"), SITE_RULES)


def group_spelling_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Frequent words of all texts, some misspelt on purpose, each with the far more frequent word one letter away."""
    return spelling_variants.group_variants(spelling_variants.count_misspelt_words(table(spark, source_dir, "documents")))


def verify_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's place in a hash tree, and whether it still leads to the root after every seventh was tampered with."""
    tampered = F.when(fold("doc_id", 7) == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    checked = merkle.verify_rows(
        table(spark, source_dir, "documents"), ["doc_id", "source", "lang", "n_chars", "text"], "lang", ["doc_id"], {"n_chars": tampered}
    )
    return checked.select("doc_id", "leaf", "subroot", "root", F.sha2("proof", 256).alias("proof_sha256"), "folded_root", "verified")
