"""A training corpus from raw documents: filter, drop near copies, cut repeated passages, mix, encode.

Every stage takes and returns documents (``doc_id``, ``text``, ``lang``,
``source``, ``n_chars``); the last one returns token ids. Stages pass their
rows on through Parquet files in the session's shared folder, which are removed
once the next stage has read them.

Documents are told apart by ``doc_id``. One without an id is never removed and
keeps its text, and enters the mix once. Rows that share an id go or stay
together.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm import bpe, mixing, near_duplicates, repeated_passages, site_quality
from reelhouse.llm.queries import table, tokenizer_file
from reelhouse.sources.warehouse import remove_folder, scratch_root


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier keeps."""
    judged = site_quality.classify(docs, table(spark, sf_dir, "labels"))
    return docs.join(judged.where("not kept").select("doc_id"), "doc_id", "left_anti")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    found = near_duplicates.near_duplicates(docs)
    return docs.join(found.where("not kept").select("doc_id"), "doc_id", "left_anti")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that stand elsewhere too; a character cut in two goes as a whole."""
    left = repeated_passages.without_repeats(docs.where("doc_id is not null"))
    left = left.where("n_removed > 0").select("doc_id", F.col("kept_text").alias("_left")).dropDuplicates(["doc_id"])
    text = F.coalesce("_left", "text", F.lit(""))
    return docs.join(left, "doc_id", "left").withColumns({"text": text, "n_chars": F.length(text).cast("long")}).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them, its sources weighing 3, 1 and 2 in turns."""
    taken = mixing.mix(docs, mixing.by_turns(3, 1, 2)).select("doc_id", F.col("repeats").alias("_times")).dropDuplicates(["doc_id"])
    times = F.coalesce("_times", F.lit(1))
    return docs.join(taken, "doc_id", "left").where(times > 0).withColumn("_times", F.explode(F.sequence(F.lit(1), times))).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``(doc_id, n_tokens, ids)``: every text as packed token ids."""
    return bpe.encode_documents(docs, tokenizer_file("word_bpe_49k.json").decode()).select("doc_id", "n_tokens", "ids")


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    folder = f"{scratch_root(spark)}/corpus-{uuid.uuid4().hex}"
    for i, (_, stage) in enumerate(STAGES[:-1]):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
        if i:
            remove_folder(spark, f"{folder}/{i - 1}")
    return STAGES[-1][1](spark, docs, sf_dir)
