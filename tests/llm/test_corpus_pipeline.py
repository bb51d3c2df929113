"""Stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(r: random.Random, n: int) -> str:
    return " ".join("".join(r.choice("abcdefghijklm") for _ in range(6)) for _ in range(n))


def test_a_character_cut_in_two_goes_and_the_rest_of_its_text_stays(spark):
    r = random.Random(3)
    passage = words(r, 90)
    # Both characters begin with the same byte, so the shared string ends inside them.
    texts = [f"start {words(r, 20)}\n{passage}é {words(r, 20)}", f"begin {words(r, 20)}|{passage}è {words(r, 20)}", None, ""]
    docs = spark.createDataFrame([(i, t, "en", "a", len(t or "")) for i, t in enumerate(texts)], SCHEMA)
    left = {row["doc_id"]: row for row in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    for i in (0, 1):
        head, tail = texts[i].split(passage)
        assert left[i]["text"] == head + tail[1:]
        assert left[i]["n_chars"] == len(left[i]["text"])
    assert left[2]["text"] == left[3]["text"] == ""


def test_near_copies_leave_one_document_and_all_columns(spark):
    r = random.Random(4)
    base = words(r, 120)
    texts = [words(r, 60), base, base, f"{base} more", None, None]
    docs = spark.createDataFrame([(i, t, "en", None, 1) for i, t in enumerate(texts)], SCHEMA)
    left = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert left.columns == docs.columns
    assert sorted(row["doc_id"] for row in left.collect()) == [0, 1, 4, 5]


@pytest.fixture
def odd_documents(spark):
    """Made-up documents: plain ones, near copies, a shared passage, and rows without an id or any text."""
    r = random.Random(8)
    base, passage = words(r, 150), words(r, 90)
    texts = [words(r, 80) for _ in range(12)] + [base, f"{base} more", f"{words(r, 60)}\n{passage}", f"{passage} {words(r, 60)}", None, "", words(r, 70)]
    ids = [*range(len(texts) - 1), None]
    rows = [(i, t, "en" if n % 2 else None, f"s{n % 3}", len(t or "")) for n, (i, t) in enumerate(zip(ids, texts))]
    return spark.createDataFrame(rows, SCHEMA)


def test_every_stage_keeps_columns_and_documents_without_an_id(spark, odd_documents, tmp_path):
    spark.createDataFrame([(i, 1, 0) for i in range(12)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    lost = odd_documents.where("doc_id is null").first()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, odd_documents, str(tmp_path))
        assert left.columns == odd_documents.columns, name
        assert left.where("doc_id is null").collect() == [lost], name


def test_the_pipeline_encodes_what_its_stages_keep(spark, odd_documents, tmp_path):
    spark.createDataFrame([(i, 1, 0) for i in range(12)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    odd_documents.write.parquet(f"{tmp_path}/documents.parquet")
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ids = {r["doc_id"] for r in rows}
    assert 12 in ids and 13 not in ids and None in ids
    assert all(len(r["ids"]) == 4 * r["n_tokens"] for r in rows)
