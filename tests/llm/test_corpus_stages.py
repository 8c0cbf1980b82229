"""Each stage of the corpus pipeline on odd rows: what stays, and that other columns are left alone."""

import os
import random
import uuid
from collections import Counter

import pytest

import corpus_pipeline
from spendmap.llm import personal_data
from test_word_pairs import made_up_texts

TWICE = "same text twice same text twice same text twice same"


def ids(rows):
    return Counter(r.doc_id for r in rows)


def unchanged(rows, docs):
    """Whether the rows have the columns of ``docs``, with the values that the odd rows were given."""
    return all(r.__fields__ == docs.columns and (r.kept, r.n_words) == ("extra", -1) for r in rows)


@pytest.fixture(scope="module")
def folder(spark, scratch):
    path = os.path.join(scratch, f"items-{uuid.uuid4().hex[:8]}")
    spark.createDataFrame([(1, TWICE), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_quality_stage_keeps_prose_and_drops_odd_rows(spark, odd_docs, data_root, folder):
    prose = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet")).selectExpr(
        "doc_id + 1000 as doc_id", "text", "lang", "'extra' as kept", "-1 as n_words"
    )
    rows = corpus_pipeline.reject_low_quality(spark, odd_docs.union(prose), folder).collect()
    assert unchanged(rows, odd_docs)
    assert len(rows) > prose.count() / 2 and min(r.doc_id for r in rows) >= 1000


def test_quality_stage_drops_texts_with_shuffled_words(spark, folder):
    rng, texts = random.Random(6), made_up_texts(660, 150, seed=5)
    rows = [(i, " ".join(rng.sample(t, len(t)) if i < 60 else t), "en") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(4)
    left = ids(corpus_pipeline.reject_low_quality(spark, docs, folder).collect())
    assert sum(i < 60 for i in left) < 6 and sum(i >= 60 for i in left) > 580


def test_duplicate_stage_keeps_the_smallest_id(spark, odd_docs, folder):
    rows = corpus_pipeline.drop_near_duplicates(spark, odd_docs, folder).collect()
    expected = ids(odd_docs.collect())
    del expected[10]  # the same text as document 9
    assert unchanged(rows, odd_docs) and ids(rows) == expected


def test_benchmark_stage_drops_documents_with_a_passage(spark, odd_docs, folder):
    rows = corpus_pipeline.drop_benchmark_passages(spark, odd_docs, folder).collect()
    expected = Counter({r.doc_id: 1 for r in odd_docs.collect() if TWICE not in (r.text or "")})
    expected[5] = 2  # the repeated row
    assert unchanged(rows, odd_docs) and ids(rows) == expected


def test_personal_data_stage_replaces_text_and_follows_its_length(spark, folder, monkeypatch):
    # Made-up addresses.
    texts = [(1, "Write to jane.roe@example.com today", 35, 7), (2, None, None, 7), (3, "Nothing private", 15, 7)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, n_chars int, n_entities int")
    monkeypatch.delenv("SURROGATE_KEY", raising=False)
    rows = {r.doc_id: r for r in corpus_pipeline.replace_personal_data(spark, docs, folder).collect()}
    assert "jane.roe" not in rows[1].text and rows[1].text.startswith("Write to ")
    assert rows[1].n_chars == len(rows[1].text) and all(r.n_entities == 7 for r in rows.values())
    assert tuple(rows[2]) == texts[1] and tuple(rows[3]) == texts[2]


def test_surrogate_keys_are_secret(spark, odd_docs, monkeypatch):
    monkeypatch.delenv("SURROGATE_KEY", raising=False)
    assert personal_data.surrogate_key() != personal_data.surrogate_key()
    monkeypatch.setenv("SURROGATE_KEY", "given")
    assert personal_data.surrogate_key() == "given"
    with pytest.raises(ValueError):
        personal_data.replace_personal_data(odd_docs, "")


def test_encoding_stage_covers_every_row(spark, odd_docs, folder):
    rows = corpus_pipeline.encode_documents(spark, odd_docs, folder).collect()
    assert ids(rows) == ids(odd_docs.collect())
    assert all(bool(r.token_ids) == bool(r.text) for r in rows)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_empty_tables_stay_empty(spark, odd_docs, folder, name, stage):
    assert stage(spark, odd_docs.limit(0), folder).count() == 0
