"""Cleans a corpus of documents for language-model training.

Five stages, each a function of (spark, docs, sf_dir): reject low-quality
documents, keep one of each group of near duplicates, drop documents that hold
benchmark passages, replace personal data, and encode the rest. Every stage's
result is written to the shared work folder before the next one reads it.

The documents need the columns ``doc_id``, ``text`` and ``lang``. All other
columns pass through unchanged, also those named like a stage's own, except
``n_chars``, which follows the text. Repeated rows are treated alike, and an
empty table stays empty.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendmap.llm import decontamination, personal_data, quality, sentence_pieces, set_similarity
from spendmap.llm.storage import stored
from spendmap.sources.tables import load_table


READ_COLUMNS = ("doc_id", "text", "lang")


def with_own_columns(docs: DataFrame, step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply a step and return the columns of ``docs``, none of them replaced by one that the step adds."""
    own = {name: f"_own_{i}" for i, name in enumerate(docs.columns) if name not in READ_COLUMNS}
    done = step(docs.withColumnsRenamed(own))
    return done.select(*[F.col(own.get(name, name)).alias(name) for name in docs.columns])


def reject_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the plain rules and whose words and spelling are usual for their language.

    Null, empty and very short texts fail the plain rules. A null language has
    its own band.
    """
    return with_own_columns(docs, lambda d: quality.quality_rules(d).where("kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group linked by a shingle similarity of 0.8 or more.

    The smallest ``doc_id`` stays. Texts without words have no duplicates.
    """
    return set_similarity.without_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item, or all words of a shorter one.

    Null and empty texts hold none and stay.
    """
    benchmark = load_table(spark, sf_dir, "benchmark")
    return with_own_columns(
        docs, lambda d: decontamination.benchmark_overlap(d, benchmark).where("not contaminated")
    )


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put surrogates in the place of personal data and secrets, made with the key in ``SURROGATE_KEY``.

    Null texts stay null.
    """
    key = personal_data.surrogate_key()
    replaced = with_own_columns(docs, lambda d: personal_data.replace_personal_data(d, key))
    if "n_chars" in docs.columns:
        replaced = replaced.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return replaced


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the SentencePiece token ids that training reads; a null text has none.

    Here the columns of the encoding replace others of the same names.
    """
    return sentence_pieces.encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality rules", reject_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("personal data", replace_personal_data),
    ("sentence pieces", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
