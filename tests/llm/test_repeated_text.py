"""Removal of repeated strings against a table of all strings of the same length."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from spendmap.llm import repeated_text

LENGTH = repeated_text.LENGTH


def expected(docs):
    texts = [(t or "").encode() for _, t in docs]
    often = Counter(
        hashlib.blake2b(data[i : i + LENGTH], digest_size=16).digest() for data in texts for i in range(len(data) - LENGTH + 1)
    )
    rows = []
    for (key, _), data in zip(docs, texts, strict=True):
        gone = np.zeros(len(data) + 1, dtype=np.int64)
        for i in range(len(data) - LENGTH + 1):
            if often[hashlib.blake2b(data[i : i + LENGTH], digest_size=16).digest()] > 1:
                gone[i] += 1
                gone[i + LENGTH] -= 1
        gone = np.cumsum(gone[:-1]) > 0
        spans = int(np.sum(np.diff(gone.astype(int), prepend=0) == 1))
        rest = bytes(np.frombuffer(data, np.uint8)[~gone])
        rows.append((key, len(data), int(gone.sum()), spans, hashlib.sha256(rest).hexdigest()))
    return Counter(rows)


def check(spark, docs):
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    rows = Counter(map(tuple, repeated_text.remove_repeats(table, keep=["doc_id"]).collect()))
    assert rows == expected(docs)
    return rows


def test_stored_documents(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")).select("doc_id", "text")
    assert any(r[2] for r in check(spark, [tuple(r) for r in docs.collect()]))


@pytest.mark.parametrize("limit", [repeated_text.GROUP_SUFFIXES, 3])
def test_passages_around_the_length(spark, limit, monkeypatch):
    """Passages of 395 to 900 bytes in many surroundings, cut and overlapping, and periodic text."""
    monkeypatch.setattr(repeated_text, "GROUP_SUFFIXES", limit)
    rng = random.Random(limit)

    def noise(size):
        return "".join(rng.choice("abcdefgh éü\n") for _ in range(size))

    passages = [noise(size) for size in (395, 399, 400, 401, 420, 600, 900)]
    docs = []
    for _ in range(120):
        parts = [noise(rng.randrange(300))]
        for _ in range(rng.randrange(4)):
            passage = rng.choice(passages)
            start = rng.choice([0, 0, rng.randrange(200)])
            parts += [passage[start : rng.choice([len(passage), len(passage), 450])], noise(rng.choice([0, 3, 200]))]
        docs.append((len(docs), "".join(parts)))
    docs += [(200, "ab" * 500), (201, "x" * 399), (202, "x" * 400), (203, "y" * 401), (204, None), (205, ""), (206, "ba" * 210)]
    check(spark, docs)


def test_odd_rows_and_remaining_text(spark, odd_docs):
    rows = repeated_text.remove_repeats(odd_docs, output="rest").collect()
    source = [(r.doc_id, r.text) for r in odd_docs.collect()]
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in rows) == expected(source)
    assert all(hashlib.sha256(r.rest.encode()).hexdigest() == r.kept_sha256 for r in rows)
    assert not repeated_text.remove_repeats(odd_docs.limit(0)).count()
