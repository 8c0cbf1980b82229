import math
import os
import random
import re
from collections import Counter

import pytest

from spendmap.llm import lexical_search
from spendmap.llm.lexical_search import ranked_documents
from spendmap.sources.tables import load_table

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = str.maketrans({chr(c): chr(c + 32) for c in range(ord("A"), ord("Z") + 1)})


def words(text):
    return [w.translate(UPPER) for w in WORD.findall(text or "")]


def brute_force(docs, items, count=10):
    """Every item scored against every document."""
    counted = [(key, Counter(words(text))) for key, text in docs]
    counted = [(key, terms) for key, terms in counted if terms]
    n_docs = len(counted)
    total = sum(sum(terms.values()) for _, terms in counted)
    frequency = Counter(term for _, terms in counted for term in terms)
    result = []
    for item, text in items:
        query = Counter(words(text))
        scores = []
        for key, terms in counted:
            m = 25 + 75 * sum(terms.values()) * n_docs // total
            score = sum(
                repeats
                * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * frequency[term] + 1)))
                * (10**9 * terms[term] // (1000 * terms[term] + 8 * m))
                for term, repeats in query.items()
                if term in terms
            )
            if score > 0 and key is not None:
                scores.append((-score, key))
        result += [(item, rank, key, -s) for rank, (s, key) in enumerate(sorted(scores)[:count], start=1)]
    return sorted(result, key=str)


def compare(spark, docs, items):
    docs_table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int").repartition(3)
    got = ranked_documents(docs_table, spark.createDataFrame(items, "item_id int, text string"))
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    expected = brute_force(docs, items)
    assert sorted(map(tuple, got.collect()), key=str) == expected
    return expected


@pytest.mark.parametrize("pass_bytes", [lexical_search.PASS_BYTES, 400])
def test_ranking_equals_brute_force(spark, monkeypatch, pass_bytes):
    monkeypatch.setattr(lexical_search, "PASS_BYTES", pass_bytes)
    rng = random.Random(8)
    vocabulary = [f"w{i}" for i in range(150)] + ["Été", "été", "漢字", "THE", "the", "The"]
    made_up = [" ".join(rng.choices(vocabulary, k=rng.randrange(1, 60))) for _ in range(900)]
    docs = [(i, text) for i, text in enumerate(made_up)]
    docs += [(5000 + i, made_up[7]) for i in range(300)]  # equal texts: ties by id
    docs += [(6000, None), (6001, ""), (6002, "..., !"), (None, made_up[3]), (6003, "w1 " * 30000), (3, made_up[3])]
    items = [(i, " ".join(rng.choices(vocabulary, k=12))) for i in range(25)]
    items += [(100, made_up[7]), (101, None), (102, ""), (103, "nowhere-found words"), (104, "w1, W1 w1"), (1, items[1][1])]
    assert len(compare(spark, docs, items)) > 250


def test_stored_texts(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = [(r.doc_id, r.text) for r in load_table(spark, folder, "documents").collect()]
    items = [(r.item_id, r.text) for r in load_table(spark, folder, "benchmark").collect()]
    compare(spark, docs, items)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert ranked_documents(docs.limit(0), items).collect() == []
    assert ranked_documents(docs, items.limit(0)).collect() == []


def test_search_skips_balls_that_cannot_win():
    import numpy as np

    rng = np.random.default_rng(1)
    queries = lexical_search.Queries.read(["t1 t2 t3 t4"])
    queries.weigh(100, {0: 1, 1: 1, 2: 1, 3: 1})
    near = [[0, 1, 2, 3]] * 32
    rows = near + [[int(rng.integers(0, 4))] for _ in range(2016)]
    sizes = np.array([len(r) for r in rows])
    documents = lexical_search.Documents(np.arange(len(rows)), sizes, np.concatenate(rows), np.full(sizes.sum(), 100_000))
    opened = []
    plain = lexical_search.Documents.products
    tree = lexical_search.Ball.build(documents, queries)
    point = np.zeros(4, dtype=np.int64)
    point[queries.terms] = queries.weights
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(lexical_search.Documents, "products", lambda self, p: opened.append(1) or plain(self, p))
        best = lexical_search.best_first(tree, 0, point, [], 10)
    assert [-i for _, i in best] == list(range(10))
    assert len(opened) < 5
