"""The similarity join against comparing all pairs."""

import os
import random
import re
from itertools import combinations

import numpy as np
import pytest

from spendmap.llm import components, set_similarity


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected_groups(docs):
    sets = {k: shingles(t) for k, t in docs}
    group = {k: k for k in sets}

    def root(k):
        while group[k] != k:
            k = group[k]
        return k

    holders = {}
    for k, s in sets.items():
        for x in s:
            holders.setdefault(x, []).append(k)
    for a, b in {p for found in holders.values() for p in combinations(sorted(set(found)), 2)}:
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((root(a), root(b)))
            group[high] = low
    return {(k, len(s), root(k)) for k, s in sets.items()}


def check(spark, docs):
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(4)
    rows = {tuple(r) for r in set_similarity.near_duplicate_groups(table).collect()}
    assert rows == expected_groups(docs)


def test_groups_of_stored_documents(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")).select("doc_id", "text")
    check(spark, [tuple(r) for r in docs.collect()])


def edited(rng, words, changes):
    words = list(words)
    for _ in range(changes):
        place = rng.randrange(len(words))
        action = rng.random()
        if action < 0.4:
            words[place] = f"new{rng.randrange(10**6)}"
        elif action < 0.7 and len(words) > 1:
            del words[place]
        else:
            words.insert(place, f"new{rng.randrange(10**6)}")
    return words


@pytest.mark.parametrize("seed", [1, 2])
def test_groups_of_edited_copies_of_all_sizes(spark, seed, monkeypatch):
    """Copies around the threshold, in chains, short and long, sharing a passage."""
    if seed == 2:
        monkeypatch.setattr(set_similarity, "PART_SHINGLES", 2000)
    rng = random.Random(seed)
    passage = [f"common{i}" for i in range(60)]
    docs = []
    for family in range(150):
        size = int(2 ** rng.uniform(0, 9))
        words = [f"f{family}w{rng.randrange(size * 3)}" for _ in range(size)] + (passage if family % 3 == 0 else [])
        for _ in range(rng.choice([1, 2, 3, 12])):
            docs.append((len(docs), " ".join(words).upper() if rng.random() < 0.2 else "\t".join(words)))
            words = edited(rng, words, rng.randrange(1 + len(words) // 30 + 1))
    docs += [(len(docs) + i, t) for i, t in enumerate([None, "", " \n ", "a", "a", "A b", "a b c d e", "a b c d e f"])]
    check(spark, docs)


def test_odd_rows_and_kept_documents(spark, odd_docs):
    rows = {tuple(r) for r in set_similarity.near_duplicate_groups(odd_docs).collect()}
    assert rows == expected_groups({(r.doc_id, r.text) for r in odd_docs.collect()})
    kept = set_similarity.without_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert {r.doc_id for r in kept.collect()} == {group for _, _, group in rows}
    assert not set_similarity.near_duplicate_groups(odd_docs.limit(0)).count()


def test_every_similar_pair_shares_enough_signatures():
    """Random pairs at the threshold, many with few filled segments."""
    rng = np.random.default_rng(3)
    for _ in range(3000):
        size = int(rng.integers(1, 60))
        common = rng.integers(0, 2**63, size, dtype=np.uint64)
        most = (size * 100 // 80) - size
        extra = rng.integers(0, 2**63, most, dtype=np.uint64)
        cut = int(rng.integers(0, most + 1))
        pair = [np.unique(np.append(common, extra[:cut])), np.unique(np.append(common, extra[cut:]))]
        bounds = np.array([0, len(pair[0]), len(pair[0]) + len(pair[1])])
        values, holder, slots = set_similarity.signatures(np.concatenate(pair), bounds)
        shared = set(values[holder == 0]) & set(values[holder == 1])
        assert shared
        enough = [
            any(len({v for v, h, s in zip(values, holder, slots) if h == k and s % 2 == b and v in shared}) >= s0 // 2
                for b in (0, 1) for s0 in set(slots[(holder == k) & (slots % 2 == b)]))
            for k in (0, 1)
        ]
        assert all(enough)


def test_components_of_chains_stars_and_loops(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(5, i) for i in range(1000, 1300)]
    edges = [*chain, *star, (7, 7), (9, 8), (8, 9), (300, 200), (200, 250), (250, 300)]
    found = components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    expected = {(i, 100) for i in range(101, 161)} | {(i, 5) for i in range(1000, 1300)} | {(9, 8), (250, 200), (300, 200)}
    assert {tuple(r) for r in found} == expected


def test_quoted_passages_do_not_tie_families_together(spark):
    """A ring of sets that share two signatures with each neighbour, but need three to have a partner."""
    ring = [(s % 200, i, 6) for i in range(100) for s in range(2 * i, 2 * i + 4)]
    pair = [(s, i, 6) for i in (500, 501) for s in (900, 901, 902)]
    shared = spark.createDataFrame(ring + pair, "signature long, set long, slot long")
    found = {tuple(r) for r in set_similarity._families(shared).collect()}
    assert (501, 500) in found
    assert len(found) < 10


def test_signatures_travel_in_sixteen_bytes():
    rng = np.random.default_rng(8)
    values = rng.integers(0, 2**48, 5000, dtype=np.uint64)
    rows = np.column_stack([values, rng.integers(0, 2**63, 5000, dtype=np.uint64), np.arange(5000, dtype=np.uint64)])
    sent = set_similarity._by_part([rows], 16)
    assert sum(len(column) for row in sent for column in row[2:]) <= 16 * len(rows)
    back = np.concatenate([set_similarity._unpacked(row[2]) for row in sent])
    assert np.array_equal(back, np.sort(values))
