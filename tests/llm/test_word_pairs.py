"""The model over pairs of words: against plain Python, and on texts whose words are out of order."""

import math
import random
import re
import tracemalloc
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from spendmap.llm import quality, word_pairs
from spendmap.llm.textbatch import TextBlock

WORD = re.compile(r"[　-鿿]|[^\w\s]|_|[^\W_]+")


def made_up_texts(count, length, seed=3):
    """Made-up prose: every word is followed by one of four others, and all begin and end alike."""
    rng = random.Random(seed)
    words = [f"se{''.join(rng.choices('aioulnr', k=4))}es" for _ in range(400)]
    after = {w: rng.sample(words, 4) for w in words}
    texts = []
    for _ in range(count):
        text = [rng.choice(words)]
        while len(text) < length:
            text.append(rng.choice(after[text[-1]]))
        texts.append(text)
    return texts


def expected_scores(texts):
    """Each text's log probability, its own pairs taken out of the counts, in steps of 1/64."""
    split = [WORD.findall((t or "").lower()) for t in texts]
    found_in = Counter(w for words in split for w in set(words))
    split = [[w if found_in[w] > 1 else "?" for w in words] for words in split]
    own = [Counter(zip(["<start>", *words], words)) for words in split]
    counts = sum(own, Counter())
    total, after, before = Counter(), defaultdict(Counter), Counter()
    for (a, b), n in counts.items():
        total[a] += n
        after[a][min(n, 3)] += 1
        before[b] += 1
    off = word_pairs.discounts_from([sum(n == k for n in counts.values()) for k in (1, 2, 3, 4)])
    low = word_pairs.discounts_from([sum(n == k for n in before.values()) for k in (1, 2, 3, 4)])
    size = sum(n > 1 for n in found_in.values()) + 2
    taken = sum(low[min(n, 3)] for n in before.values())

    def log_chance(a, b, n):
        chance = (before[b] - low[min(before[b], 3)] + taken / size) / sum(before.values())
        fresh = sum(off[k] * after[a][k] for k in (1, 2, 3)) / total[a]
        return math.log(max(n - off[min(n, 3)], 0) / total[a] + fresh * chance)

    return [sum(round(64 * log_chance(*p, counts[p] - n)) * n for p, n in pairs.items()) / 64 for pairs in own]


@pytest.mark.parametrize("parts, share", [(1, 1 << 21), (7, 500)])
def test_scores_match_plain_python(spark, monkeypatch, parts, share):
    monkeypatch.setattr(word_pairs, "FREQUENT_SHARE", share)
    monkeypatch.setattr(word_pairs, "BLOCK_BYTES", 3000)
    texts = [" ".join(t) for t in made_up_texts(60, 80)]
    texts += [None, "", " \n", "Only here", "Well, it's (so) 漢字かな and 漢字.", "well, IT'S 漢字", texts[0], texts[0]]
    docs = spark.createDataFrame([(t,) for t in texts], "_text string").repartition(3)
    words, n_words = word_pairs.known_words(docs)
    assert n_words == sum(len(WORD.findall(t or "")) for t in texts)
    model = word_pairs.fit_pairs(docs, words, n_words, parts)
    got = dict(word_pairs.pair_scores(docs, words, model, parts).collect())
    for text, expected in zip(texts, expected_scores(texts)):
        (key,) = word_pairs.text_keys(TextBlock(pa.array([text], pa.string())))
        assert got[int(key)] == pytest.approx(expected, abs=0.05), text


def test_texts_with_shuffled_words_are_rejected(spark):
    texts = made_up_texts(660, 150)
    rng = random.Random(4)
    rows = [(i, " ".join(rng.sample(t, len(t)) if i < 60 else t), "en") for i, t in enumerate(texts)]
    judged = quality.quality_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(4))
    kept = dict(judged.groupBy(F.expr("doc_id < 60")).agg(F.avg(F.col("kept").cast("int"))).collect())
    assert kept[True] < 0.1 and kept[False] > 0.97


def test_an_empty_table_stays_empty(spark):
    assert quality.quality_rules(spark.createDataFrame([], "doc_id long, text string, lang string")).collect() == []


def test_hashing_a_block_takes_little_memory():
    texts = [" ".join(t) for t in made_up_texts(400, 300)] * 5  # made-up prose, over 4 MB of it
    block = TextBlock(pa.array(texts))
    starts, ends, _ = word_pairs.split_words(block)
    tracemalloc.start()
    keys, codes = word_pairs.text_keys(block), word_pairs._codes(block, starts, ends)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 8 * len(block.data)
    assert len(set(keys.tolist())) == 400 and len(set(codes.tolist())) == len({w for t in texts for w in t.split()})
