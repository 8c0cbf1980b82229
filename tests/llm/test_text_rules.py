"""Quality rules, benchmark search, token counts and shards against plain Python versions."""

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from spendmap.llm import decontamination, quality, sharding, token_counts

BLANK_WORD = re.compile(r"[^\x20\x09-\x0D]+")
LETTER_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def expected_statistics(text):
    text = text or ""
    words = BLANK_WORD.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    seen, repeats = set(), 0
    for line in text.split("\n"):
        if BLANK_WORD.search(line):
            repeats += line in seen
            seen.add(line)
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        repeats,
        len(repeated),
        len(words) < 50 or 100 * len(repeated) > 50 * len(words),
    )


def test_text_statistics_match_plain_python(spark, odd_docs, data_root):
    stored = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))
    for docs in (odd_docs, stored):
        rows = quality.quality_rules(docs).collect()
        assert len(rows) == docs.count()
        for r in rows:
            got = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
            assert got == expected_statistics(r.text), r.doc_id
            assert not (r.base_failed and r.kept)


def test_perplexity_rules_find_noise_and_keep_prose(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    noise = docs.where("doc_id % 50 = 0 and lang = 'en'").selectExpr(
        "doc_id + 1000000 as doc_id", "regexp_replace(base64(encode(text, 'utf-8')), '(.{7})', '$1 ') as text", "lang"
    )
    judged = quality.quality_rules(docs.select("doc_id", "text", "lang").union(noise)).where("not base_failed")
    share = {r[0]: r[1] for r in judged.groupBy("doc_id").agg({"kept": "max"}).collect()}
    made_up = [kept for k, kept in share.items() if k >= 1000000]
    assert np.mean(made_up) < 0.2
    labels = spark.read.parquet(os.path.join(data_root, "sf0.01", "labels.parquet")).where("quality = 1").collect()
    good = [share[r.doc_id] for r in labels if r.doc_id in share]
    assert np.mean(good) > 0.97


def test_bands_do_not_depend_on_how_rows_are_spread(spark):
    rows = spark.range(20000).selectExpr(
        "if(id % 3 = 0, null, 'en') as lang", "id % 7 = 0 as base_failed",
        "2 + sin(id) / 5 as _log_perplexity", "100 + id % 5000 as _n_bytes",
    )
    bands = [
        sorted(map(str, quality.perplexity_bands(rows.repartition(n, "_log_perplexity")).collect())) for n in (1, 7, 40)
    ]
    assert len(bands[0]) == 2 and bands[0] == bands[1] == bands[2]


def test_ngram_model_is_a_distribution():
    rng = np.random.default_rng(5)
    text = rng.choice(12, size=5000, p=np.arange(1, 13) / 78)
    grams = text[:-3] << 18 | text[1:-2] << 12 | text[2:-1] << 6 | text[3:]
    keys, counts = np.unique(grams, return_counts=True)
    model = quality.NgramModel.fit(keys, counts)
    for context in (keys[0] >> 6, keys[-1] >> 6, 0x3FFFF):
        every = (np.uint32(context) << np.uint32(6)) + np.arange(64, dtype=np.uint32)
        assert np.exp(model.log_probabilities(every)).sum() == pytest.approx(1, abs=1e-6)


def expected_overlap(text, items):
    words = LETTER_WORD.findall(lower(text))
    hit, found = set(), set()
    for item, content in items:
        own = LETTER_WORD.findall(lower(content))
        size = min(10, len(own))
        windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in windows:
                hit.update(range(i, i + size))
                if item is not None:
                    found.add(str(item))
    return len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)


@pytest.mark.parametrize("pass_bytes", [decontamination.PASS_BYTES, 400])
def test_benchmark_search_matches_plain_python(spark, odd_docs, monkeypatch, pass_bytes):
    monkeypatch.setattr(decontamination, "PASS_BYTES", pass_bytes)
    squares = [f"w{i * i % 977}" for i in range(30000)]
    items = [
        (1, " ".join(squares[100:125])),
        (2, "ONE, two: three! four"),
        (3, None),
        (4, "..."),
        (5, "x"),
        (6, "b c a"),
        (7, " ".join(squares[29990:])),
        (7, " ".join(squares[29990:])),
        (None, "same text"),
        (10, "text twice same text twice same text twice same text twice same"),
    ]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = decontamination.benchmark_overlap(odd_docs, benchmark).collect()
    assert len(rows) == odd_docs.count()
    for r in rows:
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) == expected_overlap(r.text, items)
    assert not decontamination.benchmark_overlap(odd_docs, benchmark.limit(0)).where("contaminated").count()


def test_benchmark_search_on_stored_tables(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    items = [tuple(r) for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    texts = dict(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect())
    rows = decontamination.document_benchmark_overlap(spark, folder).collect()
    assert any(r.contaminated for r in rows)
    for r in rows[::5] + [r for r in rows if r.contaminated]:
        assert tuple(r)[1:] == expected_overlap(texts[r.doc_id], items)


def test_token_counts_equal_the_tokenizer(spark, odd_docs, data_root):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    stored = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    blanks = spark.createDataFrame([(chr(c) + " a" + chr(c) + "b  " + chr(c),) for c in range(1, 0x3100, 3)], "text string")
    for docs in (odd_docs, stored, blanks):
        for r in token_counts.token_counts(docs, path).collect():
            tokens = len(tokenizer.encode(r.text or "", add_special_tokens=False).ids)
            assert (r.n_bytes, r.n_tokens, r.over_limit) == (len((r.text or "").encode()), tokens, tokens > 512)


def check_shards(docs, shards):
    rows = sharding.balanced_shards(docs, shards).collect()
    texts = Counter((r.doc_id, r.text) for r in docs.collect())
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in rows) == Counter(
        {(k, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())): n for (k, t), n in texts.items()}
    )
    sizes, total, largest = Counter(), sum(r.size for r in rows), max((r.size for r in rows), default=0)
    places = {}
    for r in rows:
        sizes[r.shard] += r.size
        places.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    assert all(abs(sizes[s] - total / shards) <= largest for s in range(shards) if rows)
    ordered = sorted(rows, key=lambda r: (r.shard, r.slot))
    assert [r.doc_id for r in ordered] == sorted(r.doc_id for r in rows)


def test_shards_are_balanced_contiguous_and_complete(spark, odd_docs, data_root):
    check_shards(spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")), 24)
    check_shards(odd_docs, 3)
    check_shards(odd_docs.limit(0), 3)
