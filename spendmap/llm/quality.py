"""Quality rules for documents: plain text statistics and n-gram perplexity.

The language model is a modified Kneser-Ney model over pairs of words (see
:mod:`spendmap.llm.word_pairs`). Words that it does not know are spelled out by
a second such model, of order four over 64 classes of UTF-8 bytes. That one has
at most 64^4 entries however large the corpus is, so it is safe to fit in one
place and to broadcast. It is kept as sorted arrays of packed n-grams with their
log probabilities. For each language, documents are rejected whose words are far
less likely than usual, or whose spelling is far from usual on either side: such
texts are noise or repeat themselves. Likely words are no fault, since copies of
a text make its words likely.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendmap.llm.textbatch import (
    BASE,
    BLANKS,
    NEWLINE,
    TextBlock,
    byte_table,
    mix,
    owners,
    range_hashes,
    slices,
    window_hashes,
    windows_inside,
    with_text_columns,
)
from spendmap.llm.storage import shuffles_released, stored
from spendmap.llm.word_pairs import (
    MOST_PARTS,
    PART_PAIRS,
    KnownWords,
    discounts,
    fit_pairs,
    known_words,
    pair_scores,
    text_keys,
)
from spendmap.operators.geo import broadcast_if_small
from spendmap.sources.tables import load_table

SYMBOLS = byte_table(b"#*$%&|<>")
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Half-width of a language's band in standard deviations; a mean over n bytes deviates by 1/sqrt(n).
BAND_WIDTH = 4.0
# Least half-width of a band, in nats for each byte.
LEAST_MARGIN = 0.05

ORDER = 4
CLASS_BITS = 6
BROADCAST_ROWS = 100_000
BROADCAST_TEXTS = 1_000_000
COUNTER_LIMIT = (1 << 32) - 1


def _byte_classes() -> np.ndarray:
    """64 classes: letters without case, blank, line break, digit, four kinds of marks, other bytes."""
    classes = np.zeros(256, dtype=np.uint32)
    for b in range(256):
        char = chr(b).lower()
        if b >= 128:
            classes[b] = 34 + b % 30
        elif "a" <= char <= "z":
            classes[b] = 1 + ord(char) - ord("a")
        elif b == NEWLINE:
            classes[b] = 27
        elif BLANKS[b]:
            classes[b] = 28
        elif char.isdigit():
            classes[b] = 29
        elif char in ".,;:!?":
            classes[b] = 30
        elif char in "'\"-()":
            classes[b] = 31
        elif SYMBOLS[b]:
            classes[b] = 32
        else:
            classes[b] = 33
    return classes


CLASSES = _byte_classes()


def packed_ngrams(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """All n-grams of byte classes that lie within one text, packed into integers, and their texts' bounds."""
    classes = CLASSES[block.data]
    inside = windows_inside(block.offsets, ORDER)
    grams = np.zeros(max(0, len(classes) - ORDER + 1), dtype=np.uint32)
    for k in range(ORDER):
        grams = (grams << np.uint32(CLASS_BITS)) | classes[k : k + len(grams)]
    return grams[inside], np.searchsorted(inside, block.offsets)


def ngram_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Count every n-gram of all texts: ``gram`` (packed), ``n``. Each task adds up its own first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, room = np.zeros(1 << (ORDER * CLASS_BITS), dtype=np.uint32), COUNTER_LIMIT
        for batch in batches:
            for part in slices(batch, "_text"):
                grams, _ = packed_ngrams(TextBlock(part.column(0)))
                if room < len(grams):  # before a counter can overflow
                    yield _gram_batch(totals)
                    totals[:], room = 0, COUNTER_LIMIT
                found, n = np.unique(grams, return_counts=True)
                totals[found] += n.astype(np.uint32)
                room -= len(grams)
        yield _gram_batch(totals)

    source = docs.select(F.col(text).cast("string").alias("_text"))
    return source.mapInArrow(count, "gram int, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def _gram_batch(totals: np.ndarray) -> pa.RecordBatch:
    grams = np.flatnonzero(totals)
    arrays = [pa.array(grams, pa.int32()), pa.array(totals[grams].astype(np.int64), pa.int64())]
    return pa.RecordBatch.from_arrays(arrays, names=["gram", "n"])


@dataclass
class NgramModel:
    """Sorted packed n-grams with natural log probabilities, and back-off weights of their contexts.

    ``levels[k]`` holds the n-grams of order ``k + 1``: keys, log
    probabilities, and the keys and log weights of contexts of ``k`` classes.
    """

    levels: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]

    @classmethod
    def fit(cls, grams: np.ndarray, counts: np.ndarray) -> NgramModel:
        """Modified Kneser-Ney estimates from the counts of the highest order.

        Lower orders count in how many different contexts an n-gram occurs.
        Each order has its own three discounts, for counts of 1, 2 and more.
        """
        tables = []
        order = np.argsort(grams)
        keys, values = grams[order].astype(np.uint32), counts[order].astype(np.float64)
        for k in range(ORDER, 0, -1):
            tables.append((k, keys, values))
            keys, values = np.unique(keys & np.uint32((1 << (CLASS_BITS * (k - 1))) - 1), return_counts=True)
            values = values.astype(np.float64)
        levels: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = []
        for k, keys, values in reversed(tables):
            discount = discounts(values)[np.minimum(values, 3).astype(int)]
            contexts, place = np.unique(keys >> np.uint32(CLASS_BITS), return_inverse=True)
            total = np.bincount(place, weights=values, minlength=len(contexts))
            weight = np.bincount(place, weights=discount, minlength=len(contexts)) / np.maximum(total, 1)
            if k == 1:
                lower = np.full(len(keys), 1.0 / (1 << CLASS_BITS))
            else:
                below, chances = levels[-1][:2]
                suffix = keys & np.uint32((1 << (CLASS_BITS * (k - 1))) - 1)
                lower = np.exp(chances[np.searchsorted(below, suffix)])
            chance = (values - discount) / total[place] + weight[place] * lower
            levels.append((keys, np.log(chance), contexts, np.log(np.maximum(weight, 1e-12))))
        return cls(levels)

    def __getstate__(self) -> dict:
        return {"levels": self.levels}

    @cached_property
    def _direct(self) -> np.ndarray:
        """Log probability of every seen n-gram of the highest order, by its packed value."""
        table = np.full(1 << (ORDER * CLASS_BITS), np.nan, dtype=np.float32)
        table[self.levels[-1][0]] = self.levels[-1][1]
        return table

    def log_probabilities(self, grams: np.ndarray) -> np.ndarray:
        """Log probability of each n-gram's last class after the others; unseen ones back off."""
        result = self._direct[grams].astype(np.float64)
        missing = np.flatnonzero(np.isnan(result))
        result[missing] = 0
        for k in range(ORDER, 0, -1):
            keys, chances, contexts, weights = self.levels[k - 1]
            wanted = grams[missing] & np.uint32((1 << (CLASS_BITS * k)) - 1)
            place, found = _find(keys, wanted)
            result[missing[found]] += chances[place[found]]
            missing, wanted = missing[~found], wanted[~found]
            if not len(missing):
                return result
            place, found = _find(contexts, wanted >> np.uint32(CLASS_BITS))
            result[missing[found]] += weights[place[found]]
        result[missing] -= CLASS_BITS * np.log(2)
        return result


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each wanted key in the sorted keys, and whether it is there."""
    if not len(keys):
        return np.zeros(len(wanted), dtype=np.int64), np.zeros(len(wanted), dtype=bool)
    place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return place, keys[place] == wanted


def fit_ngram_model(docs: DataFrame, text: str = "text") -> NgramModel:
    """Count the n-grams of all texts with Spark and fit the model on the (bounded) table of counts."""
    table = ngram_counts(docs, text).toArrow()
    return NgramModel.fit(table["gram"].to_numpy().astype(np.uint32), table["n"].to_numpy())


def spelled_bytes(block: TextBlock, model: NgramModel) -> np.ndarray:
    """Log probability of each byte's class after the three before it; 0 for a text's first three."""
    classes = np.zeros(len(block.data))
    inside = windows_inside(block.offsets, ORDER)
    classes[inside + ORDER - 1] = model.log_probabilities(packed_ngrams(block)[0])
    return classes


def text_statistics(block: TextBlock) -> dict[str, np.ndarray]:
    """Word, symbol and repetition counts of each text."""
    starts, ends, bounds = block.words(BLANKS)
    inside = ~BLANKS[block.data]
    n_words = np.diff(bounds)

    # Lines: from a text's start or the byte after a line break, to the next break or the text's end.
    breaks = np.flatnonzero(block.data == NEWLINE)
    line_starts = np.union1d(block.offsets[:-1][np.diff(block.offsets) > 0], breaks + 1)
    line_starts = line_starts[line_starts < len(block.data)]
    line_ends = np.append(line_starts[1:], len(block.data))
    line_ends = line_ends - (block.data[line_ends - 1] == NEWLINE)
    filled = np.searchsorted(starts, line_starts) < np.searchsorted(starts, line_ends)
    line_starts, line_ends = line_starts[filled], line_ends[filled]
    line_owner = np.searchsorted(block.offsets, line_starts, side="right") - 1
    lines = range_hashes(block.data, line_starts, line_ends) + mix(line_owner.astype(np.uint64))
    _, first = np.unique(lines, return_index=True)
    repeated = np.ones(len(lines), dtype=bool)
    repeated[first] = False

    # Words inside a window of three words that occurs again in the same text.
    owner = owners(bounds).astype(np.uint64)
    inner = windows_inside(bounds, 3)
    windows = window_hashes(range_hashes(block.data, starts, ends), 3)[inner] + mix(owner[inner] * np.uint64(BASE))
    order = np.argsort(windows)
    ranked = windows[order]
    same = ranked[1:] == ranked[:-1]
    again = np.zeros(len(windows), dtype=bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    covered = np.zeros(len(starts), dtype=bool)
    for k in range(3):
        covered[inner[again] + k] = True
    return {
        "n_words": n_words,
        "word_chars": block.per_text(inside & ((block.data & 0xC0) != 0x80)),
        "n_symbols": block.per_text(SYMBOLS[block.data]),
        "n_dup_lines": np.bincount(line_owner[repeated], minlength=len(block)),
        "n_repeat_words": np.bincount(owner[covered].astype(np.int64), minlength=len(block)),
    }


STATISTICS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean"


def with_statistics(
    docs: DataFrame, spelling: NgramModel, words: KnownWords, text: str = "text", keep: list[str] | None = None
) -> DataFrame:
    """Add the text statistics, ``base_failed`` and what the verdict needs.

    ``_log_perplexity`` is that of the spelling (null under four bytes),
    ``_spelled`` the log probability of the letters of unknown words, and
    ``_key`` stands for the whole text.
    """
    context = docs.sparkSession.sparkContext
    shared, known = context.broadcast(spelling), context.broadcast(words)

    def compute(column: pa.Array) -> dict[str, object]:
        block = TextBlock(column)
        made: dict[str, object] = text_statistics(block)
        words, repeats = made["n_words"], made["n_repeat_words"]
        made["base_failed"] = (words < MIN_WORDS) | (100 * repeats > MAX_REPEATED_PERCENT * words)
        starts, ends, numbers, bounds = known.value.of(block)
        unknown = np.flatnonzero(numbers == known.value.unknown)
        sums = np.concatenate([[0.0], np.cumsum(spelled_bytes(block, shared.value))])
        letters = np.zeros(len(starts) + 1)
        letters[unknown + 1] = sums[ends[unknown]] - sums[starts[unknown]]
        letters = np.cumsum(letters)
        whole = sums[block.offsets]
        windows = np.maximum(np.diff(block.offsets) - ORDER + 1, 0)
        made["_log_perplexity"] = pa.array((whole[:-1] - whole[1:]) / np.maximum(windows, 1), mask=windows == 0)
        made["_spelled"] = letters[bounds[1:]] - letters[bounds[:-1]]
        made["_key"] = text_keys(block)
        made["_n_bytes"] = np.diff(block.offsets)
        return made

    return with_text_columns(docs, f"{STATISTICS}, _log_perplexity double, _spelled double, _key long, _n_bytes long", compute, text, keep)


def perplexity_bands(
    scored: DataFrame, language: str = "lang", score: str = "_log_perplexity", upper: bool = False
) -> DataFrame:
    """For each language the usual log perplexity ``_middle`` and the spread ``_spread`` of one byte.

    Both come from quartiles over all documents that pass the plain rules, so
    noise does not widen the bands. Null is a language like any other. The
    quartiles are exact over rounded values: the order in which tasks are merged
    cannot change them, and a language has some ten thousand different values
    however many documents it has. With ``upper``, the spread comes from the upper
    half alone, for scores that copies of a text lower.
    """
    root = F.sqrt(F.col("_n_bytes").cast("double"))
    usual = scored.where(~F.col("base_failed")).select(language, score, root.alias("_root"))
    middles = usual.groupBy(language).agg(F.percentile(F.round(score, 3), 0.5).alias("_middle"))
    middles = middles.withColumnRenamed(language, "_language")
    scaled = usual.join(middles, usual[language].eqNullSafe(middles["_language"])).withColumn(
        "_deviation", (F.col(score) - F.col("_middle")) * F.col("_root")
    )
    # On this scale three decimals keep about three digits of any deviation, small or large.
    low, high = (F.sinh(F.percentile(F.round(F.asinh("_deviation"), 3), part)) for part in (0.25, 0.75))
    width = 2 * high if upper else high - low
    return scaled.groupBy("_language").agg(
        F.min("_middle").alias("_middle"), (width / F.lit(1.35)).alias("_spread")
    )


def quality_rules(
    docs: DataFrame, text: str = "text", language: str = "lang", keep: list[str] | None = None
) -> DataFrame:
    """Judge every document; ``kept`` is false for those the rules reject.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed``, ``kept`` and ``perplexity`` (of the
    words, for each byte; null for texts without words). A document fails the
    plain rules with fewer than 50 words, or with more than half of them in
    repeated three-word windows. The others are kept if the perplexity of their
    words is not above their language's band and that of their spelling lies
    within its own. The bands are wider for short texts.

    A null text counts as empty and fails. Repeated rows are judged alike, an
    empty table stays empty, and columns with the names of new ones are
    replaced. The texts are read five times: for the list of known words, the
    counts of letters, the statistics, the counts of word pairs and their scores.
    Word pairs are shuffled in packed form. The statistics are stored, with the
    ``keep`` columns, since both the bands and the verdicts need them.
    """
    carried = list(docs.columns if keep is None else keep)
    texts = docs.select(F.col(text).cast("string").alias("_text"))
    with shuffles_released(docs.sparkSession):
        words, n_words = known_words(texts)
        parts = min(1 + n_words // PART_PAIRS, MOST_PARTS)
        spelling = fit_ngram_model(docs, text)
        statistics = with_statistics(docs, spelling, words, text, list(dict.fromkeys([*carried, language])))
        counted = stored(statistics, "quality-statistics")
        sums = stored(pair_scores(texts, words, fit_pairs(texts, words, n_words, parts), parts), "word-scores")
        sums, _ = broadcast_if_small(sums.withColumnRenamed("_key", "_text_key"), BROADCAST_TEXTS)
        mean = -(F.col("_words") + F.col("_spelled")) / F.col("_n_bytes")
        scored = counted.join(sums, counted["_key"] == sums["_text_key"], "left").withColumn(
            "_log_words", F.when(F.col("n_words") > 0, mean)
        )
        bands = perplexity_bands(scored, language)
        bands = bands.withColumnsRenamed({"_middle": "_usual", "_spread": "_spelling_spread"})
        word_bands = perplexity_bands(scored, language, "_log_words", upper=True)
        word_bands = word_bands.withColumnRenamed("_language", "_same")
        both = bands.join(word_bands, bands["_language"].eqNullSafe(word_bands["_same"])).drop("_same")
        bands, _ = broadcast_if_small(stored(both, "perplexity-bands"), BROADCAST_ROWS)

    def margin(spread: str) -> Column:
        return F.greatest(F.lit(BAND_WIDTH) * F.col(spread) / F.sqrt("_n_bytes"), F.lit(LEAST_MARGIN))

    within = F.abs(F.col("_log_perplexity") - F.col("_usual")) <= margin("_spelling_spread")
    likely = F.col("_log_words") - F.col("_middle") <= margin("_spread")
    judged = scored.join(bands, scored[language].eqNullSafe(bands["_language"]), "left").withColumns(
        {
            "kept": ~F.col("base_failed") & F.coalesce(within & likely, F.lit(True)),
            "perplexity": F.exp("_log_words"),
        }
    )
    made = [c for c in judged.columns if c.startswith("_") and c not in carried]
    return judged.drop(*made, *([] if language in carried else [language]))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics and the quality verdict for every document."""
    docs = load_table(spark, folder, "documents").select("doc_id", "lang", "text")
    return quality_rules(docs, keep=["doc_id"]).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "perplexity",
    )
