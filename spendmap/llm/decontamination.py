"""Find benchmark passages in documents with a Wu-Manber multi-pattern search.

The alphabet is words. All windows of ten benchmark words are patterns. A shift
table says, for each pair of neighbouring words, how far the nearest pattern
end can be, so the search jumps over most positions; where the shift is zero,
the bucket of that window's hash names the patterns to compare word by word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendmap.llm.textbatch import (
    BASE,
    TO_LOWER,
    TextBlock,
    byte_table,
    mix,
    range_hashes,
    window_hashes,
    with_text_columns,
)
from spendmap.sources.tables import load_table

# Everything in ASCII but digits and letters separates words.
SEPARATORS = byte_table(bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]))
WINDOW_WORDS = 10
TABLE_BITS = 18
# Stretch of text positions that one search cursor covers.
STRETCH = 256
# Text of benchmark items searched for in one pass; larger benchmarks take several passes.
PASS_BYTES = 32 << 20


def word_codes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each lower-cased word of the texts, and the index of each text's first word."""
    block = TextBlock(column)
    block.data = TO_LOWER[block.data]
    starts, ends, bounds = block.words(SEPARATORS)
    return range_hashes(block.data, starts, ends), bounds


@dataclass
class PatternSet:
    """All patterns of one length, ready to be searched for."""

    width: int
    shifts: np.ndarray
    hashes: np.ndarray
    words: np.ndarray
    first_item: np.ndarray
    items: np.ndarray

    @classmethod
    def build(cls, width: int, words: np.ndarray, items: np.ndarray) -> PatternSet:
        """From one row of word codes for each pattern, and the item that each comes from."""
        # One row for each different (pattern, item), and one for each different pattern.
        rows = np.unique(np.column_stack([words, items.astype(np.uint64)]), axis=0)
        new = np.ones(len(rows), dtype=bool)
        new[1:] = (rows[1:, :-1] != rows[:-1, :-1]).any(axis=1)
        distinct = rows[new, :-1]
        hashes = np.array([window_hashes(row, width)[0] for row in distinct], dtype=np.uint64)
        first = np.append(np.flatnonzero(new), len(rows))
        order = np.argsort(hashes, kind="stable")
        counts = np.diff(first)[order]
        picked = np.concatenate([np.arange(first[p], first[p + 1]) for p in order])
        block = min(2, width)
        shifts = np.full(1 << TABLE_BITS, width - block + 1, dtype=np.int64)
        for end in range(block, width + 1):
            np.minimum.at(shifts, cls._slot(distinct[:, end - block : end]), width - end)
        return cls(
            width,
            shifts,
            hashes[order],
            distinct[order],
            np.concatenate([[0], np.cumsum(counts)]),
            rows[picked, -1].astype(np.int64),
        )

    @staticmethod
    def _slot(block: np.ndarray) -> np.ndarray:
        """Shift-table entry of one or two neighbouring words; a shared entry holds the smaller shift."""
        total = np.zeros(len(block), dtype=np.uint64)
        for k in range(block.shape[1]):
            total = total * np.uint64(BASE) + block[:, k]
        return (mix(total) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)

    def search(self, codes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every (first word, pattern) occurrence that lies within one text.

        Each text is cut into stretches of window ends with a cursor each; all
        cursors move at once, by the shift that the table allows.
        """
        none = np.zeros(0, dtype=np.int64)
        first, last = bounds[:-1] + self.width, bounds[1:]
        number = np.maximum(0, -(-(last - first + 1) // STRETCH))
        if not number.sum():
            return none, none
        text = np.repeat(np.arange(len(number)), number)
        step = np.arange(len(text)) - np.repeat(np.cumsum(number) - number, number)
        cursor = first[text] + step * STRETCH
        stop = np.minimum(cursor + STRETCH, last[text] + 1)
        block = min(2, self.width)
        hits = [none]
        while len(cursor):
            ending = np.column_stack([codes[cursor - k] for k in range(block, 0, -1)])
            shift = self.shifts[self._slot(ending)]
            hits.append(cursor[shift == 0] - self.width)
            cursor = cursor + np.maximum(shift, 1)
            going = cursor < stop
            cursor, stop = cursor[going], stop[going]
        return self._confirm(codes, np.concatenate(hits))

    def _confirm(self, codes: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look each place's window up in the hash buckets and compare it word by word."""
        total = np.full(len(places), self.width, dtype=np.uint64)
        for k in range(self.width):
            total = total * np.uint64(BASE) + codes[places + k]
        wanted = mix(total)
        low = np.searchsorted(self.hashes, wanted, side="left")
        size = np.searchsorted(self.hashes, wanted, side="right") - low
        place = np.repeat(places, size)
        pattern = np.arange(len(place)) - np.repeat(np.cumsum(size) - size, size) + np.repeat(low, size)
        equal = np.ones(len(place), dtype=bool)
        for k in range(self.width):
            equal &= codes[place + k] == self.words[pattern, k]
        return place[equal], pattern[equal]


def build_patterns(texts: list[str | None], width: int = WINDOW_WORDS) -> list[PatternSet]:
    """Pattern sets for the items' texts, one for each pattern length.

    Every window of ``width`` words is a pattern; an item of fewer words is one
    pattern of its own length, and an item without words has none.
    """
    codes, bounds = word_codes(pa.array(texts, pa.string()))
    by_width: dict[int, list[tuple[np.ndarray, int]]] = {}
    for item in range(len(texts)):
        words = codes[bounds[item] : bounds[item + 1]]
        if len(words):
            size = min(width, len(words))
            rows = np.lib.stride_tricks.sliding_window_view(words, size)
            by_width.setdefault(size, []).append((rows, item))
    return [
        PatternSet.build(
            size,
            np.concatenate([rows for rows, _ in found]),
            np.concatenate([np.full(len(rows), item) for rows, item in found]),
        )
        for size, found in sorted(by_width.items())
    ]


FOUND = "n_words long, _hits array<int>, _items array<string>"


def _search_pass(docs: DataFrame, benchmark: list, text: str, keep: list[str] | None) -> DataFrame:
    """Add the positions of hit words and the found items' ids for one part of the benchmark."""
    patterns = build_patterns([row[1] for row in benchmark])
    shared = docs.sparkSession.sparkContext.broadcast((patterns, [row[0] for row in benchmark]))

    def compute(column: pa.Array) -> dict[str, object]:
        sets, names = shared.value
        codes, bounds = word_codes(column)
        marks = np.zeros(len(codes) + 1, dtype=np.int64)
        found: dict[int, set[str]] = {}
        for patterns in sets:
            places, pattern = patterns.search(codes, bounds)
            np.add.at(marks, places, 1)
            np.add.at(marks, places + patterns.width, -1)
            texts = np.searchsorted(bounds, places, side="right") - 1
            pairs = np.unique(np.column_stack([texts, pattern]), axis=0)
            for owner, p in pairs.tolist():
                items = patterns.items[patterns.first_item[p] : patterns.first_item[p + 1]]
                found.setdefault(owner, set()).update(names[i] for i in items if names[i] is not None)
        hit = np.flatnonzero(np.cumsum(marks[:-1]) > 0)
        cuts = np.searchsorted(hit, bounds)
        positions = hit - np.repeat(bounds[:-1], np.diff(cuts))
        return {
            "n_words": np.diff(bounds),
            "_hits": pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(positions, pa.int32())),
            "_items": [sorted(found.get(i, ())) for i in range(len(column))],
        }

    return with_text_columns(docs, FOUND, compute, text, keep)


def benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", keep: list[str] | None = None
) -> DataFrame:
    """Find every benchmark window of ten words in every document.

    ``benchmark`` has ``item_id`` and ``text``. Adds ``n_words``, ``n_hit``
    (words inside any occurrence), ``n_items`` (items with an occurring
    window), ``items_sha256`` (of their ids as sorted strings, comma-joined) and
    ``contaminated``. Case and punctuation do not matter.

    A null text has no words and no hits; a null item id marks words but is not
    listed. Repeated items count once by id. An empty benchmark finds nothing,
    and columns with the names of new ones are replaced. A benchmark is
    searched for in parts of bounded size, each broadcast in its own pass over
    the documents, without shuffling the texts.
    """
    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string"))
    size = items.agg(F.sum(F.length(F.col("text").cast("binary")))).first()[0] or 0
    passes = size // PASS_BYTES + 1
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(passes))
    found, carried = docs, keep
    for k in range(passes):
        if k < passes - 1 and carried is not None:
            carried = [*carried, text] if text not in carried else carried
        found = _search_pass(found, items.where(part == k).collect(), text, carried)
        if passes > 1:
            earlier = [F.col("_all_hits"), F.col("_all_items")] if k else [F.col("_hits"), F.col("_items")]
            found = found.withColumns(
                {
                    "_all_hits": F.array_union(earlier[0], "_hits"),
                    "_all_items": F.array_union(earlier[1], "_items"),
                }
            ).checkpoint()
            carried = [*(docs.columns if keep is None else keep), "_all_hits", "_all_items"]
    hits, names = ("_all_hits", "_all_items") if passes > 1 else ("_hits", "_items")
    result = found.withColumns(
        {
            "n_hit": F.size(hits).cast("long"),
            "n_items": F.size(names).cast("long"),
            "items_sha256": F.sha2(F.array_join(F.array_sort(names), ",").cast("binary"), 256),
            "contaminated": F.size(hits) > 0,
        }
    )
    return result.drop("_hits", "_items", "_all_hits", "_all_items")


def document_benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages found in every document."""
    documents, benchmark = (load_table(spark, folder, name) for name in ("documents", "benchmark"))
    return benchmark_overlap(documents, benchmark, keep=["doc_id"])
