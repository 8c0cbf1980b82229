"""A modified Kneser-Ney model over pairs of words, counted and applied with Spark.

Each word is judged by the word before it. The table of word pairs grows with
the texts, so it is never in one place: the pairs are dealt over parts by a hash,
each part adds up its own counts, and each part scores the pairs it holds for
every text. Only the list of known words, a few numbers for each of them and the
most frequent pairs go to all tasks. Words outside that list are one kind of word to this model; the
caller spells them out (see :mod:`spendmap.llm.quality`).

A text's own pairs are taken out of the counts before it is scored. Otherwise
every rare pair would vouch for itself.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendmap.llm.textbatch import (
    BLANKS,
    SLICE_BYTES,
    TO_LOWER,
    TextBlock,
    byte_table,
    mix,
    owners,
    range_hashes,
    slices,
)

# Most words that are told apart, the most widespread first.
KNOWN_WORDS = 1 << 20
ID_BITS = 21
ID_MASK = (1 << ID_BITS) - 1
BLOCK_BYTES = 1 << 22
TEXT_BITS = 64 - 2 * ID_BITS
MOST_TEXTS = 1 << TEXT_BITS
# Entries that a task gathers before it hands them on, those that wait to be added to them, and word pairs in one part.
HELD_ENTRIES = 1 << 21
WAITING_ENTRIES = 1 << 19
PART_PAIRS = 1 << 20
MOST_PARTS = 1 << 16
WORD_PARTS = 256
# A pair is frequent if it makes up more than one in so many words, so there are never more of them.
FREQUENT_SHARE = 1 << 21
# All pairs that begin with one of the other known words are in the same part.
COMMON_WORDS = 4096
# Scores are added as whole numbers of this fraction of a nat, so their order does not matter.
STEPS = 64


# Characters that are words by themselves: marks, and Kana and Han, which are written without blanks.
MARKS = byte_table(bytes(b for b in range(0x21, 0x7F) if not chr(b).isalnum()))
HAN = byte_table(bytes(range(0xE3, 0xEA)))  # first of three bytes


def split_words(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and each text's first word: runs between blanks, cut at marks and Han."""
    inside = np.append(~BLANKS[block.data], False)
    first = np.zeros(len(inside), dtype=bool)
    first[block.offsets] = True
    marks, han = MARKS[block.data], HAN[block.data]
    first[:-1] |= marks | han
    first[1:] |= marks | ~inside[:-1]
    first[3:] |= han[:-2]
    first &= inside
    last = inside[:-1] & (first[1:] | ~inside[1:])
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, block.offsets)


def _hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The range hashes of ascending ranges, a portion at a time: hashing takes over 30 bytes for each byte of text."""
    edges = np.unique([0, *np.searchsorted(starts, np.arange(0, len(data), SLICE_BYTES)), len(starts)])
    found = np.zeros(len(starts), dtype=np.uint64)
    for low, high in zip(edges, edges[1:]):
        first = starts[low]
        portion = data[first : ends[high - 1]]
        found[low:high] = range_hashes(portion, starts[low:high] - first, ends[low:high] - first)
    return found


def _codes(block: TextBlock, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 48-bit hash of each word without case."""
    return (_hashes(TO_LOWER[block.data], starts, ends) >> np.uint64(16)).view(np.int64)


def text_keys(block: TextBlock) -> np.ndarray:
    """A 64-bit hash of every whole text."""
    return _hashes(block.data, block.offsets[:-1], block.offsets[1:]).view(np.int64)


def _run_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(True, values[1:] != values[:-1])[: len(values)])


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each different key once, sorted, with the sum of its counts."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = _run_starts(keys)
    return keys[first], np.add.reduceat(counts[order], first, dtype=np.int64) if len(first) else counts[:0]


def _gathered(found: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Add up counts by key within a task, in portions that fit into memory."""
    keys, counts, waiting, held = np.zeros(0, np.int64), np.zeros(0, np.int64), [], 0
    for part in found:
        waiting.append(part)
        held += len(part[0])
        if held > WAITING_ENTRIES:
            keys, counts = _summed(*(np.concatenate(x) for x in zip((keys, counts), *waiting)))
            waiting, held = [], 0
            if len(keys) > HELD_ENTRIES:
                yield keys, counts
                keys, counts = keys[:0], counts[:0]
    yield _summed(*(np.concatenate(x) for x in zip((keys, counts), *waiting)))


def _blocks(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[TextBlock]:
    for batch in batches:
        for start in range(0, batch.num_rows, MOST_TEXTS):
            for part in slices(batch.slice(start, MOST_TEXTS), "_text", limit):
                yield TextBlock(part.column(0))


def _pack(*columns: np.ndarray) -> bytes:
    """Compress integer columns of equal length, equal bytes of all entries side by side."""
    planes = b"".join(np.ascontiguousarray(c.view(np.uint8).reshape(len(c), -1).T).tobytes() for c in columns)
    return len(planes).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def _unpack(data: bytes, *types: type) -> list[np.ndarray]:
    planes = np.frombuffer(pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd"), dtype=np.uint8)
    widths = [np.dtype(t).itemsize for t in types]
    n, start, columns = len(planes) // sum(widths), 0, []
    for kind, width in zip(types, widths):
        part = planes[start : start + n * width].reshape(width, n)
        columns.append(np.ascontiguousarray(part.T).reshape(-1).view(kind))
        start += n * width
    return columns


@dataclass
class KnownWords:
    """Hashes of the known words, sorted, and their numbers; the most widespread word is number 0."""

    codes: np.ndarray
    numbers: np.ndarray

    @property
    def unknown(self) -> int:
        return len(self.codes)

    def number(self, codes: np.ndarray) -> np.ndarray:
        """The number of every word; words outside the list share the number after the last."""
        different, place = np.unique(codes, return_inverse=True)
        if not self.unknown:
            return np.zeros(len(codes), dtype=np.int64)
        at = np.minimum(np.searchsorted(self.codes, different), self.unknown - 1)
        return np.where(self.codes[at] == different, self.numbers[at], self.unknown)[place]

    def of(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and number of every word, and each text's first word."""
        starts, ends, bounds = split_words(block)
        return starts, ends, self.number(_codes(block, starts, ends)), bounds

    def pairs(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every word after the one before it, packed into an integer, the text that holds it, and how often.

        Sorted by pair and text.
        """
        _, _, numbers, bounds = self.of(block)
        before = np.append(self.unknown + 1, numbers[:-1])[: len(numbers)]
        before[bounds[:-1][np.diff(bounds) > 0]] = self.unknown + 1  # the start of a text
        pairs = (before << ID_BITS | numbers).astype(np.uint64)
        entries = np.sort(pairs << np.uint64(TEXT_BITS) | owners(bounds).astype(np.uint64))
        first = _run_starts(entries)
        own = np.diff(np.append(first, len(entries)))
        entries = entries[first]
        return (
            (entries >> np.uint64(TEXT_BITS)).astype(np.int64),
            (entries & np.uint64(MOST_TEXTS - 1)).astype(np.int64),
            own,
        )


def _by_part(part: np.ndarray, keys: np.ndarray, *others: np.ndarray) -> Iterator[tuple[int, bytes]]:
    """The sorted keys of each part, packed as differences, with other columns."""
    order = np.argsort(part.astype(np.uint16), kind="stable")
    part, keys, others = part[order], keys[order], [c[order].astype(np.uint32) for c in others]
    edges = _run_starts(part)
    for start, end in zip(edges, np.append(edges[1:], len(part))):
        yield int(part[start]), _pack(np.diff(keys[start:end], prepend=0), *[c[start:end] for c in others])


def _unpacked(column: pa.ChunkedArray, others: int = 1) -> list[list[np.ndarray]]:
    """The columns that :func:`_by_part` packed, for each value."""
    rows = [_unpack(p.as_py(), np.int64, *[np.uint32] * others) for p in column]
    return [[np.cumsum(keys), *rest] for keys, *rest in rows]


def _counted(
    texts: DataFrame,
    found: Callable[[TextBlock], tuple[np.ndarray, np.ndarray]],
    dealt: Callable[[np.ndarray], np.ndarray],
    made: Callable[[np.ndarray, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Add up the counts that ``found`` gives for keys, in each task and then in each part; ``made`` gets the sums."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, n in _gathered(_summed(*found(block)) for block in _blocks(batches, SLICE_BYTES)):
            for part, packed in _by_part(dealt(keys), keys, n):
                yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "counts": [packed]})

    def add_up(group: pa.Table) -> pa.Table:
        return made(*_summed(*(np.concatenate(c) for c in zip(*_unpacked(group["counts"])))))

    return texts.mapInArrow(count, "part int, counts binary").groupBy("part").applyInArrow(add_up, schema)


def known_words(texts: DataFrame) -> tuple[KnownWords, int]:
    """The words found in two texts or more, and how many words all texts have."""

    def found(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        starts, ends, bounds = split_words(block)
        codes, holder = _codes(block, starts, ends), owners(bounds)
        order = np.argsort(codes, kind="stable")
        codes, holder = codes[order], holder[order]
        new = np.append(True, (codes[1:] != codes[:-1]) | (holder[1:] != holder[:-1]))[: len(codes)]
        # The number of all words goes along under the code -1.
        return np.append(codes[new], -1), np.append(np.ones(int(new.sum()), dtype=np.int64), len(codes))

    def made(codes: np.ndarray, n: np.ndarray) -> pa.Table:
        often = (n > 1) | (codes < 0)
        return pa.table({"code": codes[often], "n": n[often]})

    table = _counted(texts, found, lambda codes: codes & (WORD_PARTS - 1), made, "code long, n long")
    rows = table.orderBy(F.expr("code >= 0"), F.desc("n"), "code").limit(KNOWN_WORDS).toArrow()
    codes, total = rows["code"].to_numpy(), rows["n"].to_numpy()[:1]
    order = np.argsort(codes[1:])
    return KnownWords(codes[1:][order], order), int(total.sum())


def discounts(values: np.ndarray) -> np.ndarray:
    """What modified Kneser-Ney takes off counts of 0, 1, 2 and more, from how many are 1, 2, 3 and 4."""
    return discounts_from([int(np.sum(values == k)) for k in (1, 2, 3, 4)])


def discounts_from(often: list[int]) -> np.ndarray:
    if not all(often):  # too few to estimate from
        return np.array([0.0, 0.5, 0.75, 0.9])
    one, two, three, four = often
    y = one / (one + 2 * two)
    found = [0.0, 1 - 2 * y * two / one, 2 - 3 * y * three / two, 3 - 4 * y * four / three]
    return np.clip(found, [0.0, 0.05, 0.05, 0.05], [0.0, 0.95, 1.9, 2.9])


@dataclass
class PairModel:
    """What is known of each word: its count as a first word, the weight of new pairs, its chance in those.

    ``frequent`` holds the frequent pairs, sorted, and ``counts`` how often they occur.
    """

    total: np.ndarray
    fresh: np.ndarray
    chance: np.ndarray
    discount: np.ndarray
    frequent: np.ndarray
    counts: np.ndarray

    def steps(self, pairs: np.ndarray, counts: np.ndarray, own: np.ndarray) -> np.ndarray:
        """Scores of one text's pairs, its own occurrences taken out of the counts of all."""
        return np.rint(STEPS * self.log_probabilities(pairs, counts - own)) * own

    def log_probabilities(self, pairs: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Log probability of each pair's second word after the first, for pairs counted so often."""
        before, word = pairs >> ID_BITS, pairs & ID_MASK
        seen = np.maximum(counts - self.discount[np.minimum(counts, 3)], 0) / self.total[before]
        return np.log(seen + self.fresh[before] * self.chance[word])


def _dealt(pairs: np.ndarray, unknown: int, parts: int) -> np.ndarray:
    before = pairs >> ID_BITS
    together = (before >= COMMON_WORDS) & (before < unknown)
    return (mix(np.where(together, before, pairs).astype(np.uint64)) % np.uint64(parts)).astype(np.int64)


def fit_pairs(texts: DataFrame, words: KnownWords, n_words: int, parts: int) -> PairModel:
    """Count all word pairs, part by part, and gather the numbers that the model needs of each word."""
    shared = texts.sparkSession.sparkContext.broadcast(words)

    least = n_words // FREQUENT_SHARE

    def found(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        pairs, _, own = shared.value.pairs(block)
        return pairs, own

    def made(pairs: np.ndarray, n: np.ndarray) -> pa.Table:
        before, place = np.unique(pairs >> ID_BITS, return_inverse=True)
        rows = {"word": [before], "total": [np.bincount(place, n).astype(np.int64)]}
        for k in (1, 2, 3):
            rows[f"n{k}"] = [np.bincount(place, np.minimum(n, 3) == k).astype(np.int64)]
        after, different = np.unique(pairs & ID_MASK, return_counts=True)
        often = np.array([np.sum(n == k) for k in (1, 2, 3, 4)])
        frequent = n > least
        # From -1 to -4: how many pairs were counted once, twice, ...; below: a frequent pair and its count.
        rows["word"] += [after, -np.arange(1, 5), -5 - pairs[frequent]]
        for name in ("total", "n1", "n2", "n3"):
            rows[name] += [np.zeros(len(after) + 4 + int(frequent.sum()), dtype=np.int64)]
        rows["different"] = [np.zeros(len(before), dtype=np.int64), different, often, n[frequent]]
        return pa.table({name: np.concatenate(values) for name, values in rows.items()})

    numbers = ["total", "n1", "n2", "n3", "different"]
    table = (
        _counted(
            texts,
            found,
            lambda pairs: _dealt(pairs, shared.value.unknown, parts),
            made,
            "word long, " + ", ".join(f"{n} long" for n in numbers),
        )
        .groupBy("word")
        .agg(*[F.sum(n).alias(n) for n in numbers])
        .orderBy(F.desc("word"))
        .toArrow()
    )
    word = table["word"].to_numpy()
    single = word > -5
    frequent, counts = -5 - word[~single], table["different"].to_numpy()[~single]
    every = np.zeros((len(numbers), words.unknown + 2 + 4))
    every[:, word[single]] = [table[n].to_numpy()[single] for n in numbers]  # those below zero come to the end
    total, *kinds, different = every[:, :-4]
    discount = discounts_from([int(x) for x in every[-1, :-5:-1]])
    total = np.maximum(total, 1)
    lower = discounts(different)
    taken = lower[np.minimum(different, 3).astype(int)]
    chance = (different - taken + taken.sum() / len(different)) / max(different.sum(), 1)
    fresh = np.maximum(discount[1:] @ np.array(kinds) / total, 1e-9)
    return PairModel(total, fresh, np.maximum(chance, 1e-12), discount, frequent, counts)


def pair_scores(texts: DataFrame, words: KnownWords, model: PairModel, parts: int) -> DataFrame:
    """Log probability of the words of every different text: ``_key`` (see :func:`text_keys`), ``_words``."""
    context = texts.sparkSession.sparkContext
    shared, fitted = context.broadcast(words), context.broadcast(model)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId() << 32
        words, model = shared.value, fitted.value
        for number, block in enumerate(_blocks(batches, BLOCK_BYTES), task):
            pairs, holder, own = words.pairs(block)
            sums = np.zeros(len(block))
            if len(model.frequent):
                place = np.minimum(np.searchsorted(model.frequent, pairs), len(model.frequent) - 1)
                here = model.frequent[place] == pairs
                steps = model.steps(pairs[here], model.counts[place[here]], own[here])
                sums = np.bincount(holder[here], steps, minlength=len(block))
                pairs, holder, own = pairs[~here], holder[~here], own[~here]
            dealt = _by_part(_dealt(pairs, words.unknown, parts), pairs, holder, own)
            rows = [(part, packed, None, None) for part, packed in dealt]
            rows.append((number % parts, None, _pack(sums.astype(np.int64)), text_keys(block).tobytes()))
            part, packed, done, keys = zip(*rows)
            arrays = [pa.array(part, pa.int32()), pa.array([number] * len(rows), pa.int64())]
            arrays += [pa.array(c, pa.binary()) for c in (packed, done, keys)]
            yield pa.RecordBatch.from_arrays(arrays, names=["part", "block", "pairs", "sums", "keys"])

    def score(group: pa.Table) -> pa.Table:
        waiting = group["pairs"].is_valid()
        done = group.filter(pc.invert(waiting)).select(["block", "sums", "keys"])
        group = group.filter(waiting)
        if not group.num_rows:
            return done
        columns = _unpacked(group["pairs"], 2)
        different, counts = _summed(np.concatenate([c[0] for c in columns]), np.concatenate([c[2] for c in columns]))
        sums = []
        for pairs, holder, own in columns:
            steps = fitted.value.steps(pairs, counts[np.searchsorted(different, pairs)], own)
            sums.append(_pack(np.bincount(holder, steps).astype(np.int64)))
        scored = pa.table([group["block"], pa.array(sums, pa.binary()), group["keys"]], names=["block", "sums", "keys"])
        return pa.concat_tables([scored, done])

    def add_up(group: pa.Table) -> pa.Table:
        keys = np.frombuffer(group["keys"].drop_null()[0].as_py(), dtype=np.int64)
        total = np.zeros(len(keys), dtype=np.int64)
        for packed in group["sums"]:
            (sums,) = _unpack(packed.as_py(), np.int64)
            total[: len(sums)] += sums
        return pa.table({"_key": keys, "_words": total / STEPS})

    dealt = texts.mapInArrow(deal, "part int, block long, pairs binary, sums binary, keys binary")
    scored = dealt.groupBy("part").applyInArrow(score, "block long, sums binary, keys binary")
    summed = scored.groupBy("block").applyInArrow(add_up, "_key long, _words double")
    return summed.groupBy("_key").agg(F.max("_words").alias("_words"))
