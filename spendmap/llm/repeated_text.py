"""Remove every long string that occurs more than once anywhere in the corpus.

A distributed suffix sort that orders only what can repeat. Content picks anchor
positions, so equal strings hold the same anchor at the same place. Suffixes at
anchors that occur once cannot start or hold a repeat and are left out. The
others are sorted by Spark's external merge sort, and the order of the suffixes
before them is induced from theirs, one byte to the left at a time, carrying the
lengths of common prefixes along. Neighbours in that order with a long enough
common prefix are repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendmap.llm.storage import stored
from spendmap.llm.textbatch import TextBlock, range_hashes, slices
from spendmap.sources.tables import load_table

LENGTH = 400
# Bytes that identify an anchor. Every string of LENGTH bytes holds REACH + 1 possible anchors.
ANCHOR_BYTES = 100
REACH = LENGTH - ANCHOR_BYTES
# Suffixes of one anchor beyond which they are sorted in smaller groups, by more of their text.
GROUP_SUFFIXES = 20_000
STEP = 20
BATCH_SUFFIXES = 20_000
# Bits of the filter that tells which texts need not be looked up (16 MB), and of one of its rows.
FILTER_BITS = 1 << 27
ROW_BITS = 1 << 15

RUN = "anchor long, context long, text_key long, place int, nearest int, farthest int"


def anchored_runs(block: TextBlock) -> dict[str, np.ndarray]:
    """Runs of neighbouring starts of LENGTH-byte strings that have the same anchor.

    ``place`` is the anchor's position in its text ``owner``; the run's strings
    start ``nearest`` to ``farthest`` bytes before it. ``context`` is a hash of
    everything that the run's strings cover.
    """
    data, offsets = block.data, block.offsets
    none = np.zeros(0, dtype=np.int64)
    first, last = offsets[:-1], offsets[1:] - LENGTH
    usable = last >= first
    if not usable.any():
        return dict.fromkeys(("anchor", "context", "owner", "place", "nearest", "farthest"), none)
    positions = np.arange(len(data) - ANCHOR_BYTES + 1)
    hashes = range_hashes(data, positions, positions + ANCHOR_BYTES)
    # Smallest hash in reach, the leftmost of equal ones: hash above, position below.
    lowest = (hashes & np.uint64(0xFFFFFFFF00000000)) | positions.astype(np.uint64)
    covered = 1
    while covered <= REACH:
        step = min(covered, REACH + 1 - covered)
        lowest = np.minimum(lowest[: len(lowest) - step], lowest[step:])
        covered += step
    counts = np.where(usable, last - first + 1, 0)
    starts = np.arange(counts.sum()) + np.repeat(first - np.cumsum(counts) + counts, counts)
    owner = np.repeat(np.arange(len(counts)), counts)
    anchors = (lowest[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.ones(len(starts), dtype=bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (owner[1:] != owner[:-1])
    begin = np.flatnonzero(new)
    end = np.append(begin[1:], len(starts)) - 1
    place, low, high = anchors[begin], starts[begin], starts[end]
    context = range_hashes(data, low, high + LENGTH) + (place - low).astype(np.uint64)
    return {
        "anchor": hashes[place].view(np.int64),
        "context": context.view(np.int64),
        "owner": owner[begin],
        "place": place - offsets[owner[begin]],
        "nearest": place - high,
        "farthest": place - low,
    }


def _runs(texts: DataFrame) -> DataFrame:
    """The anchored runs of all texts."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "_text"):
                runs = anchored_runs(TextBlock(part.column("_text")))
                keys = part.column("text_key").to_numpy()[runs["owner"]]
                columns = [pa.array(runs[c], pa.int64()) for c in ("anchor", "context")]
                columns += [pa.array(keys, pa.int64())]
                columns += [pa.array(runs[c], pa.int32()) for c in ("place", "nearest", "farthest")]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    names = [column.split()[0] for column in RUN.split(", ")]
    return texts.mapInArrow(find, RUN)


SUFFIX = "key long, text_key long, place int, nearest int, farthest int, known boolean, after binary, before binary"


def _suffixes(texts: DataFrame, asked: DataFrame) -> DataFrame:
    """The text around each asked anchor: ``after`` from it on, ``before`` backwards from it.

    Where an anchor has very many suffixes, its run is cut into steps, keyed by
    the longer text that all strings of a step have in common.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "_text")):
            rows = []
            for text, key, runs in zip(*(batch.column(c).to_pylist() for c in ("_text", "text_key", "runs")), strict=True):
                data = text.encode()
                for r in runs:
                    place, nearest, farthest = r["place"], r["nearest"], r["farthest"]
                    ranges = [(nearest, farthest, r["anchor"])]
                    if r["many"]:
                        ranges = []
                        for near in range(nearest - nearest % STEP, farthest + 1, STEP):
                            common = data[max(0, place - near) : place - near - STEP + 1 + LENGTH]
                            digest = hashlib.blake2b(common, digest_size=8, salt=near.to_bytes(4, "big")).digest()
                            step = (max(near, nearest), min(near + STEP - 1, farthest))
                            ranges.append((*step, int.from_bytes(digest, "big", signed=True)))
                    for near, far, group in ranges:
                        after = data[place : place - near + LENGTH]
                        rows.append((group, key, place, near, far, r["known"], after, data[place - far : place][::-1]))
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.bool_(), pa.binary(), pa.binary()]
            columns = zip(*rows, strict=True) if rows else [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

    names = [column.split()[0] for column in SUFFIX.split(", ")]
    one_each = texts.join(asked.hint("shuffle_hash"), "text_key").select("_text", "text_key", "runs").dropDuplicates(["text_key"])
    return one_each.mapInArrow(cut, SUFFIX)


class PrefixLengths:
    """Common prefix of any two suffixes of a sorted list: the least one between neighbours."""

    def __init__(self, neighbours: np.ndarray):
        self.levels = [neighbours]
        while len(self.levels[-1]) > 1 << (len(self.levels) - 1):
            step = 1 << (len(self.levels) - 1)
            self.levels.append(np.minimum(self.levels[-1][:-step], self.levels[-1][step:]))

    def between(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """For places ``low < high`` in the list; ``neighbours[i]`` belongs to places ``i - 1`` and ``i``."""
        level = np.frexp(high - low)[1] - 1
        result = np.empty(len(low), dtype=self.levels[0].dtype)
        for k in np.unique(level):
            chosen = level == k
            values = self.levels[k]
            result[chosen] = np.minimum(values[low[chosen] + 1], values[high[chosen] - (1 << k) + 1])
        return result


def _matrix(column: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Byte strings as rows of equal width, and their lengths."""
    lengths = np.array([len(x) for x in column])
    matrix = np.zeros((len(column), width), dtype=np.uint8)
    matrix[np.arange(width) < lengths[:, None]] = np.frombuffer(b"".join(column), dtype=np.uint8)
    return matrix, lengths


def induce_repeats(
    key: np.ndarray, after: list[bytes], before: list[bytes], nearest: np.ndarray, farthest: np.ndarray
) -> np.ndarray:
    """Which strings of LENGTH bytes occur more than once.

    Rows are sorted by key and ``after``. Entry ``[i, x]`` of the result is true
    if the string that starts ``x`` bytes before anchor ``i`` also occurs
    elsewhere among the rows of its key.

    The order of suffixes that start one byte further left follows from the
    present one by a stable sort on that byte. Suffixes with the same bytes
    before the anchor form a class, in which the best match is a neighbour.
    """
    right, lengths = _matrix(after, LENGTH)
    left, _ = _matrix(before, REACH + 1)
    limit = np.minimum(lengths[1:], lengths[:-1])
    differ = right[1:] != right[:-1]
    common = np.where(differ.any(axis=1), differ.argmax(axis=1), LENGTH)
    neighbours = np.concatenate([[0], np.where(key[1:] == key[:-1], np.minimum(common, limit), 0)])
    prefix = PrefixLengths(neighbours)

    repeated = np.zeros((len(key), REACH + 1), dtype=bool)
    place = np.arange(len(key))
    group = np.concatenate([[0], np.cumsum(key[1:] != key[:-1])])
    for x in range(int(farthest.max()) + 1):
        if x:
            going = farthest[place] >= x
            place, group = place[going], group[going]
            order = np.argsort(group * 256 + left[place, x - 1], kind="stable")
            place, byte, group = place[order], left[place[order], x - 1], group[order]
            change = (group[1:] != group[:-1]) | (byte[1:] != byte[:-1])
        else:
            change = group[1:] != group[:-1]
        if not len(place):
            break
        group = np.concatenate([[0], np.cumsum(change)])
        together = np.flatnonzero(~change)
        if not len(together):
            break
        match = prefix.between(place[together], place[together + 1]) >= LENGTH - x
        repeated[place[together[match]], x] = True
        repeated[place[together[match] + 1], x] = True
        alone = np.bincount(group)[group] == 1
        place, group = place[~alone], group[~alone]
    reach = np.arange(REACH + 1)
    return repeated & (reach >= nearest[:, None]) & (reach <= farthest[:, None])


def _induced_spans(suffixes: DataFrame) -> DataFrame:
    """Spans of text covered by repeats, from the suffixes of anchors with different contexts."""

    def induce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            waiting.append(batch)
            if sum(b.num_rows for b in waiting) < BATCH_SUFFIXES:
                continue
            table = pa.Table.from_batches(waiting)
            keys = table["key"].to_numpy()
            whole = int(np.searchsorted(keys, keys[-1]))  # the last key may go on
            waiting = table.slice(whole).combine_chunks().to_batches()
            if whole:
                yield spans(table.slice(0, whole))
        if waiting and sum(b.num_rows for b in waiting):
            yield spans(pa.Table.from_batches(waiting))

    def spans(table: pa.Table) -> pa.RecordBatch:
        nearest, farthest = table["nearest"].to_numpy(), table["farthest"].to_numpy()
        texts = [table[c].to_pylist() for c in ("after", "before")]
        found = induce_repeats(table["key"].to_numpy(), *texts, nearest, farthest)
        found &= ~table["known"].to_numpy()[:, None]
        padded = np.pad(found, ((0, 0), (1, 1))).astype(np.int8)
        row, near = np.nonzero(np.diff(padded, axis=1) == 1)
        far = np.nonzero(np.diff(padded, axis=1) == -1)[1] - 1
        place = table["place"].to_numpy()[row]
        columns = [
            pa.array(table["text_key"].to_numpy()[row], pa.int64()),
            pa.array(place - far, pa.int32()),
            pa.array(place - near + LENGTH, pa.int32()),
        ]
        return pa.RecordBatch.from_arrays(columns, names=["text_key", "first", "end"])

    ordered = suffixes.repartition("key").sortWithinPartitions("key", "after")
    return ordered.mapInArrow(induce, "text_key long, first int, end int")


def _split_by_filter(texts: DataFrame, table: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Texts that may have a row in ``table``, by ``text_key``, and texts that certainly have none.

    One bit stands for each key. The bits have a fixed size at any number of
    texts, so they can be broadcast, and texts without a row need not be shuffled.
    """
    bit = F.pmod("text_key", F.lit(FILTER_BITS))
    marks = table.select((bit / ROW_BITS).cast("int").alias("_row"), (bit % ROW_BITS).alias("_bit"))
    marks = F.broadcast(marks.groupBy("_row").agg(F.bitmap_construct_agg("_bit").alias("_marks")))
    marked = texts.withColumns({"_row": (bit / ROW_BITS).cast("int"), "_bit": (bit % ROW_BITS).cast("int")})
    marked = marked.join(marks, "_row", "left")
    byte = F.substring("_marks", (F.col("_bit") / 8).cast("int") + 1, F.lit(1))
    found = F.getbit(F.conv(F.hex(byte), 16, 10).cast("long"), F.col("_bit") % 8) == 1
    found = F.coalesce(found, F.lit(False))
    return tuple(marked.where(side).select(*texts.columns) for side in (found, ~found))


def repeated_spans(docs: DataFrame, text: str = "text") -> DataFrame:
    """For every text with repeats, ``text_key`` (its hash) and ``spans``: ranges of bytes to remove."""
    content = F.coalesce(F.col(text).cast("string"), F.lit(""))
    texts = docs.select(F.xxhash64(content).alias("text_key"), content.alias("_text")).where(
        F.octet_length("_text") >= LENGTH
    )
    runs = stored(_runs(texts), "anchored-runs")
    contexts = runs.groupBy("anchor", "context").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("text_key", "place", "nearest", "farthest")).alias("run")
    )
    contexts = stored(
        contexts.join(
            contexts.groupBy("anchor").agg(F.count(F.lit(1)).alias("contexts"), F.sum("n").alias("total")), "anchor"
        ).where("total > 1"),
        "repeated-anchors",
    )
    # The same context elsewhere: all strings of the run are repeats.
    whole = runs.join(contexts.where("n > 1").select("anchor", "context"), ["anchor", "context"]).select(
        "text_key", (F.col("place") - F.col("farthest")).alias("first"), (F.col("place") - F.col("nearest") + LENGTH).alias("end")
    )
    # The same anchor in different contexts: one suffix of each is sorted with the others.
    run = F.struct("anchor", "run.place", "run.nearest", "run.farthest", (F.col("n") > 1).alias("known"),
                   (F.col("contexts") > GROUP_SUFFIXES).alias("many"))
    asked = contexts.where("contexts > 1").groupBy(F.col("run.text_key").alias("text_key")).agg(F.collect_list(run).alias("runs"))
    asked = stored(asked, "asked-anchors")
    holding, _ = _split_by_filter(texts, asked)
    induced = _induced_spans(_suffixes(holding, asked))
    return whole.union(induced).groupBy("text_key").agg(F.collect_set(F.struct("first", "end")).alias("spans"))


def remove_repeats(docs: DataFrame, text: str = "text", keep: list[str] | None = None, output: str | None = None) -> DataFrame:
    """Remove each byte covered by a string of 400 bytes that also starts anywhere else.

    Overlapping occurrences and occurrences in the same text count, and strings
    are judged on the input. Adds ``n_bytes``, ``n_removed``, ``n_spans``
    (maximal removed ranges) and ``kept_sha256`` (of the bytes that stay), and
    with ``output`` a column of that name with the remaining text, where a cut
    within a character leaves a replacement mark.

    Only texts that hold a repeat are shuffled, whatever the size of the corpus.

    A null text counts as empty. Repeated rows remove each other, an empty table
    stays empty, and columns with the names of new ones are replaced.
    """
    spans = stored(repeated_spans(docs, text), "repeated-spans")
    carried = list(docs.columns if keep is None else keep)
    content = F.coalesce(F.col(text).cast("string"), F.lit(""))
    source = docs.select(*carried, content.alias("_whole"), F.xxhash64(content).alias("text_key"))
    touched, whole = _split_by_filter(source, spans)
    joined = touched.join(spans.hint("shuffle_hash"), "text_key", "left")
    return _without_spans(joined.unionByName(whole, allowMissingColumns=True).drop("text_key"), carried, output)


def _without_spans(joined: DataFrame, carried: list[str], output: str | None) -> DataFrame:
    columns = "n_bytes long, n_removed long, n_spans long, kept_sha256 string" + (f", `{output}` string" if output else "")
    names = {c.split()[0].strip("`") for c in columns.split(", ")}
    carried = [c for c in carried if c not in names]
    schema = T.StructType([*joined.select(*carried).schema.fields, *T.StructType.fromDDL(columns).fields])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "_whole")):
            made: dict[str, list] = {name: [] for name in names}
            for whole, spans in zip(batch.column("_whole").to_pylist(), batch.column("spans").to_pylist(), strict=True):
                data, merged = whole.encode(), []
                for first, end in sorted((s["first"], s["end"]) for s in spans or ()):
                    if merged and first <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], end)
                    else:
                        merged.append([first, end])
                edges = [0, *(edge for span in merged for edge in span), len(data)]
                rest = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
                made["n_bytes"].append(len(data))
                made["n_removed"].append(len(data) - len(rest))
                made["n_spans"].append(len(merged))
                made["kept_sha256"].append(hashlib.sha256(rest).hexdigest())
                if output:
                    made[output].append(rest.decode(errors="replace"))
            arrays = [batch.column(c) for c in carried]
            arrays += [pa.array(made[f.name], batch_type(f)) for f in schema.fields[len(carried) :]]
            yield pa.RecordBatch.from_arrays(arrays, names=schema.names)

    def batch_type(field: T.StructField) -> pa.DataType:
        return pa.string() if isinstance(field.dataType, T.StringType) else pa.int64()

    return joined.select(*carried, "_whole", "spans").mapInArrow(cut, schema)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the text found elsewhere in the corpus, how much that was, and a hash of the rest."""
    return remove_repeats(load_table(spark, folder, "documents"), keep=["doc_id"], output="text")
