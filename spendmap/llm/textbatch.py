"""Vectorised text handling inside Spark tasks.

Spark hands each task Arrow batches. The functions here see a batch as one
array of UTF-8 bytes with document offsets, so words, lines and n-grams of many
texts are found with a few array operations instead of a loop per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text that is handled at a time; the arrays made from it take up to a hundred times as much memory.
SLICE_BYTES = 1 << 18

# Odd multiplier of the polynomial hashes, and its inverse modulo 2^64.
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


def byte_table(members: bytes) -> np.ndarray:
    """Boolean lookup table, true for the given byte values."""
    table = np.zeros(256, dtype=bool)
    table[np.frombuffer(members, dtype=np.uint8)] = True
    return table


NEWLINE = 0x0A
BLANKS = byte_table(bytes([0x20, *range(0x09, 0x0E)]))
TO_LOWER = np.arange(256, dtype=np.uint8)
TO_LOWER[ord("A") : ord("Z") + 1] += 32

_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse, at least ``size`` of each."""
    global _powers, _inverses
    if len(_powers) < size:
        size = max(size, SLICE_BYTES + 1024)
        factors = np.full(size, BASE, dtype=np.uint64)
        factors[0] = 1
        _powers = np.cumprod(factors, dtype=np.uint64)
        factors[1:] = BASE_INVERSE
        _inverses = np.cumprod(factors, dtype=np.uint64)
    return _powers, _inverses


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``data[start:end]`` for every pair; equal bytes give equal hashes."""
    powers, inverses = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(BYTE_CODES[data] * powers[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts] + (ends - starts).astype(np.uint64))


class TextBlock:
    """Several texts side by side: ``data[offsets[i]:offsets[i + 1]]`` is text ``i`` in UTF-8.

    A null text is an empty one.
    """

    def __init__(self, column: pa.Array):
        column = pc.fill_null(column.cast(pa.large_binary()), b"")
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
        self.offsets = bounds - bounds[0] if len(bounds) else np.zeros(1, dtype=np.int64)
        everything = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
        self.data = everything[bounds[0] : bounds[-1]] if len(bounds) else everything[:0]

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """Sum of a value per byte over each text."""
        sums = np.zeros(len(self.data) + 1, dtype=np.int64)
        np.cumsum(flags, out=sums[1:])
        return sums[self.offsets[1:]] - sums[self.offsets[:-1]]

    def words(self, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Maximal runs of bytes outside ``separators`` that stay within one text.

        Returns start and end positions, and for each text the index of its
        first word (one entry more than texts, like the offsets).
        """
        inside = ~separators[self.data]
        if not len(inside):
            none = np.zeros(0, dtype=np.int64)
            return none, none, np.zeros(len(self.offsets), dtype=np.int64)
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        last = inside.copy()
        last[:-1] &= ~inside[1:]
        edges = self.offsets[(self.offsets > 0) & (self.offsets < len(inside))]
        first[edges] = inside[edges]
        last[edges - 1] = inside[edges - 1]
        starts = np.flatnonzero(first)
        return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, self.offsets)


def owners(bounds: np.ndarray) -> np.ndarray:
    """For each element the index of the text that holds it, from first-element indexes."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def window_hashes(codes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` consecutive codes (as if there were no text borders)."""
    count = max(0, len(codes) - width + 1)
    total = np.full(count, width, dtype=np.uint64)
    for k in range(width):
        total = total * np.uint64(BASE) + codes[k : k + count]
    return mix(total)


def windows_inside(bounds: np.ndarray, width: int) -> np.ndarray:
    """Indexes of the windows of ``width`` elements that lie within one text."""
    inside = np.ones(int(bounds[-1]), dtype=bool)
    for k in range(1, width):
        last = bounds[1:] - k
        inside[last[last >= bounds[:-1]]] = False
    return np.flatnonzero(inside)


def slices(batch: pa.RecordBatch, text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds at most ``limit`` bytes of text, or a single row."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = int(ends[start - 1]) if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def with_text_columns(
    docs: DataFrame,
    columns: str,
    compute: Callable[[pa.Array], dict[str, object]],
    text: str = "text",
    keep: list[str] | None = None,
    where: str | None = None,
) -> DataFrame:
    """Add columns computed from whole texts, in Arrow batches and without a shuffle.

    ``compute`` gets the text column of a part of a batch and returns the new
    columns, named and typed as in the DDL string ``columns``. ``keep`` names
    the columns to carry along (default: all); only those and the text are
    read. A column that has the name of a new one is replaced. With ``where``,
    only rows for which that new boolean column is true are returned.
    """
    added = T.StructType.fromDDL(columns)
    names = {f.name.lower() for f in added.fields}
    carried = [c for c in (docs.columns if keep is None else keep) if c.lower() not in names]
    source = docs.select(*[F.col(f"`{c}`") for c in carried], F.col(text).cast("string").alias("_text"))
    schema = T.StructType([*source.select(*[f"`{c}`" for c in carried]).schema.fields, *added.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "_text"):
                made = compute(part.column("_text"))
                arrays = [part.column(c) for c in carried]
                arrays += [_arrow(made[f.name], f.dataType) for f in added.fields]
                result = pa.RecordBatch.from_arrays(arrays, names=[f.name for f in schema.fields])
                yield result.filter(result.column(where)) if where else result
        pa.default_memory_pool().release_unused()  # the worker process may idle before its next task

    return source.mapInArrow(run, schema)


def _arrow(values: object, kind: T.DataType) -> pa.Array:
    from pyspark.sql.pandas.types import to_arrow_type

    wanted = to_arrow_type(kind)
    return values.cast(wanted) if isinstance(values, pa.Array) else pa.array(values, type=wanted)
