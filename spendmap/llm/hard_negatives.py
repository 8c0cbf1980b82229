"""Hard negatives for contrastive training, from exact integer inner products.

For an anchor and one of its positives (near rows of the same label), a hard
negative is a row of another label whose score comes close to the positive's.

Scores use Kronecker packing. Components are whole numbers. Those of several
candidates are shifted to be non-negative and placed side by side, in fields of
one wide integer that are broad enough for a whole inner product. One
multiplication by an anchor's component then serves all these candidates, and
the sum over the components holds every product in its own field. As long as the
integer has at most 53 bits it travels in a double, which holds it exactly and
which the matrix library multiplies fast; larger components use Python's
unbounded integers.

Anchors and candidates are cut into slabs of bounded size, and every slab of
anchors meets every slab of candidates in a task of its own. A task returns only
the best few rows for each anchor.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendmap.llm.storage import stored

# Whole numbers of up to this many bits are exact in a double.
DOUBLE_BITS = 53
# Fields of one unbounded integer.
WIDE_FIELDS = 8
# Scores beyond this are returned as this.
SCORE_LIMIT = 1 << 62
# Bytes that the vectors of a slab take as doubles.
SLAB_BYTES = 32 << 20
ANCHOR_BLOCK, CANDIDATE_BLOCK = 256, 4096


def packed_products(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Inner products of all rows of two matrices of whole numbers, as 64-bit integers.

    Products beyond 2^62 in either direction are set to that bound.
    """
    size = anchors.shape[1]
    bias_a, bias_c = (int(-min(0, m.min(initial=0))) for m in (anchors, candidates))
    top = size * (int(anchors.max(initial=0)) + bias_a) * (int(candidates.max(initial=0)) + bias_c)
    width = max(1, top.bit_length())
    fields = DOUBLE_BITS // width
    if not fields:
        fields = WIDE_FIELDS
        anchors, candidates = (np.array([[int(x) for x in row] for row in m], object).reshape(m.shape) for m in (anchors, candidates))
    groups = -(-len(candidates) // fields)
    shifted = np.zeros((groups * fields, size), dtype=candidates.dtype)
    shifted[: len(candidates)] = candidates + bias_c
    packed = sum(shifted[k * groups : (k + 1) * groups] * (1 << width * k) for k in range(fields))
    sums = (anchors + bias_a) @ packed.T
    if sums.dtype != object:
        sums = sums.astype(np.int64)
    scores = np.hstack([(sums >> width * k) & ((1 << width) - 1) for k in range(fields)])[:, : len(candidates)]
    # (a + s)(c + t) = ac + ta + sc + st, summed over the components.
    of_anchors, of_candidates = (m.sum(axis=1).astype(sums.dtype) for m in (anchors, candidates))
    scores = scores - bias_c * of_anchors[:, None] - bias_a * of_candidates - size * bias_a * bias_c
    return np.clip(scores, -SCORE_LIMIT, SCORE_LIMIT).astype(np.int64)


@dataclass
class Rows:
    """Ids, labels and whole-number vectors of a slab."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray

    @classmethod
    def read(cls, table: pa.Table, size: int, scale: float) -> Rows:
        """From Arrow; vectors shorter than ``size`` are filled up with zeros."""
        lists = table["vector"].combine_chunks()
        lengths = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
        vectors = np.zeros((len(lists), size))
        values = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        vectors[np.arange(size) < lengths[:, None]] = np.floor(values * scale)
        return cls(table["id"].to_numpy(), table["label"].to_numpy(), vectors)

    def blocks(self, rows: int) -> list[np.ndarray]:
        """Row numbers in blocks, each in id order.

        Rows with components of like size share a block, so a huge component
        widens the fields of few others.
        """
        largest = np.abs(self.vectors).max(axis=1, initial=0)
        order = np.lexsort((self.ids, np.frexp(largest)[1]))
        cuts = [order[start : start + rows] for start in range(0, len(order), rows)]
        return [cut[np.argsort(self.ids[cut], kind="stable")] for cut in cuts]


def _best(scores: np.ndarray, allowed: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``count`` highest allowed scores of each row; of equal ones, the first."""
    left = np.where(allowed, scores, np.iinfo(np.int64).min)
    every = np.arange(len(scores))
    rows, columns = [], []
    for _ in range(min(count, scores.shape[1])):
        column = left.argmax(axis=1)
        found = left[every, column] > np.iinfo(np.int64).min
        if not found.any():
            break
        rows.append(every[found])
        columns.append(column[found])
        left[every, column] = np.iinfo(np.int64).min
    none = np.zeros(0, dtype=np.int64)
    return np.concatenate([none, *rows]), np.concatenate([none, *columns])


def _share(scores: np.ndarray, percent: int, up: bool) -> np.ndarray:
    """``percent`` of whole-number scores, rounded up or down, without overflow."""
    rest = scores % 100 * percent
    return scores // 100 * percent + (-(-rest // 100) if up else rest // 100)


FOUND = "anchor_id bigint, positive_id bigint, positive_score bigint, id bigint, score bigint"


def _search_cell(anchors: pa.Table, candidates: pa.Table, count: int, scale: float, band: tuple[int, int] | None) -> pa.Table:
    """The best candidates of one slab for the anchors of another.

    Without ``band``, those of the anchor's own label. With it, for each of the
    anchor's positives those of other labels with a score in that band.
    """
    size = max(pc.max(pc.list_value_length(t["vector"])).as_py() or 0 for t in (anchors, candidates))
    a, c = Rows.read(anchors, size, scale), Rows.read(candidates, size, scale)
    if band is None:
        slots = np.zeros((1, len(a.ids)), dtype=np.int64)
        slot_scores, filled = slots, slots == 0
    else:
        lists = anchors["positives"].combine_chunks()
        lengths = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
        filled = np.arange(lengths.max()) < lengths[:, None]
        slots, slot_scores = (np.zeros(filled.shape, dtype=np.int64) for _ in range(2))
        for target, field in ((slots, "id"), (slot_scores, "score")):
            target[filled] = lists.flatten().field(field).to_numpy()
        slots, slot_scores, filled = slots.T, slot_scores.T, filled.T
        low, high = _share(slot_scores, band[0], up=True), _share(slot_scores, band[1], up=False)
    found = []
    for rows in a.blocks(ANCHOR_BLOCK):
        for columns in c.blocks(CANDIDATE_BLOCK):
            scores = packed_products(a.vectors[rows], c.vectors[columns])
            same = a.labels[rows][:, None] == c.labels[columns]
            for k in range(len(slots)):
                if band is None:
                    allowed = same & (a.ids[rows][:, None] != c.ids[columns])
                else:
                    allowed = ~same & (scores >= low[k, rows][:, None]) & (scores <= high[k, rows][:, None])
                    allowed &= filled[k, rows][:, None]
                row, column = _best(scores, allowed, count)
                place = rows[row]
                found.append((place, slots[k, place], slot_scores[k, place], c.ids[columns[column]], scores[row, column]))
    place, slot, slot_score, ids, scores = (np.concatenate(part) for part in zip(*found))
    order = np.lexsort((ids, -scores, slot, place))
    place, slot, slot_score, ids, scores = (part[order] for part in (place, slot, slot_score, ids, scores))
    # Keep the first ``count`` of each (anchor, positive): those whose ``count``-th predecessor is another's.
    keep = np.ones(len(place), dtype=bool)
    keep[count:] = (place[count:] != place[:-count]) | (slot[count:] != slot[:-count])
    columns = [a.ids[place], slot, slot_score, ids, scores]
    return pa.table([part[keep] for part in columns], names=[part.split()[0] for part in FOUND.split(", ")])


def _search(anchors: DataFrame, rows: DataFrame, slabs: tuple[int, int], count: int, scale: float, band=None) -> DataFrame:
    """Join every slab of anchors with every slab of rows, and keep the best of all cells."""
    anchor_slabs, row_slabs = slabs

    def slab(number: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(number)).cast("int")

    def every(number: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(number - 1)))

    left = anchors.withColumn("_a", slab(anchor_slabs)).withColumn("_r", every(row_slabs))
    right = rows.withColumn("_r", slab(row_slabs)).withColumn("_a", every(anchor_slabs))
    # Both sides read one table; new names for the columns of one keep Spark from mixing them up.
    right = right.select(*[F.col(c).alias(c) for c in right.columns])

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        if not len(left) or not len(right):
            return pa.table([pa.array([], pa.int64())] * 5, names=[part.split()[0] for part in FOUND.split(", ")])
        return _search_cell(left, right, count, scale, band)

    found = left.groupBy("_a", "_r").cogroup(right.groupBy("_a", "_r")).applyInArrow(run, FOUND)
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)


def hard_negatives(
    vectors: DataFrame,
    anchors: Column | str,
    positives: int = 5,
    negatives: int = 3,
    band: tuple[int, int] = (50, 95),
    scale: float = 256.0,
    key: str = "vec_id",
    label: str = "label",
    vector: str = "embedding",
) -> DataFrame:
    """Mine the highest-scoring rows of other labels that stay below each positive.

    The rows for which ``anchors`` is true are the anchors. An anchor's positives
    are its ``positives`` best other rows of the same label; for each of them,
    the ``negatives`` best rows of other labels follow whose score lies within
    ``band`` percent of the positive's. A score is the inner product of the
    components times ``scale``, rounded down. Equal scores go by the smaller id.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``; a pair without such a negative has no row.

    Rows with a null id, label or vector, or with a null or non-finite component,
    take no part. Of rows that share an id, the one with the smallest label, then
    vector, counts. Shorter vectors are filled up with zeros. Scores beyond 2^62
    count as 2^62. Other columns are ignored, and an empty table gives an empty
    result.
    """
    condition = F.expr(anchors) if isinstance(anchors, str) else anchors
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = vectors.where(F.col(key).isNotNull() & F.col(label).isNotNull() & finite)
    row = F.struct(F.col(label).cast("long").alias("label"), F.col(vector).alias("vector"), condition.alias("anchor"))
    single = usable.groupBy(F.col(key).cast("long").alias("id")).agg(F.min(row).alias("r"))
    rows = stored(single.select("id", "r.*"), "hard-negatives-vectors")

    values = F.size("vector") * 8
    total, chosen = rows.agg(F.sum(values), F.sum(F.when(F.col("anchor"), values))).first()
    # At least one task for each core, however small the table.
    row_slabs = max(rows.sparkSession.sparkContext.defaultParallelism, (total or 0) // SLAB_BYTES + 1)
    slabs = ((chosen or 0) // SLAB_BYTES + 1, row_slabs)

    picked, rows = rows.where("anchor").drop("anchor"), rows.drop("anchor")
    near = stored(
        _search(picked, rows, slabs, positives, scale).select("anchor_id", "id", "score"), "hard-negatives-positives"
    )
    pairs = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    return _search(picked.join(pairs, "id"), rows, slabs, negatives, scale, band).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
