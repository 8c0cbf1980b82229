"""Groups of documents whose shingle sets have a Jaccard similarity of 0.8 or more.

An exact join by partitioning the universe of shingles. Shingle hashes are cut
into segments, so many for a band of set sizes that two similar sets differ in
fewer elements than there are segments: by the pigeonhole principle they agree
on one whole segment, whose hash is a signature that both emit. A set with too
few filled segments also emits them with one element left out, which tolerates
one more difference each. Documents that share enough signatures are compared
exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendmap.llm.components import connected_components
from spendmap.llm.storage import stored
from spendmap.llm.textbatch import (
    BASE,
    BLANKS,
    TO_LOWER,
    TextBlock,
    mix,
    owners,
    range_hashes,
    slices,
    window_hashes,
    windows_inside,
)
from spendmap.operators.geo import broadcast_if_small
from spendmap.sources.tables import load_table

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
# Signatures that a task gathers before it sends them on.
SEND_SIGNATURES = 500_000
# Shingles compared in one task; larger families are compared in pairs of parts.
PART_SHINGLES = 2_000_000
# Documents to compare, up to which their ids are broadcast instead of shuffling the texts to them.
BROADCAST_ROWS = 2_000_000
# Signatures travel with their upper 48 bits. Two that fall together only add a comparison.
UNUSED_BITS = np.uint64(16)
# The largest number of signatures to share that a slot holds; asking for fewer loses no partner.
MOST_SHARED = (1 << 15) - 1


def shingle_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles of each text, in ascending order, and each text's first index."""
    block = TextBlock(column)
    block.data = TO_LOWER[block.data]
    starts, ends, bounds = block.words(BLANKS)
    words = range_hashes(block.data, starts, ends)
    inner = windows_inside(bounds, SHINGLE_WORDS)
    shingles, owner = [window_hashes(words, SHINGLE_WORDS)[inner]], [owners(bounds)[inner]]
    for size in range(1, SHINGLE_WORDS):  # a text of fewer words is one shingle
        short = np.flatnonzero(np.diff(bounds) == size)
        shingles.append(window_hashes(words, size)[bounds[short]] if len(short) else inner[:0].astype(np.uint64))
        owner.append(short)
    shingles, owner = np.concatenate(shingles), np.concatenate(owner)
    order = np.lexsort((shingles, owner))
    shingles, owner = shingles[order], owner[order]
    new = np.ones(len(shingles), dtype=bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])
    return shingles[new], np.searchsorted(owner[new], np.arange(len(block) + 1))


def set_keys(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A 64-bit key of each set; equal sets have equal keys."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles ^ np.uint64(BASE)), dtype=np.uint64)])
    return mix(sums[bounds[1:]] - sums[bounds[:-1]] + np.diff(bounds).astype(np.uint64))


def signatures(shingles: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Signatures of every set: their values, owners, and slots.

    Band ``b`` holds sets of 2^b up to 2^(b+1) shingles. A set also joins the
    band below if a similar set there could be a quarter smaller. In a band,
    similar sets differ in at most 2^(b-1) shingles, and in at most a quarter of
    the smaller one's.

    A slot is ``2 * least + below``: a set that has a partner in the band
    (``below``: the one under its own) shares at least ``least`` signatures.
    It fits into 16 bits.
    """
    sizes = np.diff(bounds)
    own_band = np.floor(np.log2(np.maximum(sizes, 1))).astype(np.int64)
    values, holders, slots = [], [], []
    for below in (0, 1):
        band = own_band - below
        taking = (sizes > 0) & (band >= 0)
        if below:
            taking &= 4 * sizes <= 5 * 2**own_band
        segments = np.ceil(0.55 * 2.0**band).astype(np.int64) + 2
        difference = np.minimum(sizes // 4, np.floor(2.0 ** (band - 1)).astype(np.int64))
        owner = np.repeat(np.arange(len(sizes)), sizes)
        chosen = taking[owner]
        mine, owner = shingles[chosen], owner[chosen]
        if not len(mine):
            continue
        # Shingles ascend within a set, so each segment is one stretch.
        segment = (mine >> np.uint64(32)) * segments[owner].astype(np.uint64) >> np.uint64(32)
        first = np.ones(len(mine), dtype=bool)
        first[1:] = (segment[1:] != segment[:-1]) | (owner[1:] != owner[:-1])
        starts = np.flatnonzero(first)
        codes = mix(mine)
        label = segment * np.uint64(BASE) + mix(band[owner].astype(np.uint64) + np.uint64(1))
        totals = np.add.reduceat(codes, starts)
        filled = np.bincount(owner[starts], minlength=len(sizes))
        least = np.clip(filled - difference, 1, MOST_SHARED)
        values.append(mix(totals + label[starts]))
        holders.append(owner[starts])

        # Too few filled segments for the pigeonhole: leave one element out of those with two or more.
        scarce = (filled <= difference) & taking
        if scarce.any():
            place = np.cumsum(first) - 1
            length = np.diff(np.append(starts, len(mine)))
            dropped = np.flatnonzero(scarce[owner] & (length[place] > 1))
            values.append(mix(totals[place[dropped]] - codes[dropped] + label[dropped]))
            holders.append(owner[dropped])
            plural = np.bincount(owner[starts[length > 1]], minlength=len(sizes))
            lone = np.flatnonzero((scarce & (filled + plural <= difference))[owner])
            values.append(mix(codes[lone] + mix(band[owner[lone]].astype(np.uint64) + np.uint64(77))))
            holders.append(owner[lone])
        slots += [2 * least[h] + below for h in holders[len(slots) :]]
    if not values:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(values), np.concatenate(holders), np.concatenate(slots)


def _signature_table(docs: DataFrame, key: str, text: str) -> DataFrame:
    """One row for each document, and one for each signature that two or more different sets share.

    Documents have ``doc``, ``size`` and ``set``; signatures ``signature``,
    ``set`` and ``slot``. Signatures travel packed in arrays, by range of their
    values, and each task keeps those that occur in more than one set.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Several ranges for each partition, so that hashing their numbers spreads them evenly.
    parts = 8 * partitions

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []
        for batch in batches:
            for part in slices(batch, "_text"):
                shingles, bounds = shingle_sets(part.column("_text"))
                keys = set_keys(shingles, bounds)
                values, holders, slots = signatures(shingles, bounds)
                waiting.append(np.column_stack([values >> UNUSED_BITS, keys[holders], slots.astype(np.uint64)]))
                known = part.column("_doc").is_valid().to_numpy(zero_copy_only=False)
                ids = part.column("_doc").fill_null(0).to_numpy(zero_copy_only=False)[known]
                table = [ids.astype(np.int64), np.diff(bounds)[known], keys[known]]
                number = int(keys[0] % np.uint64(parts))
                yield _blobs([(number, True, *[values.tobytes() for values in table])])
                if sum(map(len, waiting)) > SEND_SIGNATURES:
                    yield _blobs(_by_part(waiting, parts))
                    waiting = []
        if waiting:
            yield _blobs(_by_part(waiting, parts))

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[np.ndarray] = []
        for batch in batches:
            for row in batch.to_pylist():
                first, second, third = row["a"], row["b"], row["c"]
                if row["documents"]:
                    yield _rows(
                        doc=np.frombuffer(first, np.int64),
                        size=np.frombuffer(second, np.int64),
                        set=np.frombuffer(third, np.int64),
                    )
                else:
                    columns = [_unpacked(first), np.frombuffer(second, np.uint64), np.frombuffer(third, np.uint16)]
                    found.append(np.column_stack(columns))
        if found:
            rows = _distinct(np.concatenate(found))
            same = rows[1:, 0] == rows[:-1, 0]
            shared = rows[np.append(same, False) | np.insert(same, 0, False)].view(np.int64)
            for start in range(0, len(shared), 100_000):
                values = shared[start : start + 100_000]
                yield _rows(signature=values[:, 0], set=values[:, 1], slot=values[:, 2])

    source = docs.select(F.col(key).cast("long").alias("_doc"), F.col(text).cast("string").alias("_text"))
    packed = source.mapInArrow(emit, "part int, documents boolean, a binary, b binary, c binary")
    return packed.repartition(partitions, "part").mapInArrow(
        collect, "doc long, size long, set long, signature long, slot long"
    )


def _distinct(rows: np.ndarray) -> np.ndarray:
    """Distinct rows of (signature, set, slot), by signature; equal sets come from copies of a text."""
    rows = rows[np.lexsort((rows[:, 1], rows[:, 0]))]
    new = np.ones(len(rows), dtype=bool)
    new[1:] = (rows[1:, :2] != rows[:-1, :2]).any(axis=1)
    return rows[new]


def _by_part(waiting: list[np.ndarray], parts: int) -> list[tuple]:
    rows = _distinct(np.concatenate(waiting))
    number = ((rows[:, 0] >> UNUSED_BITS) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
    cuts = np.searchsorted(number, np.arange(parts + 1))
    return [
        (k, False, _packed(rows[i:j, 0]), rows[i:j, 1].tobytes(), rows[i:j, 2].astype(np.uint16).tobytes())
        for k, (i, j) in enumerate(zip(cuts[:-1], cuts[1:], strict=True))
        if j > i
    ]


def _packed(values: np.ndarray) -> bytes:
    """Ascending 48-bit values: all lower halves, then all upper ones, which repeat and so compress well."""
    return values.astype(np.uint32).tobytes() + (values >> np.uint64(32)).astype(np.uint16).tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    count = len(data) // 6
    upper = np.frombuffer(data, np.uint16, offset=4 * count).astype(np.uint64)
    return upper << np.uint64(32) | np.frombuffer(data, np.uint32, count)


def _blobs(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int32(), pa.bool_(), pa.binary(), pa.binary(), pa.binary()]
    columns = [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
    return pa.RecordBatch.from_arrays(columns, names=["part", "documents", "a", "b", "c"])


def _rows(**columns: np.ndarray) -> pa.RecordBatch:
    names = ["doc", "size", "set", "signature", "slot"]
    length = len(next(iter(columns.values())))
    arrays = [pa.array(columns[n], pa.int64()) if n in columns else pa.nulls(length, pa.int64()) for n in names]
    return pa.RecordBatch.from_arrays(arrays, names=names)


def _families(shared: DataFrame) -> DataFrame:
    """Connect the sets that share a signature: for every set ``a``, the smallest ``b`` of its family.

    A set must share a least number of signatures to have a partner. Sets below
    it are left out first, twice. Of the others, each leaves out its most frequent
    signatures, one fewer than that number: by a common order of all signatures,
    the last one that a set and its partner share stays in both. So passages that
    many documents quote do not tie those together.
    """
    of_set, holding = Window.partitionBy("set", "slot"), Window.partitionBy("signature")
    for _ in range(2):
        enough = shared.withColumn("n", F.count(F.lit(1)).over(of_set)).where("n >= shiftright(slot, 1)").drop("n")
        frequent = enough.withColumn("holders", F.count(F.lit(1)).over(holding)).where("holders > 1")
        shared = frequent.drop("holders")
    order = of_set.orderBy(F.desc("holders"), F.desc("signature"))
    rare = frequent.withColumn("place", F.row_number().over(order)).where("place >= shiftright(slot, 1)")
    pairs = rare.select("signature", F.col("set").alias("a")).withColumn("b", F.min("a").over(holding))
    return connected_components(pairs.select("a", "b"), "families")


def links_within(keys: np.ndarray, sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Tie together the linked sets of a family: pairs of keys with the same components as all links.

    A set is compared with all others through lists of the holders of each
    shingle. Once all sets not yet compared lie in one component, no further
    link can change the result.
    """
    sizes = np.array([len(s) for s in sets])
    _, shingle = np.unique(np.concatenate(sets), return_inverse=True)
    holder = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(shingle, kind="stable")
    holders, first = holder[order], np.concatenate([[0], np.cumsum(np.bincount(shingle))])
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    component = np.arange(len(sets))
    waiting = np.ones(len(sets), dtype=bool)
    left, right = [], []
    while True:
        rest = np.flatnonzero(waiting)
        members = np.bincount(component[rest], minlength=len(sets))
        outside = rest[component[rest] != np.argmax(members)]
        if not len(outside):
            break
        i = outside[0]
        own = shingle[bounds[i] : bounds[i + 1]]
        start, number = first[own], first[own + 1] - first[own]
        places = np.arange(number.sum()) + np.repeat(start - np.cumsum(number) + number, number)
        common = np.bincount(holders[places], minlength=len(sets))
        linked = np.flatnonzero(100 * common >= SIMILAR_PERCENT * (sizes[i] + sizes - common))
        waiting[i] = False
        new = linked[component[linked] != component[i]]
        joined, example = np.unique(component[new], return_index=True)
        left += [i] * len(joined)
        right += new[example].tolist()
        component[np.isin(component, joined)] = component[i]
    return keys[np.array(left, dtype=np.int64)], keys[np.array(right, dtype=np.int64)]


def _links(docs: DataFrame, sets: DataFrame, families: DataFrame, key: str, text: str) -> DataFrame:
    """Exact links ``(a, b)`` between sets, enough to connect all that are linked."""
    spark = docs.sparkSession
    members = families.select(F.col("a").alias("set"), F.col("b").alias("family"))
    members = members.union(families.select("b", "b").distinct()).join(sets, "set")
    totals = members.groupBy("family").agg(F.sum("size").alias("total"))
    parts = F.ceil(F.col("total") / PART_SHINGLES).cast("int")
    members = members.join(totals.select("family", parts.alias("parts")), "family").select("doc", "set", "family", "parts")
    members, _ = broadcast_if_small(stored(members, "family-members"), BROADCAST_ROWS)
    texts = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).cast("string").alias("_text"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "_text"):
                shingles, bounds = shingle_sets(part.column("_text"))
                blobs = [shingles[i:j].tobytes() for i, j in zip(bounds[:-1], bounds[1:], strict=True)]
                columns = [part.column(c) for c in ("family", "parts", "set")]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(blobs, pa.binary())], names=names)

    def compare(group: pa.Table) -> pa.Table:
        keys, places = np.unique(group["set"].to_numpy(), return_index=True)
        blobs = group["shingles"]
        left, right = links_within(keys, [np.frombuffer(blobs[int(i)].as_py(), np.uint64) for i in places])
        return pa.table({"a": pa.array(left, pa.int64()), "b": pa.array(right, pa.int64())})

    names = ["family", "parts", "set", "shingles"]
    packed = texts.join(members, "doc").select("family", "parts", "set", "_text")
    packed = packed.mapInArrow(pack, "family long, parts int, set long, shingles binary")
    # Every two parts of a large family meet in one task; a small family is one part.
    own = F.pmod(F.xxhash64("set"), F.col("parts")).cast("int")
    placed = packed.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    placed = placed.select("family", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "set", "shingles")
    return placed.groupBy("family", "i", "j").applyInArrow(compare, "a long, b long")


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents that are linked, directly or through others, by a similarity of 0.8 or more.

    Returns ``doc_id``, ``n_shingles`` (distinct five-word shingles of the
    lower-cased text; fewer words are one shingle) and ``component_id``, the
    smallest id of the group. Similarity is the Jaccard index of the shingle
    sets, computed exactly.

    A text without words, or a null one, has no shingles and is a group of its
    own. Repeated rows are copies like any other. Rows with a null id are left
    out, other columns are not read, and an empty table gives an empty result.
    """
    table = stored(_signature_table(docs, key, text), "signatures")
    documents = table.where("doc is not null").select("doc", "size", "set")
    filled = documents.where("size > 0")
    sets = filled.groupBy("set").agg(F.min("doc").alias("doc"), F.first("size").alias("size"))
    families = _families(table.where("signature is not null").select("signature", "set", "slot"))
    linked = connected_components(_links(docs, sets, families, key, text), "linked-sets")
    roots = sets.join(linked, sets["set"] == linked["a"], "left").select(
        "set", "doc", F.coalesce("b", "set").alias("root")
    )
    smallest = roots.groupBy("root").agg(F.min("doc").alias("component_id"))
    groups = roots.join(smallest, "root").select("set", "component_id")
    alone = documents.where("size = 0").select("doc", "size", F.col("doc").alias("component_id"))
    return (
        filled.join(groups, "set")
        .select("doc", "size", "component_id")
        .union(alone)
        .select(F.col("doc").alias(key), F.col("size").alias("n_shingles"), "component_id")
    )


def without_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Keep the document with the smallest id of each group, with all its columns.

    Rows without an id stay, as do repeated rows of a kept id.
    """
    groups = near_duplicate_groups(docs, key, text)
    dropped = stored(groups.where(F.col(key) != F.col("component_id")).select(F.col(key).alias("_dropped")), "duplicates")
    dropped, _ = broadcast_if_small(dropped.distinct(), BROADCAST_ROWS)
    return docs.join(dropped, docs[key].cast("long") == dropped["_dropped"], "left_anti")


def document_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicate_groups(load_table(spark, folder, "documents"))
