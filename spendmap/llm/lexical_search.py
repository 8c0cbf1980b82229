"""Ranked word search: the best documents for each of many texts, exactly.

Documents and queries are sparse vectors over words, and a score is their inner
product, a whole-number form of BM25. Each task arranges its documents in ball
trees: a node knows the centre of its documents and the distance to the farthest.
No inner product inside a ball can exceed the centre's by more than that distance
times the query's length, so the search opens the most promising balls first and
stops when no ball left can beat the results it has. Bounds are rounded up, and
only scores computed in whole numbers decide.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendmap.llm.decontamination import word_codes
from spendmap.llm.storage import stored
from spendmap.llm.textbatch import owners, with_text_columns
from spendmap.sources.tables import load_table

# Query text handled in one pass over the documents; more takes several passes.
PASS_BYTES = 1 << 18
TREE_ROWS = 16384
LEAF_ROWS = 64
# Bits of a word's hash that a first, cheap test looks at.
SIEVE_BITS = 20


@dataclass
class Queries:
    """The queries of a pass, as one sparse vector each over the sorted ``vocabulary``."""

    vocabulary: np.ndarray
    starts: np.ndarray
    terms: np.ndarray
    repeats: np.ndarray
    weights: np.ndarray = field(default_factory=lambda: np.zeros(0, dtype=np.int64))
    lengths: np.ndarray = field(default_factory=lambda: np.zeros(0))

    @classmethod
    def read(cls, texts: list[str | None]) -> Queries:
        codes, bounds = word_codes(pa.array(texts, pa.string()))
        vocabulary, terms = np.unique(codes, return_inverse=True)
        pairs, repeats = np.unique(np.column_stack([owners(bounds), terms.reshape(-1)]), axis=0, return_counts=True)
        starts = np.searchsorted(pairs[:, 0], np.arange(len(texts) + 1))
        return cls(vocabulary, starts, pairs[:, 1], repeats)

    def weigh(self, documents: int, frequencies: dict[int, int]) -> None:
        """Give each term its weight: the rarer, the heavier."""
        rarity = [
            math.floor(1000 * math.log((2 * documents + 2) / (2 * frequencies.get(t, 0) + 1)))
            for t in range(len(self.vocabulary))
        ]
        self.weights = np.array(rarity, dtype=np.int64)[self.terms] * self.repeats
        cuts = zip(self.starts, self.starts[1:])
        self.lengths = np.sqrt([np.sum(self.weights[a:b].astype(float) ** 2) for a, b in cuts])

    def products(self, point: np.ndarray) -> np.ndarray:
        """Inner product of every query with one dense vector."""
        sums = np.append(0.0, np.cumsum(self.weights * point[self.terms]))
        return sums[self.starts[1:]] - sums[self.starts[:-1]]


@dataclass
class Documents:
    """Sparse vectors of documents, none of them empty."""

    ids: np.ndarray
    sizes: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def pick(self, chosen: np.ndarray) -> Documents:
        inside = np.repeat(chosen, self.sizes)
        return Documents(self.ids[chosen], self.sizes[chosen], self.terms[inside], self.values[inside])

    def row(self, place: int, dimensions: int) -> np.ndarray:
        start = int(self.sizes[:place].sum())
        inside = slice(start, start + int(self.sizes[place]))
        return np.bincount(self.terms[inside], self.values[inside], dimensions)

    def products(self, point: np.ndarray) -> np.ndarray:
        """Inner product of every document with one dense vector; exact for whole numbers."""
        starts = np.cumsum(self.sizes) - self.sizes
        return np.add.reduceat(point[self.terms] * self.values, starts)

    def halves(self, squares: np.ndarray, dimensions: int) -> np.ndarray:
        """Which documents lie nearer to one of two far-apart documents than to the other; always half of them."""
        far = int(np.argmax(squares - 2 * self.products(self.row(0, dimensions))))
        to_far = self.products(self.row(far, dimensions))
        opposite = int(np.argmax(squares - 2 * to_far))
        order = np.argsort(self.products(self.row(opposite, dimensions)) - to_far, kind="stable")
        chosen = np.zeros(len(self.ids), dtype=bool)
        chosen[order[: len(order) // 2]] = True
        return chosen


@dataclass
class Ball:
    """A node: for every query, a bound that no document inside exceeds."""

    bounds: np.ndarray
    leaf: Documents | None
    parts: tuple[Ball, ...] = ()

    @classmethod
    def build(cls, documents: Documents, queries: Queries) -> Ball:
        dimensions = len(queries.vocabulary)
        centre = np.bincount(documents.terms, documents.values, dimensions) / len(documents.ids)
        starts = np.cumsum(documents.sizes) - documents.sizes
        squares = np.add.reduceat(documents.values.astype(float) ** 2, starts)
        middle = float(centre @ centre)
        distances = squares - 2 * documents.products(centre) + middle
        # Differences of large squares lose digits: widen the ball by more than they can lose.
        radius = math.sqrt(max(0.0, float(distances.max())) + 1e-9 * (float(squares.max()) + middle))
        products = queries.products(centre)
        slack = 1e-9 * float(np.abs(queries.weights * centre[queries.terms]).sum()) + 1
        bounds = (products + queries.lengths * radius) * (1 + 1e-9) + slack
        if len(documents.ids) <= LEAF_ROWS:
            return cls(bounds, documents)
        chosen = documents.halves(squares, dimensions)
        return cls(bounds, None, tuple(cls.build(documents.pick(side), queries) for side in (chosen, ~chosen)))


def best_first(tree: Ball, query: int, point: np.ndarray, best: list[tuple[int, int]], count: int) -> list[tuple[int, int]]:
    """The ``count`` best (score, -id) of ``best`` and the tree's documents, best first."""
    waiting = [(-tree.bounds[query], 0, tree)]
    pushed = 0
    while waiting:
        bound, _, ball = heapq.heappop(waiting)
        # An equal score with a smaller id would still count.
        least = best[-1][0] if len(best) == count else 1
        if -bound < least:
            break
        if ball.leaf is None:
            for part in ball.parts:
                pushed += 1
                heapq.heappush(waiting, (max(bound, -part.bounds[query]), pushed, part))
            continue
        scores = ball.leaf.products(point)
        good = np.flatnonzero(scores >= least)
        if len(good):
            found = zip(scores[good].tolist(), (-ball.leaf.ids[good]).tolist())
            best = sorted([*best, *found], reverse=True)[:count]
    return best


def _vectors(docs: DataFrame, queries: Queries, text: str, key: str) -> DataFrame:
    """Number of words of each document, and how often the queries' words occur in it."""
    shared = docs.sparkSession.sparkContext.broadcast(queries.vocabulary)

    def compute(column: pa.Array) -> dict[str, object]:
        vocabulary = shared.value
        codes, bounds = word_codes(column)
        sieve = np.zeros(1 << SIEVE_BITS, dtype=bool)
        sieve[vocabulary >> np.uint64(64 - SIEVE_BITS)] = True
        maybe = np.flatnonzero(sieve[codes >> np.uint64(64 - SIEVE_BITS)])
        term = np.minimum(np.searchsorted(vocabulary, codes[maybe]), max(0, len(vocabulary) - 1))
        known = vocabulary[term] == codes[maybe] if len(vocabulary) else np.zeros(0, dtype=bool)
        text = np.searchsorted(bounds, maybe[known], side="right") - 1
        width = max(1, len(vocabulary))
        pairs, counts = np.unique(text * width + term[known], return_counts=True)
        cuts = pa.array(np.searchsorted(pairs, np.arange(len(bounds)) * width), pa.int32())
        return {
            "n_words": np.diff(bounds),
            "terms": pa.ListArray.from_arrays(cuts, pa.array(pairs % width, pa.int32())),
            "counts": pa.ListArray.from_arrays(cuts, pa.array(counts, pa.int32())),
        }

    ids = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return with_text_columns(ids, "n_words long, terms array<int>, counts array<int>", compute, keep=["doc_id"])


def _search(vectors: DataFrame, queries: Queries, documents: int, words: int, count: int) -> DataFrame:
    """The best documents of each task for every query, as (query, doc_id, score)."""
    shared = vectors.sparkSession.sparkContext.broadcast(queries)

    def read(batches: list[pa.RecordBatch]) -> Documents:
        table = pa.Table.from_batches(batches)
        columns = {n: table[n].combine_chunks() for n in table.column_names}
        sizes = np.diff(columns["terms"].offsets.to_numpy())
        counts = columns["counts"].flatten().to_numpy().astype(np.int64)
        share = 25 + 75 * columns["n_words"].to_numpy() * documents // words
        values = 1_000_000_000 * counts // (1000 * counts + 8 * np.repeat(share, sizes))
        return Documents(columns["doc_id"].to_numpy(), sizes, columns["terms"].flatten().to_numpy(), values)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = shared.value
        best: list[list[tuple[int, int]]] = [[] for _ in queries.lengths]
        point = np.zeros(len(queries.vocabulary), dtype=np.int64)

        def search(waiting: list[pa.RecordBatch]) -> None:
            tree = Ball.build(read(waiting), queries)
            for query in range(len(best)):
                inside = slice(queries.starts[query], queries.starts[query + 1])
                point[queries.terms[inside]] = queries.weights[inside]
                best[query] = best_first(tree, query, point, best[query], count)
                point[queries.terms[inside]] = 0

        waiting, rows = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, TREE_ROWS):
                part = batch.slice(start, TREE_ROWS)
                if rows + part.num_rows > TREE_ROWS:
                    search(waiting)
                    waiting, rows = [], 0
                waiting.append(part)
                rows += part.num_rows
        if rows:
            search(waiting)
        found = [(query, -negative, score) for query, top in enumerate(best) for score, negative in top]
        columns = zip(*found) if found else [[], [], []]
        types = (pa.int32(), pa.int64(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["query", "doc_id", "score"])

    usable = vectors.where("size(terms) > 0 and doc_id is not null")
    return usable.mapInArrow(run, "query int, doc_id long, score long")


def ranked_documents(
    docs: DataFrame, items: DataFrame, count: int = 10, text: str = "text", key: str = "doc_id"
) -> DataFrame:
    """The ``count`` documents with the highest BM25 score for each item's text.

    ``items`` has ``item_id`` and ``text``. Returns ``item_id, rank, doc_id,
    score``, ranks from 1; equal scores go by the smaller id. Words are runs of
    letters and digits, and of all characters beyond ASCII; only A-Z are
    lower-cased. With N documents that have words and a term in df of them, the
    term weighs ``floor(1000 ln((2N+2) / (2df+1)))``, once for each time it occurs
    in the item. The document's part is ``10^9 tf div (1000 tf + 8m)``, where m is
    25 plus 75 times its length relative to the mean.

    Only documents with a score above 0 are returned. Documents without an id
    count for N and df but are never returned; repeated documents and repeated
    items are each ranked. Null and empty texts match nothing, and an empty table
    on either side gives an empty result. Other columns are ignored.

    The documents are read once for each 256 KB of items. Only their words that
    occur in items are stored, and no text is shuffled.
    """
    spark = docs.sparkSession
    id_field = items.schema["item_id"]
    schema = T.StructType([T.StructField("query", T.IntegerType()), T.StructField("item_id", id_field.dataType)])
    items = items.select("item_id", F.col("text").cast("string"))
    size = items.agg(F.sum(F.length(F.col("text").cast("binary")))).first()[0] or 0
    passes = size // PASS_BYTES + 1
    part = F.pmod(F.xxhash64("text"), F.lit(passes))
    ranks = T.StructType.fromDDL("rank int, doc_id long, score long")
    results = spark.createDataFrame([], T.StructType([id_field, *ranks.fields]))
    for k in range(passes):
        rows = items.where(part == k).collect()
        queries = Queries.read([row.text for row in rows])
        vectors = stored(_vectors(docs, queries, text, key), "lexical-search")
        documents, words = vectors.agg(F.count(F.when(F.col("n_words") > 0, 1)), F.sum("n_words")).first()
        if not documents:
            continue
        held = vectors.select(F.explode("terms").alias("term")).groupBy("term").count()
        queries.weigh(documents, {row["term"]: row["count"] for row in held.collect()})
        best = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        found = _search(vectors, queries, documents, words, count).withColumn("rank", F.row_number().over(best))
        names = spark.createDataFrame([(i, row.item_id) for i, row in enumerate(rows)], schema)
        found = found.where(F.col("rank") <= count).join(F.broadcast(names), "query")
        results = results.union(found.select("item_id", "rank", "doc_id", "score"))
    return results


def benchmark_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_documents(load_table(spark, folder, "documents"), load_table(spark, folder, "benchmark"))
