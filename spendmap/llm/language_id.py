"""Language of web pages from three kinds of evidence.

A page's text gives a likelihood for each language from byte n-grams counted
over labelled documents. The language declared in the markup is weighed by how
often such declarations turned out right. The host gives a prior, smoothed
towards its address suffix and that towards all pages. All tables of evidence
are sums over all pages, computed by grouped aggregation, and the evidence is
combined with Bayes' rule.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendmap.llm.html_text import Page
from spendmap.llm.storage import stored
from spendmap.llm.textbatch import TO_LOWER, TextBlock, mix, slices, windows_inside, with_text_columns
from spendmap.sources.tables import load_table

BUCKET_BITS = 16
GRAM_BYTES = 3
# N-grams of a text overlap and repeat each other; each counts as this share of an independent one.
GRAM_WEIGHT = 0.1
# Evidence of a level's parent, in pages.
HOST_STRENGTH = 5.0
SUFFIX_STRENGTH = 20.0
DECLARED_STRENGTH = 10.0
# Languages the classifier can tell apart; each adds one row of bucket probabilities to the broadcast model.
MAX_LANGUAGES = 400

# An attribute's name, and its value in double, single or no quotes.
ATTRIBUTE = re.compile(
    r"([^\s/>][^\s/>=]*+)(?:\s*+=\s*+(?:\"([^\"]*+)\"?|'([^']*+)'?|([^\s>\"'][^\s>]*+))?+)?+", re.ASCII
)
LANGUAGE_CODE = re.compile(r"\s*([a-z]{2,3})\b", re.IGNORECASE)


class DeclaringPage(Page):
    """A page that also notes the first language its ``html`` or ``meta`` tags declare, wherever they stand."""

    def __init__(self) -> None:
        super().__init__()
        self.declared: str | None = None

    def start(self, tag: str, attributes: str) -> None:
        if self.declared is None and tag in ("html", "meta"):
            values: dict[str, str] = {}
            for name, *value in ATTRIBUTE.findall(attributes):
                values.setdefault(name.lower(), "".join(value))
            if tag == "html":
                codes = [values.get("lang", ""), values.get("xml:lang", "")]
            else:
                kinds = [values.get(name, "").strip().lower() for name in ("http-equiv", "name")]
                codes = [values.get("content", "")] if "content-language" in kinds else []
            self.declared = next((m[1].lower() for m in map(LANGUAGE_CODE.match, codes) if m), None)
        super().start(tag, attributes)


def text_and_declaration(html: str | None) -> tuple[str, str | None]:
    """Visible text of a page and the language it declares, from one pass over the whole page."""
    page = DeclaringPage()
    return (page.render(html) if html else ""), page.declared


def gram_buckets(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of all byte n-grams within each text, and each text's first index."""
    data = TO_LOWER[block.data].astype(np.uint64)
    inside = windows_inside(block.offsets, GRAM_BYTES)
    grams = np.zeros(max(0, len(data) - GRAM_BYTES + 1), dtype=np.uint64)
    for k in range(GRAM_BYTES):
        grams = (grams << np.uint64(8)) | data[k : k + len(grams)]
    buckets = mix(grams[inside] + np.uint64(1)) >> np.uint64(64 - BUCKET_BITS)
    return buckets.astype(np.int64), np.searchsorted(inside, block.offsets)


def train_language_model(
    labelled: DataFrame, text: str = "text", language: str = "lang"
) -> tuple[list[str], np.ndarray]:
    """Languages, and the log probability of each n-gram bucket in each of them.

    All labelled texts are counted; rows without a text or label teach nothing.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in slices(batch, "_text"):
                buckets, bounds = gram_buckets(TextBlock(part.column("_text")))
                names = np.array(part.column("_language").to_pylist(), dtype=object)
                for name in set(names):
                    chosen = np.repeat(names == name, np.diff(bounds))
                    found = np.bincount(buckets[chosen], minlength=1 << BUCKET_BITS)
                    totals[name] = totals.get(name, 0) + found
        for name, found in totals.items():
            used = np.flatnonzero(found)
            columns = [pa.array([name] * len(used), pa.string()), pa.array(used, pa.int32()), pa.array(found[used])]
            yield pa.RecordBatch.from_arrays(columns, names=["language", "bucket", "n"])

    source = labelled.select(F.col(text).cast("string").alias("_text"), F.col(language).alias("_language"))
    counts = (
        source.where("_text is not null and _language is not null")
        .mapInArrow(count, "language string, bucket int, n long")
        .groupBy("language", "bucket")
        .agg(F.sum("n").alias("n"))
    )
    counts = stored(counts, "language-counts")
    languages = sorted(r[0] for r in counts.select("language").distinct().limit(MAX_LANGUAGES + 1).collect())
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages in the labels")
    table = counts.toArrow()
    totals = np.full((len(languages), 1 << BUCKET_BITS), 0.5)
    rows = np.searchsorted(np.array(languages, dtype=object), np.array(table["language"].to_pylist(), dtype=object))
    totals[rows, table["bucket"].to_numpy()] += table["n"].to_numpy()
    return languages, np.log(totals / totals.sum(axis=1, keepdims=True)).astype(np.float32)


def text_evidence(
    pages: DataFrame, languages: list[str], model: np.ndarray, html: str = "html", keep: list[str] | None = None
) -> DataFrame:
    """Add ``_text`` (probability of each language by text alone) and ``_declared`` (null if none)."""
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def compute(column: pa.Array) -> dict[str, object]:
        read = [text_and_declaration(page) for page in column.to_pylist()]
        buckets, bounds = gram_buckets(TextBlock(pa.array([text for text, _ in read], pa.string())))
        scores = []
        for row in shared.value:
            sums = np.concatenate([[0.0], np.cumsum(row[buckets], dtype=np.float64)])
            scores.append((sums[bounds[1:]] - sums[bounds[:-1]]) * GRAM_WEIGHT)
        likelihood = np.array(scores).T
        likelihood = np.exp(likelihood - likelihood.max(axis=1, keepdims=True)) + 1e-9
        likelihood /= likelihood.sum(axis=1, keepdims=True)
        return {
            "_text": likelihood.tolist(),
            "_declared": [declared for _, declared in read],
        }

    return with_text_columns(pages, "_text array<double>, _declared string", compute, html, keep)


def _sums(probabilities: str, size: int) -> Column:
    return F.array(*[F.sum(F.col(probabilities)[k]) for k in range(size)])


def _smoothed(own: Column, parent: Column, strength: float) -> Column:
    """Shares of summed evidence, drawn towards the parent's shares by ``strength`` pages."""
    total = F.aggregate(own, F.lit(0.0), lambda a, x: a + x) + F.lit(strength)
    return F.zip_with(own, parent, lambda n, p: (n + p * F.lit(strength)) / total)


def fuse_evidence(evidence: DataFrame, languages: list[str], url: str = "url") -> DataFrame:
    """Combine text, declaration, suffix and host into ``language`` and ``confidence``.

    ``evidence`` has the columns of :func:`text_evidence`. Hosts and suffixes
    are counted with the text's own probabilities as soft votes, so a page
    helps the other pages of its host. Counts are pre-aggregated in every task,
    so a host with a third of all pages costs no more than another.
    """
    size = len(languages)
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^[a-zA-Z][\w+.-]*://(?:[^/@]*@)?([^/:?#]+)", 1))
    rows = evidence.withColumn("_host", host).withColumn("_suffix", F.regexp_extract("_host", r"\.([^.]+)$", 1))

    hosts = rows.groupBy("_host", "_suffix").agg(_sums("_text", size).alias("_host_votes"))
    suffixes = hosts.groupBy("_suffix").agg(_sums("_host_votes", size).alias("_suffix_votes"))
    everywhere = suffixes.agg(_sums("_suffix_votes", size).alias("_all_votes"))
    shares = F.transform("_all_votes", lambda x: x / F.aggregate("_all_votes", F.lit(0.0), lambda a, y: a + y))
    # One row: its cross join adds a constant.
    suffixes = suffixes.crossJoin(F.broadcast(everywhere.select(shares.alias("_all")))).select(
        "_suffix", "_all", _smoothed(F.col("_suffix_votes"), F.col("_all"), SUFFIX_STRENGTH).alias("_suffix_prior")
    )
    hosts = hosts.join(suffixes, "_suffix").select(
        "_host", "_all", _smoothed(F.col("_host_votes"), F.col("_suffix_prior"), HOST_STRENGTH).alias("_prior")
    )
    # P(declared | language) is proportional to P(language | declared) / P(language).
    declared = rows.where("_declared is not null").groupBy("_declared").agg(_sums("_text", size).alias("_votes"))

    known = rows.join(hosts, "_host").join(declared, "_declared", "left")
    weight = F.when(F.col("_votes").isNull(), F.transform("_all", lambda _: F.lit(1.0))).otherwise(
        F.zip_with(_smoothed(F.col("_votes"), F.col("_all"), DECLARED_STRENGTH), "_all", lambda p, a: p / a)
    )
    joint = F.zip_with(F.zip_with("_text", "_prior", lambda a, b: a * b), weight, lambda a, b: a * b)
    scored = known.withColumn("_joint", joint)
    best = F.array_max("_joint")
    names = F.array(*map(F.lit, languages))
    return scored.withColumns(
        {
            "language": F.element_at(names, F.array_position("_joint", best).cast("int")),
            "confidence": best / F.aggregate("_joint", F.lit(0.0), lambda a, x: a + x),
        }
    ).drop("_joint", "_votes", "_prior", "_all", "_host", "_suffix", "_text", "_declared")


def identify_languages(
    pages: DataFrame, labelled: DataFrame, html: str = "html", url: str = "url", keep: list[str] | None = None
) -> DataFrame:
    """Add ``language`` and ``confidence`` (its posterior probability) to every page.

    ``labelled`` has texts with their ``lang``. A page without text is judged by
    its declaration and host alone, one without a URL by an empty host's prior.
    Without any labelled text both new columns are null.
    Repeated rows are judged alike, an empty table stays empty, and columns with
    the names of new ones are replaced.
    """
    carried = [c for c in (pages.columns if keep is None else keep) if c not in ("language", "confidence")]
    languages, model = train_language_model(labelled)
    if not languages:
        unknown = {"language": F.lit(None).cast("string"), "confidence": F.lit(None).cast("double")}
        return pages.select(*carried).withColumns(unknown)
    evidence = text_evidence(pages, languages, model, html, list(dict.fromkeys([*carried, url])))
    fused = fuse_evidence(stored(evidence, "language-evidence"), languages, url)
    return fused.select(*carried, "language", "confidence")


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every crawled page, learning from the documents' language labels."""
    pages, documents = load_table(spark, folder, "pages"), load_table(spark, folder, "documents")
    return identify_languages(pages, documents, keep=["page_id"])
