"""Ranked lexical search with blocks of similar documents.

The posting list of each search term is cut into blocks of documents whose
vectors point in similar directions. A block knows the largest impact that each
term has in any of its documents. For an item these maxima add up to a bound on
the score of every document in the block, and only blocks whose bound reaches
the score of the tenth-best document found so far are scored document by
document. So the ranking is exact.

A document is looked for in the list of its rarest term of the item only. A bound
then needs no terms that are rarer than its list's own, which leaves the long
lists of common words with low bounds.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from quarry.llm.tables import bound_batches, stored
from quarry.session import read_table

#: Letters in lower case, digits and all bytes above ASCII stand for themselves, the rest for a blank.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
#: Block maxima are multiples of this, rounded up, so that they fit in 16 bits.
UNIT = 1 << 19
CODE_BITS = 16
DOCS_PER_RUN = 8192
BLOCK_DOCS = 256


def terms_of(text: str | None) -> Counter[bytes]:
    """How often a text has each term: runs of ASCII letters, digits and other characters above ASCII."""
    return Counter((text or "").encode().translate(TERM_BYTES).split())


@dataclass
class Items:
    """Items that are searched together, their terms numbered."""

    ids: list = field(default_factory=list)
    numbers: dict[bytes, int] = field(default_factory=dict)
    counts: list[dict[int, int]] = field(default_factory=list)

    def add(self, item_id: object, terms: Counter[bytes]) -> None:
        self.ids.append(item_id)
        self.counts.append({self.numbers.setdefault(term, len(self.numbers)): n for term, n in terms.items()})


def item_batches(items: DataFrame, max_terms: int) -> Iterator[Items]:
    """The items in batches of at most ``max_terms`` different terms, or of one item."""
    batch = Items()
    for row in items.toLocalIterator():
        terms = terms_of(row.text)
        if batch.ids and len(batch.numbers.keys() | terms.keys()) > max_terms:
            yield batch
            batch = Items()
        batch.add(row.item_id, terms)
    if batch.ids:
        yield batch


def count_terms(text: Column | str, numbers: dict[bytes, int]) -> Column:
    """Struct of n (all terms of the text with repeats), and the numbered ones: terms and their counts."""

    @pandas_udf("n long, terms array<int>, counts array<long>")
    def counted(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            terms = terms_of(text)
            known = {numbers[t]: terms[t] for t in terms.keys() & numbers.keys()}
            rows.append((terms.total(), list(known), list(known.values())))
        return pd.DataFrame(rows, columns=["n", "terms", "counts"])

    return counted(text)


@dataclass
class Scoring:
    """Weights of the terms, and what normalises the length of a document."""

    weights: np.ndarray
    n_docs: int
    n_terms: int

    def impacts(self, n: int, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """What each of a document's terms adds to its score when an item has it once."""
        length = 25 + 75 * n * self.n_docs // self.n_terms
        return self.weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * length))


def corpus_scoring(vectors: DataFrame, n_numbers: int) -> Scoring:
    """Weights by document frequency over all documents."""
    n_docs, n_terms = vectors.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    df = np.zeros(n_numbers, np.int64)
    for row in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        df[row.term] = row["count"]
    return Scoring(np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * d + 1))) for d in df.tolist()], np.int64), n_docs, n_terms)


def direction(scoring: Scoring) -> Column:
    """A code of which neighbours in order tend to be similar: on which sides of random planes the vector lies."""
    planes = np.random.default_rng(12).standard_normal((len(scoring.weights), CODE_BITS))

    @pandas_udf("int")
    def code(n: pd.Series, terms: pd.Series, counts: pd.Series) -> pd.Series:
        sides = [scoring.impacts(*row) @ planes[row[1]] > 0 for row in zip(n, terms, counts)]
        return pd.Series([int(np.packbits(s).view(">u2")[0]) for s in sides], dtype="int32")

    return code("n", "terms", "counts")


def posting_blocks(vectors: DataFrame, scoring: Scoring) -> DataFrame:
    """(term, docs, others, maxima): blocks of all posting lists.

    Documents are dealt out in runs of similar ones, and each run's part of a
    posting list is cut into blocks of at most ``BLOCK_DOCS``. ``maxima`` has the
    largest impact in the block for each term marked in the bits of ``others``,
    as packed 16-bit numbers.
    """

    def blocks(impacts: np.ndarray, doc_ids: list[int]) -> Iterator[pd.DataFrame]:
        by_term, row = np.nonzero(impacts.T)
        ends = np.searchsorted(by_term, np.arange(len(scoring.weights) + 1)).tolist()
        cuts = [(term, at, min(at + BLOCK_DOCS, end)) for term, (start, end) in enumerate(pairwise(ends)) for at in range(start, end, BLOCK_DOCS)]
        ids = np.array(doc_ids)
        for start in range(0, len(cuts), 256):
            found = []
            for term, first, last in cuts[start : start + 256]:
                maxima = impacts[row[first:last]].max(axis=0)
                found.append((term, ids[row[first:last]], np.packbits(maxima > 0).tobytes(), maxima[maxima > 0].astype("<u2").tobytes()))
            yield pd.DataFrame(found, columns=["term", "docs", "others", "maxima"])

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        impacts, doc_ids = np.zeros((DOCS_PER_RUN, len(scoring.weights)), np.uint16), []
        for batch in batches:
            for doc_id, n, terms, counts in zip(batch["doc_id"], batch["n"], batch["terms"], batch["counts"]):
                impacts[len(doc_ids), terms] = -(-scoring.impacts(n, terms, counts) // UNIT)
                doc_ids.append(doc_id)
                if len(doc_ids) == DOCS_PER_RUN:
                    yield from blocks(impacts, doc_ids)
                    impacts[:], doc_ids = 0, []
        yield from blocks(impacts[: len(doc_ids)], doc_ids)

    found = stored(vectors.where("size(terms) > 0").withColumn("code", direction(scoring)), "search-directions")
    runs = found.repartitionByRange(1 + found.count() // DOCS_PER_RUN, "code", "doc_id").sortWithinPartitions("code", "doc_id")
    return runs.select("doc_id", "n", "terms", "counts").mapInPandas(cut, "term int, docs array<long>, others binary, maxima binary")


def block_bounds(items: Items, scoring: Scoring, least: dict[int, int]) -> Column:
    """For a block, which items with its term may have a score in it as high as ``least``, and bounds on their scores."""
    rank = np.argsort(np.argsort(-scoring.weights, kind="stable"))
    wanted: dict[int, list[tuple[int, list[int], list[int]]]] = {}
    for item, counts in enumerate(items.counts):
        for term in counts:
            rest = [t for t in counts if rank[t] >= rank[term]]
            wanted.setdefault(term, []).append((item, rest, [counts[t] for t in rest]))
    sums = {
        term: (
            np.array([item for item, _, _ in rows], np.int32),
            np.array([least.get(item, 1) for item, _, _ in rows]),
            np.concatenate([rest for _, rest, _ in rows]),
            np.concatenate([times for _, _, times in rows]),
            np.cumsum([0] + [len(rest) for _, rest, _ in rows[:-1]]),
        )
        for term, rows in wanted.items()
    }

    @pandas_udf("items array<int>, bounds array<long>")
    def bounds(terms: pd.Series, others: pd.Series, maxima: pd.Series) -> pd.DataFrame:
        found, dense = [], np.zeros(len(rank), np.int64)
        for term, at, most in zip(terms, others, maxima):
            at = np.unpackbits(np.frombuffer(at, np.uint8), count=len(dense)).view(bool)
            dense[at] = np.frombuffer(most, "<u2")
            of, needed, rest, times, starts = sums[term]
            highest = np.add.reduceat(dense[rest] * times, starts) * UNIT
            found.append((of[highest >= needed], highest[highest >= needed]))
            dense[at] = 0
        return pd.DataFrame(found, columns=["items", "bounds"])

    return bounds("term", "others", "maxima")


def score(candidates: DataFrame, vectors: DataFrame, items: Items, scoring: Scoring) -> DataFrame:
    """(item, doc_id, score) above 0 for candidates (items, docs), each row an array of items for an array of documents."""
    terms = [np.array(list(counts), np.int64) for counts in items.counts]
    times = [np.array(list(counts.values()), np.int64) for counts in items.counts]

    @pandas_udf("items array<int>, scores array<long>")
    def scores(n: pd.Series, has: pd.Series, counts: pd.Series, wanted: pd.Series) -> pd.DataFrame:
        found, dense = [], np.zeros(len(scoring.weights), np.int64)
        for *vector, lists in zip(n, has, counts, wanted):
            dense[vector[1]] = scoring.impacts(*vector)
            some = np.unique(np.concatenate(lists))
            found.append((some, np.array([dense[terms[i]] @ times[i] for i in some])))
            dense[vector[1]] = 0
        return pd.DataFrame(found, columns=["items", "scores"])

    by_doc = candidates.select("items", F.explode("docs").alias("doc_id")).groupBy("doc_id").agg(F.collect_list("items").alias("wanted"))
    scored = vectors.join(by_doc, "doc_id").select("doc_id", scores("n", "terms", "counts", "wanted").alias("s"))
    pairs = F.arrays_zip(F.col("s.items").alias("item"), F.col("s.scores").alias("score"))
    return scored.select("doc_id", F.explode(pairs).alias("s")).select("s.item", "doc_id", "s.score").where("score > 0")


def best(rows: DataFrame, by: list[Column], top: int) -> DataFrame:
    """The first ``top`` rows of each item, with their rank."""
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(*by))).where(F.col("rank") <= top)


def search(documents: DataFrame, items: DataFrame, top: int = 10, max_terms: int = 4096, first_blocks: int = 20) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``top`` highest-scoring documents of each item.

    ``documents`` has doc_id (long) and text, ``items`` has item_id and text. The
    score is BM25 in whole numbers; equal scores rank by ascending doc_id. A null
    text has no terms, and without common terms an item has no rows. Repeated
    documents rank each for itself, those without an id not at all; repeated
    items are searched once. Items are searched in batches of at most
    ``max_terms`` different terms, and each batch reads the documents once.
    """
    spark = documents.sparkSession
    bound_batches(spark)
    key = items.schema["item_id"].dataType.simpleString()
    found = [spark.createDataFrame([], f"item_id {key}, rank int, doc_id long, score long")]
    for batch in item_batches(items.select("item_id", "text").distinct(), max_terms):
        vectors = stored(documents.select("doc_id", count_terms("text", batch.numbers).alias("v")).select("doc_id", "v.*"), "search-vectors")
        scoring = corpus_scoring(vectors, len(batch.numbers))
        vectors = vectors.where("doc_id is not null")
        blocks = stored(posting_blocks(vectors, scoring).withColumn("block", F.monotonically_increasing_id()), "search-blocks")
        within = lambda least: blocks.select("block", "docs", block_bounds(batch, scoring, least).alias("b")).where("size(b.items) > 0")
        bounded = within({}).select("block", F.explode(F.arrays_zip(F.col("b.items").alias("item"), F.col("b.bounds").alias("bound"))).alias("b"))
        promising = best(bounded.select("block", "b.*"), [F.desc("bound"), F.col("block")], first_blocks)
        promising = promising.groupBy("block").agg(F.collect_list("item").alias("items"))
        first = score(blocks.join(F.broadcast(promising), "block"), vectors, batch, scoring)
        least = {row.item: row.score for row in best(first, [F.desc("score")], top).where(F.col("rank") == top).collect()}
        rest = within(least).select("docs", "b.items")
        ranked = best(score(rest, vectors, batch, scoring), [F.desc("score"), F.col("doc_id")], top)
        names = spark.createDataFrame(list(enumerate(batch.ids)), f"item int, item_id {key}")
        found.append(ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))
    return reduce(DataFrame.unionByName, found)


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best documents for each item of ``benchmark``."""
    return search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
