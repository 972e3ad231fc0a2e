"""What each quality filter removes, alone and behind the others.

Five filters can be applied in 120 orders, and what a filter removes depends on
those before it. All of it follows from how many documents fail which set of
filters, so the documents are read once for these counts and not per order.

One filter drops repeated texts. A counting Bloom filter finds most unique texts
beforehand: a text that is alone in one of its slots has no copy. Only the other
texts are shuffled and compared in full.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from quarry.llm.tables import BLANKS, stored, whole_text
from quarry.session import read_table

FILTERS = "ABCDE"
REPEATED = "E"
SLOTS_PER_TEXT = 3


def text_failures(text: Column, words: Column) -> dict[str, Column]:
    """By filter, whether a text fails it; ``words`` is the array of its words."""
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 3 * F.char_length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def text_slots(text_hash: Column, n_slots: int) -> list[Column]:
    """The slots that a text has in a Bloom filter of ``n_slots``."""
    return [F.pmod(F.xxhash64(text_hash, F.lit(i)), F.lit(n_slots)) for i in range(SLOTS_PER_TEXT)]


def shared_slots(text_hashes: DataFrame, n_slots: int) -> np.ndarray:
    """Bits of the slots that are taken more than once.

    Each task counts its own texts' slots, and the shuffle adds these sketches
    up. The driver gets one bit per slot.
    """
    slot = F.explode(F.array(*text_slots(F.col("text_hash"), n_slots))).alias("slot")
    shared = text_hashes.select(slot).groupBy("slot").count().where("count > 1").select((F.col("slot") + 1).alias("slot"))
    pages = shared.groupBy(F.bitmap_bucket_number("slot").alias("page")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))
    bits = np.zeros((n_slots // 32768, 4096), np.uint8)
    for page in pages.toLocalIterator():
        bits[page.page - 1] = np.frombuffer(page.bits, np.uint8)
    return bits.ravel()


def may_repeat(text_hash: Column, bits: np.ndarray) -> Column:
    """False for texts that have a slot to themselves and therefore no copy."""

    @pandas_udf("boolean")
    def all_shared(*slots: pd.Series) -> pd.Series:
        return pd.Series(np.logical_and.reduce([bits[s >> 3] >> (s & 7) & 1 for s in (column.to_numpy() for column in slots)]))

    return all_shared(*text_slots(text_hash, len(bits) * 8))


def failed_filters(documents: DataFrame, part_col: str = "lang", max_slots: int = 1 << 29) -> DataFrame:
    """(doc_id, part, failed) for each document; ``failed`` has the letters of the filters it fails.

    The Bloom filter has at least eight slots for each document, up to
    ``max_slots``, of which every Python process holds one bit each. With more
    documents it lets more unique texts through to the full comparison.
    """
    read = documents.select("doc_id", F.coalesce(part_col, F.lit("")).alias("part"), whole_text().alias("text"))
    worded = read.withColumn("words", F.array_remove(F.split("text", BLANKS + "+"), ""))
    letters = [F.when(fails, letter).otherwise("") for letter, fails in text_failures(F.col("text"), F.col("words")).items()]
    rows = stored(worded.select("doc_id", "part", F.concat(*letters).alias("failed"), F.xxhash64("text").alias("text_hash")), "failed-filters")
    n_slots = min(max_slots, max(1 << 15, 1 << (8 * rows.count()).bit_length()))
    bits = shared_slots(rows.select("text_hash"), n_slots)
    first = read.where(may_repeat(F.xxhash64("text"), bits)).groupBy("text").agg(F.min("doc_id").alias("doc_id"))
    first = first.select("doc_id", F.lit(True).alias("first"))
    repeated = F.col("may_repeat") & F.col("first").isNull() & F.col("doc_id").isNotNull()
    marked = rows.withColumn("may_repeat", may_repeat(F.col("text_hash"), bits)).join(first, "doc_id", "left")
    return marked.select("doc_id", "part", F.concat("failed", F.when(repeated, REPEATED).otherwise("")).alias("failed"))


def filter_audit(documents: DataFrame, labels: DataFrame, part_col: str = "lang") -> DataFrame:
    """Effect of every filter at every place of every order, by part of the corpus.

    Columns: part, filter_order, step (the filter is the letter there), and
    numbers of documents: kept after the step, removed by it, redundant (failing
    its filter, but removed earlier), unique_fails (failing no other filter),
    good_lost and toxic_lost (removed, with label quality or toxic 1), shapley
    (what the filter removes, summed over all orders).

    A null text is empty, a null part the empty string. Copies of a text fail
    all but the smallest doc_id; rows with that same id, or with none, don't
    count as repeats. Several labels of a document count as the largest. An
    empty table gives no rows.
    """
    labelled = labels.groupBy("doc_id").agg(*[F.max((F.col(c) == 1).cast("long")).alias(c) for c in ("quality", "toxic")])
    rows = failed_filters(documents, part_col).join(labelled, "doc_id", "left")
    counts = rows.groupBy("part", "failed").agg(
        F.count(F.lit(1)).alias("n"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("quality", "toxic")]
    )
    orders = F.explode(F.lit(["".join(order) for order in permutations(FILTERS)])).alias("filter_order")
    steps = counts.select("*", orders).select("*", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step"))
    letter, earlier = F.substring("filter_order", F.col("step"), F.lit(1)), F.substring("filter_order", F.lit(1), F.col("step") - 1)
    fails = F.contains("failed", letter)
    gone = F.call_function("translate", earlier, F.col("failed"), F.lit("")) != earlier
    count = lambda when, of="n": F.sum(F.when(when, F.col(of)).otherwise(0))
    in_all_orders = F.lit(factorial(len(FILTERS))) * F.col("n") / F.char_length("failed")
    return steps.groupBy("part", "filter_order", "step").agg(
        count(~fails & ~gone).alias("kept"),
        count(fails & ~gone).alias("removed"),
        count(fails & gone).alias("redundant"),
        count(F.col("failed") == letter).alias("unique_fails"),
        count(fails & ~gone, "quality").alias("good_lost"),
        count(fails & ~gone, "toxic").alias("toxic_lost"),
        F.sum(F.when(fails, in_all_orders.cast("long")).otherwise(0)).alias("shapley"),
    )


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit of ``documents`` by language, with the table ``labels``."""
    return filter_audit(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
