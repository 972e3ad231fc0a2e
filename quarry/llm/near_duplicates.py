"""Near duplicates with HyperMinHash sketches.

A document's set is its distinct 5-word shingles. The sketch splits the shingle
hashes into buckets and keeps of each bucket's smallest hash only the number of
leading zeros and ten bits of what follows. Bands of these registers lead to
candidate pairs; the registers then estimate the pair's similarity, corrected
for chance matches, and the full sets decide.

Groups of copies never become all their pairs. Equal sets are one node from the
start. In each band bucket the members are compared with the most central of
them, which joins most of a group; this repeats as long as it joins many.
Members of a bucket that are then still in different components are paired only
if what they have in common with their centre leaves it possible.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from quarry.llm.tables import bound_batches, broadcast_if_small, only_one_of_each, stored
from quarry.session import read_table

#: At similarity 0.75, 48 bands of 6 registers miss one pair in 12,000.
BANDS, ROWS = 48, 6
REGISTERS = BANDS * ROWS
MANTISSA_BITS = 10
HASH_BITS = 40

_RANDOM = np.random.default_rng(20)
BYTE_VALUES = _RANDOM.integers(1, 2**63, 256, np.uint64)
BAND_FACTORS = _RANDOM.integers(1, 2**63, ROWS, np.uint64) | np.uint64(1)
#: In row i, the order in which buckets give their value to bucket i: itself first, then others if it is empty.
LENDERS = np.argsort(np.argsort(_RANDOM.random((REGISTERS, REGISTERS)) - np.eye(REGISTERS), axis=1), axis=1).astype(np.int16)
BLANK = np.isin(np.arange(256), list(b" \t\n\x0b\f\r"))
BASE = 0x9E3779B97F4A7C15


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2**64."""
    return tuple(np.cumprod(np.r_[np.uint64(1), np.full(size, b % 2**64, np.uint64)]) for b in (BASE, pow(BASE, -1, 2**64)))


def shingle_hashes(text: str | None, width: int = 5) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's shingles, ASCII capitals read as small letters.

    A text of fewer words is one shingle; one without words has none.
    """
    raw = np.frombuffer((text or "").encode().lower(), np.uint8)
    edges = np.flatnonzero(np.diff(np.r_[True, BLANK[raw], True]))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    up, down = _powers(1 << max(16, len(raw).bit_length()))
    sums = np.r_[np.uint64(0), np.cumsum(BYTE_VALUES[raw] * up[: len(raw)])]
    words = mixed((sums[ends] - sums[starts]) * down[starts])
    if len(words) < width:
        width = len(words)
    shingles = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        shingles = shingles * np.uint64(BASE) + words[i : len(words) - width + 1 + i]
    return np.unique(mixed(shingles))


def registers(hashes: np.ndarray) -> np.ndarray:
    """The sketch of a non-empty sorted set of hashes: 16 bits for each bucket.

    Empty buckets, as small sets have, take the register of the first non-empty
    bucket in an order of their own.
    """
    bucket = ((hashes >> np.uint64(HASH_BITS)) * np.uint64(REGISTERS)) >> np.uint64(64 - HASH_BITS)
    firsts = np.flatnonzero(np.diff(bucket, prepend=np.uint64(REGISTERS)))
    smallest = np.minimum.reduceat(mixed(hashes) >> np.uint64(64 - HASH_BITS), firsts)
    fraction, exponent = np.frexp(smallest.astype(float))
    mantissa = np.maximum((fraction - 0.5) * 2 ** (MANTISSA_BITS + 1), 0)
    filled = bucket[firsts].astype(int)
    values = ((HASH_BITS - exponent) * 2**MANTISSA_BITS + mantissa).astype(np.uint16)
    return values[LENDERS[:, filled].argmin(axis=1)]


def _sketches(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for batch in texts:
        rows = []
        for text in batch:
            hashes = shingle_hashes(text)
            key = hashlib.blake2b(hashes.tobytes(), digest_size=16).digest()
            rows.append((len(hashes), key, registers(hashes).tobytes() if len(hashes) else None))
        yield pd.DataFrame(rows, columns=["n_shingles", "set_key", "registers"])


def _hash_sets(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: shingle_hashes(text).tobytes())


def _band_keys(sketches: pd.Series) -> pd.Series:
    table = np.frombuffer(b"".join(sketches), np.uint16).reshape(-1, BANDS, ROWS).astype(np.uint64)
    keys = mixed(table @ BAND_FACTORS + np.arange(1, BANDS + 1, dtype=np.uint64) * np.uint64(BASE))
    return pd.Series(list(keys.view(np.int64)))


def chance_match(n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """How likely two registers of unrelated sets of these sizes are equal."""
    zeros = np.arange(HASH_BITS)
    def zeros_are(n: np.ndarray) -> np.ndarray:
        load = np.maximum(n / REGISTERS, 1.0)[:, None]
        return np.exp(-load * 0.5 ** (zeros + 1)) - np.exp(-load * 0.5**zeros)

    return (zeros_are(n_a) * zeros_are(n_b)).sum(axis=1) / 2**MANTISSA_BITS


def _estimate(a: pd.Series, b: pd.Series, n_a: pd.Series, n_b: pd.Series) -> pd.Series:
    table = lambda column: np.frombuffer(b"".join(column), np.uint16).reshape(-1, REGISTERS)
    equal, chance = (table(a) == table(b)).mean(axis=1), chance_match(n_a.to_numpy(), n_b.to_numpy())
    return pd.Series((equal - chance) / (1 - chance))


def _n_common(a: pd.Series, b: pd.Series) -> pd.Series:
    common = lambda x, y: len(np.intersect1d(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), assume_unique=True))
    return pd.Series(list(map(common, a, b)), dtype="int64")


def _private(a: pd.Series, b: pd.Series) -> pd.Series:
    only_b = lambda x, y: np.setdiff1d(np.frombuffer(y, np.int64), np.frombuffer(x, np.int64), assume_unique=True)
    return pd.Series(list(map(only_b, a, b)))


def both(pairs: DataFrame, table: DataFrame, columns: list[str]) -> DataFrame:
    """Add columns of ``table`` for both nodes of the pairs (a, b), with endings _a and _b."""
    for name in "ab":
        pairs = pairs.join(table.select(F.col("node").alias(name), *[F.col(c).alias(f"{c}_{name}") for c in columns]), name)
    return pairs


def likely(pairs: DataFrame, sketches: DataFrame, least: float) -> DataFrame:
    """The pairs (a, b) whose sketches promise a similarity of ``least`` or more."""
    estimate = pandas_udf(_estimate, "double")("registers_a", "registers_b", "n_shingles_a", "n_shingles_b")
    return both(pairs, sketches, ["registers", "n_shingles"]).where(estimate >= least).select("a", "b")


def compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Add to the pairs (a, b) the sizes ``n_a`` and ``n_b`` of their full sets and how much is ``common``."""
    common = pandas_udf(_n_common, "long")("hashes_a", "hashes_b")
    size = lambda name: (F.octet_length(f"hashes_{name}") / 8).cast("long").alias(f"n_{name}")
    return both(pairs, sets, ["hashes"]).select("a", "b", size("a"), size("b"), common.alias("common"))


def similar(common: Column, n_a: Column, n_b: Column, percent: int) -> Column:
    return 100 * common >= percent * (n_a + n_b - common)


def components(links: DataFrame) -> DataFrame:
    """For each node of the links (a, b), the smallest node that it is connected with.

    Labels pass to neighbours, and then to whatever has the label as its own
    node, so long chains take few turns.
    """
    edges = stored(links.union(links.select("b", "a")).distinct(), "links")
    labels = stored(edges.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("component")), "labels")
    while True:
        named = labels.select(F.col("node").alias("b"), F.col("component").alias("near"))
        nearest = edges.join(named, "b").groupBy(F.col("a").alias("node")).agg(F.min("near").alias("near"))
        spread = labels.join(nearest, "node").select("node", F.col("component").alias("old"), F.least("component", "near").alias("new"))
        jump = labels.select(F.col("node").alias("new"), F.col("component").alias("further"))
        turned = stored(spread.join(jump, "new", "left").select("node", "old", F.least("new", "further").alias("component")), "labels")
        labels = turned.select("node", "component")
        if turned.where(F.col("old") != F.col("component")).isEmpty():
            return labels


def centres(met: DataFrame) -> DataFrame:
    """For each node the centre that it was compared with, its size and how much of it the centre has."""
    own = met.select(F.col("a").alias("node"), F.col("a").alias("centre"), F.col("n_a").alias("n"), F.col("n_a").alias("inside"))
    return (
        met.select(F.col("b").alias("node"), F.col("a").alias("centre"), F.col("n_b").alias("n"), F.col("common").alias("inside"))
        .union(own)
        .groupBy("node")
        .agg(F.max(F.struct("inside", "centre", "n")).alias("best"))
        .select("node", "best.*")
    )


def lifted(met: DataFrame, times: int = 3) -> DataFrame:
    """Replace each node's centre ``a`` by that one's own centre, so that a group's members share one."""
    higher = met.select(F.col("b").alias("a"), F.col("a").alias("higher"))
    for _ in range(times):
        met = met.join(higher, "a", "left").select(F.coalesce("higher", "a").alias("a"), "b")
    return met


def sharing_prefixes(private: DataFrame, percent: int) -> DataFrame:
    """The rows (node, centre, component, inside, n, shingle) on which similar nodes of different components must meet.

    A shingle that only one component has can't be shared with another; of the
    others a node has ``shareable``. To be similar to any node, it must share at
    least ``needed`` of them, so one of its ``shareable - needed + 1`` rarest is
    among those that the other node keeps too.
    """
    shared = private.groupBy("centre", "shingle").agg(F.count("*").alias("n_nodes"), F.min("component").alias("first"), F.max("component").alias("last"))
    useful = private.join(shared.where("first < last").select("centre", "shingle", "n_nodes"), ["centre", "shingle"])
    own = Window.partitionBy("node", "centre")
    needed = F.greatest(F.lit(1), F.ceil(F.col("n") * percent / 100) - F.col("inside"))
    return (
        useful.withColumn("shareable", F.count("*").over(own))
        .withColumn("place", F.row_number().over(own.orderBy("n_nodes", "shingle")))
        .where(F.col("place") <= F.col("shareable") - needed + 1)
        .drop("place", "n_nodes")
    )


def pairs_apart(mixed_buckets: DataFrame, profiles: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of different components that may still be similar.

    Two members of a bucket that were compared with the same centre have, within
    it, at most as much in common as the smaller of their shares of it. If that
    is too little, they can only be similar if they share shingles that the
    centre lacks, and a join on the rarest of these finds them.
    """
    known = stored(mixed_buckets.select("bucket", "node", "component").join(profiles, "node", "left"), "bucket-profiles")
    side = lambda table, name: table.select(*[F.col(c).alias(name if c == "node" else c if c in ("bucket", "shingle") else f"{c}_{name}") for c in table.columns])
    inside = F.least("inside_a", "inside_b")
    open_pair = ~F.col("centre_a").eqNullSafe(F.col("centre_b")) | F.col("centre_a").isNull() | similar(inside, F.col("n_a"), F.col("n_b"), percent)
    apart = (F.col("a") < F.col("b")) & (F.col("component_a") != F.col("component_b"))
    left, right = side(known, "a"), side(known, "b")
    in_bucket = left.join(right, (left["bucket"] == right["bucket"]) & apart & open_pair).select("a", "b")

    own = ["component", "inside", "n"]
    members = known.where("centre is not null").select("node", "centre", *own).distinct()
    both_sets = both(members.select(F.col("centre").alias("a"), F.col("node").alias("b"), *own), sets, ["hashes"])
    private = both_sets.select(
        F.col("b").alias("node"), F.col("a").alias("centre"), *own, F.explode(pandas_udf(_private, "array<long>")("hashes_a", "hashes_b")).alias("shingle")
    )
    prefixes = stored(sharing_prefixes(stored(private, "private-shingles"), percent), "private-prefixes")
    left, right = side(prefixes, "a"), side(prefixes, "b")
    same = (left["shingle"] == right["shingle"]) & (F.col("centre_a") == F.col("centre_b"))
    enough = similar(inside + F.least("shareable_a", "shareable_b"), F.col("n_a"), F.col("n_b"), percent)
    close = left.join(right, same & apart & enough).select("a", "b")
    return in_bucket.union(close).distinct()


def joined_components(members: DataFrame, sketches: DataFrame, sets: DataFrame, percent: int, slack: float) -> DataFrame:
    """Components of the nodes that share band buckets, from rows (bucket, node, weight).

    The weight says how many others a node meets in its buckets. The text that
    a group of near copies was made from has the largest, as it is closest to
    all. Pairs in the last step whose estimate is more than ``slack`` too low
    are left out before their sets are fetched.
    """
    links, labels, profiles, by_bucket = None, None, None, Window.partitionBy("bucket")
    while True:
        named = members.withColumn("component", F.col("node"))
        if labels is not None:
            named = members.join(broadcast_if_small(labels), "node", "left").withColumn("component", F.coalesce("component", "node"))
        mixed_buckets = stored(
            named.withColumn("centre", F.max(F.struct("weight", "node", "component")).over(by_bucket))
            .withColumn("mixed", F.min("component").over(by_bucket) < F.max("component").over(by_bucket))
            .where("mixed"),
            "mixed-buckets",
        )
        # each node meets the most central of the members in its buckets
        met = (
            mixed_buckets.where(F.col("component") != F.col("centre.component"))
            .groupBy(F.col("node").alias("b"))
            .agg(F.max("centre")["node"].alias("a"))
        )
        met = stored(met.select("a", "b"), "met")
        close = similar(F.col("common"), F.col("n_a"), F.col("n_b"), percent)
        found = compared(met, sets).where(close).select("a", "b")
        if profiles is None:
            with_centre = stored(compared(lifted(met), sets), "compared-with-centre")
            profiles = stored(centres(with_centre), "centres")
            found = found.union(with_centre.where(close).select("a", "b")).distinct()
        found = stored(found, "links")
        links = found if links is None else links.union(found)
        labels = components(links)
        if 20 * found.count() <= met.count():  # the last step finds what is left
            break
    rest = stored(likely(pairs_apart(mixed_buckets, profiles, sets, percent), sketches, percent / 100 - slack), "likely-pairs")
    last = compared(rest, sets).where(similar(F.col("common"), F.col("n_a"), F.col("n_b"), percent)).select("a", "b")
    return components(links.union(last))


def node_id(id_col: str, text_col: str) -> Column:
    """The row's id; a row without one gets a number above 2**62 from its text."""
    return F.coalesce(F.col(id_col).cast("long"), F.lit(2**62) + F.shiftrightunsigned(F.xxhash64(F.coalesce(text_col, F.lit(""))), 2))


def near_duplicate_groups(documents: DataFrame, percent: int = 75, slack: float = 0.15, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row: id, n_shingles and component_id, the smallest id that it is linked with.

    Documents are linked if their shingle sets share at least ``percent`` of
    their union. A text that is null or has no words is linked with nothing.
    Rows that repeat an id count as one document. A row without an id is
    numbered by its text, after all others.
    """
    bound_batches(documents.sparkSession)
    sketch = pandas_udf(_sketches, "n_shingles long, set_key binary, registers binary")
    rows = documents.select(node_id(id_col, text_col).alias("id"), sketch(text_col).alias("s")).select("id", "s.*")
    sketched = stored(rows, "sketches")
    nodes = (
        sketched.where("n_shingles > 0")
        .groupBy("set_key")
        .agg(F.min("id").alias("node"), F.any_value("n_shingles").alias("n_shingles"), F.any_value("registers").alias("registers"))
    )
    nodes = stored(nodes, "shingle-sets")
    buckets = nodes.select("node", F.explode(pandas_udf(_band_keys, "array<long>")("registers")).alias("bucket"))
    # one band's largest bucket holds at most 1 / BANDS of these rows
    members = stored(
        buckets.withColumn("n", F.count("*").over(Window.partitionBy("bucket"))).where("n > 1")
        .withColumn("weight", F.sum("n").over(Window.partitionBy("node"))).select("bucket", "node", "weight"),
        "shared-buckets",
    )
    active = broadcast_if_small(stored(members.select("node").distinct(), "shared-nodes"))
    texts = documents.select(node_id(id_col, text_col).alias("node"), F.col(text_col).alias("text")).join(active, "node", "left_semi")
    sets = stored(texts.select("node", pandas_udf(_hash_sets, "binary")("text").alias("hashes")), "hash-sets")
    sketches = stored(nodes.join(active, "node", "left_semi").select("node", "n_shingles", "registers"), "shared-sketches")
    labels = joined_components(members, sketches, sets, percent, slack)
    named = nodes.join(labels, "node", "left").select("set_key", F.coalesce("component", "node").alias("component"))
    return sketched.join(named, "set_key", "left").select("id", "n_shingles", F.coalesce("component", "id").alias("component_id"))


def drop_near_duplicates(documents: DataFrame, percent: int = 75, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with one of each group of near duplicates, in their own columns.

    The one with the smallest id stays; a row given twice stays once. See
    ``near_duplicate_groups`` for nulls and empty texts.
    """
    groups = stored(near_duplicate_groups(documents, percent, id_col=id_col, text_col=text_col), "near-duplicates")
    dropped = groups.where("id != component_id").select("id").distinct().withColumn("drop", F.lit(True))
    repeated = groups.groupBy("id").count().where("count > 1").select("id", F.lit(False).alias("drop"))
    marks = stored(dropped.union(repeated).groupBy("id").agg(F.max("drop").alias("drop")), "near-duplicate-marks")
    rows = documents.select(F.struct("*").alias("row"), node_id(id_col, text_col).alias("id")).join(broadcast_if_small(marks), "id", "left")
    return only_one_of_each(rows.where("drop is null or not drop"), F.col("drop").isNotNull(), ["id"]).select("row.*")


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document the size of its shingle set and its group of near duplicates.

    Columns: doc_id, n_shingles, component_id, kept (true for the one document
    of each group that stays).
    """
    groups = near_duplicate_groups(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return groups.select(F.col("id").alias("doc_id"), "n_shingles", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
