"""Frequent itemsets (level-wise A-Priori) and association rules.

Baskets are rows ``(basket_id, items)`` with ``items`` a sorted array of
distinct item strings. For counting, items become numbers, rare ones first, and
only items of the previous level are kept. A basket then goes to the groups of
its items, each time with the more frequent items after that one, and every
group counts the sets that begin with its item. So the shuffle carries parts of
baskets, compressed, never their combinations, of which long baskets have
millions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.hashing import seeded_int
from quarry.operators.ranks import ranked
from quarry.session import cut_lineage, written

#: Item pairs that a counting step lists at once.
_PAIRS_AT_ONCE = 1 << 22
#: Baskets and looked-up sets that meet in one task, and the most bits (one for each item and basket) it holds unpacked.
_BASKETS_AT_ONCE, _SETS_AT_ONCE, _BITS_AT_ONCE = 1 << 16, 1 << 16, 1 << 26


def k_combinations(baskets: DataFrame, k: int, items_col: str = "items") -> DataFrame:
    """(basket_id, itemset) for every k-subset of every basket, ascending arrays.

    Subsets are grown one item at a time by exploding the items greater than
    the current last item, so each subset is produced exactly once and the
    rows stream through explode without building per-basket lists.
    """
    if k < 1:
        raise ValueError("k must be >= 1")
    combos = baskets.where(F.size(items_col) >= k).select(
        "basket_id", F.col(items_col).alias("_items"), F.explode(items_col).alias("_x")
    ).select("basket_id", "_items", F.array("_x").alias("itemset"))
    for _ in range(2, k + 1):
        nxt = F.filter("_items", lambda y: y > F.element_at(F.col("itemset"), -1))
        combos = combos.select("basket_id", "_items", "itemset", F.explode(nxt).alias("_x")).select(
            "basket_id", "_items", F.concat("itemset", F.array("_x")).alias("itemset")
        )
    return combos.select("basket_id", "itemset")


def item_support(baskets: DataFrame) -> DataFrame:
    """(item, support): number of baskets containing each item."""
    return (
        baskets.select(F.explode("items").alias("item"))
        .groupBy("item")
        .agg(F.count(F.lit(1)).alias("support"))
    )


def item_numbers(support: DataFrame) -> DataFrame:
    """(item, number) of the rows (item, support): from 1, the rarest item first."""
    return written(ranked(support.withColumn("all", F.lit(0)), "all", ["support", "item"]).select("item", F.col("position").alias("number")), "item-numbers")


def numbered_baskets(baskets: DataFrame, numbers: DataFrame) -> DataFrame:
    """(numbers): the ascending numbers of each basket's items that have one, if there are two or more."""
    held = baskets.where(F.size("items") > 1).select("basket_id", F.explode("items").alias("item")).join(numbers, "item")
    grouped = held.groupBy("basket_id").agg(F.sort_array(F.collect_list("number")).alias("numbers"))
    return written(grouped.where(F.size("numbers") > 1).select("numbers"), "numbered-baskets")


def _pairs(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Each pair of values of the same row as one integer, where ``ends`` gives for each value the end of its row."""
    first, left, codes = np.arange(len(values)), values << 32, [np.zeros(0, np.int64)]
    for apart in range(1, len(values)):
        first = first[first + apart < ends[first]]
        if not len(first):
            break
        codes.append(left[first] | values[first + apart])
    return np.concatenate(codes)


def _summed(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes and the sums of their counts."""
    order = np.argsort(codes, kind="stable")
    codes = codes[order]
    first = np.flatnonzero(np.r_[True, codes[1:] != codes[:-1]])
    return codes[first], np.add.reduceat(counts[order], first)


def _pair_counter(heads: list[str], min_support: int):
    """A function that counts the pairs of the arrays ``rest`` of one group and gives the frequent ones."""

    def count(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            rest = batch.column("rest")
            values, sizes = rest.flatten().to_numpy(), rest.value_lengths().to_numpy().astype(np.int64)
            ends = np.repeat(np.cumsum(sizes), sizes)
            # cut between rows, so that few pairs are listed at once
            before = np.cumsum(sizes * (sizes - 1) // 2)
            cuts = np.unique(np.searchsorted(before, np.arange(_PAIRS_AT_ONCE, before[-1], _PAIRS_AT_ONCE)))
            stops = np.r_[0, np.cumsum(sizes)[cuts], len(values)]
            for start, stop in zip(stops[:-1], stops[1:]):
                found, n = np.unique(_pairs(values[start:stop], ends[start:stop] - start), return_counts=True)
                codes, counts = _summed(np.r_[codes, found], np.r_[counts, n]) if len(codes) else (found, n)
        frequent = counts >= min_support
        codes, counts = codes[frequent], counts[frequent]
        same = [pa.array(np.full(len(codes), k.as_py())) for k in key]
        yield pa.RecordBatch.from_arrays([*same, pa.array(codes >> 32), pa.array(codes & 0xFFFFFFFF), pa.array(counts)], [*heads, "y", "z", "support"])

    return count


def _joined(batches: Iterator[pa.RecordBatch], column: str, least: int) -> Iterator[pa.RecordBatch]:
    """The batches, put together until the arrays in ``column`` have ``least`` entries."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch.column(column).flatten())
        if size >= least:
            yield pa.concat_batches(held)
            held, size = [], 0
    if held:
        yield pa.concat_batches(held)


def _rest_packer(heads: list[str]):
    """A function that gives every item with two or more after it in its array ``rest`` to the group of that item.

    The last of ``heads`` is the item, the others are columns. What a group gets
    of many baskets is one compressed row: the lengths of the arrays, then their
    numbers.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _joined(batches, "rest", 1 << 21):
            rest = batch.column("rest")
            values, sizes = rest.flatten().to_numpy(), rest.value_lengths().to_numpy().astype(np.int64)
            after = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(values)) - 1
            at = np.flatnonzero(after > 1)
            if not len(at):
                continue
            keys = [np.repeat(batch.column(head).to_numpy(), sizes)[at] for head in heads[:-1]] + [values[at]]
            order = np.lexsort(keys)
            at, keys = at[order], [key[order] for key in keys]
            cuts = np.r_[0, np.flatnonzero(np.any([key[1:] != key[:-1] for key in keys], axis=0)) + 1, len(at)]
            packed, sent, size = [], 0, 0
            for i, (start, stop) in enumerate(zip(cuts[:-1], cuts[1:])):
                first, lengths = at[start:stop] + 1, after[at[start:stop]]
                places = np.repeat(first - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
                # numbers are mostly small, so their high bytes compress to nothing when they stand together
                numbers = np.r_[lengths, values[places]].astype(np.uint32).view(np.uint8).reshape(-1, 4).T.tobytes()
                packed.append((pa.compress(numbers, "zstd", asbytes=True), stop - start, len(numbers)))
                size += len(packed[-1][0])
                if size >= 1 << 24 or i == len(cuts) - 2:
                    columns = [pa.array(key[cuts[sent : i + 1]]) for key in keys] + [pa.array(column) for column in zip(*packed)]
                    yield pa.RecordBatch.from_arrays(columns, [*heads, "packed", "arrays", "bytes"])
                    packed, sent, size = [], i + 1, 0

    return pack


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The arrays ``rest`` of the packed rows of one group."""
    lengths, values = [], []
    for batch in batches:
        for packed, arrays, size in zip(*(batch.column(c).to_pylist() for c in ("packed", "arrays", "bytes"))):
            numbers = np.frombuffer(pa.decompress(packed, size, "zstd"), np.uint8).reshape(4, -1).T.copy().view(np.uint32).ravel()
            lengths.append(numbers[:arrays])
            values.append(numbers[arrays:])
            if sum(map(len, values)) >= _PAIRS_AT_ONCE // 4:
                yield _arrays(lengths, values)
                lengths, values = [], []
    if values:
        yield _arrays(lengths, values)


def _arrays(lengths: list[np.ndarray], values: list[np.ndarray]) -> pa.RecordBatch:
    ends = np.cumsum(np.concatenate([[0], *lengths]), dtype=np.int64)
    rest = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(np.concatenate(values).astype(np.int64)))
    return pa.RecordBatch.from_arrays([rest], ["rest"])


def count_numbered(baskets: DataFrame, k: int, min_support: int = 1) -> DataFrame:
    """(numbers, support): the sets of ``k`` >= 2 numbers that at least ``min_support`` rows ``baskets(numbers)`` contain."""
    rows = baskets.where(F.size("numbers") >= k).withColumnRenamed("numbers", "rest")
    if k == 2:
        first = rows.select("rest", F.posexplode("rest").alias("at", "x"))
        pairs = first.select("x", F.explode(F.expr("slice(rest, at + 2, size(rest))")).alias("y"))
        counts = pairs.groupBy("x", "y").agg(F.count(F.lit(1)).alias("support")).where(F.col("support") >= min_support)
        return counts.select(F.array("x", "y").alias("numbers"), "support")
    heads = [f"x{i}" for i in range(1, k - 1)]
    for i, head in enumerate(heads[:-1]):
        rows = rows.select(*heads[:i], "rest", F.posexplode("rest").alias("at", head))
        rows = rows.select(*heads[: i + 1], F.expr("slice(rest, at + 2, size(rest))").alias("rest")).where(F.size("rest") >= k - i - 1)
    keys = ", ".join(f"{head} long" for head in heads)
    packed = rows.select(*heads[:-1], "rest").mapInArrow(_rest_packer(heads), f"{keys}, packed binary, arrays long, bytes long")
    count = _pair_counter(heads, min_support)

    def count_packed(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return count(key, _unpacked(batches))

    counts = packed.groupBy(*heads).applyInArrow(count_packed, f"{keys}, y long, z long, support long")
    return counts.select(F.array(*heads, "y", "z").alias("numbers"), "support")


def named_itemsets(counts: DataFrame, numbers: DataFrame, k: int) -> DataFrame:
    """(itemset, support): sorted arrays of items in place of the arrays of ``k`` numbers."""
    named = counts
    for i in range(k):
        named = named.withColumn("number", F.col("numbers")[i]).join(numbers.withColumnRenamed("item", f"item{i}"), "number").drop("number")
    return named.select(F.array_sort(F.array(*[f"item{i}" for i in range(k)])).alias("itemset"), "support")


@dataclass
class AprioriResult:
    """Frequent levels 1..K (index 0 is size 1) and the first empty level."""

    levels: list[DataFrame]
    empty_level: int | None

    def all_levels(self) -> DataFrame:
        out = None
        for i, lvl in enumerate(self.levels):
            part = lvl.select("itemset", F.lit(i + 1).alias("size"), "support")
            out = part if out is None else out.unionByName(part)
        return out


def frequent_itemsets(baskets: DataFrame, max_k: int, min_support: int) -> AprioriResult:
    """Level-wise A-Priori up to ``max_k`` with absolute support >= ``min_support``.

    Stops at the first empty level (every higher level is empty too). Levels
    are checkpointed, so later steps don't count again.
    """
    if max_k < 1:
        raise ValueError("K must be >= 1")
    if min_support < 1:
        raise ValueError("support threshold must be >= 1")
    support = written(item_support(baskets).where(F.col("support") >= min_support), "item-support")
    levels = [support.select(F.array("item").alias("itemset"), "support")]
    if support.isEmpty():
        return AprioriResult(levels, 1)
    if max_k > 1:
        numbers = item_numbers(support)
        current = numbered_baskets(baskets, numbers)
    for k in range(2, max_k + 1):
        found = written(count_numbered(current, k, min_support), "frequent-sets")
        levels.append(cut_lineage(named_itemsets(found, numbers, k)))
        if levels[-1].isEmpty():
            return AprioriResult(levels, k)
    return AprioriResult(levels, None)


def max_support_itemset(baskets: DataFrame, k: int, min_support: int) -> DataFrame:
    """The best-supported k-set over items of frequent (k-1)-sets, any support.

    Eligible items: all items for k = 1, else the items of (k-1)-itemsets with
    support >= min_support. Ties go to the smallest itemset. One row or none.
    """
    if k < 1:
        raise ValueError("k must be >= 1")
    first = [F.desc("support"), F.asc("itemset")]
    if k == 1:
        return item_support(baskets).select(F.array("item").alias("itemset"), "support").orderBy(*first).limit(1)
    found = frequent_itemsets(baskets, k, min_support)
    if found.empty_level is None:
        return found.levels[k - 1].orderBy(*first).limit(1)
    if found.empty_level < k:
        return baskets.sparkSession.createDataFrame([], "itemset array<string>, support bigint")
    # no k-set is frequent, so the best one is rarer
    allowed = found.levels[k - 2].select(F.explode("itemset").alias("item")).distinct()
    numbers = item_numbers(item_support(baskets).join(allowed, "item", "left_semi"))
    counts = count_numbered(numbered_baskets(baskets, numbers), k)
    most = counts.agg(F.max("support")).first()[0]
    best = counts.where(F.col("support") == F.lit(most).cast("long"))
    return named_itemsets(best, numbers, k).orderBy(*first).limit(1)


def rule_splits(itemsets: DataFrame) -> DataFrame:
    """(itemset, antecedent, consequent) for every non-empty proper subset.

    Subsets are enumerated inside the row by bit masks 1 .. 2^n - 2 (n is the
    itemset size, a small number).
    """
    n = F.size("itemset")
    subsets = F.expr(
        "transform(sequence(1, shiftleft(1, size(itemset)) - 2), "
        "m -> filter(itemset, (x, i) -> (shiftright(m, i) & 1) = 1))"
    )
    with_ante = itemsets.where(n >= 2).select("itemset", F.explode(subsets).alias("antecedent"))
    return with_ante.select("itemset", "antecedent", F.array_except("itemset", "antecedent").alias("consequent"))


def association_rules(result: AprioriResult, size: int, min_confidence: float) -> DataFrame:
    """Rules A -> I \\ A from frequent ``size``-itemsets with confidence > c.

    Antecedent supports come from the frequent levels already computed (every
    subset of a frequent set is frequent), so baskets are not scanned again.
    """
    if size < 2 or size > len(result.levels):
        return result.levels[0].sparkSession.createDataFrame(
            [],
            "antecedent array<string>, consequent array<string>, itemset array<string>, "
            "support bigint, antecedent_support bigint, confidence double",
        )
    top = result.levels[size - 1]
    splits = rule_splits(top.select("itemset")).join(top, "itemset")
    lower = None
    for lvl in result.levels[: size - 1]:
        lower = lvl if lower is None else lower.unionByName(lvl)
    ante = lower.select(F.col("itemset").alias("antecedent"), F.col("support").alias("antecedent_support"))
    rules = splits.join(ante, "antecedent").withColumn(
        "confidence", F.col("support").cast("double") / F.col("antecedent_support").cast("double")
    )
    return rules.where(F.col("confidence") > F.lit(float(min_confidence))).select(
        "antecedent", "consequent", "itemset", "support", "antecedent_support", "confidence"
    )


def _set_counter(key: tuple[pa.Scalar, ...], baskets: pa.Table, sets: pa.Table) -> pa.Table:
    """(wanted, count): how many of some baskets contain each of some sets, where that is any.

    Each item has one bit a basket, so a set's baskets are the common bits of its items.
    """
    held, wanted = baskets["items"].combine_chunks(), sets["wanted"].combine_chunks()
    items = pc.unique(wanted.flatten())
    known = pc.index_in(held.flatten(), value_set=items).to_numpy(zero_copy_only=False)
    rows = np.repeat(np.arange(len(held)), held.value_lengths().to_numpy())
    rows, known = rows[~np.isnan(known)], known[~np.isnan(known)].astype(np.int64)
    numbers = pc.index_in(wanted.flatten(), value_set=items).to_numpy().astype(np.int64)
    sizes = wanted.value_lengths().to_numpy().astype(np.int64)
    starts, counts = np.cumsum(sizes) - sizes, np.zeros(len(sizes), np.int64)
    width = max(64, _BITS_AT_ONCE // max(1, len(items)) // 64 * 64)
    for first in range(0, len(held), width):
        stop = min(first + width, len(held))
        here = slice(*np.searchsorted(rows, [first, stop]))
        holds = np.zeros((len(items), -(-(stop - first) // 64) * 64), bool)
        holds[known[here], rows[here] - first] = True
        bits = np.packbits(holds, axis=1).view(np.uint64)
        step = max(1, _BITS_AT_ONCE // 64 // bits.shape[1])
        for size in np.unique(sizes):
            alike = np.flatnonzero(sizes == size)
            for some in (alike[i : i + step] for i in range(0, len(alike), step)):
                common = bits[numbers[starts[some]]]
                for i in range(1, size):
                    common &= bits[numbers[starts[some] + i]]
                counts[some] += np.bitwise_count(common).sum(axis=1, dtype=np.int64)
    found = np.flatnonzero(counts)
    return pa.table({"wanted": wanted.take(pa.array(found)), "count": counts[found]})


def containment_counts(baskets: DataFrame, lookups: DataFrame) -> DataFrame:
    """(set_id, baskets): how many baskets contain all items of each looked-up set.

    Baskets and distinct sets are dealt into groups, and every group of baskets
    meets every group of sets in one task. An empty set is in every basket; a
    set that is null or holds a null has a null count.
    """
    items = F.array_sort(F.array_distinct("items"))
    usable = F.when(F.forall("items", lambda item: item.isNotNull()), items)
    sets = lookups.select("set_id", usable.alias("wanted"))
    distinct = sets.where(F.size("wanted") > 0).select("wanted").distinct()
    total, n_sets = baskets.count(), distinct.count()
    rows, columns = -(-total // _BASKETS_AT_ONCE) or 1, -(-n_sets // _SETS_AT_ONCE) or 1
    all_of = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    held = baskets.select("items", seeded_int(1, rows, "basket_id", "items").cast("int").alias("row"), all_of(columns).alias("column"))
    dealt = distinct.select("wanted", seeded_int(1, columns, "wanted").cast("int").alias("column"), all_of(rows).alias("row"))
    counted = held.groupBy("row", "column").cogroup(dealt.groupBy("row", "column")).applyInArrow(_set_counter, "wanted array<string>, count long")
    found = counted.groupBy("wanted").agg(F.sum("count").alias("count"))
    n = F.when(F.size("wanted") == 0, F.lit(total)).when(F.col("wanted").isNotNull(), F.coalesce("count", F.lit(0)))
    return sets.join(found, "wanted", "left").select("set_id", n.cast("long").alias("baskets"))


def recommended_items(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """(basket_id, item, confidence, rules): what rules expect in a basket but it lacks.

    A rule applies to the baskets with its whole antecedent. ``rules`` counts
    the applying rules with the item in their consequent, and ``confidence`` is
    the highest among them.
    """
    # a basket meets only the rules whose first antecedent item it has
    by_item = rules.select(F.element_at("antecedent", 1).alias("first"), "antecedent", "consequent", "confidence")
    held = baskets.select("basket_id", "items", F.explode("items").alias("first"))
    applying = held.join(by_item, "first").where(F.size(F.array_except("antecedent", "items")) == 0)
    lacking = applying.select("basket_id", "confidence", F.explode(F.array_except("consequent", "items")).alias("item"))
    return lacking.groupBy("basket_id", "item").agg(F.max("confidence").alias("confidence"), F.count("*").alias("rules"))
