"""Counting of item sets against all combinations of small baskets."""

from __future__ import annotations

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa

from quarry.operators import itemsets
from quarry.plans import itemsets as jobs


def _counts(baskets: list[list], k: int) -> Counter:
    return Counter(c for basket in baskets for c in combinations(sorted(basket), k))


def test_sets_of_every_size_are_counted(spark):
    draw = Random(5)
    baskets = [draw.sample("abcdefghijkl", draw.randint(1, 9)) for _ in range(60)] + [["0", "00", "a"]]
    table = spark.createDataFrame([(i, sorted(b)) for i, b in enumerate(baskets)], "basket_id long, items array<string>")
    found = {tuple(r.itemset): r.support for r in itemsets.frequent_itemsets(table, 4, 6).all_levels().collect()}
    want = {c: n for k in range(1, 5) for c, n in _counts(baskets, k).items() if n >= 6}
    assert {len(c) for c in want} == {1, 2, 3, 4}
    assert found == want


def test_best_itemset_below_the_support(spark):
    table = spark.createDataFrame([(1, ["a", "b"]), (2, ["a", "b"]), (3, ["a", "c"]), (4, ["c", "d"]), (5, ["c", "d"])], "basket_id long, items array<string>")
    assert [tuple(r) for r in itemsets.max_support_itemset(table, 2, 3).collect()] == [(["a", "c"], 1)]
    assert [tuple(r) for r in itemsets.max_support_itemset(table, 2, 2).collect()] == [(["a", "b"], 2)]


def test_long_baskets_are_counted_in_parts(monkeypatch):
    monkeypatch.setattr(itemsets, "_PAIRS_AT_ONCE", 10)
    draw = Random(6)
    rows = [sorted(draw.sample(range(2, 40), draw.randint(2, 12))) for _ in range(50)]
    batches = [pa.RecordBatch.from_arrays([pa.array(part, pa.list_(pa.int64()))], ["rest"]) for part in (rows[:20], rows[20:])]
    (out,) = itemsets._pair_counter(["x1"], 2)((pa.scalar(1),), iter(batches))
    assert np.all(out.column("x1").to_numpy() == 1)
    found = dict(zip(zip(out.column("y").to_pylist(), out.column("z").to_pylist()), out.column("support").to_pylist()))
    assert found == {c: n for c, n in _counts(rows, 2).items() if n >= 2}


def test_sets_are_counted_in_groups_of_baskets_and_sets(spark, monkeypatch):
    monkeypatch.setattr(itemsets, "_BASKETS_AT_ONCE", 60)
    monkeypatch.setattr(itemsets, "_SETS_AT_ONCE", 20)
    draw = Random(7)
    baskets = [draw.sample("abcdefghij", draw.randint(1, 9)) for _ in range(200)]
    sets = [draw.choices("abcdefghijk", k=draw.randint(0, 4)) for _ in range(90)] + [None, ["a", None]]
    held = spark.createDataFrame(list(enumerate(baskets)), "basket_id long, items array<string>")
    lookups = spark.createDataFrame(list(enumerate(sets)), "set_id long, items array<string>")
    counts = itemsets.containment_counts(held, lookups)
    want = {i: None if s is None or None in s else sum(set(s) <= set(b) for b in baskets) for i, s in enumerate(sets)}
    assert {r.set_id: r.baskets for r in counts.collect()} == want


def test_parts_of_baskets_are_packed_without_loss():
    draw = Random(8)
    rows = [sorted(draw.sample(range(1000), draw.randint(0, 40))) for _ in range(2000)]
    batches = [pa.RecordBatch.from_arrays([pa.array(rows[i : i + 500], pa.list_(pa.int64()))], ["rest"]) for i in range(0, 2000, 500)]
    packed = pa.Table.from_batches(itemsets._rest_packer(["x1"])(iter(batches)))
    found = []
    for i, head in enumerate(packed["x1"].to_pylist()):
        for batch in itemsets._unpacked(iter(packed.slice(i, 1).to_batches())):
            found += [(head, *rest) for rest in batch.column("rest").to_pylist()]
    want = [tuple(row[i:]) for row in rows for i in range(len(row) - 2)]
    assert sorted(found) == sorted(want)
    # an uncompressed number takes 8 bytes
    assert sum(map(len, packed["packed"].to_pylist())) < 2 * sum(len(part) - 1 for part in want)


def test_rule_job_stores_baskets_as_a_table(spark, scratch, monkeypatch):
    # a checkpoint would store them uncompressed
    monkeypatch.setattr(jobs, "cut_lineage", None)
    lines = spark.createDataFrame([(1, "a b c"), (2, "a b"), (3, " b  a "), (4, None), (5, "c")], "basket_id long, line string")
    rules = jobs.mine_basket_rules(lines, scratch, K=2, s=2, c=0.9)
    assert {(*r.antecedent, *r.consequent, r.support) for r in rules.collect()} == {("a", "b", 3), ("b", "a", 3)}
