"""Numbered lines of raw files, named output files, and triangles over time."""

from __future__ import annotations

import random
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from quarry.operators import triangles as tri
from quarry.plans import streams
from quarry.sources.raw_files import file_blocks, read_numbered_lines, write_named_files


@pytest.fixture()
def small_parts(spark):
    """Files are read in parts of about 2 kB."""
    options = {"spark.sql.files.maxPartitionBytes": "2011", "spark.sql.files.openCostInBytes": "10"}
    for option, value in options.items():
        spark.conf.set(option, value)
    yield
    for option in options:
        spark.conf.unset(option)


def test_lines_are_numbered_across_parts(spark, scratch, small_parts):
    rng = random.Random(1)
    want = {}
    for number, end in enumerate(["\n", "\r\n", "\r"]):
        lines = ["".join(rng.choices("ab é\t,+%", k=rng.randint(0, 30))) for _ in range(2000)]
        name = f"part {number}+%20.txt"
        Path(scratch, name).write_text("".join(line + end for line in lines) + "no end" * number, newline="")
        want |= {(name, i): line for i, line in enumerate(lines + ["no end" * number] * (number > 0), 1)}
    Path(scratch, "empty.txt").touch()
    rows = read_numbered_lines(spark, scratch).collect()
    assert {(r.file_name, r.line_no): r.line for r in rows} == want and len(rows) == len(want)


def test_named_files_hold_their_lines_in_order(spark, scratch):
    rows = [("b=1 é.txt", 3, "c"), ("b=1 é.txt", 1, None), ("b=1 é.txt", 2, " a\t"), ("a", 1, "x")]
    table = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    write_named_files(table, scratch)
    assert {p.name: p.read_text() for p in Path(scratch).iterdir() if not p.name.startswith(".")} == {"b=1 é.txt": "\n a\t\nc\n", "a": "x\n"}
    with pytest.raises(Exception, match="a"):
        write_named_files(table.where("file_name = 'a'"), scratch)


def test_timeline_equals_replay(spark):
    """Edges of two small graphs come and go; every state is counted anew."""
    rng = random.Random(4)
    ops = [(seq, rng.randint(1, 2), *sorted(rng.sample(range(7), 2)), rng.choice("++-")) for seq in range(600)]
    live, want = defaultdict(set), {}
    for seq, graph, u, v, op in ops:
        edges = live[graph]
        if ((u, v) in edges) == (op == "+"):
            continue
        (edges.add if op == "+" else edges.remove)((u, v))
        count = sum((a, c) in edges and (b, c) in edges for a, b in edges for c in range(b + 1, 7))
        want[graph, seq] = op, count
    clean = spark.createDataFrame(ops, "seq long, graph_id long, u long, v long, op string")
    got = {(r.graph_id, r.seq): (r.op, r.triangles) for r in tri.triangle_timeline(clean, chunk=100).collect()}
    assert got == want


def test_timeline_ends_with_the_triangle_count(spark, sf01):
    last = streams.triangle_timeline(spark, sf01).groupBy("graph_id").agg(F.max_by("triangles", "seq").alias("n"))
    counted = {r.graph_id: r.triangles for r in streams.triangle_count(spark, sf01).collect()}
    assert {r.graph_id: r.n for r in last.collect()} == counted


def test_large_files_are_written_from_few_rows(spark, scratch):
    lines = spark.range(60_000).selectExpr("if(id % 6 = 0, 'b.txt', 'a.txt') as file_name", "60000 - id as line_no", "if(id % 7 = 0, null, concat('line ', id)) as line")
    assert file_blocks(lines).count() < 100
    write_named_files(lines, f"{scratch}/files")
    for name, kept in (("a.txt", lambda i: i % 6), ("b.txt", lambda i: i % 6 == 0)):
        want = [f"line {i}" if i % 7 else "" for i in reversed(range(60_000)) if kept(i)]
        assert Path(scratch, "files", name).read_text() == "".join(f"{line}\n" for line in want)
