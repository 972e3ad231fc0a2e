"""Odd inputs of single operators."""

from __future__ import annotations

import os

import pytest
from quarry.plans import partition
from quarry.sources.text_files import file_name, read_text_folder


def test_folder_reader_gives_plain_file_names(spark, scratch):
    for name in ("russia copy.txt", "a+b %41.txt"):
        with open(os.path.join(scratch, name), "w") as file:
            file.write("x")
    names = {r[0] for r in read_text_folder(spark, scratch).select(file_name()).collect()}
    assert names == {"russia copy.txt", "a+b %41.txt"}


def test_labelled_graph_without_edges_has_a_cut_of_zero(spark, scratch):
    spark.createDataFrame([(1, 1, "2 0"), (1, 2, ""), (1, 3, "")], "graph_id long, line_no long, line string").write.parquet(f"{scratch}/adjacency_lines.parquet")
    spark.createDataFrame([(1, 1, "0"), (1, 2, "1")], "graph_id long, line_no long, label string").write.parquet(f"{scratch}/partition_labels.parquet")
    assert [tuple(r) for r in partition.edge_cut(spark, scratch).collect()] == [(1, 0, 0)]
