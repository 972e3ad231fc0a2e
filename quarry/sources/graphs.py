"""Graph inputs: adjacency-list files, partition label files, edge lists.

Adjacency files arrive as rows ``(graph_id, line_no, line)``: comment lines
('%' or '#') before the header are skipped, the first other line is the
header ``n m``, and the i-th line after the header lists the neighbours of
vertex i (a comment line there still uses up the number i). Parsing is a
per-graph header lookup (one small row per graph) joined back to the lines.
It is broadcast: a shuffle by graph would put all lines of a large graph in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _is_comment(line: Column) -> Column:
    return line.startswith("%") | line.startswith("#")


def _tokens(line: Column) -> Column:
    return F.filter(F.split(line, " "), lambda x: x != "")


def adjacency_headers(adjacency_lines: DataFrame) -> DataFrame:
    """(graph_id, header_no, n, m) from the first non-comment line of each file."""
    first = (
        adjacency_lines.where(~_is_comment(F.col("line")))
        .groupBy("graph_id")
        .agg(F.min_by(F.struct("line_no", "line"), "line_no").alias("h"))
    )
    toks = _tokens(F.trim(F.col("h.line")))
    return first.select(
        "graph_id",
        F.col("h.line_no").alias("header_no"),
        F.element_at(toks, 1).try_cast("bigint").alias("n"),
        F.element_at(toks, 2).try_cast("bigint").alias("m"),
    )


def parse_adjacency(adjacency_lines: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Parse adjacency files.

    Returns ``(vertices, report, missing)``:

    * vertices: graph_id, vertex, neighbors (array<bigint>, listed order)
    * report: per graph header n and m against vertex count, listed entries,
      entries / 2 and tokens that are not integers
    * missing: (graph_id, vertex, neighbor) entries naming no vertex
    """
    headers = adjacency_headers(adjacency_lines)
    body = adjacency_lines.join(F.broadcast(headers.select("graph_id", "header_no")), "graph_id").where(
        (F.col("line_no") > F.col("header_no")) & ~_is_comment(F.col("line"))
    )
    toks = _tokens(F.col("line"))
    parsed = body.select(
        "graph_id",
        (F.col("line_no") - F.col("header_no")).alias("vertex"),
        F.transform(toks, lambda x: x.try_cast("bigint")).alias("_raw"),
    )
    vertices = parsed.select(
        "graph_id", "vertex", F.filter("_raw", lambda x: x.isNotNull()).alias("neighbors"),
        (F.size("_raw") - F.size(F.filter("_raw", lambda x: x.isNotNull()))).alias("_bad"),
    )
    stats = vertices.groupBy("graph_id").agg(
        F.count(F.lit(1)).alias("vertex_count"),
        F.sum(F.size("neighbors")).alias("entries"),
        F.sum("_bad").alias("bad_tokens"),
    )
    report = headers.join(stats, "graph_id", "left").select(
        "graph_id",
        "n",
        "m",
        F.coalesce("vertex_count", F.lit(0)).alias("vertex_count"),
        F.coalesce("entries", F.lit(0)).alias("entries"),
        (F.coalesce("entries", F.lit(0)) / F.lit(2.0)).alias("listed_edges"),
        F.coalesce("bad_tokens", F.lit(0)).alias("bad_tokens"),
        ((F.col("n") == F.col("vertex_count")) & (F.col("m") * 2 == F.col("entries"))).alias("header_matches"),
    )
    vertices = vertices.drop("_bad")
    entries = vertices.select("graph_id", "vertex", F.explode("neighbors").alias("neighbor"))
    missing = entries.join(
        vertices.select("graph_id", F.col("vertex").alias("neighbor")), ["graph_id", "neighbor"], "left_anti"
    ).select("graph_id", "vertex", "neighbor")
    return vertices, report, missing


def parse_labels(partition_labels: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(graph_id, vertex, part) from label rows; non-integer labels rejected."""
    trimmed = F.regexp_replace(F.col("label"), r"^\s+|\s+$", "")
    tagged = partition_labels.withColumn("_t", trimmed).withColumn(
        "_p", F.when(F.col("_t").rlike("^[0-9]+$"), F.col("_t").try_cast("int"))
    )
    labels = tagged.where(F.col("_p").isNotNull()).select(
        "graph_id", F.col("line_no").alias("vertex"), F.col("_p").alias("part")
    )
    rejects = tagged.where(F.col("_p").isNull()).select("graph_id", "line_no", "label")
    return labels, rejects


def simple_edges(edge_list: DataFrame) -> DataFrame:
    """Distinct undirected edges (graph_id, u, v), u < v, of a raw edge list.

    Repeated and reversed listings count once; self loops are dropped; the
    weight column is ignored.
    """
    return (
        edge_list.where(F.col("src") != F.col("dst"))
        .select("graph_id", F.least("src", "dst").alias("u"), F.greatest("src", "dst").alias("v"))
        .distinct()
    )


def parse_edge_csv(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse CSV lines "src,dst" or "src,dst,weight" of edge-list files.

    Returns ``(edges, rejects)``: edges (graph_id, line_no, src, dst, weight),
    with a null weight where there are two fields; rejects are the other lines
    that aren't blank, such as headers. White space around fields is ignored.
    """
    fields = F.transform(F.split("line", ","), lambda field: F.regexp_replace(field, r"^[ \t\r\n]+|[ \t\r\n]+$", ""))
    vertex = lambda i: F.when(F.get("fields", F.lit(i)).rlike(r"^[0-9]+\z"), F.get("fields", F.lit(i)).try_cast("bigint"))
    weight = F.when(F.get("fields", F.lit(2)).rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"), F.get("fields", F.lit(2)).try_cast("double"))
    parsed = (
        lines.where(~F.coalesce("line", F.lit("")).rlike(r"^[ \t\r\n]*\z"))
        .withColumn("fields", fields)
        .withColumns({"src": vertex(0), "dst": vertex(1), "weight": weight})
    )
    right = F.size("fields").isin(2, 3) & F.col("src").isNotNull() & F.col("dst").isNotNull()
    right = right & ((F.size("fields") == 2) | F.col("weight").isNotNull())
    return parsed.where(right).select("graph_id", "line_no", "src", "dst", "weight"), parsed.where(~right).select("graph_id", "line_no", "line")
