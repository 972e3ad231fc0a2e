"""Graph-partitioning queries over ``adjacency_lines``, ``partition_labels``
and ``run_log``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import partition as part
from quarry.operators.cooling import exponential_temperatures, linear_temperatures
from quarry.session import read_table, run_dir, written
from quarry.sources.graphs import parse_adjacency, parse_labels, adjacency_headers
from quarry.sources.run_log import parse_run_log, run_parameters


def _vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    vertices, _, _ = parse_adjacency(read_table(spark, tables_dir, "adjacency_lines"))
    return vertices


def _labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    labels, _ = parse_labels(read_table(spark, tables_dir, "partition_labels"))
    return labels


def _label_colors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _labels(spark, tables_dir).withColumnRenamed("part", "color")


def adjacency_graph_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse adjacency files; write vertices, the header report and unknown neighbours."""
    out_dir = out_dir or run_dir(spark, "adjacency_graph_ingest")
    vertices, report, missing = parse_adjacency(read_table(spark, tables_dir, "adjacency_lines"))
    vertices.write.mode("overwrite").parquet(f"{out_dir}/vertices")
    report.write.mode("overwrite").parquet(f"{out_dir}/report")
    missing.write.mode("overwrite").parquet(f"{out_dir}/missing_neighbors")
    return spark.read.parquet(f"{out_dir}/vertices")


def partition_label_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse label files into (graph_id, vertex, part); write rejects."""
    out_dir = out_dir or run_dir(spark, "partition_label_ingest")
    labels, rejects = parse_labels(read_table(spark, tables_dir, "partition_labels"))
    labels.write.mode("overwrite").parquet(f"{out_dir}/labels")
    rejects.write.mode("overwrite").parquet(f"{out_dir}/rejects")
    return spark.read.parquet(f"{out_dir}/labels")


def init_round_robin(spark: SparkSession, tables_dir: str, k: int = 4) -> DataFrame:
    """ROUND_ROBIN starting colours."""
    return part.init_round_robin(_vertices(spark, tables_dir), k)


def init_batch(spark: SparkSession, tables_dir: str, k: int = 4, out_dir: str | None = None) -> DataFrame:
    """BATCH starting colours; vertices above the header n are written as a report."""
    lines = read_table(spark, tables_dir, "adjacency_lines")
    vertices, _, _ = parse_adjacency(lines)
    colored, above = part.init_batch(vertices, adjacency_headers(lines), k)
    out_dir = out_dir or run_dir(spark, "init_batch")
    above.write.mode("overwrite").parquet(f"{out_dir}/above_n")
    return colored


def init_random(spark: SparkSession, tables_dir: str, k: int = 4, seed: int = 0) -> DataFrame:
    """RANDOM starting colours from a seeded draw."""
    return part.init_random(_vertices(spark, tables_dir), k, seed)


def color_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vertices per part in every labelled graph."""
    return part.color_distribution(_labels(spark, tables_dir))


def _labelled_graph(spark: SparkSession, tables_dir: str):
    labels = _label_colors(spark, tables_dir)
    # broadcast, as a shuffle by graph would put a large graph in one task
    vertices = _vertices(spark, tables_dir).join(F.broadcast(labels.select("graph_id").distinct()), "graph_id", "left_semi")
    return vertices, labels


def edge_cut(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Edge cut of the given partition of every labelled graph; uncounted entries written."""
    vertices, labels = _labelled_graph(spark, tables_dir)
    entries, uncounted = part.colored_entries(vertices, labels)
    out_dir = out_dir or run_dir(spark, "edge_cut")
    uncounted.write.mode("overwrite").parquet(f"{out_dir}/uncounted_entries")
    graphs = labels.select("graph_id").distinct()
    return graphs.join(part.edge_cut(entries), "graph_id", "left").na.fill(0, ["entries", "cut"])


def degree_by_color(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Neighbours of each part for every vertex of the labelled graphs."""
    vertices, labels = _labelled_graph(spark, tables_dir)
    entries, _ = part.colored_entries(vertices, labels)
    return part.degree_by_color(entries)


def migrations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vertices whose part differs from their ROUND_ROBIN colour."""
    return part.migrations(_labels(spark, tables_dir))


def swap_utility(spark: SparkSession, tables_dir: str, alpha: float = 2.0) -> DataFrame:
    """Swap utilities of every adjacent pair of different parts."""
    vertices, labels = _labelled_graph(spark, tables_dir)
    return part.swap_utility(vertices, labels, alpha)


def _candidates(spark: SparkSession, tables_dir: str, alpha: float) -> DataFrame:
    vertices, labels = _labelled_graph(spark, tables_dir)
    entries, _ = part.colored_entries(vertices, labels)
    state = labels.join(part.color_counts(entries), part.KEY, "left")
    pairs = entries.select("graph_id", F.col("v").alias("p"), F.col("w").alias("q")).distinct()
    return part.pair_utilities(pairs, state, alpha)


def best_partner_linear(spark: SparkSession, tables_dir: str, T: float = 2.0, alpha: float = 2.0) -> DataFrame:
    """Best swap partner of every vertex under linear acceptance."""
    return part.best_partner_linear(_candidates(spark, tables_dir, alpha), T)


def best_partner_exponential(
    spark: SparkSession, tables_dir: str, T: float = 1.0, alpha: float = 2.0, seed: int = 0, round_no: int = 0
) -> DataFrame:
    """Swap partner per vertex under annealing acceptance exp(-|change|/T)."""
    return part.best_partner_annealing(_candidates(spark, tables_dir, alpha), T, "exponential", seed, round_no)


def best_partner_custom(
    spark: SparkSession, tables_dir: str, T: float = 0.5, alpha: float = 2.0, seed: int = 0, round_no: int = 0
) -> DataFrame:
    """Swap partner per vertex under acceptance 1/(|change|(1-T)+1)."""
    return part.best_partner_annealing(_candidates(spark, tables_dir, alpha), T, "custom", seed, round_no)


def neighbor_sample(spark: SparkSession, tables_dir: str, m: int = 3, round_no: int = 0, seed: int = 0) -> DataFrame:
    """Seeded uniform sample of at most m neighbours per vertex."""
    return part.neighbor_sample(_vertices(spark, tables_dir), m, round_no, seed)


def uniform_vertex_sample(
    spark: SparkSession, tables_dir: str, u: int = 6, round_no: int = 0, seed: int = 0
) -> DataFrame:
    """Seeded uniform sample of u other vertices of the same graph per vertex."""
    return part.uniform_vertex_sample(_vertices(spark, tables_dir), u, round_no, seed)


def swap_matching(spark: SparkSession, tables_dir: str, T: float = 2.0, alpha: float = 2.0, seed: int = 0) -> DataFrame:
    """Vertex-disjoint swaps from the linear best-partner proposals of the labelled graphs.

    Returns (graph_id, a, b, gain, color_a, color_b): a and b exchange colours.
    """
    labels = _label_colors(spark, tables_dir)
    props = part.best_partner_linear(_candidates(spark, tables_dir, alpha), T).withColumn(
        "gain", F.col("new_utility") - F.col("old_utility")
    )
    swaps = part.swap_matching(props, seed)
    ca = labels.select("graph_id", F.col("vertex").alias("a"), F.col("color").alias("color_a"))
    cb = labels.select("graph_id", F.col("vertex").alias("b"), F.col("color").alias("color_b"))
    return swaps.join(ca, ["graph_id", "a"]).join(cb, ["graph_id", "b"]).select(
        "graph_id", "a", "b", "gain", "color_a", "color_b"
    )


def partition_step(spark: SparkSession, tables_dir: str, k: int = 4, seed: int = 0) -> DataFrame:
    """One round of colour swaps over all vertices, from ROUND_ROBIN colours."""
    vertices = written(_vertices(spark, tables_dir), "vertices")
    return part.swap_round(vertices, part.init_round_robin(vertices, k), seed)


def run_history_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed per-round rows of the run history files; malformed lines written as rejects."""
    out_dir = out_dir or run_dir(spark, "run_history_ingest")
    history, rejects = parse_run_log(read_table(spark, tables_dir, "run_log"))
    history.write.mode("overwrite").parquet(f"{out_dir}/history")
    rejects.write.mode("overwrite").parquet(f"{out_dir}/rejects")
    return spark.read.parquet(f"{out_dir}/history")


def cooling_linear(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Temperature of every round of each logged run under linear cooling."""
    return linear_temperatures(run_parameters(read_table(spark, tables_dir, "run_log")))


def cooling_exponential(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Temperature of every round of each logged run under exponential cooling."""
    return exponential_temperatures(run_parameters(read_table(spark, tables_dir, "run_log")))


def best_round(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: lowest cut, first round reaching it, final state."""
    history, _ = parse_run_log(read_table(spark, tables_dir, "run_log"))
    return part_best_round(history)


def part_best_round(history: DataFrame) -> DataFrame:
    """Best and final state per run of a typed history table."""
    agg = history.groupBy("run_id").agg(
        F.first("graph").alias("graph"),
        F.count(F.lit(1)).alias("rounds_logged"),
        F.first("rounds").alias("_rounds"),
        F.min(F.struct("edge_cut", "round")).alias("_best"),
        F.max_by(F.struct("edge_cut", "swaps", "migrations"), "round").alias("_final"),
    )
    return agg.select(
        "run_id",
        "graph",
        "rounds_logged",
        (F.col("rounds_logged") == F.col("_rounds")).alias("completed"),
        F.col("_best.edge_cut").alias("best_cut"),
        F.col("_best.round").alias("best_round"),
        F.col("_final.edge_cut").alias("final_cut"),
        F.col("_final.swaps").alias("final_swaps"),
        F.col("_final.migrations").alias("final_migrations"),
    )
