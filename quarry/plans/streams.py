"""Batch queries over the ``edge_stream`` table of add/delete operations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import triangles as tri
from quarry.session import read_table
from quarry.sources.edge_stream import clean_ops


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean, _ = clean_ops(read_table(spark, tables_dir, "edge_stream"))
    return clean


def live_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edges live at the end of each graph's replayed stream."""
    return tri.live_edges(_clean(spark, tables_dir))


def ignored_edge_ops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean operations that had no effect on the live edge set."""
    return tri.ignored_ops(_clean(spark, tables_dir))


def common_neighbors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Common neighbours of the two ends of every live edge."""
    return tri.common_neighbors(tri.live_edges(_clean(spark, tables_dir)))


def triangle_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact triangles and live edges per graph."""
    return tri.triangle_count(_clean(spark, tables_dir))


def local_triangle_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Triangles through every vertex of the final live graphs."""
    return tri.local_triangle_counts(tri.live_edges(_clean(spark, tables_dir)))


def triangle_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact number of triangles of each graph after every effective op, and how the op changed it."""
    return tri.triangle_timeline(_clean(spark, tables_dir))


def uncompensated_deletes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live count and uncompensated deletions after every effective op."""
    return tri.uncompensated_deletes(_clean(spark, tables_dir))


def sample_size_kappa(spark: SparkSession, tables_dir: str, M: int = 5000) -> DataFrame:
    """Probability that the bounded sample of each graph holds >= 3 edges."""
    return tri.sample_size_kappa(_clean(spark, tables_dir), M)


def edge_sample(spark: SparkSession, tables_dir: str, M: int = 5000, seed: int = 1) -> DataFrame:
    """Bounded uniform random-pairing sample of at most M live edges per graph."""
    return tri.edge_sample(_clean(spark, tables_dir), M, seed)


def triangle_estimate(spark: SparkSession, tables_dir: str, M: int = 5000, seed: int = 1) -> DataFrame:
    """Unbiased per-graph triangle estimate from the bounded sample."""
    per_graph, _ = tri.triangle_estimates(_clean(spark, tables_dir), M, seed)
    return per_graph


def local_triangle_estimate(spark: SparkSession, tables_dir: str, M: int = 5000, seed: int = 1) -> DataFrame:
    """Per-vertex triangle estimates from the bounded sample."""
    _, per_vertex = tri.triangle_estimates(_clean(spark, tables_dir), M, seed)
    return per_vertex


def triangle_fixed_rate(spark: SparkSession, tables_dir: str, p: float = 0.1, seed: int = 1) -> DataFrame:
    """Triangle estimate from a stateless fixed-rate hash sample of live edges."""
    return tri.triangle_fixed_rate(_clean(spark, tables_dir), p, seed)
