"""Add/delete edge operations: validation, repeated deliveries, canonical edges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# the only valid operation codes, taken exactly (no trimming, no case folding)
ADD, DELETE = "+", "-"

CLEAN_COLUMNS = ["seq", "graph_id", "u", "v", "op", "event_time"]


def invalid_reason() -> Column:
    """Why a raw op row is invalid, or null when it is valid."""
    return (
        F.when(F.col("op").isNull() | ~F.col("op").isin(ADD, DELETE), F.lit("bad_op"))
        .when(F.col("u").isNull() | F.col("v").isNull(), F.lit("null_vertex"))
        .when(F.col("u") == F.col("v"), F.lit("self_loop"))
    )


def split_ops(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split already de-duplicated rows into clean ops and quarantined rows.

    Clean ops carry the edge as (least, greatest); quarantine rows keep the
    raw values plus ``reason`` ('bad_op', 'null_vertex', 'self_loop').
    Row-local, so it also runs inside a streaming micro-batch.
    """
    tagged = raw.withColumn("reason", invalid_reason())
    clean = tagged.where(F.col("reason").isNull()).select(
        "seq",
        "graph_id",
        F.least("u", "v").alias("u"),
        F.greatest("u", "v").alias("v"),
        "op",
        "event_time",
    )
    quarantine = tagged.where(F.col("reason").isNotNull()).select(*CLEAN_COLUMNS, "reason")
    return clean, quarantine


def clean_ops(edge_stream: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Batch cleaning: one row per seq (repeated deliveries dropped), then split."""
    return split_ops(edge_stream.dropDuplicates(["seq"]))
