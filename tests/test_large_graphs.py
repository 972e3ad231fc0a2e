"""One large graph is spread over many tasks, and its vertices aren't broadcast."""

from __future__ import annotations

from pyspark.sql import functions as F
from quarry.sources.graphs import parse_adjacency


def _ring(spark, n):
    """Lines of the adjacency file of a ring of n vertices."""
    v = F.col("id")
    line = F.concat_ws(" ", F.pmod(v - 2, F.lit(n)) + 1, F.pmod(v, F.lit(n)) + 1)
    header = F.lit(f"{n} {n}")
    return spark.range(0, n + 1, 1, 8).select(
        F.lit(1).cast("bigint").alias("graph_id"), (v + 1).alias("line_no"), F.when(v == 0, header).otherwise(line).alias("line")
    )


def test_lines_of_one_graph_stay_in_many_tasks(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # as if the table were too large to be broadcast
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        vertices, _, _ = parse_adjacency(_ring(spark, 800))
        parts = vertices.groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert sum(row["count"] for row in parts) == 800
    assert len(parts) == 8
