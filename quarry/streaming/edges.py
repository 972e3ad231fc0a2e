"""Structured Streaming jobs over the add/delete edge stream.

Every job reads the ``edge_stream`` table with ``readStream`` and handles each
micro-batch in ``foreachBatch``. Exactly-once results come from the sinks,
not from streaming state:

* a micro-batch writes only into folders named by its batch id, with
  overwrite, and a replayed batch (after a restart from the checkpoint)
  rewrites the same folders with the same content;
* repeated deliveries of a seq are dropped by an anti-join of the batch with
  the ``seq`` column of what earlier batches wrote. The clean table is
  partitioned by batch and read with the batch's seq range as a filter, so
  the check reads one column and skips row groups outside the range. This
  keeps no per-seq state in memory, however long the stream;
* tables that change (live edges, the sampler state) are versioned: batch n
  reads version n-1 and writes version n, then appends n to a ``versions``
  table that marks the version complete. A replayed batch that finds its
  version complete does nothing.

The triangle sampler draws at most M sample edges per graph from the live-edge
table of the batch, by seeded hashes. From batch to batch it carries only counts,
moved by the effective ops (adds of edges not live, deletes of live edges) in a
two-level prefix scan, so no task ever holds a whole graph.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.triangles import _scale, bounded_sample, closed_wedges, kappa_column, oriented_edges, prefix_walk
from quarry.session import read_table, run_dir
from quarry.sources.edge_stream import ADD, CLEAN_COLUMNS, DELETE, split_ops

EDGE = ["graph_id", "u", "v"]


def read_stream(spark: SparkSession, tables_dir: str, name: str = "edge_stream",
                files_per_trigger: int | None = None) -> DataFrame:
    """``<tables_dir>/<name>.parquet`` as a stream (a file or a folder of files)."""
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    schema = read_table(spark, tables_dir, name).schema
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    # the file source needs a folder or a glob; this glob matches the path only
    return reader.parquet(path[:-1] + "[" + path[-1] + "]")


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def _finished_versions(spark: SparkSession, out_dir: str) -> list[int]:
    v = _read_or_none(spark, f"{out_dir}/versions")
    return [] if v is None else sorted(r[0] for r in v.select("batch_id").distinct().collect())


def _mark_version(spark: SparkSession, out_dir: str, batch_id: int) -> None:
    spark.createDataFrame([(int(batch_id),)], "batch_id bigint").write.mode("append").parquet(f"{out_dir}/versions")


def clean_batch(batch: DataFrame, batch_id: int, out_dir: str) -> DataFrame:
    """Write this batch's new clean ops and quarantined rows; return the clean ops.

    A seq already written by an earlier batch (clean or quarantined) is a
    repeated delivery and is dropped.
    """
    spark = batch.sparkSession
    delivered = rows = batch.dropDuplicates(["seq"]).persist()
    bounds = rows.agg(F.min("seq"), F.max("seq")).first()
    if bounds[0] is not None:
        for folder in ("clean", "quarantine"):
            earlier = _read_or_none(spark, f"{out_dir}/{folder}")
            if earlier is not None:
                seen = earlier.where(
                    (F.col("batch_id") != batch_id) & F.col("seq").between(bounds[0], bounds[1])
                ).select("seq")
                rows = rows.join(seen, "seq", "left_anti")
    clean, quarantine = split_ops(rows)
    clean.write.mode("overwrite").parquet(f"{out_dir}/clean/batch_id={batch_id}")
    quarantine.write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch_id={batch_id}")
    delivered.unpersist()
    return spark.read.parquet(f"{out_dir}/clean/batch_id={batch_id}")


def merge_live(clean: DataFrame, batch_id: int, out_dir: str) -> DataFrame | None:
    """Apply one batch of clean ops to the versioned live-edge table.

    Ops whose seq is not above the last applied seq of their graph are
    written to ``out_of_order`` and skipped. Returns the batch's effective
    ops (seq, graph_id, u, v, op) in a written table, or None when this
    batch's version is already complete (a replay).
    """
    spark = clean.sparkSession
    done = _finished_versions(spark, out_dir)
    if batch_id in done:
        return None
    prior = [v for v in done if v < batch_id]
    if prior:
        live = spark.read.parquet(f"{out_dir}/live/v={prior[-1]}")
        applied = spark.read.parquet(f"{out_dir}/applied/v={prior[-1]}")
    else:
        live = spark.createDataFrame([], "graph_id bigint, u bigint, v bigint, added_seq bigint")
        applied = spark.createDataFrame([], "graph_id bigint, last_seq bigint")
    ops = clean.select("seq", *EDGE, "op").join(applied, "graph_id", "left")
    late = F.col("last_seq").isNotNull() & (F.col("seq") <= F.col("last_seq"))
    ops.where(late).select("seq", *EDGE, "op", "last_seq").write.mode("overwrite").parquet(
        f"{out_dir}/out_of_order/batch_id={batch_id}"
    )
    ops = ops.where(~late).drop("last_seq")
    was_live = live.select(*EDGE, F.lit(True).alias("_was"))
    w = Window.partitionBy(*EDGE).orderBy("seq")
    before = F.coalesce(
        F.lag("op").over(w),
        F.when(F.col("_was"), F.lit(ADD)).otherwise(F.lit(DELETE)),
    )
    replayed = ops.join(was_live, EDGE, "left").withColumn("_before", before).withColumn(
        "effective", F.col("op") != F.col("_before")
    )
    replayed = replayed.persist()
    replayed.where("effective").select("seq", *EDGE, "op").write.mode("overwrite").parquet(
        f"{out_dir}/effective/batch_id={batch_id}"
    )
    touched = replayed.groupBy(*EDGE).agg(
        F.max_by("op", "seq").alias("last_op"),
        F.max(F.when(F.col("effective") & (F.col("op") == ADD), F.col("seq"))).alias("new_added"),
    )
    merged = live.join(touched, EDGE, "full_outer").where(
        F.col("last_op").isNull() | (F.col("last_op") == ADD)
    ).select(*EDGE, F.coalesce("new_added", "added_seq").alias("added_seq"))
    merged.write.mode("overwrite").parquet(f"{out_dir}/live/v={batch_id}")
    new_applied = applied.unionByName(
        ops.groupBy("graph_id").agg(F.max("seq").alias("last_seq"))
    ).groupBy("graph_id").agg(F.max("last_seq").alias("last_seq"))
    new_applied.write.mode("overwrite").parquet(f"{out_dir}/applied/v={batch_id}")
    counts = replayed.groupBy("graph_id").agg(F.count(F.lit(1)).alias("ops"))
    counts.write.mode("overwrite").parquet(f"{out_dir}/applied_ops/batch_id={batch_id}")
    replayed.unpersist()
    return spark.read.parquet(f"{out_dir}/effective/batch_id={batch_id}")


# --------------------------------------------------------------------------
# bounded triangle sampler (random pairing, drawn from the live edges)
# --------------------------------------------------------------------------

SAMPLER_SCHEMA = "graph_id bigint, ops bigint, s bigint, d bigint, m bigint, tau bigint"


def carried_counts(effective: DataFrame, state: DataFrame) -> DataFrame:
    """(graph_id, s, d) after a batch's effective ops, from those in ``state`` before it.

    The live count s moves by the ops' steps, and the uncompensated deletions d
    are how far it then lies below its highest point so far, which was s + d.
    """
    step = F.when(F.col("op") == ADD, F.lit(1)).otherwise(F.lit(-1)).cast("bigint")
    walk = prefix_walk(effective.select("graph_id", "seq", step.alias("x")))
    moved = walk.groupBy("graph_id").agg(F.sum("x").alias("_moved"), F.max("peak").alias("_peak"))
    before = lambda column: F.coalesce(F.col(column), F.lit(0))
    return moved.join(state.select("graph_id", "s", "d"), "graph_id", "left").select(
        "graph_id",
        (before("s") + F.col("_moved")).cast("bigint").alias("s"),
        (F.greatest(before("d"), F.col("_peak")) - F.col("_moved")).cast("bigint").alias("d"),
    )


def update_sampler(effective: DataFrame, applied_ops: DataFrame, live: DataFrame, batch_id: int, out_dir: str,
                   M: int, seed: int) -> None:
    """Write sampler state version ``batch_id`` from the previous one and the edges live after the batch.

    Graphs without an effective op keep their sample's counts.
    """
    spark = effective.sparkSession
    done = _finished_versions(spark, f"{out_dir}/sampler")
    if batch_id in done:
        return
    prior = [v for v in done if v < batch_id]
    state = (
        spark.read.parquet(f"{out_dir}/sampler/state/v={prior[-1]}") if prior
        else spark.createDataFrame([], SAMPLER_SCHEMA)
    )

    def written(df: DataFrame, name: str) -> DataFrame:
        path = f"{out_dir}/sampler/{name}/v={batch_id}"
        df.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)

    counts = written(carried_counts(effective, state), "counts")
    sizes = counts.withColumn("omega", F.least(F.lit(M).cast("bigint"), F.col("s") + F.col("d")))
    sample = written(bounded_sample(live, sizes, seed), "sample")
    m = sample.groupBy("graph_id").agg(F.count(F.lit(1)).alias("m"))
    triangles = closed_wedges(written(oriented_edges(sample), "oriented"))
    tau = triangles.groupBy("graph_id").agg(F.count(F.lit(1)).alias("tau"))
    moved = (
        counts.join(state.select("graph_id", "ops"), "graph_id", "left")
        .join(m, "graph_id", "left")
        .join(tau, "graph_id", "left")
        .select("graph_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("ops", "s", "d", "m", "tau")])
    )
    kept = state.join(counts.select("graph_id"), "graph_id", "left_anti")
    written(_add_ops(kept.unionByName(moved), applied_ops), "state")
    _mark_version(spark, f"{out_dir}/sampler", batch_id)


def _add_ops(state: DataFrame, applied_ops: DataFrame) -> DataFrame:
    """Add this batch's applied clean-op counts; graphs new to the state start empty."""
    new = applied_ops.join(state.select("graph_id"), "graph_id", "left_anti").select(
        "graph_id", *[F.lit(0).cast("bigint").alias(c) for c in ("ops", "s", "d", "m", "tau")]
    )
    batch_ops = applied_ops.select("graph_id", F.col("ops").alias("_n"))
    return state.unionByName(new).join(batch_ops, "graph_id", "left").select(
        "graph_id", (F.col("ops") + F.coalesce("_n", F.lit(0))).alias("ops"), "s", "d", "m", "tau"
    )


def estimates(state: DataFrame, M: int) -> DataFrame:
    """(graph_id, ops, s, m, tau, kappa, estimate) from sampler state rows."""
    omega = F.least(F.lit(M).cast("bigint"), F.col("s") + F.col("d"))
    kappa = kappa_column(F.col("s"), F.col("d"), omega)
    return state.select(
        "graph_id", "ops", "s", "m", "tau", kappa.alias("kappa"),
    ).withColumn("estimate", F.col("tau").cast("double") * _scale(F.col("s"), F.col("m"), F.col("kappa")))


# --------------------------------------------------------------------------
# the jobs
# --------------------------------------------------------------------------

def _run(stream: DataFrame, handler, out_dir: str) -> None:
    q = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def edge_stream_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                       files_per_trigger: int | None = None) -> DataFrame:
    """Streaming ingest into a clean, de-duplicated op table plus a quarantine table."""
    out_dir = out_dir or run_dir(spark, "edge_stream_ingest")
    _run(read_stream(spark, tables_dir, files_per_trigger=files_per_trigger),
         lambda df, bid: clean_batch(df, bid, out_dir), out_dir)
    return spark.read.parquet(f"{out_dir}/clean").select(*CLEAN_COLUMNS)


def live_edge_table_merge(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                          files_per_trigger: int | None = None) -> DataFrame:
    """Streaming upsert of the live-edge table; returns its latest version."""
    out_dir = out_dir or run_dir(spark, "live_edge_table_merge")

    def handle(df: DataFrame, bid: int) -> None:
        merge_live(clean_batch(df, bid, out_dir), bid, out_dir)
        _mark_version(spark, out_dir, bid)

    _run(read_stream(spark, tables_dir, files_per_trigger=files_per_trigger), handle, out_dir)
    return latest_live(spark, out_dir)


def latest_live(spark: SparkSession, out_dir: str) -> DataFrame:
    done = _finished_versions(spark, out_dir)
    if not done:
        return spark.createDataFrame([], "graph_id bigint, u bigint, v bigint, added_seq bigint")
    return spark.read.parquet(f"{out_dir}/live/v={done[-1]}")


def triangle_stream(spark: SparkSession, tables_dir: str, M: int = 5000, seed: int = 1,
                    out_dir: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """Streaming bounded-sample triangle estimates per graph, published per micro-batch."""
    if M < 1:
        raise ValueError("sample capacity M must be >= 1")
    out_dir = out_dir or run_dir(spark, "triangle_stream")

    def handle(df: DataFrame, bid: int) -> None:
        clean = clean_batch(df, bid, out_dir)
        effective = merge_live(clean, bid, out_dir)
        if effective is not None:
            _mark_version(spark, out_dir, bid)
        effective = spark.read.parquet(f"{out_dir}/effective/batch_id={bid}")
        applied = spark.read.parquet(f"{out_dir}/applied_ops/batch_id={bid}")
        live = spark.read.parquet(f"{out_dir}/live/v={bid}")
        update_sampler(effective, applied, live, bid, out_dir, M, seed)
        state = spark.read.parquet(f"{out_dir}/sampler/state/v={bid}")
        estimates(state, M).write.mode("overwrite").parquet(f"{out_dir}/estimates/batch_id={bid}")

    _run(read_stream(spark, tables_dir, files_per_trigger=files_per_trigger), handle, out_dir)
    done = _finished_versions(spark, f"{out_dir}/sampler")
    if not done:
        return spark.createDataFrame([], "graph_id bigint, ops bigint, s bigint, m bigint, tau bigint, "
                                         "kappa double, estimate double")
    return spark.read.parquet(f"{out_dir}/estimates/batch_id={done[-1]}")
