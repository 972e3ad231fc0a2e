"""Streaming jobs: batch boundaries, repeated deliveries and restarts change nothing."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from quarry.plans import streams
from quarry.streaming import edges


def _split_stream(spark, src, dest, parts):
    """Copy the edge_stream table into ``parts`` files in ascending seq order."""
    raw = spark.read.parquet(f"{src}/edge_stream.parquet")
    bounds = raw.approxQuantile("seq", [i / parts for i in range(1, parts)], 0.0)
    lo = None
    for hi in bounds + [None]:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("seq") > lo)
        if hi is not None:
            cond = cond & (F.col("seq") <= hi)
        raw.where(cond).coalesce(1).write.mode("append").parquet(f"{dest}/edge_stream.parquet")
        time.sleep(1.1)
        lo = hi
    return raw


def _resend(spark, raw, dest):
    # made-up repeated delivery: the first rows of the stream arrive again at the end
    raw.orderBy("seq").limit(50).coalesce(1).write.mode("append").parquet(f"{dest}/edge_stream.parquet")


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_ingest_over_several_batches(spark, sf001, scratch):
    raw = _split_stream(spark, sf001, f"{scratch}/t", 3)
    _resend(spark, raw, f"{scratch}/t")
    out = edges.edge_stream_ingest(spark, f"{scratch}/t", out_dir=f"{scratch}/o", files_per_trigger=1)
    assert out.groupBy("seq").count().where("count > 1").isEmpty()
    one = edges.edge_stream_ingest(spark, sf001, out_dir=f"{scratch}/one")
    assert _rows(out) == _rows(one)
    q = spark.read.parquet(f"{scratch}/o/quarantine")
    assert set(r[0] for r in q.select("reason").distinct().collect()) <= {"bad_op", "null_vertex", "self_loop"}
    assert q.groupBy("seq").count().where("count > 1").isEmpty()


def test_live_merge_and_restart(spark, sf001, scratch):
    raw = _split_stream(spark, sf001, f"{scratch}/t", 2)
    first = edges.live_edge_table_merge(spark, f"{scratch}/t", out_dir=f"{scratch}/o", files_per_trigger=1)
    assert first.count() > 0
    # the stream goes on: more files arrive, the job restarts from its checkpoint
    _resend(spark, raw, f"{scratch}/t")
    live = edges.live_edge_table_merge(spark, f"{scratch}/t", out_dir=f"{scratch}/o", files_per_trigger=1)
    assert _rows(live) == _rows(streams.live_edges(spark, sf001))
    again = edges.live_edge_table_merge(spark, f"{scratch}/t", out_dir=f"{scratch}/o", files_per_trigger=1)
    assert _rows(again) == _rows(live)


@pytest.mark.parametrize("M", [100000, 40])
def test_triangle_stream(spark, sf001, scratch, M):
    _split_stream(spark, sf001, f"{scratch}/t", 3)
    est = edges.triangle_stream(spark, f"{scratch}/t", M=M, out_dir=f"{scratch}/o", files_per_trigger=1)
    exact = {r["graph_id"]: r["triangles"] for r in streams.triangle_count(spark, sf001).collect()}
    live = {r["graph_id"]: r["live_edges"] for r in streams.triangle_count(spark, sf001).collect()}
    rows = est.collect()
    assert rows
    for r in rows:
        assert r["s"] == live.get(r["graph_id"], 0)
        assert r["m"] <= M
        if M >= 100000:
            assert r["m"] == r["s"] and r["tau"] == exact.get(r["graph_id"], 0)
            assert r["estimate"] == pytest.approx(exact.get(r["graph_id"], 0))
    # published once per micro-batch
    assert spark.read.parquet(f"{scratch}/o/estimates").select("batch_id").distinct().count() == 3


def test_triangle_stream_equals_the_estimate_of_the_whole_stream(spark, sf001, scratch):
    """Batches carry the counts on, so the last sample is the one drawn from the finished stream."""
    _split_stream(spark, sf001, f"{scratch}/t", 3)
    est = edges.triangle_stream(spark, f"{scratch}/t", M=200, seed=4, out_dir=f"{scratch}/o", files_per_trigger=1)
    columns = ["graph_id", "s", "m", "tau", "kappa", "estimate"]
    assert _rows(est.select(*columns)) == _rows(streams.triangle_estimate(spark, sf001, M=200, seed=4).select(*columns))
