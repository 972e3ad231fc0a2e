"""Fully dynamic graph streams: replay, exact and sampled triangle counting.

Clean ops are rows ``(seq, graph_id, u, v, op)`` with u < v. Facts used:

* The state of an edge after an op is the op itself ('+' live, '-' not
  live), whatever came before. So an op changes the live set exactly when it
  differs from the previous op of the same edge (a virtual '-' before the
  first), and the final live set is the edges whose last op is '+'.
* With x = +1 for an effective add and -1 for an effective delete, the live
  count is the running sum of x and the number of uncompensated deletions is
  ``running max of the live count - live count`` (the reflected walk of the
  random-pairing sampler). Both are prefix scans, computed in two levels
  (inside bounded seq chunks, then across chunk summaries) so one hot graph
  never has to be scanned by a single task.
* Triangles are listed by orienting every edge from its lower (degree, id)
  end to the higher one; each vertex then pairs at most O(sqrt(m)) out-
  neighbours, bounding the wedge join by O(m^1.5) even with hub vertices.
* The bounded random-pairing sample of the final stream has the law of the
  omega smallest items under a uniform random order of (live edges + d
  anonymous placeholders), omega = min(M, s + d); that is how it is drawn,
  with seeded hashes as the random order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.hashing import seeded_hash, seeded_uniform
from quarry.session import cut_lineage, written
from quarry.sources.edge_stream import ADD, DELETE

EDGE = ["graph_id", "u", "v"]
SEQ_CHUNK = 1 << 16
SAMPLE_SALTS = 64


# --------------------------------------------------------------------------
# replay
# --------------------------------------------------------------------------

def replay(clean: DataFrame) -> DataFrame:
    """Clean ops with ``effective`` (changed the live set) and ``prev_op``."""
    w = Window.partitionBy(*EDGE).orderBy("seq")
    prev = F.lag("op").over(w)
    return clean.withColumn("prev_op", prev).withColumn(
        "effective", F.col("op") != F.coalesce(F.col("prev_op"), F.lit(DELETE))
    )


def live_edges(clean: DataFrame) -> DataFrame:
    """(graph_id, u, v, added_seq) for every edge live at the end."""
    ops = replay(clean)
    per_edge = ops.groupBy(*EDGE).agg(
        F.max_by("op", "seq").alias("last_op"),
        F.max(F.when(F.col("effective") & (F.col("op") == ADD), F.col("seq"))).alias("added_seq"),
    )
    return per_edge.where(F.col("last_op") == ADD).select(*EDGE, "added_seq")


def ignored_ops(clean: DataFrame) -> DataFrame:
    """Clean ops that changed nothing, with reason 'repeat_add' / 'absent_delete'."""
    ops = replay(clean).where(~F.col("effective"))
    return ops.select(
        "seq",
        *EDGE,
        "op",
        F.when(F.col("op") == ADD, F.lit("repeat_add")).otherwise(F.lit("absent_delete")).alias("reason"),
    )


def prefix_walk(steps: DataFrame, group: str = "graph_id", chunk: int = SEQ_CHUNK) -> DataFrame:
    """Running sum ``live`` and running maximum ``peak`` (>= 0) of ``x`` per group.

    Rows are ``(group, seq, x)``, ordered by seq inside a group. Level one
    scans bounded (group, seq chunk) windows; level two scans the one-row-per-
    chunk summaries; the offsets are joined back.
    """
    local_w = Window.partitionBy(group, "_chunk").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    local = (
        steps.withColumn("_chunk", F.floor(F.col("seq") / F.lit(chunk)))
        .withColumn("_l", F.sum("x").over(local_w))
        .withColumn("_m", F.max("_l").over(local_w))
    )
    summary = local.groupBy(group, "_chunk").agg(F.sum("x").alias("_s"), F.max("_l").alias("_p"))
    before = Window.partitionBy(group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = summary.withColumn("_o", F.coalesce(F.sum("_s").over(before), F.lit(0))).withColumn(
        "_t", F.col("_o") + F.col("_p")
    ).withColumn("_r", F.greatest(F.coalesce(F.max("_t").over(before), F.lit(0)), F.lit(0)))
    joined = local.join(offsets.select(group, "_chunk", "_o", "_r"), [group, "_chunk"])
    live = F.col("_o") + F.col("_l")
    peak = F.greatest(F.col("_r"), F.col("_o") + F.col("_m"), F.lit(0))
    return joined.withColumn("live", live).withColumn("peak", peak).drop("_chunk", "_l", "_m", "_o", "_r")


def uncompensated_deletes(clean: DataFrame, chunk: int = SEQ_CHUNK) -> DataFrame:
    """After every effective op: live edge count and uncompensated deletions d."""
    eff = replay(clean).where(F.col("effective")).select(
        "graph_id", "seq", "op", F.when(F.col("op") == ADD, F.lit(1)).otherwise(F.lit(-1)).cast("bigint").alias("x")
    )
    walk = prefix_walk(eff, "graph_id", chunk)
    return walk.select(
        "graph_id",
        "seq",
        "op",
        F.col("live").cast("bigint").alias("live"),
        (F.col("peak") - F.col("live")).cast("bigint").alias("d"),
    )


def final_counts(clean: DataFrame, chunk: int = SEQ_CHUNK) -> DataFrame:
    """(graph_id, s, d) at the end of the stream for every graph with a clean op."""
    graphs = clean.select("graph_id").distinct()
    last = uncompensated_deletes(clean, chunk).groupBy("graph_id").agg(
        F.max_by(F.struct("live", "d"), "seq").alias("_e")
    )
    return graphs.join(last, "graph_id", "left").select(
        "graph_id",
        F.coalesce(F.col("_e.live"), F.lit(0)).cast("bigint").alias("s"),
        F.coalesce(F.col("_e.d"), F.lit(0)).cast("bigint").alias("d"),
    )


# --------------------------------------------------------------------------
# sample-size probability
# --------------------------------------------------------------------------

def _log_comb(n: Column, r: Column) -> Column:
    """ln C(n, r) for 0 <= r <= n as a sum of r logarithms (r is at most M)."""
    terms = F.aggregate(
        F.sequence(F.lit(1), F.greatest(r, F.lit(1)).cast("bigint")),
        F.lit(0.0),
        lambda acc, i: acc + F.log(n - r + i) - F.log(i.cast("double")),
    )
    return F.when(r <= 0, F.lit(0.0)).otherwise(terms)


def kappa_column(s: Column, d: Column, omega: Column) -> Column:
    """P(at least 3 of omega draws from s live + d placeholders are live)."""
    total = s + d
    pmf_sum = F.lit(0.0)
    for j in range(3):
        jj = F.lit(j).cast("bigint")
        valid = (jj <= s) & (jj <= omega) & ((omega - jj) <= d)
        pmf = F.exp(_log_comb(s, jj) + _log_comb(d, omega - jj) - _log_comb(total, omega))
        pmf_sum = pmf_sum + F.when(valid, pmf).otherwise(F.lit(0.0))
    return F.when(total == 0, F.lit(0.0)).otherwise(F.greatest(F.lit(0.0), F.lit(1.0) - pmf_sum))


def sample_size_kappa(clean: DataFrame, M: int = 5000) -> DataFrame:
    """(graph_id, s, d, omega, kappa) at the end of the stream."""
    if M < 1:
        raise ValueError("sample capacity M must be >= 1")
    fc = final_counts(clean)
    omega = F.least(F.lit(M).cast("bigint"), F.col("s") + F.col("d"))
    return fc.withColumn("omega", omega).withColumn("kappa", kappa_column(F.col("s"), F.col("d"), F.col("omega")))


# --------------------------------------------------------------------------
# bounded sample
# --------------------------------------------------------------------------

def _bottom_per_graph(items: DataFrame, limit_col: str, salts: int) -> DataFrame:
    """Keep the ``limit_col`` smallest ``h`` per graph, in two salted stages."""
    order = ["h", "u", "v", "i"]
    w1 = Window.partitionBy("graph_id", "_salt").orderBy(*order)
    stage1 = (
        items.withColumn("_salt", F.pmod(F.col("h"), F.lit(salts)))
        .withColumn("_rn", F.row_number().over(w1))
        .where(F.col("_rn") <= F.col(limit_col))
        .drop("_salt", "_rn")
    )
    w2 = Window.partitionBy("graph_id").orderBy(*order)
    return stage1.withColumn("_rn", F.row_number().over(w2)).where(F.col("_rn") <= F.col(limit_col)).drop("_rn")


def edge_sample(clean: DataFrame, M: int = 5000, seed: int = 1, salts: int = SAMPLE_SALTS) -> DataFrame:
    """(graph_id, u, v): the bounded random-pairing sample of the final stream."""
    return bounded_sample(live_edges(clean), sample_size_kappa(clean, M), seed, salts)


def bounded_sample(live: DataFrame, counts: DataFrame, seed: int, salts: int = SAMPLE_SALTS) -> DataFrame:
    """(graph_id, u, v): of each graph in ``counts`` (graph_id, d, omega), the sample of its live edges.

    The omega smallest of the graph's live edges and d placeholders by seeded hash.
    """
    real = live.join(counts.select("graph_id", "omega"), "graph_id").select(
        "graph_id", "u", "v", F.lit(None).cast("bigint").alias("i"), "omega",
        seeded_hash(seed, F.lit("edge"), "graph_id", "u", "v").alias("h"),
    )
    # placeholders for uncompensated deletions: generated in chunks of 4096
    ph = counts.where(F.col("d") > 0).select(
        "graph_id", "d", "omega", F.explode(F.sequence(F.lit(0), F.floor((F.col("d") - 1) / 4096))).alias("_c")
    )
    ph = ph.select(
        "graph_id",
        "omega",
        F.explode(
            F.sequence(F.col("_c") * 4096 + 1, F.least(F.col("d"), F.col("_c") * 4096 + 4096))
        ).alias("i"),
    ).select(
        "graph_id", F.lit(None).cast("bigint").alias("u"), F.lit(None).cast("bigint").alias("v"), "i", "omega",
        seeded_hash(seed, F.lit("placeholder"), "graph_id", "i").alias("h"),
    )
    kept = _bottom_per_graph(real.unionByName(ph), "omega", salts)
    return kept.where(F.col("i").isNull()).select(*EDGE)


# --------------------------------------------------------------------------
# triangles
# --------------------------------------------------------------------------

def degrees(edges: DataFrame) -> DataFrame:
    """(graph_id, vertex, degree) of a simple undirected edge set (u < v)."""
    ends = edges.select("graph_id", F.col("u").alias("vertex")).unionByName(
        edges.select("graph_id", F.col("v").alias("vertex"))
    )
    return ends.groupBy("graph_id", "vertex").agg(F.count(F.lit(1)).alias("degree"))


def list_triangles(edges: DataFrame) -> DataFrame:
    """(graph_id, a, b, c) with a < b < c for every triangle of the edge set.

    ``edges`` holds distinct (graph_id, u, v) with u < v.
    """
    return closed_wedges(oriented_edges(edges).persist())


def oriented_edges(edges: DataFrame, *others: str) -> DataFrame:
    """(graph_id, src, dst, ddst): every edge from its lower (degree, id) end to the higher one, with that one's degree.

    Columns named in ``others`` are kept. An edge with several rows counts as often for the degrees.
    """
    e = edges.select(*EDGE, *others)
    deg = degrees(e)
    du = deg.select("graph_id", F.col("vertex").alias("u"), F.col("degree").alias("du"))
    dv = deg.select("graph_id", F.col("vertex").alias("v"), F.col("degree").alias("dv"))
    lower_u = (F.col("du") < F.col("dv")) | ((F.col("du") == F.col("dv")) & (F.col("u") < F.col("v")))
    return (
        e.join(du, ["graph_id", "u"])
        .join(dv, ["graph_id", "v"])
        .select(
            "graph_id",
            F.when(lower_u, F.col("u")).otherwise(F.col("v")).alias("src"),
            F.when(lower_u, F.col("v")).otherwise(F.col("u")).alias("dst"),
            F.when(lower_u, F.col("dv")).otherwise(F.col("du")).alias("ddst"),
            *others,
        )
    )


def closed_wedges(oriented: DataFrame) -> DataFrame:
    """(graph_id, a, b, c) with a < b < c for every triangle of the oriented edges."""
    a = oriented.select("graph_id", "src", F.col("dst").alias("y"), F.col("ddst").alias("dy"))
    b = oriented.select("graph_id", "src", F.col("dst").alias("z"), F.col("ddst").alias("dz"))
    y_first = (F.col("dy") < F.col("dz")) | ((F.col("dy") == F.col("dz")) & (F.col("y") < F.col("z")))
    wedges = a.join(b, ["graph_id", "src"]).where(y_first).select("graph_id", "src", "y", "z")
    closing = oriented.select("graph_id", F.col("src").alias("y"), F.col("dst").alias("z"))
    tri = wedges.join(closing, ["graph_id", "y", "z"])
    srt = F.sort_array(F.array("src", "y", "z"))
    return tri.select(
        "graph_id", srt[0].alias("a"), srt[1].alias("b"), srt[2].alias("c")
    )


def triangle_edges(tri: DataFrame) -> DataFrame:
    """The three edges (graph_id, u, v) of every listed triangle."""
    return tri.select(
        "graph_id",
        F.explode(
            F.array(
                F.struct(F.col("a").alias("u"), F.col("b").alias("v")),
                F.struct(F.col("a").alias("u"), F.col("c").alias("v")),
                F.struct(F.col("b").alias("u"), F.col("c").alias("v")),
            )
        ).alias("e"),
    ).select("graph_id", "e.u", "e.v")


def triangle_corners(tri: DataFrame) -> DataFrame:
    """(graph_id, vertex) once per triangle containing the vertex."""
    return tri.select("graph_id", F.explode(F.array("a", "b", "c")).alias("vertex"))


def common_neighbors(edges: DataFrame) -> DataFrame:
    """(graph_id, u, v, common) for every edge: triangles through the edge."""
    per_edge = triangle_edges(list_triangles(edges)).groupBy(*EDGE).agg(F.count(F.lit(1)).alias("common"))
    return edges.select(*EDGE).join(per_edge, EDGE, "left").select(
        *EDGE, F.coalesce(F.col("common"), F.lit(0)).cast("bigint").alias("common")
    )


def local_triangle_counts(edges: DataFrame) -> DataFrame:
    """(graph_id, vertex, triangles) for vertices in at least one triangle."""
    return triangle_corners(list_triangles(edges)).groupBy("graph_id", "vertex").agg(
        F.count(F.lit(1)).alias("triangles")
    )


def triangle_count(clean: DataFrame) -> DataFrame:
    """(graph_id, live_edges, triangles) for every graph with a clean op."""
    live = live_edges(clean).select(*EDGE).persist()
    graphs = clean.select("graph_id").distinct()
    n_live = live.groupBy("graph_id").agg(F.count(F.lit(1)).alias("live_edges"))
    n_tri = list_triangles(live).groupBy("graph_id").agg(F.count(F.lit(1)).alias("triangles"))
    return graphs.join(n_live, "graph_id", "left").join(n_tri, "graph_id", "left").select(
        "graph_id",
        F.coalesce(F.col("live_edges"), F.lit(0)).cast("bigint").alias("live_edges"),
        F.coalesce(F.col("triangles"), F.lit(0)).cast("bigint").alias("triangles"),
    )


# --------------------------------------------------------------------------
# triangles over time
# --------------------------------------------------------------------------

def edge_lives(effective: DataFrame) -> DataFrame:
    """(graph_id, u, v, start, end): from each effective add to the delete that ends it, or to the largest number."""
    following = F.lead("seq").over(Window.partitionBy(*EDGE).orderBy("seq"))
    lives = effective.withColumn("end", F.coalesce(following, F.lit(2**63 - 1)))
    return lives.where(F.col("op") == ADD).select(*EDGE, F.col("seq").alias("start"), "end")


def _common_life(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Join of rows whose lives overlap, with the time that they share."""
    other = right.withColumnsRenamed({"start": "_start", "end": "_end"})
    start, end = F.greatest("start", "_start"), F.least("end", "_end")
    return left.join(other, keys).where(start < end).withColumns({"start": start, "end": end}).drop("_start", "_end")


def triangle_lives(lives: DataFrame) -> DataFrame:
    """(graph_id, start, end): the time in which all three edges of a triangle live, once per such time.

    Lives of one edge never overlap, so a triangle has at most as many lives as
    its edges have together.
    """
    edges = cut_lineage(oriented_edges(lives, "start", "end"))
    ends = lambda name: edges.select("graph_id", "src", F.struct("ddst", "dst").alias(name), "start", "end")
    wedges = _common_life(ends("y"), ends("z"), ["graph_id", "src"]).where(F.col("y") < F.col("z"))
    wedges = wedges.select("graph_id", F.col("y.dst").alias("src"), F.col("z.dst").alias("dst"), "start", "end")
    return _common_life(wedges, edges.drop("ddst"), ["graph_id", "src", "dst"]).select("graph_id", "start", "end")


def triangle_timeline(clean: DataFrame, chunk: int = SEQ_CHUNK) -> DataFrame:
    """(graph_id, seq, op, change, triangles) after every effective op.

    An op changes the count by the triangles whose common life starts or ends
    with it; a prefix scan adds the changes up.
    """
    effective = cut_lineage(replay(clean).where("effective").select("seq", *EDGE, "op"))
    moments = F.explode(F.array(
        F.struct(F.col("start").alias("seq"), F.lit(1).cast("bigint").alias("change")),
        F.struct(F.col("end").alias("seq"), F.lit(-1).cast("bigint").alias("change")),
    )).alias("m")
    changes = triangle_lives(edge_lives(effective)).select("graph_id", moments).groupBy("graph_id", "m.seq").agg(F.sum("m.change").alias("x"))
    steps = effective.select("graph_id", "seq", "op").join(changes, ["graph_id", "seq"], "left").fillna(0, ["x"])
    return prefix_walk(steps, "graph_id", chunk).select(
        "graph_id", "seq", "op", F.col("x").alias("change"), F.col("live").cast("bigint").alias("triangles")
    )


def _scale(s: Column, m: Column, kappa: Column) -> Column:
    """kappa^-1 * s(s-1)(s-2) / (m(m-1)(m-2)); 0 when m < 3 or kappa = 0."""
    sd, md = s.cast("double"), m.cast("double")
    ratio = (sd * (sd - 1) * (sd - 2)) / (md * (md - 1) * (md - 2))
    return F.when((m < 3) | (kappa <= 0), F.lit(0.0)).otherwise(ratio / kappa)


def triangle_estimates(clean: DataFrame, M: int = 5000, seed: int = 1) -> tuple[DataFrame, DataFrame]:
    """Global and per-vertex estimates from the bounded sample.

    Returns ``(per_graph, per_vertex)``: per graph (graph_id, s, m, tau,
    kappa, estimate); per vertex (graph_id, vertex, tau, estimate).
    """
    clean = written(clean, "clean-ops")
    kap = written(sample_size_kappa(clean, M), "sample-sizes")
    sample = written(bounded_sample(live_edges(clean), kap, seed), "edge-sample")
    tri = written(closed_wedges(written(oriented_edges(sample), "oriented-edges")), "sample-triangles")
    m = sample.groupBy("graph_id").agg(F.count(F.lit(1)).alias("m"))
    tau = tri.groupBy("graph_id").agg(F.count(F.lit(1)).alias("tau"))
    per_graph = (
        kap.select("graph_id", "s", "kappa").join(m, "graph_id", "left")
        .join(tau, "graph_id", "left")
        .select(
            "graph_id",
            "s",
            F.coalesce(F.col("m"), F.lit(0)).cast("bigint").alias("m"),
            F.coalesce(F.col("tau"), F.lit(0)).cast("bigint").alias("tau"),
            "kappa",
        )
        .withColumn("_f", _scale(F.col("s"), F.col("m"), F.col("kappa")))
        .withColumn("estimate", F.col("tau").cast("double") * F.col("_f"))
    )
    per_vertex = (
        triangle_corners(tri)
        .groupBy("graph_id", "vertex")
        .agg(F.count(F.lit(1)).alias("tau"))
        .join(per_graph.select("graph_id", "_f"), "graph_id")
        .select("graph_id", "vertex", "tau", (F.col("tau").cast("double") * F.col("_f")).alias("estimate"))
    )
    return per_graph.drop("_f"), per_vertex


def triangle_fixed_rate(clean: DataFrame, p: float = 0.1, seed: int = 1) -> DataFrame:
    """(graph_id, kept, tau, estimate) from a fixed-rate hash sample of live edges.

    An edge is kept when a seeded uniform hash of (graph_id, u, v) is below
    p: the decision needs no state, so it scales to one very large graph.
    """
    if not (0.0 < p <= 1.0):
        raise ValueError("rate p must satisfy 0 < p <= 1")
    graphs = clean.select("graph_id").distinct()
    kept = live_edges(clean).where(seeded_uniform(seed, "graph_id", "u", "v") < F.lit(p)).select(*EDGE).persist()
    n_kept = kept.groupBy("graph_id").agg(F.count(F.lit(1)).alias("kept"))
    tau = list_triangles(kept).groupBy("graph_id").agg(F.count(F.lit(1)).alias("tau"))
    return graphs.join(n_kept, "graph_id", "left").join(tau, "graph_id", "left").select(
        "graph_id",
        F.coalesce(F.col("kept"), F.lit(0)).cast("bigint").alias("kept"),
        F.coalesce(F.col("tau"), F.lit(0)).cast("bigint").alias("tau"),
        (F.coalesce(F.col("tau"), F.lit(0)).cast("double") / F.lit(float(p) ** 3)).alias("estimate"),
    )
