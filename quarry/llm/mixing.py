"""Mixing of sources to target weights by capped water-filling.

Each source has a weight and may be repeated at most ``max_epochs`` times. The
words of the mix are shared out by weight; what a source can't take goes to the
others by weight until no source is above its cap. A source whose target is 1.4
times its size then gives every document once, and a seeded choice of documents
worth 0.4 of its words once more.

The choice is a few ranges: a document is repeated if its seeded draw lies in one
of the source's ranges and it is no longer than the range allows. So only one row
per source is joined to the documents, and a source may hold any share of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.tables import WORD, broadcast_if_small, stored, whole_text
from quarry.session import read_table

#: Draws have 63 bits; the first 12 number the buckets in which the end of a range is searched.
BUCKET_SHIFT = 51
FIRST_PLACE, LAST_PLACE = -(2**63), 2**63 - 1


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, max_epochs: float = 2.0
) -> DataFrame:
    """Add ``target`` words to one row (source, source_size) per source.

    Sources take the weights in turn, by code point, null last. The mix has
    ``share`` times the words of all sources. In order of how soon they are
    full, the sources above their cap come first; the running sums tell how far.
    """
    everything = Window.partitionBy()
    soonest_full = Window.orderBy(F.col("cap") / F.col("weight"), "place")
    earlier = soonest_full.rowsBetween(Window.unboundedPreceding, -1)
    before = lambda column: F.coalesce(F.sum(column).over(earlier), F.lit(0.0))
    ranked = (
        sizes.withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
        .withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), F.col("place") % len(weights)))
        .withColumn("cap", F.col("source_size") * F.lit(float(max_epochs)))
        .withColumn("words", F.sum("source_size").over(everything) * F.lit(float(share)))
    )
    level = (F.col("words") - before("cap")) / (F.sum("weight").over(everything) - before("weight"))
    capped = ranked.withColumn("full", level * F.col("weight") >= F.col("cap"))
    rest = F.col("words") - F.sum(F.when(F.col("full"), F.col("cap")).otherwise(0.0)).over(everything)
    open_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(everything)
    return capped.withColumn(
        "target", F.when(F.col("full"), F.col("cap")).otherwise(rest * F.col("weight") / open_weight)
    ).select("source", "source_size", "target")


def place(ahead: Column) -> Column:
    """Where a document stands in its source's order: by its draw, but before all others if it has over ``ahead`` words."""
    return F.when(F.col("size") > ahead, F.col("draw") + F.lit(FIRST_PLACE)).otherwise(F.col("draw"))


def filled(drawn: DataFrame, plan: DataFrame, tolerance: float) -> DataFrame:
    """Go down each source's order and take what fits into its ``gap``.

    ``plan`` has source, target, gap and ahead. Each turn takes documents up to
    the first that would pass the gap, skips that one and goes on behind it with
    those that fit into what is left. It adds a step (start, end, largest) and
    lowers the gap, which is about halved each time, until no document fits or
    the gap is at most ``tolerance`` of the target. A turn's end is first found
    among bucket sums, then within one bucket.
    """
    same_source = F.col("s").eqNullSafe(F.col("source"))
    plan = plan.withColumn("start", F.lit(FIRST_PLACE)).withColumn("steps", F.array().cast("array<struct<start:bigint,end:bigint,largest:double>>"))
    by_bucket = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    by_place = Window.partitionBy("s").orderBy("place").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    while True:
        plan = stored(plan, "mix-steps")
        unfilled = plan.where(F.col("start").isNotNull() & (F.col("gap") > tolerance * F.col("target")))
        if unfilled.isEmpty():
            return plan.drop("start")
        fitting = (
            drawn.withColumnRenamed("source", "s")
            .join(broadcast_if_small(unfilled), same_source)
            .withColumn("place", place(F.col("ahead")))
            .where((F.col("place") >= F.col("start")) & (F.col("size") <= F.col("gap")))
            .select("s", "size", "gap", "place", F.shiftright("place", BUCKET_SHIFT).alias("b"))
        )
        sums = stored(
            fitting.groupBy(F.col("s").alias("source"), F.col("b").alias("bucket"), "gap").agg(F.sum("size").alias("in_bucket"))
            .withColumn("before", F.coalesce(F.sum("in_bucket").over(by_bucket), F.lit(0))),
            "mix-buckets",
        )
        edges = sums.where((F.col("before") <= F.col("gap")) & (F.col("gap") < F.col("before") + F.col("in_bucket")))
        ends = (
            fitting.drop("gap").join(F.broadcast(edges), same_source & (F.col("b") == F.col("bucket")))
            .withColumn("upto", F.col("before") + F.sum("size").over(by_place))
            .groupBy("s")
            .agg(
                F.min(F.when(F.col("upto") > F.col("gap"), F.col("place"))).alias("end"),
                F.coalesce(F.max(F.when(F.col("upto") <= F.col("gap"), F.col("upto"))), F.first("before")).alias("taken"),
            )
        )
        # without an end, all that fits is taken
        totals = sums.groupBy(F.col("source").alias("t")).agg(F.sum("in_bucket").alias("total"))
        step = F.struct("start", F.coalesce("end", F.lit(LAST_PLACE)).alias("end"), F.col("gap").alias("largest"))
        turned = unfilled.join(ends, same_source, "left").join(totals, F.col("t").eqNullSafe(F.col("source")), "left").select(
            "source", "source_size", "target", "whole", "ahead",
            (F.col("gap") - F.coalesce("taken", "total", F.lit(0))).alias("gap"),
            (F.col("end") + 1).alias("start"),
            F.array_append("steps", step).alias("steps"),
        )
        done = plan.where(F.col("start").isNull() | (F.col("gap") <= tolerance * F.col("target")))
        plan = done.unionByName(turned)


def source_steps(drawn: DataFrame, targets: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """Add to the targets what decides how often a document is taken.

    ``drawn`` has a row (source, size, draw) per document. ``whole`` is how
    often all documents are taken; those within one of the ``steps`` are taken
    once more. Where small documents run out before the target is reached, as
    large ones came too late to fit, the source is filled again with the large
    ones first, and the better result counts.
    """
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(1).cast("int")
    need = targets.withColumn("whole", whole).withColumn("gap", F.col("target") - F.col("whole") * F.col("source_size"))
    plan = filled(drawn, need.withColumn("ahead", F.lit(None).cast("double")), tolerance)
    short = plan.where(F.col("gap") > tolerance * F.col("target")).drop("steps").withColumn("ahead", F.col("gap"))
    if short.isEmpty():
        return plan
    again = short.withColumn("gap", F.col("target") - F.col("whole") * F.col("source_size"))
    both = plan.unionByName(filled(drawn, again, tolerance))
    return stored(both.groupBy("source").agg(F.min_by(F.struct(*plan.columns), "gap").alias("best")).select("best.*"), "mix-steps")


def drawn_sizes(documents: DataFrame, seed: int, id_col: str, text_col: str, source_col: str) -> DataFrame:
    """Each input row as struct ``row`` with its source, size in words and draw."""
    text = whole_text(text_col)
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col), text), 1)
    return documents.select(
        F.struct("*").alias("row"),
        F.col(source_col).alias("source"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"),
        draw.alias("draw"),
    )


def taken_times(drawn: DataFrame, plan: DataFrame) -> DataFrame:
    """Add ``source_size``, ``target`` and ``times``, how often the mix has the document."""
    at = place(F.col("ahead"))
    once_more = F.exists("steps", lambda step: (at >= step["start"]) & (at < step["end"]) & (F.col("size") <= step["largest"]))
    times = F.col("whole") + F.coalesce(once_more, F.lit(False)).cast("int")
    parts = plan.withColumnRenamed("source", "s")
    return drawn.join(broadcast_if_small(parts), F.col("s").eqNullSafe(F.col("source")), "left").select(
        *drawn.columns, "source_size", "target", times.alias("times")
    )


def _plan(drawn: DataFrame, weights: tuple[float, ...], share: float, max_epochs: float) -> DataFrame:
    sizes = drawn.groupBy("source").agg(F.sum("size").alias("source_size"))
    return source_steps(drawn, source_targets(sizes, weights, share, max_epochs))


def mix_sources(
    documents: DataFrame,
    weights: tuple[float, ...] = (3, 1, 2),
    share: float = 1.5,
    max_epochs: float = 2.0,
    seed: int = 17,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """The mix: the documents in their own columns, each as often as it is taken.

    Documents may come out several times or not at all. A null source is a
    source of its own, null and empty texts have no words and stay once or
    twice, and rows that repeat an id and text share their fate. An empty table
    gives an empty mix. Columns of any name pass through.
    """
    drawn = drawn_sizes(documents, seed, id_col, text_col, source_col)
    plan = _plan(stored(drawn.select("source", "size", "draw"), "mix-sizes"), weights, share, max_epochs)
    copies = F.explode(F.array_repeat(F.lit(0), F.col("times")))
    return taken_times(drawn, plan).select("row", copies).select("row.*")


def source_mix(spark: SparkSession, tables_dir: str, seed: int = 17) -> DataFrame:
    """For every document, how many words the mix takes from it.

    Columns: doc_id, size (words), source_size, target (words the mix wants of
    the document's source) and taken (the document's words, repeats counted).
    """
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    drawn = drawn_sizes(documents, seed, "doc_id", "text", "source")
    sizes = stored(drawn.select(F.col("row.doc_id").alias("doc_id"), "source", "size", "draw"), "mix-sizes")
    return taken_times(sizes, _plan(sizes, (3, 1, 2), 1.5, 2.0)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken")
    )
