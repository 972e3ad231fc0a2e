"""Exact duplicates by progressive refinement.

Texts count as equal when they are identical after deleting blanks. Rows are
grouped by the length of that normalised text, then by a hash of its first
characters, and only rows that still share both with another row are hashed in
full. All steps are Spark expressions; the tables that narrow the search hold
keys only, and no step gathers a group of copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tables import BLANKS, broadcast_if_small, only_one_of_each, stored, whole_text
from quarry.session import read_table


def normalised(text: Column) -> Column:
    """The text without spaces, tabs and line ends."""
    return F.regexp_replace(text, BLANKS + "+", "")


def measured(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", prefix_chars: int = 256) -> DataFrame:
    """Each input row as struct ``row``, with what the first two refinements compare."""
    text = whole_text(text_col)
    return (
        documents.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), text.alias("text"), normalised(text).alias("body"))
        .select(
            "row",
            "id",
            "text",
            F.length("text").alias("chars"),
            F.length("body").alias("size"),
            F.xxhash64(F.substring("body", 1, prefix_chars)).alias("prefix"),
        )
    )


def mark_copies(rows: DataFrame, digest: Column) -> DataFrame:
    """Add ``keep_id``, ``group_size``, ``kept`` and ``repeats`` to measured rows.

    ``digest`` is the full hash; it is evaluated only for rows that share length
    and prefix with another row. ``repeats`` counts the rows with the id and
    length of the one that stays: above 1 only if the input repeats a row.
    """
    lengths = rows.groupBy("size").count().where("count > 1").select("size")
    prefixes = stored(
        rows.join(lengths, "size", "left_semi").groupBy("size", "prefix").count().where("count > 1").select("size", "prefix"),
        "copy-prefixes",
    )
    shared = broadcast_if_small(prefixes.withColumn("shared", F.lit(True)))
    hashed = rows.join(shared, ["size", "prefix"], "left").withColumn("digest", F.when(F.col("shared"), digest))
    # of equal texts the longest original stays, then the smallest id; a null id comes last
    order = F.struct((-F.col("chars")).alias("chars"), F.col("id").isNull().alias("no_id"), F.col("id").alias("id"))
    groups = stored(
        hashed.where(F.col("digest").isNotNull())
        .groupBy("digest", order.alias("member"))
        .agg(F.count("*").alias("n"))
        .groupBy("digest")
        .agg(F.min("member").alias("best"), F.sum("n").alias("n_group"), F.min_by("n", "member").alias("n_best"))
        .where("n_group > 1"),
        "copy-groups",
    )
    found = F.col("n_group").isNotNull()
    stays = ~found | ((F.col("chars") == -F.col("best.chars")) & F.col("id").eqNullSafe(F.col("best.id")))
    return hashed.join(broadcast_if_small(groups), "digest", "left").select(
        *rows.columns,
        F.when(found, F.col("best.id")).otherwise(F.col("id")).alias("keep_id"),
        F.coalesce("n_group", F.lit(1)).cast("long").alias("group_size"),
        stays.alias("kept"),
        F.coalesce("n_best", F.lit(1)).alias("repeats"),
        F.col("digest").alias("copy_digest"),
    )


def drop_exact_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without exact copies, in their own columns.

    Of equal texts the one with the longest original stays, then the one with
    the smallest id. Null texts count as empty, empty and blank texts are equal,
    a null id comes after all others, and a row given twice stays once. Columns
    of any name pass through.
    """
    marked = mark_copies(measured(documents, id_col, text_col), F.sha2(normalised(F.col("text")), 256)).where("kept")
    return only_one_of_each(marked, F.col("repeats") > 1, ["copy_digest"]).select("row.*")


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document: the copy that stays, its group's size and the text's hash.

    Columns: doc_id, keep_id, group_size, kept, text_sha256 (of the normalised
    text). As every row reports its full hash, it is computed in the first scan.
    """
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    rows = measured(documents).select(
        "id", "chars", "size", "prefix", F.sha2(normalised(F.col("text")), 256).alias("text_sha256")
    )
    marked = mark_copies(stored(rows, "text-hashes"), F.col("text_sha256"))
    return marked.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", "text_sha256")
