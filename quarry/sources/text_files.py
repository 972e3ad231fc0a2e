"""Text-file corpora: a table of (doc_id, path, content) or a folder of files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.hashing import seeded_hash


def file_name(path_col: str = "path"):
    """The part of a path after its last '/', unchanged (no URL decoding)."""
    return F.substring_index(F.col(path_col), "/", -1)


def file_path() -> Column:
    """The decoded path of the file that a row was read from."""
    # Spark reports paths percent-encoded; a plus sign stands for itself there
    return F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))


def read_text_folder(spark: SparkSession, folder: str, recursive: bool = True) -> DataFrame:
    """Read every file of a folder as one row: (doc_id, path, content).

    Whole-file reads (``wholetext``) keep each file in one row; the path comes
    from the file metadata column. ``doc_id`` is a stable 64-bit hash of the
    path, so reruns key files the same way. Unreadable (undecodable) content
    stays as Spark reads it.
    """
    reader = spark.read.option("wholetext", True)
    if recursive:
        reader = reader.option("recursiveFileLookup", True)
    df = reader.text(folder)
    path = file_path()
    return df.select(
        seeded_hash(0, path).alias("doc_id"),
        path.alias("path"),
        F.col("value").alias("content"),
    )


def ingest_text_files(text_files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw (doc_id, path, content) rows into documents and rejects.

    Documents: doc_id, file_name (after the last '/'), text exactly as stored,
    n_chars in Unicode code points. Rejects: rows with null content, kept with
    doc_id and path. The two outputs partition the input rows.
    """
    docs = text_files.where(F.col("content").isNotNull()).select(
        "doc_id",
        file_name("path").alias("file_name"),
        F.col("content").alias("text"),
        F.char_length("content").cast("int").alias("n_chars"),
    )
    rejects = text_files.where(F.col("content").isNull()).select(
        "doc_id", "path", F.lit("null_content").alias("reason")
    )
    return docs, rejects
