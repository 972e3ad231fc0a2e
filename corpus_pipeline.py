"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the stage before it kept. All but the last
return documents again; the last returns the pieces of the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.llm.exact_duplicates import drop_exact_duplicates
from quarry.llm.mixing import mix_sources
from quarry.llm.near_duplicates import drop_near_duplicates
from quarry.llm.packing import pack_documents
from quarry.llm.quality import drop_low_quality
from quarry.llm.tables import stored
from quarry.session import read_table


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return drop_low_quality(docs)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact copies."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop all but one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents so that each source has its share of the words."""
    return mix_sources(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and give each piece its place in a sequence."""
    return pack_documents(docs).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality rules", keep_quality),
    ("exact duplicates", keep_one_copy),
    ("near duplicates", keep_one_near_copy),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is written and read back."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "pipeline-" + name.replace(" ", "-"))
    return docs
