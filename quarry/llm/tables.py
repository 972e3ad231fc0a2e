"""Helpers that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import bound_batches, run_dir

__all__ = [
    "BLANKS", "WORD", "bound_batches", "broadcast_if_small", "only_one_of_each", "stored", "whole_text",
]

#: The blanks that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh folder of the shared root and read it back.

    Later steps read the table instead of computing it again, also when an
    executor is lost.
    """
    path = f"{run_dir(df.sparkSession, job)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def broadcast_if_small(table: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Hint a broadcast of ``table`` after counting its rows.

    A longer table is returned as it is, and Spark joins it by a shuffle. Meant
    for stored tables with a few short columns, which are cheap to count.
    """
    return F.broadcast(table) if table.count() <= max_rows else table


def whole_text(column: str = "text") -> Column:
    """The text, with null read as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def only_one_of_each(rows: DataFrame, repeated: Column, keys: list[str]) -> DataFrame:
    """Drop repeats of equal ``keys`` among the rows marked ``repeated``.

    The other rows, usually almost all, pass without a shuffle.
    """
    return rows.where(~repeated).unionByName(rows.where(repeated).dropDuplicates(keys))
