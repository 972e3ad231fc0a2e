"""Transaction lines -> baskets of distinct item codes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# items are separated by runs of space, tab, CR or LF
ITEM_SEPARATOR = "[ \\t\\r\\n]+"


def parse_baskets(basket_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse (basket_id, line) rows.

    Returns ``(baskets, rejects)``. Baskets: basket_id, items (sorted distinct
    item strings, compared exactly), n_items. Rejects: null or blank lines with
    a reason. Parsing is row-local: no shuffle.
    """
    tokens = F.filter(F.split(F.coalesce(F.col("line"), F.lit("")), ITEM_SEPARATOR), lambda x: x != "")
    parsed = basket_lines.select("basket_id", "line", F.array_sort(F.array_distinct(tokens)).alias("items"))
    baskets = parsed.where(F.size("items") > 0).select(
        "basket_id", "items", F.size("items").cast("int").alias("n_items")
    )
    rejects = parsed.where(F.size("items") == 0).select(
        "basket_id",
        "line",
        F.when(F.col("line").isNull(), F.lit("null_line")).otherwise(F.lit("blank_line")).alias("reason"),
    )
    return baskets, rejects
