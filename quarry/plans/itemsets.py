"""Frequent-itemset and association-rule queries over ``basket_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import itemsets as its
from quarry.session import cut_lineage, read_table, run_dir, written
from quarry.sources.baskets import parse_baskets


def _baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    baskets, _ = parse_baskets(read_table(spark, tables_dir, "basket_lines"))
    return baskets


def basket_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse transaction lines; write baskets and rejected (null/blank) lines."""
    out_dir = out_dir or run_dir(spark, "basket_ingest")
    baskets, rejects = parse_baskets(read_table(spark, tables_dir, "basket_lines"))
    baskets.write.mode("overwrite").parquet(f"{out_dir}/baskets")
    rejects.write.mode("overwrite").parquet(f"{out_dir}/rejects")
    return spark.read.parquet(f"{out_dir}/baskets")


def frequent_items(spark: SparkSession, tables_dir: str, s: int = 1000) -> DataFrame:
    """Items contained in at least ``s`` baskets."""
    return its.item_support(_baskets(spark, tables_dir)).where(F.col("support") >= s)


def basket_k_combinations(spark: SparkSession, tables_dir: str, k: int = 2) -> DataFrame:
    """Every k-item subset of every basket."""
    return its.k_combinations(_baskets(spark, tables_dir), k)


def _level(spark: SparkSession, tables_dir: str, k: int, s: int) -> DataFrame:
    res = its.frequent_itemsets(_baskets(spark, tables_dir), k, s)
    if len(res.levels) < k:
        return spark.createDataFrame([], "itemset array<string>, support bigint")
    return res.levels[k - 1]


def frequent_pairs(spark: SparkSession, tables_dir: str, s: int = 1000) -> DataFrame:
    """Item pairs contained together in at least ``s`` baskets."""
    return _level(spark, tables_dir, 2, s)


def frequent_triples(spark: SparkSession, tables_dir: str, s: int = 1000) -> DataFrame:
    """Item triples contained together in at least ``s`` baskets."""
    return _level(spark, tables_dir, 3, s)


def frequent_itemsets(spark: SparkSession, tables_dir: str, K: int = 3, s: int = 1000) -> DataFrame:
    """All itemsets of size 1..K with support >= s."""
    return its.frequent_itemsets(_baskets(spark, tables_dir), K, s).all_levels()


def max_support_itemset(spark: SparkSession, tables_dir: str, k: int = 3, s: int = 1000) -> DataFrame:
    """Best-supported k-itemset built from items of frequent (k-1)-itemsets."""
    return its.max_support_itemset(_baskets(spark, tables_dir), k, s)


def rule_splits(spark: SparkSession, tables_dir: str, K: int = 3, s: int = 1000) -> DataFrame:
    """Every antecedent/consequent split of each frequent K-itemset."""
    return its.rule_splits(_level(spark, tables_dir, K, s).select("itemset"))


def association_rules(
    spark: SparkSession, tables_dir: str, K: int = 3, s: int = 1000, c: float = 0.5
) -> DataFrame:
    """Rules from frequent K-itemsets with confidence strictly above ``c``."""
    res = its.frequent_itemsets(_baskets(spark, tables_dir), K, s)
    return its.association_rules(res, K, c)


def itemset_containment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of baskets that contain each item set of the lookup table."""
    return its.containment_counts(_baskets(spark, tables_dir), read_table(spark, tables_dir, "itemset_lookups"))


def mine_basket_rules(basket_lines: DataFrame, out_dir: str, K: int = 3, s: int = 1000, c: float = 0.5) -> DataFrame:
    """End-to-end market-basket job.

    Validates parameters, parses lines (rejects written), finds frequent
    itemsets level by level (written in ascending support), derives rules
    (written) and, when a level comes out empty, writes the best-supported
    itemset of that level as a report. Returns the written rules.
    """
    if isinstance(K, bool) or not isinstance(K, int) or K < 1:
        raise ValueError("K must be an integer >= 1")
    if not (s >= 1):
        raise ValueError("support s must be >= 1")
    if not (0.0 <= float(c) <= 1.0):
        raise ValueError("confidence c must lie in [0, 1]")
    spark = basket_lines.sparkSession
    baskets, rejects = parse_baskets(basket_lines)
    rejects.write.mode("overwrite").parquet(f"{out_dir}/rejects")
    baskets = written(baskets, "baskets")
    res = its.frequent_itemsets(baskets, K, int(s))
    res.all_levels().orderBy("support", "size", "itemset").write.mode("overwrite").parquet(f"{out_dir}/itemsets")
    if res.empty_level is not None:
        best = its.max_support_itemset(baskets, res.empty_level, int(s))
        best.withColumn("level", F.lit(res.empty_level)).write.mode("overwrite").parquet(
            f"{out_dir}/empty_level_best"
        )
    rules = its.association_rules(res, K, float(c))
    rules.write.mode("overwrite").parquet(f"{out_dir}/rules")
    return spark.read.parquet(f"{out_dir}/rules")


def market_basket_rules(
    spark: SparkSession, tables_dir: str, K: int = 3, s: int = 1000, c: float = 0.5, out_dir: str | None = None
) -> DataFrame:
    """Market-basket job over the ``basket_lines`` table."""
    out_dir = out_dir or run_dir(spark, "market_basket_rules")
    return mine_basket_rules(read_table(spark, tables_dir, "basket_lines"), out_dir, K, s, c)


def basket_recommendations(spark: SparkSession, tables_dir: str, percent: int = 1, c: float = 0.5) -> DataFrame:
    """Items that each basket is likely to lack, by rules from frequent pairs and triples.

    A set is frequent if at least ``percent`` of the baskets contain it; rules
    need a confidence above ``c``.
    """
    baskets = cut_lineage(_baskets(spark, tables_dir))
    found = its.frequent_itemsets(baskets, 3, max(1, -(-percent * baskets.count() // 100)))
    rules = its.association_rules(found, 2, c).unionByName(its.association_rules(found, 3, c))
    return its.recommended_items(baskets, cut_lineage(rules))
