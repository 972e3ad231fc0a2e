"""Removal of lines that a web site repeats on its pages.

Menus, notices and advertisements stand on many pages of one host but may be
rare in the whole corpus, so a line is judged by its host: the share of the
host's pages that have it. All steps are Spark expressions.

Lines above the ratio are few: their shares add up to at most the lines of an
average page, so a host has no more of them than that number over the ratio.
They go back to the pages as one short list per host, and the pages' text is
never shuffled or taken apart into rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tables import broadcast_if_small, stored
from quarry.session import read_table

#: What isn't text at all, and what begins a new line. Tag names have no case.
UNSEEN = r"(?is)<!--.*?-->|<(script|style)\b.*?</\1\s*>"
LINE_BREAKS = r"(?i)</?(?:address|article|aside|blockquote|body|br|dd|div|dl|dt|footer|form|h[1-6]|head|header|hr|html|li|main|nav|ol|option|p|pre|section|select|table|td|th|title|tr|ul)\b[^>]*>"


def text_lines(html: Column) -> Column:
    """The visible lines of a page, trimmed, without empty ones; character references stay as they are."""
    text = F.regexp_replace(F.regexp_replace(F.regexp_replace(html, UNSEEN, ""), LINE_BREAKS, "\n"), "<[^>]*>", "")
    return F.array_remove(F.transform(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\x0b\f\r"))), "")


def line_hashes(lines: Column) -> Column:
    return F.transform(lines, lambda line: F.xxhash64(line))


def site_boilerplate(pages: DataFrame, max_ratio: float, min_pages: int) -> DataFrame:
    """For each host, the hashes of the lines that too many of its pages have.

    ``pages`` has a row (host, lines) per page. A line counts once per page.
    """
    totals = pages.groupBy("host").agg(F.count("*").alias("n_pages"))
    each = pages.where("host is not null").select("host", F.explode(F.array_distinct(line_hashes(F.col("lines")))).alias("line"))
    return (
        each.groupBy("host", "line")
        .agg(F.count("*").alias("n"))
        .where(F.col("n") >= min_pages)
        .join(totals, "host")
        .where(F.col("n") > max_ratio * F.col("n_pages"))
        .groupBy("host")
        .agg(F.collect_list("line").alias("boilerplate"))
    )


def drop_site_lines(
    pages: DataFrame, max_ratio: float = 0.1, min_pages: int = 3, url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Add ``text``, ``n_lines`` and ``n_dropped`` to web pages, replacing columns of these names.

    ``text`` has the page's lines but for those that stand on at least
    ``min_pages`` pages, and on more than ``max_ratio`` of all pages, of the
    same host. Pages whose url is null or has no host keep all lines; a null or
    empty page has none. Repeated rows count as pages of their own.
    """
    added = ("text", "n_lines", "n_dropped")
    others = [F.col(c) for c in pages.columns if c not in (*added, html_col)]
    parsed = stored(
        pages.select(
            F.struct(*others).alias("row"),
            F.lower(F.try_parse_url(url_col, F.lit("HOST"))).alias("host"),
            text_lines(F.coalesce(html_col, F.lit(""))).alias("lines"),
        ),
        "page-lines",
    )
    repeated = broadcast_if_small(stored(site_boilerplate(parsed, max_ratio, min_pages), "site-boilerplate"))
    own = F.filter("lines", lambda line: ~F.coalesce(F.array_contains("boilerplate", F.xxhash64(line)), F.lit(False)))
    return (
        parsed.join(repeated, "host", "left")
        .withColumn("own", own)
        .select("row.*", F.array_join("own", "\n").alias("text"), F.size("lines").alias("n_lines"), (F.size("lines") - F.size("own")).alias("n_dropped"))
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text of every page without the lines that its site repeats: page_id, url, text, n_lines, n_dropped."""
    return drop_site_lines(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
