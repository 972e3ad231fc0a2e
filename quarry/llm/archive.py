"""A content-addressed archive of web pages in WARC form.

A page becomes a WARC record: a head (WARC fields and the HTTP status line) and
a payload. The archive holds every payload once, under its SHA-256 digest, and
the exact heads in a table of their own. Joining the two on the digest gives
the original records back, byte by byte.

Pages that repeat the payload of an earlier page are ``revisit`` records, which
refer to the record of the page with the smallest id and carry no payload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import read_table, run_dir

HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record_heads(pages: DataFrame, min_revisit_bytes: int = 100, captured: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """The head of each page's record and the digest of its payload.

    ``pages`` has page_id, url, payload_digest and payload_bytes. Payloads of
    fewer than ``min_revisit_bytes`` are never revisited. Line ends in a url are
    percent-encoded, as they would end the field.
    """
    firsts = (
        pages.where(F.col("payload_bytes") >= min_revisit_bytes)
        .groupBy("payload_digest")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    revisit = F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    field = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    record_id = lambda column: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("")), F.lit(">"))
    url = F.replace(F.replace(F.coalesce("url", F.lit("")), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    length = F.lit(len(HTTP_HEAD)) + F.when(revisit, 0).otherwise(F.col("payload_bytes"))
    head = F.concat(
        F.lit("WARC/1.1\r\n"),
        field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        field("WARC-Record-ID", record_id("page_id")),
        field("WARC-Target-URI", url),
        field("WARC-Date", F.lit(captured)),
        field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "payload_digest")),
        F.when(revisit, F.concat(field("WARC-Profile", F.lit(SAME_PAYLOAD)), field("WARC-Refers-To", record_id("first_id")))).otherwise(""),
        field("Content-Type", F.lit("application/http; msgtype=response")),
        field("Content-Length", length.cast("string")),
        F.lit("\r\n" + HTTP_HEAD),
    )
    return pages.join(firsts, "payload_digest", "left").select(head.cast("binary").alias("head"), "payload_digest")


def write_archive(pages: DataFrame, archive_dir: str, min_revisit_bytes: int = 100) -> None:
    """Write pages (page_id, url, html) as tables ``payloads`` and ``heads``.

    A null html has the empty payload. A null page_id gives an empty record id;
    it never is the page that others revisit unless it has no rival. Repeated
    rows give repeated records. Other columns are left out.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    digested = pages.select("page_id", "url", payload.alias("payload")).withColumn("payload_digest", F.sha2("payload", 256))
    digested.groupBy("payload_digest").agg(F.any_value("payload").alias("payload")).write.parquet(f"{archive_dir}/payloads")
    sized = digested.select("page_id", "url", "payload_digest", F.octet_length("payload").alias("payload_bytes"))
    record_heads(sized, min_revisit_bytes).write.parquet(f"{archive_dir}/heads")


def _verified(value: Column) -> Column:
    """``value``, or an error if the payload doesn't have the digest it is stored under."""
    broken = F.raise_error(F.concat(F.lit("damaged payload "), F.col("payload_digest")))
    return F.when(F.sha2("payload", 256) == F.col("payload_digest"), value).otherwise(broken)


def read_heads(spark: SparkSession, archive_dir: str) -> DataFrame:
    """The fields of every record: page_id, url, record_type, refers_to, payload_digest and head."""
    text = F.col("head").cast("string")
    field = lambda pattern: F.nullif(F.regexp_extract(text, r"\r\n" + pattern + r"\r\n", 1), F.lit(""))
    return spark.read.parquet(f"{archive_dir}/heads").select(
        field(r"WARC-Record-ID: <urn:page:(-?\d*)>").cast("long").alias("page_id"),
        field(r"WARC-Target-URI: ([^\r\n]*)").alias("url"),
        field(r"WARC-Type: (\w+)").alias("record_type"),
        field(r"WARC-Refers-To: <urn:page:(-?\d*)>").cast("long").alias("refers_to"),
        "payload_digest",
        "head",
    )


def read_records(spark: SparkSession, archive_dir: str) -> DataFrame:
    """The records' fields, with the verified full payload and the record's exact bytes."""
    payloads = spark.read.parquet(f"{archive_dir}/payloads").withColumn("payload", _verified(F.col("payload")))
    body = F.when(F.col("record_type") == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    return (
        read_heads(spark, archive_dir)
        .join(payloads, "payload_digest")
        .withColumn("record", F.concat(F.col("head"), body, F.lit(b"\r\n\r\n")))
    )


def page_archive(spark: SparkSession, tables_dir: str, archive_dir: str | None = None) -> DataFrame:
    """Archive all pages, read the archive back and report every record.

    Columns: page_id, payload_bytes, payload_digest (both of the full payload),
    record_type and refers_to. Payloads are verified and measured where they
    lie, so only their lengths are joined to the heads.
    """
    archive_dir = archive_dir or run_dir(spark, "page_archive")
    write_archive(read_table(spark, tables_dir, "pages"), archive_dir)
    sizes = spark.read.parquet(f"{archive_dir}/payloads").select(
        "payload_digest", _verified(F.octet_length("payload")).cast("long").alias("payload_bytes")
    )
    return read_heads(spark, archive_dir).join(sizes, "payload_digest").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
