"""Folders of raw text files: numbered lines in, named files out."""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import run_dir
from quarry.sources.text_files import file_path, file_name


def read_numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """(file_name, line_no, line) for every line of the files in a folder.

    Lines end at LF, CR LF or CR and are numbered from 1 in each file, empty ones
    included. Large files are read in parts by many tasks: each part numbers its
    own lines, and the line counts of the parts before it are added.
    """
    part = [F.col("_metadata.file_block_start").alias("start"), F.monotonically_increasing_id().alias("position")]
    read = spark.read.text(folder).select(file_path().alias("path"), *part, F.col("value").alias("line"))
    staged = f"{run_dir(spark, 'numbered-lines')}/lines"
    read.write.parquet(staged)
    lines = spark.read.parquet(staged)
    parts = lines.groupBy("path", "start").agg(F.min("position").alias("first"), F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("path", "start", (F.coalesce(before, F.lit(0)) + 1 - F.col("first")).alias("shift"))
    return lines.join(parts, ["path", "start"]).select(
        file_name("path").alias("file_name"), (F.col("position") + F.col("shift")).alias("line_no"), "line"
    )


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of sorted lines of the same file, each joined to one text; ``block`` numbers them."""
    block = 0
    for batch in batches:
        names, numbers = batch.column("file_name").to_pylist(), batch.column("line_no")
        starts = [i for i in range(len(names)) if i == 0 or names[i] != names[i - 1]]
        for start, stop in zip(starts, [*starts[1:], len(names)]):
            lines = batch.column("value").slice(start, stop - start).to_pylist()
            row = [names[start]], numbers.slice(start, 1), [block], ["\n".join(lines)]
            types = pa.string(), numbers.type, pa.int64(), pa.string()
            yield pa.RecordBatch.from_arrays([pa.array(v, t) if isinstance(v, list) else v for v, t in zip(row, types)], ["file_name", "line_no", "block", "value"])
            block += 1


def file_blocks(lines: DataFrame) -> DataFrame:
    """(file_name, line_no, block, value): thousands of lines of a file in one row, which come in the order of line_no and block."""
    texts = lines.select("file_name", "line_no", F.coalesce("line", F.lit("")).alias("value"))
    in_order = texts.repartitionByRange("file_name", "line_no").sortWithinPartitions("file_name", "line_no")
    number = lines.schema["line_no"].dataType.simpleString()
    return in_order.mapInArrow(_blocks, f"file_name string, line_no {number}, block long, value string")


def write_named_files(lines: DataFrame, folder: str) -> None:
    """Write rows (file_name, line_no, line) as one text file per file_name, each line ended by LF.

    A null line is empty. Many tasks sort the lines and join them to blocks. Each
    file is then written by one task, which has only the blocks to sort, in a
    folder beside the others, and moved into place under its name. An existing
    file of that name is an error.
    """
    spark = lines.sparkSession
    staged = f"{folder.rstrip('/')}/_staged-{run_dir(spark, 'files').rsplit('/', 1)[1]}"
    ordered = file_blocks(lines).repartition("file_name").sortWithinPartitions("file_name", "line_no", "block")
    ordered.select("file_name", "value").write.partitionBy("file_name").text(staged)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = path(staged).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for found in files.globStatus(path(f"{staged}/file_name=*/part-*")):
        name = unquote(found.getPath().getParent().getName().removeprefix("file_name="))
        if not files.rename(found.getPath(), path(folder, name)):
            raise FileExistsError(f"{folder}/{name}")
    files.delete(path(staged), True)
