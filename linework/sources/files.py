"""File jobs: compaction, filtered copies, listings and numbered lines.

Each job reads a folder tree with ``linework.sources.lines`` and writes
``offset TAB line`` (or similar) text to a new folder that must not
exist yet.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.session import arrow_location, new_run_dir
from linework.sources import lines as L
from linework.sources.sinks import kv_line

MAX_LISTING_TASKS = 1_000
LISTED_AT_ONCE = 10_000


def write_offset_lines(df: DataFrame, out: str, value: str = "line", n_files: int | None = None) -> None:
    """``offset TAB value`` lines to a new folder, in at most ``n_files`` files when given.

    Read splits are packed together as they are, so no line is shuffled.
    """
    frame = df if n_files is None else df.coalesce(n_files)
    frame.select(kv_line("offset", value).alias("value")).write.mode("errorifexists").text(out)


def total_bytes(spark: SparkSession, root: str) -> int:
    """Bytes of the visible files under ``root`` (a metadata-only sum)."""
    return int(
        spark.read.option("recursiveFileLookup", "true")
        .format("binaryFile")
        .load(root)
        .agg(F.coalesce(F.sum("length"), F.lit(0)))
        .first()[0]
    )


def compact_small_files(
    spark: SparkSession, root: str, out: str, target_bytes: int = 128 * 1024 * 1024, split_bytes: int | None = None
) -> DataFrame:
    """Pack the text files under ``root`` into fewer ``offset TAB line`` files.

    The number of output files is the input size divided by
    ``target_bytes`` (at least one).  Whole read splits go to one output
    file, each with its lines in order; a large input file may be spread
    over several.  Returns the (path, offset, line) rows that were written.
    """
    n_out = max(1, math.ceil(total_bytes(spark, root) / target_bytes))
    with L.split_size(spark, split_bytes):
        rows = L.read_positioned_lines(spark, root).select("path", "offset", "line")
    write_offset_lines(rows, out, n_files=n_out)
    return rows


def filtered_copy(
    spark: SparkSession,
    root: str,
    out: str,
    path_regex: str | None = r".*\.txt",
    min_size: int | None = 1024,
) -> DataFrame:
    """Copy the lines of files matching the whole-path pattern and size test.

    Unselected files are pruned from the listing and never opened.
    Writes ``offset TAB line`` and returns the written (path, offset, line).
    """
    rows = L.read_positioned_lines(spark, root, path_regex, min_size).select("path", "offset", "line")
    write_offset_lines(rows, out)
    return rows


def _list_folders(root: str):
    """A task function listing each folder of a batch: its files and its subfolders."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import pyarrow.fs as pafs

        fs, _ = pafs.FileSystem.from_uri(root)
        for batch in batches:
            for folder in batch.column(0).to_pylist():
                found = fs.get_file_info(pafs.FileSelector(folder))
                for i in range(0, len(found), LISTED_AT_ONCE):
                    some = found[i : i + LISTED_AT_ONCE]
                    columns = [
                        pa.array([f.path for f in some], pa.string()),
                        pa.array([f.size or 0 for f in some], pa.int64()),
                        pa.array([(f.mtime_ns or 0) // 1_000_000 for f in some], pa.int64()),
                        pa.array([f.type == pafs.FileType.Directory for f in some], pa.bool_()),
                    ]
                    yield pa.RecordBatch.from_arrays(columns, names=["path", "length", "ms", "is_dir"])

    return run


def file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """(path, length, modification_time) of every file under ``root``, recursively.

    Tasks list the folders, one depth after the other, so neither files nor
    folders pass through the driver.  Hidden and empty files are included
    and contents are never opened.  Times are whole milliseconds.  Listings
    go through Arrow's file systems (local, HDFS, S3, GCS, Azure).
    """
    uri, base = arrow_location(spark, root)
    out = new_run_dir(spark, "inventory")
    folders, depth = spark.createDataFrame([(base,)], "path string"), 0
    while True:
        listed = folders.mapInArrow(_list_folders(uri), "path string, length bigint, ms bigint, is_dir boolean")
        listed.write.parquet(f"{out}/depth={depth}")
        listed = spark.read.parquet(f"{out}/depth={depth}")
        folders = listed.where("is_dir").select("path")
        n = folders.count()
        if not n:
            break
        folders, depth = folders.repartition(min(n, MAX_LISTING_TASKS)), depth + 1
    files = spark.read.parquet(out).where("NOT is_dir")
    path = F.substring("path", len(base) + 1, 1 << 30)
    return files.select(path.alias("path"), "length", F.timestamp_millis("ms").alias("modification_time"))
