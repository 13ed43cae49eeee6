"""Object-store listing summaries: selection, per-directory sizes,
compaction candidates, folders to convert again and copy batches.

A listing may show a path more than once; each path is taken once, from
its latest ``modified_at`` and then largest ``size_bytes``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linework.sources.seqfile import dense_numbers

HIDDEN_PART = r"(^|/)[_.]"


def latest_entries(listing: DataFrame) -> DataFrame:
    """One row per path: the entry with the latest modification, then largest size.

    Entries are shuffled once by path.  The largest size per (path, time)
    comes first, so times are unique per path when ``max_by`` picks the
    latest; both steps are hash aggregations on fixed-width values and the
    second reuses the first's partitioning.
    """
    per_time = (
        listing.repartition("path")
        .groupBy("path", "modified_at")
        .agg(F.max("size_bytes").alias("size_bytes"), F.max("is_dir").alias("is_dir"))
    )
    return per_time.groupBy("path").agg(
        F.max("modified_at").alias("modified_at"),
        F.max_by("size_bytes", "modified_at").alias("size_bytes"),
        F.max_by("is_dir", "modified_at").alias("is_dir"),
    )


def directory_of(path: str = "path") -> Column:
    """The path up to, not including, its last ``/``."""
    return F.regexp_extract(F.col(path), r"(?s)^(.*)/[^/]*$", 1)


def visible_files(entries: DataFrame) -> DataFrame:
    """File entries none of whose path parts start with ``_`` or ``.``."""
    return entries.where(~F.col("is_dir") & ~F.col("path").rlike(HIDDEN_PART))


def select_files(listing: DataFrame, pattern: str | None = r".*\.(csv|tsv)", min_size: int | None = 1024) -> DataFrame:
    """Visible files whose whole path matches ``pattern`` and larger than ``min_size``."""
    files = visible_files(latest_entries(listing))
    if pattern is not None:
        files = files.where(F.col("path").rlike(r"\A(?:" + pattern + r")\z"))
    if min_size is not None and min_size > 0:
        files = files.where(F.col("size_bytes") > min_size)
    return files.select("path", "size_bytes", "modified_at")


def directory_summary(listing: DataFrame) -> DataFrame:
    """Files, bytes and latest modification per directory (markers and hidden files count)."""
    files = latest_entries(listing).where(~F.col("is_dir"))
    return files.groupBy(directory_of().alias("directory")).agg(
        F.count(F.lit(1)).alias("n_files"),
        F.sum("size_bytes").alias("total_bytes"),
        F.max("modified_at").alias("last_modified"),
    )


def compaction_candidates(listing: DataFrame, threshold: int = 16 * 1024 * 1024) -> DataFrame:
    """Directories holding at least two visible files smaller than ``threshold`` bytes."""
    small = visible_files(latest_entries(listing)).where(F.col("size_bytes") < threshold)
    return (
        small.groupBy(directory_of().alias("directory"))
        .agg(F.count(F.lit(1)).alias("n_small"), F.sum("size_bytes").alias("small_bytes"))
        .where(F.col("n_small") >= 2)
    )


def growth_by_day(listing: DataFrame) -> DataFrame:
    """Files and bytes per directory and day of last modification (files only)."""
    files = latest_entries(listing).where(~F.col("is_dir"))
    return files.groupBy(directory_of().alias("directory"), F.to_date("modified_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_files"), F.sum("size_bytes").alias("bytes")
    )


def conversion_backlog(listing: DataFrame, source_area: str, converted_area: str) -> DataFrame:
    """Folders of raw files that were never converted, or changed since.

    ``/bucket/source_area/day`` is converted to ``/bucket/converted_area/day``.
    A folder is due if its newest file is newer than the newest converted
    one, or none is converted.  Both sides are met in one aggregation over
    (bucket, day), without a join.
    """
    files = visible_files(latest_entries(listing.where(~F.col("is_dir"))))
    place = rf"(?s)\A/([^/]+)/({re.escape(source_area)}|{re.escape(converted_area)})/([^/]+)/[^/]*\z"
    bucket, area, day = (F.regexp_extract("path", place, i) for i in (1, 2, 3))
    placed = files.where(F.col("path").rlike(place)).select(
        bucket.alias("bucket"), day.alias("day"), (area == source_area).alias("raw"), "size_bytes", "modified_at"
    )
    raw = F.col("raw")
    folders = placed.groupBy("bucket", "day").agg(
        F.count_if(raw).alias("n_files"),
        F.sum(F.when(raw, F.col("size_bytes"))).alias("total_bytes"),
        F.max(F.when(raw, F.col("modified_at"))).alias("raw_modified"),
        F.max(F.when(~raw, F.col("modified_at"))).alias("avro_modified"),
    )
    due = F.col("avro_modified").isNull() | (F.col("raw_modified") > F.col("avro_modified"))
    directory = F.concat(F.lit("/"), "bucket", F.lit(f"/{source_area}/"), "day").alias("raw_directory")
    return folders.where((F.col("n_files") > 0) & due).select(
        directory, "n_files", "total_bytes", "raw_modified", "avro_modified"
    )


def copy_batches(listing: DataFrame, n_batches: int = 100) -> DataFrame:
    """(path, size_bytes, batch): every object in one of ``n_batches`` equally heavy batches.

    Objects are dealt out in turn from the largest to the smallest.  What
    one batch gains over another in a turn, it can lose again in the next
    only, so no two batches differ by more than the largest object, nor by
    more than one object in number.  The order comes from a distributed
    sort, so no task sees all objects.
    """
    if n_batches < 1:
        raise ValueError("n_batches must be at least 1")
    objects = latest_entries(listing.where(~F.col("is_dir"))).select("path", "size_bytes")
    ranked = dense_numbers(objects.orderBy(F.desc("size_bytes"), "path"), "place")
    return ranked.select("path", "size_bytes", F.pmod("place", F.lit(n_batches)).cast("int").alias("batch"))
