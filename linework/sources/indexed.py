"""Key-sorted tables: build once, then read by key while skipping data.

The table is range-partitioned and sorted by its key columns before it
is written as Parquet, so every file and row group covers a narrow key
range and its min/max statistics let a lookup skip the others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linework.operators.joins import checked_broadcast
from linework.session import new_run_dir

# Each file's first and last key, beside the table under a name that readers skip.
RANGES = "_key_ranges"
# So many values of a key can be tested one by one against a row group's statistics.
LISTED_VALUES = 10


def build(df: DataFrame, keys: Sequence[str], out: str, n_files: int | None = None) -> DataFrame:
    """Write ``df`` sorted by ``keys`` (byte order for strings); return the table with ``pos``.

    The rows are range-partitioned and sorted, so every written file holds
    one contiguous key range in order.  ``pos``, the 0-based rank of each
    row over the whole table, is then read off the written files: files
    are ordered by their first key, their row counts prefix-summed, and
    each row's index within its file added.  The table is written once
    and the result is derived from it.
    """
    keys = list(keys)
    spark = df.sparkSession
    laid = df.repartitionByRange(n_files, *keys) if n_files else df.repartitionByRange(*keys)
    laid.sortWithinPartitions(*keys).write.mode("errorifexists").parquet(out)
    key = F.struct(*keys)
    written = spark.read.parquet(out).select(F.col("_metadata.file_name").alias("file"), key.alias("key"))
    ranges = written.groupBy("file").agg(F.min("key").alias("first"), F.max("key").alias("last"))
    ranges.write.parquet(f"{out}/{RANGES}")
    return with_positions(spark, out, keys)


def with_positions(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """Rows of a key-sorted table with their global 0-based ``pos``."""
    keys = list(keys)
    rows = spark.read.parquet(path).select(
        "*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row")
    )
    # Files are sorted, so a file's first row holds its smallest key.
    counts = rows.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    firsts = rows.where(F.col("_row") == 0).select("_file", F.struct(*keys).alias("_first"))
    per_file = counts.join(firsts, "_file")
    earlier = Window.orderBy("_first").rowsBetween(Window.unboundedPreceding, -1)
    bases = per_file.select("_file", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_base"))
    bases = bases.checkpoint(eager=True)  # one row per file, computed once
    ranked = rows.join(checked_broadcast(bases), "_file")
    return ranked.withColumn("pos", F.col("_base") + F.col("_row")).drop("_file", "_row", "_base")


def map_file_key(table: DataFrame, keys: Sequence[str]):
    """One text key whose byte order equals the order of the key columns.

    Text columns are used as they are and non-negative integer columns
    zero-padded to 20 digits; parts are joined with a NUL byte, which
    sorts below every other character.
    """
    parts = []
    for k in keys:
        kind = table.schema[k].dataType
        if isinstance(kind, T.StringType):
            parts.append(F.col(k))
        elif isinstance(kind, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
            parts.append(F.lpad(F.col(k).cast("string"), 20, "0"))
        else:
            raise TypeError(f"key column {k} must be text or integer, not {kind.simpleString()}")
    return F.concat_ws("\u0000", *parts)


def export_map_files(table: DataFrame, keys: Sequence[str], value: str, out: str, n_files: int | None = None) -> None:
    """Export a key-sorted table as Hadoop MapFiles (sorted data plus index), one per range.

    The key is ``map_file_key`` of the key columns as Text and ``value``
    the Text value; integer key columns must not be negative.
    """
    from linework.sources.seqfile import MAP_FILE_FORMAT, write_pairs

    keys = list(keys)
    pairs = table.select(map_file_key(table, keys).alias("_k"), F.col(value).cast("string").alias("_v"))
    laid = pairs.repartitionByRange(n_files, "_k") if n_files else pairs.repartitionByRange("_k")
    write_pairs(table.sparkSession, laid.sortWithinPartitions("_k"), out, "_k", "_v", MAP_FILE_FORMAT)


def _files_holding(ranges: DataFrame, wanted: DataFrame, keys: list[str]) -> DataFrame:
    """(file) for every file whose key range holds a wanted key.

    Keys and first keys of files are brought into one order.  A wanted key
    can lie in the files that begin with it and in the last one that begins
    before it, so one pass over neighbouring rows finds them all.
    """
    first, last = (F.struct(*[F.col(f"{end}.{k}").alias(k) for k in keys]) for end in ("first", "last"))
    none = F.lit(None)
    begins = ranges.select(first.alias("key"), F.struct("file", last.alias("last")).alias("range"))
    asked = wanted.select(F.struct(*keys).alias("key"), none.cast(begins.schema["range"].dataType).alias("range"))
    laid = begins.union(asked).repartitionByRange("key").withColumn("part", F.spark_partition_id())
    path = new_run_dir(ranges.sparkSession, "key-order")
    laid.write.parquet(path)
    laid = ranges.sparkSession.read.parquet(path)
    is_file = F.col("range").isNotNull()
    before = Window.partitionBy("part").orderBy("key", is_file).rowsBetween(Window.unboundedPreceding, -1)
    # What the parts before this one end with; there is one such row for each part.
    ends = laid.groupBy("part").agg(F.max_by("range", F.when(is_file, F.col("key"))).alias("end"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.select("part", F.last("end", ignorenulls=True).over(earlier).alias("end"))
    merged = laid.join(ends, "part").select(
        "key",
        "range",
        F.coalesce(F.last("range", ignorenulls=True).over(before), F.col("end")).alias("begun"),
        F.last(F.when(~is_file, F.col("key")), ignorenulls=True).over(before).alias("asked"),
    )
    found = F.when(is_file & (F.col("asked") == F.col("key")), F.col("range.file"))
    found = F.coalesce(found, F.when(~is_file & (F.col("begun.last") >= F.col("key")), F.col("begun.file")))
    return merged.select(found.alias("file")).where(F.col("file").isNotNull()).distinct()


def lookup(spark: SparkSession, path: str, probes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of the key-sorted table at ``path`` matching any probe; each row once.

    ``keys`` may be just the first of the columns that the table is sorted
    by.  The probes are merged with the files' key ranges first, and only
    files that can hold one of them are opened, however many probes there
    are.  What reaches the driver is the names of those files.
    """
    keys = list(keys)
    wanted = probes.select(*keys).distinct().checkpoint(eager=True)
    files = [r["file"] for r in _files_holding(spark.read.parquet(f"{path}/{RANGES}"), wanted, keys).collect()]
    table = spark.read.parquet(path).where(F.col("_metadata.file_name").isin(files))
    for k in keys:
        values = [r[0] for r in wanted.select(k).distinct().limit(LISTED_VALUES + 1).collect()]
        if len(values) <= LISTED_VALUES:
            table = table.where(F.col(k).isin(values))
    return table.join(wanted, keys, "left_semi")
