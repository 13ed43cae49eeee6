"""Physical layouts: secondary sort and key-sorted, hash-spread output."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def secondary_sort(df: DataFrame, key: str, order: str, descending: bool = True) -> DataFrame:
    """Rows of one key in one partition, sorted by key then ``order``.

    Adds ``pos``, the 1-based position of the row among its key's rows.
    The window reuses the hash partitioning and sort, so the whole layout
    costs a single shuffle.
    """
    o = F.col(order).desc_nulls_last() if descending else F.col(order).asc_nulls_last()
    laid = df.repartition(key).sortWithinPartitions(key, o)
    w = Window.partitionBy(key).orderBy(o)
    return laid.withColumn("pos", F.row_number().over(w).cast("bigint"))


def hash_sorted_parts(df: DataFrame, key: str, n_files: int) -> DataFrame:
    """Rows spread over ``n_files`` partitions by a hash of ``key``, each sorted.

    Adds ``part`` (partition number) and ``pos`` (0-based position within
    the partition), read from the row ids of the sorted partitions, so no
    second shuffle is needed.
    """
    laid = df.repartition(n_files, key).sortWithinPartitions(key)
    rid = F.monotonically_increasing_id()
    return laid.withColumn("_rid", rid).withColumns(
        {
            "part": F.shiftright("_rid", _ROW_BITS).cast("int"),
            "pos": F.col("_rid").bitwiseAND((1 << _ROW_BITS) - 1),
        }
    ).drop("_rid")
