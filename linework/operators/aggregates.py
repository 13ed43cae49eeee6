"""Grouped totals, maxima, counts and encoded-size profiles.

All are built-in aggregates, so Spark computes partial results in each
task before the shuffle and a hot key costs one partial row per task.
ANSI arithmetic (Spark's default) turns a 64-bit overflow into an error
instead of a wrapped value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



def grouped_sum(df: DataFrame, keys: Sequence[str], value: str, out: str | None = None) -> DataFrame:
    """Sum of ``value`` per key; NULL values are skipped, all-NULL gives NULL."""
    return df.groupBy(*keys).agg(F.sum(value).alias(out or value))


def group_profile(df: DataFrame, key: str = "countryCode", value: str = "population") -> DataFrame:
    """Rows, non-NULL values, largest and total value per key."""
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(value).alias(f"n_with_{value}"),
        F.max(value).alias(f"max_{value}"),
        F.sum(value).alias(f"total_{value}"),
    )


def bag_count(keys: DataFrame, items: DataFrame, key: str = "countryCode", out: str = "n") -> DataFrame:
    """Rows of ``items`` per key of ``keys``, NULL-valued rows included; 0 when none.

    Items are counted per key first, then joined to the (small) key list,
    so items whose key is not listed are dropped after the partial counts.
    """
    counts = items.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return (
        keys.select(key)
        .join(counts, key, "left")
        .select(key, F.coalesce(F.col("_n"), F.lit(0).cast("bigint")).alias(out))
    )


def long_max(df: DataFrame, key: str, value: str, out: str) -> DataFrame:
    """Largest non-NULL 64-bit value per key, exact; NULL for an all-NULL group."""
    return df.groupBy(key).agg(F.max(value).alias(out))


def keyed_max(
    keys: DataFrame, items: DataFrame, key: str, value: str, out: str, empty_value: int | None = None
) -> DataFrame:
    """Largest non-NULL ``value`` per listed key; ``empty_value`` for keys without items.

    Maxima are computed per key first (partial maxima before the
    shuffle), then joined to the key list.  ``empty_value`` lets callers
    ask for a sentinel such as the smallest long instead of NULL.
    """
    maxima = items.groupBy(key).agg(F.max(value).alias("_m"), F.count(F.lit(1)).alias("_rows"))
    joined = keys.select(key).join(maxima, key, "left")
    empty = F.lit(empty_value).cast(items.schema[value].dataType)
    return joined.select(key, F.when(F.col("_rows").isNull(), empty).otherwise(F.col("_m")).alias(out))


def global_max(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """One row: the SQL maximum of each column as BIGINT (NULL when no value)."""
    return df.agg(*[F.max(F.col(c).cast("bigint")).alias(out) for out, c in columns.items()])


def varint_size(c: Column) -> Column:
    """Bytes of a zero-compressed variable-length long encoding of ``c``.

    Values in [-112, 127] take one byte; others take one length byte plus
    the bytes of the value (of ``-(v + 1)`` for negatives) without leading
    zero bytes.
    """
    mag = F.when(c < 0, F.bitwise_not(c)).otherwise(c)
    # Bytes of a non-negative value: one, plus one per 8-bit threshold it reaches.
    value_bytes = F.lit(1)
    for k in range(1, 8):
        value_bytes = value_bytes + (mag >= F.lit(1 << (8 * k))).cast("int")
    return F.when(c.between(-112, 127), F.lit(1)).otherwise(1 + value_bytes)


def encoded_size_profile(df: DataFrame, columns: dict[str, int]) -> DataFrame:
    """Per integer column: non-NULL count, fixed-width bytes and varint bytes.

    ``columns`` maps a column name to its fixed width in bytes.  One pass
    computes every column; the result is unpivoted to one row per column.
    """
    aggs = []
    for name, width in columns.items():
        c = F.col(name).cast("bigint")
        aggs += [
            F.count(c).alias(f"{name}__n"),
            (F.count(c) * width).alias(f"{name}__fixed"),
            F.coalesce(F.sum(varint_size(c)), F.lit(0)).cast("bigint").alias(f"{name}__var"),
        ]
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(name).alias("column"),
            F.col(f"{name}__n").alias("n"),
            F.col(f"{name}__fixed").cast("bigint").alias("fixed_bytes"),
            F.col(f"{name}__var").alias("varint_bytes"),
        )
        for name in columns
    ]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def keyed_counts(keys: DataFrame, items: DataFrame, key: str, out: str) -> DataFrame:
    """``bag_count`` for the keys of a table that may have further columns."""
    return bag_count(keys.select(key), items, key, out)
