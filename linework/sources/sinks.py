"""Text sinks: unescaped ``key TAB value`` lines, optionally hashed and sorted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def kv_line(key: str, value: str):
    """``key TAB value`` as text; NULL becomes the empty string, nothing escaped."""
    return F.concat(_text(key), F.lit("\t"), _text(value))


def _text(c: str):
    return F.coalesce(F.col(c).cast("string"), F.lit(""))


def write_kv_text(
    df: DataFrame,
    key: str,
    value: str,
    out: str,
    n_files: int | None = None,
    hash_by_key: bool = False,
    sort_by_key: bool = False,
) -> None:
    """Write ``key TAB value`` lines to a new folder; fail if it exists.

    * no options: one part file per writing task, rows as they come;
    * ``n_files`` with ``hash_by_key``: each key in exactly one of
      ``n_files`` files by a hash of the key;
    * ``n_files=1`` with ``sort_by_key``: one totally ordered file;
    * ``sort_by_key``: each file sorted by key.
    """
    frame = df
    if n_files is not None and hash_by_key:
        frame = frame.repartition(n_files, key)
    elif n_files is not None:
        frame = frame.repartition(n_files)
    if sort_by_key:
        frame = frame.sortWithinPartitions(key)
    frame.select(kv_line(key, value).alias("value")).write.mode("errorifexists").text(out)


def write_sorted_single_file(df: DataFrame, key: str, value: str, out: str) -> None:
    """All rows in key order in one file (for small, aggregated results)."""
    write_kv_text(df, key, value, out, n_files=1, sort_by_key=True)


def read_kv_text(
    spark: SparkSession, path: str, key_type: str = "string", value_type: str = "string", split_at: str = "first"
) -> DataFrame:
    """Lines of ``key TAB value`` files split at one tab and cast.

    Split at the ``first`` tab when the key cannot hold a tab (a number)
    and at the ``last`` tab when the value cannot (a number after a name).
    """
    line = F.col("value")
    if split_at == "first":
        key, value = F.substring_index(line, "\t", 1), F.regexp_extract(line, "(?s)^[^\t]*\t(.*)$", 1)
    elif split_at == "last":
        key, value = F.regexp_extract(line, "(?s)^(.*)\t[^\t]*$", 1), F.substring_index(line, "\t", -1)
    else:
        raise ValueError(f"split_at must be 'first' or 'last', got {split_at!r}")
    return spark.read.text(path).select(_typed(key, key_type).alias("key"), _typed(value, value_type).alias("value"))


def _typed(text, spark_type: str):
    """Text as ``spark_type``; the empty text of a non-string type is NULL."""
    if spark_type == "string":
        return text
    return F.when(text != "", text.cast(spark_type))
