"""Words per line, word-count filters and line counters.

A word is a maximal run of characters other than space, tab, LF, CR
and form feed.  Counting and filtering are stages of one pass; the
bucket counters ride on the pass that writes the per-line counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from linework.functions import token_count


def words_per_line(lines: DataFrame, line: str = "line", keep: tuple[str, ...] = ("path", "offset")) -> DataFrame:
    """One row per line with ``n_words``, lines of no words included."""
    return lines.select(*keep, token_count(line).alias("n_words"))


def more_words_than(counted: DataFrame, threshold: int | str | None = 0) -> DataFrame:
    """Lines with ``n_words`` strictly above ``threshold`` (0 when unset or empty)."""
    t = 0 if threshold in (None, "") else int(threshold)
    return counted.where(F.col("n_words") > t)


def bucket_columns(n_words: Column, overlap_zero: bool = False) -> list[Column]:
    """Counts of lines with 0, 1 to 5 and 6+ words.

    ``overlap_zero`` reproduces the older counter that also booked
    zero-word lines as six-plus.
    """
    six_plus = n_words > 5
    if overlap_zero:
        six_plus = six_plus | (n_words == 0)
    return [
        F.count_if(n_words == 0).alias("lines_zero"),
        F.count_if(n_words.between(1, 5)).alias("lines_one_to_five"),
        F.count_if(six_plus).alias("lines_six_plus"),
    ]


def observe_buckets(counted: DataFrame, observation: Observation, overlap_zero: bool = False) -> DataFrame:
    """``counted`` with the bucket counters attached, filled by its next action."""
    return counted.observe(observation, *bucket_columns(F.col("n_words"), overlap_zero))


def buckets_by_directory(counted: DataFrame, path: str = "path") -> DataFrame:
    """Bucket counts per directory (the path up to its last ``/``)."""
    directory = F.regexp_extract(F.col(path), r"(?s)^(.*)/[^/]*$", 1)
    return counted.groupBy(directory.alias("directory")).agg(*bucket_columns(F.col("n_words")))


def chain(df: DataFrame, *stages) -> DataFrame:
    """Apply per-record stages in order; Catalyst fuses them into one pass."""
    for stage in stages:
        df = df.transform(stage)
    return df
