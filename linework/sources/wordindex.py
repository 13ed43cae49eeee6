"""A stored word index: which files hold a word, how often, and how common it is.

The index is sorted by word, so looking a word up opens only the files of
the index that can hold it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.functions.text import TOKEN_PATTERN
from linework.session import new_run_dir
from linework.sources import indexed

COLUMNS = ["word", "path", "occurrences", "n_files"]


def build(texts: DataFrame, out: str, text: str = "text", n_files: int | None = None) -> DataFrame:
    """(word, path, occurrences, n_files) of all words in ``texts``, stored sorted under ``out``.

    ``texts`` holds the lines or whole contents of files with their
    ``path``.  Words end at space, tab, LF, CR and form feed and are taken
    as written.  ``n_files`` in the result says how many files hold the
    word; as an argument it fixes the number of index files.
    """
    spark = texts.sparkSession
    words = texts.select("path", F.explode(F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), F.lit(0))).alias("word"))
    path = new_run_dir(spark, "word-counts")
    words.groupBy("word", "path").agg(F.count(F.lit(1)).alias("occurrences")).write.parquet(path)
    counts = spark.read.parquet(path)
    holding = counts.groupBy("word").agg(F.count(F.lit(1)).alias("n_files"))
    indexed.build(counts.join(holding, "word").select(*COLUMNS), ["word", "path"], out, n_files)
    return spark.read.parquet(out)


def lookup(words: DataFrame, out: str) -> DataFrame:
    """The index rows of every word in ``words`` (column ``word``)."""
    return indexed.lookup(words.sparkSession, out, words, ["word"])
