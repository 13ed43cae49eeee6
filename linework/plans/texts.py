"""Jobs over the ``text_files`` table (one row per file: path, content)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.functions import token_count as tokens
from linework.operators import wordstats
from linework.plans.tables import table
from linework.session import new_run_dir
from linework.sources import wordindex

TOKEN_COUNT_SQL = (
    "SELECT path, CAST(len(regexp_extract_all(content, '[^ \\t\\n\\r\\f]+')) AS BIGINT) AS n_tokens FROM text_files"
)


def token_count(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens per file: runs of characters other than space, tab, LF, CR, form feed."""
    return table(spark, folder, "text_files").select("path", tokens("content").cast("bigint").alias("n_tokens"))


def content_lines(content: Column) -> Column:
    """The lines of a text: split at LF, CR or CRLF; a final terminator adds no line."""
    body = F.regexp_replace(content, "(\r\n|\r|\n)\\z", "")
    return F.when(content == "", F.array().cast("array<string>")).otherwise(F.split(body, "\r\n|\r|\n", -1))


def split_into_lines(df: DataFrame) -> DataFrame:
    """Stage: one row per line of each file's content, with its 0-based number."""
    return df.select("path", F.posexplode(content_lines(F.col("content"))).alias("line_no", "line"))


def count_words(df: DataFrame) -> DataFrame:
    """Stage: the number of words of each line."""
    return df.withColumn("n_words", tokens("line"))


def keep_wordy(threshold: int = 0):
    """Stage factory: keep lines with more than ``threshold`` words."""

    def stage(df: DataFrame) -> DataFrame:
        return wordstats.more_words_than(df, threshold)

    return stage


CHAINED_TRANSFORMS_SQL = r"""
WITH f AS (
  SELECT path, CASE WHEN content = '' THEN []::VARCHAR[]
                    ELSE string_split_regex(regexp_replace(content, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n') END AS ls
  FROM text_files
), l AS (SELECT path, unnest(ls) AS line, unnest(range(len(ls))) AS line_no FROM f)
SELECT path, CAST(line_no AS INTEGER) AS line_no, CAST(len(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS INTEGER) AS n_words
FROM l WHERE len(regexp_extract_all(line, '[^ \t\n\r\f]+')) > 0
"""


def chained_transforms(spark: SparkSession, folder: str, threshold: int = 0) -> DataFrame:
    """Split files into lines, count words, keep wordy lines: three stages, one pass."""
    out = wordstats.chain(
        table(spark, folder, "text_files"), split_into_lines, count_words, keep_wordy(threshold)
    )
    return out.select("path", "line_no", "n_words")


WORD_FILE_INDEX_SQL = r"""
WITH w AS (
  SELECT path, unnest(regexp_extract_all(content, '[^ \t\n\r\f]+')) AS word
  FROM text_files WHERE NOT regexp_matches(path, '(^|/)[_.]')
)
SELECT word, path, count(*) AS occurrences, count(*) OVER (PARTITION BY word) AS n_files FROM w GROUP BY word, path
"""


def word_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Build the word index over all text files that aren't hidden, and read it whole."""
    texts = table(spark, folder, "text_files").where(~F.col("path").rlike("(^|/)[_.]"))
    return wordindex.build(texts, new_run_dir(spark, "word-index"), "content")
