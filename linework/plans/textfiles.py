"""Jobs over folders of real files: text files, wide track files and SequenceFiles.

Here ``folder`` is the tree of files itself, read recursively.  Each job
writes its text output to a new folder under the session's scratch root
and returns the rows behind it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from linework.operators import records, wordstats
from linework.plans.tables import report
from linework.session import new_run_dir
from linework.sources import lines, seqfile
from linework.sources.sinks import kv_line, read_kv_text


def _write_pairs(df: DataFrame, key: str, value: str, name: str) -> str:
    out = new_run_dir(df.sparkSession, name)
    df.select(kv_line(key, value).alias("value")).write.mode("errorifexists").text(out)
    return out


def words_in_lines(spark: SparkSession, folder: str) -> DataFrame:
    """(path, offset, n_words) of every line."""
    return wordstats.words_per_line(lines.read_positioned_lines(spark, folder))


def lines_with_words(spark: SparkSession, folder: str, threshold: int | str | None = 0) -> DataFrame:
    """Lines of more than ``threshold`` words, written as ``offset TAB n_words``."""
    kept = wordstats.chain(words_in_lines(spark, folder), lambda df: wordstats.more_words_than(df, threshold))
    _write_pairs(kept, "offset", "n_words", "word-filter")
    return kept


def line_length_counters(spark: SparkSession, folder: str) -> DataFrame:
    """One row counting lines of no, one to five and more words, taken while ``offset TAB n_words`` is written."""
    seen = Observation("line_length_counters")
    _write_pairs(wordstats.observe_buckets(words_in_lines(spark, folder), seen), "offset", "n_words", "words-per-line")
    names = ("lines_zero", "lines_one_to_five", "lines_six_plus")
    return spark.createDataFrame([tuple(seen.get[n] for n in names)], ", ".join(f"{n} bigint" for n in names))


def line_lengths_by_directory(spark: SparkSession, folder: str) -> DataFrame:
    """The same three counters for each directory."""
    return wordstats.buckets_by_directory(wordstats.words_per_line(lines.read_lines(spark, folder), keep=("path",)))


def wide_track_lines(
    spark: SparkSession, folder: str, on_error: str = "fail", observation: Observation | None = None
) -> DataFrame:
    """(file, offset, line, artist_id, artist_name) of wide track lines, written as ``offset TAB line``.

    A wide line without an integer artist id is rejected; ``observation``
    receives the numbers of ``kept`` and ``rejected`` lines.
    """
    seen = observation or Observation("wide_track_lines")
    positioned = lines.read_positioned_lines(spark, folder).withColumn("file", F.expr("substring(path, 2)"))
    _write_pairs(records.wide_tracks(positioned, on_error=on_error, observation=seen), "offset", "line", "wide-tracks")
    report("wide_track_lines", seen.get)
    kept = records.wide_tracks(positioned, on_error=on_error)
    return kept.select("file", "offset", "line", "artist_id", "artist_name")


def sequence_files_as_text(spark: SparkSession, folder: str) -> DataFrame:
    """(key, value) of SequenceFiles, dumped as ``key TAB value`` text and read back."""
    pairs = seqfile.read_pairs(spark, folder, with_file=False)
    out = _write_pairs(pairs, "key", "value", "sequence-text")
    kinds = [pairs.schema[c].dataType.simpleString() for c in ("key", "value")]
    return read_kv_text(spark, out, *kinds)
