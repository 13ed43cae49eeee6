"""Jobs over wide tab-separated track lines (``track_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.operators import records
from linework.plans.tables import report, table
from linework.session import new_run_dir


def load_track_lines(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "track_lines").select("seq", "file", "line")


_FIELDS = "string_split(line, chr(9))"
_INT32 = "CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END"

TSV_WIDTH_FILTER_SQL = f"SELECT seq, file, line FROM track_lines WHERE len({_FIELDS}) >= 52"


def tsv_width_filter(spark: SparkSession, folder: str, min_width: int = 52) -> DataFrame:
    """Track lines with at least ``min_width`` tab-separated fields, unchanged."""
    return records.tsv_width_filter(load_track_lines(spark, folder), min_width=min_width)


TSV_FIELD_EXTRACT_SQL = (
    f"SELECT seq, file, {_INT32} AS artist_id, f[14] AS artist_name "
    f"FROM (SELECT seq, file, {_FIELDS} AS f FROM track_lines) WHERE len(f) >= 52"
)


def tsv_field_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Artist id (INT or NULL) and artist name of wide track lines."""
    wide = records.tsv_fields(records.tsv_width_filter(load_track_lines(spark, folder)))
    return wide.select("seq", "file", "artist_id", "artist_name")


TSV_BAD_ID_QUARANTINE_SQL = (
    f"SELECT seq, file, f[3] AS artist_field "
    f"FROM (SELECT seq, file, {_FIELDS} AS f FROM track_lines) WHERE len(f) >= 52 AND ({_INT32}) IS NULL"
)


def tsv_bad_id_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Wide track lines with a non-integer artist id, written to a quarantine folder."""
    bad = records.tsv_bad_ids(load_track_lines(spark, folder)).select("seq", "file", "artist_field", "line")
    out = new_run_dir(spark, "track-quarantine")
    bad.write.mode("errorifexists").parquet(out)
    back = spark.read.parquet(out)
    report("tsv_bad_id_quarantine", {"quarantined": back.count()})
    return back.select("seq", "file", "artist_field")


ARTIST_TRACK_COUNTS_SQL = (
    f"SELECT {_INT32} AS artist_id, count(*) AS tracks, count(DISTINCT f[14]) AS n_names "
    f"FROM (SELECT {_FIELDS} AS f FROM track_lines) WHERE len(f) >= 52 AND ({_INT32}) IS NOT NULL GROUP BY 1"
)


def artist_track_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Kept wide track lines per artist id and the distinct spellings of its name.

    Distinct names are counted as a second aggregate over (id, name)
    pairs, so a hot artist id costs one partial row per name per task.
    """
    kept = records.wide_tracks(load_track_lines(spark, folder), on_error="drop")
    per_name = kept.groupBy("artist_id", "artist_name").agg(F.count(F.lit(1)).alias("_n"))
    return per_name.groupBy("artist_id").agg(
        F.sum("_n").alias("tracks"), F.count(F.lit(1)).alias("n_names")
    )
