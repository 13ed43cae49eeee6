"""Jobs over a recursive object-store listing (``object_listing``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linework.operators import listing
from linework.plans.tables import table

_LATEST = """
WITH latest AS (
  SELECT path, arg_max(struct_pack(modified_at := modified_at, size_bytes := size_bytes, is_dir := is_dir),
                       struct_pack(m := modified_at, s := size_bytes)) AS b
  FROM object_listing GROUP BY path
), e AS (
  SELECT path, b.modified_at AS modified_at, b.size_bytes AS size_bytes, b.is_dir AS is_dir FROM latest
)
"""

LISTING_FILE_SELECTION_SQL = _LATEST + r"""
SELECT path, size_bytes, modified_at FROM e
WHERE NOT is_dir AND NOT regexp_matches(path, '(^|/)[_.]')
  AND regexp_full_match(path, '.*\.(csv|tsv)') AND size_bytes > 1024
"""

DIRECTORY_SIZE_SUMMARY_SQL = _LATEST + r"""
SELECT regexp_extract(path, '^(.*)/[^/]*$', 1) AS directory, count(*) AS n_files,
       CAST(sum(size_bytes) AS BIGINT) AS total_bytes, max(modified_at) AS last_modified
FROM e WHERE NOT is_dir GROUP BY 1
"""

COMPACTION_CANDIDATES_SQL = _LATEST + r"""
SELECT regexp_extract(path, '^(.*)/[^/]*$', 1) AS directory, count(*) AS n_small,
       CAST(sum(size_bytes) AS BIGINT) AS small_bytes
FROM e WHERE NOT is_dir AND NOT regexp_matches(path, '(^|/)[_.]') AND size_bytes < 16777216
GROUP BY 1 HAVING count(*) >= 2
"""


def load_object_listing(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "object_listing")


def listing_file_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Visible CSV/TSV objects over 1 KiB, each path once."""
    return listing.select_files(load_object_listing(spark, folder))


def directory_size_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Files, bytes and latest modification per directory."""
    return listing.directory_summary(load_object_listing(spark, folder))


def compaction_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Directories with two or more visible files under 16 MiB."""
    return listing.compaction_candidates(load_object_listing(spark, folder))


DIRECTORY_GROWTH_BY_DAY_SQL = _LATEST + r"""
SELECT regexp_extract(path, '^(.*)/[^/]*$', 1) AS directory, CAST(modified_at AS DATE) AS day,
       count(*) AS n_files, CAST(sum(size_bytes) AS BIGINT) AS bytes
FROM e WHERE NOT is_dir GROUP BY 1, 2
"""


def directory_growth_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Files and bytes per directory and day of modification, to plan compaction ahead of growth."""
    return listing.growth_by_day(load_object_listing(spark, folder))


AVRO_CONVERSION_BACKLOG_SQL = r"""
WITH f AS (
  SELECT path, max(modified_at) AS modified_at, arg_max(size_bytes, struct_pack(m := modified_at, s := size_bytes)) AS size_bytes
  FROM object_listing WHERE NOT is_dir AND NOT regexp_matches(path, '(^|/)[_.]') GROUP BY path
), raw AS (
  SELECT regexp_extract(path, '^(.*)/[^/]*$', 1) AS dir, count(*) AS n_files, CAST(sum(size_bytes) AS BIGINT) AS total_bytes,
         max(modified_at) AS raw_modified
  FROM f WHERE regexp_full_match(path, '/[^/]+/warehouse/raw/cities/[^/]+/[^/]*') GROUP BY 1
), avro AS (
  SELECT regexp_replace(regexp_extract(path, '^(.*)/[^/]*$', 1), '^(/[^/]+/warehouse)/avro/', '\1/raw/') AS dir,
         max(modified_at) AS avro_modified
  FROM f WHERE regexp_full_match(path, '/[^/]+/warehouse/avro/cities/[^/]+/[^/]*') GROUP BY 1
)
SELECT dir AS raw_directory, n_files, total_bytes, raw_modified, avro_modified
FROM raw LEFT JOIN avro USING (dir) WHERE avro_modified IS NULL OR raw_modified > avro_modified
"""


def avro_conversion_backlog(
    spark: SparkSession, folder: str, source_area: str = "warehouse/raw/cities", converted_area: str = "warehouse/avro/cities"
) -> DataFrame:
    """City folders that a scheduled conversion to Avro has to do, or to do again."""
    return listing.conversion_backlog(load_object_listing(spark, folder), source_area, converted_area)


def storage_copy_plan(spark: SparkSession, folder: str, n_batches: int = 100) -> DataFrame:
    """Every stored object in one of equally heavy batches, to move a store in parallel."""
    return listing.copy_batches(load_object_listing(spark, folder), n_batches)
