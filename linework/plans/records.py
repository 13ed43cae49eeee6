"""Jobs over the typed ``city_records`` table: totals, maxima, counts,
layouts, sinks, Avro conversion and user-defined functions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from linework import functions as fn
from linework.functions import upper
from linework.operators import aggregates, joins, layout, nearest, records, tiles, udfs
from linework.operators.policy import keep_where
from linework.plans.cities import CITY_COLUMNS_SQL, load_city_lines, load_country_lines
from linework.plans.tables import report, table
from linework.session import new_run_dir
from linework.sources import avro, sinks


def load_city_records(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "city_records")


# ---- totals and profiles --------------------------------------------------------

GROUPED_SUM_SQL = """
SELECT countryCode, regionCode, CAST(sum(population) AS BIGINT) AS population
FROM city_records GROUP BY countryCode, regionCode
"""


def grouped_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Population per (countryCode, regionCode), partial sums before the shuffle."""
    return aggregates.grouped_sum(load_city_records(spark, folder), ["countryCode", "regionCode"], "population")


COUNTRY_CITY_PROFILE_SQL = """
SELECT countryCode, count(*) AS n_rows, count(population) AS n_with_population,
       max(population) AS max_population, CAST(sum(population) AS BIGINT) AS total_population
FROM city_records GROUP BY countryCode
"""


def country_city_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, rows with a population, largest and total population per code."""
    return aggregates.group_profile(load_city_records(spark, folder))


REQUIRED_FIELDS_RECORDS_SQL = "SELECT countryCode, population FROM city_records WHERE population IS NOT NULL"


def required_fields_records(spark: SparkSession, folder: str) -> DataFrame:
    """(countryCode, population) of records with a population."""
    return records.required_records(load_city_records(spark, folder))


BAG_COUNT_SQL = """
WITH codes AS (
  SELECT DISTINCT f[1] AS countryCode FROM (SELECT string_split(line, ',') AS f FROM country_lines) WHERE len(f) >= 2
)
SELECT c.countryCode, count(r.countryCode) AS n_cities
FROM codes c LEFT JOIN city_records r ON r.countryCode = c.countryCode GROUP BY c.countryCode
"""


def bag_count(spark: SparkSession, folder: str) -> DataFrame:
    """City records per listed country code, 0 for codes without records."""
    codes = joins.lookup_last_wins(load_country_lines(spark, folder)).select("countryCode")
    return aggregates.keyed_counts(codes, load_city_records(spark, folder), "countryCode", "n_cities")


LONG_MAX_SQL = "SELECT countryCode, max(population) AS max_population FROM city_records GROUP BY countryCode"


def long_max(spark: SparkSession, folder: str) -> DataFrame:
    """Largest population per code, exact in 64 bits."""
    return aggregates.long_max(load_city_records(spark, folder), "countryCode", "population", "max_population")


BIGINT_MAX_SQL = (
    "SELECT max(population) AS max_population, CAST(max(regionCode) AS BIGINT) AS max_region FROM city_records"
)


def bigint_max(spark: SparkSession, folder: str) -> DataFrame:
    """SQL maxima of population and regionCode over all records."""
    return aggregates.global_max(
        load_city_records(spark, folder), {"max_population": "population", "max_region": "regionCode"}
    )


ENCODED_SIZE_PROFILE_SQL = """
WITH v AS (
  SELECT 'regionCode' AS "column", 4 AS width, CAST(regionCode AS BIGINT) AS v FROM city_records
  UNION ALL SELECT 'population', 8, population FROM city_records
)
SELECT "column", count(v) AS n, CAST(count(v) * max(width) AS BIGINT) AS fixed_bytes,
       CAST(coalesce(sum(CASE WHEN v BETWEEN -112 AND 127 THEN 1
                     ELSE 1 + (length(hex(CASE WHEN v < 0 THEN -(v + 1) ELSE v END)) + 1) // 2 END), 0) AS BIGINT)
         AS varint_bytes
FROM v GROUP BY "column"
"""


def encoded_size_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Fixed-width against variable-length bytes of regionCode and population."""
    return aggregates.encoded_size_profile(load_city_records(spark, folder), {"regionCode": 4, "population": 8})


# ---- upper case: built-in, SQL-registered and user Python function ---------------

UPPER_FIRST_FIELD_SQL = (
    "SELECT cityFullName, upper(replace(cityFullName, 'ß', 'ss')) AS upper "
    "FROM (SELECT DISTINCT cityFullName FROM city_records)"
)


def upper_first_field(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct full city name with its full Unicode upper case."""
    names = load_city_records(spark, folder).select("cityFullName").distinct()
    return names.select("cityFullName", upper("cityFullName").alias("upper"))


UDF_SCALAR_SQL = (
    "SELECT cityFullName, upper(replace(cityFullName, 'ß', 'ss')) AS via_dataflow, "
    "upper(replace(cityFullName, 'ß', 'ss')) AS via_sql FROM (SELECT DISTINCT cityFullName FROM city_records)"
)


def udf_scalar(spark: SparkSession, folder: str) -> DataFrame:
    """A user Python function registered once and called from a dataflow and from SQL."""
    fn = udfs.register_python_upper(spark, "user_upper")
    names = load_city_records(spark, folder).select("cityFullName").distinct()
    view = f"city_names_upper_{abs(hash(folder)) % 10**8}"
    names.select("cityFullName", fn("cityFullName").alias("via_dataflow")).createOrReplaceTempView(view)
    return spark.sql(f"SELECT cityFullName, via_dataflow, user_upper(cityFullName) AS via_sql FROM {view}")


UDAF_ALGEBRAIC_SQL = "SELECT countryCode, count(*) AS n FROM city_records GROUP BY countryCode"


def udaf_algebraic(spark: SparkSession, folder: str) -> DataFrame:
    """Row count per code by a three-step user aggregate with per-task partials."""
    return udfs.algebraic_aggregate(
        load_city_records(spark, folder),
        "countryCode",
        "population",
        initial=udfs.count_initial,
        merge=udfs.count_merge,
        final=udfs.identity,
        partial_type="bigint",
        result_type="bigint",
        out="n",
    )


UDAF_ACCUMULATOR_SQL = LONG_MAX_SQL


def udaf_accumulator(spark: SparkSession, folder: str) -> DataFrame:
    """Largest population per code by a user aggregate fed in chunks."""
    return udfs.chunked_aggregate(
        load_city_records(spark, folder),
        "countryCode",
        "population",
        start=udfs.max_start,
        step=udfs.max_step,
        finish=udfs.identity,
        result_type="bigint",
        out="max_population",
    )


UDAF_SQL_SQL = (
    "SELECT countryCode, CAST(max(regionCode) AS BIGINT) AS max_region FROM city_records GROUP BY countryCode"
)


def udaf_sql(spark: SparkSession, folder: str) -> DataFrame:
    """``bigint_max`` registered for SQL and called per code.

    The SQL runs the aggregate in two levels: first per code and read
    task (bounding every group by the task's input), then per code over
    those partial maxima, so a hot code never becomes one huge group.
    """
    udfs.register_bigint_max(spark, "bigint_max")
    view = f"city_records_{abs(hash(folder)) % 10**8}"
    load_city_records(spark, folder).createOrReplaceTempView(view)
    return spark.sql(
        f"""
        SELECT countryCode, bigint_max(part_max) AS max_region
        FROM (
          SELECT countryCode, bigint_max(CAST(regionCode AS BIGINT)) AS part_max
          FROM (SELECT countryCode, regionCode, spark_partition_id() AS part FROM {view})
          GROUP BY countryCode, part
        )
        GROUP BY countryCode
        """
    )


# ---- layouts and sinks ------------------------------------------------------------


def secondary_sort(spark: SparkSession, folder: str) -> DataFrame:
    """Records laid out by code, population descending (NULLs last), with ``pos``."""
    return layout.secondary_sort(load_city_records(spark, folder), "countryCode", "population")


def key_sorted_output(spark: SparkSession, folder: str, n_files: int = 3) -> DataFrame:
    """Population totals written to ``n_files`` hash-spread files, each sorted by code."""
    totals = avro.population_total(load_city_records(spark, folder))
    laid = layout.hash_sorted_parts(totals, "countryCode", n_files).checkpoint(eager=True)
    out = new_run_dir(spark, "key-sorted")
    laid.select(sinks.kv_line("countryCode", "population").alias("value")).write.mode("errorifexists").text(out)
    return laid.select("countryCode", "population", "part", "pos")


KV_TEXT_SINK_SQL = (
    "SELECT countryCode || chr(9) || coalesce(CAST(population AS VARCHAR), '') AS line FROM city_records"
)


def kv_text_sink(spark: SparkSession, folder: str) -> DataFrame:
    """countryCode TAB population, one part file per task, read back as lines."""
    out = new_run_dir(spark, "kv-text")
    sinks.write_kv_text(load_city_records(spark, folder), "countryCode", "population", out)
    return spark.read.text(out).select(F.col("value").alias("line"))


# ---- Avro --------------------------------------------------------------------------

AVRO_SCAN_SQL = "SELECT countryCode, cityName, population, 'avro' AS source FROM city_records"


def avro_scan(spark: SparkSession, folder: str) -> DataFrame:
    """City records through Avro, read with a narrower reader schema plus a default field."""
    out = new_run_dir(spark, "city-avro")
    avro.write_avro(load_city_records(spark, folder), out, avro.CITY_SCHEMA)
    reader = avro.with_default_field(avro.CITY_SCHEMA, ["countryCode", "cityName", "population"], "source", "avro")
    return avro.read_avro(spark, out, reader)


AVRO_POPULATION_TOTAL_SQL = (
    "SELECT countryCode, CAST(sum(population) AS BIGINT) AS population FROM city_records "
    "WHERE population IS NOT NULL GROUP BY countryCode"
)


def avro_population_total(spark: SparkSession, folder: str) -> DataFrame:
    """Total non-NULL population per code from Avro, written in code order to one file."""
    run = new_run_dir(spark, "avro-total")
    avro.write_avro(load_city_records(spark, folder), f"{run}/avro", avro.CITY_SCHEMA)
    totals = avro.population_total(avro.read_avro(spark, f"{run}/avro", avro.CITY_SCHEMA))
    sinks.write_sorted_single_file(totals, "countryCode", "population", f"{run}/totals")
    back = sinks.read_kv_text(spark, f"{run}/totals", "string", "bigint", split_at="last")
    return back.select(F.col("key").alias("countryCode"), F.col("value").alias("population"))


def country_csv_to_avro(spark: SparkSession, folder: str, observation: Observation | None = None) -> DataFrame:
    """Country lines of exactly two fields written as uncompressed Avro.

    ``observation`` receives the numbers of ``kept`` and ``rejected`` lines,
    counted in the pass that writes the Avro.
    """
    lines = load_country_lines(spark, folder)
    obs = observation or Observation("country_csv_to_avro")
    widths = lines.withColumn("_n", F.size(fn.split_drop_trailing("line"))).observe(
        obs, F.count_if(F.col("_n") == 2).alias("kept"), F.count_if(F.col("_n") != 2).alias("rejected")
    )
    out = new_run_dir(spark, "country-avro")
    avro.write_avro(records.parse_country(widths), out, avro.COUNTRY_SCHEMA)
    report("country_csv_to_avro", obs.get)
    return records.parse_country(lines)


CITY_CSV_TO_AVRO_SQL = (
    "SELECT countryCode, cityName, cityFullName, regionCode, population, latitude, longitude FROM ("
    + CITY_COLUMNS_SQL.format(keep="")
    + ") WHERE reason IS NULL"
)


def _city_avro(spark: SparkSession, folder: str, out: str, on_error: str, observation: Observation | None) -> dict:
    """Typed city lines to Avro; counts from the same pass."""
    obs = observation or Observation("city_csv_to_avro")
    classified = records.classify_cities(load_city_lines(spark, folder)).observe(
        obs,
        F.count_if(F.col("reason").isNull()).alias("kept"),
        F.count_if(F.col("reason") == "width").alias("dropped"),
        F.count_if(F.col("reason") == "integer").alias("rejected"),
    )
    reason = F.col("reason")
    kept = keep_where(classified, reason.isNull(), reason == "integer", on_error, F.col("_line"))
    avro.write_avro(kept, out, avro.CITY_SCHEMA)
    return obs.get


def city_csv_to_avro(
    spark: SparkSession, folder: str, on_error: str = "fail", observation: Observation | None = None
) -> DataFrame:
    """City lines typed into Avro city records, read back.

    Lines of another width are dropped.  A non-integer number in an integer
    column stops the job under ``fail`` and is skipped under ``drop``.
    ``observation`` receives the numbers of ``kept``, ``dropped`` and
    ``rejected`` lines.
    """
    out = new_run_dir(spark, "city-csv-avro")
    report("city_csv_to_avro", _city_avro(spark, folder, out, on_error, observation))
    return avro.read_avro(spark, out, avro.CITY_SCHEMA)


CITY_CSV_AVRO_TOTAL_SQL = (
    "SELECT countryCode, CAST(sum(population) AS BIGINT) AS population FROM (" + CITY_CSV_TO_AVRO_SQL + ") "
    "WHERE population IS NOT NULL GROUP BY countryCode"
)


def city_csv_avro_total(
    spark: SparkSession, folder: str, on_error: str = "fail", observation: Observation | None = None
) -> DataFrame:
    """City lines to Avro as in ``city_csv_to_avro``, then total non-NULL population per code from that Avro."""
    run = new_run_dir(spark, "city-avro-total")
    report("city_csv_avro_total", _city_avro(spark, folder, f"{run}/avro", on_error, observation))
    totals = avro.population_total(avro.read_avro(spark, f"{run}/avro", avro.CITY_SCHEMA))
    sinks.write_sorted_single_file(totals, "countryCode", "population", f"{run}/totals")
    back = sinks.read_kv_text(spark, f"{run}/totals", "string", "bigint", split_at="last")
    return back.select(F.col("key").alias("countryCode"), F.col("value").alias("population"))


NEAREST_LARGE_CITY_SQL = """
WITH r AS (
  SELECT row_number() OVER () AS id, * FROM city_records
  WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT isnan(latitude) AND NOT isnan(longitude)
), d AS (
  SELECT r.id, r.countryCode, r.cityName, r.latitude, r.longitude, c.countryCode AS large_country, c.cityName AS large_city,
         2 * 6371 * asin(least(1, sqrt(
           pow(sin(radians(c.latitude::DOUBLE - r.latitude::DOUBLE) / 2), 2)
           + cos(radians(r.latitude::DOUBLE)) * cos(radians(c.latitude::DOUBLE))
           * pow(sin(radians(c.longitude::DOUBLE - r.longitude::DOUBLE) / 2), 2)))) AS distance_km
  FROM r LEFT JOIN r c ON c.population >= 100000
)
SELECT * EXCLUDE (id, place) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY distance_km, large_country, large_city) AS place FROM d
) WHERE place = 1
"""


def nearest_large_city(spark: SparkSession, folder: str, min_population: int = 100_000) -> DataFrame:
    """Every city record on the map with the nearest large city and its great-circle distance."""
    cities = load_city_records(spark, folder).select("countryCode", "cityName", "latitude", "longitude", "population")
    large = cities.where(F.col("population") >= min_population)
    names = {"countryCode": "large_country", "cityName": "large_city"}
    return nearest.with_nearest(cities.drop("population"), large, names)


CITY_MAP_TILES_SQL = """
WITH r AS (
  SELECT DISTINCT * FROM city_records
  WHERE latitude::DOUBLE BETWEEN -85.0511 AND 85.0511 AND longitude BETWEEN -180 AND 180
    AND NOT isnan(latitude) AND NOT isnan(longitude)
), t AS (
  SELECT zoom::INTEGER AS zoom, r.*,
         TRY_CAST(floor(pow(2, zoom) * ((CASE WHEN longitude = 180 THEN -180 ELSE longitude END)::DOUBLE + 180) / 360) AS INTEGER) AS x,
         TRY_CAST(floor(pow(2, zoom) * (1 - asinh(tan(radians(latitude::DOUBLE))) / pi()) / 2) AS INTEGER) AS y
  FROM r, range(13) z(zoom)
), o AS (
  SELECT *, row_number() OVER (PARTITION BY zoom, x, y ORDER BY population DESC NULLS LAST, countryCode, cityName) AS place,
         count(*) OVER (PARTITION BY zoom, x, y) AS n_cities,
         CAST(sum(population) OVER (PARTITION BY zoom, x, y) AS BIGINT) AS total
  FROM t
)
SELECT zoom, x, y, n_cities, total AS population, countryCode AS label_country, cityName AS label_city FROM o WHERE place = 1
"""


def city_map_tiles(spark: SparkSession, folder: str, max_zoom: int = 12) -> DataFrame:
    """Cities per map tile at every zoom level, each tile named after its largest city."""
    return tiles.map_tiles(load_city_records(spark, folder), max_zoom)
