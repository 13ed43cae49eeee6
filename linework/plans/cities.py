"""City and country jobs over the landed ``country_lines`` / ``city_lines``
tables (one row per line of a landed file) and the typed ``city_records``.

Table rows are turned into the lines a file reader would see (a
trailing CR belongs to a CRLF terminator) before any rule applies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from linework import functions as fn
from linework.functions import upper
from linework.operators import joins, records
from linework.plans.tables import report, table
from linework.session import new_run_dir
from linework.sources import avro, sinks
from linework.streaming.rules import valid_stream_line


def load_country_lines(spark: SparkSession, folder: str) -> DataFrame:
    return records.landed_lines(table(spark, folder, "country_lines").select("seq", "line"))


def load_city_lines(spark: SparkSession, folder: str, *cols: str) -> DataFrame:
    return records.landed_lines(table(spark, folder, "city_lines").select(*cols, "line"))


# ---- the two population joins --------------------------------------------------

POPULATION_BY_NAME_SQL = r"""
WITH lookup AS (
  SELECT f[1] AS code, arg_max(f[2], seq) AS name
  FROM (SELECT seq, string_split(line, ',') AS f FROM country_lines)
  WHERE len(f) >= 2 GROUP BY f[1]
), facts AS (
  SELECT f[1] AS code, CAST(f[5] AS BIGINT) AS pop
  FROM (SELECT string_split(regexp_replace(line, '\r$', ''), ',') AS f FROM city_lines)
  WHERE len(f) >= 5 AND f[1] <> '' AND f[5] <> ''
    AND regexp_full_match(f[5], '[+-]?[0-9]+') AND TRY_CAST(f[5] AS BIGINT) IS NOT NULL
)
SELECT coalesce(l.name, f.code) AS country, CAST(sum(f.pop) AS BIGINT) AS population
FROM facts f LEFT JOIN lookup l ON f.code = l.code
GROUP BY 1
"""


def country_population_by_name(
    spark: SparkSession, folder: str, on_error: str = "fail", observation: Observation | None = None
) -> DataFrame:
    """Total city population per country name (lookup copied to every task).

    Writes ``country TAB population`` to three files hashed by country and
    sorted within each file, then returns the written rows.  A rejected
    line stops the job under ``fail``; ``observation`` receives the counts
    of lines used and left out.
    """
    obs = observation or Observation("population_by_name")
    result = joins.population_by_name(
        load_country_lines(spark, folder), load_city_lines(spark, folder), on_error, observation=obs
    )
    out = new_run_dir(spark, "population-by-name")
    sinks.write_kv_text(result, "country", "population", out, n_files=3, hash_by_key=True, sort_by_key=True)
    report("country_population_by_name", obs.get)
    back = sinks.read_kv_text(spark, out, "string", "bigint", split_at="last")
    return back.select(F.col("key").alias("country"), F.col("value").alias("population"))


POPULATION_BY_CODE_SQL = r"""
WITH dim AS (
  SELECT f[1] AS countryCode, arg_max(f[2], seq) AS country
  FROM (SELECT seq, string_split(line, ',') AS f FROM country_lines)
  WHERE len(f) >= 2 GROUP BY f[1]
), facts AS (
  SELECT f[1] AS code, len(f) AS n, f[5] AS pop
  FROM (SELECT string_split(regexp_replace(line, '\r$', ''), ',') AS f FROM city_lines)
), totals AS (
  SELECT code, sum(CAST(pop AS BIGINT)) AS total
  FROM facts
  WHERE n >= 5 AND pop <> '' AND regexp_full_match(pop, '[+-]?[0-9]+')
    AND TRY_CAST(pop AS BIGINT) IS NOT NULL
  GROUP BY code
)
SELECT d.countryCode, d.country, CAST(coalesce(t.total, 0) AS BIGINT) AS population
FROM dim d LEFT JOIN totals t ON d.countryCode = t.code
"""


def _population_by_code(spark: SparkSession, folder: str, on_error: str = "drop", observation=None) -> DataFrame:
    return joins.population_by_code(
        load_country_lines(spark, folder), load_city_lines(spark, folder), on_error, observation=observation
    )


def country_population_by_code(
    spark: SparkSession, folder: str, on_error: str = "fail", observation: Observation | None = None
) -> DataFrame:
    """Population per listed country code with its name; 0 without cities.

    Writes ``country TAB population`` in code order to one file and
    returns the (checkpointed) rows behind it.  A rejected line stops the
    job under ``fail``; ``observation`` receives the counts of lines used
    and left out.
    """
    obs = observation or Observation("population_by_code")
    result = _population_by_code(spark, folder, on_error, obs).checkpoint(eager=True)
    out = new_run_dir(spark, "population-by-code")
    ordered = result.orderBy("countryCode").coalesce(1)
    ordered.select(sinks.kv_line("country", "population").alias("value")).write.mode("errorifexists").text(out)
    report("country_population_by_code", obs.get)
    return result


JOIN_RULE_DIFFERENCES_SQL = (
    "WITH a AS (" + POPULATION_BY_NAME_SQL + "), b0 AS (" + POPULATION_BY_CODE_SQL + "), "
    "b AS (SELECT country, CAST(sum(population) AS BIGINT) AS population FROM b0 GROUP BY country) "
    "SELECT coalesce(a.country, b.country) AS country, a.population AS by_name, b.population AS by_code "
    "FROM a FULL OUTER JOIN b ON a.country = b.country "
    "WHERE a.population IS DISTINCT FROM b.population"
)


def join_rule_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Country names whose totals differ between the name join and the code join."""
    a = joins.population_by_name(load_country_lines(spark, folder), load_city_lines(spark, folder), "drop")
    b = (
        _population_by_code(spark, folder, "drop")
        .groupBy("country")
        .agg(F.sum("population").alias("by_code"))
    )
    j = a.withColumnRenamed("population", "by_name").join(b, "country", "full_outer")
    return j.where(~F.col("by_name").eqNullSafe(F.col("by_code"))).select("country", "by_name", "by_code")


COUNTRY_TOTAL_UPPER_NAMES_SQL = (
    "SELECT upper(replace(country, 'ß', 'ss')) AS country, CAST(sum(population) AS BIGINT) AS population "
    "FROM (" + POPULATION_BY_NAME_SQL + ") GROUP BY 1"
)


def country_total_upper_names(spark: SparkSession, folder: str) -> DataFrame:
    """Population per upper-cased country name, so case variants merge."""
    lookup = joins.lookup_last_wins(load_country_lines(spark, folder))
    lookup = lookup.withColumn("countryName", upper("countryName"))
    facts = joins.city_facts(load_city_lines(spark, folder))
    rejected, counted = joins.by_name_rules(facts)
    facts = facts.where(~rejected & counted).select(
        F.col("code").alias("countryCode"), F.col("pop").alias("population")
    )
    named = joins.broadcast_lookup_join(facts, lookup).withColumn("country", upper("country"))
    return named.groupBy("country").agg(F.sum("population").alias("population"))


# ---- lookup, facts and their join ---------------------------------------------

LOOKUP_LAST_WINS_SQL = r"""
SELECT f[1] AS countryCode, arg_max(f[2], seq) AS countryName
FROM (SELECT seq, string_split(line, ',') AS f FROM country_lines)
WHERE len(f) >= 2 GROUP BY f[1]
"""


def lookup_last_wins(spark: SparkSession, folder: str) -> DataFrame:
    """Country code to name, the last line winning for a repeated code."""
    return joins.lookup_last_wins(load_country_lines(spark, folder))


DUPLICATE_COUNTRY_CODES_SQL = r"""
SELECT f[1] AS countryCode, count(*) AS n_lines, arg_min(f[2], seq) AS first_name,
       arg_max(f[2], seq) AS last_name
FROM (SELECT seq, string_split(line, ',') AS f FROM country_lines)
WHERE len(f) >= 2 GROUP BY f[1] HAVING count(*) > 1
"""


def duplicate_country_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes defined on several lines, with the first and the winning name."""
    return joins.duplicate_codes(load_country_lines(spark, folder))


REQUIRED_FIELDS_FILTER_SQL = r"""
SELECT seq, f[1] AS countryCode, f[5] AS population
FROM (SELECT seq, string_split(regexp_replace(line, '\r$', ''), ',') AS f FROM city_lines)
WHERE len(f) >= 5 AND f[1] <> '' AND f[5] <> ''
"""


def required_fields_filter(spark: SparkSession, folder: str) -> DataFrame:
    """(seq, code, population text) of city lines with both fields filled."""
    return records.required_fields(load_city_lines(spark, folder, "seq"), keep=("seq",))


BROADCAST_LOOKUP_JOIN_SQL = (
    "WITH facts AS (" + REQUIRED_FIELDS_FILTER_SQL + "), lookup AS (" + LOOKUP_LAST_WINS_SQL + ") "
    "SELECT f.seq, f.countryCode, coalesce(l.countryName, f.countryCode) AS country, f.population "
    "FROM facts f LEFT JOIN lookup l ON f.countryCode = l.countryCode"
)


def broadcast_lookup_join(spark: SparkSession, folder: str) -> DataFrame:
    """Each city fact with its country name; the lookup is copied to every task."""
    facts = records.required_fields(load_city_lines(spark, folder, "seq"), keep=("seq",))
    lookup = joins.lookup_last_wins(load_country_lines(spark, folder))
    return joins.broadcast_lookup_join(facts, lookup).select("seq", "countryCode", "country", "population")


TAGGED_UNION_SQL = r"""
SELECT f[1] AS key, 1 AS source, f[2] AS value
FROM (SELECT string_split(line, ',') AS f FROM country_lines) WHERE len(f) >= 2
UNION ALL
SELECT string_split(l, ',')[1] AS key, 2 AS source, l AS value
FROM (SELECT regexp_replace(line, '\r$', '') AS l FROM city_lines)
"""


def tagged_union(spark: SparkSession, folder: str) -> DataFrame:
    """Country (tag 1) and city (tag 2) lines as one (key, source, value) bag."""
    return records.tagged_union(
        {
            1: records.country_pairs(load_country_lines(spark, folder)),
            2: records.city_pairs(load_city_lines(spark, folder)),
        }
    )


# ---- parsing and rejects ------------------------------------------------------

# Java-style split dropping trailing empty fields, as DuckDB list expressions.
_DROP_TRAILING = (
    "CASE WHEN {l} = '' THEN [''] "
    "WHEN regexp_replace({l}, ',+$', '') = '' THEN []::VARCHAR[] "
    "ELSE string_split(regexp_replace({l}, ',+$', ''), ',') END"
)

PARSE_COUNTRY_SQL = (
    "SELECT seq, f[1] AS countryCode, f[2] AS countryName FROM (SELECT seq, "
    + _DROP_TRAILING.format(l="line")
    + " AS f FROM country_lines) WHERE len(f) = 2"
)


def parse_country(spark: SparkSession, folder: str) -> DataFrame:
    """(seq, code, name) of country lines with exactly two fields."""
    return records.parse_country(load_country_lines(spark, folder))


COUNTRY_REJECT_REPORT_SQL = (
    "SELECT seq, line, CAST(len(f) AS INTEGER) AS n_fields FROM (SELECT seq, line, "
    + _DROP_TRAILING.format(l="line")
    + " AS f FROM country_lines) WHERE len(f) <> 2"
)


def country_reject_report(spark: SparkSession, folder: str) -> DataFrame:
    """Country lines that conversion rejects, with their field count."""
    return records.country_rejects(load_country_lines(spark, folder))


_JAVA_DOUBLE_DUCK = (
    r"regexp_full_match({v}, '[\x00-\x20]*[+-]?(NaN|Infinity|((([0-9]+)(\.)?([0-9]*)([eE][+-]?[0-9]+)?)|"
    r"(\.([0-9]+)([eE][+-]?[0-9]+)?)|(((0[xX][0-9a-fA-F]+(\.)?)|(0[xX][0-9a-fA-F]*(\.)([0-9a-fA-F]+)))"
    r"[pP][+-]?[0-9]+))[fFdD]?)[\x00-\x20]*')"
)


def _duck_int(v: str, t: str) -> str:
    return f"CASE WHEN regexp_full_match({v}, '[+-]?[0-9]+') THEN TRY_CAST({v} AS {t}) END"


CITY_COLUMNS_SQL = (
    "SELECT {keep} f[1] AS countryCode, f[2] AS cityName, f[3] AS cityFullName, "
    + _duck_int("f[4]", "INTEGER") + " AS regionCode, "
    + _duck_int("f[5]", "BIGINT") + " AS population, "
    "CASE WHEN " + _JAVA_DOUBLE_DUCK.format(v="f[6]") + " THEN TRY_CAST(regexp_replace(trim(f[6]), '[fFdD]$', '') AS FLOAT) END AS latitude, "
    "CASE WHEN " + _JAVA_DOUBLE_DUCK.format(v="f[7]") + " THEN TRY_CAST(regexp_replace(trim(f[7]), '[fFdD]$', '') AS FLOAT) END AS longitude, "
    "CASE WHEN len(f) <> 7 THEN 'width' "
    "WHEN (" + _JAVA_DOUBLE_DUCK.format(v="f[4]") + " AND " + _duck_int("f[4]", "INTEGER") + " IS NULL) "
    "OR (" + _JAVA_DOUBLE_DUCK.format(v="f[5]") + " AND " + _duck_int("f[5]", "BIGINT") + " IS NULL) "
    "THEN 'integer' END AS reason, l AS line "
    "FROM (SELECT {keep} l, " + _DROP_TRAILING.format(l="l") + " AS f "
    "FROM (SELECT {keep} regexp_replace(line, '\\r$', '') AS l FROM city_lines))"
)

PARSE_CITY_SQL = (
    "SELECT seq, file, countryCode, cityName, cityFullName, regionCode, population, latitude, longitude "
    "FROM (" + CITY_COLUMNS_SQL.format(keep="seq, file,") + ") WHERE reason IS NULL"
)


def parse_city(spark: SparkSession, folder: str, on_error: str = "fail") -> DataFrame:
    """Typed city rows of seven-field lines, with seq and file."""
    return records.parse_city(load_city_lines(spark, folder, "seq", "file"), keep=("seq", "file"), on_error=on_error)


CITY_PARSE_QUARANTINE_SQL = (
    "SELECT seq, file, line, reason FROM (" + CITY_COLUMNS_SQL.format(keep="seq, file,") + ") WHERE reason IS NOT NULL"
)


def city_parse_quarantine(spark: SparkSession, folder: str, observation: Observation | None = None) -> DataFrame:
    """Rejected city lines with their reason; ``observation`` receives their number for each reason.

    Accepted rows are written as Avro with the city schema and rejected
    rows (with reasons) to a separate quarantine folder.  The lines are
    classified once (kept for both writes); the per-reason counts are
    gathered while the quarantine is written, and the quarantine rows are
    returned from what was written.
    """
    classified = records.classify_cities(load_city_lines(spark, folder, "seq", "file"), keep=("seq", "file")).persist()
    run = new_run_dir(spark, "city-quarantine")
    avro.write_avro(classified.where(F.col("reason").isNull()), f"{run}/accepted", avro.CITY_SCHEMA)
    obs = observation or Observation("city_parse_quarantine")
    rejected = classified.where(F.col("reason").isNotNull()).select(
        "seq", "file", F.col("_line").alias("line"), "reason"
    )
    rejected.observe(
        obs, F.count_if(F.col("reason") == "width").alias("width"), F.count_if(F.col("reason") == "integer").alias("integer")
    ).write.mode("errorifexists").parquet(f"{run}/quarantine")
    classified.unpersist()
    report("city_parse_quarantine", obs.get)
    return spark.read.parquet(f"{run}/quarantine")


CITY_RULE_ACCEPTANCE_SQL = (
    "WITH lines AS (SELECT regexp_replace(line, '\\r$', '') AS l FROM city_lines), "
    "dim AS (SELECT DISTINCT f[1] AS code FROM (SELECT string_split(line, ',') AS f FROM country_lines) "
    "WHERE len(f) >= 2), "
    "k AS (SELECT l, string_split(l, ',') AS f, " + _DROP_TRAILING.format(l="l") + " AS d FROM lines), "
    "t AS (SELECT *, " + _duck_int("f[5]", "BIGINT") + " AS p, " + _duck_int("d[5]", "BIGINT") + " AS dp, "
    "(" + _JAVA_DOUBLE_DUCK.format(v="d[4]") + " AND " + _duck_int("d[4]", "INTEGER") + " IS NULL) OR "
    "(" + _JAVA_DOUBLE_DUCK.format(v="d[5]") + " AND " + _duck_int("d[5]", "BIGINT") + " IS NULL) AS bad_int "
    "FROM k), "
    "c AS (SELECT count(*) AS total, "
    "count(*) FILTER (WHERE len(f) >= 5 AND f[1] <> '' AND f[5] <> '' AND p IS NOT NULL) AS by_name, "
    "count(*) FILTER (WHERE len(f) >= 5 AND f[5] <> '' AND p IS NOT NULL AND f[1] IN (SELECT code FROM dim)) AS by_code, "
    "count(*) FILTER (WHERE len(d) = 7 AND NOT bad_int) AS convert, "
    "count(*) FILTER (WHERE len(d) >= 7 AND dp IS NOT NULL) AS stream FROM t) "
    "SELECT 'by_name' AS rule, by_name AS used, total FROM c UNION ALL "
    "SELECT 'by_code', by_code, total FROM c UNION ALL "
    "SELECT 'convert', convert, total FROM c UNION ALL "
    "SELECT 'stream', stream, total FROM c"
)


def city_rule_acceptance(spark: SparkSession, folder: str) -> DataFrame:
    """How many city lines each of the four parsing rules accepts, in one pass."""
    codes = joins.checked_broadcast(
        joins.country_dimension(load_country_lines(spark, folder), "drop").select(
            F.col("countryCode").alias("_code"), F.lit(True).alias("_listed")
        )
    )
    facts = joins.city_facts(load_city_lines(spark, folder))
    facts = facts.join(codes, facts["code"] == codes["_code"], "left")
    _, by_name = joins.by_name_rules(facts)
    by_code = F.col("_listed").isNotNull() & (F.col("n_fields") >= 5) & (F.col("pop_text") != "") & F.col("pop").isNotNull()
    flagged = facts.withColumns({"_by_name": by_name, "_by_code": by_code})
    typed = records.classify_cities(flagged, keep=("_by_name", "_by_code"))
    c = typed.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if("_by_name").alias("by_name"),
        F.count_if("_by_code").alias("by_code"),
        F.count_if(F.col("reason").isNull()).alias("convert"),
        F.count_if(valid_stream_line(F.col("_line"))).alias("stream"),
    )
    rows = [
        F.struct(F.lit(r).alias("rule"), F.col(r).alias("used"), F.col("total").alias("total"))
        for r in ("by_name", "by_code", "convert", "stream")
    ]
    return c.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


# ---- raw field views ----------------------------------------------------------

CSV_LOAD_SQL = r"""
SELECT list_transform(string_split(regexp_replace(line, '\r$', ''), ','), lambda x: nullif(x, '')) AS fields
FROM city_lines
"""


def csv_load(spark: SparkSession, folder: str) -> DataFrame:
    """City lines as positional tuples of nullable text fields."""
    return records.csv_load(load_city_lines(spark, folder))


def _distinct_lines(spark: SparkSession, folder: str) -> DataFrame:
    return load_city_lines(spark, folder).select("line").distinct()


SPLIT_KEEP_EMPTY_SQL = r"""
SELECT l AS line, string_split(l, ',') AS fields
FROM (SELECT DISTINCT regexp_replace(line, '\r$', '') AS l FROM city_lines)
"""


def split_keep_empty(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct city line split at every comma, all empty fields kept."""
    return _distinct_lines(spark, folder).select("line", fn.split_keep_empty(F.col("line")).alias("fields"))


SPLIT_DROP_TRAILING_SQL = (
    "SELECT l AS line, " + _DROP_TRAILING.format(l="l") + " AS fields "
    "FROM (SELECT DISTINCT regexp_replace(line, '\\r$', '') AS l FROM city_lines)"
)


def split_drop_trailing(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct city line split at every comma, trailing empty fields dropped."""
    return _distinct_lines(spark, folder).select("line", fn.split_drop_trailing(F.col("line")).alias("fields"))


def _population_values(spark: SparkSession, folder: str) -> DataFrame:
    f = fn.split_keep_empty(F.col("line"))
    return (
        load_city_lines(spark, folder)
        .select(f.alias("_f"))
        .where(F.size("_f") >= 5)
        .select(F.get("_f", 4).alias("value"))
        .distinct()
    )


_POP_VALUES = (
    "SELECT DISTINCT f[5] AS value FROM (SELECT string_split(regexp_replace(line, '\\r$', ''), ',') AS f "
    "FROM city_lines) WHERE len(f) >= 5"
)

IS_NUMERIC_SQL = "SELECT value, " + _JAVA_DOUBLE_DUCK.format(v="value") + " AS is_numeric FROM (" + _POP_VALUES + ")"


def is_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each distinct population text parses as a Java double."""
    return _population_values(spark, folder).select("value", fn.is_numeric("value").alias("is_numeric"))


PARSE_NUMBER_SQL = (
    "SELECT value, " + _duck_int("value", "INTEGER") + " AS as_int, "
    + _duck_int("value", "BIGINT") + " AS as_long, "
    "CASE WHEN " + _JAVA_DOUBLE_DUCK.format(v="value") + " THEN TRY_CAST(regexp_replace(trim(value), '[fFdD]$', '') AS FLOAT) END AS as_float "
    "FROM (" + _POP_VALUES + ")"
)


def parse_number(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct population text as INT, BIGINT and FLOAT."""
    v = F.col("value")
    return _population_values(spark, folder).select(
        v, fn.parse_int(v).alias("as_int"), fn.parse_long(v).alias("as_long"), fn.parse_float(v).alias("as_float")
    )


SQL_TO_UPPER_SQL = (
    "SELECT seq, countryName, upper(replace(countryName, 'ß', 'ss')) AS upper FROM (" + PARSE_COUNTRY_SQL + ")"
)


def sql_to_upper(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed country names upper-cased through the SQL function ``to_upper``."""
    from linework.operators.udfs import register_sql_upper

    register_sql_upper(spark)
    view = f"parsed_country_{abs(hash(folder)) % 10**8}"
    records.parse_country(load_country_lines(spark, folder)).createOrReplaceTempView(view)
    return spark.sql(f"SELECT seq, countryName, to_upper(countryName) AS upper FROM {view}")
