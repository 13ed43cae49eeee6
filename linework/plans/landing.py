"""Quality checks on landed city files: late arrivals and what they change,
repeated deliveries and country codes that only match when case is ignored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linework.functions import field, parse_long
from linework.operators import joins
from linework.operators.records import landed_lines
from linework.plans.cities import load_city_lines, load_country_lines
from linework.plans.current import name_date
from linework.plans.tables import table
from linework.streaming.population import valid_cities
from linework.streaming.rules import stream_fields

NAME_DATE_PATTERN = r"(\d{4}-\d{2}-\d{2})"

LATE_LANDING_FILES_SQL = r"""
WITH f AS (
  SELECT DISTINCT file, landed_at,
         TRY_CAST(NULLIF(regexp_extract(file, '(\d{4}-\d{2}-\d{2})', 1), '') AS DATE) AS name_date
  FROM city_lines
), later AS (
  SELECT a.file, min(b.landed_at) AS later_name_landed_at
  FROM f a JOIN f b ON b.name_date > a.name_date
  GROUP BY a.file
)
SELECT f.file, f.name_date, f.landed_at, l.later_name_landed_at,
       CAST((epoch_us(f.landed_at) - epoch_us(l.later_name_landed_at)) // 1000000 AS BIGINT) AS delay_seconds
FROM f JOIN later l ON f.file = l.file
WHERE l.later_name_landed_at < f.landed_at
"""


def late_landing_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files that landed after some file whose name date is later.

    One row per such file: its name date (the first yyyy-mm-dd in its
    path), when it landed, the earliest landing of any file with a later
    name date, and the delay in seconds.  Works on the per-file table
    (one row per file), never on the lines themselves.
    """
    files = (
        table(spark, folder, "city_lines")
        .select("file", "landed_at")
        .distinct()
        .withColumn("name_date", F.nullif(F.regexp_extract("file", NAME_DATE_PATTERN, 1), F.lit("")).try_cast("date"))
        .checkpoint(eager=True)  # one row per file, read twice below
    )
    per_date = files.where(F.col("name_date").isNotNull()).groupBy("name_date").agg(
        F.min("landed_at").alias("_first")
    )
    later = Window.orderBy(F.col("name_date").desc()).rowsBetween(Window.unboundedPreceding, -1)
    bounds = per_date.select("name_date", F.min("_first").over(later).alias("later_name_landed_at"))
    late = files.join(joins.checked_broadcast(bounds), "name_date").where(F.col("later_name_landed_at") < F.col("landed_at"))
    return late.select(
        "file",
        "name_date",
        "landed_at",
        "later_name_landed_at",
        F.floor(
            (F.unix_micros(F.to_timestamp("landed_at")) - F.unix_micros(F.to_timestamp("later_name_landed_at")))
            / F.lit(1_000_000)
        )
        .cast("bigint")
        .alias("delay_seconds"),
    )


CITY_LINE_COPIES_SQL = r"""
WITH k AS (SELECT file, seq, count(*) AS n FROM city_lines GROUP BY file, seq)
SELECT file, CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_lines, CAST(sum(n) - count(*) AS BIGINT) AS n_copies
FROM k GROUP BY file HAVING sum(n) > count(*)
"""


def city_line_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Per file with repeated deliveries: rows, distinct lines and extra copies.

    Rows equal in (file, seq) are copies of one line.  Counting per
    (file, seq) first, with partial counts before the shuffle, keeps a
    large file from becoming one task's work.
    """
    per_line = table(spark, folder, "city_lines").groupBy("file", "seq").agg(F.count(F.lit(1)).alias("_n"))
    per_file = per_line.groupBy("file").agg(
        F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_lines")
    )
    return per_file.withColumn("n_copies", F.col("n_rows") - F.col("n_lines")).where(F.col("n_copies") > 0)


COUNTRY_CODE_CASE_CONFLICTS_SQL = r"""
WITH listed AS (
  SELECT DISTINCT f[1] AS code FROM (SELECT string_split(line, ',') AS f FROM country_lines) WHERE len(f) >= 2
), facts AS (
  SELECT f[1] AS code, len(f) AS n, f[5] AS pop
  FROM (SELECT string_split(regexp_replace(line, '\r$', ''), ',') AS f FROM city_lines)
), unmatched AS (
  SELECT code, count(*) AS n_lines,
         CAST(sum(CASE WHEN n >= 5 AND regexp_full_match(pop, '[+-]?[0-9]+') THEN TRY_CAST(pop AS BIGINT) END) AS BIGINT)
           AS population
  FROM facts WHERE code NOT IN (SELECT code FROM listed) GROUP BY code
)
SELECT u.code AS countryCode, u.n_lines, u.population, list_sort(list(l.code)) AS listed_codes
FROM unmatched u JOIN listed l ON lower(u.code) = lower(l.code)
GROUP BY u.code, u.n_lines, u.population
"""


def country_code_case_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """City codes that match no listed code exactly but do when case is ignored.

    One row per such city code: its city line count, the sum of its
    integer populations (field 4 of lines with 5+ fields) and the listed
    codes it matches ignoring case.  Cities are counted per code before
    any join, so only one row per distinct code meets the (small) list.
    """
    listed = joins.lookup_last_wins(load_country_lines(spark, folder)).select(F.col("countryCode").alias("code"))
    facts = joins.city_facts(load_city_lines(spark, folder))
    pop = F.when(F.col("n_fields") >= 5, F.col("pop"))
    per_code = facts.groupBy("code").agg(F.count(F.lit(1)).alias("n_lines"), F.sum(pop).alias("population"))
    small = joins.checked_broadcast(listed)
    unmatched = per_code.join(small, "code", "left_anti")
    folded = small.select(F.col("code").alias("listed"), F.lower("code").alias("_lc"))
    matched = unmatched.join(folded, F.lower(unmatched["code"]) == folded["_lc"])
    return matched.groupBy(F.col("code").alias("countryCode"), "n_lines", "population").agg(
        F.sort_array(F.collect_list("listed")).alias("listed_codes")
    )


LATE_FILE_EFFECT_SQL = r"""
WITH d AS (
  SELECT *, TRY_CAST(nullif(regexp_extract(file, '(^|/)(\d{4}-\d{2}-\d{2})/[^/]*$', 2), '') AS DATE) AS name_date FROM city_lines
), f AS (
  SELECT file, name_date, min(landed_at) AS landed FROM d WHERE name_date IS NOT NULL GROUP BY ALL
), l AS (
  SELECT file, unnest(string_split(regexp_replace(line, '\r$', ''), chr(13))) AS line FROM d WHERE name_date IS NOT NULL
), p AS (
  SELECT file, string_split(regexp_replace(line, ',+$', ''), ',') AS c FROM l
), v AS (
  SELECT f.*, c[1] AS countryCode, sum(CAST(c[5] AS BIGINT)) AS people FROM p JOIN f USING (file)
  WHERE len(c) >= 7 AND regexp_full_match(c[5], '[+-]?[0-9]+') AND TRY_CAST(c[5] AS BIGINT) IS NOT NULL
  GROUP BY ALL
), t AS (
  SELECT a.file, a.countryCode,
         (SELECT sum(b.people) FROM v b WHERE b.countryCode = a.countryCode AND (b.landed, b.file) <= (a.landed, a.file)) AS arrival,
         (SELECT sum(b.people) FROM v b WHERE b.countryCode = a.countryCode
            AND (b.name_date, b.landed, b.file) <= (a.name_date, a.landed, a.file)) AS dated
  FROM v a WHERE EXISTS (SELECT 1 FROM f WHERE f.name_date > a.name_date AND f.landed < a.landed)
)
SELECT file, countryCode, CAST(arrival AS BIGINT) AS arrival_total, CAST(dated AS BIGINT) AS dated_total,
       CAST(arrival - dated AS BIGINT) AS difference
FROM t
"""


def late_file_effect(spark: SparkSession, folder: str) -> DataFrame:
    """How far each late file's running totals are from totals in name-date order.

    A file is late if one named after a later date landed before it.  Per
    late file and country code: the total over all files up to it in order
    of arrival, the same in order of their name dates, and the difference.
    Lines are summed per file and code first, so the running sums see one
    row for each.  A result beyond 64 bits is an error.
    """
    lines = table(spark, folder, "city_lines").withColumn("name_date", name_date("file")).where("name_date IS NOT NULL")
    files = lines.groupBy("file", "name_date").agg(F.min("landed_at").alias("landed")).checkpoint(eager=True)
    first = files.groupBy("name_date").agg(F.min("landed").alias("_first"))
    later = Window.orderBy(F.col("name_date").desc()).rowsBetween(Window.unboundedPreceding, -1)
    bounds = joins.checked_broadcast(first.select("name_date", F.min("_first").over(later).alias("_bound")))
    files = files.join(bounds, "name_date").withColumn("late", F.coalesce(F.col("_bound") < F.col("landed"), F.lit(False)))

    valid = valid_cities(landed_lines(lines.select("file", "line")), "line", keep=("file",))
    people = parse_long(field(stream_fields(F.col("city")), 4)).cast("decimal(20,0)")  # sums of these can't wrap
    sums = valid.groupBy("file", "countryCode").agg(F.sum(people).alias("people")).join(files, "file")

    def up_to_here(*order: str):
        window = Window.partitionBy("countryCode").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
        return F.sum(F.col("people").cast("decimal(28,0)")).over(window)

    totals = sums.withColumns({"arrival": up_to_here("landed", "file"), "dated": up_to_here("name_date", "landed", "file")})
    result = {"arrival_total": F.col("arrival"), "dated_total": F.col("dated"), "difference": F.col("arrival") - F.col("dated")}
    return totals.where("late").select("file", "countryCode", *[c.cast("bigint").alias(n) for n, c in result.items()])
