"""The newest record of every city, kept in a table that each delivery is merged into."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.operators import records
from linework.plans.cities import CITY_COLUMNS_SQL
from linework.plans.tables import table
from linework.session import new_run_dir
from linework.sources import keyed

CITY_KEY = ("countryCode", "regionCode", "cityName")
COLUMNS = [*CITY_KEY, "cityFullName", "population", "latitude", "longitude", "file"]

CITY_CURRENT_TABLE_SQL = (
    "SELECT " + ", ".join(COLUMNS) + " FROM (SELECT *, row_number() OVER ("
    "PARTITION BY countryCode, regionCode, cityName ORDER BY "
    r"TRY_CAST(nullif(regexp_extract(file, '(^|/)(\d{4}-\d{2}-\d{2})/[^/]*$', 2), '') AS DATE) DESC NULLS LAST, "
    "landed_at DESC, file DESC, seq DESC) AS place FROM ("
    + CITY_COLUMNS_SQL.format(keep="seq, file, landed_at,")
    + ") WHERE reason IS NULL) WHERE place = 1"
)


def name_date(file: str | Column) -> Column:
    """The date that a file's folder is named after; null if it isn't a real date."""
    return F.nullif(F.regexp_extract(file, r"(?:^|/)(\d{4}-\d{2}-\d{2})/[^/]*$", 1), F.lit("")).try_cast("date")


def merge_cities(
    spark: SparkSession, root: str, lines: DataFrame, key: Sequence[str] = CITY_KEY, on_error: str = "fail", n_parts: int = 64
) -> int:
    """Merge delivered city lines (file, seq, line, landed_at) into the table under ``root``.

    The newest line of a city is the last by the date its file is named
    after, then by landing time, file and position.  Returns how many
    parts of the table were rewritten; none if nothing was new.
    """
    lines = records.landed_lines(lines.select("seq", "file", "landed_at", "line"))
    cities = records.parse_city(lines, keep=("seq", "file", "landed_at"), on_error=on_error)
    cities = cities.withColumn("name_date", name_date("file"))
    return keyed.merge(spark, root, cities, key, ("name_date", "landed_at", "file", "seq"), n_parts)


def city_current_table(spark: SparkSession, folder: str, deliveries: int = 3, on_error: str = "fail") -> DataFrame:
    """Every city's newest record, after merging ``city_lines`` in several deliveries by landing time."""
    lines, root = table(spark, folder, "city_lines"), new_run_dir(spark, "current-cities")
    first, last = lines.agg(F.min("landed_at"), F.max("landed_at")).first()
    if first is None:
        return records.parse_city(lines, keep=("file",)).select(*COLUMNS)
    after = first
    for i in range(1, deliveries + 1):
        until = first + (last - first) * i / deliveries
        since = F.col("landed_at") >= F.lit(after) if i == 1 else F.col("landed_at") > F.lit(after)
        merge_cities(spark, root, lines.where(since & (F.col("landed_at") <= F.lit(until))), on_error=on_error)
        after = until
    merged = keyed.read(spark, root)
    return (lines.limit(0) if merged is None else merged).select(*COLUMNS)
