"""Parsing of landed CSV/TSV lines into positional or typed records.

Lines come as a DataFrame with a text column.  The rules follow the
jobs that land city and country files:

* ``csv_load``: positional tuples of nullable text, any width.
* ``parse_country`` / ``country_rejects``: exactly two fields after
  dropping trailing empty fields.
* ``parse_city`` / ``city_quarantine``: exactly seven fields, numbers in
  Java syntax, integers strictly sign-and-digits.
* ``required_fields``: (code, population text) from loosely split lines.
* ``tsv_*``: width checks and field extraction on wide tab-separated lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from linework.functions import (
    field,
    numeric_not_integer,
    parse_float,
    parse_int,
    parse_long,
    split_drop_trailing,
    split_keep_empty,
    strip_line_terminator,
)
from linework.operators.policy import keep_where

CITY_COLUMNS = (
    "countryCode",
    "cityName",
    "cityFullName",
    "regionCode",
    "population",
    "latitude",
    "longitude",
)


def landed_lines(df: DataFrame, line: str = "line") -> DataFrame:
    """The lines a reader sees when these rows are written as LF-ended files.

    One trailing CR becomes part of a CRLF terminator and disappears; any
    other CR ends a line of its own.  Other columns are repeated on each
    resulting line.
    """
    pieces = F.split(strip_line_terminator(line), "\r", -1)
    return df.withColumn(line, F.explode(pieces))


def csv_load(df: DataFrame, line: str = "line", sep: str = ",") -> DataFrame:
    """Split at every separator into ``fields``; empty fields become NULL.

    No quoting, trimming or header handling: quotes are ordinary
    characters and an empty line is one NULL field.
    """
    fields = F.transform(split_keep_empty(line, sep), lambda x: F.nullif(x, F.lit("")))
    return df.select(fields.alias("fields"))


def _country_fields(line: str) -> Column:
    return split_drop_trailing(line)


def parse_country(df: DataFrame, line: str = "line", seq: str = "seq") -> DataFrame:
    """(seq, countryCode, countryName) for lines of exactly two fields.

    Trailing empty fields are dropped first, so ``xx,Name,`` is kept and a
    name holding a comma is not.
    """
    f = _country_fields(line)
    return (
        df.select(F.col(seq).alias("seq"), f.alias("_f"))
        .where(F.size("_f") == 2)
        .select("seq", field("_f", 0).alias("countryCode"), field("_f", 1).alias("countryName"))
    )


def country_rejects(df: DataFrame, line: str = "line", seq: str = "seq") -> DataFrame:
    """(seq, line, n_fields) for the lines ``parse_country`` rejects."""
    n = F.size(_country_fields(line))
    return (
        df.select(F.col(seq).alias("seq"), F.col(line).alias("line"), n.alias("n_fields"))
        .where(F.col("n_fields") != 2)
    )


def _city_checks(line: str) -> list[Column]:
    """Typed city columns plus the rejection reason of each line."""
    f = F.col("_f")
    region_txt, pop_txt = field(f, 3), field(f, 4)
    region, pop = parse_int(region_txt), parse_long(pop_txt)
    bad_integer = numeric_not_integer(region_txt, "int") | numeric_not_integer(pop_txt, "long")
    reason = F.when(F.size(f) != 7, F.lit("width")).when(bad_integer, F.lit("integer"))
    return [
        field(f, 0).alias("countryCode"),
        field(f, 1).alias("cityName"),
        field(f, 2).alias("cityFullName"),
        region.alias("regionCode"),
        pop.alias("population"),
        parse_float(field(f, 5)).alias("latitude"),
        parse_float(field(f, 6)).alias("longitude"),
        reason.alias("reason"),
    ]


def classify_cities(df: DataFrame, line: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """Every line with its typed city columns and ``reason`` (NULL when accepted).

    Reasons: ``width`` when the line does not have exactly seven fields
    after trailing empty fields are dropped; ``integer`` when regionCode or
    population is numeric but not a sign-and-digits integer of its width.
    Empty or non-numeric numbers are NULL, not rejections.
    """
    base = df.select(*keep, F.col(line).alias("_line"), split_drop_trailing(line).alias("_f"))
    return once_per_row(base, [F.col(k) for k in keep] + [F.col("_line")] + _city_checks(line))


def once_per_row(df: DataFrame, columns: list[Column]) -> DataFrame:
    """Select ``columns``, each computed exactly once per row.

    The columns come out of a one-element generator, so filters on them
    stay above it instead of being rewritten into copies of the
    (expensive) expressions below.
    """
    return df.select(F.inline(F.array(F.struct(*columns))))


def parse_city(
    df: DataFrame, line: str = "line", keep: tuple[str, ...] = (), on_error: str = "fail"
) -> DataFrame:
    """Typed city rows from seven-field lines.

    Lines of another width are dropped silently.  A line whose integer
    column holds a non-integer number stops the job under ``fail`` and is
    skipped under ``drop``.
    """
    c = classify_cities(df, line, keep)
    c = keep_where(c, F.col("reason").isNull(), F.col("reason") == "integer", on_error, F.col("_line"))
    return c.select(*keep, *CITY_COLUMNS)


def city_quarantine(df: DataFrame, line: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """The rejected lines with their ``reason``; accepted lines give no row."""
    c = classify_cities(df, line, keep)
    return c.where(F.col("reason").isNotNull()).select(*keep, F.col("_line").alias("line"), "reason")


def required_fields(df: DataFrame, line: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """(countryCode, population text) of lines with 5+ fields and both non-empty."""
    f = split_keep_empty(line)
    return (
        df.select(*keep, f.alias("_f"))
        .where((F.size("_f") >= 5) & (field("_f", 0) != "") & (field("_f", 4) != ""))
        .select(*keep, field("_f", 0).alias("countryCode"), field("_f", 4).alias("population"))
    )


def required_records(df: DataFrame, key: str = "countryCode", value: str = "population") -> DataFrame:
    """(key, value) of typed records whose value is not NULL."""
    return df.where(F.col(value).isNotNull()).select(key, value)


def tagged_union(sources: dict[int, DataFrame]) -> DataFrame:
    """Bag union of (key, value) frames, each tagged with its ``source`` number."""
    out = None
    for tag, frame in sources.items():
        part = frame.select(
            F.col("key").cast("string"), F.lit(tag).cast("int").alias("source"), F.col("value").cast("string")
        )
        out = part if out is None else out.unionByName(part)
    return out


def country_pairs(df: DataFrame, line: str = "line") -> DataFrame:
    """(key, value) = (code, name) of country lines with at least two fields."""
    f = split_keep_empty(line)
    return df.select(f.alias("_f")).where(F.size("_f") >= 2).select(
        field("_f", 0).alias("key"), field("_f", 1).alias("value")
    )


def city_pairs(df: DataFrame, line: str = "line") -> DataFrame:
    """(key, value) = (code, whole line) of city lines."""
    return df.select(field(split_keep_empty(line), 0).alias("key"), F.col(line).alias("value"))


# ---- wide tab-separated lines -------------------------------------------------


def tsv_width(line: str) -> Column:
    """Number of tab-separated fields: tabs plus one, empty fields included."""
    c = F.col(line)
    return F.length(c) - F.length(F.replace(c, F.lit("\t"), F.lit(""))) + 1


def tsv_width_filter(df: DataFrame, line: str = "line", min_width: int = 52) -> DataFrame:
    """Rows whose line has at least ``min_width`` fields, unchanged."""
    return df.where(tsv_width(line) >= min_width)


def tsv_fields(df: DataFrame, line: str = "line", id_index: int = 2, name_index: int = 13) -> DataFrame:
    """Adds ``artist_field`` (raw), ``artist_id`` (INT or NULL) and ``artist_name``."""
    f = split_keep_empty(line, "\t")
    raw = field(f, id_index)
    return df.withColumns(
        {"artist_field": raw, "artist_id": parse_int(raw), "artist_name": field(f, name_index)}
    )


def wide_tracks(
    df: DataFrame,
    line: str = "line",
    min_width: int = 52,
    on_error: str = "fail",
    observation: Observation | None = None,
) -> DataFrame:
    """Wide lines with an integer artist id; a non-integer id is a rejected line.

    ``observation`` receives the numbers of ``kept`` and ``rejected`` lines.
    """
    fields = tsv_fields(df, line)
    wide = tsv_width(line) >= min_width
    has_id = F.col("artist_id").isNotNull()
    if observation is not None:
        counts = F.count_if(wide & has_id).alias("kept"), F.count_if(wide & ~has_id).alias("rejected")
        fields = fields.observe(observation, *counts)
    return keep_where(fields, wide & has_id, wide & ~has_id, on_error, F.col(line))


def tsv_bad_ids(df: DataFrame, line: str = "line", min_width: int = 52) -> DataFrame:
    """Wide lines whose artist id field is not a 32-bit sign-and-digits integer."""
    wide = tsv_fields(tsv_width_filter(df, line, min_width), line)
    return wide.where(F.col("artist_id").isNull())
