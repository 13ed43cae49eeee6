"""Country lookup and the two city/country population joins.

``population_by_name`` copies the small lookup to every task and joins
map-side, so the city facts are never shuffled before the partial sums;
unknown codes stand for themselves and codes sharing a name merge.

``population_by_code`` totals the cities per code first (partial sums
before the shuffle), then joins the totals to the country list so every
country appears, with 0 when it has no city.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from linework.functions import field, parse_long, split_keep_empty
from linework.operators.policy import check_policy, fail_on, keep_where
from linework.operators.records import once_per_row

# Largest lookup, in rows, copied to every task.  Beyond it the join
# falls back to a shuffle join instead of risking executor memory.
BROADCAST_ROW_LIMIT = 2_000_000


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` marked for broadcast when it holds at most ``max_rows`` rows.

    The count runs on the small side only.  Above the bound the frame is
    returned unmarked and Spark plans a shuffle join.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def lookup_last_wins(
    countries: DataFrame, line: str = "line", seq: str = "seq"
) -> DataFrame:
    """(countryCode, countryName): field 0 to field 1, the highest ``seq`` winning.

    Lines are split at every comma keeping empty fields; one-field lines
    are skipped and text after a second comma is not part of the name.
    """
    f = split_keep_empty(line)
    return (
        countries.select(F.col(seq).alias("_seq"), f.alias("_f"))
        .where(F.size("_f") >= 2)
        .groupBy(field("_f", 0).alias("countryCode"))
        .agg(F.max_by(field("_f", 1), F.col("_seq")).alias("countryName"))
    )


def duplicate_codes(countries: DataFrame, line: str = "line", seq: str = "seq") -> DataFrame:
    """Codes defined on two or more lines, with the first and the winning name."""
    f = split_keep_empty(line)
    return (
        countries.select(F.col(seq).alias("_seq"), f.alias("_f"))
        .where(F.size("_f") >= 2)
        .groupBy(field("_f", 0).alias("countryCode"))
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.min_by(field("_f", 1), F.col("_seq")).alias("first_name"),
            F.max_by(field("_f", 1), F.col("_seq")).alias("last_name"),
        )
        .where(F.col("n_lines") > 1)
    )


def broadcast_lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str = "countryCode",
    name: str = "countryName",
    out: str = "country",
) -> DataFrame:
    """Every fact with ``out`` = the lookup name of its key, or the key itself.

    Left outer join with the lookup copied to every task: no fact is
    dropped or repeated (lookup keys are unique) and facts stay in place.
    """
    small = checked_broadcast(lookup.select(F.col(key).alias("_lk"), F.col(name).alias("_ln")))
    joined = facts.join(small, facts[key] == small["_lk"], "left")
    return joined.withColumn(out, F.coalesce(F.col("_ln"), F.col(key))).drop("_lk", "_ln")


def city_facts(cities: DataFrame, line: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """City lines split into (line, code, pop_text, n_fields)."""
    f = split_keep_empty(line)
    split = cities.select(*keep, F.col(line).alias("line"), f.alias("_f"))
    pop_text = field("_f", 4)
    return once_per_row(
        split,
        [F.col(k) for k in keep]
        + [
            F.col("line"),
            field("_f", 0).alias("code"),
            pop_text.alias("pop_text"),
            F.size("_f").alias("n_fields"),
            parse_long(pop_text).alias("pop"),
        ],
    )


def by_name_rules(facts: DataFrame) -> tuple[Column, Column]:
    """(rejected, counted) for the lookup join.

    Counted: 5+ fields, non-empty code and population, population a 64-bit
    integer.  Rejected: under 5 fields, or a non-empty code with a
    non-empty population that is not such an integer.  Everything else
    (empty code or empty population) is skipped silently.
    """
    pop = F.col("pop")
    short = F.col("n_fields") < 5
    filled = (F.col("code") != "") & (F.col("pop_text") != "")
    rejected = short | (filled & pop.isNull())
    counted = ~short & filled & pop.isNotNull()
    return rejected, counted


def population_by_name(
    countries: DataFrame,
    cities: DataFrame,
    on_error: str = "fail",
    line: str = "line",
    seq: str = "seq",
    observation: Observation | None = None,
) -> DataFrame:
    """(country, population): city population per looked-up country name.

    ``observation`` (optional) collects ``rejected``, ``skipped`` and
    ``counted`` line counts in the same pass.
    """
    check_policy(on_error)
    lookup = lookup_last_wins(countries, line, seq)
    facts = city_facts(cities, line)
    rejected, counted = by_name_rules(facts)
    if observation is not None:
        facts = facts.observe(
            observation,
            F.count_if(rejected).alias("rejected"),
            F.count_if(~rejected & ~counted).alias("skipped"),
            F.count_if(counted).alias("counted"),
        )
    facts = keep_where(facts, counted, rejected, on_error, F.col("line"))
    facts = facts.select(F.col("code").alias("countryCode"), F.col("pop").alias("population"))
    named = broadcast_lookup_join(facts, lookup)
    return named.groupBy("country").agg(F.sum("population").alias("population"))


def country_dimension(
    countries: DataFrame, on_error: str = "fail", line: str = "line", seq: str = "seq"
) -> DataFrame:
    """(countryCode, country) with one row per code.

    A repeated code stops the job under ``fail``; under ``drop`` the line
    with the highest ``seq`` is kept.
    """
    check_policy(on_error)
    f = split_keep_empty(line)
    dim = (
        countries.select(F.col(seq).alias("_seq"), f.alias("_f"))
        .where(F.size("_f") >= 2)
        .groupBy(field("_f", 0).alias("countryCode"))
        .agg(F.max_by(field("_f", 1), F.col("_seq")).alias("country"), F.count(F.lit(1)).alias("_n"))
    )
    if on_error == "fail":
        dim = fail_on(dim, F.col("_n") > 1, F.concat(F.lit("repeated country code "), F.col("countryCode")))
    return dim.drop("_n")


def population_by_code(
    countries: DataFrame,
    cities: DataFrame,
    on_error: str = "fail",
    line: str = "line",
    seq: str = "seq",
    observation: Observation | None = None,
) -> DataFrame:
    """(countryCode, country, population) for every listed country code.

    Only city lines whose code is listed take part.  Of those, a line with
    5+ fields and a non-empty integer field 4 is summed; a line with under
    5 fields or a non-integer field 4 is rejected (counted, and fatal
    under ``fail`` once the join has found it).
    """
    dim = country_dimension(countries, on_error, line, seq)
    codes = checked_broadcast(dim.select(F.col("countryCode").alias("code")))
    facts = city_facts(cities, line).join(codes, "code", "left_semi")
    pop = F.col("pop")
    valid = (F.col("n_fields") >= 5) & (F.col("pop_text") != "") & pop.isNotNull()
    bad = (F.col("n_fields") < 5) | ((F.col("pop_text") != "") & pop.isNull())
    totals = facts.groupBy(F.col("code").alias("countryCode")).agg(
        F.sum(F.when(valid, pop)).alias("_total"),
        F.count_if(bad).alias("_bad"),
    )
    joined = dim.hint("merge").join(totals, "countryCode", "left")
    if observation is not None:
        joined = joined.observe(observation, F.coalesce(F.sum("_bad"), F.lit(0)).alias("rejected"))
    if on_error == "fail":
        joined = fail_on(
            joined, F.col("_bad") > 0, F.concat(F.lit("bad city line for code "), F.col("countryCode"))
        )
    return joined.select(
        "countryCode", "country", F.coalesce(F.col("_total"), F.lit(0).cast("bigint")).alias("population")
    )
