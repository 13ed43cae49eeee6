"""Column functions: splitting, token counts, Java number rules, upper case."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from linework import functions as fn


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_split_keep_and_drop(spark):
    assert _one(spark, fn.split_keep_empty("v"), "a,,b,,") == ["a", "", "b", "", ""]
    assert _one(spark, fn.split_drop_trailing("v"), "a,,b,,") == ["a", "", "b"]
    assert _one(spark, fn.split_drop_trailing("v"), ",a") == ["", "a"]
    assert _one(spark, fn.split_drop_trailing("v"), ",,,") == []
    assert _one(spark, fn.split_drop_trailing("v"), "") == [""]
    assert _one(spark, fn.split_keep_empty("v"), "") == [""]
    assert _one(spark, fn.split_keep_empty("v", "\t"), "a\t\tb") == ["a", "", "b"]


def test_token_count_separators(spark):
    # form feed separates; vertical tab and no-break space do not
    assert _one(spark, fn.token_count("v"), "a\fb") == 2
    assert _one(spark, fn.token_count("v"), "a\x0bb") == 1
    assert _one(spark, fn.token_count("v"), "a b") == 1
    assert _one(spark, fn.token_count("v"), "") == 0
    assert _one(spark, fn.token_count("v"), " \t \r\n ") == 0


def test_is_numeric_java_grammar(spark):
    cases = {
        "1e3": True, "1d": True, "1D": True, "NaN": True, " 12": True, "12 ": True, "-Infinity": True,
        "0x1p3": True, ".5": True, "5.": True, "1.5f": True,
        "nan": False, "inf": False, "": False, "n/a": False, "1,2": False, "NaNd": False, "0x1": False,
    }
    df = spark.createDataFrame([(k,) for k in cases], "v string").select("v", fn.is_numeric("v").alias("r"))
    got = {r["v"]: r["r"] for r in df.collect()}
    assert got == cases


def test_integer_parsing(spark):
    rows = spark.createDataFrame(
        [("+5",), ("0012",), (" 12",), ("12.5",), ("1.2e3",), ("1D",), ("2147483648",), ("-7",), ("١٢",)],
        "v string",
    ).select("v", fn.parse_int("v").alias("i"), fn.parse_long("v").alias("l")).collect()
    got = {r["v"]: (r["i"], r["l"]) for r in rows}
    assert got["+5"] == (5, 5)
    assert got["0012"] == (12, 12)
    assert got[" 12"] == (None, None)
    assert got["12.5"] == (None, None)
    assert got["1.2e3"] == (None, None)
    assert got["1D"] == (None, None)
    assert got["2147483648"] == (None, 2147483648)
    assert got["-7"] == (-7, -7)
    assert got["١٢"] == (None, None)


def test_parse_float_rounds_like_java(spark):
    assert _one(spark, fn.parse_float("v"), "1D") == 1.0
    assert _one(spark, fn.parse_float("v"), "0x1.8p1") == 3.0
    assert _one(spark, fn.parse_float("v"), "inf") is None


def test_upper_full_mapping(spark):
    assert _one(spark, fn.upper("v"), "straße") == "STRASSE"
    assert _one(spark, fn.upper("v"), None) is None
    assert _one(spark, fn.upper("v"), "ŉ") == "ʼN"


def test_no_python_in_function_plans(spark):
    df = spark.createDataFrame([("a,b",)], "v string").select(
        fn.split_drop_trailing("v"), fn.token_count("v"), fn.is_numeric("v"), fn.parse_float("v"), fn.upper("v")
    )
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def _java_split_drop(s: str, sep: str) -> list[str]:
    if s == "":
        return [""]
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet="ab,\t é", max_size=12), min_size=1, max_size=20))
def test_splits_match_reference_semantics(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string").select(
        "v", fn.split_keep_empty("v").alias("k"), fn.split_drop_trailing("v").alias("d"), fn.token_count("v").alias("n")
    )
    for r in df.collect():
        assert r["k"] == r["v"].split(",")
        assert r["d"] == _java_split_drop(r["v"], ",")
        assert r["n"] == len(re.findall(r"[^ \t\n\r\f]+", r["v"]))


def test_field_out_of_range_is_null(spark):
    assert _one(spark, fn.field(fn.split_keep_empty("v"), 5), "a,b") is None
    assert _one(spark, fn.field(F.col("v"), 0), None, "v array<string>") is None
