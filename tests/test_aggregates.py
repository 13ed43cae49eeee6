"""Aggregates, user aggregates and layouts on small hand-made rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from linework.operators import aggregates, layout, udfs

BIG = 9007199254740993  # 2**53 + 1, not representable as a double


@pytest.fixture
def bags(spark):
    # bag 'a' = {1, NULL}; 'b' = {-5, -2}; 'c' = {NULL}; key 'e' has no rows
    return spark.createDataFrame(
        [("a", 1), ("a", None), ("b", -5), ("b", -2), ("c", None), ("d", BIG), ("d", None)],
        "k string, v bigint",
    )


def test_bag_count_counts_null_rows_and_empty(spark, bags):
    keys = spark.createDataFrame([("a",), ("b",), ("e",)], "k string")
    got = {r["k"]: r["n"] for r in aggregates.bag_count(keys, bags, "k", "n").collect()}
    assert got == {"a": 2, "b": 2, "e": 0}


def test_long_max_and_global_max(spark, bags):
    got = {r["k"]: r["m"] for r in aggregates.long_max(bags, "k", "v", "m").collect()}
    assert got == {"a": 1, "b": -2, "c": None, "d": BIG}
    empty = spark.createDataFrame([], "v bigint")
    assert aggregates.global_max(empty, {"m": "v"}).first()["m"] is None


def test_grouped_sum_overflow_is_an_error(spark):
    df = spark.createDataFrame([("a", 2**62), ("a", 2**62), ("a", 2**62)], "k string, v bigint")
    with pytest.raises(Exception, match="(?i)overflow"):
        aggregates.grouped_sum(df, ["k"], "v").collect()


def test_grouped_sum_null_group(spark):
    df = spark.createDataFrame([("a", None, 1), ("a", None, 2), ("a", 1, None)], "k string, r int, v bigint")
    got = {(r["k"], r["r"]): r["v"] for r in aggregates.grouped_sum(df, ["k", "r"], "v").collect()}
    assert got == {("a", None): 3, ("a", 1): None}


@pytest.mark.parametrize(
    "value, size",
    [(100, 1), (1048576, 4), (4589938592, 6), (127, 1), (128, 2), (-112, 1), (-113, 2), (0, 1), (-(2**63), 9)],
)
def test_varint_sizes(spark, value, size):
    df = spark.createDataFrame([(value,)], "v bigint")
    assert df.select(aggregates.varint_size(F.col("v"))).first()[0] == size


def test_encoded_size_profile(spark):
    df = spark.createDataFrame([(1, 128), (None, None), (300, -113)], "r int, p bigint")
    got = {r["column"]: tuple(r)[1:] for r in aggregates.encoded_size_profile(df, {"r": 4, "p": 8}).collect()}
    assert got == {"r": (2, 8, 1 + 3), "p": (2, 16, 2 + 2)}


def test_user_aggregates_match_builtins(spark, bags):
    counted = udfs.algebraic_aggregate(
        bags.repartition(3), "k", "v", udfs.count_initial, udfs.count_merge, udfs.identity, "bigint", "bigint", "n"
    )
    assert {r["k"]: r["n"] for r in counted.collect()} == {"a": 2, "b": 2, "c": 1, "d": 2}
    for pre in (True, False):
        mx = udfs.chunked_aggregate(
            bags.repartition(3), "k", "v", udfs.max_start, udfs.max_step, udfs.identity, "bigint", "m", pre
        )
        assert {r["k"]: r["m"] for r in mx.collect()} == {"a": 1, "b": -2, "c": None, "d": BIG}


def test_sql_registered_functions(spark, bags):
    udfs.register_bigint_max(spark, "bigint_max")
    udfs.register_sql_upper(spark, "to_upper")
    bags.createOrReplaceTempView("bags_t")
    got = {r["k"]: r["m"] for r in spark.sql("SELECT k, bigint_max(v) AS m FROM bags_t GROUP BY k").collect()}
    assert got == {"a": 1, "b": -2, "c": None, "d": BIG}
    assert spark.sql("SELECT to_upper('straße') AS u").first()["u"] == "STRASSE"
    fn = udfs.register_python_upper(spark, "py_upper")
    names = spark.createDataFrame([("straße",), (None,), ("ŉ",)], "s string")
    names.createOrReplaceTempView("names_t")
    flow = [r[0] for r in names.select(fn("s")).collect()]
    sql = [r[0] for r in spark.sql("SELECT py_upper(s) FROM names_t").collect()]
    assert flow == sql == ["STRASSE", None, "ʼN"]


def test_secondary_sort_single_shuffle(spark):
    df = spark.createDataFrame(
        [("a", 5), ("a", None), ("a", 9), ("b", 1), ("b", 1), ("b", 3)], "k string, p bigint"
    )
    laid = layout.secondary_sort(df, "k", "p")
    plan = laid._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    got = sorted((r["k"], r["pos"], r["p"]) for r in laid.collect())
    assert got[:3] == [("a", 1, 9), ("a", 2, 5), ("a", 3, None)]
    assert [p for k, _, p in got if k == "b"] == [3, 1, 1]


def test_hash_sorted_parts(spark):
    df = spark.createDataFrame([(c, i) for i, c in enumerate("qwertyuiopasdfgh")], "k string, v bigint")
    got = layout.hash_sorted_parts(df, "k", 3).collect()
    by_part: dict[int, list] = {}
    for r in got:
        by_part.setdefault(r["part"], []).append((r["pos"], r["k"]))
    assert set(by_part) <= {0, 1, 2}
    for rows in by_part.values():
        rows.sort()
        assert [p for p, _ in rows] == list(range(len(rows)))
        assert [k for _, k in rows] == sorted(k for _, k in rows)
    one = layout.hash_sorted_parts(df, "k", 1).collect()
    assert sorted((r["pos"], r["k"]) for r in one) == list(enumerate(sorted("qwertyuiopasdfgh")))


def test_key_runs_cover_every_row_once():
    import pyarrow as pa

    t = pa.table({"k": ["b", None, "a", "b", None, "a", "c"], "v": [1, 2, 3, 4, 5, 6, 7]})
    got = {k: sorted(rows.column("v").to_pylist()) for k, rows in udfs.key_runs(t, "k")}
    assert got == {"a": [3, 6], "b": [1, 4], "c": [7], None: [2, 5]}
    assert list(udfs.key_runs(t.slice(0, 0), "k")) == []


def test_keyed_max_empty_groups(spark, bags):
    keys = spark.createDataFrame([("a",), ("c",), ("e",)], "k string")
    got = {r["k"]: r["m"] for r in aggregates.keyed_max(keys, bags, "k", "v", "m").collect()}
    assert got == {"a": 1, "c": None, "e": None}
    got = {r["k"]: r["m"] for r in aggregates.keyed_max(keys, bags, "k", "v", "m", -(2**63)).collect()}
    assert got == {"a": 1, "c": None, "e": -(2**63)}


def test_command_line_lists_jobs():
    from linework.__main__ import jobs

    names = jobs()
    assert "country_population_by_name" in names and "directory_growth_by_day" in names
    assert "load_city_lines" not in names and "table" not in names


def test_command_line_describes_every_job():
    from linework.__main__ import describe, jobs

    listing = describe(jobs()).splitlines()
    assert len(listing) == len(jobs())
    assert all(len(line.split(None, 1)) == 2 for line in listing)


def _varint_bytes(v: int) -> int:
    if -112 <= v <= 127:
        return 1
    mag = ~v if v < 0 else v
    return 1 + (mag.bit_length() + 7) // 8


def test_varint_size_matches_bit_lengths(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    @settings(max_examples=5, deadline=None)
    @given(st.lists(st.integers(min_value=-(2**63), max_value=2**63 - 1), min_size=1, max_size=50))
    def check(values):
        df = spark.createDataFrame([(v,) for v in values], "v bigint")
        got = [r[0] for r in df.select(aggregates.varint_size(F.col("v"))).collect()]
        assert got == [_varint_bytes(v) for v in values]

    check()
