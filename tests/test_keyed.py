"""The stored keyed table: order and repetition of merges, and what they rewrite."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from linework.plans import current
from linework.sources import keyed
from tests.oracle import assert_same, duck

ROW = "k string, j int, v string, at int, seq int"


def newest(rows):
    """One row per (k, j): the greatest by (at, seq), nulls first."""
    rank = {}
    for r in rows:
        order = (r[3] is not None, r[3] or 0, r[4])
        if (r[0], r[1]) not in rank or order > rank[r[0], r[1]][0]:
            rank[r[0], r[1]] = (order, r)
    return {r for _, r in rank.values()}


def test_merges_in_any_order_and_repeated(spark, workdir):
    rng = random.Random(1)
    rows = [(rng.choice(["a", "b", "", None]), rng.choice([1, 2, None]), rng.choice(["x", None]), rng.choice([None, 1, 2]), i) for i in range(60)]
    for name, pieces in {"forward": [rows[:20], rows[20:40], rows[40:]], "back": [rows[40:], rows[20:], rows[:40], []]}.items():
        for piece in pieces:
            keyed.merge(spark, f"{workdir}/{name}", spark.createDataFrame(piece, ROW), ["k", "j"], ["at", "seq"], n_parts=4)
        assert {tuple(r) for r in keyed.read(spark, f"{workdir}/{name}").collect()} == newest(rows)


def test_only_parts_with_news_are_rewritten(spark, workdir):
    rows = spark.createDataFrame([(str(i), i, "old", 1, i) for i in range(200)], ROW)
    assert keyed.merge(spark, workdir, rows, ["k"], ["at", "seq"], n_parts=16) == 16
    before = sorted(os.listdir(f"{workdir}/parts=16"))
    assert keyed.merge(spark, workdir, rows, ["k"], ["at", "seq"]) == 0
    assert sorted(os.listdir(f"{workdir}/parts=16")) == before
    late = spark.createDataFrame([("7", 7, "new", 2, 0), ("8", 8, "late", 0, 0)], ROW)
    assert keyed.merge(spark, workdir, late, ["k"], ["at", "seq"]) == 1
    got = {r["k"]: r["v"] for r in keyed.read(spark, workdir).collect()}
    assert got == {str(i): "new" if i == 7 else "old" for i in range(200)}


def test_nothing_merged_yet(spark, workdir):
    assert keyed.read(spark, workdir) is None


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_current_cities_match_sql(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    assert_same(current.city_current_table(spark, folder, on_error="drop"), duck(folder), current.CITY_CURRENT_TABLE_SQL)


def test_files_named_after_no_real_date_are_oldest(spark, workdir):
    day = dt.datetime(2026, 5, 1)
    lines = [
        ("in/2026-02-30/a.csv", 1, "aa,x,X,1,5,1,1", day),
        ("in/2026-02-01/b.csv", 1, "aa,x,X,1,,1,1", day.replace(month=4)),
        ("in/other/c.csv", 1, "aa,x,X,1,7,1,1", day.replace(month=6)),
    ]
    current.merge_cities(spark, workdir, spark.createDataFrame(lines, "file string, seq bigint, line string, landed_at timestamp_ntz"))
    assert [(r["file"], r["population"]) for r in keyed.read(spark, workdir).collect()] == [("in/2026-02-01/b.csv", None)]
