"""Streams over hand-made landing files: totals, running totals, restarts."""

from __future__ import annotations

import os
import time

import pandas as pd
import pytest

from linework.streaming import population as P
from linework.streaming import upsert
from tests.conftest import write_bytes

WAVE_1 = b"aa,one,One,01,100,1.5,2.5\naa,two,Two,A2,250,-1.5,3.0\nzz,bad,Bad,1,1.5,1,1\n"
WAVE_2 = b"aa,x,X,01,1,1,1,extra\r\n,e,E,1,5,1,1\nbb,short\n\n"


def _run(spark, root, build, waves):
    out, ckpt, watch = f"{root}/out", f"{root}/ckpt", f"{root}/landing"
    for i, data in enumerate(waves):
        write_bytes(f"{watch}/day{i}/cities-{i}.csv", data)
        P.start_append(build(spark, watch), out, ckpt).awaitTermination()
    return spark.read.parquet(out)


def test_line_stream_each_line_once_across_restarts(spark, workdir):
    got = _run(spark, workdir, lambda s, w: P.landed_text(s, w), [WAVE_1, WAVE_2]).collect()
    assert len(got) == 7
    assert ("cities-1.csv", "aa,x,X,01,1,1,1,extra") in {(r["file"], r["city"]) for r in got}


def test_valid_cities_rule(spark, workdir):
    got = _run(spark, workdir, lambda s, w: P.valid_cities(P.landed_text(s, w)), [WAVE_1, WAVE_2]).collect()
    assert sorted(r["countryCode"] for r in got) == ["", "aa", "aa", "aa"]


def test_totals_continue_after_restart_and_upsert(spark, workdir):
    changes = _run(
        spark, workdir, lambda s, w: P.population_changes(P.valid_cities(P.landed_text(s, w))), [WAVE_1, WAVE_2]
    )
    got = {r["countryCode"]: r["population"] for r in P.latest_totals(changes).collect()}
    assert got == {"aa": 351, "": 5}
    keyed = os.path.join(workdir, "keyed")
    first = {r["countryCode"]: r["population"] for r in P.apply_changes(spark, changes, keyed).collect()}
    again = {r["countryCode"]: r["population"] for r in P.apply_changes(spark, changes, keyed).collect()}
    assert first == again == got


def test_running_totals_once_per_line(spark, workdir):
    root = os.path.join(workdir, "rt")
    watch, out, ckpt = f"{root}/landing", f"{root}/out", f"{root}/ckpt"
    rows = [
        [("f1", 1, "aa,a,A,1,100,1,1"), ("f1", 2, "aa,b,B,1,250,1,1"), ("f1", 3, "bb,c,C,1,7,1,1")],
        [("f2", 1, "aa,d,D,1,1,1,1"), ("f2", 2, "aa,d,D,1,1,1,1"), ("f2", 3, "aa,bad")],
    ]
    import datetime as dt

    for i, wave in enumerate(rows):
        ts = dt.datetime(2026, 1, 1 + i)
        spark.createDataFrame([(f, s, line, ts) for f, s, line in wave], P_SCHEMA).write.mode("append").parquet(watch)
        P.start_append(P.running_totals(P.landed_records(spark, watch, P_SCHEMA)), out, ckpt).awaitTermination()
    got = sorted((r["file"], r["seq"], r["countryCode"], r["total"]) for r in spark.read.parquet(out).collect())
    assert got == [
        ("f1", 1, "aa", 100), ("f1", 2, "aa", 350), ("f1", 3, "bb", 7), ("f2", 1, "aa", 351), ("f2", 2, "aa", 352)
    ]


P_SCHEMA = "file string, seq bigint, line string, landed_at timestamp_ntz"


def test_sink_format_is_the_callers(spark, workdir):
    watch, out, ckpt = f"{workdir}/landing", f"{workdir}/json", f"{workdir}/ckpt"
    write_bytes(f"{watch}/d/c.csv", WAVE_1)
    P.start_append(P.valid_cities(P.landed_text(spark, watch)), out, ckpt, fmt="json").awaitTermination()
    assert sorted(r["countryCode"] for r in spark.read.json(out).collect()) == ["aa", "aa"]


def test_last_running_total_equals_stream_and_batch_totals(spark, workdir):
    import datetime as dt

    lines = ["aa,a,A,1,100,1,1", "bb,b,B,1,7,1,1", "aa,c,C,1,-3,1,1", "aa,d,D,1,5,1,1,extra", "bb,e,E,1,x,1,1"]
    watch, ckpt, out = f"{workdir}/land", f"{workdir}/ck", f"{workdir}/out"
    rows = [("f1", i, line, dt.datetime(2026, 1, 1)) for i, line in enumerate(lines)]
    spark.createDataFrame(rows, P_SCHEMA).write.parquet(watch)
    P.start_append(P.running_totals(P.landed_records(spark, watch, P_SCHEMA)), out, ckpt).awaitTermination()
    running = spark.read.parquet(out).collect()
    last = {}
    for r in sorted(running, key=lambda r: r["seq"]):
        last[r["countryCode"]] = r["total"]
    batch = {"aa": 102, "bb": 7}
    assert last == batch
    assert len(running) == 4


def test_a_file_older_than_the_newest_by_days_is_still_read(spark, workdir):
    for name, age in (("new", 0), ("old", 10)):
        path = f"{workdir}/in/{name}.csv"
        write_bytes(path, f"{name}\n".encode())
        os.utime(path, (time.time() - age * 86_400,) * 2)
    stream = P.landed_text(spark, f"{workdir}/in", max_files_per_trigger=1)
    P.start_append(stream, f"{workdir}/out", f"{workdir}/ckpt").awaitTermination()
    assert {r["city"] for r in spark.read.parquet(f"{workdir}/out").collect()} == {"new", "old"}


def test_totals_beyond_64_bits_are_an_error():
    rows = pd.DataFrame({"countryCode": ["aa", "aa", "bb", "bb", "aa"], "population": [1 << 62, 1 << 62, -5, -(1 << 62), 1 << 62]})
    (sums,) = P._partial_sums(iter([rows]))
    totals = {r.countryCode: (r.high << 32) + r.low for r in sums.astype(object).itertuples()}
    assert totals == {"aa": 3 << 62, "bb": -5 - (1 << 62)}
    with pytest.raises(OverflowError):
        P._in_range(3 << 62, "aa")


def test_each_micro_batch_is_merged_once(spark, workdir):
    watch, root, ckpt = f"{workdir}/landing", f"{workdir}/table", f"{workdir}/ckpt"
    assert upsert.read_table(spark, root) is None

    def run():
        stream = P.population_changes(P.valid_cities(P.landed_text(spark, watch, max_files_per_trigger=1)))
        upsert.start_upsert(stream, root, ckpt, "countryCode", n_parts=3, state_partitions=2).awaitTermination()
        return sorted((r["countryCode"], r["population"]) for r in upsert.read_table(spark, root).collect())

    for i, data in enumerate((WAVE_1, b"bb,b,B,1,9,1,1\n", b"bb,b,B,1,1,1,1\n")):
        write_bytes(f"{watch}/cities-{i}.csv", data)
        os.utime(f"{watch}/cities-{i}.csv", (1_000_000_000 + i,) * 2)
    assert run() == [("aa", 350), ("bb", 10)]
    assert len([f for f in os.listdir(f"{root}/commits") if f.endswith(".json")]) == 3  # one for each file
    # Without Spark's own note that it ended, the last micro-batch runs again.
    last = max((f for f in os.listdir(f"{ckpt}/commits") if f.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        os.remove(f"{ckpt}/commits/{name}")
    before = sorted(os.listdir(f"{root}/commits"))
    assert run() == [("aa", 350), ("bb", 10)]
    assert sorted(os.listdir(f"{root}/commits")) == before
    write_bytes(f"{watch}/cities-9.csv", WAVE_2)
    assert run() == [("", 5), ("aa", 351), ("bb", 10)]
