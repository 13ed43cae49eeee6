"""Avro, SequenceFile, key-sorted tables and key/value text sinks."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from linework.sources import avro, indexed, seqfile, sinks, wordindex
from tests.conftest import scan_metric


def test_avro_round_trip_with_reader_schema(spark, workdir):
    df = spark.createDataFrame(
        [("aa", "x", "X", None, 2**40, 1.5, None), ("", "y", "Y", 3, None, None, None)],
        "countryCode string, cityName string, cityFullName string, regionCode int, population bigint, "
        "latitude float, longitude float",
    )
    out = os.path.join(workdir, "avro")
    avro.write_avro(df, out, avro.CITY_SCHEMA)
    header = open([os.path.join(out, f) for f in os.listdir(out) if f.endswith(".avro")][0], "rb").read(400)
    assert b'"name":"City"' in header and b'["long","null"]' in header
    back = avro.read_avro(spark, out, avro.CITY_SCHEMA)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
    narrow = avro.with_default_field(avro.CITY_SCHEMA, ["countryCode", "population"], "source", "avro")
    got = avro.read_avro(spark, out, narrow).collect()
    assert sorted(tuple(r) for r in got) == [("", None, "avro"), ("aa", 2**40, "avro")]
    totals = avro.population_total(back).collect()
    assert [tuple(r) for r in totals] == [("aa", 2**40)]


def test_sequence_files_keep_long_keys(spark, workdir):
    pairs = spark.createDataFrame(
        [("/d/a.txt", 0, "x"), ("/d/a.txt", 1, ""), ("/b b.txt", 0, "é")], "path string, key bigint, value string"
    )
    out = os.path.join(workdir, "seq")
    seqfile.write_per_file(spark, pairs, out)
    assert sorted(f for f in os.listdir(os.path.join(out, "d")) if not f.startswith(".")) == ["a.txt.seq"]
    header = open(os.path.join(out, "b b.txt.seq"), "rb").read(100)
    assert seqfile.header_types(header) == ("bigint", "string")
    assert b"org.apache.hadoop.io.LongWritable" in header and b"org.apache.hadoop.io.Text" in header
    got = seqfile.read_pairs(spark, out).collect()
    assert sorted((r["file"].rsplit("/", 1)[1], r["key"], r["value"]) for r in got) == [
        ("a.txt.seq", 0, "x"), ("a.txt.seq", 1, ""), ("b b.txt.seq", 0, "é")
    ]


def test_many_small_sequence_files_take_few_tasks(spark, workdir):
    # Lengths around those at which Hadoop writes them with another number of bytes, and a file of several marks.
    values = ["x" * n for n in (0, 127, 128, 255, 256, 65_535, 65_536)] + ["é" * 3000] * 60
    rows = [(f"/d{i % 7}/{i}", i, "v") for i in range(300)] + [("/long", i, v) for i, v in enumerate(values)]
    pairs = spark.createDataFrame(rows, "path string, key bigint, value string")
    out = os.path.join(workdir, "seq")
    assert seqfile.write_per_file(spark, pairs.repartition(5), out) == 301
    got = seqfile.read_pairs(spark, out)
    assert got.rdd.getNumPartitions() <= 4 * spark.sparkContext.defaultParallelism
    assert sorted((r["file"].split("/seq", 1)[1], r["key"], r["value"]) for r in got.collect()) == sorted(
        (path + ".seq", key, value) for path, key, value in rows
    )
    with pytest.raises(FileExistsError):
        seqfile.write_per_file(spark, pairs, out)


def test_sequence_files_of_different_types_are_read_together(spark, workdir):
    parts = {
        "a": spark.createDataFrame([(1, "x"), (2**40, "")], "key bigint, value string"),
        "b": spark.createDataFrame([(-7, "line\nbreak")], "key int, value string"),
        "c": spark.createDataFrame([(3, 2.5)], "key int, value double"),
    }
    for name, pairs in parts.items():
        seqfile.write_pairs(spark, pairs, os.path.join(workdir, "seq", name))
    assert seqfile.stored_types(spark, os.path.join(workdir, "seq")) == [("bigint", "string"), ("int", "double"), ("int", "string")]
    got = seqfile.read_pairs(spark, os.path.join(workdir, "seq"))
    assert dict(got.dtypes) == {"file": "string", "key": "bigint", "value": "string"}
    found = sorted((r["file"].split("/")[-2], r["key"], r["value"]) for r in got.collect())
    assert found == [("a", 1, "x"), ("a", 2**40, ""), ("b", -7, "line\nbreak"), ("c", 3, "2.5")]
    open(os.path.join(workdir, "seq", "note.txt"), "w").write("no pairs here")
    with pytest.raises(Exception, match="not a SequenceFile"):
        seqfile.read_pairs(spark, os.path.join(workdir, "seq"))


def test_indexed_table_positions_and_lookup(spark, workdir):
    rows = [(p, k, f"{p}:{k}") for p in ("b", "a", "é", "Z") for k in range(50)]
    df = spark.createDataFrame(rows, "path string, key bigint, value string")
    out = os.path.join(workdir, "idx")
    built = indexed.build(df, ["path", "key"], out, n_files=4).collect()
    order = sorted(rows, key=lambda r: (r[0].encode(), r[1]))
    assert sorted((r["pos"], r["path"], r["key"]) for r in built) == [(i, p, k) for i, (p, k, _) in enumerate(order)]
    probes = spark.createDataFrame([("a", 10), ("a", 10), ("é", 49), ("a", 999), ("q", 1)], "path string, key bigint")
    found = indexed.lookup(spark, out, probes, ["path", "key"])
    assert sorted(tuple(r) for r in found.select("path", "key").collect()) == [("a", 10), ("é", 49)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [" in plan and "In(path" in plan


def test_kv_sink_fails_on_existing_folder(spark, workdir):
    df = spark.createDataFrame([("a", 1), ("b", None)], "k string, v bigint")
    out = os.path.join(workdir, "kv")
    sinks.write_kv_text(df, "k", "v", out, n_files=3, hash_by_key=True, sort_by_key=True)
    assert sorted(r[0] for r in spark.read.text(out).collect()) == ["a\t1", "b\t"]
    with pytest.raises(Exception):
        sinks.write_kv_text(df, "k", "v", out)
    back = sinks.read_kv_text(spark, out, "string", "bigint").orderBy("key").collect()
    assert [tuple(r) for r in back] == [("a", 1), ("b", None)]


def test_map_file_export_has_index_and_sorted_data(spark, workdir):
    rows = [(p, k, f"{p}:{k}") for p in ("b", "a", "ab") for k in (0, 2, 10)]
    df = spark.createDataFrame(rows, "path string, key bigint, value string")
    out = os.path.join(workdir, "mapfiles")
    indexed.export_map_files(df, ["path", "key"], "value", out, n_files=2)
    parts = sorted(d for d in os.listdir(out) if d.startswith("part-"))
    assert parts and all(sorted(os.listdir(os.path.join(out, d))) == [".data.crc", ".index.crc", "data", "index"] for d in parts)
    back = seqfile.read_pairs(spark, out, with_file=True).where("file LIKE '%/data'").collect()
    keys = [r["key"] for r in sorted(back, key=lambda r: (r["file"], r["key"]))]
    assert [k.split("\x00")[0] for k in keys] == ["a"] * 3 + ["ab"] * 3 + ["b"] * 3
    assert [k.split("\x00")[1] for k in keys][:3] == ["00000000000000000000", "00000000000000000002", "00000000000000000010"]


def test_kv_read_back_splits_at_the_numeric_side(spark, workdir):
    df = spark.createDataFrame([("a\tb", 5), ("c\u2028d", 7)], "k string, v bigint")
    out = os.path.join(workdir, "kv-tabs")
    sinks.write_kv_text(df, "k", "v", out)
    got = sorted(tuple(r) for r in sinks.read_kv_text(spark, out, "string", "bigint", split_at="last").collect())
    assert got == [("a\tb", 5), ("c\u2028d", 7)]
    pairs = spark.createDataFrame([(1, "x\ty"), (2, "")], "k bigint, v string")
    out2 = os.path.join(workdir, "kv-first")
    sinks.write_kv_text(pairs, "k", "v", out2)
    got = sorted(tuple(r) for r in sinks.read_kv_text(spark, out2, "bigint", "string").collect())
    assert got == [(1, "x\ty"), (2, "")]


def test_dense_numbers_cover_zero_to_n(spark):
    df = spark.range(0, 1000, 1, 7).selectExpr("cast(id * 3 as string) AS g")
    got = sorted(r["n"] for r in seqfile.dense_numbers(df, "n").collect())
    assert got == list(range(1000))


def test_lookup_opens_only_files_that_can_hold_a_probe(spark, workdir):
    out = os.path.join(workdir, "ranges")
    rows = spark.range(0, 60_000).select((F.col("id") % 7).cast("string").alias("value"), F.col("id").alias("key"))
    indexed.build(rows, ["key"], out, n_files=12)
    ends = spark.createDataFrame([(k,) for k in (0, 1, 2, 3, 4, 5, 6, 7, 59_995, 59_996, 59_997, 59_998, 59_999)], "key bigint")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # else the scans hide inside finished stages
    try:
        for probes, n in ((ends, 13), (spark.range(100, 12_100).withColumnRenamed("id", "key"), 12_000)):
            found = indexed.lookup(spark, out, probes, ["key"])
            assert len(found.collect()) == n
            assert 0 < scan_metric(spark, found)[0] <= 5
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)


def test_lookup_by_leading_key_finds_every_file_that_holds_it(spark, workdir):
    rng = random.Random(8)
    rows = [(rng.choice("aabbbbbbbbbbcdxyz"), i) for i in range(3_000)]  # most rows share one key over many files
    out = os.path.join(workdir, "hot")
    indexed.build(spark.createDataFrame(rows, "word string, n bigint"), ["word", "n"], out, n_files=9)
    for wanted in (["b"], ["a", "c", "q", ""], ["z", "zz"], list("abcdxyz"), []):
        found = indexed.lookup(spark, out, spark.createDataFrame([(w,) for w in wanted], "word string"), ["word"])
        assert sorted((r["word"], r["n"]) for r in found.collect()) == sorted(r for r in rows if r[0] in wanted)


def test_word_lookup_opens_only_files_that_can_hold_it(spark, workdir):
    lines = [(f"f{i % 50}", f"w{i} all w{i}\tw{i + 1}") for i in range(4_000)]
    out = os.path.join(workdir, "words")
    whole = wordindex.build(spark.createDataFrame(lines, "path string, text string"), out, n_files=10)
    assert whole.count() > 8_000
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # else the scans hide inside finished stages
    try:
        found = wordindex.lookup(spark.createDataFrame([("w77",), ("nowhere",)], "word string"), out)
        assert {tuple(r) for r in found.collect()} == {("w77", "f27", 2, 2), ("w77", "f26", 1, 2)}
        assert 0 < scan_metric(spark, found)[0] <= 2
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
