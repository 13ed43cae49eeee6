"""Text files: offsets, line numbers, selection, compaction and listings."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from linework.operators import wordstats
from linework.plans import textfiles
from linework.sources import files, lines
from tests.conftest import scan_metric, write_bytes


def _expected_lines(data: bytes):
    out, pos = [], 0
    for m in re.finditer(rb"([^\r\n]*)(\r\n|\r|\n|$)", data):
        if m.start() == len(data) and m.group(0) == b"":
            break
        out.append((pos, m.group(1).decode()))
        pos = m.end()
    return out


@pytest.fixture
def tree(workdir):
    root = os.path.join(workdir, "tree")
    write_bytes(f"{root}/a.txt", "é b\r\n\nc d e\rlast".encode())
    write_bytes(f"{root}/sub dir/b%20+.txt", b"x\ny\n")
    write_bytes(f"{root}/c.log", b"\r")
    write_bytes(f"{root}/empty.txt", b"")
    write_bytes(f"{root}/_hidden/h.txt", b"hidden\n")
    write_bytes(f"{root}/.dot.txt", b"dot\n")
    big = "".join(f"w{i} " * (i % 9) + ("\r\n", "\n", "\r")[i % 3] for i in range(600)).encode()
    write_bytes(f"{root}/big.md", big)
    return root


def test_offsets_exact_for_any_split(spark, tree):
    expected = []
    for rel in ("/a.txt", "/sub dir/b%20+.txt", "/c.log", "/empty.txt", "/big.md"):
        data = open(tree + rel, "rb").read()
        expected += [(rel, off, no, text) for no, (off, text) in enumerate(_expected_lines(data))]
    for split in (None, 5, 64, 4096):
        with lines.split_size(spark, split, 0 if split else None):
            got = [tuple(r) for r in lines.read_positioned_lines(spark, tree).collect()]
        assert sorted(got) == sorted(expected), split


def test_many_small_files_take_few_tasks(spark, workdir):
    for i in range(64):
        write_bytes(f"{workdir}/{i}.txt", b"" if i == 7 else b"a\n\nb")
    usual = spark.conf.get("spark.sql.files.openCostInBytes")
    with lines.split_size(spark, 8 << 20):
        got = lines.read_positioned_lines(spark, workdir)
    assert got.rdd.getNumPartitions() <= 2 * spark.sparkContext.defaultParallelism
    expected = [(f"/{i}.txt", *r) for i in range(64) if i != 7 for r in ((0, 0, "a"), (2, 1, ""), (3, 2, "b"))]
    assert sorted(tuple(r) for r in got.collect()) == sorted(expected)
    assert spark.conf.get("spark.sql.files.openCostInBytes") == usual
    with lines.split_size(spark, None, 1), lines.small_files_together(spark):
        assert spark.conf.get("spark.sql.files.openCostInBytes") == "1"  # the caller's own cost


def test_first_fixture_offsets(spark, tree):
    with lines.split_size(spark, 5, 0):
        got = lines.read_positioned_lines(spark, tree, path_regex=r"/a\.txt").orderBy("offset").collect()
    assert [r["offset"] for r in got] == [0, 6, 7, 13]
    assert [r["line"] for r in got] == ["é b", "", "c d e", "last"]


def test_selection_prunes_files(spark, workdir):
    root = os.path.join(workdir, "sel")
    write_bytes(f"{root}/a.txt", b"0123456789")
    write_bytes(f"{root}/b.txt", b"0123456789A")
    write_bytes(f"{root}/c.log", b"x" * 50)

    def paths(**kw):
        return sorted({r["path"] for r in lines.read_lines(spark, root, **kw).collect()})

    assert paths(path_regex=r".*\.txt") == ["/a.txt", "/b.txt"]
    assert paths(min_size=10) == ["/b.txt", "/c.log"]
    assert paths(path_regex=r".*\.txt", min_size=10) == ["/b.txt"]
    assert paths(path_regex=r"b\.txt") == []
    assert paths(min_size=0) == ["/a.txt", "/b.txt", "/c.log"]
    df = lines.read_lines(spark, root, path_regex=r".*\.txt", min_size=10)
    df.collect()
    assert scan_metric(spark, df, "numFiles") == [1]


def test_plain_paths_with_spaces_and_percent(spark, tree):
    got = {r["path"] for r in lines.read_lines(spark, tree, path_regex=r"/sub dir/b%20\+\.txt").collect()}
    assert got == {"/sub dir/b%20+.txt"}


def test_words_filters_and_counters(spark, workdir):
    root = os.path.join(workdir, "words")
    write_bytes(f"{root}/w.txt", b"\n \t\nalpha\none two three four five\n1 2 3 4 5 6\n")
    counted = wordstats.words_per_line(lines.read_positioned_lines(spark, root))
    assert sorted(r["n_words"] for r in counted.collect()) == [0, 0, 1, 5, 6]
    assert wordstats.more_words_than(counted, 0).count() == 3
    assert wordstats.more_words_than(counted, "").count() == 3
    assert wordstats.more_words_than(counted, 5).count() == 1
    for overlap, expected in ((False, (2, 2, 1)), (True, (2, 2, 3))):
        obs = Observation(f"c{overlap}")
        wordstats.observe_buckets(counted, obs, overlap).collect()
        assert (obs.get["lines_zero"], obs.get["lines_one_to_five"], obs.get["lines_six_plus"]) == expected
    by_dir = wordstats.buckets_by_directory(counted).collect()
    assert [(r["directory"], r["lines_zero"]) for r in by_dir] == [("", 2)]


def test_compaction_keeps_every_line_once(spark, tree, workdir):
    out = os.path.join(workdir, "compacted")
    visible = ("/a.txt", "/sub dir/b%20+.txt", "/c.log", "/big.md", "/empty.txt")
    total = sum(os.path.getsize(tree + p) for p in visible)
    rows = files.compact_small_files(spark, tree, out, target_bytes=total // 2 + 1)
    expected = sum(len(_expected_lines(open(tree + p, "rb").read())) for p in visible)
    assert rows.count() == expected
    written = [r["value"] for r in spark.read.text(out).collect()]
    assert len(written) == expected
    n_files = len([f for f in os.listdir(out) if f.startswith("part-")])
    assert n_files == 2
    with pytest.raises(Exception):
        files.compact_small_files(spark, tree, out, target_bytes=100)


def test_filtered_copy_writes_offsets(spark, tree, workdir):
    out = os.path.join(workdir, "copy")
    rows = files.filtered_copy(spark, tree, out, r".*\.txt", 5)
    assert {r["path"] for r in rows.collect()} == {"/a.txt"}
    assert sorted(r["value"] for r in spark.read.text(out).collect()) == ["0\té b", "13\tlast", "6\t", "7\tc d e"]


def test_inventory_lists_hidden_and_empty(spark, tree):
    got = {r["path"]: r["length"] for r in files.file_inventory(spark, tree).collect()}
    assert got["/_hidden/h.txt"] == 7 and got["/.dot.txt"] == 4 and got["/empty.txt"] == 0
    assert got["/a.txt"] == len("é b\r\n\nc d e\rlast".encode())


def test_inventory_of_deep_and_wide_folders(spark, workdir):
    root = f"{workdir}/a b%20+é"
    names = [f"{'/'.join('xyz'[:d])}/{'_.'[i % 2]}f{i} %20+.txt" for d in range(4) for i in range(7)]
    for i, name in enumerate(names):
        write_bytes(f"{root}/{name}", b"x" * i)
    os.makedirs(f"{root}/x/empty/_deeper")
    got = files.file_inventory(spark, root)
    expected = {}
    for folder, _, found in os.walk(root):
        for f in found:
            at = os.stat(f"{folder}/{f}")
            expected[f"{folder}/{f}"[len(root):]] = (at.st_size, at.st_mtime_ns // 1_000_000)
    rows = got.withColumn("ms", F.unix_millis("modification_time")).collect()
    assert {r["path"]: (r["length"], r["ms"]) for r in rows} == expected and len(rows) == 28
    assert files.file_inventory(spark, f"{root}/x/empty").count() == 0


def test_offsets_carry_across_arrow_batches(spark, tree):
    expected = sorted(tuple(r) for r in lines.read_positioned_lines(spark, tree).collect())
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    old = spark.conf.get(key)
    spark.conf.set(key, "3")
    try:
        for split in (None, 50):
            with lines.split_size(spark, split, 1 if split else None):
                got = sorted(tuple(r) for r in lines.read_positioned_lines(spark, tree).collect())
            assert got == expected
    finally:
        spark.conf.set(key, old)


def test_no_line_is_lost_when_splits_change_after_the_frame_is_made(spark, workdir):
    write_bytes(f"{workdir}/in/a.txt", b"".join(b"line %d\r\n" % i for i in range(20_000)))
    write_bytes(f"{workdir}/in/b.txt", b"x\ry\n" * 5_000)
    with lines.split_size(spark, 40_000, 1):
        df = lines.read_positioned_lines(spark, f"{workdir}/in")
    with lines.split_size(spark, 7_001, 1):
        got = df.collect()
    assert len(got) == 30_000
    assert {r["line_no"] for r in got if r["path"] == "/a.txt"} == set(range(20_000))


def test_wide_track_lines_follow_the_policy(spark, workdir):
    good, bad = (["t", "s", artist, *["x"] * 49] for artist in ("7", "AR7"))
    write_bytes(f"{workdir}/tracks/a.tsv", "\n".join(["short", "\t".join(good), "\t".join(bad)]).encode())
    with pytest.raises(Exception, match="rejected record"):
        textfiles.wide_track_lines(spark, f"{workdir}/tracks")
    seen = Observation()
    rows = textfiles.wide_track_lines(spark, f"{workdir}/tracks", on_error="drop", observation=seen).collect()
    assert [(r["file"], r["offset"], r["artist_id"]) for r in rows] == [("a.tsv", 6, 7)]
    assert seen.get == {"kept": 1, "rejected": 1}
