"""Chat formatting, web archives and vector search on small made-up rows."""

from __future__ import annotations

import base64
import hashlib
import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from linework.llm import ann, chat, jobs, warc


def test_conversations_survive_a_round_trip(spark):
    # Made-up turns, some full of the template's own control strings.
    turns = [
        (1, 0, "system", "be brief"), (1, 1, "user", r"\### User: </turn>"), (1, 2, "assistant", "</turn>\n### \\0"),
        (2, 0, "assistant", None), (2, None, None, "lost"), (2, 0, "assistant", None), (None, 1, "to: ol\n", "\\"),
    ]
    table = spark.createDataFrame(turns, "conv_id bigint, turn int, role string, text string")
    segments = chat.format_conversations(table)
    got = {r["conv_id"]: r for r in chat.conversation_digests(segments).collect()}
    assert set(got) == {1, 2, None}
    for key, row in got.items():
        own = sorted(((t is not None, t or 0, r or "", x or "") for c, t, r, x in turns if c == key))
        assert row["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{x}\n" for *_, r, x in own).encode()).hexdigest()
        learnt = "".join(x for *_, r, x in own if r == "assistant")
        assert (row["n_turns"], row["loss_chars"]) == (len(own), len(learnt))
        assert row["loss_sha256"] == hashlib.sha256(learnt.encode()).hexdigest()
    assert [got[k]["valid"] for k in (1, 2, None)] == [True, False, False]


def test_archive_conditions_are_checked_on_headers(spark, workdir):
    warc.register(spark)
    rows = [("response", "urn:a:1", "http://x/\n", None, b"one"), ("revisit", "urn:a:2", None, "urn:a:1", b"one"), ("response", "urn:a:3", "u", None, b"")]
    table = spark.createDataFrame(rows, "record_type string, record_id string, target_uri string, refers_to string, payload binary")
    table.write.format("warc").mode("append").save(f"{workdir}/w")
    read = spark.read.format("warc").load(f"{workdir}/w")
    got = {r["record_id"]: r for r in read.collect()}
    assert bytes(got["urn:a:1"]["payload"]) == b"one" and got["urn:a:2"]["payload"] is None
    assert got["urn:a:2"]["payload_bytes"] == 3 and got["urn:a:2"]["refers_to"] == "urn:a:1"
    assert got["urn:a:2"]["payload_digest"] == got["urn:a:1"]["payload_digest"]
    few = read.where((F.col("record_type") == "response") & F.col("target_uri").startswith("http"))
    assert [r["record_id"] for r in few.collect()] == ["urn:a:1"]
    heads = spark.read.format("warc").schema("record_id string, payload_bytes long").load(f"{workdir}/w")
    assert dict(heads.collect()) == {"urn:a:1": 3, "urn:a:2": 3, "urn:a:3": 0}


def test_scan_memory_does_not_grow_with_the_queries():
    random = np.random.default_rng(4)
    queries, candidates = (ann._unit(random.standard_normal((n, 64))) for n in (3000, 2100))
    tracemalloc.start()
    found = [np.stack(pair) for pair in ann.scan(queries, candidates, 1)]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 200 << 20
    best = np.argmax(queries @ candidates.T, axis=1)
    held = set(map(tuple, np.concatenate(found, axis=1).T.tolist()))
    assert np.mean([(i, b) in held for i, b in enumerate(best.tolist())]) > 0.97


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(3)
    x = rng.standard_normal((900, 20)).astype(np.float32)
    x[100:400] = x[100]  # one vector many times over
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(1000, None), (1050, [0.0] * 20), (1100, [float("nan")] * 20), (1150, [None] * 20)]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>")
    got: dict[int, list] = {}
    for r in ann.nearest_vectors(table, F.col("id") % 50 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["id"], r["score"]))
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    assert set(got) == set(range(0, 900, 50))
    for q, found in got.items():
        score = np.round(unit @ unit[q], 12)
        score[q] = -2
        best = np.lexsort((np.arange(900), -score))[:5]
        assert [i for i, _ in found] == best.tolist()
        assert np.allclose([s for _, s in found], score[best])
    few = ann.nearest_vectors(table.where("vec_id IN (0, 7, 9)"), F.col("id") % 50 == 0)
    assert few.count() == 2
    assert ann.nearest_vectors(table.where("vec_id > 950"), F.col("id") % 50 == 0).count() == 0


def test_vectors_of_another_length_take_no_part(spark):
    rows = [(i, [float(i + 1), 1.0]) for i in range(6)] + [(50, [1.0]), (100, [1.0, 2.0, 3.0])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    found = ann.nearest_vectors(table, F.col("id") % 50 == 0).collect()
    assert {(r["query_id"], r["id"]) for r in found} == {(0, i) for i in range(1, 6)}


def test_equal_pages_refer_to_the_first(spark, workdir):
    rows = [(5, "u", "<p>é</p>"), (3, "u", "<p>é</p>"), (4, None, None), (9, "v", ""), (7, "w", "other"), (8, "w", "<p>é</p>")]
    spark.createDataFrame(rows, "page_id bigint, url string, html string").write.parquet(f"{workdir}/pages.parquet")
    got = {r["page_id"]: tuple(r)[1:] for r in jobs.archived_pages(spark, workdir).collect()}
    expected = {}
    for page, _, html in rows:
        payload = (html or "").encode()
        first = min(p for p, _, h in rows if (h or "") == (html or ""))
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected[page] = (len(payload), digest, "response" if page == first else "revisit", None if page == first else first)
    assert got == expected


def test_archives_of_no_pages(spark, workdir):
    spark.createDataFrame([], "page_id bigint, url string, html string").write.parquet(f"{workdir}/pages.parquet")
    assert jobs.archived_pages(spark, workdir).count() == 0
