"""Corpus operators on small made-up texts, against plain Python versions."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from linework.llm import exact_dedup, jobs, line_dedup, mixing, near_dedup, packing, quality_crf, repeats, suffixes, tokens
from linework.session import BATCH_BYTES

DOCS = "doc_id bigint, text string, source string, n bigint, best string, c string"


def docs(spark, texts, source="s"):
    """Documents with extra columns whose names the operators also use."""
    return spark.createDataFrame([(i, t, source, i, "x", None) for i, t in enumerate(texts)], DOCS)


def words(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    base = [words(rng, n) for n in (1, 4, 5, 6, 60, 300, 900)]
    near = [t.replace(" ", " ", 1) + " end" for t in base[4:]]
    return [None, "", " \n\t", *base, *base[2:5], *near, "A  a\nb", "aab", "é" * 80, "ab" * 300, "ab" * 200, "x" * 49]


def test_exact_duplicates_keep_the_longest_then_smallest_id(spark, texts):
    got = {r["doc_id"]: r for r in exact_dedup.exact_duplicates(docs(spark, texts)).collect()}
    plain = {i: "".join((t or "").translate({ord(c): None for c in exact_dedup.WHITE_SPACE})) for i, t in enumerate(texts)}
    assert len(got) == len(texts)
    for i, content in plain.items():
        group = [j for j in plain if plain[j] == content]
        keep = min(group, key=lambda j: (-len(texts[j] or ""), j))
        assert (got[i]["keep_id"], got[i]["group_size"], got[i]["kept"]) == (keep, len(group), i == keep)
        assert got[i]["text_sha256"] == hashlib.sha256(content.encode()).hexdigest()


def test_near_duplicates_match_all_pairs(spark, texts):
    got = {r["id"]: r["class_id"] for r in near_dedup.near_duplicate_classes(docs(spark, texts)).collect()}

    def bag(text):
        w = (text or "").lower().split()
        return Counter(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) if w else Counter()

    bags = [bag(t) for t in texts]
    label = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            either = (bags[i] | bags[j]).total()
            if not either or (bags[i] & bags[j]).total() >= 0.8 * either:
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    assert got == dict(enumerate(label))
    kept = near_dedup.drop_near_duplicates(docs(spark, texts))
    assert kept.columns == docs(spark, texts).columns
    assert {r["doc_id"] for r in kept.collect()} == set(label)


def test_near_duplicates_that_share_one_crowded_bucket(spark):
    # Half of every text is the same, so texts that are no duplicates meet in most buckets too.
    rng = random.Random(9)
    shared = words(rng, 120)
    base = [f"{words(rng, 100)} {shared}" for _ in range(100)]
    table = docs(spark, [f"{t} {words(rng, 20)}" for t in [*base, *base]])
    keys = {r["id"]: set(r["bands"]) for r in near_dedup.signatures(table, bands=2, rows=1).collect()}
    got = {r["id"]: r["class_id"] for r in near_dedup.near_duplicate_classes(table, bands=2, rows=1).collect()}
    meet = [i for i in range(100) if keys[i] & keys[i + 100]]
    assert len(meet) > 80 and [i for i in meet if got[i + 100] != i] == []


def test_near_duplicates_in_one_large_group_of_similar_texts(spark):
    # Every text shares two thirds of its words with all others, which is too little; each has one true near copy.
    rng = random.Random(10)
    shared = words(rng, 160)
    base = [f"{words(rng, 60)} {shared}" for _ in range(400)]
    got = {r["id"]: r["class_id"] for r in near_dedup.near_duplicate_classes(docs(spark, [*base, *[f"{t} {words(rng, 12)}" for t in base]])).collect()}
    assert all(c in (i, i - 400) for i, c in got.items())
    assert sum(got[i + 400] == i for i in range(400)) >= 0.98 * 400


@pytest.mark.parametrize("room", [near_dedup.ROOM, 50_000])
def test_near_duplicates_that_meet_in_one_crowded_band_only(spark, monkeypatch, room):
    # All texts share over half of their words, so every bucket is crowded; with a small room it is dealt over several.
    monkeypatch.setattr(near_dedup, "ROOM", room)
    rng = random.Random(11)
    shared = words(rng, 200)
    base = [f"{words(rng, 60)} {shared}" for _ in range(300)]
    table = docs(spark, [*base, *[f"{t} {words(rng, 50)}" for t in base]])
    keys = {r["id"]: set(r["bands"]) for r in near_dedup.signatures(table, bands=6, rows=4).collect()}
    got = {r["id"]: r["class_id"] for r in near_dedup.near_duplicate_classes(table, bands=6, rows=4).collect()}
    assert got == {i: i - 300 if i >= 300 and keys[i] & keys[i - 300] else i for i in range(600)}
    assert sum(len(keys[i] & keys[i + 300]) == 1 for i in range(300)) > 3


def test_texts_of_one_id_join_their_classes(spark):
    rng = random.Random(12)
    a, b = words(rng, 40), words(rng, 40)
    table = spark.createDataFrame([(0, a), (1, b), (2, a), (2, b), (3, words(rng, 40))], "doc_id bigint, text string")
    got = {r["id"]: r["class_id"] for r in near_dedup.near_duplicate_classes(table).collect()}
    assert got == {0: 0, 1: 0, 2: 0, 3: 3}


def test_long_texts_reach_python_a_few_at_a_time(spark):
    near_dedup.near_duplicate_classes(docs(spark, ["a b"]))
    table = spark.range(0, 300, 1, 1).select(F.repeat(F.lit("x"), 100_000).alias("text"))
    sizes = table.mapInArrow(lambda batches: (pa.RecordBatch.from_pydict({"n": [b.nbytes]}) for b in batches), "n bigint")
    assert max(r["n"] for r in sizes.collect()) < 2 * BATCH_BYTES


def test_repeated_passages_of_rows_that_share_an_id(spark):
    rng = random.Random(13)
    a, b = words(rng, 40), words(rng, 40)
    table = spark.createDataFrame([(1, a), (2, b), (2, f"{b} {a}"), (None, a)], "doc_id bigint, text string")
    got = sorted((r["n_bytes"], r["n_removed"]) for r in repeats.remove_repeats(table).collect())
    assert got == sorted([(len(a), 0), (len(b), 0), (len(a) + len(b) + 1, len(a)), (len(a), 0)])


def test_repeated_passages_shuffle_texts_once(spark, texts):
    key = "spark.sql.autoBroadcastJoinThreshold"
    usual = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        found = repeats.remove_repeats(docs(spark, texts))
        found.collect()
    finally:
        spark.conf.set(key, usual)
    assert "ReusedExchange" in found._jdf.queryExecution().executedPlan().toString()


def test_repeated_passages_match_brute_force(spark, texts):
    got = {r["doc_id"]: r for r in repeats.remove_repeats(docs(spark, texts)).collect()}
    seen: dict[bytes, int] = {}
    for i, text in enumerate(texts):
        b = (text or "").encode()
        gone = np.zeros(len(b), bool)
        for k in range(len(b) - 49):
            if seen.setdefault(b[k : k + 50], i) < i:
                gone[k : k + 50] = True
        kept = np.frombuffer(b, np.uint8)[~gone].tobytes()
        assert (got[i]["n_bytes"], got[i]["n_removed"], bytes(got[i]["kept"])) == (len(b), gone.sum(), kept)


def test_suffix_order_with_queues_on_disk():
    rng = np.random.default_rng(1)
    for _ in range(50):
        x = np.append(rng.integers(0, 4, rng.integers(2, 300)), [1, 0]).astype(np.uint16)
        order = suffixes.sort_suffixes(x, suffixes.symbol_keys(x), memory_entries=20)
        ends = [*x.tolist(), *[0] * 60]
        found = [ends[i : i + 56] for i in order]
        assert sorted(order) == list(range(len(x) - 1)) and found == sorted(found)


def test_packing_places_every_token_once(spark, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER)
    plain = Tokenizer.from_file(path)
    tricky = ["  ", "a  b", "x\n\n y  ", "don't it's", "tab\t x", " 　日本 語", "\x1c x", "end <|endoftext|> start"]
    all_texts = [*texts, *tricky]
    pieces = packing.pack(docs(spark, all_texts), jobs.tokenizer_file()).collect()
    rebuilt: dict[int, bytes] = {}
    for p in sorted(pieces, key=lambda p: (p["doc_id"], p["start"])):
        assert p["start"] == len(rebuilt.get(p["doc_id"], b"")) // 4 and len(p["ids"]) == 4 * p["length"]
        rebuilt[p["doc_id"]] = rebuilt.get(p["doc_id"], b"") + bytes(p["ids"])
    for i, text in enumerate(all_texts):
        assert np.frombuffer(rebuilt[i], "<u4").tolist() == [*plain.encode(text or "", add_special_tokens=False).ids, 0]
    ends: dict[int, int] = {}
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == ends.get(p["sequence_id"], 0)
        ends[p["sequence_id"]] = p["offset"] + p["length"]
    assert max(ends.values()) <= 1024


def test_boilerplate_goes_from_its_own_site_only(spark):
    rows = [(i, f"menu\nown {i}\n\nlast {i}", "a", i, "x", None) for i in range(10)]
    rows += [(20, "menu\nown 20", "b", 0, "x", None), (21, None, "a", 0, "x", None), (22, "menu", None, 0, "x", None)]
    got = {r["doc_id"]: r for r in line_dedup.drop_boilerplate(spark.createDataFrame(rows, DOCS), removed="cut").collect()}
    assert got[3]["text"] == "own 3\n\nlast 3" and got[3]["cut"] == 1 and got[3]["best"] == "x"
    assert (got[20]["text"], got[21]["text"], got[22]["text"]) == ("menu\nown 20", None, "menu")


def test_copies_of_one_text_keep_their_lines(spark):
    rows = [(i, "first\nmenu\nlast" if i < 20 else f"own {i}\nmenu", "a", i, "x", None) for i in range(60)]
    got = {r["doc_id"]: r["text"] for r in line_dedup.drop_boilerplate(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {i: "first\nlast" if i < 20 else f"own {i}" for i in range(60)}


def test_changed_copies_of_one_text_keep_their_sentences(spark):
    rng = random.Random(6)
    article = [words(rng, 9) for _ in range(30)]
    rows = []
    for i in range(1_020):
        own = [words(rng, 8) for _ in range(5)] if i >= 20 else [*article[:i], f"changed {i}", *article[i + 1 :]]
        rows.append((i, "\n".join(["menu", *own]), "a", i, "x", None))
    got = {r["doc_id"]: r["text"] for r in line_dedup.drop_boilerplate(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {i: text.removeprefix("menu\n") for i, text, *_ in rows}


def test_lines_on_a_few_percent_of_pages_are_boilerplate(spark):
    rows = [(i, f"own {i}\nlicence" if i < 6 else f"own {i}", "a", i, "x", None) for i in range(200)]
    got = {r["doc_id"]: r["text"] for r in line_dedup.drop_boilerplate(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {i: f"own {i}" for i in range(200)}


def test_poisson_counts_and_source_shares(spark):
    u = np.random.default_rng(0).random(200_000)
    for rate in (0.0, 0.3, 4.0, 900.0):
        n = mixing.poisson_counts(np.full(len(u), rate), u)
        assert abs(n.mean() - rate) <= 0.02 * rate and abs(n.var() - rate) <= 0.03 * rate
    rows = spark.range(20_000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 10 > 0, "big").alias("source"), F.lit(1).alias("copy")
    )
    mixed = mixing.mix_sources(rows, {"big": 0.5, None: 0.5})
    assert mixed.columns == rows.columns
    shares = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(shares["big"] - 10_000) < 400 and abs(shares[None] - 10_000) < 700


def test_quality_of_held_out_documents(spark):
    # Made-up junk: symbols after every word.
    rng = random.Random(2)
    rows = []
    for i in range(600):
        good = i % 3 > 0
        lines = [words(rng, rng.randint(3, 20)) for _ in range(rng.randint(1, 6))]
        rows.append((i, "\n".join(lines if good else [x.replace(" ", "%%% ") for x in lines]), int(good)))
    table = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    held = [r for r in rows if zlib.crc32(str(r[0]).encode()) % 5 == 0]
    learnt = table.where(~jobs.held_out())
    model = quality_crf.train(learnt.drop("quality"), learnt.select("doc_id", "quality"))
    odd = spark.createDataFrame([(-1, None), (-2, ""), (-3, "\n" * 50)], "doc_id bigint, text string")
    scored = table.drop("quality").union(odd).select("doc_id", quality_crf.quality_score(model).alias("s"))
    scores = dict(scored.collect())
    assert all(0 <= s <= 1 for s in scores.values())
    right = [(scores[i] >= quality_crf.MIN_SCORE) == bool(q) for i, _, q in held]
    assert len(right) > 80 and sum(right) >= 0.95 * len(right)


@pytest.mark.parametrize("run", [
    exact_dedup.exact_duplicates,
    near_dedup.near_duplicate_classes,
    repeats.remove_repeats,
    line_dedup.drop_boilerplate,
    mixing.mix_sources,
])
def test_empty_tables_and_null_ids(spark, run):
    assert run(docs(spark, [])).count() == 0
    rows = spark.createDataFrame([(None, None, None, None, None, None), (1, "a", None, None, None, None)], DOCS)
    assert run(rows).count() >= (0 if run is mixing.mix_sources else 2)


def test_long_white_space_has_the_ids_of_the_plain_tokenizer():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER)
    coder = tokens.TokenEncoder(jobs.tokenizer_file())
    for text in (" " * 1_000_000 + "a", "a" + "\n" * 1_000_000, "x " * 60_000):
        assert np.frombuffer(coder.encode(text), coder.dtype).tolist() == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids


def test_packing_an_empty_table(spark):
    assert packing.pack(docs(spark, []), jobs.tokenizer_file()).count() == 0
