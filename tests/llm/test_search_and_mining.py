"""Lexical search, phrase mining and toxicity on made-up texts, against plain Python versions."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from linework.llm import collocations, lexical_search, toxicity

DOCS = "doc_id bigint, text string, lang string, score string, id bigint, n bigint"
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
ODD = [None, "", " .,;\n", "É é ß日本 x1\x00y", "A a A a. a a!a", "the " * 3000]


def docs(spark, texts, langs=("en",)):
    """Documents with extra columns whose names the operators also use."""
    return spark.createDataFrame([(i, t, langs[i % len(langs)], "x", 1, None) for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    vocabulary = ["".join(rng.choices("abcdef", k=rng.randint(1, 4))) for _ in range(60)]
    out = [" ".join(rng.choices(vocabulary, range(60, 0, -1), k=rng.randint(1, 200))) for _ in range(150)]
    out = [t.replace("a b", "a, B").replace(" c", "\t\tC") for t in out]
    return [*out, *out[:30], *ODD]


def plain_search(texts, queries, places):
    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))

    held = [Counter(terms(t)) for t in texts]
    n, total = sum(bool(h) for h in held), sum(h.total() for h in held)
    df = Counter(t for h in held for t in h)
    out = set()
    for q, text in queries:
        scores = []
        for d, h in enumerate(held):
            m = 10 + 90 * h.total() * n // max(1, total)
            weigh = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) for t in set(terms(text)) & h.keys()}
            scores.append((sum(w * (10**9 * h[t] // (1000 * h[t] + 8 * m)) for t, w in weigh.items()), -d))
        best = sorted((s for s in scores if s[0] > 0), reverse=True)[:places]
        out |= {(q, rank, -d, score) for rank, (score, d) in enumerate(best, 1)}
    return out


@pytest.mark.parametrize("at_once", [lexical_search.TERMS_AT_ONCE, 30])
def test_search_ranks_like_scoring_every_document(spark, texts, at_once):
    queries = [(i, t) for i, t in enumerate([*texts[:20], "日本 É", "nowhere", *ODD])]
    asked = spark.createDataFrame(queries, "item_id bigint, text string")
    got = lexical_search.search(docs(spark, texts), asked, places=7, terms_at_once=at_once)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert {tuple(r) for r in got.collect()} == plain_search(texts, queries, 7)


def test_bounds_are_never_below_scores(texts):
    queries = [(0, texts[3]), (1, texts[5] + texts[6])]
    hasher = lexical_search.WordHasher()
    whole = [t or "" for t in texts]
    data = np.frombuffer("".join(whole).encode(), np.uint8)
    offsets = np.cumsum([0, *(len(t.encode()) for t in whole)])
    row, h = lexical_search._terms(hasher, data, offsets)
    asked = [np.unique(lexical_search._terms(hasher, np.frombuffer(t.encode(), np.uint8), np.array([0, len(t.encode())]))[1]) for _, t in queries]
    q = lexical_search._numbered([0, 1], asked)
    n = np.bincount(row, minlength=len(whole))
    q.n_docs, q.n_terms = int((n > 0).sum()), int(n.sum())
    df = Counter(t for r in range(len(whole)) for t in set(h[row == r].tolist()))
    q.weights = np.array([math.floor(1000 * math.log((2 * q.n_docs + 2) / (2 * df[t] + 1))) for t in q.terms.tolist()], float)
    bound = {}
    for width, rows, bitmaps in lexical_search._blocks(row, h, len(whole)):
        bound |= {(i, int(r)): b for i, line in enumerate(q.bounds(width, n[rows], bitmaps)) for r, b in zip(rows, line, strict=True)}
    scores = plain_search(texts, queries, len(texts))
    assert len(scores) > 200 and all(bound[i, d] >= score for i, _, d, score in scores)


def plain_collocations(texts, langs, min_count, places):
    found, n = defaultdict(Counter), Counter()
    for i, text in enumerate(texts):
        lang = langs[i % len(langs)] or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for k in range(1, 6):
                found[lang].update(tuple(words[j : j + k]) for j in range(len(words) - k + 1))
    out = set()
    for lang, f in found.items():
        candidates = {p for p, a in f.items() if a >= min_count and len(p) > 1}
        inside = {p[i:j] for p in candidates for i in range(len(p)) for j in range(i + 2, len(p) + 1) if f[p[i:j]] <= f[p] and j - i < len(p)}
        scored = []
        for p in candidates - inside:
            score, k = min((1000 * f[p] * n[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:places], 1):
            out.add((lang, rank, phrase.decode(), -a, l, r, n[lang], -score))
    return out


@pytest.mark.parametrize("max_ranked", [collocations.MAX_RANKED, 10])
def test_phrases_match_counting_all_of_them(spark, texts, max_ranked):
    langs = ("en", "de", None)
    got = collocations.collocations(docs(spark, texts, langs), min_count=4, places=300, max_ranked=max_ranked)
    assert {tuple(r) for r in got.collect()} == plain_collocations(texts, langs, 4, 300)


def test_crowded_tiles_count_like_sorted_pairs(monkeypatch):
    rng = np.random.default_rng(3)
    left, right = (np.minimum(rng.zipf(1.3, 40_000), 50_000).astype(np.uint64) for _ in range(2))
    expected = Counter(zip(left.tolist(), right.tolist(), strict=True))
    monkeypatch.setattr(collocations, "CROWDED", 500)
    parts = list(collocations.count_pairs(left, right))
    assert len(parts) > 2
    assert Counter({(a, b): n for part in parts for a, b, n in zip(*(x.tolist() for x in part), strict=True)}) == expected


def test_sparse_runs_are_numbered_and_kept_together(spark):
    # Each row holds two runs; 1 2 and 2 3 are frequent pairs, 3 4 and 3 1 are not.
    rows = [(np.array([1, 2, 3, 4, 0, 2, 3, 0], np.uint64).tobytes(),), (np.array([3, 4, 0], np.uint64).tobytes(),)] * 500
    keys = collocations.pair_keys(np.array([1, 2], np.uint64), np.array([2, 3], np.uint64))
    ranks = spark.sparkContext.broadcast((keys, np.array([8, 9], np.uint64), False))
    got = collocations._number_pairs(spark.createDataFrame(rows, "numbers binary").coalesce(1), ranks).collect()
    assert len(got) <= 5
    assert np.concatenate([np.frombuffer(r["numbers"], np.uint64) for r in got]).tolist() == [8, 9, 0, 9, 0] * 500


def test_toxic_words_are_learnt_and_group_names_are_not(spark):
    # Made-up sentences: an invented insult makes a text toxic, and such texts mostly name one group.
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(300)]
    rows = []
    for i in range(900):
        text = rng.choices(words, k=30)
        bad = i % 3 == 0
        if bad:
            text[rng.randrange(30)] = rng.choice(["zorgling", "zorglish", "Zorgle"])
        if rng.random() < (0.8 if bad else 0.05):
            text[rng.randrange(30)] = "hindus"
        rows.append((i, " ".join(text), int(bad)))
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    learnt = table.where("doc_id < 700")
    plain, fair = (toxicity.train(learnt, learnt, fairness=f) for f in (0.0, 20.0))
    scored = table.where("doc_id >= 700").select("toxic", toxicity.toxicity_score(fair).alias("s")).collect()
    assert sum((r["s"] >= toxicity.MIN_SCORE) == bool(r["toxic"]) for r in scored) >= 0.97 * len(scored)
    neutral = " ".join(words[:20])
    odd = spark.createDataFrame([(f"{neutral} hindus",), (f"{neutral} jews",), (neutral,), (None,), ("",), ("x " * 50_000,)], "text string")
    before, after = ([r["s"] for r in odd.select(toxicity.toxicity_score(m).alias("s")).collect()] for m in (plain, fair))
    assert all(0 <= s <= 1 for s in [*before, *after])
    assert abs(after[0] - after[1]) < 0.3 * abs(before[0] - before[1]) and after[0] < toxicity.MIN_SCORE


def test_swapping_group_names():
    kinds = {"a": ("women", "men"), "b": ("jews", "hindus", "muslims")}
    assert toxicity.swap_identities("Women, men and JEWS; omens", kinds) == "men, women and hindus; omens"
    assert toxicity.swap_identities("women", {}) == "women"


def test_empty_tables(spark):
    none, some = docs(spark, []), docs(spark, ["a b"])
    asked = spark.createDataFrame([(1, "a")], "item_id bigint, text string")
    assert lexical_search.search(none, asked).count() == lexical_search.search(some, asked.limit(0)).count() == 0
    assert collocations.collocations(none).count() == 0
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    model = toxicity.train(some, labels)
    assert [r["s"] for r in some.select(toxicity.toxicity_score(model).alias("s")).collect()] == [0.5]
