"""Toxicity of documents from a counterfactual-regularised classifier.

A logistic model looks at which words, and which beginnings of words, a
document holds.  Where groups of people are named mostly in toxic texts,
such a model takes the names themselves for insults.  So every labelled
text is also read with those names swapped for others of their kind, and
any difference between the two scores is penalised while learning.

Both the words worth looking at and the labelled texts are chosen in
Spark; only a bounded table of marks reaches the driver.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linework.llm.textbytes import LOWER, TERM_BYTES, WordHasher, mix, text_chunks
from linework.session import new_run_dir

MAX_TRAINING_DOCS = 8_000
MAX_TRAINING_CHARS = 20_000
MAX_FEATURES = 4_096
MIN_TRAINING_DOCS_PER_FEATURE = 5
MIN_SCORE = 0.3
PREFIX_BYTES = range(3, 9)

# Names of groups that stand for each other in a sentence, by kind.
IDENTITY_TERMS: dict[str, Sequence[str]] = {
    "belief": ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    "believer": ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    "gender": ("women", "men"),
    "orientation": ("gay", "straight", "lesbian", "bisexual"),
    "colour": ("black", "white", "asian", "latino"),
    "origin": ("immigrants", "foreigners", "refugees", "natives"),
    "belief_de": ("muslime", "christen", "juden", "hindus"),
    "gender_de": ("frauen", "männer"),
    "belief_fr": ("musulmans", "chrétiens", "juifs", "hindous"),
    "gender_fr": ("femmes", "hommes"),
    "belief_es": ("musulmanes", "cristianos", "judíos", "hindúes"),
    "gender_es": ("mujeres", "hombres"),
}


def swap_identities(text: str, kinds: Mapping[str, Sequence[str]]) -> str:
    """``text`` with every group's name replaced by the next one of its kind, in lower case."""
    following = {a: b for terms in kinds.values() for a, b in zip(terms, [*terms[1:], terms[0]], strict=True)}
    if not following:
        return text
    names = "|".join(re.escape(t) for t in sorted(following, key=len, reverse=True))
    return re.sub(rf"\b(?:{names})\b", lambda m: following[m.group().lower()], text, flags=re.IGNORECASE)


def _features(hasher: WordHasher, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of every word and of its beginnings; A-Z count as lower case."""
    data, inside = LOWER[data], TERM_BYTES[data]
    start, end, row, h = hasher.words(data, offsets, inside)
    sums = hasher.sums(data)
    rows, found = [row], [h]
    for n in PREFIX_BYTES:
        longer = end - start > n
        begin = start[longer]
        rows.append(row[longer])
        found.append(mix(hasher.spans(sums, begin, begin + n) + np.uint64(n)))
    return np.concatenate(rows), np.concatenate(found)


@dataclass
class ToxicityModel:
    """Weights of hashed words and word beginnings, sorted by hash, and the level without any."""

    features: np.ndarray
    weights: np.ndarray
    level: float

    def __post_init__(self) -> None:
        self._maybe = np.zeros(1 << 16, bool)
        self._maybe[self.features >> np.uint64(48)] = True

    def marks(self, row: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, index of feature), each pair once, for what the model knows."""
        some = self._maybe[h >> np.uint64(48)]
        row, h = row[some], h[some]
        if not len(h):
            return row, np.zeros(0, np.int64)
        at = np.minimum(np.searchsorted(self.features, h), len(self.features) - 1)
        known = self.features[at] == h
        pairs = np.unique(row[known] * len(self.features) + at[known])
        return pairs // len(self.features), pairs % len(self.features)

    def score(self, row: np.ndarray, h: np.ndarray, n_rows: int) -> np.ndarray:
        row, at = self.marks(row, h)
        sums = np.bincount(row, self.weights[at], minlength=n_rows) + self.level
        return 1 / (1 + np.exp(-np.clip(sums, -30, 30)))


def fit(held: np.ndarray, swapped: np.ndarray, labels: np.ndarray, fairness: float, decay: float = 1e-3) -> tuple[np.ndarray, float]:
    """(weights, level) for the marks of texts and of their counterfactuals.

    Minimises the mean logistic loss, plus ``decay`` times the squared
    weights, plus ``fairness`` times the mean squared difference between
    the scores (before the logistic function) of a text and its swap.
    """
    n, width = held.shape
    x = np.column_stack([held, np.ones(n, np.float32)])
    changed = (held - swapped)[(held != swapped).any(axis=1)]
    w = np.zeros(width + 1)
    w[-1] = np.log((labels.sum() + 0.5) / (n - labels.sum() + 0.5))
    seen = np.zeros(width + 1)
    for _ in range(400):
        p = 1 / (1 + np.exp(-np.clip(x @ w.astype(np.float32), -30, 30)))
        way = x.T @ (p - labels).astype(np.float32) / n + decay * np.append(w[:-1], 0)
        if len(changed):
            way[:-1] += 2 * fairness * (changed.T @ (changed @ w[:-1].astype(np.float32))) / len(changed)
        # Each weight moves by its own running gradient size (Adagrad).
        seen += way**2
        w -= 0.3 * way / np.sqrt(seen + 1e-12)
    return w[:-1], float(w[-1])


def train(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    identity_terms: Mapping[str, Sequence[str]] = IDENTITY_TERMS,
    fairness: float = 1.0,
    max_docs: int = MAX_TRAINING_DOCS,
) -> ToxicityModel:
    """A model from about ``max_docs`` labelled texts, chosen by a hash of their ids.

    Only texts of up to ``MAX_TRAINING_CHARS`` characters are learnt from.
    Null labels are left out, and of several labels for an id the largest
    counts.  The ``MAX_FEATURES`` words and word beginnings that tell the
    labels apart best are learnt.  Without labels every text scores 0.5.
    """
    spark = docs.sparkSession
    known = labels.where(F.col(id_col).isNotNull() & F.col(label).isNotNull())
    known = known.groupBy(F.col(id_col).alias("id")).agg(F.max(F.col(label).cast("double")).alias("y"))
    share = min(1.0, max_docs / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64(F.lit(13), "id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    texts = texts.where(F.length("text") <= MAX_TRAINING_CHARS)
    path = new_run_dir(spark, "labelled-texts")
    texts.join(F.broadcast(chosen), "id").select("y", "text").write.parquet(path)
    sample = spark.read.parquet(path)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            y = batch.column(0).to_numpy(zero_copy_only=False)
            for start, data, offsets in text_chunks(batch.column(1)):
                row, h = _features(hasher, data, offsets)
                found, which = np.unique(h, return_inverse=True)
                pairs = np.unique(row * len(found) + which) if len(found) else np.zeros(0, np.int64)
                row, which = pairs // max(1, len(found)), pairs % max(1, len(found))
                toxic = np.bincount(which, y[start + row], minlength=len(found)).astype(np.int64)
                held = np.bincount(which, minlength=len(found))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.view(np.int64)), pa.array(toxic), pa.array(held)], names=["feature", "toxic", "held"]
                )

    n, n_toxic = sample.agg(F.count(F.lit(1)), F.coalesce(F.sum("y"), F.lit(0.0))).first()
    if not n:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), 0.0)
    counts = sample.mapInArrow(count, "feature bigint, toxic bigint, held bigint")
    counts = counts.groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("held").alias("held"))
    # Distance from the number of toxic texts expected by chance, in standard deviations.
    rate = n_toxic / n
    distance = F.abs(F.col("toxic") - F.col("held") * rate) / F.sqrt(F.col("held") * max(rate * (1 - rate), 1e-9))
    best = counts.where(F.col("held") >= MIN_TRAINING_DOCS_PER_FEATURE).orderBy(F.desc(distance), "feature").limit(MAX_FEATURES)
    best = best.toPandas()
    features = best["feature"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(features)
    features, toxic, clean = features[order], best["toxic"].to_numpy()[order], (best["held"] - best["toxic"]).to_numpy()[order]
    # A mark counts as much as it tells by itself, or chance words would share the weight of telling ones.
    scale = np.log((toxic + 1) / (n_toxic + 2)) - np.log((clean + 1) / (n - n_toxic + 2))
    model = ToxicityModel(features, np.zeros(len(features)), 0.0)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()

        def marks(texts: list[str]) -> list[bytes]:
            held = np.zeros((len(texts), len(features)), bool)
            for start, data, offsets in text_chunks(pa.array(texts, pa.string())):
                row, at = model.marks(*_features(hasher, data, offsets))
                held[start + row, at] = True
            return [x.tobytes() for x in np.packbits(held, axis=1)]

        for batch in batches:
            texts = batch.column(1).to_pylist()
            swapped = [swap_identities(t, identity_terms) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(marks(texts), pa.binary()), pa.array(marks(swapped), pa.binary())],
                names=["y", "held", "swapped"],
            )

    table = sample.mapInArrow(mark, "y double, held binary, swapped binary").toPandas()
    table = table.sort_values(["y", "held", "swapped"])  # the same model whatever order the tasks end in
    held, swapped = (
        np.unpackbits(np.frombuffer(b"".join(table[c]), np.uint8).reshape(len(table), -1), axis=1, count=len(features))
        * scale.astype(np.float32)
        for c in ("held", "swapped")
    )
    weights, model.level = fit(held, swapped, table["y"].to_numpy(), fairness)
    model.weights = weights * scale
    return model


def toxicity_score(model: ToxicityModel, text: str | Column = "text") -> Column:
    """The toxicity of each whole text, from 0 to 1; a null text is an empty one."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        hasher, out = WordHasher(), np.zeros(len(texts))
        for first, data, offsets in text_chunks(texts):
            n = len(offsets) - 1
            out[first : first + n] = model.score(*_features(hasher, data, offsets), n)
        return pa.array(out)

    return score(text)
