"""Document quality from a conditional random field over lines.

Every line is good or bad.  How likely each is depends on the line's own
features, on those of the lines around it, and on the state of its
neighbours.  Forward-backward gives each line's probability of being
good; their mean weighted by line length, put on a probability scale,
is the document's score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linework.llm.textbytes import WordHasher, text_chunks

MAX_TRAINING_DOCS = 4_000
MAX_TRAINING_CHARS = 100_000
MIN_SCORE = 0.3

_CLASSES = {  # bytes of UTF-8 text whose share in a line is a feature
    "lower": range(97, 123),
    "upper": range(65, 91),
    "digit": range(48, 58),
    "stop": b".,;:!?",
    "mark": b"#$%&*+<=>@\\^_`{|}~/",
    "bang": b"!",
    "bar": b"|",
    "other": range(128, 192),
}
_IN_CLASS = np.zeros((len(_CLASSES), 256), np.uint8)
for _i, _bytes in enumerate(_CLASSES.values()):
    _IN_CLASS[_i, list(_bytes)] = 1


def line_features(hasher: WordHasher, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, length, features) of every line; an empty text is one empty line."""
    n_rows = len(offsets) - 1
    breaks = np.flatnonzero(data == 10)
    start = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
    row = np.repeat(np.arange(n_rows), 1 + np.diff(np.searchsorted(breaks, offsets)))
    end = np.append(start[1:], len(data))
    last = np.append(row[1:] != row[:-1], True)
    end = np.maximum(np.where(last, end, end - 1), start)
    length = end - start

    shares = []
    for member in _IN_CLASS:
        sums = np.zeros(len(data) + 1, np.int32)
        np.cumsum(member[data], out=sums[1:], dtype=np.int32)
        shares.append((sums[end] - sums[start]) / np.maximum(length, 1))

    at, _, word_row, h = hasher.words(data, offsets)
    line = np.searchsorted(start, at, side="right") - 1
    words = np.bincount(line, minlength=len(start))
    repeats = np.zeros(len(h), bool)
    for back in (1, 2, 3):
        repeats[back:] |= (h[back:] == h[:-back]) & (word_row[back:] == word_row[:-back])
    repeated = np.bincount(line, repeats, minlength=len(start)) / np.maximum(words, 1)
    own = np.column_stack(
        [*shares, repeated, np.log1p(length) / 5, length / np.maximum(words, 1) / 10, np.minimum(words, 20) / 20]
    )
    first = np.append(True, last[:-1])
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:][~first[1:]] = own[:-1][~first[1:]]
    after[:-1][~last[:-1]] = own[1:][~last[:-1]]
    edges = np.column_stack([np.ones(len(own)), first, last])
    return row, length, np.concatenate([own, before, after, edges], axis=1)


@dataclass
class LineModel:
    """Weights for a line being good, the table of neighbouring states, and the score's scale."""

    weights: np.ndarray
    moves: np.ndarray  # moves[a, b]: logarithmic preference for state b after state a
    slope: float = 1.0
    level: float = 0.0

    def marginals(self, row: np.ndarray, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(probability of good per line, expected number of moves between states).

        Texts are taken together, one line of each at a time.
        """
        good = np.exp(np.clip(features @ self.weights, -30, 30))
        move = np.exp(self.moves)
        n_lines = np.bincount(row)
        n_lines = n_lines[n_lines > 0]
        first = np.cumsum(n_lines) - n_lines
        order = np.argsort(-n_lines, kind="stable")
        first, n_lines = first[order], n_lines[order]
        steps = [first[: np.searchsorted(-n_lines, -t, side="left")] + t for t in range(int(n_lines.max(initial=0)))]
        ahead = np.zeros((len(row), 2))
        for t, i in enumerate(steps):
            came = ahead[i - 1] @ move if t else np.ones((len(i), 2))
            came[:, 1] *= good[i]
            ahead[i] = came / came.sum(axis=1, keepdims=True)
        behind = np.ones((len(row), 2))
        expected = np.zeros((2, 2))
        for i in reversed(steps[1:]):
            going = behind[i].copy()
            going[:, 1] *= good[i]
            pair = ahead[i - 1][:, :, None] * move * going[:, None, :]
            expected += (pair / pair.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            back = going @ move.T
            behind[i - 1] = back / back.sum(axis=1, keepdims=True)
        both = ahead * behind
        return both[:, 1] / both.sum(axis=1), expected

    def mean_good(self, row: np.ndarray, length: np.ndarray, features: np.ndarray, n_rows: int) -> np.ndarray:
        """Each text's share of good lines, weighted by length (an empty line weighs 1)."""
        weight = np.maximum(length, 1)
        good, _ = self.marginals(row, features)
        return np.bincount(row, good * weight, minlength=n_rows) / np.bincount(row, weight, minlength=n_rows)

    def scale(self, share: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * _logit(share) + self.level, -30, 30)))


def _logit(p: np.ndarray) -> np.ndarray:
    p = np.clip(p, 1e-4, 1 - 1e-4)
    return np.log(p / (1 - p))


def fit(row: np.ndarray, length: np.ndarray, features: np.ndarray, labels: np.ndarray, rounds: int = 3) -> LineModel:
    """A model learnt from labels of whole texts.

    Lines first take the label of their text.  A bad text often has good
    lines too, so after each round those of its lines that the model finds
    good are relabelled, never all of them: the worst line stays bad.
    """
    n = len(labels)
    state = labels[row].astype(float)
    model = LineModel(np.zeros(features.shape[1]), np.zeros((2, 2)))
    same_text = row[1:] == row[:-1]
    for _ in range(rounds):
        counted = np.zeros((2, 2))
        np.add.at(counted, (state[:-1][same_text].astype(int), state[1:][same_text].astype(int)), 1)
        slopes = [np.zeros_like(model.weights), np.zeros((2, 2))]
        for step in range(1, 121):
            good, expected = model.marginals(row, features)
            ways = (features.T @ (state - good) / len(row) - 1e-4 * model.weights, (counted - expected) / len(row) - 1e-4 * model.moves)
            # Each weight moves by its own running gradient size (Adagrad).
            for value, way, seen in zip((model.weights, model.moves), ways, slopes, strict=True):
                seen += way**2
                value += 0.5 * way / np.sqrt(seen + 1e-12)
        good, _ = model.marginals(row, features)
        worst = np.full(n, np.inf)
        np.minimum.at(worst, row, good)
        state = np.where(labels[row] == 1, 1.0, (good > 0.5) & (good > worst[row]))
    share = _logit(model.mean_good(row, length, features, n))
    x, w = np.column_stack([share, np.ones(n)]), np.array([1.0, 0.0])
    for _ in range(25):  # Newton steps of a two-parameter logistic fit
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        w = w + np.linalg.solve(curve, x.T @ (labels - p) - 1e-3 * (w - [1.0, 0.0]))
    model.slope, model.level = float(w[0]), float(w[1])
    return model


def train(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    max_docs: int = MAX_TRAINING_DOCS,
) -> LineModel:
    """A model from about ``max_docs`` labelled texts, chosen by a hash of their ids.

    Only texts of up to ``MAX_TRAINING_CHARS`` characters are learnt from.
    Null labels are left out, and of several labels for an id the largest
    counts.  Features are computed in tasks; they alone reach the driver.
    """
    known = labels.where(F.col(id_col).isNotNull() & F.col(label).isNotNull())
    known = known.groupBy(F.col(id_col).alias("id")).agg(F.max(F.col(label).cast("double")).alias("y"))
    share = min(1.0, max_docs / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64(F.lit(5), "id"), F.lit(1 << 20)) < int(share * (1 << 20)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for first, data, offsets in text_chunks(batch.column(1)):
                row, length, features = line_features(hasher, data, offsets)
                cuts = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=len(offsets) - 1))])
                table = np.column_stack([length, features]).astype("<f4")
                rows = [table[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(rows)), pa.array(rows, pa.binary())], names=["y", "lines"]
                )

    texts = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"))
    texts = texts.where(F.length(F.coalesce("text", F.lit(""))) <= MAX_TRAINING_CHARS)
    sample = texts.join(F.broadcast(chosen), "id").select("y", "text").mapInArrow(run, "y double, lines binary").toPandas()
    width = 1 + 3 + 3 * (len(_CLASSES) + 4)
    if sample.empty:
        return LineModel(np.zeros(width - 1), np.zeros((2, 2)))
    sample = sample.sort_values(["y", "lines"])  # the same model whatever order the tasks end in
    tables = [np.frombuffer(x, "<f4").reshape(-1, width) for x in sample["lines"]]
    row = np.repeat(np.arange(len(tables)), [len(t) for t in tables])
    table = np.concatenate(tables).astype(float)
    return fit(row, table[:, 0], table[:, 1:], sample["y"].to_numpy())


def quality_score(model: LineModel, text: str | Column = "text") -> Column:
    """The quality of each whole text, from 0 to 1; a null text is an empty one."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        hasher, out = WordHasher(), np.zeros(len(texts))
        for first, data, offsets in text_chunks(texts):
            n = len(offsets) - 1
            out[first : first + n] = model.scale(model.mean_good(*line_features(hasher, data, offsets), n))
        return pa.array(out)

    return score(text)
