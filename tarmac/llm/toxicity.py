"""Toxicity scores from character n-grams scaled by naive Bayes ratios.

A text's features are the character n-grams it holds (present or not), hashed
into a fixed number of slots. Each slot is scaled by its naive Bayes log-count
ratio between toxic and other texts; a logistic regression over the scaled
slots gives the score. Texts are scored whole.

The model is fitted on a bounded sample of labelled rows (``max_rows``); its
size is fixed by ``SLOT_BITS``, so it can be broadcast at any corpus size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.storage import stored

NGRAMS = (3, 4, 5, 6)
SLOT_BITS = 20
THRESHOLD = 0.7

# Slots kept for the regression: those that best tell the two classes apart.
KEPT_SLOTS = 8_000


@dataclass
class ToxicityModel:
    """Weight per slot (ratio times regression weight) and the intercept."""

    weights: np.ndarray
    intercept: float

    def __post_init__(self):
        self._used = self.weights != 0

    def score(self, text: str | None) -> float:
        """The chance, 0 to 1, that label 1 fits; a null text counts as empty."""
        slots = text_slots(text or "", self._used)
        return float(_sigmoid(self.intercept + self.weights[slots].sum(dtype=np.float64)))


def text_slots(text: str, used: np.ndarray | None = None) -> np.ndarray:
    """The distinct slots of a text's n-grams, only the used ones if given."""
    chars = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), "<u4")
    hashed, found = chars, []
    for n in range(2, max(NGRAMS) + 1):
        if len(chars) < n:
            break
        hashed = hashed[:-1] * np.uint32(0x01000193) + chars[n - 1:]
        if n in NGRAMS:
            slots = (hashed * np.uint32(0x9E3779B1)) >> np.uint32(32 - SLOT_BITS)
            found.append(slots if used is None else slots[used[slots]])
    return np.unique(np.concatenate(found)) if found else np.empty(0, np.uint32)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int,
                    id_col: str, text_col: str) -> DataFrame:
    """At most ``max_rows`` labelled texts, chosen by a hash of their id."""
    chosen = (labels.select(F.col(id_col), F.col(label).cast("int").alias("target"))
              .filter("target is not null")
              .orderBy(F.xxhash64(id_col), id_col).limit(max_rows))
    return docs.select(id_col, text_col).join(F.broadcast(chosen), id_col)


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic",
                 max_rows: int = 20_000, id_col: str = "doc_id",
                 text_col: str = "text") -> ToxicityModel:
    """Fit the model on at most ``max_rows`` of the labelled rows.

    Without any labelled text every score is 0; with one class only, scores
    are that class's smoothed share.
    """
    sample = labelled_sample(docs, labels, label, max_rows, id_col, text_col)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, (1 << SLOT_BITS) + 1), np.int64)  # the last column counts texts
        for batch in batches:
            for text, target in zip(batch.column(0), batch.column(1)):
                row = seen[int(target.as_py() == 1)]
                row[text_slots(text.as_py() or "")] += 1
                row[-1] += 1
        slots = np.flatnonzero(seen.any(axis=0))
        yield pa.RecordBatch.from_arrays(
            [pa.array(slots), pa.array(seen[0, slots]), pa.array(seen[1, slots])],
            ["slot", "others", "toxic"])

    counts = stored(
        sample.select(text_col, "target")
        .mapInArrow(count, "slot long, others long, toxic long")
        .groupBy("slot").agg(F.sum("others").alias("others"), F.sum("toxic").alias("toxic")),
        "slot_counts")
    weights = np.zeros(1 << SLOT_BITS)
    texts = counts.filter(F.col("slot") == 1 << SLOT_BITS).first()
    if texts is None:
        return ToxicityModel(weights, -np.inf)
    prior = float(np.log((texts["toxic"] + 0.5) / (texts["others"] + 0.5)))
    if not texts["toxic"] or not texts["others"]:
        return ToxicityModel(weights, prior)
    toxic = (F.col("toxic") + 1) / (texts["toxic"] + 2)
    others = (F.col("others") + 1) / (texts["others"] + 2)
    best = (counts.filter((F.col("slot") < 1 << SLOT_BITS) & (F.col("toxic") + F.col("others") > 2))
            .select("slot", F.log(toxic / others).alias("ratio"),
                    (F.abs(toxic - others) / F.sqrt(toxic + others)).alias("gain"))
            .orderBy(F.desc("gain"), "slot").limit(KEPT_SLOTS).collect())
    if not best:
        return ToxicityModel(weights, prior)
    slots, ratio = np.array([r["slot"] for r in best]), np.array([r["ratio"] for r in best])
    column_of = np.zeros(1 << SLOT_BITS, np.uint16)
    column_of[slots] = np.arange(len(slots))
    used = np.zeros(1 << SLOT_BITS, bool)
    used[slots] = True

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [column_of[text_slots(t.as_py() or "", used)].tobytes() for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(found, pa.binary()), batch.column(1)], ["columns", "target"])

    # Two bytes for each kept n-gram of at most ``max_rows`` texts.
    features = (sample.select(text_col, "target")
                .mapInArrow(rows, "columns binary, target int").collect())
    fitted, intercept = _fit_regression(
        [np.frombuffer(r["columns"], np.uint16) for r in features],
        np.array([r["target"] == 1 for r in features], float), ratio, prior)
    weights[slots] = fitted * ratio
    return ToxicityModel(weights, intercept)


def _fit_regression(rows, targets, scale, intercept, penalty=0.02, steps=150):
    """Logistic regression over scaled columns, by accelerated gradient steps.

    ``rows`` holds the columns that each text has. ``penalty`` is the weight of
    the squared coefficients for each text. Texts are worked through in blocks,
    so that intermediate arrays stay small.
    """
    blocks = []
    for start in range(0, len(rows), 1000):
        part = rows[start:start + 1000]
        blocks.append((slice(start, start + len(part)), [len(r) for r in part], np.concatenate(part)))

    def times(w):
        scaled = scale * w
        return np.concatenate([
            np.bincount(np.repeat(np.arange(len(sizes)), sizes), scaled[columns], len(sizes))
            for _, sizes, columns in blocks])

    def transposed(x):
        return scale * sum(np.bincount(columns, np.repeat(x[at], sizes), len(scale))
                           for at, sizes, columns in blocks)

    # The largest curvature, by power iteration, bounds the step.
    v = np.ones(len(scale))
    for _ in range(20):
        v = transposed(times(v))
        size = np.linalg.norm(v)
        v /= size or 1
    step = 1 / (0.25 * size / len(rows) * 1.1 + penalty / len(rows) + 0.25)
    w = ahead = np.zeros(len(scale))
    b = b_ahead = intercept
    for k in range(steps):
        error = _sigmoid(b_ahead + times(ahead)) - targets
        gradient = transposed(error) + penalty * ahead
        new, new_b = ahead - step * gradient / len(rows), b_ahead - step * error.mean()
        momentum = k / (k + 3)
        ahead, b_ahead = new + momentum * (new - w), new_b + momentum * (new_b - b)
        w, b = new, new_b
    return w, float(b)


def _sigmoid(x):
    return 0.5 * (1 + np.tanh(np.asarray(x, float) / 2))


def toxicity_score(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> Column:
    """A column with the score of each text, null texts counting as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([shared.value.score(t) for t in texts], dtype=float)

    return score(F.col(text_col))


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD,
                  **fit) -> DataFrame:
    """The documents scored below the threshold, with all their columns."""
    model = fit_toxicity(docs, labels, **fit)
    return docs.filter(toxicity_score(docs, model) < threshold)
