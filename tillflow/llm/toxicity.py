"""A linear toxicity classifier over character n-grams, with naive Bayes feature scales.

A text is the set of its runs of four characters, in lower case. Each run has
a scale: the logarithm of how much more often toxic texts hold it than others
do. Logistic regression then learns a weight for each scaled run. The scale
tells rare telling runs from common ones before any weight is learnt, so a
few thousand labelled texts are enough.

The model is one number per hashed run and is trained in the driver on a
bounded sample of labelled texts. Features are extracted and texts are scored
in Spark tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tillflow.llm import words as W

RUN = 4
BITS = 18
# Labelled texts used for training: at most this many of each class.
TRAIN_PER_CLASS = 2_000
STEPS = 80
RATE = 0.3
SHRINK = 0.01

_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[65:91] += 32
_FOLDED[list(W.SPACES)] = 32


def features(text: np.ndarray) -> np.ndarray:
    """The distinct hashed runs of one text, given as UTF-8 bytes."""
    return np.unique(W.windows(W.scramble(_FOLDED[text]), RUN) >> np.uint64(64 - BITS)).astype(np.int32)


def _texts(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    for chunk in W.chunks(batch["text"]):
        for start, end in zip(chunk.offsets[:-1], chunk.offsets[1:]):
            yield chunk.data[start:end]


@dataclass
class Model:
    """Log-odds of toxicity: a bias, and a weight per hashed run over the root of their number."""

    weights: np.ndarray
    bias: float

    def score(self, text: np.ndarray) -> float:
        found = features(text)
        odds = self.bias + self.weights[found].sum(dtype=np.float64) / max(len(found), 1) ** 0.5
        return float(1 / (1 + np.exp(-np.clip(odds, -500, 500))))


def fit(runs: list[np.ndarray], toxic: np.ndarray) -> Model:
    """Train on the features of each text and its label, 1 for toxic and 0 for others.

    With texts of one class only, every score is close to that class; with
    none, it is close to 0.
    """
    toxic = np.asarray(toxic, np.float64)
    if not len(toxic) or toxic.min() == toxic.max():
        return Model(np.zeros(1 << BITS, np.float32), 10.0 if len(toxic) and toxic[0] else -10.0)
    sizes = np.array([len(r) for r in runs])
    text, run = np.repeat(np.arange(len(runs), dtype=np.int32), sizes), np.concatenate(runs)
    is_toxic = toxic[text] == 1
    held = [np.bincount(run[is_toxic == label], minlength=1 << BITS) + 1.0 for label in (True, False)]
    scale = np.log(held[0] / held[0].sum()) - np.log(held[1] / held[1].sum())
    value = (scale[run] / np.sqrt(sizes)[text]).astype(np.float32)

    # Gradient descent with a step per weight that shrinks as its gradients add up.
    weights, bias = np.zeros(1 << BITS), 0.0
    squares, bias_squares = np.full(1 << BITS, 1e-8), 1e-8
    for _ in range(STEPS):
        odds = np.bincount(text, value * weights[run], len(runs)) + bias
        error = 1 / (1 + np.exp(-np.clip(odds, -500, 500))) - toxic
        slope = np.bincount(run, value * error[text], 1 << BITS) + SHRINK * weights
        squares += slope ** 2
        bias_squares += error.sum() ** 2
        weights -= RATE * slope / np.sqrt(squares)
        bias -= RATE * error.sum() / bias_squares ** 0.5
    return Model((scale * weights).astype(np.float32), bias)


def train(docs: DataFrame, labels: DataFrame, per_class: int = TRAIN_PER_CLASS) -> Model:
    """Train on the texts of ``docs`` that ``labels`` marks as toxic 1 or 0.

    Both tables need ``doc_id``. At most ``per_class`` texts of each class
    are used, chosen by a hash of their id. Other labels are left out.
    """
    chosen = None
    for toxic in (0, 1):
        some = (labels.where(F.col("toxic") == toxic).select("doc_id", F.lit(toxic).alias("toxic")).distinct()
                .orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class))
        chosen = some if chosen is None else chosen.union(some)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = pa.array([features(t) for t in _texts(batch)], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch["toxic"], runs], ["toxic", "runs"])

    sample = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text")
              .mapInArrow(extract, "toxic int, runs array<int>").toArrow())
    runs = [r for part in sample["runs"].chunks for r in np.split(
        part.values.to_numpy(), part.offsets.to_numpy()[1:-1])] if len(sample) else []
    return fit(runs, sample["toxic"].to_numpy())


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Replace the column ``text`` by ``score``, from 0 to 1; a NULL text counts as empty."""
    rest = [f for f in docs.schema.fields if f.name not in ("text", "score")]
    names = [f.name for f in rest]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array([model.score(t) for t in _texts(batch)], pa.float64())
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in names), scores], [*names, "score"])

    return docs.select(*names, "text").mapInArrow(run, StructType([*rest, StructField("score", DoubleType())]))
