"""Document quality by a factorisation machine.

The model is a logistic score over sparse features: hashed words, structure
statistics and metadata.  Beside a weight, every feature has a short vector;
the product of two vectors is the weight of the two features together.  The
sum over all pairs needs no loop over pairs: it is half of the squared sum
less the sum of squares, so a text is scored in time linear in its features.
"""

from __future__ import annotations

import math
import string
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Hashed features.
FEATURES = 1 << 15

UPPER, LOWER, DIGITS = (c.encode() for c in (string.ascii_uppercase, string.ascii_lowercase, string.digits))
PROSE_MARKS = b" \n\t.,;:'\"()-"
SYMBOLS = bytes(b for b in string.punctuation.encode() if b not in PROSE_MARKS)


def _place(name: str) -> int:
    return zlib.crc32(name.encode()) % FEATURES


def structure(text: str, words: list[str], distinct: int) -> dict[str, float]:
    """Shares and sizes that tell prose from lists, shouting and loops."""
    data = text.encode()
    kept = lambda drop: len(data) - len(data.translate(None, drop))
    upper, size, count = kept(UPPER), max(1, len(data)), max(1, len(words))
    return {
        "upper": upper / max(1, upper + kept(LOWER)),
        "symbols": kept(SYMBOLS) / size,
        "bars": data.count(b" | ") / count,
        "digits": kept(DIGITS) / size,
        "distinct": distinct / count,
        "word length": min(1.0, len(text) / count / 32),
        "stops": min(1.0, 4 * (data.count(b".") + data.count(b",")) / count),
        "length": min(1.0, len(words).bit_length() / 16),
    }


def _level(value: str) -> str:
    """A number's level, four to each doubling; other values as they are."""
    try:
        number = float(value)
        return f"level {math.copysign(1, number) * int(4 * math.log2(1 + abs(number)))}"
    except (ValueError, OverflowError):
        return value


def features(text: str | None, metadata: Sequence) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and values of one document.

    Distinct words share a fixed total weight; each statistic fills one of
    16 levels.  So does metadata that is a number, by its logarithm; any other value is
    a feature of its own."""
    text = text or ""
    words = text.split()
    distinct = set(words)
    numbers = [zlib.crc32(w.encode()) % FEATURES for w in distinct]
    fixed = [_place(f"{name} {int(16 * value)}") for name, value in structure(text, words, len(distinct)).items()]
    fixed += [_place(f"metadata {i} {_level(value)}") for i, value in enumerate(metadata) if value is not None]
    values = np.ones(len(numbers) + len(fixed))
    values[: len(numbers)] = 1 / np.sqrt(max(1, len(numbers)))
    return np.array(numbers + fixed, np.int64), values


@dataclass(frozen=True)
class FactorisationMachine:
    """``bias``, one weight and one vector for each hashed feature."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def score(self, numbers: np.ndarray, values: np.ndarray) -> float:
        """Probability of label 1."""
        v = self.vectors[numbers] * values[:, None]
        pairs = 0.5 * (np.square(v.sum(axis=0)) - np.square(v).sum(axis=0)).sum()
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[numbers] @ values + pairs, -30, 30))))


def _metadata(columns: Sequence[str]):
    return F.array(*(F.col(c).cast("string") for c in columns)) if columns else F.array().cast("array<string>")


def fit(
    docs: DataFrame, labels: DataFrame, metadata_columns: Sequence[str] = (), sample: int = 3000, rank: int = 8, passes: int = 6,
    id_column: str = "doc_id", text_column: str = "text",
) -> FactorisationMachine:
    """Train on at most ``sample`` labelled documents, by gradient steps.

    ``labels`` holds an id and a label per row; labels other than 0 and 1 are
    left out, as are ids with both.  Of documents that share an id, one is taken.  The sample is chosen by a hash of the id.
    Workers turn its texts into features; only those reach the driver.  Without
    any example every score is 0.5."""

    @F.pandas_udf("numbers array<int>, amounts array<float>")
    def vectorized(texts: pd.Series, metadata: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([features(t, m) for t, m in zip(texts, metadata)], columns=["numbers", "amounts"])

    key, label = labels.columns
    chosen = (
        labels.select(F.col(key).alias("labelled"), F.col(label).alias("label"))
        .where(F.col("label").isin(0, 1) & F.col("labelled").isNotNull())
        .groupBy("labelled")
        .agg(F.min("label").alias("label"), F.max("label").alias("most"))
        .where("label = most")
        .orderBy(F.xxhash64("labelled"), "labelled")
        .limit(sample)
    )
    rows = sorted(
        docs.select(F.col(id_column).alias("labelled"), F.col(text_column).alias("text"), _metadata(metadata_columns).alias("metadata"))
        .join(F.broadcast(chosen), "labelled")
        .groupBy("labelled", "label")
        .agg(F.min_by(F.struct("text", "metadata"), F.xxhash64("text", "metadata")).alias("doc"))
        .select("labelled", "label", vectorized("doc.text", "doc.metadata").alias("x"))
        .collect(),
        key=lambda row: row.labelled,
    )
    random = np.random.default_rng(7)
    weights, vectors = np.zeros(FEATURES), random.normal(0, 0.02, (FEATURES, rank))
    if not rows:
        return FactorisationMachine(0.0, weights, np.zeros_like(vectors))
    labels = np.array([r.label for r in rows], float)
    numbers = [np.array(r.x.numbers) for r in rows]
    values = [np.array(r.x.amounts) for r in rows]
    bias, rate = 0.0, 0.1
    past, past_vectors = np.full(FEATURES, 1e-2), np.full((FEATURES, rank), 1e-2)
    for _ in range(passes):
        order = random.permutation(len(rows))
        for batch in np.split(order, range(32, len(order), 32)):
            n = np.concatenate([numbers[i] for i in batch])
            x = np.concatenate([values[i] for i in batch])
            sizes = np.array([len(numbers[i]) for i in batch])
            starts, row = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(batch)), sizes)
            v = vectors[n] * x[:, None]
            sums = np.add.reduceat(v, starts)
            pairs = 0.5 * (np.square(sums) - np.add.reduceat(np.square(v), starts)).sum(axis=1)
            scores = 1 / (1 + np.exp(-np.clip(bias + np.add.reduceat(weights[n] * x, starts) + pairs, -30, 30)))
            error = (scores - labels[batch])[row] * x
            bias -= 0.01 * float((scores - labels[batch]).mean())
            step = error[:, None] * (sums[row] - v) + 1e-5 * vectors[n]
            np.add.at(past, n, np.square(error))
            np.add.at(past_vectors, n, np.square(step))
            np.add.at(weights, n, -rate * error / np.sqrt(past[n]))
            np.add.at(vectors, n, -0.5 * rate * step / np.sqrt(past_vectors[n]))
    return FactorisationMachine(bias, weights.astype(np.float32), vectors.astype(np.float32))


def scored(text: Column, model: FactorisationMachine, metadata_columns: Sequence[str] = ()) -> Column:
    """Score of a text column with the metadata columns the model was trained
    on: 0 to 1, higher for label 1.  A null text scores as an empty one, null
    metadata as absent."""

    @F.arrow_udf("double")
    def score_texts(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, metadata in batches:
            yield pa.array([model.score(*features(t.as_py(), m.as_py())) for t, m in zip(texts, metadata)], pa.float64())

    return score_texts(text, _metadata(metadata_columns))


def score(
    docs: DataFrame, model: FactorisationMachine, metadata_columns: Sequence[str] = (),
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """``doc_id`` and ``score`` of every whole text."""
    return docs.select(F.col(id_column).alias("doc_id"), scored(F.col(text_column), model, metadata_columns).alias("score"))
