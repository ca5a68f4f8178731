"""Toxicity of documents by a linear classifier over character n-grams.

A text is the set of its character n-grams.  Each n-gram is scaled by its
naive Bayes log-count ratio: how much more often toxic examples hold it than
clean ones.  A logistic model over the scaled n-grams then learns how far to
trust each ratio.  Insults are found inside longer words too, and in any
language that the examples cover.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Lengths of the n-grams, and the bits of their hashes.
SIZES, HASH_BITS = (2, 3, 4), 18

# Characters hashed at once; bounds the memory that a long text takes.
STRETCH = 1 << 20

# An odd 64-bit number with evenly spread bits, for multiplicative hashing.
SPREAD = np.uint64(0x9E3779B97F4A7C15)


def ngrams(text: str | None) -> np.ndarray:
    """Sorted hashes of the distinct n-grams of a text, in lower case and with
    a space at either end."""
    seen = np.zeros(1 << HASH_BITS, bool)
    padded = f" {(text or '').lower()} "
    for start in range(0, len(padded), STRETCH):
        stretch = padded[start : start + STRETCH + max(SIZES) - 1].encode("utf-32-le", "surrogatepass")
        codes = np.frombuffer(stretch, "<u4").astype(np.uint64)
        hashes = np.zeros(len(codes), np.uint64)
        for size in range(1, min(max(SIZES), len(codes)) + 1):
            hashes = hashes[: len(codes) - size + 1] * SPREAD + codes[size - 1 :] + np.uint64(1)
            if size in SIZES:
                seen[(hashes * SPREAD) >> np.uint64(64 - HASH_BITS)] = True
    return np.flatnonzero(seen).astype(np.int32)


@dataclass(frozen=True)
class NgramClassifier:
    """``bias`` and, for each n-gram hash, learned weight times count ratio."""

    bias: float
    weights: np.ndarray

    def score(self, text: str | None) -> float:
        """Probability that a text is toxic."""
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[ngrams(text)].sum(dtype=float), -30, 30))))


def count_ratios(examples: list[np.ndarray], toxic: np.ndarray, min_examples: int) -> np.ndarray:
    """Log of how much likelier a toxic example holds each n-gram than a clean
    one; zero for n-grams in fewer than ``min_examples`` examples."""
    counts = []
    for label in (True, False):
        held = [e for e, t in zip(examples, toxic) if t == label]
        counts.append((np.bincount(np.concatenate([np.zeros(0, np.int32), *held]), minlength=1 << HASH_BITS), len(held)))
    (bad, n_bad), (clean, n_clean) = counts
    ratios = np.log((bad + 1) / (n_bad + 2)) - np.log((clean + 1) / (n_clean + 2))
    return np.where(bad + clean >= min_examples, ratios, 0.0)


def train(examples: list[np.ndarray], toxic: np.ndarray, min_examples: int = 4, passes: int = 6) -> NgramClassifier:
    """Logistic regression over scaled n-grams, by gradient steps on batches."""
    ratios = count_ratios(examples, toxic, min_examples)
    weights, past, bias = np.zeros(len(ratios)), np.full(len(ratios), 1e-2), 0.0
    random = np.random.default_rng(7)
    for _ in range(passes if examples else 0):
        order = random.permutation(len(examples))
        for batch in np.split(order, range(32, len(order), 32)):
            held = np.concatenate([examples[i] for i in batch])
            sizes = np.array([len(examples[i]) for i in batch])
            scores = bias + np.add.reduceat(weights[held] * ratios[held], np.cumsum(sizes) - sizes)
            errors = 1 / (1 + np.exp(-np.clip(scores, -30, 30))) - toxic[batch]
            step = np.bincount(held, np.repeat(errors, sizes), len(ratios)) * ratios / len(batch)
            past += np.square(step)
            weights -= 0.05 * step / np.sqrt(past)
            bias -= 0.01 * float(errors.mean())
    return NgramClassifier(bias, (weights * ratios).astype(np.float32))


def fit(docs: DataFrame, labels: DataFrame, sample: int = 1000, id_column: str = "doc_id", text_column: str = "text") -> NgramClassifier:
    """Train on at most ``sample`` toxic and ``sample`` clean documents.

    ``labels`` holds an id and a label per row, 1 for toxic and 0 for clean;
    other labels are left out, as are ids with both.  The sample is chosen by a
    hash of the id; where an id has several texts, the smallest one counts.
    Workers turn texts into n-gram hashes, and only those of the sample reach
    the driver.  Without any example every score is 0.5."""

    @F.pandas_udf("binary")
    def hashed(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: ngrams(t).tobytes())

    key, label = labels.columns
    per_label = Window.partitionBy("label").orderBy(F.xxhash64("labelled"), "labelled")
    chosen = (
        labels.select(F.col(key).alias("labelled"), F.col(label).alias("label"))
        .where(F.col("label").isin(0, 1) & F.col("labelled").isNotNull())
        .groupBy("labelled")
        .agg(F.min("label").alias("label"), F.max("label").alias("most"))
        .where("label = most")
        .withColumn("place", F.row_number().over(per_label))
        .where(F.col("place") <= sample)
        .select("labelled", "label")
    )
    texts = (
        docs.select(F.col(id_column).alias("labelled"), F.col(text_column).alias("text"))
        .join(F.broadcast(chosen), "labelled")
        .groupBy("labelled", "label")
        .agg(F.min("text").alias("text"))
    )
    rows = sorted(texts.select("labelled", "label", hashed("text").alias("ngrams")).collect())
    return train([np.frombuffer(r.ngrams, np.int32) for r in rows], np.array([r.label == 1 for r in rows], float))


def scored(text: Column, model: NgramClassifier) -> Column:
    """Toxicity of a text column, 0 to 1.  A null text scores as an empty one."""

    @F.arrow_udf("double")
    def score_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([model.score(t.as_py()) for t in texts], pa.float64())

    return score_texts(text)


def score(docs: DataFrame, model: NgramClassifier, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` of every whole text; repeated rows are scored
    one by one, and rows without id keep a null one."""
    return docs.select(F.col(id_column).alias("doc_id"), scored(F.col(text_column), model).alias("score"))
