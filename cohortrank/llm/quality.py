"""Text quality from naive Bayes support vectors.

Texts are described by the byte n-grams they have and by how often a word follows
itself. Each n-gram counts with the log
ratio of its shares in both classes, and a linear hinge-loss model is fitted on
these scaled indicators by dual coordinate descent. A logistic curve turns its
margin into a score.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortrank.llm.labelled import held_out, labelled_sample
from cohortrank.llm.scoring import with_scores
from cohortrank.llm.words import text_blocks, word_hashes

TRIGRAMS = 1 << 16
REPEATS = (0.0, 0.05, 0.2, 0.5)
BUCKETS = TRIGRAMS + len(REPEATS)
SMOOTH = 30  # keeps a few n-grams of a very short text from deciding alone


@dataclass
class SupportVectors:
    """Weights of hashed n-grams, already scaled by their log ratios, and the curve of the score."""

    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def score(self, grams: list[np.ndarray]) -> np.ndarray:
        """The probability of label 1 for texts given by the buckets of their n-grams."""
        margin = np.array([self.weights[g].sum() / np.sqrt(len(g) + SMOOTH) for g in grams]) + self.bias
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.shift, -30, 30)))


def text_grams(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The distinct hashed byte trigrams of each text, and how large a share of word pairs repeat one word."""
    words, first = word_hashes(data, offsets)
    same = np.concatenate([[0], np.cumsum(words[1:] == words[:-1]), [0]])
    codes = data.astype(np.uint32)
    codes = codes[:-2] | codes[1:-1] << 8 | codes[2:] << 16 if len(codes) > 2 else codes[:0]
    codes = (codes * np.uint32(0x9E3779B1)) >> np.uint32(16)
    found, seen = [], np.zeros(BUCKETS, bool)
    for a, b, c, d in zip(offsets[:-1], offsets[1:], first[:-1], first[1:], strict=True):
        seen[:] = False
        seen[codes[a:max(a, b - 2)]] = True
        if d - c > 1:
            seen[TRIGRAMS:] = (same[d - 1] - same[c]) / (d - c - 1) > REPEATS
        found.append(np.flatnonzero(seen))
    return found


def document_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The n-gram buckets of each labelled text."""
    for batch in batches:
        rows = [g.astype(np.int32).tobytes() for _, _, data, offsets in text_blocks(batch.column("text"))
                for g in text_grams(data, offsets)]
        yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(rows, pa.binary())], ["label", "grams"])


def _curve(margin: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve that fits the labels best, by Newton steps."""
    target = np.where(y > 0, (y.sum() + 1) / (y.sum() + 2), 1 / ((1 - y).sum() + 2))
    x, w = np.stack([margin, np.ones_like(margin)], 1), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = x.T @ (x * (p * (1 - p))[:, None]) + 1e-3 * np.eye(2)
        w = w - np.clip(np.linalg.solve(hessian, x.T @ (p - target) + 1e-3 * w), -2, 2)
    return float(max(w[0], 0)), float(w[1])


def fit_vectors(grams: list[np.ndarray], labels: np.ndarray, cost: float = 0.1, passes: int = 15) -> SupportVectors:
    """Fit on all rows. With one label only, every text gets its share."""
    y = np.asarray(labels, np.float64)
    share = (y.sum() + 0.5) / (len(y) + 1)
    if not 0 < y.sum() < len(y):
        return SupportVectors(np.zeros(BUCKETS), 0.0, 0.0, float(np.log(share / (1 - share))))
    counts = [1 + np.bincount(np.concatenate([g for g, k in zip(grams, y, strict=True) if k == label]),
                              minlength=BUCKETS).astype(np.float64) for label in (1, 0)]
    ratio = np.log(counts[0] / (y.sum() + 1)) - np.log(counts[1] / (len(y) - y.sum() + 1))
    x = [ratio[g] / np.sqrt(len(g) + SMOOTH) for g in grams]
    weights, bias, sign = np.zeros(BUCKETS), 0.0, 2 * y - 1
    dual, norm = np.zeros(len(y)), np.array([v @ v + 1 for v in x])
    most = cost * np.where(y > 0, 0.5 / share, 0.5 / (1 - share))  # both labels weigh the same
    rng = np.random.default_rng(11)
    for _ in range(passes):
        for i in rng.permutation(len(y)):
            slack = sign[i] * (weights[grams[i]] @ x[i] + bias) - 1
            step = min(max(dual[i] - slack / norm[i], 0), most[i]) - dual[i]
            if step:
                dual[i] += step
                weights[grams[i]] += step * sign[i] * x[i]
                bias += step * sign[i]
    margin = np.array([weights[g] @ v for g, v in zip(grams, x, strict=True)]) + bias
    return SupportVectors(weights * ratio, bias, *_curve(margin, y))


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 6000) -> SupportVectors:
    """Fit on at most `max_rows` documents with a `quality` label that are not held out."""
    sample = labelled_sample(docs, labels, "quality", max_rows, held_out(0, 5))
    rows = sample.mapInArrow(document_grams, "label int, grams binary").toPandas()
    return fit_vectors([np.frombuffer(g, np.int32) for g in rows["grams"]], rows["label"].to_numpy())


def _scores(model: SupportVectors, data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    return [model.score(text_grams(data, offsets))]


def quality(docs: DataFrame, model: SupportVectors, keep: Sequence[str] | None = None) -> DataFrame:
    """`docs` with a `quality` from 0 to 1 for each whole text; null is empty text.

    `keep` names the columns to return besides; all by default.
    """
    return with_scores(docs, _scores, model, "quality double", keep)


def quality_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every text of `documents`, learned from `labels.quality`."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = train(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return quality(docs, model, ["doc_id"]).select(
        "doc_id", held_out(0, 5).alias("held_out"), F.col("quality").alias("score"),
        (F.col("quality") >= 0.3).cast("int").alias("predicted"))
