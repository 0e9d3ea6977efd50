"""Toxicity scores from a factorization machine over hashed terms.

Besides a weight for each term the model learns a short vector for it; the
product of two vectors is the weight of the pair. So a pair of terms can count
for more, or less, than the sum of both.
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
from cohortrank.llm.words import TERMS, text_blocks, word_hashes


@dataclass
class FactorizationMachine:
    """A logistic factorization machine on the presence of terms, given by sorted hashes."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def score(self, present: np.ndarray) -> np.ndarray:
        """The probability of label 1 for rows of a 0/1 matrix with a column per term."""
        return 1 / (1 + np.exp(-np.clip(self._margin(present), -30, 30)))

    def _margin(self, x: np.ndarray) -> np.ndarray:
        pairs = ((x @ self.vectors) ** 2 - x @ self.vectors ** 2).sum(axis=1) / 2
        return self.bias + x @ self.weights + pairs


def document_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct hashed terms of each labelled text."""
    for batch in batches:
        rows = []
        for low, high, data, offsets in text_blocks(batch.column("text")):
            terms, first = word_hashes(data, offsets, TERMS)
            rows += [np.unique(terms[first[i]:first[i + 1]]).tobytes() for i in range(high - low)]
        yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(rows, pa.binary())], ["label", "terms"])


def presence(terms: np.ndarray, first: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """A 0/1 matrix: which of the `chosen` terms (sorted hashes) each text has."""
    x = np.zeros((len(first) - 1, len(chosen)), np.float32)
    if len(chosen):
        maybe = np.zeros(1 << 16, bool)
        maybe[chosen & np.uint64(0xFFFF)] = True
        at = np.flatnonzero(maybe[terms & np.uint64(0xFFFF)])
        column = np.minimum(np.searchsorted(chosen, terms[at]), len(chosen) - 1)
        hit = chosen[column] == terms[at]
        x[np.searchsorted(first, at[hit], "right") - 1, column[hit]] = 1
    return x


def choose_terms(terms: list[np.ndarray], y: np.ndarray, most: int, least_documents: int) -> np.ndarray:
    """The terms that tell the labels apart best, by chi-squared, among those of enough documents."""
    flat = np.concatenate([*terms, np.zeros(0, np.uint64)])
    labels = np.repeat(y, [len(t) for t in terms])
    names, where = np.unique(flat, return_inverse=True)
    n = np.bincount(where, minlength=len(names))
    toxic = np.bincount(where, labels, minlength=len(names))
    total, share = len(y), y.mean()
    expected = n * share
    chi = (toxic - expected) ** 2 / np.maximum(expected * (1 - share) * (1 - n / (total + 1)), 1e-9)
    chi[(n < least_documents) | (chi < 10.83)] = 0  # 10.83: one in a thousand by chance
    best = np.argsort(-chi, kind="stable")[:most]
    return np.sort(names[best[chi[best] > 0]])


def choose_partners(terms: list[np.ndarray], y: np.ndarray, known: np.ndarray, commonest: int = 2048,
                    chance: float = 1e-3) -> np.ndarray:
    """Terms that matter only beside another one, with that other one, among the `commonest` terms.

    Of the documents with one term, those that also have the other must have so different a
    share of label 1 that any such pair turns up by mere chance with probability `chance` at most
    (Chernoff's bound over all pairs). Terms in `known` tell the labels apart alone and are not looked for.
    """
    names, n = np.unique(np.concatenate([*terms, np.zeros(0, np.uint64)]), return_counts=True)
    names = np.sort(names[np.argsort(-n, kind="stable")[:commonest]])
    x = presence(np.concatenate([*terms, np.zeros(0, np.uint64)]), np.cumsum([0, *map(len, terms)]), names)
    new = ~np.isin(names, known)
    found = np.zeros(len(names), bool)
    least = np.log(max(len(names), 1) ** 2 / chance)
    for low in range(0, len(names), 256):
        one = x[:, low:low + 256]
        both, toxic = one.T @ x[:, new], (one * y[:, None]).T @ x[:, new]
        share = np.clip((one.T @ y / np.maximum(one.sum(0), 1))[:, None], 1e-6, 1 - 1e-6)
        seen = np.clip(toxic / np.maximum(both, 1), 1e-6, 1 - 1e-6)
        surprise = both * (seen * np.log(seen / share) + (1 - seen) * np.log((1 - seen) / (1 - share)))
        first, second = np.nonzero(surprise > least)
        found[low + first] = True
        found[np.flatnonzero(new)[second]] = True
    return names[found]


def fit_machine(terms: list[np.ndarray], labels: np.ndarray, rank: int = 4, most_terms: int = 512,
                least_documents: int = 4, steps: int = 400, penalty: float = 1e-4) -> FactorizationMachine:
    """Fit by Adam on the logistic loss over all rows. With one label only, every text gets its share.

    The machine sees at most `most_terms` terms that tell the labels apart alone, and those that do in pairs.
    """
    y = np.asarray(labels, np.float32)
    share = (y.sum() + 0.5) / (len(y) + 1)
    bias = float(np.log(share / (1 - share)))
    chosen = np.zeros(0, np.uint64)
    if 0 < y.sum() < len(y):
        alone = choose_terms(terms, y, most_terms, least_documents)
        chosen = np.union1d(alone, choose_partners(terms, y, alone))
    rng = np.random.default_rng(7)
    model = FactorizationMachine(chosen, bias, np.zeros(len(chosen), np.float32),
                                 rng.normal(0, 0.05, (len(chosen), rank)).astype(np.float32))
    if not len(chosen):
        return model
    first = np.concatenate([[0], np.cumsum([len(t) for t in terms])])
    x = presence(np.concatenate(terms), first, chosen)
    moments = [np.zeros_like(p) for p in (model.weights, model.weights, model.vectors, model.vectors)]
    for step in range(1, steps + 1):
        error = (model.score(x) - y) / len(y)
        v, xv = model.vectors, x @ model.vectors
        gradients = (x.T @ error + penalty * model.weights,
                     x.T @ (error[:, None] * xv) - (x.T @ error)[:, None] * v + penalty * v)
        for k, (p, g) in enumerate(zip((model.weights, model.vectors), gradients, strict=True)):
            m, s = moments[2 * k], moments[2 * k + 1]
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            p -= 0.05 * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)
        model.bias -= float(2 * error.sum())
    return model


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 8000) -> FactorizationMachine:
    """Fit on at most `max_rows` documents with a `toxic` label that are not held out."""
    sample = labelled_sample(docs, labels, "toxic", max_rows, held_out(0, 5))
    rows = sample.mapInArrow(document_terms, "label int, terms binary").toPandas()
    return fit_machine([np.frombuffer(t, np.uint64) for t in rows["terms"]], rows["label"].to_numpy())


def _scores(model: FactorizationMachine, data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    terms, first = word_hashes(data, offsets, TERMS)
    return [model.score(presence(terms, first, model.terms)).astype(np.float64)]


def toxicity(docs: DataFrame, model: FactorizationMachine, keep: Sequence[str] | None = None) -> DataFrame:
    """`docs` with a `toxicity` from 0 to 1 for each whole text; null is empty text.

    `keep` names the columns to return besides; all by default.
    """
    return with_scores(docs, _scores, model, "toxicity double", keep)


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every text of `documents`, learned from `labels.toxic`."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = train(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return toxicity(docs, model, ["doc_id"]).select(
        "doc_id", held_out(0, 5).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
