"""Language identification by character models with interpolated Kneser-Ney smoothing.

Each language has a model of up to four letters. Words are folded to lower case and
everything between letters counts as one space. A text goes to the language whose
model needs the fewest nats per character; one that needs far more than the
language's own texts do is not accepted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortrank.llm.labelled import held_out
from cohortrank.llm.words import mixed

ORDER = 4
SPACE = ord(" ")
DISCOUNT = 0.75
BLOCK_CHARS = 1 << 20
_letters: list[np.ndarray] = []


def letter_stream(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts, each as `  word word` and a space, and where each text starts (and the end)."""
    if not _letters:
        _letters.append(np.array([chr(c).isalpha() for c in range(0x110000)]))
    texts = [(t or "").lower() for t in texts]
    codes = np.frombuffer("\n\n".join(["", *texts, ""]).encode("utf-32-le", "replace"), np.uint32)
    at = np.cumsum([0, *(len(t) + 2 for t in texts)])
    letter = _letters[0][codes]
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    keep[at] = keep[at + 1] = True
    codes = np.where(letter, codes, np.uint32(SPACE))[keep]
    return codes, np.concatenate([[0], np.cumsum(keep)])[at]


def text_grams(codes: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and text of each run of `ORDER` characters that lies in one text; a text's last space opens the next."""
    owner = np.repeat(np.arange(len(at) - 1), np.diff(at))
    start = np.flatnonzero(np.arange(ORDER - 1, len(owner) + ORDER - 1) <= at[1:][owner])
    return start, owner[start]


def gram_hashes(codes: np.ndarray, size: int) -> np.ndarray:
    """A hash of the `size` characters that end at each position from the `size`-th on."""
    n = len(codes) - size + 1
    h = np.full(max(n, 0), size, np.uint64)
    for k in range(size):
        h = h * np.uint64(0x9E3779B97F4A7C15) + codes[k:k + n].astype(np.uint64)
    return mixed(h)


def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each language has each run of characters; one row per run for a block of texts."""
    for batch in batches:
        frame = batch.to_pandas()
        for lang, texts in frame.groupby("lang", sort=False)["text"]:
            lengths = texts.str.len().cumsum() // BLOCK_CHARS
            for _, block in texts.groupby(lengths, sort=False):
                codes, at = letter_stream(block.tolist())
                start, _ = text_grams(codes, at)
                _, first, count = np.unique(gram_hashes(codes, ORDER)[start], return_index=True, return_counts=True)
                first = start[first]
                grams = np.stack([codes[first + k] for k in range(ORDER)], 1) if len(first) else np.zeros((0, ORDER))
                text = np.ascontiguousarray(grams.astype("<u4")).tobytes().decode("utf-32-le")
                rows = [text[i:i + ORDER] for i in range(0, len(text), ORDER)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(rows), pa.string()), pa.array(rows, pa.string()), pa.array(count, pa.int64())],
                    ["lang", "gram", "n"])


@dataclass
class CharacterModels:
    """For each order the sorted hashes of n-grams and contexts, with a column per language."""

    languages: list[str]
    grams: list[tuple[np.ndarray, np.ndarray]]
    contexts: list[tuple[np.ndarray, np.ndarray]]
    letters: int
    usual: np.ndarray
    spread: np.ndarray

    def log_probabilities(self, codes: np.ndarray) -> np.ndarray:
        """Log probability of the last of `ORDER` characters after the others, per row of codes and language."""
        p = np.full((len(codes), len(self.languages)), 1 / self.letters)
        for size in range(1, ORDER + 1):
            tail = np.ascontiguousarray(codes[:, ORDER - size:])
            weight = _looked_up(self.contexts[size - 1], _row_hashes(tail[:, :-1]), 1.0)
            p = _looked_up(self.grams[size - 1], _row_hashes(tail), 0.0) + weight * p
        return np.log(p)


def _row_hashes(codes: np.ndarray) -> np.ndarray:
    h = np.full(len(codes), codes.shape[1], np.uint64)
    for k in range(codes.shape[1]):
        h = h * np.uint64(0x9E3779B97F4A7C15) + codes[:, k].astype(np.uint64)
    return mixed(h)


def _looked_up(table: tuple[np.ndarray, np.ndarray], hashes: np.ndarray, missing: float) -> np.ndarray:
    keys, values = table
    if not len(keys):
        return np.full((len(hashes), values.shape[1]), missing)
    at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
    return np.where((keys[at] == hashes)[:, None], values[at], missing)


def _table(parts: list[tuple[np.ndarray, np.ndarray]], missing: float) -> tuple[np.ndarray, np.ndarray]:
    """One sorted table from each language's own hashes and values."""
    keys = np.unique(np.concatenate([k for k, _ in parts]))
    values = np.full((len(keys), len(parts)), missing)
    for column, (k, v) in enumerate(parts):
        values[np.searchsorted(keys, k), column] = v
    return keys, values


def fit_models(counts: pd.DataFrame) -> CharacterModels:
    """Models from rows `lang`, `gram`, `n`. Shorter n-grams count by how many different characters precede them."""
    if counts.empty:
        return CharacterModels([], [], [], 1, np.zeros(0), np.zeros(0))
    languages = sorted(counts["lang"].unique())
    grams, contexts, own = [[] for _ in range(ORDER)], [[] for _ in range(ORDER)], []
    letters = 2
    for lang in languages:
        mine = counts[counts["lang"] == lang]
        codes = np.frombuffer("".join(mine["gram"]).encode("utf-32-le"), np.uint32).reshape(-1, ORDER)
        n = mine["n"].to_numpy(np.float64)
        own.append((codes, n))
        letters = max(letters, len(np.unique(codes)) + 1)
        for size in range(ORDER, 0, -1):
            _, first, context = np.unique(_row_hashes(codes[:, :-1]), return_index=True, return_inverse=True)
            total, kinds = np.bincount(context, n), np.bincount(context)
            grams[size - 1].append((_row_hashes(codes), np.maximum(n - DISCOUNT, 0) / total[context]))
            contexts[size - 1].append((_row_hashes(codes[first, :-1]), DISCOUNT * kinds / total))
            _, first, n = np.unique(_row_hashes(codes[:, 1:]), return_index=True, return_counts=True)
            codes, n = codes[first, 1:], n.astype(np.float64)
    models = CharacterModels(languages, [_table(g, 0.0) for g in grams], [_table(c, 1.0) for c in contexts], letters,
                             np.zeros(len(languages)), np.ones(len(languages)))
    for k, (codes, n) in enumerate(own):
        nats = -models.log_probabilities(codes)[:, k]
        models.usual[k] = np.average(nats, weights=n)
        models.spread[k] = np.sqrt(np.average((nats - models.usual[k]) ** 2, weights=n))
    return models


def train(docs: DataFrame, held: Column | None = None) -> CharacterModels:
    """Models of the languages in `lang`, from all texts that have one and are not `held`.

    Texts are counted on the executors. The driver gets one count per language and
    different run of four characters, of which a language has only so many.
    """
    texts = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    if held is not None:
        texts = texts.where(~held)
    counts = (texts.select("lang", "text").mapInArrow(count_grams, "lang string, gram string, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    return fit_models(counts.toArrow().to_pandas())


def identify(docs: DataFrame, models: CharacterModels, strictness: float = 6.0) -> DataFrame:
    """Per row of `docs`: `doc_id`, `lang_pred`, `score` and `accepted`.

    `lang_pred` is `und` where the text is null or has no letter, or where nothing was
    learned. `score` is the language's share of the likelihood, tempered for long
    texts. `accepted` is false where the text costs more nats per character than the
    language's own texts do, by `strictness` standard errors and half a nat.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*models.languages, "und"], object)
        for whole in batches:
            lengths = np.cumsum(np.asarray([len(t.as_py() or "") for t in whole.column("text")])) // BLOCK_CHARS
            cuts = [0, *(1 + np.flatnonzero(np.diff(lengths))), len(whole)] if len(whole) else [0]
            for low, high in zip(cuts, cuts[1:], strict=False):
                batch = whole.slice(low, high - low)
                best, score, accepted = _identified(models, batch.column("text").to_pylist(), strictness)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").cast(pa.int64()), pa.array(names[best], pa.string()), pa.array(score),
                     pa.array(accepted)], ["doc_id", "lang_pred", "score", "accepted"])
    return docs.select("doc_id", "text").mapInArrow(
        read, "doc_id long, lang_pred string, score double, accepted boolean")


def _identified(models: CharacterModels, texts: list[str | None], strictness: float) -> tuple[np.ndarray, ...]:
    codes, at = letter_stream(texts)
    size = np.diff(at)
    unknown = np.full(len(texts), len(models.languages))
    start, owner = text_grams(codes, at)
    if not models.languages or not len(start):
        return unknown, np.zeros(len(texts)), np.zeros(len(texts), bool)
    _, first, where = np.unique(gram_hashes(codes, ORDER)[start], return_index=True, return_inverse=True)
    logs = models.log_probabilities(np.stack([codes[start[first] + k] for k in range(ORDER)], 1))
    total = np.empty((len(texts), len(models.languages)))
    for k in range(len(models.languages)):
        total[:, k] = np.bincount(owner, logs[where, k], minlength=len(texts))
    scored = np.maximum(np.bincount(owner, minlength=len(texts)), 1)
    nats = -total / scored[:, None]
    best = nats.argmin(axis=1)
    odds = np.exp(-(nats - nats.min(axis=1, keepdims=True)) * np.minimum(scored, 50)[:, None])
    limit = models.usual + 0.5 + strictness * models.spread / np.sqrt(scored)[:, None]
    accepted = nats[np.arange(len(texts)), best] <= limit[np.arange(len(texts)), best]
    empty = size <= 2  # only the spaces that open each text
    return (np.where(empty, unknown, best), np.where(empty, 0, 1 / odds.sum(axis=1)), accepted & ~empty)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every text of `documents`, learned from the `lang` of three quarters of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held = held_out(2, 4)
    found = identify(docs, train(docs, held))
    return found.select("doc_id", held.alias("held_out"), "lang_pred", "score", "accepted")
