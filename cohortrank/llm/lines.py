"""Content and boilerplate lines, labelled in sequence, and the texts worth keeping.

A linear-chain conditional random field scores each line by a few properties and each
pair of neighbours by their labels; Viterbi decoding finds the best labels of a whole
text. A text stays if enough of its words stand in content lines. Line labels are
not given: texts whose quality is known teach what single lines of either kind look like,
and the lines labelled so teach the field.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortrank.llm.labelled import held_out, labelled_sample
from cohortrank.llm.scoring import with_scores
from cohortrank.llm.words import LINES, mixed, text_blocks, window_hashes, word_hashes, word_starts

SYMBOLS = b"#*$%&|<>"
SEGMENT = 32
WINDOW = 8


def _table(chars: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chars)] = True
    return table


_SYMBOL, _UPPER = _table(SYMBOLS), _table(bytes(range(ord("A"), ord("Z") + 1)))
_CHAR = ~_table(bytes([*range(0x09, 0x0E), 0x20, *range(0x80, 0xC0)]))  # begins a character that is no space
_MARK = _table(b"!?.,;:~=_-/\\^")
_STOP = _table(b".!?:")


@dataclass
class TextLines:
    """Counts for each text of a run, and the features of each of its lines that has a word."""

    counts: list[np.ndarray]
    features: np.ndarray
    words: np.ndarray
    first: np.ndarray


def _per_range(flags: np.ndarray, edges: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(flags)])
    return np.diff(total[edges])


def _again(values: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether a value stands earlier in the same text, and whether it stands there twice at all."""
    keys = mixed(values + owner.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    _, first, where, count = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    return first[where] != np.arange(len(keys)), count[where] > 1


def read_lines(data: np.ndarray, offsets: np.ndarray) -> TextLines:
    """Counts and line features of a run of texts."""
    words, first = word_hashes(data, offsets)
    hashes, windows = window_hashes(words, first, WINDOW)
    _, twice = _again(hashes, np.searchsorted(first, windows, "right"))
    edge = np.zeros(len(words) + 1, np.int64)
    edge[windows[twice]] += 1  # each start and each end stands once
    edge[windows[twice] + WINDOW] -= 1
    repeated = np.cumsum(edge)[:-1] > 0

    lines, line_first = word_hashes(data, offsets, LINES)
    starts, _ = word_starts(data, offsets, LINES)
    owner = np.searchsorted(line_first, np.arange(len(lines)), "right") - 1
    ends = np.concatenate([starts[1:], [len(data)]]).astype(np.int64)
    edges = np.concatenate([starts, [len(data)]]).astype(np.int64)
    chars = _per_range(_CHAR[data], edges)
    worded = chars > 0
    edges_of_words = np.searchsorted(word_starts(data, offsets)[0], edges)
    n_words = np.diff(edges_of_words)
    earlier, twin = _again(lines, owner)
    stuck = np.concatenate([words[1:] == words[:-1], [False]]) if len(words) else np.zeros(0, bool)
    many = np.maximum(chars, 1)
    tail = data[np.maximum(ends - 2, 0)] if len(data) else data  # before the newline, if the line has one
    symbols, upper, marks = (_per_range(table[data], edges) / many for table in (_SYMBOL, _UPPER, _MARK))
    features = np.stack([
        np.ones(len(lines)), n_words < 4, ~_STOP[tail] & ~_STOP[data[ends - 1]] if len(lines) else worded,
        symbols > 0.04, upper > 0.4, marks > 0.12, twin,
        _per_range(stuck, edges_of_words) > 0.2 * n_words], 1).astype(np.float64)[worded]
    counts = [np.diff(first), _per_range(_CHAR[data], offsets), _per_range(_SYMBOL[data], offsets),
              np.bincount(owner[worded & earlier], minlength=len(offsets) - 1), _per_range(repeated, first)]
    return TextLines([c.astype(np.int64) for c in counts], features, n_words[worded],
                     np.searchsorted(owner[worded], np.arange(len(offsets))))


@dataclass
class LineField:
    """A chain over two labels, 0 boilerplate and 1 content: weights for content, and scores of neighbours."""

    weights: np.ndarray
    pairs: np.ndarray

    def decode(self, features: np.ndarray) -> np.ndarray:
        """The best labels of one text's lines (Viterbi)."""
        (aa, ab), (ba, bb) = self.pairs.tolist()
        a, b, back = 0.0, 0.0, []
        for k, content in enumerate((features @ self.weights).tolist()):
            if k:
                to_a, to_b = b + ba > a + aa, b + bb >= a + ab
                back.append((to_a, to_b))
                a, b = (b + ba if to_a else a + aa), (b + bb if to_b else a + ab)
            b += content
        labels = [b >= a]
        for step in reversed(back):
            labels.append(step[labels[-1]])
        return np.array(labels[::-1][:len(features)], bool)


def _ascend(gradient: Callable[[np.ndarray], np.ndarray], size: int, steps: int) -> np.ndarray:
    """Parameters that climb from zero along a gradient (Adam)."""
    at, mean, square = np.zeros(size), np.zeros(size), np.zeros(size)
    for step in range(1, steps + 1):
        g = gradient(at)
        mean += 0.1 * (g - mean)
        square += 0.01 * (g ** 2 - square)
        at = at + 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return at


def fit_line_weights(chains: list[np.ndarray], labels: np.ndarray, weights: np.ndarray, steps: int = 150,
                     penalty: float = 1e-3) -> np.ndarray:
    """Weights that tell lines of texts labelled 1 from lines of texts labelled 0, each line by itself."""
    n = [len(c) for c in chains]
    x, y, weight = np.concatenate(chains), np.repeat(labels, n), np.repeat(weights, n)
    return _ascend(lambda w: x.T @ (weight * (y - 1 / (1 + np.exp(-x @ w)))) - penalty * w, x.shape[1], steps)


def fit_chain(chains: list[np.ndarray], labels: list[np.ndarray], weights: np.ndarray, width: int, steps: int = 150,
              penalty: float = 1e-3) -> LineField:
    """Fit the field to labelled lines, by the gradient of the conditional likelihood.

    `weights` says how much a line of each text counts. Long texts are cut into chains of `SEGMENT` lines.
    """
    cut = [(c[k:k + SEGMENT], y[k:k + SEGMENT], w) for c, y, w in zip(chains, labels, weights, strict=True)
           for k in range(0, len(c), SEGMENT)]
    n = len(cut)
    x, y, real = np.zeros((n, SEGMENT, width)), np.zeros((n, SEGMENT), int), np.zeros((n, SEGMENT), bool)
    weight = np.array([w for *_, w in cut])
    for k, (c, line_labels, _) in enumerate(cut):
        x[k, :len(c)], y[k, :len(c)], real[k, :len(c)] = c, line_labels, True
    last = real.sum(1) - 1
    both = real[:, 1:]
    seen = np.eye(4)[2 * y[:, :-1] + y[:, 1:]].reshape(n, SEGMENT - 1, 2, 2)

    def gradient(parameters: np.ndarray) -> np.ndarray:
        w, pairs = parameters[:width], parameters[width:].reshape(2, 2)
        score = np.stack([np.zeros((n, SEGMENT)), x @ w], 2)
        ahead, behind = np.zeros_like(score), np.zeros_like(score)
        ahead[:, 0] = score[:, 0]
        for t in range(1, SEGMENT):
            ahead[:, t] = np.logaddexp(ahead[:, t - 1, :1] + pairs[0], ahead[:, t - 1, 1:] + pairs[1]) + score[:, t]
        for t in range(SEGMENT - 2, -1, -1):
            inner = behind[:, t + 1] + score[:, t + 1]
            step_back = np.logaddexp(inner[:, :1] + pairs[:, 0], inner[:, 1:] + pairs[:, 1])
            behind[:, t] = np.where(both[:, t, None], step_back, 0)
        total = np.logaddexp(*ahead[np.arange(n), last].T)
        content = np.exp(ahead[..., 1] + behind[..., 1] - total[:, None]) * real
        pair = np.exp(ahead[:, :-1, :, None] + pairs + (score + behind)[:, 1:, None, :] - total[:, None, None, None])
        return np.concatenate([
            np.einsum("n,nt,ntf->f", weight, y * real - content, x),
            np.einsum("n,nt,ntab->ab", weight, both, seen - pair).ravel()]) - penalty * parameters

    parameters = _ascend(gradient, width + 4, steps)
    return LineField(parameters[:width], parameters[width:].reshape(2, 2))


def fit_field(chains: list[np.ndarray], labels: Sequence[int], width: int, doubt: float = 2.0) -> LineField:
    """Fit on texts with one label each, of which single lines may deserve the other.

    Weights for single lines come first. A line takes its text's label unless they speak
    against it by more than `doubt` (log-odds). From these lines the field learns how
    content and boilerplate look and follow each other. With one label only there is
    nothing to tell apart, and all lines count as content.
    """
    y, n = np.array(labels, int), np.array([len(c) for c in chains])
    lines = np.bincount(y, n, minlength=2) if len(y) else np.zeros(2)
    if not lines.all():
        return LineField(np.zeros(width), np.zeros((2, 2)))
    weights = 0.5 / lines[y]  # both labels weigh the same, however rare one is
    single = fit_line_weights(chains, y, weights)
    return fit_chain(chains, [(c @ single >= doubt * (1 - 2 * k)).astype(int) for c, k in zip(chains, y, strict=True)],
                     weights, width)


def document_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The line features of each labelled text."""
    for batch in batches:
        rows = []
        for _, _, data, offsets in text_blocks(batch.column("text")):
            found = read_lines(data, offsets)
            rows += [found.features[a:b].astype(np.uint8).tobytes()
                     for a, b in zip(found.first[:-1], found.first[1:], strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(rows, pa.binary())], ["label", "lines"])


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 4000) -> LineField:
    """Fit on at most `max_rows` documents with a `quality` label."""
    sample = labelled_sample(docs, labels, "quality", max_rows, held_out(0, 5))
    rows = sample.mapInArrow(document_lines, "label int, lines binary").toPandas()
    width = read_lines(np.zeros(0, np.uint8), np.zeros(1, np.int64)).features.shape[1]
    return fit_field([np.frombuffer(b, np.uint8).reshape(-1, width).astype(np.float64) for b in rows["lines"]],
                     rows["label"].tolist(), width)


def _judged(model: LineField, data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    found = read_lines(data, offsets)
    share = np.zeros(len(offsets) - 1)
    for k, (a, b) in enumerate(zip(found.first[:-1], found.first[1:], strict=True)):
        if b > a:
            share[k] = found.words[a:b] @ model.decode(found.features[a:b]) / found.words[a:b].sum()
    return [*found.counts, share]


def judge_lines(docs: DataFrame, model: LineField, keep: Sequence[str] | None = None) -> DataFrame:
    """`docs` with counts for each whole text and its `content_share`, the share of words in content lines.

    Counts: `n_words`, `word_chars` (characters in words), `n_symbols`, `n_dup_lines`
    (lines with a word that stand earlier in the text) and `n_repeat_words` (words in
    runs of eight that the text has twice). Null text has none, and share 0.
    """
    return with_scores(docs, _judged, model, "n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                                             "n_repeat_words long, content_share double", keep)


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which texts of `documents` to keep: long enough, not repetitive, and half content or more."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = train(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (judge_lines(docs, model, ["doc_id"]).withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("content_share") >= 0.5)))
