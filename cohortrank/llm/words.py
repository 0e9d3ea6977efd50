"""Hashes of words and of word windows, for many texts at once.

Works on the UTF-8 bytes of an Arrow string column, so no Python string is made
per word. Words are runs of bytes between ASCII bytes that separate them, usually
space and the controls 0x09-0x0D; these never occur inside a multi-byte character.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 19  # a worker needs about fifty times as much memory
SPACES = (0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20)

_U = np.uint64
_BASE, _WINDOW = _U(0x9E3779B97F4A7C15), _U(0xD1342543DE82EF95)
_powers: dict[str, np.ndarray] = {}


def _codes(breaks: tuple[int, ...], fold_case: bool) -> np.ndarray:
    """A random odd number for each byte of a word, 0 for those between words."""
    codes = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) | _U(1)
    if fold_case:
        codes[ord("A"):ord("Z") + 1] = codes[ord("a"):ord("z") + 1]
    codes[list(breaks)] = 0
    return codes


EXACT, FOLDED = _codes(SPACES, False), _codes(SPACES, True)
TERMS = _codes(tuple(b for b in range(128) if not chr(b).isalnum()), True)
LINES = _codes((0x0A,), False)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> _U(27))) * _U(0x94D049BB133111EB)
    return h ^ (h >> _U(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, for positions below n."""
    if len(_powers.get("up", ())) < n:
        size = 1 << max(n - 1, 1).bit_length()
        for name, base in (("up", _BASE), ("down", _U(pow(int(_BASE), -1, 1 << 64)))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def text_blocks(texts: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows of about `max_bytes`; a longer text is a run of its own.

    Yields (first row, row after the last, bytes, offset of each text and the end). Null is empty text.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, at, data = texts.buffers()
    offsets = np.frombuffer(at, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    low = 0
    while low < len(texts):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + max_bytes, "right")) - 1)
        yield low, high, data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low]
        low = high


def word_starts(data: np.ndarray, offsets: np.ndarray, codes: np.ndarray = EXACT) -> tuple[np.ndarray, np.ndarray]:
    """Byte position of each word, and the index of each text's first word (and the number of words)."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    space = (codes == 0)[data]
    begins = np.empty(len(data), bool)
    begins[0] = True
    begins[1:] = space[:-1]
    begins[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero(begins & ~space)
    return starts, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray, codes: np.ndarray = EXACT) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash per word, and the index of each text's first word.

    `codes` says what a word is: `EXACT`, `FOLDED` (equates A-Z with a-z), `TERMS`
    (also ends at ASCII punctuation) or `LINES` (whole lines).
    """
    starts, first = word_starts(data, offsets, codes)
    if not len(starts):
        return np.zeros(0, np.uint64), first
    up, down = _power_tables(len(data))
    each = codes[data]
    each *= up[:len(data)]
    return mixed(np.add.reduceat(each, starts) * down[starts]), first


def window_hashes(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first word index of each window of `size` consecutive words within one text."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    h = np.full(n, size, np.uint64)
    for step in range(size):
        h *= _WINDOW
        h += words[step:step + n]
    ends = np.repeat(first[1:], np.diff(first))
    starts = np.flatnonzero(np.arange(size, n + size) <= ends[:n])
    return mixed(h[starts]), starts
