"""Personal data in texts, also where it is disguised, with spans in the original text.

Plain identifiers are found first. Then small transducers rewrite what disguises
one: look-alike letters and digits, spelled digits, and `at` and `dot` in words or
brackets. They keep the place of every character they read, so an identifier
found in the rewritten text maps back to the characters it came from.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind:string,start:int,end:int,plain:boolean>>"

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Cyrillic and Greek letters that look like Latin ones, each above the letter it stands for
_LOOK = "АВЕКМНОРСТХУаеорсхуіјѕԁΑΒΕΖΗΙΚΜΝΟΡΤΥΧο"
_LIKE = "ABEKMHOPCTXYaeopcxyijsdABEZHIKMNOPTYXo"
_DIGITS = {w: str(i) for i, w in enumerate("zero one two three four five six seven eight nine".split())} | {"oh": "0"}
_DIGIT_WORD = "|".join(_DIGITS)
_DIGIT_RUN = re.compile(rf"\b(?:plus[ -]+)?(?:{_DIGIT_WORD})\b(?:[ -]+(?:{_DIGIT_WORD})\b)*", re.IGNORECASE)
# spelled and plain digits with spaces, hyphens or dots of any form between them
_DIGIT_ITEM = rf"(?:(?:{_DIGIT_WORD})\b|[0-9]+)"
_NUMBER = re.compile(
    rf"\b(?:plus[ -]+(?=(?:{_DIGIT_WORD})\b))?{_DIGIT_ITEM}"
    rf"(?:(?:[ -]+|\.|\s+dot\s+|\s*[\[({{<]\s*(?:dot|\.)\s*[\])}}>]\s*){_DIGIT_ITEM})+", re.IGNORECASE)
_WORD = re.compile(r"[A-Za-z]+")
_HOST = r"[A-Za-z0-9-]+(?:\s+dot\s+[A-Za-z0-9-]+)*?\s+dot\s+"
# a bare `at` needs a domain after it; "at the dot on the map" has none
# white space counts from its first character on, so that a long run of it is read once
_SIGN = re.compile(
    r"(?:(?<!\s)\s+)?[\[({<]\s*(?:(?P<at>at|@)|(?P<dot>dot|\.))\s*[\])}>]\s*"
    r"|(?<=[A-Za-z0-9])\s+(?P<at_word>at)\s+(?="
    rf"{_HOST}(?:com|org|net|edu|gov|info|io|co|eu|uk|de|fr|es|it|nl|ch|at)\b"
    rf"|(?!(?:the|an?|each|every|this|that|any|polka)\s+dot\b){_HOST}[A-Za-z]{{2,}}\b)"
    r"|(?<=[A-Za-z0-9])\s+(?P<dot_word>dot)\s+(?=[A-Za-z0-9])", re.IGNORECASE)


class Span(NamedTuple):
    """An identifier in a text: code points, end exclusive; `plain` if it was not disguised."""

    start: int
    kind: str
    end: int
    plain: bool


def _luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2])
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def identifiers(text: str) -> Iterator[tuple[int, str, int]]:
    """Start, kind and end of each undisguised identifier; those of one kind do not overlap."""
    last = 0
    for m in _DOMAIN.finditer(text) if "@" in text else ():
        start = m.start()
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            last = m.end()
            yield start, "email", last
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            yield m.start(), "ip", m.end()
    for m in _CARD.finditer(text):
        digits = _digits(m[0]) if m.end() - m.start() >= 12 else ""
        if 12 <= len(digits) <= 19 and _luhn(digits):
            yield m.start(), "card", m.end()
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 9 <= len(_digits(m[0])) <= 15:
            yield m.start(), "phone", m.end()


class Rewritten(NamedTuple):
    """A rewritten text and, for each of its characters, the span of source characters it came from."""

    text: str
    start: np.ndarray
    end: np.ndarray

    def replace(self, edits: list[tuple[int, int, str]]) -> Rewritten:
        """Apply ordered, disjoint edits (start, end, new text); an edit stands for all that it replaces."""
        text, start, end, at = [], [], [], 0
        for a, b, new in [*edits, (len(self.text), len(self.text), "")]:
            text += [self.text[at:a], new]
            start += [self.start[at:a], np.full(len(new), self.start[a] if a < len(self.start) else 0)]
            end += [self.end[at:a], np.full(len(new), self.end[b - 1] if b else 0)]
            at = b
        return Rewritten("".join(text), np.concatenate(start), np.concatenate(end))


def _same_width(c: str) -> str:
    """The plain character for a full-width or mathematical one, or a digit of another script."""
    plain = unicodedata.normalize("NFKC", c)
    if len(plain) == 1 and plain.isascii():
        return plain
    return str(unicodedata.digit(c)) if unicodedata.category(c) == "Nd" else c


def _look_alikes(text: str) -> str:
    odd = {c for c in set(text) if c > "ɏ"}
    table = dict(zip(_LOOK, _LIKE, strict=True))
    return text.translate({ord(c): table.get(c) or _same_width(c) for c in odd}) if odd else text


def _spelled(match: re.Match) -> tuple[int, int, str]:
    words = [w.lower() for w in _WORD.findall(match[0])]
    return match.start(), match.end(), "".join("+" if w == "plus" else _DIGITS[w] for w in words)


def _spelled_digits(text: str) -> list[tuple[int, int, str]]:
    """Edits that turn spelled digits into plain ones, in numbers of four digits or more."""
    edits = []
    for m in _NUMBER.finditer(text):
        runs = [_spelled(r) for r in _DIGIT_RUN.finditer(text, m.start(), m.end())]
        if runs and len(_digits(m[0])) + sum(len(_digits(new)) for _, _, new in runs) > 3:
            edits += runs
    return edits


def rewrite(text: str) -> Rewritten | None:
    """The text with its disguises undone, or None if it has none."""
    plain = _look_alikes(text)
    low = plain.lower() if plain.isascii() or len(plain.lower()) == len(plain) else plain
    signs = "dot" in low or re.search(r"[\[({<]\s*(?:at|@|\.)\s*[\])}>]", low) is not None
    spelled = _spelled_digits(plain) if any(w in low for w in _DIGITS) else []
    if plain is text and not signs and not spelled:
        return None
    out = Rewritten(plain, np.arange(len(plain)), np.arange(1, len(plain) + 1))
    if spelled:
        out = out.replace(spelled)
    if signs:
        out = out.replace([(m.start(), m.end(), "@" if m["at"] or m["at_word"] else ".")
                           for m in _SIGN.finditer(out.text)])
    return out if out.text != text else None


def find_spans(text: str) -> list[Span]:
    """All identifiers by start and kind. A disguised one that meets a plain one of its kind is left out."""
    spans = [Span(a, kind, b, True) for a, kind, b in identifiers(text)]
    hidden = rewrite(text)
    if hidden:
        plain = list(spans)
        for a, kind, b in identifiers(hidden.text):
            start, end = int(hidden.start[a]), int(hidden.end[b - 1])
            if not any(s.kind == kind and s.start < end and start < s.end for s in plain):
                spans.append(Span(start, kind, end, False))
    return sorted(spans, key=lambda s: (s.start, KINDS.index(s.kind), s.end))


def redacted(text: str, spans: list[Span]) -> str:
    """The text with each run of overlapping spans replaced by the name of its first kind, as `[EMAIL]`."""
    out, at = [], 0
    for s in spans:
        if s.start >= at:
            out += [text[at:s.start], f"[{s.kind.upper()}]"]
        at = max(at, s.end)
    return "".join([*out, text[at:]])


def find_pii(docs: DataFrame) -> DataFrame:
    """Per row of `docs`: `doc_id` and `spans`, an array of kind, start, end and plain. Null text has none."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                                   ("plain", pa.bool_())]))
        for batch in batches:
            rows = [[s._asdict() for s in find_spans(text.as_py() or "")] for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(rows, kind)],
                                             ["doc_id", "spans"])
    return docs.select("doc_id", "text").mapInArrow(read, f"doc_id long, spans {SPANS}")


def redact_pii(docs: DataFrame) -> DataFrame:
    """`docs` with the personal data in `text` replaced by its kind; all columns and null texts stay."""
    schema = StructType(list(docs.schema))
    at = docs.columns.index("text")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if t is None else redacted(t, find_spans(t)) for t in (x.as_py() for x in batch.column(at))]
            columns = list(batch.columns)
            columns[at] = pa.array(texts, batch.column(at).type)
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)
    return docs.mapInArrow(read, schema)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every text of `documents`; the plain spans also as a SHA-256."""
    found = find_pii(spark.read.parquet(f"{data_dir}/documents.parquet"))
    plain = F.filter("spans", lambda s: s["plain"])
    counts = [F.expr(f"cast(size(filter(spans, s -> s.kind = '{kind}')) as long) as n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed(plain), 256).alias("base_sha256"),
                        _listed(F.col("spans")).alias("spans"))
