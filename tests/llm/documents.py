"""Small tables for the corpus operators, with odd rows; all texts are made up for the tests."""

import random
import re

SCHEMA = "doc_id long, text string, lang string, row long, shard string, label string, tag string"


def words(text):
    """Words between white space."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain(text):
    """Lower-case (A-Z) runs of letters and digits."""
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)


def texts(seed=5, n=60):
    """Random texts, copies with a word or two changed, shared passages, repeated and empty texts."""
    rng = random.Random(seed)
    some = [f"w{i}" for i in range(300)] + ["É", "é", "Ab", "aB", "日本"]
    passage = " ".join(rng.choices(some, k=24))
    out = []
    for _ in range(n):
        own = rng.choices(some, k=rng.choice([1, 4, 5, 30, 90]))
        out.append(" ".join(own))
        if rng.random() < 0.5:
            for _ in range(rng.randint(1, 4)):
                near = list(own)
                near[rng.randrange(len(near))] = rng.choice(some)
                out.append(rng.choice([" ", "\n", "\t "]).join(near))
        if rng.random() < 0.3:
            out.append(f"{' '.join(own[:9])}\n{passage}  {' '.join(own[9:20])}")
    return [*out, "", " \n ", None, None, out[0], "x" * 5000, "a b\n" * 400, passage, passage]


def table(spark, rows=None):
    """A documents table with other columns whose names the operators use inside, null ids and a repeated row."""
    rows = list(enumerate(texts())) if rows is None else rows
    rows = [*rows, *rows[-1:], *((None, t) for _, t in rows[:2])] if rows else []
    return spark.createDataFrame([(i, t, "xx", 7, "s", None, "t") for i, t in rows], SCHEMA).repartition(5), rows
