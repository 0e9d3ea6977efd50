"""The dataset manifest, periodic runs and URL filters against plain versions; all rows are made up for the tests."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortrank.llm import manifest as M
from cohortrank.llm import urls
from cohortrank.llm.periods import find_runs, periodic_runs
from cohortrank.llm.words import mixed


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_root(level):
    while len(level) > 1:
        level = [sha("".join(level[i:i + 2])) for i in range(0, len(level), 2)]
    return level[0]


def test_manifest_roots_and_proofs(spark):
    sizes = {None: 1, "": 2, "a": 257, "b": 256, "é": 700, "z": 3}
    rows = [(i, lang, f"text {i % 50}", 5) for lang, n in sizes.items() for i in range(n)]
    rows += [(None, "z", None, 1), (None, "z", None, 1), (2, "z", "", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, tree long").repartition(7)
    rows_in = docs.withColumn("leaf", M.leaf_hash(["doc_id", "text"]))
    out = M.manifest(rows_in, "lang", "doc_id")
    assert out.columns == ["doc_id", "lang", "text", "tree", "leaf", "subroot", "root", "path"]
    out = out.select("*", M.folded(F.col("leaf"), F.col("path")).alias("back"),
                     M.folded(F.sha2("leaf", 256), F.col("path")).alias("other")).collect()
    assert len(out) == len(rows)

    def leaf(doc_id, text):
        return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, text)))

    trees = {}
    for i, lang, text, _ in rows:
        trees.setdefault(lang, []).append((i is not None, i or 0, leaf(i, text)))
    roots = {lang: plain_root([h for *_, h in sorted(found)]) for lang, found in trees.items()}
    top = plain_root([roots[k] for k in sorted(roots, key=lambda k: (k is not None, (k or "").encode()))])
    for r in out:
        assert (r.subroot, r.root, r.back) == (roots[r.lang], top, top)
        assert r.other != top


def test_manifest_of_no_rows(spark):
    none = spark.createDataFrame([], "doc_id long, lang string, leaf string")
    assert M.manifest(none, "lang", "doc_id").count() == 0


def plain_runs(w, least=12):
    out = {}
    for q in range(1, len(w) // 2 + 1):
        i = 0
        while i < len(w) - q:
            j = i
            while j < len(w) - q and w[j] == w[j + q]:
                j += 1
            if j - i >= q and j + q - i >= least:
                out.setdefault((i, j + q), q)
            i = max(i + 1, j)
    return sorted((s, e, q) for (s, e), q in out.items())


def repetitive(rng):
    """Words that repeat within repeats, cut and changed here and there."""
    letters, n = rng.choice([1, 2, 3, 50]), rng.choice([0, 3, 40, 150, 400])
    w = [rng.randrange(letters) for _ in range(rng.randint(1, 6))]
    while len(w) < n:
        w = w * rng.choice([2, 2, 3, 5, 9, 30])
        w = w[:rng.randint(len(w) // 2, len(w))] + [rng.randrange(letters) for _ in range(rng.randint(0, 3))]
    return w[:n + 30]


@pytest.mark.parametrize("seed", range(4))
def test_runs_of_repetitive_words(seed):
    rng = random.Random(seed)
    fibonacci = [[0], [0, 1]]
    while len(fibonacci[-1]) < 300:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    for _ in range(40):
        texts = [repetitive(rng) for _ in range(rng.randint(1, 4))]
        texts.append(rng.choice([fibonacci[-1], [bin(i).count("1") % 2 for i in range(300)], []]))
        first = np.cumsum([0, *map(len, texts)])
        found = find_runs(mixed(np.array([x + 1 for t in texts for x in t], np.uint64)), first)
        want = [(s + f, e + f, q) for t, f in zip(texts, first) for s, e, q in plain_runs(t)]
        assert sorted(map(tuple, found.tolist())) == sorted(want)


def test_periodic_runs_of_texts(spark):
    rng = random.Random(3)
    texts = [" ".join(f"w{x}" for x in repetitive(rng)) for _ in range(60)]
    texts += [None, "", " \n ", "a\tb\n" * 9, "É é " * 7, "x" * 9000, "one " * 30000, texts[0]]
    rows = [*enumerate(texts), (None, "a b " * 8), (None, "a b " * 8)]
    docs = spark.createDataFrame([(*r, "r", 1) for r in rows], "doc_id long, text string, runs string, period int").repartition(4)
    out = periodic_runs(docs).collect()
    assert len(out) == len(rows)
    for r in out:
        words = (dict(rows)[r.doc_id] or "").split()
        runs = plain_runs(words) if len(words) < 20000 else [(0, len(words), 1)]
        assert [(x.start, x.start + x.length, x.period) for x in r.runs] == runs
        dropped = {i for s, e, q in runs for i in range(s + q, e)}
        assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_cascade_is_exact(spark):
    universe = spark.range(30000).select(F.concat(F.lit("k"), "id").alias("key"))
    listed = universe.where("pmod(xxhash64(key), 5) = 0").union(spark.createDataFrame([("elsewhere",), (None,)], "key string"))
    known = urls.cascade(listed.union(listed), universe.union(universe))
    assert len(known.filters) > 1
    assert universe.where(known.lists(F.col("key")) != F.expr("pmod(xxhash64(key), 5) = 0")).count() == 0
    assert urls.cascade(listed.where("false"), universe).filters == []


def test_urls_by_the_longest_entry(spark, monkeypatch):
    pages = ["http://a.net/x", "https://A.Example.NET/en/1?q=/de/", "http://example.net/enx", "http://xexample.net/en/",
             "http://example.com/de/#a", "http://b.org/fr/", "http://org/fr/a", "http://b.org/de", "http://b.org", "", None,
             "net/x", "http://casino-win.org/", "http://my.casino-win.org/fr/1", "http:///net/", "a://b://net/", "http://a.net"]
    rows = [(i, u, "mine", "x") for i, u in enumerate(pages)]
    table = spark.createDataFrame(rows, "page_id long, url string, rule string, key string").repartition(3)
    rules = spark.createDataFrame(urls.RULES, "key string, verdict string")
    want = [("net/", "block"), ("example.net/en/", "allow"), ("net/", "block"), ("net/", "block"), ("example.com/de/", "block"),
            ("org/fr/", "allow"), ("org/fr/", "allow"), *[(None, "allow")] * 5, (None, "block"), ("org/fr/", "allow"),
            *[(None, "allow")] * 3]
    for size in (urls.PART_KEYS, 2):  # the second applies the list in parts
        monkeypatch.setattr(urls, "PART_KEYS", size)
        judged = urls.judge(table, rules)
        assert [(r.rule, r.verdict) for r in judged.orderBy("page_id").collect()] == want
        assert judged.count() == len(pages) and "key" in judged.columns
    assert urls.judge(table.where("false"), rules).count() == 0
