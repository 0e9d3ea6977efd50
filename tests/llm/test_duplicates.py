"""Near duplicates, repeated passages and benchmark passages against brute force."""

from collections import Counter

import documents as D
import numpy as np
import pytest

import corpus_pipeline
from cohortrank.llm import decontamination, jaccard, repeats
from cohortrank.llm.graph import components


def _rows(df):
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect())


def _grams(text):
    w = [x for x in D.words("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))]
    return {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()


@pytest.mark.parametrize("part_tokens", [jaccard.PART_TOKENS, 60])
def test_groups_match_all_pairs(spark, part_tokens):
    docs, rows = D.table(spark)
    sets = [_grams(t) for _, t in rows]
    root = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 80 * len(a | b):
                old, new = root[i], root[j]
                root = [new if r == old else r for r in root]
    lowest = {r: min((rows[i][0] for i in range(len(rows)) if root[i] == r and rows[i][0] is not None), default=None)
              for r in set(root)}
    want = Counter((i, len(s), lowest[r]) for (i, _), s, r in zip(rows, sets, root, strict=True))
    if part_tokens == jaccard.PART_TOKENS:
        assert _rows(jaccard.near_duplicates(docs)) == want
    else:  # groups dealt into many parts still connect the same classes
        links = jaccard.set_links(docs, part_tokens=part_tokens)
        ids = {r.set_id: r.n_shingles for r in jaccard.shingle_sets(docs).collect() if r.set_id is not None}
        groups = Counter(r.component for r in components(links).collect())
        classes = {}
        for s, r in zip(sets, root, strict=True):
            if s:
                classes.setdefault(r, set()).add(frozenset(s))
        assert sorted(groups.values()) == sorted(len(c) for c in classes.values() if len(c) > 1)
        assert len(ids) == len({frozenset(s) for s in sets if s})


def test_prefix_tree_finds_every_link():
    rng = np.random.default_rng(3)
    sets = [np.unique(rng.integers(0, 40, rng.integers(1, 30))) for _ in range(150)]
    tree = jaccard.PrefixTree(sets, np.array([len(s) for s in sets]), 60)
    for s in sets:
        want = {j for j, t in enumerate(sets)
                if 100 * len(np.intersect1d(s, t)) >= 60 * len(np.union1d(s, t))}
        assert set(tree.linked(s, len(s)).tolist()) == want


def test_repeated_passages_match_brute_force(spark):
    docs, rows = D.table(spark)
    last = 1 << 60
    lists = [(last if i is None else i, D.words(t)) for i, t in rows]
    first = {}
    for i, w in lists:
        for k in range(len(w) - 19):
            g = tuple(w[k:k + 20])
            first[g] = min(first.get(g, (i, k)), (i, k))
    want = Counter()
    for (i, w), (own, _) in zip(lists, rows, strict=True):
        gone = {p for k in range(len(w) - 19) if first[tuple(w[k:k + 20])] < (i, k) for p in range(k, k + 20)}
        want[own, len(w), len(gone), " ".join(x for p, x in enumerate(w) if p not in gone)] += 1
    assert _rows(repeats.remove_repeats(docs)) == want


def test_benchmark_passages_match_brute_force(spark):
    docs, rows = D.table(spark)
    long = [t for _, t in rows if len(D.plain(t)) > 25]
    items = [(1, long[0]), (2, " ".join(D.plain(long[1])[3:15]).upper()), (10, "w1, w2"), (11, "Ab"), (12, None), (13, "..."),
             (None, long[2]), (1, long[0]), (14, "never seen " * 8)]
    windows = {}
    for i, t in items:
        w = D.plain(t)
        for k in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[k:k + 10]), set()).add(i)
    want = Counter()
    for i, t in rows:
        w, hit, found = D.plain(t), set(), set()
        for g, ids in windows.items():
            for k in range(len(w) - len(g) + 1):
                if tuple(w[k:k + len(g)]) == g:
                    hit |= set(range(k, k + len(g)))
                    found |= ids
        want[i, len(w), len(hit), tuple(sorted(str(x) for x in found if x is not None))] += 1
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_benchmark(docs, benchmark)
    assert _rows(found.select("doc_id", "n_words", "n_hit", "item_ids")) == want
    assert set(docs.columns) <= set(found.columns)


def test_empty_tables(spark):
    docs, _ = D.table(spark, [])
    assert jaccard.near_duplicates(docs).count() == 0
    assert repeats.remove_repeats(docs).count() == 0
    assert decontamination.find_benchmark(docs, spark.createDataFrame([], "item_id long, text string")).count() == 0


@pytest.mark.parametrize("n", [1, 2, 16, 102, 200, 256, 400])
def test_node_hashes_stay_whole_within_a_group(n):
    groups = repeats._node_groups(n)
    nodes = (np.arange(256, dtype=np.uint64) << np.uint64(56)) + np.uint64(12345)
    group = repeats._group_of(nodes, groups)
    assert group.max() < groups
    read = {(k, x) for k in set(group.tolist())
            for x in repeats._nodes(repeats._node_bytes(nodes[group == k], groups), groups).tolist()}
    assert len(read) == 256


def test_near_duplicates_are_dropped_by_row(spark):
    one, two, three = "a b c d e f g h", "i j k l m n o p", "q r s t u v w x"
    docs, _ = D.table(spark, [(2, one), (1, one), (1, two), (None, three), (None, three), (None, two), (3, None)])
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter([(1, one), (1, two), (None, three), (3, None)])
