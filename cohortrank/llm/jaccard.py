"""N-gram Jaccard join: groups of documents whose sets of word n-grams overlap by a given share.

1. Each document becomes its set of hashed n-grams. Equal sets are one class
   from here on, so exact copies cost nothing further.
2. N-grams are counted over all classes. An n-gram of one class links nothing;
   the global order puts the rarest first. Two sets that overlap enough share an
   n-gram among their first few, so a class with enough n-grams of its own is done.
3. The other classes are put together where they share such an n-gram. Each group
   of classes stores its ordered sets in a prefix tree. A probe walks the tree
   once, shares the overlap counted on common paths, and leaves a subtree when
   the n-grams that remain cannot reach the threshold.

A group too large for one task is dealt into parts, and pairs of parts are
joined in tasks of their own. A task returns one link per class and component it
found, never all pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortrank.llm.graph import components
from cohortrank.llm.stored import passing_tables, shards, stored
from cohortrank.llm.words import FOLDED, text_blocks, window_hashes, word_hashes

PART_TOKENS = 2_000_000


def _bytes(x: np.ndarray) -> bytes:
    return np.ascontiguousarray(x).tobytes()


def _joined(blobs: pd.Series, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(blobs), kind)


def _sets(batch: pa.RecordBatch, size: int) -> Iterator[tuple[int, int, list[np.ndarray]]]:
    """The n-gram sets of a batch's texts: sorted arrays of hashes, for runs of rows."""
    for low, high, data, offsets in text_blocks(batch.column("text")):
        words, first = word_hashes(data, offsets, FOLDED)
        grams, starts = window_hashes(words, first, size)
        at = np.searchsorted(starts, first)
        found = []
        for i in range(high - low):
            if first[i + 1] - first[i] >= size:
                found.append(np.unique(grams[at[i]:at[i + 1]]))
            else:  # too short for an n-gram: the whole sequence is the only member
                n = int(first[i + 1] - first[i])
                found.append(window_hashes(words[first[i]:first[i + 1]], np.array([0, n]), n)[0] if n else grams[:0])
        yield low, high, found


def _signature(grams: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(_bytes(grams), digest_size=8).digest(), "little", signed=True)


def shingle_sets(docs: DataFrame, size: int = 5) -> DataFrame:
    """Per document: `doc_id`, `n_shingles` and `set_id`, a hash of its whole set (null for an empty set)."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s for _, _, found in _sets(batch, size) for s in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([_signature(s) if len(s) else None for s in sets], pa.int64())],
                ["doc_id", "n_shingles", "set_id"])
    return docs.select("doc_id", "text").mapInArrow(read, "doc_id long, n_shingles long, set_id long")


def _dealt_grams(docs: DataFrame, size: int, n: int) -> DataFrame:
    """The n-grams of all classes, dealt into `n` shards by n-gram: packed arrays, one row per run of texts and shard."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, found in _sets(batch, size):
                classes = {_signature(s): s for s in found if len(s)}
                if not classes:
                    continue
                sizes = np.array([len(s) for s in classes.values()], np.int32)
                grams = np.concatenate(list(classes.values()))
                owner = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
                shard = ((grams >> np.uint64(33)) % np.uint64(n)).astype(np.int32)
                order = np.argsort(shard, kind="stable")
                grams, owner = grams[order], owner[order]
                at = np.searchsorted(shard[order], np.arange(n + 1))
                ids = np.array(list(classes), np.int64)
                rows = []
                for k in np.flatnonzero(np.diff(at)):
                    who, count = np.unique(owner[at[k]:at[k + 1]], return_counts=True)
                    rows.append((int(k), _bytes(ids[who]), _bytes(sizes[who]), _bytes(count.astype(np.int32)),
                                 _bytes(grams[at[k]:at[k + 1]])))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True),
                                                    (pa.int32(), *[pa.binary()] * 4), strict=True)],
                    ["shard", "ids", "sizes", "counts", "grams"])
    return docs.select("text").mapInArrow(read, "shard int, ids binary, sizes binary, counts binary, grams binary")


def _shared_grams(n: int):
    """Keep the n-grams of two classes or more, with their number of classes, and deal them by class."""
    def count(rows: pd.DataFrame) -> pd.DataFrame:
        repeat = _joined(rows["counts"], np.int32)
        ids = np.repeat(_joined(rows["ids"], np.int64), repeat)
        sizes = np.repeat(_joined(rows["sizes"], np.int32), repeat)
        grams = _joined(rows["grams"], np.uint64)
        order = np.argsort(grams)
        sorted_grams = grams[order]
        same = sorted_grams[1:] == sorted_grams[:-1]
        shared = np.zeros(len(grams), bool)
        shared[1:] |= same
        shared[:-1] |= same
        order = order[shared]
        ids, sizes, grams = ids[order], sizes[order], grams[order]
        order = np.lexsort((ids, grams))
        ids, sizes, grams = ids[order], sizes[order], grams[order]
        new = np.ones(len(ids), bool)  # a class read in two places counts once
        new[1:] = (ids[1:] != ids[:-1]) | (grams[1:] != grams[:-1])
        ids, sizes, grams = ids[new], sizes[new], grams[new]
        _, group, classes = np.unique(grams, return_inverse=True, return_counts=True)
        classes = classes[group]
        keep = classes > 1
        ids, sizes, grams, classes = ids[keep], sizes[keep], grams[keep], classes[keep]
        shard = (ids.astype(np.uint64) % np.uint64(n)).astype(np.int32)
        order = np.lexsort((ids, shard))
        at = np.searchsorted(shard[order], np.arange(n + 1))
        out = []
        for k in np.flatnonzero(np.diff(at)):
            mine = order[at[k]:at[k + 1]]
            who, first, repeat = np.unique(ids[mine], return_index=True, return_counts=True)
            out.append((int(k), _bytes(who), _bytes(sizes[mine][first]), _bytes(repeat.astype(np.int32)),
                        _bytes(grams[mine]), _bytes(classes[mine].astype(np.int32))))
        return pd.DataFrame(out, columns=["shard", "ids", "sizes", "counts", "grams", "classes"])
    return count


def _needed(size: int, percent: int) -> int:
    """The least overlap that a set of this size must have with any partner."""
    return -(-percent * size // 100)


def _candidates(percent: int):
    """Classes that may have a partner: their shared n-grams, rarest first, and those among their first few."""
    def assemble(rows: pd.DataFrame) -> pd.DataFrame:
        repeat = _joined(rows["counts"], np.int32)
        ids = np.repeat(_joined(rows["ids"], np.int64), repeat)
        sizes = np.repeat(_joined(rows["sizes"], np.int32), repeat)
        grams, classes = _joined(rows["grams"], np.uint64), _joined(rows["classes"], np.int32)
        order = np.lexsort((grams, classes, ids))
        ids, sizes, grams, classes = ids[order], sizes[order], grams[order], classes[order]
        _, first, count = np.unique(ids, return_index=True, return_counts=True)
        out = []
        for a, k in zip(first, count, strict=True):
            size = int(sizes[a])
            prefix = size - _needed(size, percent) + 1 - (size - k)  # n-grams of its own come first
            if prefix > 0:
                out.append((int(ids[a]), size, grams[a:a + prefix].view(np.int64), _bytes(grams[a:a + k]),
                            _bytes(classes[a:a + k])))
        return pd.DataFrame(out, columns=["set_id", "size", "prefix", "grams", "classes"])
    return assemble


class PrefixTree:
    """Sets of ordered integers in a tree whose nodes hold the members that several sets share.

    `sets` are ascending arrays; `sizes` the sizes of the whole sets, which may
    have more members than are stored here. `linked` finds the sets whose overlap
    with a probe is at least `percent` of the union.
    """

    def __init__(self, sets: list[np.ndarray], sizes: np.ndarray, percent: int):
        self.sets, self.sizes, self.percent = sets, np.asarray(sizes, np.int64), percent
        self.members = 1 + max((int(s[-1]) for s in sets if len(s)), default=0)
        order = sorted(range(len(sets)), key=lambda i: sets[i].astype(">u4").tobytes())
        nodes = [[0, 0, 0, [], []]]  # set that spells the path, start and end depth, children, sets that end here
        path, last = [0], None
        for i in order:
            s, depth = sets[i], 0
            if last is not None:
                m = min(len(s), len(last))
                differ = np.flatnonzero(s[:m] != last[:m])
                depth = int(differ[0]) if len(differ) else m
            while len(path) > 1 and nodes[path[-1]][1] >= depth:
                path.pop()
            top = nodes[path[-1]]
            if top[2] > depth:  # the new set leaves inside this node: split it
                nodes.append([top[0], depth, top[2], top[3], top[4]])
                top[2], top[3], top[4] = depth, [len(nodes) - 1], []
            if len(s) > depth:
                nodes.append([i, depth, len(s), [], [i]])
                top[3].append(len(nodes) - 1)
                path.append(len(nodes) - 1)
            else:
                top[4].append(i)
            last = s
        self._flatten(nodes)

    def _flatten(self, nodes: list[list]) -> None:
        """Level order, so that the children of a node, and the sets that end in it, are consecutive."""
        order = [0]
        for at in order:
            order.extend(nodes[at][3])
        pieces = [self.sets[nodes[k][0]][nodes[k][1]:nodes[k][2]] if self.sets else np.zeros(0, np.int64) for k in order]
        self.tokens = np.concatenate([*pieces, np.zeros(1, np.int64)]).astype(np.int64)
        self.token_at = np.concatenate([[0], np.cumsum([len(p) for p in pieces])])
        self.child_at = np.concatenate([[1], 1 + np.cumsum([len(nodes[k][3]) for k in order])])
        self.leaf_at = np.concatenate([[0], np.cumsum([len(nodes[k][4]) for k in order])])
        self.leaves = np.array([i for k in order for i in nodes[k][4]], np.int64)
        n = len(order)
        self.below, self.smallest = np.zeros(n, np.int64), np.full(n, np.iinfo(np.int64).max)
        for k in range(n - 1, -1, -1):
            a, b, c, d = self.child_at[k], self.child_at[k + 1], self.leaf_at[k], self.leaf_at[k + 1]
            if b > a:
                self.below[k] = (self.below[a:b] + np.diff(self.token_at[a:b + 1])).max()
                self.smallest[k] = self.smallest[a:b].min()
            if d > c:
                self.smallest[k] = min(self.smallest[k], self.sizes[self.leaves[c:d]].min())

    @staticmethod
    def _ranges(low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """All integers of the ranges, one range after the other."""
        count = high - low
        return np.repeat(low - np.concatenate([[0], np.cumsum(count)[:-1]]), count) + np.arange(count.sum())

    def linked(self, probe: np.ndarray, size: int) -> np.ndarray:
        """Indexes of the sets linked with the probe, in no order."""
        inside = np.zeros(self.members + 1, np.int64)
        inside[probe[probe < self.members]] = 1
        rest = np.concatenate([np.cumsum(inside[::-1])[::-1], [0]])
        nodes, overlap, found = np.zeros(1, np.int64), np.zeros(1, np.int64), []
        while len(nodes):
            ends = self._ranges(self.leaf_at[nodes], self.leaf_at[nodes + 1])
            if len(ends):
                sets = self.leaves[ends]
                both = np.repeat(overlap, self.leaf_at[nodes + 1] - self.leaf_at[nodes])
                found.append(sets[(both > 0) & (100 * both >= self.percent * (size + self.sizes[sets] - both))])
            children = self._ranges(self.child_at[nodes], self.child_at[nodes + 1])
            overlap = np.repeat(overlap, self.child_at[nodes + 1] - self.child_at[nodes])
            if not len(children):
                break
            low, high = self.token_at[children], self.token_at[children + 1]
            hits = inside[self.tokens[self._ranges(low, high)]]
            overlap = overlap + np.add.reduceat(hits, np.concatenate([[0], np.cumsum(high - low)[:-1]]))
            most = overlap + np.minimum(self.below[children], rest[self.tokens[high - 1] + 1])
            keep = (100 + self.percent) * most >= self.percent * (size + self.smallest[children])
            nodes, overlap = children[keep], overlap[keep]
        return np.concatenate(found) if found else np.zeros(0, np.int64)


def _tree_links(percent: int):
    """Join the classes of each group, or of each pair of a group's parts, by a prefix tree."""
    def links_of(rows: pd.DataFrame) -> Iterator[tuple[int, int]]:
        grams = [np.frombuffer(g, np.uint64) for g in rows["grams"]]
        classes = np.concatenate([np.frombuffer(c, np.int32) for c in rows["classes"]])
        flat = np.concatenate(grams)
        members, first, where = np.unique(flat, return_index=True, return_inverse=True)
        rank = np.empty(len(members), np.int64)  # in the tree the commonest lead, as sets share them
        rank[np.lexsort((members, -classes[first].astype(np.int64)))] = np.arange(len(members))
        sets = [np.sort(s) for s in np.split(rank[where], np.cumsum([len(g) for g in grams])[:-1])]
        ids, sizes, side = rows["set_id"].to_numpy(), rows["size"].to_numpy(), rows["side"].to_numpy()
        stored_ones = np.flatnonzero(side == side.max())
        tree = PrefixTree([sets[i] for i in stored_ones], sizes[stored_ones], percent)
        root = np.arange(len(ids))

        def top(i: int) -> int:
            while root[i] != i:
                root[i] = root[root[i]]
                i = root[i]
            return i

        for i in np.flatnonzero(side == side.min()):
            for j in np.unique(root[stored_ones[tree.linked(sets[i], int(sizes[i]))]]):
                a, b = top(i), top(int(j))
                if a != b:
                    root[b] = a
                    yield int(ids[a]), int(ids[b])

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        found = [x for _, group in rows.groupby(["cluster", "low", "high"], sort=False) if len(group) > 1
                 for x in links_of(group)]
        return pd.DataFrame(found, columns=["u", "v"])
    return join


def set_links(docs: DataFrame, size: int = 5, percent: int = 80, part_tokens: int = PART_TOKENS,
              store: Callable[[DataFrame, str], DataFrame] = stored) -> DataFrame:
    """Links `u`, `v` between classes of equal sets, enough to connect all classes that are linked at all.

    `store` keeps the table that the result reads.
    """
    n = shards(docs)
    dealt = (_dealt_grams(docs, size, n).groupBy("shard")
             .applyInPandas(_shared_grams(n), "shard int, ids binary, sizes binary, counts binary, "
                                              "grams binary, classes binary"))
    candidates = store(dealt.groupBy("shard").applyInPandas(
        _candidates(percent), "set_id long, size long, prefix array<long>, grams binary, classes binary"), "sets")
    first = candidates.select("set_id", F.explode("prefix").alias("gram"))
    centre = first.groupBy("gram").agg(F.min("set_id").alias("centre"), F.count("*").alias("n")).where("n > 1")
    clusters = components(first.join(centre, "gram").select(F.col("set_id").alias("u"), F.col("centre").alias("v")))
    placed = (candidates.drop("prefix").join(clusters.withColumnRenamed("node", "set_id"), "set_id")
              .withColumnRenamed("component", "cluster"))
    parts = placed.groupBy("cluster").agg(F.ceil(F.sum(F.length("grams")) / (8 * part_tokens)).alias("parts"))
    own = F.pmod(F.xxhash64("set_id"), F.col("parts"))
    pairs = (placed.join(parts, "cluster").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
             .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))
             .withColumn("side", F.col("own"))
             .withColumn("shard", F.pmod(F.xxhash64("cluster", "low", "high"), F.lit(4 * n))))
    return (pairs.select("shard", "cluster", "low", "high", "side", "set_id", "size", "grams", "classes")
            .groupBy("shard").applyInPandas(_tree_links(percent), "u long, v long"))


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Groups of near duplicates among `docs` (`doc_id`, `text`; other columns are ignored).

    Returns per row `doc_id`, `n_shingles` and `component_id`, the smallest
    `doc_id` that links reach. Words are lower-cased (A-Z); a text with fewer
    words than `size` has its whole sequence as one n-gram; a null or wordless
    text has none and stands alone. Repeated rows are copies of each other. A null
    `doc_id` stays null and names no group unless its group has no other id.
    Sets are compared by 64-bit hashes of their n-grams.
    """
    sets = stored(shingle_sets(docs, size), "documents")
    with passing_tables(docs.sparkSession) as store:
        groups = components(set_links(docs, size, percent, store=store)).withColumnRenamed("node", "set_id")
    classes = (sets.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("low"))
               .join(groups, "set_id", "left").withColumn("component", F.coalesce("component", "set_id")))
    lowest = classes.groupBy("component").agg(F.min("low").alias("component_id"))
    named = classes.join(lowest, "component").select("set_id", "component_id")
    return (sets.join(named, "set_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole `documents` table: 5-word n-grams, 80 percent overlap."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
