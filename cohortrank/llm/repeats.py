"""Removal of word sequences that already stand earlier in the corpus.

Every word begins a suffix of its document. Suffixes that agree on their first
`size` words meet in one inner node of the corpus's suffix tree, and only nodes
at least that deep matter here, so the tree is cut at that depth and a node is
named by the hash of its path. Path hashes deal the suffixes into groups that fit
in memory; a group finds its nodes with several suffixes and reports every
suffix but the earliest.

A block of texts sends one suffix per node, its earliest, so a passage that
stands in a large share of all documents stays small at its node.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortrank.llm.stored import shards
from cohortrank.llm.words import text_blocks, window_hashes, word_hashes, word_starts

BLOCK_BYTES = 4 << 20  # larger blocks send fewer bytes
NO_ID = np.iinfo(np.int64).max
PACKED = "shard int, later boolean, ids binary, tags binary, counts binary, starts binary, nodes binary"


def _planes(x: np.ndarray) -> bytes:
    """Steps between int32 values, byte by byte, as they compress best."""
    return np.diff(x, prepend=0).astype(np.int32).view(np.uint8).reshape(-1, 4).T.tobytes()


def _unplaned(blob: bytes) -> np.ndarray:
    steps = np.ascontiguousarray(np.frombuffer(blob, np.uint8).reshape(4, -1).T).view(np.int32).ravel()
    return np.cumsum(steps, dtype=np.int64)


def _node_groups(n: int) -> int:
    """How many groups to deal nodes into, if `n` are wanted: below 256 a power of two, as `_node_bytes` needs."""
    return n if n >= 256 else 1 << (n - 1).bit_length()


def _open_bits(groups: int) -> int:
    """How many of a hash's top 8 bits differ within a group."""
    return max(0, 9 - groups.bit_length())


def _group_of(nodes: np.ndarray, groups: int) -> np.ndarray:
    """The group of each node: an equal range of hashes for each."""
    return ((nodes >> np.uint64(32)) * np.uint64(groups)) >> np.uint64(32)


def _node_bytes(nodes: np.ndarray, groups: int) -> bytes:
    """The hashes of one group's nodes: the low 7 bytes of each, then the bits of the top ones that the group leaves open."""
    parts = nodes.view(np.uint8).reshape(-1, 8)
    return parts[:, :7].tobytes() + np.packbits(np.unpackbits(parts[:, 7:], axis=1)[:, 8 - _open_bits(groups):]).tobytes()


def _nodes(blob: bytes, groups: int) -> np.ndarray:
    """Hashes from `_node_bytes`, equal within the group only where the whole ones are."""
    bits = _open_bits(groups)
    n = 8 * len(blob) // (56 + bits)
    parts = np.zeros((n, 8), np.uint8)
    parts[:, :7] = np.frombuffer(blob[:7 * n], np.uint8).reshape(-1, 7)
    top = np.unpackbits(np.frombuffer(blob[7 * n:], np.uint8), count=n * bits).reshape(n, bits)
    parts[:, 7] = np.packbits(top, axis=1)[:, 0] if bits and n else 0
    return parts.view(np.uint64).ravel()


def _packed(shard: np.ndarray, n: int, later: bool, ids: np.ndarray, tags: np.ndarray, owner: np.ndarray,
            starts: np.ndarray, nodes: np.ndarray | None) -> Iterator[tuple]:
    """Suffixes, ordered by document, as one row of packed arrays for each of `n` shards."""
    order = np.argsort(shard.astype(np.int32), kind="stable")
    at = np.searchsorted(shard[order], np.arange(n + 1))
    for k in np.flatnonzero(np.diff(at)):
        mine = order[at[k]:at[k + 1]]
        who, count = np.unique(owner[mine], return_counts=True)
        yield (int(k), later, ids[who].tobytes(), tags[who].tobytes(), count.astype(np.int32).tobytes(),
               _planes(starts[mine]), _node_bytes(nodes[mine], n) if nodes is not None else b"")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int32(), pa.bool_(), *[pa.binary()] * 5)
    columns = zip(*rows, strict=True) if rows else [()] * 7
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)],
                                      ["shard", "later", "ids", "tags", "counts", "starts", "nodes"])


def _suffixes(size: int, n: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            all_ids = batch.column("doc_id").cast(pa.int64()).fill_null(NO_ID).to_numpy()
            all_tags = batch.column("tag").to_numpy()
            for low, high, data, offsets in text_blocks(batch.column("text"), BLOCK_BYTES):
                words, first = word_hashes(data, offsets)
                nodes, starts = window_hashes(words, first, size)
                if not len(nodes):
                    continue
                ids, tags = all_ids[low:high], all_tags[low:high]
                owner = np.searchsorted(first, starts, "right") - 1
                starts = starts - first[owner]
                by_id = np.argsort(ids, kind="stable")
                place = np.empty(len(ids), np.int64)
                place[by_id] = np.concatenate([[0], np.cumsum(np.diff(ids[by_id]) != 0)])
                order = np.lexsort((place[owner] << 32 | starts, nodes))
                new = np.ones(len(order), bool)
                new[1:] = nodes[order[1:]] != nodes[order[:-1]]
                lead = order[np.flatnonzero(new)[np.cumsum(new) - 1]]  # the earliest suffix at the same node
                later = np.zeros(len(order), bool)
                later[order] = (ids[owner[order]] != ids[owner[lead]]) | (starts[order] != starts[lead])
                sent = np.zeros(len(order), bool)
                sent[order[new]] = True
                # a repeated row stands at the same place as its twin and is reported with it
                sent |= ~later
                groups = _node_groups(n)
                rows = list(_packed(_group_of(nodes[sent], groups), groups, False, ids, tags, owner[sent],
                                    starts[sent], nodes[sent]))
                rows += _packed(ids[owner[later]] % n, n, True, ids, tags, owner[later], starts[later], None)
                yield _batch(rows)
    return read


def _row_keys(ids: np.ndarray, tags: np.ndarray) -> np.ndarray:
    """One number for the id and the tag of a row."""
    return (ids << 16) ^ tags.astype(np.int64)


def _unpacked(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document id, tag and start of each suffix."""
    counts = np.frombuffer(b"".join(rows["counts"]), np.int32)
    return (np.repeat(np.frombuffer(b"".join(rows["ids"]), np.int64), counts),
            np.repeat(np.frombuffer(b"".join(rows["tags"]), np.int16), counts),
            np.concatenate([_unplaned(x) for x in rows["starts"]]))


def _later_suffixes(n: int):
    """All suffixes at a node but the earliest, dealt by document."""
    def find(rows: pd.DataFrame) -> pd.DataFrame:
        found, rows = [rows[rows["later"]]], rows[~rows["later"]]
        if len(rows):
            nodes = np.concatenate([_nodes(x, _node_groups(n)) for x in rows["nodes"]])
            order = np.argsort(nodes)
            same = nodes[order[1:]] == nodes[order[:-1]]
            shared = np.zeros(len(nodes), bool)
            shared[1:] |= same
            shared[:-1] |= same
            order = order[shared]
            ids, tags, starts = _unpacked(rows)
            nodes, ids, tags, starts = nodes[order], ids[order], tags[order], starts[order]
            order = np.lexsort((starts, ids, nodes))
            nodes, ids, tags, starts = nodes[order], ids[order], tags[order], starts[order]
            new = np.ones(len(nodes), bool)
            new[1:] = nodes[1:] != nodes[:-1]
            lead = np.flatnonzero(new)[np.cumsum(new) - 1] if len(nodes) else order
            later = (ids != ids[lead]) | (starts != starts[lead])
            ids, tags, starts = ids[later], tags[later], starts[later]
            order = np.lexsort((starts, tags, ids))
            ids, tags, starts = ids[order], tags[order], starts[order]
            new = np.ones(len(ids), bool)
            new[1:] = (ids[1:] != ids[:-1]) | (tags[1:] != tags[:-1])
            packed = _packed(ids % n, n, True, ids[new], tags[new], np.cumsum(new) - 1, starts, None)
            found.append(pd.DataFrame(packed, columns=rows.columns))
        return pd.concat(found)
    return find


def _cut(size: int):
    """Drop the covered words of one shard's documents and join the others by single spaces."""
    def cut(docs: pa.Table, found: pa.Table) -> pa.Table:
        ids, tags, starts = _unpacked(found.to_pandas()) if len(found) else [np.zeros(0, np.int64)] * 3
        keys = _row_keys(ids, tags)
        order = np.argsort(keys, kind="stable")
        keys, starts = keys[order], starts[order]
        out = []
        docs = docs.combine_chunks()
        for batch in docs.to_batches():
            row_keys = _row_keys(batch.column("doc_id").cast(pa.int64()).fill_null(NO_ID).to_numpy(),
                                 batch.column("tag").to_numpy())
            for low, high, data, offsets in text_blocks(batch.column("text"), BLOCK_BYTES):
                begins, first = word_starts(data, offsets)
                n = len(begins)
                a, b = np.searchsorted(keys, row_keys[low:high]), np.searchsorted(keys, row_keys[low:high], "right")
                at = np.concatenate([starts[i:j] + f for i, j, f in zip(a, b, first[:-1], strict=True)])
                edge = np.bincount(at, minlength=n + 1)[:n + 1] - np.bincount(at + size, minlength=n + 1)[:n + 1]
                kept = np.cumsum(edge)[:n] == 0
                text, cuts = _rejoined(data, offsets, begins, first, kept)
                count = np.concatenate([[0], np.cumsum(kept)])
                out.append(pa.Table.from_arrays(
                    [batch.column("doc_id").slice(low, high - low).cast(pa.int64()), pa.array(np.diff(first)),
                     pa.array(np.diff(first) - np.diff(count[first])),
                     pa.LargeStringArray.from_buffers(high - low, pa.py_buffer(cuts.astype(np.int64)),
                                                      pa.py_buffer(text)).cast(pa.string())],
                    ["doc_id", "n_words", "n_removed", "kept_text"]))
        return pa.concat_tables(out) if out else pa.table(
            {"doc_id": pa.array([], pa.int64()), "n_words": pa.array([], pa.int64()),
             "n_removed": pa.array([], pa.int64()), "kept_text": pa.array([], pa.string())})
    return cut


def _rejoined(data: np.ndarray, offsets: np.ndarray, begins: np.ndarray, first: np.ndarray,
              kept: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of the kept words with one space between them, and where each text starts in them."""
    if not len(begins):
        return np.zeros(0, np.uint8), np.zeros(len(offsets), np.int64)
    space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    stops = np.empty(len(data), bool)
    stops[-1] = True
    stops[:-1] = space[1:]
    stops[offsets[1:][offsets[1:] > 0] - 1] = True
    ends = np.flatnonzero(stops & ~space) + 1
    which = np.flatnonzero(kept)
    owner = np.searchsorted(first, which, "right") - 1
    followed = np.zeros(len(which), bool)
    followed[:-1] = owner[1:] == owner[:-1]
    edge = np.zeros(len(data) + 2, np.int8)
    edge[begins[which]] += 1
    np.subtract.at(edge, ends[which] + followed, 1)
    take = np.cumsum(edge[:len(data)], dtype=np.int8) > 0
    text = np.where(space, np.uint8(0x20), data)[take]
    return text, np.concatenate([[0], np.cumsum(take)])[offsets]


def remove_repeats(docs: DataFrame, size: int = 20) -> DataFrame:
    """Drop every word covered by `size` consecutive words that also start earlier in `docs` (`doc_id`, `text`).

    Earlier means a smaller `doc_id`, or an earlier start in the same document;
    repeats are judged on the input, not on what is left. Returns per row
    `doc_id`, `n_words`, `n_removed` and `kept_text`, the kept words joined by one
    space. Null text has no words. Rows without `doc_id` count as one last
    document, and rows that share an id as one document: words at the same place
    in both are not earlier than each other, so repeated rows keep their text.
    """
    n = shards(docs, 2)
    # the tag tells rows apart that share an id but not a text
    tagged = docs.select("doc_id", "text", F.expr("cast(pmod(xxhash64(text), 32768) as smallint)").alias("tag"))
    found = (tagged.mapInArrow(_suffixes(size, n), PACKED).groupBy("shard")
             .applyInPandas(_later_suffixes(n), PACKED))
    shard = F.pmod(F.coalesce(F.col("doc_id").cast("long"), F.lit(int(NO_ID))), F.lit(n)).cast("int")
    return (tagged.withColumn("shard", shard).groupBy("shard").cogroup(found.groupBy("shard"))
            .applyInArrow(_cut(size), "doc_id long, n_words long, n_removed long, kept_text string"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole `documents` table without 20-word sequences that stand earlier; kept text as a SHA-256."""
    kept = remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
