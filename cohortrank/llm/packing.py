"""Best-fit packing of tokenised documents into training sequences of a fixed length.

The plan is made over lengths, not documents: a histogram has at most as many
entries as a sequence has places, whatever the corpus. Longest first, all pieces
of one length go where they leave the least room. The plan says which ranks
within a length go to which sequences, and each piece takes its place by joining
on its own rank.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from cohortrank.llm.stored import stored

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ROWS_PER_BATCH = 2000
_encoders: dict[str, tiktoken.Encoding] = {}


def byte_level_encoder(path: str) -> tiktoken.Encoding:
    """The encoder of a byte-level BPE `tokenizer.json` whose ids follow its merges."""
    if path not in _encoders:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        # such files write each byte as a printable character: itself where it is one, else one from 256 on
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte_of = {chr(b): b for b in plain}
        byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in set(plain))}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items()
                 if token not in special}
        _encoders[path] = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
    return _encoders[path]


def _counter(capacity: int) -> Callable[[np.ndarray], np.ndarray]:
    """A function that says for each of the lengths it is given how often it has seen that length before."""
    seen = np.zeros(capacity + 1, np.int64)

    def number(lengths: np.ndarray) -> np.ndarray:
        order = np.argsort(lengths, kind="stable")
        ranked = lengths[order]
        nth = np.empty(len(lengths), np.int64)
        nth[order] = np.arange(len(lengths)) - np.searchsorted(ranked, ranked) + seen[ranked]
        seen[:] += np.bincount(lengths, minlength=capacity + 1)
        return nth
    return number


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int = 2, capacity: int = 1024) -> DataFrame:
    """Token ids of each text and a closing `end_id`, in pieces of at most `capacity` tokens.

    Returns `doc_id`, `piece`, `start` (ids of the document before the piece), `length`,
    `ids` (little-endian unsigned 32-bit) and `nth`, the number of pieces of this length
    that the same task made before. Only longer documents are
    cut, and then only the first piece may be shorter than `capacity`. Null is
    empty text. `tokenizer` is read by every task, so each machine needs it there.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_level_encoder(tokenizer)
        special, number = set(encoder.special_tokens_set), _counter(capacity)
        for whole in batches:
            for low in range(0, len(whole), ROWS_PER_BATCH):
                batch = whole.slice(low, ROWS_PER_BATCH)
                rows = []
                for row, text in enumerate(batch.column("text")):
                    ids = np.append(encoder.encode_to_numpy(text.as_py() or "", allowed_special=special),
                                    end_id).astype("<u4")
                    cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                    if len(ids) <= capacity:
                        cuts = [0, len(ids)]
                    rows += [(row, k, a, b - a, ids[a:b].tobytes())
                             for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))]
                row, *columns = zip(*rows, strict=True)
                kinds = (pa.int32(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").cast(pa.int64()).take(pa.array(row)),
                     *(pa.array(c, t) for c, t in zip(columns, kinds, strict=True)),
                     pa.array(number(np.array(columns[2], np.int64)))],
                    ["doc_id", "piece", "start", "length", "ids", "nth"])
    return docs.select("doc_id", "text").mapInArrow(
        read, "doc_id long, piece int, start long, length long, ids binary, nth long")


def best_fit_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best fit, longest first, for `counts[length]` pieces of each length.

    Returns rows (length, first rank, rank after the last, first sequence, pieces
    of this length in each sequence, offset of the first of them).
    """
    room: dict[int, list[tuple[int, int]]] = {}  # free places: runs of sequences (first, how many)
    plan, sequences = [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            free = min((r for r in room if r >= length), default=None)
            if free is None:
                free, each = capacity, capacity // length
                first, run = sequences, -(-left // each)
                sequences += run
            else:
                each = free // length
                first, run = room[free].pop()
                if not room[free]:
                    del room[free]
            full = min(run, left // each)
            rest = left - full * each if full < run else 0  # the last few share one more sequence
            for a, n, k in ((first, full, each), (first + full, int(rest > 0), rest)):
                if n:
                    plan.append((length, rank, rank + n * k, a, k, capacity - free))
                    room.setdefault(free - k * length, []).append((a, n))
                    rank, left = rank + n * k, left - n * k
            used = full + (rest > 0)
            if used < run:
                room.setdefault(free, []).append((first + used, run - used))
    return plan


def pack(pieces: DataFrame, capacity: int = 1024, nth: str | None = None) -> DataFrame:
    """Add `sequence_id` and `offset` to rows with a `length` from 1 to `capacity`; other columns stay.

    Sequences hold at most `capacity` and are filled from 0 without gaps. `nth` names a
    column, as `token_pieces` makes it in the same task, that numbers the pieces of each
    length; it is left out of the result. Without one they are numbered here.
    """
    spark = pieces.sparkSession
    own = F.struct(*[c for c in pieces.columns if c not in (nth, "sequence_id", "offset")]).alias("own")
    parts = pieces.select(own, F.col("length").cast("long").alias("length"), F.spark_partition_id().alias("part"),
                          *([F.col(nth).alias("nth")] if nth else []))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = _counter(capacity)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(number(batch.column("length").to_numpy()))],
                                             [*batch.schema.names, "nth"])

    # ranks: within the part of the table that a task wrote, after those of earlier parts
    if not nth:
        parts = parts.mapInArrow(read, StructType([*parts.schema, StructField("nth", LongType())]))
    numbered = stored(parts, "pieces")
    sizes = numbered.groupBy("part", "length").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # written, so that Spark knows its size and moves the pieces only where this table is too large to send
    before = stored(sizes.select("part", "length", "n", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")),
                    "ranks")
    counts = {r["length"]: r["n"] for r in before.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = spark.createDataFrame(best_fit_plan(counts, capacity), "length long, low long, high long, "
                                                                  "first long, each long, at long")
    ranked = numbered.join(before.drop("n"), ["part", "length"]).withColumn("rank", F.expr("before + nth"))
    # the plan has a few rows per length, so its size is bounded by the capacity
    placed = ranked.join(F.broadcast(plan), (ranked["length"] == plan["length"]) & (ranked["rank"] >= plan["low"])
                         & (ranked["rank"] < plan["high"])).drop("length")
    return placed.select("own.*", F.expr("first + (rank - low) div each").alias("sequence_id"),
                         (F.col("at") + F.expr("(rank - low) % each") * F.col("own.length")).alias("offset"))


def default_tokenizer() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole `documents` table packed into sequences of 1,024 tokens; token ids as a CRC-32."""
    pieces = token_pieces(spark.read.parquet(f"{data_dir}/documents.parquet"), default_tokenizer())
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "nth"), nth="nth")
