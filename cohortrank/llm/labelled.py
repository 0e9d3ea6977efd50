"""Labelled documents for fitting a classifier, and the split that keeps some of them out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(remainder: int, modulus: int) -> Column:
    """Whether the CRC-32 of `doc_id` as text leaves this remainder; a null id is never held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % modulus == remainder, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int, held: Column) -> DataFrame:
    """`text` and `label` (0 or 1) of at most `max_rows` labelled documents that are not held out.

    The sample takes documents in the order of a hash of their id, so it is the
    same on every run. `max_rows` bounds what a fit gathers.
    """
    chosen = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held)
              .groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label").limit(max_rows)
