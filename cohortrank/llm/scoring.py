"""Adding columns computed from whole texts by a model that every task holds."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from cohortrank.llm.words import text_blocks


def with_scores(docs: DataFrame, score: Callable, model: object, new: str, keep: Sequence[str] | None = None) -> DataFrame:
    """`docs` with the columns `new` (a schema string) that `score(model, bytes, offsets)` returns for runs of texts.

    `keep` names the columns of `docs` to return; all by default. A column of `docs`
    with the name of a new one gives way to it.
    """
    added = StructType.fromDDL(new)
    keep = [c for c in (docs.columns if keep is None else keep) if c not in added.names]
    schema = StructType([*docs.select(*keep).schema, *added])

    # the text goes to Python once, and by its place, so that no name of its own can clash
    sent = docs.select(*keep, *([] if "text" in keep else ["text"]))
    at = sent.columns.index("text")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = batch.columns[:len(keep)]
            for low, high, data, offsets in text_blocks(batch.column(at)):
                columns = score(model, data, offsets)
                yield pa.RecordBatch.from_arrays([*(c.slice(low, high - low) for c in kept), *map(pa.array, columns)],
                                                 schema.names)
    return sent.mapInArrow(read, schema)
