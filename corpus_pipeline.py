"""Turns a table of documents into packed training sequences.

Each stage takes the documents that the one before it kept and returns those it
keeps, in the same columns; the last returns packed pieces. Every stage is written
as Parquet and read back before the next, so a stage never reruns an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortrank.llm import decontamination, jaccard, packing, pii, toxicity
from cohortrank.llm.stored import stored


def _narrowed(docs: DataFrame) -> DataFrame:
    """`doc_id`, `text` and all other columns as one, so that no operator's column meets one of the same name."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", *([F.struct(*others).alias("others")] if others else []))


def _restored(found: DataFrame, columns: list[str]) -> DataFrame:
    """The `columns` that a table had before `_narrowed`, in their order."""
    return found.select(*[F.col(c) if c in ("doc_id", "text") else F.col("others").getField(c).alias(c) for c in columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with a toxicity below one half; one without text is judged as an empty text."""
    model = toxicity.train(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return _restored(toxicity.toxicity(_narrowed(docs), model).where("toxicity < 0.5"), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each group of near duplicates, that with the smallest id; null ids come last.

    Rows that share an id but not a text are judged each on its own.
    """
    row = "_".join([*docs.columns, "row"])  # longer than any other column's name
    keyed = docs.withColumn(row, F.xxhash64("doc_id", "text"))
    groups = jaccard.near_duplicates(keyed.select(F.col(row).alias("doc_id"), "text"))
    groups = groups.select(F.col("doc_id").alias(row), "component_id").distinct()
    first = (groups.join(keyed.select(row, "doc_id").distinct(), row).groupBy("component_id")
             .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", F.col(row).alias("row"))).alias("first"))
             .select(F.col("first.row").alias(row)))
    return keyed.join(first, row, "left_semi").dropDuplicates([row]).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no ten consecutive words of a benchmark item; those without words stay."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return _restored(decontamination.find_benchmark(_narrowed(docs), benchmark).where("n_hit = 0"), docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and `n_chars` counted anew."""
    redacted = pii.redact_pii(docs)
    if "n_chars" in docs.columns:
        redacted = redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return redacted


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents in pieces, each with its sequence of 1,024 tokens and its offset there.

    A document without text is a piece that holds only the end-of-text id.
    """
    return packing.pack(packing.token_pieces(docs, packing.default_tokenizer()), nth="nth")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to `documents` and return the packed pieces."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
