"""Column-level operators: projection, dropping, all-null detection, stacking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_columns(df: DataFrame, names: Sequence[str], strict: bool = False) -> DataFrame:
    """Drop named columns; with `strict`, an absent name (exact match) is an error."""
    missing = [n for n in names if n not in df.columns]
    if strict and missing:
        raise ValueError(f"cannot drop absent columns: {', '.join(missing)}")
    return df.drop(*[n for n in names if n in df.columns])


def non_null_counts(df: DataFrame) -> DataFrame:
    """One row per column in schema order: its non-null count and whether it is kept.

    One aggregate pass computes every count; the unpivot runs on the single
    result row."""
    counts = df.agg(*[F.count(F.col(f"`{c}`")).alias(f"c{i}") for i, c in enumerate(df.columns)])
    stack = F.explode(F.array(*[
        F.struct(F.lit(i).alias("pos"), F.lit(c).alias("column_name"), F.col(f"c{i}").alias("non_null"))
        for i, c in enumerate(df.columns)]))
    out = counts.select(stack.alias("s")).select("s.*")
    return out.withColumn("kept", F.col("non_null") > 0)


def drop_all_null_columns(df: DataFrame) -> DataFrame:
    """Remove the columns that hold no value (one aggregate decides which)."""
    empty = [r["column_name"] for r in non_null_counts(df).where(~F.col("kept")).collect()]
    return df.drop(*empty)


def null_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Columns with at least one null and their null counts."""
    cols = list(cols or df.columns)
    agg = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(f"c{i}") for i, c in enumerate(cols)])
    stack = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("n_null"))
        for i, c in enumerate(cols)]))
    return agg.select(stack.alias("s")).select("s.*").where(F.col("n_null") > 0)


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Stack tables by column name, keeping repeats and null-filling absent columns."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out


def column_means(df: DataFrame, cols: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Mean and non-null count of each column per group, long format (by..., feature, mean, n)."""
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"m_{c}"), F.count(c).alias(f"n_{c}")]
    wide = df.groupBy(*by).agg(*aggs)
    stack = F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(f"m_{c}").alias("mean"), F.col(f"n_{c}").alias("n"))
        for c in cols]))
    return wide.select(*by, stack.alias("s")).select(*by, "s.*")


def category_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column_name, value, n) for each distinct value of each category, null included."""
    parts = [df.groupBy(F.col(c).alias("value")).agg(F.count(F.lit(1)).alias("n"))
             .select(F.lit(c).alias("column_name"), "value", "n") for c in cols]
    return union_by_name(parts)
