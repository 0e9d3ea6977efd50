"""Turning scores into ranks within cohorts.

Two strategies, chosen by whether the rank is capped:

* `capped_rank` only needs the first `slots` places of each board. A
  `row_number() <= k` filter plans as a partial top-k before the shuffle and a
  final one after it, so even a board holding a large share of all rows ships
  at most k rows per map task. Every other row gets `slots + 1`.
* `rank_within` gives every row its exact position 1..n. Rows are range
  partitioned on (group, order), so a hot group is split over many tasks; each
  task numbers its slice and adds the sizes of the earlier slices of the same
  group. The sliced rows are checkpointed first: range boundaries come from a
  sample, so slices computed twice need not agree.
* `rank_in_sides` does so for many ways to split the rows in two, from one sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortrank import spec
from cohortrank.plans.workspace import cut_lineage


def order_by(score: str, descending: bool = False, tie: Sequence[str] = ("row_no",)) -> list[Column]:
    """Score in the given direction with nulls last, then the tie-breaking columns ascending."""
    s = F.col(score).desc_nulls_last() if descending else F.col(score).asc_nulls_last()
    return [s] + [F.col(t).asc_nulls_last() for t in tie]


def top_k_positions(df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int,
                    out: str = "position") -> DataFrame:
    """The first k rows of each group with their position 1..k."""
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(out, F.row_number().over(w)).where(F.col(out) <= k)


def capped_rank(df: DataFrame, by: Sequence[str], order: Sequence[Column], keys: Sequence[str],
                slots: int = spec.SLOTS, inclusive: bool = False, out: str = "predicted") -> DataFrame:
    """Rank within each group, capped: ranks past `slots` (or from `slots` on, when
    `inclusive`) become slots + 1. Only the top places are ranked exactly."""
    keep = slots - 1 if inclusive else slots
    key_cols = list(by) + [k for k in keys if k not in by]
    top = top_k_positions(df.select(*key_cols, *[c for c in df.columns if c not in key_cols]),
                          by, order, keep, "_pos").select(*key_cols, "_pos")
    joined = df.join(top, key_cols, "left")
    return joined.withColumn(out, F.coalesce(F.col("_pos"), F.lit(slots + 1))).drop("_pos")


def rank_within(df: DataFrame, by: Sequence[str], order: Sequence[Column], out: str = "rank",
                num_slices: int | None = None, kind: str = "int") -> DataFrame:
    """Exact rank 1..n within each group by `order`, which must be a total order; groups past 2**31 rows need `kind` long.

    Skew-safe: range partitioning on (group, order) splits a big group into
    contiguous slices; ranks are local row numbers plus the row counts of the
    group's earlier slices. No group is ever sorted in one task.
    """
    spark = df.sparkSession
    n = num_slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_exprs = [F.col(b).asc_nulls_first() for b in by] + list(order)
    sliced = cut_lineage(df.repartitionByRange(n, *sort_exprs).withColumn("_slice", F.spark_partition_id()))
    local = sliced.withColumn(
        "_local", F.row_number().over(Window.partitionBy(*by, "_slice").orderBy(*order)))
    sizes = sliced.groupBy(*by, "_slice").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*by).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    ranked = local.join(offsets, [*by, "_slice"], "inner")
    return ranked.withColumn(out, (F.col("_local") + F.col("_offset")).cast(kind)).drop(
        "_slice", "_local", "_offset")


def rank_in_sides(df: DataFrame, group: str, held_out: Sequence, order: Sequence[Column], out: str = "ranks",
                  spread: Column | None = None) -> DataFrame:
    """For each value of `held_out` the exact rank 1..n by `order` on the row's side, as an array.

    A side is the rows whose `group` is the value, or all others. The rows are sorted and stored once.
    If `order` begins with a 64-bit hash, ascending, give it as `spread`: it deals the rows evenly, so
    they are computed once and not a second time for a sample that finds the slices.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if spread is None:
        sliced = df.repartitionByRange(n, *order).withColumn("_slice", F.spark_partition_id())
    else:
        place = F.least(F.floor((spread / 2.0 ** 64 + 0.5) * n), F.lit(n - 1)).cast("int")
        sliced = df.withColumn("_slice", place).repartitionById(n, F.col("_slice"))
    sliced = cut_lineage(sliced)
    ones = [F.lit(1), *[F.coalesce(F.col(group) == v, F.lit(False)).cast("int") for v in held_out]]
    so_far = Window.partitionBy("_slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)  # one row per slice
    sizes = sliced.groupBy("_slice").agg(*[F.sum(x).alias(f"_n{i}") for i, x in enumerate(ones)])
    offsets = sizes.select("_slice", F.array(*[F.coalesce(F.sum(f"_n{i}").over(before), F.lit(0)) for i in range(len(ones))]).alias("_before"))
    ranked = sliced.withColumn("_seen", F.array(*[F.sum(x).over(so_far) for x in ones])).join(F.broadcast(offsets), "_slice")
    place = [F.col("_seen")[i] + F.col("_before")[i] for i in range(len(ones))]
    return ranked.withColumn(out, F.array(*[F.when(x == 1, p).otherwise(place[0] - p) for x, p in zip(ones[1:], place[1:], strict=True)])
                             ).drop("_slice", "_seen", "_before")
