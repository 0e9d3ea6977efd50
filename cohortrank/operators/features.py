"""Fitted feature transforms: category codes, mean fills, z-scores, vectors,
and exact seeded sampling.

Fitting produces small tables (one row per category value, per split or per
feature) that are joined back; the rows themselves never leave the
executors.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


UNKNOWN = "Unknown"


def vocabulary_codes(df: DataFrame, col: str, by: Sequence[str] = (), extra: Sequence[str] = ()) -> DataFrame:
    """Distinct non-null values (plus `extra`) of `col` per group, coded 0..k-1 in
    code-point order, and `_k` = k, the code a null takes.

    The window runs over distinct category values, not rows."""
    values = df.select(*by, F.col(col).alias("value")).where(F.col("value").isNotNull())
    if extra:
        keys = df.select(*by).distinct() if by else None
        for e in extra:
            add = (keys.withColumn("value", F.lit(e)) if keys is not None
                   else df.sparkSession.range(1).select(F.lit(e).alias("value")))
            values = values.unionByName(add)
    values = values.distinct()
    w = Window.partitionBy(*by).orderBy("value") if by else Window.orderBy("value")
    coded = values.withColumn("code", (F.row_number().over(w) - 1).cast("int"))
    k = Window.partitionBy(*by) if by else Window.partitionBy()
    return coded.withColumn("_k", F.count(F.lit(1)).over(k).cast("int"))


def label_encode(df: DataFrame, codes: Mapping[str, str], by: Sequence[str] = ()) -> DataFrame:
    """Code text columns 0..k-1 in sorted order of their distinct values, null as k, fitted per `by` group.

    `codes` maps each column to that of its code. One pass over the rows finds the values
    of all columns. The table of codes has one row per value; every join reads the same one.
    """
    found = F.explode(F.array(*[F.struct(F.lit(i).alias("_of"), F.col(c).alias("_value")) for i, c in enumerate(codes)]))
    values = df.select(*by, found.alias("_found")).select(*by, "_found.*").distinct()
    code = F.row_number().over(Window.partitionBy(*by, "_of").orderBy(F.col("_value").asc_nulls_last())) - 1
    table = values.withColumn("_code", code.cast("int")).groupBy(*by, "_value").agg(
        F.array(*[F.max(F.when(F.col("_of") == i, F.col("_code"))) for i in range(len(codes))]).alias("_codes"))
    for i, (col, out) in enumerate(codes.items()):
        t = table.select(*[F.col(b).alias(f"_by_{b}") for b in by], "_value", "_codes")
        same = F.col(col).eqNullSafe(F.col("_value"))
        for b in by:
            same &= F.col(b) == F.col(f"_by_{b}")
        df = df.join(t, same, "left").withColumn(out, F.col("_codes")[i]).drop("_value", "_codes", *[f"_by_{b}" for b in by])
    return df


def label_encode_sides(df: DataFrame, codes: Mapping[str, str], group: str, held_out: Sequence) -> DataFrame:
    """As `label_encode`, once for each value of `held_out`: a code column is an array with one code for each.

    Codes are fitted on the row's side: the rows whose `group` is the value, or all others. The table of codes
    has one row per group and value, and the rows themselves are joined once, however many values are held out.
    """
    found = F.explode(F.array(*[F.struct(F.lit(i).alias("_of"), F.col(c).alias("_value")) for i, c in enumerate(codes)]))
    values = df.select(F.col(group).alias("_group"), found.alias("_found")).select("_group", "_found.*").distinct()
    sides = values.select("*", F.posexplode(F.array(*[F.lit(v) for v in held_out])).alias("_at", "_held"))
    sides = sides.withColumn("_side", F.coalesce(F.col("_group") == F.col("_held"), F.lit(False)))
    order = Window.partitionBy("_at", "_side", "_of").orderBy(F.col("_value").asc_nulls_last())
    table = sides.withColumn("_code", F.dense_rank().over(order) - 1).groupBy("_group", "_value").agg(*[
        F.array_sort(F.collect_list(F.when(F.col("_of") == i, F.struct("_at", "_code")))).getField("_code").alias(out)
        for i, out in enumerate(codes.values())])
    for col, out in codes.items():
        t = table.select("_group", "_value", out)
        df = df.join(t, F.col(group).eqNullSafe(F.col("_group")) & F.col(col).eqNullSafe(F.col("_value")), "left").drop(
            "_group", "_value")
    return df


def label_encode_unknown(train: DataFrame, test: DataFrame, col: str, out: str) -> tuple[DataFrame, DataFrame]:
    """Training vocabulary plus `Unknown`; test values outside it, and nulls, take Unknown's code."""
    codes = vocabulary_codes(train, col, extra=[UNKNOWN]).select("value", "code")
    unknown = codes.where(F.col("value") == UNKNOWN).first()["code"]
    c = codes.select(F.col("value").alias(col), F.col("code").alias(out))
    tr = train.join(c, [col], "left").withColumn(out, F.coalesce(F.col(out), F.lit(unknown)))
    te = test.join(c, [col], "left").withColumn(out, F.coalesce(F.col(out), F.lit(unknown)))
    return tr, te


def impute_mean(df: DataFrame, cols: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Fill nulls with the mean of the row's own group (`by`); all-null columns stay null."""
    means = df.groupBy(*by).agg(*[F.avg(c).alias(f"_m_{c}") for c in cols])
    # One row per group (a split or a year): a size fixed by the grouping, not the data.
    j = df.join(F.broadcast(means), list(by), "left") if by else df.crossJoin(F.broadcast(means))
    for c in cols:
        j = j.withColumn(c, F.coalesce(F.col(c).cast("double"), F.col(f"_m_{c}")))
    return j.drop(*[f"_m_{c}" for c in cols])


def scaled_mean_fills(train: DataFrame, cols: Sequence[str], factor: float = 0.1) -> DataFrame:
    """One row: for each column the training fill f*m and the test fill f*m*(s + f*u)/n."""
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"m_{c}"), F.count(c).alias(f"s_{c}")]
    aggs.append(F.count(F.lit(1)).alias("_n"))
    a = train.agg(*aggs)
    sel = []
    for c in cols:
        m, s, n = F.col(f"m_{c}"), F.col(f"s_{c}"), F.col("_n")
        sel.append((m * factor).alias(f"tr_{c}"))
        sel.append((m * factor * (s + (n - s) * factor) / n).alias(f"te_{c}"))
    return a.select(*sel)


def apply_fills(df: DataFrame, fills: DataFrame, cols: Sequence[str], prefix: str) -> DataFrame:
    """Fill nulls from a one-row fills table (broadcast: it has exactly one row)."""
    j = df.crossJoin(F.broadcast(fills.select(*[f"{prefix}{c}" for c in cols])))
    for c in cols:
        j = j.withColumn(c, F.coalesce(F.col(c).cast("double"), F.col(f"{prefix}{c}")))
    return j.drop(*[f"{prefix}{c}" for c in cols])


def standardize(df: DataFrame, cols: Sequence[str], fit_on: Column) -> DataFrame:
    """z-score with mean and population deviation of the rows where `fit_on` holds; sd 0 becomes 1."""
    stats = df.where(fit_on).agg(*[F.avg(c).alias(f"_mu_{c}") for c in cols],
                                 *[F.stddev_pop(c).alias(f"_sd_{c}") for c in cols])
    j = df.crossJoin(F.broadcast(stats))
    for c in cols:
        sd = F.when(F.col(f"_sd_{c}") == 0, F.lit(1.0)).otherwise(F.col(f"_sd_{c}"))
        j = j.withColumn(c, (F.col(c).cast("double") - F.col(f"_mu_{c}")) / sd)
    return j.drop(*[f"_mu_{c}" for c in cols], *[f"_sd_{c}" for c in cols])


def assemble(cols: Sequence[str], bias: bool = False) -> Column:
    """An array<double> of the columns in order, led by 1.0 with `bias`; nulls stay null elements."""
    parts = ([F.lit(1.0)] if bias else []) + [F.col(c).cast("double") for c in cols]
    return F.array(*parts)


def exact_sample_flag(df: DataFrame, keys: Sequence[str], size_of_n, seed: int, out: str,
                      salt: float = 0.0) -> DataFrame:
    """Mark exactly size_of_n(n) rows, chosen by a seeded hash of the keys.

    Rows are ordered by (hash, keys). Counting rows per 16-bit hash prefix
    (a table of at most 65,536 rows) locates the prefix where the cut falls;
    only that prefix's rows are ranked by a window. The choice depends on
    the seed, the salt and the keys alone, never on partitioning. Draws with
    different salts are independent.
    """
    h = F.xxhash64(F.lit(seed), F.lit(salt), *[F.col(k) for k in keys])
    prefix = F.shiftrightunsigned(h, 48)
    d = df.withColumn("_h", h).withColumn("_p", prefix)
    counts = d.groupBy("_p").agg(F.count(F.lit(1)).alias("_c")).collect()
    n = sum(r["_c"] for r in counts)
    m = int(size_of_n(n))
    acc = 0
    cut_prefix, need = None, 0
    for r in sorted(counts, key=lambda r: r["_p"]):
        if acc + r["_c"] >= m:
            cut_prefix, need = r["_p"], m - acc
            break
        acc += r["_c"]
    if m == 0:
        return d.withColumn(out, F.lit(False)).drop("_h", "_p")
    if cut_prefix is None:
        return d.withColumn(out, F.lit(True)).drop("_h", "_p")
    w = Window.partitionBy("_p").orderBy("_h", *keys)
    inside = (d.where(F.col("_p") == cut_prefix).withColumn("_r", F.row_number().over(w))
              .where(F.col("_r") <= need).select(*keys, F.lit(True).alias("_in")))
    j = d.join(inside, list(keys), "left")
    flag = (F.col("_p") < cut_prefix) | F.coalesce(F.col("_in"), F.lit(False))
    return j.withColumn(out, flag).drop("_h", "_p", "_in")
