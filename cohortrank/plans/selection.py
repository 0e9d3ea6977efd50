"""Which features the linear preset should use, and whether a prospect is drafted at all."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortrank import spec
from cohortrank.functions import scalar as S
from cohortrank.models import linear as L
from cohortrank.operators import features as X
from cohortrank.plans.workspace import cut_lineage
from cohortrank.sources import tables as T

CANDIDATES = ["inches", "wt", "age", "gp", *spec.STAT_COLUMNS]
SAME = 1e-11  # errors closer than this share count as equal


def year_moments(rows: DataFrame, features: Sequence[str], label: str) -> dict[int, np.ndarray]:
    """For each draft year, the sums of products of [1, features with nulls as 0, null flags, label].

    Each task sums its own rows; one matrix a year reaches the driver, whatever the number of rows.
    """
    width = 2 * len(features) + 2

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            years = batch.column(0).to_numpy(zero_copy_only=False)
            *x, y = (c.to_numpy(zero_copy_only=False) for c in batch.columns[1:])
            x = np.stack(x, 1)
            missing = np.isnan(x)
            z = np.column_stack([np.ones(len(y)), np.where(missing, 0, x), missing, y])
            for year in np.unique(years).tolist():
                own = z[years == year]
                total[year] = total.get(year, 0) + own.T @ own
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()),
                                          pa.array([m.ravel() for m in total.values()], pa.list_(pa.float64()))],
                                         ["draft_year", "sums"])

    columns = [F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate([*features, label])]
    parts = (rows.where(F.col("draft_year").isNotNull() & F.col(label).isNotNull())
             .select(F.col("draft_year").cast("int"), *columns).mapInArrow(sums, "draft_year int, sums array<double>"))
    found: dict[int, np.ndarray] = {}
    for r in parts.select("draft_year", F.posexplode("sums")).groupBy("draft_year", "pos").agg(F.sum("col").alias("s")).collect():
        found.setdefault(r["draft_year"], np.zeros(width * width))[r["pos"]] = r["s"]
    return {year: m.reshape(width, width) for year, m in found.items()}


def held_out_error(moments: dict[int, np.ndarray], chosen: Sequence[int], n_features: int) -> float:
    """Mean squared error over all rows, each predicted by the fit on the other years' rows.

    The error of a row is linear in the row's values, so the moments of a year give its squared sum.
    """
    at = [0, *(1 + i for i in chosen), *(1 + n_features + i for i in chosen), 2 * n_features + 1]
    own = {year: m[np.ix_(at, at)] for year, m in moments.items()}
    total, squared = sum(own.values()), 0.0
    for held in own.values():
        fit = L.solve_from_moments(total - held, [str(i) for i in chosen])
        slopes = fit.coefficients[1:]
        error = np.concatenate([-fit.coefficients, -slopes * np.nan_to_num(fit.test_fill), [1.0]])
        squared += error @ held @ error
    return float(squared / total[0, 0])


def forward_selection(rows: DataFrame, features: Sequence[str], label: str) -> list[tuple[int, str, float, bool]]:
    """Add the feature that lowers the held-out error most, step by step: (step, feature, mse, chosen).

    `chosen` holds up to the step with the lowest error. Ties go to the first name and
    the first step. Rows without a year or label take no part; without two years there is no step.
    """
    moments = year_moments(rows, features, label)
    if len(moments) < 2:
        return []
    left, taken, steps = sorted(range(len(features)), key=features.__getitem__), [], []
    while left:
        errors = [held_out_error(moments, [*taken, i], len(features)) for i in left]
        best = next(k for k, e in enumerate(errors) if e <= min(errors) * (1 + SAME))
        taken.append(left.pop(best))
        steps.append((features[taken[-1]], errors[best]))
    lowest = min(e for _, e in steps) * (1 + SAME)
    last = next(k for k, (_, e) in enumerate(steps) if e <= lowest)
    return [(k + 1, name, e, k <= last) for k, (name, e) in enumerate(steps)]


def choose_linear_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order in which features help the linear preset on held-out years, and where to stop.

    Drafted rows only; gaps take the linear preset's fills.
    """
    rows = (T.typed_prospects(spark, data_dir).where(F.col("pick").between(1, spec.SLOTS))
            .withColumn("inches", S.height_inches("ht")))
    return spark.createDataFrame(forward_selection(rows, CANDIDATES, "pick"),
                                 "step int, feature string, mse double, chosen boolean")


def drafted_chances(typed: DataFrame, year: int, features: Sequence[str] = tuple(spec.LINEAR_FEATURES)) -> DataFrame:
    """The rows of `year` with `drafted` and the `chance` of it, by logistic regression on all other rows.

    Gaps take the mean of the row's own side, or 0 where that side has no value.
    """
    T.require_year(typed, year)
    held = F.coalesce(F.col("draft_year") == year, F.lit(False))
    drafted = F.coalesce(F.col("pick") > 0, F.lit(False))
    # stored, so that the text is parsed once for the means, the fit and the chances
    rows = cut_lineage(typed.select("board_id", "row_no", "player", held.alias("held"), drafted.alias("drafted"),
                                    drafted.cast("double").alias("label"), *features))
    filled = X.impute_mean(rows, features, ["held"]).fillna(0.0, list(features))
    vectors = VectorAssembler(inputCols=list(features), outputCol="features").transform(filled)
    # no penalty; so small a tolerance runs the fit to the maximum of the likelihood
    model = LogisticRegression(maxIter=500, tol=1e-14).fit(vectors.where(~F.col("held")))
    return model.transform(vectors.where("held")).select(
        "board_id", "row_no", "player", "drafted", vector_to_array("probability")[1].alias("chance"))


def draft_chances(spark: SparkSession, data_dir: str, year: int = spec.DEFAULT_HOLDOUT) -> DataFrame:
    """Each held-out prospect's chance of being drafted, which the linear preset cannot tell."""
    return drafted_chances(T.typed_prospects(spark, data_dir), year)
