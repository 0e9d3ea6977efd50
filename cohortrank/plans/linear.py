"""The linear preset: fit, score, rank and evaluate, per held-out draft year.

Training uses drafted rows of the other years, gaps filled with a tenth of the
training mean (the test fill is a tenth of the filled training column's
mean); the board is ranked by score ascending, ranks past 60 capped at 61, and
undrafted rows count as pick 61.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortrank import spec
from cohortrank.functions import scalar as S
from cohortrank.models import linear as L
from cohortrank.operators import ranking as R
from cohortrank.sources import tables as T

BOARD = ["board_id", "draft_year"]


def linear_training_rows(typed: DataFrame) -> DataFrame:
    """Drafted rows only (undrafted rows are recoded to 999 and removed)."""
    return typed.where(F.col("pick").isNotNull() & (F.col("pick") != 0))


def linear_fits(typed: DataFrame, features: Sequence[str] = tuple(spec.LINEAR_FEATURES),
                factor: float = 0.1, folds: Sequence[int] | None = None) -> dict:
    """Leave-one-year-out fits from one aggregate pass.

    Moments are summed per (draft_year, drafted); drafted rows train, and the
    years seen in any group are the folds. A requested fold with no rows at
    all is an error naming the year."""
    kept = F.col("pick").isNotNull() & (F.col("pick") != 0)
    grouped = typed.withColumn("_year_kept", F.struct(F.col("draft_year"), kept.alias("kept")))
    moments = L.fold_moments(grouped, "_year_kept", features, "pick")
    years = {k["draft_year"] for k in moments if k["draft_year"] is not None}
    train = {k["draft_year"]: m for k, m in moments.items() if k["kept"]}
    if folds is None:
        folds = sorted(years)
    for y in folds:
        if y not in years:
            raise ValueError(f"no rows for draft year {y}")
    return L.fit_per_fold(train, features, factor, folds)


def score_rows(typed: DataFrame, fits: dict, features: Sequence[str] = tuple(spec.LINEAR_FEATURES)) -> DataFrame:
    coef = L.coefficient_table(typed.sparkSession, fits, features)
    return L.score_with(typed, coef, features)


def ranked_results(scored: DataFrame, slots: int = spec.SLOTS, inclusive: bool = False) -> DataFrame:
    """Rank each board of each year by score ascending (ties by row_no), cap, and score the error."""
    ranked = R.capped_rank(scored, BOARD, R.order_by("score"), ["row_no"], slots, inclusive)
    actual = S.actual_pick("pick", slots + 1)
    return ranked.select("board_id", "row_no", "draft_year", "player",
                         actual.alias("actual"), F.col("predicted").cast("int").alias("predicted"),
                         S.abs_error("predicted", actual).cast("int").alias("error"))


def rank_linear_frame(typed: DataFrame, year: int, features=tuple(spec.LINEAR_FEATURES),
                      factor: float = 0.1) -> DataFrame:
    fits = linear_fits(typed, features, factor, folds=[year])
    test = typed.where(F.col("draft_year") == year)
    return ranked_results(score_rows(test, fits, features))


def cross_validated_rows(typed: DataFrame, features=tuple(spec.LINEAR_FEATURES), factor: float = 0.1) -> DataFrame:
    """rank_linear rows of every fold at once: each row is scored by the fit that left its year out."""
    fits = linear_fits(typed, features, factor)
    test = typed.where(F.col("draft_year").isNotNull())
    return ranked_results(score_rows(test, fits, features))


# --- jobs ---------------------------------------------------------------

def fit_linear(spark: SparkSession, data_dir: str, year: int = spec.DEFAULT_HOLDOUT) -> DataFrame:
    typed = T.typed_prospects(spark, data_dir)
    fit = linear_fits(typed, folds=[year])[year]
    rows = [(t, float(c)) for t, c in zip(fit.terms, fit.coefficients)]
    return spark.createDataFrame(rows, "term string, coefficient double")


def score_linear(spark: SparkSession, data_dir: str, year: int = spec.DEFAULT_HOLDOUT) -> DataFrame:
    typed = T.typed_prospects(spark, data_dir)
    fits = linear_fits(typed, folds=[year])
    return score_rows(typed.where(F.col("draft_year") == year), fits).select("board_id", "row_no", "score")


def standardized_coefficients(spark: SparkSession, data_dir: str, year: int = spec.DEFAULT_HOLDOUT) -> DataFrame:
    """Coefficients of the fit on z-scored features and label, ranked by absolute size.

    z-scoring is an affine map of each column, so the standardized fit follows
    from the same moment matrix: beta_z = beta * sd(x) / sd(y)."""
    typed = T.typed_prospects(spark, data_dir)
    features = list(spec.LINEAR_FEATURES)
    moments = L.fold_moments(linear_training_rows(typed), "draft_year", features, "pick")
    if year not in moments:
        raise ValueError(f"no rows for draft year {year}")
    total = sum(m for k, m in moments.items() if k != year)
    fit = L.solve_from_moments(total, features)
    d = len(features)
    n = total[0, 0]
    # Moments of the filled features: [1, x, y] = A z.
    a = np.zeros((d + 2, 2 * d + 2))
    a[0, 0] = 1.0
    for j in range(d):
        a[1 + j, 1 + j] = 1.0
        a[1 + j, 1 + d + j] = fit.train_fill[j]
    a[d + 1, 2 * d + 1] = 1.0
    g = a @ total @ a.T
    mean = g[0, 1:] / n
    var = np.diag(g)[1:] / n - mean ** 2
    sd = np.sqrt(np.maximum(var, 0.0))
    sd = np.where(sd == 0, 1.0, sd)
    # Refit on standardized columns: the standardized design is an invertible
    # affine map of the original one when no column is constant.
    cov = g[1:, 1:] / n - np.outer(mean, mean)
    corr = cov / np.outer(sd, sd)
    sxx = corr[:d, :d]
    sxy = corr[:d, d]
    beta = np.linalg.pinv(sxx, rcond=L.PINV_RCOND, hermitian=True) @ sxy
    rows = [(f, float(b)) for f, b in zip(features, beta)]
    df = spark.createDataFrame(rows, "feature string, coefficient double")
    w = Window.orderBy(F.abs("coefficient").desc(), F.col("feature"))
    # Bounded: one row per feature of the preset.
    return df.withColumn("importance", F.row_number().over(w).cast("int"))


def rank_linear(spark: SparkSession, data_dir: str, year: int = spec.DEFAULT_HOLDOUT) -> DataFrame:
    return rank_linear_frame(T.typed_prospects(spark, data_dir), year)


def cross_validate_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = cross_validated_rows(T.typed_prospects(spark, data_dir))
    return rows.groupBy("draft_year").agg(F.count(F.lit(1)).alias("n_rows"),
                                          F.avg("error").alias("avg_error"))


def rank_by_score(spark: SparkSession, data_dir: str, year: int = spec.DEFAULT_HOLDOUT,
                  descending: bool = False) -> DataFrame:
    scored = score_linear(spark, data_dir, year)
    return R.rank_within(scored, ["board_id"], R.order_by("score", descending)).select(
        "board_id", "row_no", "score", "rank")


def cap_rank(spark: SparkSession, data_dir: str, year: int = spec.DEFAULT_HOLDOUT) -> DataFrame:
    r = rank_by_score(spark, data_dir, year)
    return r.select("board_id", "row_no", "rank", S.cap_rank("rank").alias("capped"))


def cap_rank_inclusive(spark: SparkSession, data_dir: str, year: int = spec.DEFAULT_HOLDOUT) -> DataFrame:
    r = rank_by_score(spark, data_dir, year)
    return r.select("board_id", "row_no", "rank", S.cap_rank_inclusive("rank").alias("capped"))


def unique_ranks_frame(pred: DataFrame) -> DataFrame:
    """Real-valued predictions to a permutation 1..n per board, uncapped, with the error."""
    ranked = R.rank_within(pred, ["board_id"], R.order_by("predicted"))
    return ranked.select("board_id", "row_no", "rank", "actual",
                         S.abs_error("rank", "actual").cast("int").alias("error"))


def unique_ranks(spark: SparkSession, data_dir: str, year: int = spec.DEFAULT_HOLDOUT) -> DataFrame:
    """Linear scores as real-valued predictions, replaced by their permutation ranks."""
    typed = T.typed_prospects(spark, data_dir)
    fits = linear_fits(typed, folds=[year])
    scored = score_rows(typed.where(F.col("draft_year") == year), fits)
    pred = scored.select("board_id", "row_no", F.col("score").alias("predicted"),
                         S.actual_pick("pick").alias("actual"))
    return unique_ranks_frame(pred)


def sort_board(spark: SparkSession, data_dir: str, year: int = spec.DEFAULT_HOLDOUT) -> DataFrame:
    rows = rank_linear(spark, data_dir, year)
    ranked = R.rank_within(rows, ["board_id"], R.order_by("predicted"), out="position")
    return ranked.select("board_id", "position", "row_no", "player", "predicted")


def top_k_board(spark: SparkSession, data_dir: str, year: int = spec.DEFAULT_HOLDOUT, k: int = 20) -> DataFrame:
    """The first k rows of each sorted board (a partial top-k before the shuffle)."""
    rows = rank_linear(spark, data_dir, year)
    top = R.top_k_positions(rows, ["board_id"], R.order_by("predicted"), k)
    return top.select("board_id", "position", "row_no", "player", "predicted")


def abs_pick_error(spark: SparkSession, data_dir: str, year: int = spec.DEFAULT_HOLDOUT) -> DataFrame:
    rows = rank_linear(spark, data_dir, year)
    return rows.select("board_id", "row_no", S.abs_error("predicted", "actual").cast("int").alias("error"))


def attach_actuals(spark: SparkSession, data_dir: str, year: int = spec.DEFAULT_HOLDOUT) -> DataFrame:
    ranks = rank_by_score(spark, data_dir, year)
    typed = T.typed_prospects(spark, data_dir).where(F.col("draft_year") == year)
    right = typed.select("board_id", "row_no", "player", S.actual_pick("pick").alias("actual"))
    return ranks.join(right, ["board_id", "row_no"], "left").select(
        "board_id", "row_no", "player", "rank", "actual")


def drop_agreed_unranked(spark: SparkSession, data_dir: str, year: int = spec.DEFAULT_HOLDOUT) -> DataFrame:
    rows = rank_linear(spark, data_dir, year)
    m = spec.UNRANKED_EVAL
    agreed = (F.col("predicted") == m) & (F.col("actual") == m)
    return rows.where(~F.coalesce(agreed, F.lit(False))).select("board_id", "row_no", "predicted", "actual")


def result_table(spark: SparkSession, data_dir: str, year: int = spec.DEFAULT_HOLDOUT) -> DataFrame:
    att = attach_actuals(spark, data_dir, year)
    pred = S.cap_rank("rank")
    return att.select("board_id", "row_no", F.lit(year).cast("int").alias("draft_year"), "player",
                      "actual", pred.cast("int").alias("predicted"),
                      S.abs_error(pred, "actual").cast("int").alias("error"))


def mean_abs_error(spark: SparkSession, data_dir: str, year: int = spec.DEFAULT_HOLDOUT) -> DataFrame:
    """Per board of the year, plus one whole-year row with board_id null (a rollup)."""
    rows = rank_linear(spark, data_dir, year).where(F.col("error").isNotNull())
    g = rows.rollup("draft_year", "board_id").agg(F.count(F.lit(1)).alias("n"),
                                                  F.avg("error").alias("mean_error"))
    return g.where(F.col("draft_year").isNotNull()).select("draft_year", "board_id", "n", "mean_error")


def mean_squared_pick_error(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = cross_validated_rows(T.typed_prospects(spark, data_dir))
    d = (F.col("predicted") - F.col("actual")).cast("double")
    return rows.groupBy("draft_year").agg(F.avg(d * d).alias("mse"))


def fold_summary_frame(folds: DataFrame, col: str = "avg_error") -> DataFrame:
    return folds.agg(F.count(F.lit(1)).alias("n_folds"), F.avg(col).alias("mean_error"),
                     F.stddev_pop(col).alias("std_error"), F.var_pop(col).alias("var_error"))


def fold_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return fold_summary_frame(cross_validate_linear(spark, data_dir))


def calibration_frame(rows: DataFrame) -> DataFrame:
    """Least-squares line predicted = intercept + slope * actual per year."""
    y, x = F.col("predicted").cast("double"), F.col("actual").cast("double")
    return rows.groupBy("draft_year").agg(F.regr_slope(y, x).alias("slope"),
                                          F.regr_intercept(y, x).alias("intercept"))


def calibration_line(spark: SparkSession, data_dir: str) -> DataFrame:
    return calibration_frame(cross_validated_rows(T.typed_prospects(spark, data_dir)))


def prediction_report(spark: SparkSession, data_dir: str, year: int = spec.DEFAULT_HOLDOUT,
                      slots: int = spec.SLOTS) -> DataFrame:
    rows = rank_linear(spark, data_dir, year)
    # One row per year.
    line = F.broadcast(calibration_frame(rows))
    half = slots // 2
    early_a = F.col("actual") <= half
    early_p = F.col("predicted") <= half
    quadrant = (F.when(early_a & early_p, "early_early").when(early_a, "early_late")
                .when(early_p, "late_early").otherwise("late_late"))
    return rows.join(line, "draft_year", "left").select(
        "board_id", "row_no", "player", "actual", "predicted",
        (F.col("predicted") - F.col("actual")).cast("int").alias("distance"),
        (F.col("intercept") + F.col("slope") * F.col("actual")).alias("fitted"),
        quadrant.alias("quadrant"))


def ndcg_frame(rows: DataFrame, k: int = spec.SLOTS, slots: int = spec.SLOTS) -> DataFrame:
    """NDCG@k per board from (board_id, row_no, predicted, actual pick).

    The ideal order needs only the k largest gains of each board, and the
    predicted order only the places <= k; both are partial top-k windows, so a
    big board is never sorted whole."""
    gain = F.when(F.col("actual").between(1, slots), slots + 1 - F.col("actual")).otherwise(0)
    g = rows.select("board_id", "row_no", "predicted", gain.alias("gain"))
    dcg = (g.where(F.col("predicted") <= k)
           .groupBy("board_id").agg(F.sum(F.col("gain") / F.log2(F.col("predicted") + 1)).alias("dcg")))
    ideal = R.top_k_positions(g, ["board_id"], [F.col("gain").desc(), F.col("row_no")], k, "_r")
    idcg = ideal.groupBy("board_id").agg(F.sum(F.col("gain") / F.log2(F.col("_r") + 1)).alias("idcg"))
    boards = g.select("board_id").distinct()
    out = boards.join(idcg, "board_id", "left").join(dcg, "board_id", "left")
    return out.select("board_id", F.when(F.col("idcg") > 0,
                                         F.coalesce(F.col("dcg"), F.lit(0.0)) / F.col("idcg")).alias("ndcg"))


def ndcg_at_k(spark: SparkSession, data_dir: str, year: int = spec.DEFAULT_HOLDOUT, k: int = spec.SLOTS) -> DataFrame:
    """Ranking quality per board over its first `k` places; later places than the board's slots are not told apart."""
    if k > spec.SLOTS:
        raise ValueError(f"places past {spec.SLOTS} are not ranked, so k can't be {k}")
    return ndcg_frame(rank_linear(spark, data_dir, year), k)


def pick_error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean pick error and bias of the linear preset over all held-out years, by outcome, origin and position.

    A negative bias means that players of the segment are ranked too early."""
    typed = T.typed_prospects(spark, data_dir)
    position = F.lit("other")
    for name, flag in S.position_flags("pos").items():
        position = F.when(flag == 1, name).otherwise(position)
    segments = F.array(*[F.struct(F.lit(name).alias("segment"), value.alias("value")) for name, value in (
        ("outcome", F.when(F.col("pick") == 0, "undrafted").otherwise("drafted")),
        ("origin", F.when(F.col("league").isNotNull(), "international").otherwise("college")),
        ("position", position))])
    rows = cross_validated_rows(typed).join(
        typed.select("board_id", "row_no", segments.alias("segments")), ["board_id", "row_no"])
    return (rows.select("error", "predicted", "actual", F.explode("segments").alias("s"))
            .groupBy("s.segment", "s.value")
            .agg(F.count("*").alias("n"), F.avg("error").alias("mean_error"),
                 F.avg(F.col("predicted") - F.col("actual")).alias("bias")))
