"""Fitting, ranking and sampling operators against brute-force versions."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from cohortrank.models import linear as L
from cohortrank.operators import features as X
from cohortrank.operators import ranking as R
from cohortrank.plans.features import pairs_within_boards


def test_min_norm_least_squares(spark):
    rows = [(2000 + (i % 2), float(i), float(2 * i), 5.0, float(3 * i + 1)) for i in range(10)]
    df = spark.createDataFrame(rows, "year int, a double, b double, c double, y double")
    mom = L.fold_moments(df, "year", ["a", "b", "c"], "y")
    fit = L.solve_from_moments(sum(mom.values()), ["a", "b", "c"])
    assert np.allclose(fit.coefficients, [1 / 26, 0.6, 1.2, 5 / 26], atol=1e-8)


def test_fold_fits_match_numpy(spark):
    rng = np.random.default_rng(1)
    rows = []
    for i in range(300):
        x = rng.normal(size=3)
        x1 = None if i % 7 == 0 else float(x[0])
        rows.append((2000 + i % 4, x1, float(x[1]), float(x[2]), float(2 * x[0] - x[1] + 0.5 + rng.normal() * 0.1)))
    df = spark.createDataFrame(rows, "year int, a double, b double, c double, y double")
    fits = L.fit_per_fold(L.fold_moments(df, "year", ["a", "b", "c"], "y"), ["a", "b", "c"])
    for fold, fit in fits.items():
        tr = [r for r in rows if r[0] != fold]
        a = np.array([np.nan if r[1] is None else r[1] for r in tr])
        fill = 0.1 * np.nanmean(a)
        a = np.where(np.isnan(a), fill, a)
        xm = np.column_stack([np.ones(len(tr)), a, [r[2] for r in tr], [r[3] for r in tr]])
        theta = np.linalg.pinv(xm) @ np.array([r[4] for r in tr])
        assert np.allclose(fit.coefficients, theta, atol=1e-7)
        assert np.isclose(fit.test_fill[0], 0.1 * a.mean())


def test_scaled_mean_fills(spark):
    train = spark.createDataFrame([(10.0,), (30.0,), (None,)], "x double")
    f = X.scaled_mean_fills(train, ["x"]).first()
    assert round(f["tr_x"], 6) == 2.0 and round(f["te_x"], 6) == 1.4


def _skewed(spark):
    # Made-up boards: board 1 holds most rows, with tied scores.
    rows = [(1, i, float(i % 50)) for i in range(3000)] + [(b, i, float((i * 7) % 11)) for b in range(2, 6)
                                                          for i in range(40)]
    return spark.createDataFrame(rows, "board_id long, row_no int, score double")


def test_rank_within_is_exact_permutation(spark):
    df = _skewed(spark)
    got = {(r.board_id, r.row_no): r["rank"] for r in
           R.rank_within(df, ["board_id"], R.order_by("score"), num_slices=7).collect()}
    rows = df.collect()
    for b in {r.board_id for r in rows}:
        mine = sorted((r.score, r.row_no) for r in rows if r.board_id == b)
        for pos, (_, rn) in enumerate(mine, start=1):
            assert got[(b, rn)] == pos


def test_capped_rank_matches_full_rank(spark):
    df = _skewed(spark)
    full = {(r.board_id, r.row_no): min(r["rank"], 61) for r in
            R.rank_within(df, ["board_id"], R.order_by("score", True)).collect()}
    capped = {(r.board_id, r.row_no): r.predicted for r in
              R.capped_rank(df, ["board_id"], R.order_by("score", True), ["row_no"], 60).collect()}
    assert full == capped
    inc = {(r.board_id, r.row_no): r.predicted for r in
           R.capped_rank(df, ["board_id"], R.order_by("score", True), ["row_no"], 60, inclusive=True).collect()}
    assert all(v != 60 for v in inc.values())


def test_pairs_brute_force(spark):
    rows = [(1, i, r) for i, r in enumerate([1, 2, 999, 3, 999, 2])] + [(2, 0, 1), (2, 1, 999)]
    df = spark.createDataFrame(rows, "board_id long, row_no int, rank int")
    got = sorted((r.board_id, r.better_row_no, r.worse_row_no) for r in pairs_within_boards(df, salts=3).collect())
    want = sorted((a[0], a[1], b[1]) for a in rows for b in rows if a[0] == b[0] and a[2] < b[2])
    assert got == want


def test_exact_sample_size_and_stability(spark):
    df = spark.range(1000).select(F.lit(7).cast("long").alias("board_id"), F.col("id").cast("int").alias("row_no"))
    a = X.exact_sample_flag(df, ["board_id", "row_no"], lambda n: 200, 42, "f")
    b = X.exact_sample_flag(df.repartition(5), ["board_id", "row_no"], lambda n: 200, 42, "f")
    sa = {r.row_no for r in a.where("f").collect()}
    sb = {r.row_no for r in b.where("f").collect()}
    assert len(sa) == 200 and sa == sb


def test_standardize_population_sd(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4]], "x double")
    got = [round(r.x, 4) for r in X.standardize(df, ["x"], F.lit(True)).collect()]
    assert got == [-1.3416, -0.4472, 0.4472, 1.3416]


def test_label_codes(spark):
    df = spark.createDataFrame([("b",), ("B",), ("a",), (None,)], "t string")
    got = [r.code for r in X.label_encode(df, {"t": "code"}).orderBy(F.col("t").asc_nulls_last()).collect()]
    # sorted: B(0), a(1), b(2); null 3
    assert got == [0, 1, 2, 3]
    tr = spark.createDataFrame([("Alpha",), ("Zeta",)], "t string")
    te = spark.createDataFrame([("Zeta",), ("Beta",), (None,)], "t string")
    _, coded = X.label_encode_unknown(tr, te, "t", "code")
    assert sorted((r.t or "", r.code) for r in coded.collect()) == [("", 1), ("Beta", 1), ("Zeta", 2)]


def test_concurrent_folds_match_serial_folds(spark, small_dir):
    from cohortrank.plans import presets
    serial = sorted(map(tuple, presets.cross_validate_tree(spark, small_dir, parallelism=1).collect()))
    concurrent = sorted(map(tuple, presets.cross_validate_tree(spark, small_dir, parallelism=4).collect()))
    assert serial == concurrent
    assert len(serial) > 1
