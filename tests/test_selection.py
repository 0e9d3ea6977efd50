"""Feature selection and draft chances against plain computations on small made-up rows."""

import numpy as np
import pytest

from cohortrank.plans import selection

FEATURES = ["c", "a", "b", "none"]


def _rows(seed=3, n=60):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 3)) * [1, 5, 20] + [0, 3, 100]
    y = np.round(30 + 4 * x[:, 0] - 2 * x[:, 1] + rng.normal(size=n))
    years = rng.integers(2006, 2010, n)
    gaps = rng.random((n, 3)) < 0.1
    return [(int(t), *(None if g else float(v) for v, g in zip(r, m)), None, float(p)) for t, r, m, p in zip(years, x, gaps, y)]


def _plain_error(rows, chosen):
    years = np.array([r[0] for r in rows])
    x = np.array([[np.nan if r[1 + i] is None else r[1 + i] for i in chosen] for r in rows])
    y = np.array([r[-1] for r in rows])
    errors = []
    for year in np.unique(years):
        train, test = x[years != year].copy(), x[years == year].copy()
        for j in range(len(chosen)):
            seen = train[~np.isnan(train[:, j]), j]
            train[np.isnan(train[:, j]), j] = 0.1 * seen.mean() if len(seen) else 0
            test[np.isnan(test[:, j]), j] = 0.1 * train[:, j].mean()
        fit = np.linalg.lstsq(np.column_stack([np.ones(len(train)), train]), y[years != year], rcond=None)[0]
        errors += ((np.column_stack([np.ones(len(test)), test]) @ fit - y[years == year]) ** 2).tolist()
    return np.mean(errors)


def test_selection_equals_fitting_every_set(spark):
    rows = _rows()
    want, taken = [], []
    while len(taken) < len(FEATURES):
        errors = {FEATURES[i]: _plain_error(rows, [*taken, i]) for i in range(len(FEATURES)) if i not in taken}
        name = min(errors, key=lambda k: (round(errors[k], 9), k))
        taken.append(FEATURES.index(name))
        want.append((name, errors[name]))
    odd = [(None, 1.0, 1.0, 1.0, None, 5.0), (2007, 1.0, 1.0, 1.0, None, None)]
    table = spark.createDataFrame(rows + odd, "draft_year int, c double, a double, b double, `none` double, pick double")
    got = selection.forward_selection(table.repartition(3), FEATURES, "pick")
    assert [g[:2] for g in got] == [(k + 1, name) for k, (name, _) in enumerate(want)]
    assert np.allclose([g[2] for g in got], [e for _, e in want])
    lowest = int(np.argmin(np.round([e for _, e in want], 9)))
    assert [g[3] for g in got] == [k <= lowest for k in range(len(want))]
    assert selection.forward_selection(table.where("draft_year = 2007"), FEATURES, "pick") == []


def test_chances_are_at_the_maximum_of_the_likelihood(spark):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(400, 2)) * [1, 30] + [0, 200]
    drafted = rng.random(400) < 1 / (1 + np.exp(-(x[:, 0] + (x[:, 1] - 200) / 40)))
    years = np.where(np.arange(400) < 320, 2010, 2016)
    picks = [int(i % 60 + 1) if d else (0, None)[i % 2] for i, d in enumerate(drafted)]
    rows = [(1, i, f"p{i}", int(years[i]), picks[i], float(a), None if i == 399 else float(b), None)
            for i, (a, b) in enumerate(x)]
    table = spark.createDataFrame(rows, "board_id long, row_no int, player string, draft_year int, pick int, u double, v double, w double")

    test_v = x[320:399, 1].mean()
    x[399, 1] = test_v
    design = np.column_stack([np.ones(400), x[:, 0], (x[:, 1] - 200) / 30])
    beta = np.zeros(3)
    for _ in range(30):  # Newton's method
        p = 1 / (1 + np.exp(-design[:320] @ beta))
        beta += np.linalg.solve((design[:320].T * (p * (1 - p))) @ design[:320], design[:320].T @ (drafted[:320] - p))
    got = selection.drafted_chances(table, 2016, ["u", "v", "w"]).orderBy("row_no").collect()
    assert [r.drafted for r in got] == drafted[320:].tolist()
    assert np.allclose([r.chance for r in got], 1 / (1 + np.exp(-design[320:] @ beta)), atol=1e-6)
    with pytest.raises(ValueError, match="1999"):
        selection.drafted_chances(table, 1999, ["u", "v", "w"])
