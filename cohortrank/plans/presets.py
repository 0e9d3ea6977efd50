"""The tree, pairwise-boosted and neural presets, the ensemble, and their
leave-one-year-out evaluation.

Preset rules:
* tree: 21 features, undrafted trained as 999, codes fitted per split, each
  split filled with its own means; ranked by score descending, uncapped, and
  undrafted rows scored against pick 0.
* pairwise: the same inputs, boosted on pairs within boards; ranks from 60 on
  become 61; rows where both predicted and actual are 61 are dropped.
* neural: 23 inputs, own-split means, z-scored on the 80% training part;
  real-valued predictions (the negated output).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.util import inheritable_thread_target
from pyspark.sql import functions as F

from cohortrank import spec
from cohortrank.functions import scalar as S
from cohortrank.models import joint_boosting as JB
from cohortrank.models import neural as N
from cohortrank.models import trees as TR
from cohortrank.operators import features as X
from cohortrank.operators import ranking as R
from cohortrank.plans import features as FP
from cohortrank.plans import linear as LP
from cohortrank.plans.workspace import cut_lineage
from cohortrank.sources import tables as T

KEY = ["board_id", "row_no"]
RESULT = ["board_id", "row_no", "draft_year", "player", "actual", "predicted", "error"]


# --- tree inputs ------------------------------------------------------------

def coded_rows(typed: DataFrame, years: Sequence[int]) -> DataFrame:
    """The rows once, stored, with team and position codes for every held-out year as arrays."""
    # the team before the draft: the drafting team is null exactly for undrafted players
    codes = {"pre_draft_team": "team_code", "pos": "pos_code"}
    rows = typed.select(*KEY, "draft_year", "player", "pick", *codes, *spec.TREE_NUMERIC)
    return cut_lineage(X.label_encode_sides(rows, codes, "draft_year", years).drop(*codes))


def tree_folds(coded: DataFrame, years: Sequence[int], chosen: Sequence[int] | None = None) -> DataFrame:
    """The 21 tree features for every held-out year, from `coded_rows`: rows repeat per `model` (the year's place in `years`).

    `split` is test in the held-out year; codes and means are those of the model's split. `chosen` limits the models."""
    models = range(len(years)) if chosen is None else chosen
    rows = coded.select("*", F.inline(F.array(*[F.struct(F.lit(m).alias("model"), F.lit(years[m]).alias("_year")) for m in models])))
    rows = rows.withColumn("split", F.when(F.col("draft_year") == F.col("_year"), "test").otherwise("train"))
    rows = rows.withColumns({c: F.col(c)[F.col("model")] for c in ("team_code", "pos_code")})
    by = ["model", "split"]
    rows = X.impute_mean(rows, spec.TREE_NUMERIC, by)
    rank = S.recode_unranked(F.col("pick"), spec.UNRANKED_TREE)
    return rows.select(*by, *KEY, "draft_year", "player", "pick", rank.alias("rank"),
                       (-rank).cast("double").alias("label"), *spec.TREE_FEATURES)


def tree_inputs(typed: DataFrame, year: int):
    """Training and test rows of one held-out year, as `tree_folds` makes them."""
    # Fitting passes over its input many times: materialise it once.
    rows = cut_lineage(tree_folds(coded_rows(typed, [year]), [year]))
    return tuple(rows.where(F.col("split") == s).drop("model", "split") for s in ("train", "test"))


def tree_fold_scores(typed: DataFrame, parallelism: int = 4) -> DataFrame:
    """Every row with the `score` of the tree fitted on all other draft years.

    Folds are fitted at the same time, each as a distributed job, from rows that are coded once for all.
    """
    years = _folds(typed)
    coded = coded_rows(typed, years)

    def fold(model: int) -> DataFrame:
        rows = tree_folds(coded, years, [model]).drop("model")
        train = rows.where("split = 'train'").persist()
        tree = TR.fit_tree(train, spec.TREE_FEATURES, "label")
        train.unpersist()
        return TR.score_tree(tree, rows.where("split = 'test'"), spec.TREE_FEATURES).select(
            *KEY, "draft_year", "player", "pick", "score")

    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(years)))) as pool:
        return cut_lineage(reduce(DataFrame.unionByName, pool.map(inheritable_thread_target(fold), range(len(years)))))


def tree_results(scored: DataFrame, unranked_as: int = 0) -> DataFrame:
    ranked = R.rank_within(scored, ["board_id", "draft_year"], R.order_by("score", descending=True),
                           out="predicted")
    actual = S.actual_pick("pick", unranked_as)
    return ranked.select("board_id", "row_no", "draft_year", "player", actual.alias("actual"),
                         F.col("predicted").cast("int").alias("predicted"),
                         S.abs_error("predicted", actual).cast("int").alias("error"))


def rank_tree_frame(typed: DataFrame, year: int, max_depth: int = 6, seed: int = 42) -> DataFrame:
    train, test = tree_inputs(typed, year)
    model = TR.fit_tree(train, spec.TREE_FEATURES, "label", max_depth, seed)
    return tree_results(TR.score_tree(model, test, spec.TREE_FEATURES))


def fit_tree(spark: SparkSession, data_dir: str, year: int = spec.DEFAULT_HOLDOUT) -> DataFrame:
    """The fitted tree's nodes: one row per node with depth, split feature, threshold and value."""
    typed = T.typed_prospects(spark, data_dir)
    T.require_year(typed, year)
    train, _ = tree_inputs(typed, year)
    model = TR.fit_tree(train, spec.TREE_FEATURES, "label")
    imp = model.featureImportances.toArray().tolist()
    rows = [(f, float(v)) for f, v in zip(spec.TREE_FEATURES, imp)]
    df = spark.createDataFrame(rows, "feature string, importance double")
    return df.withColumn("depth", F.lit(model.depth)).withColumn("num_nodes", F.lit(model.numNodes))


def tree_feature_importance(spark: SparkSession, data_dir: str, year: int = spec.DEFAULT_HOLDOUT) -> DataFrame:
    """Each feature's share of the fall in squared error over the splits of the fitted tree, largest first."""
    rows = fit_tree(spark, data_dir, year).select("feature", "importance").collect()  # one row per feature
    rows = sorted(rows, key=lambda r: (-r["importance"], r["feature"]))
    return spark.createDataFrame([(*r, place) for place, r in enumerate(rows, 1)],
                                 "feature string, importance double, place int")


def score_trees(spark: SparkSession, data_dir: str, year: int = spec.DEFAULT_HOLDOUT) -> DataFrame:
    typed = T.typed_prospects(spark, data_dir)
    T.require_year(typed, year)
    train, test = tree_inputs(typed, year)
    model = TR.fit_tree(train, spec.TREE_FEATURES, "label")
    return TR.score_tree(model, test, spec.TREE_FEATURES).select(*KEY, "score")


def rank_tree(spark: SparkSession, data_dir: str, year: int = spec.DEFAULT_HOLDOUT) -> DataFrame:
    typed = T.typed_prospects(spark, data_dir)
    T.require_year(typed, year)
    return rank_tree_frame(typed, year)


def _folds(typed: DataFrame) -> list[int]:
    return sorted(r[0] for r in typed.select("draft_year").where(F.col("draft_year").isNotNull())
                  .distinct().collect())


def _fold_summary(rows: DataFrame) -> DataFrame:
    return rows.groupBy("draft_year").agg(F.count(F.lit(1)).alias("n_rows"), F.avg("error").alias("avg_error"))


def _at_once(*jobs: Callable[[], DataFrame]) -> list[DataFrame]:
    """The results of independent jobs, which share the cluster instead of waiting for each other."""
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        return list(pool.map(inheritable_thread_target(lambda job: job()), jobs))


def cross_validate_tree(spark: SparkSession, data_dir: str, parallelism: int = 4) -> DataFrame:
    """One tree per held-out year, folds fitted concurrently."""
    return _fold_summary(tree_results(tree_fold_scores(T.typed_prospects(spark, data_dir).persist(), parallelism)))


# --- pairwise ---------------------------------------------------------------

def pairwise_results(scored: DataFrame, slots: int = spec.SLOTS) -> DataFrame:
    ranked = R.capped_rank(scored, ["board_id", "draft_year"], R.order_by("score", descending=True),
                           ["row_no"], slots, inclusive=True)
    actual = S.actual_pick("pick", slots + 1)
    res = ranked.select("board_id", "row_no", "draft_year", "player", actual.alias("actual"),
                        F.col("predicted").cast("int").alias("predicted"))
    res = res.where(~((F.col("predicted") == slots + 1) & (F.col("actual") == slots + 1)))
    return res.withColumn("error", S.abs_error("predicted", "actual").cast("int"))


def fit_pairwise_folds(typed: DataFrame, years: Sequence[int], rounds: int = 50, eta: float = 0.1,
                       max_depth: int = 6) -> tuple[JB.Trees, DataFrame]:
    """The trees of a model per held-out year, boosted together, and that year's rows with their `score` and `scores`."""
    width = len(spec.TREE_FEATURES)
    rows = tree_folds(coded_rows(typed, years), years).where(F.col("board_id").isNotNull()).drop("label")
    rows = JB.with_bins(rows, spec.TREE_FEATURES, len(years), F.col("split") == "train")
    # training rows repeat per year, so only what boosting needs of them is stored
    train = cut_lineage(rows.where(F.col("split") == "train").select("model", *KEY, "rank", "bins"))
    test = cut_lineage(rows.where(F.col("split") == "test"))
    trees = JB.fit_pairwise(train, len(years), width, rounds, eta, max_depth)
    scored = JB.score(test, trees, width, eta)
    return trees, scored.drop("model", "split", "bins", "rank")


def pairwise_fold_scores(typed: DataFrame, rounds: int = 50) -> DataFrame:
    """Every row with the `score` of the model boosted on all other draft years."""
    return fit_pairwise_folds(typed, _folds(typed), rounds)[1].drop("scores")


def rank_pairwise_frame(typed: DataFrame, year: int, rounds: int = 50) -> DataFrame:
    return pairwise_results(fit_pairwise_folds(typed, [year], rounds)[1])


def fit_pairwise_ranker(spark: SparkSession, data_dir: str, year: int = spec.DEFAULT_HOLDOUT, rounds: int = 50) -> DataFrame:
    """Training pair loss before each boosting round (it should fall) and the size of the round's tree."""
    typed = T.typed_prospects(spark, data_dir)
    T.require_year(typed, year)
    trees, _ = fit_pairwise_folds(typed, [year], rounds)
    rows = [(i, float(loss[0]), 1 + 2 * int((cuts[0] < JB.BINS).sum()))
            for i, (loss, cuts) in enumerate(zip(trees.losses, trees.cuts, strict=True), 1)]
    return spark.createDataFrame(rows, "round int, pair_loss double, num_nodes int")


def rank_pairwise(spark: SparkSession, data_dir: str, year: int = spec.DEFAULT_HOLDOUT,
                  rounds: int = 50) -> DataFrame:
    typed = T.typed_prospects(spark, data_dir)
    T.require_year(typed, year)
    return rank_pairwise_frame(typed, year, rounds)


def boosting_curve_frame(test: DataFrame) -> DataFrame:
    """Ranking quality on `test` after each round, by its `scores`: NDCG and mean pick error of the first trees alone."""
    rounds = test.drop("score").select("*", F.posexplode("scores").alias("round", "score"))
    rounds = rounds.withColumn("round", F.col("round") + 1)
    by = ["round", "board_id"]
    placed = R.capped_rank(rounds, by, R.order_by("score", descending=True), ["row_no"], out="place")
    # read several times below: stored, so that trees score and boards are ranked once
    placed = cut_lineage(placed.select(*by, "row_no", "place", S.actual_pick("pick").alias("actual")))
    boards = placed.select(F.struct(*by).alias("board_id"), "row_no", F.col("place").alias("predicted"), "actual")
    ndcg = LP.ndcg_frame(boards).groupBy("board_id.round").agg(F.avg("ndcg").alias("ndcg"))
    predicted = S.cap_rank_inclusive("place")
    errors = (placed.where((predicted != spec.UNRANKED_EVAL) | (F.col("actual") != spec.UNRANKED_EVAL))
              .groupBy("round").agg(F.avg(S.abs_error(predicted, "actual")).alias("avg_error")))
    return ndcg.join(errors, "round").select("round", "ndcg", "avg_error")


def boosting_curve(spark: SparkSession, data_dir: str, year: int = spec.DEFAULT_HOLDOUT,
                   rounds: int = 50) -> DataFrame:
    """Held-out ranking quality after each boosting round of the pairwise preset."""
    typed = T.typed_prospects(spark, data_dir)
    T.require_year(typed, year)
    return boosting_curve_frame(fit_pairwise_folds(typed, [year], rounds)[1])


def cross_validate_pairwise(spark: SparkSession, data_dir: str, rounds: int = 50) -> DataFrame:
    """Mean pick error of the pairwise preset per held-out year, `rounds` trees per year, all years boosted together."""
    return _fold_summary(pairwise_results(pairwise_fold_scores(T.typed_prospects(spark, data_dir), rounds)))


# --- neural -------------------------------------------------------------------

STAGES = (0.2, 0.4, 0.6, 0.8, 1.0)


def neural_folds(typed: DataFrame, years: Sequence[int], seed: int = 42) -> DataFrame:
    """The 23 z-scored features for every held-out year: rows repeat per `model` (the year's place in `years`).

    `part` is test in the held-out year; a fifth of the others is validation, the rest train.
    Within a part, `place` numbers each model's rows from 1 in the order of a seeded hash.
    """
    cols = FP.neural_feature_columns("cm")
    rows = typed.withColumn("cm", S.height_cm("ht")).select(
        *KEY, "draft_year", "player", "pick", *[v.alias(k) for k, v in cols.items()], F.xxhash64(F.lit(seed), *KEY).alias("_h"))
    # ranked and stored before rows repeat
    order = [F.col("_h"), *map(F.col, KEY)]
    ranked = cut_lineage(R.rank_in_sides(rows, "draft_year", years, order, "_places", spread=F.col("_h")).drop("_h"))
    rows = ranked.select("*", F.posexplode("_places").alias("model", "place")).drop("_places")
    held = F.coalesce(F.col("draft_year") == F.array(*[F.lit(y) for y in years])[F.col("model")], F.lit(False))
    rows = rows.withColumn("split", F.when(held, "test").otherwise("train"))
    by = ["model", "split"]

    def known(found: DataFrame) -> DataFrame:  # at most two rows per draft year, computed once
        return F.broadcast(found.sparkSession.createDataFrame(found.collect(), found.schema))

    means = known(rows.groupBy(*by).agg(F.ceil(F.count("*") * 0.2 - 1e-9).alias("_validation"), *[F.avg(c).alias(f"_m_{c}") for c in cols]))
    rows = rows.join(means, by).withColumns({c: F.coalesce(F.col(c).cast("double"), F.col(f"_m_{c}")) for c in cols})
    validation = (F.col("split") == "train") & (F.col("place") <= F.col("_validation"))
    rows = rows.withColumn("part", F.when(validation, "validation").otherwise(F.col("split"))).withColumn(
        "place", F.col("place") - F.when(F.col("part") == "train", F.col("_validation")).otherwise(0))
    train = known(rows.where("part = 'train'").groupBy("model").agg(
        *[f(c).alias(f"_{n}_{c}") for c in cols for n, f in (("mean", F.avg), ("sd", F.stddev_pop))]))
    scaled = [F.coalesce((F.col(c) - F.col(f"_mean_{c}")) / F.when(F.col(f"_sd_{c}") == 0, 1.0).otherwise(F.col(f"_sd_{c}")),
                         F.lit(0.0)) for c in cols]
    rank = S.recode_unranked(F.col("pick"), spec.UNRANKED_EVAL)
    return rows.join(train, "model").select(
        "model", "part", "place", *KEY, "draft_year", "player", "pick", F.array(*scaled).alias("features"),
        (-rank).cast("double").alias("label"))


def train_networks(rows: DataFrame, stages: Sequence[float] = STAGES, epochs: int = 20, seed: int = 42,
                   with_curve: bool = False) -> tuple[dict[int, N.Network], list[tuple]]:
    """Train one network per model in turn on growing shares of its training rows, `epochs` each.

    Returns the networks and, if asked for, a row (stage, rows, training loss, validation loss) per model and stage.
    """
    train = rows.where("part = 'train' and label is not null")
    sizes = {r["model"]: r["n"] for r in train.groupBy("model").agg(F.max("place").alias("n")).collect()}
    data = cut_lineage(N.shards(train, sizes))
    nets = {m: N.Network.new(len(spec.NEURAL_FEATURES), seed) for m in sizes}
    curve = []
    for stage, share in enumerate(stages):
        limits = {m: max(1, math.floor(n * share + 1e-9)) for m, n in sizes.items()}
        for epoch in range(epochs):
            nets = N.train_epoch(data, nets, limits, seed + stage * epochs + epoch)
        if with_curve:
            limit = F.create_map(*[F.lit(x) for pair in limits.items() for x in pair])[F.col("model")]
            seen = N.losses(train.where(F.col("place") <= limit), nets)
            other = N.losses(rows.where("part = 'validation' and label is not null"), nets)
            curve += [(stage + 1, *found, other.get(m, (0, None))[1]) for m, found in seen.items()]
    return nets, curve


def neural_fold_rows(typed: DataFrame, epochs: int = 20, years: Sequence[int] | None = None,
                     stages: Sequence[float] = STAGES) -> DataFrame:
    """Every row of the held-out `years` (by default all) with the pick that the network trained on other years predicts.

    All networks train together, so the number of Spark jobs does not grow with that of the years.
    """
    rows = neural_folds(typed, _folds(typed) if years is None else years)
    test = cut_lineage(rows.where("part = 'test'").drop("label"))
    nets, _ = train_networks(rows, stages, epochs)
    actual = S.actual_pick("pick")
    return test.select(*KEY, "draft_year", "player", actual.alias("actual"), (-N.predicted(test, nets)).alias("predicted")
                       ).withColumn("error", F.abs(F.col("predicted") - F.col("actual")))


def rank_neural_frame(typed: DataFrame, year: int, epochs: int = 20) -> DataFrame:
    return neural_fold_rows(typed, epochs, [year])


def rank_neural(spark: SparkSession, data_dir: str, year: int = spec.DEFAULT_HOLDOUT, epochs: int = 20) -> DataFrame:
    """Learning-curve schedule (five stages of `epochs`), then real-valued picks for the year and their mean error."""
    typed = T.typed_prospects(spark, data_dir)
    T.require_year(typed, year)
    rows = rank_neural_frame(typed, year, epochs)
    return rows.crossJoin(F.broadcast(rows.agg(F.avg("error").alias("mean_error"))))  # one row


def fit_neural(spark: SparkSession, data_dir: str, year: int = spec.DEFAULT_HOLDOUT, epochs: int = 20,
               stages: Sequence[float] = (1.0,)) -> DataFrame:
    """Train on the full training part for `epochs`; per-row training and validation loss."""
    typed = T.typed_prospects(spark, data_dir)
    T.require_year(typed, year)
    _, curve = train_networks(cut_lineage(neural_folds(typed, [year])), stages, epochs, with_curve=True)
    return spark.createDataFrame(curve, "stage int, rows bigint, train_loss double, validation_loss double")


def learning_curve(spark: SparkSession, data_dir: str, year: int = spec.DEFAULT_HOLDOUT, epochs: int = 20) -> DataFrame:
    """As `fit_neural`, after each of five growing shares of the training part."""
    return fit_neural(spark, data_dir, year, epochs, STAGES)


def score_neural(spark: SparkSession, data_dir: str, year: int = spec.DEFAULT_HOLDOUT, epochs: int = 20) -> DataFrame:
    return rank_neural(spark, data_dir, year, epochs).select(*KEY, "predicted")


def cross_validate_neural(spark: SparkSession, data_dir: str, epochs: int = 20) -> DataFrame:
    """Mean pick error of the neural preset per held-out year."""
    return _fold_summary(neural_fold_rows(T.typed_prospects(spark, data_dir).persist(), epochs))


# --- ensemble ---------------------------------------------------------------

def join_results(linear: DataFrame, pairwise: DataFrame, neural: DataFrame) -> DataFrame:
    """One row per board row that all three presets left: their places, the neural one as unique ranks."""
    lin = linear.select(*KEY, "draft_year", "player", "actual", F.col("predicted").alias("linear"))
    pw = pairwise.select(*KEY, F.col("predicted").alias("pairwise"))
    nn = LP.unique_ranks_frame(neural.select(*KEY, "predicted", "actual")).select(*KEY, F.col("rank").alias("neural"))
    return lin.join(pw, KEY, "inner").join(nn, KEY, "inner")


def joined_predictions(typed: DataFrame, year: int, rounds: int = 50, epochs: int = 20) -> DataFrame:
    """Linear, pairwise and neural predictions of one held-out year."""
    return join_results(*_at_once(lambda: LP.rank_linear_frame(typed, year), lambda: rank_pairwise_frame(typed, year, rounds),
                                  lambda: rank_neural_frame(typed, year, epochs)))


def blend(joined: DataFrame, cols=("linear", "pairwise", "neural")) -> DataFrame:
    """Unweighted mean of the presets' picks, then unique ranks of the blend per board."""
    avg = sum((F.col(c).cast("double") for c in cols), F.lit(0.0)) / len(cols)
    b = joined.withColumn("blended", avg)
    ranked = R.rank_within(b, ["board_id"], R.order_by("blended"), out="predicted")
    return ranked.withColumn("error", S.abs_error("predicted", "actual").cast("int"))


def blended_fold_rows(typed: DataFrame, rounds: int = 50, epochs: int = 20) -> DataFrame:
    """Blended places of every held-out year, each preset fitted anew without that year."""
    return blend(join_results(*_at_once(lambda: LP.cross_validated_rows(typed),
                                        lambda: pairwise_results(pairwise_fold_scores(typed, rounds)),
                                        lambda: neural_fold_rows(typed, epochs))))


def cross_validate_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean pick error of the blended linear, pairwise and neural presets per held-out year."""
    return _fold_summary(blended_fold_rows(T.typed_prospects(spark, data_dir).persist()))


def join_predictions(spark: SparkSession, data_dir: str, year: int = spec.DEFAULT_HOLDOUT,
                     rounds: int = 50, epochs: int = 20) -> DataFrame:
    typed = T.typed_prospects(spark, data_dir).persist()
    T.require_year(typed, year)
    return joined_predictions(typed, year, rounds, epochs)


def rank_ensemble(spark: SparkSession, data_dir: str, year: int = spec.DEFAULT_HOLDOUT,
                  rounds: int = 50, epochs: int = 20) -> DataFrame:
    typed = T.typed_prospects(spark, data_dir).persist()
    T.require_year(typed, year)
    out = blend(joined_predictions(typed, year, rounds, epochs))
    return out.select(*KEY, "draft_year", "player", "actual", "linear", "pairwise", "neural",
                      "blended", "predicted", "error")


def blend_predictions(spark: SparkSession, data_dir: str, year: int = spec.DEFAULT_HOLDOUT) -> DataFrame:
    """Unweighted mean of all four presets' picks, ranked within boards."""
    typed = T.typed_prospects(spark, data_dir).persist()
    T.require_year(typed, year)
    tree = rank_tree_frame(typed, year).select(*KEY, F.col("predicted").alias("tree"))
    presets = ("linear", "pairwise", "neural", "tree")
    out = blend(joined_predictions(typed, year).join(tree, KEY, "inner"), presets)
    return out.select(*KEY, "draft_year", "player", "actual", *presets, "blended", "predicted", "error")


def common_rule_errors(typed: DataFrame, slots: int = spec.SLOTS, rounds: int = 50, epochs: int = 20) -> DataFrame:
    """Pick errors of all four presets in every held-out year under one rule: ranks capped
    at slots + 1, undrafted counted as slots + 1, every row kept."""
    def errors(scored: DataFrame, preset: str) -> DataFrame:
        return LP.ranked_results(scored, slots).select("draft_year", "error", F.lit(preset).alias("preset"))

    best_last = -F.col("score")  # boards are ranked by ascending score
    tree, pairwise, neural = _at_once(lambda: tree_fold_scores(typed), lambda: pairwise_fold_scores(typed, rounds),
                                      lambda: neural_fold_rows(typed, epochs))
    neural = neural.withColumnsRenamed({"actual": "pick", "predicted": "score"}).drop("error")
    return (LP.cross_validated_rows(typed).select("draft_year", "error", F.lit("linear").alias("preset"))
            .unionByName(errors(tree.withColumn("score", best_last), "tree"))
            .unionByName(errors(pairwise.withColumn("score", best_last), "pairwise"))
            .unionByName(errors(neural, "neural")))


def compare_presets_common_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean pick error per preset and held-out year, all presets under the same cap and row filter."""
    errors = common_rule_errors(T.typed_prospects(spark, data_dir).persist())
    return errors.groupBy("preset", "draft_year").agg(F.count(F.lit(1)).alias("n_rows"),
                                                      F.avg("error").alias("avg_error"))
