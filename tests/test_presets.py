"""What the presets learn, and what they must not see."""

from pyspark.sql import functions as F

from cohortrank import spec
from cohortrank.operators import features as X
from cohortrank.plans import features, presets
from cohortrank.sources import tables as T


def _signal(spark):
    # made-up boards whose picks follow two statistics
    rows = spark.range(900).select(
        (F.col("id") % 9).alias("board_id"), F.col("id").cast("int").alias("row_no"),
        (2010 + F.col("id") % 3).cast("int").alias("draft_year"), F.lit("p").alias("player"), F.lit("G").alias("pos"),
        F.lit("6-5").alias("ht"), F.lit(200).alias("wt"), F.lit(20).alias("age"), F.lit(30).alias("gp"),
        *[F.pmod(F.xxhash64("id", F.lit(f)), F.lit(30)).cast("double").alias(f) for f in spec.STAT_COLUMNS])
    return rows.withColumn("pick", (1 + F.col("per") + F.col("ortg")).cast("int"))


def test_tree_ignores_the_drafting_team_and_the_held_out_year(spark, small_dir):
    typed = T.typed_prospects(spark, small_dir).cache()
    held = F.col("draft_year") == 2016
    other = typed.withColumns({"team": F.when(held, "Unknown").otherwise(F.col("team")),
                               "pick": F.when(held, 1).otherwise(F.col("pick"))})
    trees = [presets.TR.fit_tree(presets.tree_inputs(d, 2016)[0], spec.TREE_FEATURES, "label") for d in (typed, other)]
    assert trees[0].toDebugString.split("\n")[1:] == trees[1].toDebugString.split("\n")[1:]
    importance = presets.tree_feature_importance(spark, small_dir).orderBy("place").collect()
    assert sorted(r.feature for r in importance) == sorted(spec.TREE_FEATURES)
    assert abs(sum(r.importance for r in importance) - 1) < 1e-9
    assert [r.importance for r in importance] == sorted((r.importance for r in importance), reverse=True)


def test_codes_of_several_columns_and_groups(spark):
    rows = [(1, "b", "x"), (1, None, "b"), (1, "a", None), (2, "b", "b"), (2, "z", "b"), (2, "b", None)]
    df = spark.createDataFrame(rows, "g int, s string, t string").repartition(3)
    got = {(r.g, r.s, r.t): (r.i, r.j) for r in X.label_encode(df, {"s": "i", "t": "j"}, ["g"]).collect()}
    assert got == {(1, "b", "x"): (1, 1), (1, None, "b"): (2, 0), (1, "a", None): (0, 2),
                   (2, "b", "b"): (0, 0), (2, "z", "b"): (1, 0), (2, "b", None): (0, 1)}


def test_heights_are_read_once_for_all_inputs(spark, small_dir):
    plan = features.neural_features(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count(r"[\s-]*([0-9]+)[\s-]+([0-9]+)") == 2  # feet and inches
