"""Models boosted together: against trees grown alone, and against random order."""

import numpy as np
from pyspark.sql import functions as F
from cohortrank.plans import presets
from cohortrank.sources import tables as T


def _boards(spark):
    # made-up boards whose picks follow one of the features; one row has none of its numbers
    numbers = {f: F.pmod(F.xxhash64("id", F.lit(f)), F.lit(50)).cast("double") for f in presets.spec.TREE_NUMERIC}
    rows = spark.range(360).select(
        (F.col("id") % 6).alias("board_id"), F.col("id").cast("int").alias("row_no"),
        (2010 + F.col("id") % 3).cast("int").alias("draft_year"), F.concat(F.lit("p"), "id").alias("player"),
        F.lit("AAA").alias("team"), F.lit("School").alias("pre_draft_team"), F.lit("G").alias("pos"),
        *[F.when(F.col("id") != 7, v).alias(f) for f, v in numbers.items()])
    return rows.withColumn("pick", F.when(F.col("per") < 30, F.col("per").cast("int") + 1).otherwise(0))


def test_folds_learn_and_do_not_depend_on_each_other(spark):
    rows = _boards(spark).cache()
    together = presets.pairwise_fold_scores(rows, rounds=4)
    results = presets.pairwise_results(together, slots=30)
    assert together.count() == 360
    shuffled = together.withColumn("score", F.rand(5))
    error, random = (r.agg(F.avg("error")).first()[0] for r in (results, presets.pairwise_results(shuffled, slots=30)))
    assert error < 0.6 * random
    # other picks in 2012 change no score of 2012
    other = rows.withColumn("pick", F.when(F.col("draft_year") == 2012, 31 - F.col("pick")).otherwise(F.col("pick")))
    a, b = ({r["row_no"]: round(r["score"], 6) for r in d.where("draft_year = 2012").collect()}
            for d in (together, presets.pairwise_fold_scores(other, rounds=4)))
    assert a == b and len(a) == 120


def test_presets_meet_on_the_same_rows(spark, small_dir):
    typed = T.typed_prospects(spark, small_dir).where("draft_year in (2015, 2017)").cache()
    n = {r["draft_year"]: r["count"] for r in typed.groupBy("draft_year").count().collect()}
    errors = presets.common_rule_errors(typed, rounds=1, epochs=1).groupBy("preset", "draft_year").count().collect()
    assert {(r["preset"], r["draft_year"]): r["count"] for r in errors} == {
        (p, y): k for p in ("linear", "tree", "pairwise", "neural") for y, k in n.items()}
    blended = presets.blended_fold_rows(typed, rounds=1, epochs=1).cache()
    drafted = typed.where("pick > 0").join(blended, ["board_id", "row_no"], "left_anti")
    assert drafted.count() == 0  # only agreed undrafted rows drop out
    ranks = blended.groupBy("board_id").agg(F.count("*").alias("n"), F.count_distinct("predicted").alias("d"),
                                            F.max("predicted").alias("m"))
    assert ranks.where("n != d or n != m").count() == 0
