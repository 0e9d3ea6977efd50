"""Exact ranks on many slices, features free of the answer, independent samples and restartable streams."""

import os

import pytest
from pyspark.sql import functions as F

from cohortrank.operators import features as X
from cohortrank.operators import ranking as R
from cohortrank.operators.joins import salted_group_join
from cohortrank.plans import features, presets
from cohortrank.sources import tables as T


def test_ranks_on_many_rows_with_other_columns(spark):
    rows = spark.range(200_000).select(
        F.when(F.col("id") % 10 < 8, 1).otherwise(F.col("id") % 50).alias("board_id"), F.col("id").alias("row_no"),
        F.pmod(F.xxhash64("id"), F.lit(5000)).alias("score"), F.concat(F.lit("player "), "id").alias("player"))
    ranked = R.rank_within(rows, ["board_id"], R.order_by("score"), num_slices=40).cache()
    assert ranked.count() == 200_000
    wrong = ranked.groupBy("board_id").agg(F.count("*").alias("n"), F.count_distinct("rank").alias("d"),
                                           F.max("rank").alias("m")).where("n != d or n != m").count()
    assert wrong == 0
    best = ranked.where("board_id = 1").orderBy("score", "row_no").limit(300).select("rank").collect()
    assert [r["rank"] for r in best] == list(range(1, 301))


def test_drafting_team_is_no_feature(spark, small_dir):
    typed = T.typed_prospects(spark, small_dir)
    other = typed.withColumn("team", F.lit("XXX"))
    a, b = (presets.tree_inputs(t, 2016)[1].select("board_id", "row_no", *presets.spec.TREE_FEATURES) for t in (typed, other))
    assert a.exceptAll(b).count() == 0 and a.count() > 0


def test_samples_of_other_sizes_are_independent(spark, small_dir):
    small, large = (features.sample_exact(spark, small_dir, fraction=f) for f in (0.2, 0.4))
    both = small.join(large, ["board_id", "row_no"]).count()
    assert 0.2 < both / small.count() < 0.6


def test_training_table_has_the_codes_of_the_split(spark, small_dir):
    keys = ["board_id", "row_no", "team_code", "pos_code"]
    table = features.labelled_training_table(spark, small_dir).where("board_id is not null").select(*keys)
    codes = features.label_encode_per_split(spark, small_dir).where("split = 'train'").select(*keys)
    assert table.exceptAll(codes).count() == 0 and codes.exceptAll(table).count() == 0


def test_exact_sample_counts(spark):
    rows = spark.range(1000).withColumnRenamed("id", "row_no")
    assert X.exact_sample_flag(rows, ["row_no"], lambda n: 137, 1, "chosen", 0.5).where("chosen").count() == 137


def test_sides_of_every_held_out_year(spark):
    rows = [(y, i, t) for i, (y, t) in enumerate([(1, "b"), (2, "a"), (None, "c"), (1, None), (2, "b"), (3, "c"), (1, "a")])]
    df = spark.createDataFrame(rows, "year int, id int, team string").repartition(4)
    coded = X.label_encode_sides(df, {"team": "code"}, "year", [1, 2])
    got = {r.id: (list(r.code), list(r.ranks)) for r in R.rank_in_sides(coded, "year", [1, 2], [F.col("id").desc()]).collect()}
    for year, i, team in rows:
        for at, held in enumerate((1, 2)):
            side = [r for r in rows if (r[0] == held) == (year == held)]
            values = sorted({r[2] for r in side if r[2]}) + [None]
            assert (got[i][0][at], got[i][1][at]) == (values.index(team), sum(r[1] >= i for r in side))


def test_a_hash_deals_rows_that_are_computed_once(spark):
    computed = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def year(i):
        computed.add(1)
        return i % 3

    rows = spark.range(300).select("id", year("id").alias("year"), F.xxhash64("id").alias("h"))
    ranked = R.rank_in_sides(rows, "year", [1], [F.col("h"), F.col("id")], spread=F.col("h")).collect()
    assert computed.value == 300
    for held in (True, False):
        side = sorted((r.h, r.ranks[0]) for r in ranked if (r.year == 1) == held)
        assert [rank for _, rank in side] == list(range(1, len(side) + 1))


def test_each_group_has_its_own_number_of_salts(spark):
    rows = spark.createDataFrame([(g, i, 5 if g == 1 else 1) for g in (1, 2) for i in range(10)], "g int, i int, n int")
    pairs = salted_group_join(rows, rows.select("g", F.col("i").alias("j"), "n"), ["g"], "n", F.xxhash64("i"))
    assert pairs.columns == ["g", "i", "j"] and pairs.distinct().count() == pairs.count() == 200
