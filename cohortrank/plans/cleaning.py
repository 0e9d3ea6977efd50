"""Jobs that clean and describe the stored cohort rows.

Each job takes a Spark session and the folder holding the stored tables and
returns a DataFrame; nothing is collected unless a job must decide on a
schema.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cohortrank import spec
from cohortrank.functions import scalar as S
from cohortrank.functions.text import normalize_name
from cohortrank.operators import columns as C
from cohortrank.sources import tables as T

STAT_TEXT = ["gp"] + spec.STAT_COLUMNS


def _rows(spark, data_dir) -> DataFrame:
    return T.latest_version(T.read_table(spark, data_dir, "prospect_rows"))


def coerce_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games and the 16 statistics as doubles; n_bad counts texts that failed to parse."""
    rows = _rows(spark, data_dir)
    parsed = {c: S.parse_decimal(c) for c in STAT_TEXT}
    bad = sum((S.is_bad_parse(c, parsed[c]).cast("int") for c in STAT_TEXT), F.lit(0))
    return rows.select("board_id", "row_no", *[v.alias(k) for k, v in parsed.items()],
                       bad.cast("int").alias("n_bad"))


def height_inches(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rows(spark, data_dir).select("board_id", "row_no", "ht", S.height_inches("ht").alias("inches"))


def height_cm(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rows(spark, data_dir).select("board_id", "row_no", "ht", S.height_cm("ht").alias("cm"))


def position_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    flags = S.position_flags("pos")
    return _rows(spark, data_dir).select("board_id", "row_no", *[v.alias(k) for k, v in flags.items()])


def assist_turnover_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _rows(spark, data_dir)
    ratio = S.ratio_with_fallback(S.parse_decimal("ast_pct"), S.parse_decimal("tov_pct"))
    return rows.select("board_id", "row_no", ratio.alias("ratio"))


def body_mass_index(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _rows(spark, data_dir)
    bmi = S.body_mass_index(S.parse_int("wt"), S.height_cm("ht"))
    return rows.select("board_id", "row_no", bmi.alias("bmi"))


def fill_missing_pick(spark: SparkSession, data_dir: str, counted: Observation | str = "picks") -> DataFrame:
    """Picks as integers, 0 where there is none, and null where the text is no integer.

    Such rows are counted as `bad` in the query's observed metrics under the name `counted`."""
    pick = S.fill_missing_rank("pick")
    return _rows(spark, data_dir).select(
        "board_id", "row_no", pick.alias("pick"),
        F.coalesce(pick.between(1, spec.SLOTS), F.lit(False)).alias("drafted")).observe(
        counted, F.count_if(F.col("pick").isNull()).alias("bad"))


def recode_unranked(spark: SparkSession, data_dir: str, sentinel: int = spec.UNRANKED_EVAL) -> DataFrame:
    rank = S.recode_unranked(S.fill_missing_rank("pick"), sentinel)
    return _rows(spark, data_dir).select("board_id", "row_no", rank.alias("rank"),
                                         S.negated_label(rank).alias("label"))


def keep_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drafted rows only: every row recoded to 999 (undrafted) is removed."""
    rows = _rows(spark, data_dir).select("board_id", "row_no", "player",
                                         S.fill_missing_rank("pick").alias("pick"))
    rank = S.recode_unranked(F.col("pick"), spec.UNRANKED_TREE)
    return rows.where(~rank.eqNullSafe(spec.UNRANKED_TREE) & F.col("pick").isNotNull())


def drop_all_null_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored column of college_rows with its non-null count; all-null ones are not kept."""
    college = T.read_table(spark, data_dir, "college_rows")
    return C.non_null_counts(college).drop("pos")


DEFAULT_DROP = ("draft_trades", "age_y", "class", "season", "school")


def drop_columns_checked(spark: SparkSession, data_dir: str, names: Sequence[str] = DEFAULT_DROP,
                         strict: bool = False) -> DataFrame:
    """The columns left after dropping `names` from college_rows, by stored position."""
    college = T.read_table(spark, data_dir, "college_rows")
    kept = C.drop_columns(college, names, strict)
    rows = [(i, c) for i, c in enumerate(kept.columns)]
    return spark.createDataFrame(rows, "position int, column_name string")


def normalize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rows(spark, data_dir).select("board_id", "row_no", normalize_name("player").alias("name_key"))


def search_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = T.read_table(spark, data_dir, "prospect_rows")
    names = raw.select("player").where(F.col("player").isNotNull()).distinct()
    return names.select("player", S.search_url("player").alias("url"))


def select_features(spark: SparkSession, data_dir: str, features: Sequence[str] = tuple(spec.LINEAR_FEATURES)
                    ) -> DataFrame:
    typed = T.typed_prospects(spark, data_dir)
    return typed.select("board_id", "row_no", "draft_year", *features, "pick")


def holdout_split(spark: SparkSession, data_dir: str, year: int = spec.DEFAULT_HOLDOUT) -> DataFrame:
    typed = T.typed_prospects(spark, data_dir)
    T.require_year(typed, year)
    split = F.when(F.col("draft_year") == year, "test").otherwise("train")
    return typed.select("board_id", "row_no", "draft_year", split.alias("split"))


def board_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, drafted, undrafted and international rows per board, grouped by key."""
    typed = T.typed_prospects(spark, data_dir)
    counts = typed.groupBy("board_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("pick").between(1, spec.SLOTS)).alias("n_drafted"),
        F.count_if(F.col("pick").isNull() | (F.col("pick") == 0)).alias("n_undrafted"),
        F.count_if(F.col("league").isNotNull()).alias("n_international"))
    # One row per board: a dimension that grows with the data, so let the
    # planner choose the join strategy from its size.
    boards = T.read_table(spark, data_dir, "draft_boards").select("board_id", "draft_year", "league")
    return counts.join(boards, "board_id", "left").select(
        "board_id", "draft_year", "league", "n_rows", "n_drafted", "n_undrafted", "n_international")


def feature_means(spark: SparkSession, data_dir: str) -> DataFrame:
    typed = T.typed_prospects(spark, data_dir)
    return C.column_means(typed, spec.MEAN_FILL_FEATURES, ["draft_year"])


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.null_counts(T.typed_prospects(spark, data_dir))


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.category_counts(T.typed_prospects(spark, data_dir), ["team", "pos"])


def union_cohort_files(spark: SparkSession, data_dir: str) -> DataFrame:
    main = T.read_table(spark, data_dir, "prospect_rows").withColumn("origin", F.lit("main"))
    coll = T.read_table(spark, data_dir, "college_rows").withColumn("origin", F.lit("college"))
    both = C.union_by_name([main, coll])
    return both.select("origin", "source_file", "board_id", "row_no", "player", "pick",
                       "team_x", "team", "school", "player_link")


def player_identities(typed: DataFrame) -> DataFrame:
    """Rows that share a name on their board, or a person on any board, with others, and in how many other years."""
    mark = "/Summary/"
    person = F.when(F.col("player_link").contains(mark), F.nullif(F.substring_index("player_link", mark, -1), F.lit("")))
    rows = typed.select("board_id", "row_no", "draft_year", "player", person.alias("person"))
    names = (rows.groupBy("board_id", "player").agg((F.count("*") - 1).alias("same_name")).where("same_name > 0"))
    people = (rows.where("person is not null").groupBy("person")
              .agg((F.count("*") - 1).alias("same_person"), F.count_distinct("draft_year").alias("years"))
              .where("same_person > 0"))
    found = (rows.join(names, ["board_id", "player"], "left").join(people, "person", "left")
             .where("same_name is not null or same_person is not null"))
    others = F.col("years") - F.col("draft_year").isNotNull().cast("long")
    return found.select("board_id", "row_no", "draft_year", "player",
                        *[F.coalesce(c, F.lit(0)).cast("long").alias(name) for name, c in (
                            ("same_name", F.col("same_name")), ("same_person", F.col("same_person")),
                            ("other_years", others))])


def audit_player_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored players whom a join by name would mix up, or who stand in several draft years."""
    return player_identities(T.typed_prospects(spark, data_dir))
