"""Reading the stored tables and typing the cohort rows.

Stored cohort rows are text exactly as read from the yearly files. The typed
cohort table keeps one version per board row and casts every column
explicitly; nothing here relies on schema inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortrank import spec
from cohortrank.functions import scalar as S

KEY = ["board_id", "row_no"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored table of a data folder (`<data_dir>/<name>.parquet`)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def latest_version(df: DataFrame, keys=KEY, order=("loaded_at", "player")) -> DataFrame:
    """One row per key: the version with the greatest `order` columns.

    Identical repeats collapse; differing copies keep the latest load, ties to
    the greater player. Planned as a top-1 per key: a partial limit runs before
    the shuffle (map-side dedup), and columns the caller does not use are
    pruned from the scan.
    """
    order = [c for c in order if c in df.columns]
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    return df.withColumn("_version", F.row_number().over(w)).where(F.col("_version") == 1).drop("_version")


def _typed_common(rows: DataFrame) -> dict:
    cols = {
        "board_id": F.col("board_id"),
        "row_no": F.col("row_no"),
        "draft_year": S.year_from_filename("source_file"),
        "pick": S.fill_missing_rank("pick"),
        "player": F.col("player"),
    }
    return cols


def type_prospect_rows(rows: DataFrame) -> DataFrame:
    """Typed main cohort rows from deduplicated stored rows, plus a `quarantine` reason column.

    `quarantine` is null for clean rows, else the reasons the row is set aside
    (unreadable year, or wt, age_x or pick not an integer); the row itself
    still appears with that value null.
    """
    c = _typed_common(rows)
    c.update({
        "team": F.col("team_x"),
        "pos": F.col("pos"),
        "ht": F.col("ht"),
        "wt": S.parse_int("wt"),
        "age": S.parse_int("age_x"),
        "pre_draft_team": F.col("pre_draft_team"),
        "nationality": F.col("nationality"),
        "player_link": F.col("player_link"),
        "league": F.col("league"),
        "gp": S.parse_int("gp"),
        "gs": S.parse_int("gs"),
    })
    for s in spec.STAT_COLUMNS:
        c[s] = S.parse_decimal(s)
    c["loaded_at"] = F.col("loaded_at").cast("timestamp")
    c["quarantine"] = _reasons([
        (c["draft_year"].isNull(), "unreadable year"),
        (S.is_bad_parse("wt", c["wt"]) | F.col("wt").isNull(), "wt not an integer"),
        (S.is_bad_parse("age_x", c["age"]) | F.col("age_x").isNull(), "age_x not an integer"),
        (c["pick"].isNull(), "pick not an integer"),
    ])
    return rows.select(*[v.alias(k) for k, v in c.items()])


def type_college_rows(rows: DataFrame) -> DataFrame:
    """Typed college cohort rows; `age_y` and `class`, which never hold a value, are left out."""
    c = _typed_common(rows)
    c.update({
        "team": F.col("team"),
        "draft_trades": F.col("draft_trades"),
        "pos": F.col("pos"),
        "ht": F.col("ht"),
        "wt": S.parse_int("wt"),
        "age": S.parse_int("age_x"),
        "school": F.col("school"),
        "season": F.col("season"),
        "gp": S.parse_int("gp"),
    })
    for s in spec.STAT_COLUMNS:
        c[s] = S.parse_decimal(s)
    c["quarantine"] = _reasons([
        (c["draft_year"].isNull(), "unreadable year"),
        (S.is_bad_parse("wt", c["wt"]) | F.col("wt").isNull(), "wt not an integer"),
        (S.is_bad_parse("age_x", c["age"]) | F.col("age_x").isNull(), "age_x not an integer"),
        (c["pick"].isNull(), "pick not an integer"),
    ])
    return rows.select(*[v.alias(k) for k, v in c.items()])


def _reasons(pairs) -> F.Column:
    parts = [F.when(cond, F.lit(text)) for cond, text in pairs]
    joined = F.concat_ws("; ", *parts)
    return F.when(joined != "", joined)


def prospects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed main cohort rows, one per (board_id, row_no), with the quarantine column."""
    return type_prospect_rows(latest_version(read_table(spark, data_dir, "prospect_rows")))


def typed_prospects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed main cohort rows without the quarantine column."""
    return prospects(spark, data_dir).drop("quarantine")


def college(spark: SparkSession, data_dir: str) -> DataFrame:
    return type_college_rows(latest_version(read_table(spark, data_dir, "college_rows")))


def require_year(df: DataFrame, year: int, what: str = "rows") -> None:
    """Fail, naming the year, when no row has draft_year == year."""
    if df.where(F.col("draft_year") == year).limit(1).count() == 0:
        raise ValueError(f"no {what} for draft year {year}")
