"""Jobs that build model inputs: category codes, gap fills, z-scores, feature
vectors, training tables, splits, samples and preference pairs."""

from __future__ import annotations

from collections.abc import Sequence
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortrank import spec
from cohortrank.functions import scalar as S
from cohortrank.operators import features as X
from cohortrank.operators.joins import salted_group_join
from cohortrank.sources import tables as T

KEY = ["board_id", "row_no"]
CODES = {"team": "team_code", "pos": "pos_code"}


def _split(typed: DataFrame, year: int) -> DataFrame:
    return typed.withColumn("split", F.when(F.col("draft_year") == year, "test").otherwise("train"))


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    typed = T.typed_prospects(spark, data_dir).select(*KEY, "team", "pos")
    coded = X.label_encode(typed, CODES)
    return coded.select(*KEY, "team_code", "pos_code")


def label_encode_unknown(spark: SparkSession, data_dir: str, year: int = spec.DEFAULT_HOLDOUT) -> DataFrame:
    typed = T.typed_prospects(spark, data_dir).select(*KEY, "draft_year", "team", "pos")
    T.require_year(typed, year)
    train = typed.where(F.col("draft_year").isNull() | (F.col("draft_year") != year)).withColumn("split", F.lit("train"))
    test = typed.where(F.col("draft_year") == year).withColumn("split", F.lit("test"))
    train, test = X.label_encode_unknown(train, test, "team", "team_code")
    train, test = X.label_encode_unknown(train, test, "pos", "pos_code")
    cols = [*KEY, "split", "team_code", "pos_code"]
    return train.select(*cols).unionByName(test.select(*cols))


def per_split_codes(typed: DataFrame, year: int) -> DataFrame:
    """Codes fitted separately on the training years and on the held-out year."""
    return X.label_encode(_split(typed, year), CODES, by=["split"])


def label_encode_per_split(spark: SparkSession, data_dir: str, year: int = spec.DEFAULT_HOLDOUT) -> DataFrame:
    typed = T.typed_prospects(spark, data_dir).select(*KEY, "draft_year", "team", "pos")
    T.require_year(typed, year)
    return per_split_codes(typed, year).select(*KEY, "split", "team_code", "pos_code")


def impute_mean(spark: SparkSession, data_dir: str, year: int = spec.DEFAULT_HOLDOUT) -> DataFrame:
    typed = T.typed_prospects(spark, data_dir)
    T.require_year(typed, year)
    filled = X.impute_mean(_split(typed, year), spec.MEAN_FILL_FEATURES, ["split"])
    return filled.select(*KEY, "split", "wt", "age", "gp", "ts_pct", "per")


SCALED_FEATURES = ["age", *spec.STAT_COLUMNS]


def impute_scaled_mean(spark: SparkSession, data_dir: str, year: int = spec.DEFAULT_HOLDOUT,
                       factor: float = 0.1) -> DataFrame:
    typed = T.typed_prospects(spark, data_dir)
    T.require_year(typed, year)
    d = _split(typed, year)
    train = d.where(F.col("split") == "train")
    fills = X.scaled_mean_fills(train, SCALED_FEATURES, factor)
    tr = X.apply_fills(train, fills, SCALED_FEATURES, "tr_")
    te = X.apply_fills(d.where(F.col("split") == "test"), fills, SCALED_FEATURES, "te_")
    cols = [*KEY, "split", "age", "ts_pct", "efg_pct", "ortg", "drtg"]
    return tr.select(*cols).unionByName(te.select(*cols))


def with_validation_part(typed: DataFrame, year: int, fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """part = train / validation (exactly ceil(fraction n) of the training years) / test."""
    train = typed.where(F.col("draft_year").isNull() | (F.col("draft_year") != year))
    flagged = X.exact_sample_flag(train, KEY, lambda n: math.ceil(fraction * n - 1e-9), seed, "_val")
    train = flagged.withColumn("part", F.when(F.col("_val"), "validation").otherwise("train")).drop("_val")
    test = typed.where(F.col("draft_year") == year).withColumn("part", F.lit("test"))
    return train.unionByName(test)


def train_validation_split(spark: SparkSession, data_dir: str, year: int = spec.DEFAULT_HOLDOUT,
                           fraction: float = 0.2, seed: int = 42) -> DataFrame:
    typed = T.typed_prospects(spark, data_dir).select(*KEY, "draft_year")
    parts = with_validation_part(typed, year, fraction, seed)
    return parts.where(F.col("part") != "test").select(*KEY, "part")


def sample_exact(spark: SparkSession, data_dir: str, year: int = spec.DEFAULT_HOLDOUT,
                 fraction: float = 0.4, seed: int = 7) -> DataFrame:
    typed = T.typed_prospects(spark, data_dir).select(*KEY, "draft_year")
    train = typed.where(F.col("draft_year").isNull() | (F.col("draft_year") != year))
    flagged = X.exact_sample_flag(train, KEY, lambda n: math.floor(n * fraction + 1e-9), seed, "_in", fraction)
    return flagged.where("_in").select(*KEY)


STANDARDIZED = ["wt", "age", "gp", "per"]


def standardize(spark: SparkSession, data_dir: str, year: int = spec.DEFAULT_HOLDOUT) -> DataFrame:
    typed = T.typed_prospects(spark, data_dir)
    T.require_year(typed, year)
    filled = X.impute_mean(_split(typed, year), spec.MEAN_FILL_FEATURES, ["split"])
    parts = with_validation_part(filled, year)
    z = X.standardize(parts, STANDARDIZED, F.col("part") == "train")
    return z.select(*KEY, "part", *STANDARDIZED)


def assemble_features(spark: SparkSession, data_dir: str, year: int = spec.DEFAULT_HOLDOUT,
                      features: Sequence[str] = ("wt", "age", "gp", "per"), bias: bool = True) -> DataFrame:
    typed = T.typed_prospects(spark, data_dir)
    filled = X.impute_mean(_split(typed, year), list(features), ["split"])
    return filled.select(*KEY, X.assemble(features, bias).alias("features"))


def append_unknown(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add one dummy row (team and pos `Unknown`, pick 999, features 0) unless a team `Unknown` exists."""
    if rows.where(F.col("team") == X.UNKNOWN).limit(1).count() > 0:
        return rows
    values = {"team": X.UNKNOWN, "pre_draft_team": X.UNKNOWN, "pos": X.UNKNOWN, "pick": spec.UNRANKED_TREE}
    values.update({f: 0 for f in features})
    dummy = rows.sparkSession.range(1).select(*[
        F.lit(values.get(f.name)).cast(f.dataType).alias(f.name) for f in rows.schema.fields])
    return rows.unionByName(dummy)


def append_unknown_row(spark: SparkSession, data_dir: str, year: int = spec.DEFAULT_HOLDOUT) -> DataFrame:
    typed = T.typed_prospects(spark, data_dir)
    train = typed.where(F.col("draft_year").isNull() | (F.col("draft_year") != year))
    out = append_unknown(train, spec.TREE_NUMERIC)
    return out.select("board_id", "row_no", "team", "pos", "pick", F.col("gp").cast("double").alias("gp"))


def neural_feature_columns(cm: str) -> dict:
    """The 23 neural inputs as columns, from raw typed values (before any fill) and a column with the height in centimetres."""
    flags = S.position_flags("pos")
    cols = {"cm": F.col(cm), "wt": F.col("wt").cast("double"), "age": F.col("age").cast("double"),
            "gp": F.col("gp").cast("double")}
    for s in spec.NEURAL_STATS:
        cols[s] = F.col(s)
    cols["ratio"] = S.ratio_with_fallback("ast_pct", "tov_pct")
    cols["bmi"] = S.body_mass_index(F.col("wt"), cm)
    for k, v in flags.items():
        cols[k] = v.cast("double")
    return cols


def neural_features(spark: SparkSession, data_dir: str) -> DataFrame:
    typed = T.typed_prospects(spark, data_dir).withColumn("cm", S.height_cm("ht"))
    cols = neural_feature_columns("cm")
    return typed.select(*KEY, F.array(*[v.cast("double") for v in cols.values()]).alias("features"))


def labelled_training_table(spark: SparkSession, data_dir: str, year: int = spec.DEFAULT_HOLDOUT,
                            preset: str = "tree") -> DataFrame:
    typed = T.typed_prospects(spark, data_dir)
    T.require_year(typed, year)
    train = typed.where(F.col("draft_year").isNull() | (F.col("draft_year") != year))
    if preset == "tree":
        train = append_unknown(train, spec.TREE_NUMERIC)
        # the dummy row must not shift the codes of the real ones, so it is coded as missing
        for c in ("team", "pos"):
            train = train.withColumn(c, F.when(F.col("board_id").isNotNull(), F.col(c)))
        coded = X.label_encode(train, CODES)
        rank = S.recode_unranked(F.col("pick"), spec.UNRANKED_TREE)
        return coded.select(*KEY, "draft_year", rank.alias("rank"), (-rank).alias("label"),
                            "team_code", "pos_code", F.lit(None).cast("double").alias("cm"))
    rank = S.recode_unranked(F.col("pick"), spec.UNRANKED_EVAL)
    return train.select(*KEY, "draft_year", rank.alias("rank"), (-rank).alias("label"),
                        F.lit(None).cast("int").alias("team_code"), F.lit(None).cast("int").alias("pos_code"),
                        S.height_cm("ht").alias("cm"))


def pairs_within_boards(rows: DataFrame, rank_col: str = "rank", unranked: int = spec.UNRANKED_TREE,
                        salts: int | str = 16, payload: Sequence[str] = ()) -> DataFrame:
    """Ordered pairs (better, worse) within a board with rank(better) < rank(worse).

    Only ranked rows can be the better side, so each row pairs with at most
    `slots` partners and the pair count grows linearly with the board. The
    ranked side (bounded per board) is copied once per salt and the join runs
    on (board, salt), so one huge board is spread over `salts` tasks. `salts` may
    name a column with a number for each board.
    """
    number = [salts] if isinstance(salts, str) else []
    better = rows.where(F.col(rank_col) < unranked).select(
        "board_id", F.col("row_no").alias("better_row_no"), F.col(rank_col).alias("_rb"),
        *[F.col(p).alias(f"b_{p}") for p in payload], *number)
    worse = rows.select("board_id", F.col("row_no").alias("worse_row_no"), F.col(rank_col).alias("_rw"),
                        *[F.col(p).alias(f"w_{p}") for p in payload], *number)
    j = salted_group_join(worse, better, ["board_id"], salts, F.xxhash64("worse_row_no"))
    return j.where(F.col("_rb") < F.col("_rw")).drop("_rb", "_rw")


ROWS_PER_SALT = 5000  # of a large board: each row makes up to 60 pairs


def preference_pairs(spark: SparkSession, data_dir: str, year: int = spec.DEFAULT_HOLDOUT) -> DataFrame:
    typed = T.typed_prospects(spark, data_dir)
    train = typed.where(F.col("draft_year").isNull() | (F.col("draft_year") != year))
    rows = train.select(*KEY, S.recode_unranked(F.col("pick"), spec.UNRANKED_TREE).alias("rank"))
    sizes = T.read_table(spark, data_dir, "prospect_rows").groupBy("board_id").agg(F.count("*").alias("n"))
    # at most one row per ROWS_PER_SALT stored ones
    large = sizes.where(F.col("n") >= ROWS_PER_SALT).select("board_id", F.floor(F.col("n") / ROWS_PER_SALT + 1).alias("salts"))
    rows = rows.join(F.broadcast(large), "board_id", "left").withColumn("salts", F.coalesce("salts", F.lit(1)))
    return pairs_within_boards(rows, salts="salts").select("board_id", "better_row_no", "worse_row_no")
