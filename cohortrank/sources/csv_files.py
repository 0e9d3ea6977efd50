"""The yearly cohort files as they are delivered: headed CSV files named for their draft year.

`all_players_career_stats_2016.csv` may be one file or, as Spark writes it, a folder of
parts. The year stands only in the name. Each file's own header says where its columns
are, so files of different years may order them differently.
"""

from __future__ import annotations

import re
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortrank import spec
from cohortrank.sources import tables as T

PREFIX = "all_players_career_stats"
TEXT_COLUMNS = ["board_id", "row_no", "pick", "player", "team_x", "pos", "ht", "wt", "age_x", "pre_draft_team", "nationality",
                "player_link", "league", "gp", "gs", *spec.STAT_COLUMNS, "loaded_at"]
# Text comes back as it was, with outer white space and line breaks; an empty field is null.
CSV_TEXT = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true", "lineSep": "\n", "enforceSchema": "false",
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "nullValue": "", "emptyValue": ""}


def yearly_files(spark: SparkSession, folder: str, prefix: str = PREFIX, years: Collection[int] | None = None) -> dict[str, str]:
    """Name and path of each file `<prefix>_<year>.csv` in a folder, by name; only those of `years` if given."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    named = {f.getPath().getName(): f.getPath().toString() for f in found}
    year = {name: re.fullmatch(rf"{re.escape(prefix)}_([0-9]+)\.csv", name) for name in named}
    return {name: named[name] for name in sorted(named)
            if year[name] and (years is None or int(year[name][1]) in years)}


def read_yearly_files(spark: SparkSession, folder: str, columns: Collection[str], prefix: str = PREFIX,
                      years: Collection[int] | None = None) -> DataFrame:
    """The text of `columns` in all files of a folder, with the file's name as `source_file`.

    Files of other years than `years` are not read. A file that lacks a column fails the job.
    """
    parts = []
    for name, path in yearly_files(spark, folder, prefix, years).items():
        rows = spark.read.options(**CSV_TEXT).csv(path)
        lacks = [c for c in columns if c not in rows.columns]
        if lacks:
            raise ValueError(f"{name} lacks the columns {', '.join(lacks)}")
        parts.append(rows.select(*columns, F.lit(name).alias("source_file")))
    if not parts:
        raise ValueError(f"no file {prefix}_<year>.csv in {folder}" + ("" if years is None else f" for {sorted(years)}"))
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.union(part)
    return rows


def scan_cohort_files(spark: SparkSession, folder: str, years: Collection[int] | None = None) -> DataFrame:
    """The typed cohort rows in the yearly CSV files of a folder: the latest version of each board row."""
    rows = read_yearly_files(spark, folder, TEXT_COLUMNS, years=years)
    rows = rows.withColumns({"board_id": F.col("board_id").cast("long"), "row_no": F.col("row_no").cast("int"),
                             "loaded_at": F.col("loaded_at").cast("timestamp")})
    return T.type_prospect_rows(T.latest_version(rows)).drop("quarantine")
