"""Page extraction on made-up pages, file round trips and job-level checks."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from cohortrank.plans import cleaning, pages
from cohortrank.sources import csv_files
from cohortrank.sources import tables as T

# Made-up listing page: an entity, an unclosed cell, a row without cells, a
# row without an anchor, and a fourth table that must be ignored.
LISTING = (
    "<html><body><table><thead><tr><th>Pick</th><th>Player</th><th>Class</th></tr></thead><tbody>"
    "<tr><td>1</td><td><a href='/player/A-B/Summary/1'> Ann  B </a></td><td>1996 DOB</td></tr>"
    "<tr></tr><tr><td>2<td>Cy &amp; Di</td><td>Sr</td></tr></tbody></table>"
    "<table><thead><tr><th>Pick</th><th>Player</th><th>Class</th></tr></thead><tbody>"
    "<tr><td>31</td><td><a href='/player/E-F/Summary/2'>Ed</a></td><td>Jr</td></tr></tbody></table>"
    "<table><thead><tr><th>Player</th><th>Class</th></tr></thead><tbody>"
    "<tr><td><a href='/player/G/Summary/3'>Gus</a></td><td>So</td></tr></tbody></table>"
    "<table><thead><tr><th>X</th></tr></thead><tbody><tr><td>x</td></tr></tbody></table></body></html>"
)
SHORT = "<html><table><thead><tr><th>A</th></tr></thead><tbody><tr><td>1</td></tr></tbody></table></html>"
COLLEGE = ("<div id='tabs_ncaa_reg-4'><table><thead><tr><th>Season</th><th>GP</th><th>GP</th></tr></thead>"
           "<tbody><tr><td>2015-16</td><td>3</td><td>4</td></tr></tbody>"
           "<tfoot><tr><th>CAREER</th><th>9</th><th>10</th></tr></tfoot></table></div>")


def test_records_look_for_their_table_once(spark):
    profiles = spark.createDataFrame([(1, "u", COLLEGE)], "page_id long, url string, html string")
    plan = pages.career_totals_frame(profiles)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count(pages.COLLEGE_DIV) == 1


def test_listing_rows_and_links(spark):
    pages_df = spark.createDataFrame(
        [(1, 10, "2016-01-01 00:00:00", LISTING), (1, 9, "2015-01-01 00:00:00", SHORT),
         (2, 11, "2016-01-01 00:00:00", SHORT)],
        "board_id long, page_id long, fetched_at string, html string").withColumn(
        "fetched_at", F.col("fetched_at").cast("timestamp"))
    rows = pages.listing_rows_frame(pages_df).orderBy("table_no", "row_no").collect()
    assert [(r.table_no, r.row_no) for r in rows] == [(0, 0), (0, 1), (1, 0), (2, 0)]
    assert rows[1].cells["Player"] == "Cy & Di"
    bad = {(r.board_id, r.page_id) for r in pages.bad_listing_pages(pages.listing_tables(pages_df)).collect()}
    assert bad == {(2, 11)}
    links = pages.player_links_frame(pages_df).orderBy("table_no", "row_no").collect()
    assert [(r.player, r.player_link) for r in links] == [
        ("Ann  B", "/player/A-B/Summary/1"), ("Cy & Di", None), ("Ed", "/player/E-F/Summary/2"),
        ("Gus", "/player/G/Summary/3")]
    seg = {(r.table_no, r.row_no): r.segment for r in pages.split_frame(pages.listing_rows_frame(pages_df)).collect()}
    assert seg[(0, 0)] == "international" and seg[(0, 1)] == "college"


def test_career_totals_last_header_wins(spark):
    df = spark.createDataFrame([(1, "u", COLLEGE), (2, "v", None), (3, "w", SHORT)], "page_id long, url string, html string")
    got = {r.page_id: r.stats for r in pages.career_totals_frame(df).collect()}
    assert got[1] == {"Season": "CAREER", "GP": "10"}
    assert got[2] == {} and got[3] == {}


def test_season_row_first_match(spark):
    def page(seasons):
        rows = "".join(f"<tr><td>{s}</td><td>1</td></tr>" for s in seasons)
        return ("<div id='tabs_international_reg-4'><table><thead><tr><th>Season</th><th>GP</th></tr></thead>"
                f"<tbody>{rows}</tbody></table></div>")
    prof = spark.createDataFrame(
        [(1, "https://hoops.example.net/player/a", page(["2014-15", "2015-16", "2016-17"])),
         (2, "https://hoops.example.net/player/b", page(["2016-17", "2015-16", "2014-15"]))],
        "page_id long, url string, html string")
    boards = spark.createDataFrame([("player/a", 1, 2016), ("player/b", 1, 2016)], "path string, board_id long, draft_year int")
    got = {r.page_id: r.season for r in pages.season_stats_frame(prof, boards).collect()}
    assert got == {1: "2015-16", 2: "2016-17"}


def test_strict_drop(spark, small_dir):
    with pytest.raises(ValueError, match="nope"):
        cleaning.drop_columns_checked(spark, small_dir, ["nope"], strict=True)
    names = [r.column_name for r in cleaning.drop_columns_checked(spark, small_dir, ["nope", "season"]).collect()]
    assert "season" not in names and "school" in names


def test_gaps_in_listed_picks(spark):
    rows = "<tr><td>{}</td><td>x</td></tr>"
    table = "<table><thead><tr><th>Pick</th><th>Player</th></tr></thead><tbody>{}</tbody></table>"
    html = table.format(rows.format(1) + rows.format(" 3 ") + rows.format("") + rows.format("x")) + table.format(
        rows.format(3) + rows.format(6) + rows.format(9)) + table.format(rows.format("") + rows.format(3))
    stored = spark.createDataFrame([(1, 10, "2016-01-01", html), (1, 9, "2015-01-01", SHORT), (2, 11, "2016-01-01", SHORT),
                                    (3, 12, "2016-01-01", table.format("") * 3)],
                                   "board_id long, page_id long, fetched_at string, html string")
    boards = spark.createDataFrame([(1, 6), (2, 2)], "board_id long, slots int")
    got = [tuple(r) for r in pages.listed_pick_gaps(pages.listing_tables(stored), boards).orderBy("board_id").collect()]
    assert got == [(1, 6, False, 3, [2, 4, 5], [3]), (2, 2, True, 0, [1, 2], []), (3, 60, False, 0, list(range(1, 61)), [])]


def test_picks_that_are_no_integers_are_counted(spark, tmp_path):
    rows = [(1, i, p) for i, p in enumerate(["1", " 2", "x", None, "", "1.5"])]
    spark.createDataFrame(rows, "board_id long, row_no int, pick string").withColumns(
        {"player": F.lit("p"), "loaded_at": F.lit("2016")}).write.parquet(f"{tmp_path}/prospect_rows.parquet")
    counted = Observation()
    got = {r.row_no: r.pick for r in cleaning.fill_missing_pick(spark, str(tmp_path), counted).collect()}
    assert got == {0: 1, 1: 2, 2: None, 3: 0, 4: 0, 5: None} and counted.get["bad"] == 2


def test_yearly_files_by_header_and_year(spark, tmp_path):
    # made-up files; their columns stand in different orders
    def write(name, columns, *lines):
        (tmp_path / name).write_text("\n".join([",".join(columns), *lines]) + "\n", encoding="utf-8")

    others = [c for c in csv_files.TEXT_COLUMNS if c not in ("board_id", "row_no", "player", "pick", "loaded_at")]
    nothing = "," * (len(others) - 1)
    write("all_players_career_stats_2016.csv", ["board_id", "row_no", "player", "pick", "loaded_at", *others],
          f'1,1," Jo ""J"" Doe, Jr.\nII ",3,2016-07-01 00:00:00.000001,{nothing}',
          f"1,1,old,4,2016-07-01 00:00:00,{nothing}")
    write("all_players_career_stats_2017.csv", [*others, "extra", "loaded_at", "pick", "player", "row_no", "board_id"],
          f"{nothing},e,2017-07-01 00:00:00,,É,2,1")
    write("all_players_career_stats_2018.csv", ["board_id", "row_no"], "1,5")
    write("college_players_career_stats_2016.csv", ["board_id"], "9")
    got = csv_files.scan_cohort_files(spark, str(tmp_path), [2016, 2017]).orderBy("row_no").collect()
    assert [(r.board_id, r.row_no, r.draft_year, r.pick, r.player) for r in got] == [
        (1, 1, 2016, 3, ' Jo "J" Doe, Jr.\nII '), (1, 2, 2017, 0, "É")]
    assert got[0].loaded_at.microsecond == 1 and got[0].team is None
    one = csv_files.scan_cohort_files(spark, str(tmp_path), [2017])
    assert one.count() == 1 and [f.rsplit("/", 1)[1] for f in one.inputFiles()] == ["all_players_career_stats_2017.csv"]
    with pytest.raises(ValueError, match="all_players_career_stats_2018.csv lacks the columns pick"):
        csv_files.scan_cohort_files(spark, str(tmp_path))
    with pytest.raises(ValueError, match="2015"):
        csv_files.scan_cohort_files(spark, str(tmp_path), [2015])
