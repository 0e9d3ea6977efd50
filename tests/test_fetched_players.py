"""Jobs that join listed players with their profile pages, on made-up pages."""

import pytest
from pyspark.sql import functions as F

from cohortrank import spec
from cohortrank.plans import cleaning, linear, pages, presets
from cohortrank.sources import tables as T


def _table(rows, head=("Pick", "Player", "Class")):
    cells = "".join("<tr>" + "".join(f"<td>{c}</td>" for c in r) + "</tr>" for r in rows)
    return f"<table><thead><tr>{''.join(f'<th>{h}</th>' for h in head)}</tr></thead><tbody>{cells}</tbody></table>"


def _profile(points):
    return ("<div id='tabs_ncaa_reg-4'><table><thead><tr><th>Season</th><th>PER</th></tr></thead><tbody></tbody>"
            f"<tfoot><tr><th>CAREER</th><th>{points}</th></tr></tfoot></table></div>")


@pytest.fixture(scope="module")
def site(spark, tmp_path_factory):
    """A board with two players of one name, one whose page failed, one never fetched and two without link."""
    def link(name, number):
        return f"<a href='/player/x/Summary/{number}'>{name}</a>"

    html = (_table([(1, link("Al Bo", 1), "Sr"), (2, link("Al Bo", 2), "Jr")])
            + _table([(31, link("Cy", 3), "Sr"), (32, link("Di", 4), "Sr")])
            + _table([("Ed-Fo Gu", "Sr"), ("Hal", "Sr"), (" ", "Sr")], ("Player", "Class")))
    folder = tmp_path_factory.mktemp("site")
    url = spec.SITE_BASE + "/player/x/Summary/"
    stamp = F.lit("2016-07-01").cast("timestamp")
    for name, rows, schema in (
            ("listing_pages", [(1, 7, "u", html)], "page_id long, board_id long, url string, html string"),
            ("profile_pages", [(11, url + "1", _profile("20.5")), (12, url + "2", _profile("9")), (13, url + "3", None)],
             "page_id long, url string, html string"),
            ("search_pages", [(21, "Hal", spec.SITE_BASE + "/search?q=Hal", "")],
             "page_id long, query_name string, url string, html string"),
            ("draft_boards", [(7, 2016), (7, 2016)], "board_id long, draft_year int")):
        spark.createDataFrame(rows, schema).withColumn("fetched_at", stamp).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_two_players_of_one_name_match_each_other(spark, site):
    rows = pages.enrich_listing_by_name(spark, site).collect()
    same = sorted((r.row_no, r.n_matches, r.stats["PER"]) for r in rows if r.player == "Al Bo")
    assert same == [(0, 2, "20.5"), (0, 2, "9"), (1, 2, "20.5"), (1, 2, "9")]
    assert {r.player: r.n_matches for r in rows if r.player != "Al Bo"} == {"Cy": 1, "Di": 0, "Ed-Fo Gu": 0, "Hal": 0, "": 0}


def test_attached_pages(spark, site):
    got = {(r.table_no, r.row_no): (r.profile_page_id, r.has_html) for r in pages.attach_profile_pages(spark, site).collect()}
    assert got == {(0, 0): (11, True), (0, 1): (12, True), (1, 0): (13, False), (1, 1): (None, None),
                   (2, 0): (None, None), (2, 1): (None, None), (2, 2): (None, None)}


def test_pages_still_to_fetch(spark, site):
    got = {(r.kind, r.url.removeprefix(spec.SITE_BASE), r.reason, r.n_rows) for r in pages.pages_to_fetch(spark, site).collect()}
    assert got == {("profile", "/player/x/Summary/3", "failed", 1), ("profile", "/player/x/Summary/4", "missing", 1),
                   ("search", "/search?q=Ed+Fo+Gu", "missing", 1)}


def test_cohort_table_has_links_and_undrafted_picks(spark, site):
    rows = {(r.table_no, r.row_no): r for r in pages.build_cohort_table(spark, site).collect()}
    assert len(rows) == 7 and rows[0, 0].player_link == "/player/x/Summary/1"
    assert (rows[0, 0].Pick, rows[0, 0].PER, rows[2, 1].Pick, rows[2, 1].PER) == ("1", "20.5", "0", None)


def test_shared_names_and_persons(spark):
    typed = spark.createDataFrame(
        [(1, 0, 2010, "A", "/player/a/Summary/5"), (1, 1, 2010, "A", "/player/a/Summary/6"),
         (2, 0, 2011, "A", "/player/a/Summary/5"), (3, 0, None, "B", "/player/b/Summary/5"),
         (3, 1, 2012, "C", "/player/c/Summary/"), (3, 2, 2012, None, None), (3, 3, 2012, None, None)],
        "board_id long, row_no int, draft_year int, player string, player_link string")
    got = {(r.board_id, r.row_no): (r.same_name, r.same_person, r.other_years)
           for r in cleaning.player_identities(typed).collect()}
    assert got == {(1, 0): (1, 2, 1), (1, 1): (1, 0, 0), (2, 0): (0, 2, 1), (3, 0): (0, 2, 2)}


def test_fetched_boards_do_not_learn_from_picks(spark, small_dir):
    rows = pages.rank_fetched_boards(spark, small_dir)
    assert rows.count() == rows.select("board_id", "table_no", "row_no").distinct().count() > 0
    with pytest.raises(ValueError, match="2018"):
        pages.rank_fetched_boards(spark, small_dir, 2018)


def test_errors_by_segment_cover_every_row(spark, small_dir):
    rows = linear.pick_error_by_segment(spark, small_dir).collect()
    totals = {s: sum(r.n for r in rows if r.segment == s) for s in ("outcome", "origin", "position")}
    assert set(totals.values()) == {T.typed_prospects(spark, small_dir).where("draft_year is not null").count()}
    assert all(abs(r.bias) <= r.mean_error for r in rows)


def test_last_round_of_the_curve_is_the_preset(spark, small_dir):
    curve = presets.boosting_curve(spark, small_dir, rounds=2).collect()
    whole = presets.rank_pairwise(spark, small_dir, rounds=2).agg(F.avg("error")).first()[0]
    assert {r["round"] for r in curve} == {1, 2}
    assert [r.avg_error for r in curve if r["round"] == 2] == [pytest.approx(whole)]
