"""Jobs over fetched pages: listing rows, player links, profile statistics,
search hits, and the cohort table assembled from them.

Re-aimed from one request per page to one pass over a table of fetched pages.
Each page is parsed once; HTML is never shuffled — only the extracted rows
are joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortrank import spec
from cohortrank.functions import scalar as S
from cohortrank.operators import columns as C
from cohortrank.operators import ranking as R
from cohortrank.plans import linear as LP
from cohortrank.plans.workspace import cut_lineage, job_path
from cohortrank.sources import html as H
from cohortrank.sources import tables as T

COLLEGE_DIV = "tabs_ncaa_reg-4"
INTERNATIONAL_DIV = "tabs_international_reg-4"
N_TABLES = 3
ROW_KEY = ["board_id", "table_no", "row_no"]
# page headers of the linear preset's statistics
LINEAR_HEADERS = {"ts_pct": "TS%", "efg_pct": "eFG%", "orb_pct": "ORB%", "drb_pct": "DRB%", "trb_pct": "TRB%",
                  "ortg": "ORtg", "drtg": "DRtg"}


def latest_listing_pages(pages: DataFrame) -> DataFrame:
    """Per board, the page with the greatest fetched_at (ties: greater page_id)."""
    w = Window.partitionBy("board_id").orderBy(F.col("fetched_at").desc(), F.col("page_id").desc())
    return pages.withColumn("_n", F.row_number().over(w)).where("_n = 1").drop("_n")


def _kept_rows(t):
    return F.filter(t.getField("body"), lambda r: r.getField("n_td") > 0)


def listing_tables(pages: DataFrame) -> DataFrame:
    """(board_id, page_id, status, tables) for the latest page of each board.

    status is null for a good page, else why its rows are withheld: fewer than
    three tables, or a kept row whose cell count differs from its header count.
    """
    # parsed where it is read: only extracted tables are moved to find the latest page
    p = latest_listing_pages(pages.select("board_id", "page_id", "fetched_at", H.parsed("html").alias("page")))
    tables = F.slice(p["page"].getField("tables"), 1, N_TABLES)
    short = F.size(p["page"].getField("tables")) < N_TABLES
    mismatch = F.exists(tables, lambda t: F.exists(
        _kept_rows(t), lambda r: F.size(r.getField("cells")) != F.size(t.getField("head"))))
    status = (F.when(p["page"].isNull(), "unparsable page")
              .when(short, "fewer than three tables")
              .when(mismatch, "cell count differs from header count"))
    return p.select("board_id", "page_id", status.alias("status"), tables.alias("tables"))


def listing_row_cells(tables: DataFrame) -> DataFrame:
    """One row per kept body row of the first three tables of good pages, from `listing_tables`:
    board_id, page_id, table_no, row_no, head, cells (array of cell structs)."""
    t = tables.where(F.col("status").isNull())
    t = t.select("board_id", "page_id", F.posexplode("tables").alias("table_no", "t"))
    rows = t.select("board_id", "page_id", F.col("table_no").cast("int").alias("table_no"),
                    F.col("t.head").alias("head"), F.posexplode(_kept_rows(F.col("t"))).alias("row_no", "r"))
    return rows.select("board_id", "page_id", "table_no", F.col("row_no").cast("int").alias("row_no"),
                       "head", F.col("r.cells").alias("cells"))


def bad_listing_pages(tables: DataFrame) -> DataFrame:
    return tables.where(F.col("status").isNotNull()).select("board_id", "page_id", "status")


def listing_rows_frame(pages: DataFrame) -> DataFrame:
    return listing_rows(listing_tables(pages))


def listing_rows(tables: DataFrame) -> DataFrame:
    """The rows of good pages from `listing_tables`, with their cells by header."""
    rows = listing_row_cells(tables)
    cells = H.header_map(F.col("head"), F.transform("cells", lambda c: c.getField("text")))
    return rows.select("board_id", "page_id", "table_no", "row_no", cells.alias("cells"))


def _player_cell():
    """The cell that holds the player: cell 1, or cell 0 in the third table; null in a row too short."""
    return F.get(F.col("cells"), F.when(F.col("table_no") == 2, 0).otherwise(1))


def _player_and_link(cell):
    anchor = cell.getField("has_anchor")
    return (F.when(anchor, cell.getField("anchor_text")).otherwise(cell.getField("text")).alias("player"),
            F.when(anchor, cell.getField("href")).alias("player_link"))


def player_links_frame(pages: DataFrame) -> DataFrame:
    """Display name and link from the player cell."""
    rows = listing_row_cells(listing_tables(pages)).withColumn("_c", _player_cell()).where(F.col("_c").isNotNull())
    return rows.select("board_id", "table_no", "row_no", *_player_and_link(F.col("_c")))


def listed_players(pages: DataFrame) -> DataFrame:
    """All that a listing tells of each row, from one pass over the pages, checkpointed for use in several joins:
    its cells by header, player, link, segment, and whether it has a player cell."""
    cells = H.header_map(F.col("head"), F.transform("cells", lambda c: c.getField("text")))
    rows = listing_row_cells(listing_tables(pages)).withColumn("_c", _player_cell()).select(
        *ROW_KEY, cells.alias("cells"), *_player_and_link(F.col("_c")), F.col("_c").isNotNull().alias("has_player"))
    return cut_lineage(rows.withColumn("segment", _segment(F.col("cells"))))


def extract_listing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing rows of the latest page per board; withheld pages are written to a bad-page report."""
    tables = cut_lineage(listing_tables(T.read_table(spark, data_dir, "listing_pages")))  # pages are parsed once for both
    bad_listing_pages(tables).write.mode("overwrite").parquet(job_path(spark, "extract_listing_rows", data_dir, "bad_pages"))
    return listing_rows(tables)


def listed_pick_gaps(tables: DataFrame, boards: DataFrame) -> DataFrame:
    """Per board with a listing page: picks from 1 to its slots that no row shows or several do, and drafted rows without one.

    `tables` comes from `listing_tables`. A bad page shows no pick, so all are missing."""
    slots = boards.groupBy("board_id").agg(F.max("slots").alias("slots"))
    pages = tables.join(slots, "board_id", "left").select(
        "board_id", F.coalesce("slots", F.lit(spec.SLOTS)).alias("slots"), F.col("status").isNotNull().alias("bad_page"))
    pick = S.parse_int(F.try_element_at("cells", F.lit("Pick")))
    rows = listing_rows(tables).select("board_id", "table_no", pick.alias("pick")).join(pages, "board_id")
    shown = F.when(F.col("pick").between(1, F.col("slots")), F.col("pick"))
    counts = rows.groupBy("board_id", shown.alias("pick")).agg(
        F.count("*").alias("n"), F.count_if(F.col("table_no") < 2).alias("drafted"))
    found = counts.groupBy("board_id").agg(
        F.collect_list("pick").alias("seen"), F.array_sort(F.collect_list(F.when(F.col("n") > 1, F.col("pick")))).alias("repeated"),
        F.sum(F.when(F.col("pick").isNull(), F.col("drafted"))).alias("n_unread"))
    none = F.array().cast("array<int>")
    every = F.when(F.col("slots") > 0, F.sequence(F.lit(1), "slots")).otherwise(none)
    return pages.join(found, "board_id", "left").select(
        "board_id", "slots", "bad_page", F.coalesce("n_unread", F.lit(0)).alias("n_unread"),
        F.array_except(every, F.coalesce("seen", none)).alias("missing"), F.coalesce("repeated", none).alias("repeated"))


def audit_listed_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Picks that the latest listing pages lost or show twice, per board."""
    return listed_pick_gaps(listing_tables(T.read_table(spark, data_dir, "listing_pages")),
                            T.read_table(spark, data_dir, "draft_boards"))


def extract_player_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return player_links_frame(T.read_table(spark, data_dir, "listing_pages"))


def profile_urls_frame(links: DataFrame) -> DataFrame:
    return links.select("board_id", "table_no", "row_no", S.profile_url("player_link").alias("url"))


def profile_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile_urls_frame(extract_player_links(spark, data_dir))


def _segment(cells):
    intl = F.coalesce(F.element_at(cells, F.lit("Class")).contains("DOB"), F.lit(False))
    return F.when(intl, "international").otherwise("college")


def split_frame(rows: DataFrame) -> DataFrame:
    return rows.select(*ROW_KEY, _segment(F.col("cells")).alias("segment"))


def split_international(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_frame(listing_rows_frame(T.read_table(spark, data_dir, "listing_pages")))


# --- profile pages -------------------------------------------------------

def _first_table_in(page, div_id: str):
    tables = F.filter(page.getField("tables"), lambda t: F.array_contains(t.getField("divs"), div_id))
    return F.get(tables, 0)


def _record(head, values, ok):
    """`values` by header where both are there and of one length, else an empty map."""
    ok = ok & (F.size(head) > 0) & (F.size(head) == F.size(values))
    empty = F.create_map().cast("map<string,string>")
    return F.when(F.coalesce(ok, F.lit(False)), H.header_map(head, values)).otherwise(empty)


def _career_record(table):
    def record(table):
        foot = F.get(table.getField("foot"), 0)
        return _record(table.getField("head"), foot, table.isNotNull() & foot.isNotNull())

    return H.once(table, record)


def career_totals_frame(profiles: DataFrame) -> DataFrame:
    """Footer (career) row of the first table in the college block, keyed by headers."""
    p = profiles.select("page_id", "url", H.parsed("html").alias("page"))
    return p.select("page_id", "url", _career_record(_first_table_in(F.col("page"), COLLEGE_DIV)).alias("stats"))


def extract_career_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return career_totals_frame(T.read_table(spark, data_dir, "profile_pages"))


def _page_path(url):
    """The path of a profile address after the site base, leading slashes removed."""
    base = spec.SITE_BASE.rstrip("/")
    rest = F.when(F.col(url).startswith(base), F.expr(f"substring({url}, {len(base) + 1})"))
    return F.regexp_replace(rest, r"^/+", "")


def page_boards(spark: SparkSession, data_dir: str) -> DataFrame:
    """(path, board_id, draft_year) for every link on the latest listing page of each board."""
    links = extract_player_links(spark, data_dir).where(F.col("player_link").isNotNull())
    paths = links.select("board_id", F.regexp_replace("player_link", r"^/+", "").alias("path")).distinct()
    boards = T.read_table(spark, data_dir, "draft_boards").select("board_id", "draft_year")
    return paths.join(boards, "board_id", "left")


def _season_record(table, year):
    """Season and statistics of the first body row, in page order, whose first cell contains year - 1 or year."""
    def matches(r):
        first = F.get(r.getField("cells"), 0).getField("text")
        return F.coalesce(first.contains((year - 1).cast("string")) | first.contains(year.cast("string")), F.lit(False))

    row = F.get(F.filter(_kept_rows(table), matches), 0)
    texts = F.transform(row.getField("cells"), lambda c: c.getField("text"))
    return F.get(texts, 0), H.once(texts, lambda texts: _record(table.getField("head"), texts, texts.isNotNull()))


def season_stats_frame(profiles: DataFrame, boards_of_pages: DataFrame) -> DataFrame:
    """The season of each page and board that links to it; pages are parsed before the join, which moves one table each."""
    p = profiles.select("page_id", _page_path("url").alias("path"), H.parsed("html").alias("page"))
    p = p.select("page_id", "path", _first_table_in(F.col("page"), INTERNATIONAL_DIV).alias("table"))
    j = p.join(boards_of_pages.withColumn("draft_year", F.col("draft_year").cast("int")), "path", "inner")
    season, stats = _season_record(F.col("table"), F.col("draft_year"))
    return j.select("page_id", "board_id", "draft_year", season.alias("season"), stats.alias("stats"))


def extract_season_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    profiles = T.read_table(spark, data_dir, "profile_pages")
    return season_stats_frame(profiles, page_boards(spark, data_dir))


def find_profile_link(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = T.read_table(spark, data_dir, "search_pages")
    hrefs = H.parsed("html").getField("hrefs")
    hit = F.get(F.filter(hrefs, lambda h: h.startswith("/player/") & h.contains("/Summary/")), 0)
    return pages.select("page_id", "query_name", F.concat(F.lit(spec.SITE_BASE), hit).alias("profile_url"))


def attached_pages_frame(links: DataFrame, profiles: DataFrame) -> DataFrame:
    """Each listed row with its profile page (latest fetch per address), or null."""
    urls = profile_urls_frame(links)
    w = Window.partitionBy("url").orderBy(F.col("fetched_at").desc(), F.col("page_id").desc())
    latest = (profiles.select("page_id", "url", "fetched_at", F.col("html").isNotNull().alias("has_html"))
              .withColumn("_n", F.row_number().over(w)).where("_n = 1").drop("_n", "fetched_at"))
    j = urls.join(latest, "url", "left")
    out = j.select("board_id", "table_no", "row_no", F.col("page_id").alias("profile_page_id"), "has_html")
    return links.join(out, ["board_id", "table_no", "row_no"], "left").select(
        "board_id", "table_no", "row_no", "player_link", "profile_page_id", "has_html")


def attach_profile_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return attached_pages_frame(extract_player_links(spark, data_dir),
                                T.read_table(spark, data_dir, "profile_pages"))


def board_years(boards: DataFrame) -> DataFrame:
    """Each board once, with its draft year."""
    return boards.groupBy("board_id").agg(F.max("draft_year").cast("int").alias("draft_year"))


def latest_profiles(profiles: DataFrame) -> DataFrame:
    """Per address the latest fetched page: its career record and its table of international seasons."""
    p = profiles.select("page_id", "url", "fetched_at", H.parsed("html").alias("page"))
    p = p.select("page_id", "url", "fetched_at",
                 _career_record(_first_table_in(F.col("page"), COLLEGE_DIV)).alias("career"),
                 _first_table_in(F.col("page"), INTERNATIONAL_DIV).alias("seasons"))
    w = Window.partitionBy("url").orderBy(F.col("fetched_at").desc(), F.col("page_id").desc())
    return p.withColumn("_n", F.row_number().over(w)).where("_n = 1").drop("_n", "fetched_at")


def profile_stats_by_row(listed: DataFrame, profiles: DataFrame, boards: DataFrame) -> DataFrame:
    """Per listed row with a profile page: its statistics record (career totals for
    college players, the season of the draft year for internationals)."""
    rows = (listed.where("has_player").select(*ROW_KEY, "player", "segment", S.profile_url("player_link").alias("url"))
            .join(board_years(boards), "board_id", "left"))
    j = rows.join(latest_profiles(profiles), "url")
    _, season = _season_record(F.col("seasons"), F.col("draft_year"))
    stats = F.when(F.col("segment") == "international", season).otherwise(F.col("career"))
    return j.select(*ROW_KEY, "player", "segment", F.col("page_id").alias("profile_page_id"), stats.alias("stats"))


def _listing_and_stats(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    listed = listed_players(T.read_table(spark, data_dir, "listing_pages"))
    return listed, profile_stats_by_row(listed, T.read_table(spark, data_dir, "profile_pages"),
                                        T.read_table(spark, data_dir, "draft_boards"))


def enrich_listing_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics joined onto listed players by (board, display name), as stored:
    a name shared by k listed players with pages matches k records."""
    listed, stats = _listing_and_stats(spark, data_dir)
    j = (listed.where("has_player").select(*ROW_KEY, "player")
         .join(stats.select("board_id", "player", "stats"), ["board_id", "player"], "left"))
    n = F.count("stats").over(Window.partitionBy(*ROW_KEY)).cast("int")
    return j.select(*ROW_KEY, "player", n.alias("n_matches"), "stats")


def pages_to_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile and name-search addresses that listed players still need: never stored, or stored without html.

    A row with a link needs its profile page; one without needs a search for its name, if it has one.
    """
    links = extract_player_links(spark, data_dir)
    profile = F.coalesce(F.col("player_link") != "", F.lit(False))
    needed = (links.where(profile | (S.strip_space("player") != ""))
              .select(F.when(profile, "profile").otherwise("search").alias("kind"),
                      F.when(profile, S.profile_url("player_link")).otherwise(S.search_url("player")).alias("url"))
              .groupBy("kind", "url").agg(F.count("*").alias("n_rows")))
    profiles = T.read_table(spark, data_dir, "profile_pages").groupBy("url").agg(
        F.max(F.col("html").isNotNull()).alias("fetched")).withColumn("kind", F.lit("profile"))
    searches = T.read_table(spark, data_dir, "search_pages").select("url").distinct().select(
        "url", F.lit(True).alias("fetched"), F.lit("search").alias("kind"))
    known = needed.join(profiles.unionByName(searches), ["kind", "url"], "left")
    return known.where(~F.coalesce("fetched", F.lit(False))).select(
        "kind", "url", F.when(F.col("fetched").isNull(), "missing").otherwise("failed").alias("reason"), "n_rows")


def rank_fetched_boards(spark: SparkSession, data_dir: str, year: int = spec.DEFAULT_HOLDOUT) -> DataFrame:
    """Boards of a draft year ranked straight from fetched pages, by the linear preset fitted on stored cohorts of other years."""
    boards = T.read_table(spark, data_dir, "draft_boards").where(F.col("draft_year") == year)
    pages = T.read_table(spark, data_dir, "listing_pages").join(boards.select("board_id"), "board_id", "left_semi")
    listed = listed_players(pages).where("has_player")
    if listed.isEmpty():
        raise ValueError(f"no listed rows for draft year {year}")
    stats = profile_stats_by_row(listed, T.read_table(spark, data_dir, "profile_pages"), boards)
    rows = listed.join(stats.select(*ROW_KEY, "stats"), ROW_KEY, "left").select(
        *ROW_KEY, "player", F.lit(year).alias("draft_year"), S.parse_int(F.try_element_at("cells", F.lit("Age"))).alias("age"),
        S.fill_missing_rank(F.try_element_at("cells", F.lit("Pick"))).alias("pick"),
        *[S.parse_decimal(F.try_element_at("stats", F.lit(header))).alias(name) for name, header in LINEAR_HEADERS.items()])
    fits = LP.linear_fits(T.typed_prospects(spark, data_dir), folds=[year])
    ranked = R.capped_rank(LP.score_rows(rows, fits), ["board_id"], R.order_by("score", tie=("table_no", "row_no")),
                           ["table_no", "row_no"])
    actual = S.recode_unranked("pick")
    return ranked.select(*ROW_KEY, "player", "score", F.col("predicted").cast("int").alias("predicted"),
                         actual.cast("int").alias("actual"), S.abs_error("predicted", actual).cast("int").alias("error"))


def records_to_wide(df: DataFrame, keys, map_col: str, prefix: str = "") -> DataFrame:
    """One column per distinct map key (the union of the records' headers).

    The header vocabulary is collected; it is bounded by the page layouts, not
    by the number of records."""
    names = sorted(r[0] for r in df.select(F.explode(F.map_keys(map_col))).distinct().collect())
    return df.select(*keys, *[F.try_element_at(F.col(map_col), F.lit(n)).alias(prefix + n) for n in names])


def stats_records_to_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Career records and the seasons of internationals in one table, with every header that any of them has."""
    profiles = T.read_table(spark, data_dir, "profile_pages")
    seasons = season_stats_frame(profiles, page_boards(spark, data_dir)).select("page_id", "board_id", "stats")
    records = career_totals_frame(profiles).select("page_id", F.lit(None).cast("long").alias("board_id"), "stats")
    found = cut_lineage(records.unionByName(seasons).where(F.size("stats") > 0))
    return records_to_wide(found, ["page_id", "board_id"], "stats")


def build_cohort_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing columns, player link and statistics (career totals for college, the season
    for internationals), joined by board and row; all-empty columns dropped. An undrafted
    player has pick 0. Columns on both sides keep the listing's value with `_x` and the
    page's with `_y`."""
    listed, stats = _listing_and_stats(spark, data_dir)
    listing = records_to_wide(listed, [*ROW_KEY, "segment", "player_link"], "cells")
    if "Pick" in listing.columns:
        listing = listing.withColumn("Pick", F.coalesce(F.nullif("Pick", F.lit("")), F.lit("0")))
    wide_stats = records_to_wide(cut_lineage(stats), ROW_KEY, "stats")
    clash = [c for c in wide_stats.columns if c in listing.columns and c not in ROW_KEY]
    listing = listing.withColumnsRenamed({c: f"{c}_x" for c in clash})
    wide_stats = wide_stats.withColumnsRenamed({c: f"{c}_y" for c in clash})
    boards = board_years(T.read_table(spark, data_dir, "draft_boards"))
    out = C.drop_all_null_columns(listing.join(wide_stats, ROW_KEY, "left").join(boards, "board_id", "left"))
    first = ["board_id", "draft_year", "table_no", "row_no", "segment", "player_link"]
    return out.select(*[c for c in first if c in out.columns], *[c for c in out.columns if c not in first])
