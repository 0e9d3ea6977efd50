"""Column functions on small invented rows, including odd values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cohortrank.functions import scalar as S
from cohortrank.functions.text import _name_key, normalize_name


def _one(spark, values, fn, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {typ}")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_parse_decimal(spark):
    got = _one(spark, [".615", "-5.9", "-", "", "1d", "1,234", "NaN", "inf", " 12.5", "12", None], S.parse_decimal)
    assert got == [0.615, -5.9, None, None, None, None, None, None, 12.5, 12.0, None]


def test_height_inches(spark):
    got = _one(spark, ["6-11", "7-0", "6", "6-1-2", "6' 9\"", "-", None], S.height_inches)
    assert got == [83, 84, None, None, None, None, None]


def test_height_cm(spark):
    got = _one(spark, ["6-9", "6' 9\"", "6'9\"", "", None], S.height_cm)
    assert [None if g is None else round(g, 4) for g in got] == [205.74, 205.74, None, None, None]


def test_position_flags(spark):
    df = spark.createDataFrame([(p,) for p in ["GF", "pf", "C", "FC", "F-C", "C-F", None]], "pos string")
    flags = S.position_flags("pos")
    rows = df.select(*[v.alias(k) for k, v in flags.items()]).collect()
    names = []
    for r in rows:
        on = [k for k in ("guard", "forward", "center", "hybrid") if r[k] == 1]
        assert sum(r) <= 1
        names.append(on[0] if on else "none")
    assert names == ["guard", "forward", "center", "hybrid", "none", "none", "none"]


def test_ratio_and_bmi(spark):
    df = spark.createDataFrame([(20.0, 10.0), (19.3, 0.0), (5.0, None), (None, 10.0)], "a double, t double")
    assert [r[0] for r in df.select(S.ratio_with_fallback("a", "t")).collect()] == [2.0, 19.3, 5.0, None]
    b = spark.createDataFrame([(200, 200.0)], "lb int, cm double").select(S.body_mass_index("lb", "cm")).first()[0]
    assert round(b, 4) == 22.6796


def test_caps(spark):
    assert _one(spark, [59, 60, 61, 62, None], S.cap_rank, "int") == [59, 60, 61, 61, None]
    assert _one(spark, [59, 60, 61, 62, None], S.cap_rank_inclusive, "int") == [59, 61, 61, 61, None]


def test_pick_and_year(spark):
    assert _one(spark, ["5", "", None, " 7 ", "x"], S.fill_missing_rank) == [5, 0, 0, 7, None]
    files = ["all_players_career_stats_2016.csv", "a_b_20x6.csv", "x_2009.csv"]
    assert _one(spark, files, S.year_from_filename) == [2016, None, 2009]


def test_urls(spark):
    assert _one(spark, ["Ann-Marie Lee"], S.search_url)[0].endswith("Ann+Marie+Lee")
    got = _one(spark, ["/player/A-B/Summary/1", "player/x", "", None], S.profile_url)
    assert got == ["https://hoops.example.net/player/A-B/Summary/1", "https://hoops.example.net/player/x", None, None]


def test_name_key():
    assert [_name_key(s) for s in ["José", "Bjørn", "ﬁn", None, "  Ann  Lee "]] == ["Jose", "Bjørn", "fin", "", "Ann  Lee"]
    for s in ["José", "Ñoño  "]:
        assert _name_key(_name_key(s)) == _name_key(s)


def test_name_key_in_spark(spark):
    assert _one(spark, ["José", None], normalize_name) == ["Jose", ""]
