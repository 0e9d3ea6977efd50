"""Column expressions for cleaning and deriving cohort features.

Every function here maps Columns to a Column, so it runs inside whole-stage
codegen on the executors; none of them needs a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortrank import spec

# A decimal number between white space: optional minus, then digits with an
# optional fraction or a bare leading point (".615").
DECIMAL_PATTERN = r"^\s*(-?(?:[0-9]+(?:\.[0-9]+)?|\.[0-9]+))\s*$"
INTEGER_PATTERN = r"^\s*(-?[0-9]+)\s*$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c) -> Column:
    """Remove outer white space (not only blanks, as Spark's trim does)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def null_non_finite(c) -> Column:
    """NaN and either infinity become null."""
    c = _col(c)
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def parse_decimal(c) -> Column:
    """Text to double; a dash, `NaN`, `inf`, `1,234`, `1d` or empty text give null."""
    return null_non_finite(F.regexp_extract(_col(c), DECIMAL_PATTERN, 1).try_cast("double"))


def parse_int(c) -> Column:
    """Text to int of the trimmed text; anything else (or overflow) is null."""
    return F.regexp_extract(_col(c), INTEGER_PATTERN, 1).try_cast("int")


def is_bad_parse(raw, parsed) -> Column:
    """True when a non-null text failed to parse."""
    return _col(raw).isNotNull() & _col(parsed).isNull()


def fill_missing_rank(c) -> Column:
    """Pick text to int: null or empty text is 0 (undrafted); other non-integers are null."""
    t = strip_space(c)
    return F.when(_col(c).isNull() | (t == ""), F.lit(0)).otherwise(parse_int(c))


def year_from_filename(c) -> Column:
    """The integer between the last `_` and `.csv` of a file name, else null."""
    y = F.regexp_extract(_col(c), r"_([^_/]*)\.csv$", 1)
    return F.when(y.rlike(r"^[0-9]+$"), y.try_cast("int"))


def recode_unranked(c, sentinel: int = spec.UNRANKED_EVAL) -> Column:
    """Pick 0 becomes the sentinel rank (61 or 999)."""
    c = _col(c)
    return F.when(c == 0, F.lit(sentinel)).otherwise(c)


def negated_label(c) -> Column:
    """label = -rank, so that higher is better."""
    return -_col(c)


def height_inches(c) -> Column:
    """`feet-inches` to total inches: exactly two integer parts around one dash."""
    t = strip_space(c)
    pat = r"^\s*\+?([0-9]+)\s*-\s*\+?([0-9]+)\s*$"
    ok = t.rlike(pat)
    feet = F.regexp_extract(t, pat, 1).try_cast("int")
    inch = F.regexp_extract(t, pat, 2).try_cast("int")
    return F.when(ok, feet * 12 + inch)


def height_cm(c) -> Column:
    """Delete `'` and `"`, split on dashes and white space; two integers f, i give 30.48 f + 2.54 i."""
    t = F.translate(_col(c), "'\"", "")
    pat = r"^[\s-]*([0-9]+)[\s-]+([0-9]+)[\s-]*$"
    feet = F.regexp_extract(t, pat, 1).try_cast("double")  # other texts give an empty text, so null
    inch = F.regexp_extract(t, pat, 2).try_cast("double")
    return F.lit(30.48) * feet + F.lit(2.54) * inch


def position_flags(c) -> dict[str, Column]:
    """Four 0/1 flags from the upper-cased position; the first rule that holds wins."""
    p = F.upper(_col(c))
    guard = p.contains("G")
    forward = ~guard & p.contains("F") & ~p.contains("C")
    center = ~guard & ~forward & (p == "C")
    hybrid = ~guard & ~forward & ~center & (p.contains("FC") | p.contains("CF"))

    def flag(x):
        return F.coalesce(x, F.lit(False)).cast("int")

    return {"guard": flag(guard), "forward": flag(forward),
            "center": flag(center), "hybrid": flag(hybrid)}


def ratio_with_fallback(num, den) -> Column:
    """num / den, or num itself when den is zero or missing."""
    num, den = _col(num), _col(den)
    return F.when(den.isNotNull() & (den != 0), num / den).otherwise(num)


def body_mass_index(lb, cm) -> Column:
    """lb * 0.453592 / (cm / 100)^2; null if either is null (or cm is 0)."""
    lb, cm = _col(lb), _col(cm)
    m = cm / 100.0
    return F.when(m != 0, lb * 0.453592 / (m * m))


def cap_rank(c, slots: int = spec.SLOTS) -> Column:
    """min(rank, slots + 1); rank `slots` survives. Null stays null."""
    c = _col(c)
    return F.when(c > slots, F.lit(slots + 1)).otherwise(c)


def cap_rank_inclusive(c, slots: int = spec.SLOTS) -> Column:
    """Rank `slots` and above become slots + 1. Null stays null."""
    c = _col(c)
    return F.when(c >= slots, F.lit(slots + 1)).otherwise(c)


def abs_error(pred, actual) -> Column:
    return F.abs(_col(pred) - _col(actual))


def actual_pick(pick, unranked: int = spec.UNRANKED_EVAL) -> Column:
    """The pick used in evaluation: 0 or null count as the undrafted mark."""
    p = _col(pick)
    return F.when(p.isNull() | (p == 0), F.lit(unranked)).otherwise(p)


def search_url(name, base: str = spec.SITE_BASE) -> Column:
    """Search address: spaces and hyphens become `+`, nothing else escaped."""
    return F.concat(F.lit(base + "/search?q="), F.translate(_col(name), " -", "++"))


def profile_url(link, base: str = spec.SITE_BASE) -> Column:
    """Absolute profile address with exactly one slash after the base; null or empty link is null."""
    link = _col(link)
    path = F.regexp_replace(link, r"^/+", "")
    return F.when(link.isNotNull() & (link != ""), F.concat(F.lit(base.rstrip("/") + "/"), path))
