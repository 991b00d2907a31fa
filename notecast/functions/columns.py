"""Scalar column expressions, all built from Spark's own functions."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five class codes of a changelog entry block and the label each stands for.
RELEASE_TYPE_LABELS = {
    "release-fixed": "Fix",
    "release-issue": "Issue",
    "release-changed": "Change",
    "release-feature": "Feature",
    "release-announcement": "Announcement",
}

# Constants the forecast chart attaches to every predicted point.
FORECAST_RELEASE_TYPE = "Forecasted Release Note"
FORECAST_DESCRIPTION = "Forecasted Timerange for Next Release Note"

# Unicode White_Space characters plus the zero-width space, word joiner and
# zero-width no-break space, as one regular-expression character class.
BLANK_CHARS = ("\\t\\n\\x0B\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}"
               "\\x{202F}\\x{205F}\\x{3000}\\x{200B}\\x{2060}\\x{FEFF}")


def as_date(value) -> Column:
    """A date literal or column; ``None`` means today in the session time zone."""
    if value is None:
        return F.current_date()
    if isinstance(value, Column):
        return value
    if isinstance(value, (_dt.date, _dt.datetime)):
        return F.lit(value.isoformat()[:10]).cast("date")
    return F.lit(str(value)).cast("date")


def recode_type(c: Column, mapping: dict[str, str] | None = None) -> Column:
    """Replace a whole-value class code by its label; other values pass through."""
    mapping = RELEASE_TYPE_LABELS if mapping is None else mapping
    if not mapping:
        return c
    pairs = []
    for code, label in mapping.items():
        pairs += [F.lit(code), F.lit(label)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), c), c)


def days_between(later: Column, earlier: Column) -> Column:
    """Whole days from ``earlier`` to ``later`` as a long."""
    return F.datediff(later, earlier).cast("long")


def add_fractional_days(ts: Column, days: Column) -> Column:
    """Timestamp plus a fractional number of days, rounded to the microsecond.

    Rounding is half away from zero; negative values move back in time and a
    null amount gives null.
    """
    micros = F.round(days * F.lit(86400000000.0)).cast("long")
    return F.timestamp_add("MICROSECOND", micros, ts)


def pretty_date(c: Column) -> Column:
    """Format a date or timestamp as zero-padded ``MM/dd/yyyy``."""
    return F.date_format(c, "MM/dd/yyyy")


def strip_space(text: Column) -> Column:
    """The text without white space, of any Unicode kind, at its ends."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def anchor_link(url: Column, anchor: Column) -> Column:
    """Page URL stripped of surrounding white space, then ``#`` and the anchor."""
    return F.concat(strip_space(url), F.lit("#"), anchor)


def is_blank(c: Column) -> Column:
    """True when the text is empty or only white space / zero-width characters."""
    return F.regexp_like(c, F.lit(f"^[{BLANK_CHARS}]*$"))


# English month names, in calendar order, as a heading date spells them.
MONTH_NAMES = ["january", "february", "march", "april", "may", "june", "july", "august",
               "september", "october", "november", "december"]

# Full month name in any case, a one- or two-digit day, a comma and a four-digit
# year; every space may be any run of Unicode white space; nothing around it.
HEADING_DATE_PATTERN = (r"(?iU)^(" + "|".join(MONTH_NAMES) +
                        r")\s+([0-9]{1,2}),\s+([0-9]{4})\z")


def parse_heading_date(text: Column) -> Column:
    """Heading text such as ``March 10, 2021`` to a date; null unless a real day."""
    month_no = F.create_map(*[x for i, m in enumerate(MONTH_NAMES)
                              for x in (F.lit(m), F.lit(i + 1))])
    ok = F.regexp_like(text, F.lit(HEADING_DATE_PATTERN))
    month = F.try_element_at(month_no, F.lower(F.regexp_extract(text, HEADING_DATE_PATTERN, 1)))
    day = F.regexp_extract(text, HEADING_DATE_PATTERN, 2)
    year = F.regexp_extract(text, HEADING_DATE_PATTERN, 3)
    iso = F.concat_ws("-", year, month.cast("string"), day)
    parsed = F.try_to_date(iso, "yyyy-M-d")
    return F.when(ok & (year.cast("int") >= 1), parsed)
