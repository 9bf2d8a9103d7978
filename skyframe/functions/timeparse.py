"""Lenient parsing of observation-time text to a UTC instant.

Observation times arrive as text in one of three written forms. Each form is
recognised by the shape of the whole text first (so trailing characters, a
one-digit fraction or a ``Z`` suffix never slip through a lenient parser) and
then cast, which keeps to the calendar, so impossible dates such as 30 February or
hour 25 come out NULL instead of failing the job.

Everything here is a native Catalyst expression: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS = r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}"

# The accepted written forms, in the order they are tried: form name, and what follows the seconds.
# Zone-less text is read in the session time zone, which jobs pin to UTC.
TIME_FORMS = [
    ("offset_millis", r"\.\d{3} [+-]\d{4}"),
    ("offset_colon", r"[+-]\d{2}:\d{2}"),
    ("zoneless", ""),
]

INVALID_FORM = "invalid"


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _parse(text: Column, *endings: str) -> Column:
    """UTC instant of text that has one of the ``endings`` after its seconds, else NULL."""
    return F.when(text.rlike(rf"\A{_SECONDS}({'|'.join(endings)})\z"), text).try_cast("timestamp")


def parse_utc(text) -> Column:
    """UTC instant of observation-time text, NULL when no form fits."""
    return _parse(_as_col(text), *[ending for _, ending in TIME_FORMS])


def time_form(text) -> Column:
    """Name of the written form the text parses under, else ``'invalid'``."""
    text = _as_col(text)
    expr = F.lit(INVALID_FORM)
    for name, ending in reversed(TIME_FORMS):
        expr = F.when(_parse(text, ending).isNotNull(), F.lit(name)).otherwise(expr)
    return expr


def utc_day(ts) -> Column:
    """UTC calendar date of an instant (session zone pinned to UTC)."""
    return F.to_date(_as_col(ts))


def utc_month(ts) -> Column:
    """First day of the UTC calendar month of an instant."""
    return F.trunc(_as_col(ts), "month")


def utc_hour(ts) -> Column:
    """Start of the UTC hour holding an instant."""
    return F.date_trunc("hour", _as_col(ts))


def hours_between(later, earlier) -> Column:
    """``later - earlier`` in hours as a double, microsecond exact."""
    return (F.unix_micros(_as_col(later)) - F.unix_micros(_as_col(earlier))) / F.lit(3_600_000_000.0)
