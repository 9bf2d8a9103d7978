"""Typing of raw measure text.

Raw readings keep every field as text. A value is missing when it is NULL,
empty, or one of the missing-value tokens below; the tokens apply to text
columns as well. Any other text in a measure column that is not a number fails
the job with an error naming the column and the text, whatever the session's
ANSI setting, because a silently dropped number would bias every mean.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts that mean "no value", compared exactly (no trimming, case-sensitive).
MISSING_TOKENS = ["", "NA", "N/A", "NaN", "nan", "null", "None", "#N/A"]


# Characters of decimal numbers, and the white space that may stand around them.
DECIMAL = "0123456789.eE+- \t\n\x0b\f\r"


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing_text(text) -> Column:
    """True when the raw text is NULL, empty or a missing-value token."""
    text = _as_col(text)
    return text.isNull() | text.isin(MISSING_TOKENS)


def clean_text(text) -> Column:
    """The text unchanged, or NULL when it is missing."""
    text = _as_col(text)
    return F.when(~is_missing_text(text), text)


def to_double(text, name: str) -> Column:
    """Measure text as DOUBLE; missing gives NULL, NaN gives NULL, junk raises.

    Only text made of ``DECIMAL`` characters is cast: the cast alone also takes type
    suffixes, hexadecimal and names of special values. Trimming those characters
    away tests this many times faster than a regular expression.
    """
    text = _as_col(text)
    value = F.when(F.ltrim(text, F.lit(DECIMAL)) == "", text).try_cast("double")
    message = F.concat(F.lit(f"Measure {name} is not a number: '"), text, F.lit("'"))
    return F.coalesce(value, F.when(~text.isin(MISSING_TOKENS), F.raise_error(message).cast("double")))
