"""Field rules of the flight record.

The feed is cleaned upstream only loosely, so every field is decoded by a
fixed, forgiving rule instead of failing the task:

* codes lose ASCII whitespace at both ends and keep their case; other
  characters, such as a no-break space, stay;
* a number is its value only when the text is nothing but ASCII digits and
  fits a bigint; anything else (negative, signed, decimal, padded, blank,
  ``NA``, too large) becomes 0 and the flight still counts;
* a flight date must be exactly ``yyyy-MM-dd`` and a real calendar date.

The checks use ``translate`` rather than regular expressions: it is a single
pass over the bytes and keeps the whole decode inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Space, tab, line feed, vertical tab, form feed and carriage return.
ASCII_WHITESPACE = " \t\n\x0b\x0c\r"

_DIGITS = "0123456789"


def strip_ascii(col: Column) -> Column:
    """Remove ASCII whitespace from both ends; case and other characters stay."""
    return F.btrim(col, F.lit(ASCII_WHITESPACE))


def _digit_shape(col: Column) -> Column:
    """The text with every ASCII digit replaced by ``d``."""
    return F.translate(col, _DIGITS, "d" * len(_DIGITS))


def is_ascii_digits(col: Column) -> Column:
    """True when the text is non-empty and made of ASCII digits only."""
    return (F.octet_length(col) > 0) & (F.octet_length(F.translate(col, _DIGITS, "")) == 0)


def digits_or_zero(col: Column) -> Column:
    """All-digit text that fits a bigint becomes that number; anything else 0."""
    return F.when(is_ascii_digits(col),
                  F.coalesce(col.try_cast("long"), F.lit(0).cast("long"))
                  ).otherwise(F.lit(0).cast("long"))


def iso_date_strict(col: Column) -> Column:
    """``yyyy-MM-dd`` naming a real date, else null (``2008/04/03`` is null).

    Once the shape is checked, a plain cast parses exactly this form and
    rejects impossible dates; it is much cheaper than a pattern parser.
    """
    return F.when(_digit_shape(col) == F.lit("dddd-dd-dd"), col.try_cast("date"))


def us_date_strict(col: Column) -> Column:
    """``M/d/yyyy`` after stripping ASCII whitespace: 1-2 digit month and day,
    4-digit year, a real calendar date (``2/30/2008`` is null), else null."""
    text = strip_ascii(col)
    shape = _digit_shape(text)
    return F.when(shape.isin("d/d/dddd", "dd/d/dddd", "d/dd/dddd", "dd/dd/dddd"),
                  F.try_to_date(text, "M/d/yyyy"))
