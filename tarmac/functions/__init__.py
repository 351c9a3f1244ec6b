"""Column expressions shared by every job.  All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from tarmac.functions.fields import (
    ASCII_WHITESPACE,
    digits_or_zero,
    iso_date_strict,
    strip_ascii,
    us_date_strict,
)
from tarmac.functions.labels import (
    DEFAULT_WEEKDAY_LABELS,
    INVALID_WEEKDAY,
    ISO_WEEKDAY_LABELS,
    weekday_label,
)

__all__ = [
    "ASCII_WHITESPACE",
    "DEFAULT_WEEKDAY_LABELS",
    "INVALID_WEEKDAY",
    "ISO_WEEKDAY_LABELS",
    "digits_or_zero",
    "iso_date_strict",
    "strip_ascii",
    "us_date_strict",
    "weekday_label",
]
