"""Day-of-week labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default labels for day codes 1..7 (1 = SUN).
DEFAULT_WEEKDAY_LABELS = ("SUN", "MON", "TUE", "WED", "THU", "FRI", "SAT")

# Labels for the feed's own coding, 1 = Monday ... 7 = Sunday.
ISO_WEEKDAY_LABELS = ("MON", "TUE", "WED", "THU", "FRI", "SAT", "SUN")

# Label of any code outside 1..7 (0, blank, 9, a trailing carriage return).
INVALID_WEEKDAY = "INV"


def weekday_label(code: Column,
                  labels: Sequence[str] = DEFAULT_WEEKDAY_LABELS) -> Column:
    """Map code ``i`` (1-based) to ``labels[i-1]``; other codes to ``INV``."""
    expr = None
    for position, label in enumerate(labels, start=1):
        expr = (F.when(code == position, F.lit(label)) if expr is None
                else expr.when(code == position, F.lit(label)))
    return expr.otherwise(F.lit(INVALID_WEEKDAY))
