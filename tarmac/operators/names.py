"""Attach descriptive names to coded rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators.joins import broadcast_if_small


def attach_names(df: DataFrame, names: DataFrame, code_col: str,
                 name_col: str = "name") -> DataFrame:
    """Add ``name_col``: the description whose code equals ``df[code_col]``.

    Codes match exactly (no trimming or case folding) and descriptions are
    returned unchanged.  Rows without a match keep a null name, and every
    input row stays exactly once because codes are unique in ``names``.
    The names table is broadcast when its size is within bounds.
    """
    lookup = names.select(F.col("code").alias("_name_code"),
                          F.col("description").alias(name_col))
    lookup = broadcast_if_small(lookup)
    joined = df.join(lookup, df[code_col] == lookup["_name_code"], "left")
    return joined.drop("_name_code")
