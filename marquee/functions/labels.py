"""Label-list columns: joining decoded names and splitting them again."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LABEL_SEPARATOR = ", "


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def join_labels(col, sep: str = LABEL_SEPARATOR) -> Column:
    """Join an array of names in order; null elements are skipped, a null or
    empty array gives the empty string."""
    return F.coalesce(F.array_join(_col(col), sep), F.lit(""))


def split_labels(col, sep: str = LABEL_SEPARATOR) -> Column:
    """Split a joined label string back into names; ``''`` gives no names."""
    c = _col(col)
    return F.when(c.isNull() | (c == ""), F.array().cast("array<string>")).otherwise(
        F.split(c, "\\Q" + sep + "\\E", -1)
    )
