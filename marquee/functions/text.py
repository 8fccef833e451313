"""Text columns: the recommender's content string."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters kept by normalisation: ASCII letters, digits, underscore and the
# six ASCII whitespace characters (space, tab, LF, VT, FF, CR).  Everything
# else, including every non-ASCII character, is deleted (not replaced).
NON_WORD_PATTERN = r"[^A-Za-z0-9_ \t\n\x0B\f\r]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def concat_text(cols: Sequence, sep: str = " ") -> Column:
    """Join columns with ``sep``, skipping nulls but keeping empty strings."""
    return F.concat_ws(sep, *[_col(c) for c in cols])


def normalize_text(col, pattern: str = NON_WORD_PATTERN) -> Column:
    """Delete every character matching ``pattern``, then lower-case.

    Whitespace is neither trimmed nor collapsed, so doubled spaces survive.
    """
    return F.lower(F.regexp_replace(_col(col), pattern, ""))


def content_text(cols: Sequence = ("title", "overview", "genre_names")) -> Column:
    """The normalised text the recommender compares: joined, cleaned, lower-cased."""
    return normalize_text(concat_text(cols))
