"""Date columns: snapshot dates from file paths and strict date parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# File-name prefixes of the two raw snapshot entities.
MOVIES_PREFIX = "trending_movies_"
GENRES_PREFIX = "movie_genres_"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def snapshot_date(path, prefix: str = MOVIES_PREFIX) -> Column:
    """Snapshot date encoded in a raw snapshot path, as a DATE.

    The date is the eight digits right after the *last* ``prefix`` in the path,
    when they are followed by ``.json`` at the end of the path or by ``.json/``
    and one final segment (a part file of a rerun directory).  Digits anywhere
    else (bucket names, part numbers) never count.  Anything else, including an
    impossible calendar date, gives null.
    """
    p = _col(path)
    tail = F.substring_index(p, prefix, -1)
    digits = F.regexp_extract(tail, r"^([0-9]{8})\.json(?:/[^/]+)?$", 1)
    return (
        F.when(F.instr(p, prefix) > 0, F.try_to_date(F.nullif(digits, F.lit("")), "yyyyMMdd"))
        .cast("date")
    )


def parse_date(col, fmt: str = "yyyy-MM-dd") -> Column:
    """Strictly parse ``yyyy-MM-dd`` text into a DATE.

    Only text that is exactly four, two and two ASCII digits separated by
    hyphens and names a real calendar day parses; empty, padded, partial
    (``2023-7-4``) or impossible (``2024-02-30``) values give null.  This never
    raises, whatever the session's ANSI setting.
    """
    c = _col(col)
    if fmt != "yyyy-MM-dd":
        return F.try_to_date(c, fmt)
    return F.when(
        c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(c, "yyyy-MM-dd")
    ).cast("date")
