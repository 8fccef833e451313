"""Column expressions: dates, text normalisation and label decoding."""

from marquee.functions.dates import parse_date, snapshot_date
from marquee.functions.labels import join_labels, split_labels
from marquee.functions.text import concat_text, content_text, normalize_text

__all__ = [
    "concat_text",
    "content_text",
    "join_labels",
    "normalize_text",
    "parse_date",
    "snapshot_date",
    "split_labels",
]
