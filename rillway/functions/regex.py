"""Regex helpers with no direct Spark equivalent. Patterns use Java syntax."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rillway.functions.columns import ColumnOrName, as_column


def _anchor_pattern(pattern: str) -> str:
    return rf"\A(?:{pattern})\z"


def matches(text: ColumnOrName, pattern: str) -> Column:
    """Return whether the entire text matches ``pattern``."""
    return as_column(text).rlike(_anchor_pattern(pattern))


def extract_fullmatch_group(text: ColumnOrName, pattern: str, group: int) -> Column:
    """Extract a capture group from a full match: empty if the group is unmatched, null if the text doesn't match."""
    return find(text, _anchor_pattern(pattern), group)


def find(text: ColumnOrName, pattern: str, group: int = 0) -> Column:
    """Extract a capture group from the first match anywhere in the text, or null if there is no match."""
    return F.get(find_all(text, pattern, group), 0)


def find_all(text: ColumnOrName, pattern: str, group: int = 0) -> Column:
    """Extract a capture group from each non-overlapping match, in order."""
    return F.regexp_extract_all(text, F.lit(pattern), group)


def replace_first(text: ColumnOrName, pattern: str, replacement: str) -> Column:
    """Replace the first match with the literal ``replacement``. The match must not be empty."""
    return F.array_join(F.split(text, pattern, 2), replacement)


def split(text: ColumnOrName, pattern: str, keep_empty: bool = False) -> Column:
    """Split text on ``pattern``, dropping empty strings unless ``keep_empty`` is set."""
    parts = F.split(text, pattern)
    return parts if keep_empty else F.array_remove(parts, "")
