"""String helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Outer whitespace as Python's str.strip() sees it: Unicode White_Space plus
# the information separators U+001C..U+001F.
_OUTER_WS = r"(?U)^[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+$"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing Unicode whitespace; nothing else changes."""
    return F.regexp_replace(col, _OUTER_WS, "")


def is_blank(col: Column) -> Column:
    """True when the text is empty after removing outer whitespace (null stays null)."""
    return strip_ws(col) == F.lit("")
