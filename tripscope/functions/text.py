"""Text helpers with Python-like whitespace semantics.

Java regex ``\\s`` is ASCII-only and Spark's ``trim`` removes only spaces, while
crawled text carries tabs, newlines, no-break and ideographic spaces.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.isspace() accepts, as a Java regex class body.
WHITESPACE_CLASS = "\\t\\n\\x{0B}\\f\\r\\x{1C}-\\x{1F} \\x{85}\\p{Zs}\\x{2028}\\x{2029}"
WHITESPACE = f"[{WHITESPACE_CLASS}]"


def py_strip(col: Column) -> Column:
    """Remove leading and trailing whitespace (Unicode, as Python's str.strip)."""
    return F.regexp_replace(col, f"\\A{WHITESPACE}+|{WHITESPACE}+\\z", "")


def blank_to_null(col: Column) -> Column:
    """NULL for NULL, empty or whitespace-only text; otherwise the text unchanged."""
    return F.when(py_strip(col) != "", col)


def replace_line_breaks(col: Column) -> Column:
    """Turn each tab, CR and LF into one space so a record stays on one line."""
    return F.translate(col, "\t\r\n", "   ")


def contains_literal_ci(col: Column, keyword: str) -> Column:
    """Case-insensitive literal substring test (``%`` and ``_`` are ordinary)."""
    return F.lower(col).contains(F.lower(F.lit(keyword)))
