"""Time parsing for crawled review dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Review dates arrive as yyyy-MM-ddHH:mm:ss (no space between date and time).
COMPACT_TIME = "\\A[0-9]{4}-[0-9]{2}-[0-9]{2}[0-9]{2}:[0-9]{2}:[0-9]{2}\\z"


def strip_time_text(col: Column) -> Column:
    """Delete every space, tab, CR and LF from a date text."""
    return F.regexp_replace(col, "[ \\t\\r\\n]", "")


def parse_compact_time(stripped: Column) -> Column:
    """Parse an already stripped ``yyyy-MM-ddHH:mm:ss`` text as a wall-clock
    ``timestamp_ntz``; NULL unless the layout matches and names a real time.

    The layout is checked first and the space restored before a cast, so the
    session time zone never shifts the value (no daylight-saving gaps apply).
    """
    spaced = F.concat(F.substring(stripped, 1, 10), F.lit(" "), F.substring(stripped, 11, 8))
    return F.when(stripped.rlike(COMPACT_TIME), spaced.try_cast("timestamp_ntz"))
