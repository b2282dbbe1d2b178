"""What came before, along the timeline of a key.

A window over a key puts all its rows into one task, which is too much for a key with a large
share of the table. Here a timeline is cut into days first: rows look back within their day, and
each day hands on its last value to the days after it, so a task never needs more than a day's rows
or one row for each day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_earlier(rows: DataFrame, key: str, order: Sequence[str], value: Column, name: str,
                 later: bool = False) -> DataFrame:
    """Add ``name``: the nearest ``value`` that isn't NULL among the key's earlier rows, or among
    its later ones. NULL if there is none.

    ``order`` starts with a timestamp and must tell all rows of a key apart. ``key`` is never NULL;
    keys of several columns go into a struct, whose fields can be NULL.
    """
    def sort(columns: Sequence[str]) -> list[Column]:
        return [F.col(c).desc() if later else F.col(c).asc() for c in columns]

    before = (Window.unboundedPreceding, -1)
    dated = rows.withColumn("_day", F.to_date(order[0])).withColumn("_value", value)
    within = Window.partitionBy(key, "_day").orderBy(*sort(order)).rowsBetween(*before)
    nearest = F.min if later else F.max
    # Days without a value hand on what they were handed.
    days = dated.groupBy(key, "_day").agg(nearest(F.when(F.col("_value").isNotNull(), F.struct(*order, "_value")))["_value"].alias("_last"))
    handed = days.select(key, "_day", F.last("_last", ignorenulls=True).over(
        Window.partitionBy(key).orderBy(*sort(["_day"])).rowsBetween(*before)).alias("_handed"))
    return dated.withColumn("_own", F.last("_value", ignorenulls=True).over(within)).join(handed, [key, "_day"]) \
        .withColumn(name, F.coalesce("_own", "_handed")).select(*rows.columns, name)
