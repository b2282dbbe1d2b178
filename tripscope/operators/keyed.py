"""Keyed tables in wide-column form.

A wide-column store keeps one text cell per (row key, family, qualifier) and
version; equal keys overwrite each other. These operators encode rows as cells,
decode cells back into typed rows, and upsert batches that carry only some
columns, all as grouping aggregates and joins so nothing passes through the
driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CELL_COLUMNS = ("rowkey", "family", "qualifier", "value")


def number_text(col: Column) -> Column:
    """A double as the shortest decimal text that reads back to the same value,
    never in exponent form, whole numbers ending in ``.0`` (1e7 gives
    ``10000000.0``). NULL stays NULL."""
    s = col.cast("string")
    dec = F.coalesce(col.try_cast("decimal(38,18)").cast("string"), col.try_cast("decimal(38,0)").cast("string"))
    trimmed = F.regexp_replace(dec, "0+\\z", "")
    expanded = (F.when(~dec.contains("."), F.concat(dec, F.lit(".0")))
                 .when(trimmed.endswith("."), F.concat(trimmed, F.lit("0")))
                 .otherwise(trimmed))
    return F.when(s.contains("E"), expanded).otherwise(s)


def rows_to_cells(df: DataFrame, key_cols: Sequence[str], cells: Sequence[tuple[str, str, Column]]) -> DataFrame:
    """One text cell per row and ``(family, qualifier, value expression)``; the
    row key joins the key columns with ``_``; NULL values become empty strings.
    Rows are not merged, so distinct rows may share a row key."""
    rowkey = F.concat_ws("_", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in key_cols])
    packed = F.array(*[F.struct(F.lit(fam).alias("family"), F.lit(qual).alias("qualifier"),
                                F.coalesce(value.cast("string"), F.lit("")).alias("value"))
                       for fam, qual, value in cells])
    return df.select(rowkey.alias("rowkey"), F.explode(packed).alias("c")).select(
        "rowkey", "c.family", "c.qualifier", "c.value")


def cells_to_rows(cells: DataFrame, mapping: dict[tuple[str, str], str], version_col: str = "version") -> DataFrame:
    """One row per row key; each mapped ``(family, qualifier)`` becomes a column
    holding the value of its newest version (ties to the greatest value), NULL
    when the key has no such cell. A single grouping aggregate, combined
    map-side, so a much-rewritten key costs one row per task in the shuffle."""
    picks = []
    for (fam, qual), name in mapping.items():
        hit = (F.col("family") == fam) & (F.col("qualifier") == qual)
        best = F.max(F.when(hit, F.struct(F.col(version_col).alias("v"), F.col("value").alias("x"))))
        picks.append(best["x"].alias(name))
    return cells.groupBy("rowkey").agg(*picks)


def upsert_keyed(current: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Apply a batch to a keyed snapshot: new keys are inserted; for known keys the
    columns the batch carries are replaced and the others kept. Keys only in the
    snapshot are unchanged. Applying the same batch twice gives the same result.
    Columns of the snapshot the batch does not carry are NULL for new keys."""
    carried = [c for c in batch.columns if c not in keys]
    flagged = batch.withColumn("_in_batch", F.lit(True))
    b = flagged.select(*keys, "_in_batch", *[F.col(c).alias(f"_b_{c}") for c in carried])
    joined = current.join(b, list(keys), "full")
    out = []
    for c in current.columns:
        if c in keys:
            out.append(F.col(c))
        elif c in carried:
            out.append(F.when(F.col("_in_batch"), F.col(f"_b_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def region_from_key(rowkeys: DataFrame, key_col: str = "rowkey", default: str = "其他",
                    last: bool = False) -> DataFrame:
    """Recover a place from a row key: the text before the first ``_`` (or the
    last, with ``last``), ``default`` when the key has no ``_``. A part that
    itself contains ``_`` comes back cut short, as the key format implies."""
    k = F.col(key_col)
    if last:
        part = F.regexp_extract(k, "(?s)\\A(.*)_", 1)
    else:
        part = F.substring_index(k, "_", 1)
    return rowkeys.select(key_col, F.when(k.contains("_"), part).otherwise(F.lit(default)).alias("region"))


def fill_place_from_key(df: DataFrame, place_col: str, key_col: str = "rowkey", unknown: str = "未知") -> DataFrame:
    """Replace an unknown place by the text before the first ``_`` of the row key,
    if it has one; known places stay as they are."""
    place, key = F.col(place_col), F.col(key_col)
    missing = place.isNull() | (place == unknown)
    return df.withColumn(place_col, F.when(missing & key.contains("_"), F.substring_index(key, "_", 1)).otherwise(place))
