"""Keys, numbering and joins between reviews and dimensions.

Join strategy is left to adaptive execution: a dimension side measured below
``spark.sql.autoBroadcastJoinThreshold`` at runtime is broadcast, anything
larger stays a sort-merge join whose skewed partitions are split. Dimensions
are always reduced to one row per join key first, so joins never multiply
fact rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripscope.session import materialize

ColumnLike = str | Column


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[ColumnLike]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` values (compared in
    sequence, NULL lowest). Rows that tie on every order value must agree on the
    other columns for the result to be fully determined.

    Written as ``max(struct(order..., row...))`` per key, an aggregate that Spark
    combines map-side: a key crawled a million times shuffles one row per task,
    where a ``row_number`` window would pull all its rows into one task.
    """
    payload = [c for c in df.columns if c not in keys]
    order_fields = [_col(c).alias(f"_o{i}") for i, c in enumerate(order)]
    best = F.max(F.struct(*order_fields, *[F.col(c) for c in payload])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in payload])


def top_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[ColumnLike]) -> DataFrame:
    """The first row of each group by ``order`` (a total order; use ``.desc()``
    columns for descending), as a ``row_number`` filter that Spark plans as a
    per-partition group limit before the shuffle."""
    w = Window.partitionBy(*keys).orderBy(*[_col(c) for c in order])
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def number_rows(df: DataFrame, order: Sequence[ColumnLike], id_col: str = "id",
                buckets: int | None = None) -> DataFrame:
    """Add ``id_col`` = 1..n following ``order`` (which must be a total order on
    the rows), without funnelling all rows through one task.

    Rows are range-partitioned on the order, numbered within each range, and the
    per-range counts (one small row per range) become offsets. The input and the
    numbered ranges are written to the shared folder, so sampling, counts and
    offsets all see the same materialised rows and partitioning.
    """
    spark = df.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = [_col(c) for c in order]
    # Range bounds come from a sampling pass; reading a written copy means the
    # input is computed once and both passes see exactly the same rows.
    source = materialize(df, "rows-to-number")
    ranged = source.repartitionByRange(n, *order_cols).withColumn("_bucket", F.spark_partition_id())
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_bucket").orderBy(*order_cols)))
    local = materialize(local, "numbered-ranges")
    counts = local.groupBy("_bucket").agg(F.max("_local").alias("_n"))
    offsets = counts.select(
        "_bucket",
        F.coalesce(F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    # ``offsets`` holds one row per range bucket (at most ``n``), so broadcasting it is bounded.
    numbered = local.join(F.broadcast(offsets), "_bucket")
    return numbered.withColumn(id_col, (F.col("_offset") + F.col("_local")).cast("long")) \
                   .drop("_bucket", "_local", "_offset")


def assign_dense_ids(df: DataFrame, key: str, id_col: str = "id") -> DataFrame:
    """Number the distinct values of ``key`` 1..n in ascending code-point order."""
    return number_rows(df.select(key).where(F.col(key).isNotNull()).distinct(), [key], id_col)


def name_to_greatest_id(dim: DataFrame, name_col: str, id_col: str) -> DataFrame:
    """Reduce a dimension to one id per name: the greatest, so a name held by
    several ids never multiplies the rows it is joined to."""
    return dim.groupBy(name_col).agg(F.max(id_col).alias(id_col))


def attach_ids_by_name(reviews: DataFrame, ids: DataFrame, name_col: str = "scenic_name",
                       id_col: str = "scenic_id", how: str = "left") -> DataFrame:
    """Join a one-row-per-name id table onto reviews by exact name."""
    return reviews.join(ids.select(name_col, id_col), name_col, how)


def attach_geography(facts: DataFrame, spots: DataFrame, cities: DataFrame) -> DataFrame:
    """Add ``city_id`` (through the fact's ``scenic_id``) and ``province_id``
    (through that city); NULL where a link is missing. Dimension keys are unique."""
    spot_city = spots.select("scenic_id", "city_id")
    city_province = cities.select("city_id", "province_id")
    return facts.join(spot_city, "scenic_id", "left").join(city_province, "city_id", "left")
