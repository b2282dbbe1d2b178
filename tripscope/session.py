"""Session helpers: recommended settings and the shared work folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

# Settings every job in this package is written against. Adaptive execution
# re-plans joins from runtime sizes (broadcasting only sides measured below the
# threshold) and splits skewed shuffle partitions, which matters because a single
# attraction can hold a large share of all reviews.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "tripscope",
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint directory).
    Jobs that need to cut lineage or keep streaming progress write below it, so
    the folder must be on storage every executor can reach.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an HDFS or object-store path) before running this job")
    return value.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path below the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/tripscope/{name}-{uuid.uuid4().hex[:12]}"


#: Tables written since the innermost ``intermediate_tables`` began.
_written: ContextVar[list[tuple[SparkSession, str]] | None] = ContextVar("written", default=None)


@contextmanager
def intermediate_tables() -> Iterator[None]:
    """Remove the tables that :func:`materialize` writes within this block when it ends, also by an error.

    Results that read them have to be written or collected before. Works as a decorator, too::

        with intermediate_tables():
            text.aspect_scores_by_stars(spark, folder).write.parquet(target)
    """
    written: list[tuple[SparkSession, str]] = []
    token = _written.set(written)
    try:
        yield
    finally:
        _written.reset(token)
        for spark, path in written:
            where = spark._jvm.org.apache.hadoop.fs.Path(path)
            where.getFileSystem(spark._jsc.hadoopConfiguration()).delete(where, True)


def materialize(df: DataFrame, name: str = "intermediate") -> DataFrame:
    """Write ``df`` once as a Parquet table below the shared folder and return a
    DataFrame reading it back.

    For intermediate tables that several later steps read (a token table feeding
    a model, its scores and word clouds): they are computed once, survive the
    loss of executors, cut the lineage, and later plans start from columnar
    files with statistics instead of recomputing. The table stays until the cluster clears the
    folder, or until the end of :func:`intermediate_tables`."""
    path = scratch_path(df.sparkSession, name)
    written = _written.get()
    if written is not None:
        written.append((df.sparkSession, path))
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
