"""Token ids of a text collection in ORC files, readable by document without a full scan."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripscope.llm.arrow import id_and_text, int_lists, list_rows, slices
from tripscope.llm.word_tokens import WordTokenizer, vocabulary_file

SCHEMA = "doc_id long, shard int, shard_start long, ids array<int>"

#: ORC packs runs of small integers itself. Row indexes skip groups of rows within a
#: stripe, and a Bloom filter tells whether a group holds a document id at all.
ORC_OPTIONS = {
    "orc.stripe.size": str(32 << 20),
    "orc.row.index.stride": "2000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    "compression": "zstd",
}


def write_token_files(docs: DataFrame, path: str, tokenizer_dir: str | None = None, end_id: int = 1,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write each document's token ids, closed by ``end_id``, in ascending id order.

    Texts are range-partitioned by document id, so each file covers its own range of ids
    and holds them sorted. ``shard`` numbers the ranges in order; ``shard_start`` counts
    the ids before a document within its range. An empty or NULL text has only the end
    id; a NULL id sorts first; repeated ids keep one row each; an empty table gives files
    without rows.
    """
    vocabulary = vocabulary_file("word_bpe_49k.json", tokenizer_dir)
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, start = WordTokenizer.load(vocabulary), 0
        for whole in batches:
            for batch in slices(whole):
                ids = [x + end for x in tokenizer.encode(batch.column("text").to_pylist())]
                ends = start + np.cumsum([len(x) // 4 for x in ids])
                starts = np.concatenate([[start], ends[:-1]])
                start = int(ends[-1])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), batch.column("shard"), pa.array(starts, "int64"), int_lists(ids)],
                    ["doc_id", "shard", "shard_start", "ids"])

    ordered = id_and_text(docs, id_col, text_col).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.withColumn("shard", F.spark_partition_id()).mapInArrow(encode, SCHEMA) \
        .write.options(**ORC_OPTIONS).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The rows of :func:`write_token_files`; a filter on ``doc_id`` skips files, stripes
    and row groups by their statistics and Bloom filters."""
    return spark.read.schema(SCHEMA).orc(path)


def token_positions(tokens: DataFrame) -> DataFrame:
    """Where each document lies in the one long run of ids that the files hold:
    ``doc_id``, ``start``, ``n_tokens`` and the ``ids_crc32`` of its ids."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, offsets = list_rows(batch.column("ids"))
            data = memoryview(np.ascontiguousarray(values, "<u4")).cast("B")
            sums = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "shard", "shard_start")),
                 pa.array(np.diff(offsets), "int64"), pa.array(sums, "int64")],
                ["doc_id", "shard", "shard_start", "n_tokens", "ids_crc32"])

    measured = tokens.mapInArrow(
        measure, "doc_id long, shard int, shard_start long, n_tokens long, ids_crc32 long")
    totals = tokens.groupBy("shard").agg(F.sum(F.size("ids")).alias("total"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("shard", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("before"))
    # One row for each range written, far fewer than documents.
    return measured.join(F.broadcast(offsets), "shard").select(
        "doc_id", (F.col("before") + F.col("shard_start")).alias("start"), "n_tokens", "ids_crc32")
