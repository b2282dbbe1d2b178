"""From raw documents to packed training sequences, stage by stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.llm import near_copies, packing, quality, repeats
from tripscope.session import materialize
from tripscope.sources.tables import read_table

#: Rows that Spark hands to Python at a time. Its default of 10,000 is meant for short rows.
ROWS_AT_A_TIME = 1000


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects.

    From here on the session hands fewer rows at a time to Python, as documents can be long."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_AT_A_TIME)
    model = quality.fit(docs, read_table(spark, data_dir, "labels"))
    return quality.keep_good(docs, model)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest id.

    A document without an id gets one from its text, above those of all others, so that it is
    told from others without."""
    from_text = F.xxhash64("text").bitwiseAND(F.lit((1 << 62) - 1)).bitwiseOR(F.lit(1 << 62))
    keyed = docs.withColumn("_key", F.coalesce(F.col("doc_id").cast("long"), from_text))
    groups = near_copies.near_copy_groups(keyed, id_col="_key")
    others = groups.groupBy("doc_id").agg(F.max("kept").alias("kept")).where(~F.col("kept")).select(F.col("doc_id").alias("_key"))
    return keyed.join(others, "_key", "left_anti").dropDuplicates(["doc_id", "text"]).select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of over 50 words, or of 400 bytes or more, that occur more than once."""
    rest = repeats.remove_repeats(materialize(repeats.remove_repeated_words(docs, 51), "pipeline-passages"))
    return rest.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def pack_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack what is left into sequences of 2048 tokens: where each piece of a document lies."""
    return packing.pack_pieces(packing.cut_documents(docs))


#: Each stage works on all rows that the one before it has kept.
STAGES = [
    ("quality classifier", keep_good_documents),
    ("near-copy removal", drop_near_copies),
    ("repeated passage removal", drop_repeated_passages),
    ("best-fit packing", pack_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the stages to the documents table; each result is written before it is read on."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir), "pipeline-stage")
    return STAGES[-1][1](spark, docs, data_dir)
