"""Jobs over a folder of input tables, one function each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.llm import (
    byte_bpe,
    languages,
    main_text,
    near_copies,
    neighbours,
    packing,
    quality,
    repeats,
    token_files,
    topk,
    vectors,
    warc,
)
from tripscope.session import scratch_path
from tripscope.sources.tables import read_table


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's byte-level BPE ids and of the text they decode to."""
    return byte_bpe.digests(byte_bpe.encode_documents(read_table(spark, data_dir, "documents"), decoded=True))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    return packing.pack_pieces(packing.cut_documents(read_table(spark, data_dir, "documents")))


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids as ORC files and tell where each one lies in them."""
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(read_table(spark, data_dir, "documents"), path)
    return token_files.token_positions(token_files.read_token_files(spark, path))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC archives, read them back and describe each capture."""
    path = scratch_path(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), path)
    return warc.capture_digests(warc.assemble_captures(warc.read_records(spark, path)))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are near copies of one another, and the one of each group to keep."""
    return near_copies.near_copy_groups(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 400 bytes or more that repeat."""
    docs = read_table(spark, data_dir, "documents")
    changed = repeats.cut_texts(docs).withColumn("rest", F.sha2("rest", 256))
    return repeats.document_digests(docs).join(changed, "text_sha256", "left").select(
        "doc_id", "n_bytes", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_removed", "n_spans")],
        F.coalesce("rest", "text_sha256").alias("kept_sha256"))


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 largest integer inner products of every 50th vector with all others."""
    usable = vectors.usable_vectors(read_table(spark, data_dir, "embeddings"))
    whole = usable.withColumn("vector", F.transform("vector", lambda x: F.floor(256 * x).cast("double")))
    return topk.largest_products(whole, whole.where("id % 50 = 0"), 5).withColumn("score", F.col("score").cast("long"))


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest others found for every 20th vector, by inner product."""
    usable = vectors.usable_vectors(read_table(spark, data_dir, "embeddings"))
    return neighbours.nearest_neighbours(usable, usable.where("id % 20 = 0"), 20)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, learned from the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    return quality.score_documents(docs, quality.fit(docs, read_table(spark, data_dir, "labels")))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every web page, without what surrounds it."""
    pages = main_text.extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of those whose language is known."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    learned = languages.learn_languages(docs.where(~held_out))
    return languages.identify_languages(docs, learned).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
