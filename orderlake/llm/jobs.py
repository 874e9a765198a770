"""One function per query over a data folder: (spark, folder) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import (
    clustering, embedding_links, mixing, near_duplicates, packing, page_text, passages, pii, quality, toxicity, warc,
)
from orderlake.session import scratch_path
from orderlake.sources.tables import read_table

DOCUMENTS = "documents"


def _span_list(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind, and where each span lies."""
    found = pii.find_personal_data(read_table(spark, folder, DOCUMENTS).select("doc_id", "text"))
    base = [k.name for k in pii.BASE_KINDS]
    of = lambda kind: F.filter("pii_spans", lambda s: s["kind"] == kind)
    return found.select(
        "doc_id", *[F.size(of(k)).cast("long").alias(f"n_{k}") for k in base],
        F.sha2(_span_list(F.filter("pii_spans", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        _span_list(F.col("pii_spans")).alias("spans"),
    )


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Store all pages as WARC archives, then list what the archives hold."""
    path = scratch_path(spark, "warc")
    warc.write_archives(read_table(spark, folder, "pages"), path)
    held = warc.read_archives(spark, path)
    return held.select(
        F.col("id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"), "target_uri", "segments",
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of the documents goes in sequences of 1024 tokens, with a check sum of its token ids."""
    pieces = packing.cut_into_pieces(read_table(spark, folder, DOCUMENTS))
    return packing.pack_pieces(pieces.select("doc_id", "piece", "start", "length", F.crc32("token_ids").alias("ids_crc32")))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The training order of all documents, small sources lifted by up to half a pass more."""
    return mixing.mix_sources(read_table(spark, folder, DOCUMENTS))


def near_duplicates_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Class and number of links of every document, linked by shared five-word runs."""
    return near_duplicates.join_near_duplicates(read_table(spark, folder, DOCUMENTS))


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and component of every embedding at a cosine of at least 0.9."""
    return embedding_links.link_embeddings(read_table(spark, folder, "embeddings"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return page_text.extract_main_text(pages).withColumn("n_chars", F.char_length("text").cast("long"))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every embedding among 40, after five rounds."""
    return clustering.cluster_vectors(read_table(spark, folder, "embeddings"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that a document of smaller id holds, and what was removed."""
    return passages.remove_repeated_passages(read_table(spark, folder, DOCUMENTS))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document."""
    return toxicity.score_toxicity(read_table(spark, folder, DOCUMENTS), read_table(spark, folder, "labels"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, and whether to keep it."""
    docs = read_table(spark, folder, DOCUMENTS).select("doc_id", "text", "source", "lang")
    return quality.judge_quality(docs, read_table(spark, folder, "labels")).drop("text")
