"""Prepare a text corpus for training: judge, deduplicate, mask, mix and pack documents.

Every stage is a function of (spark, docs, folder) that works on all documents its
predecessor kept. ``run`` stores each stage's result in the shared folder before the
next one starts, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.llm import mixing, near_duplicates, packing, pii, quality
from orderlake.session import materialize
from orderlake.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    judged = quality.judge_quality(docs, read_table(spark, folder, "labels"))
    return judged.where("quality_keep").select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document of smallest id of every group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts by its kind, and count characters anew."""
    return pii.mask_documents(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents of small sources until each source has its weight in the mix."""
    return mixing.repeat_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place all documents in training sequences: one row per piece, with its token ids.

    ``packing.assemble_sequences`` joins the pieces of each sequence.
    """
    return packing.pack_pieces(packing.cut_into_pieces(docs))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near duplicates", keep_one_of_near_duplicates),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in order over the folder's ``documents``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
