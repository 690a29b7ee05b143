"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept.  All but the last return documents with
their own columns, whatever these are called; the last returns pieces of token ids with their places in
the sequences.  Every stage leaves out rows without a ``doc_id``.  Rows that share one are decided on
together, and an empty table gives an empty table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.line_dedup import drop_repeated_lines
from starmart.llm.ngram_join import join_similar
from starmart.llm.packing import pack_documents
from starmart.llm.quality_classifier import classify_quality
from starmart.llm.source_mixing import mix_sources
from starmart.llm.storage import read_table
from starmart.session import new_run_dir

#: Near copies share four fifths of their runs of five words.
NEAR_COPY_NGRAM = 5
NEAR_COPY_PERCENT = 80


def _named(docs: DataFrame) -> DataFrame:
    return docs.where("doc_id IS NOT NULL")


def _without(docs: DataFrame, removed: DataFrame) -> DataFrame:
    """``docs`` without the rows whose ``doc_id`` is in ``removed``."""
    ids = removed.select(F.col("doc_id").alias("removed_id"))
    return docs.join(ids, docs["doc_id"] == ids["removed_id"], "left_anti")


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    docs = _named(docs)
    return _without(docs, classify_quality(docs, read_table(spark, sf_dir, "labels")).where("predicted = 0"))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that an earlier document holds; those left without text go."""
    # All columns travel in one, so that none can clash with those of the operator.
    whole = _named(docs).select("doc_id", "text", F.struct(*docs.columns).alias("document"))
    lines = drop_repeated_lines(whole).where((F.col("n_dropped") == 0) | (F.trim("text") != ""))
    new = {"text": F.when(F.col("n_dropped") > 0, F.col("text")).otherwise(F.col("document.text"))}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(F.col("n_dropped") > 0, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("document.n_chars"))
    return lines.select(*[new.get(c, F.col("document").getField(c)).alias(c) for c in docs.columns])


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near copies."""
    docs = _named(docs)
    return _without(docs, join_similar(docs, NEAR_COPY_NGRAM, NEAR_COPY_PERCENT).where("doc_id <> component_id"))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them, the one at a source's cut rounded."""
    docs = _named(docs)
    taken = mix_sources(docs).where("taken > 0").groupBy("doc_id").agg(F.max(F.round(F.col("taken") / F.col("size"))).cast("int").alias("times"))
    taken = taken.where("times > 0").select(F.col("doc_id").alias("taken_id"), F.explode(F.sequence(F.lit(1), "times")).alias("time"))
    return docs.join(taken, docs["doc_id"] == taken["taken_id"]).select(*[docs[c] for c in docs.columns])


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, each piece with its place in a training sequence."""
    return pack_documents(_named(docs), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), with_ids=True)


STAGES = [
    ("quality classifier", good_quality),
    ("line dedup", without_repeated_lines),
    ("near copies", without_near_copies),
    ("source mix", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents, each written before the next one reads it."""
    docs, folder = read_table(spark, sf_dir, "documents"), new_run_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
