"""Prepare a document table for language-model training, stage by stage.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame; `run` writes it as Parquet
below spark.checkpoint.dir and reads it back as the next stage's documents.  All stages but
the last return the columns of `documents`, whatever else these are named.  An empty table
passes all stages.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.llm.decontamination import benchmark_leaks
from creditlens.llm.merge_dropout import encode_with_dropout
from creditlens.llm.quality_rules import judge_documents
from creditlens.llm.runs import stage
from creditlens.llm.similar_lines import remove_similar_lines
from creditlens.llm.simhash_groups import simhash_groups
from creditlens.llm.token_counts import load_model
from creditlens.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep.

    Null and empty texts go, as they have fewer than ten words.  Repeated rows share their fate.
    """
    return judge_documents(docs, read_table(spark, sf_dir, "labels")).where("kept").select(docs.columns)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that resemble an earlier one; those left without words go.

    That includes null and empty texts.  Rows that repeat both id and text keep the same lines.
    """
    out = remove_similar_lines(docs).where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id.

    Documents without an id stay, as they can't stand for a group.  Null and empty texts are one
    group.  Rows that repeat the kept id all stay.
    """
    groups = simhash_groups(docs, shingle=3)
    copies = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item.

    Null and empty texts and documents without an id stay; rows that repeat an id share its fate.
    """
    leaks = benchmark_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with one merge candidate in ten dropped.

    Null and empty texts have no tokens; repeated rows are all encoded.
    """
    model = load_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return encode_with_dropout(docs, model, dropout=0.1, seed=1)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("benchmark_decontamination", benchmark_decontamination),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    for _, function in STAGES:
        docs = stage(function(spark, docs, sf_dir))
    return docs
