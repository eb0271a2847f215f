"""The operators applied to whole tables of a data folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.llm.decontamination import benchmark_leaks
from creditlens.llm.html_text import extract_main_text
from creditlens.llm.merge_dropout import encode_with_dropout
from creditlens.llm.quality_rules import judge_documents
from creditlens.llm.repeated_bytes import remove_repeated_bytes
from creditlens.llm.repeated_passages import remove_repeated_passages
from creditlens.llm.similar_lines import remove_similar_lines
from creditlens.llm.simhash_groups import simhash_groups
from creditlens.llm.token_alignment import align_tokens
from creditlens.llm.token_counts import load_model, token_counts
from creditlens.llm.top_matches import top_matches
from creditlens.sources.tables import read_table

MODEL = "piece_bpe_32k.model"
BYTE_LEVEL = "byte_bpe_50k.json"


def _model_path(name: str = MODEL) -> str:
    """A tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def deduplicated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its words, how many repeat an earlier document, and a digest of the rest."""
    out = remove_repeated_passages(read_table(spark, root, "documents"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its SimHash fingerprint over 3-word shingles and its near-duplicate group."""
    out = simhash_groups(read_table(spark, root, "documents"), shingle=3)
    return out.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def judged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its quality counts and whether the rules keep it."""
    out = judge_documents(read_table(spark, root, "documents"), read_table(spark, root, "labels"), carry=["doc_id"])
    return out.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                      "base_failed", "kept")


def leaked_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found inside documents, with the place and similarity of the best window."""
    return benchmark_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 4,096 tokens."""
    return token_counts(read_table(spark, root, "documents"), load_model(_model_path()))


def sampled_segmentations(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded with one merge candidate in ten dropped."""
    return encode_with_dropout(read_table(spark, root, "documents"), load_model(_model_path()), dropout=0.1, seed=1)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page and its length."""
    out = extract_main_text(read_table(spark, root, "pages"))
    return out.withColumn("n_chars", F.length("text").cast("long"))


def deduplicated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its bytes, how many lie in 400-byte repeats, and a digest of the rest."""
    out = remove_repeated_bytes(read_table(spark, root, "documents"))
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def documents_without_similar_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that resemble an earlier line of the corpus."""
    return remove_similar_lines(read_table(spark, root, "documents").select("doc_id", "text"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth embedding.

    Components count as whole 256ths.  Vectors with a missing or infinite component take no part.
    """
    finite = "NOT exists(embedding, x -> x IS NULL OR isnan(x) OR abs(x) = double('infinity'))"
    vectors = read_table(spark, root, "embeddings").where(finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(256 * x.cast("double"))).alias("vector"))
    return top_matches(vectors, vectors.where("vec_id % 50 = 0"), 5)


def aligned_documents(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece tokenizer correspond in every document."""
    byte_level = load_model(_model_path(BYTE_LEVEL)).decode()
    return align_tokens(read_table(spark, root, "documents"), byte_level, load_model(_model_path()))
