"""The corpus operators bound to a folder of tables, with production parameters."""

from __future__ import annotations

import os
from pathlib import Path

import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trayline.llm.alignment import link_tokens
from trayline.llm.common import id_fold
from trayline.llm.decontaminate import benchmark_matches, covered_words, word_count
from trayline.llm.filter_audit import audit_filters
from trayline.llm.language_id import fit_languages, language_of
from trayline.llm.mixing import mix
from trayline.llm.packing import pack
from trayline.llm.private_data import KINDS, private_spans, span_list
from trayline.llm.quality import fit_quality, quality_of
from trayline.llm.simhash import near_duplicates
from trayline.llm.token_counts import token_count
from trayline.llm.toxicity import fit_toxicity, toxicity_of
from trayline.llm.vector_tree import nearest
from trayline.session import new_run_dir


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones; the rest measures accuracy."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", id_fold("doc_id", 3) == 1)
    model = fit_languages(docs.where(~F.col("held_out")))
    return (docs.select("doc_id", "held_out", language_of(model, "text").alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")))


def labelled_documents(docs: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """Documents with a non-null label, one row per id: (doc_id, text, label)."""
    known = labels.where(F.col(label).isNotNull()).groupBy("doc_id").agg(F.max(label).alias(label))
    return docs.select("doc_id", "text").join(known, "doc_id")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from four fifths of the labelled ones."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = id_fold("doc_id", 5) == 0
    labelled = labelled_documents(docs, table(spark, tables_dir, "labels"), "toxic").where(~held_out)
    model = fit_toxicity(labelled, new_run_dir(spark, "toxicity"))
    return (docs.select("doc_id", held_out.alias("held_out"), toxicity_of(model, "text").alias("found"))
            .select("doc_id", "held_out", F.col("found.score").alias("score"),
                    (F.col("found.score") >= 0.5).cast("int").alias("predicted"),
                    F.col("found.evidence").alias("evidence")))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document and the near-duplicate group it belongs to."""
    found = near_duplicates(table(spark, tables_dir, "documents"), new_run_dir(spark, "near-duplicates"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
                        F.col("component").alias("component_id"))


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in every document: words hit, items found, and whether the document is contaminated."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    found = docs.select("doc_id", word_count("text").alias("n_words"),
                        benchmark_matches(table(spark, tables_dir, "benchmark"), "text").alias("found"))
    items = F.expr("array_sort(transform(array_distinct(found.items), i -> CAST(i AS string)))")
    found = found.select("*", "found.matches", covered_words("found.matches").alias("n_hit"), items.alias("items"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "matches")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a mix of one and a half times the corpus takes of every document."""
    return mix(table(spark, tables_dir, "documents"), new_run_dir(spark, "mix"))


def token_ranks(folder: str | None = None) -> bytes:
    """The rank file of the byte-level tokenizer; the folder defaults to TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken").read_bytes()


def packed_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as packed rows of token ids."""
    return pack(table(spark, tables_dir, "documents"), token_ranks())


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from three quarters of the labelled ones."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = id_fold("doc_id", 4) == 2
    model = fit_quality(labelled_documents(docs, table(spark, tables_dir, "labels"), "quality").where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), quality_of(model, "text").alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.7).cast("int")))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest rows of every twentieth embedding."""
    return nearest(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0, new_run_dir(spark, "nearest"))


def word_pieces(folder: str | None = None) -> list[str]:
    """Pieces of the SentencePiece vocabulary; the folder defaults to TOKENIZER_DIR."""
    model = sentencepiece.SentencePieceProcessor(model_file=str(Path(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))
    return [model.id_to_piece(i) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Greedy word-piece length of every document."""
    return table(spark, tables_dir, "documents").select("doc_id", token_count(word_pieces(), "text").alias("n_tokens"))


def tokenizer_pair(folder: str | None = None) -> tuple[str, bytes]:
    """The byte-level and the SentencePiece tokenizer to align; the folder defaults to TOKENIZER_DIR."""
    path = Path(folder or os.environ["TOKENIZER_DIR"])
    return (path / "byte_bpe_50k.json").read_text(encoding="utf-8"), (path / "piece_bpe_32k.model").read_bytes()


def document_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document."""
    return link_tokens(table(spark, tables_dir, "documents"), *tokenizer_pair(), new_run_dir(spark, "alignment"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five filters remove per source, in every order."""
    return audit_filters(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))


def document_private_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal identifiers in every document: numbers and digest of those in a strict format, and all places."""
    found = private_spans(table(spark, tables_dir, "documents"), new_run_dir(spark, "private-data"))

    def number_of(kind: int) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")

    counts = [number_of(i).alias(f"n_{kind}") for i, kind in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(span_list(F.col("base")), 256).alias("base_sha256"),
                        span_list(F.array_sort(F.concat("base", "added"))).alias("spans"))
