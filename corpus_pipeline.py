"""Corpus preparation from raw documents to packed token ids.

Each stage takes the documents its predecessor kept; its result is written as
Parquet and read again before the next stage starts, so a lost executor never
costs more than the running stage.  All stages but the last return the columns
of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trayline.llm.common import stored
from trayline.llm.decontaminate import benchmark_matches
from trayline.llm.mixing import mixed_documents
from trayline.llm.packing import pack
from trayline.llm.queries import labelled_documents, table, token_ranks
from trayline.llm.simhash import near_duplicates
from trayline.llm.toxicity import fit_toxicity, toxicity_of
from trayline.session import new_run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below one half for toxicity."""
    labelled = labelled_documents(docs, table(spark, sf_dir, "labels"), "toxic")
    model = fit_toxicity(labelled, new_run_dir(spark, "toxicity"))
    return docs.where(toxicity_of(model, "text")["score"] < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id; copies under one id count once."""
    folder = new_run_dir(spark, "near-duplicates")
    groups = stored(near_duplicates(docs, folder), folder, "groups")
    repeated = groups.groupBy("doc_id").count().where("count > 1").select("doc_id")
    later = groups.where("doc_id <> component").select("doc_id").distinct()
    kept = docs.join(later, "doc_id", "left_anti").select(docs.columns)
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(once.select(docs.columns))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any verbatim benchmark passage."""
    return docs.where(F.size(benchmark_matches(table(spark, sf_dir, "benchmark"), "text")["items"]) <= 0)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The sources at their target sizes; a document taken twice occurs twice."""
    return mixed_documents(docs, new_run_dir(spark, "mix"))


def pack_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packed rows of token ids."""
    return pack(docs, token_ranks())


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("mixing", mix_sources),
    ("token ids", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    folder, docs = new_run_dir(spark, "corpus"), table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, sf_dir), folder, f"stage-{number}")
    return docs
