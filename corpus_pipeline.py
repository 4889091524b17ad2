"""From raw documents to packed training sequences, in stages that each keep their result.

Each stage takes the session, the documents its predecessor kept and the folder
of the corpus tables. Its result is written as Parquet to the shared checkpoint
folder and read from there by the next stage. All stages but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textledger.llm import quality, queries, secret_scan, toxicity
from textledger.llm.storage import stored


def drop_poor_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    judged = quality.judge_documents(docs, text="text", host="source", carry=F.struct("*"))
    return judged.where("kept").select("row.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that don't score as toxic; the model learns from the labelled documents of the corpus."""
    return toxicity.drop_toxic(docs, queries.toxicity_model(spark, sf_dir), key="doc_id", text="text")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near duplicates, also where ids are missing or repeated."""
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document"))
    # Written once, so that a row has the same number wherever it is read.
    numbered = stored(numbered, "numbered-documents")
    groups = queries.group_near_duplicates(numbered.select("row", "document.text"), key="row")
    repeats = groups.where("key != component").select(F.col("key").alias("row"))
    return numbered.join(repeats, "row", "left_anti").select("document.*")


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with the values of secrets replaced by a placeholder."""
    ranks = queries.tokenizer_file("byte_bpe_50k.tiktoken")
    clean = secret_scan.hide_secrets(docs, ranks, text="text")
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document, or piece of a long one, in the training sequences."""
    return queries.pack_documents(docs)


STAGES = [
    ("quality rules", drop_poor_quality),
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each_group),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on the documents table; returns the packed sequences."""
    docs = queries.read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
