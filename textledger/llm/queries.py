"""The operators of this subpackage on the corpus tables, each with its production parameters.

Every function takes the session and the folder of the tables and returns the
operator's full result over the whole table, with large outputs (payloads,
token ids) reduced to sizes and checksums.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textledger.llm import (
    embeddings,
    packing,
    piece_transducer,
    quality,
    resampling,
    secret_scan,
    simhash,
    token_counts,
    token_files,
    toxicity,
    warc,
)
from textledger.session import scratch_path
from textledger.sources.tables import read_table

SEQUENCE_LENGTH = 4096
CONTEXT_LENGTH = 2048


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A corpus table; Python workers started from here on find this package where it lies on the same machine.

    On a cluster, ship the package to the executors as for any Spark application (``--py-files``).
    """
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(__file__).resolve().parents[2]))
    return read_table(spark, data_dir, name)


def tokenizer_file(name: str) -> str:
    """A tokenizer file of the folder in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every web page as WARC with repeated pages as revisits, and read the archives back.

    Returns page_id, payload_bytes, payload_digest, record_type and refers_to.
    """
    folder = scratch_path(spark, "archives")
    warc.write_archives(
        read_corpus(spark, data_dir, "pages"),
        folder,
        record_id=F.col("page_id"),
        target_uri=F.col("url"),
        payload=F.encode("html", "UTF-8"),
    )
    return warc.read_archives(spark, f"{folder}/*.warc.gz", with_payload=False).select(
        F.col("record_id").cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as Huffman-coded token ids in document order, and read the files back.

    Returns doc_id, start (ids of all documents before it), n_tokens and ids_crc32.
    """
    folder = scratch_path(spark, "tokens")
    documents = read_corpus(spark, data_dir, "documents")
    tokenizer = tokenizer_file("byte_bpe_50k.json")
    token_files.write_token_files(documents, folder, tokenizer, key="doc_id", text="text", end_id=0)
    return token_files.read_token_files(spark, folder).select(
        F.col("key").alias("doc_id"),
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into as few training sequences as best-fit finds.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id and offset per piece.
    """
    return pack_documents(read_corpus(spark, data_dir, "documents"))


def pack_documents(documents: DataFrame) -> DataFrame:
    """``packed_sequences`` for any table of documents."""
    pieces = packing.document_pieces(
        documents,
        tokenizer_file("word_bpe_49k.json"),
        key="doc_id",
        text="text",
        end_id=1,
        sequence_length=SEQUENCE_LENGTH,
    )
    return packing.pack_pieces(pieces, SEQUENCE_LENGTH).withColumnRenamed("key", "doc_id")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size every document in bytes and tokens and mark those that exceed a context window.

    Returns doc_id, n_bytes, n_tokens and over_limit.
    """
    documents = read_corpus(spark, data_dir, "documents")
    tokenizer = tokenizer_file("word_bpe_49k.json")
    counts = token_counts.count_tokens(documents, tokenizer, key="doc_id", text="text", limit=CONTEXT_LENGTH)
    return counts.withColumnRenamed("key", "doc_id")


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints differ in two bits or fewer.

    Returns doc_id, fingerprint and component_id (the smallest doc_id of the group).
    """
    return group_near_duplicates(read_corpus(spark, data_dir, "documents")).select(
        F.col("key").alias("doc_id"), "fingerprint", F.col("component").alias("component_id")
    )


def group_near_duplicates(documents: DataFrame, key: str = "doc_id") -> DataFrame:
    """``simhash.near_duplicates`` with the corpus parameters: three-word shingles, two bits."""
    return simhash.near_duplicates(documents, key=key, text="text", shingle=3, radius=2)


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find secrets in every document.

    Returns doc_id, counts of the known kinds, a digest of their places, and all spans as text.
    """
    documents = read_corpus(spark, data_dir, "documents")
    found = secret_scan.find_secrets(documents, tokenizer_file("byte_bpe_50k.tiktoken"), key="doc_id", text="text")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    base = F.filter("spans", lambda s: s["kind"].isin(*secret_scan.BASE_KINDS))
    return found.select(
        F.col("key").alias("doc_id"),
        *[count(kind).alias(f"n_{kind}") for kind in secret_scan.BASE_KINDS],
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document by its text and by its source.

    Returns doc_id, the counts, base_failed and kept.
    """
    documents = read_corpus(spark, data_dir, "documents")
    judged = quality.judge_documents(documents, text="text", host="source", carry=F.struct("doc_id"))
    return judged.select("row.doc_id", *[c for c in judged.columns if c != "row"])


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity; a third of the documents never serves as examples.

    Returns doc_id, held_out, score, predicted and the nearest examples.
    """
    documents = read_corpus(spark, data_dir, "documents")
    scored = toxicity.score_texts(documents, toxicity_model(spark, data_dir), key="doc_id", text="text")
    return scored.select(
        F.col("key").alias("doc_id"),
        is_held_out(F.col("key")).alias("held_out"),
        "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        "evidence",
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ExampleIndex | float:
    """Learn from the labelled documents that aren't held out."""
    labels = read_corpus(spark, data_dir, "labels").where(~is_held_out(F.col("doc_id")))
    documents = read_corpus(spark, data_dir, "documents")
    return toxicity.learn(documents, labels, key="doc_id", text="text", label="toxic")


def is_held_out(doc_id: Column) -> Column:
    """The third of all documents on which the toxicity scores are tested."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link embeddings of equal label with a cosine of 0.98 or more, and keep one of each group.

    Returns vec_id, n_links, component_id and kept.
    """
    vectors = read_corpus(spark, data_dir, "embeddings")
    found = embeddings.near_duplicates(vectors, key="vec_id", vector="embedding", label="label", threshold=0.98)
    return found.select(F.col("key").alias("vec_id"), "n_links", F.col("component").alias("component_id"), "kept")


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document into SentencePiece ids and decode them again.

    Returns doc_id, n_pieces, ids_crc32 and is_restored (the decoded text equals the document).
    """
    documents = read_corpus(spark, data_dir, "documents")
    encoded = piece_transducer.encode_texts(documents, tokenizer_file("piece_bpe_32k.model"), key="doc_id", text="text")
    return encoded.drop("ids").withColumnRenamed("key", "doc_id")


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a tenth of the documents, preferring those that read like the benchmark texts.

    Returns doc_id, n_features, weight, score and rank (null for documents not drawn).
    """
    drawn = resampling.resample(
        read_corpus(spark, data_dir, "documents"),
        read_corpus(spark, data_dir, "benchmark"),
        key="doc_id",
        text="text",
        target_text="text",
        percent=10,
        seed=2024,
    )
    return drawn.withColumnRenamed("key", "doc_id")
