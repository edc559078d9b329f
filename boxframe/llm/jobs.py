"""The corpus jobs over a folder of tables: each takes the session and the folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxframe.llm import (embeddings, exact_dedup, fill_in_middle, html_text, manifest, mixing, packing, quality, secrets,
                          sharding, simhash, token_counts, toxicity)

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def default_tokenizer() -> str:
    """The word-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Places of all documents in sequences of 2048 tokens, with a checksum of each piece's ids."""
    pieces = packing.token_pieces(table(spark, folder, "documents"), default_tokenizer())
    packed = packing.pack_pieces(pieces.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens"))
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def scan_documents(spark: SparkSession, folder: str, findings: DataFrame) -> DataFrame:
    """Secrets in all documents, judged by what the labelled ``findings`` teach."""
    return secrets.find_secrets(table(spark, folder, "documents"), findings)


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes in which sources weigh 3, 1 and 2 in turn."""
    return mixing.mix_sources(mixing.document_words(table(spark, folder, "documents"))).select(
        "doc_id", "size", "source_size", "target", "taken")


def link_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings that are near copies of each other within their label."""
    return embeddings.near_duplicate_vectors(table(spark, folder, "embeddings"))


def find_equal_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the one that stays of those with the same text."""
    return exact_dedup.duplicate_groups(table(spark, folder, "documents")).drop("n_chars")


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is toxic."""
    return toxicity.toxicity_scores(table(spark, folder, "documents"), table(spark, folder, "labels"))


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_main_text(table(spark, folder, "pages"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in eight shards of equal bytes."""
    placed = sharding.shard_by_bytes(sharding.document_sizes(table(spark, folder, "documents")))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def link_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints differ by at most three bits."""
    found = simhash.near_duplicates(table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is of good quality."""
    return quality.quality_scores(table(spark, folder, "documents"), table(spark, folder, "labels"))


def arrange_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document arranged for fill-in-the-middle training, with digests of the result and of the text rebuilt from it."""
    found = fill_in_middle.fill_in_middle(table(spark, folder, "documents"))
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(fill_in_middle.original_text(), 256).alias("restored_sha256"))


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether they are more than a sequence of 2048 holds."""
    counts = token_counts.count_tokens(table(spark, folder, "documents"), default_tokenizer())
    return counts.withColumn("over_limit", F.col("n_tokens") > 2048)


def prove_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's proof in a manifest by language, and whether it holds after a third of the texts lost their capitals."""
    docs, text = table(spark, folder, "documents"), F.col("text")
    plain = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    leaf = manifest.row_digest([*plain, text])
    found = F.when(altered, manifest.row_digest([*plain, F.translate(text, CAPITALS, SMALL)])).otherwise(leaf)
    return manifest.prove_rows(docs.select("doc_id", "lang", leaf.alias("leaf"), found.alias("found")), "lang", "doc_id").select(
        "doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified")
