"""Token counts of texts, kept by digest so that no text is encoded twice.

A text's count depends on nothing but the text and the tokenizer.  Counts are
therefore stored under the digests of both: a run looks up what is stored,
encodes one copy of each text that is missing, and appends the new counts for
later runs.  Copies of a text meet only as digests, never as texts."""

from __future__ import annotations

import hashlib
import os
from importlib.metadata import version

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxframe.llm.common import stored
from boxframe.llm.tokens import encoder_for
from boxframe.session import work_dir

CACHE = "tokenizer string, digest binary, n_tokens bigint"
BROADCAST_DIGESTS = 20_000  # missing digests that every executor may hold: some 2 MB


def tokenizer_digest(tokenizer_file: str) -> str:
    """Digest of a tokenizer's version: its file, and the library that reads it."""
    library = "sentencepiece" if tokenizer_file.endswith(".model") else "tokenizers"
    with open(tokenizer_file, "rb") as f:
        return hashlib.sha256(f"{library} {version(library)}\n".encode() + f.read()).hexdigest()


def _encoded(texts: DataFrame, tokenizer_file: str) -> DataFrame:
    """digest and n_tokens of ``texts`` (digest, text)."""
    with open(tokenizer_file, "rb") as f:
        tokenizer = texts.sparkSession.sparkContext.broadcast((tokenizer_file, f.read()))

    def count(batches):
        encoder = encoder_for(*tokenizer.value)
        for batch in batches:
            counts = [len(encoder.encode(text.as_py())) // 4 for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64())], ["digest", "n_tokens"])

    return texts.select("digest", "text").mapInArrow(count, "digest binary, n_tokens bigint")


def count_tokens(docs: DataFrame, tokenizer_file: str, cache: str | None = None) -> DataFrame:
    """doc_id, n_bytes (UTF-8) and n_tokens of every row of ``docs`` (doc_id, text).

    ``cache`` is a folder that all executors share; it is created where there is none,
    and runs that are given the same one share their counts.  Without it, the run keeps a
    cache of its own.  Null texts count as empty ones, repeated rows get a row
    each, an empty table gives an empty one, and other columns are ignored."""
    spark = docs.sparkSession
    cache = cache or os.path.join(work_dir(spark, "token_counts"), "cache")
    tokenizer = tokenizer_digest(tokenizer_file)
    spark.createDataFrame([], CACHE).write.mode("append").partitionBy("tokenizer").parquet(cache)

    def known() -> DataFrame:
        # Runs side by side may both have appended a text's count.
        return (spark.read.schema(CACHE).parquet(cache).where(F.col("tokenizer") == tokenizer)
                .groupBy("digest").agg(F.min("n_tokens").alias("n_tokens")))

    text = F.coalesce(F.col("text"), F.lit(""))
    digest = F.unhex(F.sha2(text, 256)).alias("digest")
    rows = stored(docs.select(F.col("doc_id").cast("long"), F.octet_length(text).cast("long").alias("n_bytes"), digest), "digests")
    missing = stored(rows.select("digest").distinct().join(known(), "digest", "left_anti"), "missing")
    n = missing.count()
    if n:
        texts = docs.select(digest, text.alias("text"))
        if n <= BROADCAST_DIGESTS:
            texts = texts.join(F.broadcast(missing), "digest", "left_semi")
        texts = texts.dropDuplicates(["digest"])
        if n > BROADCAST_DIGESTS:
            texts = texts.join(missing.hint("merge"), "digest", "left_semi")
        (_encoded(texts, tokenizer_file).select(F.lit(tokenizer).alias("tokenizer"), "digest", "n_tokens")
         .write.mode("append").partitionBy("tokenizer").parquet(cache))
    return rows.join(known(), "digest").select("doc_id", "n_bytes", "n_tokens")
