"""From raw documents to training sequences, stage by stage.

Each stage takes what the one before it kept, as a table of documents, and its
decisions take effect on the rows it returns; the last returns token sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boxframe.llm.common import StoredSteps
from boxframe.llm.exact_dedup import drop_exact_duplicates
from boxframe.llm.jobs import default_tokenizer, table
from boxframe.llm.mixing import mixed_documents
from boxframe.llm.packing import pack_pieces, token_pieces
from boxframe.llm.quality import drop_low_quality
from boxframe.llm.simhash import drop_near_duplicates


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts, learned from the folder's labelled documents."""
    return drop_low_quality(docs, table(spark, folder, "labels"))


def keep_one_of_equal_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of those with the same text."""
    return drop_exact_duplicates(docs)


def keep_one_of_similar_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def mix_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixed_documents(docs)


KEPT_WORDS = 60_000  # that a packing worker remembers, beside what earlier stages left in its executor's memory


def pack_into_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of documents with their token ids and their places in training sequences."""
    return pack_pieces(token_pieces(docs, default_tokenizer(), kept_words=KEPT_WORDS))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("exact dedup", keep_one_of_equal_texts),
    ("SimHash near-dedup", keep_one_of_similar_texts),
    ("mixing sources to target weights", mix_by_source),
    ("best-fit packing", pack_into_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; each stage's result is stored and read again."""
    docs, steps = table(spark, folder, "documents"), StoredSteps("stage")
    for _, stage in STAGES:
        docs = steps.store(stage(spark, docs, folder))
    return docs
