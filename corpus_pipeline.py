"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, folder) and returns a DataFrame. Its result is written and read
again as the next stage's input, so a lost executor costs no finished stage. All but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.llm import decontamination, languages, near_duplicates, packing, personal_data
from rentscope.llm.batches import stored
from rentscope.llm.tokens import read_tokenizer


def _as_documents(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """``rows`` with the columns of ``docs``; the character count follows the new text."""
    if "n_chars" in docs.columns:
        rows = rows.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return rows.select(docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Name the language of unlabelled documents, and drop those without any letter.

    Without labels to learn from, documents with letters stay and keep a null ``lang``.
    """
    found = languages.identify(docs, languages.train(docs))
    known = F.nullif("lang_pred", F.lit(languages.UNKNOWN))
    named = found.withColumn("lang", F.coalesce("lang", known))
    return named.where(known.isNotNull() | F.col("text").rlike(r"\p{L}")).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group linked by five-word shingles."""
    return near_duplicates.remove_near_duplicates(docs, words=5, percent=80).select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut benchmark passages out of the texts."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return _as_documents(decontamination.remove_passages(docs, benchmark), docs)


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind."""
    return _as_documents(personal_data.redact(docs), docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token pieces with their ids, packed into sequences of 4096 tokens."""
    # fewer known words than by default, as the ids themselves take memory here
    pieces = packing.token_pieces(
        docs, read_tokenizer("word_bpe_49k.json"), capacity=4096, end_id=1, with_ids=True, known_pieces=100_000
    )
    return packing.pack_pieces(stored(pieces, "pieces"), capacity=4096)


STAGES = [
    ("language identification", known_language),
    ("near-duplicate removal", without_near_duplicates),
    ("benchmark decontamination", without_benchmarks),
    ("personal data", without_personal_data),
    ("sequence packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder), "stage")
    return docs
