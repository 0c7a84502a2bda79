"""The corpus operators applied to a folder of tables, with production parameters.

Each query takes (spark, folder), where the folder holds one ``<table>.parquet`` per table,
and returns a digest of its operator's result for every row of the table it works on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.llm import decontamination as passages
from rentscope.llm import importance, languages, licences, near_duplicates, packing, personal_data, repeated_text, sharding, token_files, top_scores
from rentscope.llm.batches import new_folder, stored
from rentscope.llm.tokens import read_tokenizer


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many of its words lie in benchmark passages, and of which items."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = passages.find_passages(docs, table(spark, folder, "benchmark"), keep_text=False)
    n_hit = F.aggregate("benchmark_spans", F.lit(0).cast("long"), lambda total, run: total + run[1] - run[0])
    return found.select(
        "doc_id",
        F.col("benchmark_words").alias("n_words"),
        n_hit.alias("n_hit"),
        F.size("benchmark_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("benchmark_items", ",").cast("binary"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def sequence_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token pieces, packed into as few 4096-token sequences as found."""
    docs = table(spark, folder, "documents")
    pieces = packing.token_pieces(docs, read_tokenizer("word_bpe_49k.json"), capacity=4096, end_id=1)
    return packing.pack_pieces(stored(pieces, "pieces"), capacity=4096)


def token_output(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as Simple-8b token files and report what the files hold."""
    files = new_folder(spark, "tokens")
    token_files.write_token_files(
        table(spark, folder, "documents"), files, read_tokenizer("byte_bpe_50k.json"), end_id=0
    )
    return token_files.read_token_files(spark, files)


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document; a third of them is held out of training."""
    docs = table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    model = languages.train(docs.where(~held_out))
    rows = docs.select("doc_id", "text", held_out.alias("held_out"))
    return languages.identify(rows, model, keep_text=False)


def exact_top_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best inner products of every vector whose id is divisible by 20."""
    return top_scores.top_scores(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def byte_balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of near equal bytes, equal texts together."""
    return sharding.shard_documents(table(spark, folder, "documents"), shards=40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The component of every document, linked at 0.8 Jaccard similarity of two-word shingles."""
    return near_duplicates.near_duplicates(table(spark, folder, "documents"), words=2, percent=80)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur again."""
    found = repeated_text.remove_repeated_text(table(spark, folder, "documents"), length=200)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def licence_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notice of every document that has one, and how many passages hold one."""
    found = licences.scan_licences(table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", "licence", "licence_similarity", "licence_passages")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds personal data: counts by kind, and all spans."""
    found = personal_data.find_personal_data(table(spark, folder, "documents").select("doc_id", "text"))
    written = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    return found.select(
        "doc_id",
        *(F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
          for kind in personal_data.PATTERNS),
        F.sha2(written(F.filter("spans", lambda s: s["kind"] != "id")).cast("binary"), 256).alias("base_sha256"),
        written("spans").alias("spans"),
    )


def importance_draw(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents of 20 words and more, drawn to read like the benchmark texts."""
    docs, target = (table(spark, folder, name) for name in ("documents", "benchmark"))
    return importance.resample(docs, target, percent=10, min_words=20)
