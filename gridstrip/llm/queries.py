"""The operators applied to the ``documents`` table of a folder.

Every function takes a session and the folder that holds ``documents.parquet``
(and ``labels.parquet`` for the quality rules).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridstrip.llm import (
    chunk_dedup,
    collocations,
    exact_dedup,
    fill_middle,
    language_id,
    line_runs,
    mixing,
    near_dedup,
    quality_rules,
    suffix_dedup,
    token_files,
    toxicity,
    word_table,
)
from gridstrip.llm.storage import fresh_path

#: Ends each document in token files.
END_ID = 1


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def word_tokenizer() -> str:
    """The word-level byte-pair tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a quarter of them, by a checksum of the id, is never learned from."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    found = language_id.identify_languages(documents(spark, folder), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without passages that an earlier one has, and how much was cut."""
    cut = chunk_dedup.cut_repeats(documents(spark, folder).select("doc_id", "text"))
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span["stop"] - span["start"])
    return cut.select("doc_id", n_removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), "removed", "text")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the text they decode to."""
    encoded = word_table.encode_texts(documents(spark, folder).select("doc_id", "text"), word_tokenizer())
    return word_table.decode_ids(encoded, word_tokenizer()).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    groups = near_dedup.near_groups(documents(spark, folder), shingle_words=2, similarity=0.8)
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files and list its documents as read back from them."""
    path = fresh_path(spark, "tokens")
    token_files.write_tokens(documents(spark, folder), path, word_tokenizer(), END_ID)
    return token_files.read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics and the verdict of the learned quality rules."""
    return quality_rules.judge_quality(documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus with sources weighted by the square root of their size, in random order."""
    return mixing.mix_sources(documents(spark, folder))


def repeated_line_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without runs of lines that an earlier one has."""
    return line_runs.drop_line_runs(documents(spark, folder).select("doc_id", "text"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For each document the equal one that stays."""
    return exact_dedup.find_copies(documents(spark, folder))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without its 400-byte strings that start elsewhere too."""
    cut = suffix_dedup.cut_repeated_bytes(documents(spark, folder), length=400)
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span["stop"] - span["start"])
    return cut.select("doc_id", "n_bytes", n_removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def attracting_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest collocations of each language."""
    return collocations.collocations(documents(spark, folder).select("text", "lang"))


def rearranged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fill-in-the-middle texts as digests, with the digest of what they restore to."""
    cut = fill_middle.fill_in_middle(documents(spark, folder).select("doc_id", "text"))
    back = fill_middle.restored(F.col("output"), F.col("form"))
    return cut.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(back, 256).alias("restored_sha256"),
    )


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic every document is; a fifth of them, by a checksum of the id, is never learned from."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    docs = documents(spark, folder).select("doc_id", "text")
    model = toxicity.learn(docs, spark.read.parquet(f"{folder}/labels.parquet"), ~held_out)
    found = toxicity.tag_toxic(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "score", F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"), "toxic_spans")
