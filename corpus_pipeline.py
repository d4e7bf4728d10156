"""From raw documents to a deduplicated, mixed and tokenised training corpus.

Each stage takes the documents that the stage before kept, written as Parquet
and read again, so a run can stop and go on between stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridstrip.llm.exact_dedup import drop_copies
from gridstrip.llm.language_id import UNKNOWN, identify_languages
from gridstrip.llm.mixing import mix_sources
from gridstrip.llm.near_dedup import drop_near_copies
from gridstrip.llm.queries import documents, word_tokenizer
from gridstrip.llm.storage import stored
from gridstrip.llm.word_table import decode_ids, encode_texts


def keep_identified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language is identified; those without a letter go."""
    return identify_languages(docs).filter(F.col("lang_pred") != UNKNOWN).select(*docs.columns)


def keep_first_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group with equal texts."""
    return drop_copies(docs)


def keep_first_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word runs."""
    return drop_near_copies(docs, shingle_words=5, similarity=0.8)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that sources weigh the square root of their size."""
    return mix_sources(docs).select(*docs.columns)


def tokenise(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document and, for inspection, what they decode to."""
    return decode_ids(encode_texts(docs, word_tokenizer()), word_tokenizer())


STAGES = [
    ("language", keep_identified),
    ("exact_copies", keep_first_copies),
    ("near_copies", keep_first_near_copies),
    ("mixing", mix),
    ("tokens", tokenise),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``folder``."""
    docs = documents(spark, folder)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), f"corpus-{name}")
    return STAGES[-1][1](spark, docs, folder)
