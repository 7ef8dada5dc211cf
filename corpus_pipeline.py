"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept. ``run`` writes
every stage's result as Parquet to the session's shared folder and reads it
again for the next one, so that a lost executor costs no more than its own
stage's tasks.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from linkstats.llm.corpus import read_table, stored
from linkstats.llm.decontamination import without_benchmark_text
from linkstats.llm.language_id import in_a_language
from linkstats.llm.near_duplicates import first_of_each_group
from linkstats.llm.packing import TOKENIZER, pack
from linkstats.llm.repeats import texts_without_repeats


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are in no language."""
    return in_a_language(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return first_of_each_group(docs, shingle_words=3, max_bits=3)


def cut_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages out of documents that an earlier one already holds."""
    return texts_without_repeats(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark questions or answers."""
    return without_benchmark_text(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences of 2048 token ids."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


STAGES = [
    ("language ID", identify_languages),
    ("near duplicates", drop_near_duplicates),
    ("repeated text", cut_repeated_text),
    ("benchmark text", drop_benchmark_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
