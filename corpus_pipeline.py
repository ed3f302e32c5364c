"""Prepare a document table for training: identify, clean, de-duplicate, mix and pack.

``STAGES`` lists the steps in order. Each is a function of ``(spark, docs, base_dir)``; all
but the last return the columns of the documents, and each works on all that its predecessor
kept. ``run`` applies them to the ``documents`` table of a folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.language_id import UNDETERMINED, language_profiles, with_language
from tablewright.llm.line_dedup import delete_later_copies
from tablewright.llm.mixing import mixed, tempered_shares
from tablewright.llm.packing import packed_sequences
from tablewright.llm.simhash import simhash_groups
from tablewright.session import run_folder, table_path


def keep_identified(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents whose language can be told; texts without a letter go."""
    language = with_language(docs.select(F.struct("*").alias("row"), "text"), language_profiles(docs))
    return language.where(F.col("language.lang_pred") != UNDETERMINED).select("row.*")


def delete_repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without later copies of line runs."""
    return delete_later_copies(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of every SimHash group: the one with the smallest id, and no id only if none has one.

    Documents are told apart by id and text, so different texts that share an id don't replace each other.
    """
    identity = F.struct(F.col("doc_id").isNull(), "doc_id", F.sha2("text", 256)).alias("identity")
    groups = simhash_groups(docs.select(identity.alias("doc_id"), "text"), words=3, max_bits=2)
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias("identity"))
    return (docs.select(F.struct("*").alias("row"), identity).join(kept, "identity", "left_semi")
            .dropDuplicates(["identity"]).select("row.*"))


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents in an order that interleaves their sources, small sources weighted up."""
    return mixed(docs, tempered_shares(docs))


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The pieces of each training sequence; sequences follow the order of the documents."""
    return packed_sequences(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), in_order=True)


STAGES = [
    ("language identification", keep_identified),
    ("line de-duplication", delete_repeated_lines),
    ("near-duplicate removal", keep_one_of_each_group),
    ("source mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each written before the next one reads it."""
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    folder = run_folder(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
