"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame; its result is
written as Parquet and read again as the next stage's docs. All but the last
return the columns of the documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from storetrace.llm.lines import without_shared_lines
from storetrace.llm.near_text import near_duplicates
from storetrace.llm.packing import pack_documents
from storetrace.llm.pii import redact_documents
from storetrace.llm.quality import judge_documents
from storetrace.session import run_dir


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the basic rules and are no outliers among their peers.

    Null, empty and very short texts fail the rules. A repeated row is judged like its
    copy. Rows without a doc_id can't be told apart, so they stay.
    """
    rejected = judge_documents(docs).where("not kept").select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti").select(*docs.columns)


def line_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Texts without the lines that ten or more documents share.

    Every row stays, with an empty text if the text was null or nothing is left of it. Repeated rows count each.
    """
    return without_shared_lines(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest doc_id.

    Of rows that share that doc_id, one stays. Documents without words are no copies of each
    other, and rows without a doc_id stay.
    """
    copies = near_duplicates(docs).where("not kept").select("doc_id")
    # Only the few texts whose doc_id is repeated are compared by it, not all of them.
    repeated = docs.groupBy("doc_id").agg(F.count("*").alias("rows")).where("rows > 1 and doc_id is not null").select("doc_id")
    several = docs.join(repeated, "doc_id", "left_semi").join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id"])
    single = docs.join(copies.unionByName(repeated.withColumn("doc_id", F.col("doc_id").cast("long"))), "doc_id", "left_anti")
    return single.select(*docs.columns).unionByName(several.select(*docs.columns))


def personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Texts with personal data replaced by its kind; every row stays, and a null text becomes an empty one."""
    return redact_documents(docs)


def packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of documents with their token ids and places in sequences of 2,048 tokens.

    A null or empty text gives one piece that holds the end sign alone; a repeated row is packed again.
    """
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("personal_data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table documents; each result is a table in the shared folder."""
    base = run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{base}/{name}")
        docs = spark.read.parquet(f"{base}/{name}")
    return docs
