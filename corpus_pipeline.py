"""From raw documents to a training corpus of token ids.

Each stage takes (spark, docs, sf_dir), with docs in the columns of the `documents` table,
and returns what it keeps of them. The last one returns token ids.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewership.llm.byte_pairs import default_rank_path, encode_texts
from viewership.llm.mixing import mix_texts
from viewership.llm.near_duplicates import near_duplicate_groups
from viewership.llm.quality import judge
from viewership.llm.repeated_lines import without_shared_lines
from viewership.session import checkpoint_root


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return judge(docs).where("kept").select(docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that many of them share."""
    return _with_text(without_shared_lines(docs), F.when(F.col("text").isNotNull(), F.col("kept_text")), docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each group of near duplicates. Documents
    without a doc_id stay, as they can't be told apart."""
    first = near_duplicate_groups(docs).where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").unionByName(docs.where("doc_id IS NULL")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The texts that a mix of the sources takes, as often as it takes them."""
    return _with_text(mix_texts(docs), F.col("text"), docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids in place of the texts."""
    return encode_texts(docs, default_rank_path())


def _with_text(docs: DataFrame, text, columns: list[str]) -> DataFrame:
    docs = docs.withColumn("text", text)
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(columns) if "n_chars" in columns else docs.select(columns)


STAGES = [
    ("quality rules", keep_good),
    ("shared lines", drop_shared_lines),
    ("near duplicates", keep_one_of_each_group),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the `documents` in sf_dir. What a stage returns is written below the
    checkpoint folder and read again by the next one."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
