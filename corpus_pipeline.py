"""Prepares a text corpus for training: filter, deduplicate, mask, mix and pack.

Each stage takes (spark, docs, root) and returns what it keeps with the columns of
``docs``; the last returns token sequences. The output of a stage is written before
the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.config import new_run_dir
from staylake.llm import mixing, near_dups, packing, quality, secrets
from staylake.llm.queries import tokenizer_file
from staylake.llm.text import word_count


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality.judged(docs).where("kept").select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates; documents without an id all stay."""
    kept = near_dups.near_duplicates(docs).where("kept and doc_id is not null").select("doc_id")
    one = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return one.select(docs.columns).union(docs.where("doc_id is null"))


def mask_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace every secret in the texts."""
    masked = secrets.with_secrets(docs).withColumn("text", secrets.masked(F.col("text"), F.col("secrets")))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or drop documents so that sources meet their shares of the corpus."""
    mix = mixing.mixed(docs, word_count(F.col("text"))).where("copies > 0")
    return mix.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token sequences of at most 4096 ids, as pieces of documents."""
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``; their outputs lie in the shared folder."""
    out = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for n, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{out}/{n}")
        docs = spark.read.parquet(f"{out}/{n}")
    return docs
