"""Corpus jobs: each applies one operator to a whole stored table.

``root`` is the folder that holds ``documents.parquet`` and ``pages.parquet``. The
tokenizer files lie in the folder that TOKENIZER_DIR names, on every executor.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.llm import (html_text, mixing, near_dups, packing, quality, secrets, sharding, token_align,
                          url_filter)
from staylake.llm.text import word_count
from staylake.llm.token_counts import with_token_counts

# Crawl policy: the verdict of a domain with its subdomains, and a folder with all below it.
CRAWL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
# Words in host names that mark link farms, shops for pills, betting and the like.
BAD_HOST_NAMES = ("adult", "ads", "bets", "casino", "pills", "spam")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a window of 512 tokens."""
    docs = _documents(spark, root).select("doc_id", "text")
    return with_token_counts(docs, tokenizer_file("byte_bpe_50k.json"), limit=512).drop("text")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group of each document by a similarity of 0.8 on shingles of four words."""
    return near_dups.near_duplicates(_documents(spark, root), size=4, percent=80)


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """Crawl verdict of each page's url."""
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url")
    return url_filter.judged(pages, CRAWL_RULES, BAD_HOST_NAMES).drop("url")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard of each document, for shards of at most 16 MB of text."""
    docs = _documents(spark, root).select("doc_id", F.octet_length("text").alias("n_bytes"))
    return sharding.sharded(docs, size=F.col("n_bytes"), limit=16 << 20)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of each document: counts and digest of pattern matches, and all spans."""
    found = secrets.with_secrets(_documents(spark, root).select("doc_id", "text")).drop("text")
    of = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    counts = [of(kind).alias(f"n_{kind}") for kind, *_ in secrets.PATTERNS]
    base = F.filter("secrets", lambda s: s["kind"] != secrets.TAGGED)
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"),
                        _listed(F.col("secrets")).alias("spans"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix with source weights 1, 2, 3 takes of each document, at most three copies."""
    docs = _documents(spark, root).select("doc_id", "source", "text")
    mix = mixing.mixed(docs, word_count(F.col("text")), weights=(1, 2, 3), most=3)
    return mix.select("doc_id", "source", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts and verdict of each document."""
    return quality.judged(_documents(spark, root).select("doc_id", "text", "lang")).drop("text", "lang")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pieces of all documents in sequences of at most 4096 tokens."""
    pieces = packing.pack(_documents(spark, root), tokenizer_file("word_bpe_49k.json"), width=4096, end_id=2)
    return pieces.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of each stored web page."""
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url", "html")
    return html_text.with_main_text(pages).drop("html")


def token_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers align in each document, with a digest of the groups."""
    docs = _documents(spark, root).select("doc_id", "text")
    found = token_align.aligned(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return token_align.counted(found.withColumn("groups_sha256", digest).drop("groups"))
