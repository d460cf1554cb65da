"""Jobs of (spark, tables_dir) over the stored corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm import (
    alignment, collocations, decontamination, packing, personal_data, quality, sharding, simhash, tokens, toxicity, url_rules,
    vector_search,
)

SHARDS = 16
# Sites that are left out of the corpus, and parts of them that are let in again.
SITE_RULES = [
    ("net", "/", "block"), ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"), ("org", "/fr/", "allow"),
]


def read(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{table}.parquet")


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Put all documents into 16 shards by rendezvous hashing of their ids."""
    return sharding.assign_shards(read(spark, tables_dir, "documents"), SHARDS)


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark questions, with other names and numbers too."""
    return decontamination.find_leaks(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans of personal identifiers in every document."""
    return personal_data.span_report(read(spark, tables_dir, "documents"))


def filter_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page may enter the corpus by the rules for its site."""
    rules = spark.createDataFrame(SITE_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(read(spark, tables_dir, "pages"), rules)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    found = simhash.near_duplicates(read(spark, tables_dir, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text counts of every document and whether the quality rules keep it."""
    return quality.judge_quality(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"))


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training batches of all documents, bucketed by token count."""
    return packing.pack_batches(read(spark, tables_dir, "documents"), tokens.token_count(F.col("text")))


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Severity of toxic language in every document."""
    documents = read(spark, tables_dir, "documents").select("doc_id", "text")
    texts, toxic = toxicity.labelled_sample(documents, read(spark, tables_dir, "labels"))
    return toxicity.score_documents(documents, toxicity.fit(texts, toxic=toxic)).drop("text")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five vectors nearest to every fiftieth one, by inner product."""
    return vector_search.top_inner_products(read(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def align_tokenizers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well the tokens of two public tokenizers match in each document."""
    return alignment.alignment_report(read(spark, tables_dir, "documents"))


def mine_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.collocations(read(spark, tables_dir, "documents"))
