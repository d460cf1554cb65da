"""From raw documents to training batches.

``run`` sends the documents table through all STAGES. Each stage is a function of
(spark, docs, tables_dir); what it returns is written and read again as the next one's docs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm import decontamination, packing, personal_data, simhash, tokens, toxicity
from emporium.llm.jobs import read
from emporium.workspace import new_run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out toxic documents, by a severity model fitted on the labelled ones. NULL and empty texts stay."""
    texts, toxic = toxicity.labelled_sample(docs, read(spark, tables_dir, "labels"))
    model = toxicity.fit(texts, toxic=toxic)
    return docs.filter(toxicity.severity(F.col("text"), model)["grade"] == 0)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Rows without an id, or with a repeated one, are told apart by their texts; documents with an
    id come first, and of rows equal in both one stays.
    """
    named = docs.withColumn("_digest", F.md5("text"))
    name = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_digest")
    found = simhash.near_duplicates(named.select(name.alias("name"), "text"), "name")
    copies = found.filter(~F.col("name").eqNullSafe(F.col("component_id"))).select(
        F.col("name.doc_id").alias("_id"), F.col("name._digest").alias("_text")
    ).distinct()
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("_digest").eqNullSafe(F.col("_text"))
    return named.join(copies, same, "left_anti").dropDuplicates(["doc_id", "_digest"]).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that hold benchmark questions. Texts that are NULL or too short for one stay."""
    return decontamination.drop_leaks(docs, read(spark, tables_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal identifiers by their kind, and bring n_chars up to date. NULL texts stay NULL."""
    masked = personal_data.mask_identifiers(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Arrange the documents' tokens in training batches of like length. NULL and empty texts make pieces of length 0."""
    return packing.pack_tokens(docs, tokens.token_ids(F.col("text")))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The batches made from the documents table, with every stage's result kept in the shared folder."""
    folder = new_run_dir(spark, "corpus")
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
