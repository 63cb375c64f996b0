"""From raw documents to token files for training.

Junk goes first, then near copies, then documents that hold benchmark items; what is left is
mixed to the target weights and written as token ids. Every stage takes
``(spark, docs, sf_dir)`` and works on all that the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.llm import decontamination, mixing, ngram_join, quality, token_files
from runlens.llm.tables import free_name, table, written

# Near copies share this percentage of their five-word shingles.
WORDS, PERCENT = 5, 80
# The share of the words left that the mix may use. No document is used twice.
BUDGET = 0.8


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality scorer accepts."""
    return quality.accepted(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near copies, repeated rows and rows without an id included; what has no words stays.

    Rows are told apart by their place in the table, not by doc_id, so an unrelated text with the id of a copy is kept.
    """
    place = free_name(docs, "place")
    placed = docs.withColumn(place, F.monotonically_increasing_id())
    groups = ngram_join.similar_sets(placed.select(F.col(place).alias("doc_id"), "text"), n=WORDS, percent=PERCENT)
    copies = groups.where("doc_id <> component_id").select(F.col("doc_id").alias(place))
    return placed.join(copies, place, "left_anti").select(*docs.columns)


def keep_unseen(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    return decontamination.decontaminated(docs, table(spark, sf_dir, "benchmark"))


def keep_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents chosen to meet the weights of domains and languages."""
    return mixing.mixed(docs, mixing.source_domain(), mixing.WEIGHTS, share=BUDGET, epochs=1,
                        copies=free_name(docs, "copies")).select(*docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token index of the written documents."""
    return token_files.written_and_reread(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", keep_one_of_each),
    ("benchmark decontamination", keep_unseen),
    ("mixing sources to target weights", keep_mix),
    ("token-ID output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder, each written as Parquet before the next one."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
