"""From raw documents to token ids, in stages that each write their result.

Documents of low quality go, repeated lines are removed, one document stays of each group of near
copies, documents that hold benchmark passages go, and the rest is encoded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsboard.llm import byte_pairs, decontamination, lines, quality, simhash
from oddsboard.llm.queries import table, vocabulary
from oddsboard.session import cut_lineage


def good_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that the quality model does not reject, with all their columns."""
    model = quality.fit_quality(docs, table(spark, base, "labels"))
    return quality.keep_good(docs, model)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Every document without lines that occur earlier in the corpus."""
    return lines.drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


def without_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.keep_one(docs, shingle=3, bits=3)


def without_benchmark(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return decontamination.remove_passages(docs, table(spark, base, "benchmark"))


def token_ids(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The token ids of every document and their number; null and empty texts have none."""
    encoded = byte_pairs.encode_documents(docs, vocabulary("byte_bpe_multi_50k.tiktoken"))
    return encoded.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality", good_documents),
    ("repeated lines", without_repeated_lines),
    ("near copies", without_near_copies),
    ("benchmark", without_benchmark),
    ("tokens", token_ids),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Applies the stages to the documents of a folder; every stage reads what the one before wrote."""
    docs = table(spark, base, "documents")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, base), name.replace(" ", "-"))
    return docs
