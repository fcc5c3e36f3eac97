"""The text-corpus jobs over the tables of one folder: each reads its whole tables, applies one
operator and returns one row per document or vector."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsboard.llm import (alignment, archives, byte_pairs, decontamination, embeddings, languages, lines, personal_data, quality, ranking, simhash,
                           token_counts, token_store)
from oddsboard.session import fresh_location


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def vocabulary(name: str, folder: str | None = None) -> bytes:
    """A public vocabulary file from ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Predicts every document's language; learns from the language labels of four of five folds."""
    docs = table(spark, base, "documents")
    pieces = languages.vocabulary_pieces(vocabulary("piece_bpe_32k.model"))
    model = languages.fit_languages(docs.where(quality.fold("doc_id", 5) != 0), pieces)
    return languages.identify(docs, model).select("doc_id", (quality.fold("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score")


def stored_token_ids(spark: SparkSession, base: str) -> DataFrame:
    """Writes the token ids of all documents to a new store and reports what is read back from it."""
    path = fresh_location(spark, "token-store")
    token_store.write_store(table(spark, base, "documents"), path, vocabulary("word_bpe_49k.json").decode(), end_id=1)
    return token_store.read_store(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def document_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Counts every document's tokens and marks those above a context of 1024."""
    found = token_counts.count_tokens(table(spark, base, "documents"), vocabulary("byte_bpe_50k.json").decode())
    return found.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 1024).alias("over_limit"))


def personal_data_spans(spark: SparkSession, base: str) -> DataFrame:
    """Finds personal data in every document: counts per kind, the list of spans and their scores."""
    found = personal_data.find_personal_data(table(spark, base, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    amount = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    basic = F.filter("spans", lambda s: s.kind.isin(personal_data.KINDS[:4]))
    return found.select(
        "doc_id", *map(amount, personal_data.KINDS[:4]),
        F.sha2(listed(basic), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"), F.col("spans.score").alias("scores"))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Scores every document; learns from the labels of two of three folds."""
    docs = table(spark, base, "documents").select("doc_id", "text")
    model = quality.fit_quality(docs, table(spark, base, "labels").where(quality.fold("doc_id", 3) != 1))
    return quality.score_quality(docs, model).select(
        "doc_id", (quality.fold("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def documents_without_repeated_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every document without the lines that occur, or nearly occur, earlier in the corpus."""
    return lines.drop_repeated_lines(table(spark, base, "documents").select("doc_id", "text"), counts=True)


def document_near_copies(spark: SparkSession, base: str) -> DataFrame:
    """Groups documents whose SimHash fingerprints of three-word shingles differ in at most three bits."""
    found = simhash.near_duplicates(table(spark, base, "documents"), shingle=3, bits=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Marks documents that hold passages of the benchmark, and names the items."""
    found = decontamination.find_passages(table(spark, base, "documents"), table(spark, base, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def near_duplicate_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Groups embeddings of one label by cosine 0.98 and marks the one to keep of each group."""
    found = embeddings.near_vectors(table(spark, base, "embeddings"), threshold=0.98)
    return found.select("vec_id", "n_links", "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept"))


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Writes all pages to new WARC archives and reports the records that are read back from them."""
    path = fresh_location(spark, "archives")
    archives.write_archives(table(spark, base, "pages"), path)
    return archives.read_archives(spark, path, payloads=False).select(
        F.col("id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("long").alias("refers_to"))


def aligned_tokenizers(spark: SparkSession, base: str) -> DataFrame:
    """Aligns the tokens of a byte-level and of a sentencepiece vocabulary in every document."""
    found = alignment.align_tokenizers(table(spark, base, "documents"), vocabulary("byte_bpe_50k.json").decode(), vocabulary("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return found.select("doc_id", *alignment.NUMBERS, digest.alias("groups_sha256"))


def documents_for_items(spark: SparkSession, base: str) -> DataFrame:
    """The ten best documents for each benchmark item."""
    return ranking.search(table(spark, base, "documents"), table(spark, base, "benchmark"), top=10)


def encoded_and_decoded_documents(spark: SparkSession, base: str) -> DataFrame:
    """Encodes every document with byte-pair ranks, decodes the ids and gives digests of both."""
    ranks = vocabulary("byte_bpe_multi_50k.tiktoken")
    # Decoded where they are assembled: written out, the ids would take nearly as much disk as the texts.
    encoded = byte_pairs.encode_documents(table(spark, base, "documents"), ranks)
    return byte_pairs.decode_documents(encoded, ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"), F.sha2("data", 256).alias("decoded_sha256"))
