"""Corpus jobs over a folder of tables: each applies one operator to a whole table.

Every function takes the Spark session and the folder that holds
``documents.parquet``, ``labels.parquet``, ``pages.parquet`` and
``benchmark.parquet``. Tokenizers are read from the folder in
TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (
    decontamination, exact_copies, filter_audit, language, mixing, near_copies, ngram_scores, packing, pseudonyms, secrets, token_files, web_archives,
)
from tessera.session import work_path
from tessera.sources.tables import read_table


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def in_fold(folds: int, fold: int) -> Column:
    """Whether a document belongs to a held-out fold, by the CRC-32 of its id's digits; a null id doesn't."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def token_output(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and read back each one's place, length and checksum."""
    path = work_path(spark, "token-files")
    token_files.write_token_files(read_table(spark, folder, "documents"), path, tokenizer_path(), end_id=0)
    return token_files.with_checksum(token_files.read_token_files(spark, path))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives and read their records back."""
    packages = web_archives.write_archives(read_table(spark, folder, "pages"), work_path(spark, "archives"))
    return web_archives.read_archives(packages).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where secrets stand in each document, and how many are live or widely copied."""
    found = secrets.find_secrets(read_table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("spans", lambda s: s["kind"] < 3)
    return found.select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"), F.sha2(secrets.span_list(base), 256).alias("base_sha256"),
        secrets.span_list(F.col("spans")).alias("spans"), "n_live", "n_copied",
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with the copy of its text that stays, the one with the largest id."""
    return exact_copies.find_copies(read_table(spark, folder, "documents"), keep="largest").drop("text_key")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, by profiles learned from three of four folds."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang", in_fold(4, 2).alias("held_out"))
    profiles = language.learn_profiles(docs.filter(~F.col("held_out")))
    return language.identify_languages(docs.drop("lang"), profiles).drop("text")


def pseudonymized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with personal data replaced. The key is for trying out only: production runs pass a secret one."""
    return pseudonyms.pseudonymize(read_table(spark, folder, "documents"), os.environ.get("PSEUDONYM_KEY", "trial key")).select("doc_id", "text", "n_replaced")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's pieces go in sequences of 1024 tokens."""
    pieces = packing.cut_documents(read_table(spark, folder, "documents"), tokenizer_path(), capacity=1024, end_id=2, with_ids=False)
    return packing.pack(pieces, capacity=1024)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that hold a benchmark item, with the item and how similar the passage is."""
    return decontamination.find_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")).drop("text_key")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's log10 probability, by a model learned from six of seven folds."""
    scored = ngram_scores.score_texts(read_table(spark, folder, "documents"), ~in_fold(7, 2))
    return scored.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with its fingerprint and group of near copies."""
    return near_copies.near_copies(read_table(spark, folder, "documents"), shingle_words=3, max_bits=3).drop("text_key")


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five text filters removes in every order, for each source of documents."""
    return filter_audit.audit_filters(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How often a mixture by source takes each document; no source is repeated more than three times."""
    return mixing.mix_sources(read_table(spark, folder, "documents")).drop("text_key").select("doc_id", "size", "source_size", "target", "taken", "copies", "words_of_last")
