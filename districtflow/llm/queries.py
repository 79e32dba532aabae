"""Corpus jobs over a data folder: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from districtflow.llm.bpe import tokenize
from districtflow.llm.common import read_table
from districtflow.llm import disclosure
from districtflow.llm.collocations import collocations
from districtflow.llm.exact_copies import exact_copies
from districtflow.llm.main_text import extract_main_text
from districtflow.llm.mixing import mix_sources
from districtflow.llm.near_copies import near_copies
from districtflow.llm.quality import quality_rules
from districtflow.llm.repeated_passages import remove_repeated_passages
from districtflow.llm.secrets import count_kind, find_secrets, span_list
from districtflow.llm.similar_sets import similar_sets
from districtflow.llm.warc import read_archives, remove_archives, write_archives
from districtflow.llm.whitening import whiten
from districtflow.session import checkpoint_root, fresh_subfolder, materialize


def word_tokenizer_file() -> str:
    """The lower-casing word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy that stays for its text."""
    return exact_copies(read_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its counts, its distances from its language and the verdict."""
    judged = quality_rules(read_table(spark, folder, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
                         "class_distance", "word_distance")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the number and the places of the secrets in it."""
    found = find_secrets(read_table(spark, folder, "documents"))
    return found.select(
        "doc_id", *[count_kind(F.col("base"), kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(span_list(F.col("base")), 256).alias("base_sha256"), span_list(F.col("found")).alias("spans"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded again, as digests of both."""
    texts = read_table(spark, folder, "documents").select("doc_id", "text")
    encoded = tokenize(texts, word_tokenizer_file(), decoded_col="decoded")
    return encoded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The order in which documents are read when their sources are mixed to temperature weights."""
    return mix_sources(read_table(spark, folder, "documents")).select("doc_id", "source", "pass", "position")


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near copies over four-word shingles."""
    return near_copies(read_table(spark, folder, "documents"), n_words=4)


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as found in the archives after writing all pages to the shared checkpoint folder."""
    archives = fresh_subfolder(checkpoint_root(spark), "archives")
    write_archives(read_table(spark, folder, "pages"), archives)
    records = materialize(read_archives(spark, archives).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"))
    remove_archives(archives)
    return records


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    texts = extract_main_text(read_table(spark, folder, "pages").select("page_id", "url", "html"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the number and the places of the personal data in it."""
    found = disclosure.find_personal_data(read_table(spark, folder, "documents"))
    return found.select(
        "doc_id", *[disclosure.count_kind(F.col("base"), kind).alias(f"n_{kind}") for kind in disclosure.PATTERNS],
        F.sha2(disclosure.span_list(F.col("base")), 256).alias("base_sha256"), disclosure.span_list(F.col("found")).alias("spans"))


def passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with what is left of it without passages of earlier documents."""
    left = remove_repeated_passages(read_table(spark, folder, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def phrase_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of two and three words per language."""
    return collocations(read_table(spark, folder, "documents"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of documents that share nine tenths of their three-word shingles."""
    return similar_sets(read_table(spark, folder, "documents"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's first eight whitened principal components."""
    whitened = whiten(read_table(spark, folder, "embeddings"))
    return whitened.withColumn("deviation", F.col("deviation").try_cast("long"))
