"""From raw documents to token ids: quality rules, exact and near duplicates, source mix, encoding.

Each stage takes the documents that the one before it returned, and returns documents with the same columns;
the last one returns token ids. Stages only read and return DataFrames, so any of them can be left out or run
alone. ``run`` writes every stage's result as Parquet into the shared checkpoint folder and goes on from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from districtflow.llm.bpe import tokenize
from districtflow.llm.common import lower_ascii, text_or_empty
from districtflow.llm.exact_copies import exact_copies
from districtflow.llm.mixing import mix_sources
from districtflow.llm.near_copies import near_copies
from districtflow.llm.quality import judge
from districtflow.llm.queries import word_tokenizer_file
from districtflow.session import checkpoint_root, fresh_subfolder


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return judge(docs).where("kept").select("row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that are equal but for the case of A-Z, the one with the largest id; repeated rows go as well."""
    kept = exact_copies(docs).where("kept").select(F.struct("doc_id", "text_sha256").alias("_key"))
    digest = F.sha2(lower_ascii(text_or_empty("text")).cast("binary"), 256)
    left = docs.withColumn("_key", F.struct("doc_id", digest.alias("text_sha256"))).join(kept, "_key", "left_semi")
    repeat = F.row_number().over(Window.partitionBy("_key").orderBy("_key"))
    return left.withColumn("_repeat", repeat).where("_repeat = 1").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies, the document with the least id. Rows that share an id stay or go together."""
    dropped = near_copies(docs).groupBy("doc_id").agg(F.bool_or("kept").alias("kept")).where("NOT kept")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document, those of small sources up to twice, in the order in which they are to be read."""
    rows = docs.select("doc_id", "source", "text", F.struct("*").alias("row"))
    return mix_sources(rows).orderBy("position", F.xxhash64("doc_id", "pass")).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document with its token ids (little-endian 32-bit integers) in place of its text."""
    return tokenize(docs, word_tokenizer_file()).drop("text")


STAGES = [
    ("quality rules", drop_low_quality),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_by_source),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    folder = fresh_subfolder(checkpoint_root(spark), "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}.parquet"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
