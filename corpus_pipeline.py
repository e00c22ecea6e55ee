"""The text corpus pipeline: from raw documents to token ids.

Each stage reads what the one before it kept, writes its result, and can be run alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from envseries.llm import benchmark_leaks, byte_bpe, line_dedup, quality_rules, simhash
from envseries.llm.storage import prepare_workers
from envseries.session import fresh_path


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the plain rules and the tokenizer bands."""
    return quality_rules.kept_documents(docs)


def lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that ten or more of them share. A text of which nothing is left is empty."""
    found = line_dedup.without_common_lines(docs)
    others = [F.col(f"doc.`{name}`").alias(name) for name in docs.columns if name not in ("text", "n_chars")]
    text = F.col("kept.text")
    return found.select(
        *others, text.alias("text"), F.length(text).cast("long").alias("n_chars")).select(*docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.one_of_each_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark question, nor one with other numbers or names in it."""
    return benchmark_leaks.clean_documents(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with its other columns. Columns named like the new ones are replaced."""
    prepare_workers(spark)
    coded = docs.select(F.struct("*").alias("doc"), byte_bpe.encoded(F.col("text"), byte_bpe.ranks_path()).alias("coded"))
    new = coded.schema["coded"].dataType.names
    others = [F.col(f"doc.`{name}`") for name in docs.columns if name not in ("text", *new)]
    return coded.select(*others, "coded.*")


STAGES = [
    ("quality rules", quality),
    ("line dedup", lines),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("byte-level BPE", encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written as Parquet to the shared checkpoint folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = fresh_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
