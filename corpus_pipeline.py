"""From raw documents to a training mix, in five stages.

1. Documents whose language can't be told go.
2. Of each class of near duplicates one document stays.
3. Documents that hold a twentieth or more of benchmark text go.
4. Secrets are replaced by a mark.
5. Sources are mixed to their target weights and dealt out to shards.

Each stage's result is stored before the next one reads it, so a lost executor costs part
of one stage.  All stages but the last return the columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm import language, mixing, phrases, secret_scan, similar
from farebox.session import run_dir
from farebox.sources.tables import table_path


def with_length(docs: DataFrame) -> DataFrame:
    """`n_chars` of texts that a stage may have changed."""
    return docs.withColumn("n_chars", F.when(F.col("n_chars").isNotNull(), F.length("text")).cast("long"))


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return language.of_known_language(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return similar.one_of_each(docs)


def without_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return phrases.decontaminated(docs, spark.read.parquet(table_path(tables_dir, "benchmark")))


def without_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return with_length(secret_scan.redacted(docs))


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return with_length(mixing.mixed(docs))


STAGES = [
    ("language_id", known_language),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_text),
    ("secret_redaction", without_secrets),
    ("source_mix", mixed_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training mix of the documents in `tables_dir`."""
    work = run_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs
