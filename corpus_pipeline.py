"""The corpus pipeline: five stages from raw documents to a mix ready for training.

Each stage takes (spark, docs, folder), works on all documents that the one before it
kept, and is written as Parquet before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.llm import decontamination, line_chunks, mixing, near_duplicates, quality
from skytally.llm.shared import stored


def _measured(docs: DataFrame) -> DataFrame:
    """Documents with text, their lengths brought up to date."""
    return docs.where(F.trim("text") != "").withColumn("n_chars", F.length("text").cast("long"))


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Failing lines and the documents that lose too much with them go."""
    return _measured(quality.clean_documents(docs))


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Runs of lines that another document has first are cut out; documents left without text go."""
    return _measured(line_chunks.without_repeats(docs))


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates stays."""
    return near_duplicates.without_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold benchmark items go."""
    return decontamination.decontaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document as often as its source's target asks."""
    return mixing.mixed_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("decontamination", decontaminate),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents table in `folder`."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
