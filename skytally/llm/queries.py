"""Named jobs over the corpus tables; each takes (spark, folder) and covers whole tables."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.llm import decontamination, extraction, line_chunks, mixing, near_duplicates, nearest, personal_data, quality, repeats, toxicity

HELD_OUT_PARTS = 5


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return extraction.extracted_text(table(spark, folder, "pages").select("page_id", "url", "html"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from labelled ones outside the held-out fifth."""
    docs, labels = table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % HELD_OUT_PARTS == 0
    model = toxicity.fit(docs, labels.where(~held_out).select("doc_id", "toxic"))
    return toxicity.scored(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages"
    )


#: Kinds whose rules are fixed; the digest covers them alone.
FIXED_KINDS = ("email", "ip", "card", "phone")


def _span_digests(rows: DataFrame) -> DataFrame:
    names = ["doc_id", *(f"n_{k}" for k in FIXED_KINDS), "base_sha256", "spans"]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[list] = [[] for _ in names[1:]]
            for spans in batch.column(1).to_pylist():
                text = [f"{s['kind']}:{s['start']}:{s['end']}" for s in spans]
                fixed = [t for s, t in zip(spans, text, strict=True) if s["kind"] in FIXED_KINDS]
                counts = [sum(s["kind"] == k for s in spans) for k in FIXED_KINDS]
                for column, value in zip(out, [*counts, hashlib.sha256(",".join(fixed).encode()).hexdigest(), ",".join(text)], strict=True):
                    column.append(value)
            types = [pa.int64()] * len(FIXED_KINDS) + [pa.string()] * 2
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, t) for c, t in zip(out, types, strict=True))], names)

    counts = ", ".join(f"n_{k} long" for k in FIXED_KINDS)
    return rows.select("doc_id", "spans").mapInArrow(digest, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, {counts}, base_sha256 string, spans string")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the fixed kinds and all spans as text."""
    return _span_digests(personal_data.personal_data(table(spark, folder, "documents").select("doc_id", "text")))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix with weighted sources takes."""
    plan = mixing.mix_plan(table(spark, folder, "documents"))
    return plan.select("doc_id", "size", F.col("source_size").cast("long"), "target", (F.col("copies") * F.col("size")).alias("taken"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and the verdict for every document."""
    graded = quality.quality_report(table(spark, folder, "documents").select("doc_id", "text"))
    fields = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost_words")
    return graded.select("doc_id", *(F.col("quality")[f].alias(f) for f in fields))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85% of their three-word shingles, directly or through others."""
    return near_duplicates.near_duplicates(table(spark, folder, "documents"), shingle_words=3, min_percent=85)


def repeated_line_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of lines that stand in the corpus before, as byte ranges to remove."""
    return line_chunks.repeated_chunks(table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items inside documents, with their place and similarity."""
    return decontamination.benchmark_matches(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the 50-byte strings that an earlier one has, as a digest."""
    left = repeats.without_repeats(table(spark, folder, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


#: Vector components are compared as whole multiples of 1 / STEPS.
STEPS = 256
ASKING = 50


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches, by inner product, of every fiftieth embedding among all others."""
    rows = table(spark, folder, "embeddings").select("vec_id", "embedding")
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    whole = rows.where(finite).select(
        F.col("vec_id").alias("id"), F.transform("embedding", lambda x: F.floor(x.cast("double") * STEPS)).alias("vector"))
    found = nearest.nearest(whole.where(F.col("id") % ASKING == 0), whole)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
