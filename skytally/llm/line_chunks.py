"""Repeated runs of lines, cut out everywhere but at their first place.

Every two lines that follow each other are an anchor, known by a digest of their bytes
and of what stands between them. So any run of two or more lines that occurs twice is
found whole, wherever it begins, and only copies that are equal byte for byte meet. The
first place of an anchor, by document key and position, stays.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytally.llm.shared import free_names, stored, with_lists
from skytally.llm.words import byte_parts, words_of

#: 16 bytes tell all pairs of lines apart; equal digests need no further comparison.
DIGEST_BYTES = 16


def _line_pairs(docs: DataFrame) -> DataFrame:
    """(id, line, start, middle, end, digest) of every line and the next one; lines without characters don't count.

    `start`, `middle` (after the first line's end) and `end` are in bytes.
    """

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in byte_parts(batch.column(1)):
                lines = words_of(data, offsets, "line")
                text = np.repeat(np.arange(len(offsets) - 1), np.diff(lines.rows))
                at = np.flatnonzero(text[1:] == text[:-1])
                text, starts, ends, body = text[at], lines.starts[at], lines.ends[at + 1], memoryview(data)
                digests = [blake2b(body[a:b], digest_size=DIGEST_BYTES).digest() for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(first + text)), pa.array(at - lines.rows[text]), pa.array(starts - offsets[text]),
                     pa.array(lines.ends[at] + 1 - offsets[text]), pa.array(ends - offsets[text]), pa.array(digests, pa.binary())],
                    ["id", "line", "start", "middle", "end", "digest"],
                )

    return docs.mapInArrow(pair, "id long, line long, start long, middle long, end long, digest binary")


def repeated_chunks(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, start, end, first_id): byte ranges to remove, and the document that has the text first.

    `key` is a unique whole number. Null and empty texts have no ranges. Ranges don't overlap;
    a run whose parts stand first in different documents has one range for each of them.
    """
    pairs = stored(_line_pairs(docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))), "pairs")
    repeated = pairs.groupBy("digest").agg(F.count("*").alias("n"), F.min(F.struct("id", "line")).alias("first")).where("n > 1").drop("n")
    # A pair that shares a line with its own first place would cut into it.
    later = (F.col("id") != F.col("first")["id"]) | (F.col("line") > F.col("first")["line"] + 1)
    found = stored(pairs.join(repeated, "digest").where(later).drop("digest"), "repeats")
    lines = Window.partitionBy("id").orderBy("line")
    follows = F.coalesce(F.lag("line").over(lines) + 1 == F.col("line"), F.lit(False))
    before = F.lag("first").over(lines)
    goes_on = follows & (before["id"] == F.col("first")["id"]) & (before["line"] + 1 == F.col("first")["line"])
    marked = found.select("id", "line", "end", "first", F.when(follows, F.col("middle")).otherwise(F.col("start")).alias("start"), (~goes_on).cast("long").alias("new"))
    runs = marked.withColumn("run", F.sum("new").over(lines)).groupBy("id", "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.min(F.col("first")["id"]).alias("first_id"))
    return runs.select(F.col("id").alias(key), "start", "end", "first_id")


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """`docs` with repeated runs of lines cut out of their texts, each with the line feed after it. No row goes."""
    cuts, own = free_names(docs, "_cuts", "_own")
    ranges = repeated_chunks(docs, key, text).groupBy(F.col(key).alias(own)).agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias(cuts))
    joined = docs.join(with_lists(ranges, cuts), docs[key].cast("long") == F.col(own), "left")
    whole = F.col(text).cast("binary")
    piece = lambda a, b: F.substring(whole, (a + 1).cast("int"), (b - a).cast("int"))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").cast("binary").alias("kept"))
    step = lambda x, c: F.struct((c["end"] + 1).alias("at"), F.concat(x["kept"], piece(x["at"], F.greatest(c["start"], x["at"]))).alias("kept"))
    rest = lambda x: F.concat(x["kept"], piece(x["at"], F.greatest(F.octet_length(whole).cast("long"), x["at"]))).cast("string")
    return joined.select(*(
        (F.when(F.col(cuts).isNull(), F.col(text)).otherwise(F.aggregate(cuts, start, step, rest)).alias(text) if c == text else docs[c])
        for c in docs.columns
    ))
