"""Toxic passages by maximum-scoring segments of token log-odds.

Labelled texts give each token the log-odds of standing in a toxic text, with a
Dirichlet prior in the proportion of all of them. A linear scan finds every maximal segment of positive
score; the extreme-value law of such scores turns each into the odds that chance made
it, and these add up to the document's evidence. A logistic curve maps evidence to a
score between 0 and 1.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.llm.words import byte_parts, words_of

#: At most so many labelled texts are learned from, chosen by a hash of their key.
MAX_LABELLED = 500_000
#: At most so many tokens with the surest log-odds make up the model.
MAX_TOKENS = 100_000
#: Each token counts as seen in so many texts more, toxic and clean ones in their usual proportion.
PRIOR_TEXTS = 1.0
#: Tokens count when their texts' labels are so many standard deviations from that proportion (by likelihood ratio).
SURE = 4.0
#: Segments count when chance makes fewer than so many as good in a text.
MAX_EXPECTED = 0.05
MAX_EVIDENCE = 60.0


class Model(NamedTuple):
    """Token hashes in order with their log-odds, the score of other tokens, the extreme-value rate and the logistic curve."""

    tokens: np.ndarray
    odds: np.ndarray
    other: float
    rate: float
    curve: tuple[float, float]


def segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments (start, end, score) of a sequence, in one pass over it.

    Each has a positive score that no shorter or longer neighbour of it improves.
    """
    # Start, end, sum before, sum up to the end, and the last entry with a smaller sum before it: a search skips all between.
    stack: list[tuple[int, int, float, float, int]] = []
    total = 0.0
    for i in range(len(scores)):
        before, total = total, total + float(scores[i])
        if scores[i] <= 0:
            continue
        start, end = i, i + 1
        while True:
            k = len(stack) - 1
            while k >= 0 and stack[k][2] >= before:
                k = stack[k][4]
            if k < 0 or stack[k][3] >= total:
                break
            start, before = stack[k][0], stack[k][2]
            del stack[k:]
        stack.append((start, end, before, total, k))
    return [(a, b, hi - lo) for a, b, lo, hi, _ in stack]


def passages(tokens: np.ndarray, model: Model) -> list[tuple[int, int, float]]:
    """Significant segments of a text's token hashes: start, end (in tokens) and evidence, the surprise of chance making it."""
    if not len(tokens) or not len(model.tokens):
        return []
    at = np.minimum(np.searchsorted(model.tokens, tokens), len(model.tokens) - 1)
    known = np.flatnonzero(model.tokens[at] == tokens)
    odds = model.odds[at[known]]
    if not (odds > 0).any():
        return []
    # Unknown tokens between known ones all cost the same: each run of them is one step.
    gaps = np.diff(known, prepend=-1) - 1
    steps = np.empty(2 * len(known))
    steps[0::2], steps[1::2] = gaps * model.other, odds
    found = []
    for a, b, score in segments(steps):
        surprise = model.rate * score - math.log(len(tokens))
        if surprise >= -math.log(MAX_EXPECTED):
            found.append((int(known[a // 2]), int(known[(b - 1) // 2]) + 1, surprise))
    return found


def _rate(odds: np.ndarray, share: np.ndarray, other: float) -> float:
    """The positive root of E[exp(rate * score)] = 1 over tokens of clean texts."""
    low, high = 1e-6, 20.0
    left = max(0.0, 1.0 - share.sum())
    for _ in range(60):
        mid = (low + high) / 2
        if (share * np.exp(np.minimum(mid * odds, 700))).sum() + left * math.exp(mid * other) > 1:
            high = mid
        else:
            low = mid
    return low


def _labelled(docs: DataFrame, labels: DataFrame, key: str, text: str) -> DataFrame:
    """(key, toxic, text) of the texts to learn from. `labels` has (key, toxic), unique, at most MAX_LABELLED of them."""
    known = labels.select(F.col(key).alias("_k"), F.col("toxic").cast("int").alias("_toxic")).where("_k is not null and _toxic is not null")
    n = known.count()
    if n > MAX_LABELLED:
        parts = 1 << 30
        known = known.where(F.pmod(F.xxhash64("_k"), F.lit(parts)) < int(parts * 0.98 * MAX_LABELLED / n))
    return docs.join(F.broadcast(known), docs[key] == F.col("_k")).select("_k", "_toxic", F.col(text).alias("_text"))


def _token_counts(texts: DataFrame) -> DataFrame:
    """(token, toxic, n): texts of either label that hold a token, and their number under token null."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column(0).to_numpy(zero_copy_only=False)
            for first, data, offsets in byte_parts(batch.column(1), 1 << 22):
                words = words_of(data, offsets, "punctuation")
                text = np.repeat(np.arange(len(offsets) - 1), np.diff(words.rows))
                label = toxic[first : first + len(offsets) - 1]
                for value in (0, 1):
                    own = label[text] == value
                    order = np.lexsort((text[own], words.hashes[own]))
                    h, t = words.hashes[own][order], text[own][order]
                    new = np.ones(len(h), bool)
                    new[1:] = (h[1:] != h[:-1]) | (t[1:] != t[:-1])
                    token, n = np.unique(h[new], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.append(token.view(np.int64), 0), mask=np.append(np.zeros(len(token), bool), True)),
                         pa.array(np.full(len(token) + 1, value), pa.int32()), pa.array(np.append(n, (label == value).sum()), pa.int64())],
                        ["token", "toxic", "n"],
                    )

    return texts.select("_toxic", "_text").mapInArrow(count, "token long, toxic int, n long").groupBy("token").agg(
        F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("toxic"),
        F.sum(F.when(F.col("toxic") == 0, F.col("n")).otherwise(0)).alias("clean"),
    )


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> Model:
    """Learns from `labels` (key, toxic); rows without a label, key or text of either kind are left out.

    Without labels of both kinds every text gets the same score.
    """
    texts = _labelled(docs, labels, key, text)
    counts = _token_counts(texts).persist()
    sums = counts.where("token is null").collect()
    toxic_texts, clean_texts = (sums[0]["toxic"], sums[0]["clean"]) if sums else (0, 0)
    nothing = Model(np.empty(0, np.uint64), np.empty(0), -1.0, 1.0, (0.0, 0.0))
    if not toxic_texts or not clean_texts:
        counts.unpersist()
        return nothing._replace(curve=(4.0 if toxic_texts else -4.0, 0.0))
    usual = toxic_texts / (toxic_texts + clean_texts)
    t, c = F.col("toxic"), F.col("clean")
    odds = F.log((t + PRIOR_TEXTS * usual) / toxic_texts) - F.log((c + PRIOR_TEXTS * (1 - usual)) / clean_texts)
    surprise = lambda n, share: F.when(n > 0, n * F.log(n / ((t + c) * share))).otherwise(0.0)
    sure = F.sqrt(2 * F.greatest(surprise(t, usual) + surprise(c, 1 - usual), F.lit(0.0)))
    rows = counts.where("token is not null").select("token", odds.alias("odds"), sure.alias("sure"), (F.col("clean") / clean_texts).alias("share")).where(
        F.col("sure") >= SURE).orderBy(F.desc("sure"), "token").limit(MAX_TOKENS).toPandas()
    counts.unpersist()
    rows = rows.assign(token=rows["token"].to_numpy(np.int64).view(np.uint64)).sort_values("token")
    odds, other = rows["odds"].to_numpy(float), -0.05
    # Shares of tokens among clean texts stand for their frequency; a text has hundreds of tokens.
    model = Model(rows["token"].to_numpy(np.uint64), odds, other, _rate(odds, rows["share"].to_numpy(float) / 100, other), (0.0, 0.0))
    return model._replace(curve=_curve(texts, model))


def _evidence(column: pa.Array, model: Model) -> np.ndarray:
    out = np.zeros(len(column))
    for first, data, offsets in byte_parts(column):
        words = words_of(data, offsets, "punctuation")
        for i in range(len(offsets) - 1):
            found = passages(words.hashes[words.rows[i] : words.rows[i + 1]], model)
            out[first + i] = min(MAX_EVIDENCE, sum(x[2] for x in found))
    return out


def _curve(texts: DataFrame, model: Model) -> tuple[float, float]:
    """Logistic regression of the label on the evidence, from counts of both labels by rounded evidence."""

    def graded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(_evidence(batch.column(1), model).round(1))], ["toxic", "evidence"])

    rows = texts.select("_toxic", "_text").mapInArrow(graded, "toxic int, evidence double").groupBy("evidence").agg(
        F.sum("toxic").alias("toxic"), F.count("*").alias("n")).toPandas()
    x = np.column_stack([np.ones(len(rows)), rows["evidence"].to_numpy(float)])
    y, n, w = rows["toxic"].to_numpy(float), rows["n"].to_numpy(float), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (y - n * p) - 1e-3 * w
        w = w + np.clip(np.linalg.solve((x.T * (n * p * (1 - p))) @ x + 1e-3 * np.eye(2), slope), -2, 2)
    return float(w[0]), max(float(w[1]), 0.0)


def scored(docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, score, passages): the score of each text and its significant toxic passages as byte ranges with their evidence.

    A null or empty text has no passages and the score of a text without evidence.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = docs.schema[key].dataType.simpleString()
    item = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("evidence", pa.float64())]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            rows: list[list[dict]] = []
            for _, data, offsets in byte_parts(batch.column(1)):
                words = words_of(data, offsets, "punctuation")
                for i in range(len(offsets) - 1):
                    a, b = words.rows[i], words.rows[i + 1]
                    rows.append([
                        {"start": int(words.starts[a + s] - offsets[i]), "end": int(words.ends[a + e - 1] - offsets[i]), "evidence": x}
                        for s, e, x in passages(words.hashes[a:b], model)
                    ])
            evidence = np.array([min(MAX_EVIDENCE, sum(x["evidence"] for x in r)) for r in rows])
            scores = 1 / (1 + np.exp(-np.clip(model.curve[0] + model.curve[1] * evidence, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64()), pa.array(rows, item)], [key, "score", "passages"])

    return docs.select(key, text).mapInArrow(score, f"`{key}` {kind}, score double, passages array<struct<start:long,end:long,evidence:double>>")
