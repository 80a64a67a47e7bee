"""Toxicity scores from a sparse logistic regression trained online.

Texts become hashed word n-grams (one and two words) and skip-grams (two words with
one between them). Training is follow-the-regularised-leader: every coordinate has its
own learning rate, and the L1 term holds all but the telling weights at exactly zero,
so that the model is a short list of weights that is cheap to send to every task.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from starmart.llm.batches import bounded_sample, held_out, text_slices
from starmart.sources.tables import read_table

#: Hashed feature space: 2^20 coordinates.
FEATURE_BITS = 20
WORD = re.compile(r"\w+")


@dataclass(frozen=True)
class FitSettings:
    """``max_labelled`` bounds the labelled rows that a fit reads; the others are the learner's rates."""

    max_labelled: int = 40_000
    shard_rows: int = 10_000
    epochs: int = 3
    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 5.0
    l2: float = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """Non-zero weights by coordinate, and the intercept."""

    index: np.ndarray
    weight: np.ndarray
    intercept: float


def text_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and coordinates of all features of some texts, repeats included."""
    words = [WORD.findall(t.lower()) for t in texts]
    row = np.repeat(np.arange(len(texts)), [len(w) for w in words])
    if not len(row):
        return row, np.empty(0, np.int64)
    code, distinct = pd.factorize(np.array([w for ws in words for w in ws], dtype=object))
    word = pd.util.hash_array(np.asarray(distinct, dtype=object), categorize=False)[code]
    grams, rows = [word * np.uint64(0x9E3779B97F4A7C15)], [row]
    for gap, factor in ((1, 0xC2B2AE3D27D4EB4F), (2, 0x165667B19E3779F9)):
        same = row[gap:] == row[:-gap]
        pair = word[:-gap] * np.uint64(factor) + np.bitwise_xor(word[gap:], word[gap:] >> np.uint64(29))
        grams.append((pair * np.uint64(0xFF51AFD7ED558CCD))[same])
        rows.append(row[gap:][same])
    return np.concatenate(rows), (np.concatenate(grams) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)


def ftrl(examples: list[tuple[np.ndarray, int]], settings: FitSettings) -> tuple[np.ndarray, np.ndarray]:
    """Proximal updates over (coordinates, label) examples; returns coordinates and weights that are not 0.

    The intercept is the last coordinate and is not shrunk.
    """
    size = (1 << FEATURE_BITS) + 1
    z, n = np.zeros(size), np.zeros(size)

    def weights(at: np.ndarray) -> np.ndarray:
        shrunk = np.maximum(np.abs(z[at]) - np.where(at == size - 1, 0.0, settings.l1), 0.0)
        return -np.sign(z[at]) * shrunk / ((settings.beta + np.sqrt(n[at])) / settings.alpha + settings.l2)

    order = np.random.default_rng(7)
    for _ in range(settings.epochs):
        for k in order.permutation(len(examples)):
            at, label = examples[k]
            w = weights(at)
            slope = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
            rate = (np.sqrt(n[at] + slope * slope) - np.sqrt(n[at])) / settings.alpha
            z[at] += slope - rate * w
            n[at] += slope * slope
    every = np.flatnonzero(n)
    w = weights(every)
    return every[w != 0], w[w != 0]


def fit_toxicity(documents: DataFrame, labels: DataFrame, settings: FitSettings = FitSettings()) -> ToxicityModel:
    """Learn from texts with a label, at most about ``settings.max_labelled`` of them.

    ``documents``: doc_id, text. ``labels``: doc_id, toxic (0 or 1). Rows with a null in
    doc_id or toxic, and held-out ids, are not read. Shards of the sample are learnt in
    parallel and their weights averaged. Without a usable label every score will be 0.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull() & ~held_out("doc_id"))
    known = bounded_sample(known.select("doc_id", F.col("toxic").cast("int").alias("toxic")), "doc_id", settings.max_labelled)
    sample = documents.select("doc_id", "text").join(F.broadcast(known), "doc_id")
    shards = max(1, round(known.count() / settings.shard_rows))
    shard = F.pmod(F.xxhash64("doc_id"), F.lit(shards)).alias("shard")

    def learn(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "toxic"], kind="stable")
        examples, toxic = [], rows["toxic"].to_numpy()
        for start, texts in text_slices(rows["text"].tolist()):
            row, at = text_features(texts)
            cuts = np.searchsorted(row[order := np.argsort(row, kind="stable")], np.arange(1, len(texts)))
            for k, own in enumerate(np.split(at[order], cuts)):
                examples.append((np.append(np.unique(own), 1 << FEATURE_BITS).astype(np.int32), int(toxic[start + k] > 0)))
        index, weight = ftrl(examples, settings)
        return pd.DataFrame({"index": index, "weight": weight})

    parts = sample.select(shard, "doc_id", "text", "toxic").groupBy("shard").applyInPandas(learn, "index long, weight double")
    mean = parts.groupBy("index").agg((F.sum("weight") / shards).alias("weight")).orderBy("index").toPandas()
    inner = mean[mean["index"] < 1 << FEATURE_BITS]
    outer = mean[mean["index"] == 1 << FEATURE_BITS]["weight"]
    return ToxicityModel(inner["index"].to_numpy(), inner["weight"].to_numpy(), float(outer.iloc[0]) if len(outer) else -np.inf if mean.empty else 0.0)


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Probability that a whole text is toxic; a null text counts as an empty one."""
    index, weight, intercept = model.index, model.weight, model.intercept

    @pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        table = np.zeros(1 << FEATURE_BITS)
        table[index] = weight
        total = np.full(len(texts), intercept)
        for start, some in text_slices(texts.tolist()):
            row, at = text_features(some)
            telling = table[at] != 0
            found = np.unique((row[telling] << FEATURE_BITS) | at[telling])
            total[start : start + len(some)] += np.bincount(found >> FEATURE_BITS, table[found & ((1 << FEATURE_BITS) - 1)], len(some))
        with np.errstate(over="ignore"):
            return pd.Series(1 / (1 + np.exp(-total)))

    return score(text)


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document: doc_id, held_out, score, predicted (1 from a score of 0.5 on).

    Repeated rows are scored alike, each in a row of its own.
    """
    documents = read_table(spark, source_dir, "documents")
    model = fit_toxicity(documents, read_table(spark, source_dir, "labels"))
    scored = documents.select("doc_id", held_out("doc_id").alias("held_out"), toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(documents: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents that score below ``threshold``, with all their columns."""
    model = fit_toxicity(documents, labels)
    return documents.where(toxicity_score(F.col("text"), model) < threshold)
