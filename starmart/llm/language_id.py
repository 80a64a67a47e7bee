"""Language identification by prediction by partial matching over bytes.

Each language has a tree of byte contexts, from none to three bytes long. The chance of the next
byte comes from the longest context that was seen; a byte that never followed it costs an
escape to the next shorter one, and in the end all bytes are equally likely. After training the
counts are frozen, so the code length of a text is exact and does not depend on reading order.
The language that codes a text in the fewest bits is its language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from starmart.llm.batches import held_out, text_slices
from starmart.sources.tables import read_table

#: Texts that a fit reads for each language, about, at most.
MAX_TEXTS_PER_LANGUAGE = 1_500
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    """Bits that each byte costs, by language.

    ``symbol``: a small number for each byte (0: never seen in training). ``short``: costs after two
    bytes, by the three symbols; ``context``: row of ``long`` for three seen bytes, else -1; ``long``: costs after those.
    """

    languages: list[str]
    symbol: np.ndarray
    short: np.ndarray
    context: np.ndarray
    long: np.ndarray


def _costs(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Chances of a next byte (last axis but one) by language (last axis), escaping to those of the shorter context."""
    total = counts.sum(axis=-2, keepdims=True)
    kinds = (counts > 0).sum(axis=-2, keepdims=True)
    seen = np.maximum(total + kinds, 1)
    return np.where(total > 0, np.where(counts > 0, counts / seen, kinds / seen * shorter), shorter).astype(np.float32)


def fit_languages(documents: DataFrame) -> LanguageModel:
    """Learn from rows with a text and a language (``text``, ``lang``), at most about MAX_TEXTS_PER_LANGUAGE of each.

    ``doc_id`` decides which rows are read. Without any such row the model knows no language.
    """
    known = documents.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("doc_id", "text", "lang")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros(256, np.int64), np.empty((0, 0)), np.empty(0, np.int32), np.empty((0, 0)))
    steps = 1_000_003
    share = F.lit(0)
    for lang, n in sizes.items():
        share = F.when(F.col("lang") == lang, min(steps, int(steps * MAX_TEXTS_PER_LANGUAGE / n))).otherwise(share)
    sample = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(steps)) < share)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                for _, some in text_slices(texts.tolist()):
                    data = np.frombuffer("\n".join(some).encode("utf-8", "replace"), np.uint8).astype(np.int64)
                    grams, seen = np.unique((data[:-3] << 24) | (data[1:-2] << 16) | (data[2:-1] << 8) | data[3:], return_counts=True)
                    yield pd.DataFrame({"lang": lang, "gram": grams, "seen": seen})

    counted = sample.mapInPandas(count, "lang string, gram long, seen long").groupBy("lang", "gram").agg(F.sum("seen").alias("seen")).toPandas()
    grams = counted["gram"].to_numpy(np.int64)
    parts = [(grams >> shift) & 255 for shift in (24, 16, 8, 0)]
    symbol = np.zeros(256, np.int64)
    used = np.unique(np.concatenate(parts))
    symbol[used] = np.arange(1, len(used) + 1)
    size, tongues = len(used) + 1, len(languages)
    a, b, c, d = (symbol[p] for p in parts)
    lang = np.searchsorted(np.array(languages, dtype=object), counted["lang"].to_numpy(object))
    seen = counted["seen"].to_numpy(np.float64)
    shape = (size, size, size, tongues)
    three = np.bincount(np.ravel_multi_index((b, c, d, lang), shape), seen, np.prod(shape)).reshape(shape) if len(grams) else np.zeros(shape)
    none = np.full((size, tongues), 1 / 256)
    zero = _costs(three.sum(axis=(0, 1)), none)
    one = _costs(three.sum(axis=0), zero)
    two = _costs(three, one)
    before, row = np.unique((a * size + b) * size + c, return_inverse=True)
    context = np.full(size**3, -1, np.int32)
    context[before] = np.arange(len(before))
    shape = (len(before), size, tongues)
    four = np.bincount(np.ravel_multi_index((row, d, lang), shape), seen, np.prod(shape)).reshape(shape) if len(grams) else np.zeros(shape)
    long = _costs(four, two.reshape(size * size, size, tongues)[before % (size * size)])
    return LanguageModel(languages, symbol, -np.log2(two).reshape(-1, tongues), context, -np.log2(long).reshape(-1, tongues))


def code_lengths(texts: list[str], model: LanguageModel) -> np.ndarray:
    """Bits of each text (rows) in each language (columns). The bytes before a text count as line ends."""
    size = int(model.symbol.max()) + 1
    data = [b"\n\n\n" + t.encode("utf-8", "replace") for t in texts]
    at = model.symbol[np.frombuffer(b"".join(data), np.uint8)]
    before = (at[:-3] * size + at[1:-2]) * size + at[2:-1]
    row = model.context[before]
    cost = np.where((row >= 0)[:, None], model.long[np.maximum(row, 0) * size + at[3:]] if len(model.long) else 0, model.short[(before % (size * size)) * size + at[3:]])
    ends = np.cumsum([len(x) for x in data])
    total = np.vstack([np.zeros(cost.shape[1]), np.cumsum(cost, axis=0, dtype=np.float64)])
    starts = np.append(0, ends[:-1])
    return total[ends - 3] - total[starts]


def language_of(text: Column, model: LanguageModel) -> Column:
    """Struct of ``lang`` and ``score``, the chance of that language among the learned ones.

    Texts that are null or have no letter, and all texts of an untrained model, are ``und`` with a score of 0.
    """
    shared = SparkSession.active().sparkContext.broadcast(model.__dict__)

    @pandas_udf("lang string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        from types import SimpleNamespace

        frozen = SimpleNamespace(**shared.value)
        lang, score = np.full(len(texts), UNKNOWN, dtype=object), np.zeros(len(texts))
        for start, some in text_slices(texts.tolist()) if frozen.languages else ():
            bits = code_lengths(some, frozen)
            best = bits.argmin(axis=1)
            chance = 1 / np.exp2(np.minimum(bits.min(axis=1, keepdims=True) - bits, 0)).sum(axis=1)
            for k, text in enumerate(some):
                if any(map(str.isalpha, text)):
                    lang[start + k], score[start + k] = frozen.languages[best[k]], chance[k]
        return pd.DataFrame({"lang": lang, "score": score})

    return identify(text)


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document, learned from those that are not held out."""
    documents = read_table(spark, source_dir, "documents")
    model = fit_languages(documents.where(~held_out("doc_id")))
    found = documents.select("doc_id", held_out("doc_id").alias("held_out"), language_of(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
