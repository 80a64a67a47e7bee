"""Near copies: a Jaccard join on word shingles by vertical partitioning.

All shingles have one global order, rare ones first. Two sets that are similar enough share
a shingle among their first few in that order, which proposes pairs. The order is cut into
fragments; each fragment counts the overlap of a pair by itself, and the counts are summed.

Copies with the same shingles are one node. In a large group of near copies, everything is
first compared with the group's most central text; after that only pairs whose nodes are not
yet connected are left to compare. No link between different components is missed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from starmart.llm.batches import text_slices
from starmart.llm.components import connected_components
from starmart.session import stored
from starmart.sources.tables import read_table

#: Pieces of the global order whose overlaps are counted apart.
FRAGMENTS = 4
#: Sketches added up by one task.
SKETCHES_PER_TASK = 64
CHUNK = 1 << 16
#: Keys of texts to compare that are sent to every task (8 bytes each); more are joined by a shuffle.
MAX_BROADCAST_KEYS = 2_000_000
#: A sketch has 2^22 cells of one byte, whatever the size of the corpus.
SKETCH_BITS = 22


@dataclass(frozen=True)
class Similarity:
    """Shingle length in words, and the least Jaccard similarity of a link in hundredths."""

    words: int = 5
    percent: int = 80


def shingle_hashes(texts: list[str], length: int) -> list[np.ndarray]:
    """Hashes of each text's shingles, repeats included.

    Words are what ASCII white space separates, with A-Z in lower case. Fewer words than
    ``length`` make one shingle; no words make none.
    """
    words = [t.encode("utf-8", "replace").lower().split() for t in texts]
    sizes = np.array([len(w) for w in words])
    if not sizes.sum():
        return [np.empty(0, np.uint64)] * len(texts)
    code, distinct = pd.factorize(np.array([w for ws in words for w in ws], dtype=object))
    word = pd.util.hash_array(np.asarray(distinct, dtype=object), categorize=False)[code]

    def mixed(grams: np.ndarray) -> np.ndarray:
        grams = (grams ^ (grams >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return grams ^ (grams >> np.uint64(32))

    whole = np.zeros(max(0, len(word) - length + 1), np.uint64)
    for k in range(length if len(whole) else 0):
        whole = mixed(whole + word[k : len(word) - length + 1 + k])
    found, start = [], 0
    for size in sizes.tolist():
        if size >= length:
            found.append(whole[start : start + size - length + 1])
        else:
            short = np.full(min(size, 1), size, np.uint64)
            for k in range(size):
                short = mixed(short + word[start + k])
            found.append(short)
        start += size
    return found


def _coded(counts: np.ndarray) -> np.ndarray:
    """Counts as single bytes, on a scale that keeps their order of size."""
    return np.minimum(np.round(10 * np.log2(1 + counts)), 255).astype(np.uint8)


def _sketch(documents: DataFrame, length: int) -> np.ndarray:
    """How often shingles occur in the corpus, coded, in cells that some shingles share.

    Every task counts its own texts; the counts are added in groups of bounded size.
    """
    bits, counts_of = SKETCH_BITS, np.exp2(np.arange(256) / 10) - 1

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        cells = np.zeros(1 << bits, np.uint32)
        for batch in batches:
            for _, texts in text_slices(batch["text"].tolist()):
                np.add.at(cells, (np.concatenate(shingle_hashes(texts, length)) >> np.uint64(64 - bits)).astype(np.int64), 1)
        part = TaskContext.get().partitionId()
        chunks = _coded(cells).reshape(-1, CHUNK)
        for chunk, own in enumerate(chunks):
            if own.any():
                yield pd.DataFrame({"chunk": [chunk], "part": [part], "cells": [own.tobytes()]})

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(CHUNK)
        for cells in rows["cells"]:
            total += counts_of[np.frombuffer(cells, np.uint8)]
        return pd.DataFrame({"chunk": rows["chunk"].iloc[:1], "part": rows["part"].iloc[:1], "cells": [_coded(total).tobytes()]})

    texts = documents.select("text")
    schema = "chunk int, part int, cells binary"
    sketch, groups = texts.mapInPandas(count, schema), texts.rdd.getNumPartitions()
    while True:
        groups = -(-groups // SKETCHES_PER_TASK)
        sketch = sketch.withColumn("part", F.col("part") % groups).groupBy("chunk", "part").applyInPandas(add, schema)
        if groups <= 1:
            break
    cells = np.zeros((1 << bits) // CHUNK * CHUNK, np.uint8).reshape(-1, CHUNK)
    for row in sketch.collect():
        cells[row["chunk"]] = np.frombuffer(row["cells"], np.uint8)
    return cells.reshape(-1)


def _sets(documents: DataFrame, similarity: Similarity) -> DataFrame:
    """Per row: doc_id, text_key, size and ``node`` (a hash of the set), its first shingles in the global order.

    ``rarity``: how common the rarest shingle is; a text that others were copied from has a high one.
    """
    length, percent, bits = similarity.words, similarity.percent, SKETCH_BITS
    cells = documents.sparkSession.sparkContext.broadcast(_sketch(documents, length))

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for _, texts in text_slices(batch["text"].tolist()):
                for hashes in shingle_hashes(texts, length):
                    own = np.unique(hashes)
                    n = len(own)
                    key = (cells.value[(own >> np.uint64(64 - bits)).astype(np.int64)].astype(np.uint64) << np.uint64(55)) | (own >> np.uint64(9))
                    first = n - -(-percent * n // 100) + 1 if n else 0
                    head = np.sort(np.partition(key, first - 1)[:first]) if n else key
                    node = int.from_bytes(hashlib.blake2b(own.tobytes(), digest_size=8).digest(), "little", signed=True)
                    rows.append((n, node, int(head[0] >> np.uint64(55)) if n else 0, head.astype(np.int64)))
            made = pd.DataFrame(rows, columns=["size", "node", "rarity", "head"])
            yield pd.concat([batch[["doc_id", "text_key"]].reset_index(drop=True), made], axis=1)

    keyed = documents.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    return keyed.mapInPandas(describe, "doc_id long, text_key long, size long, node long, rarity int, head array<long>")


def _linked(pairs: DataFrame, documents: DataFrame, classes: DataFrame, similarity: Similarity) -> DataFrame:
    """The pairs (a, b, size_a, size_b) that are similar enough, by overlaps summed over fragments."""
    length, percent = similarity.words, similarity.percent
    nodes = pairs.select(F.col("a").alias("node")).union(pairs.select(F.col("b").alias("node"))).distinct()
    keys = stored(classes.join(nodes, "node", "left_semi").select("text_key"), "compared-texts")
    if keys.count() <= MAX_BROADCAST_KEYS:
        keys = F.broadcast(keys)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for _, texts in text_slices(batch["text"].tolist()):
                for hashes in shingle_hashes(texts, length):
                    own = np.unique(hashes)
                    node = int.from_bytes(hashlib.blake2b(own.tobytes(), digest_size=8).digest(), "little", signed=True)
                    ends = np.searchsorted(own, np.arange(1, FRAGMENTS, dtype=np.uint64) * np.uint64((1 << 64) // FRAGMENTS))
                    rows += [(node, k, part.tobytes()) for k, part in enumerate(np.split(own, ends)) if len(part)]
            yield pd.DataFrame(rows, columns=["node", "fragment", "shingles"])

    chosen = documents.select("text", F.xxhash64("text").alias("text_key")).join(keys, "text_key", "left_semi").select("text")
    parts = chosen.mapInPandas(cut, "node long, fragment int, shingles binary").dropDuplicates(["node", "fragment"])

    @pandas_udf("long")
    def overlap(left: pd.Series, right: pd.Series) -> pd.Series:
        pair = ((np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)) for a, b in zip(left, right, strict=True))
        return pd.Series([len(np.intersect1d(a, b, assume_unique=True)) for a, b in pair], dtype="int64")

    each = pairs.withColumn("fragment", F.explode(F.array(*map(F.lit, range(FRAGMENTS)))))
    left = each.join(parts.select(F.col("node").alias("a"), "fragment", F.col("shingles").alias("left")), ["a", "fragment"])
    both = left.join(parts.select(F.col("node").alias("b"), "fragment", F.col("shingles").alias("right")), ["b", "fragment"])
    counted = both.select("a", "b", "size_a", "size_b", overlap("left", "right").alias("shared")).groupBy("a", "b", "size_a", "size_b").agg(F.sum("shared").alias("shared"))
    return counted.where(100 * F.col("shared") >= percent * (F.col("size_a") + F.col("size_b") - F.col("shared"))).select("a", "b")


def near_copy_groups(documents: DataFrame, similarity: Similarity = Similarity()) -> DataFrame:
    """Per row of ``documents`` (doc_id, text): doc_id, n_shingles, component_id, and text_key, a hash of the text.

    ``component_id`` is the smallest doc_id that links lead to. Rows with one text have one component;
    a component whose ids are all null has a null id. Texts without words (or null) link with nothing.
    """
    percent = similarity.percent
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text"), F.lit("")).alias("text"))
    sets = stored(_sets(documents, similarity), "shingle-sets")
    sets_with_words = sets.where("size > 0")
    classes = stored(sets_with_words.groupBy("node").agg(F.min("text_key").alias("text_key"), F.max("size").alias("size"), F.max("rarity").alias("rarity")), "shingle-classes")
    heads = sets_with_words.dropDuplicates(["node"]).select("node", F.posexplode("head").alias("place", "shingle")).repartition("shingle")
    shared = heads.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1").select("shingle")
    heads = stored(heads.join(shared, "shingle").join(classes.drop("text_key"), "node"), "shared-shingles")
    centres = heads.groupBy("shingle").agg(F.max(F.struct("rarity", "node", "size", "place")).alias("centre"))

    def ordered(pairs: DataFrame) -> DataFrame:
        swap = F.col("a") > F.col("b")
        names = [("b", "a"), ("a", "b"), ("size_b", "size_a"), ("size_a", "size_b")]
        return pairs.select(*[F.when(swap, F.col(x)).otherwise(F.col(y)).alias(y) for x, y in names]).distinct()

    near = (F.least("size_a", "size_b") * 100 >= F.greatest("size_a", "size_b") * percent) & (F.col("a") != F.col("b"))
    least = F.ceil(percent * (F.col("size_a") + F.col("size_b")) / (100.0 + percent) - 1e-6)
    near &= F.least(F.col("size_a") - F.col("place_a"), F.col("size_b") - F.col("place_b")) >= least
    central = heads.join(centres, "shingle").select(
        F.col("node").alias("a"), F.col("size").alias("size_a"), F.col("place").alias("place_a"), *[F.col(f"centre.{x}").alias(y) for x, y in (("node", "b"), ("size", "size_b"), ("place", "place_b"))]
    )
    first = stored(_linked(stored(ordered(central.where(near)), "central-pairs"), documents, classes, similarity), "central-links")

    joined = connected_components(first)
    heads = heads.drop("rarity").join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = heads.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("shingle")
    heads = stored(heads.join(mixed, "shingle", "left_semi"), "open-shingles")
    long = heads.select("shingle", F.col("node").alias("a"), F.col("size").alias("size_a"), F.col("place").alias("place_a"), F.col("component").alias("component_a"))
    short = heads.select("shingle", F.col("node").alias("b"), F.col("size").alias("size_b"), F.col("place").alias("place_b"), F.col("component").alias("component_b"))
    open_pairs = long.join(short, "shingle").where((F.col("component_a") != F.col("component_b")) & (F.col("size_a") >= F.col("size_b")) & near)
    second = _linked(stored(ordered(open_pairs), "open-pairs"), documents, classes, similarity)

    links = stored(first.union(second), "copy-links")
    groups = sets.join(connected_components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = groups.where("size > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = groups.join(smallest, "component", "left")
    own = F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return named.select("doc_id", F.col("size").alias("n_shingles"), own.alias("component_id"), "text_key")


def shingle_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles have a Jaccard similarity of 0.9 or more."""
    groups = near_copy_groups(read_table(spark, source_dir, "documents"), Similarity(words=3, percent=90))
    return groups.select("doc_id", "n_shingles", "component_id")


def keep_one_of_each_group(documents: DataFrame, similarity: Similarity = Similarity()) -> DataFrame:
    """One document of each group of near copies, the one with the smallest doc_id; all its columns.

    Texts without words are kept, and so are rows without an id that no other row stands for.
    Rows that repeat the id and text of a kept one go.
    """
    groups = near_copy_groups(documents, similarity)
    kept = groups.where("n_shingles = 0 or doc_id <=> component_id").select("doc_id", "text_key").distinct()
    key = F.xxhash64(F.coalesce(F.col("text"), F.lit("")))
    rows = documents.select(F.struct(*documents.columns).alias("row"), F.col("doc_id").cast("long").alias("own_id"), key.alias("own_key"))
    rows = rows.join(kept, F.col("own_id").eqNullSafe(F.col("doc_id")) & (F.col("own_key") == F.col("text_key")), "left_semi")
    return rows.dropDuplicates(["own_id", "own_key"]).select("row.*")
