"""Find benchmark passages in training documents by winnowed fingerprints.

Both sides hash every run of 5 words and keep the smallest hash of each 6 neighbouring
runs. Two texts that share 10 words in a row share such a window and so a fingerprint.
A join on fingerprints proposes where an item may lie in a document; the words around
it are then compared one by one, which extends true hits and drops chance ones.
Everything is a DataFrame expression.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.session import stored
from starmart.sources.tables import read_table

#: Words that must agree in a row; an item with fewer must agree as a whole.
WINDOW_WORDS = 10
GRAM_WORDS = 5
GRAMS_PER_WINDOW = WINDOW_WORDS - GRAM_WORDS + 1
#: A fingerprint holds a hash above and the word position in its lowest 28 bits.
POSITION_MASK = (1 << 28) - 1
#: Fingerprints of a benchmark with at most so many (16 bytes each) are sent to every task.
MAX_BROADCAST_ROWS = 1_000_000
#: Digits, letters and everything beyond ASCII make words; all else separates them.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def plain_words(text: Column) -> Column:
    """Words of a text with A-Z in lower case; none for a null text."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lower, SEPARATORS), "")


def _grams(words: Column, length: int) -> Column:
    """Hash and position of each run of ``length`` words; the array must hold one at least."""
    return F.transform(
        F.sequence(F.lit(0), F.size(words) - length),
        lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(length)]).bitwiseAND(F.lit(~POSITION_MASK)).bitwiseOR(i.cast("long")),
    )


def _fingerprints(rows: DataFrame, short_lengths: list[int]) -> DataFrame:
    """Replace column ``words`` by ``hash`` and ``position``, a row for each fingerprint."""
    none = F.array().cast("array<bigint>")
    size = F.size("words")
    grams = rows.withColumn("grams", F.when(size >= WINDOW_WORDS, _grams(F.col("words"), GRAM_WORDS)).otherwise(none))
    least = F.transform(
        F.sequence(F.lit(0), F.size("grams") - GRAMS_PER_WINDOW),
        lambda i: F.least(*[F.get("grams", i + k) for k in range(GRAMS_PER_WINDOW)]),
    )
    kept = [F.when(F.size("grams") >= GRAMS_PER_WINDOW, F.array_distinct(least)).otherwise(none)]
    kept += [F.when(size >= n, _grams(F.col("words"), n)).otherwise(none) for n in short_lengths]
    each = grams.withColumn("fingerprint", F.explode(F.concat(*kept) if short_lengths else kept[0])).drop("words", "grams")
    return each.select(
        "*", F.col("fingerprint").bitwiseAND(F.lit(~POSITION_MASK)).alias("hash"), F.col("fingerprint").bitwiseAND(F.lit(POSITION_MASK)).alias("position")
    ).drop("fingerprint")


def _text_key(text: Column) -> list[Column]:
    """128 bits that tell different texts apart; copies of a text share them and all their hits."""
    return [F.xxhash64(text).alias("key_a"), F.xxhash64(F.lit("second"), text, F.length(text)).alias("key_b")]


def _agreeing_positions(words: Column, hit: Column) -> Column:
    """Document positions in windows of the item that agree word by word, item laid at ``hit.offset``."""
    item = hit["item_words"]
    window = F.least(F.size(item), F.lit(WINDOW_WORDS))
    here = F.array_join(F.transform(item, lambda word, j: F.when(F.get(words, hit["offset"] + j) == word, "1").otherwise("0")), "")
    starts = F.filter(F.sequence(F.lit(0), F.size(item) - window), lambda j: F.substring(here, j + 1, window) == F.repeat(F.lit("1"), window))
    return F.flatten(F.transform(starts, lambda j: F.sequence(hit["offset"] + j, hit["offset"] + j + window - 1)))


def benchmark_hits(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents with ``n_words``, ``positions`` (words inside a benchmark window) and ``items`` (ids as text).

    ``documents``: text; ``benchmark``: item_id, text. All columns of the documents stay, but for
    ones with the names of the results, which are replaced. Null texts have no words; a null item_id
    counts as ''. Repeated rows of either table are treated alike, each by itself.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), plain_words(F.col("text")).alias("item_words"))
    items = stored(items.where(F.size("item_words") > 0).distinct().withColumn("item_key", F.xxhash64("item_words")), "benchmark-items")
    short = [r[0] for r in items.select(F.size("item_words")).where(F.size("item_words") < WINDOW_WORDS).distinct().collect()]
    marks = _fingerprints(items.select("item_key", F.col("item_words").alias("words")).distinct(), sorted(short))
    marks = stored(marks.withColumnRenamed("position", "item_position"), "benchmark-fingerprints")
    if marks.count() <= MAX_BROADCAST_ROWS:
        marks = F.broadcast(marks)
    text = F.coalesce(F.col("text"), F.lit(""))
    found = _fingerprints(documents.select(*_text_key(text), plain_words(text).alias("words")), sorted(short)).join(marks, "hash")
    found = found.select("key_a", "key_b", "item_key", (F.col("position") - F.col("item_position")).cast("int").alias("offset")).distinct()
    found = stored(found, "benchmark-hits")
    keys = found.select("key_a", "key_b").distinct()
    if found.count() <= MAX_BROADCAST_ROWS:  # else all texts are shuffled once, to find those with hits
        keys = F.broadcast(keys)

    own = [c for c in documents.columns if c.lower() not in ("n_words", "positions", "items")]
    key_a, key_b = _text_key(F.coalesce(documents["text"], F.lit("")))
    rows = documents.select(F.struct(*own).alias("own"), text.alias("body"), key_a, key_b)
    clean = rows.join(keys, ["key_a", "key_b"], "left_anti").select("own", F.size(plain_words(F.col("body"))).cast("long").alias("n_words"))
    clean = clean.select("own.*", "n_words", F.array().cast("array<int>").alias("positions"), F.array().cast("array<string>").alias("items"))
    hit = F.struct("item_id", "offset", "item_words")
    hits = found.join(items, "item_key").groupBy("key_a", "key_b").agg(F.collect_list(hit).alias("hits"))
    return clean.unionByName(_compared(rows.join(keys, ["key_a", "key_b"], "left_semi").join(hits, ["key_a", "key_b"])))


def _compared(rows: DataFrame) -> DataFrame:
    """Compare texts with the items at each of their hits, word by word."""
    # Exploding an array of one keeps the optimiser from splitting the text anew for every word compared.
    rows = rows.select("own", "hits", F.explode(F.array(plain_words(F.col("body")))).alias("words"))
    agreeing = F.transform("hits", lambda h: F.struct(h["item_id"].alias("item_id"), _agreeing_positions(F.col("words"), h).alias("at")))
    rows = rows.select("own", F.size("words").cast("long").alias("n_words"), agreeing.alias("agreeing"))
    rows = rows.select("own", "n_words", F.filter("agreeing", lambda h: F.size(h["at"]) > 0).alias("agreeing"))
    return rows.select(
        "own.*",
        "n_words",
        F.array_sort(F.array_distinct(F.flatten("agreeing.at"))).alias("positions"),
        F.array_sort(F.array_distinct("agreeing.item_id")).alias("items"),
    )


def contamination_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each document lies inside benchmark windows, and a digest of the items found."""
    hits = benchmark_hits(read_table(spark, source_dir, "documents").select("doc_id", "text"), read_table(spark, source_dir, "benchmark"))
    return hits.select(
        "doc_id",
        "n_words",
        F.size("positions").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("positions") > 0).alias("contaminated"),
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any benchmark window, with all their columns."""
    renamed = documents.select(F.struct(*documents.columns).alias("row"), "text")
    return benchmark_hits(renamed, benchmark).where(F.size("positions") == 0).select("row.*")
