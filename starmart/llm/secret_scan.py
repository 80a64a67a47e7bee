"""Find secrets in texts: known formats, and strings that look random.

Known formats are found by pattern. Other long strings are judged by two character Markov
models, one of random strings and one of ordinary words: a string is taken for a secret if
its characters follow each other as in random strings, by a clear log-likelihood ratio.
Everything is a DataFrame expression.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.batches import bounded_sample
from starmart.sources.tables import read_table

#: Patterns start with a look at the next characters, which passes most places in a text at once.
ASSIGN = r"""(?=[PpSsTtAa][AaEeOoPp])(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kind, pattern, group whose length counts, its least length. Spans are listed in this order.
FORMATS = (
    ("assign", ASSIGN, 1, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "(?=[0-9a-f]{24})(?<![0-9a-f])[0-9a-f]+", 0, 24),
)
#: Strings that the models judge; shorter ones give too little evidence.
LEAST_LENGTH = 10
LONG_STRING = f"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{{{LEAST_LENGTH},}}"
#: Documents read to train the models, at most about so many.
MAX_SAMPLE = 2_000
#: Natural logarithm of the odds at which a string counts as random.
LEAST_LOG_ODDS = 12.0
REDACTED = "[secret]"
SPAN_TYPE = "struct<start:int,rank:int,end:int,kind:string>"


def _spans(text: Column, found: Column, kept: Column, rank: int, kind: str, pattern: str) -> Column:
    """Those of the matches ``found`` that are ``kept``, as spans in code points.

    Only a text with such a match is cut at the pattern, to learn where its matches lie.
    """
    parts = F.zip_with(
        F.zip_with(found, kept, lambda a, b: F.struct(F.length(a).alias("size"), b.alias("kept"))),
        F.slice(F.split(text, pattern), 1, F.size(found)),
        lambda a, gap: F.struct(F.length(gap).alias("gap"), a["size"].alias("size"), a["kept"].alias("kept")),
    )
    none = F.array().cast(f"array<{SPAN_TYPE}>")

    def add(done: Column, part: Column) -> Column:
        begin = done["at"] + part["gap"]
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), (begin + part["size"]).alias("end"), F.lit(kind).alias("kind"))
        spans = F.when(part["kept"], F.concat(done["spans"], F.array(span))).otherwise(done["spans"])
        return F.struct((begin + part["size"]).alias("at"), spans.alias("spans"))

    placed = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda done: done["spans"])
    return F.when(F.exists(kept, lambda k: k), placed).otherwise(none)


def _pairs(strings: Column) -> Column:
    """Codes of neighbouring characters of ASCII strings of two or more, as 128 * first + second."""
    first = F.split(F.substr(strings, F.lit(1), F.length(strings) - 1), "")
    return F.zip_with(first, F.split(F.substr(strings, F.lit(2)), ""), lambda a, b: F.ascii(a) * 128 + F.ascii(b))


def fit_random_strings(documents: DataFrame) -> list[float]:
    """Log-likelihood ratio, random against ordinary, of each pair of neighbouring characters.

    Random samples are the values found by the known formats, and digests of the sampled
    texts in base 64. Ordinary ones are the remaining runs of letters and digits. Pairs with
    a sign say nothing, so hyphens and slashes between words don't make a string look random.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    texts = bounded_sample(documents.select("doc_id", text.alias("text")), "doc_id", MAX_SAMPLE)
    known = [F.regexp_extract_all("text", F.lit(p), F.lit(g)) for _, p, g, _ in FORMATS]
    digest = F.array(F.rtrim(F.translate(F.base64(F.unhex(F.sha2("text", 256))), "=\r\n", "")))
    rest = F.regexp_replace("text", "|".join(p for _, p, _, _ in FORMATS), " ")
    ordinary = F.regexp_extract_all(rest, F.lit("[A-Za-z0-9]{2,}"), F.lit(0))
    samples = F.map_from_arrays(F.array(F.lit(True), F.lit(False)), F.array(F.concat(*known, digest), ordinary))
    strings = texts.select(F.explode(samples).alias("random", "strings")).select("random", F.explode("strings").alias("string")).where(F.length("string") > 1)
    counts = strings.select("random", F.explode(_pairs(F.col("string"))).alias("pair")).groupBy("random", "pair").count()
    seen = {(r["random"], r["pair"]): r["count"] for r in counts.where("pair < 16384").collect()}
    signs = {a for a in range(128) if not chr(a).isalnum()}
    letters = 128 - len(signs)  # unseen pairs share half a count each

    def log_share(random: bool, first: int, second: int, total: int) -> float:
        return math.log((seen.get((random, first * 128 + second), 0) + 0.5) / (total + 0.5 * letters))

    def ratio(first: int, second: int) -> float:
        if first in signs or second in signs:
            return 0.0
        return log_share(True, first, second, totals[True, first]) - log_share(False, first, second, totals[False, first])

    totals = {(r, a): sum(seen.get((r, a * 128 + b), 0) for b in range(128) if b not in signs) for r in (True, False) for a in range(128)}
    return [ratio(a, b) for a in range(128) for b in range(128)]


def find_secrets(documents: DataFrame, ratios: list[float]) -> DataFrame:
    """The rows as ``row``, their ``text`` (null: empty) and ``secrets``, spans sorted by start and kind.

    Strings that overlap a known format are not judged again; the others that the models
    take for random have the kind ``random``.
    """
    rows = documents.select(F.struct(*documents.columns).alias("row"), F.coalesce(F.col("text"), F.lit("")).alias("text"))
    kinds = (*FORMATS, ("random", LONG_STRING, 0, LEAST_LENGTH))
    table = F.split(F.lit(",".join(f"{x:.4f}" for x in ratios)), ",").cast("array<double>")

    def looks_random(string: Column) -> Column:
        return F.aggregate(_pairs(string), F.lit(0.0), lambda total, pair: total + F.get(table, pair)) > LEAST_LOG_ODDS

    def kept(kind: str, pattern: str, group: int, least: int) -> Column:
        found = F.col(f"found_{kind}")
        if kind == "random":
            return F.transform(found, looks_random)
        counted = F.when(F.size(found) > 0, F.regexp_extract_all("text", F.lit(pattern), F.lit(group))).otherwise(found) if group else found
        return F.transform(counted, lambda c: F.length(c) >= least)

    # Each step reads the columns of the one before several times, so that Spark computes them once.
    rows = rows.select("*", *[F.regexp_extract_all("text", F.lit(p), F.lit(0)).alias(f"found_{k}") for k, p, _, _ in kinds])
    rows = rows.select("*", *[kept(*kind).alias(f"kept_{kind[0]}") for kind in kinds])
    spans = [_spans(F.col("text"), F.col(f"found_{k}"), F.col(f"kept_{k}"), i, k, p).alias(k) for i, (k, p, _, _) in enumerate(kinds)]
    rows = rows.select("row", "text", *spans).select("row", "text", F.concat(*[k for k, _, _, _ in FORMATS]).alias("known"), "random")

    def apart(span: Column) -> Column:
        return ~F.exists("known", lambda other: (other["start"] < span["end"]) & (span["start"] < other["end"]))

    return rows.select("row", "text", F.array_sort(F.concat("known", F.filter("random", apart))).alias("secrets"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets of every document: counts by known format, their digest, and all spans as kind:start:end."""
    documents = read_table(spark, source_dir, "documents").select("doc_id", "text")
    found = find_secrets(documents, fit_random_strings(documents))
    known = F.filter("secrets", lambda s: s["rank"] < len(FORMATS))
    ranks = F.transform("secrets", lambda s: s["rank"])
    counts = [(F.size("secrets") - F.size(F.array_remove(ranks, i))).cast("long").alias(f"n_{kind}") for i, (kind, _, _, _) in enumerate(FORMATS)]
    return found.select("row.doc_id", *counts, F.sha2(_listed(known), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"))


def redact_secrets(documents: DataFrame, ratios: list[float] | None = None) -> DataFrame:
    """The documents with every secret in ``text`` replaced by a fixed mark; other columns stay.

    Overlapping secrets share one mark. A column ``n_chars`` is counted anew where a text changed.
    Without ``ratios`` the models are trained on these documents.
    """
    found = find_secrets(documents, ratios or fit_random_strings(documents))

    def mark(done: Column, span: Column) -> Column:
        gap = F.substring("text", done["at"] + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
        piece = F.when(span["start"] >= done["at"], F.concat(gap, F.lit(REDACTED))).otherwise("")
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.concat(done["out"], piece).alias("out"))

    clean = F.aggregate("secrets", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), mark, lambda done: F.concat(done["out"], F.substring("text", done["at"] + 1, F.length("text"))))
    found = found.select("row", (F.size("secrets") > 0).alias("changed"), F.when(F.size("secrets") > 0, clean).otherwise(F.col("row.text")).alias("clean"))
    columns = {"text": F.col("clean"), "n_chars": F.when(F.col("changed"), F.length("clean").cast("long")).otherwise(F.col("row.n_chars")) if "n_chars" in documents.columns else None}
    return found.select(*[columns.get(c, F.col("row").getField(c)).alias(c) for c in documents.columns])
