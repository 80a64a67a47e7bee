"""Judge URLs by listed addresses, through a blocked Bloom filter and an exact join.

A listed address is a host and a path that ends in a slash. It covers its subdomains and all
paths below it. A URL is therefore looked up under each of its parent domains with each
folder of its path. The filter drops nearly all of these lookups inside the scan; a hash join
with the list decides about the rest, so that false positives of the filter change nothing.
Everything is a DataFrame expression.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.sources.tables import read_table

#: Host, path, verdict.
SITE_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
#: The filter has a block of 64 bits for each 4 addresses, and at most so many blocks (8 bytes each).
MAX_BLOCKS = 1 << 22
BITS_PER_ADDRESS = 4


def url_host(url: Column) -> Column:
    """What stands between the first :// and the next /, ? or #, with A-Z in lower case; else ''."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host, up to ? or #; else ''."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _block(address: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(address), F.lit(blocks)).cast("int")


def _bits(address: Column) -> Column:
    """A word with the bits of an address, all in one block."""
    seed = F.xxhash64(F.lit("bits"), address)
    places = [F.shiftrightunsigned(seed, 6 * k).bitwiseAND(F.lit(63)).cast("int") for k in range(BITS_PER_ADDRESS)]
    bits = [F.call_function("shiftleft", F.lit(1).cast("long"), place) for place in places]
    out = bits[0]
    for bit in bits[1:]:
        out = out.bitwiseOR(bit)
    return out


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """The pages with ``host``, ``path``, ``rule`` and ``verdict``; their columns of these names are replaced.

    ``rules``: host, path, verdict. The longest fitting rule wins, of equal ones the least verdict in
    alphabetical order. Pages without a fitting rule have a null rule and the verdict ``default``.
    """
    address = F.concat(F.translate("host", string.ascii_uppercase, string.ascii_lowercase), F.col("path"))
    listed = rules.where(F.col("host").isNotNull() & F.col("path").endswith("/")).groupBy(address.alias("rule")).agg(F.min("verdict").alias("verdict"))
    if rules.where(~F.col("path").endswith("/")).limit(1).count():
        raise ValueError("the path of a rule must end with a slash")
    blocks = min(MAX_BLOCKS, max(1, listed.count() // 4))
    words = listed.groupBy(_block(F.col("rule"), blocks).alias("block")).agg(F.bit_or(_bits(F.col("rule"))).alias("word"))
    every = pages.sparkSession.range(blocks).select(F.col("id").cast("int").alias("block")).join(words, "block", "left")
    table = every.agg(F.array_sort(F.collect_list(F.struct("block", F.coalesce("word", F.lit(0).cast("long")).alias("word")))).alias("b")).select(F.col("b.word"))

    seen = pages.select(url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path")).distinct()
    names, folders = F.split("host", r"\."), F.split("path", "/")
    domains = F.transform(F.sequence(F.lit(1), F.size(names)), lambda i: F.array_join(F.slice(names, i, F.size(names)), "."))
    parents = F.when(F.size(folders) > 1, F.transform(F.sequence(F.lit(1), F.size(folders) - 1), lambda i: F.concat(F.array_join(F.slice(folders, 1, i), "/"), F.lit("/")))).otherwise(F.array().cast("array<string>"))
    lookups = seen.select("host", "path", F.explode(domains).alias("domain"), parents.alias("parents")).select("host", "path", "domain", F.explode("parents").alias("parent"))
    lookups = lookups.select("host", "path", F.concat("domain", "parent").alias("rule"))
    word = F.get(table.scalar(), _block(F.col("rule"), blocks))
    possible = lookups.where(word.bitwiseAND(_bits(F.col("rule"))) == _bits(F.col("rule")))
    best = possible.join(listed, "rule").groupBy("host", "path").agg(F.max(F.struct(F.length("rule").alias("length"), "rule", "verdict")).alias("best"))

    kept = [c for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    judged = pages.select(*kept, url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path")).join(best, ["host", "path"], "left")
    return judged.select(*kept, "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Verdict of the site rules on every page."""
    listed = [F.struct(F.lit(h).alias("host"), F.lit(p).alias("path"), F.lit(v).alias("verdict")) for h, p, v in SITE_RULES]
    rules = spark.range(1).select(F.inline(F.array(*listed)))
    pages = read_table(spark, source_dir, "pages").select("page_id", "url")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")
