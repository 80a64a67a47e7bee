"""A Merkle manifest of a dataset: one root that stands for every row, and a proof for each row.

Rows of a group are the leaves of a binary tree, and the roots of all groups are the leaves of
one more. To build a tree, conditional aggregates spread the nodes below each ancestor into one
column per slot. Joining neighbouring slots gives the digests above them; the slots beside a
node's own are its siblings, which prove that it belongs to the root.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.session import stored
from starmart.sources.tables import read_table

#: One aggregation covers so many levels of a tree, with 2 ** LEVELS slots.
LEVELS = 4
SLOTS = 1 << LEVELS
#: ``monotonically_increasing_id`` counts a partition's rows in its lowest bits.
POSITION_BITS = 33


def row_digest(*fields: Column) -> Column:
    """SHA-256 of the fields, each as its UTF-8 byte count, a colon and its text, or ``-`` if null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _placed(leaves: DataFrame, group: str, order: list[str]) -> DataFrame:
    """tree (number of the group, in order), place (number of the leaf in its tree) and ``node``, all its columns.

    Rows are dealt out by ranges, so a large group spreads over many tasks. The table that turns
    positions into places has a row for each partition and group.
    """
    keys = [F.col(c).asc_nulls_first() for c in [group, *order, "leaf"]]
    parts = int(leaves.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = leaves.select(F.struct(*leaves.columns).alias("node"), *dict.fromkeys([group, *order, "leaf"]))
    dealt = dealt.withColumn("tie", F.monotonically_increasing_id()).repartitionByRange(parts, *keys, "tie").sortWithinPartitions(*keys)
    at = F.monotonically_increasing_id()
    dealt = stored(dealt.select(F.col(group).alias("own"), "node", at.alias("at")), "ordered-leaves")
    dealt = dealt.withColumn("part", F.shiftright("at", POSITION_BITS))
    runs = dealt.groupBy("own", "part").agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    earlier = F.sum("rows").over(Window.partitionBy("own").orderBy("part")) - F.col("rows")
    runs = runs.select("own", "part", (earlier - F.col("first")).alias("shift"), (F.dense_rank().over(Window.orderBy("own")) - 1).cast("long").alias("tree"))
    runs = runs.withColumnsRenamed({"own": "run_of", "part": "run_part"})
    joined = dealt.join(runs, F.col("own").eqNullSafe(F.col("run_of")) & (F.col("part") == F.col("run_part")))
    return joined.select("tree", (F.col("at") + F.col("shift")).alias("place"), "node")


def _joined(below: Column, block: Column) -> Column:
    """Digests one level up. A single node that is all of its tree's level stays as it is: the root."""

    def parent(i: Column) -> Column:
        left, right = F.get(below, 2 * i), F.get(below, 2 * i + 1)
        return F.when((block == 0) & (i == 0) & right.isNull(), left).when(left.isNotNull(), F.sha2(F.concat(left, F.coalesce(right, F.lit(""))), 256))

    return F.transform(F.sequence(F.lit(0), (F.size(below) / 2).cast("int") - 1), parent)


def _rise(nodes: DataFrame) -> list[DataFrame]:
    """Tables from the leaves up; a row has the slots below one ancestor, and the digests between them.

    ``nodes``: tree, place, node with field ``leaf``. The last table has one row for each tree.
    """
    tables = []
    while not tables or not tables[-1].where("block > 0").isEmpty():
        slot = F.pmod("place", F.lit(SLOTS))
        columns = [F.max(F.when(slot == i, F.col("node"))).alias(f"slot{i}") for i in range(SLOTS)]
        spread = nodes.groupBy("tree", F.floor(F.col("place") / SLOTS).alias("block")).agg(*columns)
        spread = spread.select("tree", "block", F.array(*[f"slot{i}" for i in range(SLOTS)]).alias("nodes"))
        spread = spread.withColumn("level0", F.transform("nodes", lambda n: n["leaf"]))
        for level in range(LEVELS):
            spread = spread.withColumn(f"level{level + 1}", _joined(F.col(f"level{level}"), F.col("block")))
        tables.append(stored(spread, "tree-levels"))
        nodes = tables[-1].select("tree", F.col("block").alias("place"), F.struct(F.get(f"level{LEVELS}", F.lit(0)).alias("leaf")).alias("node"))
    return tables


def _siblings(slot: Column, block: Column) -> Column:
    """The digest beside each ancestor of a slot, from below; '' where a node is joined alone."""
    found = []
    for level in range(LEVELS):
        own, digests = F.shiftright(slot, level), F.col(f"level{level}")
        beside = F.get(digests, own.bitwiseXOR(F.lit(1)))
        step = F.struct((own % 2 == 1).alias("on_left"), F.coalesce(beside, F.lit("")).alias("digest"))
        found.append(F.when((block > 0) | (own > 0) | beside.isNotNull(), step))
    return F.filter(F.array(*found), lambda s: s.isNotNull())


def _fall(tables: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Every leaf's tree, place, node and ``path``, its siblings up to the root; ``tops`` has where trees go on.

    ``tops``: tree, path and ``top``, which is handed down to all leaves of the tree.
    """
    above = tops.select("tree", F.lit(0).cast("long").alias("block"), "path", "top")
    for table in reversed(tables):
        child = F.transform(
            "nodes",
            lambda node, slot: F.struct(
                (F.col("block") * SLOTS + slot).alias("block"), node.alias("node"), F.concat(_siblings(slot, F.col("block")), F.col("path")).alias("path")
            ),
        )
        children = table.join(above, ["tree", "block"]).select("tree", "top", F.explode(F.filter(child, lambda c: c["node"].isNotNull())).alias("child"))
        above = children.select("tree", "child.*", "top")
    return above.withColumnRenamed("block", "place")


def merkle_proofs(leaves: DataFrame, group: str, order: list[str]) -> DataFrame:
    """The rows with ``subroot`` (of their group), ``root`` (of all) and ``path`` (siblings from leaf to root).

    ``leaves`` has a column ``leaf``, the digest of a row as lowercase hex text. Groups and rows are
    ordered with null first and texts by their bytes; rows alike in all ``order`` columns follow their
    digests, and repeated rows have a place each. Columns of the results' names are replaced. An empty
    table gives no rows.
    """
    own = [c for c in leaves.columns if c.lower() not in ("subroot", "root", "path")]
    groups = _rise(_placed(leaves.select(*own), group, order))
    subroot = F.get(f"level{LEVELS}", F.lit(0))
    subroots = groups[-1].select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), F.struct(subroot.alias("leaf")).alias("node"))
    whole = _rise(subroots)
    step = "array<struct<on_left: boolean, digest: string>>"
    tops = _fall(whole, whole[-1].select("tree", F.array().cast(step).alias("path"), subroot.alias("top")))
    tops = tops.select(F.col("place").alias("tree"), "path", F.struct(F.col("node.leaf").alias("subroot"), F.col("top").alias("root")).alias("top"))
    return _fall(groups, tops).select("node.*", "top.*", "path")


def proof_digest(path: Column) -> Column:
    """One digest for a whole path."""
    return F.sha2(F.array_join(F.transform(path, lambda s: s["digest"]), ""), 256)


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its siblings; equals the true root only for the true leaf."""
    return F.aggregate(path, leaf, lambda node, s: F.sha2(F.when(s["on_left"], F.concat(s["digest"], node)).otherwise(F.concat(node, s["digest"])), 256))


def manifest_proofs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Prove every document against the root of all; each seventh or so with a changed length, to show that it fails."""
    documents = read_table(spark, source_dir, "documents")
    changed = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 7 == 0

    def digest(n_chars: Column) -> Column:
        return row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))

    leaves = documents.select("doc_id", "lang", digest(F.col("n_chars")).alias("leaf"), F.when(changed, digest(F.col("n_chars") + 1)).alias("claimed"))
    proofs = merkle_proofs(stored(leaves, "document-leaves"), "lang", ["doc_id"])
    folded = folded_root(F.coalesce("claimed", "leaf"), F.col("path"))
    rows = proofs.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("path")).alias("proof_sha256"), folded.alias("folded_root"))
    return rows.withColumn("verified", F.col("folded_root") == F.col("root"))
