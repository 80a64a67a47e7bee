"""Dense surrogate keys in a given row order, without a single-partition window.

``sequence_ids`` numbers rows 0..n-1 (plus a start) in the order of some columns:

1. A scan-side tiebreak (``monotonically_increasing_id``) makes every sort key
   unique, so the range partitioner can split even a hot key -- say one file line
   repeated for a third of the table.
2. ``repartitionByRange`` cuts the ordered key space into N contiguous ranges,
   and ``sortWithinPartitions`` orders each range.
3. ``monotonically_increasing_id`` read right after the sort is
   ``(partition << 33) + position``, i.e. the row's rank inside its range.
4. The ranged frame is stored once, then counted per partition: at most N small
   rows reach the driver, which turns them into offsets. The offsets enter the
   plan as a literal array, so numbering needs no join and no second shuffle.

The ranged frame is checkpointed when the input order is not reproducible (for
example the output of an aggregation), so the counts and the numbered rows come
from the same stored data even if executors are lost. For a stable input (a
file scan or a checkpoint) a persist is enough: any lost block is recomputed
identically.

Cost: one sampling job, one range shuffle and a sort -- the work of an
``ORDER BY`` -- and nothing funnels through one task.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import materialize

_POSITION_BITS = 33

#: Largest frame numbered with a single ordered window (only after counting it).
SMALL_ROWS = 100_000


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))


def sequence_ids(
    df: DataFrame,
    order_cols: list[str],
    id_col: str,
    start: int = 0,
    num_partitions: int | None = None,
    stable_input: bool = False,
    small_rows: int | None = None,
) -> DataFrame:
    """Add ``id_col`` = start + rank of the row by ``order_cols`` (ties in any order).

    ``small_rows``: the frame's row count when the caller has counted it; at most
    ``SMALL_ROWS`` rows are numbered with a single ordered window instead of the
    range-partitioned plan. Only valid when ``order_cols`` is unique.
    """
    keys = [F.col(c).asc_nulls_first() for c in order_cols]
    if small_rows is not None and small_rows <= SMALL_ROWS:
        # Proven small (the caller counted it): one ordered window over at most
        # ``SMALL_ROWS`` rows; the order key is unique, so ids are deterministic.
        w = Window.orderBy(*keys)
        return df.withColumn(id_col, (F.row_number().over(w) - 1 + F.lit(start)).cast("bigint"))
    n = _partitions(df, num_partitions)
    ranged = (
        df.withColumn("_tie", F.monotonically_increasing_id())
        .repartitionByRange(n, *keys, F.col("_tie"))
        .sortWithinPartitions(*keys, "_tie")
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    ranged = ranged.persist(StorageLevel.MEMORY_AND_DISK) if stable_input else materialize(ranged)
    part = F.shiftright(F.col("_mid"), _POSITION_BITS)
    sizes = {int(r[0]): int(r[1]) for r in ranged.groupBy(part).count().collect()}
    offsets, total = [], 0
    for p in range(max(sizes, default=-1) + 1):
        offsets.append(total)
        total += sizes.get(p, 0)
    if not offsets:
        return ranged.withColumn(id_col, F.lit(None).cast("bigint")).drop("_tie", "_mid")
    offset = F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets]), (part + 1).cast("int"))
    position = F.col("_mid").bitwiseAND((1 << _POSITION_BITS) - 1)
    return ranged.withColumn(id_col, (offset + position + F.lit(start)).cast("bigint")).drop("_tie", "_mid")


def first_appearance_ids(
    df: DataFrame,
    value_col: str,
    order_cols: list[str],
    id_col: str,
    start: int = 0,
    keep_nulls: bool = False,
) -> DataFrame:
    """Distinct values of ``value_col`` numbered by the order of their first row.

    The distinct step is a grouped ``min`` with map-side partial aggregation, so a
    value that fills a third of the table costs no more than any other. With a single
    numeric order column it aggregates by hash; Spark sorts all rows for the ``min`` of a struct.
    """
    src = df if keep_nulls else df.where(F.col(value_col).isNotNull())
    if len(order_cols) == 1:
        order = F.col(order_cols[0])
        # A null comes first, as it does in a struct.
        first = F.when(F.every(order.isNotNull()), F.min(order))
        firsts = src.groupBy(value_col).agg(first.alias(f"_first_{order_cols[0]}"))
    else:
        grouped = src.groupBy(value_col).agg(F.min(F.struct(*order_cols)).alias("_first"))
        firsts = grouped.select(value_col, *[F.col(f"_first.{c}").alias(f"_first_{c}") for c in order_cols])
    expanded = materialize(firsts, stable=True)
    rows = expanded.count()
    numbered = sequence_ids(
        expanded,
        [f"_first_{c}" for c in order_cols],
        id_col,
        start,
        small_rows=rows if rows <= SMALL_ROWS else None,
    )
    return numbered.select(value_col, id_col)


def with_previous(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[str],
    carry: list[str],
    prefix: str = "prev_",
    back: int = 1,
) -> DataFrame:
    """Add the ``carry`` columns of the previous row of the same group in ``order_cols`` order.

    Equivalent to ``lag(c).over(Window.partitionBy(group_cols).orderBy(order_cols))``,
    but skew-proof: rows are numbered in (group, order) order by
    :func:`sequence_ids`, and each row joins the row numbered one less. The join
    key is unique, so no group -- however hot -- lands in a single task. A
    previous row from another group yields nulls. ``back`` is how many rows to look
    back; -1 gives the next row, as ``lead`` would.
    """
    seq = sequence_ids(df, group_cols + order_cols, "_seq")
    prev = seq.select(
        (F.col("_seq") + back).alias("_seq"),
        *[F.col(g).alias(f"_pg_{g}") for g in group_cols],
        *[F.col(c).alias(f"{prefix}{c}") for c in carry],
    )
    joined = seq.join(prev, "_seq", "left")
    same = F.lit(True)
    for g in group_cols:
        same = same & F.col(g).eqNullSafe(F.col(f"_pg_{g}"))
    out = joined.withColumns({f"{prefix}{c}": F.when(same, F.col(f"{prefix}{c}")) for c in carry})
    return out.drop("_seq", *[f"_pg_{g}" for g in group_cols])


#: Rows of a block inside which :func:`with_latest` looks for the latest row.
_BLOCK_BITS = 16


def with_latest(df: DataFrame, group_cols: list[str], order_cols: list[str], source: str, carry: list[str], prefix: str = "latest_") -> DataFrame:
    """Add the ``carry`` columns of the latest row, up to this one, for which the boolean column ``source`` is true.

    An as-of lookup inside each group: put the rows that hold a state and the rows that ask
    for it into one frame, with ``order_cols`` placing states before questions where they tie.
    Rows are numbered in (group, order) order and looked at in blocks of equal size; what each
    block hands on to the next comes from a table with one row per block. So a group of any
    size spreads over many tasks. Rows without such a row before them get nulls.
    """
    seq = sequence_ids(df, group_cols + order_cols, "_seq").withColumn("_block", F.shiftright("_seq", _BLOCK_BITS))
    state = F.when(F.col(source), F.struct(F.col("_seq"), *[F.col(c) for c in group_cols + carry]))
    seq = seq.withColumn("_state", state)
    blocks = seq.groupBy("_block").agg(F.max("_state").alias("_last"))
    earlier = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    joined = seq.join(blocks.select("_block", F.max("_last").over(earlier).alias("_before")), "_block")
    here = F.max("_state").over(Window.partitionBy("_block").orderBy("_seq"))
    found = joined.withColumn("_found", F.coalesce(here, "_before"))
    same = F.lit(True)
    for g in group_cols:
        same = same & F.col(g).eqNullSafe(F.col(f"_found.{g}"))
    latest = {f"{prefix}{c}": F.when(F.col("_found").isNotNull() & same, F.col(f"_found.{c}")) for c in carry}
    return found.withColumns(latest).drop("_seq", "_block", "_state", "_before", "_found")


#: Bits reserved for the line number inside a file-order key.
LINE_BITS = 36


def file_order_key(df: DataFrame, file_col: str, line_col: str, out_col: str = "_ord") -> DataFrame:
    """Add one bigint that sorts like (file name, line): file rank << LINE_BITS | line.

    The distinct file names form a small table (one row per delivered file); it is
    counted, numbered, and broadcast back only when that count is within
    ``SMALL_ROWS``. A single integer key lets later ``min``/``max`` run as hash
    aggregates and lets range partitioning compare one long instead of a string.
    """
    from starmart.operators.star import join_small

    files = materialize(df.select(file_col).distinct(), stable=True)
    n = files.count()
    ranked = sequence_ids(files, [file_col], "_file_rank", small_rows=n if n <= SMALL_ROWS else None)
    keyed = join_small(df, ranked, file_col, "left", rows=n if n <= SMALL_ROWS else None)
    key = F.shiftleft(F.col("_file_rank"), LINE_BITS) + F.col(line_col)
    return keyed.withColumn(out_col, key.cast("bigint")).drop("_file_rank")
