"""Small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled rows whose bucket is 0 are kept out of every fit, to measure models on.
HOLD_OUT_BUCKETS = 5


def held_out(doc_id: str | Column) -> Column:
    """True where crc32 of the id as text is a multiple of 5; null ids count as the text ''."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(F.coalesce(column.cast("string"), F.lit("")).cast("binary")) % HOLD_OUT_BUCKETS == 0


def bounded_sample(rows: DataFrame, key: str, max_rows: int) -> DataFrame:
    """About ``max_rows`` rows at most, chosen by a hash of ``key``; all rows if there are fewer.

    The share kept follows from the full count, so the choice does not depend on
    partitioning and repeats exactly when a task is run again.
    """
    total = rows.count()
    if total <= max_rows:
        return rows
    steps = 1_000_003
    return rows.where(F.pmod(F.xxhash64(F.col(key), F.lit(17)), F.lit(steps)) < int(steps * max_rows / total))


def text_slices(texts: Sequence[str | None], max_chars: int = 1_000_000) -> Iterator[tuple[int, list[str]]]:
    """Cut one Arrow batch into runs of about ``max_chars`` characters, whole texts each.

    Yields the position of the first text and the texts (null: empty), so that word
    lists of a few texts are in memory at a time, however long the batch is.
    """
    start, size, held = 0, 0, []
    for position, text in enumerate(texts):
        text = text if isinstance(text, str) else ""
        if held and size + len(text) > max_chars:
            yield start, held
            start, size, held = position, 0, []
        held.append(text)
        size += len(text)
    if held:
        yield start, held
