"""Session settings the jobs rely on, and where they keep durable intermediate data."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

#: Settings every job assumes: adaptive execution (runtime broadcast choice from
#: measured sizes, skew-join splitting, partition coalescing), ANSI arithmetic so
#: bad casts fail loudly, and a fixed session time zone for timestamp_ntz work.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str = "local[*]", app_name: str = "starmart", extra: dict | None = None) -> SparkSession:
    """Create (or get) a session with the settings above and the web UI off."""
    builder = SparkSession.builder.master(master).appName(app_name).config("spark.ui.enabled", "false")
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any.

    When the session names one in ``spark.checkpoint.dir`` but the context has not
    adopted it, the context is pointed at that same folder.
    """
    context = spark.sparkContext
    value = context.getCheckpointDir()
    if value:
        return value
    named = spark.conf.get("spark.checkpoint.dir", None)
    if named:
        context.setCheckpointDir(named)
        return context.getCheckpointDir()
    return None


def run_id() -> str:
    """A sortable identifier for one run: UTC time plus a random suffix."""
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def materialize(df: DataFrame, stable: bool = False) -> DataFrame:
    """Keep a frame that later steps read several times, cutting lineage where needed.

    ``stable``: the frame is a deterministic function of stored files (scan,
    filter, project), so a persist is enough -- a lost block is recomputed to the
    same rows. Otherwise (for example the output of a shuffle whose row order
    may change between attempts) the frame is written to the cluster's checkpoint
    folder, after caching it so the checkpoint does not compute it twice. Without
    a checkpoint folder the frame is persisted.
    """
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    if stable or not checkpoint_dir(df.sparkSession):
        return kept
    saved = kept.checkpoint(eager=True)
    kept.unpersist()
    return saved


def shared_dir(spark: SparkSession) -> str:
    """A folder that the driver and all executors see: the checkpoint folder.

    Only a session on one machine may go without; it uses its warehouse folder.
    """
    folder = checkpoint_dir(spark)
    if folder:
        return folder
    if not spark.sparkContext.isLocal():
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/checkpoints"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a frame to the shared folder and read it back.

    This cuts lineage, survives lost executors and gives the planner true sizes.
    """
    path = f"{shared_dir(df.sparkSession).rstrip('/')}/{name}-{run_id()}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
