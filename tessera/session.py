"""Spark session setup, shared work folders and lineage cutting for iterative jobs.

Every job that writes side outputs (reports, quarantines, stream checkpoints) writes
them below one shared root.  On a cluster that root is the folder named by
``spark.checkpoint.dir`` (it must be reachable from every executor, e.g. HDFS or an
object store).  Only a ``local[...]`` session without that setting gets a fresh
machine-local folder, which is what tests and single-machine runs need.
"""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Streaming state (post de-duplication, window counts) lives in RocksDB on local
    # disk with checkpointed changelogs, so it is not bounded by executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str = "local[*]", app_name: str = "tessera",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    UTC session time keeps event-time windows and dates stable; AQE re-plans joins
    and splits skewed partitions at run time.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's reliable checkpoint folder, creating one only for local runs.

    The cluster's setting (``spark.checkpoint.dir`` or an earlier
    ``setCheckpointDir``) always wins.  A non-local session without one is an error,
    because a machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; iterative and streaming jobs need a "
            "shared folder that every executor can reach")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tessera-ckpt-"))
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder for one run's outputs, below the checkpoint root."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str = "state") -> DataFrame:
    """Write a table below the checkpoint root and read it again, to cut its lineage.

    Unlike a checkpoint, which keeps the size that was estimated for its plan, the table has
    the size of its files.  Estimates of joins multiply, so in a loop of joins they would
    grow until planning takes longer than the work.
    """
    folder = work_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


ROWS_PER_SHUFFLE_PARTITION = 2_000_000


@contextmanager
def sized_shuffles(spark: SparkSession, rows: int,
                   rows_per_partition: int = ROWS_PER_SHUFFLE_PARTITION):
    """Run an iterative job with a shuffle partition count sized to its data.

    Rounds of an iterative job run many small shuffles over cached inputs, which
    adaptive execution cannot coalesce; a fixed session count (200 by default) would
    give every round hundreds of near-empty tasks on small data.  The count used is
    the data's need, at least the cluster's parallelism and at most the session
    setting; the setting is restored afterwards.
    """
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    need = -(-max(rows, 1) // rows_per_partition)
    spark.conf.set(key, str(min(int(before), max(spark.sparkContext.defaultParallelism, need))))
    try:
        yield
    finally:
        spark.conf.set(key, before)


class IterationCheckpointer:
    """Keeps the state of an iterative job cheap to recompute.

    Every ``interval`` rounds the state is reliably checkpointed, which cuts the
    lineage (plans stay small) and lets a lost executor's partitions be re-read
    instead of recomputed from the first round.  A state that is read once per round
    (a rank vector) stays lazy in between, so rounds pipeline into few jobs; a state
    that is read several times per round (``persist_each``) is persisted and
    materialized every round, and the previous round is released.
    """

    def __init__(self, interval: int = 3, persist_each: bool = False):
        self.interval = max(1, interval)
        self.persist_each = persist_each
        self._held: list[DataFrame] = []
        self._round = 0

    def step(self, df: DataFrame) -> DataFrame:
        self._round += 1
        if self._round % self.interval == 0:
            kept = df.checkpoint(eager=True)
        elif self.persist_each:
            kept = df.persist(StorageLevel.MEMORY_AND_DISK)
            kept.count()  # materialize before the inputs it was built from are released
        else:
            return df
        self.close()
        self._held = [kept]
        return kept

    def finish(self, df: DataFrame) -> DataFrame:
        """Reliably checkpoint the final state (unless this round already did), so
        inputs cached for the rounds can be released without recomputation."""
        if self._round % self.interval != 0 or not self._held:
            df = df.checkpoint(eager=True)
        self.close()
        return df

    def close(self) -> None:
        for old in self._held:
            old.unpersist()
        self._held = []
