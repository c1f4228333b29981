"""Stateful streaming operators and a replay-safe sink for their updates.

Each stateful query runs Spark's streaming aggregation (or deduplication)
with its state in the state store and its progress in a checkpoint. In
update mode every micro-batch emits the keys it changed; ``ChangeLog``
writes them under the batch id, replacing that batch's folder if the batch
is replayed after a failure, so each batch is applied exactly once. The
current table is the newest row per key across batches; folding the log into one
version keeps reading it cheap.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lookupforge.functions.latest import latest_per_key
from lookupforge.plans import fsio
from lookupforge.plans.store import VersionStore

#: Log folders that this process wrote, the only ones that it may delete.
_WRITTEN_HERE: set[str] = set()


def read_stream(spark: SparkSession, folder: str, schema: StructType,
                files_per_batch: int | None = None, glob: str | None = None) -> DataFrame:
    """A Parquet file stream; files are taken in arrival order."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(folder)


class ChangeLog:
    """A keyed table kept as the rows changed per micro-batch, folded from time to time::

        <path>/log/batch_id=<n>/    what a batch changed
        <path>/folded/              versions that each replace the log up to some batch

    A key's current row is the one with the greatest ``order``: the newest batch's
    unless other columns are named, for batches that log rows as they come.
    """

    def __init__(self, path: str, keys: Sequence[str], order: Sequence[str] = ("batch_id",)):
        self.path, self.keys, self.order = path.rstrip("/"), list(keys), list(order)

    def write(self, batch: DataFrame, batch_id: int) -> None:
        """Logs a batch; a replayed one replaces itself."""
        folder = f"{self.path}/log/batch_id={batch_id}"
        batch.write.mode("overwrite").parquet(folder)
        _WRITTEN_HERE.add(folder)

    def _versions(self, spark: SparkSession) -> VersionStore:
        return VersionStore(spark, f"{self.path}/folded", backups=1)

    def _logged(self, spark: SparkSession) -> list[int]:
        return sorted(int(name.partition("=")[2]) for name in fsio.names(spark, f"{self.path}/log")
                      if name.startswith("batch_id="))

    def _rows(self, spark: SparkSession, through: int | None = None) -> DataFrame | None:
        """The newest row per key with its ``batch_id``; None before the first batch."""
        store = self._versions(spark)
        folded = store.live()
        begin = int(folded.as_of) if folded else -1
        paths = [f"{self.path}/log/batch_id={n}" for n in self._logged(spark)
                 if n > begin and (through is None or n <= through)]
        parts = [store.read_version(folded.version)] if folded else []
        if paths:
            parts.append(spark.read.option("basePath", f"{self.path}/log").parquet(*paths)
                         .withColumn("batch_id", F.col("batch_id").cast("long")))
        if not parts:
            return None
        newest = [F.col(name).desc_nulls_last() for name in self.order]
        return latest_per_key(reduce(DataFrame.unionByName, parts), self.keys, newest)

    def current(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """The table as it is now (empty before the first batch)."""
        rows = self._rows(spark)
        return spark.createDataFrame([], schema) if rows is None else rows.select(*schema.fieldNames())

    def fold(self, spark: SparkSession, through: int) -> None:
        """Replaces the log up to the batch ``through`` by one version; readers notice nothing.

        The version becomes current in one step. Only then does the log that the fold
        before this one replaced go, so readers that began earlier can finish. Stopped
        anywhere, it can simply be run again.
        """
        store = self._versions(spark)
        before = store.live()
        done = int(before.as_of) if before else -1
        if any(done < n <= through for n in self._logged(spark)):
            run_id = f"through-{through}"
            store.publish(store.stage(self._rows(spark, through), run_id), run_id, as_of=str(through))
        for n in self._logged(spark):
            folder = f"{self.path}/log/batch_id={n}"
            if n <= done and folder in _WRITTEN_HERE:
                fsio.delete_tree(spark, folder)
                _WRITTEN_HERE.discard(folder)


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query


def start_updates(updates: DataFrame, log: ChangeLog, checkpoint: str,
                  on_batch: Callable[[DataFrame, int], None] | None = None, fold_every: int = 50) -> StreamingQuery:
    """Run an update-mode query to the end of its input into ``log``.

    Every ``fold_every`` batches, the log before the running batch is folded.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        log.write(batch, batch_id)
        if batch_id and batch_id % fold_every == 0:
            log.fold(batch.sparkSession, batch_id - 1)
        if on_batch is not None:
            on_batch(batch, batch_id)
    return (updates.writeStream.outputMode("update").foreachBatch(sink)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def latest_version_updates(stream: DataFrame, key: str, order: Sequence[Column],
                           columns: Sequence[str]) -> DataFrame:
    """Per key, the row with the greatest ``order`` seen so far.

    The ordering is a struct, so a NULL field sorts below any value: an
    undated version is held only until a dated one arrives, and an older
    version arriving late never replaces the held one.
    """
    row = F.struct(*[F.col(c) for c in columns])
    return (stream.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.max_by(row, F.struct(*order)).alias("_row"))
            .select(*[F.col(f"_row.{c}").alias(c) for c in columns]))


def open_ticket_updates(stream: DataFrame) -> DataFrame:
    """Open-ticket count and latest open-ticket time per order, as tickets stream in."""
    status = F.col("ticket_status")
    return (stream.where(F.col("order_id").isNotNull() & status.isNotNull()
                         & (status != F.lit("closed")))
            .groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("open_ticket_count"),
                 F.max("created_at").alias("last_ticket_date")))


def unique_scans(stream: DataFrame) -> DataFrame:
    """Each ``event_id`` once, however late a repeat arrives (state keeps every id)."""
    return stream.dropDuplicates(["event_id"])


def hourly_scan_updates(stream: DataFrame, grace_hours: int = 24) -> DataFrame:
    """Scans per hour of event time and status.

    A scan counts when it reaches the feed at most ``grace_hours`` after
    its hour closes; later arrivals never change a finalized hour.
    """
    start = F.date_trunc("hour", F.col("event_timestamp")).cast("timestamp_ntz")
    deadline = start + F.expr(f"INTERVAL {grace_hours + 1} HOURS")
    return (unique_scans(stream.where(F.col("event_timestamp").isNotNull()))
            .withColumn("window_start", start)
            .where(F.col("received_at") <= deadline)
            .groupBy("window_start", "delivery_status")
            .agg(F.count(F.lit(1)).alias("scans")))


def late_scan_updates(stream: DataFrame, late_hours: int = 24) -> DataFrame:
    """Per event day: scans, scans received more than ``late_hours`` late, worst delay."""
    delay = (F.timestamp_diff("MICROSECOND", F.col("event_timestamp"), F.col("received_at"))
             / F.lit(3.6e9))
    return (unique_scans(stream.where(F.col("event_timestamp").isNotNull()))
            .withColumn("_delay", delay.cast("double"))
            .groupBy(F.to_date("event_timestamp").alias("event_day"))
            .agg(F.count(F.lit(1)).alias("scans"),
                 F.count_if(F.col("_delay") > F.lit(float(late_hours))).alias("late_scans"),
                 F.max("_delay").alias("max_delay_hours")))
