"""Run streaming queries with checkpoints in the store and exactly-once micro-batch processing."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from jobloom.sources.schemas import Table
from jobloom.sources.store import Store
from jobloom.sources.tables import plain_path, scan, stream_files, stream_table

# State never expires, so it needs an on-disk state store and changelog checkpointing.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Pace:
    """Trigger settings. By default, a stream processes all available input at once and stops."""

    files_per_batch: int | None = None
    # With an interval such as "1 minute", the stream polls for new files until it is stopped.
    interval: str | None = None


TRIGGER_ONCE = Pace()


@dataclass(frozen=True)
class Stream:
    """A named streaming query backed by a store."""

    store: Store
    name: str
    pace: Pace = TRIGGER_ONCE

    def read(self, table: Table) -> DataFrame:
        return stream_table(
            self.store.spark, self.store.data_dir, table, self.pace.files_per_batch
        )

    def run(self, writer: DataStreamWriter) -> None:
        """Run the query from its checkpoint and block until it terminates."""
        interval = self.pace.interval
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        checkpoint = f"{self.store.root}/streams/{self.name}"
        with _apply_state_defaults(self.store.spark):
            query = (
                writer.option("checkpointLocation", checkpoint)
                .trigger(**trigger)
                .start()
            )
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def apply_batches(
        self, df: DataFrame, handler: Callable[[DataFrame, Callable], None]
    ) -> None:
        """Call ``handler(batch, commit)`` for each micro-batch of ``df``.

        The handler may commit at most once. The commit records the batch id, so a committed batch
        that Spark replays after a crash is skipped.
        """

        def process_batch_once(batch: DataFrame, batch_id: int) -> None:
            self.store.refresh()
            if batch_id > self.store.last_batch(self.name):
                handler(batch, partial(self.store.commit, batch=(self.name, batch_id)))

        self.run(df.writeStream.foreachBatch(process_batch_once))

    def follow(
        self, table: Table, kinds: Sequence[str], handler: Callable[..., None]
    ) -> None:
        """Stream a table from the data directory and from store directories of the given ``kinds``.

        Calls ``handler(stored, landed, commit)`` for each micro-batch. ``stored`` holds rows that
        were committed to the store at some point, and ``landed`` holds rows that are only in the
        data directory. Rows from interrupted commits are excluded from both.
        """
        spark = self.store.spark
        pattern = f"{self.store.root}/{table.name}/*-{{{','.join(kinds)}}}"
        store_df = stream_files(spark, table.schema, pattern, self.pace.files_per_batch)
        feed_df, store_df = (
            df.select("_metadata.file_path") for df in (self.read(table), store_df)
        )

        def process_batch(batch: DataFrame, commit: Callable) -> None:
            files = [plain_path(row.file_path) for row in batch.distinct().collect()]
            stored, landed = self.store.sort_files(table, files)
            handler(
                scan(spark, table.schema, stored),
                scan(spark, table.schema, landed),
                commit,
            )

        self.apply_batches(feed_df.union(store_df), process_batch)

    def keep_current(self, table: Table, agg_df: DataFrame) -> DataFrame:
        """Idempotently upsert the updated groups of a streaming aggregation into ``table``."""

        def upsert_batch(updates: DataFrame, _: int) -> None:
            self.store.refresh()
            self.store.commit(upsert={table: updates})

        self.run(agg_df.writeStream.outputMode("update").foreachBatch(upsert_batch))
        return self.store.read(table)


def repartition_small_batch(batch: DataFrame) -> DataFrame:
    """Repartition a batch with few partitions so that expensive per-row work uses every core."""
    cores = batch.sparkSession.sparkContext.defaultParallelism
    return (
        batch.repartition(cores) if 2 * batch.rdd.getNumPartitions() <= cores else batch
    )


@contextmanager
def _apply_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults to unset session configs, which a query copies at startup."""
    defaults = dict(_STATE_DEFAULTS)
    sc = spark.sparkContext
    if sc.master.startswith("local"):
        # State partitions are never coalesced, and 200 RocksDB instances would overload one host.
        defaults["spark.sql.shuffle.partitions"] = str(sc.defaultParallelism)
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
