"""The change feed's landing folder, and exactly-once streaming from it into a store."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulhouse.changes.feed import split_by_receipt
from haulhouse.model.source import FEED
from haulhouse.sources.files import Folder
from haulhouse.sources.scratch import create_scratch_folder
from haulhouse.sources.store import Store

# Set only on heartbeat rows, which carry no data and signal that all records received up to this time are delivered.
CLOCK_COLUMN = "delivered_until"

_CHECKPOINT_DIR = "_checkpoint"
_END_OF_TIME = "+10001-01-01"


@dataclass(frozen=True)
class Inbox:
    """A landing folder of Parquet feed files and its streaming options. Files are delivered in order of receipt.

    ``state_partitions`` is the number of state store partitions for an event-time job, fixed by the job's
    first run. It defaults to the session's number of shuffle partitions. Each micro-batch reads the oldest files
    up to ``max_batch_bytes``. A job stops once it has caught up, unless ``poll_seconds`` sets a trigger interval.
    """

    spark: SparkSession
    folder: str
    state_partitions: int | None = None
    max_batch_bytes: int = 16 << 30
    poll_seconds: float | None = None

    def deliver(self, records: DataFrame) -> None:
        """Add files range-partitioned by receipt time, so a micro-batch boundary can fall between any two files."""
        self._add_files(records.repartitionByRange("received_at", "feed_id"))

    def advance_clock(self, timestamp: datetime) -> None:
        """Write a heartbeat marking the feed complete up to ``timestamp``, so that windows close on an idle feed."""
        self._deliver_clock(timestamp.isoformat())

    def close(self) -> None:
        """Signal the end of the feed, so that all pending results are emitted."""
        self._deliver_clock(_END_OF_TIME)

    def records_and_clock(self) -> DataFrame:
        """Return the stream of feed records and heartbeat rows, which set only :data:`CLOCK_COLUMN`."""
        reader = self.spark.readStream.schema(
            FEED.schema.add(CLOCK_COLUMN, "timestamp_ntz")
        )
        return reader.option("maxBytesPerTrigger", self.max_batch_bytes).parquet(
            self.folder
        )

    def records(self) -> DataFrame:
        """Return the stream of feed records without heartbeat rows."""
        return (
            self.records_and_clock().filter(F.isnull(CLOCK_COLUMN)).drop(CLOCK_COLUMN)
        )

    def drain(
        self, stream: DataFrame, store: Store, write_batch: Callable[[DataFrame], None]
    ) -> None:
        """Run a ``stream`` read from this inbox. ``write_batch`` writes one micro-batch to the store without committing.

        The batch ID is committed atomically with its rows, so a batch that Spark replays after a restart is
        either written in full or skipped, never duplicated. The checkpoint is kept under the store's root.
        """
        if "last_batch" in store.notes and not Folder(store.spark, store.root).holds(
            _CHECKPOINT_DIR
        ):
            # Spark would restart batch IDs at 0, and new records would be skipped as already committed.
            raise FileNotFoundError(
                f"The stream's checkpoint under {store.root} is gone; start over in a new store."
            )

        def commit_once(batch: DataFrame, batch_id: int) -> None:
            if batch_id > store.notes.get("last_batch", -1):
                with store.batch():
                    write_batch(batch)
                    store.notes["last_batch"] = batch_id
            else:
                # Stateful operators save their state only if the batch is computed.
                batch.write.format("noop").mode("append").save()

        writer = stream.writeStream.option(
            "checkpointLocation", f"{store.root}/{_CHECKPOINT_DIR}"
        )
        trigger = (
            {"processingTime": f"{self.poll_seconds} seconds"}
            if self.poll_seconds
            else {"availableNow": True}
        )
        writer.foreachBatch(commit_once).trigger(**trigger).start().awaitTermination()

    def _deliver_clock(self, timestamp: str) -> None:
        self._add_files(
            self.spark.range(1, numPartitions=1).select(
                F.lit(timestamp).cast("timestamp_ntz").alias(CLOCK_COLUMN)
            )
        )

    def _add_files(self, df: DataFrame) -> None:
        """Stage files, then move them in name order: streams read by modification time, but tasks finish in any order."""
        inbox = Folder(self.spark, self.folder)
        staging_dir = inbox.new_temporary("_delivery")
        df.write.mode("append").parquet(staging_dir.path)
        files = (
            name
            for name in Folder(self.spark, staging_dir.path).names()
            if name.endswith(".parquet")
        )
        inbox.move_in(staging_dir, sorted(files))
        staging_dir.discard()


Job = Callable[[Inbox, Store], None]


def replay(
    feed: DataFrame,
    job: Job,
    store: Store,
    num_deliveries: int = 3,
    state_partitions: int | None = None,
) -> Store:
    """Backfill ``store`` from an archived feed, split in order of receipt, running ``job`` after each delivery."""
    inbox = Inbox(
        store.spark, create_scratch_folder(store.spark, "inbox"), state_partitions
    )
    *earlier_deliveries, last_delivery = split_by_receipt(feed, num_deliveries)
    for delivery in earlier_deliveries:
        inbox.deliver(delivery)
        job(inbox, store)
    inbox.deliver(last_delivery)
    inbox.close()
    job(inbox, store)
    return store
