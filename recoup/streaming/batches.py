"""Exactly-once micro-batch writes to a store.

Late rows must never be dropped, so there are no watermarks. Unbounded state is kept in the
``streaming.changes`` tables rather than on the executors, and each batch appends only its changes.

Every job in this package returns a writer and leaves the trigger to its caller.
"""

from collections.abc import Callable
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from recoup.sinks.store import Release, Store
from recoup.workspace import staging_scope

# Number of batches for which a superseded release stays available to readers that opened it.
RETAINED_RELEASES = 32

# PySpark initializes its callbacks on first use, which is not thread-safe.
_REGISTRATION_LOCK = Lock()


def write_stream_to_store(
    stream: DataFrame,
    store: Store,
    process_batch: Callable[[Release, DataFrame], object],
) -> DataStreamWriter:
    """Return a writer that commits each micro-batch as one release of ``store``.

    Writes are idempotent: the release records the batch ID, so a batch that Spark replays after a
    restart is not applied again.
    """

    def process_batch_once(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= store.current().notes.get("last_batch", -1):
            # Force evaluation: an aggregation only commits its state when the batch is computed.
            batch.write.format("noop").mode("append").save()
            return
        with staging_scope(store.spark), store.release() as release:
            process_batch(release, batch)
            release.notes["last_batch"] = batch_id
        store.remove_own_superseded(after_releases=RETAINED_RELEASES)

    checkpoint = f"{store.root}/_stream"
    with _REGISTRATION_LOCK:
        return stream.writeStream.foreachBatch(process_batch_once).option(
            "checkpointLocation", checkpoint
        )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process everything that has arrived since the last run, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
