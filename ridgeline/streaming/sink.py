"""Exactly-once micro-batch commits into a ``TableStore``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ridgeline.recovery.store import TableStore


def batch_label(stream: str, batch_id: int) -> str:
    """Statement text of one micro-batch; the change log is the stream's batch ledger."""
    return f"/* stream {stream} batch {batch_id} */"


def already_committed(store: TableStore, stream: str, batch_id: int) -> bool:
    label = batch_label(stream, batch_id)
    return any(label in (row["query_text"] or "") for row in store.statements())


def exactly_once(spark: SparkSession, root: str, stream: str,
                 write: Callable[[TableStore, DataFrame, str], object]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that runs ``write(store, batch, label)`` once per batch id.

    The store is opened on the first batch of each query run (reading the
    change log once) and then kept, since the stream is its only writer; a
    restarted query opens it afresh and so sees every committed batch.
    """
    opened: list[TableStore] = []

    def handle(batch: DataFrame, batch_id: int) -> None:
        if not opened:
            opened.append(TableStore(spark, root, user_name=f"stream:{stream}"))
        store = opened[0]
        if already_committed(store, stream, batch_id):
            return
        write(store, batch, batch_label(stream, batch_id))
    return handle


def run_available(query_builder, checkpoint: str, handler, trigger_available: bool = True):
    """Start the stream, process everything available, and wait for it to stop."""
    writer = query_builder.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    query = writer.trigger(availableNow=True).start() if trigger_available else writer.start()
    query.awaitTermination()
    return query
