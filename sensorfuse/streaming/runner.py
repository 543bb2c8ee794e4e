"""Write a stream to a store with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from sensorfuse.sources.scratch import scratch_scope
from sensorfuse.sources.store import Commit, Store


def start_stream(
    stream: DataFrame,
    store: Store,
    process_batch: Callable[[DataFrame, Commit], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that calls ``process_batch`` with each micro-batch and an open commit.

    ``every`` is the trigger interval, such as '5 minutes'; without it, the query processes the available data
    and stops. The checkpoint is kept in the store, so restarting on the same store resumes the query. A replayed
    batch is skipped if its commit was already published. Scratch tables are deleted after each batch.
    """

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id > store.latest().last_batch:
            with scratch_scope(), store.commit(batch_id) as commit:
                process_batch(batch, commit)

    writer = stream.writeStream.foreachBatch(on_batch).option(
        "checkpointLocation", (store.root / "checkpoint").path
    )
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    ).start()
