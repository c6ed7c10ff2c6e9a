"""Runs a micro-batch job on a Structured Streaming source with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from barflow.sources.store import Commit, Store

BatchHandler = Callable[[DataFrame, Commit], None]

_STREAM = "_stream"


def start_stream(
    stream: DataFrame,
    store: Store,
    handler: BatchHandler,
    name: str = _STREAM,
    **trigger: str | bool,
) -> StreamingQuery:
    """Start a query that passes ``stream`` to ``handler``, with one commit per micro-batch.

    To resume, call it again with the same store and ``name``, the checkpoint directory within the
    store. Spark then replays the last unacknowledged batch, which is skipped if the store already
    committed it. ``trigger`` options are forwarded to Spark.
    """

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        progress = store.progress
        if name != progress.get("stream", _STREAM) or batch_id > progress.get(
            "stream_batch", -1
        ):
            with store.commit() as commit:
                handler(batch, commit)
                commit.progress.update(stream=name, stream_batch=batch_id)

    writer = stream.writeStream.foreachBatch(commit_batch)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.option("checkpointLocation", f"{store.path}/{name}").start()


def process_available(
    stream: DataFrame, store: Store, handler: BatchHandler, name: str = _STREAM
) -> None:
    """Run :func:`start_stream` until all currently available data is committed to the store."""
    query = start_stream(stream, store, handler, name, availableNow=True)
    try:
        query.awaitTermination()
    finally:
        query.stop()
