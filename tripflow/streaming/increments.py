"""Commit each micro-batch of a stream exactly once."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tripflow.schemas import Table
from tripflow.sources.store import Commit, Store

INCREMENTS_PER_PART = 100


def publish_increments(
    stream_df: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[DataFrame, Commit], None],
    *,
    until_idle: bool,
    reads: Sequence[Table] = (),
) -> StreamingQuery:
    """Run `process_batch` on each micro-batch, in a commit named after the batch ID.

    After a failure, Spark replays the last micro-batch with the same ID. If it was committed, it
    is skipped; otherwise the failed attempt left no partial writes. The stream's checkpoint is
    kept inside the store, so batch IDs and commits stay in sync.

    `reads` lists the tables that `process_batch` reads back. Their latest parts are compacted
    periodically to limit the number of small files and move their rows into monthly partitions.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        job_name = f"{name}-{batch_id}"
        if not store.has_run(job_name):
            with store.commit(job_name) as commit:
                process_batch(batch_df, commit)
            if (batch_id + 1) % INCREMENTS_PER_PART == 0:
                for table in reads:
                    store.combine_last(table, INCREMENTS_PER_PART)

    checkpoint_dir = f"{store.path}/_streams/{name}"
    writer = stream_df.writeStream.option(
        "checkpointLocation", checkpoint_dir
    ).foreachBatch(commit_batch)
    return (writer.trigger(availableNow=True) if until_idle else writer).start()
