"""Helper for starting a streaming query that writes to a table store."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from plumbline.runtime import drops_intermediates
from plumbline.sources.store import TableStore


def start_stream(
    stream_df: DataFrame,
    store: TableStore,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start an update-mode query that passes each micro-batch and its ID to ``process_batch``.

    By default, the query processes all available data and stops. With a trigger ``interval`` such as
    '1 minute', it keeps running. The checkpoint is under the store root so it moves with the tables.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{store.root}/checkpoints/{name}")
        .trigger(**trigger)
        .foreachBatch(drops_intermediates()(process_batch))
        .start()
    )
