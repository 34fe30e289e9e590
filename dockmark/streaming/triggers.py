"""Helper for starting micro-batch streaming queries."""

from __future__ import annotations

import zlib
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, str], None],
    checkpoint_location: str,
    interval: str | None,
) -> StreamingQuery:
    """Call ``process_batch`` on each micro-batch of ``stream``, resuming from ``checkpoint_location``.

    The callback also receives a unique batch ID that is stable across replays.
    With an ``interval`` such as ``"1 minute"``, the query runs until stopped. Otherwise it stops after
    processing all available data, which suits scheduled jobs.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    stream_id = f"stream_{zlib.crc32(checkpoint_location.rstrip('/').encode()):08x}"
    writer = stream.writeStream.foreachBatch(
        lambda df, epoch_id: process_batch(df, f"{stream_id}_{epoch_id:08d}")
    )
    return (
        writer.option("checkpointLocation", checkpoint_location)
        .trigger(**trigger)
        .start()
    )
