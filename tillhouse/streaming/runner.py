"""Run `foreachBatch` queries with load ids that are stable across restarts."""

from collections.abc import Callable
from concurrent.futures import Future

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.session import CACHE_TUNING


def start_foreach_batch(
    stream: DataFrame,
    write: Callable[[DataFrame, str], object],
    checkpoint: str,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that calls ``write(batch, load_id)`` for each micro-batch of `stream`.

    If `write` raises, the query fails and the batch is replayed with the same load id on the next start
    from that `checkpoint`. A new checkpoint produces new ids. With a trigger `interval` such as ``"30 seconds"``
    the query runs until it is stopped; without one it processes the available data and terminates.
    """
    query_id: Future[str] = Future()

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Micro-batches use the stream's cloned session, so this does not affect the caller's configuration.
        for name, value in CACHE_TUNING.items():
            batch.sparkSession.conf.set(name, value)
        write(batch, f"{query_id.result()}-{batch_id}")

    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint
    )
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    query = writer.foreachBatch(write_batch).start()
    query_id.set_result(query.id)
    return query
