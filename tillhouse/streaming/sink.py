"""A ``foreachBatch`` sink for writing streams to warehouse tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.session import scratch_scope


def build_foreach_batch_writer(
    stream_df: DataFrame, target: str, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Build a writer that passes each micro-batch and its ID to ``process_batch`` and checkpoints under ``target``.

    After a restart, Spark replays the unfinished batch with the same ID, so ``process_batch`` must be idempotent.
    """

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            process_batch(batch_df, batch_id)

    return stream_df.writeStream.foreachBatch(handle_batch).option(
        "checkpointLocation", f"{target}/_progress"
    )
