"""Run a streaming query until all available data has been processed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tillsight.sources.commits import AppendTable
from tillsight.sources.tables import create_small_dataframe


def process_available_batches(
    stream_df: DataFrame,
    target: AppendTable,
    process_batch: Callable[[DataFrame, str], None],
) -> None:
    """Call ``process_batch`` with each available micro-batch and its commit label.

    The callback must finish by writing to ``target`` under that label. On restart, Spark replays
    the unfinished batch with the same rows and label, and the tables skip writes that are already
    committed. This gives exactly-once semantics.
    """

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        label = f"batch-{batch_id}"
        if label in target.labels:
            # A stateful stream commits its state only when the batch is computed.
            batch_df.write.format("noop").mode("append").save()
        else:
            process_batch(batch_df, label)

    query = (
        stream_df.writeStream.foreachBatch(process_batch_once)
        .outputMode("update")
        .option("checkpointLocation", f"{target.path}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not target.labels:
        process_batch(
            create_small_dataframe(
                stream_df.sparkSession, [], stream_df.schema.toDDL()
            ),
            "no-files-yet",
        )
