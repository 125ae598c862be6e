"""Run a streaming query over the files added since its last checkpoint."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from fundlake.runtime import removing_steps
from fundlake.sources.catalog import Namespace

BatchHandler = Callable[[DataFrame, int], None]


def process_available(
    stream_df: DataFrame,
    namespace: Namespace,
    job_name: str,
    handler: BatchHandler,
    output_mode: str = "append",
) -> None:
    """Call ``handler`` on each available micro-batch, then stop. Checkpoints are stored per namespace and job.

    Spark replays the uncommitted batch after a failure, so ``handler`` must be idempotent.
    """

    def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with removing_steps(namespace.spark):
            handler(batch_df, batch_id)

    query = (
        stream_df.writeStream.foreachBatch(process_batch_with_cleanup)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{namespace.folder('progress')}/{job_name}")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
