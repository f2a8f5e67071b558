"""Write streams to stored tables with exactly-once semantics.

After a restart, Spark replays an unfinished micro-batch with the same rows and batch ID. Each table
records the batch ID in the same commit as the rows, so a replay writes to the tables that missed
the batch and skips the others. No job uses a watermark, so late-arriving rows are never dropped.
"""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from smeltery.sources.files import Folder
from smeltery.sources.scratch import scratch_scope
from smeltery.sources.tables import Batch
from smeltery.sources.warehouse import Warehouse


def run_stream(
    warehouse: Warehouse,
    job_name: str,
    stream: DataFrame,
    process_batch: Callable[[DataFrame, Batch], None],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``process_batch`` on each micro-batch of ``stream``, resuming from the job's checkpoint.

    By default, this processes all available data and blocks until it is written. If ``every`` is
    set to a trigger interval such as ``"1 minute"``, it returns immediately and the query keeps
    running. If the checkpoint has been lost or replaced, the query fails rather than skipping or
    duplicating rows.
    """
    checkpoint = Folder(warehouse.spark, warehouse.stream_checkpoint(job_name))

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = json.loads(checkpoint.read_text("metadata"))["id"]
        with scratch_scope(warehouse.spark):
            process_batch(batch_df, Batch(f"{job_name}#{stream_id}", batch_id))

    writer = (
        stream.writeStream.foreachBatch(run_batch)
        .queryName(f"{warehouse.prefix}{job_name}")
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint.path)
    )
    if every is not None:
        return writer.trigger(processingTime=every).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query
