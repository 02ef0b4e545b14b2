"""Run streaming jobs with the ``availableNow`` trigger and replay tables as streaming input."""

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tripmart.functions.sql import literal
from tripmart.limits import SHUFFLE_PARTITIONS
from tripmart.session import override_conf
from tripmart.sources.files import Folder

StreamingJob = Callable[[DataFrame], DataStreamWriter]

NUM_INPUT_BATCHES = 3

_query_start_lock = threading.Lock()


def catch_up(
    source: DataFrame, job: StreamingJob, checkpoint: str, max_tasks: int | None = None
) -> None:
    """Run a streaming job on all data available since the checkpoint, then stop.

    Spark never coalesces state store partitions, and commits each one in every micro-batch.
    ``max_tasks`` caps the shuffle partitions so that a small stream does not inherit a count sized
    for the session's largest shuffle.
    """
    spark = source.sparkSession
    writer = job(source).trigger(availableNow=True)
    with _query_start_lock:
        should_cap_partitions = max_tasks is not None and max_tasks < int(
            spark.conf.get(SHUFFLE_PARTITIONS)
        )
        # A streaming query copies the session configuration when it starts.
        with override_conf(
            spark, {SHUFFLE_PARTITIONS: max_tasks} if should_cap_partitions else {}
        ):
            query = writer.start(checkpointLocation=checkpoint)
    query.awaitTermination()


def replay(
    table: DataFrame,
    order: str,
    job: StreamingJob,
    root: str,
    deliveries: int = NUM_INPUT_BATCHES,
) -> None:
    """Backfill a streaming job from a table, in batches range-partitioned by the ``order`` expression.

    Batches are moved one at a time into the job's input directory. The job stops after each and
    resumes from its checkpoint for the next, as it would when run on a schedule. The batches, input
    directory and checkpoint are all stored under ``root``, so after any interruption, a call with
    the same ``root`` resumes without redelivering a batch.
    """
    folder = Folder(table.sparkSession, root)
    max_tasks = (
        None
        if folder.exists("waiting")
        else _split_into_batches(table, order, folder, deliveries)
    )
    folder.create("inbox")
    reader = table.sparkSession.readStream.schema(table.schema)
    source = reader.parquet(folder / "inbox", recursiveFileLookup=True)
    if folder.names("inbox/*"):
        catch_up(source, job, folder / "checkpoint")
    pending_batches = (
        int(name.removeprefix("delivery="))
        for name in folder.names("waiting/delivery=*")
    )
    for batch_index in sorted(pending_batches):
        folder.move(f"waiting/delivery={batch_index}", f"inbox/{batch_index}")
        catch_up(source, job, folder / "checkpoint", max_tasks)


def _split_into_batches(
    table: DataFrame, order: str, folder: Folder, deliveries: int
) -> int:
    """Publish all batches atomically to ``waiting`` and return a task count suited to the table."""
    quantiles = ", ".join(literal(i / deliveries) for i in range(1, deliveries + 1))
    upper_bounds, num_partitions = (
        table.selectExpr(f"{order} AS place", "spark_partition_id() AS split")
        .selectExpr(
            f"approx_percentile(place, array({quantiles}), 100)", "max(split) + 1"
        )
        .first()
    )
    batch_index_expr = " + ".join(
        [
            "0",
            *(
                f"int({order} > {literal(bound)})"
                for bound in (upper_bounds or [])[:-1]
            ),
        ]
    )
    with folder.workspace() as staging_dir:
        batched_df = table.selectExpr("*", f"{batch_index_expr} AS delivery")
        batched_df.write.parquet(folder / staging_dir, partitionBy="delivery")
        folder.move(staging_dir, "waiting")
    return max(num_partitions or 0, table.sparkSession.sparkContext.defaultParallelism)
