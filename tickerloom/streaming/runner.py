"""Run a micro-batch step with exactly-once results."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickerloom.sources.folders import Folder
from tickerloom.storage.publishing import Draft
from tickerloom.storage.scratch import new_scratch_path

# Writes the effect of one micro-batch into a draft of the target's tables.
BatchHandler = Callable[[Draft, DataFrame], None]


def start_stream(
    source: DataFrame, step: BatchHandler, target: str, every: str | None = None
) -> StreamingQuery:
    """Apply `step` to each micro-batch of `source`, resuming where an earlier run left off.

    With `every` (such as "1 minute") it keeps polling; otherwise it ends once it has caught up.
    """

    def apply(rows: DataFrame, batch_id: int) -> None:
        apply_batch(step, target, rows, batch_id)

    return _start_query(source, apply, f"{target}/_streams/{step.__name__}", every)


def start_folder_stream(
    spark: SparkSession,
    location: str,
    suffixes: Sequence[str],
    step: BatchHandler,
    target: str,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Apply `step` to the files that land in a folder tree, each path once, however old the file.

    Every trigger lists the tree as a batch job does. The table `seen_files` is published together
    with the results, so it alone tells where to resume. A file counts as complete once its name
    ends in one of the suffixes.
    """
    folder = Folder(spark, location)

    def catch_up(_tick: DataFrame, _batch_id: int) -> None:
        present = folder.listing(*suffixes)
        while True:
            draft = Draft(spark, target)
            draft.create_if_absent("seen_files", "path STRING")
            new = present.join(draft.read("seen_files"), "path", "left_anti")
            if new.isEmpty():
                return
            taken = new.limit(files_per_batch) if files_per_batch else new
            step(draft, folder.read(draft.append("seen_files", taken)))
            draft.publish()

    ticks = spark.readStream.format("rate-micro-batch").load(rowsPerBatch=1)
    return _start_query(ticks, catch_up, new_scratch_path(spark, "ticks"), every)


def apply_batch(
    step: BatchHandler, target: str, rows: DataFrame, batch_id: int
) -> None:
    """Publish one micro-batch together with its id.

    Spark repeats the last batch after a stop; the id tells whether it was already published.
    """
    draft = Draft(rows.sparkSession, target)
    published = draft.batches.get(step.__name__, -1)
    if batch_id == published:
        return
    if batch_id != published + 1:
        raise RuntimeError(
            f"the checkpoint is at batch {batch_id}, but {target} at {published}"
        )
    step(draft, rows)
    draft.batches[step.__name__] = batch_id
    draft.publish()


def _start_query(
    source: DataFrame,
    apply: Callable[[DataFrame, int], None],
    checkpoint: str,
    every: str | None,
) -> StreamingQuery:
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = source.writeStream.foreachBatch(apply).trigger(**trigger)
    return writer.start(checkpointLocation=checkpoint)
