"""Run a streaming query in micro-batches with exactly-once semantics."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from parkcast.sinks.workspace import Workspace


@dataclass(frozen=True)
class TriggerConfig:
    """Micro-batch size limit and trigger interval for a streaming job.

    Without an `interval`, such as '1 minute', the job stops after processing all available data.
    """

    files_per_batch: int | None = 1000
    interval: str | None = None


CATCH_UP_TRIGGER = TriggerConfig()


def run_stream(
    stream: DataFrame,
    workspace: Workspace,
    name: str,
    apply: Callable[[DataFrame, Workspace], None],
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> None:
    """Call `apply` with each micro-batch and a workspace tagged with its batch id.

    Spark replays the last batch after a failure. The tag makes writes idempotent: a table skips any
    write for a batch it has already committed, so `apply` must write to each table at most once.
    """
    checkpoint_dir = workspace.root / "streams" / name
    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    query = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir.path)
        .foreachBatch(
            lambda batch_df, batch_id: apply(
                batch_df, workspace.tagged(f"{name}-{batch_id}")
            )
        )
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not any((checkpoint_dir / "commits").names_descending()):
        # No data has arrived yet. Run an empty batch so readers get empty tables, not an error.
        apply(
            workspace.spark.createDataFrame([], stream.schema),
            workspace.tagged(f"{name}-empty"),
        )
