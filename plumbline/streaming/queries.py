"""Helpers for starting and awaiting a job's streaming queries."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from plumbline.run import Run
from plumbline.sources.sinks import write_table
from plumbline.storage import make_folder

_POLL_SECONDS = 1


def run_queries(
    run: Run,
    writers: Mapping[str, DataStreamWriter],
    every: timedelta | None,
    **settings: str,
) -> None:
    """Run named queries, each with its own checkpoint in the job's output folder.

    Without ``every``, the queries process all available data sequentially, so each can read the output of
    the previous one. With ``every``, they run concurrently until one stops or fails.

    A checkpoint is resumed only if the input, providers and additional ``settings`` are unchanged. Otherwise
    previously skipped rows would be silently lost.
    """
    run.pin_settings(run.folder, **settings)
    queries: list[StreamingQuery] = []
    try:
        for name, writer in writers.items():
            writer = writer.option("checkpointLocation", run.path("checkpoints", name))
            if every is None:
                queries.append(writer.trigger(availableNow=True).start())
                queries[-1].awaitTermination()
            else:
                interval = f"{every // timedelta(milliseconds=1)} milliseconds"
                queries.append(writer.trigger(processingTime=interval).start())
        while not any(query.awaitTermination(_POLL_SECONDS) for query in queries):
            continue
    finally:
        for query in queries:
            query.stop()


def append_to(df: DataFrame, path: str, *partition_columns: str) -> DataStreamWriter:
    """Return a writer that appends each row to a Parquet table exactly once."""
    return (
        df.writeStream.format("parquet")
        .option("path", path)
        .partitionBy(*partition_columns)
    )


def stream_appended_rows(df: DataFrame, path: str) -> DataFrame:
    """Stream the rows that :func:`append_to` commits for ``df``. The writer need not have started yet."""
    make_folder(df.sparkSession, path)
    return df.sparkSession.readStream.schema(df.schema).parquet(path)


def write_running_totals(totals: DataFrame, path: str) -> DataStreamWriter:
    """Return a writer that saves a new version of a small table of running aggregates after every batch.

    There is no watermark, so a late row still counts towards its own day. This suits daily
    aggregates, whose state grows with the number of days rather than with data volume.
    """
    return totals.writeStream.outputMode("complete").foreachBatch(
        lambda batch_df, _: write_table(batch_df, path)
    )
