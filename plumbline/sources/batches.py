"""Tables that persist streaming state across micro-batches.

Spark may replay a batch after a restart. Each batch therefore writes only its own ``batch_id``
partition and reads only those of earlier batches, which makes replays idempotent.
"""

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from plumbline.operators.ranking import latest_per_key
from plumbline.sources.sinks import partition_path, read_folders, write_table
from plumbline.storage import list_current_versions, join_path


class BatchTable:
    """A Parquet table with one partition per micro-batch."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch, superseding any previous attempt, and read it back."""
        write_table(df, partition_path(self._path, batch_id=batch_id))
        return self.read([batch_id])

    def finished(self, before: int | None = None) -> list[int]:
        """Return the IDs of fully written batches in ascending order, optionally only those below ``before``."""
        folders = list_current_versions(
            self._spark, join_path(self._path, "batch_id=*")
        )
        batch_ids = sorted(
            int(re.findall(r"batch_id=(\d+)", folder)[-1]) for folder in folders
        )
        return [
            batch_id for batch_id in batch_ids if before is None or batch_id < before
        ]

    def read(self, batch_ids: Iterable[int]) -> DataFrame:
        """Read the given batches without listing other partitions. ``batch_ids`` may be empty."""
        paths = (
            partition_path(self._path, batch_id=batch_id) for batch_id in batch_ids
        )
        folders = [
            folder
            for path in paths
            for folder in list_current_versions(self._spark, path)
        ]
        return read_folders(self._spark, self._path, folders, self._schema)


class UpsertTable:
    """A merge-on-read table of the latest row per key, ranked by ``order_by``. Batches may arrive out of order.

    Rewriting a large table for every small batch would be too expensive. Instead, each batch
    writes only its own latest rows to ``changes``, and readers merge them with the latest snapshot in
    ``snapshots``. Every ``compact_every`` batches, the changes are compacted into a new snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        order_by: Sequence[str],
        compact_every: int = 20,
    ) -> None:
        self._changes = BatchTable(spark, join_path(path, "changes"), schema)
        self._snapshots = BatchTable(spark, join_path(path, "snapshots"), schema)
        self._keys = keys
        self._order = order_by
        self._compact_every = compact_every

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert a batch. Stale and duplicate rows have no effect."""
        self._changes.write(latest_per_key(df, self._keys, self._order), batch_id)
        if (batch_id + 1) % self._compact_every == 0:
            previous_snapshot_ids = self._snapshots.finished(before=batch_id)
            self._snapshots.write(self._merged(previous_snapshot_ids[-1:]), batch_id)

    def read(self) -> DataFrame:
        """Return the current state of the table."""
        return self._merged(self._snapshots.finished()[-1:])

    def _merged(self, snapshot_ids: list[int]) -> DataFrame:
        newer_batch_ids = [
            batch_id
            for batch_id in self._changes.finished()
            if batch_id > max(snapshot_ids, default=-1)
        ]
        combined_df = self._snapshots.read(snapshot_ids).unionByName(
            self._changes.read(newer_batch_ids)
        )
        return (
            latest_per_key(combined_df, self._keys, self._order)
            if newer_batch_ids
            else combined_df
        )
