"""Long-lived append-only streaming tables, partitioned by day so that a batch accesses only the days it contains."""

import posixpath
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from plumbline.operators.sets import keys_except
from plumbline.sources.sinks import read_append_only_table, read_folders, write_folder
from plumbline.storage import exists, join_path, matching_paths, move_folder


def distinct_days(rows: DataFrame) -> list[str]:
    """Return the distinct ``day`` values as strings. Their low cardinality makes them safe to collect."""
    return [
        row[0] for row in rows.select(col("day").cast("string")).distinct().collect()
    ]


class DayPartitionedLog:
    """An append-only Parquet table, partitioned as ``day=<day>/increment=<id>``.

    ``schema`` excludes the ``day`` column, which every row must have and which must be determined by its ``keys``.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str] = ()
    ) -> None:
        self._spark = spark
        self._path = path
        self._keys = keys
        self._schema = StructType.fromDDL(f"{schema}, day date")

    def read(self, days: Sequence[str] | None = None) -> DataFrame:
        """Read the given days without listing other partitions, or the whole table by default."""
        if days is None:
            return read_append_only_table(self._spark, self._path, self._schema)
        return read_folders(self._spark, self._path, self._folders(days), self._schema)

    def lacking(self, rows: DataFrame, days: Sequence[str]) -> DataFrame:
        """Return the rows whose key is not in the log. ``rows`` must have unique keys and fall within ``days``."""
        return (
            keys_except(rows, self.read(days), self._keys)
            if self._folders(days)
            else rows
        )

    def add(self, rows: DataFrame, days: Sequence[str] | None = None) -> None:
        """Append only new rows (see :meth:`lacking`), so retries are idempotent even after a partial write."""
        days = distinct_days(rows) if days is None else days
        if days:
            self.append(self.lacking(rows, days))

    def append(self, rows: DataFrame) -> None:
        """Write all rows to a staging folder in one pass, then move each day partition into place.

        Spark's built-in append mode would also commit files left behind by a killed earlier attempt.
        """
        increment = f"increment={uuid.uuid4().hex}"
        staging_path = join_path(self._path, "_aside", increment)
        write_folder(
            rows.select(*self._schema.names).hint("rebalance", "day"),
            staging_path,
            ["day"],
        )
        for folder in matching_paths(self._spark, join_path(staging_path, "day=*")):
            move_folder(
                self._spark,
                folder,
                join_path(self._path, posixpath.basename(folder), increment),
            )

    def _folders(self, days: Sequence[str]) -> list[str]:
        folders = (join_path(self._path, f"day={day}") for day in days)
        return [folder for folder in folders if exists(self._spark, folder)]
