"""A table bucketed by a stable hash of its key, so that upserts rewrite only the affected buckets."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.types import StructType

from plumbline.functions.logic import is_not_true
from plumbline.operators.joins import KeySet
from plumbline.sources.sinks import partition_path, read_folders, write_table
from plumbline.storage import folder_number


@dataclass(frozen=True)
class BucketedTable:
    """An immutable snapshot of a table with one row per key, stored as ``version=<n>/bucket=<b>``.

    Each version contains only the buckets it changed. ``versions`` maps each bucket number, as a string, to its
    current version. An upsert leaves this snapshot readable and returns a new one, which the caller must keep.
    """

    spark: SparkSession
    path: str
    schema: StructType | str
    keys: Sequence[str]
    n_buckets: int
    versions: Mapping[str, int] = field(default_factory=dict)

    def read(self, buckets: Iterable[str] | None = None) -> DataFrame:
        """Read the given buckets, or all buckets by default."""
        existing_buckets = (
            self.versions.keys() if buckets is None else self.versions.keys() & buckets
        )
        folders = [
            partition_path(self.path, version=self.versions[bucket], bucket=bucket)
            for bucket in existing_buckets
        ]
        return read_folders(self.spark, self.path, folders, self.schema)

    def upsert(
        self, changes_df: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> "BucketedTable":
        """Rewrite the buckets affected by the materialized ``changes_df``; ``merge_fn`` reduces rows to one per key.

        Existing rows with changed keys are selected during the scan and merged with the changes. The remaining
        rows in those buckets are copied without a shuffle, and unaffected buckets are not read.
        """
        affected_buckets = [
            str(row[0])
            for row in changes_df.select(self._bucket()).distinct().collect()
        ]
        if not affected_buckets:
            return self
        candidate_df, unchanged_df = self._split(affected_buckets, changes_df)
        merged_df = merge_fn(candidate_df.unionByName(changes_df)).withColumn(
            "bucket", self._bucket()
        )
        output_df = merged_df.hint("rebalance", "bucket").unionByName(
            unchanged_df.withColumn("bucket", self._bucket())
        )
        version = folder_number(write_table(output_df, self.path, ["bucket"]))
        return replace(
            self, versions={**self.versions, **dict.fromkeys(affected_buckets, version)}
        )

    def _split(self, buckets: Sequence[str], changes_df: DataFrame) -> list[DataFrame]:
        """Split the rows in ``buckets`` into those whose keys may appear in ``changes_df`` and the rest."""
        existing_df = self.read(buckets)
        if self.versions.keys().isdisjoint(buckets):
            return [existing_df.limit(0)] * 2
        flagged_df = KeySet(changes_df.select(*self.keys).distinct()).flag(
            existing_df, "_changed"
        )
        return [
            flagged_df.filter(condition).drop("_changed")
            for condition in ("_changed", is_not_true("_changed"))
        ]

    def _bucket(self) -> Column:
        return pmod(F.hash(*self.keys), lit(self.n_buckets))
