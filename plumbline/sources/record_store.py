"""Incremental store of decoded feed and raw records, so that each landed file is parsed only once.

Each load writes a folder under ``records``, partitioned by entity and provider and sorted by change date,
then a manifest of the ingested files under ``files`` with the same load number. Only loads with a committed
manifest are visible, so an interrupted load is ignored and the next load reprocesses its files.
A store supports one writer at a time and any number of readers.

Envelopes and open houses are decoded using their provider's catalog settings, whose hash (*edition*) is stored
with them. When those settings change, only the files for that provider and entity are reprocessed.
"""

import posixpath
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count_distinct,
    count_if,
    greatest,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.types import StructType

from plumbline.functions.text import blank_to_null, non_empty
from plumbline.functions.times import as_utc, in_window, to_utc_date
from plumbline.operators.joins import KeySet, lookup
from plumbline.operators.sets import keys_except, tagged_union, union_feeds
from plumbline.sources.envelopes import (
    envelope_formats,
    parse_envelope_records,
    is_raw_listing_file,
    filter_raw_files,
)
from plumbline.sources.feeds import (
    OPEN_HOUSE_FORMATS,
    agent_records,
    filter_feed_files,
    history_records,
    listing_records,
    media_records,
    parse_open_house_records,
)
from plumbline.sources.pages import is_decoded, is_rejected, with_disposition
from plumbline.sources.sinks import read_folders, write_folder
from plumbline.sources.tables import filter_by_providers
from plumbline.storage import (
    ScratchSpace,
    list_committed_folders,
    join_path,
    next_folder,
)

Decoder = Callable[[DataFrame], DataFrame]

# Feed entities, plus the envelopes from raw listing files.
ENVELOPE = "envelope"
ENTITIES = ("property", "agent", "open_house", "media", "history", ENVELOPE)

FILE_STATS_COLUMNS = [
    "load_no",
    "readable",
    "records",
    "rejected",
    "listings",
    "last_change",
]
_INGESTED_FILES_SCHEMA = """
    file_path string, provider string, entity string, pull_id bigint, page_no int, landed_at timestamp, edition bigint,
    load_no int, readable boolean, records bigint, rejected bigint, listings bigint, last_change timestamp, load int
"""

_FORMATS = {"open_house": OPEN_HOUSE_FORMATS, ENVELOPE: envelope_formats(gated=True)}
_PARTITION_COLUMNS = ["disposition", "entity", "provider"]
_METADATA_SCHEMA = "disposition string, entity string, edition bigint, change_day date"

# Columns present in every load, regardless of which entities it contains.
_COMMON_SCHEMA = """
    file_path string, record_no int, provider string, listing_id string, modified_at timestamp, updated_at timestamp,
    mls_update_date timestamp, reject_reason string, rejected_text string
"""

# Bloom filter bits per new file, for a false positive rate of about 1 in 70,000.
_BITS_PER_FILE = 32


def filter_entity_files(files: DataFrame, entity: str) -> DataFrame:
    """Filter landed files to those containing ``entity``, one of :data:`ENTITIES`."""
    return (
        filter_raw_files(files)
        if entity == ENVELOPE
        else filter_feed_files(files, entity)
    )


def decoder(
    entity: str, catalog: Callable[[], DataFrame], gated: bool = True
) -> Decoder:
    """Return the decoder for one of :data:`ENTITIES`. The provider ``catalog`` is loaded only if needed."""
    return {
        "property": listing_records,
        "agent": agent_records,
        "open_house": lambda files: parse_open_house_records(files, catalog()),
        "media": media_records,
        "history": history_records,
        ENVELOPE: lambda files: parse_envelope_records(files, catalog(), gated),
    }[entity]


class NewFiles:
    """Candidate files that have not been ingested yet; ``ingested_df`` is None for the initial load.

    ``listed`` holds their metadata, found by comparing paths only. ``files`` includes the payloads, from a scan
    pruned by their earliest landing time. However many new files there are, no other file reaches a decoder.
    """

    def __init__(self, candidates_df: DataFrame, ingested_df: DataFrame | None) -> None:
        self.listed = candidates_df.drop("payload")
        self.files = candidates_df
        if ingested_df is not None:
            new_files_df = keys_except(self.listed, ingested_df, ["file_path"])
            self.listed = ScratchSpace(
                candidates_df.sparkSession, "new-files"
            ).materialize(new_files_df)
            start_micros = self.listed.agg(unix_micros(F.min("landed_at"))).first()[0]
            recent_df = candidates_df.filter(
                col("landed_at") >= timestamp_micros(lit(start_micros).cast("long"))
            )
            self.files = KeySet(
                self.listed.select("file_path"), _BITS_PER_FILE
            ).wide_rows_of(recent_df)


class FileLoads:
    """Snapshot of the committed loads in a folder, taken at construction and extended by :meth:`add`."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self._folder = spark, folder
        committed_paths = list_committed_folders(
            spark, join_path(folder, "files", "load=*")
        )
        self.names = [posixpath.basename(path) for path in committed_paths]

    def new_among(self, candidates_df: DataFrame) -> NewFiles:
        """Return the candidate files that have not been ingested by any load."""
        return NewFiles(
            candidates_df,
            self.read("files", "file_path string") if self.names else None,
        )

    def add(
        self,
        rows: DataFrame,
        by: Sequence[str],
        build_manifest: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Write a load's rows, commit the file manifest built from them, and return the stored rows."""
        folder = next_folder(self._spark, join_path(self._folder, "records"), "load")
        write_folder(rows, folder, by)
        stored_df = read_folders(self._spark, folder, [folder], rows.schema, by)
        load_name = posixpath.basename(folder)
        write_folder(
            build_manifest(stored_df), join_path(self._folder, "files", load_name)
        )
        self.names.append(load_name)
        return stored_df

    def read(
        self,
        table: str,
        schema: StructType | str,
        by: Sequence[str] = (),
        names: Sequence[str] | None = None,
    ) -> DataFrame:
        """Read the ``records`` or ``files`` table for the loads in ``names``, or for all loads by default."""
        path = join_path(self._folder, table)
        folders = [
            join_path(path, name) for name in (self.names if names is None else names)
        ]
        return read_folders(self._spark, path, folders, schema, by)


class RecordStore:
    """Store of typed records for all :data:`ENTITIES`, including unreadable files and rejected rows.

    Loads and reads are scoped to ``providers``, or cover all providers if none are given.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        catalog: Callable[[], DataFrame],
        providers: Sequence[str] = (),
    ) -> None:
        self._loads = FileLoads(spark, folder)
        self._catalog = catalog
        self._providers = providers

    def load(self, landed_df: DataFrame, file_filter: Column) -> None:
        """Decode and store the new feed and raw listing files in ``landed_df`` that match ``file_filter``."""
        landed_df = landed_df.filter((col("channel") == "feed") | is_raw_listing_file())
        new_files = self._new_files(landed_df, file_filter, ENTITIES)
        entity = (
            when(is_raw_listing_file(), ENVELOPE)
            .otherwise(col("entity"))
            .alias("entity")
        )
        metadata_df = new_files.listed.select(
            "file_path", "provider", entity, "pull_id", "page_no", "landed_at"
        )

        entity_rows = (
            metadata_df.filter(col("entity").isin(*ENTITIES))
            .select("entity")
            .distinct()
            .collect()
        )
        entity_dfs = {
            name: decoder(name, self._catalog)(new_files.files)
            for (name,) in entity_rows
        }
        decoded_df = tagged_union(
            {"none": self._loads.read("records", _COMMON_SCHEMA, names=[])}
            | entity_dfs,
            "entity",
        )
        enriched_df = self._with_edition(decoded_df, "edition", metadata_df).withColumn(
            "change_day", to_utc_date(_changed_at())
        )
        sort_keys = [*_PARTITION_COLUMNS, "change_day"]
        output_df = (
            with_disposition(enriched_df, enriched_df.columns)
            .hint("rebalance", *sort_keys)
            .sortWithinPartitions(*sort_keys)
        )
        manifest_df = self._with_edition(metadata_df, "edition").withColumn(
            "load_no", lit(len(self._loads.names) + 1)
        )
        self._loads.add(
            output_df,
            _PARTITION_COLUMNS,
            lambda stored_df: _with_contents(manifest_df, stored_df),
        )

    def files(self) -> DataFrame:
        """Return one row per ingested file, for all providers, with its pull, page and :data:`FILE_STATS_COLUMNS`."""
        return self._current(self._loads.read("files", _INGESTED_FILES_SCHEMA))

    def records(
        self,
        entity: str,
        landed_df: DataFrame,
        decode: Decoder,
        window: tuple[datetime, datetime] | None = None,
    ) -> DataFrame:
        """Return an entity's stored records and rejections, plus those from landed files not yet ingested.

        A ``window`` limits stored rows to records changed within its date range and rejections landed since its
        start. Loads with neither are skipped, and both predicates are pushed down to the scan of the rest.
        """
        new_df = decode(
            self._new_files(
                filter_entity_files(landed_df, entity), lit(True), [entity]
            ).files
        )
        schema = StructType([*new_df.schema, *StructType.fromDDL(_METADATA_SCHEMA)])
        load_names = window and self._loads_reaching(entity, window[0])
        stored_df = self._loads.read(
            "records", schema, ["provider"], load_names
        ).filter(col("entity") == entity)
        if window:
            in_date_range = col("change_day").between(
                *(as_utc(bound).date() for bound in window)
            )
            is_recent = in_window("landed_at", window[0], closed="left")
            stored_df = union_feeds(
                [
                    stored_df.filter(is_decoded() & in_date_range),
                    stored_df.filter(~is_decoded() & is_recent),
                ]
            )
        stored_df = self._current(stored_df) if entity in _FORMATS else stored_df
        return (
            filter_by_providers(stored_df, self._providers)
            .select(*new_df.columns)
            .unionByName(new_df)
        )

    def _loads_reaching(self, entity: str, start_time: datetime) -> list[str]:
        is_recent = in_window(
            greatest("last_change", "landed_at"), start_time, closed="left"
        )
        files = self._loads.read("files", _INGESTED_FILES_SCHEMA).filter(
            (col("entity") == entity) & is_recent
        )
        return [f"load={row[0]}" for row in files.select("load").distinct().collect()]

    @cached_property
    def _editions(self) -> DataFrame:
        return tagged_union(
            {entity: fmt.editions(self._catalog()) for entity, fmt in _FORMATS.items()},
            "entity",
        )

    def _with_edition(
        self, rows: DataFrame, column_name: str, keys_in: DataFrame | None = None
    ) -> DataFrame:
        """Add the current edition for each row's entity and provider as ``column_name``."""
        editions_df = self._editions.withColumnRenamed("edition", column_name)
        return lookup(
            rows,
            editions_df,
            ["entity", "provider"],
            spread_by=["file_path"],
            keys_in=keys_in,
        )

    def _current(self, rows: DataFrame) -> DataFrame:
        return (
            self._with_edition(rows, "_in_force")
            .filter("edition <=> _in_force")
            .drop("_in_force")
        )

    def _new_files(
        self, landed_df: DataFrame, file_filter: Column, entities: Sequence[str]
    ) -> NewFiles:
        if not self._loads.names:
            return NewFiles(landed_df.filter(file_filter), None)
        ingested_df = self._loads.read("files", _INGESTED_FILES_SCHEMA)
        if versioned_entities := _FORMATS.keys() & entities:
            all_editions_df = ingested_df.filter(
                col("entity").isin(*versioned_entities)
            )
            ingested_df = self._current(ingested_df)
            stale_df = keys_except(
                filter_by_providers(all_editions_df, self._providers),
                ingested_df,
                ["file_path"],
            )
            if (
                missing := keys_except(stale_df, landed_df, ["file_path"])
                .select("provider", "entity", "file_path")
                .first()
            ):
                raise FileNotFoundError(
                    f"the {missing.entity} settings of {missing.provider} have changed, but files that were decoded under "
                    f"the old ones, such as {missing.file_path}, are no longer offered"
                )
        return NewFiles(landed_df.filter(file_filter), ingested_df)


def _changed_at() -> Column:
    return coalesce("modified_at", "updated_at", "mls_update_date")


def _with_contents(files: DataFrame, records: DataFrame) -> DataFrame:
    """Add per-file record statistics. A file with no stored rows is treated as readable and empty."""
    is_data_row = col("record_no").isNotNull()
    is_valid = ~is_rejected()
    counts = {
        "records": count_if(is_valid),
        "rejected": count_if(is_data_row & ~is_valid),
        "listings": count_distinct(
            when(is_valid & non_empty("provider"), blank_to_null("listing_id"))
        ),
    }
    stats_df = records.groupBy("file_path").agg(
        bool_and(is_data_row).alias("readable"),
        *[count.alias(name) for name, count in counts.items()],
        F.max(when(is_valid, _changed_at())).alias("last_change"),
    )
    return files.join(stats_df, "file_path", "left").fillna(
        {"readable": True} | dict.fromkeys(counts, 0)
    )
