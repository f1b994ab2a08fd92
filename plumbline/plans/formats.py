"""Schema profiling, schema validation and mapper impact analysis for provider records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    inline,
    lit,
    size,
    struct,
    when,
)

from plumbline.functions.json_values import (
    mark_strings,
    as_json_object,
    parse_json_object,
)
from plumbline.functions.text import null_to_blank
from plumbline.listings.keys import LISTING_KEY
from plumbline.listings.mappers import Mapper, apply_mappers
from plumbline.listings.schema_gates import load_validation_schemas
from plumbline.listings.warehouse import get_latest_facts
from plumbline.operators.json_paths import extract_paths, profile_paths
from plumbline.operators.json_schema import validate_schemas
from plumbline.operators.sets import tagged_union
from plumbline.operators.summaries import count_where
from plumbline.plans.stage_checks import get_latest_envelope_texts
from plumbline.run import DEFAULT_OPTIONS, Options, Run
from plumbline.sources.envelopes import (
    ACCEPTED,
    STANDARD_FIELDS,
    validate_envelope_texts,
    filter_raw_files,
)
from plumbline.sources.feeds import filter_feed_files
from plumbline.sources.pages import (
    parse_json_arrays,
    parse_json_pages,
    explode_page_records,
)
from plumbline.sources.tables import Source, read_source

# JSON paths of the nested fields in stored records.
NESTED_PATHS = ("$.Heating[]", "$.Parking.Spaces")


def schema_gate_validation(
    spark: SparkSession,
    data_dir: str,
    options: Options = DEFAULT_OPTIONS,
    *,
    schema_dir: str | None = None,
) -> DataFrame:
    """Validate each listing's stored record against JSON Schema gates and report the path of every violation.

    ``schema_dir`` contains ``basic.json`` and ``mark.json``, with provider-specific schemas in subdirectories named
    after the provider. If omitted, the default schemas apply. Top-level names and strings are lowercased first, and
    the mark gate checks only records that passed the basic gate. Schemas that are not fully supported are rejected.

    Writes ``records`` partitioned by ``disposition`` (``accepted`` or ``rejected``), with ``gate`` and ``breaches``
    set on rejected rows. Writes and returns ``findings``, one row per violation, and fails if there are any.
    """
    run = Run(spark, data_dir, options, "schema_gate_validation")
    schemas = load_validation_schemas(spark, schema_dir)
    latest = get_latest_facts(run.table("fact_listings")).select(
        *LISTING_KEY, "rawjson"
    )
    validated = validate_schemas(
        latest, parse_json_object("rawjson", fold_case=True), schemas
    )
    disposition = when(col("gate").isNull(), ACCEPTED).otherwise("rejected")
    records = run.write(
        "records", validated.withColumn("disposition", disposition), by=["disposition"]
    )
    rejected = records.filter(col("disposition") != ACCEPTED)
    return run.report(
        rejected.select(*LISTING_KEY, "gate", inline("breaches")), records
    )


def json_path_drift(
    spark: SparkSession,
    data_dir: str,
    options: Options = DEFAULT_OPTIONS,
    *,
    table: Source | None = None,
    json_column: str = "json",
    time_column: str | None = None,
    group_columns: Sequence[str] = (),
) -> DataFrame:
    """Profile the nested paths and their types in each provider's JSON records, and flag type drift.

    Covers stored warehouse records, raw envelopes and JSON listing feeds. If ``table`` is given, profiles its
    ``json_column`` instead, grouped by ``group_columns`` and timestamped by ``time_column``. Writes and returns
    ``profile``, and writes the count of values that are not JSON objects to ``unreadable``. Fails on any drift.
    """
    run = Run(spark, data_dir, options, "json_path_drift")
    if table is None:
        group_by = ["source", "provider"]
        paths = profile_paths(
            _provider_records(run), col("members"), group_by, col("seen_at")
        )
    else:
        group_by = group_columns
        seen_at = col(time_column) if time_column else lit(None).cast("timestamp")
        paths = profile_paths(
            run.chosen(read_source(spark, table)),
            parse_json_object(json_column),
            group_by,
            seen_at,
        )
    path_stats = run.materialize(paths)
    is_unreadable = col("path").isNull()
    profile = run.write("profile", path_stats.filter(~is_unreadable))
    run.write(
        "unreadable",
        path_stats.filter(is_unreadable).select(
            *group_by, col("records").alias("texts")
        ),
    )
    drift_count = count_distinct(when(col("type_drift"), struct(*group_by, "path")))
    unreadable_count = coalesce(F.sum(when(is_unreadable, col("records"))), lit(0))
    run.conclude(
        path_stats,
        (count("path") > 0) & (drift_count == 0),
        drifting_paths=drift_count,
        unreadable=unreadable_count,
    )
    return profile


def _provider_records(run: Run) -> DataFrame:
    """Return the parsed ``members`` of each warehouse, raw and feed record; null for unreadable records or files."""

    def select_profile_columns(
        df: DataFrame, members: Column, time_column: str
    ) -> DataFrame:
        provider = null_to_blank("provider").alias("provider")
        return df.select(
            provider, members.alias("members"), col(time_column).alias("seen_at")
        )

    files = run.table("landed_files").withColumn("payload", mark_strings("payload"))
    pages = {
        "raw": parse_json_arrays(filter_raw_files(files), "string"),
        "feed": parse_json_pages(
            filter_feed_files(files, "property").filter(col("file_format") == "json"),
            "string",
        ),
    }
    record_members = as_json_object(col("record"))
    landed = {
        source: select_profile_columns(
            explode_page_records(df), record_members, "landed_at"
        )
        for source, df in pages.items()
    }
    stored = select_profile_columns(
        run.table("fact_listings"), parse_json_object("rawjson"), "dw_update_time"
    )
    return tagged_union({"warehouse": stored} | landed, "source")


def stored_json_values(
    spark: SparkSession,
    data_dir: str,
    options: Options = DEFAULT_OPTIONS,
    *,
    paths: Sequence[str] = NESTED_PATHS,
) -> DataFrame:
    """Extract the values at ``paths``, with their types, from each listing's stored record.

    Paths use the same syntax as :func:`json_path_drift`, so type drift can be traced to individual listings.
    ``position`` indexes a listing's values at each path, since arrays yield multiple values.
    """
    run = Run(spark, data_dir, options, "stored_json_values")
    latest = get_latest_facts(run.table("fact_listings")).select(
        *LISTING_KEY, "rawjson"
    )
    return extract_paths(latest, "rawjson", paths).drop("rawjson")


def mapper_change_replay(
    spark: SparkSession,
    data_dir: str,
    options: Options = DEFAULT_OPTIONS,
    *,
    mappers: Sequence[Mapper],
) -> DataFrame:
    """Preview which values and validation outcomes the proposed ``mappers`` would change before deployment.

    Each listing's latest envelope is validated, transformed by its provider's mappers and revalidated. Writes and
    returns ``changes``, one row per listing and changed field. ``summary`` counts the changed, newly rejected and
    newly accepted listings per provider. The run fails if any listing would be newly rejected. Unreadable files
    are quarantined in ``records``.
    """
    run = Run(spark, data_dir, options, "mapper_change_replay")
    providers = run.table("providers")
    validated = validate_envelope_texts(get_latest_envelope_texts(run), providers)
    before_struct = struct(*STANDARD_FIELDS, "outcome").alias("before")
    baseline = run.write(
        "envelopes",
        validated.select(*LISTING_KEY, *STANDARD_FIELDS, "other_fields", before_struct),
        ["provider"],
    )

    before = col("before")
    value_pairs = [
        struct(
            lit(field).alias("field"),
            before[field].alias("old_value"),
            col(field).alias("new_value"),
        )
        for field in STANDARD_FIELDS
    ]
    replayed = run.materialize(
        validate_envelope_texts(apply_mappers(baseline, mappers), providers).select(
            *LISTING_KEY,
            F.filter(
                array(*value_pairs),
                lambda pair: ~pair.old_value.eqNullSafe(pair.new_value),
            ).alias("changes"),
            before["outcome"].alias("outcome_before"),
            col("outcome").alias("outcome_after"),
        )
    )
    if replayed.count() != baseline.count():
        raise ValueError("the mappers dropped or repeated envelopes")

    was_accepted, is_accepted = (
        col(f"outcome_{suffix}") == ACCEPTED for suffix in ("before", "after")
    )
    conditions = {
        "listings": lit(True),
        "changed": size("changes") > 0,
        "newly_rejected": was_accepted & ~is_accepted,
        "newly_accepted": ~was_accepted & is_accepted,
    }
    changes = replayed.select(
        *LISTING_KEY, inline("changes"), "outcome_before", "outcome_after"
    )
    changes = run.write("changes", changes, by=["provider"])
    run.summarize(
        count_where(replayed, ["provider"], conditions),
        "listings",
        col("newly_rejected") == 0,
    )
    return changes
