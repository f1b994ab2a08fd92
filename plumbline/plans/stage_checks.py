"""Validate each processing stage's output against values recomputed from the raw envelopes.

Each job writes its input to ``records``, where unreadable files are quarantined. Files already
ingested into the record store are not parsed again.
The stage checks recompute a stage from each listing's latest envelope, write mismatched fields to
``findings``, and fail on any mismatch or on empty input. They accept ``mappers`` for providers whose mapping does
more than rename fields. In that case the files are parsed again, because mappers operate on raw field strings.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct

from plumbline.functions.logic import first_matching_label
from plumbline.functions.text import blank_to_null, is_empty
from plumbline.listings.keys import LISTING_KEY, has_listing_key, filter_keyed_rows
from plumbline.listings.mappers import Mapper, apply_mappers
from plumbline.listings.open_houses import build_feed_schedules, format_served_schedule
from plumbline.listings.predictions import with_prediction_state
from plumbline.listings.serving import get_latest_documents, flatten_documents
from plumbline.listings.stages import (
    STAGE_INPUT_COLUMNS,
    expected_app,
    build_expected_mapped,
    expected_normalized,
)
from plumbline.listings.tracking import get_latest_stage_records, filter_stage_records
from plumbline.operators.ranking import latest_per_key
from plumbline.operators.reconcile import reconcile_fields
from plumbline.operators.sets import flag_key_presence, tagged_union
from plumbline.operators.tally import ObservedCounts
from plumbline.run import DEFAULT_OPTIONS, Options, Run
from plumbline.sources.envelopes import (
    ENVELOPE_FIELDS,
    parse_envelope_records,
    extract_envelope_texts,
    validate_envelope_texts,
    filter_production_raw_files,
    cast_standard_fields,
)
from plumbline.sources.feeds import ARRIVAL_ORDER
from plumbline.sources.pages import REJECTION_COLUMNS
from plumbline.sources.record_store import ENVELOPE

_CHECKED_STAGES = ("mapped", "normalized", "app")


def _get_latest_envelopes(
    run: Run, fields: Sequence[str], gated: bool = True, mappers: Sequence[Mapper] = ()
) -> DataFrame:
    """Return ``fields`` from each listing's latest envelope after applying ``mappers``, plus ``outcome`` if ``gated``."""
    columns = [*LISTING_KEY, *ARRIVAL_ORDER, *fields, *(["outcome"] if gated else [])]
    if mappers:
        mapped_df = apply_mappers(
            run.write("envelopes", get_latest_envelope_texts(run), by=["provider"]),
            mappers,
        )
        return (
            validate_envelope_texts(mapped_df, run.table("providers"))
            .withColumns(cast_standard_fields())
            .select(*columns)
        )
    return latest_per_key(
        run.screen(run.records(ENVELOPE, gated), columns, keep=has_listing_key()),
        LISTING_KEY,
        ARRIVAL_ORDER,
    )


def get_latest_envelope_texts(run: Run) -> DataFrame:
    """Return each listing's latest envelope as the raw field strings that mappers expect."""
    texts_df = extract_envelope_texts(run.table("landed_files"), run.table("providers"))
    return latest_per_key(
        run.screen(
            texts_df, texts_df.drop(*REJECTION_COLUMNS).columns, keep=has_listing_key()
        ),
        LISTING_KEY,
        ARRIVAL_ORDER,
    )


def _expected(run: Run, envelopes_df: DataFrame, stage: str) -> DataFrame:
    if stage == "mapped":
        return build_expected_mapped(envelopes_df)
    return (expected_app if stage == "app" else expected_normalized)(
        envelopes_df, run.table("places")
    )


def _reconcile_stage(run: Run, expected: DataFrame, stage: str) -> DataFrame:
    if stage == "app":
        actual_df = get_latest_documents(run.table("serving_listings"))
    else:
        actual_df = get_latest_stage_records(run.table("stage_records"), stage)
    fields = [name for name in expected.columns if name not in LISTING_KEY]
    return reconcile_fields(expected, actual_df, LISTING_KEY, fields, surplus=False)


def _check_stage(run: Run, stage: str, mappers: Sequence[Mapper]) -> DataFrame:
    expected = ObservedCounts(
        _expected(
            run,
            _get_latest_envelopes(run, STAGE_INPUT_COLUMNS, stage != "mapped", mappers),
            stage,
        )
    )
    return run.report(_reconcile_stage(run, expected.frame, stage), expected)


def landing_validation(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Validate every envelope in the production raw files against its provider's basic and mark gates.

    Writes ``records`` partitioned by outcome, separating accepted records from those rejected by each
    gate. Rejected records list the fields that failed validation.
    """
    run = Run(spark, data_dir, options, "landing_validation")
    files_df = filter_production_raw_files(run.table("landed_files"))
    envelopes_df = parse_envelope_records(files_df, run.table("providers"), gated=True)
    id_columns = ["file_path", "record_no", "provider"]
    validation_columns = ["outcome", "broken_fields"]
    records_df = run.screen(
        envelopes_df,
        [*id_columns, *ENVELOPE_FIELDS, *validation_columns],
        by=["outcome"],
    )
    return records_df.select(*id_columns, "listing_id", *validation_columns)


def mapped_stage_check(
    spark: SparkSession,
    data_dir: str,
    options: Options = DEFAULT_OPTIONS,
    *,
    mappers: Sequence[Mapper] = (),
) -> DataFrame:
    """Check that the mapped stage holds the envelope's values under their standard field names."""
    run = Run(spark, data_dir, options, "mapped_stage_check")
    return _check_stage(run, "mapped", mappers)


def normalized_stage_check(
    spark: SparkSession,
    data_dir: str,
    options: Options = DEFAULT_OPTIONS,
    *,
    mappers: Sequence[Mapper] = (),
) -> DataFrame:
    """Check the normalized stage for listings that pass the basic gate.

    Expects a normalized address, the canonical city name from the places table and an uppercase status.
    """
    run = Run(spark, data_dir, options, "normalized_stage_check")
    return _check_stage(run, "normalized", mappers)


def app_stage_check(
    spark: SparkSession,
    data_dir: str,
    options: Options = DEFAULT_OPTIONS,
    *,
    mappers: Sequence[Mapper] = (),
) -> DataFrame:
    """Check the address, ZIP code, price and area in each accepted listing's latest document."""
    run = Run(spark, data_dir, options, "app_stage_check")
    return _check_stage(run, "app", mappers)


def stage_chain_check(
    spark: SparkSession,
    data_dir: str,
    options: Options = DEFAULT_OPTIONS,
    *,
    mappers: Sequence[Mapper] = (),
) -> DataFrame:
    """Check the mapped, normalized and app stages in a single pass over the raw files.

    Each finding includes its ``stage``, so a listing's findings show where an incorrect value first appeared.
    """
    run = Run(spark, data_dir, options, "stage_chain_check")
    envelopes_df = _get_latest_envelopes(run, STAGE_INPUT_COLUMNS, mappers=mappers)
    observed = ObservedCounts(envelopes_df)
    inputs_by_stage = dict.fromkeys(_CHECKED_STAGES, envelopes_df) | {
        "mapped": observed.frame
    }
    findings_by_stage = {
        stage: _reconcile_stage(run, _expected(run, df, stage), stage)
        for stage, df in inputs_by_stage.items()
    }
    return run.report(tagged_union(findings_by_stage, "stage"), observed)


def photo_event_stage_check(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Recompute each listing's photos and open houses from its feeds and compare them with its latest document.

    ``photos`` is the number of distinct media keys. ``open_house`` is the schedule, represented as each event's
    start in epoch milliseconds and its time label. A field is compared only if the listing has feed records for
    it. A listing with feed records but no document is reported as ``missing``.
    """
    run = Run(spark, data_dir, options, "photo_event_stage_check")
    records_df = run.screen(
        tagged_union(
            {entity: run.records(entity) for entity in ("media", "open_house")},
            "entity",
        ),
        [
            *LISTING_KEY,
            *ARRIVAL_ORDER,
            "entity",
            "media_key",
            "event_key",
            "starts_at",
            "ends_at",
        ],
        keep=has_listing_key(),
        by=["entity"],
    )
    is_media = col("entity") == "media"
    expected_df = run.materialize(
        records_df.filter(is_media)
        .groupBy(*LISTING_KEY)
        .agg(count_distinct(blank_to_null("media_key")).alias("photos"))
        .join(build_feed_schedules(records_df.filter(~is_media)), LISTING_KEY, "full")
    )
    documents_df = run.table("serving_listings").withColumn(
        "schedule", format_served_schedule("open_house")
    )
    actual_df = get_latest_documents(documents_df).select(
        *LISTING_KEY,
        col("photo_count").alias("photos"),
        col("schedule").alias("open_house"),
    )
    mismatches_df = reconcile_fields(
        expected_df, actual_df, LISTING_KEY, ["photos", "open_house"], surplus=False
    )
    return run.report(
        mismatches_df.filter(col("expected").isNotNull() | (col("field") == "missing")),
        expected_df,
    )


def landed_prediction_check(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Count accepted listings by provider and price prediction outcome.

    Writes listings without a predicted price to ``findings`` and fails on any finding.
    """
    run = Run(spark, data_dir, options, "landed_prediction_check")
    documents_df = get_latest_documents(run.table("serving_listings")).select(
        *LISTING_KEY, "document_id", "external_id"
    )
    accepted_df = _get_latest_envelopes(run, []).filter(col("outcome") == "accepted")
    with_documents_df = accepted_df.select(*LISTING_KEY).join(
        documents_df, LISTING_KEY, "left"
    )
    outcome = first_matching_label(
        {
            "not_served": col("document_id").isNull(),
            "no_external_id": is_empty("external_id"),
            "no_prediction": col("priced").isNull(),
            "no_price": ~col("priced"),
        },
        "predicted",
    )
    with_predictions_df = with_prediction_state(
        with_documents_df, run.table("offer_predictions")
    )
    listings_df = run.materialize(
        with_predictions_df.select(*LISTING_KEY, outcome.alias("outcome"))
    )
    run.report(listings_df.filter(col("outcome") != "predicted"), listings_df, by=())
    return listings_df.groupBy("provider", "outcome").agg(count("*").alias("listings"))


def record_lineage(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Flag which of the six stores contain each listing, and report the first in pipeline order that does not."""
    run = Run(spark, data_dir, options, "record_lineage")
    stores = {
        "mirror": filter_keyed_rows(run.table("mirror_properties"), "property_id"),
        "raw": run.screen(run.records(ENVELOPE), LISTING_KEY, keep=has_listing_key()),
        "mapped": filter_stage_records(run.table("stage_records"), "mapped"),
        "normalized": filter_stage_records(run.table("stage_records"), "normalized"),
        "tracking": filter_keyed_rows(run.table("metadata_tracking"), "property_id"),
        "serving": filter_keyed_rows(flatten_documents(run.table("serving_listings"))),
    }
    presence_df = flag_key_presence(
        {f"in_{name}": df for name, df in stores.items()}, LISTING_KEY
    )
    return presence_df.withColumn(
        "first_absent",
        first_matching_label({name: ~col(f"in_{name}") for name in stores}),
    )
