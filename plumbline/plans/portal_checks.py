"""Compare a public portal with the serving store to find listings that the serving store is missing.

Portal rows have no provider code, so these jobs always read all providers and filter by ``region_type``
(county, city or zip_code) and ``regions`` instead. Each job parses the exports once into ``records``,
where lines with the wrong number of fields are quarantined.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    lit,
    sort_array,
    struct,
    try_divide,
    when,
)

from plumbline.functions.logic import percent
from plumbline.functions.text import null_to_blank
from plumbline.listings.keys import filter_keyed_rows
from plumbline.listings.market import FULL_PHOTO_COUNT
from plumbline.listings.providers import resolve_provider
from plumbline.listings.regions import (
    REGION_KEY,
    REGION_LISTING_KEY,
    REGION_SOURCE_KEY,
    filter_home_types,
    filter_region,
    mark_found,
    explode_documents_by_region,
    get_latest_portal_rows,
)
from plumbline.listings.serving import RECENCY_ORDER
from plumbline.listings.warehouse import (
    explain_missing,
    get_facts_with_exclusions,
    aggregate_exclusions_by_id,
)
from plumbline.operators.ranking import latest_per_key
from plumbline.operators.sets import flag_keys, keys_except, keys_intersect
from plumbline.operators.summaries import count_where, rollup_findings
from plumbline.operators.tally import ObservedCounts
from plumbline.run import DEFAULT_OPTIONS, Options, Run
from plumbline.sources.feeds import ARRIVAL_ORDER
from plumbline.sources.portal import (
    PORTAL_FIELDS,
    filter_portal_files,
    parse_portal_records,
)

_NOT_AVAILABLE = "NA"


class _RegionComparisonInputs:
    """Portal exports and serving documents, filtered to the selected regions."""

    def __init__(
        self, run: Run, region_type: str | None, regions: Sequence[str]
    ) -> None:
        self._run = run
        files_df = filter_portal_files(run.table("landed_files", all_providers=True))
        documents_df = explode_documents_by_region(
            run.table("serving_listings", all_providers=True)
        )
        self.files = filter_region(files_df, region_type, regions)
        self.documents = filter_region(documents_df, region_type, regions)

    @cached_property
    def sampled(self) -> DataFrame:
        columns = [*REGION_KEY, *PORTAL_FIELDS, *ARRIVAL_ORDER, "outcome"]
        return get_latest_portal_rows(
            self._run.screen(parse_portal_records(self.files), columns)
        )

    def missing(self) -> DataFrame:
        return keys_except(self.sampled, self.documents, REGION_LISTING_KEY)


def portal_coverage_report(
    spark: SparkSession,
    data_dir: str,
    options: Options = DEFAULT_OPTIONS,
    *,
    region_type: str | None = None,
    regions: Sequence[str] = (),
    strict_sources: Sequence[str] = (),
    home_types: Sequence[str] = (),
) -> DataFrame:
    """Measure the serving store's coverage of portal listings per region and source.

    Rows from ``strict_sources`` are counted only if their type is in ``home_types``. Writes the missing ids
    to ``findings`` and the result to ``summary``. Any missing listing fails its summary row and the run.
    """
    run = Run(spark, data_dir, options, "portal_coverage_report")
    inputs = _RegionComparisonInputs(run, region_type, regions)
    is_found = col("found")
    flagged_df = mark_found(
        filter_home_types(inputs.sampled, strict_sources, home_types), inputs.documents
    )
    portal_df = run.materialize(
        flagged_df.select(*REGION_SOURCE_KEY, "listing_id", is_found)
    )
    run.write(
        "findings",
        portal_df.filter(~is_found).drop("found").withColumn("outcome", lit("missing")),
    )
    counts_df = count_where(
        portal_df,
        REGION_SOURCE_KEY,
        {"sampled": lit(True), "found": is_found, "missing": ~is_found},
    )
    return run.summarize(
        counts_df.withColumns(
            {"coverage_pct": percent("found", "sampled"), "passed": col("missing") == 0}
        ),
        "sampled",
    )


def portal_missing_trace(
    spark: SparkSession,
    data_dir: str,
    options: Options = DEFAULT_OPTIONS,
    *,
    region_type: str | None = None,
    regions: Sequence[str] = (),
) -> DataFrame:
    """Trace portal listings that are missing from the serving store back to the warehouse.

    Several providers may share an id; ``reason`` is the first that applies to any of their listings. Writes
    ``findings`` and ``counts`` per region, source and reason, and fails on any finding.
    """
    run = Run(spark, data_dir, options, "portal_missing_trace")
    facts_df = get_facts_with_exclusions(
        run.table("fact_listings", all_providers=True), run.table("places")
    )
    inputs = _RegionComparisonInputs(run, region_type, regions)
    observed = ObservedCounts(inputs.sampled)
    findings_df = run.report(
        keys_except(observed.frame, inputs.documents, REGION_LISTING_KEY)
        .join(aggregate_exclusions_by_id(facts_df), "listing_id", "left")
        .select(
            *REGION_LISTING_KEY,
            "source_name",
            coalesce("listings", lit(0)).alias("warehouse_listings"),
            explain_missing()[0].alias("reason"),
        ),
        observed,
        by=(),
    )
    run.write("counts", rollup_findings(findings_df, REGION_SOURCE_KEY, ["reason"]))
    return findings_df


def portal_oldest_missing(
    spark: SparkSession,
    data_dir: str,
    options: Options = DEFAULT_OPTIONS,
    *,
    region_type: str | None = None,
    regions: Sequence[str] = (),
) -> DataFrame:
    """Per region and source, return the oldest portal listing missing from both serving store and warehouse.

    The more days on market, the less likely ingestion lag is the cause. If no missing listing is at least
    a day old, the id and address are ``NA``.
    """
    run = Run(spark, data_dir, options, "portal_oldest_missing")
    fact_ids_df = run.table("fact_listings", all_providers=True).select(
        col("mlsid").alias("listing_id")
    )
    missing_df = keys_except(
        _RegionComparisonInputs(run, region_type, regions).missing(),
        fact_ids_df,
        ["listing_id"],
    )
    days = col("days_on_market")
    address = concat_ws(", ", *map(null_to_blank, ("address", "city", "zip_code")))
    sort_key = struct(
        (-days).alias("rank"), "listing_id", days, address.alias("full_address")
    )
    return (
        missing_df.groupBy(*REGION_SOURCE_KEY)
        .agg(
            count("*").alias("absent"), F.min(when(days > 0, sort_key)).alias("oldest")
        )
        .select(*REGION_SOURCE_KEY, "absent", "oldest.*")
        .drop("rank")
        .fillna(
            {
                "listing_id": _NOT_AVAILABLE,
                "days_on_market": 0,
                "full_address": _NOT_AVAILABLE,
            }
        )
    )


def _photo_coverage() -> Column:
    return 100 * (1 - try_divide("short_found", "found"))


def portal_photo_coverage(
    spark: SparkSession,
    data_dir: str,
    options: Options = DEFAULT_OPTIONS,
    *,
    region_type: str | None = None,
    regions: Sequence[str] = (),
) -> DataFrame:
    """Count the served listings with an incomplete photo set, per portal region and provider.

    ``photo_coverage_pct`` is the percentage with a full set among the listings also found on the portal.
    """
    run = Run(spark, data_dir, options, "portal_photo_coverage")
    inputs = _RegionComparisonInputs(run, region_type, regions)
    served_df = latest_per_key(
        filter_keyed_rows(inputs.documents),
        [*REGION_LISTING_KEY, "provider"],
        RECENCY_ORDER,
    )
    is_found = col("found")
    has_too_few_photos = col("photo_count") < FULL_PHOTO_COUNT
    counts_df = count_where(
        flag_keys(served_df, inputs.sampled, REGION_LISTING_KEY, "found"),
        [*REGION_KEY, "provider"],
        {
            "listings": lit(True),
            "found": is_found,
            "short_found": has_too_few_photos & is_found,
            "short_other": has_too_few_photos & ~is_found,
        },
    )
    return keys_intersect(counts_df, inputs.files, REGION_KEY).withColumn(
        "photo_coverage_pct", _photo_coverage()
    )


def portal_provider_summary(
    spark: SparkSession,
    data_dir: str,
    options: Options = DEFAULT_OPTIONS,
    *,
    region_type: str | None = None,
    regions: Sequence[str] = (),
) -> DataFrame:
    """Aggregate listing and photo coverage across portal regions, by the provider that the portal credits.

    Portal source names are resolved through the provider catalogue's aliases; unknown names are grouped
    under ``other``. A matched row counts as ``short_found`` if the latest document for its region and id has
    an incomplete photo set. An id sampled in several regions is counted once per region.
    """
    run = Run(spark, data_dir, options, "portal_provider_summary")
    inputs = _RegionComparisonInputs(run, region_type, regions)
    photo_count = col("photo_count")
    served_df = latest_per_key(
        inputs.documents, REGION_LISTING_KEY, RECENCY_ORDER
    ).select(*REGION_LISTING_KEY, photo_count)
    conditions = {
        "sampled": lit(True),
        "found": photo_count.isNotNull(),
        "short_found": photo_count < FULL_PHOTO_COUNT,
    }
    counts_df = count_where(
        inputs.sampled.join(served_df, REGION_LISTING_KEY, "left"),
        ["source_name"],
        conditions,
    )
    return (
        resolve_provider(
            counts_df, run.table("providers", all_providers=True), "source_name"
        )
        .groupBy("provider")
        .agg(*[F.sum(name).alias(name) for name in conditions])
        .withColumns(
            {
                "coverage_pct": percent("found", "sampled"),
                "photo_coverage_pct": _photo_coverage(),
            }
        )
    )


def portal_region_overlap(
    spark: SparkSession,
    data_dir: str,
    options: Options = DEFAULT_OPTIONS,
    *,
    region_type: str | None = None,
    regions: Sequence[str] = (),
) -> DataFrame:
    """List the portal ids that were sampled in several regions.

    An ``addresses`` count above one suggests different homes that share an id. Each id has one sampled
    row per region, so the collected list is bounded by the number of regions rather than the input size.
    """
    run = Run(spark, data_dir, options, "portal_region_overlap")
    region_names = sort_array(collect_list(concat_ws(":", *REGION_KEY)))
    return (
        _RegionComparisonInputs(run, region_type, regions)
        .sampled.groupBy("listing_id")
        .agg(
            count("*").alias("regions"),
            array_join(region_names, ",").alias("region_list"),
            count_distinct("address").alias("addresses"),
        )
        .filter(col("regions") > 1)
    )
