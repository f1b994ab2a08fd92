"""Narrowed, repeated and interrupted runs keep what is stored. All payloads are made up."""

import pytest
from pyspark.sql.functions import lit

from plumbline.catalog import JOBS, load_sql_statements
from plumbline.plans import feed_audits, feed_checks, history, ingest
from plumbline.sources import record_store
from plumbline.sources.record_store import NewFiles
from plumbline.sources.tables import read_table
from tests.helpers import (
    LARGE_SCALE_CONF,
    assert_matches_sql,
    multiset,
    collect_rows,
    settings,
    max_shuffled_rows,
)
from tests.world import (
    AS_OF,
    NOON,
    World,
    envelope,
    event_record,
    fact,
    feed_record,
    json_page,
    landed_file,
    mirror_row,
    portal_file,
    provider,
    raw_file,
    xml_page,
)

LOAD_JOB = ingest.landing_incremental_load


def replace_landed_files(world, tmp_path, *files):
    """From now on the landing table holds just these files."""
    other = World(world.spark, tmp_path / "other")
    other.add("landed_files", *files)
    world.choose(tables={"landed_files": str(other.data_dir / "landed_files.parquet")})


@pytest.mark.parametrize("session", [{}, LARGE_SCALE_CONF])
def test_each_file_is_taken_by_one_load(world, session):
    world.add(
        "landed_files",
        json_page(
            feed_record("1"),
            feed_record("1"),
            feed_record("", ModificationTimestamp=None),
            file_path="early",
        ),
        json_page(file_path="empty", provider="elm", landed_at=AS_OF),
        landed_file("{", file_path="cut", provider="elm", landed_at=AS_OF),
        xml_page(
            ["any"],
            ["Sam", "", "", "", ""],
            ["short"],
            entity="agent",
            file_path="agents",
            landed_at=AS_OF,
        ),
        raw_file(envelope("1"), file_path="raw", provider=None, landed_at=AS_OF),
        portal_file("1,,,,,,"),
    )
    with settings(world.spark, session):
        world.run(LOAD_JOB, landed_before=AS_OF)
        world.choose(providers=["elm"])
        world.run(LOAD_JOB)
        world.choose(providers=[])
        assert collect_rows(world.run(LOAD_JOB)) == multiset(
            ("early", 1, True, 3, 0, 1, NOON),
            ("empty", 2, True, 0, 0, 0, None),
            ("cut", 2, False, 0, 0, 0, None),
            ("agents", 3, True, 1, 1, 0, None),
            ("raw", 3, True, 1, 0, 0, None),
        )


def test_a_load_that_stops_before_its_list_of_files_leaves_no_trace(world, monkeypatch):
    def crash(*_):
        raise OSError("made-up outage")

    world.add(
        "landed_files", xml_page(["ListingId", "MediaKey"], ["1", "a"], entity="media")
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(record_store, "_with_contents", crash)
        world.run(LOAD_JOB)
    for _ in range(2):
        assert collect_rows(world.run(LOAD_JOB), "load_no", "records") == multiset(
            (1, 1)
        )
    assert collect_rows(
        world.run(feed_checks.feed_media_counts), "feed_rows"
    ) == multiset((1,))


def test_a_load_that_is_offered_only_new_files_keeps_the_others(world, tmp_path):
    world.add("landed_files", json_page(file_path="old"))
    world.run(LOAD_JOB)
    replace_landed_files(world, tmp_path, json_page(file_path="new"))
    assert collect_rows(world.run(LOAD_JOB), "file_path", "load_no") == multiset(
        ("old", 1), ("new", 2)
    )


def test_monitors_parse_only_the_files_that_the_store_lacks(world, tmp_path):
    world.add("landed_files", json_page(feed_record("stored"), file_path="taken"))
    world.run(LOAD_JOB)
    # The stored file's payload is spoiled on purpose, so parsing it again would lose its listing.
    replace_landed_files(
        world,
        tmp_path,
        landed_file("{", file_path="taken"),
        json_page(feed_record("fresh")),
    )
    assert collect_rows(
        world.run(feed_checks.recent_feed_vs_warehouse), "listing_id"
    ) == multiset(("stored",), ("fresh",))


def test_changed_field_names_are_not_answered_from_the_old_store(world):
    world.add("landed_files", raw_file(envelope("standard", ref="own")))
    world.run(LOAD_JOB)
    world.add(
        "providers", provider(field_map=[{"field": "property_id", "own_name": "ref"}])
    )
    assert collect_rows(world.run(JOBS["record_lineage"]), "listing_id") == multiset(
        ("own",)
    )


@pytest.mark.parametrize("filter_bytes", ["64", "1000000"])
def test_no_stored_file_reaches_a_decoder_however_many_are_new(world, filter_bytes):
    world.add(
        "landed_files",
        *(json_page(file_path=f"{number:04}") for number in range(2_000)),
    )
    offered = read_table(world.spark, str(world.data_dir), "landed_files")
    with settings(
        world.spark, LARGE_SCALE_CONF | {"spark.plumbline.filterBytes": filter_bytes}
    ):
        new = NewFiles(offered, offered.filter("file_path >= '0200'"))
        assert collect_rows(new.files) == collect_rows(
            offered.filter("file_path < '0200'")
        )


def edit_catalog(world, tmp_path, *providers):
    other = World(world.spark, tmp_path / "edited")
    other.add("providers", *providers)
    world.choose(
        tables={
            **world.options.tables,
            "providers": str(other.data_dir / "providers.parquet"),
        }
    )


def test_a_catalogue_edit_redoes_only_the_files_that_depend_on_it(world, tmp_path):
    renamed = raw_file(envelope("standard", ref="own"), file_path="oak raw")
    world.add_catalog(provider(), provider("elm"))
    world.add(
        "landed_files",
        renamed,
        raw_file(envelope("elm's"), file_path="elm raw", provider="elm"),
    )
    world.add(
        "landed_files",
        json_page(event_record("1"), entity="open_house", file_path="oak events"),
    )
    world.run(LOAD_JOB)

    replace_landed_files(world, tmp_path, renamed)
    own_names = [{"field": "property_id", "own_name": "ref"}]
    edit_catalog(
        world,
        tmp_path,
        provider(field_map=own_names),
        provider("elm", label="New"),
        provider("ash"),
    )
    assert collect_rows(world.run(JOBS["record_lineage"]), "listing_id") == multiset(
        ("own",), ("elm's",)
    )
    assert collect_rows(world.run(LOAD_JOB), "file_path", "load_no") == multiset(
        ("oak raw", 2), ("elm raw", 1), ("oak events", 1)
    )
    assert collect_rows(world.run(JOBS["record_lineage"]), "listing_id") == multiset(
        ("own",), ("elm's",)
    )


def test_outdated_records_whose_files_are_gone_are_an_error(world, tmp_path):
    world.add_catalog(provider(), provider("elm"))
    world.add(
        "landed_files",
        raw_file(envelope("1"), file_path="expired"),
        raw_file(envelope("2"), provider="elm"),
    )
    world.run(LOAD_JOB)
    replace_landed_files(world, tmp_path)
    edit_catalog(world, tmp_path, provider(gates=[]), provider("elm"))
    for job in (LOAD_JOB, JOBS["record_lineage"]):
        with pytest.raises(
            FileNotFoundError, match="envelope settings of oak .* expired"
        ):
            world.run(job)
    world.choose(providers=["elm"])
    assert collect_rows(world.run(JOBS["record_lineage"]), "listing_id") == multiset(
        ("2",)
    )


def test_the_gate_remembers_unread_pages_that_have_left_the_landing_table(
    world, tmp_path
):
    world.add_catalog()
    world.add_healthy("1", with_open_house=True)
    cut = [
        landed_file("{", pull_id=7, page_no=page, file_path=f"cut {page}")
        for page in (1, 2, 3)
    ]
    world.add("landed_files", *cut, json_page(pull_id=7, page_no=2))
    world.run(LOAD_JOB)
    replace_landed_files(world, tmp_path, json_page(pull_id=7, page_no=3))
    gate = feed_checks.recent_feed_gate
    assert collect_rows(
        world.run(gate), "provider", "unread_pages", "passed"
    ) == multiset(("oak", 1, False), ("ALL", 1, False))
    assert collect_rows(world.output(gate, "findings"), "file_path") == multiset(
        ("cut 1",)
    )


def test_a_catalogue_of_thousands_of_providers_each_with_its_own_format(world):
    def own_format(number):
        own_names = [{"field": "property_id", "own_name": f"Id{number}"}]
        gates = [{"gate": "mark", "field": "listing_price", "minimum": 100.0 * number}]
        return provider(str(number), field_map=own_names, gates=gates)

    world.add("providers", *map(own_format, range(6_000)))
    world.add(
        "landed_files",
        *(
            raw_file(envelope(None, id7="a", id5999="b"), provider=code)
            for code in ("7", "5999")
        ),
    )
    assert collect_rows(
        world.run(JOBS["landing_validation"]), "provider", "listing_id", "outcome"
    ) == multiset(("7", "a", "accepted"), ("5999", "b", "rejected_mark"))


def test_a_half_filled_store_changes_no_result(world, samples):
    data_dir = samples / "sf0.01"
    statements = load_sql_statements()
    LOAD_JOB(world.spark, str(data_dir), world.options, landed_before=NOON)
    for name in (
        "recent_feed_gate",
        "agent_roster_check",
        "feed_rule_audit",
        "stage_chain_check",
        "photo_event_stage_check",
    ):
        assert_matches_sql(
            JOBS[name](world.spark, str(data_dir), world.options),
            data_dir,
            statements[name],
        )


def test_a_merge_of_new_files_or_of_one_provider_keeps_the_other_listings(
    world, tmp_path
):
    def merged():
        return collect_rows(
            world.run(feed_audits.feed_precedence_merge),
            "listing_id",
            "price",
            "replaced",
        )

    world.add(
        "landed_files",
        json_page(feed_record("old", ListPrice=1), feed_record("updated", ListPrice=1)),
        json_page(feed_record("income", ListPrice=1), feed_class="income"),
        json_page(feed_record("other", ListPrice=1), provider="elm"),
    )
    merged()
    replace_landed_files(
        world,
        tmp_path,
        json_page(
            *(feed_record(each, ListPrice=2) for each in ("new", "updated", "income"))
        ),
    )
    world.choose(providers=["oak"])
    oak = multiset(("old", 1, 0), ("new", 2, 0), ("updated", 2, 1), ("income", 1, 1))
    assert merged() == oak
    world.choose(providers=[])
    assert merged() == oak + multiset(("other", 1, 0))


@pytest.mark.parametrize("session", [{}, LARGE_SCALE_CONF])
def test_a_merge_rewrites_only_the_buckets_that_it_touches_and_shuffles_only_what_changed(
    world, written, session
):
    job = feed_audits.feed_precedence_merge
    table = world.output_dir / job.__name__ / "merged"
    world.add(
        "landed_files",
        json_page(*(feed_record(str(number), ListPrice=1) for number in range(1_000))),
    )
    with settings(world.spark, session):
        world.run(job, buckets=8)
        world.add(
            "landed_files",
            json_page(feed_record("7", ListPrice=2), feed_class="income"),
        )
        world.run(job)
        assert max_shuffled_rows(written[-2], "listing_id") < 5
        merged = world.run(job)
    assert [
        len(list(version.glob("bucket=*")))
        for version in sorted(table.glob("version=*"))
    ] == [8, 1]
    assert collect_rows(merged, "price", "replaced") == multiset(
        *[(1, 0)] * 999, (2, 1)
    )


def test_a_merge_that_stops_before_its_note_applies_no_file_twice(world, monkeypatch):
    def crash(*_):
        raise OSError("made-up outage")

    job = feed_audits.feed_precedence_merge
    world.add("landed_files", json_page(feed_record("1")))
    world.run(job)
    world.add("landed_files", json_page(feed_record("1")))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(feed_audits, "write_note", crash)
        world.run(job)
    assert collect_rows(world.run(job), "replaced") == multiset((1,))


def test_a_backfill_of_new_files_keeps_the_records_of_the_others(world, tmp_path):
    def pull(listing_id):
        return xml_page(
            ["ListingId", "UpdateDate"],
            [listing_id, "2023-03-05T00:00:00Z"],
            entity="history",
        )

    job = feed_audits.monthly_backfill
    world.add("landed_files", pull("old"))
    world.run(job)
    replace_landed_files(world, tmp_path, pull("new"))
    for _ in range(2):
        assert collect_rows(
            world.run(job).filter("records > 0"), "records"
        ) == multiset((2,))
    stored = feed_audits.read_history(world.spark, str(world.output_dir / job.__name__))
    assert collect_rows(stored, "listing_id") == multiset(("old",), ("new",))


def test_a_rerun_for_one_provider_keeps_the_others_findings(world):
    world.add_catalog()
    world.add(
        "fact_listings",
        fact("1", is_filter=True),
        fact("2", is_filter=True, provider="elm"),
    )
    world.run(history.findings_store, days_back=[0])
    world.add("fact_listings", fact("1", zipcode=None, modificationtimestamp=AS_OF))
    world.choose(providers=["oak"])
    stored = world.run(history.findings_store, days_back=[0]).filter(
        "provider <> 'ALL'"
    )
    assert collect_rows(stored, "provider", "reason", "findings") == multiset(
        ("oak", "zip", 1), ("elm", "filtered", 1)
    )


def test_a_load_of_one_provider_keeps_the_others_mirror_rows(world, tmp_path):
    world.add_catalog(provider(), provider("elm"))
    world.add("mirror_properties", mirror_row("1"))
    source = read_table(world.spark, str(world.data_dir), "mirror_properties").drop(
        "provider"
    )
    for name, codes in (("first", ["oak", "elm"]), ("second", ["oak"])):
        for code in codes:
            source.withColumn("property_id", lit(name)).write.parquet(
                str(tmp_path / name / f"mkt_{code}")
            )
        world.choose(providers=codes)
        world.run(ingest.mirror_provider_load, markets_dir=str(tmp_path / name))
    stored = world.output(ingest.mirror_provider_load, "mirror")
    assert collect_rows(stored, "provider", "property_id") == multiset(
        ("oak", "second"), ("elm", "first")
    )
