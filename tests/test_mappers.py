"""Test provider-specific mappers in pre-deployment replays and stage checks."""

import pytest

from plumbline.cli import build_parser
from plumbline.listings.mappers import Mapper, sql_mapper
from plumbline.plans.formats import mapper_change_replay
from plumbline.plans.stage_checks import stage_chain_check
from tests.helpers import LARGE_SCALE_CONF, multiset, frame, collect_rows, settings
from tests.world import AS_OF, envelope, landed_file, provider, raw_file

SHORT_ZIP_MAPPER = sql_mapper("oak", zip_code="substring_index(zip_code, '-', 1)")


@pytest.mark.parametrize("session", [{}, LARGE_SCALE_CONF])
def test_replay_reports_and_counts_changed_values_and_outcomes(world, session):
    gates = [*provider()["gates"], {"gate": "mark", "field": "county"}]
    field_map = [
        {"field": "zip_code", "own_name": "Postal"},
        {"field": "county", "own_name": "Shire"},
    ]
    world.add_catalog(provider(gates=gates, field_map=field_map), provider("elm"))
    world.add(
        "landed_files",
        raw_file(
            envelope("mended", postal="1-2"),
            envelope("mended", postal="90001-12", shire="Lake"),
        ),
        raw_file(
            envelope("no county", postal="90001-12"),
            envelope("same"),
            envelope("", postal="1-2"),
        ),
        raw_file(
            envelope("moved"),
            envelope("other's zip", zip_code="1-2", state="NV"),
            provider="elm",
        ),
        raw_file(envelope("unmapped", zip_code="1-2"), provider="ash"),
        landed_file("[", "raw", file_path="cut"),
    )
    states_df = frame(
        world.spark, "state string, proper string", [("CA", ""), ("NV", "NV")]
    )
    lookup_mapper = Mapper(
        "elm",
        lambda df: df.join(states_df, "state")
        .drop("state")
        .withColumnRenamed("proper", "state"),
    )
    mappers = [
        SHORT_ZIP_MAPPER,
        lookup_mapper,
        sql_mapper("elm", state="nullif(state, '')"),
    ]
    with settings(world.spark, session):
        changes_df = world.run(mapper_change_replay, mappers=mappers)
    assert collect_rows(changes_df) == multiset(
        ("oak", "mended", "zip_code", "90001-12", "90001", "rejected_mark", "accepted"),
        (
            "oak",
            "no county",
            "zip_code",
            "90001-12",
            "90001",
            "rejected_mark",
            "rejected_mark",
        ),
        ("elm", "moved", "state", "CA", None, "accepted", "rejected_basic"),
    )
    assert collect_rows(world.output(mapper_change_replay, "summary")) == multiset(
        ("oak", 3, 2, 0, 1), ("elm", 2, 1, 1, 0), ("ash", 1, 0, 0, 0)
    )
    assert collect_rows(
        world.output(mapper_change_replay, "records/disposition=quarantined"),
        "file_path",
    ) == multiset(("cut",))
    assert not world.verdict(mapper_change_replay)["passed"]


@pytest.mark.parametrize(
    "mapper, complaint",
    [
        (sql_mapper("oak", zipcode="'1'"), "drops columns: zipcode"),
        (Mapper("oak", lambda df: df.limit(0)), "dropped"),
    ],
)
def test_rejects_mapper_that_drops_rows_or_sets_unknown_field(world, mapper, complaint):
    world.add("landed_files", raw_file(envelope("1")))
    with pytest.raises(ValueError, match=complaint):
        world.run(mapper_change_replay, mappers=[mapper])


def test_stage_checks_apply_mappers_to_expected_values(world):
    world.add_catalog()
    world.add_healthy("1")
    world.add(
        "landed_files",
        raw_file(
            envelope("1", zip_code="90001-12", listing_status="A"), landed_at=AS_OF
        ),
    )
    assert collect_rows(world.run(stage_chain_check), "field") == multiset(
        *[("listing_status",)] * 2
    )
    flags = [
        "--mappers",
        "oak:listing_status=if(listing_status = 'A', 'Active', NULL)",
        "oak:zip_code='90002'",
    ]
    mappers = (
        build_parser()
        .parse_args(["stage_chain_check", "--data", "", "--output", "", *flags])
        .mappers
    )
    findings_df = world.run(stage_chain_check, mappers=mappers)
    assert collect_rows(findings_df, "stage", "field", "expected") == multiset(
        ("app", "zip_code", "90002")
    )
