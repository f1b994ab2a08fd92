"""Tests for the monitor suite and the CLI."""

import inspect
from dataclasses import replace
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col

from plumbline import Options, cli
from plumbline.catalog import JOBS
from plumbline.plans import suite
from tests.helpers import multiset, collect_rows
from tests.world import (
    NOON,
    World,
    document,
    envelope,
    fact,
    feed_record,
    json_page,
    landed_file,
    mirror_row,
    portal_file,
    raw_file,
    stage_row,
    tracking_row,
    xml_page,
)

MONITOR_PAIR = ["warehouse_vs_serving_listings", "prediction_coverage"]


def read_stored_findings(world):
    return suite.read_suite_findings(
        world.spark, str(world.output_dir / "monitor_suite_run")
    )


def test_all_monitors_pass_when_stores_are_consistent(world):
    world.add_catalog()
    world.add_healthy("1", "2")
    world.add_healthy("3", with_open_house=True)
    history_page = xml_page(
        ["County", "Origin", "AskingPrice"],
        ["Lake", "Board", "500000"],
        entity="history",
    )
    world.add("landed_files", history_page)
    verdicts_df = world.run(suite.monitor_suite_run, monitors=["all"], parallel=6)
    assert collect_rows(verdicts_df, "monitor", "passed", "findings") == multiset(
        *((name, True, 0) for name in suite.MONITORS)
    )
    assert world.verdict(suite.monitor_suite_run)["passed"]


def test_monitors_fail_on_empty_or_malformed_input(world):
    world.add_catalog()
    world.add(
        "landed_files",
        landed_file('{"Message": "Busy"}'),
        landed_file('[{"data": {', "raw"),
    )
    verdicts_df = world.run(suite.monitor_suite_run, monitors=["all"], parallel=6)
    assert collect_rows(verdicts_df.filter("passed"), "monitor") == multiset(
        ("agent_roster_check",)
    )
    file_verdicts_df = verdicts_df.filter(
        col("monitor").isin(
            "recent_feed_vs_warehouse", "recent_feed_gate", "stage_chain_check"
        )
    )
    assert collect_rows(file_verdicts_df, "checked", "quarantined") == multiset(
        *[(0, 1)] * 3
    )


def test_findings_report_subject_and_failure_reason(world):
    world.add_catalog()
    world.add(
        "landed_files",
        json_page(feed_record("held", PhotosCount=4, ListAgentKeyNumeric="77")),
        landed_file("{", file_path="cut.json"),
        raw_file(envelope("moved")),
        portal_file("unseen,Oak,House,1 Main St,Springvale,90001,3"),
    )
    world.add("fact_listings", fact("held", is_duplicated=True, zipcode=None))
    world.add("mirror_properties", mirror_row("untracked"))
    world.add(
        "metadata_tracking",
        tracking_row("unserved", mapper_timestamp=None, enrichment_version=None),
    )
    world.add("stage_records", stage_row("moved", "mapped", city="Elsewhere"))
    expected = multiset(
        (
            "recent_feed_vs_warehouse",
            "held",
            "missing",
            "duplicated,zip",
            None,
            None,
            None,
            None,
        ),
        ("feed_photos_vs_warehouse", "held", "no_photos", None, None, "4", "0", None),
        ("feed_orphan_agents", "77", "unknown_agent", None, None, None, None, None),
        ("quarantine_report", "cut.json", "malformed", None, None, None, None, None),
        (
            "portal_coverage_report",
            "unseen",
            "missing",
            None,
            None,
            None,
            None,
            "county:Lake",
        ),
        ("tracking_gate", "untracked", "missing", None, None, None, None, None),
        (
            "primary_flag_check",
            "unserved",
            "primary_not_served",
            None,
            None,
            None,
            None,
            None,
        ),
        (
            "stage_order_audit",
            "unserved",
            "null_stamp",
            "null_stamp,null_version",
            None,
            None,
            None,
            None,
        ),
        (
            "mapped_stage_check",
            "moved",
            "city",
            None,
            "city",
            "Springvale",
            "Elsewhere",
            None,
        ),
    )
    verdicts_df = world.run(
        suite.monitor_suite_run, monitors=[row[0] for row in expected]
    )
    assert collect_rows(verdicts_df, "passed", "findings") == multiset(
        *[(False, 1)] * len(expected)
    )
    assert (
        collect_rows(read_stored_findings(world).drop("run_id", "provider", "details"))
        == expected
    )


def test_rejects_input_missing_a_required_column(world, tmp_path):
    world.add_catalog()
    mirror_df, documents_df = (
        world.spark.read.parquet(str(world.data_dir / f"{name}.parquet"))
        for name in ("mirror_properties", "serving_listings")
    )
    mirror_df.withColumnRenamed("property_id", "id").write.parquet(
        str(tmp_path / "renamed")
    )
    missing_zip_df = documents_df.withColumn("site", col("site").dropFields("zip_code"))
    world.choose(
        tables={
            "mirror_properties": str(tmp_path / "renamed"),
            "serving_listings": missing_zip_df,
        }
    )
    for name in ("mirror_vs_tracking_audit", "zip_coverage_check"):
        with pytest.raises(AnalysisException, match="UNRESOLVED_COLUMN"):
            world.run(JOBS[name])
    assert world.run(JOBS["serving_modes"]).count() == 0


def test_interrupted_run_resumes_only_unfinished_monitors(world, monkeypatch):
    def failing_job(*_):
        raise OSError("made-up outage")

    def run_with_failing_monitor(name):
        with monkeypatch.context() as patch:
            patch.setitem(
                suite.MONITORS, name, replace(suite.MONITORS[name], job=failing_job)
            )
            return world.run(
                suite.monitor_suite_run, monitors=MONITOR_PAIR, run_id="007"
            )

    world.add("serving_listings", document("extra"))
    with pytest.raises(ExceptionGroup, match="007"):
        run_with_failing_monitor(MONITOR_PAIR[1])
    verdicts_df = run_with_failing_monitor(MONITOR_PAIR[0])
    assert collect_rows(
        verdicts_df, "run_id", "monitor", "passed", "findings"
    ) == multiset(("007", MONITOR_PAIR[0], False, 1), ("007", MONITOR_PAIR[1], True, 0))
    assert collect_rows(
        read_stored_findings(world),
        "run_id",
        "monitor",
        "provider",
        "subject",
        "reason",
        "actual",
    ) == multiset(("007", MONITOR_PAIR[0], "oak", "extra", "surplus", "ACTIVE"))
    assert world.verdict(suite.monitor_suite_run)["failed_monitors"] == 1

    world.choose(as_of=NOON)
    with pytest.raises(ValueError, match="other settings"):
        world.run(suite.monitor_suite_run, monitors=MONITOR_PAIR, run_id="007")


def test_runs_for_different_providers_are_stored_separately(world):
    world.add("fact_listings", fact("1"), fact("2", provider="elm"))
    for provider_code in ("oak", "elm"):
        world.choose(providers=[provider_code])
        assert (
            world.run(suite.monitor_suite_run, monitors=MONITOR_PAIR[:1]).count() == 1
        )
    assert collect_rows(read_stored_findings(world), "run_id", "subject") == multiset(
        ("20240131T000000Z-oak", "1"), ("20240131T000000Z-elm", "2")
    )


def test_table_overrides_accept_paths_and_dataframes(world, tmp_path):
    other_harness = World(world.spark, tmp_path / "other")
    other_harness.add("serving_listings", document("1"), document("extra"))
    other_harness.add("fact_listings", fact("1"), fact("lost"))
    facts_df = world.spark.read.parquet(
        str(other_harness.data_dir / "fact_listings.parquet")
    )
    world.choose(
        tables={
            "serving_listings": str(
                other_harness.data_dir / "serving_listings.parquet"
            ),
            "fact_listings": facts_df.withColumnRenamed("rawjson", "listing_id"),
        }
    )
    findings_df = world.run(JOBS["warehouse_vs_serving_listings"])
    assert collect_rows(findings_df, "listing_id", "outcome") == multiset(
        ("lost", "missing"), ("extra", "surplus")
    )


def test_rejects_invalid_arguments(world):
    with pytest.raises(ValueError, match="monitors must be"):
        world.run(suite.monitor_suite_run, monitors=["no_such_monitor"])
    with pytest.raises(TypeError, match="list of provider codes"):
        Options(providers="oak")
    with pytest.raises(ValueError, match="unknown tables: facts"):
        Options(tables={"facts": "/elsewhere"})


def test_exit_code_reflects_verdict(world, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda master: world.spark)
    world.add_catalog()
    world.add(
        "serving_listings", document("1"), document("2", has_offer_prediction=False)
    )
    common_args = [
        "--data",
        str(world.data_dir),
        "--output",
        str(world.output_dir),
        "--as-of",
        "2024-01-31",
    ]
    assert cli.main(["prediction_coverage", *common_args]) == cli.EXIT_CHECK_FAILED
    assert '"passed": false' in capsys.readouterr().out
    assert (
        cli.main(
            [
                "prediction_coverage",
                *common_args,
                "--threshold",
                "0.5",
                "--lookback",
                "2d",
            ]
        )
        == 0
    )
    assert cli.main(["serving_modes", *common_args, "--providers", "oak"]) == 0
    assert collect_rows(
        world.output(JOBS["serving_modes"], "result"), "provider", "documents"
    ) == multiset(("oak", 2))
    with pytest.raises(SystemExit):
        cli.main(["zip_coverage_check", *common_args, "--providers", "oka"])
    assert "not in the catalogue: oka" in capsys.readouterr().err


def test_job_parameters_become_typed_flags():
    def parse_args(*args):
        return cli.build_parser().parse_args([*args, "--data", "in", "--output", "out"])

    stream_args = parse_args(
        "stream_missing_after_grace",
        "--every",
        "90s",
        "--no-input-ends",
        "--files-per-batch",
        "5",
    )
    assert (stream_args.every, stream_args.input_ends, stream_args.files_per_batch) == (
        timedelta(seconds=90),
        False,
        5,
    )
    assert parse_args("tracking_gate", "--start", "2024-01-02T03:04").start == datetime(
        2024, 1, 2, 3, 4
    )
    assert parse_args("findings_store", "--days-back", "2", "1").days_back == [2, 1]
    [rule] = parse_args(
        "eligibility_extra_rules", "--rules", "oak:subtype:row house|a:b"
    ).rules
    assert (rule.provider, rule.kind, rule.values) == (
        "oak",
        "subtype",
        ["row house", "a:b"],
    )
    assert parse_args("city_hygiene", "--tables", "places=/a=b").tables == [
        ("places", "/a=b")
    ]
    with pytest.raises(SystemExit):
        parse_args("recent_feed_report", "--grace", "soon")
    assert "zip_coverage_check" in cli.build_parser().format_help()


def test_every_job_writes_under_its_own_name():
    assert [
        name
        for name, job in JOBS.items()
        if f'options, "{name}")' not in inspect.getsource(job)
    ] == []


def test_every_job_is_documented():
    job_docs = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text("utf-8")
    assert [
        name
        for name, job in JOBS.items()
        if f"`{name}`" not in job_docs or not inspect.getdoc(job)
    ] == []
