"""Test incremental loads from an on-disk landing folder. Payloads are synthetic; some are deliberately malformed."""

import os
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from plumbline.streaming.landing_folder import landing_folder_load
from tests.helpers import multiset, collect_rows
from tests.world import NOON, NOON_TEXT, envelope, provider, raw_file

TODAY_FOLDER = "raw/oak/property/2024/1/30"


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "test [landing] zone"


def write_landing_file(folder, relative_path, *envelopes, text=None, year=2024):
    path = folder / relative_path
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(raw_file(*envelopes)["payload"] if text is None else text)
    os.utime(path, (NOON.replace(year=year).timestamp(),) * 2)
    return path


def corrupt_checksum(path):
    """Write an incorrect checksum so that reading the file fails but listing it still succeeds."""
    checksum_path = path.with_name(f".{path.name}.crc")
    checksum_path.write_bytes(b"crc\0" + (512).to_bytes(4) + bytes(64))
    return checksum_path


def test_load_reads_only_new_files_regardless_of_modification_time(world, folder):
    world.add_catalog(
        provider(),
        provider("elm", field_map=[{"field": "property_id", "own_name": "Ref"}]),
    )
    assert (
        collect_rows(world.run(landing_folder_load, landing_dir=str(folder)))
        == multiset()
    )
    first_path = write_landing_file(
        folder,
        f"{TODAY_FOLDER}/a 100%.json",
        envelope("1", mls_update_date=NOON_TEXT),
        envelope("1"),
        envelope(""),
    )
    write_landing_file(folder, f"{TODAY_FOLDER}/empty.json")
    write_landing_file(folder, f"{TODAY_FOLDER}/cut.json", text="[" * 2_001)
    write_landing_file(folder, f"{TODAY_FOLDER}/AUTOmatic.json", envelope("trial"))
    corrupt_checksum(
        write_landing_file(folder, f"{TODAY_FOLDER}/small.json", text="[]".ljust(2_000))
    )
    corrupt_checksum(
        write_landing_file(folder, "raw/oak/media/2024/1/30/a.json", envelope("photo"))
    )
    world.run(landing_folder_load, landing_dir=str(folder))

    corrupt_checksum(first_path)
    write_landing_file(
        folder,
        "raw/elm/property/2016/12/1/a.json",
        envelope(None, ref="own"),
        year=2016,
    )
    for _ in range(2):
        assert collect_rows(
            world.run(landing_folder_load, landing_dir=str(folder))
        ) == multiset(
            (
                f"{TODAY_FOLDER}/a 100%.json",
                "oak",
                NOON.date(),
                2,
                2_001,
                True,
                3,
                1,
                NOON,
            ),
            (
                f"{TODAY_FOLDER}/empty.json",
                "oak",
                NOON.date(),
                2,
                2_001,
                True,
                0,
                0,
                None,
            ),
            (
                f"{TODAY_FOLDER}/cut.json",
                "oak",
                NOON.date(),
                2,
                2_001,
                False,
                0,
                0,
                None,
            ),
            (
                "raw/elm/property/2016/12/1/a.json",
                "elm",
                date(2016, 12, 1),
                3,
                2_001,
                True,
                1,
                1,
                None,
            ),
        )
    records_df = world.output(landing_folder_load, "records")
    partition_df = records_df.filter(
        "disposition = 'decoded' AND provider = 'elm' AND landed_day = '2016-12-01'"
    )
    assert collect_rows(partition_df, "listing_id", "listing_price") == multiset(
        ("own", 500_000)
    )
    assert collect_rows(
        records_df.filter("disposition = 'quarantined'"), "reject_reason"
    ) == multiset(("malformed",))


def test_interrupted_load_resumes_without_data_loss_or_duplicates(world, folder):
    paths = [
        write_landing_file(
            folder, f"{TODAY_FOLDER}/{year}.json", envelope(str(year)), year=year
        )
        for year in (2021, 2022, 2023)
    ]
    bad_checksum_path = corrupt_checksum(paths[1])
    with pytest.raises(StreamingQueryException):
        world.run(landing_folder_load, landing_dir=str(folder), files_per_batch=1)
    bad_checksum_path.unlink()
    corrupt_checksum(paths[0])
    loaded_df = world.run(
        landing_folder_load, landing_dir=str(folder), files_per_batch=1
    )
    assert collect_rows(loaded_df, "load_no", "records") == multiset(*[(1, 1)] * 3)

    with pytest.raises(ValueError, match="other settings"):
        world.run(landing_folder_load, landing_dir=str(folder / "elsewhere"))
