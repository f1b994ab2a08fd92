"""Test reading per-market Parquet tables, including large numbers of markets."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from plumbline.sources.tables import scan_market_folders
from tests.helpers import (
    LARGE_SCALE_CONF,
    multiset,
    frame,
    plan,
    collect_rows,
    settings,
)

SCHEMA = "provider string, id long, state string"
CATALOG_SCHEMA = "provider string, market_name string"


def write_file(path, **columns):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)


def test_reads_hundreds_of_markets_in_one_scan_without_shuffle(spark, tmp_path):
    for i in range(300):
        write_file(tmp_path / f"market{i}" / "rows.parquet", id=[i])
    catalog_df = frame(
        spark, CATALOG_SCHEMA, [(f"provider{i}", f"market{i}") for i in range(300)]
    )
    loaded_df = scan_market_folders(catalog_df, str(tmp_path), SCHEMA)
    assert plan(loaded_df).count(
        "FileScan"
    ) == 1 and "Exchange hashpartitioning" not in plan(loaded_df)
    assert collect_rows(loaded_df, "provider", "id") == multiset(
        *((f"provider{i}", i) for i in range(300))
    )


@pytest.mark.parametrize("session", [{}, LARGE_SCALE_CONF])
def test_maps_tables_to_providers_regardless_of_name_or_layout(
    spark, tmp_path, session
):
    root = tmp_path / "all markets [1]"
    write_file(root / "a+b 100%20*" / "rows.parquet", state=["CA", "CA"], id=[1, 1])
    write_file(root / "a+b 100%20 unlisted" / "rows.parquet", id=[0])
    write_file(root / "one file", id=[2])
    write_file(root / "parted" / "state=NV" / "rows.parquet", id=[3])
    write_file(root / "west" / "coast" / "rows.parquet", id=[4])
    markets = {
        "oak": "a+b 100%20*",
        "elm": "one file",
        "ash": "one file",
        "fir": "parted",
        "yew": "west/coast",
    }
    with settings(spark, session):
        loaded_df = scan_market_folders(
            frame(spark, CATALOG_SCHEMA, list(markets.items())), str(root), SCHEMA
        )
        assert collect_rows(loaded_df, "provider", "id", "state") == multiset(
            ("oak", 1, "CA"),
            ("oak", 1, "CA"),
            ("elm", 2, None),
            ("ash", 2, None),
            ("fir", 3, "NV"),
            ("yew", 4, None),
        )


def test_missing_market_table_raises_error(spark, tmp_path):
    write_file(tmp_path / "north" / "rows.parquet", id=[1])
    with pytest.raises(AnalysisException, match="south"):
        scan_market_folders(
            frame(spark, CATALOG_SCHEMA, [("oak", "north"), ("elm", "south")]),
            str(tmp_path),
            SCHEMA,
        )
