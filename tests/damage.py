"""Generate a copy of the tables with synthetic data corruption for testing.

Values at any nesting depth are replaced with nulls or empty strings and rows are duplicated,
within the constraints documented in ``docs/tables.md``.
"""

import random
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq

# Per table: (non-nullable columns, key columns). Rows that share a key must be exact duplicates.
TABLE_CONSTRAINTS = {
    "places": (["place_id", "kind"], ["place_id"]),
    "landed_files": (
        ["file_path", "channel", "entity", "file_format", "landed_at", "payload"],
        ["file_path"],
    ),
    "mirror_properties": (
        ["provider"],
        ["provider", "property_id", "mls_update_date", "last_update_date"],
    ),
    "open_houses": (["provider", "store"], []),
    "contacts": (
        ["contact_id", "kind", "provider"],
        ["contact_id", "kind", "provider", "mls_update_date"],
    ),
    "fact_listings": (
        ["provider"],
        ["provider", "mlsid", "modificationtimestamp", "dw_update_time"],
    ),
    "dim_photos": (["provider"], []),
    "metadata_tracking": (
        ["provider"],
        ["provider", "property_id", "last_update_date"],
    ),
    "stage_records": (
        ["provider", "stage"],
        ["provider", "stage", "property_id", "mls_update_date", "last_update_date"],
    ),
    "serving_listings": (["document_id"], ["document_id"]),
    "offer_predictions": (["prediction_id"], ["prediction_id"]),
}


def write_corrupted_copy(source_dir: Path, target_dir: Path, seed: int = 0) -> Path:
    rng = random.Random(seed)

    def corrupt(value: Any) -> Any:
        if rng.random() < 0.04:
            return "" if isinstance(value, str) and rng.random() < 0.4 else None
        if isinstance(value, dict):
            return {name: corrupt(item) for name, item in value.items()}
        return [corrupt(item) for item in value] if isinstance(value, list) else value

    pq.write_table(
        pq.read_table(source_dir / "providers.parquet"),
        target_dir / "providers.parquet",
    )
    for name, (non_null_columns, key_columns) in TABLE_CONSTRAINTS.items():
        table = pq.read_table(source_dir / f"{name}.parquet")
        rows = [
            {
                column: value if column in non_null_columns else corrupt(value)
                for column, value in row.items()
            }
            for row in table.to_pylist()
        ]
        if key_columns:
            first_row_by_key = {}
            rows = [
                first_row_by_key.setdefault(
                    tuple(row[column] for column in key_columns), row
                )
                for row in rows
            ]
        if len(key_columns) != 1:
            rows += rng.choices(rows, k=len(rows) // 10)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target_dir / f"{name}.parquet"
        )
    return target_dir
