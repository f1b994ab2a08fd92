"""Per-provider field mappings and validation rules from the provider catalog.

Settings are joined to the parsed files as data, so the catalog can be of any size. Providers missing from
the catalog default to the standard field names and no rules.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    lit,
    lower,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from plumbline.functions.records import first_match, array_length
from plumbline.operators.joins import lookup


class ProviderFormats:
    """Provider mappings for standard ``fields``, optionally case-insensitive, plus validation rules if ``gated``."""

    def __init__(
        self, fields: Iterable[str], fold_case: bool = False, gated: bool = False
    ) -> None:
        self._fields = list(fields)
        self._fold_case = fold_case
        self._gated = gated

    def attach(
        self, pages_df: DataFrame, files: DataFrame, providers_df: DataFrame
    ) -> DataFrame:
        """Join ``own_names`` and, if gated, ``gates`` (with each ``own_name``) to pages parsed from ``files``."""
        return lookup(
            pages_df,
            self._settings(providers_df),
            ["provider"],
            spread_by=["file_path"],
            keys_in=files,
        )

    def own_name(self, field: str) -> Column:
        """Return the provider's source name for a standard field. Requires the columns added by :meth:`attach`."""
        return coalesce(
            get("own_names", self._fields.index(field)), self._folded(lit(field))
        )

    def editions(self, providers_df: DataFrame) -> DataFrame:
        """Return each ``provider`` with its ``edition``: a hash of its settings, or null if it uses the defaults."""
        settings_df = self._settings(providers_df)
        has_overrides = col("own_names") != array(
            *[self._folded(lit(field)) for field in self._fields]
        )
        if self._gated:
            has_overrides |= array_length("gates") > 0
        settings_hash = xxhash64(to_json(struct(*settings_df.columns[1:])))
        return settings_df.select(
            "provider", when(has_overrides, settings_hash).alias("edition")
        )

    def _settings(self, providers_df: DataFrame) -> DataFrame:
        def get_source_name(field: Column) -> Column:
            mapping = first_match("field_map", lambda entry: entry["field"] == field)
            return self._folded(coalesce(mapping["own_name"], field))

        settings_columns = [
            transform(lit(self._fields), get_source_name).alias("own_names")
        ]
        if self._gated:
            mapped_rules = transform(
                "gates",
                lambda rule: rule.withField("own_name", get_source_name(rule["field"])),
            )
            settings_columns.append(mapped_rules.alias("gates"))
        return providers_df.select("provider", *settings_columns)

    def _folded(self, name: Column) -> Column:
        return lower(name) if self._fold_case else name
