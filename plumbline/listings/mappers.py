"""Provider-specific mappers that transform envelopes before validation."""

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from plumbline.functions.logic import is_null_or_not_in
from plumbline.operators.sets import union_feeds
from plumbline.sources.envelopes import STANDARD_FIELDS


@dataclass(frozen=True)
class Mapper:
    """A custom transformation of one provider's envelopes.

    ``rewrite`` receives the envelopes with each standard field as a string column and may join to lookup tables.
    It must return one row per input row, keep the same columns, and modify only standard fields.
    """

    provider: str
    rewrite: Callable[[DataFrame], DataFrame]

    def apply(self, envelopes: DataFrame) -> DataFrame:
        """Transform the envelopes. Added or dropped columns raise ``ValueError``, as they suggest a misspelled field."""
        transformed = self.rewrite(envelopes)
        if mismatched_columns := set(transformed.columns) ^ set(envelopes.columns):
            raise ValueError(
                f"the mapper of {self.provider} adds or drops columns: {', '.join(sorted(mismatched_columns))}"
            )
        return transformed.withColumns(
            {field: col(field).cast("string") for field in STANDARD_FIELDS}
        )


def sql_mapper(provider: str, /, **fields: str) -> Mapper:
    """Create a mapper that sets standard fields from Spark SQL expressions, all evaluated on the input values."""
    return Mapper(
        provider,
        lambda df: df.withColumns({name: expr(sql) for name, sql in fields.items()}),
    )


def apply_mappers(envelopes: DataFrame, mappers: Sequence[Mapper]) -> DataFrame:
    """Apply each provider's mappers in order. Envelopes from other providers pass through unchanged.

    Each provider with a mapper is scanned separately, so ``envelopes`` should be stored partitioned by provider.
    """
    mappers_by_provider = defaultdict(list)
    for mapper in mappers:
        mappers_by_provider[mapper.provider].append(mapper)
    dfs = [envelopes.filter(is_null_or_not_in("provider", *mappers_by_provider))]
    for provider, provider_mappers in mappers_by_provider.items():
        dfs.append(envelopes.filter(col("provider") == provider))
        for mapper in provider_mappers:
            dfs[-1] = mapper.apply(dfs[-1])
    return union_feeds(dfs)
