"""A size-bounded Bloom filter for pre-filtering a table at scan time, ahead of an exact join.

Spark only injects runtime Bloom filters for a small join side with a selective predicate, and builds one per
key column, so they cannot be relied on here. This implementation uses an aggregation and a broadcast join:
each key hashes to one block (a row of eight 64-bit words) and sets one bit in each word.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from plumbline.functions.logic import all_of
from plumbline.storage import ScratchSpace

# Session config key and default value for the maximum filter size.
FILTER_BYTES_CONF = ("spark.plumbline.filterBytes", str(64 * 1024 * 1024))

_WORDS = [f"_word_{index}" for index in range(8)]
_BLOCK_BYTES = 8 * len(_WORDS)


def _bit_position(word: str) -> Column:
    return shiftright("_hash", 6 * _WORDS.index(word)).bitwiseAND(63).cast("int")


class BloomFilter:
    """A Bloom filter over materialized ``keys``, with a false positive rate of about 0.1% at 16 ``bits_per_key``.

    Once the size limit is reached, more keys raise the false positive rate but never cause false negatives.
    """

    def __init__(self, keys: DataFrame, bits_per_key: int = 16) -> None:
        size_bytes = min(
            keys.count() * bits_per_key / 8,
            int(keys.sparkSession.conf.get(*FILTER_BYTES_CONF)),
        )
        self._on, self._types = keys.columns, keys.dtypes
        self.blocks = max(math.ceil(size_bytes / _BLOCK_BYTES), 1)
        one = lit(1).cast("long")
        word_aggs = [
            bit_or(call_function("shiftleft", one, _bit_position(word))).alias(word)
            for word in _WORDS
        ]
        self._table = ScratchSpace(keys.sparkSession, "filter").materialize(
            self._hashed(keys).groupBy("_block").agg(*word_aggs)
        )

    def flag(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add ``output_col``, which is true if the filter might contain the row's key. Requires no shuffle."""
        if df.select(*self._on).dtypes != self._types:
            raise TypeError(
                f"equal keys hash alike only in equal types, which here are {self._types}"
            )
        keys_not_null = all_of(col(key).isNotNull() for key in self._on)
        might_contain = all_of(
            bit_get(word, _bit_position(word)) == 1 for word in _WORDS
        )
        joined_df = self._hashed(df).join(broadcast(self._table), "_block", "left")
        return joined_df.withColumn(output_col, keys_not_null & might_contain).drop(
            "_hash", "_block", *_WORDS
        )

    def _hashed(self, df: DataFrame) -> DataFrame:
        block = pmod(xxhash64("_hash"), lit(self.blocks))
        return df.withColumn("_hash", xxhash64(*self._on)).withColumn("_block", block)
