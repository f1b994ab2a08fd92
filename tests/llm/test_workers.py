"""Test the size of Arrow batches sent to Python workers."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.functions import col

from plumbline.llm.workers import BATCH_BYTES_CONF, SLICE_BYTES, derived_column


def test_long_texts_are_sent_untruncated_in_small_batches(spark):
    def get_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch({"size": [batch.nbytes]})

    session = spark.newSession()
    texts_df = session.range(0, 100, 1, 1).selectExpr(
        "concat(id % 10, repeat('x', 99999)) AS text"
    )
    lengths_df = texts_df.select(
        derived_column(session, col("text"), pc.utf8_length, "int")
    )
    assert [length for (length,) in lengths_df.collect()] == [100_000] * 100
    assert (
        max(
            size
            for (size,) in texts_df.mapInArrow(get_batch_sizes, "size long").collect()
        )
        < 2 * SLICE_BYTES
    )


def test_explicit_batch_size_conf_is_not_overridden(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_CONF, "32m")
    derived_column(session, col("text"), pc.utf8_length, "int")
    assert session.conf.get(BATCH_BYTES_CONF) == "32m"
