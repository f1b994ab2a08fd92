"""Apply vectorised Python functions to a DataFrame column in Arrow slices of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from itertools import chain
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plumbline.storage import create_file, unique_scratch_path

ColumnTransform = Callable[[pa.Array], Sequence[pa.Array | np.ndarray | list]]

# Processing a slice allocates tens of times its size in temporary arrays.
SLICE_BYTES = 2 * 1024 * 1024
BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def sanitize_text(col_name: str) -> Column:
    """Convert a column to valid UTF-8 text, replacing nulls with empty strings."""
    return coalesce(make_valid_utf8(col(col_name).cast("string")), lit(""))


def map_column(
    df: DataFrame,
    key: Column,
    source: Column,
    transform: ColumnTransform,
    output_ddl: str,
) -> DataFrame:
    """Apply ``transform`` to ``source``, returning ``key`` and the ``output_ddl`` columns for each input row.

    ``transform`` takes a slice of the column and returns one array of the same length per output column.
    It is broadcast, so its state (e.g. a vocabulary or model) must be bounded in size. Each worker
    process unpickles it once and reuses it across tasks, so it can maintain a cache.
    """
    broadcast = _broadcast_transform(df.sparkSession, transform)
    output_schema = StructType.fromDDL(output_ddl)
    arrow_types = to_arrow_schema(output_schema).types
    input_df = df.select(key, source.alias("_source"))
    schema = StructType([input_df.schema[0], *output_schema])

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in _slice_batch(batch):
                columns = map(
                    pa.array, broadcast.value(batch_slice.column(1)), arrow_types
                )
                yield pa.record_batch(
                    [batch_slice.column(0), *columns], names=schema.names
                )

    return input_df.mapInArrow(process_batches, schema)


def derived_column(
    spark: SparkSession,
    source: Column,
    transform: Callable[[pa.Array], pa.Array],
    data_type: str,
) -> Column:
    """Like :func:`map_column`, but return a single column expression. Other columns stay in the JVM."""
    broadcast = _broadcast_transform(spark, transform)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(broadcast.value, _slice_batch(batch))

    return arrow_udf(run, data_type)(source)


def map_slices(
    df: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType,
) -> DataFrame:
    """Apply ``transform`` to each partition's iterator of slices, broadcasting it as in :func:`map_column`."""
    broadcast = _broadcast_transform(df.sparkSession, transform)
    return df.mapInArrow(
        lambda batches: broadcast.value(
            chain.from_iterable(map(_slice_batch, batches))
        ),
        schema,
    )


def _broadcast_transform(spark: SparkSession, transform: Callable) -> Broadcast:
    distribute_package(spark)
    _limit_batch_size(spark)
    return spark.sparkContext.broadcast(transform)


def _limit_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about one slice, unless the session already configures a size.

    Each running task holds several copies of a batch off-heap.
    """
    if spark.conf.get(BATCH_BYTES_CONF, None) is None:
        spark.conf.set(BATCH_BYTES_CONF, str(SLICE_BYTES))


def _slice_batch(
    batch: pa.RecordBatch | pa.Array,
) -> Iterator[pa.RecordBatch | pa.Array]:
    """Split a batch by rows into slices of about ``SLICE_BYTES``. Only single-row slices can exceed twice that."""
    if len(batch) > 1 and batch.nbytes > 2 * SLICE_BYTES:
        rows_per_slice = max(len(batch) * SLICE_BYTES // batch.nbytes, 1)
        for offset in range(0, len(batch), rows_per_slice):
            yield from _slice_batch(batch.slice(offset, rows_per_slice))
    elif len(batch):
        yield batch
        pa.default_memory_pool().release_unused()


def distribute_package(spark: SparkSession) -> None:
    """Make this library importable on executors that do not have it installed.

    If the library was loaded from an archive, it has already been distributed via ``--py-files``.
    """
    sc = spark.sparkContext
    if sc in _contexts_with_package or not _PACKAGE_DIR.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    path = unique_scratch_path(spark, _PACKAGE_DIR.name) + ".zip"
    create_file(spark, path, zip_buffer.getvalue())
    sc.addPyFile(path)
    _contexts_with_package.add(sc)
