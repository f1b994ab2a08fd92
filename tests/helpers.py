"""Test helpers for comparing results, running SQL in DuckDB and temporarily overriding Spark config."""

from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def frame(spark: SparkSession, schema: str, data: list[tuple]) -> DataFrame:
    """Create a small DataFrame via Arrow, so reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in data]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def evaluate(
    spark: SparkSession, expression: Column, schema: str, data: list[tuple]
) -> list[Any]:
    """Evaluate an expression on each row and return the values in input order."""
    return frame(spark, schema, data).select(expression).toArrow().column(0).to_pylist()


def _hashable(value: Any) -> Any:
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list | tuple):
        return tuple(map(_hashable, value))
    if isinstance(value, float):
        return "nan" if value != value else float(f"{value:.12g}")
    return value


def multiset(*rows: tuple) -> Counter:
    """Return the rows as a multiset, with floats rounded to 12 significant digits."""
    return Counter(map(_hashable, rows))


def collect_rows(result: DataFrame | pa.Table, *columns: str) -> Counter:
    """Collect a result into a :func:`multiset`, optionally selecting ``columns`` from a DataFrame."""
    if isinstance(result, DataFrame):
        result = (result.select(*columns) if columns else result).toArrow()
    return multiset(*result.to_pylist())


def run_sql(data_dir: Path, sql: str) -> pa.Table:
    """Run a query in DuckDB over the tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for path in data_dir.glob("*.parquet"):
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return conn.sql(sql).to_arrow_table()


def assert_matches_sql(result_df: DataFrame, data_dir: Path, sql: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the query result, including duplicates."""
    expected_table = run_sql(data_dir, sql)
    assert result_df.columns == expected_table.column_names
    actual = collect_rows(result_df)
    expected = collect_rows(expected_table)
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not unexpected and not missing
    ), f"unexpected {unexpected[:5]}, lacking {missing[:5]}"


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    """Override session config inside a ``with`` block and restore it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


# Force large-table code paths on small test data: disable broadcasts and lower the hot key threshold.
LARGE_SCALE_CONF = {
    "spark.plumbline.broadcastBytes": "-1",
    "spark.plumbline.hotKeyRows": "3",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _steps(node: Any) -> Iterator[Any]:
    node_type = node.getClass().getSimpleName()
    if node_type == "AdaptiveSparkPlanExec":
        yield from _steps(node.executedPlan())
    elif node_type.endswith("QueryStageExec"):
        yield from _steps(node.plan())
    else:
        yield node
        for index in range(node.children().size()):
            yield from _steps(node.children().apply(index))


def max_shuffled_rows(df: DataFrame, column: str) -> int:
    """Execute the DataFrame and return the maximum rows written by any shuffle that includes ``column``."""
    executed_plan = df._jdf.queryExecution().executedPlan()
    executed_plan.execute().count()
    return max(
        (
            node.metrics().apply("shuffleRecordsWritten").value()
            for node in _steps(executed_plan)
            if node.nodeName() == "Exchange" and column in node.schema().fieldNames()
        ),
        default=0,
    )
