"""Resolve each provider's schema for each validation gate.

A schema folder holds a default ``<gate>.json`` and optional ``<provider>/<gate>.json`` overrides. Any schema may
reference other files in the folder. The standard schemas are bundled in the ``gates`` directory of this package.
"""

import json
import posixpath
from collections import defaultdict
from functools import partial
from importlib.resources import files

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col, lit

from plumbline.functions.string_formats import is_pattern
from plumbline.operators.json_schema import Schema
from plumbline.sources.envelopes import GATES
from plumbline.sources.schema_files import SchemaFiles
from plumbline.storage import join_path, escape_glob, matching_paths, read_text


def _read_standard_schema(name: str) -> str | None:
    file = files(__package__).joinpath("gates", name)
    return file.read_text(encoding="utf-8") if file.is_file() else None


def load_validation_schemas(
    spark: SparkSession, folder: str | None = None
) -> dict[str, list[tuple[Column, Schema]]]:
    """Load the schemas in ``folder``, or the standard ones, for :func:`plumbline.operators.json_schema.validate_schemas`.

    Providers whose overrides resolve to the same rules share one schema, which keeps the query plan small.
    """
    read_schema = (
        _read_standard_schema
        if folder is None
        else lambda name: read_text(spark, join_path(folder, name))
    )
    loader = SchemaFiles(read_schema, partial(is_pattern, spark))
    schemas_by_gate = {}
    for gate in GATES:
        override_paths = (
            matching_paths(spark, join_path(escape_glob(folder), "*", f"{gate}.json"))
            if folder
            else []
        )
        providers_by_schema = defaultdict(list)
        for provider in (
            posixpath.basename(posixpath.dirname(path)) for path in override_paths
        ):
            providers_by_schema[
                json.dumps(loader.load(f"{provider}/{gate}.json"), sort_keys=True)
            ].append(provider)
        overrides = [
            (col("provider").isin(codes), json.loads(schema_json))
            for schema_json, codes in providers_by_schema.items()
        ]
        schemas_by_gate[gate] = [*overrides, (lit(True), loader.load(f"{gate}.json"))]
    return schemas_by_gate
