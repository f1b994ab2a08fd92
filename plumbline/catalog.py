"""The job registry and the reference SQL for each job's expected result."""

import inspect
import re
from collections.abc import Callable
from functools import cache
from importlib.resources import files

from pyspark.sql import DataFrame

from plumbline.plans import (
    change_feeds,
    enrichment,
    feed_audits,
    feed_checks,
    formats,
    history,
    ingest,
    mirror_checks,
    populations,
    portal_checks,
    prediction_checks,
    repairs,
    serving_checks,
    stage_checks,
    suite,
    tracking_checks,
)
from plumbline.streaming import (
    daily_close,
    daily_counts,
    landing_folder,
    late_changes,
    mirror_upsert,
)

JOB_MODULES = (
    ingest,
    feed_audits,
    feed_checks,
    serving_checks,
    portal_checks,
    mirror_checks,
    tracking_checks,
    stage_checks,
    prediction_checks,
    populations,
    enrichment,
    change_feeds,
    history,
    formats,
    repairs,
    suite,
    landing_folder,
    daily_counts,
    daily_close,
    late_changes,
    mirror_upsert,
)


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member):
        return False
    return list(inspect.signature(member).parameters)[:3] == [
        "spark",
        "data_dir",
        "options",
    ]


JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in JOB_MODULES
    for name, member in vars(module).items()
    if _is_job(member)
}


@cache
def _read_sql_files(*folder: str) -> dict[str, str]:
    entries = files("plumbline").joinpath(*folder).iterdir()
    return {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8").strip()
        for entry in entries
        if entry.name.endswith(".sql")
    }


def load_sql_statements() -> dict[str, str]:
    """Return a DuckDB reference query, assuming default options, for each job expressible in SQL.

    The queries run against views named after the input tables. They are written independently of the
    Spark code, and the tests compare the two. Shared CTEs, such as ``latest_facts``, have their own
    files under ``plans/sql/terms`` and are prepended as needed.
    """
    return {
        name: resolve_sql_dependencies(query)
        for name, query in sorted(_load_job_queries().items())
    }


def _load_job_queries() -> dict[str, str]:
    return _read_sql_files("plans", "sql") | _read_sql_files("streaming", "sql")


def resolve_sql_dependencies(query: str) -> str:
    """Prepend CTEs for the shared definitions and job results that the query depends on."""
    sql_by_name = _read_sql_files("plans", "sql", "terms") | _load_job_queries()

    def find_dependencies(sql: str) -> list[str]:
        references = [
            name
            for name in re.findall(r"(?:FROM|JOIN)\s+(\w+)", sql)
            if name in sql_by_name
        ]
        return [
            dependency
            for name in references
            for dependency in (*find_dependencies(sql_by_name[name]), name)
        ]

    ctes = [
        f"{name} AS (\n{sql_by_name[name]}\n)"
        for name in dict.fromkeys(find_dependencies(query))
    ]
    if not ctes:
        return query
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{query}\n)"
