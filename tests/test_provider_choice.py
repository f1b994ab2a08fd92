"""Tests that a provider filter returns that provider's subset of the full result, even with cross-provider lookups."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

from plumbline import Options
from plumbline.catalog import JOBS, load_sql_statements
from tests.helpers import assert_matches_sql, run_sql

PROVIDER_FILTERED_JOBS = [
    "recent_feed_vs_warehouse",
    "warehouse_vs_serving_contacts",
    "mirror_vs_serving_verdict",
    "record_lineage",
    "duplicate_chain_roots",
    "stream_missing_after_grace",
]
UNAFFECTED_JOBS = [
    "portal_missing_trace",
    "portal_oldest_missing",
    "idle_coverage_zips",
]


def test_provider_filtered_results_match_sql(spark, samples):
    data_dir = samples / "sf0.01"
    statements = load_sql_statements()
    provider_codes = run_sql(data_dir, "SELECT provider FROM fact_listings")[
        "provider"
    ].to_pylist()
    provider_code = Counter(provider_codes).most_common(2)[-1][0]

    def assert_job_matches_sql(job_name):
        filtered_sql = (
            f"SELECT * FROM ({statements[job_name]}) WHERE provider = '{provider_code}'"
        )
        result_df = JOBS[job_name](
            spark, str(data_dir), Options(providers=[provider_code])
        )
        assert_matches_sql(
            result_df,
            data_dir,
            (
                filtered_sql
                if job_name in PROVIDER_FILTERED_JOBS
                else statements[job_name]
            ),
        )

    with ThreadPoolExecutor(6) as pool:
        list(pool.map(assert_job_matches_sql, PROVIDER_FILTERED_JOBS + UNAFFECTED_JOBS))
