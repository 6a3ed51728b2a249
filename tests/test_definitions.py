"""Run every query on sample, dirty and empty datasets and compare it with its SQL definition."""

from __future__ import annotations

import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.compare import assert_tables_equal, run_sql_definition
from tests.rough_estate import generate_dirty_tables
from tests.samples import build_estate
from wattledger.queries.catalog import QUERIES
from wattledger.queries.definitions import sql_files

# Estimates, samples, plans and models. Dedicated tests check their error bounds and invariants.
QUERIES_WITHOUT_SQL = {
    "approx_application_reach",
    "approx_overpolled_servers",
    "approx_power_percentiles",
    "audit_sample",
    "consolidation_savings",
    "learned_unmeasured_power",
    "load_shape_clusters",
    "site_energy_forecast",
    "vm_consolidation_plan",
    "vm_power_disaggregation",
}


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory) -> dict[str, str]:
    data_dir = os.environ.get("TEST_DATA_DIR")
    return ({"sample": f"{data_dir}/sf0.01"} if data_dir else {}) | {
        "rough": build_estate(
            spark, tmp_path_factory.mktemp("rough"), **generate_dirty_tables(1)
        ).folder,
        "empty": build_estate(spark, tmp_path_factory.mktemp("empty")).folder,
    }


@pytest.fixture(scope="module")
def results(spark, folders, request) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected cases concurrently, since one small query leaves most cores idle."""

    def run_query(estate: str, name: str):
        return QUERIES[name](spark, folders[estate]).toArrow()

    cases = [
        (item.callspec.params["estate"], item.callspec.params["name"])
        for item in request.session.items
        if item.module is request.module and "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(run_query, *case) for case in cases if case[0] in folders}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("estate", ["sample", "rough", "empty"])
def test_query_matches_sql_definition(results, folders, estate, name):
    if estate not in folders:
        pytest.skip("TEST_DATA_DIR is not set")
    result = results[estate, name].result(timeout=900)
    if name not in QUERIES_WITHOUT_SQL:
        assert_tables_equal(result, run_sql_definition(folders[estate], name))
    if estate != "empty":
        assert result.num_rows > 0


def test_every_exact_query_has_sql_definition():
    assert set(QUERIES) - set(sql_files()) == QUERIES_WITHOUT_SQL
