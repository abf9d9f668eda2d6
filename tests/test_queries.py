"""Tests that every built-in query with an exact result matches its reference SQL."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from marketlake.queries.listing import discover_queries
from tests.support import LARGE_SCALE_CONF, assert_same_rows, run_sql, settings

# Approximate queries and fitted models are tested separately.
QUERIES_WITHOUT_SQL = {
    "anomaly_classifier",
    "anomaly_detector",
    "anomaly_model_retraining",
    "approx_feed_coverage",
    "approx_median_baseline",
    "approx_spike_quantiles",
    "coin_peer_clusters",
    "expected_volume_forecast",
    "feature_drift",
    "price_chart_downsample",
}
QUERIES_WITH_SQL = {
    name: query
    for name, query in discover_queries().items()
    if name not in QUERIES_WITHOUT_SQL
}


@pytest.fixture(scope="module", params=["exported", "dirty"])
def results(request, spark):
    """Yield a data directory and futures for the selected queries, which run on it concurrently to save time."""
    if request.param == "dirty":
        data_dir, conf_overrides = (
            request.getfixturevalue("dirty_dir"),
            LARGE_SCALE_CONF,
        )
    else:
        data_dir, conf_overrides = (
            str(request.getfixturevalue("test_data") / "sf0.001"),
            {},
        )
    cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    query_names = [case["name"] for case in cases if case["results"] == request.param]

    def run_query(name):
        return QUERIES_WITH_SQL[name](spark, data_dir).toArrow()

    with settings(conf_overrides):
        pool = ThreadPoolExecutor(5)
        yield data_dir, {name: pool.submit(run_query, name) for name in query_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(results, name):
    data_dir, futures = results
    sql = getattr(
        importlib.import_module(f"{QUERIES_WITH_SQL[name].__module__}_sql"),
        name.upper(),
    )
    assert_same_rows(futures[name].result(), run_sql(sql, data_dir))
