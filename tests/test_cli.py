"""Tests for the CLI commands, invoked as a scheduler would invoke them."""

import pytest

from marketlake.cli import STREAM_JOBS, main
from marketlake.queries import bronze_sql, silver_sql, streams_sql, updates_sql
from marketlake.queries.inputs import create_landing_zone
from marketlake.sources.dataset import Dataset
from marketlake.sources.schemas import CANDLE
from tests.support import assert_same_rows, day, run_sql, settings


@pytest.fixture(autouse=True)
def time_zone_restored():
    """Restore the shared session's time zone so the commands' UTC setting does not leak into other tests."""
    with settings({"spark.sql.session.timeZone": "UTC"}):
        yield


@pytest.fixture
def run(lake):
    def run_command(command, *args):
        return main([command, lake.root, *map(str, args), "--prefix", lake.prefix])

    return run_command


@pytest.fixture
def landing(spark, dirty_dir):
    return create_landing_zone(Dataset(spark, dirty_dir)).folder


def assert_table_matches_sql(table, sql, data_dir):
    expected = run_sql(sql, data_dir)
    assert_same_rows(table.read().select(expected.column_names), expected)


def test_end_to_end_from_history_import_to_dashboard(run, lake, landing, dirty_dir):
    pair_map_arg, series_map_arg = (
        f"--{name}-map={dirty_dir}/{name}_map.parquet" for name in ("pair", "series")
    )
    commands = [
        ("import-history", dirty_dir),
        ("transform", "--candles=latest", pair_map_arg),
        ("compact", "--dates", day(31), day(39)),
        ("update", landing, pair_map_arg, series_map_arg),
        ("replay-quarantine", series_map_arg),
        ("live", landing, pair_map_arg, series_map_arg),
        ("backfill", day(7), day(8)),
        ("drift",),
        ("check",),
        ("dashboard",),
        ("retrain", dirty_dir),
        ("classify",),
    ]
    for command in commands:
        assert run(*command) == 0
    assert_table_matches_sql(lake.gold, updates_sql.GOLD_INCREMENTAL, dirty_dir)
    assert lake.anomaly_probabilities.read().count() == lake.gold.read().count()
    assert lake.update_log.read().count() == 4
    assert not lake.feature_drift.read().isEmpty()
    assert lake.compaction_report.read().count() == 6
    assert not lake.dashboard("price_tracker").read().isEmpty()


def test_all_stream_jobs_run_concurrently(run, lake, landing, dirty_dir):
    assert (
        run("ingest", landing)
        == run("prepare-scores", dirty_dir)
        == run("stream", landing, *STREAM_JOBS)
        == 0
    )
    assert_table_matches_sql(lake.bronze(CANDLE), bronze_sql.INGEST_CANDLES, dirty_dir)
    assert_table_matches_sql(
        lake.current_candles, streams_sql.STREAM_CURRENT_CANDLES, dirty_dir
    )
    assert_table_matches_sql(
        lake.anomaly_scores, streams_sql.STREAM_ANOMALY_SCORES, dirty_dir
    )
    assert lake.gold.read().count() == lake.silver.read().count() > 0


def test_refresh_without_data_fails_checks(run, tmp_path, capsys):
    assert run("refresh", tmp_path) == 1
    assert "market_has_rows" in capsys.readouterr().out


def test_query_writes_parquet_output(spark, dirty_dir, tmp_path):
    output_path = str(tmp_path / "result")
    assert main(["query", "pivot_macro", dirty_dir, "--output", output_path]) == 0
    assert_same_rows(
        spark.read.parquet(output_path), run_sql(silver_sql.PIVOT_MACRO, dirty_dir)
    )
