"""Command-line interface with one subcommand per job, for use with a scheduler or ``spark-submit``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from marketlake.models import retraining
from marketlake.models.classifier import AnomalyClassifier
from marketlake.models.detector import SurgeDetector
from marketlake.models.drift import daily_drift
from marketlake.models.evaluation import latest_date
from marketlake.models.forecast import VolumeForecast
from marketlake.models.registry import ModelRegistry
from marketlake.operators import parsing
from marketlake.operators.enrichment import CandleMode
from marketlake.plans import incremental, ingestion, live, scoring, transform
from marketlake.plans.dashboard import get_latest_poll_time, refresh_dashboard
from marketlake.plans.maintenance import compact_bronze
from marketlake.plans.quarantine import replay_mapped_series
from marketlake.plans.runs import Run
from marketlake.queries import models
from marketlake.queries.listing import discover_queries
from marketlake.session import build_session
from marketlake.sources import lookups
from marketlake.sources.dataset import Dataset
from marketlake.sources.lake import Lake
from marketlake.sources.landing import LandingZone
from marketlake.sources.schemas import CANDLE, FEEDS, MACRO, MARKET
from marketlake.streaming import jobs

STREAM_JOBS = (
    "bronze",
    "silver",
    "candles",
    "macro",
    "bars",
    "features",
    "alerts",
    "matches",
    "scores",
)

_MAX_DISPLAY_ROWS = 200
_TRAINERS = {
    SurgeDetector: models.anomaly_detector,
    AnomalyClassifier: models.anomaly_classifier,
    VolumeForecast: models.expected_volume_forecast,
}


class Commands:
    """Subcommand handlers. Each method may return an exit code; ``None`` means success."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self.spark = spark
        self.options = options

    def import_history(self) -> None:
        """Append exported bronze history to the lake."""
        ingestion.import_history(
            self._run, Dataset(self.spark, self.options.data_dir).bronze()
        )

    def ingest(self) -> None:
        """Load newly landed responses into bronze, and quarantine those that can't be loaded."""
        ingestion.run_ingestion(
            self._run,
            self._landing,
            self._series_map,
            self.options.feeds,
            self.options.reread,
        )

    def replay_quarantine(self) -> None:
        """Replay quarantined macro responses whose series is now mapped, and mark them as resolved."""
        print(
            f"replayed {replay_mapped_series(self._lake, self._series_map)} responses"
        )

    def transform(self) -> None:
        """Rebuild silver from bronze, and gold from silver."""
        transform.run_transform(
            self._run,
            ingestion.stored_bronze(self._lake),
            self._pair_map,
            self.options.candles,
        )

    def check(self) -> int:
        """Run the acceptance checks. Exit with code 1 if any check fails."""
        transform.check_tables(self._lake, ingestion.stored_bronze(self._lake))
        return self._report_checks()

    def refresh(self) -> int:
        """Run ingest, transform and check in order."""
        transform.run_refresh(
            self._run,
            self._landing,
            self._pair_map,
            self._series_map,
            self.options.candles,
        )
        return self._report_checks()

    def update(self) -> None:
        """Incrementally load new responses and rewrite only the affected silver and gold dates."""
        incremental.run_update(
            self._lake, self._landing, self._pair_map, self._series_map
        )
        self._lake.update_log.read().orderBy("run_no", ascending=False).show(
            len(FEEDS) + 1
        )

    def live(self) -> int:
        """Stream landed responses through bronze, silver and gold to the dashboard. Run the checks on completion."""
        streams = {feed: self._landing.stream(feed) for feed in FEEDS}
        jobs.await_all(
            [
                jobs.feed_dashboard(
                    self._lake,
                    streams,
                    self._pair_map,
                    self._series_map,
                    self.options.every,
                )
            ]
        )
        return self.check()

    def roll_back(self) -> None:
        """Roll back silver or gold to the version before the last rebuild."""
        for name in self.options.tables:
            getattr(self._lake, name).roll_back()

    def backfill(self) -> None:
        """Recompute a range of gold dates from silver."""
        incremental.backfill_gold(
            self._lake.gold,
            self._lake.silver.read(),
            self.options.first,
            self.options.last,
        )

    def dashboard(self) -> None:
        """Publish the dashboard's four datasets."""
        print(
            f"published as of {refresh_dashboard(self._lake, self.options.as_of).isoformat()}"
        )

    def compact(self) -> None:
        """Compact bronze date partitions and remove duplicate rows from repeated appends."""
        compact_bronze(self._lake, self.options.dates).groupBy("source").sum(
            "rows_before", "rows_after"
        ).show()
        print(f"each date is reported in {self._lake.compaction_report.identifier}")

    def train(self) -> None:
        """Train the detector, classifier and forecast models on exported history, and promote them to production."""
        for model_class, train_and_promote in _TRAINERS.items():
            train_and_promote(self.spark, self.options.data_dir, self._lake)
            print(
                f"{model_class.__name__}: {ModelRegistry(self._lake).quality(model_class)}"
            )

    def classify(self) -> None:
        """Score new gold snapshots with the production classifier and store their anomaly probabilities."""
        scoring.classify_gold(self._lake, self.options.dates)

    def drift(self) -> None:
        """Store and show gold feature drift for each of the last 14 days, using all earlier days as the baseline."""
        gold = self._lake.gold
        report = self._lake.feature_drift
        report.replace(
            daily_drift(
                gold.read(), self.options.run_date or get_latest_poll_time(gold).date()
            )
        )
        report.read().orderBy("feature", "ingestion_date").show(_MAX_DISPLAY_ROWS)

    def retrain(self) -> None:
        """Retrain the anomaly classifier on gold, and promote it if it outperforms the production model."""
        gold = self._lake.gold.read()
        labels = Dataset(self.spark, self.options.data_dir).labels()
        retraining.retrain(
            self._lake, gold, labels, self.options.run_date or latest_date(gold)
        )
        self._lake.model_runs.read().orderBy("run_date", ascending=False).show(
            _MAX_DISPLAY_ROWS, truncate=False
        )

    def prepare_scores(self) -> None:
        """Fit the distance model on exported history for the "scores" streaming job."""
        scoring.prepare_scoring(
            self._lake, Dataset(self.spark, self.options.data_dir).history(MARKET)
        )

    def stream(self) -> None:
        """Run streaming jobs that update tables from the landing zone, resuming from their checkpoints."""
        lake = self._lake
        landing = self._landing
        interval = self.options.every
        load_lookups = live.make_bronze_lookup_loader(lake, self._pair_map)

        def read_feed(feed: str) -> DataFrame:
            return parsing.get_valid_rows(
                parsing.parse(feed, landing.stream(feed), self._series_map)
            )

        launchers = {
            "bronze": lambda: jobs.ingest_bronze(
                lake,
                {feed: landing.stream(feed) for feed in FEEDS},
                self._series_map,
                interval,
            ),
            "silver": lambda: [
                jobs.enrich_silver(lake, read_feed(MARKET), load_lookups, interval)
            ],
            "candles": lambda: [
                jobs.maintain_candles(lake, landing.stream(CANDLE), interval)
            ],
            "macro": lambda: [
                jobs.maintain_macro_daily(lake, read_feed(MACRO), interval)
            ],
            "bars": lambda: [
                jobs.maintain_price_bars(lake, read_feed(MARKET), interval)
            ],
            "features": lambda: [
                jobs.maintain_features(lake, read_feed(MARKET), load_lookups, interval)
            ],
            "alerts": lambda: [jobs.raise_alerts(lake, read_feed(MARKET), interval)],
            "matches": lambda: [
                jobs.match_candles(
                    lake, read_feed(MARKET), read_feed(CANDLE), self._pair_map, interval
                )
            ],
            "scores": lambda: [
                jobs.score_anomalies(lake, landing.stream(MARKET), interval)
            ],
        }
        # The features job also appends to silver, and each table supports only one writer.
        selected_jobs = [
            job
            for job in self.options.jobs
            if job != "silver" or "features" not in self.options.jobs
        ]
        jobs.await_all([query for job in selected_jobs for query in launchers[job]()])

    def query(self) -> None:
        """Run a predefined query on a directory of exported tables."""
        result_df = discover_queries()[self.options.name](
            self.spark, self.options.data_dir
        )
        if self.options.output:
            result_df.write.parquet(self.options.output)
        else:
            result_df.show(truncate=False)

    def _report_checks(self) -> int:
        results = self._lake.check_results.read()
        results.orderBy("check_name").show(truncate=False)
        return 0 if results.filter("NOT passed").isEmpty() else 1

    @cached_property
    def _lake(self) -> Lake:
        return Lake(self.spark, self.options.lake, self.options.prefix)

    @cached_property
    def _run(self) -> Run:
        return Run(self._lake, self.options.run_id)

    @cached_property
    def _landing(self) -> LandingZone:
        return LandingZone(self.spark, self.options.landing)

    @cached_property
    def _pair_map(self) -> DataFrame:
        return lookups.pair_map(self.spark, self.options.pair_map)

    @cached_property
    def _series_map(self) -> DataFrame:
        return lookups.series_map(self.spark, self.options.series_map)


_ARGUMENTS = {
    "lake": {"help": "root folder of the lake"},
    "landing": {
        "help": "folder with the landed responses, in market/, candle/ and macro/"
    },
    "data_dir": {"help": "folder of exported Parquet tables"},
    "name": {
        "choices": sorted(discover_queries()),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "jobs": {
        "choices": STREAM_JOBS,
        "nargs": "+",
        "help": "the jobs to run side by side",
    },
    "tables": {
        "choices": transform.TRANSFORM_TASKS,
        "nargs": "+",
        "help": "the tables to roll back",
    },
    "first": {"type": date.fromisoformat, "help": "first date, as 2026-01-31"},
    "last": {"type": date.fromisoformat, "help": "last date, included"},
    "--prefix": {
        "default": "",
        "help": "prefix of the names of the lake's three databases",
    },
    "--run-id": {
        "help": "name of the run; a restart under the same name skips the steps that are done"
    },
    "--feeds": {
        "choices": FEEDS,
        "nargs": "+",
        "default": FEEDS,
        "help": "the feeds to load (default: all)",
    },
    "--reread": {
        "action": "store_true",
        "help": "parse all landed responses again, and load what bronze lacks",
    },
    "--candles": {
        "type": CandleMode,
        "choices": list(CandleMode),
        "default": CandleMode.ALL,
        "help": "attach all candles polled on a snapshot's day (default), or only the latest",
    },
    "--pair-map": {
        "default": lookups.DEFAULT_PAIRS,
        "help": "Parquet table of symbol and coin_id",
    },
    "--series-map": {
        "default": lookups.DEFAULT_SERIES,
        "help": "Parquet table of series_id and indicator",
    },
    "--as-of": {
        "type": datetime.fromisoformat,
        "help": "the instant to show, in UTC (default: the latest poll)",
    },
    "--dates": {
        "type": date.fromisoformat,
        "nargs": "+",
        "help": "the dates to work on (default: all that are due)",
    },
    "--run-date": {
        "type": date.fromisoformat,
        "help": "the last date to look at (default: the latest)",
    },
    "--every": {
        "help": 'trigger interval, such as "1 minute" (default: work off what has landed, then end)'
    },
    "--output": {
        "help": "new folder to write the result to, instead of showing its first rows"
    },
}
_LAKE = ("lake", "--prefix")
_LOOKUPS = ("--pair-map", "--series-map")
_COMMANDS: dict[Callable, Sequence[str]] = {
    Commands.import_history: (*_LAKE, "data_dir", "--run-id"),
    Commands.ingest: (
        *_LAKE,
        "landing",
        "--feeds",
        "--reread",
        "--series-map",
        "--run-id",
    ),
    Commands.replay_quarantine: (*_LAKE, "--series-map"),
    Commands.transform: (*_LAKE, "--candles", "--pair-map", "--run-id"),
    Commands.check: _LAKE,
    Commands.refresh: (*_LAKE, "landing", "--candles", *_LOOKUPS, "--run-id"),
    Commands.update: (*_LAKE, "landing", *_LOOKUPS),
    Commands.live: (*_LAKE, "landing", "--every", *_LOOKUPS),
    Commands.roll_back: (*_LAKE, "tables"),
    Commands.backfill: (*_LAKE, "first", "last"),
    Commands.dashboard: (*_LAKE, "--as-of"),
    Commands.compact: (*_LAKE, "--dates"),
    Commands.train: (*_LAKE, "data_dir"),
    Commands.classify: (*_LAKE, "--dates"),
    Commands.drift: (*_LAKE, "--run-date"),
    Commands.retrain: (*_LAKE, "data_dir", "--run-date"),
    Commands.prepare_scores: (*_LAKE, "data_dir"),
    Commands.stream: (*_LAKE, "landing", "jobs", "--every", *_LOOKUPS),
    Commands.query: ("name", "data_dir", "--output"),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code."""
    parser = argparse.ArgumentParser(
        prog="marketlake", description="Jobs for a lake of market and macro data."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for method, arg_names in _COMMANDS.items():
        subparser = subparsers.add_parser(
            method.__name__.replace("_", "-"), help=method.__doc__
        )
        subparser.set_defaults(method=method)
        for name in arg_names:
            subparser.add_argument(name, **_ARGUMENTS[name])
    options = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("marketlake").setLevel(logging.INFO)
    return options.method(Commands(build_session(), options)) or 0
