"""Shared helpers for loading and preparing query inputs."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators.enrichment import CandleMode
from marketlake.plans.ingestion import import_history
from marketlake.plans.runs import Run
from marketlake.plans.transform import TRANSFORM_TASKS, run_transform
from marketlake.session import run_concurrently
from marketlake.sources.dataset import Dataset
from marketlake.sources.lake import Lake
from marketlake.sources.landing import LandingZone
from marketlake.sources.schemas import FEEDS, MARKET
from marketlake.sources.scratch import create_scratch_folder


def read_market_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bronze market history."""
    return Dataset(spark, data_dir).history(MARKET)


def create_landing_zone(dataset: Dataset, feeds: Iterable[str] = FEEDS) -> LandingZone:
    """Create a landing zone containing the dataset's responses as JSON files."""
    landing = LandingZone(
        dataset.spark, create_scratch_folder(dataset.spark, "landing")
    )
    run_concurrently(
        dataset.spark,
        *[partial(landing.land, feed, dataset.responses(feed)) for feed in feeds],
    )
    return landing


def build_scratch_lake(dataset: Dataset, mode: CandleMode) -> Lake:
    """Create a scratch lake with silver and gold tables built from the dataset's bronze history."""
    lake = Lake.scratch(dataset.spark)
    run_transform(Run(lake), dataset.bronze(), dataset.pair_map(), mode)
    return lake


def build_lake_for_update(
    dataset: Dataset, tasks: Collection[str] = TRANSFORM_TASKS
) -> Lake:
    """Create a scratch lake with the bronze history and its downstream tables at one row per snapshot."""
    lake = Lake.scratch(dataset.spark)
    run_concurrently(
        dataset.spark,
        lambda: import_history(Run(lake), dataset.bronze()),
        lambda: run_transform(
            Run(lake), dataset.bronze(), dataset.pair_map(), CandleMode.LATEST, tasks
        ),
    )
    return lake
