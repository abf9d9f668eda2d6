"""Publishes the dashboard datasets as small tables, so that dashboard queries never read gold."""

from __future__ import annotations

from datetime import UTC, datetime
from functools import partial

from marketlake.operators import panels
from marketlake.session import run_concurrently
from marketlake.sources.lake import Lake
from marketlake.sources.table import Table

DATASETS = {
    "price_tracker": panels.price_tracker,
    "volume_spikes": panels.volume_spikes,
    "mcap_dominance": panels.dominance,
    "spike_alerts": panels.spike_alerts,
}


def refresh_dashboard(lake: Lake, as_of: datetime | None = None) -> datetime:
    """Overwrite the four datasets with their state at ``as_of`` (default: gold's latest poll) and return that time."""
    as_of = as_of or get_latest_poll_time(lake.gold)
    gold = lake.gold.read()
    writes = [
        partial(lake.dashboard(name).replace, panel(gold, as_of))
        for name, panel in DATASETS.items()
    ]
    run_concurrently(lake.spark, *writes)
    return panels.in_utc(as_of)


def get_latest_poll_time(gold: Table) -> datetime:
    """Return the latest poll time in the last non-empty date partition, or the current time if the table is empty."""
    non_empty_partitions = (
        df for day in reversed(gold.dates()) if not (df := gold.read([day])).isEmpty()
    )
    return next(map(panels.latest_instant, non_empty_partitions), datetime.now(UTC))
