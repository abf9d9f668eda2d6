"""Persistent tracking of completed steps and pending partitions, so that an interrupted run can resume."""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date

from marketlake.sources import files
from marketlake.sources.lake import Lake
from marketlake.sources.table import Table

log = logging.getLogger(__name__)


class Run:
    """A single run of a job. Pass the same ``run_id`` to resume it; without one, every step runs."""

    def __init__(self, lake: Lake, run_id: str | None = None):
        self.lake = lake
        self.run_id = run_id or uuid.uuid4().hex
        if not re.fullmatch(r"\w[\w.-]*", self.run_id):
            raise ValueError(
                f"a run id consists of letters, digits, dots and dashes, not {run_id!r}"
            )

    def step(self, name: str, action: Callable[[], object]) -> None:
        """Run a step unless this run has completed it. ``action`` must be safe to retry after a partial failure."""
        marker_path = f"{self.lake.root}/_runs/{self.run_id}/{name}.done"
        if files.exists(self.lake.spark, marker_path):
            log.info("run %s: %s is done already", self.run_id, name)
            return
        log.info("run %s: starting %s", self.run_id, name)
        action()
        files.write_text(self.lake.spark, marker_path, "")


@dataclass(frozen=True)
class Backlog:
    """Tracks a table's stale date partitions until they are rewritten."""

    table: Table

    def dates(self) -> list[date]:
        text = files.read_text(self.table.spark, self.table.note("backlog")) or ""
        return [date.fromisoformat(day) for day in text.split()]

    def add(self, dates: Iterable[date]) -> list[date]:
        """Add dates to the backlog and return all pending dates, sorted, including any from earlier runs."""
        pending = sorted({*self.dates(), *dates})
        files.write_text(
            self.table.spark,
            self.table.note("backlog"),
            "\n".join(day.isoformat() for day in pending),
        )
        return pending

    def clear(self) -> None:
        files.write_text(self.table.spark, self.table.note("backlog"), "")
