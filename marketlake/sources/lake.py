"""Central registry of the tables that the jobs maintain."""

from __future__ import annotations

import re
import uuid
from urllib.parse import unquote

from pyspark.sql import SparkSession

from marketlake.session import apply_defaults
from marketlake.sources import files
from marketlake.sources.scratch import create_scratch_folder
from marketlake.sources.table import Table

_LAYERS = ("bronze", "silver", "gold")


class Lake:
    """The databases ``<prefix>bronze``, ``<prefix>silver`` and ``<prefix>gold``, stored under ``root``.

    Lakes that share a catalog need different prefixes.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        if not re.fullmatch(r"\w*", prefix, re.ASCII):
            raise ValueError(
                f"a prefix consists of letters, digits and underscores, not {prefix!r}"
            )
        self.spark = apply_defaults(spark)
        self.root = files.qualify_path(spark, str(root))
        self.prefix = prefix
        self._refuse_foreign_databases()

        self.compaction_report = self._table("bronze", "compaction_report", None)

        self.silver = self._table("silver", "enriched")
        self.current_candles = self._table("silver", "current_candles", "open_date")
        self.candle_matches = self._table("silver", "candle_matches")
        self.price_bars = self._table("silver", "price_bars")
        self.observations = self._table("silver", "observations", "year_start")
        self.macro_daily = self._table("silver", "macro_daily", "year_start")
        self.macro_revisions = self._table("silver", "macro_revisions", None)
        self.update_log = self._table("silver", "update_log", None)

        self.gold = self._table("gold", "features")
        self.spike_alerts = self._table("gold", "spike_alerts")
        self.anomaly_scores = self._table("gold", "anomaly_scores")
        self.anomaly_probabilities = self._table("gold", "anomaly_probabilities")
        self.daily_summary = self._table("gold", "daily_summary", None)
        self.check_results = self._table("gold", "check_results", None)
        self.feature_drift = self._table("gold", "feature_drift", None)
        self.model_runs = self._table("gold", "model_runs", None)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lake:
        """Create an empty lake in the session's checkpoint folder. The lake is deleted when the application exits."""
        return cls(
            spark,
            create_scratch_folder(spark, "lake"),
            f"lake_{uuid.uuid4().hex[:12]}_",
        )

    def bronze(self, feed: str) -> Table:
        """Return the bronze table that holds every row ingested from a feed."""
        return self._table("bronze", feed)

    def quarantine(self, feed: str) -> Table:
        """Return the table of a feed's rejected responses and elements, with their raw text."""
        return self._table("bronze", f"{feed}_rejected")

    def state(self, name: str, date_column: str | None = "ingestion_date") -> Table:
        """Return an internal state table in which a job tracks the data it has processed."""
        return self._table("silver", f"state_{name}", date_column)

    def dashboard(self, dataset: str) -> Table:
        """Return the table for a dashboard dataset."""
        return self._table("gold", f"dashboard_{dataset}", None)

    def _table(
        self, layer: str, name: str, date_column: str | None = "ingestion_date"
    ) -> Table:
        return Table(
            self.spark, self.prefix + layer, name, f"{self.root}/{layer}", date_column
        )

    def _refuse_foreign_databases(self) -> None:
        catalog = self.spark.catalog
        for layer in _LAYERS:
            database = self.prefix + layer
            if catalog.databaseExists(database):
                location = catalog.getDatabase(database).locationUri
                if f"{self.root}/{layer}" not in (location, unquote(location)):
                    raise ValueError(
                        f"database {database} lives in {location}; choose another prefix"
                    )
