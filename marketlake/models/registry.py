"""Model registry that tracks every fitted version, its evaluation metrics, and the serving version."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from typing import TypeVar

from marketlake.sources import files
from marketlake.sources.lake import Lake

Model = TypeVar("Model")


@dataclass(frozen=True)
class ModelRegistry:
    """Stores models, which are dataclasses of plain values, as JSON in ``<lake>/models/<class>/<version>``."""

    lake: Lake

    def save(
        self, model: object, metrics: Mapping[str, float | None] | None = None
    ) -> str:
        """Save a new version without promoting it, and return its name."""
        folder = files.create_unique_folder(
            self.lake.spark, self._folder(type(model)), "version"
        )
        files.write_text(
            self.lake.spark,
            f"{folder}/quality.json",
            json.dumps(dict(metrics or {}), indent=2),
        )
        files.write_text(
            self.lake.spark, f"{folder}/model.json", json.dumps(asdict(model), indent=2)
        )
        return folder.rpartition("/")[2]

    def promote(self, model_cls: type, version: str) -> None:
        """Promote a saved version to serving. Pass an earlier version to roll back."""
        self.load(model_cls, version)
        files.write_text(self.lake.spark, f"{self._folder(model_cls)}/serving", version)

    def release(
        self, model: object, metrics: Mapping[str, float | None] | None = None
    ) -> None:
        """Save a model and promote it to serving."""
        self.promote(type(model), self.save(model, metrics))

    def serving_version(self, model_cls: type) -> str | None:
        return (
            files.read_text(self.lake.spark, f"{self._folder(model_cls)}/serving")
            or None
        )

    def load(self, model_cls: type[Model], version: str | None = None) -> Model:
        """Load a saved version, defaulting to the serving version."""
        return model_cls(**self._read(model_cls, version, "model"))

    def quality(
        self, model_cls: type, version: str | None = None
    ) -> dict[str, float | None]:
        """Return the evaluation metrics of a saved version, defaulting to the serving version."""
        return self._read(model_cls, version, "quality")

    def _read(self, model_cls: type, version: str | None, artifact: str) -> dict:
        version = version or self.serving_version(model_cls)
        text = version and files.read_text(
            self.lake.spark, f"{self._folder(model_cls)}/{version}/{artifact}.json"
        )
        if not text:
            raise LookupError(
                f"{self._folder(model_cls)} has no version {version or 'in service'}"
            )
        return json.loads(text)

    def _folder(self, model_cls: type) -> str:
        return f"{self.lake.root}/models/{model_cls.__name__}"
