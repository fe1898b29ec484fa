"""Versioned model store shared by training and scoring jobs."""

from dataclasses import dataclass
from typing import Generic, NamedTuple, TypeVar

from aerolag.models.categories import CategoryIndexes
from aerolag.models.classifier import DelayClassifier
from aerolag.models.regressor import DelayRegressor
from aerolag.sources.files import FolderSeries
from aerolag.workspace import Workspace

Model = TypeVar("Model", CategoryIndexes, DelayClassifier, DelayRegressor)


class Published(NamedTuple, Generic[Model]):
    model: Model
    version: int
    path: str


@dataclass(frozen=True)
class ModelStore(Generic[Model]):
    """Versioned storage for a model. The highest committed version is current.

    Publishing adds a new version without modifying existing ones, so running scoring jobs are unaffected
    and new jobs never load a partially written model.
    """

    versions: FolderSeries
    kind: type[Model]

    def publish(self, model: Model) -> int:
        return self.versions.commit(model.save)

    def load(self, version: int | None = None) -> Published[Model]:
        """Load the given model version, defaulting to the latest."""
        available_versions = self.versions.numbers()
        target_version = (
            max(available_versions, default=None) if version is None else version
        )
        if target_version not in available_versions:
            raise FileNotFoundError(
                f"No such model under {self.versions.root}; its versions are {available_versions}"
            )
        path = self.versions.path(target_version)
        return Published(
            self.kind.load(self.versions.spark, path), target_version, path
        )


def get_classifier_store(workspace: Workspace) -> ModelStore[DelayClassifier]:
    return ModelStore(
        FolderSeries(workspace.spark, workspace.path("models", "classifier")),
        DelayClassifier,
    )


def get_regressor_store(workspace: Workspace) -> ModelStore[DelayRegressor]:
    return ModelStore(
        FolderSeries(workspace.spark, workspace.path("models", "regressor")),
        DelayRegressor,
    )


def get_index_store(workspace: Workspace) -> ModelStore[CategoryIndexes]:
    """Return the store for standalone category indexes, used to encode rows for external tools."""
    return ModelStore(
        FolderSeries(workspace.spark, workspace.path("models", "categories")),
        CategoryIndexes,
    )
