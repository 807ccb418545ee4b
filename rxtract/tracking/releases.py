"""Versioned lexicon storage and endpoint deployment."""

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col

from rxtract.models import lexicon
from rxtract.sources.local import create_local_df
from rxtract.sources.workspace import Workspace
from rxtract.tracking.registry import ModelRegistry

LEXICON_MODEL = "drug_lexicon"
SERVED_VERSIONS = "served_versions"

_SERVED_SCHEMA = "endpoint_name string, model_name string, served_version int"


class LexiconReleases:
    """Manages the lexicon versions in a workspace. Saved versions are immutable."""

    def __init__(self, workspace: Workspace):
        self._workspace = workspace
        self._registry = ModelRegistry(workspace)

    def fit(self, model_name: str, run_id: int, examples: DataFrame) -> int:
        """Idempotently fit, save and register the run's lexicon, and return its version."""
        self._workspace.create_if_missing(f"lexicon_{run_id}", lexicon.fit(examples))
        return int(self._registry.register(model_name, run_id))

    def latest(self, model_name: str) -> int | None:
        """Return the model's highest version number, or None if it has no versions."""
        version = self._registry.latest(model_name)
        return version.number if version else None

    def load(self, model_name: str, version: int) -> DataFrame:
        """Load the lexicon registered under the given model name and version."""
        condition = (col("model_name") == model_name) & (
            col("model_version") == str(version)
        )
        version_row = self._registry.versions.filter(condition).first()
        if version_row is None:
            raise LookupError(f"{model_name!r} has no version {version}")
        return self._workspace.read(f"lexicon_{version_row.run_id}")

    def deploy(
        self, endpoint: str, model_name: str, force_update: bool = False
    ) -> None:
        """Deploy the latest model version. Updating an existing endpoint needs ``force_update``."""
        if self.served(endpoint) and not force_update:
            return
        version = self.latest(model_name)
        if version is None:
            raise LookupError(f"{model_name!r} has no version")
        deployment = create_local_df(
            self._workspace.spark, [(endpoint, model_name, version)], _SERVED_SCHEMA
        )
        other_endpoints = self._endpoints().filter(col("endpoint_name") != endpoint)
        self._workspace.overwrite(
            SERVED_VERSIONS, other_endpoints.unionByName(deployment).coalesce(1)
        )

    def served(self, endpoint: str) -> Row | None:
        """Return the endpoint's ``model_name`` and ``served_version``, or None if not deployed."""
        return self._endpoints().filter(col("endpoint_name") == endpoint).first()

    def _endpoints(self) -> DataFrame:
        if self._workspace.exists(SERVED_VERSIONS):
            return self._workspace.read(SERVED_VERSIONS)
        return create_local_df(self._workspace.spark, [], _SERVED_SCHEMA)
