"""Register model versions in a workspace."""

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, desc

from rxtract.sources.workspace import Workspace
from rxtract.tracking.records import VERSIONS, append_records, now, read_records
from rxtract.tracking.versions import (
    FIRST_VERSION,
    assign_next_versions,
    parse_version_number,
)


class ModelRegistry:
    """A registry of a workspace's model versions. Each run is registered at most once."""

    def __init__(self, workspace: Workspace):
        self._workspace = workspace

    @property
    def versions(self) -> DataFrame:
        """All versions of all models."""
        return read_records(self._workspace, VERSIONS)

    def import_versions(self, versions_df: DataFrame) -> None:
        """Seed the registry from ``versions_df``, unless the versions table already exists."""
        self._workspace.create_if_missing(VERSIONS, versions_df)

    def register_all(self, models_df: DataFrame) -> None:
        """Assign the next version to each unregistered ``(run_id, model_name, created_at)`` row."""
        self._workspace.append(VERSIONS, assign_next_versions(models_df, self.versions))

    def register(self, model_name: str, run_id: int) -> str:
        """Return the run's version label, registering it as the model's next version if needed."""
        version_label = str(FIRST_VERSION)
        if self._workspace.exists(VERSIONS):
            if existing_version := self.versions.filter(
                col("run_id") == run_id
            ).first():
                return existing_version.model_version
            if latest_version := self.latest(model_name):
                version_label = str(latest_version.number + 1)
        append_records(
            self._workspace, VERSIONS, [(model_name, version_label, run_id, now())]
        )
        return version_label

    def latest(self, model_name: str) -> Row | None:
        """Return ``number`` and ``run_id`` of the model's highest positive version, or None."""
        versions_df = self.versions.filter(col("model_name") == model_name)
        numbered_df = versions_df.select(
            parse_version_number().alias("number"), "run_id"
        )
        return (
            numbered_df.filter(col("number") >= FIRST_VERSION)
            .orderBy(desc("number"))
            .first()
        )
