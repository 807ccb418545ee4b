"""Jobs for the model registry."""

from pyspark.sql import DataFrame, SparkSession

from rxtract.sources.dataset import Dataset
from rxtract.sources.workspace import Workspace
from rxtract.tracking import versions
from rxtract.tracking.registry import ModelRegistry


def latest_model_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the latest version of every registered or served model, comparing labels numerically."""
    dataset = Dataset(spark, data_dir)
    return versions.get_latest_versions(
        dataset.table("model_versions"), dataset.endpoints
    )


def register_model_versions(
    spark: SparkSession, data_dir: str, *, namespace: str | None = None
) -> DataFrame:
    """Register every completed, unregistered training run as the next version of its model.

    The versions are appended to the namespace's copy of the registry. Returns the versions in that
    copy that have a run ID and are not in the input table.
    """
    dataset = Dataset(spark, data_dir)
    registry = ModelRegistry(Workspace(spark, namespace))
    input_versions_df = dataset.table("model_versions")
    registry.import_versions(input_versions_df)
    registry.register_all(
        versions.get_completed_models(
            dataset.table("experiment_runs"), dataset.table("run_events")
        )
    )
    run_versions_df = registry.versions.dropna(subset="run_id")
    return run_versions_df.join(
        input_versions_df, ["run_id", "model_name", "model_version"], "left_anti"
    )


def plan_endpoint_deployments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan whether each model's endpoint is created, kept or updated to the latest version.

    Returns the plans with and without ``force_update``; without it, no existing endpoint changes.
    """
    dataset = Dataset(spark, data_dir)
    return versions.build_deployment_plan(
        dataset.table("model_versions"), dataset.endpoints
    )


def model_version_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model version's scores with those of the previous version."""
    dataset = Dataset(spark, data_dir)
    return versions.compute_score_trend(
        dataset.table("model_versions"), dataset.table("run_logs")
    )


def model_name_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which base model name variants map to the same registered model."""
    return versions.count_model_name_sources(
        Dataset(spark, data_dir).table("experiment_runs")
    )
