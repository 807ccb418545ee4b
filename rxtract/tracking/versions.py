"""Model version numbering, score trends and endpoint deployment planning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    lit,
    regexp_extract,
    struct,
    when,
)

from rxtract.functions.text import sanitize_identifier
from rxtract.relational.joins import join_skewed
from rxtract.relational.ordering import with_lag, with_rank
from rxtract.tracking.events import compute_run_statuses
from rxtract.tracking.runs import SCORES, is_active, run_values

# Name prefix shared by all fine-tuned models.
TUNED_MODEL_PREFIX = "drug_extraction_ft_"
FIRST_VERSION = 1

# Allow at most 18 digits so the value always fits in a bigint.
_INTEGER_LABEL_PATTERN = r"\A *([+-]?[0-9]{1,18}) *\z"


def parse_version_number(label: Column | str = "model_version") -> Column:
    """Parse a version label as an integer, returning null for labels such as ``v3`` or ``2.0``."""
    return regexp_extract(label, _INTEGER_LABEL_PATTERN, 1).try_cast("bigint")


def tuned_model_name(schema: Column | str, base_model: Column | str) -> Column:
    """Build the registry name for a model fine-tuned from ``base_model``."""
    return concat(
        schema, lit(f".{TUNED_MODEL_PREFIX}"), sanitize_identifier(base_model)
    )


def get_latest_versions(versions: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Return the latest version (at least 1) and label counts per registered or served model."""
    labels = versions.select("model_name", "model_version").unionByName(
        endpoints.select("model_name"), allowMissingColumns=True
    )
    return (
        labels.withColumn("number", parse_version_number())
        .groupBy("model_name")
        .agg(
            greatest(F.max("number"), lit(FIRST_VERSION)).alias("latest_version"),
            count("number").alias("version_count"),
            (count("model_version") - count("number")).alias("ignored_count"),
        )
    )


def get_completed_models(runs: DataFrame, events: DataFrame) -> DataFrame:
    """Return ``run_id``, ``model_name`` and ``created_at`` for active, completed training runs."""
    model_name = tuned_model_name("model_schema", "base_model").alias("model_name")
    training_runs = runs.filter(is_active()).dropna(
        subset=["model_schema", "base_model"]
    )
    completed_runs = compute_run_statuses(events).filter(col("status") == "completed")
    return training_runs.join(completed_runs, "run_id").select(
        "run_id", model_name, col("last_event_time").alias("created_at")
    )


def assign_next_versions(models: DataFrame, versions: DataFrame) -> DataFrame:
    """Build registry rows for unregistered ``models``, assigning versions in creation order."""
    unregistered = models.join(
        versions.select("run_id").distinct(), "run_id", "left_anti"
    )
    ranked = with_rank(unregistered, ["model_name"], ["created_at", "run_id"], "rank")
    max_versions = versions.groupBy("model_name").agg(
        F.max(parse_version_number()).alias("taken")
    )
    next_version = greatest("taken", lit(FIRST_VERSION - 1)) + col("rank")
    return join_skewed(ranked, max_versions, "model_name", "run_id", "left").select(
        "model_name",
        next_version.cast("string").alias("model_version"),
        "run_id",
        "created_at",
    )


def build_deployment_plan(versions: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Choose ``create``, ``keep`` or ``update`` per endpoint, with and without ``force_update``."""
    latest = col("latest_version")
    served = col("served_version")
    action = (
        when(col("endpoint_name").isNull(), "create")
        .when(col("force_update") & ~served.eqNullSafe(latest), "update")
        .otherwise("keep")
    )
    return (
        get_latest_versions(versions, endpoints)
        .join(endpoints, "model_name", "left")
        .withColumn("force_update", explode(lit([False, True])))
        .withColumn("action", action)
        .select(
            "force_update",
            coalesce("endpoint_name", "model_name").alias("endpoint_name"),
            "model_name",
            "action",
            when(col("action") == "keep", served)
            .otherwise(latest)
            .alias("served_version"),
        )
    )


def compute_score_trend(versions: DataFrame, logs: DataFrame) -> DataFrame:
    """Compute precision and recall changes between consecutive scored versions of each model."""
    numeric_versions = versions.select(
        "model_name", "model_version", "run_id", parse_version_number().alias("number")
    ).dropna()
    version_key = struct("model_name", "model_version")
    scored = join_skewed(
        numeric_versions, run_values(logs, **SCORES).dropna(), "run_id", version_key
    )
    lagged = with_lag(
        scored,
        ["model_name"],
        ["number", "model_version"],
        ["model_version", *SCORES],
        "previous",
    )
    precision_change = col("run_precision") - col("previous.run_precision")
    recall_change = col("run_recall") - col("previous.run_recall")
    return lagged.select(
        "model_name",
        "model_version",
        "run_id",
        *SCORES,
        col("previous.model_version").alias("previous_version"),
        precision_change.alias("precision_change"),
        recall_change.alias("recall_change"),
        ((precision_change < 0) | (recall_change < 0))
        .eqNullSafe(True)
        .alias("regressed"),
    )


def count_model_name_sources(runs: DataFrame) -> DataFrame:
    """Count the runs and base model spellings that map to each fine-tuned model name."""
    model_name = tuned_model_name("model_schema", "base_model").alias("model_name")
    training_runs = runs.filter(is_active()).dropna(
        subset=["model_schema", "base_model"]
    )
    spelling_counts = training_runs.groupBy("model_schema", "base_model").count()
    return spelling_counts.groupBy(model_name).agg(
        F.sum("count").alias("run_count"),
        count("*").alias("spelling_count"),
        F.min(struct(-col("count"), "base_model"))["base_model"].alias(
            "usual_spelling"
        ),
    )
