"""Loss curves of training runs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_min,
    array_position,
    col,
    collect_list,
    count,
    element_at,
    expr,
    floor,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from rxtract.functions.metrics import finite_or_null
from rxtract.relational.joins import with_group_aggregates
from rxtract.relational.ordering import integer_block
from rxtract.relational.rows import get_latest_per_key
from rxtract.tracking.runs import METRIC, WRITE_ORDER

TRAIN_LOSS, EVAL_LOSS = "train_loss", "eval_loss"
CURVE_KEY = ["run_id", "log_key"]
STEPS_PER_SEGMENT = 32


def filter_loss_logs(logs_df: DataFrame, *loss_keys: str) -> DataFrame:
    """Return the metric log rows that match ``loss_keys`` and have a non-null step."""
    is_loss = (col("log_kind") == METRIC) & col("log_key").isin(*loss_keys)
    loss_logs_df = logs_df.filter(is_loss & col("step").isNotNull())
    return loss_logs_df.select(*CURVE_KEY, "step", *WRITE_ORDER, "value_num")


def get_latest_loss_per_step(loss_logs_df: DataFrame) -> DataFrame:
    """Return the latest :func:`filter_loss_logs` row for each step of each curve."""
    return get_latest_per_key(loss_logs_df, [*CURVE_KEY, "step"], WRITE_ORDER)


def aggregate_curve_segments(loss_logs_df: DataFrame) -> DataFrame:
    """Compute the step count, last step and best step of each curve segment (``stretch``).

    Accepts batch or streaming output of :func:`filter_loss_logs`. Logging a step again may overwrite
    the best value, so the aggregate has one slot per step that holds its latest entry.
    """
    segment = floor(col("step") / STEPS_PER_SEGMENT).alias("stretch")
    log_entry = struct(*WRITE_ORDER, finite_or_null("value_num").alias("loss"), "step")
    slots_sql = ", ".join(
        f"max(if(slot = {slot}, write, NULL))" for slot in range(STEPS_PER_SEGMENT)
    )
    finite_entries = F.filter("standing", lambda entry: entry["loss"].isNotNull())
    best_entry = array_min(
        transform(finite_entries, lambda entry: entry.dropFields(*WRITE_ORDER))
    )
    last_entry = element_at("standing", -1)
    return (
        loss_logs_df.withColumns(
            {"write": log_entry, "slot": pmod("step", lit(STEPS_PER_SEGMENT))}
        )
        .groupBy(*CURVE_KEY, segment)
        .agg(array_compact(expr(f"array({slots_sql})")).alias("standing"))
        .select(
            *CURVE_KEY,
            "stretch",
            size("standing").alias("step_count"),
            last_entry["step"].alias("last_step"),
            last_entry["loss"].alias("last_loss"),
            best_entry["step"].alias("best_step"),
            best_entry["loss"].alias("best_loss"),
        )
    )


def find_plateaus(logs_df: DataFrame, tolerance: float) -> DataFrame:
    """Find each run's first step with an evaluation loss within ``tolerance`` of its minimum.

    Curves are processed in blocks of consecutive steps, so long curves are distributed over tasks.
    """
    curves_df = (
        get_latest_loss_per_step(filter_loss_logs(logs_df, EVAL_LOSS))
        .select("run_id", "step", finite_or_null("value_num").alias("loss"))
        .filter(col("loss").isNotNull())
    )
    steps_df = with_group_aggregates(
        curves_df, ["run_id"], integer_block("step"), lowest=(F.min, "loss")
    )
    step_within_tolerance = when(col("loss") <= col("lowest") + tolerance, col("step"))
    blocks_df = (
        steps_df.groupBy("run_id", "piece")
        .agg(
            count("*").alias("size"),
            F.min(struct("loss", "step")).alias("best"),
            F.max(struct("step", "loss")).alias("last"),
            F.min(step_within_tolerance).alias("level_step"),
            sort_array(collect_list("step")).alias("steps"),
        )
        .withColumn(
            "after_level", col("size") - array_position("steps", col("level_step"))
        )
        .drop("steps")
        .withColumn(
            "plateau_step", F.min("level_step").over(Window.partitionBy("run_id"))
        )
    )
    steps_after_plateau = when(
        col("level_step") == col("plateau_step"), col("after_level")
    ).when(col("last.step") > col("plateau_step"), col("size"))
    best_entry = F.min("best")
    last_entry = F.max("last")
    return blocks_df.groupBy("run_id").agg(
        F.sum("size").cast("int").alias("step_count"),
        best_entry["step"].alias("best_step"),
        best_entry["loss"].alias("best_loss"),
        last_entry["step"].alias("last_step"),
        last_entry["loss"].alias("last_loss"),
        F.min("plateau_step").alias("plateau_step"),
        F.sum(steps_after_plateau).cast("int").alias("steps_after_plateau"),
    )
