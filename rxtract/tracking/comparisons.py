"""Log and compare model and stored baseline scores on the same rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from rxtract.names import BASELINE_RUN, STORED_PREDICTION_COL
from rxtract.operators.scoring import with_scores
from rxtract.session import map_concurrently
from rxtract.tracking.runs import PARAM
from rxtract.tracking.tracker import (
    EVALUATION_LOG_KEYS,
    Tracker,
    evaluation,
    build_param_entries,
)

STORED_BASELINE_RUN = "stored_baseline"


def log_against_stored_baseline(
    tracker: Tracker,
    experiment: str,
    run_name: str,
    results_df: DataFrame,
    prediction_col: Column,
    model_version: int | None = None,
) -> DataFrame:
    """Score the stored and new predictions, log both, and compare the logged metrics.

    The stored predictions cover different rows than the experiment's ``baseline`` run, so they are
    logged to a separate run, ``stored_baseline``. The returned comparison labels them
    ``baseline``.
    """
    baseline_run_id, model_run_id = tracker.open_runs(
        experiment, STORED_BASELINE_RUN, run_name
    )
    scored_dfs = [
        with_scores(results_df, STORED_PREDICTION_COL),
        with_scores(results_df, prediction_col),
    ]
    baseline_entries, model_entries = map_concurrently(
        results_df.sparkSession, evaluation, scored_dfs
    )
    tracker.log(
        {
            baseline_run_id: baseline_entries,
            model_run_id: model_entries
            + build_param_entries(model_version=model_version),
        }
    )
    is_baseline = col("run_id") == baseline_run_id

    def compute_gain(score_col: str) -> Column:
        baseline_score = F.max(when(is_baseline, col(score_col)))
        return col(score_col) - baseline_score.over(Window.partitionBy("experiment"))

    runs_df = tracker.search(
        experiment, model_version=(PARAM, "model_version"), **EVALUATION_LOG_KEYS
    )
    return runs_df.filter(col("run_id").isin(baseline_run_id, model_run_id)).select(
        when(is_baseline, BASELINE_RUN).otherwise(col("run_name")).alias("run_name"),
        col("model_version").cast("int"),
        col("example_count").cast("bigint").alias("row_count"),
        "macro_precision",
        "macro_recall",
        compute_gain("macro_precision").alias("precision_gain"),
        compute_gain("macro_recall").alias("recall_gain"),
    )
