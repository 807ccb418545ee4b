"""Streaming jobs that keep model scores up to date."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, size, try_divide, when

from rxtract.functions.times import to_utc_date
from rxtract.names import STANDARD_PROMPT, GROUND_TRUTH_COL
from rxtract.operators.predictions import (
    PREDICTION_KEY,
    REPLY_ORDER,
    only_latest,
    scored_predictions,
    is_successful,
    with_model_kind,
    with_prediction,
)
from rxtract.operators.scoring import compute_macro_scores, with_scores
from rxtract.relational.joins import join_lookup
from rxtract.sources.partitioned import NUM_PARTITIONS, PartitionedTable
from rxtract.sources.workspace import Workspace
from rxtract.streaming.deliveries import deduplicate_stream
from rxtract.streaming.running import StreamJob
from rxtract.streaming.sinks import UpsertSink

RUNNING_SCORES = "running_scores"

_SCORES = ("precision", "recall")


def running_scores(
    workspace: Workspace, results_df: DataFrame, prediction_col: str
) -> StreamJob:
    """Write the cumulative macro scores to the single-row table ``running_scores``."""

    def write_batch(batch_df: DataFrame, _: int) -> None:
        workspace.overwrite(RUNNING_SCORES, batch_df)

    scores_df = compute_macro_scores(with_scores(results_df, prediction_col))
    return StreamJob(workspace, RUNNING_SCORES, scores_df, write_batch, "complete")


class ModelScores:
    """Macro scores per endpoint, computed from its latest reply for each example.

    The latest scores are partitioned by example, and totals are stored per partition. A batch
    reads, rewrites and aggregates only the affected partitions, and replaying it is idempotent.
    """

    def __init__(self, workspace: Workspace, num_partitions: int = NUM_PARTITIONS):
        self._workspace = workspace
        self._examples = PartitionedTable(
            workspace, "example_scores", ["example_id"], num_partitions
        )
        self._totals = UpsertSink(
            workspace, "model_score_totals", ["endpoint_name", "part"]
        )

    def job(
        self, replies_df: DataFrame, endpoints_df: DataFrame, examples_df: DataFrame
    ) -> StreamJob:
        """Build the streaming job that consumes the request log."""
        ground_truth_df = _bucket_ground_truth(self._workspace, examples_df)
        aggregates = [
            count("*").alias("example_count"),
            *[F.sum(n).alias(n) for n in _SCORES],
        ]

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            scored_df = scored_predictions(batch_df, endpoints_df, ground_truth_df)
            updates_df = scored_df.select(
                *PREDICTION_KEY, *REPLY_ORDER, *_decimal_scores()
            )
            affected_df = self._examples.read(
                self._examples.upsert(updates_df, only_latest)
            )
            grouped = affected_df.groupBy(
                "endpoint_name", self._examples.partition().alias("part")
            )
            self._totals.upsert(grouped.agg(*aggregates), batch_id)

        return StreamJob(self._workspace, "model_scores", replies_df, write_batch)

    def read(self) -> DataFrame:
        """Return the current scores for each endpoint."""
        sums = [F.sum(name).alias(name) for name in ("example_count", *_SCORES)]
        totals_df = self._totals.read().groupBy("endpoint_name").agg(*sums)
        return totals_df.select(
            "endpoint_name", "example_count", *_macro_averages("example_count")
        )


class DailyQuality:
    """Call counts, empty prediction counts and macro scores per endpoint and UTC request date."""

    _KEYS = ("endpoint_name", "request_day")

    def __init__(self, workspace: Workspace):
        self._workspace = workspace
        self._totals = UpsertSink(workspace, "daily_quality_totals", self._KEYS)

    def job(
        self, replies_df: DataFrame, endpoints_df: DataFrame, examples_df: DataFrame
    ) -> StreamJob:
        """Build the streaming job that consumes the request log."""
        ground_truth_df = _bucket_ground_truth(self._workspace, examples_df)
        calls_df = replies_df.filter(col("prompt_name") == STANDARD_PROMPT).select(
            "reply_id",
            *PREDICTION_KEY,
            to_utc_date("requested_at").alias("request_day"),
            is_successful().alias("answered"),
            when(is_successful(), col("reply")).alias("reply"),
        )
        is_empty = col("answered") & (size("predicted") == 0)

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Join only the batch's distinct ids to the ground truth, so that join has no hot keys.
            lookup_df = (
                batch_df.persist()
                .select("example_id")
                .distinct()
                .join(ground_truth_df, "example_id")
            )
            try:
                labeled_df = join_lookup(
                    batch_df, lookup_df.persist(), "example_id", "reply_id"
                )
                increments_df = with_scores(
                    with_prediction(labeled_df), "predicted"
                ).select(
                    *self._KEYS,
                    lit(1).alias("call_count"),
                    col("answered").cast("int").alias("scored_count"),
                    is_empty.cast("int").alias("empty_count"),
                    *_decimal_scores(),
                )
                self._totals.add(increments_df, batch_id)
            finally:
                lookup_df.unpersist()
                batch_df.unpersist()

        deduplicated_df = deduplicate_stream(
            with_model_kind(calls_df, endpoints_df), "reply_id"
        )
        return StreamJob(self._workspace, "daily_quality", deduplicated_df, write_batch)

    def read(self) -> DataFrame:
        """Return the current daily metrics."""
        return self._totals.read().select(
            *self._KEYS,
            "call_count",
            "scored_count",
            "empty_count",
            *_macro_averages("scored_count"),
        )


def _bucket_ground_truth(workspace: Workspace, examples_df: DataFrame) -> DataFrame:
    """Snapshot and bucket the ground truth at stream start, so no batch has to shuffle it."""
    return workspace.bucketed_copy(
        "truth", examples_df.select("example_id", GROUND_TRUTH_COL), "example_id"
    )


def _decimal_scores() -> list[Column]:
    # Decimal sums are exact, so the totals do not depend on batch boundaries.
    return [col(f"row_{name}").cast("decimal(32, 17)").alias(name) for name in _SCORES]


def _macro_averages(count_col: str) -> list[Column]:
    return [
        try_divide(col(n).cast("double"), count_col).alias(f"macro_{n}")
        for n in _SCORES
    ]
