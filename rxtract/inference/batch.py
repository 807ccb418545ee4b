"""Resumable batch inference that writes each result once."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, raise_error

from rxtract.functions.prompts import request_text
from rxtract.relational.joins import deterministic_salt
from rxtract.sources.storage import Scratch
from rxtract.sources.workspace import Workspace

TextModel = Callable[[str], str | None]

OK, FAILED, SKIPPED = "ok", "failed", "skipped"
ROWS_PER_COMMIT = 100_000


@dataclass(frozen=True)
class BatchedModel:
    """A text model that processes up to ``size`` requests per call to reduce cost."""

    answer_all: Callable[[list[str]], Sequence[str | None]]
    size: int = 32

    def __call__(self, request: str) -> str | None:
        (reply,) = self.answer_all([request])
        return reply


class ErrorPolicy(NamedTuple):
    """Exception types not caused by the request. Any other error fails the request permanently.

    ``fatal`` errors abort the job. ``passing`` errors are transient and leave the request pending
    for a later run.
    """

    fatal: tuple[type[Exception], ...] = ()
    passing: tuple[type[Exception], ...] = ()


class _InferenceResult(NamedTuple):
    outcome: str | None
    reply: bytes | None = None
    error: str | None = None


def apply_model(
    df: DataFrame, model: TextModel, prompt: str, errors: ErrorPolicy = ErrorPolicy()
) -> DataFrame:
    """Call the model on each row, replacing ``sentence`` with ``outcome``, ``reply`` and ``error``.

    Supports batch and streaming DataFrames. A null sentence is skipped, an error fails only its own
    row, and a transient error leaves the outcome null. The model is called again each time the
    result is evaluated, so write it out before reusing it.
    """
    other_cols = [name for name in df.columns if name != "sentence"]
    result_cols = [
        lit(None).cast("string").alias(name) for name in _InferenceResult._fields
    ]

    def predict_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = list(
                _process_requests(model, batch["request"].to_pylist(), errors)
            )
            output_batch = batch.drop_columns("request")
            for index, name in enumerate(_InferenceResult._fields):
                values = pa.array([result[index] for result in results], pa.string())
                output_batch = output_batch.append_column(name, values)
            yield output_batch

    # Fail on a null prompt, or rows would be treated as null sentences and permanently skipped.
    prompt_col = raise_error("the prompt is missing") if prompt is None else lit(prompt)
    requests_df = df.select(
        *other_cols,
        request_text(prompt_col.cast("string"), "sentence").alias("request"),
    )
    return requests_df.mapInArrow(
        predict_batches, df.select(*other_cols, *result_cols).schema
    )


def run_inference(
    workspace: Workspace,
    table: str,
    df: DataFrame,
    id_col: str,
    model: TextModel,
    prompt: str,
    *,
    rows_per_wave: int = ROWS_PER_COMMIT,
    stop_after: int | None = None,
    callers: int | None = None,
    errors: ErrorPolicy = ErrorPolicy(),
) -> None:
    """Append the inference result for each ``sentence`` whose ``id_col`` is not yet in the table.

    Rows that share an id must be duplicates. Pending rows are hash-partitioned into batches (waves)
    of about ``rows_per_wave`` rows. Each batch is committed before the next starts, so an
    interruption wastes at most one batch of calls. ``stop_after`` runs that many batches and leaves
    at least one unprocessed. ``callers`` sets the number of tasks that call the model.
    """
    pending_df = get_pending_rows(workspace, table, df, id_col)
    num_batches = max(
        math.ceil(pending_df.count() / rows_per_wave), (stop_after or 0) + 1
    )

    def process_batch(batch_df: DataFrame) -> None:
        batch_df = batch_df.repartition(callers, id_col) if callers else batch_df
        workspace.append(
            table, apply_model(batch_df, model, prompt, errors).dropna(subset="outcome")
        )

    if num_batches == 1:
        process_batch(pending_df)
        return
    with Scratch(workspace.spark) as scratch:
        batched_df = pending_df.withColumn(
            "wave", deterministic_salt(id_col, num_batches)
        ).hint("rebalance", "wave")
        staged_df = scratch.save(batched_df, "wave")
        for batch_id in range(num_batches)[:stop_after]:
            process_batch(staged_df.filter(col("wave") == batch_id).drop("wave"))


def get_pending_rows(
    workspace: Workspace, table: str, df: DataFrame, id_col: str
) -> DataFrame:
    """Return the id and ``sentence`` of rows with no result in the table, deduplicated by id."""
    deduplicated_df = df.select(id_col, "sentence").dropDuplicates([id_col])
    if not workspace.exists(table):
        return deduplicated_df
    return deduplicated_df.join(workspace.read(table), id_col, "left_anti")


def _process_requests(
    model: TextModel, requests: list[str | None], errors: ErrorPolicy
) -> Iterator[_InferenceResult]:
    non_null = [request for request in requests if request is not None]
    batch_size = model.size if isinstance(model, BatchedModel) else 1
    batches = (
        non_null[start : start + batch_size]
        for start in range(0, len(non_null), batch_size)
    )
    results = (
        result for batch in batches for result in _call_model(model, batch, errors)
    )
    return (
        _InferenceResult(SKIPPED) if request is None else next(results)
        for request in requests
    )


def _call_model(
    model: TextModel, requests: list[str], errors: ErrorPolicy
) -> list[_InferenceResult]:
    try:
        replies = (
            model.answer_all(requests) if len(requests) > 1 else [model(requests[0])]
        )
        # Encode here so that a reply that is not valid text fails only its own row.
        return [
            _InferenceResult(OK, None if reply is None else reply.encode())
            for reply, _ in zip(replies, requests, strict=True)
        ]
    except errors.fatal:
        raise
    except errors.passing as error:
        return [_InferenceResult(None, error=ascii(error))] * len(requests)
    except Exception as error:
        if len(requests) == 1:
            return [_InferenceResult(FAILED, error=ascii(error))]
        return [
            result
            for request in requests
            for result in _call_model(model, [request], errors)
        ]
