"""Memory-bounded Arrow UDF helpers, and column expressions for document keys and folds."""

import pickle
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, crc32, lit, struct, xxhash64

from rxtract.llm.support.arrays import iter_bounded_slices

_MAX_DOC_ID = 2**63 - 1
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 3_800_000


def apply_batched_udf(
    func: Callable[..., pa.Array],
    return_type: str,
    *columns: Column | str,
    slice_size: int,
) -> Column:
    """Apply ``func`` to ``columns`` as an Arrow UDF.

    Each call receives about ``slice_size`` bytes or items of the first argument, which bounds memory
    use regardless of Spark's batch size. The function is broadcast, so each worker loads its model
    once and reuses its caches across tasks. Callers must bound the size of that model.
    """
    spark = SparkSession.active()
    _set_default_arrow_batch_size(spark)
    broadcast_func = spark.sparkContext.broadcast(_PickleByValue(func))

    @arrow_udf(return_type)
    def apply_in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            arguments = batch.flatten()
            for row_slice in iter_bounded_slices(arguments[0], slice_size):
                yield broadcast_func.value(
                    *[argument[row_slice] for argument in arguments]
                )
        release_memory()

    # Mark the UDF nondeterministic so Spark does not evaluate it again for a filter on its result.
    return apply_in_slices.asNondeterministic()(struct(*columns))


def map_batches(df: DataFrame, func: Callable[..., Iterator], schema: str) -> DataFrame:
    """Run ``mapInArrow`` in small batches, then release memory so idle workers do not retain it."""

    def apply_and_release(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        release_memory()

    _set_default_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(apply_and_release, schema)


def release_memory() -> None:
    """Return unused memory held by the Arrow and NumPy allocators to the OS."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def document_key() -> list[Column]:
    """Return non-null ``doc`` and ``variant`` keys that identify a row's ``doc_id`` and ``text``.

    They sort rows by ``doc_id`` with nulls last, and different texts with the same id by hash.
    """
    variant = xxhash64(col("doc_id").cast("long"), "text")
    return [doc_id_nulls_last().alias("doc"), variant.alias("variant")]


def doc_id_nulls_last() -> Column:
    """Return ``doc_id`` with nulls replaced by the largest possible id."""
    return coalesce(col("doc_id").cast("long"), lit(_MAX_DOC_ID))


def fold(id_column: str, num_folds: int) -> Column:
    """Assign a fold as the id string's CRC-32 modulo ``num_folds``, reproducible in other tools."""
    return crc32(col(id_column).cast("string")) % num_folds


def _set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the Arrow batch size unless the session already sets one.

    Each task holds several off-heap copies of a batch, and Spark's default is 64 MB. The setting is
    read when a plan executes, so it is not restored afterwards.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


class _PickleByValue:
    """Serializes broadcast code with cloudpickle, as tasks do, for executors without this package."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)
