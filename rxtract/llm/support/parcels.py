"""Shuffle large numbers of small records by packing them into a few binary rows.

A Spark row costs about 40 bytes and a microsecond, too much overhead for a hash and a position.
A packed row (parcel) holds, in columnar form, all records from one input chunk for one destination
bucket, identified by ``address``.
"""

import math
from collections.abc import Callable, Mapping
from contextlib import AbstractContextManager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, pmod, xxhash64

from rxtract.llm.support.arrays import binary_array, flatten_bytes, runs
from rxtract.llm.support.columns import release_memory
from rxtract.session import configured

MAX_FAN_OUT = 1 << 14

Records = Mapping[str, np.ndarray]


def select(records: Records, indexer: np.ndarray) -> dict[str, np.ndarray]:
    """Select records by boolean mask or index array."""
    return {name: values[indexer] for name, values in records.items()}


class RecordLayout:
    """The schema of a record: field names and their NumPy dtypes.

    Instead of records, a packed row may hold an ``enclosure``: an opaque pass-through payload.
    """

    def __init__(self, **fields: type):
        self.fields = fields
        binary_columns = ", ".join(
            f"`{name}` binary" for name in (*fields, "enclosure")
        )
        self.schema = f"address bigint, {binary_columns}"

    def pack(self, records: Records, addresses: np.ndarray) -> pa.Table:
        """Pack records into one row per distinct address."""
        order = np.argsort(addresses, kind="stable")
        starts, _ = runs(addresses[order])
        offsets = np.append(starts, len(order))
        columns = {"address": addresses[order[starts]].astype(np.int64)}
        for name, dtype in self.fields.items():
            columns[name] = binary_array(
                records[name].astype(dtype, copy=False)[order], offsets
            )
        return pa.table({**columns, "enclosure": pa.nulls(len(starts), pa.binary())})

    def enclose(self, addresses: list[int], payloads: list[bytes]) -> pa.Table:
        """Wrap each pass-through payload in a packed row with no records."""
        null_fields = dict.fromkeys(self.fields, pa.nulls(len(addresses), pa.binary()))
        address = pa.array(addresses, pa.int64())
        payload = pa.array(payloads, pa.binary())
        return pa.table({"address": address, **null_fields, "enclosure": payload})

    def forward(self, packed_rows: pa.Table) -> pa.Table:
        """Copy pass-through payloads from any layout into this one, keeping their addresses."""
        payload_rows = packed_rows.select(["address", "enclosure"]).drop_null()
        return self.enclose(
            payload_rows["address"].to_pylist(), payload_rows["enclosure"].to_pylist()
        )

    def unpack(self, packed_rows: pa.Table) -> dict[str, np.ndarray]:
        """Unpack the records of all rows into one array per field."""
        return {
            name: flatten_bytes(packed_rows[name].combine_chunks())[0].view(dtype)
            for name, dtype in self.fields.items()
        }


class HashShuffle:
    """Partitions records into about ``num_buckets`` buckets by ``key``, an unsigned hash.

    With more than ``max_fan_out`` buckets, each packed row would hold very few records. The shuffle
    then runs in two hops, each with a fan-out of about the square root of the bucket count.
    """

    def __init__(
        self,
        layout: RecordLayout,
        key: str,
        num_buckets: int,
        max_fan_out: int = MAX_FAN_OUT,
    ):
        self._layout, self._key = layout, key
        self._first_hop = (
            num_buckets if num_buckets <= max_fan_out else math.isqrt(num_buckets)
        )
        self._second_hop = math.ceil(num_buckets / self._first_hop)

    def send(self, records: Records) -> pa.Table:
        """Pack records into the rows that a map task emits."""
        return self._pack(records, self._first_hop)

    def receive(
        self, packed_rows: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``func`` to the packed rows of each bucket."""

        def apply_and_release(bucket: pa.Table) -> pa.Table:
            result = func(bucket)
            release_memory()
            return result

        if self._second_hop > 1:
            salted = packed_rows.withColumn(
                "lane", pmod(xxhash64(self._key), self._second_hop)
            )
            packed_rows = salted.groupBy("address", "lane").applyInArrow(
                lambda table: self._relay(table), self._layout.schema
            )
        return packed_rows.groupBy("address").applyInArrow(apply_and_release, schema)

    def _relay(self, packed_rows: pa.Table) -> pa.Table:
        repacked = self._pack(
            self._layout.unpack(packed_rows), self._first_hop * self._second_hop
        )
        return pa.concat_tables([repacked, self._layout.forward(packed_rows)])

    def _pack(self, records: Records, num_buckets: int) -> pa.Table:
        addresses = (records[self._key] % num_buckets).astype(
            np.min_scalar_type(num_buckets)
        )
        return self._layout.pack(records, addresses)


def estimate_bucket_count(docs: DataFrame, text_bytes_per_bucket: int) -> int:
    """Return a bucket count that uses every core and keeps buckets small at any corpus size."""
    total_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    cores = docs.sparkSession.sparkContext.defaultParallelism
    return max(math.ceil(total_bytes / text_bytes_per_bucket), cores)


def early_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Have Spark delete a step's shuffle files once its result is written, not at a later GC."""
    return configured(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )
