"""SparkSession setup and helpers for running actions concurrently."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Job results do not depend on these settings. Adaptive query execution lets Spark choose join
# strategies from runtime statistics and split skewed partitions across tasks.
SPARK_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "rxtract", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The master and cluster size come from ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**SPARK_CONF, **(settings or {})}).getOrCreate()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings within a ``with`` block."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            elif value != settings[key]:
                spark.conf.set(key, value)


def map_concurrently(spark: SparkSession, action: Callable, items: Iterable) -> list:
    """Apply an action to a few independent items in threads so their Spark jobs overlap."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]


def consume_in_background(
    spark: SparkSession, action: Callable, items: Iterable
) -> None:
    """Process items sequentially in a background thread while the next item is being produced."""
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(lambda: None)
        for item in items:
            future.result()
            future = pool.submit(inheritable_thread_target(spark)(action), item)
        future.result()
