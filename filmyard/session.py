"""SparkSession builder and configuration helpers."""

import re
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

BROADCAST_LIMIT_SETTING = "spark.sql.autoBroadcastJoinThreshold"

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Streaming state grows with the number of films, so store it off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Per-delivery and iterative jobs reuse the same generated code many times.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # The JVM does not JIT-compile larger methods, so such stages run faster without whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Recording a call site for every column expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, use the one set by ``spark-submit``.

    All jobs also work with an externally created session.
    """
    builder = SparkSession.builder.appName("filmyard").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    if master is not None:
        builder = builder.master(master)
    return builder.getOrCreate()


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark SQL setting, restoring it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def get_bytes_setting(spark: SparkSession, name: str) -> int:
    """Return a size setting, such as '10MB', in bytes."""
    size = spark.conf.get(name).strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", size).groups()
    return int(number) * 1024 ** " kmgtp".index(unit or " ")


def cap_size_setting(
    spark: SparkSession, name: str, n_bytes: int
) -> AbstractContextManager[None]:
    """Temporarily lower a size setting to ``n_bytes``, unless it is already lower."""
    return setting(spark, name, str(min(get_bytes_setting(spark, name), n_bytes)))


def floor_size_setting(
    spark: SparkSession, name: str, n_bytes: int
) -> AbstractContextManager[None]:
    """Temporarily raise a size setting to ``n_bytes``, unless it is already higher."""
    return setting(spark, name, str(max(get_bytes_setting(spark, name), n_bytes)))


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, running all tasks in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")
