"""Helpers for building a SparkSession and safely sharing an existing one."""

import signal
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Event, RLock, current_thread, main_thread

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"

_CONTEXT_SETTINGS = {
    "spark.ui.enabled": "false",
    # Streams checkpoint intermediate results in every micro-batch; let Spark clean up unused checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

_SQL_DEFAULTS = {
    # Results do not depend on the session time zone; it only affects how timestamps are displayed.
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this type has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Prevents a stream started concurrently by another thread from inheriting scoped settings.
_SETTINGS_LOCK = RLock()


def build_session(
    app_name: str = "tillstream",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the recommended settings. Resource sizing is left to the deployment."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_CONTEXT_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    _apply_settings(spark, get_unset_defaults(spark, _SQL_DEFAULTS))
    return spark


def get_unset_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> dict[str, str]:
    """Return the entries of `defaults` that are not explicitly set in the session."""
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


@contextmanager
def scoped_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply `settings`. A stream started inside the block keeps them for its whole run."""
    with _SETTINGS_LOCK:
        previous_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            _apply_settings(spark, settings)
            yield
        finally:
            _apply_settings(spark, previous_settings)


@contextmanager
def defer_interrupts() -> Iterator[Event]:
    """Defer SIGINT and SIGTERM until the block exits, then raise `KeyboardInterrupt` if either was received.

    A signal received during a JVM call would otherwise break the Py4J connection. The yielded
    event is set when the block should exit.
    """
    interrupted = Event()
    signals = (
        (signal.SIGINT, signal.SIGTERM) if current_thread() is main_thread() else ()
    )
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: interrupted.set())
        for signum in signals
    }
    try:
        yield interrupted
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)
    if interrupted.is_set():
        raise KeyboardInterrupt


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for a large shuffle, based on the cluster configuration."""
    cores = spark.sparkContext.defaultParallelism
    # Spark's default of 200 suits a cluster that may scale out, but is too high for a single machine.
    if is_local_mode(spark) and spark.conf.get(SHUFFLE_PARTITIONS_CONF, None) is None:
        return cores
    return max(int(spark.conf.get(SHUFFLE_PARTITIONS_CONF)), cores)


def _apply_settings(spark: SparkSession, settings: Mapping[str, str | None]) -> None:
    for key, value in settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
