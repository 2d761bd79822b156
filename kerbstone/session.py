"""Spark session configuration tuned for these jobs. Results are the same with any other session."""

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Spark's default batch of 10,000 documents would use much of a Python worker's memory.
SMALL_ARROW_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    **SMALL_ARROW_BATCHES,
    # Let Spark delete this application's checkpoints once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Fitting runs many short jobs; these two settings let them reuse compiled code instead of regenerating it.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site per expression dominates the time to build wide projections.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_settings_lock = threading.Lock()
_setting_ref_counts: Counter[tuple[SparkSession, str]] = Counter()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("kerbstone").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` to the config keys that are not already set on the session.

    Keys are reference-counted so contexts can overlap across threads; a key is unset when the last one exits.
    """
    with _settings_lock:
        acquired = [
            (spark, name)
            for name in defaults
            if _setting_ref_counts[spark, name] or spark.conf.get(name, None) is None
        ]
        for _, name in acquired:
            spark.conf.set(name, defaults[name])
        _setting_ref_counts.update(acquired)
    try:
        yield
    finally:
        with _settings_lock:
            _setting_ref_counts.subtract(acquired)
            for _, name in acquired:
                if not _setting_ref_counts[spark, name]:
                    del _setting_ref_counts[spark, name]
                    spark.conf.unset(name)
