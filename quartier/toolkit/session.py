"""SparkSession configuration tuned for these jobs. The library also works with any other session."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# A run has a few hundred short stages, so per-stage planning and codegen overhead adds up.
SETTINGS = {
    "spark.ui.enabled": "false",
    # Skip capturing the Python call site of every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Cache compiled code, and skip the lookup of session JARs since none are ever added.
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def session_builder() -> SparkSession.Builder:
    """A builder with ``SETTINGS``. Master, memory and ``spark.checkpoint.dir`` are left to the cluster."""
    return SparkSession.builder.appName("quartier").config(map=SETTINGS)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session config values, restoring the originals on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
