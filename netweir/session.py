"""Spark sessions and settings."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    # Streaming queries idle between micro-batches and run short tasks. The dynamic allocation
    # defaults would release executors before each batch and then request too many.
    "spark.dynamicAllocation.executorIdleTimeout": "300s",
    "spark.dynamicAllocation.executorAllocationRatio": "0.7",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for the CLI. The library itself works with any session."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULT_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def iceberg_catalog(name: str, properties: Mapping[str, str]) -> dict[str, str]:
    """Return session settings that register an Iceberg catalog with properties such as `type` and `warehouse`."""
    return {
        "spark.sql.extensions": "org.apache.iceberg.spark.extensions.IcebergSparkSessionExtensions",
        f"spark.sql.catalog.{name}": "org.apache.iceberg.spark.SparkCatalog",
        **{
            f"spark.sql.catalog.{name}.{key}": value
            for key, value in properties.items()
        },
    }


@contextmanager
def scoped_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Override SQL settings within a `with` block. A streaming query started there keeps them for its lifetime."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def with_cloned_session(df: DataFrame, settings: Mapping[str, object]) -> DataFrame:
    """Rebind a batch or streaming DataFrame to a clone of its session with `settings` permanently applied."""
    spark = df.sparkSession
    view_name = f"netweir_{uuid.uuid4().hex}"
    cloned_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - cloned_session.conf.getAll.items():
        # A builder can leave application-level settings in the session, and those can't be set at runtime.
        with suppress(AnalysisException):
            cloned_session.conf.set(key, value)
    for key, value in settings.items():
        cloned_session.conf.set(key, str(value))
    df.createGlobalTempView(view_name)
    try:
        return cloned_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def get_unset_defaults(
    spark: SparkSession, defaults: Mapping[str, object]
) -> dict[str, object]:
    """Return the entries of `defaults` that are not explicitly set in the session."""
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def parallelism(spark: SparkSession) -> int:
    """Return the task count for stages that do far more work than their input size suggests."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
