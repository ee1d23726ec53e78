"""Scratch space in the cluster's shared checkpoint folder."""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from quartier.toolkit import files
from quartier.toolkit.session import settings

# Environment variable that sets the scratch folder for a local session with no checkpoint folder.
LOCAL_SCRATCH_VARIABLE = "QUARTIER_LOCAL_SCRATCH"

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return os.environ.get(LOCAL_SCRATCH_VARIABLE) or spark.conf.get(
        "spark.sql.warehouse.dir"
    )


def make_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty shared folder, deleted when the enclosing ``scratch_scope`` (or else the application) exits."""
    path = f"{_get_scratch_root(spark).rstrip('/')}/quartier-{label}-{uuid.uuid4().hex}"
    cleanup = files.make_temporary_folder(spark, path)
    if (scope := _scope.get()) is not None:
        scope.callback(cleanup)
    return path


def materialize(
    df: DataFrame, label: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a DataFrame to a scratch Parquet table and read it back, so that it is computed only once.

    The result has no upstream lineage, survives executor loss, supports column pruning, and has accurate size
    statistics for join planning.
    """
    spark = df.sparkSession
    path = f"{make_scratch_folder(spark, label)}/rows"
    df.write.parquet(path, partitionBy=list(partition_by) or None)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created inside the ``with`` block when it exits."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def frees_scratch(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a multi-step operator to materialize its result and clean up its intermediate data.

    The operator's first argument must be a DataFrame. Shuffle files are deleted after each step, and scratch
    tables once the result is materialized.
    """

    @wraps(operator)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        outer_context = copy_context()
        with scratch_scope(), settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
            return outer_context.run(
                materialize, operator(df, *args, **kwargs), "result"
            )

    return wrapper
