"""Materialize intermediate tables in shared storage so that they survive executor loss.

Spark knows the size of a materialized table, so a join broadcasts it only if it is below
``spark.sql.autoBroadcastJoinThreshold``. Larger tables use a shuffle join, where adaptive query
execution splits skewed partitions.
"""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame

from quoteloom.runtime import new_workspace_path
from quoteloom.sources.files import Folder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SCOPE: ContextVar[ExitStack | None] = ContextVar("scope", default=None)


def store(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` as Parquet, clean up its shuffle files, and read the result back."""
    if scope := _SCOPE.get():
        return scope.enter_context(staged(rows, label))
    return _write(rows, new_workspace_path(rows.sparkSession, label))


@contextmanager
def temporary_tables() -> Iterator[None]:
    """On exit, delete the tables that ``store`` created inside this context.

    Write any results that depend on them before the context exits.
    """
    with ExitStack() as scope:
        scope.callback(_SCOPE.reset, _SCOPE.set(scope))
        yield


@contextmanager
def staged(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Materialize ``rows`` like ``store``, and delete the table when the context exits."""
    path = new_workspace_path(rows.sparkSession, label)
    try:
        yield _write(rows, path)
    finally:
        Folder(rows.sparkSession, path).remove("")


def _write(rows: DataFrame, path: str) -> DataFrame:
    spark = rows.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        rows.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(rows.schema).parquet(path)
