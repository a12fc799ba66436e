"""Persist intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from changetrail.errors import ChangeTrailError
from changetrail.session import is_local
from changetrail.storage.filesystem import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to a temporary folder only in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise ChangeTrailError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = TemporaryFolder(spark, f"file:{tempfile.gettempdir()}").uri()
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder under the checkpoint folder, deleted when the application or `scratch_scope` exits."""
    folder = TemporaryFolder(spark, get_checkpoint_folder(spark))
    if scope := _scope.get():
        scope.callback(folder.remove)
    return folder.uri()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created inside the block on exit, so that long-running streams do not leak them."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Evaluate `df` once by writing it as Parquet to `folder` (default: a new scratch folder) and reading it back.

    This truncates the lineage, enables column pruning for each reader, and gives the planner the actual size:
    a join broadcasts the table only if its files are under the broadcast threshold, and shuffles it otherwise.
    """
    spark = df.sparkSession
    path = f"{folder or create_scratch_folder(spark)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Evaluate `df` once as a reliable checkpoint on shared storage. Faster than `materialize` for small inputs."""
    get_checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def truncate_lineage(df: DataFrame, iteration: int) -> DataFrame:
    """Truncate the lineage of a loop's state by saving it after the given `iteration`.

    Checkpointing is cheaper, but it inherits the planner's size estimate, which every join in the loop
    multiplies. Periodically materializing to Parquet resets the estimate to the actual size.
    """
    return materialize(df) if iteration % 4 == 3 else checkpoint(df)
