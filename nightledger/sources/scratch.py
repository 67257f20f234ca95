"""Shared scratch storage that lets intermediate results survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from nightledger.session import session_settings
from nightledger.sources.locations import Location, OwnPath, escape_glob

_scoped_folders: ContextVar[list[OwnPath] | None] = ContextVar(
    "scoped_folders", default=None
)


@cache
def _get_local_root() -> str:
    return tempfile.mkdtemp(prefix="nightledger-")


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _get_local_root()


def create_scratch_folder(spark: SparkSession, prefix: str) -> OwnPath:
    """A new folder under `spark.checkpoint.dir` that lasts until the application or the `scratch_scope` ends."""
    scratch_dir = Location(spark, _get_shared_root(spark)).new_folder(prefix)
    scoped_dirs = _scoped_folders.get()
    if scoped_dirs is None:
        scratch_dir.remove_at_exit()
    else:
        scoped_dirs.append(scratch_dir)
    return scratch_dir


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch directories created in this context on exit, so they don't accumulate in streaming jobs."""
    scoped_dirs: list[OwnPath] = []
    token = _scoped_folders.set(scoped_dirs)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for scratch_dir in scoped_dirs:
            scratch_dir.remove()


def written(frame: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Materialize a DataFrame to a scratch Parquet table and read it back, using `spark` or its own session.

    This truncates lineage like `checkpoint()`, and gives downstream steps column pruning and accurate size statistics.
    """
    spark = spark or frame.sparkSession
    return _write_and_read(frame, create_scratch_folder(spark, "step"))


def run_with_checkpoint_cleanup(
    spark: SparkSession, job: Callable[[], DataFrame]
) -> DataFrame:
    """Run a job that checkpoints its steps with `written`, keeping only the final result.

    Shuffle files are deleted as each step is materialized, and intermediate tables once the result is written.
    """
    result_dir = create_scratch_folder(spark, "result")
    with scratch_scope(), session_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        return _write_and_read(job(), result_dir)


def _write_and_read(frame: DataFrame, output_dir: OwnPath) -> DataFrame:
    frame.write.mode("append").parquet(output_dir.path)
    return output_dir.spark.read.schema(frame.schema).parquet(
        escape_glob(output_dir.path)
    )
