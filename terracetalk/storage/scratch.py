"""Intermediate data, written to shared storage so that it survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from terracetalk.session import is_local_session
from terracetalk.storage.files import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_workspace: ContextVar[str | None] = ContextVar("workspace", default=None)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the ``spark.checkpoint.dir`` directory, setting it on the SparkContext if needed.

    Only local sessions may leave it unset, in which case a temporary directory is used.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not is_local_session(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="terracetalk-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory, for jobs with no output directory."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[None]:
    """Store the block's intermediate tables in a temporary directory that is deleted on exit.

    Results must be written inside the block, since their query plans may read those tables.
    """
    checkpoint_dir = Folder(spark, ensure_checkpoint_dir(spark))
    with checkpoint_dir.workspace() as name:
        token = _workspace.set(checkpoint_dir / name)
        try:
            yield
        finally:
            _workspace.reset(token)


def store(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet on shared storage and read it back.

    This gives the optimizer accurate size statistics and enables column and row group pruning.
    """
    return _write_and_read(df, _working_path(df.sparkSession, "stored"))


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly compute ``df`` once into a reliable checkpoint, truncating its lineage.

    A checkpoint inherits its plan's size estimate, which every self-join squares. Computing that
    estimate soon dominates a loop's runtime, so loops must use :class:`IterationCheckpoint`.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


class IterationCheckpoint:
    """A Parquet checkpoint for iterative algorithms. Only the latest iteration is kept on disk."""

    def __init__(self, spark: SparkSession) -> None:
        self._folder = Folder(spark, _working_path(spark, "loop"))
        self._passes = 0

    def replace(self, df: DataFrame) -> DataFrame:
        """Checkpoint ``df`` and read it back. This invalidates the previously returned DataFrame."""
        self._passes += 1
        checkpointed_df = _write_and_read(df, self._folder / f"pass-{self._passes}")
        self._folder.discard(f"pass-{self._passes - 1}")
        return checkpointed_df


def _working_path(spark: SparkSession, prefix: str) -> str:
    if workspace := _workspace.get():
        return f"{workspace}/{prefix}-{uuid.uuid4().hex}"
    return new_scratch_path(spark, prefix)


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
