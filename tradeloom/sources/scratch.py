"""Materialise intermediate results to shared storage so that they survive executor loss."""

import atexit
import shutil
import tempfile
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tradeloom.session import preferring
from tradeloom.sources.locations import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Upstream shuffle files are no longer needed once a result is materialised.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def shared_folder(spark: SparkSession) -> str:
    """Return the cluster's configured checkpoint directory.

    In local mode, fall back to a temporary directory if none is configured.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return _get_temp_dir()


@cache
def _get_temp_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="tradeloom-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return f"file://{temp_dir}"


def generate_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared directory, scoped to this application."""
    return f"{shared_folder(spark)}/tradeloom-{spark.sparkContext.applicationId}/{uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage by writing it to the shared directory.

    Unlike an RDD checkpoint, a Parquet table supports column pruning and gives the optimiser
    an accurate size when it decides whether to broadcast.
    """
    return ScratchTable(frame).rows


class ScratchTable:
    """A temporary Parquet table, exposed as `rows`, that can be deleted when no longer needed."""

    def __init__(self, frame: DataFrame):
        spark = frame.sparkSession
        self._folder = Location(spark, generate_scratch_path(spark))
        with preferring(spark, _SHUFFLE_CLEANUP_SETTINGS):
            frame.write.parquet(self._folder.path)
        self.rows = spark.read.schema(frame.schema).parquet(self._folder.path)

    def discard(self) -> None:
        """Delete this table's scratch directory."""
        fs, path = self._folder._resolve()
        fs.delete(path, True)
