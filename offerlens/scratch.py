"""Intermediate results, materialized in the cluster's shared folder so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from offerlens.sources.folders import claim_folder, resolve_hadoop_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without, and gets a temporary one."""
    context = spark.sparkContext
    checkpoint_dir = context.getCheckpointDir()
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or checkpoint_dir
    if not folder:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach."
            )
        folder = tempfile.mkdtemp(prefix="offerlens-")
    if not checkpoint_dir:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, out_dir: str | None, job: str) -> str:
    """Claim and return ``out_dir``, failing if another job owns it. Defaults to a new path in the shared folder."""
    if not out_dir:
        return new_folder_path(spark, job)
    claim_folder(spark, out_dir, job)
    return out_dir


def scratch_table(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a Parquet table that is deleted when the application or enclosing ``scratch_scope`` ends.

    This enables column pruning for readers and lets Spark plan with the actual size instead of a propagated estimate.
    """
    spark = rows.sparkSession
    path = new_folder_path(spark, "table")
    rows.write.parquet(path)
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if scope := _SCOPE.get():
        scope.callback(file_system.delete, hadoop_path, True)
    else:
        file_system.deleteOnExit(hadoop_path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch tables created inside the block on exit. Required for long-running jobs."""
    with ExitStack() as scope:
        scope.callback(_SCOPE.reset, _SCOPE.set(scope))
        yield


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows``. Use instead of ``scratch_table`` when partitioning and row order must be preserved."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()
