"""Marker files on any Hadoop-compatible file system, used by restartable jobs to track progress."""

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

_SUCCESS_MARKER = "_SUCCESS"
_OWNER_MARKER = "_owner"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing file rather than a folder."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def mark(spark: SparkSession, path: str) -> None:
    """Create an empty marker file and any missing parent folders."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.createNewFile(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the entries in ``folder``, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def claim_folder(spark: SparkSession, folder: str, job: str) -> None:
    """Mark ``job`` as the owner of ``folder``. Raise if another job owns it, to avoid overwriting that job's tables."""
    for owner in list_folder(spark, f"{folder}/{_OWNER_MARKER}"):
        if owner != job:
            raise FileExistsError(
                f"{folder} holds the output of {owner}. Give {job} a folder of its own."
            )
    mark(spark, f"{folder}/{_OWNER_MARKER}/{job}")


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has the success marker left by a completed ``write_once``."""
    return exists(spark, f"{folder}/{_SUCCESS_MARKER}")


def write_once(rows: DataFrame, folder: str) -> DataFrame:
    """Write ``rows`` as Parquet unless an earlier attempt already committed, and return the stored data.

    Partial output is overwritten. Committed output is left unchanged, so readers never see a row twice.
    """
    spark = rows.sparkSession
    if not is_committed(spark, folder):
        rows.write.mode("overwrite").option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        ).parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
