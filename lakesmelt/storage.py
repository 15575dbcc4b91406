"""File operations that Spark's readers and writers do not provide, for any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession

from lakesmelt.workspace import get_materialised_folder, get_shared_folder


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the entries directly in ``folder``, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)
    )


def is_hidden(name: str) -> bool:
    """Return whether Spark's readers ignore a file or directory with this name."""
    return name.startswith(".") or (name.startswith("_") and "=" not in name)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including its scheme, as Spark reports file paths."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers match ``path`` literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create ``folder`` and its parent directories if they do not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, label: str) -> Iterator[str]:
    """Yield a unique temporary path under ``parent`` and delete it when the block succeeds.

    The directory is retained on failure because it may hold the only complete copy of some rows.
    """
    folder = f"{parent}/{label}-{uuid.uuid4().hex}"
    yield folder
    _delete_folder(spark, folder)


@contextmanager
def staged_copy(
    spark: SparkSession, rows: DataFrame, label: str
) -> Iterator[tuple[str, DataFrame]]:
    """Stage ``rows`` in a temporary directory on shared storage, and yield its path and the staged DataFrame."""
    with temporary_folder(spark, get_shared_folder(spark), label) as folder:
        rows.write.parquet(folder)
        yield folder, spark.read.schema(rows.schema).parquet(folder)


def delete_materialised(materialised_df: DataFrame) -> None:
    """Delete the files backing a ``materialise`` result. No query plan may read it afterwards."""
    _delete_folder(
        materialised_df.sparkSession, get_materialised_folder(materialised_df)
    )


def _delete_folder(spark: SparkSession, folder: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.delete(hadoop_path, True)
