"""Materialise intermediate results on shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lakesmelt.session import get_shuffle_partitions

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_MATERIALISED_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="lakesmelt-"))
        checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


def generate_temp_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_shared_folder(spark)}/lakesmelt/{label}-{uuid.uuid4().hex}"


def materialise(
    df: DataFrame, label: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` to Parquet and read it back, so that it is computed only once.

    Unlike a checkpoint, Parquet files give the planner accurate size statistics for choosing join strategies
    in iterative jobs, and allow column pruning in downstream steps.
    """
    spark = df.sparkSession
    path = generate_temp_path(spark, label)
    df.write.partitionBy(*partition_by).parquet(path)
    materialised_df = spark.read.schema(df.schema).parquet(path)
    _MATERIALISED_FOLDERS[materialised_df] = path
    return materialised_df


def get_materialised_folder(materialised_df: DataFrame) -> str:
    """Return the path of a DataFrame returned directly by ``materialise``. Raise ``KeyError`` for any other."""
    return _MATERIALISED_FOLDERS[materialised_df]


def materialise_with_count(
    df: DataFrame, label: str, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialise ``df`` and count its rows during the write, or only those matching ``condition`` if given."""
    observation = Observation()
    count_expr = F.count("*") if condition is None else F.count_if(condition)
    return (
        materialise(df.observe(observation, count_expr.alias("rows")), label),
        observation.get["rows"],
    )


def materialise_bucketed(df: DataFrame, key: str, label: str) -> DataFrame:
    """Materialise ``df`` bucketed by ``key``, with one bucket per shuffle partition.

    Neither the write nor later aggregations or joins on ``key`` shuffle these rows.
    """
    spark = df.sparkSession
    table_name = f"spark_catalog.default.lakesmelt_{label}_{uuid.uuid4().hex}"
    writer = df.write.format("parquet").bucketBy(get_shuffle_partitions(spark), key)
    writer.saveAsTable(
        table_name, path=generate_temp_path(spark, label), compression="zstd"
    )
    bucketed_df = spark.table(table_name)
    # Safe to drop: the plan already holds the bucket spec, and dropping an external table keeps its files.
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


def create_reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Create a reliable checkpoint of ``df``. Use this when partitioning and row order must be preserved."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))
    return df.checkpoint()


def collect_names(names_df: DataFrame) -> list:
    """Collect a single column of values needed to plan a job, such as partition or file names."""
    return [name for (name,) in names_df.collect()]
