"""Where jobs keep the tables, models and checkpoints they write.

Everything a job stores goes under the shared folder that the cluster names in
`spark.checkpoint.dir`, so that every executor sees it and it survives the loss
of any one machine.
"""

from __future__ import annotations

import hashlib
import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job output, read from `spark.checkpoint.dir`."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that every "
            "executor can read and write"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(posixpath.join(root, "lineage"))
    return root.rstrip("/")


def dataset_tag(path: str) -> str:
    """A short stable name for a data folder, used to keep outputs apart."""
    base = posixpath.basename(path.rstrip("/")) or "data"
    digest = hashlib.sha1(path.encode("utf-8")).hexdigest()[:8]
    return f"{base}-{digest}"


def job_folder(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """A folder under the shared root for outputs derived from `data_dir`."""
    return posixpath.join(shared_root(spark), "admitflow", dataset_tag(data_dir), *parts)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any storage that Spark reads."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """The names in a folder, in any storage that Spark reads; none if it is missing."""
    if not path_exists(spark, path):
        return []
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def written(df: DataFrame, label: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write a job's intermediate rows to a new shared folder and read them back.

    Later steps read files that outlive any executor, and Spark knows their size, so it
    broadcasts them only if they are small. The folder stays until the operator of the
    shared root removes it.
    """
    spark = df.sparkSession
    path = posixpath.join(shared_root(spark), "admitflow", "steps", f"{label}-{uuid.uuid4().hex}")
    df.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
