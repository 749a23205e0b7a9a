"""Reading source tables and storing or scanning layer tables.

Layers are catalog tables with an explicit location under a shared folder,
so a new session (or a new cluster) can overwrite or read them by name.
"""

from __future__ import annotations

import posixpath
import time
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from admitflow.workspace import folder_names, path_exists


# Part of the name of versions that several tables changed to together.
JOINT = "-joint-"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A Parquet table `name` stored as `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(posixpath.join(data_dir, f"{name}.parquet"))


def ensure_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    """CREATE DATABASE IF NOT EXISTS, placing it under `location` when given."""
    sql = f"CREATE DATABASE IF NOT EXISTS `{namespace}`"
    if location:
        sql += f" LOCATION '{posixpath.join(location, namespace + '.db')}'"
    spark.sql(sql)


def table_location(location: str, table: str) -> str:
    namespace, name = table.split(".", 1)
    return posixpath.join(location, namespace + ".db", name)


def _register(spark: SparkSession, table: str, path: str) -> None:
    """Let the catalog's table name stand for the version stored at `path`."""
    fmt = posixpath.basename(path).rpartition("-")[2]
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.catalog.createTable(table, path=path, source=fmt)


def layer_path(spark: SparkSession, table: str, location: str) -> str | None:
    """The newest complete version of the table under `location`, if there is one.

    A version written together with other tables counts once all of them are complete.
    """
    root = table_location(location, table)
    for version in sorted(folder_names(spark, root), reverse=True):
        joint = JOINT in version and not path_exists(spark, _change_path(location, version.partition(JOINT)[0]))
        if not joint and path_exists(spark, posixpath.join(root, version, "_SUCCESS")):
            return posixpath.join(root, version)
    return None


def _change_path(location: str, version: str) -> str:
    """What a joint change writes last."""
    return posixpath.join(location, "_changes", version, "_SUCCESS")


def save_layer(
    spark: SparkSession,
    df: DataFrame,
    table: str,
    location: str,
    fmt: str = "parquet",
    partition_by: Sequence[str] = (),
) -> str:
    """Replace the whole table `namespace.name` with `df`, creating the namespace.

    Rows go to a new version folder under `location`, named by time and format. The
    table's name moves to it once it is complete, so a failed write leaves the old
    version in place. Old versions stay until an operator of the store removes them.
    Returns the version's path.
    """
    ensure_namespace(spark, table.split(".", 1)[0], location)
    path = posixpath.join(table_location(location, table), f"v{time.time_ns():020d}-{fmt}")
    df.write.format(fmt).partitionBy(*partition_by).save(path)
    _register(spark, table, path)
    return path


def scan_layer(spark: SparkSession, table: str, location: str | None = None) -> DataFrame:
    """Read a layer table by its qualified name.

    With a `location`, the name is first tied to the newest version stored there: a
    new session doesn't know the table yet, and another folder's table may bear the
    same name.
    """
    if location:
        path = layer_path(spark, table, location)
        if path is None:
            raise FileNotFoundError(f"{table} is not stored under {location}")
        ensure_namespace(spark, table.split(".", 1)[0], location)
        _register(spark, table, path)
    return spark.table(table)


def _content_sums(df: DataFrame) -> list[Column]:
    """The number of rows and a sum over their hashes, which any changed value alters."""
    row_hash = F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]).cast("decimal(38,0)")
    return [F.count(F.lit(1)).alias("rows"), F.sum(row_hash).alias("digest")]


def _content(df: DataFrame) -> tuple:
    return tuple(df.agg(*_content_sums(df)).first())


def change_layer_format(spark: SparkSession, tables: Sequence[str], location: str, fmt: str) -> None:
    """Store layer tables in another format under their old names, all at once.

    The new versions are written and compared with the old ones first. They become
    current together when the record of the change is complete; until then, also after a
    failure, every reader gets the old ones.
    """
    version = f"v{time.time_ns():020d}"
    rows = []
    for table in tables:
        old = scan_layer(spark, table, location)
        path = posixpath.join(table_location(location, table), f"{version}{JOINT}{fmt}")
        # The old rows are summed up while they are written, so they are read only once.
        sums = Observation()
        old.observe(sums, *_content_sums(old)).write.format(fmt).save(path)
        count, digest = sums.get["rows"], sums.get["digest"]
        new = spark.read.format(fmt).load(path)
        if _content(new) != (count, digest) or new.dtypes != old.dtypes:
            raise ValueError(f"{table} is not the same in the format {fmt}")
        rows.append((table, fmt, count))
    record = spark.createDataFrame(rows, "table string, format string, rows bigint").coalesce(1)
    record.write.parquet(posixpath.dirname(_change_path(location, version)))
    for table in tables:
        scan_layer(spark, table, location)


def save_partitioned(
    spark: SparkSession,
    df: DataFrame,
    table: str,
    location: str,
    partition_column: str,
) -> DataFrame:
    """Store `df` partitioned by one column and read it back in `df`'s column order.

    Rows are rebalanced by the partition column: tasks write few folders, and a
    value that holds many rows is written by several tasks. Folders can't be named
    by an empty text, so a flag beside the rows tells it from null.
    """
    column = F.col(partition_column)
    flagged = df.withColumn("_empty_text", F.coalesce(column.cast("string") == "", F.lit(False)))
    path = save_layer(
        spark, flagged.hint("rebalance", column), table, location, partition_by=[partition_column]
    )
    kind = df.schema[partition_column].dataType
    stored = spark.read.schema(flagged.schema).parquet(path)
    restored = F.when(F.col("_empty_text"), F.lit("").cast(kind)).otherwise(column)
    return stored.withColumn(partition_column, restored).select(*df.columns)
