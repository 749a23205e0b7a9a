"""Tables in hash partitions of a key, changed by whole commits.

A commit writes only the partitions it replaces and the rows it adds, to a new folder.
Its list of all folders that make up the table is written last, and with it the table
changes at once. A commit that stops before leaves the table as it was. One job at a
time may commit; folders that no list names any more stay until an operator of the
store removes them.
"""

from __future__ import annotations

import posixpath
import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from admitflow.workspace import folder_names, path_exists

KEYED = "keyed"


@dataclass(frozen=True)
class KeyedStore:
    """Where a keyed table lies, its key, and its number of partitions, which must stay.

    Partitions are what a commit rewrites, so many small deliveries want many; large ones
    are written by several tasks.
    """

    root: str
    key: str
    partitions: int = 64

    def partition(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.partitions)).cast("int")


def _folders(spark: SparkSession, store: KeyedStore) -> list[tuple[str, int | None, str]]:
    """(name, partition, folder) of all that the newest complete commit lists."""
    commits = posixpath.join(store.root, "commits")
    for version in sorted(folder_names(spark, commits), reverse=True):
        path = posixpath.join(commits, version)
        if path_exists(spark, posixpath.join(path, "_SUCCESS")):
            return [tuple(r) for r in spark.read.parquet(path).select("name", "part", "folder").collect()]
    return []


def read_store(
    spark: SparkSession, store: KeyedStore, schema: str, name: str = KEYED, parts: set[int] | None = None
) -> DataFrame:
    """The keyed rows (of some partitions only, if given) or the rows added under a name."""
    folders = [f for n, part, f in _folders(spark, store) if n == name and (parts is None or part in parts)]
    if not folders:
        # The limit tells Spark that there are no rows, so joins with them read nothing.
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.schema(schema).parquet(*[posixpath.join(store.root, f) for f in folders])


def touched_partitions(store: KeyedStore, rows: DataFrame) -> set[int]:
    """The partitions that hold the rows' keys."""
    return {r.part for r in rows.select(store.partition().alias("part")).distinct().collect()}


def commit(store: KeyedStore, keyed: DataFrame, touched: set[int], added: dict[str, DataFrame]) -> None:
    """Replace the touched partitions by `keyed` and add rows under other names."""
    spark = keyed.sparkSession
    version = f"v{time.time_ns():020d}"
    rows = posixpath.join(version, KEYED)
    dealt = keyed.withColumn("_part", store.partition()).hint("rebalance", F.col("_part"))
    dealt.write.partitionBy("_part").parquet(posixpath.join(store.root, rows))
    listed = [f for f in _folders(spark, store) if f[0] != KEYED or f[1] not in touched]
    for folder in folder_names(spark, posixpath.join(store.root, rows)):
        if folder.startswith("_part="):
            listed.append((KEYED, int(folder.removeprefix("_part=")), posixpath.join(rows, folder)))
    for name, more in added.items():
        more.write.parquet(posixpath.join(store.root, version, name))
        listed.append((name, None, posixpath.join(version, name)))
    folders = spark.createDataFrame(listed, "name string, part int, folder string").coalesce(1)
    folders.write.parquet(posixpath.join(store.root, "commits", version))
