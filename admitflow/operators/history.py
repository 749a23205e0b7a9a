"""Version histories: when each record changed, and to what."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ALWAYS_BEFORE = "0001-01-01"


def extend_history(states: DataFrame, open_versions: DataFrame, key: str) -> DataFrame:
    """The open versions and all later ones of the keys in `states`.

    `states` has the key, `record` (a struct of all values that count), `valid_from` and
    `file_name`: one row for each delivery that holds the key. A state starts a new
    version if its record differs from the one before it (null equals null).
    `open_versions` has the same columns and `version`, the last version of each known key;
    all its states are earlier. Returns these columns and `valid_to`, the start of the
    next version, null for the last.

    A key that most deliveries hold would fill one task if its states were compared in one
    sequence. They are compared within each day; the days' first and last states then tell
    which days go on with the version before them. `states` is read once.
    """
    known = open_versions.join(states.select(key).distinct(), key, "left_semi")
    columns = [key, "record", "valid_from", "file_name"]
    day = F.to_date("valid_from").alias("_day")
    rows = states.select(*columns, day, F.lit(None).cast("int").alias("version")).unionByName(
        known.select(*columns, F.lit(ALWAYS_BEFORE).cast("date").alias("_day"), "version")
    )
    # The join below drops nulls anyway; dropped here, both its sides share one shuffle.
    rows = rows.filter(F.col(key).isNotNull() & F.col("_day").isNotNull())

    within = Window.partitionBy(key, "_day").orderBy("valid_from", "file_name")
    # The first state of each day stays for now: what came before it lies in another day.
    differs = ~F.col("record").eqNullSafe(F.lag("record").over(within))
    changed = rows.withColumn("_differs", differs).filter("_differs").select(
        *columns,
        "version",
        "_day",
        F.row_number().over(within).alias("_place"),
        F.lead("valid_from").over(within).alias("_until"),
    )

    daily = changed.groupBy(key, "_day").agg(
        F.min_by("record", "_place").alias("_first"),
        F.max_by("record", "_place").alias("_last"),
        F.min("valid_from").alias("_begin"),
        F.min("_until").alias("_second"),
        F.count(F.lit(1)).alias("_changes"),
        F.max("version").alias("_known"),
    )
    days = Window.partitionBy(key).orderBy("_day")
    earlier = days.rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy(key).orderBy(F.desc("_day")).rowsBetween(Window.unboundedPreceding, -1)
    daily = daily.withColumn("_goes_on", F.col("_first").eqNullSafe(F.lag("_last").over(days)))
    repeated = F.col("_goes_on").cast("int")
    daily = daily.select(
        key,
        "_day",
        "_goes_on",
        (F.coalesce(F.sum(F.coalesce("_known", F.col("_changes") - repeated)).over(earlier), F.lit(0)) - repeated).alias("_earlier"),
        F.min(F.when(F.col("_goes_on"), F.col("_second")).otherwise(F.col("_begin"))).over(later).alias("_next"),
    )
    return changed.join(daily, [key, "_day"]).filter((F.col("_place") > 1) | ~F.col("_goes_on")).select(
        *columns,
        F.coalesce("version", (F.col("_earlier") + F.col("_place")).cast("int")).alias("version"),
        F.coalesce("_until", "_next").alias("valid_to"),
    )
