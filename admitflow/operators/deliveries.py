"""Alerts for deliveries that are clearly worse than those before them."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def delivery_faults(parsed: DataFrame, columns: list[str]) -> DataFrame:
    """Per file and measure, the lines it applies to (`total`) and those at fault (`hits`).

    `parsed` has the landing lines by `kind`. The measure "malformed" applies to all data
    lines; each of the `columns` is a measure for the well-formed ones, at fault where null.
    """
    good, malformed = F.col("kind") == "good", F.col("kind") == "malformed"
    files = parsed.groupBy("file_name").agg(
        F.max("landed_at").alias("landed_at"),
        F.count_if(good).alias("good"),
        F.count_if(malformed).alias("malformed"),
        *[F.count_if(good & F.col(name).isNull()).alias(f"no_{name}") for name in columns],
    )
    measures = [("malformed", F.col("good") + F.col("malformed"), F.col("malformed"))]
    measures += [(name, F.col("good"), F.col(f"no_{name}")) for name in columns]
    rows = [F.struct(F.lit(m).alias("measure"), total.alias("total"), hits.alias("hits")) for m, total, hits in measures]
    return files.select("file_name", "landed_at", F.inline(F.array(*rows)))


def delivery_alerts(faults: DataFrame) -> DataFrame:
    """`faults` with the share `expected` from earlier files and whether the file is an `alert`.

    Files count in order of arrival, ties by name. A file is an alert for a measure when its
    hits exceed the expected number by one and three standard deviations. Such a file
    doesn't count for later ones, so that one bad delivery can't hide the next. Each measure
    is one sequence; only its running sums are held.
    """

    def watch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, all_hits, all_lines = None, 0, 0
        for batch in batches:
            expected, alerts = [], []
            for measure, total, hits in zip(batch["measure"], batch["total"], batch["hits"], strict=True):
                if measure != current:
                    current, all_hits, all_lines = measure, 0, 0
                share = (all_hits + 1) / (all_lines + 1)
                alert = hits > total * share + 1 + 3 * math.sqrt(total * share * (1 - share))
                if not alert:
                    all_hits, all_lines = all_hits + hits, all_lines + total
                expected.append(share)
                alerts.append(alert)
            yield batch.assign(expected=expected, alert=alerts)

    ordered = faults.repartition("measure").sortWithinPartitions("measure", "landed_at", "file_name")
    schema = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in faults.schema)
    return ordered.mapInPandas(watch, f"{schema}, expected double, alert boolean")
