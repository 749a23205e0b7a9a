"""Streaming jobs over scoring requests landing as files.

* Scoring: each request id is scored once, from its first-received copy.
  Each micro-batch keeps the first copy of every id it holds, drops ids that
  earlier batches have stored, and stores its new ones; valid requests are scored with the saved forest and rejected
  ones go to their own folder. Every output is written per micro-batch in
  overwrite mode, so replays after a failure never duplicate output.
* Hourly counts: each micro-batch stores its counts per hour and request id;
  the report sums them, so requests that arrive late correct their hour.
* Late arrivals: a stateless filter written by the exactly-once file sink.
"""

from __future__ import annotations

import posixpath
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from admitflow.functions.contract import is_valid
from admitflow.operators.requests import first_received, late_arrivals
from admitflow.operators.scoring import score_table
from admitflow.streaming.landing_stream import ANY_AGE
from admitflow.workspace import path_exists

SCORED_SCHEMA = (
    "request_id string, received_at timestamp_ntz, prediction string, probability double, "
    "confidence string, model_version string"
)

SEEN_SCHEMA = "request_id string, last_received timestamp_ntz, batch bigint, part int"
SEEN_PARTITIONS = 16


def request_stream(
    spark: SparkSession, source: str, schema, max_files_per_trigger: int = 64
) -> DataFrame:
    """Request files as a stream, oldest files first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("latestFirst", False)
        .option("maxFileAge", ANY_AGE)
        .parquet(source)
    )


def start_scoring(
    spark: SparkSession,
    source: str,
    schema,
    model: PipelineModel,
    output: str,
    checkpoint: str,
    horizon_seconds: int | None = None,
    max_files_per_trigger: int = 64,
    available_now: bool = True,
) -> StreamingQuery:
    """Score each request id once; results under `<output>/scored`, rejected
    first copies with their violations under `<output>/rejected`. A retry is
    dropped however late it comes; `horizon_seconds` forgets ids not received for
    that long, for sources that promise not to retry later.

    Per micro-batch: the first copy of each id in the batch (`min_by`, a
    partial aggregate), minus ids that earlier batches have stored, is
    validated and scored. Each batch stores only its own new ids, by hash
    partition (`<output>/seen/batch=<id>`), and reads only the partitions its
    ids fall in. A replayed batch reads the same earlier ones and rewrites
    the same outputs.
    """
    seen_root = posixpath.join(output, "seen")
    part = F.pmod(F.xxhash64("request_id"), F.lit(SEEN_PARTITIONS)).cast("int")

    def process(batch: DataFrame, batch_id: int) -> None:
        firsts = first_received(batch).drop("copies")
        if path_exists(spark, seen_root):
            seen = spark.read.schema(SEEN_SCHEMA).parquet(seen_root).filter(F.col("batch") < batch_id)
            if horizon_seconds is not None:
                newest = seen.agg(F.max("last_received")).scalar()
                seen = seen.filter(F.col("last_received") >= newest - F.make_interval(secs=F.lit(horizon_seconds)))
            parts = [r.part for r in batch.select(part.alias("part")).distinct().collect()]
            firsts = firsts.join(seen.filter(F.col("part").isin(parts)), "request_id", "left_anti")
        rows = firsts.persist()
        try:
            scored, rejected = score_table(model, rows, keep=["request_id", "received_at"])
            scored.write.mode("overwrite").parquet(
                posixpath.join(output, "scored", f"batch={batch_id}")
            )
            rejected.write.mode("overwrite").parquet(
                posixpath.join(output, "rejected", f"batch={batch_id}")
            )
            latest = batch.groupBy("request_id").agg(F.max("received_at").alias("last_received"))
            if horizon_seconds is None:
                # With a horizon, a retry also renews the time of an id seen before.
                latest = latest.join(rows.select("request_id"), "request_id", "left_semi")
            latest.withColumn("part", part).repartition("part").write.partitionBy("part").mode(
                "overwrite"
            ).parquet(posixpath.join(seen_root, f"batch={batch_id}"))
        finally:
            rows.unpersist()

    stream = request_stream(spark, source, schema, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def scored_requests(spark: SparkSession, output: str) -> DataFrame:
    path = posixpath.join(output, "scored")
    if not path_exists(spark, path):
        return spark.createDataFrame([], SCORED_SCHEMA)
    return spark.read.schema(SCORED_SCHEMA + ", batch bigint").parquet(path).drop("batch")


def start_hourly_counts(
    spark: SparkSession,
    source: str,
    schema,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int = 64,
    available_now: bool = True,
) -> StreamingQuery:
    """Count requests per hour of receipt and request id, however late they arrive.

    Each micro-batch writes its own counts to `<output>/batch=<id>` in overwrite
    mode, so a replayed batch replaces them; `hourly_report` sums them.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        hour = F.date_trunc("hour", "received_at").cast("timestamp_ntz").alias("window_start")
        counts = batch.groupBy(hour, "request_id").agg(
            F.count(F.lit(1)).alias("requests"), F.count_if(is_valid()).alias("valid")
        )
        counts.write.mode("overwrite").parquet(posixpath.join(output, f"batch={batch_id}"))

    stream = request_stream(spark, source, schema, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def hourly_report(spark: SparkSession, output: str, complete_only: bool = False) -> DataFrame:
    """Requests, distinct ids, valid and rejected requests of every hour counted so far.

    With `complete_only`, an hour appears once requests of a later hour have come in;
    requests that still arrive for it afterwards correct its row.
    """
    columns = "window_start timestamp_ntz, request_id string, requests bigint, valid bigint"
    counts = spark.createDataFrame([], columns)
    if path_exists(spark, output):
        counts = spark.read.schema(columns + ", batch bigint").parquet(output).drop("batch")
    if complete_only:
        counts = counts.filter(F.col("window_start") < counts.agg(F.max("window_start")).scalar())
    per_id = counts.groupBy("window_start", "request_id").agg(
        F.sum("requests").alias("requests"), F.sum("valid").alias("valid")
    )
    return per_id.groupBy("window_start").agg(
        F.sum("requests").alias("requests"),
        F.count("request_id").alias("distinct_ids"),
        F.sum("valid").alias("valid"),
        (F.sum("requests") - F.sum("valid")).alias("rejected"),
    )


def start_late_arrivals(
    spark: SparkSession,
    source: str,
    schema,
    output: str,
    checkpoint: str,
    max_delay_seconds: float = 600.0,
    max_files_per_trigger: int = 64,
    available_now: bool = True,
) -> StreamingQuery:
    """Write requests received more than `max_delay_seconds` after sending."""
    late = late_arrivals(request_stream(spark, source, schema, max_files_per_trigger), max_delay_seconds)
    writer = (
        late.writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
