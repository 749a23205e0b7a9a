"""Incremental landing-files-to-gold as a Structured Streaming job.

New files are picked up in arrival order (oldest modification time first,
a bounded number or size per micro-batch), parsed with the batch parser and
appended to gold. Each micro-batch writes its own folder keyed by batch id
in overwrite mode, so a batch replayed after a failure replaces its own
output instead of duplicating it; the checkpoint records which files were
taken, so a restart neither loses nor repeats a file.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from admitflow.functions.features import bronze_to_gold
from admitflow.presets import BRONZE_COLUMNS, DEFAULT_SPEC
from admitflow.workspace import path_exists
from admitflow.sources.landing import good_rows, landing_text, malformed_rows, numbered_lines, parse_landing_lines

#: Files are read however old they are. The stream remembers every file it has
#: read, so move files that were read long ago to another folder.
ANY_AGE = "36500d"

GOLD_SCHEMA = (
    "dni bigint, programa_elegido string, exito_academico int, nota_normalizada double, "
    "edad int, creditos_ratio double, rama_ciencias int, rama_sociales int, "
    "rama_ingenieria int, es_murcia int, es_extranjero boolean, es_online int"
)


def landing_stream(
    spark: SparkSession, root: str, max_files_per_trigger: int = 1, max_bytes_per_trigger: int | None = None
) -> DataFrame:
    """Lines of landing files as a stream, oldest files first.

    A size for each micro-batch, if given, replaces the number of files: a backlog of
    many small files then takes few micro-batches.
    """
    limit = ("maxBytesPerTrigger", max_bytes_per_trigger) if max_bytes_per_trigger else ("maxFilesPerTrigger", max_files_per_trigger)
    reader = (
        spark.readStream.option(*limit)
        .option("latestFirst", False)
        .option("maxFileAge", ANY_AGE)
    )
    return landing_text(reader, root)


def start_incremental_gold(
    spark: SparkSession,
    root: str,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
    max_bytes_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the stream; gold rows land under `<output>/gold`, malformed lines
    under `<output>/quarantine`."""
    names = [name for name, _ in BRONZE_COLUMNS]

    def process(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_landing_lines(numbered_lines(batch, root)).persist()
        try:
            gold = bronze_to_gold(good_rows(parsed).select(*names), DEFAULT_SPEC)
            gold.write.mode("overwrite").parquet(posixpath.join(output, "gold", f"batch={batch_id}"))
            malformed_rows(parsed).write.mode("overwrite").parquet(
                posixpath.join(output, "quarantine", f"batch={batch_id}")
            )
        finally:
            parsed.unpersist()

    writer = (
        landing_stream(spark, root, max_files_per_trigger, max_bytes_per_trigger)
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def appended_gold(spark: SparkSession, output: str) -> DataFrame:
    """The gold rows appended so far (empty before the first batch)."""
    path = posixpath.join(output, "gold")
    if not path_exists(spark, path):
        return spark.createDataFrame([], GOLD_SCHEMA)
    return spark.read.schema(GOLD_SCHEMA + ", batch bigint").parquet(path).drop("batch")
