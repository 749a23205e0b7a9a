"""Ingestion jobs over landing files: typed reads, quarantine, layers, merges.

Library jobs take the landing folder (and an output location) as arguments.
The landing log table `applicant_lines` (one row per landed line) can be
audited directly, without reading the files.
"""

from __future__ import annotations

import datetime as dt
import logging
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admitflow.functions.features import gold_features, silver_features
from admitflow.operators.deliveries import delivery_alerts, delivery_faults
from admitflow.operators.history import extend_history
from admitflow.operators.layout import spread, zoned_timestamps
from admitflow.presets import (
    BRONZE_COLUMNS,
    BRONZE_TABLE,
    DEFAULT_SPEC,
    FEATURE_VERSION,
    GOLD_TABLE,
    KEY,
    SILVER_TABLE,
)
from admitflow.sources import landing
from admitflow.sources.keyed import KeyedStore, commit, read_store, touched_partitions
from admitflow.sources.tables import read_table, save_layer, scan_layer, table_location
from admitflow.workspace import written

log = logging.getLogger(__name__)

BRONZE_NAMES = [name for name, _ in BRONZE_COLUMNS]
QUARANTINE_TABLE = "bronze.quarantined_lines"


def parsed_landing(spark: SparkSession, root: str) -> DataFrame:
    """Every line of every file under `root`, classified and typed."""
    return landing.parse_landing_lines(spread(landing.read_landing_lines(spark, root)))


def landing_file_manifest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: arrival time and header, blank, good and malformed lines,
    audited from the landing log table."""
    lines = read_table(spark, data_dir, "applicant_lines")
    manifest = landing.file_manifest(landing.parse_landing_lines(spread(lines))).select(
        "file_name",
        "landed_at",
        "lines",
        "blank_lines",
        "good_lines",
        "malformed_lines",
        "resent",
    )
    return zoned_timestamps(manifest)


def delivery_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file, whether it has clearly more malformed lines or missing values
    in a column than the files before it, so that the sender can be told at once."""
    lines = read_table(spark, data_dir, "applicant_lines")
    faults = delivery_faults(landing.parse_landing_lines(spread(lines)), BRONZE_NAMES)
    return zoned_timestamps(delivery_alerts(faults))


def typed_ingest(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Well-formed data lines under the fixed bronze schema, with their origin.

    With a `location`, malformed lines are stored with their text and reason
    in the quarantine table and their count is logged.
    """
    parsed = parsed_landing(spark, root)
    if location:
        save_layer(spark, landing.malformed_rows(parsed), QUARANTINE_TABLE, location)
        stored = scan_layer(spark, QUARANTINE_TABLE, location)
        log.warning("malformed landing lines set aside: %d", stored.count())
    return landing.good_rows(parsed)


def malformed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Malformed data lines with their text, reason and first bad column."""
    return landing.malformed_rows(parsed_landing(spark, root))


def quarantine(spark: SparkSession, root: str, location: str) -> DataFrame:
    """Store malformed lines in their own table and return it."""
    save_layer(spark, malformed_lines(spark, root), QUARANTINE_TABLE, location)
    return scan_layer(spark, QUARANTINE_TABLE, location)


def read_csv_inferred(spark: SparkSession, root: str) -> DataFrame:
    """The landing files as the bronze loader reads them: header, inferred types."""
    return landing.read_csv_inferred(spark, root)


def bronze_load(spark: SparkSession, root: str, location: str) -> DataFrame:
    """Load every landing file into bronze.admissions_raw (replacing it), keep
    malformed lines aside, log the row count and return the stored table."""
    parsed = parsed_landing(spark, root)
    save_layer(spark, landing.malformed_rows(parsed), QUARANTINE_TABLE, location)
    save_layer(spark, landing.good_rows(parsed).select(*BRONZE_NAMES), BRONZE_TABLE, location)
    bronze = scan_layer(spark, BRONZE_TABLE, location)
    log.warning("%s rows: %d", BRONZE_TABLE, bronze.count())
    return bronze


def csv_to_gold(spark: SparkSession, root: str, location: str) -> DataFrame:
    """The whole batch chain, storing and re-reading each layer."""
    bronze = bronze_load(spark, root, location)
    save_layer(spark, silver_features(bronze), SILVER_TABLE, location)
    silver = scan_layer(spark, SILVER_TABLE, location)
    log.warning("%s rows: %d", SILVER_TABLE, silver.count())
    save_layer(spark, gold_features(silver), GOLD_TABLE, location)
    gold = scan_layer(spark, GOLD_TABLE, location)
    log.warning("%s rows: %d", GOLD_TABLE, gold.count())
    return gold


def lineage_columns(
    spark: SparkSession,
    root: str,
    run_ts: dt.datetime | None = None,
    feature_version: str = FEATURE_VERSION,
) -> DataFrame:
    """Typed rows tagged with source file, line, load time and feature version."""
    loaded_at = run_ts or dt.datetime.now(dt.timezone.utc)
    rows = landing.good_rows(parsed_landing(spark, root), origin=("source_file", "line_no"))
    return rows.select(
        *BRONZE_NAMES,
        F.regexp_replace("source_file", r"^file:(//)?", "").alias("source_file"),
        F.col("line_no").alias("source_line"),
        F.lit(loaded_at).cast("timestamp").alias("loaded_at"),
        F.lit(feature_version).alias("feature_version"),
    )


GOLD_BY_ID = "gold.ml_features_by_dni"
HISTORY = "bronze.applicant_history"
_ORIGIN = ["_landed_at", "_file_name", "_line_no"]
_FILES = "file_name string, landed_at timestamp_ntz"


def _pending_files(spark: SparkSession, root: str, store: KeyedStore) -> tuple[DataFrame, list[str]]:
    """The files under `root` that the store doesn't hold yet, and their paths.

    Merged files are neither read nor parsed again.
    """
    merged = read_store(spark, store, _FILES, "files").select("file_name")
    pending = landing.landing_file_list(spark, root).join(merged, "file_name", "left_anti")
    # Listing many files takes many tasks; they needn't write a file each.
    pending = written(pending.hint("rebalance"), "pending-files")
    return pending.select("file_name", "landed_at"), [r.path for r in pending.select("path").collect()]


def _good_lines(spark: SparkSession, root: str, paths: list[str]) -> DataFrame:
    parsed = landing.parse_landing_lines(spread(landing.read_landing_lines(spark, root, paths)))
    return landing.good_rows(parsed, origin=("landed_at", "file_name", "line_no"))


def gold_upsert(spark: SparkSession, root: str, location: str) -> DataFrame:
    """Merge landing files into a gold table keyed by applicant id.

    Files not yet merged are merged in arrival order: for each id the row from its last
    line in the last file holding it wins, and rows without an id are appended. Merging
    all pending files at once with that ordering equals merging them one by one. The id
    step is a partial-aggregating `max_by`, so a hot id never gathers in one task. Only
    the partitions that hold an incoming id are read and written. The rows and the list
    of merged files change together, so merging a file again changes nothing, and a merge
    that stops halfway is done again by the next.
    """
    store = KeyedStore(table_location(location, GOLD_BY_ID), KEY)
    files, paths = _pending_files(spark, root, store)
    spec = [*DEFAULT_SPEC.gold_ids, *DEFAULT_SPEC.features]
    incoming = silver_features(_good_lines(spark, root, paths) if paths else _no_good_lines(spark)).select(
        *spec, *[F.col(c.removeprefix("_")).alias(c) for c in _ORIGIN]
    )
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in incoming.schema)
    if paths:
        incoming = written(incoming, "incoming-gold")
        keyed = incoming.filter(F.col(KEY).isNotNull())
        touched = touched_partitions(store, keyed)
        rows = read_store(spark, store, schema, parts=touched).unionByName(keyed)
        latest = rows.groupBy(KEY).agg(F.max_by(F.struct(*incoming.columns), F.struct(*_ORIGIN)).alias("_r"))
        commit(store, latest.select("_r.*"), touched, {"without_id": incoming.filter(F.col(KEY).isNull()), "files": files})
    merged = read_store(spark, store, schema).unionByName(read_store(spark, store, schema, "without_id"))
    return merged.select(*spec)


def _no_good_lines(spark: SparkSession) -> DataFrame:
    columns = ", ".join(f"{name} {kind}" for name, kind in BRONZE_COLUMNS)
    return spark.createDataFrame([], f"{_FILES}, line_no int, {columns}")


def applicant_history(spark: SparkSession, root: str, location: str) -> DataFrame:
    """Every version of every applicant's record, with the time in which it was valid.

    Files count in order of arrival, and within a file an id's last line. A version starts
    with the first file that changes any value. New files extend the stored history: only
    the last versions of the ids they hold are read and written, closed versions never
    again. A file that turns up with an earlier time than one already merged counts as
    arrived with the newest merged one. Lines without an id have no history.
    """
    store = KeyedStore(table_location(location, HISTORY), KEY)
    files, paths = _pending_files(spark, root, store)
    values = [(name, kind) for name, kind in BRONZE_COLUMNS if name != KEY]
    record = "struct<" + ", ".join(f"{name}: {kind}" for name, kind in values) + ">"
    schema = f"{KEY} bigint, record {record}, valid_from timestamp_ntz, file_name string, version int, valid_to timestamp_ntz"
    if paths:
        newest = read_store(spark, store, _FILES, "files").agg(F.max("landed_at").alias("t")).first()["t"]
        lines = _good_lines(spark, root, paths).filter(F.col(KEY).isNotNull())
        states = lines.groupBy(KEY, "file_name").agg(
            F.max_by(F.struct(*[name for name, _ in values]), "line_no").alias("record"),
            F.greatest(F.max("landed_at"), F.lit(newest).cast("timestamp_ntz")).alias("valid_from"),
        )
        states = written(states, "applicant-states")
        touched = touched_partitions(store, states)
        last = read_store(spark, store, schema, parts=touched)
        versions = written(extend_history(states, last, KEY), "applicant-versions")
        unchanged = last.join(states.select(KEY).distinct(), KEY, "left_anti")
        ended = F.col("valid_to").isNotNull()
        commit(store, versions.filter(~ended).unionByName(unchanged), touched, {"closed": versions.filter(ended), "files": files})
    history = read_store(spark, store, schema).unionByName(read_store(spark, store, schema, "closed"))
    return zoned_timestamps(history.select(KEY, "version", "record.*", "valid_from", "valid_to", "file_name"))


def _landing_lines_sql() -> str:
    ints = {"bigint": "BIGINT", "int": "INTEGER"}
    checks, typed = [], []
    for i, (name, kind) in enumerate(BRONZE_COLUMNS):
        v = f"raw[{i + 1}]"
        if kind in ints:
            ok = f"({v} IS NULL OR (regexp_full_match({v}, '-?[0-9]+') AND TRY_CAST({v} AS {ints[kind]}) IS NOT NULL))"
            typed.append(f"TRY_CAST({v} AS {ints[kind]}) AS {name}")
        elif kind == "double":
            ok = f"({v} IS NULL OR regexp_full_match({v}, '-?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)'))"
            typed.append(f"TRY_CAST({v} AS DOUBLE) AS {name}")
        elif kind == "boolean":
            ok = f"({v} IS NULL OR lower({v}) IN ('true', 'false'))"
            typed.append(f"CASE WHEN {v} IS NULL THEN NULL ELSE lower({v}) = 'true' END AS {name}")
        else:
            ok = "true"
            typed.append(f"{v} AS {name}")
        checks.append((name, ok))
    bad = "CASE " + " ".join(f"WHEN NOT {ok} THEN '{name}'" for name, ok in checks) + " END"
    return f"""
WITH l AS (SELECT file_name, line_no, landed_at, regexp_replace(line, '\\r$', '') AS line FROM applicant_lines),
q AS (SELECT *, (length(line) - length(replace(line, '"', ''))) % 2 = 0 AS balanced FROM l),
f AS (SELECT *, CASE WHEN balanced THEN list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1),
        lambda x: CASE WHEN x = '' THEN NULL
                       WHEN length(x) >= 2 AND x[1] = '"' AND x[-1] = '"' THEN replace(x[2:-2], '""', '"')
                       ELSE x END) END AS raw FROM q),
t AS (SELECT *, {bad} AS bad FROM f),
parsed AS (
  SELECT file_name, line_no, landed_at, line,
    CASE WHEN line_no = 1 THEN 'header' WHEN line = '' THEN 'blank'
         WHEN NOT balanced OR len(raw) <> {len(BRONZE_COLUMNS)} OR bad IS NOT NULL THEN 'malformed'
         ELSE 'good' END AS kind,
    CASE WHEN line_no = 1 OR line = '' THEN NULL WHEN NOT balanced THEN 'quote'
         WHEN len(raw) <> {len(BRONZE_COLUMNS)} THEN 'field_count' WHEN bad IS NOT NULL THEN 'type' END AS reason,
    {", ".join(typed)}
  FROM t)
"""


# Reference SQL: every landing line classified and typed (a CTE named parsed).
LANDING_LINES_SQL = _landing_lines_sql()

# Reference SQL: per-file counts of header, blank, good and malformed lines.
FILE_MANIFEST_SQL = (
    LANDING_LINES_SQL
    + """
SELECT file_name, max(landed_at) AS landed_at, CAST(count(*) AS BIGINT) AS lines,
  CAST(count(*) FILTER (WHERE kind = 'blank') AS BIGINT) AS blank_lines,
  CAST(count(*) FILTER (WHERE kind = 'good') AS BIGINT) AS good_lines,
  CAST(count(*) FILTER (WHERE kind = 'malformed') AS BIGINT) AS malformed_lines,
  file_name LIKE '%\\_reenvio.csv' ESCAPE '\\' AS resent
FROM parsed GROUP BY file_name
"""
)


def _delivery_alerts_sql() -> str:
    good = "count(*) FILTER (WHERE kind = 'good')"
    counts = ["{'measure': 'malformed', 'total': count(*) FILTER (WHERE kind IN ('good', 'malformed')),"
              " 'hits': count(*) FILTER (WHERE kind = 'malformed')}"]
    counts += [
        f"{{'measure': '{name}', 'total': {good}, 'hits': count(*) FILTER (WHERE kind = 'good' AND {name} IS NULL)}}"
        for name in BRONZE_NAMES
    ]
    expected = "((h + 1) / (t + 1))"
    alert = f"(hits > total * {expected} + 1 + 3 * sqrt(total * {expected} * (1 - {expected})))"
    return f"""
{LANDING_LINES_SQL.strip().replace("WITH l AS", "WITH RECURSIVE l AS", 1)},
files AS (SELECT file_name, max(landed_at) AS landed_at, [{", ".join(counts)}] AS counts FROM parsed GROUP BY file_name),
faults AS (SELECT file_name, landed_at, unnest(counts, recursive := true) FROM files),
placed AS (SELECT *, row_number() OVER (PARTITION BY measure ORDER BY landed_at, file_name) AS place FROM faults),
seen AS (
  SELECT *, 0::HUGEINT AS h, 0::HUGEINT AS t FROM placed WHERE place = 1
  UNION ALL
  SELECT p.*, h + CASE WHEN {alert.replace("hits", "s.hits").replace("total", "s.total")} THEN 0 ELSE s.hits END,
    t + CASE WHEN {alert.replace("hits", "s.hits").replace("total", "s.total")} THEN 0 ELSE s.total END
  FROM seen s JOIN placed p ON p.measure = s.measure AND p.place = s.place + 1)
SELECT file_name, landed_at, measure, total, hits, {expected} AS expected, {alert} AS alert FROM seen
"""


# Reference SQL: each file's faults against those of earlier files without an alert.
DELIVERY_ALERTS_SQL = _delivery_alerts_sql()
